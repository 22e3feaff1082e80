"""Declared schemas of the laboratory tables.

Each table keeps its Spanish column names, because they are the data
contract shared with the systems that feed it. Ids are 64-bit, measured
values and reference bounds are single precision, as the source schema
declares them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
FLOAT = T.FloatType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
TIMESTAMP_NTZ = T.TimestampNTZType()
BOOLEAN = T.BooleanType()


@dataclass(frozen=True)
class TableSpec:
    """Columns, key, required columns and text limits of one table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


MEASUREMENT = T.StructType(
    [
        T.StructField("id_biomarcador", LONG, True),
        T.StructField("valor_resultado", FLOAT, True),
        T.StructField("rango_min", FLOAT, True),
        T.StructField("rango_max", FLOAT, True),
    ]
)

RESULT_COLUMNS = (
    ("id_resultado", LONG),
    ("id_paciente", LONG),
    ("id_estudio", LONG),
    ("id_biomarcador", LONG),
    ("valor_resultado", FLOAT),
    ("rango_min", FLOAT),
    ("rango_max", FLOAT),
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "paciente",
            (
                ("id_paciente", LONG),
                ("nombre", STRING),
                ("apellido", STRING),
                ("fecha_nacimiento", DATE),
                ("sexo", STRING),
            ),
            key=("id_paciente",),
            required=("id_paciente", "nombre", "apellido"),
            max_lengths={"nombre": 50, "apellido": 50, "sexo": 10},
        ),
        TableSpec(
            "estudio",
            (("id_estudio", LONG), ("tipo_estudio", STRING), ("fecha_estudio", DATE)),
            key=("id_estudio",),
            required=("id_estudio", "tipo_estudio"),
            max_lengths={"tipo_estudio": 50},
        ),
        TableSpec(
            "biomarcador",
            (
                ("id_biomarcador", LONG),
                ("nombre_biomarcador", STRING),
                ("unidad_medida", STRING),
            ),
            key=("id_biomarcador",),
            required=("id_biomarcador", "nombre_biomarcador"),
            max_lengths={"nombre_biomarcador": 50, "unidad_medida": 10},
        ),
        TableSpec(
            "resultado",
            RESULT_COLUMNS,
            key=("id_resultado",),
            required=(
                "id_resultado",
                "id_paciente",
                "id_estudio",
                "id_biomarcador",
                "valor_resultado",
            ),
        ),
        TableSpec(
            "condicion",
            (("id_condicion", LONG), ("nombre_condicion", STRING)),
            key=("id_condicion",),
            required=("id_condicion", "nombre_condicion"),
            max_lengths={"nombre_condicion": 50},
        ),
        TableSpec(
            "recomendacion",
            (
                ("id_recomendacion", LONG),
                ("id_condicion", LONG),
                ("producto_recomendado", STRING),
                ("descripcion_recomendacion", STRING),
            ),
            key=("id_recomendacion",),
            required=("id_recomendacion", "id_condicion"),
            max_lengths={"producto_recomendado": 255, "descripcion_recomendacion": 255},
        ),
        TableSpec(
            "resultado_condicion",
            (("id_resultado", LONG), ("id_condicion", LONG)),
            key=("id_resultado", "id_condicion"),
            required=("id_resultado", "id_condicion"),
        ),
        TableSpec(
            "hecho_resultados_nutricionales",
            (
                ("id_hecho", LONG),
                ("id_paciente", LONG),
                ("id_estudio", LONG),
                ("id_biomarcador", LONG),
                ("valor_resultado", FLOAT),
                ("diferencia_min", FLOAT),
                ("diferencia_max", FLOAT),
                ("fecha_estudio", DATE),
            ),
            key=("id_hecho",),
        ),
        TableSpec(
            "transaccion_estudio",
            (
                ("id_transaccion_estudio", LONG),
                ("id_estudio", LONG),
                ("fecha_transaccion", TIMESTAMP_NTZ),
                ("accion", STRING),
            ),
            key=("id_transaccion_estudio",),
            max_lengths={"accion": 50},
        ),
        TableSpec(
            "unidad_medida",
            (("id_unidad", LONG), ("nombre_unidad", STRING)),
            key=("id_unidad",),
            max_lengths={"nombre_unidad": 20},
        ),
        TableSpec(
            "categoria_biomarcador",
            (("id_categoria", LONG), ("nombre_categoria", STRING)),
            key=("id_categoria",),
            required=("id_categoria",),
            max_lengths={"nombre_categoria": 50},
        ),
        TableSpec(
            "biomarcador_categoria",
            (("id_biomarcador", LONG), ("id_categoria", LONG)),
            key=("id_biomarcador", "id_categoria"),
            required=("id_biomarcador", "id_categoria"),
        ),
        TableSpec(
            "categoria_recomendacion",
            (("id_categoria_reco", LONG), ("nombre_categoria", STRING)),
            key=("id_categoria_reco",),
            max_lengths={"nombre_categoria": 50},
        ),
        TableSpec(
            "recomendacion_categoria",
            (("id_recomendacion", LONG), ("id_categoria_reco", LONG)),
            key=("id_recomendacion", "id_categoria_reco"),
            required=("id_recomendacion", "id_categoria_reco"),
        ),
        # Feeds that load the tables above.
        TableSpec(
            "cambio_resultado",
            (("seq", LONG),)
            + RESULT_COLUMNS
            + (("recibido_en", TIMESTAMP),),
            key=("seq",),
            required=(
                "seq",
                "id_resultado",
                "id_paciente",
                "id_estudio",
                "id_biomarcador",
                "recibido_en",
            ),
        ),
        TableSpec(
            "solicitud_estudio",
            (
                ("request_id", LONG),
                ("id_paciente", LONG),
                ("tipo_estudio", STRING),
                ("fecha_estudio", DATE),
                ("mediciones", T.ArrayType(MEASUREMENT, True)),
            ),
            key=("request_id",),
            required=("request_id", "id_paciente", "fecha_estudio"),
        ),
        TableSpec(
            "archivo_csv",
            (
                ("id_linea", LONG),
                ("nombre_archivo", STRING),
                ("nro_linea", INT),
                ("linea", STRING),
            ),
            key=("id_linea",),
            required=("id_linea", "nombre_archivo", "nro_linea", "linea"),
        ),
    ]
}

# Foreign keys of the stored tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("resultado", "id_paciente", "paciente", "id_paciente"),
    ("resultado", "id_estudio", "estudio", "id_estudio"),
    ("resultado", "id_biomarcador", "biomarcador", "id_biomarcador"),
    ("recomendacion", "id_condicion", "condicion", "id_condicion"),
    ("biomarcador_categoria", "id_biomarcador", "biomarcador", "id_biomarcador"),
    ("biomarcador_categoria", "id_categoria", "categoria_biomarcador", "id_categoria"),
    ("recomendacion_categoria", "id_recomendacion", "recomendacion", "id_recomendacion"),
)

# The stored tables the integrity checks cover, in report order.
CHECKED_TABLES: tuple[str, ...] = (
    "paciente",
    "estudio",
    "biomarcador",
    "resultado",
    "condicion",
    "recomendacion",
    "categoria_biomarcador",
    "biomarcador_categoria",
    "recomendacion_categoria",
)

# Catalogue tables have a fixed, small number of rows whatever the data size;
# the others grow with it.
CATALOGUE_TABLES = frozenset(
    {
        "biomarcador",
        "condicion",
        "recomendacion",
        "categoria_biomarcador",
        "biomarcador_categoria",
        "recomendacion_categoria",
        "categoria_recomendacion",
        "unidad_medida",
    }
)


def spec(name: str) -> TableSpec:
    return TABLES[name]
