"""Classification of a measurement against its own reference range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status labels, as stored and reported.
LOW = "Bajo"
HIGH = "Alto"
NORMAL = "Normal"
MISSING = "NULL"
OUT_OF_RANGE = (LOW, HIGH)

# Default condition for each out-of-range status: 1 is the generic low
# finding, 2 the generic high finding.
LOW_CONDITION = 1
HIGH_CONDITION = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def result_status(
    value: Column | str = "valor_resultado",
    lo: Column | str = "rango_min",
    hi: Column | str = "rango_max",
) -> Column:
    """Status of a value against its range; first match wins.

    Value and bounds are compared in single precision. A null or NaN value is
    the four-letter string ``'NULL'`` (never SQL null); strictly below a
    non-null minimum is ``'Bajo'``; strictly above a non-null maximum is
    ``'Alto'``; anything else, a value on a bound or with no bounds included,
    is ``'Normal'``. With an inverted range the low test comes first.
    """
    v = _col(value).cast("float")
    lo_c = _col(lo).cast("float")
    hi_c = _col(hi).cast("float")
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(MISSING))
        .when(lo_c.isNotNull() & (v < lo_c), F.lit(LOW))
        .when(hi_c.isNotNull() & (v > hi_c), F.lit(HIGH))
        .otherwise(F.lit(NORMAL))
    )


def is_out_of_range(status: Column | str = "estado") -> Column:
    return _col(status).isin(*OUT_OF_RANGE)


def default_condition(status: Column | str = "estado") -> Column:
    """Condition id the default rule links to a status; null if none."""
    s = _col(status)
    return (
        F.when(s == LOW, F.lit(LOW_CONDITION).cast("long"))
        .when(s == HIGH, F.lit(HIGH_CONDITION).cast("long"))
        .otherwise(F.lit(None).cast("long"))
    )
