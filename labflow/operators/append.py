"""Adding rows to stored tables: by column name, and new results with their links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from labflow.operators.conditions import add_links, derive_conditions
from labflow.operators.results import RESULT_COLUMNS
from labflow.schemas import TABLES
from labflow.sources.tables import conform_columns


def append_rows(existing: DataFrame, rows: DataFrame, table: str) -> DataFrame:
    """``existing`` followed by ``rows``, matched by column name.

    Columns ``rows`` omits become nulls of the declared type; nothing is
    de-duplicated, and the existing rows are left as they are.
    """
    spec = TABLES[table]
    return conform_columns(existing, spec).unionByName(conform_columns(rows, spec))


def insert_results(
    existing_results: DataFrame, existing_links: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append a batch of results and derive links for its new rows only.

    Returns ``(new_results, new_links)``: the batch rows whose id is not
    stored yet (one per id), and their links that the link table does not
    hold yet. Appending both leaves the tables equal to the full derivation
    whatever the split into batches and however often a batch is replayed.
    """
    stored_ids = existing_results.select("id_resultado")
    new_results = (
        conform_columns(batch, TABLES["resultado"])
        .dropDuplicates(["id_resultado"])
        .join(stored_ids, "id_resultado", "left_anti")
    )
    new_links = add_links(existing_links, derive_conditions(new_results))
    return new_results.select(*RESULT_COLUMNS), new_links


def links_after_insert(existing_results: DataFrame, existing_links: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole link table once ``batch`` is inserted."""
    _, new_links = insert_results(existing_results, existing_links, batch)
    return existing_links.select("id_resultado", "id_condicion").unionByName(new_links)

