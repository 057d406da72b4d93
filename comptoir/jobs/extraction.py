"""Concurrent extraction of the live databases into typed copies, with a profile of each table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from comptoir.operators.frames import explode_rows, union_all
from comptoir.session import run_concurrently
from comptoir.sources.schemas import DATABASE_ORIGINS
from comptoir.sources.systems import SourceSystems
from comptoir.storage.table import StoredTable


def extract_databases(sources: SourceSystems, target_path: str) -> DataFrame:
    """Copy every database table to ``target_path`` without transforming it.

    Returns one row per column with its position, type and non-null count, computed from the written copies.
    """

    def extract_table(name: str) -> DataFrame:
        table = StoredTable(sources.spark, f"{target_path}/{name}")
        table.replace(sources.extract_as_is(name))
        return _profile_table(name, table.read())

    return union_all(
        run_concurrently(
            sources.spark,
            {name: partial(extract_table, name) for name in DATABASE_ORIGINS},
        ).values()
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        {
            "column_no": position,
            "column_name": column,
            "data_type": data_type,
            "nb_values": count(f"`{column}`"),
        }
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    origin = lit(DATABASE_ORIGINS[name]).alias("origin")
    return df.select(
        lit(name).alias("table_name"),
        origin,
        explode_rows(*column_stats),
        count("*").alias("nb_rows"),
    )
