"""Direct, parallel reads of the live databases."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Read timestamps without a time zone as TIMESTAMP_NTZ, or the machine's time zone would shift them.
_JDBC_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class DatabaseTable:
    """A table or collection read through JDBC or any other installed Spark connector.

    ``options`` are passed to the connector unchanged. The password is read from the environment variable
    named by ``password_variable``. A JDBC table with a numeric or date ``split_column`` is read in
    ``connections`` parallel partitions; the bounds are queried from the database and exclude no rows.
    ``columns`` defines the raw-zone names of columns that are named differently in the source.
    """

    options: Mapping[str, str]
    connector: str = "jdbc"
    password_variable: str | None = None
    split_column: str | None = None
    connections: int = 8
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, keeping the source column names and types."""
        options = {
            **(_JDBC_DEFAULTS if self.connector == "jdbc" else {}),
            **self.options,
        }
        if self.password_variable:
            options["password"] = os.environ[self.password_variable]
        if self.split_column:
            options |= self._ranges(spark, options)
        return spark.read.load(format=self.connector, **options)

    def _ranges(
        self, spark: SparkSession, options: Mapping[str, str]
    ) -> dict[str, str]:
        column = self.split_column
        bounds_query = f"(select min({column}) as low_end, max({column}) as high_end from {options['dbtable']}) bounds"
        lower_bound, upper_bound = spark.read.load(
            format=self.connector, **{**options, "dbtable": bounds_query}
        ).first()
        if lower_bound == upper_bound:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }


def load_databases(path: str) -> dict[str, DatabaseTable]:
    """Read a JSON file that maps raw table names to the fields of :class:`DatabaseTable`."""
    return {
        name: DatabaseTable(**fields)
        for name, fields in json.loads(Path(path).read_text()).items()
    }
