"""Shared test data builders and assertion helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from comptoir.sources.schemas import DROP_FOLDER, EXTRACT_SCHEMAS
from comptoir.storage.schema import parse_schema
from comptoir.storage.table import StoredTable

NEW_YEAR = datetime(2026, 1, 1)

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_df(spark, rows, ddl):
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    schema = parse_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def extract(spark, table_name, *rows):
    """Create a source table DataFrame from dicts; ``ingested_at`` defaults to ``NEW_YEAR``."""
    return create_df(
        spark,
        [{"ingested_at": NEW_YEAR, "source_file": "test", **row} for row in rows],
        EXTRACT_SCHEMAS[table_name],
    )


def deliveries(spark, *files, start=NEW_YEAR):
    """Create a drop folder DataFrame from ``(name, content)`` pairs, with arrival times one minute apart."""
    rows = [
        (
            name,
            start + timedelta(minutes=i),
            content.encode() if isinstance(content, str) else content,
        )
        for i, (name, content) in enumerate(files)
    ]
    return create_df(spark, rows, EXTRACT_SCHEMAS[DROP_FOLDER])


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


def collect_by_key(df, key_column, *value_columns):
    """Collect a dict mapping each key to its value or tuple of values, asserting that keys are unique."""
    rows = df.select(key_column, *value_columns).collect()
    result = {
        row[0]: row[1] if len(value_columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(result) == len(rows), f"{key_column} is repeated"
    return result


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sort_rows(expected)
    ]
    assert len(actual) == len(approx_rows)
    for actual_row, expected_row in zip(sort_rows(actual), approx_rows, strict=True):
        assert actual_row == expected_row


def run_sql(extracts_dir, sql):
    """Run a DuckDB query over a directory of extracts and return its ``(column, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(extracts_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df, extracts_dir, sql):
    expected_dtypes, expected_rows = run_sql(extracts_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def copy_extracts(source_dir, target_dir, transform):
    """Copy a directory of extracts, applying ``transform(name, rows)`` to each table's rows (dicts)."""
    Path(target_dir).mkdir(exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(name, table.to_pylist()), table.schema),
            f"{target_dir}/{name}.parquet",
        )
    return str(target_dir)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan, including subqueries."""
    df.collect()
    plan_lines, skipped_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or (
            depth < skipped_depth and line[:depth].endswith("- ")
        ):
            skipped_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@contextmanager
def capture_write_plans():
    """Capture the final physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        plans.append(get_final_plan(writer._df))

    with mock.patch.object(DataFrameWriter, "parquet", write_and_capture_plan):
        yield plans


@contextmanager
def override_spark_conf(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fail_before_publish(table_name):
    """Inject and expect a job failure after the table's files are written but before they are published."""
    original_publish = StoredTable.publish

    def publish_or_fail(table, *args, **kwargs):
        if table.path.endswith(table_name):
            raise RuntimeError("simulated stop")
        original_publish(table, *args, **kwargs)

    with mock.patch.object(StoredTable, "publish", publish_or_fail), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
