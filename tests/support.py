"""Test helpers for building inputs and comparing results."""

import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.plans.shop import SCHEMAS


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts using a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, schema, *rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_parquet_file(output_dir, schema, rows):
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows), f"{output_dir}/{uuid.uuid4().hex}.parquet"
    )


def comparable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, comparable(item)) for key, item in value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return f"{value + 0:.12g}"
    return value


def as_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, ignoring order but counting duplicates."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def list_data_files(table):
    """Return the data files that a scan of the table would read."""
    return set(table.read().inputFiles())


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement on a dataset and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = conn.sql(statement)
        return result.columns, result.fetchall()
