"""Load the landing tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgscope.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table (``<tables_dir>/<name>.parquet``) with its declared schema.

    Parquet keeps filters and column pruning at the scan, so operators that touch a
    few columns of a wide table read only those columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
