"""CSV and JSON files: the registry, the published catalog, reports and snapshot files.

Spark's CSV defaults do not fit this data: quoted newlines would split rows,
doubled quotes would be misread, values would be trimmed on write and columns
would bind by position with no header check. The options below fix each of those.
Writers produce a folder of part files, each with its header, which readers take
as one table; nothing is funnelled through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orgscope.functions import format_timestamp, parse_timestamp, topics_from_text, topics_text
from orgscope.schemas import CATALOG_COLUMNS, SNAPSHOT_ROWS, TIME_COLUMNS

READ_CSV = {"header": "true", "multiLine": "true", "escape": '"', "enforceSchema": "false", "mode": "FAILFAST"}
WRITE_CSV = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CRLF = {"lineSep": "\r\n"}

# Header of the registry CSV, in order, and the column each one becomes.
REGISTRY_HEADER = ["Organization", "Type", "Github"]
REGISTRY_NAMES = ["organization", "org_type", "url"]

# Display headers of the prefix report CSV.
PREFIX_HEADER = ["Repository Name", "Creation Date"]


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry CSV (header 'Organization,Type,Github') with a declared schema, in the order of its lines.

    The header must match in names and order, or the read fails. Text is kept as
    written (no trimming, no case change); CRLF line ends and a blank last line are
    handled; an empty field reads as null.
    """
    return read_text_csv(spark, path, REGISTRY_HEADER, REGISTRY_NAMES)


def write_registry_csv(registry: DataFrame, path: str) -> None:
    """Write registry rows as CSV under the 'Organization,Type,Github' header, CRLF line ends."""
    registry.select(*REGISTRY_NAMES).toDF(*REGISTRY_HEADER).write.options(**WRITE_CSV, **CRLF).csv(path)


def catalog_text(repos: DataFrame) -> DataFrame:
    """The catalog as CSV text columns: times as '... +00:00', topics as ['a', 'b']."""
    return repos.select(
        *[
            format_timestamp(c).alias(c) if c in TIME_COLUMNS else topics_text(c).alias(c) if c == "topics" else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )


def write_catalog_csv(repos: DataFrame, path: str) -> None:
    """Write the 16-column catalog as CSV with a header; quotes doubled, nothing trimmed."""
    catalog_text(repos).write.options(**WRITE_CSV).csv(path)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV with its declared header and types; an empty field is null."""
    text_types = {c: (T.StringType() if c in TIME_COLUMNS or c == "topics" else f.dataType)
                  for c, f in zip(CATALOG_COLUMNS, SNAPSHOT_ROWS.fields)}
    schema = T.StructType([T.StructField(c, text_types[c], True) for c in CATALOG_COLUMNS])
    df = spark.read.schema(schema).options(**READ_CSV).csv(path)
    return df.select(
        *[
            parse_timestamp(c).alias(c) if c in TIME_COLUMNS else topics_from_text(c).alias(c) if c == "topics" else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a report as CSV with a header, its columns in the given order; times as '+00:00' text."""
    cols = [
        format_timestamp(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in report.schema.fields
    ]
    report.select(*cols).write.options(**WRITE_CSV).csv(path)


def read_text_csv(spark: SparkSession, path: str, header: list[str], names: list[str] | None = None) -> DataFrame:
    """Read a CSV whose header must equal ``header``, every field as text, rows in the order of the files."""
    df = spark.read.schema(_text_schema(header)).options(**READ_CSV).csv(path)
    placed = df.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_row"))
    return placed.orderBy("_file", "_row").drop("_file", "_row").toDF(*(names or header))


def write_prefix_report_csv(report: DataFrame, path: str) -> None:
    """Write the prefix report under 'Repository Name,Creation Date', CRLF, in report order.

    The report must already be ordered; part files follow that order. An empty
    report still gives a file holding only the header line.
    """
    report.select("name", "created_at").toDF(*PREFIX_HEADER).write.options(**WRITE_CSV, **CRLF).csv(path)


def read_snapshot_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load per-account snapshot files ``<handle>.json`` (one JSON array each) in one scan.

    Returns ``(rows, manifest)``. Rows carry ``handle`` (the file name without
    '.json') and the 16 fields typed as in a parsed snapshot. The manifest comes
    from the file listing, so an account whose file holds ``[]`` is still listed.
    """
    rows = (
        spark.read.schema(SNAPSHOT_ROWS)
        .option("multiLine", "true")
        .option("pathGlobFilter", "*.json")
        .json(path)
        .withColumn("handle", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.json$", 1))
    )
    typed = rows.select(
        "handle", *[parse_timestamp(c).alias(c) if c in TIME_COLUMNS else F.col(c) for c in CATALOG_COLUMNS]
    )
    manifest = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.json")
        .load(path)
        .select(F.regexp_extract(F.col("path"), r"([^/]*)\.json$", 1).alias("handle"))
    )
    return typed, manifest
