"""Reading the corpus tables."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import orgscope

#: The columns of the documents table, which pipeline stages take and return.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: A word, wherever words are counted or compared: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that they need no copy of it."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        _shipped.add(app)
        root = os.path.dirname(os.path.dirname(os.path.abspath(orgscope.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="orgscope-"), "orgscope-package")
        spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", root, "orgscope"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table; operators on it may run Python, so the package is shipped first."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")
