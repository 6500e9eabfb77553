"""Session settings the jobs rely on, and where they keep their working tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Month and day boundaries, timestamp text without an offset and the '+00:00'
    rendering all follow the session zone, and every time in this domain is UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for working tables: the cluster's ``spark.checkpoint.dir``.

    On a local master with no such setting a private temporary folder is created
    and registered, as tests do; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for working tables")
        base = tempfile.mkdtemp(prefix="orgscope-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def home_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder under the shared one that successive runs over the same tables folder have in common."""
    return f"{shared_dir(spark)}/orgscope/home-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/orgscope/{label}-{uuid.uuid4().hex}"


def run_name() -> str:
    """A folder name that sorts by time and that no other run has."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


#: For every ``working_tables`` that has begun and not ended, the innermost last, the tables it is to remove.
_working: ContextVar[tuple[list[str], ...]] = ContextVar("working", default=())


def _file(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, whichever store it is in."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()), file


def finished_tables(spark: SparkSession, pattern: str) -> list[str]:
    """The tables whose paths match a glob pattern and whose write came to its end, in order of their paths."""
    system, marks = _file(spark, f"{pattern}/_SUCCESS")
    return sorted(mark.getPath().getParent().toString() for mark in system.globStatus(marks) or [])


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes within this context once it ends, however it ends."""
    made: list[str] = []
    outer = _working.set((*_working.get(), made))
    try:
        yield
    finally:
        _working.reset(outer)
        for path in made:
            system, table = _file(spark, path)
            system.delete(table, True)


def materialize(df: DataFrame, label: str, outlives: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return the written table.

    Cuts lineage with one job (an eager ``checkpoint()`` computes its plan twice),
    and the written table survives the loss of any executor. One that ``outlives`` the
    innermost ``working_tables`` is left to the one around it, if any.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    contexts = _working.get()[:-1] if outlives else _working.get()
    if contexts:
        contexts[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
