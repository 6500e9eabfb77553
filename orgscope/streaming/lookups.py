"""Account resolution kept current as lookup results stream in.

A stateful streaming aggregation keyed by handle keeps, per handle, the latest org and user attempts (max/min
structs, as in the batch operator). In update mode each micro-batch emits only the handles whose outcome changed;
they are appended with the number of the batch, and a handle's last batch has its current resolution. A batch that
runs again after a failure appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators.lookups import outcome_aggregates, outcomes_of
from orgscope.schemas import ACCOUNT_LOOKUPS

RESOLUTIONS = "handle string, kind string, resolved_at timestamp, batch long"


def lookup_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed lookup results from Parquet files under ``source``."""
    reader = spark.readStream.schema(ACCOUNT_LOOKUPS).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def append_resolutions(outcomes: DataFrame, batch_id: int, table: str) -> None:
    """Append the resolutions that follow from one micro-batch of changed ``outcome_aggregates``."""
    changed = outcomes_of(outcomes).select("handle", "kind", "resolved_at", F.lit(batch_id).cast("long").alias("batch"))
    changed.write.mode("append").parquet(table)


def run_lookup_resolution(spark: SparkSession, stream: DataFrame, state_root: str) -> DataFrame:
    """Take in all lookups that the stream has available; returns every resolution emitted so far."""
    table = f"{state_root}/resolutions"
    spark.createDataFrame([], RESOLUTIONS).write.mode("ignore").parquet(table)
    query = (
        stream.groupBy("handle").agg(*outcome_aggregates())
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_resolutions(batch, batch_id, table))
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(RESOLUTIONS).parquet(table)


def current_resolutions(resolutions: DataFrame) -> DataFrame:
    """The latest emitted resolution of every handle."""
    last = resolutions.groupBy("handle").agg(F.max(F.struct("batch", "kind", "resolved_at")).alias("r"))
    return last.select("handle", "r.kind", "r.resolved_at")
