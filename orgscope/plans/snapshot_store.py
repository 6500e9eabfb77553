"""A snapshot store at a fixed path, which every run opens, adds to and leaves for the next one.

A store is a folder of layers, each with two Parquet tables: ``rows`` and, written last, ``entries``, the
accounts that it holds. Readers see a layer once its entries are complete, so whatever a stopped run left
behind is ignored. Merging writes one layer with every current snapshot and the names of the layers that it
stands for, which readers leave out from the moment it is complete. Nothing that readers may still be using
is changed or removed; ``retired`` names the folders that whoever looks after the storage can delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators.store_layers import current_rows, newest_entries
from orgscope.schemas import STORE_LAYER_ROWS, STORE_LAYERS
from orgscope.session import finished_tables


class SnapshotFolder:
    """The snapshot store under ``path``; a new one is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _finished(self) -> list[str]:
        return [table.rsplit("/", 1)[0] for table in finished_tables(self.spark, f"{self.path}/*/entries")]

    def retired(self) -> list[str]:
        """Layers that a merged layer stands for; one name for each run since the last merge, so they are few."""
        merged = [f"{layer}/replaced" for layer in self._finished() if finished_tables(self.spark, f"{layer}/replaced")]
        names = {row["layer"] for row in self.spark.read.schema("layer string").parquet(*merged).collect()} if merged else set()
        return [layer for layer in self._finished() if layer.rsplit("/", 1)[1] in names]

    def layers(self) -> list[str]:
        """The complete layers that count."""
        retired = set(self.retired())
        return [layer for layer in self._finished() if layer not in retired]

    def _read(self, layers: list[str], table: str) -> DataFrame:
        schema = STORE_LAYERS if table == "entries" else STORE_LAYER_ROWS
        return self.spark.read.schema(schema).parquet(*(f"{x}/{table}" for x in layers)) if layers else self.spark.createDataFrame([], schema)

    def entries(self) -> DataFrame:
        """The accounts with a snapshot, with the layer and time of the current one."""
        return newest_entries(self._read(self.layers(), "entries"))

    def rows(self) -> DataFrame:
        """The rows of all current snapshots, times as stored text."""
        layers = self.layers()
        return current_rows(self._read(layers, "entries"), self._read(layers, "rows"))

    def next_layer_id(self) -> int:
        latest = self._read(self.layers(), "entries").agg(F.max("layer_id")).first()[0]
        return 1 if latest is None else latest + 1

    def add(self, rows: DataFrame, entries: DataFrame, replaced: list[str] | None = None) -> str:
        """Write a layer; it counts from the moment its last table is complete. Returns its folder."""
        layer = f"{self.path}/layer-{uuid.uuid4().hex}"
        rows.select(*STORE_LAYER_ROWS.fieldNames()).write.parquet(f"{layer}/rows")
        if replaced:
            names = [(old.rsplit("/", 1)[1],) for old in replaced]
            self.spark.createDataFrame(names, "layer string").coalesce(1).write.parquet(f"{layer}/replaced")
        entries.select(*STORE_LAYERS.fieldNames()).write.parquet(f"{layer}/entries")
        return layer

    def merge(self) -> None:
        """Merge all layers into one that holds every account's current snapshot, empty ones included."""
        layers = self.layers()
        if len(layers) > 1:
            entries = self._read(layers, "entries")
            self.add(current_rows(entries, self._read(layers, "rows")), newest_entries(entries), layers)
