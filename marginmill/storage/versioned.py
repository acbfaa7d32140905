"""Parquet tables with atomic batch merges whose cost scales with the batch size.

Spark cannot overwrite the files it is reading, and an interrupted overwrite loses data. A merge therefore writes
its batch to a new folder (a *layer*) and then commits a small manifest listing the current layers. Until the
manifest exists, readers see the previous version. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginmill.scale.sizes import fits_broadcast
from marginmill.schemas import TableSchema
from marginmill.storage.folders import Folder

# Minimum number of layers in a compaction.
_LAYERS_PER_COMPACTION = 4


class _Layer(NamedTuple):
    folder: str
    size: int


class VersionedTable:
    """A versioned, merge-on-read table stored under ``path``.

    ``resolve`` reduces the rows that share a ``key``, for example by summing them or keeping the latest. Its result
    must not depend on how the rows are batched. A layer is compacted with all newer layers once their combined size
    reaches its own, which keeps both the layer count and the write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        key: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self._key = key
        self._resolve = resolve
        self._versions = Folder(spark, f"{path}/versions")

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers, oldest first."""
        return [
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        ]

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version as of batch ``as_of_batch``."""
        return self._rows(
            self._layers(
                [
                    n
                    for n in self.batch_numbers()
                    if as_of_batch is None or n <= as_of_batch
                ]
            )
        )

    def merge(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Merge a batch of rows into the table, filling missing columns with nulls.

        An already committed ``batch_no`` is skipped, which makes additive merges idempotent. Omit it
        when ``resolve`` itself gives the same result for a replayed batch.
        """
        committed_batches = self.batch_numbers()
        next_batch_no = committed_batches[-1] + 1 if committed_batches else 0
        batch_no = next_batch_no if batch_no is None else batch_no
        if batch_no in committed_batches:
            return
        if batch_no < next_batch_no:
            raise ValueError(
                f"batch numbers must rise: {self._path} expects {next_batch_no} or more, not {batch_no}"
            )

        column_types = self._schema.columns
        missing_columns = {
            name: F.lit(None).cast(column_types[name])
            for name in column_types.keys() - set(changes.columns)
        }
        layers = [
            *self._layers(committed_batches),
            self._write(self._resolved(changes.withColumns(missing_columns))),
        ]
        for start in range(len(layers) - _LAYERS_PER_COMPACTION + 1):
            if layers[start].size <= sum(layer.size for layer in layers[start + 1 :]):
                layers[start:] = [self._write(self._rows(layers[start:]))]
                break
        self._versions.publish_text(
            f"{batch_no:020}.json", json.dumps({"layers": layers})
        )

    def superseded_folders(self) -> list[str]:
        """List folders unused by the latest version. They are safe to delete while no merge or older read is running."""
        active_folders = {layer.folder for layer in self._layers(self.batch_numbers())}
        return [
            self._folder(name)
            for name in Folder(self._spark, self._folder("")).names()
            if name not in active_folders
        ]

    def _folder(self, name: str) -> str:
        return f"{self._path}/data/{name}"

    def _layers(self, batch_nos: list[int]) -> list[_Layer]:
        if not batch_nos:
            return []
        return [
            _Layer(*layer)
            for layer in json.loads(
                self._versions.read_text(f"{batch_nos[-1]:020}.json")
            )["layers"]
        ]

    def _rows(self, layers: list[_Layer]) -> DataFrame:
        if len(layers) < 2:
            return self._scan(layers) if layers else self._schema.empty(self._spark)
        base = self._scan(layers[:1])
        deltas = self._scan(layers[1:])
        changed_keys = deltas.select(F.xxhash64(*self._key).alias("changed_key"))
        if not fits_broadcast(changed_keys):
            return self._resolved(base.union(deltas))
        # Broadcast the small set of changed keys so that unchanged rows avoid a shuffle.
        key_match = F.xxhash64(*self._key) == F.col("changed_key")
        unchanged, changed = (
            base.join(F.broadcast(changed_keys), key_match, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged.union(self._resolved(changed.union(deltas)))

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        return self._spark.read.schema(self._schema.ddl).parquet(
            *(self._folder(layer.folder) for layer in layers)
        )

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._schema.conform(self._resolve(df)).select(*self._schema.columns)

    def _write(self, df: DataFrame) -> _Layer:
        name = uuid.uuid4().hex
        df.write.parquet(self._folder(name))
        return _Layer(name, Folder(self._spark, self._folder(name)).size())
