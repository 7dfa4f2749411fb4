"""Exactly-once sinks for ``foreachBatch``: a table of versions, and a table of parts.

:class:`VersionedUpsertSink` is for tables with few keys, :class:`PartsSink`
for those that grow with the stream.

In a table of versions each micro-batch writes version ``batch=<id>`` built from the latest
committed version with a smaller id plus the batch's rows, and then records
a commit. A batch that is replayed after a failure rebuilds the same
version from the same base, so no row is lost or applied twice; readers
only see versions that have a commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators.serving import upsert_by_key


class VersionedUpsertSink:
    """Upsert each batch by ``keys`` into versions below ``root``.

    ``prepare`` turns the raw batch into table rows (for example typing and
    geo enrichment); ``quarantine`` optionally returns rows to set aside,
    written per batch id as well.
    """

    def __init__(self, root: str, keys: list[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 quarantine: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.keys = keys
        self.prepare = prepare
        self.quarantine = quarantine

    def _commits(self, spark: SparkSession) -> list[int]:
        try:
            rows = spark.read.json(f"{self.root}/_commits").select("batch").collect()
        except AnalysisException:
            return []
        return sorted(int(r.batch) for r in rows)

    def base(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = [b for b in self._commits(spark) if b < batch_id]
        return spark.read.parquet(f"{self.root}/batch={earlier[-1]}") if earlier else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.quarantine is not None:
            self.quarantine(batch).write.mode("overwrite").parquet(
                f"{self.root}_rejects/batch={batch_id}")
        rows = self.prepare(batch) if self.prepare is not None else batch
        current = self.base(spark, batch_id)
        table = rows if current is None else upsert_by_key(current, rows.select(*current.columns),
                                                           self.keys)
        table.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        (spark.createDataFrame([(int(batch_id),)], "batch long").coalesce(1).write.mode("overwrite")
         .json(f"{self.root}/_commits/batch={batch_id}"))

    def current(self, spark: SparkSession, schema=None) -> DataFrame:
        """The latest committed version (empty with ``schema`` when nothing is committed)."""
        commits = self._commits(spark)
        if not commits:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(f"{self.root}/batch={commits[-1]}")


class PartsSink:
    """Keep what each batch adds as a part below ``root``; readers merge the parts.

    ``prepare`` turns a batch into a part, ``merge`` brings the rows of several
    parts together. A batch writes its own rows only, and needs no streaming
    state. A part counts once a commit names it, and a batch that is replayed
    after its commit is left out, so no row is lost or applied twice. The
    table belongs to one checkpoint, whose batch ids it uses.
    """

    COMMITS = "batch long, part string"

    def __init__(self, root: str, schema: str, prepare: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame]):
        self.root = root.rstrip("/")
        self.schema = schema
        self.prepare = prepare
        self.merge = merge

    def _parts(self, spark: SparkSession) -> dict[int, str]:
        try:
            rows = spark.read.schema(self.COMMITS).json(f"{self.root}/_commits").collect()
        except AnalysisException:
            return {}
        return {r.batch: f"{self.root}/{r.part}" for r in rows}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self._parts(spark):
            return
        part = f"part-{batch_id}-{uuid.uuid4().hex[:12]}"
        self.prepare(batch).write.mode("errorifexists").parquet(f"{self.root}/{part}")
        (spark.createDataFrame([(int(batch_id), part)], self.COMMITS).coalesce(1)
         .write.mode("append").json(f"{self.root}/_commits"))

    def current(self, spark: SparkSession) -> DataFrame:
        """The rows of all committed batches, merged."""
        parts = list(self._parts(spark).values())
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*parts)
        return rows if len(parts) == 1 else self.merge(rows)


def stream_table(spark: SparkSession, folder: str, table: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files of ``table`` landing in ``folder``.

    A table may arrive as single files named after it or as a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has drained."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = ["F", "PartsSink", "VersionedUpsertSink", "run_until_caught_up", "stream_table"]
