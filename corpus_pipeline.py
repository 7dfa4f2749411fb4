"""Prepare the table ``documents`` for training: filter, deduplicate three times, and pack.

Each stage takes what the one before kept and is written before the next
one reads it, so a lost executor never costs more than a stage's own work.
``run`` does this for a folder of tables; ``STAGES`` lets a scheduler run the
stages by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.line_dedup import remove_repeated_lines
from regiostat.llm.quality_rules import apply_cutoffs, learn_cutoffs, measure_quality
from regiostat.llm.simhash import near_duplicates
from regiostat.llm.slack_packing import pack_pieces, token_pieces
from regiostat.llm.span_dedup import remove_earlier_spans
from regiostat.session import stage_table
from regiostat.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]"
BATCH_BYTES = 4 << 20


def _edited(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The document columns with ``n_chars`` counted anew, without texts that have no word left."""
    return docs.where(F.col("text").rlike(WORD)).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` with texts that go to Python a few megabytes at a time, however long they are.

    This sets the session's ``spark.sql.execution.arrow.maxBytesPerBatch``:
    a worker and its executor hold several copies of a batch at once.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the table ``labels``."""
    measured = measure_quality(docs)
    measures = stage_table(measured.select("doc_id", "lang", "shares", "base_failed"), "measures")
    cutoffs = learn_cutoffs(measures, spark.read.parquet(table_path(sf_dir, "labels")))
    return apply_cutoffs(measured, cutoffs).where("kept").select(*docs.columns)


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    return _edited(remove_repeated_lines(docs), docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    first = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


@in_small_batches
def drop_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    return _edited(remove_earlier_spans(docs, as_text=True), docs.columns)


@in_small_batches
def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1024 tokens."""
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_spans),
    ("best-fit packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
