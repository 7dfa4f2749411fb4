"""Each corpus operator over its whole table, as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.backoff_lm import score_texts
from regiostat.llm.bpe import decode_tokens, encode_texts
from regiostat.llm.license_scan import scan_licenses
from regiostat.llm.line_dedup import remove_repeated_lines
from regiostat.llm.permutation_index import nearest
from regiostat.llm.quality_rules import COUNTS, apply_cutoffs, learn_cutoffs, measure_quality
from regiostat.llm.simhash import near_duplicates
from regiostat.llm.slack_packing import pack_pieces, token_pieces
from regiostat.llm.span_dedup import remove_earlier_spans
from regiostat.llm.token_alignment import align_tokenizers
from regiostat.llm.warc import page_id_of, read_payloads, write_archives
from regiostat.session import scratch_path, stage_table
from regiostat.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def deduplicate_spans(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that a smaller document id has."""
    kept = remove_earlier_spans(_read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the quality rules on every document, with the counts behind it."""
    measured = stage_table(measure_quality(_read(spark, root, "documents").select("doc_id", "lang", "text")).drop("text"), "measures")
    judged = apply_cutoffs(measured, learn_cutoffs(measured, _read(spark, root, "labels")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "failed_rule")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 1024 tokens."""
    pieces = token_pieces(_read(spark, root, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return remove_repeated_lines(_read(spark, root, "documents").select("doc_id", "text"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under a model of nine tenths of them."""
    docs = _read(spark, root, "documents").select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("held_out"))
    return score_texts(docs, "held_out").drop("text")


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids, and of the text they decode to."""
    decoded = decode_tokens(encode_texts(_read(spark, root, "documents").select("doc_id", "text")).drop("text"))
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash of every document and the smallest document linked to it."""
    found = near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    folder = scratch_path(spark, "archives")
    write_archives(_read(spark, root, "pages"), folder)
    found = read_payloads(spark, folder)
    return found.select(page_id_of("record_id").alias("page_id"), "payload_bytes", F.expr("substring_index(digest, ':', -1)").alias("payload_digest"),
                        "record_type", page_id_of("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(_read(spark, root, "embeddings"), "id % 20 = 0")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence phrases and templates that stand in every document."""
    found = scan_licenses(_read(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def align_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    aligned = align_tokenizers(_read(spark, root, "documents").select("doc_id", "text"), digest_groups=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
