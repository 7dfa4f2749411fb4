"""Plans over the stored model replies: answer text, fence removal, lenient
parsing with reasons for unusable replies, the latest usable naming, and the
report API rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions import replies as R
from regiostat.sources.tables import read_table


def reply_texts(replies: DataFrame) -> DataFrame:
    """(reply_id, requested_at, ok, text) for every reply."""
    env = replies.select("reply_id", "requested_at", "body",
                         R.parse_envelope("body").alias("__env"))
    return env.select("reply_id", "requested_at", R.reply_ok("__env").alias("ok"),
                      R.reply_text("__env", "body").alias("text"))


def parsed_replies(replies: DataFrame) -> DataFrame:
    """(reply_id, requested_at, usable, reason, report, labels) for every reply."""
    t = reply_texts(replies).withColumn("clean_text", R.strip_code_fence("text"))
    t = t.withColumn("__p", R.parse_answer("clean_text"))
    reason = (F.when(~F.col("ok"), F.lit("not ok"))
              .when(F.col("text").isNull(), F.lit("no text"))
              .when(~R.is_json_object(F.col("clean_text"), F.col("__p")), F.lit("bad json")))
    t = t.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    return t.select(
        "reply_id", "requested_at", "usable", "reason",
        F.when(F.col("usable"), F.coalesce(F.col("__p.report"), F.lit(""))).alias("report"),
        F.when(F.col("usable"), F.coalesce(R.last_wins(F.col("__p.labels")), R.empty_labels()))
        .alias("labels"))


def latest_usable(replies: DataFrame) -> DataFrame:
    """The usable reply with the latest requested_at (ties to the larger id); no row if none."""
    p = parsed_replies(replies).where("usable")
    best = F.max_by(F.struct("reply_id", "report", "labels"), F.struct("requested_at", "reply_id"))
    return (p.agg(best.alias("__b")).select("__b.*").where(F.col("reply_id").isNotNull())
            .select("reply_id", F.coalesce("report", F.lit("")).alias("report"), "labels"))


def extract_reply_text(spark: SparkSession, root: str) -> DataFrame:
    """The answer text of every stored reply, whichever shape carries it."""
    return reply_texts(read_table(spark, root, "model_replies")).select("reply_id", "ok", "text")


def strip_code_fence(spark: SparkSession, root: str) -> DataFrame:
    """Answer texts with the markdown code fence removed."""
    t = reply_texts(read_table(spark, root, "model_replies")).where(F.col("text").isNotNull())
    return t.select("reply_id", R.strip_code_fence("text").alias("clean_text"))


def parse_reply_json(spark: SparkSession, root: str) -> DataFrame:
    """Report and labels of every reply, or the reason it is unusable."""
    return parsed_replies(read_table(spark, root, "model_replies")).select(
        "reply_id", "usable", "reason", "report", "labels")


def interpret_replies(spark: SparkSession, root: str) -> DataFrame:
    """The segment naming from the latest usable reply.

    Runs the interpretation stage: bad replies are written with their reason
    (the job goes on), and the report text, the labels JSON and the
    ai_report serving row are written beside the naming.
    """
    from regiostat.plans.jobs import write_interpretation
    from regiostat.session import scratch_path

    return write_interpretation(spark, root, scratch_path(spark, "interpret")).select(
        "reply_id", "report", "labels")


def serve_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The report API row: text with escaped line breaks restored, labels as JSON."""
    latest = latest_usable(read_table(spark, root, "model_replies"))
    return latest.select("reply_id", R.unescape_newlines("report").alias("report_text"),
                         F.to_json("labels").alias("labels_json"))


def serve_report_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per label of the latest report, keyed by cluster number."""
    latest = latest_usable(read_table(spark, root, "model_replies"))
    return latest.select(F.explode("labels").alias("label_key", "__v")).select(
        "label_key", R.label_number("label_key").alias("cluster_label"),
        F.col("__v.label_name").alias("label_name"), F.col("__v.description").alias("description"))
