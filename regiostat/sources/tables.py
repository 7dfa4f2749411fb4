"""Declared-schema scans of the raw input tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from regiostat.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below ``root`` (a folder or a single file)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference).

    Parquet scans keep predicate pushdown and column pruning, so callers
    select and filter after this and the scan reads only what they use.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a missing or damaged input is empty."""
    try:
        return spark.read.schema(INPUTS[name]).option("ignoreCorruptFiles", "true").parquet(table_path(root, name))
    except AnalysisException:
        return spark.createDataFrame([], INPUTS[name])
