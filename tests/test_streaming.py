import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from regiostat.operators.cleaning import clean_regencies
from regiostat.operators.ingest import first_occurrences
from regiostat.plans.base import clean_regency_table
from regiostat.plans.streams import stream_ingest_pages, stream_latest_regencies, stream_scrape_day_counts
from regiostat.sources.geo import geo_regencies_lookup
from regiostat.sources.html_tables import page_rows
from regiostat.sources.tables import read_table
from regiostat.streaming import jobs
from regiostat.streaming.sink import PartsSink
from tests.oracle_compare import assert_same_rows


def _split(src_file, folder, name, order_col, parts):
    table = pq.read_table(src_file).sort_by(order_col)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}_part{i}.parquet"))


def _table_folders(src, names, parts=3):
    """A copy of the tables ``names`` in which each is a folder of part files."""
    root = tempfile.mkdtemp(prefix="stream-in-")
    for name in names:
        os.mkdir(os.path.join(root, f"{name}.parquet"))
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(root, f"{name}.parquet", f"part-{i}.parquet"))
    return root


def _same(a, b):
    assert_same_rows(a.collect(), a.columns, b.columns, [tuple(r) for r in b.collect()])


def _day_counts(raw):
    late = F.col("received_at") > F.col("scraped_at") + F.expr("INTERVAL 24 HOURS")
    return raw.withColumn("scrape_date", F.to_date("scraped_at")).groupBy("source_id", "scrape_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("page_no", "row_pos", "cells")).alias("distinct_rows"),
        F.count_if(late).alias("late_rows"))


def test_latest_regencies_stream_equals_batch_and_survives_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-state-")
    _split(os.path.join(sf001, "scraped_regencies.parquet"), folder, "scraped_regencies", "received_at", 3)
    geo = geo_regencies_lookup(read_table(spark, sf001, "geo_regencies"))
    remap = read_table(spark, sf001, "id_remap")
    expected = clean_regencies(read_table(spark, sf001, "scraped_regencies"), geo, remap).clean
    sink = jobs.run_latest_regencies(spark, folder, geo, remap, f"{work}/t", f"{work}/c", 1)
    _same(sink.current(spark).select(*expected.columns), expected)
    quarantine = spark.read.parquet(f"{work}/t_quarantine")
    assert quarantine.count() == clean_regencies(read_table(spark, sf001, "scraped_regencies"),
                                                 geo, remap).rejects.count()
    # A restart from the same checkpoint applies nothing twice; a re-sent file changes nothing.
    pq.write_table(pq.read_table(os.path.join(folder, "scraped_regencies_part1.parquet")),
                   os.path.join(folder, "scraped_regencies_part9.parquet"))
    again = jobs.run_latest_regencies(spark, folder, geo, remap, f"{work}/t", f"{work}/c", 1)
    _same(again.current(spark).select(*expected.columns), expected)


def test_scrape_day_counts_stream_equals_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-state-")
    _split(os.path.join(sf001, "scraped_regencies.parquet"), folder, "scraped_regencies", "received_at", 2)
    sink = jobs.run_scrape_day_counts(spark, folder, f"{work}/t", f"{work}/c", 1)
    got = jobs.scrape_day_counts(sink.current(spark))
    _same(got, _day_counts(read_table(spark, sf001, "scraped_regencies")))


def test_ingest_pages_stream_equals_batch(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-state-")
    _split(os.path.join(sf001, "page_snapshots.parquet"), folder, "page_snapshots", "fetched_at", 3)
    sink = jobs.run_ingest_pages(spark, folder, f"{work}/t", f"{work}/c", 1)
    expected = first_occurrences(page_rows(read_table(spark, sf001, "page_snapshots")))
    _same(sink.current(spark).select(*expected.columns), expected)


def test_latest_regencies_stream_reads_table_folders(spark, sf0001):
    root = _table_folders(sf0001, ["scraped_regencies", "geo_regencies", "id_remap"])
    expected = clean_regency_table(spark, sf0001)
    assert expected.count() > 0
    _same(stream_latest_regencies(spark, root, 1).select(*expected.columns), expected)


def test_ingest_pages_stream_reads_table_folders(spark, sf0001):
    root = _table_folders(sf0001, ["page_snapshots"])
    expected = first_occurrences(page_rows(read_table(spark, sf0001, "page_snapshots")))
    assert expected.count() > 0
    _same(stream_ingest_pages(spark, root).select(*expected.columns), expected)


def test_scrape_day_counts_stream_reads_table_folders(spark, sf0001):
    root = _table_folders(sf0001, ["scraped_regencies"])
    expected = _day_counts(read_table(spark, sf0001, "scraped_regencies"))
    assert expected.count() > 0
    _same(stream_scrape_day_counts(spark, root, 1), expected)


def test_scrape_day_counts_stream_keeps_no_state_and_survives_stops(spark, sf0001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-state-")
    # Each row comes twice, in different files, so that copies meet across batches.
    for name in ("scraped_regencies_a", "scraped_regencies_b"):
        _split(os.path.join(sf0001, "scraped_regencies.parquet"), folder, name, "received_at", 2)
    apply = PartsSink.__call__

    def stop_before_commit(sink, batch, batch_id):
        if batch_id == 1:
            sink.prepare(batch).write.parquet(f"{sink.root}/part-1-unfinished")
            raise RuntimeError("stopped before the commit")
        apply(sink, batch, batch_id)

    def stop_after_commit(sink, batch, batch_id):
        apply(sink, batch, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped after the commit")

    for stop in (stop_before_commit, stop_after_commit):
        monkeypatch.setattr(PartsSink, "__call__", stop)
        with pytest.raises(StreamingQueryException, match="stopped"):
            jobs.run_scrape_day_counts(spark, folder, f"{work}/t", f"{work}/c", 1)
    monkeypatch.setattr(PartsSink, "__call__", apply)
    sink = jobs.run_scrape_day_counts(spark, folder, f"{work}/t", f"{work}/c", 1)
    raw = read_table(spark, sf0001, "scraped_regencies")
    _same(jobs.scrape_day_counts(sink.current(spark)), _day_counts(raw.unionAll(raw)))
    assert not os.path.exists(f"{work}/c/state")


def test_scrape_day_counts_stream_without_files_is_empty(spark):
    root = tempfile.mkdtemp(prefix="stream-in-")
    os.mkdir(os.path.join(root, "scraped_regencies.parquet"))
    counts = stream_scrape_day_counts(spark, root)
    assert counts.columns == ["source_id", "scrape_date", "rows", "distinct_rows", "late_rows"]
    assert counts.count() == 0
