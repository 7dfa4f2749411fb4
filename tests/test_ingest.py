import datetime as dt
import glob

from regiostat.plans.jobs import write_ingest
from regiostat.schemas import PAGE_SNAPSHOTS


def test_each_source_is_written_to_one_file(spark, tmp_path):
    # Pages made up for this test.
    at = dt.datetime(2024, 5, 6, 9, tzinfo=dt.timezone.utc)
    rows = "".join(f"<tr><td>{i}</td><td>A</td></tr>" for i in range(40))
    pages = [(s, s, 1, at, "", 200, f"<table>{rows}</table>") for s in range(5)]
    spark.createDataFrame(pages, PAGE_SNAPSHOTS).write.parquet(f"{tmp_path}/page_snapshots.parquet")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        assert write_ingest(spark, str(tmp_path), f"{tmp_path}/out").count() == 200
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{tmp_path}/out/raw_rows/source_id=*/*.parquet")) == 5
