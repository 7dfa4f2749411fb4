import os

from regiostat.session import build_session, remove_stage_tables, stage_table


def test_given_settings_survive(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session().conf.get("spark.sql.shuffle.partitions") == before


def test_stage_tables_go_at_the_end(spark):
    staged = stage_table(spark.range(5), "test")
    folder = os.path.dirname(staged.inputFiles()[0].removeprefix("file://"))
    assert staged.count() == 5 and os.path.isdir(folder)
    remove_stage_tables(spark)
    assert not os.path.exists(folder)
