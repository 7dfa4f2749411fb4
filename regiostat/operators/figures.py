"""Readable figures of regions over time.

A scraped cell can hold no number at all. Cleaning reads such a cell as 0;
the operators here tell it from a written 0 and look up the last number that
was readable. "Last" follows the order in which cleaning picks the current
row of a region, so late rows count at the time they were scraped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numbers import read_locale_number, truncate_to_long
from regiostat.functions.text import cell
from regiostat.operators.cleaning import CURRENT_ORDER, keyed_regency_rows
from regiostat.schemas import COUNTS, MEASURES

REGION = ["province_id", "regency_no"]
# Cell 0 is the region's number and cell 1 its name; the measures follow.
FIRST_MEASURE = 2
# The figures of the monthly trend.
TREND = [*COUNTS, "nilai_transaksi"]


def unreadable_figures(raw: DataFrame, remap: DataFrame) -> DataFrame:
    """One row per current region and measure without a readable number, with the last readable value.

    (province_id, regency_no, measure, cell, last_value, last_scraped_at);
    the last two are null if the measure was never readable. Only rows of
    regions with such a cell take part in the search for earlier values.
    """
    rows = keyed_regency_rows(raw, remap)
    current = rows.groupBy(*REGION).agg(F.max(F.struct(*CURRENT_ORDER)).alias("__row"))
    cells = [F.struct(F.lit(m).alias("measure"), F.lit(i).alias("at"), cell("__row.cells", i).alias("cell"))
             for i, m in enumerate(MEASURES, FIRST_MEASURE)]
    unread = current.select(*REGION, F.inline(F.array(*cells))).where(read_locale_number("cell").isNull())
    # Null region numbers are a region too.
    own = unread.select(F.col("province_id").alias("__p"), F.col("regency_no").alias("__r"), "measure", "at")
    value = read_locale_number(F.get("cells", F.col("at")))
    readable = rows.join(own, (F.col("province_id") == F.col("__p")) & F.col("regency_no").eqNullSafe(F.col("__r"))).withColumn("__value", value).where("__value IS NOT NULL")
    last = readable.groupBy(F.col("__p"), F.col("__r"), F.col("measure").alias("__m")).agg(
        F.max_by(F.struct("__value", "scraped_at"), F.struct(*CURRENT_ORDER)).alias("__last"))
    found = unread.join(last, (F.col("province_id") == F.col("__p")) & F.col("regency_no").eqNullSafe(F.col("__r")) & (F.col("measure") == F.col("__m")), "left")
    return found.select(*REGION, "measure", "cell", F.col("__last.__value").alias("last_value"), F.col("__last.scraped_at").alias("last_scraped_at"))


def province_monthly_trend(raw: DataFrame, remap: DataFrame) -> DataFrame:
    """Per province and month: regions read so far and the sums of their last readable figures.

    Raw rows are first reduced to one row per region and month. Only then is
    every region carried through the months that follow, so gaps cost one
    row for each month, not one for each scrape. The list of months passes
    through the driver; it grows with the calendar, not with the data.
    """
    rows = keyed_regency_rows(raw, remap).withColumn("month", F.trunc("scraped_at", "month"))
    rows = rows.withColumns({m: read_locale_number(cell("cells", i)) for i, m in enumerate(MEASURES, FIRST_MEASURE) if m in TREND})
    figures = {m: F.coalesce(truncate_to_long(m), F.lit(0)) if m in COUNTS else F.col(m) for m in TREND}
    monthly = rows.groupBy(*REGION, "month").agg(
        *[F.max_by(figures[m], F.when(F.col(m).isNotNull(), F.struct(*CURRENT_ORDER))).alias(m) for m in TREND])
    by_region = Window.partitionBy(*REGION)
    monthly = monthly.withColumn("__next", F.lead("month").over(by_region.orderBy("month")))
    carried = [F.last(m, ignorenulls=True).over(by_region.orderBy("month")).alias(m) for m in TREND]
    held = monthly.select(*REGION, "month", "__next", *carried)
    months = [F.lit(r.month) for r in rows.select("month").distinct().collect()]
    # A region's figures hold from its month until the next month in which it was read.
    until = F.filter(F.array(*months).cast("array<date>"), lambda m: (m >= F.col("month")) & (F.col("__next").isNull() | (m < F.col("__next"))))
    filled = held.select("province_id", F.explode(until).alias("month"), *TREND)
    sums = filled.groupBy("province_id", "month").agg(F.count(F.lit(1)).alias("regions"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in TREND])
    before = F.lag("jumlah_koperasi").over(Window.partitionBy("province_id").orderBy("month"))
    return sums.select("province_id", "month", "regions", *TREND, (F.col("jumlah_koperasi") - before).alias("change"))
