"""Match the labels of two segmentations, whose numbers mean nothing to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_pairs(shared: dict[tuple[int, int], int]) -> dict[int, int]:
    """New label -> old label, each in one pair at most, so that the pairs share most rows.

    Old labels join one after another; for every set of new labels that have a
    partner by then, only the best way is kept.
    """
    best: dict[frozenset, tuple[int, dict[int, int]]] = {frozenset(): (0, {})}
    for old in sorted({o for _, o in shared}):
        for taken, (total, pairs) in list(best.items()):
            for (new, other), n in shared.items():
                if other == old and new not in taken and total + n > best.get(taken | {new}, (-1, {}))[0]:
                    best[taken | {new}] = total + n, pairs | {new: old}
    return max(best.values(), key=lambda way: way[0])[1]


def match_labels(rows: DataFrame, new: str, old: str) -> dict[int, int]:
    """The old label for each of the few new ones, such that most rows keep their label.

    With m new labels, none needs an old label beyond the m it shares most
    rows with: one of these is always free. So at most m * m counts reach the driver.
    """
    m = rows.select(new).distinct().count()
    counts = rows.where(F.col(old).isNotNull()).groupBy(new, old).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(new).orderBy(F.desc("n"), old))
    return best_pairs({(r[0], r[1]): r[2] for r in counts.withColumn("place", place).where(F.col("place") <= m).collect()})
