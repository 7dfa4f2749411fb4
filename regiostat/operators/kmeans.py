"""Euclidean k-means on Spark: k-means++ seeding, Lloyd passes, best of n starts.

All (k, start) candidates advance together, and every step reads all points.
Seeding takes one pass per centre: each task draws, for every candidate, one
of its points with a probability proportional to the squared distance to the
centres so far, and the best draw of all tasks wins. A Lloyd pass is one
Arrow-batched ``mapInArrow`` over the partitions, where each task computes
distances to all candidate centres with NumPy and emits per (candidate,
cluster) sums, counts and costs, and a ``groupBy`` merges them. Only
centroid-sized statistics reach the driver, so the number of points is
bounded by the cluster, not by one machine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.session import stage_table

MAX_ITER = 300
TOL = 1e-4
N_INIT = 10
SEED = 42
# Changes of a centre below this (squared) are float noise of re-ordered sums.
_STILL = 1e-20


@dataclass
class Candidate:
    """One k-means run: its k, start number, centres and state."""

    cand: int
    k: int
    start: int
    centers: np.ndarray | None = None
    inertia: float | None = None
    n_iter: int = 0
    empty: int = 0
    state: str = "seed"
    history: list = field(default_factory=list)


def _matrix(batch: pa.RecordBatch, d: int) -> np.ndarray:
    return np.column_stack([
        batch.column(i + 1).to_numpy(zero_copy_only=False).astype(np.float64) for i in range(d)
    ]) if batch.num_rows else np.zeros((0, d))


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = (x * x).sum(1)[:, None] - 2.0 * x @ c.T + (c * c).sum(1)[None, :]
    return np.maximum(d, 0.0)


def prepare_points(points: DataFrame, cols: list[str], key_cols: list[str]) -> DataFrame:
    """(rid, features...) with a reproducible row hash, materialised once.

    The points are written once as a stage table (the lineage is cut, a
    lost executor re-reads the table instead of recomputing the cleaning)
    and kept in memory or on disk for the passes that follow.
    """
    pts = points.select(F.xxhash64(*key_cols).alias("rid"),
                        *[F.col(c).cast("double").alias(c) for c in cols])
    return stage_table(pts, "kmeans-points").persist(StorageLevel.MEMORY_AND_DISK)


def _uniform(rids: np.ndarray, salt: int) -> np.ndarray:
    """A number in (0, 1) per row id and salt, the same wherever the row is read."""
    h = rids.astype(np.int64).view(np.uint64) + np.uint64(salt % (1 << 64))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _draw_centers(pts: DataFrame, cols: list[str], centers: dict[int, np.ndarray], seed: int) -> dict[int, np.ndarray]:
    """For every candidate, one point drawn by its squared distance to the nearest centre so far.

    The point with the smallest ``-log(u) / weight`` is such a draw, so tasks
    draw among their own points and a ``groupBy`` keeps the best. Without
    centres all points weigh the same. A candidate whose centres already
    cover every distinct point gets none.
    """
    d = len(cols)
    salts = {c: int(np.random.SeedSequence([seed, c, len(have)]).generate_state(1, np.uint64)[0])
             for c, have in centers.items()}

    def run(batches):
        best: dict[int, tuple] = {}
        for b in batches:
            if not b.num_rows:
                continue
            x = _matrix(b, d)
            rids = b.column(0).to_numpy(zero_copy_only=False)
            for c, have in centers.items():
                # Plain differences: a point that equals a centre must weigh exactly nothing.
                weight = np.full(len(x), np.inf if len(have) else 1.0)
                for center in have:
                    weight = np.minimum(weight, ((x - center) ** 2).sum(1))
                with np.errstate(divide="ignore"):
                    race = np.where(weight > 0, -np.log(_uniform(rids, salts[c])) / weight, np.inf)
                i = int(race.argmin())
                if np.isfinite(race[i]):
                    best[c] = min(best.get(c, (np.inf,)), (float(race[i]), *map(float, x[i])))
        rows = [(c, *v) for c, v in best.items()]
        if rows:
            types = [pa.int32()] + [pa.float64()] * (d + 1)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)],
                                             names=["cand", "race"] + [f"x{i}" for i in range(d)])

    schema = "cand int, race double, " + ", ".join(f"x{i} double" for i in range(d))
    drawn = (pts.mapInArrow(run, schema).groupBy("cand")
             .agg(F.min(F.struct("race", *[f"x{i}" for i in range(d)])).alias("best")).collect())
    return {r.cand: np.array(r.best[1:], dtype=np.float64) for r in drawn}


def _seed(pts: DataFrame, cols: list[str], cands: list["Candidate"], seed: int) -> None:
    """k-means++ starts over all points; with fewer than k distinct points, one centre for each."""
    for c in cands:
        c.centers = np.zeros((0, len(cols)))
    for size in range(max((c.k for c in cands), default=0)):
        open_ = {c.cand: c.centers for c in cands if c.k > size and len(c.centers) == size}
        if not open_:
            break
        drawn = _draw_centers(pts, cols, open_, seed)
        for c in cands:
            if c.cand in drawn:
                c.centers = np.vstack([c.centers, drawn[c.cand]])


def _lloyd_pass(pts: DataFrame, d: int, centers: dict[int, np.ndarray]) -> dict:
    cands = sorted(centers)
    offsets, stacked = {}, []
    pos = 0
    for c in cands:
        offsets[c] = (pos, pos + len(centers[c]))
        stacked.append(centers[c])
        pos += len(centers[c])
    allc = np.vstack(stacked) if stacked else np.zeros((0, d))
    fields = [("cand", pa.int32()), ("cluster", pa.int32()), ("cnt", pa.int64()),
              ("cost", pa.float64())] + [(f"s{i}", pa.float64()) for i in range(d)]
    schema = T.StructType([T.StructField("cand", T.IntegerType()),
                           T.StructField("cluster", T.IntegerType()),
                           T.StructField("cnt", T.LongType()),
                           T.StructField("cost", T.DoubleType())]
                          + [T.StructField(f"s{i}", T.DoubleType()) for i in range(d)])

    def run(batches):
        acc = {c: (np.zeros((hi - lo, d)), np.zeros(hi - lo, np.int64), np.zeros(hi - lo))
               for c, (lo, hi) in offsets.items()}
        for b in batches:
            if not b.num_rows:
                continue
            x = _matrix(b, d)
            dist = _sq_dist(x, allc)
            for c, (lo, hi) in offsets.items():
                part = dist[:, lo:hi]
                lab = part.argmin(1)
                # Plain differences leave no rounding noise: a point on its centre costs nothing.
                mind = ((x - centers[c][lab]) ** 2).sum(1)
                s, n, cost = acc[c]
                np.add.at(s, lab, x)
                n += np.bincount(lab, minlength=hi - lo)
                cost += np.bincount(lab, weights=mind, minlength=hi - lo)
        rows = [(c, j, acc[c]) for c in cands for j in range(offsets[c][1] - offsets[c][0])]
        if rows:
            arrays = [pa.array([r[0] for r in rows], pa.int32()),
                      pa.array([r[1] for r in rows], pa.int32()),
                      pa.array([int(r[2][1][r[1]]) for r in rows], pa.int64()),
                      pa.array([float(r[2][2][r[1]]) for r in rows])]
            arrays += [pa.array([float(r[2][0][r[1], i]) for r in rows]) for i in range(d)]
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    merged = (pts.mapInArrow(run, schema).groupBy("cand", "cluster")
              .agg(F.sum("cnt").alias("cnt"), F.sum("cost").alias("cost"),
                   *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)])
              .collect())
    out = {c: {"cnt": np.zeros(len(centers[c]), np.int64), "cost": 0.0,
               "sum": np.zeros((len(centers[c]), d))} for c in cands}
    for r in merged:
        o = out[r.cand]
        o["cnt"][r.cluster] = r.cnt
        o["cost"] += r.cost
        o["sum"][r.cluster] = [r[f"s{i}"] for i in range(d)]
    return out


def _tolerance(pts: DataFrame, cols: list[str], tol: float) -> float:
    row = pts.agg(*[F.var_pop(c).alias(c) for c in cols]).first()
    variances = [row[c] or 0.0 for c in cols]
    return tol * float(np.mean(variances)) if variances else 0.0


def fit_candidates(pts: DataFrame, cols: list[str], ks: list[int], n_init: int = N_INIT,
                   seed: int = SEED, max_iter: int = MAX_ITER, tol: float = TOL) -> list[Candidate]:
    """Run every (k, start) candidate to convergence on the full points; return them all.

    Candidates are seeded over all points and then take Lloyd passes, all in
    the same pass, until each moves less than the tolerance (tol times the
    mean feature variance). A k above the number of distinct points gives one
    centre per distinct point and an inertia of 0; no points give no centres.
    """
    d = len(cols)
    cands = [Candidate(i, k, s) for i, (k, s) in enumerate((k, s) for k in ks for s in range(n_init))]
    tol_abs = _tolerance(pts, cols, tol)
    _seed(pts, cols, cands, seed)
    for c in cands:
        # Centres that cover every distinct point need no Lloyd steps.
        c.state = "run" if len(c.centers) == c.k else "final" if len(c.centers) else "short"
    while True:
        live = [c for c in cands if c.state in ("run", "final")]
        if not live:
            break
        stats = _lloyd_pass(pts, d, {c.cand: c.centers for c in live})
        for c in live:
            st = stats[c.cand]
            if c.state == "final":
                c.inertia, c.empty, c.state = st["cost"], int((st["cnt"] == 0).sum()), "done"
                continue
            c.n_iter += 1
            new = c.centers.copy()
            nz = st["cnt"] > 0
            new[nz] = st["sum"][nz] / st["cnt"][nz][:, None]
            shift = float(((new - c.centers) ** 2).sum())
            c.centers = new
            if shift <= tol_abs or shift <= _STILL or c.n_iter >= max_iter:
                c.state = "final"
    return cands


def best_per_k(cands: list[Candidate]) -> dict[int, Candidate]:
    """Lowest-inertia start of each k, preferring starts without empty clusters."""
    best: dict[int, Candidate] = {}
    for c in cands:
        if c.inertia is None:
            continue
        key = (c.empty > 0, c.inertia, c.start)
        cur = best.get(c.k)
        if cur is None or key < (cur.empty > 0, cur.inertia, cur.start):
            best[c.k] = c
    return best


def polish_all(pts: DataFrame, cols: list[str], centers: dict[int, np.ndarray],
               max_iter: int = MAX_ITER) -> dict[int, tuple[np.ndarray, float]]:
    """(centres, inertia) of each candidate after Lloyd steps until its assignment no longer changes.

    At this fixed point every centre is the mean of its members and every
    point is nearest its own centre. All candidates share the passes.
    """
    moving = {c: np.array(v, dtype=np.float64) for c, v in centers.items()}
    done: dict[int, tuple[np.ndarray, float]] = {}
    for step in range(max_iter):
        if not moving:
            break
        stats = _lloyd_pass(pts, len(cols), moving)
        for c, old in list(moving.items()):
            new, members = old.copy(), stats[c]["cnt"]
            new[members > 0] = stats[c]["sum"][members > 0] / members[members > 0][:, None]
            if float(((new - old) ** 2).sum()) <= _STILL or step == max_iter - 1:
                done[c] = new, stats[c]["cost"]
                del moving[c]
            else:
                moving[c] = new
    return done


def polish(pts: DataFrame, cols: list[str], centers: np.ndarray, max_iter: int = MAX_ITER) -> np.ndarray:
    """The fixed point that Lloyd steps reach from ``centers``; no centres stay none."""
    return polish_all(pts, cols, {0: centers}, max_iter)[0][0]


def sort_centers(centers: np.ndarray) -> np.ndarray:
    """Centres in ascending order, comparing coordinates in feature order."""
    order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
    return np.asarray(centers)[order] if order else np.asarray(centers)


def nearest_center(cols: list[str], centers: np.ndarray) -> tuple[F.Column, F.Column]:
    """(label, distance) of the nearest centre, ties to the smaller label.

    A native expression: the centres are literals, the distance is plain
    arithmetic, and the minimum is taken over (distance, label) structs.
    Without centres both are null.
    """
    if not len(centers):
        return F.lit(None).cast("int"), F.lit(None).cast("double")
    cands = []
    for j, c in enumerate(np.asarray(centers)):
        sq = None
        for col, v in zip(cols, c):
            term = (F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v)))
            sq = term if sq is None else sq + term
        cands.append(F.struct(sq.alias("d2"), F.lit(j).alias("label")))
    best = F.array_min(F.array(*cands))
    return best["label"].cast("int"), F.sqrt(best["d2"])
