import tempfile

import numpy as np
import pytest

from regiostat.operators.knee import find_knee
from regiostat.plans.jobs import write_segmentation
from regiostat.plans.segments import KEYS, SCALED
from regiostat.sources.model_io import SegmentModel


def test_segmentation_stage_laws(spark, sf001):
    out = tempfile.mkdtemp(prefix="segment-")
    labelled = write_segmentation(spark, sf001, out)
    curve = spark.read.parquet(f"{out}/elbow_curve")
    meta = spark.read.json(f"{out}/run_meta").first()
    model = SegmentModel.load(spark, f"{out}/model")
    knee = find_knee(curve, "k", "inertia").first().knee_x
    assert meta.optimal_k == (knee if knee is not None else 3)
    assert [r.k for r in curve.orderBy("k").collect()] == list(range(2, 9))
    scaled = spark.read.parquet(f"{out}/scaled_features").join(
        labelled.select(*KEYS, "cluster_label"), KEYS).collect()
    x = np.array([[r[c] for c in SCALED] for r in scaled])
    lab = np.array([r.cluster_label for r in scaled])
    k = meta.optimal_k
    assert sorted(set(lab)) == list(range(k)) and meta.total_samples == len(x)
    centers = np.array([x[lab == j].mean(0) for j in range(k)])
    assert centers == pytest.approx(model.centers, abs=1e-9)
    assert [tuple(c) for c in centers] == sorted(tuple(c) for c in centers)
    dist = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    assert (dist.argmin(1) == lab).all()
