from regiostat.operators.knee import choose_k, find_knee


def _curve(spark, ys, group=1):
    return spark.createDataFrame([(group, k, float(y)) for k, y in zip(range(2, 2 + len(ys)), ys)],
                                 "g int, k int, y double")


def test_knee_of_hand_curve(spark):
    df = _curve(spark, [1000, 600, 350, 300, 270, 250, 240])
    r = find_knee(df, "k", "y", ["g"]).first()
    assert (r.points, r.knee_x, r.knee_y) == (7, 4, 350.0)


def test_straight_line_and_constant_have_no_knee(spark):
    df = _curve(spark, [700, 600, 500, 400, 300, 200, 100], 1).unionByName(
        _curve(spark, [5, 5, 5, 5], 2))
    got = {r.g: r.knee_x for r in find_knee(df, "k", "y", ["g"]).collect()}
    assert got == {1: None, 2: None}
    ks = {r.g: (r.k, r.source) for r in choose_k(find_knee(df, "k", "y", ["g"]), ["g"]).collect()}
    assert ks == {1: (3, "fallback"), 2: (3, "fallback")}
    over = {r.g: (r.k, r.source) for r in choose_k(find_knee(df, "k", "y", ["g"]), ["g"], 5).collect()}
    assert over == {1: (5, "override"), 2: (5, "override")}


def test_single_curve_without_groups(spark):
    df = _curve(spark, [1000, 600, 350, 300, 270, 250, 240]).drop("g")
    assert find_knee(df, "k", "y").first().knee_x == 4


def _brute_knee(xs, ys):
    """Kneedle on a decreasing convex curve, written out point by point."""
    n = len(xs)
    if n < 3 or max(ys) == min(ys):
        return None
    x0, x1, y0, y1 = min(xs), max(xs), min(ys), max(ys)
    sx = [(x - x0) / (x1 - x0) for x in xs]
    d = [round((1 - (y - y0) / (y1 - y0)) - s, 12) for y, s in zip(ys, sx)]
    step = 1.0 / (n - 1)
    maxima = [i for i in range(1, n - 1) if d[i] >= d[i - 1] and d[i] >= d[i + 1]]
    for m_pos, m in enumerate(maxima):
        nxt = maxima[m_pos + 1] if m_pos + 1 < len(maxima) else n
        if any(d[j] < d[m] - step for j in range(m + 1, nxt)):
            return xs[m], ys[m]
    return None


def test_province_size_curves_match_brute_force(spark, sf001):
    from regiostat.plans.base import clean_regency_table
    from regiostat.plans.segments import size_curves

    curves = size_curves(clean_regency_table(spark, sf001))
    got = {r.province_id: (r.knee_x, r.knee_y) for r in find_knee(curves, "x", "y", ["province_id"]).collect()}
    points = {}
    for r in curves.collect():
        points.setdefault(r.province_id, []).append((r.x, r.y))
    assert set(got) == set(points)
    for pid, pts in points.items():
        pts.sort()
        want = _brute_knee([p[0] for p in pts], [p[1] for p in pts])
        assert got[pid] == (want if want is not None else (None, None)), pid
