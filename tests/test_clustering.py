from __future__ import annotations

import numpy as np
import pytest

from meterlens.functions.measures import MEASURES
from meterlens.operators import clustering, usage
from meterlens.operators.ingest import parse_readings
from tests.fixtures import GOLDEN_LINES, feed_frame


def assert_stable(points: np.ndarray, labels: np.ndarray):
    """No point is strictly closer to another group's mean than to its own."""
    groups = sorted(set(labels.tolist()))
    means = np.stack([points[labels == g].mean(axis=0) for g in groups])
    d = ((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(points)), [groups.index(g) for g in labels]]
    assert np.all(own <= d.min(axis=1) + 1e-9 * (1 + np.abs(own)))


def test_one_dimensional_optimum():
    x = np.array([1.0, 2.0, 3.0, 101.0, 102.0, 103.0])
    assert clustering.optimal_1d_groups(x, 1).tolist() == [0] * 6
    assert clustering.optimal_1d_groups(x, 2).tolist() == [0, 0, 0, 1, 1, 1]
    assert clustering.optimal_1d_groups(x, 9).tolist() == [0, 1, 2, 3, 4, 5]
    same = np.array([5.0, 5.0, 5.0, 1.0])
    assert len(set(clustering.optimal_1d_groups(same, 4).tolist())) == 2


def test_bucket_groups_numbering(spark):
    # Kitchen by month in the golden file: {1}, {2}, {7, 12} is optimal for k = 3.
    rows = [(1, 66.0), (2, 20.0), (7, 0.0), (12, 3.0)]
    totals = spark.createDataFrame(rows, "bucket int, usage_wh double")
    groups = clustering.bucket_groups(totals, 3).orderBy("group_id").collect()
    assert [(g["group_id"], g["members"], g["n"]) for g in groups] == [(1, [1], 1), (2, [2], 1), (3, [7, 12], 2)]
    with pytest.raises(ValueError):
        clustering.bucket_groups(totals, 0)


def test_bucket_groups_per_meter(spark):
    rows = [(m, b, float(v)) for m in (1, 2) for b, v in enumerate([0, 1, 50, 51, 100, 101])]
    totals = spark.createDataFrame(rows, "meter_id bigint, bucket int, usage_wh double")
    out = clustering.bucket_groups(totals, 3, by=["meter_id"]).orderBy("meter_id", "group_id").collect()
    assert [r["members"] for r in out] == [[0, 1], [2, 3], [4, 5]] * 2


def test_lloyd_is_stable():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(c, 1.0, size=(30, 3)) for c in (0, 5, 10)])
    labels, cost = clustering.lloyd(x, 3)
    assert_stable(x, labels)
    assert cost > 0


def test_fit_kmeans_small_cases(spark):
    pts = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 101, 102, 103])], "bucket int, x double")
    one = clustering.fit_kmeans(pts, ["x"], 1)
    assert one.cost == pytest.approx(15004.0)
    assert one.centres == [[pytest.approx(52.0)]]
    two = clustering.fit_kmeans(pts, ["x"], 2)
    assert two.cost == pytest.approx(4.0)
    assert sorted(c[0] for c in two.centres) == pytest.approx([2.0, 102.0])
    many = clustering.fit_kmeans(pts, ["x"], 9)
    assert many.cost == pytest.approx(0.0)
    assert len(many.centres) == 6
    assert clustering.fit_kmeans(pts.limit(0), ["x"], 2) is None
    with pytest.raises(ValueError):
        clustering.fit_kmeans(pts, ["x"], 0)


def test_golden_weeks_cost_curve(spark):
    profiles = usage.weekly_profiles(parse_readings(feed_frame(spark, GOLDEN_LINES)))
    curve = {r["k"]: r["cost"] for r in clustering.cost_curve(profiles, MEASURES, 3).collect()}
    assert curve[1] == pytest.approx(1723.4875)
    # Optimal costs found by trying every partition; a fit may be a worse local optimum.
    assert curve[2] >= 581.33875 - 1e-6
    assert curve[3] >= 161.81875 - 1e-6
    empty = clustering.cost_curve(profiles.limit(0), MEASURES, 3)
    assert empty.count() == 0


def test_fit_is_a_fixed_point(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 2.0, size=(40, 2)) for c in (0, 6, 12, 30)])
    pts = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id int, a double, b double")
    fit = clustering.fit_kmeans(pts, ["a", "b"], 4)
    labelled = clustering.relabel_by_min_key(fit, ["id"]).orderBy("id").collect()
    labels = np.array([r["group_id"] for r in labelled])
    assert_stable(x, labels)
    assert labelled[0]["group_id"] == 1
    sizes = sorted(fit.sizes)
    assert sum(sizes) == len(x)
    cost = sum(((x[labels == g] - x[labels == g].mean(axis=0)) ** 2).sum() for g in set(labels))
    assert fit.cost == pytest.approx(cost)


def test_saved_centres_tie_to_lower_group(spark):
    centres = spark.createDataFrame([(2, 10.0), (1, 0.0)], "group_id int, x double")
    pts = spark.createDataFrame([(5.0,), (1.0,), (9.0,)], "x double")
    got = [r["group_id"] for r in clustering.assign_saved_centres(pts, ["x"], centres).orderBy("x").collect()]
    assert got == [1, 1, 2]


def test_per_meter_cost_curves(spark):
    rows = [(m, float(v), 0.0) for m in (1, 2) for v in (0, 1, 10, 11)]
    pts = spark.createDataFrame(rows, "meter_id bigint, a double, b double")
    out = {(r["meter_id"], r["k"]): r["cost"] for r in clustering.per_key_cost_curves(pts, ["a", "b"], 4, ["meter_id"]).collect()}
    assert out[(1, 1)] == pytest.approx(101.0)
    assert out[(1, 2)] == pytest.approx(1.0)
    assert out[(2, 4)] == pytest.approx(0.0)


@pytest.mark.parametrize("name, keys, by", [("week_clusters", ["year", "week"], []), ("meter_week_clusters", ["meter_id", "year", "week"], ["meter_id"])])
def test_fleet_clusters_are_stable(spark, small_dir, name, keys, by):
    from meterlens.plans import queries

    groups = {tuple(r[c] for c in keys): r["group_id"] for r in getattr(queries, name)(spark, small_dir).collect()}
    profiles = usage.weekly_profiles(queries._readings(spark, small_dir), "us", by=by).collect()
    x = np.array([[r[m] for m in MEASURES] for r in profiles])
    labels = np.array([groups[tuple(r[c] for c in keys)] for r in profiles])
    assert_stable(x, labels)
    firsts = {}
    for r in sorted(profiles, key=lambda r: tuple(r[c] for c in keys)):
        firsts.setdefault(groups[tuple(r[c] for c in keys)], tuple(r[c] for c in keys))
    assert sorted(firsts, key=lambda g: firsts[g]) == sorted(firsts)


def test_groups_of_large_close_totals(spark):
    rows = [(i, 1e12 + x) for i, x in enumerate([0, 1, 2, 100, 101, 102])]
    totals = spark.createDataFrame(rows, "bucket int, usage_wh double")
    assert sorted(r["members"] for r in clustering.bucket_groups(totals, 2).collect()) == [[0, 1, 2], [3, 4, 5]]
