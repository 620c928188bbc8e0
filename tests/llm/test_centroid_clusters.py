"""Clusters equal plain k-means in whole numbers, whatever the bounds rule out."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from meterlens.llm import centroid_clusters as cc


def plain(vectors, centroids, rounds):
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return [nearest(v) for v in vectors], centroids


@pytest.mark.parametrize("scale", [3, 1000, 1 << 40])
def test_equals_plain_rounds(spark, scale):
    draw = np.random.default_rng(5)
    rows = [list(map(int, v)) for v in draw.integers(-scale, scale, (400, 14))]
    rows[50:200] = [rows[50]] * 150
    vectors = spark.createDataFrame([(None if i == 7 else i, v, "x") for i, v in enumerate(rows)], "vec_id long, values array<long>, cluster string")
    first = [rows[0], rows[1], rows[1], rows[2], rows[50]]
    assigned, centroids = cc.cluster(vectors.repartition(3), first, 4)
    expected, centres = plain(rows, [list(c) for c in first], 4)
    assert centroids == centres
    found = {7 if r["vec_id"] is None else r["vec_id"]: (r["distance"], r["cluster"]) for r in assigned.collect()}
    assert found == {i: (min(d, (1 << 63) - 1), c) for i, (d, c) in enumerate(expected)}


def test_bounds_spare_distances():
    draw = np.random.default_rng(6)
    middles = draw.integers(-1000, 1000, (8, 64))
    values = (middles[draw.integers(0, 8, 4000)] + draw.integers(-90, 90, (4000, 64))).astype(np.int64)
    rotation = np.linalg.eigh(np.cov(values.T.astype(float)))[1][:, ::-1][:, : cc.LEADING]
    batch = pa.RecordBatch.from_pydict({"vec_id": pa.array(range(4000)), "values": pa.array(values.tolist())})
    (stored,) = cc._rotated(rotation)([batch])
    best, _, compared = cc._nearest(stored, rotation, middles.tolist())
    exact = ((values[:, None] - middles[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (best == exact).all()
    assert compared < 1.1 * len(values)


def test_query_columns_and_odd_vectors(spark, tmp_path):
    draw = np.random.default_rng(7)
    vectors = {i: draw.normal(size=64).tolist() for i in range(60)}
    odd = {100: None, 101: [], 102: [1.0] * 63, 103: [float("nan")] * 64, 104: [None] * 64, 105: [math.inf] * 64}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    rows.write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    expected, centres = plain(list(whole.values()), [whole[i] for i in first], 10)
    rows = {r["vec_id"]: r for r in cc.centroid_clusters(spark, str(tmp_path)).collect()}
    assert set(rows) == set(vectors)
    for i, (distance, number) in enumerate(expected):
        row = rows[i]
        assert (row["cluster"], row["distance"]) == (number, distance)
        assert row["cluster_inertia"] == sum(d for d, c in expected if c == number)
        assert row["inertia"] == sum(d for d, _ in expected)
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[number])).encode()).hexdigest()


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert cc.centroid_clusters(spark, str(tmp_path)).count() == 0
