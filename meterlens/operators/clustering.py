"""k-means over readings, weekly profiles and usage totals.

Two execution shapes are used, chosen by how the number of points grows:

* **Fleet-wide points** (every reading, every meter-week, every meter's load
  shape, or the weekly profiles) are clustered by ``fit_kmeans``: a bounded sample
  gives the first centres, then Lloyd rounds over all points run until no point
  changes group.  Besides the sample only the ``k`` centres reach the driver.  A cost curve fits every ``k`` in the same rounds.
* **Per-meter points** (a meter's weeks, months or hours, bounded by the
  calendar) are clustered inside ``applyInPandas``, one small group per meter,
  so thousands of meters are fitted in parallel in one Spark stage.

Every result is a stable partition: each point is at least as close to its own
group's mean as to any other group's mean, and the reported centres are those
means.  One-dimensional groupings (months or hours by energy) are solved
exactly by dynamic programming over the sorted values, which gives the optimal
and therefore stable partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLUSTER = "_cluster"


#: Points that the first centres are fitted on.
SAMPLE_POINTS = 2000


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def _sq_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, centre)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """0-based index of the nearest centre, ties to the lower index.

    The centres are literals, so this is an ordinary codegen'd expression.
    """
    distances = F.array(*(_sq_distance(features, c) for c in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _distances(x: np.ndarray, centres: Sequence[Sequence[float]]) -> np.ndarray:
    """Squared distances of rows to centres, added up in the order of ``nearest_centre``."""
    total = np.zeros((len(x), len(centres)))
    for own, centre in zip(x.T, np.array(centres).T):
        total += (own[:, None] - centre[None]) ** 2
    return total


@dataclass
class KMeansFit:
    """A fitted partition: points with their ``_cluster`` index, the centres and the cost."""

    assigned: DataFrame
    centres: list[list[float]]
    sizes: list[int]
    cost: float


@dataclass
class _Round:
    """Where one fit stands: its centres, those before, and what came of the last round."""

    centres: list[list[float]]
    before: list[list[float]] | None = None
    #: The place in ``centres`` of each centre in ``before``; -1 if it lost all points.
    places: list[int] | None = None
    sizes: tuple[int, ...] = ()
    cost: float = float("inf")
    rests: bool = False


def _next_round(points: DataFrame, features: Sequence[str], weight: str | None, fits: dict[int, _Round]) -> None:
    """One Lloyd round of several fits in one pass over the points.

    Centres change from round to round; as plain arrays next to the rows they cost no new
    compilation, as literals would. Every task adds up its groups, so that only k rows a
    fit leave it. A fit rests once no point changes group, or its cost no longer falls.
    """
    columns = [*features, *([weight] if weight else [])]
    schema = f"k int, label int, n long, cost double, moved long, {', '.join(f'sum_{i} double' for i in range(len(features)))}"
    names = [name.split()[0] for name in schema.split(", ")]
    sums = points.select(*columns).mapInArrow(_group_sums(len(features), fits), schema)
    rows = sums.groupBy("k", "label").agg(*(F.sum(name).alias(name) for name in names[2:])).collect()
    for k, fit in fits.items():
        own = sorted((r for r in rows if r["k"] == k), key=lambda r: r["label"])
        cost = float(sum(r["cost"] for r in own))
        fit.rests = sum(r["moved"] for r in own) == 0 or not cost < fit.cost
        fit.sizes, fit.cost = tuple(r["n"] for r in own), cost
        if fit.rests:
            fit.centres = [fit.centres[r["label"]] for r in own]
            continue
        places = {r["label"]: place for place, r in enumerate(own)}
        fit.places = [places.get(label, -1) for label in range(len(fit.centres))]
        fit.before, fit.centres = fit.centres, [[r[f"sum_{i}"] / r["n"] for i in range(len(features))] for r in own]


def _group_sums(width: int, fits: dict[int, _Round]):
    """Per task, fit and group: points, cost, points that changed group, and sums of the features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in filter(len, batches):
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:width]], axis=1)
            weight = batch.column(width).to_numpy() if batch.num_columns > width else np.ones(len(x))
            for k, fit in fits.items():
                distances = _distances(x, fit.centres)
                labels = distances.argmin(axis=1)
                moved = np.ones(len(x))
                if fit.before is not None:
                    moved = np.array(fit.places)[_distances(x, fit.before).argmin(axis=1)] != labels
                counted = np.column_stack([weight, weight * distances.min(axis=1), moved, x * weight[:, None]])
                for label in np.unique(labels).tolist():
                    totals[k, label] = totals.get((k, label), 0) + counted[labels == label].sum(axis=0)
        if totals:
            keys, sums = np.array(list(totals), np.int32), np.array(list(totals.values()))
            whole = {0, 2}
            columns = [pa.array(sums[:, i].astype(np.int64) if i in whole else sums[:, i]) for i in range(sums.shape[1])]
            names = ["k", "label", "n", "cost", "moved", *(f"sum_{i}" for i in range(width))]
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), *columns], names)

    return run


def _stage(points: DataFrame) -> DataFrame:
    """Cut the points' lineage before iterating: a reliable checkpoint, then cached."""
    from meterlens.sources.sinks import work_dir

    work_dir(points.sparkSession)
    return points.checkpoint(eager=True).persist()


def fit_kmeans(points: DataFrame, features: Sequence[str], k: int, seed: int = 42, weight: str | None = None) -> KMeansFit | None:
    """Cluster ``points`` on ``features`` into at most ``k`` groups; None when there are no points.

    ``weight`` names a column with the number of points that a row stands for. A bounded
    sample gives the first centres; rounds over all points then go on until no point
    changes group.
    """
    _check_k(k)
    data = _stage(points)
    try:
        fit = _fit_all(data, features, [k], seed, weight).get(k)
        if fit is None:
            return None
        return KMeansFit(data.withColumn(CLUSTER, nearest_centre(features, fit.centres)), fit.centres, list(fit.sizes), fit.cost)
    finally:
        data.unpersist()


def _fit_all(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int, weight: str | None = None) -> dict[int, _Round]:
    """Independent fits for several ``k``, all in the same passes over the staged points."""
    features = list(features)
    sample = _sample(points.select(*features))
    if not len(sample):
        return {}
    fits = {k: _Round(_first_centres(sample, k, seed)) for k in ks}
    while running := {k: fit for k, fit in fits.items() if not fit.rests}:
        _next_round(points, features, weight, running)
    return fits


def _sample(points: DataFrame) -> np.ndarray:
    """At most ``SAMPLE_POINTS`` points, drawn by hash; all of them if there are no more."""
    total = points.count()
    draw = F.xxhash64(*points.columns)
    if total > SAMPLE_POINTS:
        # A filter first, so that tasks don't each send a whole sample to the driver.
        share = 4.0 * SAMPLE_POINTS / total
        early = points.filter(draw.cast("double") / F.lit(2.0**64) + 0.5 <= F.lit(share)).orderBy(draw)
        # Copies of few different points can all miss the filter.
        found = early.limit(SAMPLE_POINTS).collect() or points.limit(SAMPLE_POINTS).collect()
    else:
        found = points.collect()
    return np.array(found, dtype=float)


def _first_centres(sample: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """Centres of a fit of the sample, scaled so that squares of huge readings stay finite."""
    scale = float(np.abs(sample).max()) or 1.0
    labels, _ = lloyd(sample / scale, k, seed=seed)
    return [((sample[labels == g] / scale).mean(axis=0) * scale).tolist() for g in np.unique(labels)]


def relabel_by_min_key(fit: KMeansFit, keys: Sequence[str]) -> DataFrame:
    """Add ``group_id`` numbering groups 1..n by their smallest member key tuple."""
    firsts = (
        fit.assigned.groupBy(CLUSTER).agg(F.min(F.struct(*keys)).alias("_first")).collect()
    )
    order = sorted(firsts, key=lambda r: tuple(r["_first"]))
    mapping = {r[CLUSTER]: i + 1 for i, r in enumerate(order)}
    return _apply_mapping(fit.assigned, mapping)


def _apply_mapping(assigned: DataFrame, mapping: dict[int, int]) -> DataFrame:
    pairs = [item for kv in sorted(mapping.items()) for item in (F.lit(kv[0]), F.lit(kv[1]))]
    return assigned.withColumn("group_id", F.element_at(F.create_map(*pairs), F.col(CLUSTER)).cast("int"))


def centre_table(fit: KMeansFit, features: Sequence[str], with_cost: bool = False) -> DataFrame:
    """One row per group: ``group_id`` by ascending centre coordinates, size and centre."""
    order = sorted(range(len(fit.centres)), key=lambda i: tuple(fit.centres[i]))
    rows = []
    for rank, i in enumerate(order):
        row = [rank + 1, int(fit.sizes[i]), *map(float, fit.centres[i])]
        if with_cost:
            row.append(float(fit.cost))
        rows.append(row)
    fields = [T.StructField("group_id", T.IntegerType()), T.StructField("n", T.LongType())]
    fields += [T.StructField(f, T.DoubleType()) for f in features]
    if with_cost:
        fields.append(T.StructField("cost", T.DoubleType()))
    return fit.assigned.sparkSession.createDataFrame(rows, T.StructType(fields))


def cost_curve(points: DataFrame, features: Sequence[str], max_k: int, seed: int = 42) -> DataFrame:
    """k-means cost of the points for every k from 1 to ``max_k``, each fitted independently.

    The points are staged once, and each pass over them serves every k, so that a longer
    curve takes no more passes. No points give no rows.
    """
    _check_k(max_k)
    staged = _stage(points.select(*features))
    fits = _fit_all(staged, features, range(1, max_k + 1), seed)
    staged.unpersist()
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("cost", T.DoubleType())])
    return points.sparkSession.createDataFrame([(k, fit.cost) for k, fit in fits.items()], schema)


# ---------------------------------------------------------------------------
# Small per-group fits, run inside applyInPandas.
# ---------------------------------------------------------------------------


def lloyd(x: np.ndarray, k: int, seed: int = 42, restarts: int = 4) -> tuple[np.ndarray, float]:
    """Stable k-means labels for a small matrix: k-means++ starts, Lloyd until no label changes.

    Returns the labels of the cheapest restart and its cost.
    """
    n = len(x)
    if n == 0:
        return np.zeros(0, dtype=int), 0.0
    k = min(k, len(np.unique(x, axis=0)))
    rng = np.random.default_rng(seed)
    best_labels, best_cost = None, np.inf
    for _ in range(restarts if k > 1 else 1):
        centres = _plus_plus(x, k, rng)
        labels = None
        while True:
            d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            new = d.argmin(axis=1)
            if labels is not None and np.array_equal(new, labels):
                break
            labels = new
            kept = np.unique(labels)
            centres = np.stack([x[labels == g].mean(axis=0) for g in kept])
            labels = np.searchsorted(kept, labels)
        cost = float(((x - centres[labels]) ** 2).sum())
        if cost < best_cost:
            best_labels, best_cost = labels, cost
    return best_labels, best_cost


def _plus_plus(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min([((x - c) ** 2).sum(axis=1) for c in centres], axis=0)
        if d.sum() == 0:
            break
        centres.append(x[rng.choice(len(x), p=d / d.sum())])
    return np.stack(centres)


def optimal_1d_groups(values: np.ndarray, k: int) -> np.ndarray:
    """Optimal k-means of one-dimensional values, as group labels ordered by value.

    Equal values always share a group, so there are at most min(k, distinct
    values) groups.  Dynamic programming over the sorted distinct values finds
    the partition of least within-group squared error, which is stable.
    """
    if len(values) == 0:
        return np.zeros(0, dtype=int)
    distinct, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    d = len(distinct)
    k = min(k, d)
    w = counts.astype(float)
    # Squares of large, close values would cancel; distances from the mean do not.
    distinct = distinct - np.average(distinct, weights=w)
    cw = np.concatenate([[0.0], np.cumsum(w)])
    cs = np.concatenate([[0.0], np.cumsum(w * distinct)])
    cq = np.concatenate([[0.0], np.cumsum(w * distinct * distinct)])

    def sse(i: int, j: int) -> float:
        n = cw[j] - cw[i]
        s = cs[j] - cs[i]
        return max(cq[j] - cq[i] - s * s / n, 0.0)

    cost = np.full((k + 1, d + 1), np.inf)
    split = np.zeros((k + 1, d + 1), dtype=int)
    cost[0][0] = 0.0
    for g in range(1, k + 1):
        for j in range(g, d + 1):
            for i in range(g - 1, j):
                c = cost[g - 1][i] + sse(i, j)
                if c < cost[g][j]:
                    cost[g][j], split[g][j] = c, i
    bounds, j = [], d
    for g in range(k, 0, -1):
        i = split[g][j]
        bounds.append((i, j))
        j = i
    label_of_distinct = np.zeros(d, dtype=int)
    for g, (i, j) in enumerate(reversed(bounds)):
        label_of_distinct[i:j] = g
    return label_of_distinct[inverse]


GROUPS_SCHEMA = "group_id int, members array<int>, n bigint"


def bucket_groups(totals: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Group the buckets (months or hours) of each ``by`` key by their ``usage_wh``.

    ``totals`` has one row per key and bucket.  Each key's buckets are few (at
    most 12 or 24), so each key is solved exactly in one small pandas group.
    Groups are numbered 1..n by their smallest bucket; ``members`` ascend.
    """
    _check_k(k)
    by = list(by)
    key_fields = [totals.schema[c] for c in by]
    schema = T.StructType(
        [*key_fields, T.StructField("group_id", T.IntegerType()), T.StructField("members", T.ArrayType(T.IntegerType())), T.StructField("n", T.LongType())]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        labels = optimal_1d_groups(pdf["usage_wh"].to_numpy(dtype=float), k)
        out = []
        frame = pd.DataFrame({"bucket": pdf["bucket"].astype(int).to_numpy(), "label": labels})
        for _, members in frame.groupby("label"):
            out.append(sorted(int(b) for b in members["bucket"]))
        out.sort(key=lambda m: m[0])
        keys = {c: pdf[c].iloc[0] for c in by}
        return pd.DataFrame(
            [{**keys, "group_id": i + 1, "members": m, "n": len(m)} for i, m in enumerate(out)],
            columns=[*by, "group_id", "members", "n"],
        )

    points = totals.select(*by, F.col("bucket").cast("int"), F.col("usage_wh").cast("double"))
    if not by:
        points = points.withColumn("_all", F.lit(0))
    return points.groupBy(*(by or ["_all"])).applyInPandas(solve, schema)


def per_key_cost_curves(points: DataFrame, features: Sequence[str], max_k: int, by: Sequence[str], seed: int = 42) -> DataFrame:
    """k-means cost for k = 1..max_k of each key's own points (e.g. each meter's weeks)."""
    _check_k(max_k)
    by = list(by)
    features = list(features)
    schema = T.StructType(
        [*(points.schema[c] for c in by), T.StructField("k", T.IntegerType()), T.StructField("cost", T.DoubleType())]
    )

    def curve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[features].to_numpy(dtype=float)
        keys = {c: pdf[c].iloc[0] for c in by}
        rows = []
        for k in range(1, max_k + 1):
            if k == 1:
                cost = float(((x - x.mean(axis=0)) ** 2).sum())
            else:
                cost = lloyd(x, k, seed=seed)[1]
            rows.append({**keys, "k": k, "cost": cost})
        return pd.DataFrame(rows, columns=[*by, "k", "cost"])

    return points.select(*by, *features).groupBy(*by).applyInPandas(curve, schema)


def assign_saved_centres(points: DataFrame, features: Sequence[str], centres: DataFrame) -> DataFrame:
    """Assign points to the nearest of a saved model's centres, ties to the lower ``group_id``.

    ``centres`` has ``group_id`` and the feature columns; it holds one row per
    group, so reading it to build the distance expressions is bounded by k.
    """
    rows = centres.orderBy("group_id").collect()
    ids = [r["group_id"] for r in rows]
    coords = [[float(r[f]) for f in features] for r in rows]
    index = nearest_centre(features, coords)
    return points.withColumn("group_id", F.element_at(F.array(*(F.lit(i) for i in ids)), index + 1))
