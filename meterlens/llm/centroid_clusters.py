"""Exact k-means of whole-number vectors, with most distances ruled out by a rotation.

The vectors are rotated once so that their leading coordinates carry most of the variance.
Per vector the leading coordinates and the length of the rest are stored. For any two
vectors, the squared distance of the leading coordinates plus the squared difference of the
two lengths is never more than their squared distance. Only centroids whose bound reaches
below the distance to the most promising one are compared in full, in whole numbers, so
that the result is the same as if all had been.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.staging import staged

#: Rotated coordinates that are stored per vector.
LEADING = 12
#: Rounding of the stored doubles, relative to the squared lengths; bounds give way by so much.
_SLACK = 1e-9

_LONGEST = (1 << 63) - 1
_SUMS = "cluster int, place int, total decimal(38,0)"


def cluster(vectors: DataFrame, first: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Assign each vector to one of the centroids after ``rounds`` rounds of k-means.

    ``vectors`` holds ``vec_id`` and ``values``, arrays of longs that are as long as the
    centroids in ``first``. Every round assigns each vector to the nearest centroid by
    squared distance, ties to the smaller number, and moves each centroid to the mean of
    its vectors, rounded down; centroids without vectors stay. Returns vec_id, cluster and
    distance (cut to the range of a long), and the final centroids. Null ids and repeated
    rows are vectors like others; without vectors there are no rows.
    """
    centroids = [list(map(int, c)) for c in first]
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    rotation = _rotation(vectors, len(centroids[0]))
    stored = staged(vectors.select("vec_id", "values").mapInArrow(_rotated(rotation), _stored_type(vectors)), "rotated-vectors")
    for _ in range(rounds):
        sums = stored.mapInArrow(_cluster_sums(rotation, centroids), _SUMS).groupBy("cluster", "place").agg(F.sum("total").alias("total"))
        totals = {(r["cluster"], r["place"]): int(r["total"]) for r in sums.collect()}
        for number, centroid in enumerate(centroids):
            if count := totals.get((number, -1)):
                centroids[number] = [totals[number, place] // count for place in range(len(centroid))]
    found = f"{_stored_type(vectors).split(',')[0]}, cluster int, distance long"
    return stored.mapInArrow(_assigned(rotation, centroids), found), centroids


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, on components in steps of 1/1024."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 64, 1024)
    draw = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = [r["values"] for r in vectors.orderBy(draw, "values").limit(8).collect()]
    assigned, centroids = cluster(vectors, first, 10)
    kept = staged(assigned, "vector-clusters")
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r["cluster"]: int(r["inertia"]) for r in kept.groupBy("cluster").agg(exact.alias("inertia")).collect()}
    own = F.array(*(F.lit(min(inertia.get(i, 0), _LONGEST)) for i in range(len(centroids))))
    texts = F.array(*(F.lit(",".join(map(str, c))) for c in centroids))
    return kept.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(own, F.col("cluster")).cast("long").alias("cluster_inertia"),
        F.lit(min(sum(inertia.values()), _LONGEST)).cast("long").alias("inertia"),
        F.sha2(F.get(texts, F.col("cluster")).cast("string"), 256).alias("centroid_sha256"),
    )


def whole_vectors(embeddings: DataFrame, dimensions: int, steps: int) -> DataFrame:
    """vec_id and values: floor(steps * x) of each component.

    Only vectors of the given length without null, NaN or infinite components are kept.
    Components beyond the range of a long are cut to it.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(1 << 62)
    whole = F.transform(doubles, lambda x: F.floor(F.greatest(F.least(x * steps, F.lit(limit)), F.lit(-limit))).cast("long"))
    return embeddings.filter((F.size("embedding") == dimensions) & sound).select("vec_id", whole.alias("values"))


def _stored_type(vectors: DataFrame) -> str:
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return f"vec_id {kind}, values array<bigint>, leading array<double>, rest double"


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def _rotation(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Directions of the greatest variance over all vectors, from sums that every task adds up."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in filter(len, batches):
            x = np.hstack([np.ones((len(batch), 1)), _matrix(batch.column("values")).astype(float)])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "total": total.ravel()})

    sums = vectors.select("values").mapInArrow(moments, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros((dimensions + 1) ** 2)
    for row in sums.collect():
        total[row["place"]] = row["total"]
    total = total.reshape(dimensions + 1, -1)
    count = max(total[0, 0], 1.0)
    spread = total[1:, 1:] / count - np.outer(total[0, 1:], total[0, 1:]) / count**2
    # Eigenvectors come in order of rising variance.
    return np.linalg.eigh(spread)[1][:, ::-1][:, :LEADING]


def _parts(values: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading rotated coordinates and the length of what they leave out."""
    x = values.astype(float)
    leading = x @ rotation
    return leading, np.linalg.norm(x - leading @ rotation.T, axis=1)


def _rotated(rotation: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            leading, rest = _parts(_matrix(batch.column("values")), rotation)
            width = leading.shape[1]
            places = pa.array(np.arange(0, len(rest) * width + 1, width, dtype=np.int32)[: len(rest) + 1])
            stored = pa.ListArray.from_arrays(places, pa.array(leading.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, stored, pa.array(rest)], ["vec_id", "values", "leading", "rest"])

    return run


def _nearest(batch: pa.RecordBatch, rotation: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each vector, the squared distance, and distances computed."""
    values, wanted = _matrix(batch.column("values")), np.array(centroids, dtype=object)
    peak = max(int(np.abs(values.astype(float)).max()), *(abs(x) for c in centroids for x in c)) + 1
    kind = np.int64 if 4 * peak * peak * values.shape[1] < _LONGEST else object
    values, wanted = values.astype(kind), wanted.astype(kind)
    leading, rest = _matrix(batch.column("leading"), float), batch.column("rest").to_numpy()
    middle, length = _parts(wanted, rotation)
    bounds = ((leading[:, None, :] - middle[None]) ** 2).sum(axis=2) + (rest[:, None] - length[None]) ** 2
    slack = _SLACK * (1 + (leading**2).sum(axis=1) + rest**2 + ((middle**2).sum(axis=1) + length**2).max())

    def distances(rows: np.ndarray, number) -> np.ndarray:
        apart = values[rows] - wanted[number]
        return (apart * apart).sum(axis=1)

    every = np.arange(len(values))
    best = bounds.argmin(axis=1)
    least = distances(every, best)
    compared = len(every)
    for number in range(len(centroids)):
        rows = np.flatnonzero((best != number) & (bounds[:, number] <= least.astype(float) + slack))
        own = distances(rows, number)
        better = (own < least[rows]) | ((own == least[rows]) & (number < best[rows]))
        best[rows[better]], least[rows[better]] = number, own[better]
        compared += len(rows)
    return best, least, compared


def _cluster_sums(rotation: np.ndarray, centroids: list[list[int]]):
    """Per task: sums of each cluster's components, and its vectors counted at place -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = {}
        for batch in filter(len, batches):
            best = _nearest(batch, rotation, centroids)[0]
            values = _matrix(batch.column("values"))
            if int(np.abs(values.astype(float)).max()) * len(values) >= _LONGEST // 2:
                values = values.astype(object)
            for number in np.unique(best).tolist():
                own = values[best == number]
                for place, total in enumerate([len(own), *own.sum(axis=0).tolist()], -1):
                    totals[number, place] = totals.get((number, place), 0) + total
        keys = list(totals)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([k[0] for k in keys], pa.int32()),
                pa.array([k[1] for k in keys], pa.int32()),
                pa.array([str(t) for t in totals.values()], pa.string()).cast(pa.decimal128(38, 0)),
            ],
            ["cluster", "place", "total"],
        )

    return run


def _assigned(rotation: np.ndarray, centroids: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            best, least, _ = _nearest(batch, rotation, centroids)
            least = np.minimum(least, _LONGEST).astype(np.int64)
            columns = [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(least)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return run
