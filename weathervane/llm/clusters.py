"""Exact k-means over integer vectors, with bounds that spare most distances.

Every vector keeps an upper bound on the distance to its own centroid and a lower
bound on that to any other. When the centroids have moved, the members of a cluster
lie in a sphere around its old centroid. Another centroid can only have come nearer
to them by as much as the plane through the sphere's centre and the move allows,
which is mostly far less than the whole move, and nothing at all when it moved away.
Only vectors whose bounds then overlap are measured again, in exact integers, so the
result is that of the plain algorithm.

Vectors are stored in blocks of thousands a row, with their bounds and the block's
sums per cluster beside them. A round reads the sums alone, moves the centroids and
writes the next table of blocks; the table before it is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane.llm.tables import read_table, removable, stored

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
#: Components from here on could make a squared distance pass 64 bits.
LIMIT = float(1 << 27)
#: Covers the rounding of bounds, which are kept in double precision.
SLACK = 1e-9
BLOCKS = "ids array<long>, vectors binary, cluster binary, upper binary, lower binary, sums array<long>"


def coded_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The usable vectors as whole numbers, floor(1024 * x) for each component x.

    Vectors of another length, with a null or non-finite component or with one of
    131,072 and more are left out.
    """
    parts = vectors.embedding.cast("array<double>")
    usable = (F.size(parts) == components) & F.forall(parts, lambda x: F.abs(x * SCALE) < LIMIT)
    coded = F.transform(parts, lambda x: F.floor(x * F.lit(float(SCALE))).cast("int"))
    return vectors.where(usable).select(vectors.vec_id.cast("long").alias("vec_id"), coded.alias("vector"))


def squared_distances(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.square(x - centroid).sum(-1)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """The most by which a point moved from old to new can have come nearer to any
    place in a sphere.

    Seen from the middle of the move, at an angle a to its direction, no place gains
    more than the length of the move times cos(a), and none beyond a right angle.
    """
    move, away = new - old, centre - (old + new) / 2
    drift, reach = np.linalg.norm(move), np.linalg.norm(away)
    if drift == 0 or reach <= radius:
        return float(drift)
    angle = np.arccos(np.clip(away @ move / (reach * drift), -1, 1)) - np.arcsin(radius / reach)
    return float(drift * max(0.0, np.cos(max(0.0, angle))))


def scanned(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equal ones the first), the distance to it
    and that to the second nearest."""
    squares = np.stack([squared_distances(x, c) for c in centroids], 1)
    nearest = squares.argmin(1)
    best = squares[np.arange(len(x)), nearest]
    second = np.full(len(x), np.inf)
    if len(centroids) > 1:
        second = np.sqrt(np.partition(squares, 1, 1)[:, 1])
    return nearest.astype(np.int32), np.sqrt(best), second


def reassigned(
    x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Clusters and bounds after the centroids moved from old to new, and how many
    vectors were measured against all of them."""
    cluster, upper, lower = cluster.copy(), upper.copy(), lower.copy()
    for own in np.unique(cluster):
        members = cluster == own
        radius = upper[members].max() * (1 + SLACK)
        others = [k for k in range(len(old)) if k != own]
        lower[members] -= max((approach(old[own], radius, old[k], new[k]) for k in others), default=0.0)
        upper[members] += np.linalg.norm(new[own] - old[own])
    overlaps = lambda rows: upper[rows] * (1 + SLACK) + SLACK >= lower[rows] * (1 - SLACK)
    unsure = np.flatnonzero(overlaps(slice(None)))
    upper[unsure] = np.sqrt(squared_distances(x[unsure], new[cluster[unsure]]))
    unsure = unsure[overlaps(unsure)]
    cluster[unsure], upper[unsure], lower[unsure] = scanned(x[unsure], new)
    return cluster, upper, lower, len(unsure)


def cluster_sums(x: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster the sum of each component and the number of vectors."""
    out = np.zeros((clusters, x.shape[1] + 1), np.int64)
    for own in range(clusters):
        members = x[cluster == own]
        out[own] = [*members.sum(0), len(members)]
    return out


def _block(ids: pa.Array, x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, clusters: int) -> pa.RecordBatch:
    width = np.int16 if np.abs(x).max() < 1 << 15 else np.int32
    row = {
        "ids": [ids.to_pylist()],
        "vectors": [x.astype(width).tobytes()],
        "cluster": [cluster.tobytes()],
        "upper": [upper.tobytes()],
        "lower": [lower.tobytes()],
        "sums": [cluster_sums(x, cluster, clusters).ravel()],
    }
    types = {"ids": pa.list_(pa.int64()), "sums": pa.list_(pa.int64())}
    return pa.record_batch([pa.array(v, types.get(k, pa.binary())) for k, v in row.items()], list(row))


def _unpacked(row: dict, components: int) -> tuple[np.ndarray, np.ndarray]:
    cluster = np.frombuffer(row["cluster"], np.int32)
    width = len(row["vectors"]) // (len(cluster) * components)
    return np.frombuffer(row["vectors"], f"i{width}").reshape(-1, components).astype(np.int64), cluster


def _first_blocks(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
                yield _block(batch.column("vec_id"), x, *scanned(x, centroids), len(centroids))

    return run


def _next_blocks(old: np.ndarray, new: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("vectors", "cluster", "upper", "lower")}
                x, cluster = _unpacked(row, old.shape[1])
                bounds = [np.frombuffer(row[name], np.float64) for name in ("upper", "lower")]
                cluster, upper, lower, _ = reassigned(x, cluster, *bounds, old, new)
                yield _block(batch.column("ids")[i].values, x, cluster, upper, lower, len(new))

    return run


def _members(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x, cluster = _unpacked({name: batch.column(name)[i].as_py() for name in ("vectors", "cluster")}, centroids.shape[1])
                distance = squared_distances(x, centroids[cluster])
                yield pa.record_batch([batch.column("ids")[i].values, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def moved(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    exact = F.sum(F.col("col").cast("decimal(38,0)"))
    sums = dict(blocks.select(F.posexplode("sums")).groupBy("pos").agg(exact).collect())
    out, width = centroids.copy(), centroids.shape[1] + 1
    for own in range(len(centroids)):
        *total, count = [int(sums.get(own * width + k) or 0) for k in range(width)]
        if count:
            out[own] = [t // count for t in total]
    return out


def clustered_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, seed: int = 3
) -> DataFrame:
    """Assigns every usable vector (vec_id, embedding) to one of ``clusters`` centroids.

    The centroids start at the vectors whose ids have the smallest SHA-256 with the
    seed, so that every run gives the same result; after ``rounds`` moves the vectors are assigned
    once more. Returns vec_id, cluster, distance (squared, in coded units),
    cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256. See :func:`coded_vectors` for vectors that are left out.
    Repeated rows count one by one, a null vec_id starts no centroid unless others are
    lacking, and with fewer vectors than clusters there are fewer clusters. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark, coded = vectors.sparkSession, coded_vectors(vectors, components)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = coded.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in chosen], np.int64).reshape(-1, components)
    if not chosen:
        columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], columns)
    blocks, remove = removable(coded.mapInArrow(_first_blocks(centroids), BLOCKS), "cluster-blocks")
    for _ in range(rounds):
        target = moved(centroids, blocks)
        blocks, remove_next = removable(blocks.mapInArrow(_next_blocks(centroids, target), BLOCKS), "cluster-blocks")
        remove()
        centroids, remove = target, remove_next
    members = stored(blocks.mapInArrow(_members(centroids), "vec_id long, cluster int, distance long"), "cluster-members")
    remove()
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    facts = [(k, n, sum(inertia.values()), digest(centroids[k].tolist())) for k, n in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return members.join(F.broadcast(facts), "cluster").select(*columns)


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters all ``embeddings``."""
    return clustered_vectors(read_table(spark, source_dir, "embeddings"))
