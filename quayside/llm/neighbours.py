"""Nearest neighbours by collision counting: vectors that lie close to a query in enough random projections.

Each shard of vectors is projected on random lines, and every line keeps its vectors in sorted order. A
query opens a window around its own place on each line. The windows widen together, as if the vectors had
been hashed again with coarser buckets; each step only reads what the windows gained. A vector that has
been inside enough of them is compared with the query in full.

The search of a shard ends once the windows belong to a radius that holds the wanted number of verified
vectors. A vector within the radius has by then been counted often enough with the probability that the
thresholds are derived from. Nothing caps the number of vectors compared: if need be, the windows grow until
they hold the whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize

LINES = 64
#: Half a window for radius 1; two vectors at that distance meet on a line with probability 0.68.
REACH = 1.0
WIDEN = 1.4
SEED = 7
SHARD_VECTORS, BLOCK_QUERIES = 16_384, 1024
PACKED = "size int, ids binary, vectors binary"


def collisions_needed(lines: int = LINES, found: float = 0.98) -> int:
    """The largest count that a vector at the radius still reaches with probability ``found``."""
    meets = 2 * NormalDist().cdf(REACH) - 1
    sure, at_least = 1.0, 0
    for count in range(lines + 1):
        # ``sure`` is the probability of ``count`` or more.
        if sure < found:
            break
        at_least = count
        sure -= _binomial(lines, count, meets)
    return at_least


def _binomial(n: int, k: int, p: float) -> float:
    ways = 1.0
    for j in range(k):
        ways *= (n - j) / (j + 1)
    return ways * p**k * (1 - p) ** (n - k)


class Shard:
    """Some vectors with their places on the random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.squares = (self.vectors**2).sum(axis=1)

    @cached_property
    def lines(self) -> np.ndarray:
        """Random directions, the same for every shard and task."""
        return np.random.default_rng(SEED).standard_normal((LINES, self.vectors.shape[1]))

    @cached_property
    def placed(self) -> tuple[np.ndarray, np.ndarray]:
        """By line: rows in the order of their places, and the places."""
        places = self.lines @ self.vectors.T
        order = np.argsort(places, axis=1)
        return order.astype(np.int32), np.take_along_axis(places, order, axis=1)

    def nearest(self, query_id: int, query: np.ndarray, k: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, other than the query's own."""
        order, places = self.placed
        query = query.astype(np.float64)
        centres = self.lines @ query
        middle = np.array([np.searchsorted(p, c) for p, c in zip(places, centres, strict=True)])
        low, high = middle, middle
        counts = np.zeros(len(self.ids), dtype=np.int32)
        # Squared distances by way of the scalar product: fast, and exact enough to choose from.
        square = np.full(len(self.ids), np.inf)
        own = self.ids == query_id
        wanted = min(k, len(self.ids) - int(own.sum()))
        radius = self._first_radius(centres, middle, k)
        while wanted:
            edges = [np.searchsorted(p, (c - radius * REACH, c + radius * REACH)) for p, c in zip(places, centres, strict=True)]
            new_low, new_high = np.minimum(low, [e[0] for e in edges]), np.maximum(high, [e[1] for e in edges])
            gained = [o[a:b] for o, a, b in zip(order, new_low, low, strict=True)]
            gained += [o[a:b] for o, a, b in zip(order, high, new_high, strict=True)]
            counts += np.bincount(np.concatenate(gained), minlength=len(counts)).astype(np.int32)
            low, high = new_low, new_high
            rows = np.flatnonzero((counts >= needed) & np.isinf(square) & ~own)
            square[rows] = self.squares[rows] + query @ query - 2 * (self.vectors[rows] @ query)
            if np.count_nonzero(square <= radius**2) >= wanted or (high - low).min() == len(counts):
                break
            radius *= WIDEN
        if not wanted:
            return self.ids[:0], square[:0]
        slack = 1e-9 * (query @ query + self.squares.max())
        rows = np.flatnonzero(square <= np.partition(square, wanted - 1)[wanted - 1] + slack)
        distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[rows], distance))[:k]
        return self.ids[rows[best]], distance[best]

    def _first_radius(self, centres: np.ndarray, middle: np.ndarray, k: int) -> float:
        """A radius at which the windows hold about a tenth of the shard."""
        places = self.placed[1]
        at = np.clip(middle + max(k, places.shape[1] // 20), 0, places.shape[1] - 1)
        gaps = np.abs(np.take_along_axis(places, at[:, None], axis=1)[:, 0] - centres)
        return max(float(np.median(gaps)), 1e-12 * (1 + float(np.abs(places).max())))


def pack_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """``id`` and ``vector`` packed into rows of up to ``rows`` vectors of one size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            ids, values = batch["id"].to_numpy(), batch["vector"]
            sizes = values.value_lengths().to_numpy()
            flat, begins = values.flatten().to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                part = ids[own], flat[begins[own][:, None] + np.arange(size)]
                part = [np.concatenate(x) for x in zip(held[size], part, strict=True)] if size in held else part
                while len(part[0]) >= rows:
                    yield packed(size, *(x[:rows] for x in part))
                    part = [x[rows:] for x in part]
                held[size] = part
        for size, part in held.items():
            if len(part[0]):
                yield packed(size, *part)

    def packed(size: int, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        columns = {"size": pa.array([size], pa.int32()), "ids": [ids.astype("<i8").tobytes()]}
        return pa.record_batch(columns | {"vectors": [values.astype("<f4").tobytes()]})

    return vectors.mapInArrow(pack, PACKED)


def _unpacked(size: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, dtype="<i8"), np.frombuffer(vectors, dtype="<f4").reshape(-1, size)


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, queries: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors by Euclidean distance, for each row that meets the condition ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``, which is exact; ties go to the smaller id. A
    true neighbour is missed now and then, with a probability of about 2% at most.

    ``vector_col`` holds arrays of floats. Rows with a NULL id, and vectors that are NULL, empty, zero or hold a
    NULL or non-finite component take no part, neither as query nor as neighbour. Of rows that share an id, the one whose
    vector sorts first counts. Vectors of different sizes are never neighbours. An empty table gives an empty result.
    """
    vector = F.col(vector_col).cast("array<float>").alias("vector")
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector, F.expr(queries).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    vectors = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    vectors = materialize(vectors, "vectors")
    shards = materialize(pack_vectors(vectors.select("id", "vector"), SHARD_VECTORS), "vector-shards")
    blocks = materialize(pack_vectors(vectors.where("asks").select("id", "vector"), BLOCK_QUERIES), "query-blocks")
    # Every block of queries meets every shard. Both are packed, so these are few rows.
    shards = shards.repartition(max(1, shards.count())).toDF("size", "ids", "vectors")
    met = shards.crossJoin(blocks.toDF("query_size", "query_ids", "queries")).where(F.col("size") - F.col("query_size") == 0)
    found = met.mapInArrow(_search(k), "query_id long, id long, distance double")
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance"
    )


def _search(k: int):
    needed = collisions_needed()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["size"], row["ids"]) != name:
                    name = row["size"], row["ids"]
                    shard = Shard(*_unpacked(row["size"], row["ids"], row["vectors"]))
                for query_id, query in zip(*_unpacked(row["query_size"], row["query_ids"], row["queries"]), strict=True):
                    ids, distances = shard.nearest(query_id, query, k, needed)
                    yield pa.record_batch({"query_id": np.full(len(ids), query_id), "id": ids, "distance": distances})

    return search
