"""Nearest neighbours against a comparison with every vector."""

import numpy as np
import pytest

from quayside.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, distance int"


def plain_neighbours(rows, asks, k):
    """Per query the sorted (distance, id) of its ``k`` nearest; rows are (id, vector)."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for own, query in zip(ids, vectors, strict=True):
        if asks(own):
            distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
            out[int(own)] = [(float(distance[j]), int(ids[j])) for j in np.lexsort((ids, distance)) if ids[j] != own][:k]
    return out


def found_by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["distance"], r["id"]))
        assert len(out[r["query_id"]]) == r["rank"]
    return out


@pytest.mark.parametrize("shard_vectors", [neighbours.SHARD_VECTORS, 300])
def test_recall_and_distances(spark, root, monkeypatch, shard_vectors):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard_vectors)
    df = spark.read.parquet(f"{root}/sf0.1/embeddings.parquet")
    found = found_by_query(neighbours.nearest_neighbours(df, "vec_id", "embedding", "vec_id % 100 = 0"))
    true = plain_neighbours([(r["vec_id"], r["embedding"]) for r in df.collect()], lambda i: i % 100 == 0, 10)
    assert found.keys() == true.keys()
    hits = sum(len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true)
    assert hits >= 0.95 * sum(map(len, true.values()))
    for q, nearest in found.items():
        exact = dict((i, d) for d, i in true[q])
        assert all(d == pytest.approx(exact[i], rel=1e-12) for d, i in nearest if i in exact)


def test_copies_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    sound = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [2.0, 1.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [1e-20, 3.0])]
    odd = [(6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (11, []), (None, [1.0, 0.0])]
    others = [(12, [1.0, 2.0, 3.0]), (13, [1.0, 2.0, 2.0]), (14, [5.0]), (0, [1.0, 0.0]), (0, [9.0, 9.0])]
    rows = [(i, v, 0) for i, v in sound + odd + others]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = found_by_query(neighbours.nearest_neighbours(df, "vec_id", "embedding", "true", k=3))
    true = plain_neighbours(sound, lambda i: True, 3) | plain_neighbours(others[:2], lambda i: True, 3)
    assert found == {q: [(pytest.approx(d), i) for d, i in near] for q, near in true.items()}


def test_no_vectors_no_neighbours(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(empty, "vec_id", "embedding", "true").collect() == []
