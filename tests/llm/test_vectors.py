"""Embedding operators against plain numpy on small vectors, odd rows included."""

import hashlib
import math

import numpy as np
import pytest

from forkline.llm import clustering, vector_search, whitening
from forkline.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def embeddings():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 64))
    rows = (centres[rng.integers(0, 6, 700)] + rng.normal(size=(700, 64)) * 0.4) / 8
    rows[100:330] = rows[100]  # one vector holds a third of the rows
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def folder(spark, embeddings, tmp_path_factory):
    path = tmp_path_factory.mktemp("vectors")
    rows = [(i, v.tolist(), 1, "clash") for i, v in enumerate(embeddings)]
    one = [0.5] * 63
    rows += [(1000, None, 1, ""), (1001, [*one, None], 1, ""), (1002, [*one, math.nan], None, ""), (1003, [*one, -math.inf], 1, "")]
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(path / "embeddings.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("no-vectors")
    spark.createDataFrame([(1, None, 1, "")], SCHEMA).write.parquet(str(path / "embeddings.parquet"))
    return str(path)


def whole(vectors, scale):
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def test_only_finite_vectors_become_integers(spark):
    rows = [(1, [0.5, -0.001], 1, ""), (2, [], 1, ""), (3, None, 1, ""), (4, [None], 1, ""), (None, [1.0], 1, "")]
    found = integer_vectors(spark.createDataFrame(rows, SCHEMA), 10, 5).collect()
    assert {r["vec_id"]: r["vector"] for r in found} == {1: [10, 4], 2: [], None: [15]}


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(300, 12)) * [0, 1, 1, 5, 5, 9, 20, 20, 20, 80, 300, 900]) + 100_000
    rows[50:90] = rows[50]
    parts = []
    for part in (rows[:1], rows[1:120], rows[120:]):
        own = whitening.Spectrum(0, np.zeros(12), np.zeros(12), np.eye(12))
        for row in part:
            own.add(row)
        parts.append(own)
    for other in parts[1:]:
        parts[0].merge(other)
    scatter = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
    found = parts[0].basis @ np.diag(parts[0].values) @ parts[0].basis.T
    assert parts[0].n == 300 and np.abs(found - scatter).max() < 1e-11 * np.trace(scatter)
    assert np.abs(parts[0].basis.T @ parts[0].basis - np.eye(12)).max() < 1e-12


def test_whitening(spark, folder, embeddings):
    found = whitening.embedding_whitening(spark, folder).toPandas()
    x = whole(embeddings, 1024) + 100_000
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    values, vectors = values[::-1], vectors[:, ::-1][:, :8]
    vectors = vectors / np.sqrt(values[:8])
    scores = found.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert len(found) == 8 * len(x)
    assert np.abs(np.abs(scores) - np.abs(away @ vectors)).max() < 1e-9
    first = found[found["component"] == 1].sort_values("vec_id")
    assert (first["deviation"].to_numpy() == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values[:8] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_whitening_of_vectors_that_vary_along_one_line(spark, tmp_path):
    rows = [(i, [float(i % 3), 1.0, 2.0 * (i % 3)], 0, "") for i in range(9)] + [(9, [1.0], 0, "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.embedding_whitening(spark, str(tmp_path)).collect()
    assert len(found) == 27 and {r["component"] for r in found if r["whitened"] is None} == {2, 3}
    assert all(abs(r["explained"] - (r["component"] == 1)) < 1e-9 for r in found)


def test_neighbours(spark, folder, embeddings, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS", 40)
    x = whole(embeddings, 64)
    found = {}
    for r in sorted(vector_search.embedding_neighbours(spark, folder, k=20).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, len(x), 20))
    for query, rows in found.items():
        scores = x @ x[query]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:20]
        assert rows == [(n + 1, i, scores[i]) for n, i in enumerate(best)]


def test_neighbours_of_few_and_uneven_vectors(spark):
    rows = [(0, [3, 1]), (1, [2]), (2, []), (2, []), (None, [9, 9]), (20, [-1, 5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_products(df, df.where("vec_id % 20 = 0"), 9).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == {
        (0, 1, 1, 6), (0, 2, 20, 2), (0, 3, 2, 0), (0, 4, 2, 0), (20, 1, 0, 2), (20, 2, 2, 0), (20, 3, 2, 0), (20, 4, 1, -2)}
    assert vector_search.top_products(df.limit(0), df, 3).count() == 0 == vector_search.top_products(df, df.limit(0), 3).count()


def lloyd(x, centroids, rounds):
    for left in range(rounds, -1, -1):
        far = ((x[:, None, :] - centroids) ** 2).sum(axis=2)
        own = far.argmin(axis=1)
        if left:
            centroids = np.array([x[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return own, far.min(axis=1), centroids


def test_clusters(spark, folder, embeddings):
    x = whole(embeddings, 256)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    own, distance, centroids = lloyd(x, x[order[:40]], 5)
    found = clustering.embedding_clusters(spark, folder).toPandas().sort_values("vec_id")
    assert found["vec_id"].tolist() == list(range(len(x)))
    assert (found["cluster"].to_numpy() == own).all() and (found["distance"].to_numpy() == distance).all()
    assert set(found["inertia"]) == {distance.sum()}
    assert (found["cluster_inertia"].to_numpy() == np.bincount(own, distance)[own]).all()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert found["centroid_sha256"].tolist() == [names[k] for k in own]


def test_bounds_spare_scans_and_never_fail():
    rng = np.random.default_rng(8)
    before = rng.normal(size=(9, 5)) * 100
    after = before + rng.normal(size=(9, 5)) * rng.choice([0, 3, 40], size=(9, 1))
    radius = np.linspace(0, 90, 9)
    loosen, full = clustering.drift(before, after, radius), np.linalg.norm(after - before, axis=1)
    for i in range(9):
        inside = rng.normal(size=(4000, 5))
        inside *= (radius[i] * rng.choice([1, 0.9], 4000) / np.linalg.norm(inside, axis=1))[:, None]
        gain = np.linalg.norm(before[i] + inside - before[:, None], axis=2) - np.linalg.norm(before[i] + inside - after[:, None], axis=2)
        assert np.delete(gain, i, axis=0).max() <= loosen[i] + 1e-9 <= np.delete(full, i).max() + 1e-8
    assert loosen.mean() < 0.95 * full.max()


def test_later_rounds_skip_most_vectors(spark, embeddings):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(whole(embeddings, 256).tolist())], "vec_id long, vector array<long>")
    state, _centroids = clustering.cluster_vectors(df, whole(embeddings, 256)[[0, 1, 2, 3, 4, 5]], 8)
    assert state.where("scanned").count() < len(embeddings) / 2


def test_tables_without_usable_vectors(spark, empty):
    for query in (whitening.embedding_whitening, vector_search.embedding_neighbours, clustering.embedding_clusters):
        assert query(spark, empty).count() == 0
