"""Vector search, clustering and ranked search against plain versions. Vectors and texts
are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import ranked_search, similar_vectors, vector_clusters


@pytest.fixture(scope="module")
def embeddings():
    """Vectors in loose groups, copies, and rows that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.1, 64)).tolist()) for i in range(700)]
    rows += [(700 + i, rows[100][1]) for i in range(40)]
    odd = [None, [], [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [0.5] * 63 + [math.inf]]
    return rows + [(800 + i, v) for i, v in enumerate(odd)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1.0) for i, v in rows],
                                 "vec_id long, embedding array<double>, vector string, score double").repartition(3)


def usable(rows, scale):
    return {i: np.floor(np.array(v) * scale).astype(int) for i, v in rows
            if v is not None and None not in v and all(map(math.isfinite, v))}


def test_top_products_match_a_full_comparison(spark, embeddings):
    whole = usable(embeddings + [(900, [0.2] * 70)], 256)
    found = similar_vectors.top_products(frame(spark, embeddings + [(900, [0.2] * 70)]), F.col("vec_id") % 50 == 0, block=7)
    expected = set()
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(sum(a * b for a, b in zip(whole[query].tolist(), v.tolist()))), i)
                        for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in found.collect()} == expected


def test_top_products_of_few_or_no_vectors(spark):
    assert similar_vectors.top_products(frame(spark, []), F.col("vec_id") % 50 == 0).isEmpty()
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-1.0]), (None, [9.0])]
    found = similar_vectors.top_products(frame(spark, rows), F.col("vec_id") % 50 == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, -(256**2))]


def test_segment_statistics_bound_products_and_rule_vectors_out():
    rng = np.random.default_rng(1)
    rows = np.repeat(rng.normal(0, 90, (300, 4)), 16, axis=1).round() + rng.integers(-3, 4, (300, 64))
    exact = rows @ rows.T
    for width in (16, 4):
        statistics = similar_vectors.segment_statistics(rows, width)
        assert (statistics @ statistics.T >= exact - 1e-6).all()
    coarse = [similar_vectors.segment_statistics(rows, width) for width in (16, 4)]
    least = np.sort(exact[:1], axis=1)[:, -5]
    alive = similar_vectors.may_exceed([c[:1] for c in coarse], coarse, least)
    assert set(np.flatnonzero(exact[0] >= least[0])) <= set(alive) and len(alive) < 30


def plain_clusters(whole: dict[int, np.ndarray], k: int, rounds: int):
    ids = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [whole[i].tolist() for i in ids[:k]]
    nearest = lambda v: min((sum((int(a) - b)**2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        of = {i: nearest(v)[1] for i, v in whole.items()}
        for j in range(k):
            if own := [whole[i] for i in whole if of[i] == j]:
                centroids[j] = [int(sum(column)) // len(own) for column in zip(*own)]
    return {i: nearest(v) for i, v in whole.items()}, centroids


def test_clusters_match_plain_rounds(spark, embeddings, scratch):
    frame(spark, embeddings + [(901, [0.5] * 65)]).write.parquet(f"{scratch}/embeddings.parquet")
    whole = {i: v for i, v in usable(embeddings, 1024).items() if len(v) == 64}
    expected, centroids = plain_clusters(whole, 8, 10)
    inertia = Counter()
    for distance, cluster in expected.values():
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = vector_clusters.embedding_clusters(spark, scratch).collect()
    assert {tuple(row) for row in found} == {
        (i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, (d, j) in expected.items()}


def test_clusters_of_few_or_no_vectors(spark, scratch):
    frame(spark, [(1, None)]).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert vector_clusters.embedding_clusters(spark, f"{scratch}/none").isEmpty()
    frame(spark, [(1, [0.0] * 64), (1, [0.0] * 64), (2, [1.0] * 64)]).write.parquet(f"{scratch}/few/embeddings.parquet")
    found = vector_clusters.embedding_clusters(spark, f"{scratch}/few").collect()
    assert sorted(row.vec_id for row in found) == [1, 1, 2] and {row.distance for row in found} == {0}


def test_bounds_loosen_by_less_than_the_whole_move_and_stay_true():
    rng = np.random.default_rng(2)
    old = rng.normal(0, 100, (8, 64))
    new = old + rng.normal(0, 3, (8, 64))
    rows = old[rng.integers(0, 8, 4000)] + rng.normal(0, 2, (4000, 64))
    before = np.sqrt(((rows[:, None] - old)**2).sum(2))
    after = np.sqrt(((rows[:, None] - new)**2).sum(2))
    cluster = before.argmin(1)
    radius = np.array([before[cluster == j, j].max() for j in range(8)])
    loosened = vector_clusters.loosening(old, new, radius)
    nearer = before - after
    nearer[np.arange(len(rows)), cluster] = 0
    assert (nearer.max(1) <= loosened[cluster]).all()
    moves = np.sqrt(((new - old)**2).sum(1))
    assert (loosened < 0.8 * moves.min()).all()


def test_most_vectors_keep_their_cluster_without_a_full_comparison():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-500, 500, (8, 64))
    rows = centroids[rng.integers(0, 8, 2000)] + rng.integers(-50, 50, (2000, 64))
    cluster, upper, lower = vector_clusters.assign(rows, centroids)
    moved = centroids + rng.integers(-5, 6, (8, 64))
    radius = np.array([upper[cluster == j].max() for j in range(8)])
    upper += np.sqrt(((moved - centroids)**2).sum(1))[cluster] + 1e-6
    lower -= vector_clusters.loosening(centroids, moved, radius)[cluster]
    compared = vector_clusters.reassign(rows, cluster, upper, lower, moved)
    assert len(compared) < 20 and (cluster == vector_clusters.assign(rows, moved)[0]).all()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranks(docs: dict[int, str | None], items: dict[int, str], top: int):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = {i: Counter(TERM.findall((t or "").translate(lower))) for i, t in docs.items()}
    count, length = sum(map(bool, terms.values())), sum(t.total() for t in terms.values())
    out = set()
    for item, text in items.items():
        scores = Counter()
        for term in set(TERM.findall(text.translate(lower))):
            w = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in t for t in terms.values()) + 1)))
            for i, t in terms.items():
                if tf := t[term]:
                    m = 100 - 90 + 90 * t.total() * count // length
                    scores[i] += w * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked[:top], 1)}
    return out


def test_ranked_documents_match_a_plain_count(spark):
    rng = random.Random(4)
    pool = [f"{a}{b}" for a in ("ka", "lo", "mé", "字", "Ru", "ti9", "ße") for b in ("", "na", "so", "vi", "x" * 30)]
    text = lambda n: "".join(rng.choices(pool, [1 / (i + 1) for i in range(len(pool))])[0] + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = {i: text(rng.randint(1, 60)) for i in range(300)}
    docs |= {300: None, 301: "", 302: " .,", 303: "ka " * 50_000} | {310 + i: docs[7] for i in range(30)}
    items = {i: text(rng.randint(1, 40)) for i in range(12)} | {20: " ".join(f"w{i}" for i in range(150)) + " " + docs[9], 21: "!", 22: "unseen"}
    rows = [(i, t, "x", 5) for i, t in docs.items()]
    found = ranked_search.rank_documents(
        spark.createDataFrame(rows, "doc_id long, text string, item_id string, length int").repartition(3),
        spark.createDataFrame([*items.items(), (5, items[5]), (30, None)], "item_id long, text string"), block_bytes=500)
    assert {tuple(row) for row in found.collect()} == plain_ranks(docs, items, 10)


def test_ranked_documents_without_documents_or_items(spark):
    docs = spark.createDataFrame([(None, "ka lo"), (1, "ka")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "ka")], "item_id long, text string")
    assert [tuple(row)[:3] for row in ranked_search.rank_documents(docs, items).collect()] == [(None, 1, 1)]
    assert ranked_search.rank_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.rank_documents(docs, items.limit(0)).isEmpty()
