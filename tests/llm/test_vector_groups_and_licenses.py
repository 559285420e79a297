"""Vector clusters and codes against plain versions, and licenses in small texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialmetrics.llm import license_scan, vector_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, cluster string, code int"


def _far(x, c):
    return ((x[:, None, :] - c[None]) ** 2).sum(axis=2)


def _moved(x, near, c):
    return np.stack([x[near == j].sum(axis=0) // (near == j).sum() if (near == j).any() else c[j] for j in range(len(c))])


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with ties, repeated rows and rows that take no part."""
    draw = np.random.default_rng(5)
    good = [(i, [float(v) for v in draw.integers(-6, 6, 8) / 4], "x", i % 3) for i in range(300)]
    good += good[:7]
    odd = [(900, None, "x", 1), (901, [1.0] * 7, "x", 1), (902, [None] + [1.0] * 7, "x", 1)]
    odd += [(903, [float("nan")] + [0.0] * 7, "x", 1), (904, [float("inf")] + [0.0] * 7, None, None), (905, [], "x", 1)]
    return good, spark.createDataFrame(good + odd, SCHEMA).repartition(5)


def test_clusters_equal_plain_rounds(spark, vectors):
    import hashlib

    good, table = vectors
    found, centroids = vector_clusters.cluster_vectors(table, 5, 4, width=8, scale=4)
    x = np.floor(np.array([r[1] for r in good]) * 4).astype(int)
    ranked = sorted(range(len(good)), key=lambda i: (hashlib.sha256(f"3:{good[i][0]}".encode()).hexdigest(), x[i].tolist()))
    c = x[ranked[:5]]
    for _ in range(4):
        c = _moved(x, _far(x, c).argmin(axis=1), c)
    near, least = _far(x, c).argmin(axis=1), _far(x, c).min(axis=1)
    assert centroids.tolist() == c.tolist()
    rows = found.select("vec_id", "code", "cluster.*").collect()  # the column that was called cluster is replaced
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == sorted((g[0], a, d) for g, a, d in zip(good, near, least))
    assert {r.inertia for r in rows} == {least.sum()}
    assert {r.cluster: r.cluster_inertia for r in rows} == {j: least[near == j].sum() for j in set(near)}


@pytest.mark.parametrize("entries", [1, 3, 40])
def test_codes_equal_full_rescans(spark, vectors, entries):
    good, table = vectors
    found, books = vector_codes.compress_vectors(table, 2, entries, 5, width=8, scale=4)
    x = np.floor(np.array([r[1] for r in good]) * 4).astype(int)
    first = sorted(range(len(good)), key=lambda i: (good[i][0], x[i].tolist()))[:entries]
    codes, errors = [], 0
    for p in range(2):
        part = x[:, 4 * p : 4 * p + 4]
        c = part[first]
        for _ in range(5):
            c = _moved(part, _far(part, c).argmin(axis=1), c)
        assert books[p].tolist() == c.tolist()
        codes.append(_far(part, c).argmin(axis=1))
        errors = errors + _far(part, c).min(axis=1)
    want = sorted((g[0], f"{a:02x}{b:02x}", e) for g, a, b, e in zip(good, *codes, errors))
    assert sorted((r.vec_id, r.code, r.error) for r in found.select("vec_id", "code.*").collect()) == want


def test_large_components_stay_exact(spark):
    rows = [(i, [float(100_000 + 7 * i), float(-i)], None, None) for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMA)
    found, _ = vector_codes.compress_vectors(table, 1, 2, 0, width=2, scale=1024)
    x = np.array([r[1] for r in rows]).astype(int) * 1024
    want = _far(x, x[:2]).min(axis=1).tolist()
    assert [r.error for r in found.orderBy("vec_id").select("code.error").collect()] == want


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert vector_clusters.cluster_vectors(empty)[0].select("vec_id", "cluster.*").collect() == []
    assert vector_codes.compress_vectors(empty)[0].select("vec_id", "code.*").collect() == []


def _plain(text):
    """Word count, places and labels of the phrases in one text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted(
        (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )
    ends = (places[0][0], places[-1][0]) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted({p[1] for p in places}))


def test_named_licenses_equal_plain_search(spark):
    draw = random.Random(2)
    parts = ["MIT", "License", "license", "cc", "BY", "apache", "GNU", "general", "Public", "é", "x1", "\n", "-", "_"]
    texts = [None, "", "   ", "mit\x00license", "MIT-License", "MITlicense", "ÀMIT license"]
    texts += [draw.choice([" ", "/", ""]).join(draw.choices(parts, k=draw.randrange(40))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = license_scan.find_licenses(docs.repartition(3)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [_plain(t) for t in texts]


def test_quoted_passages(spark):
    passages = license_scan.known_passages()
    grant = next(p for label, p in passages if label == "isc")
    edited = grant.replace("any purpose", "any good purpose").replace("hereby ", "")
    version = next(p for label, p in passages if label == "gpl-3.0" and p.startswith("This program"))
    texts = {
        1: f"before {grant} after", 2: edited, 3: " ".join(grant.split()[:12]), 4: f"{'word ' * 3000}{version}", 5: None,
        6: "We use and copy the software for any purpose, with a fee.", 7: f"{grant}\n\n{version}",
    }
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (1, texts[2])], "doc_id long, text string")
    found = {}
    for r in license_scan.find_licenses(docs).collect():
        found.setdefault(r.doc_id, []).append(r)
        assert 0 <= r.score <= 1
    assert {k: [r.labels for r in v] for k, v in found.items()} == {
        1: ["isc"] * 3, 2: ["isc"], 3: [""], 4: ["gpl,gpl-3.0"], 5: [""], 6: [""], 7: ["gpl,gpl-3.0,isc"],
    }
    assert found[2][0].score < 1 and found[3][0].score == 0 and found[4][0].score == 1


def test_every_passage_is_found_as_itself(spark):
    passages = license_scan.known_passages()
    docs = spark.createDataFrame([(i, p) for i, (_, p) in enumerate(passages)], "doc_id int, text string")
    found = {r.doc_id: set(r.labels.split(",")) for r in license_scan.find_licenses(docs).collect()}
    for i, (label, _) in enumerate(passages):
        assert label in found[i] and found[i] - set(license_scan.PHRASES.values()) <= {label}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").where(F.lit(True))
    assert license_scan.find_licenses(docs).collect() == []
