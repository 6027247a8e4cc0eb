"""Clustering, near-duplicates and whitening of vectors against plain versions.

All vectors here are made up for the tests.
"""

from __future__ import annotations

from fractions import Fraction
from hashlib import sha256
from math import floor

import numpy as np
import pytest

from sockledger.llm.centroid_clusters import cluster
from sockledger.llm.projection_forest import near_duplicate_vectors
from sockledger.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, cluster string, key string, vector string"
ODD = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]


def frame(spark, rows):
    return spark.createDataFrame([(i, None if row is None else [x if x is None else float(x) for x in row], "clash", "clash", None)
                                  for i, row in rows], VECTORS)


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> tuple[dict, list]:
    """Number and squared distance by id, in Python's whole numbers."""
    whole = [(i, [floor(Fraction(x) * 1024) for x in row]) for i, row in rows]
    centres = [row for _, row in sorted(whole, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    away = lambda row: min((sum((a - b) ** 2 for a, b in zip(row, c)), at) for at, c in enumerate(centres))
    for _ in range(rounds):
        own = [[row for _, row in whole if away(row)[1] == at] for at in range(clusters)]
        centres = [[sum(x) // len(rows) for x in zip(*rows)] if rows else old for rows, old in zip(own, centres)]
    return {(i, *away(row)[::-1]) for i, row in whole}, centres


def cases() -> dict[str, list]:
    rng = np.random.default_rng(5)
    spread = rng.standard_normal((300, 8))
    return {"spread": spread, "ties": np.repeat(rng.integers(0, 2, (60, 8)) / 1024, 3, axis=0),
            "same": np.ones((20, 8)), "huge": np.vstack([spread[:40], spread[:9] * 1e39, spread[:3] * 1e306]), "one": spread[:1]}


@pytest.mark.parametrize("case", ["spread", "ties", "same", "huge", "one"])
def test_clusters_match_plain_version(spark, case):
    rows = list(enumerate(cases()[case].tolist()))
    rows += rows[:2]  # repeated rows
    expected, centres = plain_clusters(rows, min(8, len(rows)), 3)
    found = cluster(frame(spark, rows + [(100 + i, row) for i, row in enumerate([*ODD, [1.0] * 9])]), length=8, rounds=3).collect()
    held = lambda x: min(x, 2**63 - 1)
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found} == {(i, at, held(d)) for i, at, d in expected}
    assert len(found) == len(rows)
    by_id = {i: d for i, _, d in expected}
    assert {r["inertia"] for r in found} == {held(sum(held(by_id[i]) for i, _ in rows))}
    for r in found:
        assert r["centroid_sha256"] == sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
        assert r["cluster_inertia"] == held(sum(held(by_id[s["vec_id"]]) for s in found if s["cluster"] == r["cluster"]))


def near_rows() -> list[tuple]:
    """Random vectors, groups of near copies, one of them large, exact copies and multiples."""
    rng = np.random.default_rng(7)
    rows = list(rng.standard_normal((400, 16)))
    for size, noise in ((300, 0.05), (20, 0.05), (20, 0.12), (3, 0.05)):
        rows += list(rng.standard_normal(16) + noise * rng.standard_normal((size, 16)))
    rows += [rows[0], rows[0], rows[1] * 1e300, rows[1] * 1e-200, rows[500]]
    order = rng.permutation(len(rows))
    return [(int(i), rows[at].tolist()) for i, at in enumerate(order)]


@pytest.mark.parametrize("leaf", [64, 2048])
def test_near_duplicates_match_brute_force(spark, leaf):
    rows = near_rows()
    matrix = np.array([row for _, row in rows])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= 0.95
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(near, root[None, :], len(rows)).min(axis=1)
    odd = [(1000 + i, row) for i, row in enumerate([*ODD, [0.0] * 16, [1.0] * 3])]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(frame(spark, rows + odd), leaf=leaf).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    links = near.sum(axis=1) - 1
    assert all(found[i]["n_links"] <= links[i] for i in range(len(rows)))
    assert sum(found[i]["n_links"] for i in range(len(rows))) >= (1 if leaf > len(rows) else 0.98) * links.sum()
    assert sum(found[i]["component_id"] == root[i] for i in range(len(rows))) >= (1 if leaf > len(rows) else 0.98) * len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    rows = frame(spark, [(1, [1, 0]), (1, [1, 0]), (1, [0, 1]), (2, [0, 1]), (None, [0, 1]), (3, [1, 1])])
    found = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in near_duplicate_vectors(rows).collect())
    assert found == [(0, 0, 0, True), (1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


@pytest.mark.parametrize("case", ["spread", "ties", "huge"])
def test_whitening_matches_plain_version(spark, case):
    rows = list(enumerate(cases()[case].tolist()))
    found = whiten(frame(spark, rows + [(1000 + i, row) for i, row in enumerate([*ODD, [1.0] * 9])]), components=5).orderBy("vec_id", "component").collect()
    assert [(r["vec_id"], r["component"]) for r in found] == [(i, c) for i, _ in rows for c in range(1, 6)]
    assert {r["n"] for r in found} == {len(rows)} and found[0]["identity_error"] < 1e-4
    whole = [[floor(Fraction(x) * 1024) + 100_000 for x in row] for _, row in rows]
    n, sums = len(whole), [sum(x) for x in zip(*whole)]
    deviations = [sum((n * x - s) ** 2 for x, s in zip(row, sums)) for row in whole]
    assert all(r["deviation"] == (d if d < 10**38 else None) for r, d in zip(found[::5], deviations))
    if case == "huge":
        return
    matrix = np.array(whole, float)
    values, directions = np.linalg.eigh(np.cov(matrix.T, bias=True))
    plain = (matrix - matrix.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(plain), np.abs(np.array([r["whitened"] for r in found]).reshape(-1, 5)), atol=1e-6)
    assert np.allclose([r["explained"] for r in found[:5]], values[::-1][:5] / values.sum())


def test_whitening_where_vectors_do_not_differ(spark):
    for rows in (cases()["same"], cases()["one"]):
        found = whiten(frame(spark, enumerate(rows.tolist()))).collect()
        assert len(found) == 8 * len(rows) and {(r["whitened"], r["explained"], r["identity_error"], r["deviation"]) for r in found} == {(0, 0, 0, 0)}


def test_groups_of_an_empty_table(spark):
    none = frame(spark, [])
    assert cluster(none).count() == near_duplicate_vectors(none).count() == whiten(none).count() == 0
    assert cluster(frame(spark, [(1, None)])).count() == whiten(frame(spark, [(1, None), (2, [])])).count() == 0
