"""Vector searches, URL rules and WARC records against plain versions.

All vectors, URLs and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import time
from fractions import Fraction
from glob import glob
from math import floor

import numpy as np
import pytest

from sockledger.llm.length_buckets import top_products
from sockledger.llm.one_bit_codes import nearest_by_codes
from sockledger.llm.queries import URL_RULES, url_verdicts
from sockledger.llm.url_filters import URL_VERDICTS_SQL, judge_urls, rule_table
from sockledger.llm.warc import derive, plain_text, warc_derivatives, write_records
from tests.oracle import assert_same

VECTORS = "vec_id long, embedding array<double>, rank string"


def vectors(kind: str) -> list[tuple]:
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((700, 16)) * (rng.lognormal(0, 1, (700, 1)) if kind == "lengths" else 1)
    if kind == "ties":
        rows[:300] = rows[0]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return [(i, row.tolist(), "clash") for i, row in enumerate(rows)] + [(1000 + 20 * i, row, None) for i, row in enumerate(odd)]


def plain_top(rows: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = (rows * rows[query]).sum(axis=1)
    others = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query]
    return [(int(i), scores[i]) for i in others[:k]]


@pytest.mark.parametrize("kind", ["plain", "lengths", "ties"])
def test_searches_match_brute_force(spark, kind):
    rows = spark.createDataFrame(vectors(kind), VECTORS)
    matrix = np.array([row for _, row, _ in vectors(kind)[:700]])
    exact = {}
    for r in top_products(rows, every=100, k=10).orderBy("query_id", "rank").collect():
        exact.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(matrix * 1024)
    assert {q: found for q, found in exact.items() if q < 700} == {q: plain_top(whole, q, 10) for q in range(0, 700, 100)}
    found = {}
    for r in nearest_by_codes(rows, every=20, k=20).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    expected = {q: dict(plain_top(matrix, q, 20)) for q in range(0, 700, 20)}
    assert found.keys() == expected.keys()
    assert sum(len(found[q].keys() & expected[q].keys()) for q in expected) >= 0.9 * 20 * len(expected)
    assert all(score == pytest.approx(matrix[q] @ matrix[i]) for q in found for i, score in found[q].items())


def test_searches_with_few_or_huge_vectors(spark):
    few = spark.createDataFrame([(0, [1e30, 2.0], ""), (1, [1e30, 1.0], ""), (2, [0.0, 0.0], "")], VECTORS)
    assert [(r["vec_id"], r["score"]) for r in top_products(few).collect()] == [(1, 2**63 - 1), (2, 0)]
    assert [r["vec_id"] for r in nearest_by_codes(few).collect()] == [1]
    none = spark.createDataFrame([], VECTORS)
    assert top_products(none).count() == nearest_by_codes(none).count() == 0


@pytest.mark.parametrize("size", [1e39, 1e150, 1e306])
def test_searches_with_components_of_any_finite_size(spark, size):
    matrix = np.random.default_rng(8).standard_normal((400, 16))
    matrix[::2] *= size / 8
    rows = spark.createDataFrame([(i, row.tolist(), "") for i, row in enumerate(matrix)], VECTORS)
    whole = [[floor(Fraction(x) * 1024) for x in row] for row in matrix]
    exact = {}
    for r in top_products(rows, every=100, k=10).orderBy("query_id", "rank").collect():
        exact.setdefault(r["query_id"], []).append(r["vec_id"])
    product = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    best = lambda q: sorted((i for i in range(400) if i != q), key=lambda i: (-product(q, i), i))
    assert exact == {q: best(q)[:10] for q in range(0, 400, 100)}
    if size < 1e100:  # larger products are infinite in double precision, and equal
        found = {}
        for r in nearest_by_codes(rows, every=20, k=20).collect():
            found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert sum(len(found[q] & {*best(q)[:20]}) for q in range(0, 400, 20)) >= 0.9 * 400


def test_pages_of_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for piece in ("<a ", "<a href", "<title>", "<div ", "<script>", "</", "<!--", "<a href='"):
        derive("<urn:uuid:1>", "http://a/", None, None, "HTTP/1.1 200 OK\r\n\r\n" + piece * (2_000_000 // len(piece)))
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_url_verdicts_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(url_verdicts(spark, path), path, URL_VERDICTS_SQL)


def test_nested_url_rules(spark):
    rules = rule_table(spark, [*URL_RULES, ("allow", "a.example.net", "/"), ("block", "b.a.example.net", "/x"), ("allow", "net", "/en/good")])
    expected = {
        "http://foo.net/": "block", "http://FOO.net": "allow", "https://example.net/en/1": "allow",
        "http://a.example.net/de": "allow", "http://b.a.example.net/xy?q": "block", "http://z.example.net/de": "block",
        "http://c.example.org/fr/": "allow", "http://net2/": "allow", "ftp://notexample.com/de/": "allow",
        "x://www.example.com/de/#a": "block", "no scheme": "allow", "": "allow", "http://example.netz/": "allow",
    }
    urls = spark.createDataFrame(list(enumerate([*expected, None, None])), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(urls, rules).collect()}
    assert found == dict(enumerate([*expected.values(), "allow", "allow"]))
    assert {r["verdict"] for r in judge_urls(urls, rule_table(spark, []), default="block").collect()} == {"block"}


def test_warc_records_refer_to_their_response(spark, scratch_dir):
    page = "<html><head><title>A &amp; B</title></head><body><p>One <b>two</b></p><script>var x='<p>';</script><!-- no --><a href='/x'>three</a></body></html>"
    http = "HTTP/1.1 200 OK\r\nServer: test\r\n\r\n" + page
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", "sha1:ABC", http), ("<urn:uuid:2>", None, None, None, None), (None,) * 5]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, http string")
    records = warc_derivatives(responses)
    found = {(r["refers_to"], r["warc_type"]): r for r in records.collect()}
    assert len(found) == 6 and len({r["record_id"] for r in found.values()}) == 6
    facts = found["<urn:uuid:1>", "metadata"]["block"]
    assert all(line in facts for line in ("source-header-server: test\r\n", "source-payload-digest: sha1:ABC\r\n", "title: A & B\r\n", "outlink: /x\r\n"))
    assert found["<urn:uuid:1>", "conversion"]["block"] == plain_text(page) == "One two\nthree"
    assert found["<urn:uuid:2>", "conversion"]["block"] == ""
    write_records(records, f"{scratch_dir}/warc")
    data = b"".join(gzip.open(name).read() for name in glob(f"{scratch_dir}/warc/*.gz"))
    seen = 0
    while data:  # read the files back by their own lengths
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(head.partition(b"Content-Length: ")[2].split()[0])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        data, seen = rest[length + 4:], seen + 1
    assert seen == 6
