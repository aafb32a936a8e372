"""Vector search and url verdicts against plain statements of their results."""

import random

import numpy as np
from pyspark.sql import functions as F

from faultline.llm import nearest, urls

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"))


def test_exact_top_k_with_ties(spark):
    rng = random.Random(3)
    vectors = {i: [float(rng.randint(-2, 2)) for _ in range(4)] for i in range(230)}
    rows = [*vectors.items(), (7, vectors[7]), (500, None), (501, [1.0, None, 0.0, 0.0]),
            (502, [float("nan")] * 4), (503, [float("inf")] * 4), (None, [1.0] * 4), (504, [])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = nearest.nearest(df, F.col("vec_id") % 20 == 0, F.col("v"), k=5)
    got = sorted(tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect())
    want = []
    for q in range(0, 230, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert got == want
    assert nearest.nearest(df.limit(0), F.col("vec_id") % 20 == 0, F.col("v")).count() == 0


def test_many_queries_are_scored_together(monkeypatch):
    """Clustered vectors in many cells: the best of all queries at once, with ties and repeated ids."""
    monkeypatch.setattr(nearest, "CELL", 32)
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-40, 40, (12, 8))[rng.integers(0, 12, 900)] + rng.integers(-2, 3, (900, 8))).astype("f4")
    ids = rng.permutation(np.arange(900) // 2 * 2)
    queries, query_ids = vectors[::9], ids[::9]
    pivots = nearest.choose_pivots(vectors[:200].astype(float), 6)
    query, found, scores = nearest.search(query_ids, queries, ids, vectors, pivots, 7)
    want = []
    for i, (own, q) in enumerate(zip(query_ids, queries)):
        all_scores = sorted((-int(v @ q), int(x)) for v, x in zip(vectors, ids) if x != own)
        want += [(i, x, -s) for s, x in all_scores[:7]]
    assert [*zip(query.tolist(), found.tolist(), scores.tolist())] == want


def test_url_parts_and_rules(spark):
    rows = [(1, "http://A.Example.com/en/1?x=/fr"), (2, "https://www.example.com/en/2#a"), (3, "x.com/en"),
            (4, None), (5, "http://notexample.com"), (6, "http://notexample.com/"), (7, "ftp://a.org?b://c/d"),
            (7, "ftp://a.org?b://c/d")]
    df = spark.createDataFrame(rows, "page_id long, url string")
    none = spark.createDataFrame([], "url string, good boolean")
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"])
                 for r in urls.judge_urls(df, none, RULES).collect())
    assert got == [
        (1, "a.example.com", "/en/1", "example.com/en/", "block"),
        (2, "www.example.com", "/en/2", "www.example.com/en/", "allow"),
        (3, "", "", None, "allow"), (4, "", "", None, "allow"),
        (5, "notexample.com", "", None, "allow"), (6, "notexample.com", "/", "com/", "allow"),
        (7, "a.org", "", None, "allow"), (7, "a.org", "", None, "allow")]
    assert urls.judge_urls(df.limit(0), none, RULES).count() == 0


def test_bad_templates_are_rejected(spark):
    pages = [(i, f"http://a.org/{'spam' if i % 2 else 'news'}/{i}") for i in range(400)]
    df = spark.createDataFrame(pages, "page_id long, url string")
    labelled = df.select("url", (F.col("page_id") % 2 == 0).alias("good")).where("page_id < 200")
    for r in urls.judge_urls(df, labelled, ()).collect():
        assert r["verdict"] == ("block" if r["page_id"] % 2 else "allow")
        assert r["template"] == ("/spam/*" if r["page_id"] % 2 else "/news/*")


def test_small_bad_branches_are_judged_together(spark):
    """Five bad branches with 10 labelled pages each; too few to reject one alone."""
    pages = [(i, f"http://a.org/news/{i}", True) for i in range(200)]
    pages += [(1000 + i, f"http://a.org/spam{'abcde'[i % 5]}/{i}", False) for i in range(50)]
    # Single bad pages in many good branches are chance, not a bad group.
    pages += [(2000 + i, f"http://b.org/{'abcdefghij'[i % 10]}x/{i}", i >= 10 or i % 3 > 0) for i in range(100)]
    df = spark.createDataFrame(pages, "page_id long, url string, good boolean")
    judged = urls.judge_urls(df, df.select("url", "good"), ()).collect()
    assert len(judged) == len(pages)
    for r in judged:
        assert r["verdict"] == ("block" if 1000 <= r["page_id"] < 2000 else "allow")


def test_deep_branches_have_their_own_verdicts(spark):
    pages = [(i, f"http://a.org/a/b/c/d/{'spam' if i % 2 else 'news'}/{i}", i % 2 == 0) for i in range(200)]
    pages.append((200, "http://a.org/a/b/c/d/news/x/y/z", True))
    df = spark.createDataFrame(pages, "page_id long, url string, good boolean")
    judged = {r["page_id"]: r for r in urls.judge_urls(df, df.select("url", "good"), ()).collect()}
    assert all(judged[i]["verdict"] == ("block" if i % 2 else "allow") for i in range(201))
    assert judged[200]["template"] == "/a/b/c/d/news/*/*/*"
