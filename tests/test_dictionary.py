"""Rules matched as a dictionary against the same rules one by one."""

import random
import time

import pytest
from pyspark.sql import functions as F

from faultline.operators import text as X

SCRUB = "rule_id long, kind string, search string, replacement string, ignore_case boolean, priority int"
KEYWORD = "rule_id long, field string, match_kind string, pattern string, ignore_case boolean, category string"
# Made up for the test: overlapping, repeated, empty, missing and mixed-case texts.
TEXTS = ["Timeout at node 7, timeout again", "aaaaa", "ABABA ababa", "", None, "x", "Straße ÉCOLE école\n",
         "user=bob user=bo", "İstanbul timeout\r\n", "pre-fix body suf-fix"] * 3


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(str(i), f"0{i % 3}", t) for i, t in enumerate(TEXTS)],
                                 "row_key string, sys_code string, err_desc string").repartition(3)


def scrub_rules():
    rules = [("replace", "timeout", "<T>", True, 2), ("replace", "time", "<t>", False, 2), ("replace", "aa", "b", False, 1),
             ("replace", "aba", "<1>", True, 1), ("replace", "ab", "<2>", True, 1), ("replace", "", "never", False, 1),
             ("replace", "user=bo", "U", False, 3), ("replace", "user=bob", "V", False, 3), ("remove", "again", None, False, 4),
             ("remove_start", "PRE-", None, True, 5), ("remove_end", "-fix", None, False, 5), ("chars", "éxx", "ey", False, 6),
             ("replace_once", "o", "0", True, 7), ("chomp", "", None, False, 8), ("replace", "école", "school", True, 2)]
    return [(i, kind, search, to, case, priority) for i, (kind, search, to, case, priority) in enumerate(rules)]


def test_rewriting_is_the_same_either_way(spark, texts, monkeypatch):
    rules = spark.createDataFrame(scrub_rules(), SCRUB)
    one_by_one = X.rewrite_text_columns(texts, ["err_desc"], rules).orderBy("row_key").collect()
    monkeypatch.setattr(X, "FEW_RULES", 0)
    assert X.rewrite_text_columns(texts, ["err_desc"], rules).orderBy("row_key").collect() == one_by_one


def test_matching_is_the_same_either_way(spark, texts, monkeypatch):
    patterns = ["timeout", "Timeout", "aa", "a", "aba", "", "x", "école", "user=bo", "suf-fix", "\n"]
    rules = spark.createDataFrame(
        [(i, "errDesc", kind, p, case, f"c{i % 2}") for i, (p, kind, case) in enumerate(
            (p, kind, case) for p in patterns for kind in (*X.MATCH_KINDS, "unknown") for case in (True, False))], KEYWORD)
    one_by_one = sorted(map(str, X.keyword_rule_hits(texts, rules).collect()))
    monkeypatch.setattr(X, "FEW_RULES", 0)
    assert sorted(map(str, X.keyword_rule_hits(texts, rules).collect())) == one_by_one
    assert len(one_by_one) > 100


def test_many_rules_take_little_longer(spark):
    """50,000 search texts rewrite, and 10,000 keywords take less than three times as long as 300."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(8)) for _ in range(50_000)]
    lines = [(str(i), "01", " ".join(rng.choice(words) for _ in range(40))) for i in range(3000)]
    df = spark.createDataFrame(lines, "row_key string, sys_code string, err_desc string").repartition(8).cache()
    rewrite = spark.createDataFrame([(i, "replace", w, str(i), False, 1) for i, w in enumerate(words)], SCRUB)
    number = {w: str(i) for i, w in reversed(list(enumerate(words)))}
    found = X.rewrite_text_columns(df, ["err_desc"], rewrite).collect()
    assert {r["row_key"]: r["err_desc"] for r in found} == {
        k: " ".join(number[w] for w in t.split()) for k, _, t in lines}

    def seconds(count):
        rules = spark.createDataFrame([(i, "errDesc", "contains", w, False, "c") for i, w in enumerate(words[:count])], KEYWORD)
        best = []
        for _ in range(2):
            start = time.time()
            hits = X.keyword_rule_hits(df, rules).agg(F.sum("occurrences")).first()[0]
            best.append(time.time() - start)
        assert hits == sum(w in set(words[:count]) for _, _, t in lines for w in t.split())
        return min(best)

    assert seconds(10_000) < 3 * seconds(300)
