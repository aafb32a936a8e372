"""Aligned tokens against a byte-by-byte statement of groups and links."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import alignment
from faultline.session import staged

DOCS = "doc_id long, text string, n_a string, pair int"
A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made up for the test: plain, odd, repeated, empty and missing texts, special tokens written out, one long text.
TEXTS = ["The unbelievable cat sat.", "  two  blanks \n\t", "naïve 日本語 😀 x\x00y", "<|endoftext|> <s>a</s><unk>",
         "▁low line", "", None, "a", " ", "The unbelievable cat sat.", "1234567 foo_bar" * 3, "internationalisation " * 4000]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (A, B)]


def plain(texts, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    decode = alignment.side(paths[0]).spell
    links, out, corpus = [], [], Counter()
    for text in texts:
        data = (" " + text).encode() if text else b""
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [decode(np.array([i])) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            a, b, a_bytes, b_bytes = [], [], [], []
        owners = [[i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
        pairs = sorted(set(zip(*owners)))
        groups, seen = [], [set(), set()]
        for at, (i, j) in enumerate(zip(*owners)):
            seen[0].add(i)
            seen[1].add(j)
            if at + 1 == len(data) or (owners[0][at + 1] != i and owners[1][at + 1] != j):
                groups.append("|".join(",".join(str(ids[k]) for k in sorted(s)) for ids, s in zip((a, b), seen)))
                seen = [set(), set()]
        links.append([(a[i], b[j]) for i, j in pairs])
        corpus.update(links[-1])
        out.append((len(a), len(b), len(groups), len(pairs), ";".join(groups)))
    most = {}
    for (_, j), n in corpus.items():
        most[j] = max(most.get(j, 0), n)
    return [(*o[:4], o[4], sum(corpus[p] == most[p[1]] for p in ls), sum(corpus[p] for p in ls))
            for o, ls in zip(out, links)]


@pytest.mark.parametrize("most", [alignment.KNOWN_PAIRS, 7])
def test_groups_and_links(spark, paths, most, monkeypatch):
    monkeypatch.setattr(alignment, "GROUP", 100)
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate(TEXTS)] + [(None, "a", None, None)], DOCS)
    tokens = staged(alignment.aligned(docs.repartition(3), *paths), "tokens")
    found = alignment.with_pair_counts(tokens, *paths, most=most).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()
    rows = sorted((len(TEXTS) if r[0] is None else r[0], *r[1:]) for r in found)
    assert rows == [(i, *r) for i, r in enumerate(plain([*TEXTS, "a"], paths))]


def test_counts_handed_over_with_the_last_texts(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "TALLY", 3)  # every group of texts hands over its counts
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(TEXTS)], DOCS)
    tokens = staged(alignment.aligned(docs, *paths), "tokens")
    found = alignment.with_pair_counts(tokens, *paths).orderBy("doc_id").select("n_best", "count_sum").collect()
    assert [tuple(r) for r in found] == [r[5:] for r in plain(TEXTS, paths)]


def test_digests_and_stored_ids(spark, paths):
    docs = spark.createDataFrame([(1, TEXTS[0], None, 0), (2, None, None, 0)], DOCS)
    text, digest = (alignment.aligned(docs, *paths, digest=d).orderBy("doc_id").collect() for d in (False, True))
    assert digest[0]["groups"] == sha256(text[0]["groups"].encode()).hexdigest() and digest[1]["groups"] == ""
    ids = np.frombuffer(text[0]["a_ids"], "<u2").astype(np.int64)
    assert alignment.side(paths[0]).spell(ids).decode() == " " + TEXTS[0]


def test_long_chains_form_one_group():
    """Tokens of 2 bytes shifted by one against each other overlap in one long chain."""
    a, b = np.full(500, 2), np.array([1] + [2] * 499 + [1])
    found = alignment.align(a, b)
    assert not found.a_group.any() and not found.b_group.any() and len(found.a_link) == 1000


def test_empty_table(spark, paths):
    tokens = staged(alignment.aligned(spark.createDataFrame([], DOCS), *paths), "tokens")
    assert alignment.with_pair_counts(tokens, *paths).where(F.col("n_a") > 0).count() == 0
