"""Operators on texts against plain statements of their results."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import (
    encoding, packing, pseudonyms, quality, repeats, sentencepieces, simhash, token_counts, token_files)
from faultline.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


# Made up for the tests: copies, near copies, periodic, empty, odd and missing texts.
TEXTS = [prose(1), prose(1), prose(1) + " more", prose(2)[:400] + prose(1)[50:500] + "é日本😀", "ab" * 400,
         "", None, " \n\t ", "x", "é" * 300, prose(3) + "\n" + prose(3), "a  b \x00 <|endoftext|> c",
         "Line one.\nLine one.\n# | $\n" + prose(4, 60), prose(5, 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(TEXTS)]
    rows += [(3, TEXTS[3], "en", "s1", 1), (None, prose(1), None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def expected_repeats(texts, length):
    seen, out = {}, []
    for doc, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i:i + length], (doc, i)) != (doc, i):
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out.append((doc, len(data), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), kept))
    return out


@pytest.mark.parametrize("length", [20, 100])
def test_repeated_passages(docs, empty, length):
    rows = sorted((r["doc_id"] if r["doc_id"] is not None else 10**9, r["n_bytes"], r["n_removed"],
                   r["n_spans"], bytes(r["kept"])) for r in repeats.without_repeats(docs, length=length).collect())
    texts = [(i, t) for i, t in enumerate(TEXTS)]
    texts = texts[:4] + [texts[3]] + texts[4:] + [(10**9, prose(1))]
    assert rows == expected_repeats(texts, length)
    assert repeats.without_repeats(empty).count() == 0


def test_common_line_in_different_texts_is_dealt_out(spark, monkeypatch):
    """No trigger brings more strings to one suffix array than fit there."""
    line, most, held = prose(9)[:90], 300, []
    texts = [(i, prose(100 + i, 20) + line + "ab"[i % 2] * (i % 13) + prose(200 + i, 20)) for i in range(60)]
    between = repeats._repeats_between

    def watched(dictionary, length):
        held.extend(dictionary.groupBy("trigger").agg(F.sum(F.octet_length("phrase") - length + 1)).collect())
        return between(dictionary, length)

    monkeypatch.setattr(repeats, "CHUNK", most)
    monkeypatch.setattr(repeats, "_repeats_between", watched)
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = sorted((*r[:4], bytes(r["kept"])) for r in repeats.without_repeats(df, length=100).collect())
    assert rows == expected_repeats(texts, 100) and any(r[2] for r in rows)
    assert all(n <= most for _, n in held)


def test_cut_characters_are_dropped(spark):
    # Made up: the second text shares its first character's first byte with the first text.
    df = spark.createDataFrame([(1, "x" * 19 + "é"), (2, "x" * 19 + "è!"), (3, None)], "doc_id long, text string")
    cut = {as_text: dict(repeats.without_repeats(df, length=20, as_text=as_text).select("doc_id", "kept").collect())
           for as_text in (False, True)}
    assert bytes(cut[False][2]) == "è!".encode()[1:]
    assert cut[True] == {1: "x" * 19 + "é", 2: "!", 3: ""}


def expected_fingerprint(text):
    import xxhash

    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = [(i, expected_fingerprint(t)) for i, t in enumerate(TEXTS)]
    assert len(rows) == len(TEXTS) + 2
    group = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    for r in rows:
        if r["doc_id"] is not None:
            assert r["fingerprint"] == f"{dict(prints)[r['doc_id']]:016x}"
            assert r["component_id"] == group[r["doc_id"]]
    assert simhash.near_duplicates(empty).count() == 0


def test_dense_group_in_many_tiles_stays_linked(spark):
    """A chain of fingerprints one bit apart, cut into tiles of 4."""
    bits = [(1 << i) - 1 for i in range(60)] + [0b1111 << 60]
    df = spark.createDataFrame([(b if b < 2**63 else b - 2**64,) for b in bits], "bits long")
    from faultline.operators.components import connected_components

    links = simhash.near_links(df, 2, tile=4)
    groups = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert len({groups[b] for b in bits[:60]}) == 1


def test_feistel_permutes_every_range():
    permute = pseudonyms.Permutation(b"key")
    for size in (2, 3, 10, 97, 1000):
        image = [permute(i, size, "x") for i in range(size)]
        assert sorted(image) == list(range(size)) and all(a != i for i, a in enumerate(image))


def test_personal_values_keep_their_format(spark):
    # Values made up for the test; the second card number fails its check digit.
    text = ("a.b7@mail.example.com 4111 1111 1111 1111 1234567890123456 +1 (017) 555-7713 10.1.2.3 "
            "1980-02-29 1980-02-30 123-45-6789 DE89 3704 0044 0532 0130 00")
    df = spark.createDataFrame([(1, text, 7), (2, "see 4111111111111111", 7), (3, None, 7), (4, "", 7),
                                (5, "nothing here, version 2.0", 7)], "doc_id long, text string, n long")
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymised(df, "k").collect()}
    new = rows[1]["text"]
    assert rows[1]["n_pseudonyms"] == 7 and "1234567890123456" in new and "1980-02-30" in new
    for value in ("a.b7@", "4111 1111", "555-7713", "10.1.2.3", "1980-02-29", "123-45-6789", "3704 0044"):
        assert value not in new
    card = rows[2]["text"].removeprefix("see ")
    assert pseudonyms.luhn_sum(card) == 0 and card in new.replace(" ", "")
    assert [rows[i]["text"] for i in (3, 4, 5)] == [None, "", "nothing here, version 2.0"]


# Made up for the test: well-known sample numbers with other digits or words beside them.
@pytest.mark.parametrize("before, value, after", [
    ("", "4111 1111 1111 1111", " 12/27"), ("", "4111 1111 1111 1111", " 123"), ("12 ", "4111111111111111", " 123"),
    ("2027-01-10 ", "4111 1111 1111 1111", ""), ("", "3782 822463 10005", " 1234"),
    ("", "ES91 2100 0418 4502 0005 1332", " BIC"), ("", "ES9121000418450200051332", " BANK OF"),
    ("REF AB12 ", "DE89 3704 0044 0532 0130 00", " EUR")])
def test_values_are_found_beside_other_text(before, value, after):
    permute = pseudonyms.Permutation(b"k")
    alone, _ = pseudonyms.pseudonymise(value, permute)
    new, _ = pseudonyms.pseudonymise(before + value + after, permute)
    assert alone != value and new.endswith(alone + after)


def test_pseudonyms_differ_by_key():
    a, b = (pseudonyms.pseudonymise("4111111111111111", pseudonyms.Permutation(k)) for k in (b"a", b"b"))
    assert a != b


def test_packing_places_every_id_once(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path, end_id=0, limit=64).collect()
    from tokenizers import Tokenizer

    library, seen, used = Tokenizer.from_file(path), {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert used.get(r["sequence_id"], 0) == r["offset"]
        used[r["sequence_id"]] = r["offset"] + r["length"]
        seen.setdefault(r["doc_id"], []).append(r)
    assert max(used.values()) <= 64
    assert sum(used.values()) > 0.97 * 64 * len(used)
    for i, text in enumerate(TEXTS):
        if i != 3:  # stands in the table twice
            ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
            at = 0
            for r in sorted(seen[i], key=lambda r: r["start"]):
                assert r["start"] == at and r["doc_tokens"] == len(ids)
                at += r["length"]
                assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
            assert at == len(ids)
    assert packing.pack_documents(empty, path).count() == 0


def test_patterns_use_up_the_histogram():
    rng = random.Random(7)
    histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 60)}
    left = dict.fromkeys(histogram, 0)
    for pattern, count in packing.pack_lengths(histogram, 100):
        assert sum(pattern) <= 100 and count > 0
        for n in pattern:
            left[n] += count
    assert left == histogram


def expected_counts(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("text", [*TEXTS[:13], "a b a b a b a", "x\xa0y z"])
def test_text_counts(text):
    assert quality.text_counts(text) == expected_counts(text)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark, docs, empty):
    rows = [(i, prose(i, 100 + i % 90), "en", "a", 0) for i in range(300)]
    rows += [(1000 + i, " | ".join(prose(i, 100).split()), "en", "a", 0) for i in range(20)]
    judged = {r["doc_id"]: r for r in quality.judge_texts(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(judged[i]["kept"] for i in range(300)) >= 298
    assert not any(judged[1000 + i]["kept"] for i in range(20))
    few = quality.judge_texts(docs).collect()
    assert len(few) == len(TEXTS) + 2 and all(r["kept"] != r["base_failed"] for r in few)
    assert quality.judge_texts(empty).count() == 0


def test_small_groups_are_judged_by_all_texts_around_them(spark):
    """A rare source and a rare language beside large ones, each with one long text."""
    rows = [(i, prose(i, 100 + 10 * i), "en", "large", 0) for i in range(300)]
    for start, lang, source in ((1000, "en", "rare"), (2000, "xx", "other")):
        rows += [(start + i, prose(start + i, n), lang, source, 0) for i, n in enumerate((400, 440, 490, 3000))]
    judged = {r["doc_id"]: r for r in quality.judge_texts(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(judged) == len(rows)
    assert all(judged[start + i]["kept"] for start in (1000, 2000) for i in range(4))


def test_token_counts(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path, limit=100).collect():
        if r["doc_id"] is not None:
            text = TEXTS[r["doc_id"]] or ""
            n = len(library.encode(text, add_special_tokens=False).ids)
            assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 100)
    assert token_counts.count_tokens(empty, path, 9).count() == 0


def test_chunk_summaries_compose(monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    counter = token_counts.TokenCounter(tokenizer("word_bpe_49k.json"))
    for text in filter(None, TEXTS[:13]):
        n = len(counter_library().encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == n


def counter_library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer("word_bpe_49k.json"))


def test_token_files_round_trip(spark, docs, empty):
    path = scratch_path(spark, "test-token-ids")
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    at, order = 0, []
    for r in rows:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"])
        if r["doc_id"] is not None:
            assert r["ids"] == counter_library().encode(
                TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
            order.append(r["doc_id"])
        at += r["n_tokens"]
    assert order == sorted([*range(len(TEXTS)), 3])
    assert [r["doc_id"] for r in token_files.find_documents(spark, path, [5]).collect()] == [5]
    path = scratch_path(spark, "test-token-ids")
    token_files.write_token_files(empty, path, tokenizer("word_bpe_49k.json"), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_stored_ids_are_digested_in_arrow_batches(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "ROWS", 3)
    path = scratch_path(spark, "test-token-ids")
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), end_id=2)
    stored = token_files.read_token_files(spark, path)
    digests = token_files.checksums(stored)
    assert "MapInPandas" not in digests._jdf.queryExecution().toString()
    expected = [(r["start"], r["n_tokens"], zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in stored.collect()]
    assert sorted((r["start"], r["n_tokens"], r["ids_crc32"]) for r in digests.collect()) == sorted(expected)


def test_sentence_pieces_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    stored = sentencepieces.encoded(docs, path)
    for r in stored.collect():
        if r["doc_id"] is not None:
            assert r["ids"] == library.encode(TEXTS[r["doc_id"]] or "") and r["restored"]
    texts = {r["doc_id"]: r["text"] for r in sentencepieces.decoded(stored, path).collect()}
    assert all(texts[i] == (t or "") for i, t in enumerate(TEXTS))
    assert sentencepieces.encoded(empty, path).count() == 0


@pytest.mark.parametrize("make, name", [
    (encoding.CachedEncoder, "byte_bpe_50k.json"), (encoding.CachedEncoder, "word_bpe_49k.json"),
    (sentencepieces.PieceModel, "piece_bpe_32k.model")])
def test_a_word_beside_new_marks_is_encoded_once(make, name, monkeypatch):
    coder, new = make(tokenizer(name)), []
    encode_new = coder.encode_new
    monkeypatch.setattr(coder, "encode_new", lambda words: new.extend(words) or encode_new(words))
    texts = ["a plain", "a plain, a plain.", "a plain;\na plain!?", "a plain\n"]
    found = [ids.tolist() for ids in coder.encode_many(texts)] + [coder.encode("a plain:").tolist()]
    assert found == [make(tokenizer(name)).encode(t).tolist() for t in [*texts, "a plain:"]]
    assert len([w for w in new if "plain" in w]) == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_only_special_strings_send_a_whole_text_to_the_library(name, monkeypatch):
    from tokenizers import Tokenizer

    library, coder, whole = Tokenizer.from_file(tokenizer(name)), encoding.CachedEncoder(tokenizer(name)), []
    encode_whole = coder.encode_whole
    monkeypatch.setattr(coder, "encode_whole", lambda text: whole.append(text) or encode_whole(text))
    # Made up for the test: white space, contractions and characters of every kind side by side.
    texts = ["It's one.\n  It'S two,\t 'tis\r\n", "we'll've 's''s 12\u00bd3", "a\0b \0", "", " ", "x \n", "\n y'",
             "re", "\u0130I\u03a3 \u2019s\u3000\u6f22\u5b57 e\u0301\u00a0 \U0001f600", "a<|endoftext|> b"]
    for text, ids in zip(texts, coder.encode_many(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert whole == texts[-1:]


def test_a_full_cache_keeps_the_most_used_words(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_PIECES", 40)
    coder, new = encoding.CachedEncoder(tokenizer("word_bpe_49k.json")), []
    list(coder.encode_many([" ".join(sorted(set(prose(6).split()))[:60] * 3 + ["often"] * 9)]))
    encode_new = coder.encode_new
    monkeypatch.setattr(coder, "encode_new", lambda words: new.extend(words) or encode_new(words))
    coder.encode("often seldom")
    assert new == ["seldom"]


def test_pipeline_stages_return_documents(spark, docs, empty):
    import corpus_pipeline

    now = docs.where(F.col("text").isNotNull())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, "")
        assert now.columns == docs.columns, name
        assert stage(spark, empty, "").count() == 0


@pytest.mark.parametrize("ordinary", [60, 140])
def test_outliers_fail_in_tables_of_any_size(spark, ordinary):
    # Made up for the test: plain prose, and texts that are mostly symbols and endless words.
    plain = [(i, " ".join(f"w{(i * 31 + j * 7) % 997}" for j in range(80 + 5 * (i % 30))), "en", "a")
             for i in range(ordinary)]
    odd = [(1000 + i, " ".join(f"{'#$%' * 20}{i}x{j}" for j in range(90)), "en", "a") for i in range(5)]
    docs = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.judge_texts(docs).where("kept").collect()}
    assert kept == set(range(ordinary))


def test_few_texts_of_unequal_length_are_kept(spark):
    sizes = (400, 440, 490, 900)
    docs = spark.createDataFrame([(n, " ".join(f"w{j}" for j in range(n)), "en", "a") for n in sizes],
                                 "doc_id long, text string, lang string, source string")
    assert quality.judge_texts(docs).where("kept").count() == len(sizes)
