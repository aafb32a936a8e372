"""The text, vector and url jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    alignment, nearest, packing, passages, pseudonyms, quality, repeats, sentencepieces, simhash, token_counts,
    token_files, urls)
from faultline.session import scratch_path, staged


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, radius=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  _tokenizer("byte_bpe_50k.json"), end_id=0, limit=1024)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to ORC, then digested from the files."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), path,
                                  _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.checksums(token_files.read_token_files(spark, path))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether it is worth keeping."""
    return quality.judge_texts(_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "replace-this-key") -> DataFrame:
    """Every document with personal values replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymised(_table(spark, folder, "documents"), key)


URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by its url.

    The page addresses end in the number of the document they show; the labels
    of those documents are the labelled pages the templates learn from.
    """
    pages = _table(spark, folder, "pages")
    good = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    number = F.regexp_extract("url", r"://[^?#]*/([0-9]{1,18})(?:[./?#]|$)", 1)
    named = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    labelled = named.where(F.col("doc_id").isNotNull()).join(good, "doc_id").select("url", "good")
    return urls.judge_urls(pages, labelled, URL_RULES)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages seen earlier, as a digest."""
    cut = repeats.without_repeats(_table(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, on components in 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, F.col("embedding")).alias("embedding"))
    return nearest.nearest(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), whole, k=20)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether that is over 2048."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     _tokenizer("word_bpe_49k.json"), limit=2048)


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, decoded again as a check."""
    return sentencepieces.encoded(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document and in the corpus."""
    sides = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    tokens = staged(alignment.aligned(_table(spark, folder, "documents"), *sides, digest=True), "aligned-tokens")
    return alignment.with_pair_counts(tokens, *sides).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier, as a digest."""
    cut = passages.without_repeated_passages(_table(spark, folder, "documents"), length=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
