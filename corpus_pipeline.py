"""From raw documents to packed training sequences, one stage after another.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns documents again; the last returns sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultline.llm import packing, pseudonyms, quality, repeats, simhash
from faultline.session import staged


def _row_key() -> Column:
    """Tells rows apart even where ids repeat or are NULL; sorts by id."""
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0")
    return F.concat(number, F.lit(":"), F.hex(F.xxhash64("text")))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = docs.withColumn("_key", _row_key())
    rejected = quality.judge_texts(keyed, id_col="_key").where(~F.col("kept")).select(
        F.col("doc_id").alias("_key"))
    return keyed.join(rejected, "_key", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    keyed = docs.withColumn("_key", _row_key())
    groups = simhash.near_duplicates(keyed, id_col="_key", words=3, radius=2)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key"))
    one = keyed.join(kept.distinct(), "_key").withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_key").orderBy("_key")))
    return one.where("_copy = 1").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has too."""
    others = tuple(c for c in docs.columns if c not in ("text", "n_chars"))
    cut = repeats.without_repeats(docs, length=100, carry=others, as_text=True)
    text = cut.select("row.*", F.col("kept").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal values by pseudonyms under the key in ``PSEUDONYM_KEY``."""
    key = os.environ.get("PSEUDONYM_KEY", "replace-this-key")
    return pseudonyms.pseudonymised(docs, key).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all that is left into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, end_id=0, limit=1024)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
