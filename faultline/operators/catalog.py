"""Business catalog upkeep: label cleaning, conflicts, merging, near duplicates.

The catalog is appended by every report run and never deduplicated, so one
(system, business) pair carries many rows and spelling variants of its
label.  Near-duplicate search avoids comparing all pairs of a system: two
labels within ``k`` edits share a string obtained by deleting at most ``k``
characters from each, so labels are joined on those deletion variants and
only the candidates are measured with ``levenshtein``.  Long labels have too many
variants; cut into ``k + 1`` segments, one of them must stand unchanged in the
other label, at most ``k`` places off, so they are joined on segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.text import clean_label
from faultline.operators.components import connected_components


def clean_business_labels(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", "sys_code", "busi_code",
                          clean_label("busi_desc").alias("busi_desc_clean"))


def label_conflicts(catalog: DataFrame) -> DataFrame:
    """Pairs whose rows carry two or more stored spellings of their label."""
    d = F.col("busi_desc")
    out = catalog.groupBy("sys_code", "busi_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNull()).alias("null_labels"),
        F.count_distinct(d).alias("raw_variants"),
        F.count_distinct(clean_label(d)).alias("clean_labels"),
    )
    return out.where(F.col("raw_variants") >= 2)


def merge_catalog(recent: DataFrame, existing: DataFrame) -> DataFrame:
    """One row per pair from either side; a non-NULL recent label wins.

    Otherwise the label is the non-NULL one of the existing row with the
    greatest id (source ``existing``).  Pairs compare exactly, NULL codes
    included.  ``existing`` may be an earlier result of this function, which
    has one row per pair and no ids.
    """
    pair = ["sys_code", "busi_code"]
    label = F.col("busi_desc")
    age = F.col("id") if "id" in existing.columns else F.lit(0)
    none = F.lit(None).cast("string")
    rows = existing.select(*pair, label.alias("old"), F.when(label.isNotNull(), age).alias("age"),
                           none.alias("new")).unionByName(
        recent.select(*pair, label.alias("new")), allowMissingColumns=True)
    merged = rows.groupBy(*pair).agg(F.max("new").alias("new"), F.max_by("old", "age").alias("old"))
    return merged.select(
        *pair, F.coalesce("new", "old").alias("busi_desc"),
        F.when(F.col("new").isNotNull(), "recent").otherwise("existing").alias("source"))


def deletion_variants(label: Column, k: int) -> Column:
    """Distinct strings made by deleting at most ``k`` code points from ``label``."""
    level = F.array(label)
    allv = level
    for _ in range(k):
        level = F.array_distinct(F.flatten(F.transform(level, lambda v: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(v)), lambda i: i > 0),
            lambda i: F.concat(F.substring(v, 1, i - 1), F.substring(v, i + 1, 2_147_483_647))))))
        allv = F.concat(allv, level)
    return F.array_distinct(allv)


# Labels over this length are joined on segments.
LONG_LABEL = 40


def _segment(length: Column, i: Column, k: int) -> tuple[Column, Column]:
    """Where segment ``i`` of a label of some length starts (from 0), and its size."""
    start, end = (F.floor(j * length / (k + 1)).cast("int") for j in (i, i + 1))
    return start, end - start


def _long_candidates(labels: DataFrame, k: int, group: str) -> DataFrame:
    """``group, x, y``: labels of which the longer has over ``LONG_LABEL`` characters and that share a segment."""
    size = F.length("label")
    numbers = F.sequence(F.lit(0), F.lit(k))

    def key(length: Column, i: Column, text: Column) -> Column:
        return F.struct(length.cast("int").alias("length"), i.alias("i"), text.alias("text"))

    def own(i: Column) -> Column:
        start, n = _segment(size, i, k)
        return key(size, i, F.substring(F.col("label"), start + 1, n))

    def shifted(length: Column, i: Column) -> Column:
        start, n = _segment(length, i, k)
        places = F.filter(F.sequence(start - k, start + k), lambda at: (at >= 0) & (at + n <= size))
        return F.transform(places, lambda at: key(length, i, F.substring(F.col("label"), at + 1, n)))

    shorter = labels.where(size > LONG_LABEL - k).select(
        group, F.col("label").alias("x"), F.explode(F.transform(numbers, own)).alias("segment"))
    longer = labels.where(size > LONG_LABEL).select(group, F.col("label").alias("y"), F.explode(F.array_distinct(
        F.flatten(F.flatten(F.transform(numbers, lambda less: F.transform(
            numbers, lambda i: shifted(size - less, i))))))).alias("segment"))
    return shorter.join(longer, [group, "segment"]).select(group, "x", "y")


def near_pairs(labels: DataFrame, k: int, group: str = "sys_code") -> DataFrame:
    """Unordered label pairs of one group within ``k`` edits, with the distance.

    ``labels`` holds distinct (group, label) rows.
    """
    var = labels.where(F.length("label") <= LONG_LABEL).select(
        group, "label", F.explode(deletion_variants(F.col("label"), k)).alias("v"))
    short = var.select(group, F.col("label").alias("x"), "v").join(
        var.select(group, F.col("label").alias("y"), "v"), [group, "v"]).where("x < y").select(group, "x", "y")
    cand = (short.unionByName(_long_candidates(labels, k, group)).where(F.col("x") != F.col("y"))
            .select(group, F.least("x", "y").alias("label_a"), F.greatest("x", "y").alias("label_b")).distinct())
    dist = F.levenshtein("label_a", "label_b", k)
    return cand.select(group, "label_a", "label_b", dist.alias("distance")).where(
        F.col("distance").between(1, k))


def _group_key(c: str) -> Column:
    """Non-NULL stand-in for a group column, so NULL groups join like any other."""
    return F.coalesce(F.concat(F.lit("s"), F.col(c)), F.lit("n"))


def _group_value(c: str) -> Column:
    return F.when(F.col(c) != "n", F.substring(F.col(c), 2, 2_147_483_647))


def near_duplicate_values(df: DataFrame, col: str, by: str = "sys_code",
                          max_edits: int = 2) -> DataFrame:
    """Pairs of distinct non-NULL values of ``col`` within one ``by`` group
    (NULL a group of its own) that are at most ``max_edits`` edits apart."""
    values = (df.where(F.col(col).isNotNull())
              .select(_group_key(by).alias("g"), F.col(col).alias("label")).distinct())
    return near_pairs(values, max_edits, group="g").select(
        _group_value("g").alias(by), "label_a", "label_b", F.col("distance").cast("int"))


def near_duplicate_labels(catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Catalog labels of one system a few edits apart, as stored."""
    return near_duplicate_values(catalog, "busi_desc", "sys_code", max_edits)


def linked_labels(nodes: DataFrame, edges: DataFrame, group: str = "sys_code") -> DataFrame:
    """``group, label, comp``: the least member of each node's component."""
    ends = edges.select(*[F.struct(F.col(group), F.col(c).alias("label")).alias(c)
                          for c in ("label_a", "label_b")])
    found = connected_components(ends, "label_a", "label_b").select(
        F.col(f"node.{group}").alias(group), F.col("node.label").alias("label"),
        F.col("component.label").alias("comp"))
    return nodes.select(group, "label").join(found, [group, "label"], "left").select(
        group, "label", F.coalesce("comp", "label").alias("comp"))


def label_clusters(catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """Clusters of cleaned labels per system, linked through chains of small edits."""
    nodes = (catalog.select(_group_key("sys_code").alias("g"),
                            clean_label("busi_desc").alias("label"))
             .where(F.col("label").isNotNull()).distinct())
    edges = near_pairs(nodes, max_edits, group="g")
    comp = linked_labels(nodes, edges, group="g")
    sizes = comp.groupBy("g", "comp").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, ["g", "comp"]).select(
        _group_value("g").alias("sys_code"), "label", F.col("comp").alias("cluster_label"),
        "cluster_size")
