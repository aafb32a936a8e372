"""Judging pages by url: stated rules first, then learned path templates.

Every host has a tree of path segments.  Segments that vary from page to page
(those with a digit, and those few urls of their parent share) become the
wildcard ``*``.  Branches of a host whose labelled pages are about equally good
are merged, so that many small ones are judged by their labels together.  A
merged branch is rejected if its smoothed share of good labelled pages is too small.

All steps are SQL expressions over grouped templates; only the last one joins
templates back to pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILD = "*"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for NULL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``host/path`` rule that fits, with its verdict, or NULL.

    A rule fits its host and every subdomain, for paths that begin as its own.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def path_shape(path: Column) -> Column:
    """All segments, those with a digit as wildcards."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), WILD).otherwise(s))


def path_templates(shapes: DataFrame, min_urls: int, min_share: float) -> DataFrame:
    """Add ``template``: level by level, rare segments of a parent become wildcards.

    ``shapes`` has one row per ``host`` and ``shape`` with its number of ``urls``.
    """
    now = staged(shapes.withColumn("template", F.array().cast("array<string>")), "url-shapes")
    levels = now.agg(F.max(F.size("shape"))).first()[0] or 0
    for i in range(levels):
        now = now.withColumn("segment", F.get("shape", F.lit(i)))
        used = now.where(F.col("segment").isNotNull()).groupBy("host", "template", "segment").agg(
            F.sum("urls").alias("own"))
        parent = used.groupBy("host", "template").agg(F.sum("own").alias("all"))
        if not parent.where(F.col("all") >= min_urls).limit(1).count():  # all deeper segments are rare
            rest = F.transform(F.slice("shape", i + 1, levels), lambda s: F.lit(WILD))
            return now.withColumn("template", F.concat("template", rest)).drop("segment")
        common = used.join(parent, ["host", "template"]).where(
            (F.col("own") >= min_urls) & (F.col("own") >= min_share * F.col("all"))).select(
            "host", "template", "segment", F.lit(True).alias("common"))
        step = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(
            F.array(F.when(F.col("common"), F.col("segment")).otherwise(WILD)))
        now = staged(now.join(common, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", step)).drop("common", "segment"), "url-templates")
    return now


def merged_branches(branches: DataFrame, similar: float) -> DataFrame:
    """Add ``merged``: which branches of a host have about the same share of good pages.

    All start as one.  Branches whose own share (``good`` of ``n``) cannot be
    chance part from the rest, the worse and the better ones apart, until none
    does.  The bound grows with the number of branches compared, so that
    a few bad pages spread over many branches do not make a bad group.
    """
    now = branches.withColumn("merged", F.lit(""))
    while True:
        whole = now.groupBy("host", "merged").agg(
            F.sum("n").alias("all_n"), F.sum("good").alias("all_good"), F.count_if(F.col("n") > 0).alias("count"))
        share = F.col("good") / F.greatest("n", F.lit(1))
        rate = (F.col("all_good") + 0.5) / (F.col("all_n") + 1)

        def part(own: Column, expected: Column) -> Column:
            return F.when(own > 0, own * F.log(own / expected)).otherwise(0.0)

        # Chernoff's bound: the chance of such a share is below exp(-surprise).
        surprise = F.col("n") * (part(share, rate) + part(1 - share, 1 - rate))
        parts = (F.col("count") > 1) & (surprise > similar**2 / 2 + F.log(F.greatest("count", F.lit(1))))
        side = F.when(share * F.col("all_n") < F.col("all_good"), "-").otherwise("+")
        now = staged(now.join(whole, ["host", "merged"]).select(
            *branches.columns, F.when(parts, F.concat("merged", side)).otherwise(F.col("merged")).alias("merged"),
            parts.alias("parted")), "url-branches")
        if not now.where("parted").limit(1).count():
            return now.drop("parted")
        now = now.drop("parted")


def template_verdicts(templates: DataFrame, prior: Column, weight: float, least_purity: float,
                      similar: float) -> DataFrame:
    """``host, template, purity, rejected`` from labelled and good pages of each merged branch.

    Templates without labelled pages take their host's share.
    """
    own = merged_branches(templates.groupBy("host", "template").agg(
        F.sum("labelled").alias("n"), F.sum("good").alias("good"), F.max(prior).alias("prior")), similar)

    def sums(name: str, *keys: str) -> DataFrame:
        return own.groupBy(*keys).agg(F.sum("n").alias(f"{name}_n"), F.sum("good").alias(f"{name}_good"))

    def smoothed(name: str) -> Column:
        return (F.col(f"{name}_good") + weight * F.col("prior")) / (F.col(f"{name}_n") + weight)

    purity = F.when(F.col("n") == 0, smoothed("host")).otherwise(smoothed("merged"))
    return own.join(sums("host", "host"), "host").join(sums("merged", "host", "merged"), ["host", "merged"]).select(
        "host", "template", purity.alias("purity"), (purity < least_purity).alias("rejected"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]],
               id_col: str = "page_id", url_col: str = "url", min_urls: int = 5,
               min_share: float = 0.02, weight: float = 20.0, least_purity: float = 0.5,
               similar: float = 2.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every page.

    ``rules`` are (``allow`` or ``block``, ``host/path``) pairs; a page that
    none fits gets its template's verdict.  ``labelled`` has a ``url`` and
    whether its page is ``good``; rows with a NULL in either are not counted.
    ``weight`` is how many pages of the overall share each template is
    smoothed with, so without labels everything is allowed.  NULL urls and
    urls without ``://`` have an empty host and path and are judged as one
    template.  Repeated rows give repeated rows.
    """
    def parsed(df: DataFrame, url: str, *keep: Column) -> DataFrame:
        host, path = url_parts(F.col(url))
        return df.select(*keep, host.alias("host"), path.alias("path")).withColumn(
            "shape", path_shape(F.col("path")))

    rows = parsed(pages, url_col, F.col(id_col).alias("page_id"))
    known = parsed(labelled.where(F.col("url").isNotNull() & F.col("good").isNotNull()), "url", F.col("good"))
    labels = known.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if("good").alias("good"))
    total = known.agg(F.coalesce(F.avg(F.col("good").cast("double")), F.lit(1.0)).alias("prior"))
    counts = rows.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("urls"))
    shapes = (counts.join(labels, ["host", "shape"], "left").fillna(0, ["labelled", "good"])
              .join(F.broadcast(total)))  # one row
    templates = path_templates(shapes, min_urls, min_share)
    verdicts = template_verdicts(templates, F.col("prior"), weight, least_purity, similar)
    by_shape = templates.select("host", "shape", "template").join(verdicts, ["host", "template"])
    judged = rows.join(by_shape, ["host", "shape"]).withColumn(
        "stated", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id", "host", "path", F.col("stated.rule").alias("rule"),
        F.coalesce("stated.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")
