"""Quality rules: fixed limits, then robust multivariate outliers.

Each text becomes a few counts.  Texts that break the fixed limits fail.  For
the rest, the counts are turned into a vector of shares and logarithms, and a
minimum-covariance-determinant estimate of its usual centre and spread is made
for every language and source.  A text is rejected if its Mahalanobis distance
from the centre of its own group is too large to be chance.  Small groups are
judged by the estimate of all texts of their language, or of the whole table.

The estimate uses every row.  Concentration steps run as aggregates: each
sums vectors and products by group and distance bin, keeps the innermost bins
that hold the wanted share of the group, and derives the next centre and
covariance from those sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.session import staged

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Vector: log words, characters a word, and the logs of symbols, repeated lines
# and repeated words per word.
DIMENSIONS = 5
# Least spread of each, so that a statistic most texts share exactly (no
# symbols at all) does not turn its smallest departure into an outlier.
FLOOR = (0.5, 0.5, 0.5, 1.0, 1.0)
# Median of the squared distance of normal vectors, for consistency.
CHI2_MEDIAN = 4.351
# Estimates are drawn towards fixed values as if by this many further rows.
PRIOR_ROWS = 10
# Distance bins per factor e, and the steps until the estimate settles.
BINS = 8
STEPS = 6


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of one whole text; all 0 for NULL."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # ASCII white space only
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    repeated = 0
    if n > 3:
        first: dict[bytes, int] = {}
        ids = np.fromiter((first.setdefault(w, len(first)) for w in words), np.int64, n)
        pairs = np.unique(ids[:-1] * len(first) + ids[1:], return_inverse=True)[1]
        _, at, times = np.unique(pairs[:-1] * len(first) + ids[2:], return_inverse=True,
                                 return_counts=True)
        start = np.flatnonzero(times[at] > 1)
        covered = np.zeros(n, bool)
        for i in range(3):
            covered[start + i] = True
        repeated = int(covered.sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def _vector() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    share = [F.log(F.lit(0.01) + F.col(c) / n) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]
    return [F.log(n), F.col("word_chars") / n, *share]


def _estimates(sums: DataFrame, share: float) -> DataFrame:
    """Centre, inverse covariance and scale of each group from its binned sums."""
    d = DIMENSIONS
    upper = np.triu_indices(d)

    def fit(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        count = bins["n"].to_numpy().cumsum()
        last = np.searchsorted(count, share * count[-1])
        half = np.searchsorted(count, 0.5 * count[-1])
        total = np.stack(bins["sums"].to_numpy())[:last + 1].sum(axis=0) / count[last]
        cov = np.zeros((d, d))
        cov[upper] = total[d:]
        cov = cov + np.triu(cov, 1).T - np.outer(total[:d], total[:d])
        fixed = PRIOR_ROWS / (PRIOR_ROWS + count[-1])
        cov = (1 - fixed) * cov + (1 + 9 * fixed) * np.diag(np.square(FLOOR))
        middle = float(np.exp((bins["bin"].iloc[half] + 0.5) / BINS))
        middle = (1 - fixed) * middle + fixed * CHI2_MEDIAN
        return pd.DataFrame({"fit": bins["fit"].iloc[:1], "centre": [total[:d]],
                             "inverse": [np.linalg.inv(cov).ravel()],
                             "median": [middle]})

    # A group has as many rows here as it has distance bins.
    return sums.groupBy("fit").applyInPandas(
        fit, "fit string, centre array<double>, inverse array<double>, median double")


def _distance() -> Column:
    d, total = DIMENSIONS, F.lit(0.0)
    gap = [F.col("y")[i] - F.col("centre")[i] for i in range(d)]
    for i in range(d):
        total = total + gap[i] * sum((F.col("inverse")[i * d + j] * gap[j] for j in range(d)), F.lit(0.0))
    return total


def _binned(vectors: DataFrame, distance: Column) -> DataFrame:
    y = F.col("y")
    parts = [y[i] for i in range(DIMENSIONS)] + [
        y[i] * y[j] for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    at = F.floor(F.log(F.greatest(distance, F.lit(1e-3))) * BINS).alias("bin")
    return vectors.groupBy("fit", at).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(f"s{i}") for i, p in enumerate(parts)]
    ).select("fit", "bin", "n", F.array(*[f"s{i}" for i in range(len(parts))]).alias("sums"))


def robust_estimates(vectors: DataFrame, share: float) -> DataFrame:
    """Minimum-covariance-determinant estimates for each value of ``fit``."""
    middle = vectors.groupBy("fit").agg(
        *[F.percentile_approx(F.col("y")[i], 0.5, 1000).alias(f"m{i}") for i in range(DIMENSIONS)])
    identity = [1.0 / f**2 / 9 if i == j else 0.0
                for i, f in enumerate(FLOOR) for j in range(DIMENSIONS)]
    now = staged(middle.select("fit", F.array(*[f"m{i}" for i in range(DIMENSIONS)]).alias("centre"),
                               F.array(*map(F.lit, identity)).alias("inverse")), "estimates")
    for _ in range(STEPS):
        now = staged(_estimates(_binned(vectors.join(now, "fit"), _distance()), share), "estimates")
        now = now.drop("median")
    final = _estimates(_binned(vectors.join(now, "fit"), _distance()), 1.0).select("fit", "median")
    return now.join(final, "fit")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                groups: tuple[str, ...] = ("lang", "source"), share: float = 0.75,
                cut: float = 60.0, min_rows: int = 100) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``distance`` per row.

    ``base_failed``: fewer than 50 words, or over half of the words in
    repeated 3-word windows.  ``share`` of a group's rows shape its estimate;
    ``cut`` is the largest squared distance kept.  Groups (NULL is a value
    like any other) with fewer than ``min_rows`` passing texts are judged by the
    estimate of all passing texts that share their first column, and if those
    are still too few, of the whole table, however few those are.  NULL and empty
    texts have no words and fail; repeated rows are judged each.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([text_counts(t) for t in b.pop("text")], columns=COUNTS, dtype="int64")
            yield pd.concat([b.reset_index(drop=True), found], axis=1)

    def key(columns) -> Column:
        return F.to_json(F.array(*[F.col(c).cast("string") for c in columns]))

    levels = [groups[:n] for n in range(len(groups), -1, -1)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       *[(key(g) if g else F.lit("all")).alias(f"g{i}") for i, g in enumerate(levels)])
    keys = ", ".join(f"g{i} string" for i in range(len(levels)))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = staged(rows.mapInPandas(
        count, f"doc_id {id_type}, {keys}, " + ", ".join(f"{c} long" for c in COUNTS)), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumns({"base_failed": failed, "y": F.array(*_vector())})

    passing = counted.where(~F.col("base_failed"))
    sizes = passing.groupBy(*[f"g{i}" for i in range(len(levels))]).agg(F.count(F.lit(1)).alias("n"))
    names = [F.concat(F.lit(f"{i}:"), F.col(f"g{i}")) for i in range(len(levels))]
    fit = names[-1]
    for i in range(len(levels) - 1, -1, -1):
        total = sizes.groupBy(f"g{i}").agg(F.sum("n").alias(f"n{i}"))
        sizes = sizes.join(total, f"g{i}")
        fit = F.when(F.col(f"n{i}") >= min_rows, names[i]).otherwise(fit)
    judges = staged(sizes.select("g0", fit.alias("fit"), F.array(*names).alias("levels")), "quality-groups")
    grouped = counted.join(judges.drop("levels"), "g0", "left")
    # A text shapes every estimate in use that covers it, not only its own judge.
    shaped = judges.select("g0", F.explode("levels").alias("fit")).join(
        judges.select("fit").distinct(), "fit")
    vectors = staged(passing.join(shaped, "g0").select("fit", "y"), "quality-vectors")
    judged = grouped.join(robust_estimates(vectors, share), "fit", "left")
    distance = _distance() * F.greatest(F.lit(CHI2_MEDIAN) / F.col("median"), F.lit(0.0))
    return judged.withColumn("distance", distance).select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut)).alias("kept"), "distance")
