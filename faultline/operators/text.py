"""Text work over decoded messages: profiling, rule matching, extraction, scrubbing.

Rule tables are configuration; their size is checked before they are sent to
all tasks.  A few rules are matched by Spark's string functions and Java regular
expressions inside the JVM.  Many go into a dictionary that reads each text
once, whatever their number (:mod:`faultline.operators.dictionary`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faultline.functions.text import (
    char_class,
    common_prefix,
    count_occurrences,
    first_line,
    has_whitespace,
    is_ws_blank,
    mask_digit_runs,
    regex_literal,
)
from faultline.functions.times import existing_time
from faultline.operators.dictionary import Pattern, Rewrite, matches, rewritten
from faultline.schema import PAYLOAD_FIELDS

# Payload text fields that profiling and rules read: (payload name, column).
TEXT_FIELDS = [
    ("busiDesc", "busi_desc"),
    ("errDesc", "err_desc"),
    ("throwableDesc", "throwable_desc"),
    ("sysErrDesc", "sys_err_desc"),
]

# Rules that are quicker one by one, in the JVM, than as a dictionary.
FEW_RULES = 200
# Most rules that a dictionary takes; each task holds it in memory.
MAX_RULES = 1_000_000
MATCH_KINDS = ("contains", "starts_with", "ends_with", "equals")


def read_rules(rules: DataFrame, max_rows: int = MAX_RULES) -> list[Row]:
    """The rows of a rule table, after checking that there are at most ``max_rows``."""
    rows = rules.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"rule table has more than {max_rows} rows")
    return rows


def stack_fields(df: DataFrame, fields, keys=("sys_code",)) -> DataFrame:
    """One row per (row, field) with the field's payload name and its text."""
    rows = F.array(*[F.struct(F.lit(name).alias("field"), F.col(col).alias("text"))
                     for name, col in fields])
    return df.select(*keys, F.inline(rows))


# Values made up of one kind of character only (Unicode's letters, digits and case).
CHARACTER_CLASSES = {
    "alphanumeric": r"\A[\p{L}\p{Nd}]+\z",
    "letters_space": r"\A[\p{L} ]*\z",
    "alphanumeric_space": r"\A[\p{L}\p{Nd} ]*\z",
    "digits_space": r"\A[\p{Nd} ]*\z",
    "all_lower": r"\A\p{javaLowerCase}+\z",
    "all_upper": r"\A\p{javaUpperCase}+\z",
}


def _class_counts(text: Column) -> list[Column]:
    return [F.count_if(text.rlike(regex)).alias(name) for name, regex in CHARACTER_CLASSES.items()]


def text_quality_profile(decoded: DataFrame, fields=TEXT_FIELDS[:3], by=("sys_code",),
                         more: tuple[Column, ...] = ()) -> DataFrame:
    """Null, blank, character-class and length counts per group and field.

    ``more`` adds aggregates over the column ``text``.
    """
    t = F.col("text")
    prof = stack_fields(decoded, fields, by).groupBy(*by, "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("nulls"),
        F.count_if(t.isNull() | (t == "")).alias("empties"),
        F.count_if(is_ws_blank(t)).alias("blanks"),
        F.count_if(has_whitespace(t)).alias("has_whitespace"),
        F.count_if(t.rlike(r"\A\p{L}+\z")).alias("letters_only"),
        F.count_if(t.rlike(r"\A\p{Nd}+\z")).alias("digits_only"),
        F.min(F.length(t)).alias("min_len"),
        F.max(F.length(t)).alias("max_len"),
        F.min(t).alias("_lo"),
        F.max(t).alias("_hi"),
        *more,
    )
    prefix = F.when(F.col("nulls") > 0, F.lit("")).otherwise(
        common_prefix(F.col("_lo"), F.col("_hi")))
    return prof.withColumn("common_prefix", prefix).drop("_lo", "_hi")


def payload_field_profile(decoded: DataFrame) -> DataFrame:
    """Filled, distinct and single-kind values per system and payload field.

    Distinct values are told apart by their SHA-256, so no text is shuffled.
    """
    t = F.col("text")
    return stack_fields(decoded, PAYLOAD_FIELDS).groupBy("sys_code", "field").agg(
        F.count(t).alias("filled"), F.count_distinct(F.unhex(F.sha2(t, 256))).alias("distinct_values"),
        *_class_counts(t))


def _hits(df: DataFrame, fields, rules: DataFrame, by) -> DataFrame:
    """Messages hit and occurrences per rule and group; rules have a ``field`` of ``fields``."""
    rules = rules.select("rule_id", "field", "match_kind", "pattern", "ignore_case", "category",
                         F.lower("pattern").alias("pattern_lower"))
    if rules.limit(FEW_RULES + 1).count() <= FEW_RULES:
        return _hits_by_join(df, fields, rules, by)
    hits = _hits_by_dictionary(df, fields, rules.where("pattern != ''"), by)
    # Every text holds the empty pattern; a dictionary does not.
    return hits.unionByName(_hits_by_join(df, fields, rules.where("pattern = ''"), by))


def _hits_by_join(df: DataFrame, fields, rules: DataFrame, by) -> DataFrame:
    """The match itself is the join condition, so only hits leave the join."""
    # Lower-case each text once, not once per (text, rule) pair.
    texts = stack_fields(df, fields, by).where(F.col("text").isNotNull()).withColumn("text_lower", F.lower("text"))
    r = F.broadcast(rules)
    ic, kind = F.col("ignore_case"), F.col("match_kind")
    t = F.when(ic, F.col("text_lower")).otherwise(F.col("text"))
    p = F.when(ic, F.col("pattern_lower")).otherwise(F.col("pattern"))
    match = (F.when(kind == "contains", F.contains(t, p))
             .when(kind == "starts_with", F.startswith(t, p))
             .when(kind == "ends_with", F.endswith(t, p))
             .when(kind == "equals", t == p)
             .otherwise(F.lit(False)))
    hits = texts.join(r, on=(texts["field"] == r["field"]) & match)
    occ = F.when(kind == "contains", count_occurrences(t, p)).otherwise(F.lit(1))
    return hits.groupBy("rule_id", *by, "category").agg(
        F.count(F.lit(1)).alias("messages_hit"), F.sum(occ).cast("bigint").alias("occurrences"))


def _hits_by_dictionary(df: DataFrame, fields, rules: DataFrame, by) -> DataFrame:
    rows = read_rules(rules.where(F.col("match_kind").isin(*MATCH_KINDS)))
    found = []
    for name, col in fields:
        mine = tuple(Pattern(i, r["match_kind"], r["pattern_lower"] if r["ignore_case"] else r["pattern"],
                             bool(r["ignore_case"])) for i, r in enumerate(rows) if r["field"] == name)
        if mine:
            found.append(matches(F.col(col), F.lower(F.col(col)), mine))
    names = df.sparkSession.createDataFrame(
        [(i, r["rule_id"], r["category"]) for i, r in enumerate(rows)], "_rule long, rule_id long, category string")
    hits = df.select(*by, F.explode(F.concat(*found) if found else F.lit(None).cast(
        "array<struct<rule_id: bigint, n: bigint>>")).alias("hit"))
    counts = hits.groupBy(F.col("hit.rule_id").alias("_rule"), *by).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("hit.n").alias("n"))
    return counts.join(names, "_rule").groupBy("rule_id", *by, "category").agg(
        F.sum("messages").alias("messages_hit"), F.sum("n").alias("occurrences"))


def keyword_rule_hits(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages hit and occurrences per rule and system, for every payload field that ``decoded`` has."""
    fields = [(name, col) for name, col in PAYLOAD_FIELDS if col in decoded.columns]
    return _hits(decoded, fields, rules, ("sys_code",)).select(
        "rule_id", "sys_code", "category", "messages_hit", "occurrences")


def exception_class(text: Column) -> Column:
    """Class named at the head of a detail text: before the first ':' of line 1."""
    head = F.substring_index(first_line(text), ":", 1)
    return F.regexp_replace(head, r"^[ \t]+|[ \t]+\z", "")


def exception_class_counts(decoded: DataFrame) -> DataFrame:
    t = F.col("throwable_desc")
    return (decoded.where(t.isNotNull())
            .groupBy("sys_code", exception_class(t).alias("exception_class"))
            .agg(F.count(F.lit(1)).alias("messages")))


def throwable_signatures(decoded: DataFrame) -> DataFrame:
    """Detail texts grouped by first line with digit runs masked."""
    t = F.col("throwable_desc")
    sig = mask_digit_runs(first_line(t))
    return (decoded.where(t.isNotNull())
            .groupBy("sys_code", sig.alias("signature"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("row_key").alias("example_row_key")))


def _replace_pass(text: Column, rules: list) -> Column:
    """One left-to-right pass of literal replacements; output is not rescanned.

    The alternation lists rules in id order, so at the leftmost match
    position the lowest id wins.  ``split`` and ``regexp_extract_all`` walk
    the same matches; each match maps back to its rule's replacement.
    """
    live = [r for r in rules if r["search"]]
    if not live:
        return text
    alts = [("(?iu:" if r["ignore_case"] else "(?:") + regex_literal(r["search"]) + ")"
            for r in live]
    pattern = "|".join(alts)
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)

    def replacement(m: Column) -> Column:
        expr = None
        for r in live:
            same = (F.lower(m) == F.lit(r["search"].lower())) if r["ignore_case"] \
                else (m == F.lit(r["search"]))
            value = F.lit(r["replacement"] or "")
            expr = F.when(same, value) if expr is None else expr.when(same, value)
        return expr.otherwise(m)

    repl = F.transform(found, replacement)
    joined = F.array_join(F.zip_with(pieces, repl, lambda p, r: F.concat(p, F.coalesce(r, F.lit("")))), "")
    # Most texts hold no match: byte-level substring tests decide, and only
    # texts with a hit pay for the regex split.
    hit = None
    for r in live:
        probe = F.contains(F.lower(text), F.lit(r["search"].lower())) if r["ignore_case"] \
            else F.contains(text, F.lit(r["search"]))
        hit = probe if hit is None else (hit | probe)
    return F.when(hit, joined).otherwise(text)


def _replace_once(text: Column, rule) -> Column:
    """Replace the first occurrence of a literal (case-folded if asked)."""
    s = rule["search"] or ""
    if s == "":
        return text
    probe = F.lower(text) if rule["ignore_case"] else text
    pos = F.instr(probe, F.lit(s.lower() if rule["ignore_case"] else s))
    out = F.concat(F.substring(text, 1, pos - 1), F.lit(rule["replacement"] or ""),
                   F.substring(text, pos + len(s), 2_147_483_647))
    return F.when(pos > 0, out).otherwise(text)


def _affix(text: Column, rule, start: bool) -> Column:
    s = rule["search"] or ""
    if s == "":
        return text
    n = len(s)
    probe = F.lower(text) if rule["ignore_case"] else text
    lit = F.lit(s.lower() if rule["ignore_case"] else s)
    if start:
        return F.when(F.startswith(probe, lit), F.substring(text, n + 1, 2_147_483_647)).otherwise(text)
    keep = F.length(text) - n
    return F.when(F.endswith(probe, lit), F.substring(text, 1, keep)).otherwise(text)


def map_chars(text: Column, search: str, replacement: str) -> Column:
    """Map each character of ``search`` to the one at the same position of
    ``replacement``, deleting those without one.

    When no target character is also a source character the mapping is a
    chain of byte-level literal replacements, much cheaper than Spark's
    per-character ``translate``; otherwise ``translate`` keeps the mapping
    simultaneous.
    """
    pairs, seen = [], set()
    for i, ch in enumerate(search):
        if ch not in seen:
            seen.add(ch)
            pairs.append((ch, replacement[i] if i < len(replacement) else ""))
    if {t for _, t in pairs} & seen:
        return F.translate(text, search, replacement)
    out = text
    for src, dst in pairs:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def scrub_steps(rules: list) -> list:
    """Scrub rules (dicts) as an ordered list of ``Column -> Column`` steps.

    Kinds: ``replace`` (the priority's replace rules form one left-to-right
    pass), ``remove`` (every occurrence), ``replace_once`` (the first),
    ``remove_start`` / ``remove_end`` (an affix, once), ``chars`` (a
    character mapping) and ``chomp`` (one trailing line break).
    """
    steps = []
    for priority in sorted({r["priority"] for r in rules}):
        group = sorted((r for r in rules if r["priority"] == priority), key=lambda r: r["rule_id"])
        replaced = False
        for r in group:
            kind = r["kind"]
            if kind == "replace":
                if not replaced:
                    batch = [g for g in group if g["kind"] == "replace"]
                    steps.append(lambda c, b=batch: _replace_pass(c, b))
                    replaced = True
            elif kind == "remove_start":
                steps.append(lambda c, r=r: _affix(c, r, True))
            elif kind == "remove_end":
                steps.append(lambda c, r=r: _affix(c, r, False))
            elif kind == "chars":
                steps.append(lambda c, r=r: map_chars(c, r["search"] or "", r["replacement"] or ""))
            elif kind == "remove":
                steps.append(lambda c, r=r: _replace_pass(c, [{**r, "replacement": ""}]))
            elif kind == "replace_once":
                steps.append(lambda c, r=r: _replace_once(c, r))
            elif kind == "chomp":
                steps.append(lambda c: F.regexp_replace(c, r"(\r\n|\n|\r)\z", ""))
            else:
                raise ValueError(f"unknown scrub rule kind {kind!r}")
    return steps


def scrub_text(decoded: DataFrame, rules: DataFrame, column: str = "throwable_desc") -> DataFrame:
    """``row_key`` and the scrubbed text.

    See :func:`rewrite_text_columns`.
    """
    return rewrite_text_columns(decoded.select("row_key", F.col(column).alias("scrubbed")), ["scrubbed"], rules)


# Creation-time layouts accepted in payloads, in the order they are tried.
DATE_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "yyyy-MM-dd H:m", "yyyy/MM/dd",
                "yyyy-MM-dd", "yyyyMMdd")


def parse_time(c: Column, layout: str) -> Column:
    """TIMESTAMP_NTZ if the whole text has the layout and the time exists, else NULL.

    ``yyyy`` takes four digits, ``MM dd HH mm ss`` two, single letters one or
    two; other characters stand for themselves.  A layout without a date is
    read as a time of 1 January 1970.
    """
    regex, at, fields = "^", 1, {}
    for part in re.findall(r"yyyy|MM?|dd?|HH?|mm?|ss?|.", layout, re.DOTALL):
        if part[0] in "yMdHms" and part != "y":
            fields[part[0]] = (at, len(part), len(fields) + 1)
            regex += "([0-9]{1,2})" if len(part) == 1 else f"([0-9]{{{len(part)}}})"
            at = None if len(part) == 1 or at is None else at + len(part)
        elif part.isalpha():
            raise ValueError(f"unknown letter {part!r} in time layout {layout!r}")
        else:
            regex += regex_literal(part)
            at = None if at is None else at + len(part)
    regex += r"\z"

    def number(field: str, default: int) -> Column:
        if field not in fields:
            return F.lit(default)
        start, n, group = fields[field]
        # Behind a field of varying width, positions are only known to the expression.
        fixed = start is not None and n > 1
        return (F.substring(c, start, n) if fixed else F.regexp_extract(c, regex, group)).cast("int")

    return F.when(c.rlike(regex), existing_time(
        number("y", 1970), number("M", 1), number("d", 1), number("H", 0), number("m", 0), number("s", 0)))


def normalize_timestamp(c: Column, layouts=DATE_LAYOUTS) -> Column:
    """The time by the first layout that fits the whole text and names a real time, else NULL."""
    return F.coalesce(*[parse_time(c, layout) for layout in layouts])


def time_patterns(decoded: DataFrame, patterns, column: str = "payload_create_date") -> DataFrame:
    """Messages per system and first fitting layout (NULL if none fits).

    ``ambiguous`` counts those that a later layout reads as another time.
    """
    times = decoded.select("sys_code", F.array(*[parse_time(F.col(column), p) for p in patterns]).alias("times"))
    at = F.array_position(F.transform("times", lambda t: t.isNotNull()), True).cast("int") - 1
    read = times.select("sys_code", "times", at.alias("at")).select(
        "sys_code", F.get(F.array(*map(F.lit, patterns)), F.col("at")).alias("pattern"),
        F.exists("times", lambda t: F.coalesce(t != F.get("times", F.col("at")), F.lit(False))).alias("other"))
    return read.groupBy("sys_code", "pattern").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("other").alias("ambiguous"))


def normalize_create_dates(decoded: DataFrame, column: str = "payload_create_date") -> DataFrame:
    ts = normalize_timestamp(F.col(column))
    return decoded.select("row_key", ts.alias("create_ts")).select(
        "row_key", "create_ts",
        F.date_format("create_ts", "yyyy-MM-dd HH:mm:ss").alias("create_text"),
        F.col("create_ts").isNotNull().alias("valid"))


def profile_text_columns(df: DataFrame, cols, by=("sys_code",), forbidden: str | None = None) -> DataFrame:
    """Data-quality counts per group and column (see :func:`text_quality_profile`),
    with the values made up of one kind of character.

    Groups are the distinct values of all ``by`` columns, NULL included.  With
    ``forbidden`` (a set of characters) ``has_forbidden`` counts the values
    containing any of them.
    """
    more = _class_counts(F.col("text"))
    if forbidden:
        more.append(F.count_if(F.col("text").rlike(char_class(forbidden))).alias("has_forbidden"))
    return text_quality_profile(df, [(c, c) for c in cols], by, tuple(more))


def match_keyword_rules(df: DataFrame, col: str, rules: DataFrame, by=("sys_code",)) -> DataFrame:
    """Messages hit and occurrences per rule and group, for rules on one column.

    ``rules`` has ``rule_id, match_kind, pattern, ignore_case, category``.
    """
    return _hits(df, [(col, col)], rules.withColumn("field", F.lit(col)), tuple(by))


def rewrite_text_columns(df: DataFrame, cols, rules: DataFrame) -> DataFrame:
    """Apply the scrub rules (see :func:`scrub_steps`) to several text columns.

    A few rules become one projection per step, so that no step's expression
    is copied into the next; many are applied together as a dictionary.
    """
    spec = [r.asDict() for r in read_rules(rules)]
    steps = scrub_steps(spec)
    if len(spec) > FEW_RULES:
        table = tuple(Rewrite(r["priority"], r["rule_id"], r["kind"], r["search"] or "", r["replacement"] or "",
                              bool(r["ignore_case"])) for r in spec)
        return df.withColumns({c: rewritten(F.col(c), table) for c in cols})
    out = df
    for step in steps:
        out = out.withColumns({c: step(F.col(c)) for c in cols})
    return out


def overlay_range(text: Column, cover: str, start: int, end: int) -> Column:
    """``text`` with ``cover`` in place of the characters from ``start`` up to ``end``, counted from 0.

    Positions outside the text are moved to its edges, and swapped if the
    first is greater.
    """
    first, last = sorted((max(start, 0), max(end, 0)))
    return F.concat(F.substring(text, 1, first), F.lit(cover), F.substring(text, last + 1, 2_147_483_647))


def mask_text_columns(df: DataFrame, cols, start: int, end: int | None = None, mask: str = "*") -> DataFrame:
    """Every character of some text columns from ``start`` up to ``end`` replaced by ``mask``.

    Positions count from 0, or from the end of the text if negative; without
    ``end`` all that follows is masked.  NULL and shorter texts stay as they are.
    """
    def masked(c: Column) -> Column:
        size = F.length(c)

        def place(at: int | None) -> Column:
            return size if at is None else F.least(F.greatest(size + at if at < 0 else F.lit(at), F.lit(0)), size)

        first, last = place(start), place(end)
        hidden = F.concat(F.substring(c, F.lit(1), first), F.repeat(F.lit(mask), last - first),
                          F.substring(c, last + 1, size))
        return F.when(last > first, hidden).otherwise(c)

    return df.withColumns({c: masked(F.col(c)) for c in cols})


def times_from_columns(df: DataFrame, name: str, year: str, month: str, day: str, hour: str | None = None,
                       minute: str | None = None, second: str | None = None) -> DataFrame:
    """Add ``<name>_ts``, ``<name>_text`` and ``<name>_valid`` from separate number or text columns.

    Fields without a column are zero.  A NULL, a text that is no whole number or
    a time that does not exist gives NULL.
    """
    def number(c: str | None) -> Column:
        if c is None:
            return F.lit(0)
        text = F.trim(F.col(c).cast("string"))
        return F.when(text.rlike(r"^[0-9]{1,9}\z"), text).cast("int")

    ts = existing_time(*map(number, (year, month, day, hour, minute, second)))
    return df.withColumns({f"{name}_ts": ts, f"{name}_text": F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                           f"{name}_valid": ts.isNotNull()})


def normalize_timestamps(df: DataFrame, col: str, layouts=None, default=None) -> DataFrame:
    """Add ``<col>_ts``, ``<col>_text`` and ``<col>_valid`` from mixed-format text.

    ``layouts`` are tried in the order given (see :func:`parse_time`); NULL
    text takes ``default`` (a layout-conforming text) when given.
    """
    c = F.col(col) if default is None else F.coalesce(F.col(col), F.lit(default))
    ts = normalize_timestamp(c, layouts or DATE_LAYOUTS)
    return df.withColumns({f"{col}_ts": ts,
                           f"{col}_text": F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                           f"{col}_valid": ts.isNotNull()})


SHARED_TEXTS = ("busi_desc", "err_desc", "sys_err_desc", "throwable_desc")


def mask_long_numbers(text: Column) -> Column:
    """Every digit but the last two of a run of four or more becomes ``*``."""
    return F.regexp_replace(text, r"[0-9](?=[0-9]{3})|(?<=[0-9])[0-9](?=[0-9]{2})", "*")


def shareable_texts(decoded: DataFrame) -> DataFrame:
    """Message texts with user, account and order numbers partly masked."""
    return decoded.select("row_key", *[mask_long_numbers(F.col(c)).alias(c) for c in SHARED_TEXTS])


def stack_frame_hotspots(decoded: DataFrame) -> DataFrame:
    """Code locations by the number of messages whose stack trace holds them.

    A frame is what stands between ``at`` and the first parenthesis of a line.
    """
    found = F.regexp_extract_all("throwable_desc", F.lit(r"(?dm)^[ \t]*at ([^(\n]*)\("), 1)
    frames = decoded.select("row_key", "sys_code", F.posexplode(found).alias("at", "frame"))
    per_message = frames.groupBy("row_key", "sys_code", "frame").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("at"))
    return per_message.groupBy("frame").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("occurrences"),
        F.count_if(F.col("at") == 0).alias("thrown_at"), F.count_distinct("sys_code").alias("systems"))
