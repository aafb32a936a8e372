"""Many literal patterns at once: one pass over a text instead of one per rule.

A few dozen rules are quickest as expressions inside the JVM.  Past that the
patterns go into one automaton that reads each text once, however many there
are; results are the same.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Rewrite(NamedTuple):
    """One scrub rule; see :func:`faultline.operators.text.scrub_steps` for the kinds."""

    priority: int
    rule_id: int
    kind: str
    search: str
    replacement: str
    ignore_case: bool


class Pattern(NamedTuple):
    """One literal keyword rule."""

    rule_id: int
    match_kind: str
    pattern: str
    ignore_case: bool


def folded(text: str) -> str:
    """``text`` without case, each character still at its place."""
    out = text.upper().lower()
    if len(out) == len(text):
        return out
    return "".join(f if len(f := c.upper().lower()) == 1 else c for c in text)


def _automaton(words: dict[str, object]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, value in words.items():
        found.add_word(word, value)
    found.make_automaton()
    return found


class Replacer:
    """One pass of literal replacements; the leftmost match wins, then the first rule."""

    def __init__(self, rules: list[Rewrite]):
        self.replacement = [r.replacement for r in rules]
        self.exact = self._words(rules, False)
        self.any_case = self._words(rules, True)

    @staticmethod
    def _words(rules: list[Rewrite], ignore_case: bool):
        words: dict[str, object] = {}
        for i, r in enumerate(rules):
            if r.search and r.ignore_case == ignore_case:
                word = folded(r.search) if ignore_case else r.search
                words.setdefault(word, (i, len(word)))
        return _automaton(words) if words else None

    def __call__(self, text: str) -> str:
        found = [(end + 1 - size, i, size) for words, form in ((self.exact, str), (self.any_case, folded))
                 if words for end, (i, size) in words.iter(form(text))]
        out, at = [], 0
        for start, i, size in sorted(found):
            if start >= at:
                out += text[at:start], self.replacement[i]
                at = start + size
        return "".join([*out, text[at:]]) if out else text


def _replace_once(rule: Rewrite) -> Callable[[str], str]:
    def step(text: str) -> str:
        at = text.lower().find(rule.search.lower()) if rule.ignore_case else text.find(rule.search)
        return text if at < 0 else text[:at] + rule.replacement + text[at + len(rule.search):]

    return step if rule.search else str


def _affix(rule: Rewrite) -> Callable[[str], str]:
    size = len(rule.search)
    search = rule.search.lower() if rule.ignore_case else rule.search

    def step(text: str) -> str:
        probe = text.lower() if rule.ignore_case else text
        if rule.kind == "remove_start":
            return text[size:] if probe.startswith(search) else text
        return text[:len(text) - size] if probe.endswith(search) else text

    return step if size else str


def _map_chars(rule: Rewrite) -> Callable[[str], str]:
    to: dict[int, str] = {}
    for i, c in enumerate(rule.search):
        to.setdefault(ord(c), rule.replacement[i:i + 1])
    return lambda text: text.translate(to)


_STEPS: dict[str, Callable[[Rewrite], Callable[[str], str]]] = {
    "remove": lambda r: Replacer([r._replace(replacement="")]),
    "replace_once": _replace_once,
    "remove_start": _affix,
    "remove_end": _affix,
    "chars": _map_chars,
    "chomp": lambda r: lambda text: re.sub(r"(\r\n|\n|\r)\Z", "", text),
}


@lru_cache(maxsize=4)
def rewriter(rules: tuple[Rewrite, ...]) -> Callable[[str], str]:
    """All rules as one function, by priority and id; built once per worker."""
    steps, passes = [], set()
    for r in sorted(rules, key=lambda r: (r.priority, r.rule_id)):
        if r.kind != "replace":
            steps.append(_STEPS[r.kind](r))
        elif r.priority not in passes:
            passes.add(r.priority)
            steps.append(Replacer([x for x in sorted(rules, key=lambda x: x.rule_id)
                                   if x.priority == r.priority and x.kind == "replace"]))

    def rewrite(text: str) -> str:
        for step in steps:
            text = step(text)
        return text

    return rewrite


def rewritten(text: Column, rules: tuple[Rewrite, ...]) -> Column:
    """``text`` after all rules; NULL stays NULL."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        rewrite = rewriter(rules)
        return texts.map(lambda t: None if t is None else rewrite(t))

    return run(text)


class Matcher:
    """Which patterns a text matches, and how often each occurs without overlaps."""

    def __init__(self, rules: tuple[Pattern, ...]):
        self.words = []
        for ignore_case in (False, True):
            words: dict[str, tuple[int, list[Pattern]]] = {}
            for r in rules:
                if r.ignore_case == ignore_case:
                    words.setdefault(r.pattern, (len(r.pattern), []))[1].append(r)
            self.words.append(_automaton(words) if words else None)

    def __call__(self, text: str, lower: str) -> list[tuple[int, int]]:
        hits: dict[int, int] = {}
        for words, form in zip(self.words, (text, lower)):
            until: dict[int, int] = {}
            for end, (size, rules) in words.iter(form) if words else ():
                start, end = end + 1 - size, end + 1
                if start < until.get(id(rules), 0):
                    again = ()
                else:
                    until[id(rules)] = end
                    again = rules
                for r in rules:
                    if r.match_kind == "contains":
                        if again:
                            hits[r.rule_id] = hits.get(r.rule_id, 0) + 1
                    elif ((r.match_kind == "ends_with" or start == 0) and
                          (r.match_kind == "starts_with" or end == len(form))):
                        hits[r.rule_id] = 1
        return list(hits.items())


@lru_cache(maxsize=16)
def matcher(rules: tuple[Pattern, ...]) -> Matcher:
    """Built once per worker."""
    return Matcher(rules)


def matches(text: Column, lower: Column, rules: tuple[Pattern, ...]) -> Column:
    """``array<struct<rule_id, n>>`` of the rules that match; patterns must not be empty.

    Patterns that ignore case are given in lower case.
    """

    @F.pandas_udf("array<struct<rule_id: bigint, n: bigint>>")
    def run(texts: pd.Series, lowers: pd.Series) -> pd.Series:
        match = matcher(rules)
        return pd.Series([[{"rule_id": i, "n": n} for i, n in match(t, low)] if t is not None else []
                          for t, low in zip(texts, lowers)], dtype=object)

    return run(text, lower)
