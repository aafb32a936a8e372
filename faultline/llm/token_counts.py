"""Token counts from a tokenizer compiled to a finite-state transducer.

A state says which tokens could still be under way in the current word, and
every transition carries the change in the number of tokens.  States and
transitions are compiled when a text first needs them.  Texts are read in
chunks; a chunk's summary is its effect on any state: the count between its
first and last blank, and the two open ends.  Summaries compose associatively,
so chunks can be read apart and combined in pairs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.merges import MergeRules

CHUNK = 1 << 16
# Compiled transitions and counted words kept; beyond, compiling starts afresh.
TABLE = 400_000
WORD_END = "</w>"
START = 0


class Transducer:
    """Counts tokens of words given as sequences of atoms (single-byte tokens)."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        pairs, halves = {}, {}
        for a, b in merges:
            made = vocabulary[a + b]
            pairs[vocabulary[a], vocabulary[b]] = made
            halves.setdefault(made, (vocabulary[a], vocabulary[b]))
        rank = {made: i for i, made in enumerate(halves)}
        self.rules = MergeRules(pairs, halves, rank)
        self.atoms = {t: i for t, i in vocabulary.items() if i not in halves}
        self.children: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        spelled: dict[int, list[int]] = {}
        for token in [*self.atoms.values(), *halves]:
            spelled[token] = [token] if token not in halves else [
                x for half in halves[token] for x in spelled[half]]
            node = 0
            for atom in spelled[token]:
                self.inner.add(node)
                node = self.children.setdefault((node, atom), len(self.children) + 1)
            self.token_at[node] = token
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, int] = {(-1, ()): START}
        self.content: list[tuple] = [(-1, ())]
        self.table: dict[tuple[int, int], tuple[int, int]] = {}

    def _compile(self, state: int, atom: int) -> tuple[int, int]:
        last, under_way = self.content[state]
        change, token, grown = 0, -1, []
        # (node, token before it, tokens up to there less tokens so far)
        for node, before, count in (*under_way, (0, last, 0)):
            node = self.children.get((node, atom))
            if node is None:
                continue
            found = self.token_at.get(node)
            if found is not None and token < 0 and (before < 0 or self.rules.fits(before, found)):
                token, change = found, count + 1
            if node in self.inner:
                grown.append((node, before, count))
        after = (token, tuple((n, b, c - change) for n, b, c in grown))
        number = self.states.setdefault(after, len(self.content))
        if number == len(self.content):
            self.content.append(after)
        self.table[state, atom] = number, change
        return number, change

    def count(self, atoms: list[int]) -> int:
        if len(self.table) > TABLE:
            self._reset()
        state, total, get = START, 0, self.table.get
        for atom in atoms:
            state, change = get((state, atom)) or self._compile(state, atom)
            total += change
        return total


class TokenCounter:
    """Numbers of tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    For word-level tokenizer files: white space separates words and is dropped.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        model = json.loads(library.to_str())["model"]
        if model["end_of_word_suffix"] != WORD_END:
            raise ValueError("not a tokenizer with word ends")
        self.normalise = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        special = [t.content for t in library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
        self.transducer = Transducer(vocabulary, model["merges"])
        self.counts: dict[str, int] = {"": 0}

    def _piece(self, piece: str) -> int:
        atoms, total = self.transducer.atoms, 0
        for word, _ in self.split(self.normalise(piece)):
            total += self.transducer.count(
                [*map(atoms.__getitem__, word[:-1]), atoms[word[-1] + WORD_END]])
        if len(self.counts) > TABLE:
            self.counts = {"": 0}
        self.counts[piece] = total
        return total

    def summary(self, chunk: str) -> tuple[str, int, str | None]:
        """Text up to the first blank, tokens between, text after the last blank (None without one)."""
        head, *pieces = chunk.split(" ")
        if not pieces:
            return head, 0, None
        tail, get = pieces.pop(), self.counts.get
        found = list(map(get, pieces))
        if None in found:
            found = [self._piece(p) if n is None else n for p, n in zip(pieces, found)]
        return head, sum(found), tail

    def compose(self, a: tuple[str, int, str | None], b: tuple[str, int, str | None]):
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + b[1] + self._ends(a[2] + b[0]), b[2]

    def _ends(self, piece: str) -> int:
        found = self.counts.get(piece)
        return self._piece(piece) if found is None else found

    def _plain(self, text: str) -> int:
        parts = [self.summary(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(parts) > 1:
            parts = [self.compose(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return sum(n if isinstance(n, int) else self._ends(n or "") for p in parts for n in p)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.special.search(text):
            return self._plain(text)
        return len(self.special.findall(text)) + sum(map(self._plain, self.special.split(text)))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row; NULL texts count as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(tokenizer).count
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"],
                                "n_tokens": [count(t) for t in b["text"]]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInPandas(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
