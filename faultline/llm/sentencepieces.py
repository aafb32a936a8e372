"""SentencePiece encoding and decoding with a batched Viterbi search.

Texts are cut into words, and new words of equal length advance together, one
character at a time.  At each position the hashes of all substrings that end
there are looked up among the sorted hashes of the pieces, the best-scored
way to get there is kept with a pointer to where its last piece began, and at
the end the pointers are followed back.

A pair-merging (BPE) model scores a piece as possible or not: it may follow
the piece before it only if merging would leave the two apart, which leaves a
single path, the one the merges make.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.encoding import PieceCache, few_at_a_time, join_ranges
from faultline.llm.merges import MergeRules

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
# Slots that remember which pairs of pieces may stand side by side.
SLOT_BITS = 21
# Bits of a hash that tell most substrings from pieces.
KEY_BITS = 20


def _code_points(words: list[str]) -> np.ndarray:
    """One row per word; all have the same length."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _mixed(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _merged_halves(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The last merge that makes ``piece`` from its characters, if merging does."""
    parts = list(piece)
    while len(parts) > 1:
        ranks = [rank.get(a + b) for a, b in zip(parts, parts[1:])]
        known = [r for r in ranks if r is not None]
        if not known:
            return None
        at = ranks.index(min(known))
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return None


class PieceModel(PieceCache):
    """Encodes and decodes like the SentencePiece BPE model in ``path``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.library = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        text = {i: model.id_to_piece(i) for i in plain}
        ids = {t: i for i, t in text.items()}
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        rank = {t: order[model.get_score(i)] for t, i in ids.items()}
        halves = {i: _merged_halves(t, rank) for i, t in text.items() if len(t) > 1}
        pairs = {(ids[t[:k]], ids[t[k:]]): i for i, t in text.items() for k in range(1, len(t))
                 if t[:k] in ids and t[k:] in ids}
        self.rules = MergeRules(pairs, {i: (ids[h[0]], ids[h[1]]) for i, h in halves.items() if h},
                                {i: rank[t] for i, t in text.items()})
        self.seen_pairs = np.full(1 << SLOT_BITS, -1, np.int64)
        self.seen_fits = np.zeros(1 << SLOT_BITS, bool)
        made = [i for i in plain if len(text[i]) == 1 or halves[i]]
        self.longest = max(len(text[i]) for i in made)
        keys = np.empty(len(made), np.uint64)
        for n in range(1, self.longest + 1):
            some = [k for k, i in enumerate(made) if len(text[i]) == n]
            if some:
                keys[some] = self._prefixes(_code_points([text[made[k]] for k in some]))[:, -1]
        # Which ends of hashes occur at all; few other substrings pass.
        self.some = np.zeros(1 << KEY_BITS, bool)
        self.some[keys & np.uint64((1 << KEY_BITS) - 1)] = True
        # Characters that stand side by side in some piece; merges never cross others.
        self.joined = {t[k:k + 2] for t in map(text.get, made) for k in range(len(t) - 1)}
        by_key = np.argsort(keys)
        self.keys, self.key_ids = keys[by_key], np.array(made, np.int64)[by_key]
        # A character without a piece stands alone, as its UTF-8 bytes.
        self.unknown = size
        self.first_byte = next((i for i in range(size) if model.is_byte(i)), None)
        spelled = [b"" if model.is_control(i) or model.is_unknown(i) else bytes([i - self.first_byte])
                   if model.is_byte(i) else text[i].replace(BLANK, " ").encode() for i in range(size)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.fromiter(map(len, spelled), np.int64, size)
        self.spelled_at = np.cumsum(self.spelled_size) - self.spelled_size

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Rolling hashes of all prefixes, from the empty one on."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        mixed = _mixed(codes)
        for j in range(codes.shape[1]):
            out[:, j + 1] = out[:, j] * BASE + mixed[:, j]
        return out

    def pieces(self, texts: list[str]) -> pa.ListArray:
        return pc.split_pattern(pa.array(map(self._spaced, texts), pa.string()), " ")

    def _spaced(self, text: str) -> str | None:
        """The normal form, which has no blanks of its own, with one between pieces."""
        text = self.library.normalize(text)
        if " " in text:
            return None
        if text.startswith(BLANK) and BLANK * 2 not in text and not text.endswith(BLANK):
            return text[0] + text[1:].replace(BLANK, " " + BLANK)
        return " ".join(WORD.findall(text))

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text), np.uint32)

    def words(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        found = list(map(self._cut, pieces))
        return list(chain.from_iterable(found)), np.fromiter(map(len, found), np.int64, len(found))

    def _cut(self, piece: str) -> list[str]:
        """The parts of a piece that no merge joins."""
        if self.joined.issuperset(map(add, piece, piece[1:])):
            return [piece] if piece else []
        ends = [i for i, pair in enumerate(map(add, piece, piece[1:]), 1) if pair not in self.joined]
        return [piece[i:j] for i, j in zip([0, *ends], [*ends, len(piece)])]

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        width, unknown = self.unknown + 1, self.unknown
        pair = before * width + piece
        slot = (pair.astype(np.uint64) * BASE >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        ok = self.seen_fits[slot]
        new = np.flatnonzero(self.seen_pairs[slot] != pair)
        if len(new):
            pairs, first, at = np.unique(pair[new], return_index=True, return_inverse=True)
            fits = self.rules.fits
            found = np.array([a == unknown or b == unknown or fits(a, b)
                              for a, b in (divmod(p, width) for p in pairs.tolist())], bool)
            ok[new] = found[at]
            # Of pairs that share a slot one stays; both arrays must keep the same one.
            slots, one = np.unique(slot[new][first], return_index=True)
            self.seen_pairs[slots], self.seen_fits[slots] = pairs[one], found[one]
        return ok

    def _viterbi(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Last piece and its start for every end position of equally long words."""
        codes = _code_points(words)
        count, length = codes.shape
        prefix = self._prefixes(codes)
        piece = np.full((count, length + 1), -1, np.int64)
        begin = np.zeros((count, length + 1), np.int64)
        power = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(self.longest, BASE))])
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, self.longest) + 1)
            starts = end - sizes
            wanted = prefix[:, end, None] - prefix[:, starts] * power[sizes]
            found = np.full(wanted.shape, -1, np.int64)
            likely = self.some[wanted & np.uint64((1 << KEY_BITS) - 1)]
            some = wanted[likely]
            at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
            found[likely] = np.where(self.keys[at] == some, self.key_ids[at], -1)
            found[:, 0] = np.where(found[:, 0] < 0, self.unknown, found[:, 0])
            before = piece[:, starts]
            possible = (found >= 0) & ((starts == 0) | (before >= 0))
            check = possible & (starts > 0)
            if check.any():
                possible[check] = self._may_follow(before[check], found[check])
            best = np.where(possible, sizes, -1).argmax(axis=1)
            lane = np.arange(count)
            reached = possible[lane, best]
            piece[:, end] = np.where(reached, found[lane, best], -1)
            begin[:, end] = starts[best]
        return piece, begin

    def encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w), []).append(i)
        sizes = np.zeros(len(words), np.int64)
        runs: list[tuple[np.ndarray, np.ndarray]] = []  # words, their ids
        for length, members in by_length.items():
            step = max(1, (1 << 20) // (length * self.longest))
            for some in (members[k:k + step] for k in range(0, len(members), step)):
                ids, counts = self._followed_back([words[i] for i in some])
                sizes[some] = counts
                runs.append((np.array(some), ids))
        starts = np.empty(len(words), np.int64)
        at = 0
        for some, ids in runs:
            starts[some] = at + np.cumsum(sizes[some]) - sizes[some]
            at += len(ids)
        return join_ranges(np.concatenate([ids for _, ids in runs]), starts, sizes), sizes

    def _followed_back(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of equally long words, joined, and how many each has."""
        piece, begin = self._viterbi(words)
        lane = np.arange(len(words))
        end = np.full(len(words), len(words[0]))
        steps = []
        while end.any():
            steps.append(np.where(end > 0, piece[lane, end], -1))
            end = begin[lane, end]
        tokens = np.stack(steps[::-1], axis=1)
        used = tokens >= 0
        ids, counts = tokens[used], used.sum(axis=1)
        if (ids == self.unknown).any():
            # No piece holds such a character, so it is a word of its own.
            spelled = [[self.first_byte + b for b in w.encode()] if t == self.unknown else [t]
                       for w, t in zip(words, ids.tolist())]
            ids, counts = np.array(list(chain.from_iterable(spelled))), np.array(list(map(len, spelled)))
        return ids.astype(np.uint32), counts

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the blank that encoding puts first."""
        at = np.asarray(ids, np.int64)
        data = join_ranges(self.spelled, self.spelled_at[at], self.spelled_size[at]).tobytes()
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encoded(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, restored`` for every row.

    ``restored`` tells whether decoding the ids gives the text back.  NULL and
    empty texts have no ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for b in few_at_a_time(batches):
            texts = [t or "" for t in b["text"]]
            ids = list(pieces.encode_many(texts))
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_tokens": list(map(len, ids)),
                                "ids": [i.astype(np.int32) for i in ids],
                                "restored": [pieces.decode(i) == t for i, t in zip(ids, texts)]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, n_tokens long, ids array<int>, restored boolean")


def decoded(tokens: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, text`` from stored ids; NULL ids give NULL."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "text": [
                None if i is None else pieces.decode(i) for i in b["ids"]]})

    rows = tokens.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
