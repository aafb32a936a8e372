"""Exact token ids at corpus speed: the tokenizers library behind a word cache.

Both kinds of tokenizer file served here cut a text into words before they
merge anything, and never merge across a cut.  The texts of a group are
therefore cut at once, from the kinds of their characters, each distinct word
is merged once by the library, and the ids of a text are the joined ids of its
words.  Texts that hold one of the tokenizer's special strings go to the library
whole, and so do all texts if the file cuts them in another way, so the ids
always equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Pieces kept between batches.  Past this many, those met only once are
# forgotten, which costs time and never changes an id.
CACHE_PIECES = 400_000

# The words of tokenizers that ignore case and white space.  Byte-level ones, whose files do not state
# their rule, cut 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
LOWER_CASE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _NUMBER, _OTHER, _SPACE, _UNSEEN = range(5)
# Up to this character, lower-casing and composing text need no context.
_LAST_SIMPLE = 0x24F
# Words passed to the library in one text, and the byte between them, which UTF-8 never has.
_LINE = 100
_BETWEEN = 0xFF


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def join_ranges(pool: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``pool[start:start + size]`` of every range, joined."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(start - (ends - size), size)]


def few_at_a_time(batches: Iterable[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that results with all ids of a text stay small."""
    for b in batches:
        for i in range(0, len(b), rows):
            yield b.iloc[i:i + rows].reset_index(drop=True)


class TextEncoder:
    """Encodes texts in groups of about ``group`` characters."""

    group = 1_000_000

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        raise NotImplementedError

    def encode_many(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; none for NULL."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > self.group:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_many([text]))


class PieceCache(TextEncoder):
    """Encodes texts piece by piece and remembers the ids of every piece.

    A new piece is cut into words that encode independently, so a word met
    beside ever new punctuation is encoded once.  Subclasses say how a text
    falls into pieces, how a piece falls into words and how new words encode.
    """

    def __init__(self) -> None:
        self._reset()

    def pieces(self, texts: list[str]) -> pa.ListArray:
        """The pieces of every text, or NULL if it must be encoded whole."""
        raise NotImplementedError

    def words(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all pieces, joined, and how many each piece has.

        A word is named like the piece that holds it alone.
        """
        return pieces, np.ones(len(pieces), np.int64)

    def encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some distinct words, joined, and how many each has."""
        raise NotImplementedError

    def encode_whole(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def _reset(self) -> None:
        # A name looked up for the first time gets the next number.
        self.index: defaultdict[str, int] = defaultdict(count().__next__)
        self.pool = np.empty(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.empty(1 << 14, np.int64)
        self.sizes = np.empty(1 << 14, np.int64)
        self.uses = np.zeros(1 << 14, np.int64)

    def _numbers(self, names: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.index.__getitem__, names), np.int64, len(names))
        while len(self.index) > len(self.starts):
            self.starts = np.resize(self.starts, 2 * len(self.starts))
            self.sizes = np.resize(self.sizes, 2 * len(self.sizes))
            self.uses = np.concatenate([self.uses, np.zeros_like(self.uses)])
        return at

    def _since(self, first: int) -> list[str]:
        """The names numbered from ``first`` on."""
        return list(islice(reversed(self.index), len(self.index) - first))[::-1]

    def _forget(self) -> None:
        """Keep the pieces met twice since the last time, or oftener if that leaves too little room."""
        uses, least = self.uses[:len(self.index)], 2
        while np.count_nonzero(uses >= least) >= CACHE_PIECES // 2:
            least += 1
        often = uses >= least
        names = list(compress(self.index, often.tolist()))
        starts, sizes, pool = self.starts[:len(often)][often], self.sizes[:len(often)][often], self.pool
        self._reset()
        self._store(self._numbers(names), join_ranges(pool, starts, sizes), sizes)

    def _store(self, at: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.resize(self.pool, 2 * len(self.pool))
        self.pool[self.used:self.used + len(ids)] = ids
        self.starts[at] = self.used + np.cumsum(sizes) - sizes
        self.sizes[at] = sizes
        self.used += len(ids)

    def _learn(self, first: int) -> None:
        """Encode the pieces numbered from ``first`` on."""
        pieces = self._since(first)
        words, counts = self.words(pieces)
        at = self._numbers(words)
        np.add.at(self.uses, at, 1)
        own = np.zeros(len(self.index) - first, bool)
        own[at[at >= first] - first] = True
        names = pieces + self._since(first + len(pieces))
        new, names = first + np.flatnonzero(own), list(compress(names, own.tolist()))
        if names:
            self._store(new, *self.encode_new(names))
        several = ~own[:len(pieces)]
        at = at[np.repeat(several, counts)]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts[several])])]
        self._store(first + np.flatnonzero(several), join_ranges(self.pool, self.starts[at], sizes), np.diff(ends))

    def _known(self, pieces: list[str]) -> np.ndarray:
        """The numbers of distinct pieces."""
        if len(self.index) > CACHE_PIECES:
            self._forget()
        first = len(self.index)
        try:
            at = self._numbers(pieces)
            if len(self.index) > first:
                self._learn(first)
        except BaseException:
            self._reset()  # some names have no ids yet
            raise
        return at

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not texts:
            return
        cut = self.pieces(texts)
        coded = cut.flatten().dictionary_encode()
        place, known = coded.indices.to_numpy(), self._known(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        self.uses[known] += np.bincount(place, minlength=len(known))
        counts = pc.fill_null(pc.list_value_length(cut), 0).to_numpy()
        sizes = self.sizes[known][place]
        ids = join_ranges(self.pool, self.starts[known][place], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        for text, whole, start, end in zip(texts, cut.is_null().to_pylist(), ends, ends[1:]):
            yield self.encode_whole(text) if whole else ids[start:end]


class CachedEncoder(TextEncoder):
    """Token ids of many texts for one ``tokenizers`` file.

    Known words lie in one Arrow array, so that the words of a group of texts
    are looked up together.
    """

    group = 4_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        file = json.loads(self.tokenizer.to_str())
        self.keeps_blank = self._is_byte_level(file)
        self.cuts = self.keeps_blank or self._is_word_level(file)
        # The library's merges alone, for words that are already cut.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.widths = self._widths()
        self.shown = np.array([ord(c) for _, c in sorted(byte_characters().items())], np.uint32)
        self.shown[_BETWEEN] = ord(" ")
        self.character_kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self.names = pa.array([], pa.string())
        self.pool = np.empty(0, np.uint32)
        self.starts, self.sizes, self.uses = (np.empty(0, np.int64) for _ in range(3))

    @staticmethod
    def _is_byte_level(file: dict) -> bool:
        """Does this file cut unchanged texts into words that keep their leading blank?"""
        cut = file["pre_tokenizer"] or {}
        return (cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
                and not file["normalizer"])

    @staticmethod
    def _is_word_level(file: dict) -> bool:
        """Does this file cut composed lower-case texts into ``LOWER_CASE_WORDS``?"""
        kinds = [n["type"] for n in (file["normalizer"] or {}).get("normalizers", [])]
        cuts = (file["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (kinds == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
                and cuts[0]["pattern"].get("Regex") == LOWER_CASE_WORDS
                and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
                and not cuts[1]["use_regex"] and not cuts[1]["add_prefix_space"])

    def _widths(self) -> np.ndarray:
        """How many bytes each token stands for."""
        end = self.tokenizer.model.end_of_word_suffix or ""
        vocabulary = self.tokenizer.get_vocab()
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            widths[i] = len(token.removesuffix(end))
        return widths

    def _normal(self, text: str) -> str:
        """The text as the library cuts it."""
        if self.keeps_blank:
            return text
        if _is_latin(text) or _code_points(text).max() <= _LAST_SIMPLE:
            return text.lower()
        return self.tokenizer.normalizer.normalize_str(text)

    def _kinds(self, codes: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the library sees each character."""
        kinds = self.character_kinds[codes]
        if (new := kinds == _UNSEEN).any():
            from tokenizers import Regex, pre_tokenizers

            seen = np.unique(codes[new])
            text = "".join(map(chr, seen.tolist()))
            self.character_kinds[seen] = _OTHER
            for kind, rule in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
                found = pre_tokenizers.Split(Regex(rule), "removed", invert=True).pre_tokenize_str(text)
                self.character_kinds[[ord(c) for c, _ in found]] = kind
            kinds = self.character_kinds[codes]
        return kinds

    def _word_starts(self, codes: np.ndarray, kinds: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Which characters begin a word or white space; ``begins``: which begin a text."""
        # Three more places, so that contractions may end the last text.
        starts = np.ones(len(codes) + 3, bool)
        starts[1:len(codes)] = changes = kinds[1:] != kinds[:-1]
        if self.keeps_blank:
            # Before a word, the last white space stands alone, or is part of the word if it is a blank.
            last = changes & (kinds[:-1] == _SPACE) & ~begins[1:]
            starts[:len(codes) - 1] |= last
            starts[1:len(codes)] &= ~(last & (codes[:-1] == ord(" ")))
        else:
            starts[:len(codes)] |= kinds == _NUMBER
        starts[:len(codes)] |= begins
        marks = np.flatnonzero(codes == ord("'"))
        marks = marks[starts[marks]]
        if len(marks):
            after = np.concatenate([codes, np.zeros(3, codes.dtype)])
            ended = np.concatenate([begins, np.ones(3, bool)])
            first, second = after[marks + 1], after[marks + 2]
            short = np.isin(first, [ord(c) for c in "stmd"]) & ~ended[marks + 1]
            long = np.zeros(len(marks), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (first == ord(a)) & (second == ord(b))
            long &= ~ended[marks + 1] & ~ended[marks + 2]
            starts[marks[short | long] + 1] = False
            starts[marks[short] + 2] = True
            starts[marks[long] + 3] = True
        return starts[:len(codes)]

    def _words(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """The words of all texts, joined, and how many each text has."""
        joined = "".join(texts)
        if not joined:
            return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(joined.encode("latin-1"), np.uint8) if _is_latin(joined) else _code_points(joined)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        begins = np.zeros(len(codes) + 1, bool)
        begins[0] = begins[ends] = True
        kinds = self._kinds(codes)
        starts = self._word_starts(codes, kinds, begins[:-1])
        if not self.keeps_blank:
            kept = kinds != _SPACE
            counts = np.diff(np.searchsorted(np.flatnonzero(starts & kept), ends), prepend=0)
            codes, starts = codes[kept], starts[kept]
            joined = codes.tobytes().decode("latin-1" if codes.dtype == np.uint8 else "utf-32-le")
            at = np.flatnonzero(starts)
        else:
            at = np.flatnonzero(starts)
            counts = np.diff(np.searchsorted(at, ends), prepend=0)
        data = joined.encode()
        if len(data) > len(joined):
            at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[at]
        offsets = np.append(at, len(data)).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)), counts

    def encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some distinct words, joined, and how many each has."""
        sizes = np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        ends = np.cumsum(sizes)
        data = np.insert(np.frombuffer("".join(words).encode(), np.uint8), ends, _BETWEEN)
        shown = self.shown[data].tobytes().decode("utf-32-le")
        cuts = [0, *(ends + np.arange(1, len(ends) + 1))[_LINE - 1:-1:_LINE].tolist(), len(shown)]
        found = self.plain.encode_batch_fast([shown[i:j] for i, j in zip(cuts, cuts[1:])], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        # A word ends with the token that ends at the same byte.
        token_ends = np.cumsum(self.widths[ids])
        tokens = np.searchsorted(token_ends, ends, "right")
        if not np.array_equal(token_ends[tokens - 1], ends):
            raise ValueError("tokens do not cover the bytes of their words")
        return ids, np.diff(tokens, prepend=0)

    def _forget(self) -> None:
        """Keep the words met twice, or oftener if that leaves too little room."""
        least = 2
        while np.count_nonzero(self.uses >= least) >= CACHE_PIECES // 2:
            least += 1
        often = self.uses >= least
        self.names = self.names.filter(pa.array(often))
        self.pool = join_ranges(self.pool, self.starts[often], self.sizes[often])
        self.sizes = self.sizes[often]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.uses = np.zeros(len(self.sizes), np.int64)

    def _known(self, words: pa.StringArray) -> np.ndarray:
        """The numbers of distinct words."""
        if len(self.names) > CACHE_PIECES:
            self._forget()
        at = pc.fill_null(pc.index_in(words, value_set=self.names), -1).to_numpy().astype(np.int64)
        new = at < 0
        if new.any():
            names = words.filter(pa.array(new))
            ids, sizes = self.encode_new(names.to_numpy(zero_copy_only=False).tolist())
            at[new] = np.arange(len(self.names), len(self.names) + len(names))
            self.names = pa.concat_arrays([self.names, names])
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.uses = np.concatenate([self.uses, np.zeros(len(sizes), np.int64)])
            self.pool = np.concatenate([self.pool, ids])
        return at

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not texts:
            return
        normal = list(map(self._normal, texts)) if self.cuts else texts
        whole = [not self.cuts or any(s in t for s in self.special) for t in texts]
        words, counts = self._words(["" if w else t for w, t in zip(whole, normal)])
        coded = words.dictionary_encode()
        place, known = coded.indices.to_numpy(), self._known(coded.dictionary)
        self.uses[known] += np.bincount(place, minlength=len(known))
        sizes = self.sizes[known][place]
        ids = join_ranges(self.pool, self.starts[known][place], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        for text, all_of_it, start, end in zip(texts, whole, ends, ends[1:]):
            yield self.encode_whole(text) if all_of_it else ids[start:end]

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """One encoder per file and Python worker."""
    return CachedEncoder(path)
