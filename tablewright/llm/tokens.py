"""Encoding many texts with a tokenizer file, reusing the ids of words met before.

Byte-pair encoding spends its time on merging characters within a word, and most words of a
corpus repeat. ``WordEncoder`` cuts texts where the tokenizer is sure to start a new piece,
encodes each distinct piece once with the tokenizers library and puts the ids together. The
result equals the library's for the whole text; a text that cannot be cut safely, or a
tokenizer whose rules are not among the known ones, is given to the library whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Any white space, for the expressions that pyarrow evaluates.
_SPACE = r"[\s\v\x{85}\p{Z}]"
#: A tokenizer that drops white space and ignores case: its normalizers, and its pieces after any contractions.
_LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_PIECES = r"('[a-z]+\|)*" + re.escape(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Borders within a word where a piece always ends, as no contraction such as 's lies across them: from a Latin letter
#: to a sign or digit, and from a sign or digit other than an apostrophe to a letter.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"  # without the dotted İ, which gets a mark of its own in lower case
_BORDERS = [rf"({_LETTER})([!-@\[-`{{-~])", rf"([!-&(-@\[-`{{-~])({_LETTER})"]
#: A space inside a run of white space: a piece may go on across it.
_UNSURE = rf"{_SPACE} ({_SPACE}|\z)|\x1f"


def read_spec(path: str) -> str:
    """The tokenizer file's JSON, small enough to travel with a task, so executors need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def cut_rule(spec: dict) -> str:
    """How texts may be cut: at ``white space`` that the tokenizer drops, ``before spaces``, or ``whole``."""
    pre, norm = spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space") and norm is None:
        return "before spaces"
    first = (pre.get("pretokenizers") or [{}])[0]
    drops = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    pieces = (first.get("pattern") or {}).get("Regex", "")
    # a special string must have a border, so that other texts can't turn into it in lower case
    distinct = all(re.search("|".join(_BORDERS), t["content"]) for t in spec.get("added_tokens", []))
    if drops and distinct and re.fullmatch(_PIECES, pieces) and (norm or {}).get("normalizers") == _LOWER_CASE:
        return "white space"
    return "whole"


class WordEncoder:
    """Token ids of whole texts; at most ``most_words`` distinct pieces stay in the cache between calls."""

    def __init__(self, spec: str, most_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.rule = cut_rule(json.loads(spec))
        self.special = [t["content"] for t in json.loads(spec).get("added_tokens", [])]
        self.most_words = most_words
        self.index: dict[str, int] = {}
        self.flat = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.sizes = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _forget(self) -> None:
        """Drop the pieces learned last until the cache has its size again; frequent ones came early."""
        while len(self.index) > self.most_words:
            self.used = int(self.starts[self.index.popitem()[1]])

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = [e.ids for e in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        n = len(self.index)
        while n + len(words) > len(self.starts):
            self.starts, self.sizes = np.resize(self.starts, 2 * len(self.starts)), np.resize(self.sizes, 2 * len(self.sizes))
        while self.used + len(flat) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.flat[self.used:self.used + len(flat)] = flat
        self.starts[n:n + len(words)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[n:n + len(words)] = sizes
        self.used += len(flat)
        self.index.update(zip(words, range(n, n + len(words))))

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache positions of all pieces of ``texts``, and the number of pieces of each text."""
        if self.rule == "white space":
            for border in _BORDERS:
                texts = pc.replace_substring_regex(texts, border, r"\1 \2")
            parts = pc.ascii_split_whitespace(texts)
        else:
            parts = pc.split_pattern(pc.replace_substring(texts, " ", "\x1f "), "\x1f")
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary
        if self.rule == "white space":  # case makes no difference; a mark might join other letters, so only plain ones change
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        words = words.to_numpy(zero_copy_only=False).tolist()
        new = list(dict.fromkeys(w for w in words if w not in self.index))
        for i in range(0, len(new), 20_000):  # the library's own results take far more room than the ids
            self._learn(new[i:i + 20_000])
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        return at[coded.indices.to_numpy(zero_copy_only=False)], pc.list_value_length(parts).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after the other, and the number of ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = self._unsure(texts)
        at, pieces = self._pieces(pc.if_else(pa.array(whole), "", texts))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(self.starts[at] - (ends - sizes), sizes) + np.arange(total)]
        counts = self._per_text(sizes, pieces)
        self._forget()
        if not whole.any():
            return ids, counts
        rows = np.flatnonzero(whole)
        found = [np.array(e.ids, np.uint32) for e in self._library(texts, rows)]
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for r, x in zip(rows, found):
            parts[r] = x
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = self._unsure(texts)
        at, pieces = self._pieces(pc.if_else(pa.array(whole), "", texts))
        counts = self._per_text(self.sizes[at], pieces)
        self._forget()
        rows = np.flatnonzero(whole)
        counts[rows] = [len(e) for e in self._library(texts, rows)]
        return counts

    def _unsure(self, texts: pa.Array) -> np.ndarray:
        if self.rule == "white space":  # special strings are found before a text is cut
            found = [pc.match_substring(texts, s).to_numpy(zero_copy_only=False) for s in self.special]
            return np.logical_or.reduce([np.zeros(len(texts), bool), *found])
        if self.rule == "whole":
            return np.ones(len(texts), bool)
        return pc.match_substring_regex(texts, _UNSURE).to_numpy(zero_copy_only=False).astype(bool)

    def _library(self, texts: pa.Array, rows: np.ndarray) -> list:
        if not len(rows):
            return []
        return self.tokenizer.encode_batch_fast(texts.take(pa.array(rows)).to_pylist(), add_special_tokens=False)

    @staticmethod
    def _per_text(sizes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(pieces)
        return sums[ends] - sums[ends - pieces]


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker, kept from task to task."""
    return WordEncoder(spec)


def release_encoders() -> None:
    """Give back the memory of this worker's encoders, for tasks that follow the encoding and need the room."""
    encoder.cache_clear()
    pa.default_memory_pool().release_unused()
