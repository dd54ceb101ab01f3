"""Token counts of byte-level BPE vocabularies, by merging many pre-tokens at once.

Pre-tokens are held as one flat array of symbols with their boundaries. In each
round every pre-token merges its own lowest-ranked pair, wherever it occurs in
it; a pre-token without a ranked pair is done, and its remaining symbols are
its tokens.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split a text before merging.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters alone, which the standard library splits faster.
ASCII_PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
_NO_RANK = np.iinfo(np.int32).max
#: Symbols merged at once and known pre-tokens kept, to bound a task's memory.
_BATCH_SYMBOLS, _CACHE = 1_000_000, 1_000_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@dataclass(frozen=True)
class MergeTable:
    """Symbols of the bytes, and the ranked pairs as sorted keys with ranks and results."""

    symbols: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    special: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> MergeTable:
        """Read a ``tokenizers`` JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        return cls(
            np.array([ids[letter] for letter in _byte_letters()], np.int64),
            keys[order],
            order.astype(np.int32),
            np.array([ids[a + b] for a, b in pairs], np.int64)[order],
            tuple(token["content"] for token in spec["added_tokens"]),
        )

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pairs that start at ``place``."""
        after = np.minimum(place + 1, len(symbols) - 1)
        keys = (symbols[place] << 32) + symbols[after]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (owner[place] == owner[after]) & (after > place)
        return np.where(known, self.ranks[at], _NO_RANK), self.results[at]

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token; none may be empty."""
        counts = np.zeros(len(pieces), np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        found, results = self._pairs(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(found, starts)
            done = lowest == _NO_RANK
            counts[owner[starts[done]]] = sizes[done]
            merge = (found == np.repeat(lowest, sizes)) & (found != _NO_RANK)
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            place = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), place, 0))
            merge &= (place - run_start) % 2 == 0
            where = np.flatnonzero(merge)
            symbols[where] = results[where]
            stay = np.repeat(~done, sizes)
            stay[where + 1] = False
            symbols, owner, found, results, merge = (a[stay] for a in (symbols, owner, found, results, merge))
            # Only pairs with a merged symbol are new.
            changed = np.flatnonzero(merge | np.append(merge[1:], False)[: len(merge)])
            found[changed], results[changed] = self._pairs(symbols, owner, changed)
        return counts


class TokenCounter:
    """Counts tokens of texts, remembering pre-tokens it has met."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}
        self.find = regex.compile(PRE_TOKEN).findall
        self.find_ascii = re.compile(ASCII_PRE_TOKEN).findall
        self.special = re.compile("|".join(map(re.escape, sorted(table.special, key=len, reverse=True))) or r"(?!)")

    def _learn(self, pieces: set[str]) -> None:
        batch, encoded, size = [], [], 0
        for piece in pieces:
            batch.append(piece)
            encoded.append(piece.encode("utf-8", "surrogatepass"))
            size += len(encoded[-1])
            if size >= _BATCH_SYMBOLS:
                self.known.update(zip(batch, self.table.count(encoded).tolist(), strict=True))
                batch, encoded, size = [], [], 0
        if batch:
            self.known.update(zip(batch, self.table.count(encoded).tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string in a text is that one token."""
        split, special = [], []
        for text in texts:
            parts = self.special.split(text)
            special.append(len(parts) - 1)
            split.append([piece for part in parts for piece in (self.find_ascii if part.isascii() else self.find)(part)])
        if len(self.known) > _CACHE:
            self.known.clear()
        self._learn(set().union(*split) - self.known.keys())
        return [extra + sum(map(self.known.__getitem__, pieces)) for extra, pieces in zip(special, split, strict=True)]


def with_token_counts(docs: DataFrame, path: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` under the vocabulary file at ``path``.

    Equals what the ``tokenizers`` library gives without added special tokens,
    truncation or padding. Null and empty texts have no tokens. The file is
    read by the driver alone.
    """
    table = MergeTable.load(path)
    counters: list[TokenCounter] = []

    def count(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TokenCounter(table))
        out = []
        for at in range(0, len(texts), 256):
            out += counters[0].count([text or "" for text in texts.slice(at, 256).to_pylist()])
        return pa.array(out, pa.int64())

    return docs.withColumn(column, F.arrow_udf(count, "long")("text"))
