"""Benchmark items inside documents, allowing for edits.

An item of n words may differ from the passage in a document by k words. Cut
into k + 1 pieces, at least one piece must then stand in the document
unchanged. Piece hits are found by hash, and the words around each hit are
compared with the whole item by Myers' bit-parallel edit distance, with words
as the symbols.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolith.llm.words import encode, ngram_hashes, word_hashes

_MARKS = re.compile(r"[\W_]+")
#: Words of benchmark items that one pass over the documents looks for, which bounds what tasks receive.
BLOCK_WORDS = 500_000


def normalise(text: str | None) -> bytes:
    """Lower-cased letters and digits; everything else separates words."""
    return encode(_MARKS.sub(" ", (text or "").lower()))


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to a passage of ``words``, and the end of the first such passage."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        at[word] |= 1 << i
    up, down, score = full, 0, size
    best, end = size, 0
    for place, word in enumerate(words.tolist(), 1):
        equal = at.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        more = down | (full & ~(diagonal | up))
        less = up & diagonal
        score += bool(more & top) - bool(less & top)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~(diagonal | more)), more & diagonal
        if score < best:
            best, end = score, place
    return best, end


class Pieces:
    """Items and the hashes of their pieces, by piece length."""

    def __init__(self, items: list[tuple[int, str | None]], error_rate: float):
        self.items = []
        found = defaultdict(list)
        for item_id, text in items:
            words = word_hashes(normalise(text))
            if not len(words):
                continue
            budget = int(len(words) * error_rate)
            length = len(words) // (budget + 1)
            hashes = ngram_hashes(words, length)
            found[length] += [(int(hashes[k * length]), len(self.items), k * length) for k in range(budget + 1)]
            self.items.append((item_id, words, budget))
        self.by_length = {}
        for length, pieces in found.items():
            pieces.sort()
            self.by_length[length] = (np.array([p[0] for p in pieces], np.uint64), [p[1:] for p in pieces])

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item_id, distance, end) of the best passage for each item within its budget."""
        best: dict[int, tuple[int, int]] = {}
        seen = set()
        for length, (hashes, pieces) in self.by_length.items():
            runs = ngram_hashes(words, length)
            low = np.searchsorted(hashes, runs)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
            for place in hit.tolist():
                k = int(low[place])
                while k < len(hashes) and hashes[k] == runs[place]:
                    number, offset = pieces[k]
                    k += 1
                    start = place - offset
                    if (number, start) in seen:
                        continue
                    seen.add((number, start))
                    _, item, budget = self.items[number]
                    begin = max(0, start - budget)
                    distance, end = best_match(item, words[begin : start + len(item) + budget])
                    if distance <= budget:
                        best[number] = min(best.get(number, (distance, begin + end)), (distance, begin + end))
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        words = len((row.text or "").split())
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += words
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.15) -> DataFrame:
    """Benchmark items that occur in documents with at most ``error_rate`` of their words edited.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Returns one row per document row and
    item: doc_id, item_id, distance (word edits) and end_word (number of
    normalised words up to the end of the best passage, the first one on
    ties). Null and empty texts, of documents or items, match nothing, and
    neither does an item of marks alone. An item of one word matches every
    text with that word; leave such items out where that is too much. Items go
    to the tasks in blocks of at most ``BLOCK_WORDS`` words, with one pass over
    the documents for each.
    """
    schema = "doc_id long, item_id long, distance int, end_word long"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = docs.sparkSession.createDataFrame([], schema)
    for number, block in enumerate(_item_blocks(items)):

        def find(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            pieces = Pieces(block, error_rate)
            for batch in batches:
                rows = []
                for doc_id, text in zip(*batch.columns, strict=True):
                    found = pieces.matches(word_hashes(normalise(text.as_py())))
                    rows += [(doc_id.as_py(), *match) for match in found]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["doc_id", "item_id", "distance", "end_word"],
                    )

        found = docs.mapInArrow(find, schema)
        result = found if number == 0 else result.union(found)
    return result


def _clean_of(block: list[tuple[int, str | None]], error_rate: float) -> Callable[..., Column]:
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(block, error_rate)
        for part in texts:
            yield pa.array([not pieces.matches(word_hashes(normalise(text.as_py()))) for text in part], pa.bool_())

    return F.arrow_udf(clean, "boolean")


def drop_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.15) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, whatever their doc_id."""
    for block in _item_blocks(items):
        docs = docs.where(_clean_of(block, error_rate)("text"))
    return docs
