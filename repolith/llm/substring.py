"""Removal of passages that occur more than once, found by level-wise doubling.

Every window of ``window`` words is first judged by a quarter of its length,
then by half, then whole. At each length it is represented by one run of that
many words inside it, the one of the smallest hash, which is the same wherever
the window occurs. Only windows whose run is repeated are extended to twice the
length; the others are unique. Neighbouring windows mostly share their run, so
a table row stands for a whole stretch of windows, and stretches that are equal
in all places are settled together, without a row per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolith.llm.staging import stage, unstage
from repolith.llm.words import encode, ngram_hashes, span_hashes, word_hashes

_STRETCH = "doc_id long, text_hash long, run long, stretch long, first int, last int"
#: Windows whose runs are compared at once, to bound memory on long texts.
_CHUNK = 65_536


def stretches(parts: list[np.ndarray], window: int, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share their run, in many word arrays at once.

    Returns the hash of the run, the hash of the stretch, the number of the
    array it is in, and its first and last window start there.
    """
    sizes = np.array([len(part) for part in parts])
    words = np.concatenate(parts)
    owner = np.repeat(np.arange(len(parts)), sizes)
    starts = np.flatnonzero(owner[: len(words) - window + 1] == owner[window - 1 :]) if len(words) >= window else owner[:0]
    if not len(starts):
        none = np.empty(0, np.uint64)
        return none, none, starts, starts, starts
    runs = ngram_hashes(words, length)
    width = window - length + 1
    chosen = []
    for at in range(0, len(runs) - width + 1, _CHUNK):
        view = np.lib.stride_tricks.sliding_window_view(runs[at : at + _CHUNK + width - 1], width)
        chosen.append(view.argmin(axis=1) + np.arange(at, at + len(view)))
    chosen = np.concatenate(chosen)[starts]
    owner = owner[starts]
    opens = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])))
    first, last = starts[opens], starts[np.append(opens[1:], len(starts)) - 1]
    chosen, owner = chosen[opens], owner[opens]
    whole = span_hashes(words, first, last + window, 1) + (chosen - first).astype(np.uint64)
    offset = (np.cumsum(sizes) - sizes)[owner]
    return runs[chosen], whole, owner, first - offset, last - offset


def _rows(batch: pa.RecordBatch, parts: list[np.ndarray], offsets: np.ndarray, window: int, length: int) -> pa.RecordBatch:
    """Stretches in the word arrays of a batch's rows, which begin at ``offsets`` of their texts."""
    runs, whole, owner, first, last = stretches(parts, window, length)
    at = offsets[owner]
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").take(pa.array(owner)),
            batch.column("text_hash").take(pa.array(owner)),
            pa.array(runs.view(np.int64)),
            pa.array(whole.view(np.int64)),
            pa.array((first + at).astype(np.int32)),
            pa.array((last + at).astype(np.int32)),
        ],
        ["doc_id", "text_hash", "run", "stretch", "first", "last"],
    )


def _of_texts(docs: DataFrame, window: int, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words = [word_hashes(encode(text.as_py())) for text in part.column("text")]
                yield _rows(part, words, np.zeros(len(words), np.int64), window, length)

    return docs.mapInArrow(find, _STRETCH)


def _of_segments(segments: DataFrame, window: int, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                words = [np.frombuffer(data, np.uint64) for data in part.column("words").to_pylist()]
                yield _rows(part, words, part.column("offset").to_numpy(), window, length)

    return segments.mapInArrow(find, _STRETCH)


def _ranges(rows: DataFrame) -> DataFrame:
    """Window ranges by document; at most as many as the document has windows."""
    return rows.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    ranges = ranges.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "ranges")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    return docs.join(ranges, same, how)


def _segments(docs: DataFrame, ranges: DataFrame, window: int) -> DataFrame:
    """Word hashes of the stretches still undecided after the first length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for doc_id, key, text, spans in zip(*(c.slice(at, 256) for c in batch.columns), strict=True):
                    words = word_hashes(encode(text.as_py()))
                    for span in spans.as_py():
                        part = words[span["first"] : span["last"] + window]
                        out.append((doc_id.as_py(), key.as_py(), span["first"], part.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), _SEGMENT_TYPES, strict=True)],
                    ["doc_id", "text_hash", "offset", "words"],
                )

    open_docs = _with_ranges(docs, ranges, "inner").select("doc_id", "text_hash", "text", "ranges")
    return open_docs.mapInArrow(cut, "doc_id long, text_hash long, offset int, words binary")


_SEGMENT_TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.binary())


def _narrow(segments: DataFrame, undecided: DataFrame, window: int) -> DataFrame:
    """The parts of segments that the next length has to judge."""
    inside = (F.col("first") >= F.col("offset")) & (F.col("last") + window <= F.col("offset") + F.length("words") / 8)
    found = undecided.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"), "first", "last")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
    start = (F.col("first") - F.col("offset")) * 8 + 1
    size = (F.col("last") - F.col("first") + window) * 8
    return segments.join(found, same & inside).select(
        "doc_id", "text_hash", F.col("first").alias("offset"), F.substring("words", start, size).alias("words")
    )


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Ranges (first, last) of starts of the windows that occur more than once, by doc_id and text_hash."""
    lengths = [-(-window // 4), -(-window // 2), window]  # each about twice the one before
    settled = None
    segments = None
    for length in lengths:
        rows = _of_texts(docs, window, length) if segments is None else _of_segments(segments, window, length)
        rows = stage(rows, "stretches")
        if length == window:
            unstage(segments)
            counts = rows.groupBy("run", "stretch").count().where("count > 1").select("run", "stretch")
            done = rows.join(stage(counts, "repeated-runs"), ["run", "stretch"], "left_semi")
            return settled.union(done.select("doc_id", "text_hash", "first", "last"))
        counts = (
            rows.groupBy("run")
            .agg(F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
            .where("n > 1")
            .select("run", (F.col("low") == F.col("high")).alias("alike"))
        )
        counts = stage(counts, "repeated-runs")
        judged = stage(rows.join(counts, "run").select("doc_id", "text_hash", "first", "last", "alike"), "judged")
        unstage(rows, counts)
        done = judged.where("alike").drop("alike")
        settled = done if settled is None else settled.union(done)
        undecided = judged.where("not alike").drop("alike")
        if segments is None:
            segments = stage(_segments(docs, _ranges(undecided), window), "segments")
        else:
            wider, segments = segments, stage(_narrow(segments, undecided, window), "segments")
            unstage(wider)


def _once(docs: DataFrame, copied: DataFrame) -> DataFrame:
    """``docs`` with one row for each of the keys in ``copied``."""
    found = copied.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & F.col("text_hash").eqNullSafe(F.col("of_hash"))
    copies = docs.join(found, same, "left_semi").groupBy("doc_id", "text_hash").agg(F.min("text").alias("text"))
    return docs.join(found, same, "left_anti").union(copies)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the words of any ``window``-word passage that occurs more than once.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Passages
    are judged on the input: all occurrences go, in the same text or in others.
    Returns doc_id, n_words, n_removed and kept_text, the remaining words
    joined by one space, one row per input row. A null or empty text has no
    words; texts shorter than the window stay whole; repeated rows are
    occurrences of each other's passages. ``window`` is two words or more.
    """
    if window < 2:
        raise ValueError("a passage has two words at least")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    # All passages of a row that is there twice are repeated, so one such row is enough for judging the others.
    copied = stage(docs.groupBy("doc_id", "text_hash").count().where("count > 1").drop("count"), "repeated-rows")
    repeated = repeated_windows(docs if copied.isEmpty() else _once(docs, copied), window)
    whole = F.lit(None).cast("int")
    ranges = _ranges(repeated.union(copied.select("doc_id", "text_hash", whole.alias("first"), whole.alias("last"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                total, removed, kept = [], [], []
                for text, spans in zip(part.column("text"), part.column("ranges"), strict=True):
                    words = encode(text.as_py()).split()
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    spans = spans.as_py() or []
                    if any(span["first"] is None for span in spans):  # a repeated row
                        spans = [{"first": 0, "last": len(words) - window}] if len(words) >= window else []
                    for span in spans:
                        edge[span["first"]] += 1
                        edge[span["last"] + window] -= 1
                    stay = np.cumsum(edge)[:-1] == 0
                    left = [word for word, keep in zip(words, stay, strict=True) if keep] if not stay.all() else words
                    total.append(len(words))
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    found = _with_ranges(docs, ranges, "left").select("doc_id", "text", "ranges")
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
