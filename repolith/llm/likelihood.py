"""Likelihood of texts under a subword lattice.

A word can be spelled by many sequences of vocabulary pieces. Its probability is
the sum over all of them, which a forward recursion over the characters gives
without listing them. Piece probabilities come from the corpus: the vocabulary
itself segments the distinct training words, and the pieces are counted.

A text is its words and one end, which is counted like a piece. No piece spans
two words, so the probability of a text is the product of those of its words
and of the end.

Each distinct word is scored once, in a table of words. The most frequent words
travel to the documents; rare ones are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolith.llm.staging import stage
from repolith.llm.words import mix, split_words

#: Most frequent words sent to every task with their scores; all others are joined.
COMMON_WORDS = 50_000
#: Distinct words a task counts before it passes them on.
_COUNTED = 200_000
#: Words of this many characters are scored alone, so that they do not widen the tables of the others.
_LONG_WORD = 64
_SPACE = "▁"


@dataclass
class Lattice:
    """Log probabilities (base 10) of pieces, of single bytes and of a text's end."""

    pieces: dict[str, float]
    bytes_: list[float]
    end: float = 0.0

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        #: Sorted hashes of the pieces of two and more characters and their log probabilities, by length.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in {len(piece) for piece in self.pieces} - {0, 1}:
            pieces = [piece for piece in self.pieces if len(piece) == length]
            hashes = np.zeros(len(pieces), np.uint64)
            for column in _characters(pieces, length):
                hashes = _extend(hashes, column)
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], np.array([self.pieces[piece] for piece in pieces])[order]

    def spelled(self, word: str) -> float:
        """Log probability of a word, over all its segmentations into pieces."""
        text = _SPACE + word
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - self.longest), end):
                piece = self.pieces.get(text[start:end])
                if piece is not None:
                    paths.append(forward[start] + piece)
            if text[end - 1] not in self.pieces:
                paths.append(forward[end - 1] + sum(self.bytes_[b] for b in text[end - 1].encode("utf-8", "surrogatepass")))
            best = max(paths)
            forward.append(best + math.log10(sum(10 ** (path - best) for path in paths)) if len(paths) > 1 else best)
        return forward[-1]

    def _single(self, char: str) -> float:
        """Log probability of one character, by its bytes if it is no piece."""
        piece = self.pieces.get(char)
        return piece if piece is not None else sum(self.bytes_[b] for b in char.encode("utf-8", "surrogatepass"))

    def spelled_all(self, words: list[str]) -> np.ndarray:
        """``spelled`` of many words: the same recursion, one character of all words at a time."""
        scores = np.array([self.spelled(word) if len(word) >= _LONG_WORD else 0.0 for word in words])
        order = np.array(sorted((i for i, word in enumerate(words) if len(word) < _LONG_WORD), key=lambda i: -len(words[i])), np.int64)
        if not len(order):
            return scores
        texts = [_SPACE + words[i] for i in order]
        sizes = np.array([len(text) for text in texts])
        columns = _characters(texts, sizes[0])
        kinds, which = np.unique(columns, return_inverse=True)
        single = np.array([self._single(chr(kind)) for kind in kinds])[which.reshape(columns.shape)]
        forward = np.zeros((len(columns) + 1, len(texts)))
        # Hashes of the last 1, 2, ... characters.
        ends: list[np.ndarray] = []
        for end, column in enumerate(columns, 1):
            # Longer words come first.
            active = int(np.searchsorted(-sizes, -end, side="right"))
            column = column[:active]
            ends = [_extend(hashes[:active], column) for hashes in [np.zeros(active, np.uint64), *ends[: self.longest - 1]]]
            paths = [forward[end - 1, :active] + single[end - 1, :active]]
            for length, (hashes, logs) in self.by_length.items():
                if length <= end:
                    place = np.minimum(np.searchsorted(hashes, ends[length - 1]), len(hashes) - 1)
                    found = hashes[place] == ends[length - 1]
                    paths.append(np.where(found, forward[end - length, :active] + logs[place], -np.inf))
            best = np.max(paths, axis=0)
            forward[end, :active] = best + np.log10(np.sum(np.power(10.0, paths - best), axis=0))
        scores[order] = forward[sizes, np.arange(len(texts))]
        return scores


def _characters(texts: list[str], width: int) -> np.ndarray:
    """Code points of texts of at most ``width`` characters, one row per place."""
    data = "".join(text.ljust(width, "\0") for text in texts).encode("utf-32-le", "surrogatepass")
    return np.ascontiguousarray(np.frombuffer(data, np.uint32).reshape(len(texts), width).T)


def _extend(hashes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Hashes of strings after one more character each."""
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))


def _count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word, with its count in the training texts (0 if it is only in others)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
            )

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, learn in zip(*batch.columns, strict=True):
                words = split_words(text.as_py(), lower=True)
                if learn.as_py():
                    counts.update(words)
                else:
                    counts.update(dict.fromkeys(words, 0))
                if len(counts) > _COUNTED:
                    yield flush()
                    counts.clear()
        if counts:
            yield flush()

    return docs.select("text", "learn").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _learn_pieces(words: DataFrame, ends: int, model: bytes) -> Lattice:
    """Piece probabilities from the vocabulary's own segmentation of the words (word, n), each piece once more than seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        found = np.zeros(processor.vocab_size(), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                texts = [word.decode("utf-8", "replace") for word in batch.column("word").slice(at, 10_000).to_pylist()]
                pieces = processor.encode(texts, num_threads=1)
                times = np.repeat(batch.column("n").slice(at, 10_000).to_numpy(), [len(word) for word in pieces])
                np.add.at(found, np.fromiter((i for word in pieces for i in word), np.int64), times)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["piece", "n"])

    # At most one row per piece of the vocabulary.
    rows = words.select("word", "n").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    counts = np.ones(processor.vocab_size())
    for row in rows:
        counts[row.piece] += row.n
    total = counts.sum() + ends + 1
    pieces, single = {}, [0.0] * 256
    for i, log in enumerate(np.log10(counts / total).tolist()):
        if processor.is_byte(i):
            single[int(processor.id_to_piece(i)[3:-1], 16)] = log
        elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
            pieces[processor.id_to_piece(i)] = log
    return Lattice(pieces, single, math.log10((ends + 1) / total))


def score_texts(docs: DataFrame, learn: Column, model_path: str) -> DataFrame:
    """Log probability (base 10) of each text under the lattice model, and under plain word counts.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.
    ``learn`` tells which rows the models learn from (null: no).
    ``model_path`` names a ``sentencepiece`` vocabulary with byte fallback,
    read by the driver alone. Texts are lower-cased (A to Z); a text is its
    words and one end. Returns doc_id, learned, n_tokens, n_known (tokens that
    occur in the training texts), train_tokens, base_score (word counts with
    one added to each) and score, one row per input row. Null and empty texts
    are the end alone. Without training texts all counts are zero.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = stage(_count_words(docs), "words")
    ends = docs.where("learn").count()
    in_words, known_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    train_tokens, kinds = in_words + ends, known_words + (ends > 0)
    lattice = _learn_pieces(words.where("n > 0"), ends, model)

    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array(lattice.spelled_all([word.decode("utf-8", "surrogatepass") for word in texts.to_pylist()]), pa.float64())

    scored = stage(words.select("word", "n", F.arrow_udf(weigh, "double")("word").alias("score")), "scored-words")
    common = {
        row.word: (math.log10(row.n + 1), row.score, int(row.n > 0))
        for row in scored.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toLocalIterator()
    }
    common = {bytes(word): value for word, value in common.items()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with the sums over its common words, and one for each distinct rare word."""
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                for doc_id, text, learned in zip(*(c.slice(at, 512).to_pylist() for c in batch.columns), strict=True):
                    number += 1
                    total = base = score = known = 0
                    for word, n in Counter(split_words(text, lower=True)).items():
                        total += n
                        if value := common.get(word):
                            base += n * value[0]
                            score += n * value[1]
                            known += n * value[2]
                        else:
                            rows.append((number, None, None, word, n, 0.0, 0.0, 0))
                    rows.append((number, doc_id, learned, None, total, float(base), float(score), known))
                columns = zip(zip(*rows, strict=True), _READ_TYPES, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], _READ_NAMES)

    # Row numbers hold once they are written; a repeated task writes all of its rows anew.
    parts = stage(docs.mapInArrow(read, "row long, doc_id long, learned boolean, word binary, n long, base double, score double, known long"), "read-texts")
    rare = parts.where("word is not null").select("row", "word", F.col("n").alias("times"))
    joined = rare.join(scored, "word").select(
        "row",
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("boolean").alias("learned"),
        F.lit(0).cast("long").alias("n"),
        (F.col("times") * F.log10(F.col("n") + 1)).alias("base"),
        (F.col("times") * F.col("score")).alias("score"),
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"),
    )
    sums = parts.where("word is null").drop("word").union(joined).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("learned").alias("learned"),
        F.sum("n").alias("n"),
        F.sum("base").alias("base"),
        F.sum("score").alias("score"),
        F.sum("known").alias("known"),
    )
    n_tokens = F.col("n") + 1
    return sums.select(
        "doc_id",
        "learned",
        n_tokens.alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(ends + 1) - n_tokens * math.log10(train_tokens + kinds + 1)).alias("base_score"),
        (F.col("score") + lattice.end).alias("score"),
    )


_READ_NAMES = ["row", "doc_id", "learned", "word", "n", "base", "score", "known"]
_READ_TYPES = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
