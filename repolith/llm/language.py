"""Language of texts, stretch by stretch, for texts that mix languages.

The script of a word narrows the languages it can be in. Each of these scores
the word by its letter triples. A Viterbi search then labels the words of a
text so that the scores are as high as possible after a penalty for every
switch of language: one borrowed word stays inside its sentence, a quoted
sentence gets its own label.

Texts are handled many at a time: one pass scores the words of all of them,
and the search takes one step in every text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolith.llm.words import mix

#: First and last code point of the letters of each script; letters elsewhere are of script "other".
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9D)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
UNKNOWN = "und"
#: Slots of the letter triples of a language; the scripts' letter counts and the number of texts follow them.
TRIPLES = 1 << 16
_SCRIPTS_AT, _TEXTS_AT = TRIPLES, TRIPLES + len(SCRIPTS) + 1
SLOTS = _TEXTS_AT + 1
#: What a switch of language costs, and the most that one word may speak against a language, in natural logarithms.
SWITCH, WORD_LIMIT = 12.0, 10.0
#: Worse than any number of switches that a better label could need.
_IMPOSSIBLE = 1_000.0
#: Least share of a language's letters for a script to count as one of its own.
_SCRIPT_SHARE = 0.005
#: Characters handled at once.
_CHUNK = 1 << 21


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point up to the last letter: its script from 1 (0: no letter), and its lower case."""
    size = SCRIPTS["han"][-1][1] + 1
    script, lower = np.zeros(size, np.uint8), np.arange(size, dtype=np.uint32)
    isalpha = np.fromiter((chr(i).isalpha() for i in range(size)), bool, size)
    script[isalpha] = len(SCRIPTS) + 1
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1][isalpha[first : last + 1]] = number
    for i in np.flatnonzero(isalpha):
        folded = chr(i).lower()
        if len(folded) == 1:
            lower[i] = ord(folded)
    return script, lower


@dataclass
class Words:
    """Words (runs of letters) of several texts: the text, the first character and the end of each, and its script.

    ``triples`` holds the slots of the words' letter triples, word after word; ``firsts`` where each word begins there.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    triples: np.ndarray
    firsts: np.ndarray


def find_words(texts: list[str]) -> Words:
    script_of, lower = _letters()
    # A space after each text parts it from the next.
    chars = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate(([0], np.cumsum([len(text) + 1 for text in texts])))
    chars = np.where(chars < len(lower), chars, 0)
    script = script_of[chars]
    letter = script > 0
    before = np.append(False, letter[:-1])
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(~letter & before)
    # 0 stands for the edge of a word; the triple that ends a word is at the character after it.
    folded = np.where(letter, lower[chars], 0).astype(np.uint64)
    one = np.append(np.uint64(0), folded[:-1])
    two = np.where(one > 0, np.append(np.zeros(min(2, len(one)), np.uint64), folded[:-2])[: len(one)], 0).astype(np.uint64)
    used = np.flatnonzero(letter | before)
    triples = mix((two[used] << np.uint64(42)) ^ (one[used] << np.uint64(21)) ^ folded[used]) >> np.uint64(48)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    sizes = ends - starts + 1
    return Words(
        owner, starts - offsets[owner], ends - offsets[owner], script[starts], triples.astype(np.int64),
        np.cumsum(sizes) - sizes,
    )


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Texts, null as empty, a bounded number of characters at a time; a longer text comes alone."""
    chunk, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if chunk and size + len(text) > _CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


@dataclass
class LanguageModel:
    """Per language: log probabilities of letter triples, the scripts it is written in, and its share of the texts."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        triples = counts[:, :TRIPLES]
        scripts = counts[:, _SCRIPTS_AT:_TEXTS_AT]
        texts = counts[:, _TEXTS_AT]
        smooth = 0.1
        return cls(
            languages,
            np.log((triples + smooth) / (triples.sum(axis=1, keepdims=True) + smooth * TRIPLES)).astype(np.float32),
            scripts >= np.maximum(1, _SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)),
            np.log((texts + 1) / (texts.sum() + len(texts))).astype(np.float32),
        )

    def word_scores(self, words: Words) -> np.ndarray:
        """One row per word: how far each language falls behind the likeliest one, 0 for all if none uses the script."""
        fits = self.scripts.T[words.script.astype(np.int64) - 1]
        scores = np.full(fits.shape, -np.inf, np.float32)
        for i in np.flatnonzero(fits.any(axis=0)):
            scores[:, i] = np.add.reduceat(self.triples[i][words.triples], words.firsts)
        scores[~fits] = -np.inf
        best = scores.max(axis=1, keepdims=True)
        with np.errstate(invalid="ignore"):
            behind = np.where(fits, np.maximum(scores - best, -WORD_LIMIT), -_IMPOSSIBLE)
        return np.where(np.isfinite(best), behind, 0).astype(np.float32)

    def label(self, words: Words, scores: np.ndarray) -> np.ndarray:
        """Number of the language of each word: the best path through each text."""
        labels = np.zeros(len(words.text), np.int64)
        if not len(labels):
            return labels
        firsts = np.flatnonzero(np.append(True, words.text[1:] != words.text[:-1]))
        sizes = np.diff(np.append(firsts, len(labels)))
        order = np.argsort(-sizes, kind="stable")
        firsts, sizes = firsts[order], sizes[order]
        # Texts still running at each step: those with more words than that.
        running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        origin = np.empty(scores.shape, np.int16)
        same = np.arange(scores.shape[1], dtype=np.int16)
        best = scores[firsts] + self.prior
        for step in range(1, sizes[0]):
            n = running[step]
            now, here = best[:n], firsts[:n] + step
            source = now.argmax(axis=1)
            switched = now[np.arange(n), source][:, None] - np.float32(SWITCH)
            stay = now >= switched
            origin[here] = np.where(stay, same, source[:, None])
            best[:n] = np.where(stay, now, switched) + scores[here]
        state = best.argmax(axis=1)
        for step in range(sizes[0] - 1, -1, -1):
            n = running[step]
            here = firsts[:n] + step
            labels[here] = state[:n]
            if step:
                state[:n] = origin[here, state[:n]]
        return labels

    def identify(self, texts: list[str]) -> list[dict]:
        """Language, score and spans of each text; see ``with_language``."""
        out = [{"language": UNKNOWN, "score": 0.0, "spans": []} for _ in texts]
        words = find_words(texts)
        if not self.languages or not len(words.text):
            return out
        scores = self.word_scores(words)
        labels = self.label(words, scores)
        n = len(self.languages)
        key = words.text * n + labels
        letters = np.bincount(key, words.end - words.start, len(texts) * n).reshape(len(texts), n)
        main = letters.argmax(axis=1)
        ours = np.flatnonzero(labels == main[words.text])
        totals = np.zeros((len(texts), n)) + self.prior
        for i in range(n):
            totals[:, i] += np.bincount(words.text[ours], scores[ours, i], len(texts))
        odds = np.exp(np.minimum(totals - totals[np.arange(len(texts)), main][:, None], 50)).sum(axis=1)
        edges = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        lasts = np.append(edges[1:], len(key)) - 1
        for first, last in zip(edges, lasts, strict=True):
            span = {"start": int(words.start[first]), "end": int(words.end[last]), "language": self.languages[labels[first]]}
            out[words.text[first]]["spans"].append(span)
        for i in np.unique(words.text):
            share = letters[i, main[i]] / letters[i].sum()
            out[i]["language"], out[i]["score"] = self.languages[main[i]], float(share / odds[i])
        return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of slots per language; a task holds few languages at once and passes on partial sums."""
    counts: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for language, sums in counts.items():
            slots = np.flatnonzero(sums)
            names = pa.array([language]).take(pa.array(np.zeros(len(slots), np.int64)))
            yield pa.RecordBatch.from_arrays([names, pa.array(slots.astype(np.int32)), pa.array(sums[slots])], ["language", "slot", "n"])
        counts.clear()

    for batch in batches:
        at = 0
        labels = batch.column("language").to_pylist()
        for texts in _chunks(batch.column("text")):
            names, numbers = np.unique(np.array(labels[at : at + len(texts)], dtype=object), return_inverse=True)
            at += len(texts)
            words = find_words(texts)
            language = numbers[words.text]
            per_triple = np.repeat(language, np.diff(np.append(words.firsts, len(words.triples))))
            for number, name in enumerate(names.tolist()):
                if name not in counts and len(counts) >= 64:
                    yield from flush()
                sums = counts.setdefault(name, np.zeros(SLOTS, np.int64))
                sums[:TRIPLES] += np.bincount(words.triples[per_triple == number], minlength=TRIPLES)
                own = language == number
                letters = np.bincount(words.script[own], words.end[own] - words.start[own], len(SCRIPTS) + 2)
                sums[_SCRIPTS_AT:_TEXTS_AT] += letters[1:].astype(np.int64)
                sums[_TEXTS_AT] += int((numbers == number).sum())
    yield from flush()


def train(docs: DataFrame, label: str = "lang", max_languages: int = 200) -> LanguageModel:
    """Learn from the ``text`` of all rows with a ``label``; null texts have no words.

    The model holds the ``max_languages`` labels with the most rows (ties by
    name), which bounds its size; all counts are sums over every text.
    """
    labelled = docs.where(F.col(label).isNotNull()).select(F.col(label).cast("string").alias("language"), "text")
    sums = labelled.mapInArrow(_count, "language string, slot int, n long").groupBy("language", "slot").agg(F.sum("n").alias("n"))
    sums = sums.groupBy("language").agg(
        F.max(F.when(F.col("slot") == _TEXTS_AT, F.col("n"))).alias("texts"),
        F.collect_list(F.struct("slot", "n")).alias("slots"),
    )
    found = sums.orderBy(F.desc("texts"), "language").limit(max_languages).toArrow()
    named = dict(zip(found["language"].to_pylist(), found["slots"], strict=True))
    counts = np.zeros((len(named), SLOTS), np.float64)
    for row, language in enumerate(sorted(named)):
        entries = named[language].values
        counts[row, entries.field("slot").to_numpy()] = entries.field("n").to_numpy()
    return LanguageModel.from_counts(sorted(named), counts)


def with_language(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a struct ``column``: language, score and spans of ``text``.

    The spans (start, end and language, in characters) are the stretches of
    one language; ``language`` is the one with the most letters, ``score`` (0
    to 1) its share of the letters times its chance against the others on
    them. Null texts, texts without letters and all texts under a model
    without languages are ``und``, with score 0 and no spans.
    """
    shape = "struct<language:string,score:double,spans:array<struct<start:int,end:int,language:string>>>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())])
    kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    def identify(texts: pa.Array) -> pa.Array:
        return pa.array([found for chunk in _chunks(texts) for found in model.identify(chunk)], kind)

    return docs.withColumn(column, F.arrow_udf(identify, shape)("text"))
