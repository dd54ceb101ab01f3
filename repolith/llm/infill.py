"""Fill-in-the-middle training texts.

A share of the texts is cut into prefix, middle and suffix and put together
anew, each part behind its mark, so that a model learns to write the middle.

Cuts are found in the UTF-8 bytes but counted in characters. The exception
index of a text records only its multibyte characters: where they stand and by
how many bytes they exceed one. A binary search in it converts a place from
bytes to characters or back; stretches of ASCII need arithmetic alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
WORDS, CHARACTERS = "words", "characters"
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class ExceptionIndex:
    """Multibyte characters of a UTF-8 text: their places in bytes and in characters, and the bytes over one so far."""

    def __init__(self, data: np.ndarray):
        self.n_bytes = len(data)
        self.bytes = np.flatnonzero(data >= 0xC0)
        leads = data[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (leads >= 0xE0) + (leads >= 0xF0), dtype=np.int64)))
        self.chars = self.bytes - self.excess[:-1]

    @property
    def n_chars(self) -> int:
        return self.n_bytes - int(self.excess[-1])

    def to_chars(self, place: int) -> int:
        """Number of characters before a byte that begins a character, or before the end."""
        return place - int(self.excess[np.searchsorted(self.bytes, place)])

    def to_bytes(self, place: int) -> int:
        """Number of bytes before a character."""
        return place + int(self.excess[np.searchsorted(self.chars, place)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Where the words of a text end in bytes; white space belongs to the word after it, at the end it is one more."""
    space = _SPACE[data]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def _draws(seed: int, key: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and a document's id alone."""
    text = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(text[at : at + 8], 16) for at in range(0, 32, 8)]


def rearrange(data: bytes, draws: Sequence[int], marks: Sequence[bytes], percent: int, suffix_first: int, unit: str) -> tuple:
    """Number of units, form, characters of prefix and middle (none if plain), and the new text."""
    chars = np.frombuffer(data, np.uint8)
    index = ends = None
    if unit == WORDS:
        ends = word_ends(chars)
        n = len(ends)
    else:
        index = ExceptionIndex(chars)
        n = index.n_chars
    if not data or draws[2] % 100 >= percent or any(mark in data for mark in marks):
        return n, PLAIN, None, None, data
    cuts = sorted(draw % (n + 1) for draw in draws[:2])
    if unit == WORDS:
        index = ExceptionIndex(chars)
        first, second = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
        cuts = [index.to_chars(first), index.to_chars(second)]
    else:
        first, second = map(index.to_bytes, cuts)
    prefix, middle, suffix = marks[0] + data[:first], marks[2] + data[first:second], marks[1] + data[second:]
    if draws[3] % 100 < suffix_first:
        return n, SUFFIX_FIRST, cuts[0], cuts[1] - cuts[0], suffix + prefix + middle
    return n, PREFIX_FIRST, cuts[0], cuts[1] - cuts[0], prefix + suffix + middle


def _check_marks(marks: Sequence[str]) -> None:
    """Marks must be found again wherever they stand: none may begin with the end of one, or hold one."""
    for i, one in enumerate(marks):
        for j, other in enumerate(marks):
            overlap = any(one.endswith(other[:n]) for n in range(1, len(other)))
            if not one or overlap or (i != j and other in one):
                raise ValueError(f"marks {one!r} and {other!r} can't be told apart in every text")


def with_infill(
    docs: DataFrame,
    percent: int = 50,
    suffix_first: int = 80,
    seed: int = 42,
    unit: str = WORDS,
    marks: Sequence[str] = MARKS,
    column: str = "infill",
) -> DataFrame:
    """``docs`` with a struct ``column``: n (units), form, prefix_chars, middle_chars and text.

    ``percent`` of the texts are cut at two random places between ``unit``s,
    ``suffix_first`` percent of these with the suffix before the prefix. The
    choice depends on ``seed`` and ``doc_id`` alone, so repeated rows come out
    alike; rows without an id share their draws. Null and empty texts, and
    those that hold a mark, stay as they are (null as empty).
    """
    if unit not in (WORDS, CHARACTERS):
        raise ValueError(f"unit must be {WORDS!r} or {CHARACTERS!r}")
    _check_marks(marks)
    encoded = [mark.encode() for mark in marks]
    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("text", pa.binary())]

    def build(keys: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [
            rearrange(text or b"", _draws(seed, key), encoded, percent, suffix_first, unit)
            for key, text in zip(keys.to_pylist(), (text.as_py() for text in texts.cast(pa.binary())), strict=True)
        ]
        columns = zip(*rows, strict=True) if rows else ([] for _ in fields)
        arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)]
        arrays[-1] = arrays[-1].cast(pa.string())
        return pa.StructArray.from_arrays(arrays, [name for name, _ in fields])

    schema = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,text:string>"
    return docs.withColumn(column, F.arrow_udf(build, schema)(F.col("doc_id").cast("long"), "text"))


def restore(infill: str = "infill", marks: Sequence[str] = MARKS) -> Column:
    """The text that an ``infill`` struct was made from, put together from its text and form alone."""
    text, form = F.col(infill)["text"], F.col(infill)["form"]
    parts = F.split(text, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
        .when(form == SUFFIX_FIRST, F.concat(second, middle, first))
        .otherwise(text)
    )
