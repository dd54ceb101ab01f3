"""Personal data in texts, plain or disguised, at its place in the source.

Plain identifiers are found by pattern. A second reading finds disguised ones:
a transducer rewrites look-alike characters, spelled digits and "at" and "dot"
disguises, and remembers which source characters each written one stands for.
What the same patterns find in the rewritten text is mapped back.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin at the first digit of a run, so the look-behind changes no result; it keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from the @ so that long words cost linear time."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the undisguised identifiers, in order."""
    found = [(start, end, 0) for start, end in _emails(text)] if "@" in text else []
    if "." in text:
        for m in _IP.finditer(text):
            parts = (part.lstrip("0") for part in m[0].split("."))
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


# Cyrillic and Greek letters that look like Latin ones, with the Latin letters.
_LOOK_ALIKE = dict(
    zip(
        "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορν",
        "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXaopv",
        strict=True,
    )
)
# Digits as English words.
_SPELLED = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))
_DIGIT_WORD = "|".join(_SPELLED)
_NAME = r"[A-Za-z0-9_%+-]+"
_DOT = r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+"
_AT = r"\s*[\[({]\s*(?:at|@)\s*[\])}]\s*"
_DISGUISE = re.compile(
    # Spelled digits in a row.
    rf"(?P<digits>\b(?:{_DIGIT_WORD})(?:[\s,-]+(?:{_DIGIT_WORD}))*\b)"
    # A bracketed "at" before a host, or the bare word before a host whose dot is disguised too.
    rf"|(?P<at>(?<=[A-Za-z0-9_%+-])(?:{_AT}(?={_NAME}(?:{_DOT}|\.[A-Za-z0-9]))|\s+at\s+(?={_NAME}(?:{_DOT}))))"
    # A disguised dot between two names.
    rf"|(?P<dot>(?<=[A-Za-z0-9_%+-])(?:{_DOT})(?=[A-Za-z0-9]))",
    re.IGNORECASE,
)
_ONE_DIGIT = re.compile(_DIGIT_WORD, re.IGNORECASE)
#: So many spelled digits in a row are a number by themselves; fewer are one only as part of a longer number.
_ENOUGH_DIGITS = 5
_GAP = " \t\r\n(),-"
# What goes on with a number after spelled digits: a digit, or a dot and a digit.
_GOES_ON = re.compile(rf"[{_GAP}]*[0-9]|(?:\.|{_DOT})(?:[0-9]|(?:{_DIGIT_WORD})\b)", re.IGNORECASE)
# Greek, Cyrillic, digits of other scripts, full-width forms and mathematical letters.
_FOREIGN = re.compile("[Ͱ-ԯ٠-٩۰-۹०-९！-～\U0001d400-\U0001d7ff]")
_HINT = re.compile(
    rf"[\[({{]\s*(?:at|@|dot|\.)\s*[\])}}]|\sdot\s|\b(?:{_DIGIT_WORD})(?:[\s,-]+(?:{_DIGIT_WORD})\b|[{_GAP}]*[0-9]|\.[0-9])"
    rf"|(?:[0-9+][{_GAP}]*|\.)(?:{_DIGIT_WORD})\b",
    re.IGNORECASE,
)


def _plain_character(m: re.Match) -> str:
    """One look-alike character as ASCII, itself if it has no single such form."""
    folded = _LOOK_ALIKE.get(m[0]) or unicodedata.normalize("NFKC", m[0])
    if not folded.isascii() and folded.isdecimal():
        folded = str(unicodedata.decimal(folded))
    return folded if len(folded) == 1 and folded.isascii() else m[0]


def _in_number(text: str, start: int, end: int) -> bool:
    """Whether the spelled digits from ``start`` to ``end`` stand next to a digit, a plus sign or a dot of a number."""
    before = start
    while before and text[before - 1] in _GAP:
        before -= 1
    if before and (text[before - 1] in "0123456789+" or before == start and text[before - 1] == "."):
        return True
    return _GOES_ON.match(text, end) is not None


def rewrite(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text without disguises, and its pieces: where each begins here, in the source, and its source length or -1.

    A length of -1 marks a piece copied character by character; any other
    piece stands as a whole for that many source characters.
    """
    text = _FOREIGN.sub(_plain_character, text)  # one character for one, so places stay
    out, here, there, size = [], [], [], []
    written = copied = 0

    def put(piece: str, source: int, length: int) -> None:
        nonlocal written
        if piece:
            out.append(piece)
            here.append(written)
            there.append(source)
            size.append(length)
            written += len(piece)

    dotted = -1  # the end of the last disguised dot
    for m in _DISGUISE.finditer(text):
        if m["digits"] and m.start() != dotted and not _in_number(text, *m.span()):
            if len(_ONE_DIGIT.findall(m[0])) < _ENOUGH_DIGITS:
                continue
        if m["dot"]:
            dotted = m.end()
        put(text[copied : m.start()], copied, -1)
        if m["digits"]:
            for digit in _ONE_DIGIT.finditer(m[0]):
                put(_SPELLED[digit[0].lower()], m.start() + digit.start(), len(digit[0]))
        else:
            put("@" if m["at"] else ".", m.start(), len(m[0]))
        copied = m.end()
    put(text[copied:], copied, -1)
    return "".join(out), here, there, size


def find_all(text: str) -> list[tuple[int, int, int]]:
    """Plain identifiers, and disguised ones that no plain one of their kind covers, in order."""
    plain = find_plain(text)
    if not _HINT.search(text) and not (not text.isascii() and _FOREIGN.search(text)):
        return plain
    clear, here, there, size = rewrite(text)

    def source(place: int, end: bool) -> int:
        piece = bisect_right(here, place) - 1
        if size[piece] < 0:
            return there[piece] + place - here[piece] + end
        return there[piece] + size[piece] * end

    # Plain identifiers of one kind do not overlap, so only the last one to begin by a place can cover it.
    by_kind = [[(a, b) for a, b, k in plain if k == kind] for kind in range(len(KINDS))]
    found = list(plain)
    for start, end, kind in find_plain(clear):
        first, last = source(start, False), source(end - 1, True)
        before = bisect_right(by_kind[kind], first, key=lambda span: span[0])
        if not before or by_kind[kind][before - 1][1] < last:
            found.append((first, last, kind))
    return sorted(found, key=lambda x: (x[0], x[2]))


_SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"


def _span_rows(text: str) -> list[dict]:
    plain = set(find_plain(text))
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": (a, b, k) in plain} for a, b, k in find_all(text)]


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
    return pa.array([_span_rows(text.as_py() or "") for text in texts], kind)


def mask(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets; of overlapping ones, the first counts."""
    out, done = [], 0
    for start, end, kind in find_all(text):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if text.as_py() is None else mask(text.as_py()) for text in texts], pa.string())


def find_identifiers(docs: DataFrame) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Returns
    doc_id and spans, one row per input row: an array of kind, start, end
    (code points, end exclusive) and plain (false for a disguised identifier),
    ordered by start and then kind. A null or empty text has an empty array.
    """
    return docs.select("doc_id", F.arrow_udf(_spans, _SPANS)("text").alias("spans"))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with the identifiers in ``text`` replaced by [EMAIL], [IP], [CARD] or [PHONE]; null texts stay null."""
    return docs.withColumn("text", F.arrow_udf(_masked, "string")("text"))
