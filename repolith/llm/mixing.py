"""Mix sources to target weights, by a low-discrepancy schedule of equal blocks.

The words of a source, its documents in shuffled order, are a stream cut into
equal blocks. The mix is a row of slots, each filled by one block. Slot i takes
the i-th point of a golden-ratio lattice, and the point's place among the
cumulated block counts names the source, so every stretch of the mix has all
sources in nearly their target shares. The k-th slot of a source takes its k-th
block; a source that is wanted longer than it is starts again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolith.llm.ranking import number_rows, sum_before
from repolith.llm.staging import stage, unstage
from repolith.llm.words import WORD

BLOCK_WORDS = 1_024
#: Parts of a source whose document order is worked out independently.
_PARTS = 1_024
#: Slots that one row of the schedule is spread into at once.
_RUN = 65_536


def _unit(sources: DataFrame, wanted: float, passes: int) -> float:
    """Words per unit of weight at which the sources, none over ``passes`` times its size, give ``wanted`` words.

    Each pass fixes the sources that would be over and shares out the rest
    again. The unit only grows, and few passes settle it.
    """
    unit = 0.0
    while True:
        over = F.col("source_size") * passes < F.col("weight") * unit
        sums = sources.agg(
            F.sum(F.when(over, F.col("source_size"))).alias("fixed"),
            F.sum(F.when(~over, F.col("weight").cast("decimal(24,9)"))).alias("free"),
        ).first()
        if not sums.free:
            return math.inf
        following = (wanted - passes * (sums.fixed or 0)) / float(sums.free)
        if following <= unit:
            return unit
        unit = following


def plan_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.0, passes: int = 2) -> DataFrame:
    """Words wanted of each source: source, source_no, source_size, target.

    ``sizes`` has source and source_size, one row per source. ``weights`` are
    dealt in order of name by code point, null last, and repeat. The targets
    sum to ``share`` times all words; none is over ``passes`` times its source,
    and what that cuts off goes to the others by weight.
    """
    if min(weights) <= 0 or not 0 <= share <= passes:
        raise ValueError("weights must be positive, and the share from 0 to the number of passes")
    named = sizes.withColumns({"all": F.lit(0), "unnamed": F.col("source").isNull()})
    numbered = number_rows(named, "all", "unnamed", "source").withColumnRenamed("position", "source_no")
    dealt = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = stage(numbered.select("source", "source_no", "source_size", dealt.alias("weight")), "weighted-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(F.col("weight") * _unit(sources, share * total, passes), F.col("source_size") * float(passes))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _schedule(sources: DataFrame) -> DataFrame:
    """Table slot, source_no, block: which block fills each slot.

    ``sources`` has source_no and blocks. Their blocks are laid out one source
    after the other; slot i takes the point i * step modulo the number of all
    blocks. So each point knows its slot, and slots are ranked per source in parts.
    """
    total = sources.agg(F.sum("blocks")).first()[0] or 1
    near = round(total / ((1 + math.sqrt(5)) / 2)) or 1
    step = next(a for a in range(near, near + 2 * total) if math.gcd(a, total) == 1)
    back = pow(step, -1, total) if total > 1 else 0
    runs = (
        sum_before(sources, "source_no", "blocks", "first")
        .where("blocks > 0")
        .withColumn("run", F.explode(F.expr(f"sequence(0, (blocks - 1) div {_RUN})")))
        .repartition("source_no", "run")
    )
    begin = F.col("first") + F.col("run") * _RUN
    points = runs.select("source_no", F.explode(F.sequence(begin, F.least(begin + _RUN, F.col("first") + F.col("blocks")) - 1)).alias("point"))
    slot = (F.col("point").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)") % F.lit(total).cast("decimal(19,0)")).cast("long")
    slots = stage(points.select("source_no", slot.alias("slot")), "slots")
    slots = slots.withColumn("part", F.expr(f"slot div {math.isqrt(total) + 1}"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.groupBy("source_no", "part").count().select(
        "source_no", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot")) - 1
    return slots.withColumn("place", place).join(before, ["source_no", "part"]).select(
        "slot", "source_no", (F.col("before") + F.col("place")).alias("block")
    )


def _streams(sized: DataFrame) -> DataFrame:
    """Each document's first word in the shuffled stream of its source."""
    sized = sized.withColumn("at", F.xxhash64("doc_id", F.lit("order"))).withColumn("part", F.expr(f"pmod(at, {_PARTS})"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        sized.groupBy("source_no", "part")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    )
    inside = Window.partitionBy("source_no", "part").orderBy("at", "doc_id", "row_hash").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(parts, ["source_no", "part"])
        .withColumn("start", F.col("base") + F.col("inside"))
        .drop("at", "part", "base", "inside")
    )


@dataclass(frozen=True)
class Mix:
    """``documents``: doc_id, row_hash, source, size, source_size, target, source_no, start, one row per input row.
    ``pieces``: slot, source_no, start, doc_id, row_hash, pass_no, first_word, n_words; slots in order are the mix.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, passes: int = 2, block_words: int = BLOCK_WORDS
) -> Mix:
    """Which words of which documents make a mix of ``share`` times all words.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not
    read. A null source is a source of its own; null and empty texts have no
    words and take no part; repeated rows each take part. See ``plan_targets``
    for the weights. Each source gives its target, rounded to whole words, and
    no document more than ``passes`` times its words.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = stage(sized, "sizes")
    targets = plan_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes)
    wanted = F.round("target").cast("long")
    blocks = F.ceil(wanted / block_words)
    sources = stage(targets.withColumns({"wanted": wanted, "blocks": blocks}), "sources")
    named = sized.alias("sized").join(sources.drop("blocks").withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    documents = stage(_streams(named), "streams")
    unstage(sized)
    begin = F.col("start") + F.col("pass_no") * F.col("source_size")
    pieces = (
        documents.where("size > 0")
        .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.least(F.col("begin") + F.col("size"), "wanted"))
        .where("begin < end")
        .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
        .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("begin"), F.lit(0)))
        .withColumn("n_words", F.least("end", (F.col("block") + 1) * block_words) - F.col("begin") - F.col("first_word"))
    )
    schedule = _schedule(sources.select("source_no", "blocks"))
    pieces = pieces.join(schedule, ["source_no", "block"]).select(
        "slot", "source_no", "start", "doc_id", "row_hash", "pass_no", "first_word", "n_words"
    )
    return Mix(documents.drop("wanted"), pieces)


_WORD = re.compile(WORD)


def cut(text: str, pieces: list[tuple[int, int]]) -> list[str]:
    """Parts of a text given by first word and number of words, with the white space up to the next word."""
    starts = [m.start() for m in _WORD.finditer(text)]
    starts[0] = 0
    starts.append(len(text))
    return [text[starts[first] : starts[first + n]] for first, n in pieces]


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, passes: int = 2) -> DataFrame:
    """The mix of ``plan_mix`` as rows: the columns of ``docs``, with ``text`` cut to the piece, and ``mix_slot`` (in place of one there).

    Rows in order of mix_slot are the training order; rows of one slot stand
    together in any order.
    """
    pieces = plan_mix(docs, weights, share, passes).pieces
    pieces = pieces.select(
        F.col("row_hash").alias("mix_row"),
        F.coalesce("doc_id", F.lit(-1)).alias("mix_doc"),
        F.struct("slot", F.col("first_word").alias("first"), F.col("n_words").alias("n")).alias("piece"),
    )
    pieces = pieces.groupBy("mix_row", "mix_doc").agg(F.sort_array(F.collect_list("piece")).alias("mix_pieces"))
    # Repeated rows are one text here: its pieces already hold those of each copy.
    texts = (
        docs.select(
            F.struct("*").alias("row"),
            F.xxhash64("doc_id", "text").alias("mix_row"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("mix_doc"),
        )
        .groupBy("mix_row", "mix_doc")
        .agg(F.first("row").alias("row"))
    )

    def parts(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(texts, pieces.to_pylist(), strict=True):
            found = cut(text.as_py(), [(p["first"], p["n"]) for p in wanted])
            out.append([{"slot": p["slot"], "text": part} for p, part in zip(wanted, found, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("slot", pa.int64()), ("text", pa.string())])))

    part = F.arrow_udf(parts, "array<struct<slot:long,text:string>>")("row.text", "mix_pieces")
    return texts.join(pieces, ["mix_row", "mix_doc"]).select("row", F.explode(part).alias("part")).select(
        *(F.col("part.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "mix_slot"),
        F.col("part.slot").alias("mix_slot"),
    )
