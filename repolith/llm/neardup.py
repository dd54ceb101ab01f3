"""Near-duplicate documents: circulant MinHash candidates, exact Jaccard links, components.

Two permutations make the whole signature. The first spreads the shingles over
a circle of slots; coordinate k is the smallest value that the second gives to
the slots after a shift by k. Signatures are cut into bands, and documents that
share a band are candidates. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolith.llm.components import components
from repolith.llm.staging import stage, unstage
from repolith.llm.words import encode, mix, shingles

#: 30 bands of 5 rows miss a pair at similarity 0.8 with a chance of 7 in a million, at 0.85 of 2 in 100 million.
BANDS, ROWS = 30, 5
SLOTS = 1 << 22
#: Shingles whose shifted slots are looked up at once, to bound memory on long texts.
_CHUNK = 4096


@lru_cache(maxsize=1)
def _circle() -> np.ndarray:
    """The second permutation, as one row of all shifted values per slot."""
    order = np.random.default_rng(20_011).permutation(SLOTS).astype(np.int32)
    size = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((order, order[: size - 1])), size)


def bands(shingle_set: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the set's signature; none for an empty set."""
    if not len(shingle_set):
        return np.empty(0, dtype=np.uint64)
    slots = (mix(shingle_set ^ np.uint64(0xA5A5A5A5)) >> np.uint64(42)).astype(np.int64)
    signature = np.full(BANDS * ROWS, SLOTS, dtype=np.int32)
    for at in range(0, len(slots), _CHUNK):
        np.minimum(signature, _circle()[slots[at : at + _CHUNK]].min(axis=0), out=signature)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row.astype(np.uint64))
    return keys


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sizes, digests, keys = [], [], []
                for text in part.column("text"):
                    found = shingles(encode(text.as_py(), lower=True), shingle_words)
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    keys.append(bands(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys)],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle set of each text, with its document's hubs passed on."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = _lists([shingles(encode(t.as_py(), lower=True), shingle_words) for t in part.column("text")])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hubs"), sets], ["id", "hubs", "shingles"])

    return docs.select("doc_id", "hubs", "text").mapInArrow(build, "id long, hubs array<long>, shingles array<long>")


def _similar(one: str, two: str, percent: int) -> F.Column:
    shared, sizes = F.size(F.array_intersect(one, two)), F.size(one) + F.size(two)
    return shared * (100 + percent) >= sizes * percent


def _hub_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents b and their hubs a; each set is sent once per hub, a hub's own once."""
    members = sets.select(F.col("id").alias("b"), "shingles", F.explode("hubs").alias("a"))
    hubs = sets.select(F.col("id").alias("a"), F.col("shingles").alias("hub_shingles"))
    hubs = hubs.join(members.select("a").distinct(), "a", "left_semi")
    return members.join(hubs, "a").where(_similar("shingles", "hub_shingles", percent)).select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    left, right = (
        sets.select(F.col("id").alias(end), F.col("shingles").alias(name)).join(pairs.select(end).distinct(), end, "left_semi")
        for end, name in (("a", "left"), ("b", "right"))
    )
    return pairs.join(left, "a").join(right, "b").where(_similar("left", "right", percent)).select("a", "b")


def _changes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` (hub, doc, ...) with the shingles that only one of the two has; a hub's set is sent once."""
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    hubs = hubs.join(members.select("hub").distinct(), "hub", "left_semi")
    changed = F.concat(F.array_except("shingles", "hub_shingles"), F.array_except("hub_shingles", "shingles"))
    return (
        members.join(sets.select(F.col("id").alias("doc"), "shingles"), "doc")
        .join(hubs, "hub")
        .select(*members.columns, changed.alias("changed"))
    )


def _open_pairs(crowded: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that the comparison with hubs leaves open, found exactly without pairing whole buckets.

    Only buckets of three or more with a member outside the hub's component can
    hide a link. Members are compared by their changes against the hub, so what
    all texts of one template share plays no part. Two sets differ by as much
    as their changes do; if they are similar, and not both similar to the hub,
    their changes overlap. With changes in order of rarity, the first common
    one comes early enough for the rest to reach the needed overlap.
    """
    named = labels.select(F.col("id").alias("doc"), F.col("component").alias("label"))
    hubs = labels.select(F.col("id").alias("hub"), F.col("component").alias("hub_label"))
    members = (
        crowded.where("members > 2 and doc <> hub")
        .join(named, "doc", "left")
        .join(hubs, "hub", "left")
        .select("bucket", "hub", "hub_size", "doc", "size", F.coalesce("label", "doc").alias("label"), F.coalesce("hub_label", "hub").alias("hub_label"))
        .withColumn("stray", F.col("label") != F.col("hub_label"))
    )
    members = stage(members, "members")
    open_buckets = members.where("stray").select("bucket").distinct()
    open_members = members.join(open_buckets, "bucket", "left_semi").select("hub", "hub_size", "doc", "size", "label", "stray").distinct()
    changes = stage(_changes(open_members, sets), "changes")
    tokens = changes.select("hub", "doc", F.explode("changed").alias("token"))
    common = tokens.groupBy("hub", "token").count().where("count > 1")
    ordered = tokens.join(common, ["hub", "token"]).groupBy("hub", "doc").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ordered"))
    # An overlap of o is needed where 2 * o * whole >= (changes of both) * whole - (sizes of both) * rest.
    whole, rest = 100 + percent, 100 - percent
    # Changes that no other member has come first; they only count as places.
    left = F.size("ordered") - F.col("place")
    heads = (
        changes.withColumn("n_changed", F.size("changed"))
        .drop("changed")
        .join(ordered, ["hub", "doc"])
        .select("*", F.posexplode("ordered").alias("place", "item"))
        .select("hub", "hub_size", "doc", "size", "label", "stray", "n_changed", left.alias("left"), F.col("item.token").alias("token"))
        # Least overlap with a stray partner, and with any other.
        .withColumn("meets_stray", F.expr(f"2 * left * {whole} >= n_changed * {whole} + (hub_size - size) * {rest}"))
        .withColumn("meets_other", F.expr(f"stray and 2 * left * {whole} >= n_changed * {whole} - (hub_size + size) * {rest}"))
        .where("meets_stray or meets_other")
    )
    heads = stage(heads, "heads")
    partners = F.array_compact(F.array(F.when(F.col("meets_stray"), True), F.when(F.col("meets_other"), False)))
    one = heads.where("stray").withColumn("partner", F.explode(partners)).alias("one")
    two = heads.where("meets_stray").alias("two")
    needed = (F.col("one.n_changed") + F.col("two.n_changed")) * whole - (F.col("one.size") + F.col("two.size")) * rest
    pairs = (
        one.join(two, (F.col("one.hub") == F.col("two.hub")) & (F.col("one.token") == F.col("two.token")) & (F.col("one.partner") == F.col("two.stray")))
        .where("one.label <> two.label and (one.doc < two.doc or not two.stray)")
        .where(F.least("one.left", "two.left") * 2 * whole >= needed)
        .select(F.least("one.doc", "two.doc").alias("a"), F.greatest("one.doc", "two.doc").alias("b"))
        .distinct()
    )
    pairs = stage(pairs, "open-pairs")
    unstage(members, changes, heads)
    return pairs


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under the links of at least ``percent`` Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A document
    is the set of its distinct lower-cased ``shingle_words``-word shingles; one
    with fewer words is a single shingle, and one without words is linked with
    nothing. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable) and kept, one row per input row, repeated rows included; rows
    with a null doc_id are components of their own (null) and kept.

    Exact copies are one class from the start. Each class is compared with the
    hub (smallest id) of every bucket it is in, so a group of n near copies
    costs n comparisons per band, not n squared; what hubs leave open is
    compared by an exact prefix filter on the changes against the hub.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(_signatures(docs, shingle_words), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stage(known.groupBy("digest").agg(F.min("doc_id").alias("doc")), "classes")
    buckets = (
        known.join(classes.select("doc").distinct(), F.col("doc_id") == F.col("doc"), "left_semi")
        .select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    )
    hubs = (
        buckets.groupBy("bucket")
        .agg(F.min(F.struct("doc", "size")).alias("hub"), F.count("*").alias("members"))
        .where("members > 1")
        .select("bucket", "members", F.col("hub.doc").alias("hub"), F.col("hub.size").alias("hub_size"))
    )
    crowded = stage(buckets.join(hubs, "bucket"), "crowded")
    near_size = F.least("size", "hub_size") * 100 >= F.greatest("size", "hub_size") * percent
    compared = F.when(near_size & (F.col("doc") != F.col("hub")), F.col("hub"))
    compared = crowded.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set(compared).alias("hubs"))
    sets = _shingle_sets(docs.join(compared, "doc_id"), shingle_words)
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        # Copies of a row would count its shingles more than once.
        sets = sets.groupBy("id").agg(F.min(F.struct("shingles", "hubs")).alias("one")).select("id", "one.hubs", "one.shingles")
    sets = stage(sets, "shingle-sets")
    links = stage(_hub_links(sets, percent), "hub-links")
    labels = components(links)
    pairs = _open_pairs(crowded, labels, sets, percent)
    more = stage(_confirm(pairs, sets, percent), "open-links")
    unstage(crowded, sets, pairs)
    if not more.isEmpty():
        unstage(labels)
        labels = components(links.union(more))
    named = stage(
        classes.join(labels, classes.doc == labels.id, "left").select("digest", F.coalesce("component", "doc").alias("component")),
        "class-components",
    )
    unstage(classes, links, more, labels)
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Table key, row, with a key for each row that stays the same when it is read again.

    A row of a stored table is known by its file and place there. Other rows
    get a key by being written.
    """
    place = {name: F.col(f"_metadata.{name}") for name in ("file_path", "row_index")}
    try:
        paths = docs.select(place["file_path"].alias("file_path")).distinct()
        placed = docs.select(place["file_path"].alias("file_path"), place["row_index"].alias("place"), F.struct("*").alias("row"))
    except AnalysisException:
        return stage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    # One row per file: small enough for one window.
    files = stage(paths.withColumn("file_no", F.row_number().over(Window.orderBy("file_path"))), "files")
    key = F.shiftleft(F.col("file_no").cast("long"), 40) + F.col("place")
    return placed.join(files, "file_path").select(key.alias("key"), "row")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest doc_id, null last.

    Rows are told apart by a key of their own, so doc_id may be null or repeated.
    """
    keyed = _with_row_keys(docs)
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")), shingle_words, percent)
    copies = found.where("not kept").select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    copies = stage(copies, "near-copies")
    members = copies.union(copies.select(F.col("group").alias("key"), "group").distinct())
    doc_id = F.col("row.doc_id").cast("long")
    firsts = (
        members.join(keyed.select("key", F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "key").alias("order")), "key")
        .groupBy("group")
        .agg(F.min("order").alias("first"))
        .select("first.key")
    )
    gone = stage(members.select("key").join(firsts, "key", "left_anti"), "dropped-copies")
    unstage(copies)
    return keyed.join(gone, "key", "left_anti").select("row.*")
