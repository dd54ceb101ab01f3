"""Keyed merges: last write wins within a source, then upsert into a target.

Both are skew-safe. ``last_write_wins`` is one aggregate whose partial phase
collapses a hot key to one row per input partition before the shuffle (a
window per key would send all of a hot key's rows to one task).
``keyed_upsert`` joins unique keys on both sides, so no key is hot there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"
APPLIED_SEQ = "_applied_seq"


def last_write_wins(df: DataFrame, key: str = "id", order: Sequence[str] = ("feed_seq",),
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (later arrival wins).

    Rows equal in ``order`` must be identical copies (replays); then any of
    them is the winner. Output columns: key, then ``columns`` (default: all
    other columns, order columns included).
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    packed = list(order) + [c for c in cols if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in packed])).alias(_WINNER)
    return df.groupBy(key).agg(winner).select(key, *[F.col(f"{_WINNER}.{c}").alias(c) for c in cols])


def keyed_upsert(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Insert new keys; overwrite every column the source supplies for existing keys.

    NULLs in the source overwrite too. Columns the source lacks keep the
    target's values. No deletes and no recency test: applying the same source
    twice gives the same table. ``source`` must hold each key at most once.

    One full outer join on the key: the source is read once, and when it comes
    from :func:`last_write_wins` it is already partitioned by the key, so only
    the target is shuffled.
    """
    t, s = target.alias("t"), source.alias("s")
    matched = F.col(f"s.{key}").isNotNull()
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in source.columns:
            cols.append(F.when(matched, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer").select(*cols)


def upsert_newer(target: DataFrame, source: DataFrame, key: str = "id", seq: str = "feed_seq") -> DataFrame:
    """Upsert where a source row wins only over a target row applied from a smaller sequence.

    The target carries the sequence each row was applied from in
    ``_applied_seq`` (NULL for rows that predate sequencing, which any source
    row replaces). Replaying an older batch therefore changes nothing, which
    makes at-least-once micro-batches safe. Returns the target's columns.
    """
    cols = [c for c in target.columns if c not in (key, APPLIED_SEQ)]
    floor = F.lit(-(2**63)).cast("bigint")
    old = target.select(key, F.coalesce(F.col(APPLIED_SEQ), floor).alias(APPLIED_SEQ), *cols)
    new = source.select(key, F.col(seq).cast("bigint").alias(APPLIED_SEQ), *cols)
    merged = last_write_wins(old.unionByName(new), key, order=(APPLIED_SEQ,), columns=[APPLIED_SEQ, *cols])
    return merged.select(key, *cols, F.when(F.col(APPLIED_SEQ) != floor, F.col(APPLIED_SEQ)).alias(APPLIED_SEQ))
