"""Exact nearest vectors by inner product, from sorted lists read in step.

Each dimension has a list of its vectors by value. A query reads the lists of
its positive components from the top and those of its negative ones from the
bottom. What is read gives exact terms; what is not is bounded by the last
value read. Reading stops when few vectors can still reach the best ones, and
those are then scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries of one cell of the search grid.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 1_024


def _reach(queries: np.ndarray, vectors: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Mask (query, vector) of the vectors that may be among the query's best k, and how deep the lists were read."""
    ordered = np.sort(vectors, axis=0)
    count = len(vectors)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    step = max(1, count // 8)
    depth = min(count, 2 * step)
    while True:
        top, bottom = ordered[count - depth], ordered[depth - 1]
        # An unread value lies between the last one read and the end of its list.
        upper = positive @ np.maximum(vectors, top).T + negative @ np.minimum(vectors, bottom).T
        lower = (
            positive @ np.where(vectors >= top, vectors, ordered[0]).T
            + negative @ np.where(vectors <= bottom, vectors, ordered[-1]).T
        )
        lower[same] = -np.inf
        floor = np.partition(lower, -k, axis=1)[:, -k] if count >= k else np.full(len(queries), -np.inf)
        open_ = (upper >= floor[:, None]) & ~same
        if depth == count or open_.mean() <= 0.02:
            return open_, depth
        depth = min(count, depth + step)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, vector_ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's best k of these vectors, ties to the smaller vec_id."""
    out = []
    reach, _ = _reach(queries, vectors, query_ids[:, None] == vector_ids[None, :], k)
    for query_id, query, open_ in zip(query_ids.tolist(), queries, reach, strict=True):
        left = np.flatnonzero(open_)
        scores = vectors[left] @ query
        best = np.lexsort((vector_ids[left], -scores))[:k]
        out += [(query_id, int(vector_ids[left[i]]), int(scores[i])) for i in best]
    return out


def _matrix(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("embedding").combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("vec_id").to_numpy(), np.floor(values.reshape(len(column), -1) * scale)


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.
    Components x count as floor(scale * x). ``is_query`` picks the query rows.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id. Rows whose vector or id is null, or whose vector is empty or holds
    null or non-finite components, take no part; vectors of other lengths than
    the query's are no candidates; repeated rows are one. Scores are exact up
    to 2**53.

    Vectors and queries are dealt into blocks of bounded size, and each pair of
    blocks is searched as one group.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).distinct()
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    columns, lines = max(1, -(-total // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))
    spread = F.xxhash64("vec_id", "embedding")
    size = F.size("embedding").alias("dims")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("vec_id", "embedding", size, F.pmod(spread, F.lit(columns)).cast("int").alias("part"), every(lines).alias("line"))
    queries = rows.where("is_query").select(
        "vec_id", "embedding", size, F.pmod(spread, F.lit(lines)).cast("int").alias("line"), every(columns).alias("part")
    )

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = search_block(*_matrix(left, scale), *_matrix(right, scale), k)
        query_id, vec_id, score = zip(*found, strict=True) if found else ((), (), ())
        kind = pa.int64()
        return pa.table({"query_id": pa.array(query_id, kind), "vec_id": pa.array(vec_id, kind), "score": pa.array(score, kind)})

    cell = ("dims", "part", "line")
    best = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
