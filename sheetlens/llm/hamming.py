"""Exact nearest binary codes by multi-index hashing with growing search radii."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Codes that one task indexes, and queries that it answers.
INDEX_ROWS, QUERY_ROWS = 8_192, 1_024
SEGMENTS, SEGMENT_BITS = 4, 16

_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint64)
_BITS = np.bitwise_count(_VALUES)
#: Differences of a segment in order of their bits, and where each radius starts.
_MASKS = np.argsort(_BITS, kind="stable")
_RADII = np.searchsorted(_BITS[_MASKS], np.arange(SEGMENT_BITS + 2))


def nearest(codes: np.ndarray, ids: np.ndarray, query: int, k: int, index: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """The k least (distance, id) of one query.

    Codes within distance d of the query are within d // SEGMENTS in some
    segment.  So once every segment has been searched up to radius r, all codes
    nearer than SEGMENTS * (r + 1) have been verified, and the search ends when
    the k-th distance found is among them.
    """
    seen = np.zeros(len(codes), bool)
    found = np.zeros(0, np.int64)
    for radius in range(SEGMENT_BITS + 1):
        masks = _MASKS[_RADII[radius]:_RADII[radius + 1]]
        for s, (order, first) in enumerate(index):
            values = (query >> (SEGMENT_BITS * s) & (1 << SEGMENT_BITS) - 1) ^ masks
            for value in values[first[values] < first[values + 1]]:
                seen[order[first[value]:first[value + 1]]] = True
        found = np.flatnonzero(seen)
        distance = np.bitwise_count(codes[found] ^ np.uint64(query))
        if len(found) >= min(k, len(codes)):
            limit = np.partition(distance, min(k, len(codes)) - 1)[min(k, len(codes)) - 1]
            if limit < SEGMENTS * (radius + 1) or len(found) == len(codes):
                break
    best = np.lexsort((ids[found], distance))[:k]
    return list(zip(distance[best].tolist(), ids[found[best]].tolist(), strict=True))


def _search(table: pa.Table, k: int) -> pa.Table:
    asks = table["asks"].to_numpy()
    ids, codes = table["id"].to_numpy(), table["code"].to_numpy().view(np.uint64)
    queries, query_codes, ids, codes = ids[asks], codes[asks], ids[~asks], codes[~asks]
    index = []
    for s in range(SEGMENTS):
        value = (codes >> np.uint64(SEGMENT_BITS * s) & _VALUES[-1]).astype(np.int64)
        index.append((np.argsort(value, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(value, minlength=len(_VALUES)))])))
    rows = [(q, i, d) for q, code in zip(queries.tolist(), query_codes.tolist(), strict=True) if len(codes)
            for d, i in nearest(codes, ids, code, k, index)]
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ([], [], []))],
                    ["query_id", "id", "distance"])


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest codes of every query by Hamming distance, ties by the least id.

    codes and queries: id and code (64 bits as a long); rows with a null are
    left out.  Every block of codes is indexed once for each block of queries
    and gives its exact top k, of which the k best remain.  Returns query_id,
    rank (from 1), id and distance.  An id that repeats counts once per row.
    """
    def blocks(df: DataFrame, rows: int) -> int:
        return max(1, -(-df.count() // rows))

    codes, queries = (df.select("id", "code").dropna() for df in (codes, queries))
    n, m = blocks(codes, INDEX_ROWS), blocks(queries, QUERY_ROWS)
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    dealt = (codes.select("id", "code", F.lit(False).alias("asks"), own(n).alias("part"), all_of(m).alias("group"))
             .union(queries.select("id", "code", F.lit(True), all_of(n), own(m))))

    def search(table: pa.Table) -> pa.Table:
        return _search(table, k)

    found = dealt.groupBy("part", "group").applyInArrow(search, "query_id long, id long, distance long")
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.id", "hit.distance"))


@F.arrow_udf(T.LongType())
def _projected(vectors: pa.Array) -> pa.Array:
    """Signs of 64 fixed random projections of each whole vector; null stays null."""
    codes: list[int | None] = []
    axes: dict[int, np.ndarray] = {}
    for vector in vectors:
        if not vector.is_valid:
            codes.append(None)
            continue
        x = np.nan_to_num(np.array(vector.as_py(), np.float64))
        if len(x) not in axes:
            axes[len(x)] = np.random.default_rng(len(x)).standard_normal((len(x), 64))
        codes.append(int(np.packbits(x @ axes[len(x)] > 0, bitorder="little").view("<i8")[0]))
    return pa.array(codes, pa.int64())


def sign_codes(vectors: DataFrame) -> DataFrame:
    """64-bit codes of embeddings: bit i is set where component i is above zero.

    Shorter vectors leave bits unset.  For vectors of more than 64 components,
    bit i is the sign of the i-th of 64 random projections of the whole vector.
    """
    bits = F.transform("embedding", lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(F.reverse(bits), F.lit(0).cast("long"), lambda total, bit: F.shiftleft(total, 1).bitwiseOR(bit))
    wide = _projected(F.when(F.size("embedding") > 64, F.col("embedding")))
    return (vectors.where("embedding is not null")
            .select(F.col("vec_id").alias("id"), F.when(F.size("embedding") > 64, wide).otherwise(code).alias("code")))
