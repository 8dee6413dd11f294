"""Near-duplicate embeddings by cross-polytope hashing, with every candidate pair verified."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.llm import groups, ragged

_STEP = np.uint64(0x9E3779B97F4A7C15)


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each column, overwriting x; the number of rows is a power of two.

    Vectors are columns, so that every step adds and subtracts long runs of numbers.
    """
    width, n = x.shape
    half, out = 1, np.empty_like(x)
    while half < width:
        pairs, sums = (v.reshape(width // (2 * half), 2, half, n) for v in (x, out))
        np.add(pairs[:, 0], pairs[:, 1], out=sums[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=sums[:, 1])
        x, out = out, x
        half *= 2
    x /= np.sqrt(width)
    return x


def bucket_keys(x: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket keys per vector: for each table its own bucket and one probe per hash.

    A hash is the nearest signed axis after a random rotation (three rounds of
    random signs and a Hadamard transform); a probe takes the second nearest
    axis for one of the hashes.
    """
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    columns = np.ascontiguousarray(np.pad(x, ((0, 0), (0, width - x.shape[1]))).T)
    random, keys = np.random.default_rng(7), []
    for table in range(tables):
        axes = np.zeros((len(x), hashes, 2), np.uint64)
        for h in range(hashes):
            y = columns
            for _ in range(3):
                y = hadamard(y * random.choice([-1.0, 1.0], (width, 1)))
            y = np.ascontiguousarray(y.T)
            size = np.abs(y)
            for rank in range(2):
                axis = size.argmax(1)
                negative = np.take_along_axis(y, axis[:, None], 1)[:, 0] < 0
                axes[:, h, rank] = 2 * axis + negative
                np.put_along_axis(size, axis[:, None], -1.0, 1)
        for probe in range(-1, hashes):
            key = np.full(len(x), table + 1, np.uint64)
            for h in range(hashes):
                key = ragged.mixed(key + _STEP) + axes[:, h, int(h == probe)]
            keys.append(ragged.mixed(key))
    return np.stack(keys, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _directions(column: pa.Array) -> np.ndarray:
    """Vectors of length 1; exact powers of two first bring very large and very small ones into range."""
    x = _matrix(column)
    x = np.ldexp(x, -np.frexp(np.abs(x).max(1, keepdims=True))[1])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def tables_for(hashes: int) -> int:
    """Tables that find a pair at cosine 0.95 as surely with more hashes per bucket: each hash costs a third of a table's finds."""
    return ceil(16 * 1.4 ** max(0, hashes - 5))


def _keys(batches: Iterator[pa.RecordBatch], tables: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch["embedding"].offsets.to_numpy())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            x = _directions(part["embedding"])
            keys = bucket_keys(x, tables, hashes) ^ np.uint64(size)
            yield pa.RecordBatch.from_arrays(
                [part["a"], ragged.lists(keys.reshape(-1).view(np.int64), np.arange(len(x) + 1) * keys.shape[1])],
                ["a", "keys"])


def bucket_links(vectors: DataFrame, tables: int, hashes: int) -> DataFrame:
    """Link every vector (node, embedding) to the least node of each of its buckets: a, b.

    A window takes that least node, so that vectors are hashed and shuffled
    once.  A crowded bucket lies in one task, as narrow rows that can spill;
    comparing its members pair by pair, which is spread out, costs far more.
    """
    keys = (vectors.select(F.col("node").alias("a"), "embedding")
            .mapInArrow(partial(_keys, tables=tables, hashes=hashes), "a long, keys array<long>")
            .select("a", F.explode("keys").alias("key")))
    return keys.withColumn("b", F.min("a").over(Window.partitionBy("key"))).where("a > b").select("a", "b")


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """Per vector the number of linked ones in this call, and its place in their union-find forest."""
    node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
    across = table["low"][0].as_py() != table["high"][0].as_py()
    sizes = table["embedding"].combine_chunks().value_lengths().to_numpy()
    rows = []
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        x = _directions(table["embedding"].take(pa.array(own)))
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if across:
            near &= block[own][:, None] != block[own][None, :]
        a, b = groups.forest(*(node[own][side] for side in np.nonzero(near)))
        rows += [(node[own], node[own], near @ copies[own]), (a, b, np.zeros(len(a), np.int64))]
    return pa.table({name: np.concatenate(column).astype(np.int64)
                     for name, column in zip(("a", "b", "links"), zip(*rows, strict=True), strict=True)})


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, tables: int | None = None) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `cosine`.

    vectors: vec_id and embedding; further columns are ignored.  Returns per
    row: vec_id, n_links (other vectors linked directly), component_id (least
    vec_id reachable over links) and kept (vec_id = component_id).  Vectors
    that are null, empty, zero or not finite, and rows without an id, link
    with nothing; rows without an id are kept.  Vectors of different lengths
    do not link.  The number of hashes per bucket follows the number of
    vectors, so that unrelated ones seldom share a bucket, and the number of
    `tables` follows the hashes, so that recall does not fall as vectors grow.
    """
    groups.work_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    comparable = F.coalesce(F.expr("vec_id is not null and exists(embedding, x -> x != 0) and "
                                   "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"), F.lit(False))
    usable = vectors.where(comparable)
    distinct = (usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))).checkpoint()
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    hashes = max(2, ceil(log(100_000 * max(n, 1)) / log(2 * max(width or 2, 2))))
    candidates = groups.connected(bucket_links(distinct, tables or tables_for(hashes), hashes))
    members = candidates.union(candidates.select("component", "component").distinct()).toDF("node", "group")
    found = groups.compare_members(distinct.join(members, "node"), partial(_linked, cosine=cosine),
                                   "a long, b long, links long").checkpoint()
    component = groups.connected(found.where("a != b").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    judged = distinct.join(links, "node", "left").join(component, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    # Rows are sorted for the join: by a hash first, since comparing whole vectors is slow.
    hashed = lambda rows: rows.withColumn("hash", F.xxhash64("embedding"))
    linked = hashed(usable).join(hashed(judged), ["hash", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = vectors.where(~comparable).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
