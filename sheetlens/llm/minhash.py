"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find.

A document is its set of word shingles.  Signatures only propose which
documents to compare; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import groups, ragged, shingles

_LEVEL = np.uint64(56)
_STEP = np.uint64(0xD1342543DE82EF95)


def signatures(flat: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of hashed sets, one row of `slots` values per set.

    An element visits all slots in an order of its own (a random start and
    stride modulo the prime `slots`) and offers its visit number plus a random
    fraction.  The visits of one element are spread over the slots, which
    lowers the variance against independent hashes.  A set is done as soon as
    no later visit can lower any slot, after one or two visits for long texts.
    """
    signature = np.full((len(offsets) - 1, slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    seed = ragged.mixed(flat)
    slot = (seed % np.uint64(slots)).astype(np.int64)
    stride = 1 + (ragged.mixed(seed + _STEP) % np.uint64(slots - 1)).astype(np.int64)
    for visit in range(slots):
        value = ragged.mixed(seed + np.uint64((int(_STEP) * (visit + 2)) % 2 ** 64)) >> np.uint64(8)
        np.minimum.at(signature.reshape(-1), owner * slots + slot, value | (np.uint64(visit) << _LEVEL))
        unfinished = signature.max(axis=1) >= np.uint64(visit + 1) << _LEVEL
        stay = unfinished[owner]
        if not stay.any():
            break
        owner, seed, stride = owner[stay], seed[stay], stride[stay]
        slot = (slot[stay] + stride) % slots
    return signature


def _prime_from(n: int) -> int:
    while any(n % k == 0 for k in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def _fingerprints(flat: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two sums of hashes per set, which together tell sets apart."""
    sums = (np.concatenate([[np.uint64(0)], np.cumsum(ragged.mixed(x), dtype=np.uint64)]) for x in (flat, flat ^ _STEP))
    return [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]


def _features(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    slots = _prime_from(bands * rows)
    for batch in ragged.steps(batches):
        flat, offsets = shingles.shingle_sets(batch["text"], size)
        signature = signatures(flat, offsets, slots)[:, :bands * rows].reshape(-1, bands, rows)
        keys = np.zeros(signature.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
        for k in range(rows):
            keys = ragged.mixed(keys + _STEP) + signature[:, :, k]
        n = np.diff(offsets)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["digest"], pa.array(n),
             *map(pa.array, _fingerprints(flat, offsets)),
             ragged.lists(keys.reshape(-1).view(np.int64), np.arange(len(n) + 1) * bands)],
            ["doc_id", "digest", "n_shingles", "print_a", "print_b", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingle sets of nodes, without rows that share only their id with a node."""
    for batch in ragged.steps(batches):
        flat, offsets = shingles.shingle_sets(batch["text"], size)
        own = _fingerprints(flat, offsets)[0] == batch["print_a"].to_numpy()
        sets = pa.RecordBatch.from_arrays([batch["node"], ragged.lists(flat.view(np.int64), offsets)], ["node", "shingles"])
        yield sets if own.all() else sets.filter(pa.array(own))


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links among the members of a group whose sets are similar enough, as a union-find forest."""
    table = table.combine_chunks()
    node, block = table["node"].to_numpy(), table["block"].to_numpy()
    sets = table["shingles"].combine_chunks()
    flat, offsets = sets.flatten().to_numpy(), sets.offsets.to_numpy() - sets.offsets[0].as_py()
    n = np.diff(offsets)
    owner = np.repeat(np.arange(len(node)), n)
    _, code = np.unique(flat, return_inverse=True)
    order = np.argsort(code, kind="stable")
    holders, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(code))])
    across = table["low"][0].as_py() != table["high"][0].as_py()
    left, right = [], []
    for i in range(len(node)):
        own = code[offsets[i]:offsets[i + 1]]
        common = np.bincount(ragged.gather(holders, first[own], first[own + 1] - first[own]), minlength=len(node))
        similar = 100 * common >= percent * (n[i] + n - common)
        similar[:i + 1] = False
        if across:
            similar &= block != block[i]
        found = np.flatnonzero(similar)
        left.append(np.full(len(found), node[i]))
        right.append(node[found])
    a, b = groups.forest(np.concatenate(left), np.concatenate(right))
    return pa.table({"a": a, "b": b})


def _links(docs: DataFrame, keys: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar nodes which share a bucket (a, key).

    First every node meets the least node of its buckets, which connects most
    groups of near copies with one comparison a member.  Only buckets whose
    nodes are not all connected by then go on; in these, nodes that are
    already connected are not compared with each other.
    """
    shared = keys.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    # One row a node, with as many buckets as there are bands at most.
    nodes = (keys.join(shared, "key").groupBy("a")
             .agg(F.collect_set(F.struct("key", "b")).alias("buckets"), F.min(F.when(F.col("a") > F.col("b"), F.col("b"))).alias("least"))
             .checkpoint())
    fellows, nearest = nodes.select("a", "least", F.inline("buckets")), nodes.where("least is not null")
    first = sets.select("node", F.col("first_id").alias("doc_id"), "print_a").join(nodes.select(F.col("a").alias("node")), "node")
    texts = (docs.join(first, "doc_id").select("node", "text", "print_a")
             .mapInArrow(partial(_sets, size=size), "node long, shingles array<long>")
             .dropDuplicates(["node"]).checkpoint())
    compare = lambda members: groups.meet(groups.deal(members).join(texts, "node"), partial(_linked, percent=percent), "a long, b long")

    stars = nearest.select(F.col("a").alias("node"), F.col("least").alias("group"), F.lit(1).cast("long").alias("joined")).union(
        nearest.select("least", "least", F.lit(0).cast("long")).distinct())
    links = compare(stars).checkpoint()
    connected = groups.connected(links).select(F.col("node").alias("a"), "component")
    component = F.coalesce("component", "a")
    unsettled = (fellows.join(connected, "a", "left").groupBy("key")
                 .agg(F.min(component).alias("low"), F.max(component).alias("high"), F.count("*").alias("n"),
                      F.max_by("least", "a").alias("met"), F.min("b").alias("b"))
                 .where("low < high and not (n = 2 and met = b)").select("key"))
    rest = groups.connected(fellows.where("a > b").join(unsettled, "key").select("a", "b"))
    members = rest.union(rest.select("component", "component").distinct()).toDF("a", "group")
    members = members.join(connected, "a", "left").select(F.col("a").alias("node"), "group", component.alias("joined"))
    return links.union(compare(members)).checkpoint()


def _judged(docs: DataFrame, size: int, percent: int, bands: int, rows: int) -> DataFrame:
    """What `near_duplicates` returns, and a digest of the text that tells rows with the same id apart."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("digest"))
    found = docs.mapInArrow(
        partial(_features, size=size, bands=bands, rows=rows),
        "doc_id long, digest long, n_shingles long, print_a long, print_b long, keys array<long>")
    groups.work_dir(docs.sparkSession)
    found = found.checkpoint()
    # Each distinct set is a node with a number of its own; ids only name the groups in the end.
    same = ["print_a", "print_b", "n_shingles"]
    sets = (found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    keys = (found.join(sets, same).where("doc_id = first_id")
            .select(F.col("node").alias("a"), F.explode("keys").alias("key")))
    joined = groups.connected(_links(docs, keys, sets, size, percent))
    grouped = sets.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select(*same, "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (found.join(named, same, "left")
            .select("doc_id", "digest", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = 25, rows: int = 6) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    docs: doc_id (long) and text; further columns are ignored.  Returns per
    row: doc_id, n_shingles (distinct shingles), component_id (least doc_id
    reachable over links) and kept (doc_id = component_id).

    Two documents at similarity s are compared with probability
    1 - (1 - s**rows)**bands: 0.999992 at 0.85 and 0.9995 at 0.80 by default.
    Texts that are null, empty or white space link with nothing.  A row
    without an id is kept unless its text repeats that of a row with one.
    Rows that repeat an id are judged each by its own text.
    """
    return _judged(docs, size, percent, bands, rows).drop("digest")


def keep_first(docs: DataFrame, percent: int = 80, size: int = 5, bands: int = 25, rows: int = 6) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group the document with the least id stays.

    Rows without an id stay, as nothing tells them apart.  Rows that repeat an
    id are judged each by its own text, so near copies under one id all stay;
    of rows that repeat both id and text, one stays.
    """
    judged = (_judged(docs, size, percent, bands, rows).where("doc_id is not null")
              .groupBy("doc_id", F.col("digest").alias("__digest")).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
              .where("not kept or n > 1").checkpoint())
    row = ["doc_id", "__digest"]
    docs = docs.withColumn("__digest", F.xxhash64("text"))
    once, again = docs.join(judged.select(row), row, "left_anti"), judged.where("kept")
    columns = [c for c in docs.columns if c != "__digest"]
    if again.isEmpty():
        return once.select(columns)
    repeated = docs.join(again.select(row), row, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(columns).unionByName(repeated.select(columns))
