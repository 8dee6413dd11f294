"""Removal of lines that many documents share, in built-in Spark expressions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import groups
from sheetlens.operators.keys import join_on_keys

#: ASCII white space, which a line's key lacks at both ends.
WHITE = " \t\n\x0b\f\r"
#: A line key is hot when it makes up this share of all common lines, so there are at most as many as 1 / share.
_HOT_SHARE = 1e-4


def _keys(text: Column) -> Column:
    """The key of each line: A-Z as a-z, without white space at the ends."""
    # lower() also folds letters beyond A-Z, which only texts of more bytes than characters hold.
    lower = (F.when(F.octet_length(text) == F.length(text), F.lower(text))
             .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(WHITE)))


def _hashed(keys: DataFrame, *columns: str, min_chars: int) -> DataFrame:
    """Line keys as 128-bit hashes; keys of fewer than `min_chars` characters are never common."""
    return keys.where(F.length("key") >= min_chars).select(
        *columns, F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop the lines that at least `min_docs` documents have, in every document.

    docs: doc_id and text; further columns are ignored.  Lines are compared
    without white space at their ends and with A-Z as a-z; keys shorter than
    `min_chars` always stay.  Returns per row: doc_id, n_lines (before),
    n_dropped and text (the other lines, joined again in order).

    A null or empty text is one empty line.  Each row counts as a document of
    its own, also where ids are null or repeated.

    Only counts per key meet in a shuffle, combined in each task before it.
    The few keys that make up a large share of the common lines are found by a
    broadcast join of at most 1 / _HOT_SHARE rows and never gather in one task.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.select(F.explode(F.array_distinct(_keys(F.col("text")))).alias("key"))
    groups.work_dir(docs.sparkSession)
    common = (_hashed(own, min_chars=min_chars).groupBy("h1", "h2").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_docs).checkpoint())
    hot = F.col("n") >= _HOT_SHARE * F.lit(common.agg(F.sum("n")).first()[0] or 0)

    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(_keys(F.col("text"))).alias("pos", "key"))
    lines = _hashed(rows, "doc_id", "digest", "pos", min_chars=min_chars)
    marked = lines.join(F.broadcast(common.where(hot).select("h1", "h2", F.lit(True).alias("hot"))), ["h1", "h2"], "left")
    # Hot lines are settled; under their document's hash they spread over the tasks of the second join.
    marked = marked.withColumn("h1", F.when(F.col("hot"), F.xxhash64("doc_id", "digest", "pos")).otherwise(F.col("h1")))
    marked = marked.join(common.where(~hot).select("h1", "h2", F.lit(True).alias("rare")), ["h1", "h2"], "left")
    dropped = (marked.where("hot or rare").groupBy("doc_id", "digest")
               .agg(F.sort_array(F.collect_set("pos")).alias("dropped")))

    split = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.split("text", "\n").alias("lines"))
    found = join_on_keys(split, dropped, ["doc_id", "digest"], "left").select(
        "doc_id", "lines", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    # The stretches between dropped lines are copied whole, so the work grows with the text's length only.
    ends = F.concat(F.col("dropped"), F.array(F.size("lines")))
    stretches = F.zip_with(F.concat(F.array(F.lit(-1)), F.col("dropped")), ends,
                           lambda last, end: F.slice("lines", last + 2, end - last - 1))
    return found.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
                        F.array_join(F.flatten(stretches), "\n").alias("text"))
