"""How the sources of a language differ in the terms they use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.llm import groups, term_counts

_GROUP = ["lang", "source"]
#: Counts that one task compares at once.
_BLOCK_ROWS = 250_000
#: Shares are whole numbers of this part.
_UNIT = 1_000_000_000


def _share(count: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a term in billionths, rounded down, and one; null without terms."""
    exact = (F.lit(count) if isinstance(count, int) else F.col(count)).cast("decimal(19,0)") + 1
    size = F.nullif(F.col(total) + F.col(terms), F.lit(0)).cast("decimal(20,0)")
    return 1 + F.call_function("div", exact * F.lit(_UNIT), size)


def _excess(p: Column, q: Column) -> Column:
    """(p - q)² / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(table: pa.Table) -> pa.Table:
    """For every two sources, what their common terms add to the sums that take terms as used by one source only."""
    table = table.combine_chunks()
    source = table["source"].combine_chunks().dictionary_encode()
    term = table["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    code, share, unused = source.indices.to_numpy()[order], table["share"].to_numpy()[order], table["unused"].to_numpy()[order]
    held = np.bincount(term)
    first, n = np.cumsum(held) - held, len(source.dictionary)
    added = np.zeros(n * n, np.int64)
    excess = lambda p, q: (p - q) ** 2 // q
    for m in np.unique(held[held > 1]):
        rows = first[held == m][:, None] + np.arange(m)
        q, q0, item = share[rows], unused[rows], code[rows]
        for k in range(m):
            p, p0 = q[:, k:k + 1], q0[:, k:k + 1]
            np.add.at(added, item[:, k:k + 1] * n + item, excess(p, q) - excess(p, q0) - excess(p0, q) + excess(p0, q0))
    pair = np.flatnonzero(added)
    return pa.table({"lang": pa.repeat(table["lang"][0], len(pair)), "source": source.dictionary.take(pa.array(pair // n)),
                     "item": source.dictionary.take(pa.array(pair % n)), "value": added[pair]})


def divergences(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the term use of the sources of each language, exactly and over all texts.

    docs: text, lang and source; further columns are ignored, nulls read as
    empty text.  Terms are runs of letters; a language keeps those in at
    least `min_docs` of its texts.  A group's share of a term is
    p = 1 + floor(10^9 (count + 1) / (all counts + kept terms)), and its excess
    over a share q is floor((p - q)² / q).

    Returns lang, source, part, item, value and rank (by value descending,
    then item).  Part `pair` gives for every other source of the language the
    excess over it, summed over all kept terms; part `term` the `top` terms
    that the source uses more than its language does.

    Terms that two sources have in common are compared in blocks of terms;
    all others follow from how many terms have each share, so no list of
    term pairs arises.  Memory and result grow with the square of the number
    of sources of one language.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups.work_dir(docs.sparkSession)
    counts = (docs.mapInArrow(term_counts.count_terms, "lang string, source string, term string, n long, texts long")
              .groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")))
    term = Window.partitionBy("lang", "term")
    kept = (counts.select(*_GROUP, "term", "n", F.sum("texts").over(term).alias("texts"), F.sum("n").over(term).alias("lang_n"),
                          F.count("*").over(term).alias("sources"), (F.col("source") == F.min("source").over(term)).alias("first"))
            .where(F.col("texts") >= min_docs).checkpoint())
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"),
                                     F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"))
    zero = {"total": 0, "terms": 0, "lang_total": 0, "blocks": 1}
    sources = (docs.select(*_GROUP).distinct().join(kept.groupBy(*_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
               .join(langs, "lang", "left").fillna(zero).withColumn("unused", _share(0, "total", "terms")).checkpoint())
    used = kept.join(sources, _GROUP).withColumn("share", _share("n", "total", "terms"))

    lang_share = _share("lang_n", "lang_total", "terms")
    typical = (used.withColumn("q", lang_share).where("share > q")
               .select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), _excess(F.col("share"), F.col("q")).alias("value")))

    others = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    p0, q0, p = F.col("unused"), F.col("item_unused"), F.col("share")
    neither = sources.join(others, "lang").where("source != item").select(
        *_GROUP, "item", F.coalesce(F.col("terms") * _excess(p0, q0), F.lit(0)).alias("value"))
    alone = (used.groupBy(*_GROUP, "share", "unused").agg(F.count("*").alias("k")).join(others, "lang").where("source != item")
             .groupBy(*_GROUP, "item").agg(F.sum(F.col("k") * (_excess(p, q0) - _excess(p0, q0))).alias("over"),
                                           F.sum(F.col("k") * (_excess(q0, p) - _excess(q0, p0))).alias("under")))
    both = (used.where("sources > 1").select(*_GROUP, "term", "share", "unused", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
            .groupBy("lang", "block").applyInArrow(_shared_terms, "lang string, source string, item string, value long"))
    pairs = (neither.union(alone.select(*_GROUP, "item", "over")).union(alone.select("lang", "item", "source", "under")).union(both)
             .where("source != item").groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
             .select(*_GROUP, F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(typical.select("*", rank).where(F.col("rank") <= top))
