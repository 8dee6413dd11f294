"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Words are compared after folding case, look-alike letters and digits that
stand for letters.  A score is the weight of matched terms against the length
of the text, put on a scale of 0 to 1 by a logistic fit.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import ceil, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import minhash
from sheetlens.session import work_dir

#: Cyrillic and Greek letters, digits and signs that pass for Latin letters, and the letters they stand for.
LOOKALIKES = "аесорхуіјѕԁһӏτακοροι" + "013457@$"
LETTERS = "aecopxyijsdhltakopoi" + "oieastas"
_FOLD = str.maketrans(LOOKALIKES, LETTERS)

#: Words added to a text's length, so that one term does not decide a text of a few words alone.
SHORT_TEXT_WORDS = 20
#: Share of the distinct toxic documents that hold a term, and the fewest documents that tell a term from chance.
SUPPORT_SHARE, LEAST_SUPPORT = 0.03, 3


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, phrases in which terms do not count, and the logistic scale."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    intercept: float = -2.0
    slope: float = 4.0


def fold(text: str) -> str:
    """Lower case with look-alikes replaced by the letters they stand for."""
    return text.lower().translate(_FOLD)


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton, weights = ahocorasick.Automaton(), dict(lexicon.terms)
    phrases = set(map(fold, lexicon.exceptions))
    for pattern in weights.keys() | phrases:
        automaton.add_word(pattern, (len(pattern), weights.get(pattern), pattern in phrases))
    automaton.make_automaton()
    return automaton


def density(text: str | None, lexicon: Lexicon) -> float:
    """Weight of the terms that start a word outside exception phrases (of whole words), per 100 words, on a log scale."""
    if not text or not lexicon.terms:
        return 0.0
    folded = fold(text)
    found, spared = [], []
    for last, (length, weight, exception) in _automaton(lexicon).iter(folded):
        start = last - length + 1
        if start and folded[start - 1].isalnum():
            continue
        if exception and not folded[last + 1:last + 2].isalnum():
            spared.append((start, last))
        if weight is not None:
            found.append((start, last, weight))
    spared.sort()
    starts, reach = [x for x, _ in spared], [-1, *accumulate((y for _, y in spared), max)]
    total = sum(w for a, b, w in found if reach[bisect_right(starts, a)] < b)
    return log(1 + 100 * total / (len(text.split()) + SHORT_TEXT_WORDS)) if total else 0.0


def _density_column(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def densities(texts: pa.Array) -> pa.Array:
        return pa.array([density(t.as_py(), lexicon) for t in texts], pa.float64())

    return densities(text)


def score(text: Column, lexicon: Lexicon) -> Column:
    """The toxicity of a text from 0 to 1; null and empty texts get the score of a text without terms."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(lexicon.intercept) + F.lit(lexicon.slope)
                                             * _density_column(text, lexicon))))


def _select(stems: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of stems that extend one another, the longest one that still covers nearly all of the shortest."""
    chosen: dict[str, float] = {}
    for stem in sorted(stems, key=lambda s: (len(s), s)):
        if any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            continue
        while longer := max((s for s in stems if len(s) == len(stem) + 1 and s.startswith(stem)
                             and stems[s][0] >= 0.95 * stems[stem][0]), default=None, key=lambda s: stems[s][0]):
            stem = longer
        chosen[stem] = stems[stem][1]
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton steps, with a light ridge so that separable data stay finite."""
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_support: int = 10,
          exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn a lexicon from labelled documents.

    docs: doc_id and text; labels: doc_id and toxic (0 or 1; null is ignored).
    At most `max_rows` labelled rows, chosen by a hash of the id, are used.
    Terms are word stems of four or more letters that are 20 times likelier in
    toxic documents than elsewhere and that enough of these hold: `min_support`,
    or where toxic documents are few, 3 in 100 of them and at least 3.
    Near copies of a document count once.  Common clean words that start
    with a term become exceptions, besides the phrases given.  Without toxic
    labels the lexicon is empty and every text scores low.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    work_dir(docs.sparkSession)
    words = F.split(F.translate(F.lower("text"), LOOKALIKES, LETTERS), r"[^\p{L}\p{N}]+")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
              .select(F.monotonically_increasing_id().alias("row"), "text", F.col("toxic").cast("int").alias("toxic")).checkpoint())
    copies = minhash.near_duplicates(sample.select(F.col("row").alias("doc_id"), "text")).where("n_shingles > 0")
    distinct = (sample.join(F.broadcast(copies.select(F.col("doc_id").alias("row"), "component_id")), "row")
                .select("toxic", "component_id", F.array_distinct(F.filter(words, lambda w: F.length(w) >= 4)).alias("words"))
                .groupBy("component_id", "toxic").agg(F.max_by("words", F.size("words")).alias("words")).checkpoint())
    spread = (distinct.select("toxic", F.explode("words").alias("word"))
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    n_bad, n_good = distinct.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    ratio = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    support = min(min_support, max(LEAST_SUPPORT, ceil(SUPPORT_SHARE * n_bad)))
    stems = (spread.select(F.explode(F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(12))),
                                                 lambda k: F.substring("word", F.lit(1), k))).alias("stem"), "bad", "good")
             .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= support).withColumn("weight", ratio).where(F.col("weight") >= log(20))
             .collect())  # bounded by the words of max_rows documents
    terms = _select({r["stem"]: (r["bad"], r["weight"]) for r in stems})
    if not terms:
        return Lexicon(())
    lengths = sorted({len(t) for t in terms})
    starts = F.array(*(F.substring("word", 1, k) for k in lengths))
    clean = (spread.where(F.arrays_overlap(starts, F.array(*map(F.lit, terms)))).where(F.col("good") >= 3).where(ratio < 0)
             .collect())
    spared = tuple(sorted({r["word"] for r in clean} | set(exceptions)))
    lexicon = Lexicon(tuple(sorted(terms.items())), spared)
    rows = sample.select(_density_column(F.col("text"), lexicon).alias("x"), "toxic").toPandas()
    intercept, slope = _logistic(rows["x"].to_numpy(), rows["toxic"].to_numpy(float))
    return Lexicon(lexicon.terms, spared, intercept, slope)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no lexicon learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a lexicon learned outside the held-out fifth of the labels.

    Returns per row, also for repeated ones: doc_id, held_out, score (0 to 1)
    and predicted (1 if the score is 0.5 or more).  Null and empty texts score
    as texts without terms; rows without an id are scored and not held out.
    """
    lexicon = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
