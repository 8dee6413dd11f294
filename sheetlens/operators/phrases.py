"""Phrases that recur in a table of texts, each in its longest form."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetlens.session import work_dir

#: Lengths of the windows that show where no repeated phrase can pass, shortest first.
WINDOWS = (2, 4)


def _starts(texts: DataFrame, length: int) -> DataFrame:
    """Every place in the texts where a run of `length` words or more may start, and the last word it may reach.

    texts: words and cuts, sorted structs (start, last): runs that start at
    `start` or between the cut before and it end at `last` at the latest.
    """
    size = F.size("words")
    cuts = F.concat("cuts", F.array(F.struct(size.alias("start"), size.alias("last"))))
    stretches = texts.select(*texts.columns, F.inline(F.arrays_zip(
        F.concat(F.array(F.lit(0)), "cuts.start").alias("before"), cuts.alias("cut"))))
    first, final = F.col("before") + 1, F.least("cut.start", F.col("cut.last") - length + 1)
    return stretches.where(first <= final).select(
        *texts.drop("cuts").columns, F.explode(F.sequence(first, final)).alias("start"), F.col("cut.last").alias("last"))


def cut_texts(texts: DataFrame) -> DataFrame:
    """Texts of two or more words with the cuts that no repeated run crosses: text_id, words, cuts.

    Each window of words that occurs only once is a cut.  Longer windows are
    looked up only where all shorter ones recur.
    """
    work_dir(texts.sparkSession)
    rows = (texts.where(F.size("words") >= 2).select(F.monotonically_increasing_id().alias("text_id"), "words").checkpoint()
            .withColumn("cuts", F.array().cast("array<struct<start: int, last: int>>")))
    for length in WINDOWS:
        windows = _starts(rows, length).select("text_id", "start", F.xxhash64(F.slice("words", F.col("start"), length)).alias("window"))
        single = (windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("text_id").alias("text_id"), F.min("start").alias("start"))
                  .where("n = 1").groupBy("text_id").agg(F.collect_list("start").alias("single")))
        more = F.transform("single", lambda start: F.struct(start.alias("start"), (start + length - 2).alias("last")))
        rows = rows.join(single, "text_id", "left").select(
            "text_id", "words", F.coalesce(F.array_sort(F.concat("cuts", more)), "cuts").alias("cuts"))
    return rows


def repeated_phrases(texts: DataFrame) -> DataFrame:
    """Runs of two or more words that occur twice or more and belong to no longer run occurring as often.

    texts: words, an array of words without spaces; null and shorter ones are
    left out.  Returns phrase (words joined by spaces), n_words, n
    (occurrences, also overlapping ones) and n_verses (rows that hold it).

    A run belongs to a longer one exactly if all its occurrences follow, or
    precede, the same word, so one aggregation decides.  Pairs of words and
    windows of four that occur only once cut the texts, and only runs that
    cross no cut are counted: a long text costs its length, a long repeated
    passage the square of the passage's length.  A text that occurs again has
    no cut, so only texts without cuts are gathered, to be read once and
    weighted by their number.
    """
    rows = cut_texts(texts)
    whole = F.size("cuts") == 0
    again = rows.where(whole).groupBy("words", "cuts").agg(F.count(F.lit(1)).alias("copies"))
    weighted = again.union(rows.where(~whole).select("words", "cuts", F.lit(1).cast("long")))
    ends = _starts(weighted, 2).select("copies", "words", "start", F.explode(F.sequence(F.col("start") + 1, "last")).alias("end"))
    spaced = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    own = F.slice("words", F.col("start"), F.col("end") - F.col("start") + 1)
    earlier = F.contains(spaced(F.slice("words", 1, F.col("end") - 1)), spaced(own))
    neighbour = lambda index: F.coalesce(F.get("words", index), F.lit(""))
    found = ends.select(
        F.array_join(own, " ").alias("phrase"), (F.col("end") - F.col("start") + 1).alias("n_words"), "copies",
        F.when(earlier, 0).otherwise(F.col("copies")).alias("verses"),
        neighbour(F.col("start") - 2).alias("before"), neighbour(F.col("end")).alias("after"))
    free = lambda side: (F.min(side) != F.max(side)) | (F.min(side) == "")
    return (found.groupBy("phrase", "n_words")
            .agg(F.sum("copies").alias("n"), F.sum("verses").alias("n_verses"), (free("before") & free("after")).alias("longest"))
            .where("n > 1 and longest").drop("longest"))
