"""Jobs over the text-study sheets: verses, commandments, portions and readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sheetlens.functions.columns import flag_is, norm_text
from sheetlens.operators import charts, filters, profile
from sheetlens.operators.browse import browse, sort_order
from sheetlens.operators.phrases import repeated_phrases as find_repeated
from sheetlens.plans.sql_rules import box_sql, flag_columns_sql, histogram_sql
from sheetlens.session import fresh_dir
from sheetlens.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def flag_columns_mitzvos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parasha_mitzvos columns can serve as a true/false filter."""
    return profile.boolean_columns(_t(spark, data_dir, "parasha_mitzvos"))


FLAG_COLUMNS_MITZVOS_SQL = flag_columns_sql("parasha_mitzvos")


def pasukim_global_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verses in which both 'kalo' and 'ren' occur somewhere in the row."""
    p = filters.global_search(_t(spark, data_dir, "pasukim"), "Kalo  ren")
    return p.select("pasuk_id", "book", "chapter", "verse")


def _row_text_contains(cols: list[str], term: str) -> str:
    return "(" + " OR ".join(
        f"coalesce(contains(lower(CAST({c} AS VARCHAR)), '{term}'), false)" for c in cols) + ")"


_PASUKIM_COLUMNS = ["pasuk_id", "parasha_id", "book", "chapter", "verse", "text_he", "text_en",
                    "word_count", "is_poetry"]

PASUKIM_GLOBAL_SEARCH_SQL = f"""
SELECT pasuk_id, book, chapter, verse FROM pasukim
WHERE {_row_text_contains(_PASUKIM_COLUMNS, 'kalo')} AND {_row_text_contains(_PASUKIM_COLUMNS, 'ren')}
"""


def mitzvos_title_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commandments whose title contains 'ka lo', ignoring case."""
    m = filters.text_filter(_t(spark, data_dir, "parasha_mitzvos"), "title", "ka lo")
    return m.select("mitzvah_id", "title")


MITZVOS_TITLE_CONTAINS_SQL = """
SELECT mitzvah_id, title FROM parasha_mitzvos WHERE contains(lower(title), 'ka lo')
"""


def _book_of_ref(ref: Column) -> Column:
    """The text of a 'Book chapter:verse' reference before its last space."""
    return F.regexp_extract(ref, r"^(.*) ", 1)


def mitzvos_bar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked weight bars by category, split by the kohanim flag, a panel per book."""
    m = _t(spark, data_dir, "parasha_mitzvos").withColumn("book", _book_of_ref(F.col("source_ref")))
    return charts.bar_totals(m, x="category", y="weight", color="kohanim_only", facet="book")


MITZVOS_BAR_TOTALS_SQL = """
SELECT regexp_extract(source_ref, '^(.*) ', 1) AS facet, category AS x, kohanim_only AS color,
       count(*) AS n,
       coalesce(sum(weight) FILTER (WHERE weight >= 0), 0) AS pos_total,
       coalesce(sum(weight) FILTER (WHERE weight < 0), 0) AS neg_total,
       coalesce(sum(weight) FILTER (WHERE weight >= 0), 0)
         + coalesce(sum(weight) FILTER (WHERE weight < 0), 0) AS total
FROM parasha_mitzvos WHERE weight IS NOT NULL AND isfinite(weight)
GROUP BY 1, 2, 3
"""


def verse_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verse word counts in 30 shared bins, a panel per book."""
    return charts.histogram(_t(spark, data_dir, "pasukim"), "word_count", facet="book", bins=30)


def browse_mitzvos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table view of commandments: weight 1-5, not kohanim-only, ritual category, search 'ka'."""
    m = _t(spark, data_dir, "parasha_mitzvos")
    preds = [filters.range_predicate("weight", 1, 5),
             filters.logical_predicate("kohanim_only", {False, None}),
             filters.text_predicate("category", "ritual")]
    order = sort_order([("weight", False)], "mitzvah_id")
    page = browse(m, preds, "ka", order, page=1, size=25)
    return page.select("pos", "mitzvah_id", "weight", "category")


_MITZVOS_COLUMNS = ["mitzvah_id", "parasha_id", "mitzvah_no", "title", "category", "positive",
                    "applies_today", "kohanim_only", "source_ref", "weight"]

BROWSE_MITZVOS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY weight DESC NULLS LAST, mitzvah_id) AS pos, mitzvah_id, weight, category
  FROM parasha_mitzvos
  WHERE weight BETWEEN 1 AND 5 AND (kohanim_only = false OR kohanim_only IS NULL)
    AND contains(lower(category), 'ritual') AND {_row_text_contains(_MITZVOS_COLUMNS, 'ka')})
WHERE pos <= 25
"""


def title_norm(c: Column) -> Column:
    """Title with runs of white space collapsed to one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def mitzvos_title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized titles held by two or more commandments."""
    m = _t(spark, data_dir, "parasha_mitzvos").withColumn("title_norm", title_norm(F.col("title")))
    out = m.groupBy("title_norm").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_distinct("parasha_id").alias("n_parashiyos"),
                                      F.min("mitzvah_id").alias("first_id"))
    return out.where(F.col("n") >= 2)


MITZVOS_TITLE_DUPLICATES_SQL = """
SELECT lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS title_norm, count(*) AS n,
       count(DISTINCT parasha_id) AS n_parashiyos, min(mitzvah_id) AS first_id
FROM parasha_mitzvos GROUP BY 1 HAVING count(*) >= 2
"""


def parasha_verse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portion's stated verse count against the verses that refer to it."""
    v = _t(spark, data_dir, "pasukim").where(F.col("parasha_id").isNotNull())
    per = v.groupBy("parasha_id").agg(F.count(F.lit(1)).alias("n_verses"),
                                      F.sum("word_count").alias("n_words"))
    p = _t(spark, data_dir, "parashiyos").select("parasha_id", "name",
                                                 F.col("verse_count").alias("stated_verses"))
    out = p.join(per, "parasha_id", "left")
    n_verses = F.coalesce(F.col("n_verses"), F.lit(0)).cast("long")
    return out.select("parasha_id", "name", "stated_verses", n_verses.alias("n_verses"),
                      F.coalesce(F.col("n_words"), F.lit(0)).cast("long").alias("n_words"),
                      F.coalesce(F.col("stated_verses") == n_verses, F.lit(False)).alias("verse_ok"))


PARASHA_VERSE_CHECK_SQL = """
SELECT p.parasha_id, p.name, p.verse_count AS stated_verses, coalesce(v.n_verses, 0) AS n_verses,
       coalesce(v.n_words, 0) AS n_words,
       coalesce(p.verse_count = coalesce(v.n_verses, 0), false) AS verse_ok
FROM parashiyos p LEFT JOIN (
  SELECT parasha_id, count(*) AS n_verses, CAST(sum(word_count) AS BIGINT) AS n_words
  FROM pasukim WHERE parasha_id IS NOT NULL GROUP BY parasha_id) v USING (parasha_id)
"""


def counted_words(text: Column) -> Column:
    """Number of non-empty white-space separated pieces of a text."""
    return F.size(F.filter(F.split(text, r"\s+"), lambda w: w != F.lit(""))).cast("int")


def word_count_mismatches(pasukim: DataFrame) -> DataFrame:
    """Verses whose stated word count is missing or differs from their Hebrew text."""
    v = pasukim.select("pasuk_id", "word_count", counted_words(F.col("text_he")).alias("counted"))
    return v.where(F.col("word_count").isNull() | (F.col("word_count") != F.col("counted")))


def pasuk_word_count_mismatch(spark: SparkSession, data_dir: str,
                              quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine verses whose word count disagrees with their text; scan the quarantine."""
    target = quarantine_dir or fresh_dir(spark, "pasuk_word_count_quarantine")
    word_count_mismatches(_t(spark, data_dir, "pasukim")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


PASUK_WORD_COUNT_MISMATCH_SQL = """
SELECT pasuk_id, word_count, counted FROM (
  SELECT pasuk_id, word_count,
         CAST(len(list_filter(regexp_split_to_array(text_he, '\\s+'), lambda w: w <> '')) AS INTEGER) AS counted
  FROM pasukim)
WHERE word_count IS NULL OR word_count <> counted
"""


def mitzvos_per_parasha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and still-applicable commandments per portion, zeros included."""
    m = _t(spark, data_dir, "parasha_mitzvos")
    pos, neg = flag_is(F.col("positive"), True), flag_is(F.col("positive"), False)
    per = m.groupBy("parasha_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(pos).alias("n_positive"),
        F.count_if(neg).alias("n_negative"), F.count_if(~pos & ~neg).alias("n_unknown"),
        F.count_if(flag_is(F.col("applies_today"), True)).alias("n_today"))
    p = _t(spark, data_dir, "parashiyos").select("parasha_id", "name", "book")
    out = p.join(per, "parasha_id", "left")
    counts = ["n", "n_positive", "n_negative", "n_unknown", "n_today"]
    return out.select("parasha_id", "name", "book",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


MITZVOS_PER_PARASHA_SQL = """
SELECT p.parasha_id, p.name, p.book, coalesce(m.n, 0) AS n, coalesce(m.n_positive, 0) AS n_positive,
       coalesce(m.n_negative, 0) AS n_negative, coalesce(m.n_unknown, 0) AS n_unknown,
       coalesce(m.n_today, 0) AS n_today
FROM parashiyos p LEFT JOIN (
  SELECT parasha_id, count(*) AS n,
         count(*) FILTER (WHERE upper(positive) = 'TRUE') AS n_positive,
         count(*) FILTER (WHERE upper(positive) = 'FALSE') AS n_negative,
         count(*) FILTER (WHERE upper(positive) IS DISTINCT FROM 'TRUE'
                            AND upper(positive) IS DISTINCT FROM 'FALSE') AS n_unknown,
         count(*) FILTER (WHERE upper(applies_today) = 'TRUE') AS n_today
  FROM parasha_mitzvos GROUP BY parasha_id) m USING (parasha_id)
"""


def haftaros_by_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prophetic readings per portion and normalized custom."""
    h = _t(spark, data_dir, "haftaros").withColumn("custom_norm", norm_text(F.col("custom")))
    per = h.groupBy("parasha_id", "custom_norm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("verse_count").cast("long").alias("verses"),
        F.count_if(flag_is(F.col("special_shabbos"), True)).alias("special"))
    p = _t(spark, data_dir, "parashiyos").select("parasha_id", "name")
    return per.join(p, "parasha_id", "left").select("parasha_id", "name", "custom_norm", "n",
                                                    "verses", "special")


HAFTAROS_BY_CUSTOM_SQL = """
SELECT h.parasha_id, p.name, h.custom_norm, h.n, h.verses, h.special FROM (
  SELECT parasha_id, lower(trim(custom)) AS custom_norm, count(*) AS n,
         CAST(sum(verse_count) AS BIGINT) AS verses,
         count(*) FILTER (WHERE upper(special_shabbos) = 'TRUE') AS special
  FROM haftaros GROUP BY 1, 2) h LEFT JOIN parashiyos p USING (parasha_id)
"""


def mitzvos_weight_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of commandment weight per category, a panel per portion's book."""
    m = _t(spark, data_dir, "parasha_mitzvos")
    p = _t(spark, data_dir, "parashiyos").select("parasha_id", F.col("book").alias("portion_book"))
    joined = m.join(p, "parasha_id")
    return charts.box_stats(joined, "weight", color="category", facet="portion_book")


# Hebrew cantillation and vowel marks: U+0591..U+05C7 without the maqaf
# (U+05BE), paseq (U+05C0), sof pasuq (U+05C3) and nun hafukha (U+05C6).
HEBREW_MARKS = "[\u0591-\u05BD\u05BF\u05C1\u05C2\u05C4\u05C5\u05C7]"


def strip_marks(text: Column) -> Column:
    """Hebrew text without vowel and cantillation marks, trimmed."""
    return F.trim(F.regexp_replace(text, HEBREW_MARKS, ""))


def hebrew_words(text: Column) -> Column:
    """The Hebrew words of a text, without marks and punctuation."""
    return F.regexp_extract_all(F.regexp_replace(text, HEBREW_MARKS, ""), F.lit("[\u05D0-\u05EA]+"), F.lit(0))


def pasukim_niqqud_blind_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verses containing the most frequent Hebrew word, whatever their vowel marks."""
    v = _t(spark, data_dir, "pasukim").select("pasuk_id", strip_marks(F.col("text_he")).alias("plain"))
    words = v.select(F.explode(F.split("plain", r"\s+")).alias("w")).where(F.col("w") != "")
    top = (words.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("w").asc()).limit(1).first())
    if top is None:
        return v.where(F.lit(False))
    return v.where(F.array_contains(F.split("plain", r"\s+"), F.lit(top["w"])))


MITZVOS_WEIGHT_BOXES_SQL = box_sql("""SELECT p.book AS facet, m.category AS color, m.weight AS y
  FROM parasha_mitzvos m JOIN parashiyos p USING (parasha_id)
  WHERE m.weight IS NOT NULL AND isfinite(m.weight)""", ["facet", "color"])

VERSE_LENGTH_HISTOGRAM_SQL = histogram_sql("SELECT book, word_count FROM pasukim", "word_count", "book")

PASUKIM_NIQQUD_BLIND_SEARCH_SQL = """
WITH v AS (SELECT pasuk_id,
             trim(regexp_replace(text_he, '[\u0591-\u05BD\u05BF\u05C1\u05C2\u05C4\u05C5\u05C7]', '', 'g'))
               AS plain FROM pasukim),
w AS (SELECT unnest(regexp_split_to_array(plain, '\\s+')) AS w FROM v),
top AS (SELECT w FROM w WHERE w <> '' GROUP BY w ORDER BY count(*) DESC, w LIMIT 1)
SELECT pasuk_id, plain FROM v, top WHERE list_contains(regexp_split_to_array(plain, '\\s+'), top.w)
"""


def verse_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Hebrew word with the verses that contain it, how often, and where first.

    Vowel marks are ignored and final letter forms count as letters of their
    own.  Verses are dealt out by id while each is still one short text, so
    that their words are counted in place.  The number of parts is given:
    sized by their short texts, parts would be few and hold very many words.
    A frequent word stands in many verses, so its verse count is joined back
    to its rows instead of being taken over a window on the word.
    """
    verses = _t(spark, data_dir, "pasukim").select("pasuk_id", F.array_join(hebrew_words(F.col("text_he")), " ").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = (verses.where("text != ''").repartition(parts, "pasuk_id")
             .select("pasuk_id", F.posexplode(F.split("text", " ")).alias("i", "word")))
    per_verse = words.groupBy("word", "pasuk_id").agg(
        F.count(F.lit(1)).alias("n"), (F.min("i") + 1).cast("int").alias("first_pos"))
    n_verses = per_verse.groupBy("word").agg(F.count(F.lit(1)).alias("n_verses"))
    return per_verse.join(n_verses, "word").select("word", "pasuk_id", "n", "first_pos", "n_verses")


VERSE_CONCORDANCE_SQL = """
WITH v AS (SELECT pasuk_id, regexp_extract_all(
             regexp_replace(text_he, '[\u0591-\u05BD\u05BF\u05C1\u05C2\u05C4\u05C5\u05C7]', '', 'g'),
             '[\u05D0-\u05EA]+') AS ws FROM pasukim),
w AS (SELECT pasuk_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS i FROM v)
SELECT word, pasuk_id, count(*) AS n, CAST(min(i) AS INTEGER) AS first_pos,
       count(*) OVER (PARTITION BY word) AS n_verses
FROM w GROUP BY word, pasuk_id
"""


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that recur among the verses, each in its longest form, to find parallel passages."""
    return find_repeated(_t(spark, data_dir, "pasukim").select(hebrew_words(F.col("text_he")).alias("words")))


REPEATED_PHRASES_SQL = """
WITH v AS (SELECT row_number() OVER () AS r, regexp_extract_all(
             regexp_replace(text_he, '[\u0591-\u05BD\u05BF\u05C1\u05C2\u05C4\u05C5\u05C7]', '', 'g'),
             '[\u05D0-\u05EA]+') AS ws FROM pasukim),
s AS (SELECT r, ws, unnest(range(1, len(ws))) AS i FROM v),
p AS (SELECT r, ws, i, unnest(range(i + 1, len(ws) + 1)) AS j FROM s),
q AS (SELECT array_to_string(ws[i:j], ' ') AS phrase, CAST(j - i + 1 AS INTEGER) AS n_words,
             count(*) AS n, count(DISTINCT r) AS n_verses
      FROM p GROUP BY 1, 2 HAVING count(*) > 1),
inner_parts AS (SELECT regexp_replace(phrase, '^[^ ]+ ', '') AS phrase, n FROM q
                UNION ALL SELECT regexp_replace(phrase, ' [^ ]+$', ''), n FROM q)
SELECT phrase, n_words, n, n_verses FROM q ANTI JOIN inner_parts USING (phrase, n)
"""


def mitzvos_with_source_verses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every commandment with the text of each verse that its source reference cites.

    A commandment without a verse, or whose reference is not of the form
    'Book chapter:verse', keeps one row without verse columns.
    """
    form, ref = r"(?s)^(.*) ([0-9]+):([0-9]+)\z", F.col("source_ref")
    m = _t(spark, data_dir, "parasha_mitzvos").select(
        "mitzvah_id", F.col("parasha_id").alias("own_portion"),
        F.when(ref.rlike(form), F.regexp_extract(ref, form, 1)).alias("book"),
        *[F.regexp_extract(ref, form, i).try_cast("int").alias(c) for i, c in ((2, "chapter"), (3, "verse"))])
    v = _t(spark, data_dir, "pasukim").select("book", "chapter", "verse", "pasuk_id", "text_he", "parasha_id")
    same = F.when(F.col("parasha_id").isNotNull(), F.col("parasha_id").eqNullSafe(F.col("own_portion")))
    return m.join(v, ["book", "chapter", "verse"], "left").select(
        "mitzvah_id", "pasuk_id", "text_he", same.alias("same_portion"))


MITZVOS_WITH_SOURCE_VERSES_SQL = """
WITH m AS (SELECT mitzvah_id, parasha_id, regexp_extract(source_ref, '^(.*) [0-9]+:[0-9]+$', 1) AS book,
             TRY_CAST(regexp_extract(source_ref, ' ([0-9]+):[0-9]+$', 1) AS INTEGER) AS chapter,
             TRY_CAST(regexp_extract(source_ref, ' [0-9]+:([0-9]+)$', 1) AS INTEGER) AS verse
           FROM parasha_mitzvos)
SELECT m.mitzvah_id, v.pasuk_id, v.text_he,
       CASE WHEN v.parasha_id IS NOT NULL THEN v.parasha_id IS NOT DISTINCT FROM m.parasha_id END AS same_portion
FROM m LEFT JOIN pasukim v ON v.book = m.book AND v.chapter = m.chapter AND v.verse = m.verse
"""


def chart_columns_named_like_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verse length over chapters as lines, from a table whose columns are named like chart roles."""
    named = {"x": "pasuk_id", "y": "chapter", "color": "word_count", "facet": "book", "None": "is_poetry"}
    verses = _t(spark, data_dir, "pasukim").select(*[F.col(c).alias(r) for r, c in named.items()])
    lines = charts.line_series(verses, x="y", y="color", color="facet", facet="None", key="x")
    return lines.select("facet", "color", "seq", "segment", "x", "y")


CHART_COLUMNS_NAMED_LIKE_ROLES_SQL = """
WITH r AS (SELECT *, count(*) FILTER (WHERE word_count IS NULL)
             OVER (PARTITION BY is_poetry, book ORDER BY chapter, pasuk_id) AS segment
           FROM pasukim WHERE chapter IS NOT NULL)
SELECT is_poetry AS facet, book AS color,
       row_number() OVER (PARTITION BY is_poetry, book ORDER BY chapter, pasuk_id) AS seq,
       segment, chapter AS x, word_count AS y
FROM r WHERE word_count IS NOT NULL
"""
