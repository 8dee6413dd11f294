"""A stored index for finding many texts at once in the text columns of a large table.

The rows are stored in the order of their texts and cut into small blocks, so
that a block holds texts alike.  The index lists, for every sequence of up to
three characters, the blocks that hold it.  A search reads the rows of only
those blocks that hold all sequences of a text, and tests these rows exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from sheetlens.functions.columns import col_of


def _sequences(text: Column, least: int) -> Column:
    """The three characters from each place on, or what is left there if it is at least so many."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{least},3}}))"), F.lit(1))


@dataclass(frozen=True)
class SearchIndex:
    """The stored rows (block, key and folded texts) and the blocks of each sequence."""

    rows: DataFrame
    sequences: DataFrame
    key: str
    columns: list[str]

    def blocks(self, terms: DataFrame) -> DataFrame:
        """The blocks that may hold each text of the column ``term``, which is in lower case."""
        term = F.col("term")
        wanted = F.array_distinct(F.when(F.length(term) < 3, F.array(term)).otherwise(_sequences(term, 3)))
        parts = terms.select("term", F.size(wanted).alias("parts"), F.explode(wanted).alias("sequence"))
        return parts.join(self.sequences, "sequence").groupBy("term", "parts", "block").agg(F.count("*").alias("n")).where(
            "n = parts").select("term", "block")

    def search(self, terms: DataFrame) -> DataFrame:
        """Every row in which a text of the column ``term`` occurs, ignoring case: term, the key, and in_<column> per column.

        Texts are literal and may lie within words.  Null and empty ones are never found.
        """
        folded = terms.select(F.lower("term").alias("term")).where("term <> ''").distinct()
        held = {c: F.coalesce(col_of(c).contains(F.col("term")), F.lit(False)) for c in self.columns}
        return (self.rows.join(self.blocks(folded), "block")
                .select("term", col_of(self.key), *[h.alias(f"in_{c}") for c, h in held.items()])
                .where(F.greatest(*[col_of(f"in_{c}") for c in self.columns])))


def store_search_index(df: DataFrame, key: str, columns: list[str], path: str, rows_per_block: int = 256) -> SearchIndex:
    """Store the key and text columns of ``df`` and their search index under ``path``."""
    spark, order = df.sparkSession, [*map(col_of, columns), col_of(key)]
    folded = df.select(col_of(key), *[F.lower(col_of(c)).alias(c) for c in columns])
    # Ids count up within a partition from a multiple of 2 ** 33, so a block never spans two.
    block = F.floor(F.monotonically_increasing_id() / rows_per_block).alias("block")
    rows = folded.repartitionByRange(*order).sortWithinPartitions(*order).select(block, "*")
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    texts = rows.select("block", F.explode(F.array(*map(col_of, columns))).alias("text")).where("text is not null")
    found = texts.select("block", F.explode(F.array_distinct(_sequences(F.col("text"), 1))).alias("from"))
    starts = F.array(*[F.substring("from", 1, n) for n in (1, 2, 3)])
    sequences = found.select(F.explode(starts).alias("sequence"), "block").distinct()
    sequences.repartitionByRange("sequence", "block").sortWithinPartitions("sequence", "block").write.parquet(f"{path}/sequences")
    return SearchIndex(rows, spark.read.schema(sequences.schema).parquet(f"{path}/sequences"), key, columns)
