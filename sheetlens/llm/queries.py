"""Ready-made jobs over a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm import embeddings, hamming, html_text, line_dedup, minhash, packing, pieces, pii, source_divergence, token_counts, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from the labelled ones outside the held-out fifth."""
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into token sequences of power-of-two lengths up to 2048, without padding."""
    return packing.pack(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), keep_ids=False)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data in every document."""
    return pii.personal_data(_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, whatever their labels."""
    return embeddings.near_duplicates(_table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and where a limit of 512 tokens cuts it."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every fiftieth embedding among all embeddings."""
    codes = hamming.sign_codes(_table(spark, data_dir, "embeddings"))
    return hamming.top_k(codes, codes.where("id % 50 = 0"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of word pieces, and whether decoding them restores it."""
    return pieces.encode_documents(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.page_texts(_table(spark, data_dir, "pages"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents without the lines that ten or more of them share."""
    kept = line_dedup.drop_common_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source is from the other sources of its language, and its most typical terms."""
    return source_divergence.divergences(_table(spark, data_dir, "documents"))
