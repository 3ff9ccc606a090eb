"""Jobs over a folder of tables: each takes (spark, tables_dir) and reads `<tables_dir>/<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import collocations, html_text, jaccard_join, language, multiset_hash, phrase_index, repeated_lines, secret_scan, sentence_pieces, shards

SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word passages of the benchmark, and which items those are."""
    found = phrase_index.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with models of the labelled documents outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = language.train(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document before and after an edit and compare the two, and it with the next one."""
    return multiset_hash.edit_report(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in each document, under layers of encoding too."""
    return secret_scan.secret_report(_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of each document and whether they decode to its text; the model is piece_bpe_32k.model in TOKENIZER_DIR by default."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentence_pieces.encode_and_check(_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of documents linked by near-equal wording that each document is in."""
    return jaccard_join.near_components(_table(spark, tables_dir, "documents"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_text.extract(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread the documents over eight shards of nearly equal size, equal texts together."""
    placed = shards.into_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that ten documents or more have, dropped everywhere."""
    return repeated_lines.line_report(_table(spark, tables_dir, "documents"))
