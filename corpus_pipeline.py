"""From raw documents to token ids: language, near duplicates, benchmark leaks, secrets, tokens.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's `docs`.  All but the last
keep the columns of `docs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcraft.llm import jaccard_join, language, phrase_index, secret_scan, sentence_pieces
from rollcraft.llm.storage import stored

#: Plain bytes take 8 bits each: a text that no language's model codes in less is in none of them.
MOST_BITS_PER_BYTE = 8.0


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, which new columns can't overwrite then."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out texts without letters and texts that are in no language of the corpus.

    If no document has a language, none can be told apart, and every text with a letter stays.
    """
    models = language.train(docs)
    if not models.langs:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_packed(docs), models)
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < MOST_BITS_PER_BYTE)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard_join.one_of_each(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    leaks = phrase_index.contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).filter("n_hit > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    found = secret_scan.find_secrets(_packed(docs))
    changed = {"text": F.col("redacted_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("redacted_text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; the model is piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    found = sentence_pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
