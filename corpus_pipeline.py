"""Preparing a corpus for training: from raw documents to token ids in five stages.

Each stage takes (spark, docs, folder of the input tables) and returns a DataFrame.
``run`` writes what a stage returns as Parquet and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import queries
from velomart.llm.bpe import with_token_ids
from velomart.llm.language import UNKNOWN, held_out, learn_languages, with_language
from velomart.llm.mixing import mix_sources
from velomart.llm.near_duplicates import document_classes
from velomart.llm.secrets import redact_secrets
from velomart.session import scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set every document's language to the predicted one; documents without a letter go."""
    found = with_language(docs, learn_languages(docs.where(~held_out())))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of each class that names it, told by id and text, as ids may be missing or repeated; repeated rows stay once."""
    kept = document_classes(docs).where("doc_id <=> class_id and key = class_key").select(F.xxhash64("doc_id", "key").alias("_row"))
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text"))) \
        .join(kept.distinct(), "_row", "left_semi").dropDuplicates(["_row"]).select(*COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their targets."""
    taken = mix_sources(docs).where("repeats > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the text again."""
    coded = with_token_ids(docs, queries.tokenizer_path())
    return coded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``; each stage's table goes to the shared scratch folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
