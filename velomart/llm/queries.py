"""Ready jobs over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents.parquet`` and ``embeddings.parquet``, files or folders.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm import (
    bpe,
    exact_search,
    fingerprints,
    graph_search,
    infilling,
    language,
    licences,
    mixing,
    near_duplicates,
    secrets,
    spellings,
)
from velomart.session import checkpoint_root


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential parts in every document."""
    return secrets.secret_report(_read(spark, folder, "documents"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best integer inner products for every hundredth embedding."""
    return exact_search.top_k_products(_read(spark, folder, "embeddings"), every=100, k=10)


def graph_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest embeddings for every twentieth one, from a graph over all."""
    checkpoint_root(spark)
    embeddings = _read(spark, folder, "embeddings")
    index = graph_search.graph_index(embeddings).checkpoint()
    return graph_search.search_graph(index, embeddings.where("vec_id % 20 = 0"), k=20)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.similar_documents(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mixing.mix_sources(_read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licences.with_licences(_read(spark, folder, "documents")).select("doc_id", "licences", "licence_sentences")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digest(_read(spark, folder, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(_read(spark, folder, "documents"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how near they are."""
    return fingerprints.edited_likeness(_read(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document becomes a fill-in-the-middle training text, with digests of that text and of the restored one."""
    return infilling.infilling_digest(_read(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every misspelt word."""
    return spellings.spelling_variants(_read(spark, folder, "documents"))
