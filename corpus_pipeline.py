"""From raw documents to sharded training data.

Documents in no known language are dropped, one of each group of near
duplicates stays, documents that hold benchmark items are dropped, sources are
mixed to their target weights, and the result is laid out in shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingspan.llm import edit_decontam, fair_mix, hilbert_shards, language_gru, simhash_trie
from wingspan.llm.frames import stored
from wingspan.llm.queries import N_SHARDS, document_traits, held_out, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    network = language_gru.fit(docs.where(~held_out()), "text", "lang")
    return language_gru.with_known_language(docs, "text", network)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_trie.one_of_each(docs, "doc_id", "text")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return edit_decontam.decontaminated(docs, "doc_id", "text", table(spark, sf_dir, "benchmark"), "item_id", "text")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return fair_mix.mixed(docs, "doc_id", "text", "source")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return hilbert_shards.with_shard(docs, "doc_id", document_traits(), N_SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table ``documents``, each to the stored rows of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
