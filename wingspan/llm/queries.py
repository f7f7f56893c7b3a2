"""The operators applied to whole tables of a source folder.

Each function takes a session and a folder that holds the tables as Parquet
(``documents``, ``pages``, ``benchmark``) and returns one row per document or
page, with texts and files reduced to digests and counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingspan.llm import (conversation_trie, edit_decontam, fair_mix, hilbert_shards, host_rules, jaccard_join,
                          language_gru, license_scan, repeated_bytes, secret_scan, simhash_trie, token_alignment, warc)
from wingspan.llm.frames import scratch

N_SHARDS = 40


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def host_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by its own text and by its source's record."""
    judged = host_rules.judge(table(spark, source_dir, "documents"), "doc_id", "text", "source")
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", F.col("failed").alias("base_failed"), "kept", "host_docs", "host_rate")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC files with one gzip member per record, and read them back."""
    pages, folder = table(spark, source_dir, "pages"), scratch(spark, "warc")
    found = warc.read_records(warc.archive_pages(pages, folder, "page_id", "url", "html"), folder)
    id = pages.schema["page_id"].dataType
    return found.select(F.col("record_id").cast(id).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(id).alias("refers_to"), "url")


def repeated_text_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every byte that repeats an earlier string of 100 bytes."""
    found = repeated_bytes.without_repeats(table(spark, source_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix all sources at weights 1, 2, 3, repeating, to as many words as there are."""
    found = fair_mix.mix(table(spark, source_dir, "documents"), "doc_id", "text", "source")
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_traits() -> list:
    """What shards are laid out by: source, language and length."""
    return [F.col("source"), F.col("lang"), F.length("text").cast("long")]


def curve_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into 40 shards along a Hilbert curve, with row counts at most one apart."""
    bytes_ = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    found = hilbert_shards.shards(table(spark, source_dir, "documents"), "doc_id", document_traits(), N_SHARDS, keep={
        "size": F.length(bytes_).cast("long") + 16, "text_crc32": F.crc32(bytes_)})
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked."""
    found = simhash_trie.near_duplicates(table(spark, source_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    found = license_scan.scan(table(spark, source_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_words", F.col("n_phrases").alias("n_base"),
                        F.col("first_phrase").alias("first_word"), F.col("last_phrase").alias("last_word"),
                        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    found = edit_decontam.contamination(table(spark, source_dir, "documents"), "doc_id", "text",
                                        table(spark, source_dir, "benchmark"), "item_id", "text")
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "distance", "start", "end", "item_length")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys, passwords and random strings in every document."""
    found = secret_scan.scan(table(spark, source_dir, "documents"), "doc_id", "text")
    count = lambda kind: F.size(F.filter("forms", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.listed(F.col("forms")).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def held_out():
    """A fifth of the documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document with a network trained on the labelled documents."""
    docs = table(spark, source_dir, "documents")
    network = language_gru.fit(docs.where(~held_out()), "text", "lang")
    return (docs.select("doc_id", held_out().alias("held_out"), language_gru.identify(F.col("text"), network).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")))


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a sentencepiece vocabulary in every document.

    The vocabulary files lie in ``tokenizer_dir``, which defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(table(spark, source_dir, "documents"), "doc_id", "text",
                                  f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select(F.col("id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that share at least 85% of their four-word shingles."""
    found = jaccard_join.similar_documents(table(spark, source_dir, "documents"), "doc_id", "text", n=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different beginning of the conversations in ``turns`` (conv_id, turn, role, text), and what sharing it saves.

    ``conversations`` may name further ids (conv_id) that can be without turns.
    """
    nodes, ends = conversation_trie.trie(turns, "conv_id", "turn", "role", "text", conversations)
    none = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(conversation_trie.end_digests(ends), ["x", "y"], "left").select(
        F.col("conversation").alias("conv_id"), "depth", F.col("up_conversation").alias("parent_conv_id"),
        F.col("n_conversations").alias("n_convs"), "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", none).alias("ends_sha256"))
