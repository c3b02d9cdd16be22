"""Ready-made jobs over the text, page and vector tables: ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxforge.llm import (
    bpe,
    html_text,
    mixing,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
    warc,
    whitening,
)
from fxforge.llm.batches import bound_text_batches
from fxforge.plans.publish import stage
from fxforge.session import new_run_dir
from fxforge.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with long texts, passed to Python workers in small batches."""
    bound_text_batches(spark)
    return read_table(spark, tables_dir, name)


def rank_file() -> str:
    """The multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge_quality(read_texts(spark, tables_dir, "documents"))
    fields = [*quality.MEASURES, "base_failed", "kept", "lost_words"]
    return judged.select("doc_id", *[f"quality.{f}" for f in fields])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_texts(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    planned = mixing.plan_mix(read_texts(spark, tables_dir, "documents"))
    return planned.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    docs = read_texts(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, rank_file())
    return encoded.select(
        "doc_id",
        bpe.token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(spark, F.col("token_ids"), rank_file()), 256).alias("decoded_sha256"),
    )


def token_totals_by_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus totals, quantiles and truncated totals for every context limit."""
    docs = read_texts(spark, tables_dir, "documents").select("text")
    encoded = bpe.encode_texts(docs, rank_file())
    lengths = encoded.select(bpe.token_count(F.col("token_ids")).alias("n_tokens"))
    # Written once: the totals read the histogram three times, and it comes from encoding all texts.
    return token_counts.context_limit_totals(stage(token_counts.length_histogram(lengths), "length_histogram"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every crawled page by URL rules, its own or those of its aliases."""
    judged = url_filter.filter_urls(read_texts(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_texts(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", html_text.extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen a fifth of the labels."""
    docs = read_texts(spark, tables_dir, "documents").select("doc_id", "text")
    # A row without a key is never trained on.
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.train(docs, labels)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(spark, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four whitened components of every vector."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the index says of every crawled page after all were written to new archives."""
    folder = f"{new_run_dir(spark, 'crawl')}/archives"
    warc.write_archives(read_texts(spark, tables_dir, "pages"), folder)
    return warc.capture_index(spark, folder).select(
        F.when(F.col("record_id") != "", F.col("record_id").cast("long")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url_key",
        "range",
        "place",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere."""
    cut = suffix_dedup.remove_repeats(read_texts(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate(
        "repeats.spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"]
    )
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
