"""From crawled documents to a tokenised training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps; its
result is written as a table that the next stage reads, so a failed run loses one stage
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxforge.llm import bpe, mixing, quality, simhash, suffix_dedup
from fxforge.llm.batches import bound_text_batches
from fxforge.llm.jobs import rank_file
from fxforge.plans.publish import stage
from fxforge.sources.tables import read_table


# Passages repeated across documents go from 50 words on. These take about 300 bytes, fewer
# if the words are short, and chance repeats are far shorter.
PASSAGE_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's boilerplate lines."""
    bound_text_batches(spark)
    return quality.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    bound_text_batches(spark)
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that occur more than once."""
    bound_text_batches(spark)
    return suffix_dedup.drop_repeats(docs, length=PASSAGE_BYTES)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids in place of each text."""
    bound_text_batches(spark)
    return bpe.encode_texts(docs, rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
