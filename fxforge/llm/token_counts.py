"""Token totals for every context limit from an exact histogram of text lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lengths summed by one task; the sums of whole ranges are few.
RANGE = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """Documents per exact length: ``length, n_docs``. NULL lengths count as 0."""
    return (
        lengths.select(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("length"))
        .groupBy("length")
        .agg(F.count("*").alias("n_docs"))
    )


def context_limit_totals(histogram: DataFrame) -> DataFrame:
    """Per length that occurs, as a context limit, what the corpus holds at that limit.

    ``docs_over`` and ``tokens_over`` belong to longer documents (suffix sums),
    ``truncated_tokens`` is the corpus after cutting each document at the limit, and
    ``quantile`` the share of documents of at most this length. Between two rows,
    truncated tokens grow by ``docs_over`` per token of context. An empty histogram
    gives no rows.

    Suffix sums run within ranges of lengths and add the sums of the ranges above, so
    no task sorts the whole histogram.
    """
    tokens = F.col("length") * F.col("n_docs")
    cells = histogram.withColumn("part", F.floor(F.col("length") / RANGE))
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        cells.groupBy("part")
        .agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
        .select(
            "part",
            F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        )
    )
    totals = cells.agg(F.sum("n_docs").alias("docs_total"), F.sum(tokens).alias("tokens_total"))
    longer = (
        Window.partitionBy("part").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cells.join(parts, "part")
        .crossJoin(F.broadcast(totals))  # one row
        .withColumn("docs_over", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_over", F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .select(
            "length",
            "n_docs",
            "docs_over",
            "tokens_over",
            (F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("length")).alias(
                "truncated_tokens"
            ),
            (1 - F.col("docs_over") / F.col("docs_total")).alias("quantile"),
        )
    )
