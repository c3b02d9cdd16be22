"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies. The running sum of
these expectations, shifted by one random offset per source, crosses an integer
boundary once for each copy that is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxforge.llm.columns import put_back, set_aside
from fxforge.plans.publish import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
# Documents of one source that are ordered together by one task.
DOCS_PER_RUN = 10_000


def _sizes(docs: DataFrame, text: str, source: str, key: str) -> DataFrame:
    return docs.withColumns(
        {
            "_source": F.col(source),
            "_size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
            # With the text, so that rows without a key are spread too.
            "_draw": F.xxhash64(F.col(key), F.col(text), F.lit(SEED)),
        }
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, from ``source, source_size`` (one row each).

    Sources by code point, NULL last, weigh ``WEIGHTS`` in turn. A target stops at
    ``MAX_REPEATS`` times the source's size; the rest is shared by weight among the
    others. Ordered by limit per unit of weight, the limited sources come first, so
    running sums find all of them at once.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(weights, (place % len(WEIGHTS) + 1).cast("int")))
        .withColumn("limit", (F.col("source_size") * MAX_REPEATS).cast("double"))
        .withColumn("share", left_words / left_weight)
        .withColumn("limited", F.col("limit") <= F.col("share") * F.col("weight"))
        # The share at the first source below its limit holds for all that follow.
        .withColumn("share", F.max(F.when(~F.col("limited"), F.col("share"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("limited"), F.col("limit")).otherwise(F.col("share") * F.col("weight")),
        )
        .drop("weight", "limit", "share", "limited")
    )


def _run(n_docs: Column) -> Column:
    """Part of a source that a document belongs to; a run is ordered by one task."""
    return F.pmod(F.col("_draw"), F.ceil(n_docs / DOCS_PER_RUN))


def plan_mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add a ``mix`` struct: size, source_size, target (of the source), copies.

    All other columns stay, whatever their names; one named ``mix`` is replaced. A NULL or
    empty text has size 0, and rows without a source form a source. Repeated rows each take part.
    Reruns give the same copies. Within a run, documents are ordered by size, so that
    the words taken come near the target however unequal the documents are.
    """
    used = (text, source, key)
    columns = [c for c in docs.columns if c != "mix"]
    sized = _sizes(set_aside(docs.select(*[f"`{c}`" for c in columns]), *used), *used)
    sources = stage(
        source_targets(
            sized.groupBy(F.col("_source").alias("source")).agg(
                F.sum("_size").alias("source_size"), F.count("*").alias("n_docs")
            )
        ),
        "sources",
    ).withColumnsRenamed({"source": "_of", "source_size": "_source_size", "n_docs": "_n", "target": "_target"})
    same_source = F.col("_source").eqNullSafe(F.col("_of"))
    earlier = Window.partitionBy("_of").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = stage(
        sized.select("_source", "_draw")
        .join(sources, same_source)
        .groupBy("_of", "_source_size", "_target", "_n", _run(F.col("_n")).alias("_run"))
        .agg(F.count("*").alias("_docs"))
        .withColumn("_before", F.coalesce(F.sum("_docs").over(earlier), F.lit(0))),
        "runs",
    ).withColumnRenamed("_run", "_part")
    counts = sources.select("_of", "_n")
    located = (
        sized.join(counts, same_source)
        .withColumn("_run", _run(F.col("_n")))
        .drop("_of", "_n")
        .join(runs, same_source & (F.col("_run") == F.col("_part")))
    )
    in_order = Window.partitionBy("_source", "_run").orderBy("_size", "_draw")
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_source", F.lit(SEED)), F.lit(1 << 20)) / (1 << 20)
    place = F.col("_before") + F.row_number().over(in_order)
    copies = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    mix = F.struct(
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.least(F.col("_copies"), F.lit(MAX_REPEATS)).cast("int").alias("copies"),
    )
    planned = located.withColumn("_copies", copies).withColumn("mix", mix)
    return put_back(planned, [*columns, "mix"], *used, "mix")


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as it is taken; same columns."""
    used = (text, source, key)
    taken = plan_mix(set_aside(docs, *used), *used).where("mix.copies > 0")
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    return put_back(copies, docs.columns, *used)
