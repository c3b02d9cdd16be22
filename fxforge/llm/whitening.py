"""Whitening embeddings: leading principal components scaled to unit variance.

Entries are first rounded down to a grid, so that counts and sums over the corpus are
exact and do not depend on the order in which executors finish. Tasks add up rows of the
covariance matrix; only that matrix, as large as a vector is long, reaches the driver,
which takes it apart by spectral divide and conquer (``spectral``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxforge.llm.spectral import eigenpairs
from fxforge.plans.publish import stage

STEPS_PER_UNIT = 256
COMPONENTS = 4


@dataclass
class Whitening:
    """What maps a grid vector to its whitened components."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def usable(self) -> np.ndarray:
        """Components with more variance than rounding leaves."""
        return self.explained > len(self.sums) * np.finfo(float).eps

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors (rows); NaN where a component has no variance."""
        scale = np.where(self.usable, np.sqrt(np.maximum(self.variances, np.finfo(float).tiny)), np.nan)
        return (x - self.sums / self.n) @ self.components / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the entries of (n * x - sums) squared; None beyond 64 bits."""
        reach = float(self.n) * np.abs(x).max(initial=0) + np.abs(self.sums).max(initial=0)
        if reach * reach * max(len(self.sums), 1) < 2.0**62:
            return ((self.n * x - self.sums) ** 2).sum(1).tolist()
        gaps = self.n * x.astype(object) - self.sums.astype(object)
        return [total if total < 2**63 else None for total in (gaps**2).sum(1)]


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    is_number = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vector.isNotNull() & is_number


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy())


def _summed(grid: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the matrix that ``part`` makes from a batch of them.

    Each task sends its own sum, one matrix row at a time; rows with one number are added
    by one task, which holds a single one of each in memory.
    """
    schema = f"row int, entries array<{kind}>"

    def of_task(frames):
        total = None
        for frame in frames:
            if len(frame):
                found = part(_matrix(frame["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"row": np.arange(len(total), dtype=np.int32), "entries": list(total)})

    def of_rows(frames):
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for row, entries in zip(frame["row"], frame["entries"]):
                totals[row] = totals[row] + entries if row in totals else entries
        if totals:
            yield pd.DataFrame({"row": np.array(list(totals), np.int32), "entries": list(totals.values())})

    rows = grid.mapInPandas(of_task, schema).repartition("row").mapInPandas(of_rows, schema).collect()
    return np.array([r["entries"] for r in sorted(rows, key=lambda r: r["row"])])


def fit_whitening(grid: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the grid vectors ``x`` of a stored table, which must be of one length and not empty."""

    def counts_and_sums(x):
        return np.vstack((np.full(x.shape[1], len(x)), x.sum(0)))

    (n, *_), sums = _summed(grid, counts_and_sums, "long")
    # Centred on whole numbers, products stay exact; the rest of the mean is taken off below.
    centre = np.rint(sums / n).astype(np.int64)

    def products(x):
        gaps = (x - centre).astype(float)
        return gaps.T @ gaps

    rest = (sums - n * centre) / n
    covariance = _summed(grid, products, "double") / n - np.outer(rest, rest)
    variances, vectors = eigenpairs(covariance, components)
    total = np.trace(covariance)
    explained = np.maximum(variances, 0) / total if total > 0 else np.zeros(len(variances))
    fitted = Whitening(int(n), sums, vectors, variances, explained)
    usable = fitted.usable
    if usable.any():

        def whitened_products(x):
            y = fitted.apply(x)[:, usable]
            return np.vstack((y.sum(0), y.T @ y))

        mean, *outer = _summed(grid, whitened_products, "double") / n
        gap = np.array(outer) - np.outer(mean, mean) - np.eye(len(mean))
        fitted.identity_error = float(np.abs(gap).max())
    return fitted


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Columns: the key, ``component``, ``n`` (distinct vectors fitted on), ``deviation`` (exact
    sum of squares of n times the grid vector minus the sums over all), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (how far the
    covariance of the whitened vectors strays from the identity).

    Equal grid vectors count once in the fit, and each of their rows gets its result. Rows
    whose vector is NULL, holds entries that are no numbers, or is of another length than
    most distinct vectors take no part. A component without variance has a NULL
    ``whitened``; ``deviation`` is NULL beyond 64 bits. Without any vector the result is
    empty. Other columns are ignored.
    """
    session = vectors.sparkSession
    result = (
        f"{vectors.select(F.col(key).alias('k')).schema['k'].dataType.simpleString()}, component int, n long, "
        "deviation long, whitened double, explained double, identity_error double"
    )
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(finite(F.col("v")))
    grid = rows.select("id", F.transform("v", lambda c: F.floor(c * STEPS_PER_UNIT)).alias("x"))
    distinct = stage(grid.select("x").distinct(), "grid_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    if not lengths or not lengths[0]["length"]:
        return session.createDataFrame([], f"`{key}` {result}")
    usual = F.size("x") == lengths[0]["length"]
    fitted = fit_whitening(distinct.where(usual), components)

    @F.pandas_udf("struct<deviation:long,whitened:array<double>>")
    def apply(values: pd.Series) -> pd.DataFrame:
        x = _matrix(values)
        whitened = [[None if np.isnan(c) else c for c in row] for row in fitted.apply(x).tolist()]
        return pd.DataFrame({"deviation": pd.array(fitted.deviations(x), "Int64"), "whitened": whitened})

    shares = F.array(*[F.lit(float(share)) for share in fitted.explained])
    return (
        grid.where(usual)
        .select("id", apply("x").alias("of"))
        .select("id", "of.deviation", F.posexplode("of.whitened").alias("place", "whitened"))
        .select(
            F.col("id").alias(key),
            (F.col("place") + 1).alias("component"),
            F.lit(fitted.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(fitted.identity_error).cast("double").alias("identity_error"),
        )
    )
