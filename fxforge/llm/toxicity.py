"""Toxicity scores from FTRL-proximal logistic regression over hashed n-grams.

Features are a text's distinct words and their stems, word pairs, and pairs with one
word between them, hashed to a fixed number of slots. Training gives each slot its own learning rate
and an L1 penalty that leaves most weights at zero, so the model is a short list of
slots and weights, small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxforge.llm.range_hash import mixed, prefix_sums, range_hashes

SLOT_BITS = 20
BIAS_SLOT = 0

ALPHA, BETA = 0.5, 1.0
L1, L2 = 2.0, 0.1
EPOCHS = 3

# Labelled texts that the model is fitted on at most, drawn by a hash of their key. One
# task passes over them in turn; more hardly change the weights.
MAX_TRAINING_ROWS = 12_000
SEED = 7

# Bytes that belong to words: digits, letters and everything beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
# Beginnings of words, in bytes, that stand for words of one stem.
STEMS = (3, 5)


def feature_slots(text: str | None) -> np.ndarray:
    """Slots of all words, stems, word pairs and skip pairs, repeats included; the bias first."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_sums(data)
    words = range_hashes(sums, starts, ends)
    grams = [words]
    for length in STEMS:
        grams.append(range_hashes(sums, starts, np.minimum(starts + length, ends)) + np.uint64(length))
    for gap in (1, 2):
        grams.append(mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]))
    slots = np.concatenate(grams) >> np.uint64(64 - SLOT_BITS)
    return np.concatenate(([BIAS_SLOT], slots.astype(np.int64)))


def fit(examples: Iterable[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights after ``epochs`` passes; ``examples`` are distinct slots and labels."""
    examples = list(examples)
    z = np.zeros(1 << SLOT_BITS)
    n = np.zeros(1 << SLOT_BITS)

    def weights(slots):
        zs, ns = z[slots], n[slots]
        w = (np.sign(zs) * L1 - zs) / ((BETA + np.sqrt(ns)) / ALPHA + L2)
        w[np.abs(zs) <= L1] = 0
        return w

    for _ in range(epochs):
        for slots, label in examples:
            w = weights(slots)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            square = error * error
            ns = n[slots]
            z[slots] += error - (np.sqrt(ns + square) - np.sqrt(ns)) / ALPHA * w
            n[slots] = ns + square
    every = np.arange(1 << SLOT_BITS)
    w = weights(every)
    used = np.flatnonzero(w)
    return used, w[used].astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    text: str = "text",
    key: str = "doc_id",
    max_rows: int = MAX_TRAINING_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model on at most ``max_rows`` of the labelled texts.

    Rows without a key or label are left out. Without any row, the model is empty and
    gives every text the score 0.5.
    """
    draw = F.xxhash64(key, F.lit(SEED))
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    chosen = usable.select(key, F.col(label).cast("int").alias("label"), draw.alias("draw"))
    # Bounded by max_rows, so it is broadcast whatever the size of the corpus.
    chosen = F.broadcast(chosen.orderBy("draw", key, "label").limit(max_rows))

    @F.pandas_udf("array<int>")
    def distinct_slots(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(feature_slots(t)).astype(np.int32), na_action=None)

    def fit_rows(frames):
        rows = pd.concat(list(frames)).sort_values(["draw", "label"], kind="stable")
        slots, weights = fit(zip(rows["slots"], rows["label"]))
        yield pd.DataFrame({"slot": slots, "weight": weights})

    examples = docs.select(F.col(key), F.col(text)).join(chosen, key)
    fitted = (
        examples.select(distinct_slots(F.col(text)).alias("slots"), "label", "draw")
        # A key may stand on many texts.
        .orderBy("draw", "label")
        .limit(max_rows)
        .mapInPandas(fit_rows, "slot long, weight float")
        .toPandas()
    )
    return fitted["slot"].to_numpy(np.int64), fitted["weight"].to_numpy(np.float32)


def toxicity_score(session, text, model: tuple[np.ndarray, np.ndarray]):
    """Column with the probability that a text is toxic; empty texts get the base rate."""
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        slots, values = shared.value
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        weights[slots] = values
        sums = []
        for text in texts:
            found = feature_slots(text)
            sums.append(weights[np.unique(found[weights[found] != 0])].sum(dtype=np.float64))
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))), dtype="float64")

    return score(text)
