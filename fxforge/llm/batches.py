"""How many rows Python workers get at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS_PER_BATCH = 1000
BATCH_BYTES = 1 << 20


def bound_text_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH, size: int = BATCH_BYTES) -> None:
    """Hand Python workers at most ``rows`` rows, of about ``size`` bytes, at a time in this session.

    Spark's own limits suit short rows. A worker holds a batch of texts several times over,
    so its memory follows the size of the batch.
    """
    for setting, most in ((ROWS, rows), (BYTES, size)):
        current = spark.conf.get(setting)
        if not current.isdigit() or not 0 < int(current) <= most:
            spark.conf.set(setting, most)
