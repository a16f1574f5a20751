"""Tests for the batch size limits that bound how much text a task holds in memory."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad

from truestars.llm.batches import (
    BATCH_BYTES_SETTING,
    slice_by_size,
    make_text_udf,
    limit_arrow_batch_size,
)


def test_slices_respect_size_limit_and_isolate_oversized_items():
    slices = slice_by_size(np.array([2, 3, 0, 9, 1, 4, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_arrow_batches_are_limited_to_a_few_megabytes(spark):
    batch_size_udf = make_text_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "long", 1 << 30
    )
    texts_df = spark.range(300, numPartitions=1).select(
        lpad("id", 100_000, "x").alias("text")
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    max_batch_size_df = texts_df.agg(F.max(batch_size_udf("text")))
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    limit_arrow_batch_size(spark)
    assert max_batch_size_df.first()[0] <= 41
