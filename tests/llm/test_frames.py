"""Tests for the DataFrame helpers shared by the corpus operators."""

import pytest
from pyspark.sql import functions as F

from staylake.llm.frames import sample_at_most


@pytest.mark.parametrize("rows", [0, 10, 100_000])
def test_prefiltering_does_not_change_sample(spark, rows):
    ids_df = spark.range(rows, numPartitions=7).toDF("doc_id")
    assert sample_at_most(ids_df, 500).collect() == ids_df.orderBy(
        F.xxhash64("doc_id")
    ).take(500)
