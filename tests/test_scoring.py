"""Tests for scoring customers and explaining predictions with saved models."""

import itertools
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from keepline.jobs import predict
from keepline.sources.storage import MissingInputError
from keepline.sources.tables import read_table


@pytest.fixture
def batches(spark, odd_dir):
    return read_table(spark, odd_dir, "scoring_batches")


def test_rescoring_overwrites_only_that_batch(spark, odd_dir, batches, tmp_path):
    slots_df = read_table(spark, odd_dir, "model_slots")
    batch_date = date(2025, 10, 13)
    before = predict.score_with_stored_logistic(batches, slots_df, tmp_path).collect()
    zero_weights_df = slots_df.withColumn("weight", lit(0.0))
    after = predict.score_with_stored_logistic(
        batches.where(col("batch_date") == batch_date), zero_weights_df, tmp_path
    ).collect()
    expected = [
        (row.row_id, 0.5 if row.batch_date == batch_date else row.churn_probability)
        for row in before
    ]
    assert sorted((row.row_id, row.churn_probability) for row in after) == sorted(
        expected
    )
