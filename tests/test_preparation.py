"""Tests for derived features, train/test splits and fitted feature preprocessing."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import col, count, count_if

from keepline.functions.vectors import with_dense_features
from keepline.models.stored_logistic import StoredLogistic
from keepline.operators.cleaning import clean_export
from keepline.operators.features import feature_columns, with_derived_features
from keepline.operators.preparation import Preparation
from keepline.operators.splitting import with_stratified_split
from keepline.plans.inputs import load_batch_features, load_train_subscribers
from keepline.settings import FeatureRules
from keepline.sources.scratch import materialize
from keepline.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def train(spark, odd_dir):
    return materialize(load_train_subscribers(spark, odd_dir))


@pytest.fixture(scope="module")
def batch(spark, odd_dir):
    return materialize(load_batch_features(spark, odd_dir))


def vectors(preparation, df):
    return sorted(
        with_dense_features(preparation.with_vectors(df))
        .select("row_id", "features")
        .collect()
    )


def test_feature_vectors_match_spark_ml_pipeline(train, batch):
    numeric_cols, categorical_cols, _ = columns = feature_columns(train.drop("gender"))
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_flags" for name in categorical_cols]
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="expected"),
    ]
    # Spark ML rejects nulls and empty categories. The placeholder sorts first, like the empty string it replaces.
    train_df, batch_df = (df.fillna(0).replace("", "\x01") for df in (train, batch))
    expected = (
        Pipeline(stages=stages)
        .fit(train_df)
        .transform(batch_df)
        .orderBy("row_id")
        .collect()
    )
    actual = vectors(Preparation.fit(train, columns), batch)
    np.testing.assert_allclose(
        [row.features for row in actual], [row.expected.toArray() for row in expected]
    )


def test_save_and_load_preserves_feature_slots_and_rules(spark, train, batch, tmp_path):
    fitted = Preparation.fit(train, rules=FeatureRules(high_value_above=50.0))
    fitted.save(tmp_path)
    loaded = Preparation.load(spark, tmp_path)
    assert loaded.rules.high_value_above == 50.0
    assert vectors(loaded, batch) == vectors(fitted, batch)


def test_high_cardinality_join_encoding_matches_inline_encoding(
    train, batch, as_if_large
):
    columns = feature_columns(train.select("tenure", "partner", "internet_service"))
    inlined = Preparation.fit(train, columns)
    joined = Preparation(inlined.slots, inline=5)
    assert joined.width == inlined.width
    assert vectors(joined, batch) == vectors(inlined, batch)
    assert_same_rows(
        *(
            preparation.with_indexes(batch, columns.categorical).collect()
            for preparation in (joined, inlined)
        )
    )


def test_stored_model_high_cardinality_join_scoring_matches_inline_scoring(
    spark, odd_dir
):
    slots_df, raw_df = (
        read_table(spark, odd_dir, table)
        for table in ("model_slots", "scoring_batches")
    )
    assert_same_rows(
        StoredLogistic(slots_df, inline=1).score(raw_df).collect(),
        StoredLogistic(slots_df).score(raw_df).collect(),
    )


def test_derived_feature_bounds_are_inclusive(spark):
    records = [(-1, 70.0), (12, 70.01), (13, -1.0), (72, 0.0), (73, 1.0)]
    rows = with_derived_features(
        spark.createDataFrame(records, "tenure int, monthly_charges double")
    ).collect()
    assert [row.tenure_group for row in rows] == [
        "0-1yr",
        "0-1yr",
        "1-2yr",
        "4-6yr",
        "6+yr",
    ]
    assert [row.is_high_value for row in rows] == [0, 1, 0, 0, 0]
    assert rows[2].log_monthly_charges is None
    assert {
        (row.total_services, row.has_premium_services, row.charge_ratio) for row in rows
    } == {(0, 0, 1)}


def test_reports_columns_with_unsupported_types(spark):
    df = spark.createDataFrame(
        [], "customer_id string, a float, b string, c date, churn string"
    )
    assert feature_columns(df) == (["a"], ["b"], ["c"])


def test_whitespace_padded_duplicates_are_removed_only_when_trimmed_first(spark):
    df = spark.createDataFrame(
        [("A",), (" A",), (None,), ("Unknown",)], "customer_id string"
    )
    assert (clean_export(df).count(), clean_export(df, trim_first=True).count()) == (
        3,
        2,
    )


def test_stratified_split_is_exact_when_one_customer_spans_both_splits(
    spark, as_if_large
):
    df = spark.range(1003).selectExpr(
        "if(id < 900, 'hot', string(id)) AS customer_id", "double(id % 3 = 0) AS label"
    )
    counts_df = (
        with_stratified_split(df)
        .groupBy("label")
        .agg(count("*"), count_if(col("split_name") == "train"))
    )
    assert sorted(counts_df.collect()) == [(0.0, 668, 534), (1.0, 335, 268)]
