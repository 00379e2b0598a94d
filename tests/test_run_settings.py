"""Tests for extra columns, free text, feature and metric selection, and threshold tuning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from keepline.jobs import predict
from keepline.operators.features import select_feature_columns
from keepline.plans.catalog import QUERIES
from keepline.plans.training import KEY_DRIVERS
from keepline.settings import RunSettings
from tests.support import REFERENCE_SQL, run_sql


@pytest.mark.parametrize(
    ("given", "numeric", "categorical"),
    [
        ({}, "ab", "cd"),
        ({"feature_columns": "db"}, "b", "d"),
        ({"categorical_columns": "ca"}, "b", "ac"),
        ({"numeric_columns": "c", "ignored_columns": "a"}, "c", "d"),
        ({"feature_columns": "ac", "numeric_columns": "ab"}, "a", "c"),
    ],
)
def test_unset_column_lists_are_inferred_from_schema(
    spark, given, numeric, categorical
):
    df = spark.createDataFrame(
        [], "customer_id string, a int, b double, c string, d string, churn string"
    )
    settings = RunSettings(**{name: list(columns) for name, columns in given.items()})
    assert select_feature_columns(df, settings)[:2] == (
        list(numeric),
        list(categorical),
    )
    for invalid_columns in (["churn"], ["absent"], []):
        with pytest.raises(ValueError):
            select_feature_columns(
                df, replace(settings, feature_columns=invalid_columns)
            )


def test_key_drivers_run_uses_configured_features_and_metrics(
    spark, odd_dir, small_ensembles
):
    result = QUERIES["run_with_settings"](spark, odd_dir).toPandas()
    train_filter = "churn IN ('Yes', 'No') AND ('0x' || md5('42:' || customer_id)[:8])::BIGINT % 100 < 80"
    cardinality_sql = " + ".join(
        f"count(DISTINCT {name})" for name in KEY_DRIVERS.categorical_columns
    )
    (expected_slots,) = run_sql(
        odd_dir,
        f"SELECT 1 + {cardinality_sql} FROM ({REFERENCE_SQL['derive_features']}) WHERE {train_filter}",
    )
    assert set(result.num_slots) == set(expected_slots)
    assert result.metric_name.tolist() == ["precision", "f1", "mcc", "auc_roc"] * 3
    weighted_f1_sum = result.eval(
        "(tp + fn) * 2 * tp / (2 * tp + fp + fn) + (tn + fp) * 2 * tn / (2 * tn + fp + fn)"
    )
    f1 = weighted_f1_sum / result.test_records
    np.testing.assert_allclose(result.metric_value[1::4], f1[1::4])


def test_contact_features_are_added_in_column_order(spark, tiny_dir, empty_dir):
    result = (
        QUERIES["train_with_extra_columns"](spark, tiny_dir).orderBy("slot").toPandas()
    )
    columns = " ".join(result.source_column.drop_duplicates())
    assert (
        result.slot.tolist() == list(range(-1, len(result) - 1))
        and "last_contacted_at" not in columns
    )
    assert (
        "total_charges contact_count" in columns
        and "last_action tenure_group" in columns
    )
    assert result.coefficient[result.source_column == "contact_count"].item() != 0
    assert QUERIES["train_with_extra_columns"](spark, empty_dir).isEmpty()
