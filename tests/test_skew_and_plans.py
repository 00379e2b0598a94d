"""Check that hot keys are spread across tasks and that query plans avoid unnecessary reads and shuffles."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from keepline.operators.joins import join_lookup, join_lookups
from keepline.operators.ordering import add_running_totals, add_row_number
from keepline.plans.catalog import QUERIES
from keepline.sources.scratch import materialize, new_scratch_path, get_checkpoint_root
from tests.support import session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one key and some keys are null."""
    return spark.range(8000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 99 > 0 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(6000).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    skewed, lookup, as_if_large, how
):
    joined_rows = (
        join_lookup(skewed, lookup, ["key"], how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        map(tuple, skewed.join(lookup, "key", how).collect())
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 4


def test_each_lookup_is_salted_on_its_own_join_key(skewed, lookup, as_if_large):
    id_lookup = lookup.toDF("id", "other_name")
    joined_df = join_lookups(skewed, [(lookup, ["key"]), (id_lookup, ["id"])])
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup, "key", "left").join(id_lookup, "id", "left").collect()
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed, lookup, plan_of):
    assert "BroadcastHashJoin" in plan_of(join_lookup(skewed, lookup, ["key"]))
    with session_settings(spark, {"spark.keepline.maxBroadcastBytes": "50000"}):
        assert "Broadcast" not in plan_of(join_lookup(skewed, lookup, ["key"]))


def test_running_totals_match_window_function(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 7, 3), 0) AS part")
    actual_df = add_running_totals(df, ["part"], [col("id").desc()], {"sum": col("id")})
    window = Window.partitionBy("part")
    expected_df = df.select(
        "id",
        F.sum("id").over(window.orderBy(col("id").desc())),
        F.sum("id").over(window),
    )
    assert sorted(
        actual_df.select("id", "sum_so_far", "sum_total").collect()
    ) == sorted(expected_df.collect())


def test_row_numbers_are_consecutive_and_unique_with_many_ties(skewed, as_if_large):
    ranked = sorted(
        add_row_number(skewed.fillna(-1), "rank", ["key"])
        .select("rank", "key")
        .collect()
    )
    assert [row.rank for row in ranked] == list(range(1, 8001))
    assert [row.key for row in ranked] == sorted(row.key for row in ranked)


@pytest.mark.parametrize(
    ("name", "unread", "pushed"),
    [
        ("confusion_metrics", "customer_id", "LessThanOrEqual(score,1.0)"),
        ("monthly_campaign_roi", "churn_probability", "In(actual"),
        ("class_weighted_rows", "churn", "In(label"),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, plan_of, name, unread, pushed
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert not any(
        f"{unread}:" in schema for schema in re.findall("ReadSchema: .*", plan)
    )
    assert any(pushed in filters for filters in re.findall("PushedFilters: .*", plan))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("derive_features", 1),
        ("missing_value_profile", 1),
        ("prepare_batch_features", 0),
    ],
)
def test_row_wise_transforms_avoid_python_udfs_and_extra_shuffles(
    spark, tiny_dir, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_intermediate_results_are_stored_under_checkpoint_root(spark):
    root_dir = Path(urlparse(get_checkpoint_root(spark)).path)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.iterdir()) - existing_checkpoints
    assert checkpoint_dir.is_relative_to(root_dir) and Path(
        urlparse(new_scratch_path(spark, "test")).path
    ).is_relative_to(root_dir)
