"""Tests for upserting batches into keyed tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from keepline.jobs import upsert
from keepline.sources import versions
from keepline.sources.keyed_table import KeyedTable
from keepline.sources.tables import read_table
from keepline.streaming import accuracy
from tests.support import REFERENCE_SQL, assert_matches_sql


def make_totals_table(spark, table_dir, **options):
    def sum_amounts_by_id(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    return KeyedTable(
        spark,
        str(table_dir),
        "id bigint, amount bigint",
        sum_amounts_by_id,
        keep="amount > 0",
        **options,
    )


@pytest.fixture
def totals(spark, tmp_path):
    return make_totals_table(spark, tmp_path, max_pending=2)


def make_amounts_df(spark, num_keys, amount):
    return spark.range(num_keys, numPartitions=1).withColumn(
        "amount", lit(amount).cast("bigint")
    )


@pytest.mark.parametrize(
    ("query", "table", "merge"),
    [
        ("upsert_outcomes", "outcomes", upsert.merge_outcomes),
    ],
)
def test_upsert_is_independent_of_batch_boundaries_order_and_replays(
    spark, odd_dir, tmp_path, query, table, merge
):
    first, second, third = read_table(spark, odd_dir, table).randomSplit(
        [1.0, 2.0, 3.0], seed=1
    )
    merge(spark, [third, first], tmp_path).compact()
    assert_matches_sql(
        merge(spark, [second, third], tmp_path).read(), odd_dir, REFERENCE_SQL[query]
    )


def test_merge_is_idempotent_per_batch_id_across_compactions(spark, totals):
    assert totals.read().isEmpty()
    for batch_id in (0, 0, 1, 2, 2, 3):
        totals.merge(make_amounts_df(spark, 2, 1), batch_id)
    totals.compact()
    totals.merge(make_amounts_df(spark, 2, 1), 3)
    totals.merge(make_amounts_df(spark, 1, -4), 4)
    assert totals.read().collect() == [(1, 4)]


def test_failed_merge_leaves_previous_version_readable(spark, totals):
    totals.merge(make_amounts_df(spark, 1, 5))
    with pytest.raises(PySparkException):
        totals.merge(
            spark.range(8).selectExpr(
                "id", "if(id < 7, id, raise_error('executor lost')) AS amount"
            )
        )
    assert totals.read().collect() == [(0, 5)]
    totals.merge(make_amounts_df(spark, 1, 1))
    assert totals.read().collect() == [(0, 6)]


def test_merging_one_month_does_not_read_or_rewrite_other_partitions(spark, tmp_path):
    def make_ledger_df(*months):
        column_exprs = (
            "'A' AS customer_id",
            "1L AS run_id",
            "1L AS said_leaves",
            "0L AS said_stays",
            "1 AS actual",
        )
        month_col = explode(
            lit([f"2025-0{month}-01" for month in months]).cast("array<date>")
        ).alias("score_month")
        df = spark.range(1, numPartitions=1).select(month_col, *map(expr, column_exprs))
        return df.withColumn("reported_at", col("score_month").cast("timestamp_ntz"))

    accuracy.merge_micro_batch(make_ledger_df(1, 2), 0, tmp_path)
    (january_file,) = (tmp_path / accuracy.LEDGER_TABLE).glob(
        "*/*/*2025-01-01/*.parquet"
    )
    january_file.write_text("Damaged on purpose, so that reading it would fail.")
    for batch_id in range(1, 18):
        accuracy.merge_micro_batch(make_ledger_df(2), batch_id, tmp_path)
    assert [
        path.name for path in (tmp_path / accuracy.LEDGER_TABLE).glob("*/full/*=*")
    ] == ["partition=2025-02-01"]
    assert sorted(
        row.num_predictions
        for row in accuracy.live_accuracy(spark, tmp_path).read().collect()
    ) == [1, 18]


def test_small_deltas_are_compacted_without_rewriting_large_table(
    spark, totals, tmp_path
):
    totals.merge(make_amounts_df(spark, 20_000, 1))
    totals.compact()
    for amount in (-1, -1, 1):
        totals.merge(make_amounts_df(spark, 1, amount))
    assert (
        len(list(tmp_path.glob("*/full"))) == len(list(tmp_path.glob("*/folded"))) == 1
    )
    assert totals.read().count() == 19_999


def test_expired_versions_are_deleted_for_current_run_and_listed_for_other_runs(
    spark, tmp_path
):
    table = make_totals_table(spark, tmp_path, max_pending=0, retained=2)
    table.merge(make_amounts_df(spark, 1, 1))
    (previous_run_version,) = tmp_path.glob("0*")
    versions._OWN_VERSIONS.clear()
    for _ in range(4):
        table.merge(make_amounts_df(spark, 1, 1))
    assert sorted(int(path.name[:10]) for path in tmp_path.glob("0*")) == [0, 3, 4]
    assert table.expired() == [
        str(previous_run_version)
    ] and table.read().collect() == [(0, 5)]
