"""Check that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from keepline import cli
from keepline.sources.keyed_table import KeyedTable
from keepline.sources.tables import read_table, read_table_stream
from keepline.streaming import accuracy, cleaning, risk, scoring
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    REFERENCE_SQL,
    assert_matches_sql,
    session_settings,
    write_parquet,
)

NUM_MICRO_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one micro-batch per table and runs a streaming command on all available input."""

    def write_batch_and_run(batch_id, command, tables, *extra_args):
        for table in tables.values():
            path = tmp_path / table / f"{batch_id}.parquet"
            if not path.exists():
                write_parquet(
                    path,
                    table,
                    make_edge_case_tables()[table][batch_id::NUM_MICRO_BATCHES],
                )
        input_args = [
            f"--{option}={tmp_path / table}" for option, table in tables.items()
        ]
        assert (
            cli.main([command, *input_args, f"--output={tmp_path}", *extra_args]) == 0
        )

    return write_batch_and_run


def test_cleaning_deduplicates_across_restarts(spark, odd_dir, tmp_path, deliver):
    for batch_id in range(NUM_MICRO_BATCHES):
        deliver(batch_id, "stream-clean", {"input": "subscribers"})
    assert_matches_sql(
        cleaning.read_cleaned_subscribers(spark, tmp_path),
        odd_dir,
        REFERENCE_SQL["preprocess_subscribers"],
    )


def test_processing_time_trigger_picks_up_new_files(spark, odd_dir, tmp_path):
    records = make_edge_case_tables()["scoring_batches"]
    landing_dir = tmp_path / "scoring_batches.parquet"
    write_parquet(landing_dir / "early.parquet", "scoring_batches", records[:10])
    write_parquet(tmp_path / "late.parquet", "scoring_batches", records[10:])
    stream_df = read_table_stream(spark, tmp_path, "scoring_batches")
    slots_df = read_table(spark, odd_dir, "model_slots")
    query = scoring.start_delivery_scoring(
        stream_df, slots_df, tmp_path, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "late.parquet").rename(landing_dir / "late.parquet")
        # Wait twice: the first call can return after a file listing that started before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert scoring.read_delivery_scores(spark, tmp_path).count() == len(records)


@pytest.mark.parametrize(
    ("command", "also_reads", "table", "query"),
    [
        (
            "stream-accuracy",
            {"outcomes": "outcomes"},
            accuracy.live_accuracy,
            "stream_monitor_accuracy",
        ),
        ("stream-risk-counts", {}, risk.daily_counts, "stream_daily_risk_counts"),
        ("stream-retention", {}, risk.retention_list, "stream_retention_targets"),
    ],
)
def test_crash_after_merge_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, deliver, monkeypatch, command, also_reads, table, query
):
    tables = {"predictions": "prediction_log", **also_reads}
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError

    deliver(0, command, tables)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_then_fail)
        deliver(1, command, tables)
    deliver(2, command, tables)
    assert_matches_sql(table(spark, tmp_path).read(), odd_dir, REFERENCE_SQL[query])
