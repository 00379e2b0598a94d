"""Tests that query results are unchanged when all executor state is lost mid-job."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from keepline.llm import queries
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when it loses its only executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        jsc.sc().env().blockManager().master().removeRdd(cached_rdd.id(), True)


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.document_toxicity, corpus_pipeline.run]
)
def test_executor_loss_after_each_checkpoint_preserves_results(
    spark, tiny_dir, monkeypatch, query
):
    expected = query(spark, tiny_dir).collect()
    original_checkpoint = DataFrame.checkpoint
    checkpointed_dfs = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        checkpointed_dfs.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = query(spark, tiny_dir)
    assert_same_rows(result_df.collect(), expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)
    assert checkpointed_dfs and expected
