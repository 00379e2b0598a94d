"""Check that feature vectors are built once and passed to tree models in the fastest format. All data is synthetic."""

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors

from keepline.models import classifiers
from keepline.models.training_set import TrainingSet
from keepline.plans.training import importance_by_column


def get_analyzed_plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_feature_importance_forest_reads_materialized_vectors(
    spark, odd_dir, small_ensembles, monkeypatch
):
    plans, original_factory = [], TrainingSet.of

    def recording_factory(vectors_df):
        plans.append(get_analyzed_plan(vectors_df))
        return original_factory(vectors_df)

    monkeypatch.setattr(TrainingSet, "of", recording_factory)
    assert importance_by_column(spark, odd_dir).count() == 27
    assert len(plans) == 1 and "from_json" not in plans[0]


@pytest.mark.parametrize("learner", [RandomForestClassifier, GBTClassifier])
def test_tree_scoring_densifies_short_vectors_without_changing_scores(
    spark, monkeypatch, learner
):
    records = [
        (Vectors.sparse(6, {i % 6: i + 1.0}), float(i % 3 == 0)) for i in range(30)
    ]
    df = (
        spark.createDataFrame(records, ["features", "label"])
        .coalesce(1)
        .localCheckpoint()
    )
    model = learner(maxDepth=2).fit(df)
    vector_types = []
    original_transform = model.transform

    def recording_transform(input_df, params):
        vector_types.append(type(input_df.first()["_vector"]).__name__)
        return original_transform(input_df, params)

    monkeypatch.setattr(model, "transform", recording_transform)
    dense_results = classifiers.with_scores(model, df).collect()
    monkeypatch.setattr(classifiers, "_MAX_DENSE_SLOTS", 5)
    assert classifiers.with_scores(
        model, df
    ).collect() == dense_results and vector_types == ["DenseVector", "SparseVector"]
