"""Batch scoring with saved models. Nothing is fitted on the data being scored."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, trim, when

from keepline.functions.scores import risk_level
from keepline.jobs import ingest
from keepline.models.store import ModelStore
from keepline.models.stored_logistic import StoredLogistic
from keepline.operators.curves import find_best_f1_thresholds, compute_curve_points
from keepline.operators.ingest import LINE_KEY, add_extra_columns
from keepline.operators.layout import repartition_small_input
from keepline.operators.preparation import Preparation
from keepline.operators.requests import complete_requests
from keepline.operators.risk import needs_retention
from keepline.operators.splitting import get_labelled_rows
from keepline.schema import ID_COLUMN, TARGET_COLUMN
from keepline.session import run_concurrently
from keepline.settings import DECISION_THRESHOLD, RANDOM_FOREST, RETENTION_ACTIONS
from keepline.sources.csv_files import write_csv
from keepline.sources.scratch import materialize
from keepline.sources.tables import small_table, overwrite_partitions

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "predictions"
BATCH_PREDICTIONS_TABLE = "predictions_by_batch"
BATCH_SCORE_TYPES = {
    "row_id": "bigint",
    "batch_date": "date",
    "customer_id": "string",
    "churn_probability": "double",
    "predicted_churn": "double",
    "risk_level": "string",
}


def score_with_best_model(
    batch: DataFrame, store: ModelStore, folder: str
) -> DataFrame:
    """Score raw customers using the saved model with the best test AUC; write and return the CSV predictions."""
    model = store.load(store.best_name())
    log.info("Scoring with %s from %s", model.name, model.folder)
    predictions = model.score(repartition_small_input(batch)).select(
        *(column for column in ("row_id", *LINE_KEY) if column in batch.columns),
        ID_COLUMN,
        TARGET_COLUMN,
        lit(model.name).alias("model_name"),
        col("score").alias("churn_probability"),
        col("prediction").alias("predicted_churn"),
    )
    return write_csv(predictions, folder, PREDICTIONS_TABLE)


def tune_threshold(batch: DataFrame, store: ModelStore) -> float:
    """Find the threshold that maximises the best model's F1 on the labelled customers, then save and return it.

    Ties go to the highest threshold. Falls back to the default threshold if no customer churned.
    """
    model = store.load(store.best_name())
    # Filter first to avoid scoring unlabelled rows, and materialize the scores to keep the model out of later tasks.
    labelled = repartition_small_input(
        batch.where(trim(TARGET_COLUMN).isin("Yes", "No"))
    )
    scored = materialize(
        get_labelled_rows(model.score(labelled)).select("label", "score", "prediction")
    )
    best = find_best_f1_thresholds(compute_curve_points(scored, ()), ()).first()
    threshold = best.threshold if best.tp else DECISION_THRESHOLD
    log.info(
        "Threshold %s gives %s an F1 of %s, up from %s",
        threshold,
        model.name,
        best.f1,
        best.default_f1,
    )
    store.save_threshold(model, threshold)
    return threshold


def score_csv_lines(
    lines: DataFrame, store: ModelStore, folder: str, name: str = RANDOM_FOREST
) -> DataFrame:
    """Score the lines of CSV exports with one saved model; write the predictions as CSV and return them."""
    model, records = run_concurrently(
        lines.sparkSession, lambda: store.load(name), lambda: ingest.run(lines, folder)
    )
    records = add_extra_columns(
        records,
        lines,
        Preparation.load(lines.sparkSession, model.folder).source_columns,
    )
    predictions = model.score(records).select(
        *LINE_KEY, ID_COLUMN, "prediction", col("score").alias("probability")
    )
    return write_csv(predictions, folder, PREDICTIONS_TABLE)


def score_with_stored_logistic(
    batches: DataFrame, model_features: DataFrame, folder: str
) -> DataFrame:
    """Score batches with a stored logistic model, overwrite only their date partitions, and return the table."""
    scores = StoredLogistic(model_features).score(batches).select(*BATCH_SCORE_TYPES)
    return overwrite_partitions(scores, folder, BATCH_PREDICTIONS_TABLE, "batch_date")


def score_customer(
    spark: SparkSession, attributes: Mapping[str, Any], store: ModelStore
) -> dict[str, Any]:
    """Score one customer's request payload with the best saved model and recommend retention actions."""
    body = json.dumps({"customerID": "unnamed", **attributes})
    record = complete_requests(
        small_table(
            spark, [{"request_id": 0, "body": body}], "request_id bigint, body string"
        )
    )
    if error := record.first().error:
        raise ValueError(f"Cannot score this customer: {error}")
    model = store.load(store.best_name())
    scored = model.score(record).withColumnRenamed("score", "churn_probability")
    response = scored.select(
        lit(model.name).alias("model_name"),
        "churn_probability",
        (col("prediction") == 1).alias("will_churn"),
        risk_level(col("churn_probability")).alias("risk_level"),
        when(needs_retention(), lit(list(RETENTION_ACTIONS)))
        .otherwise(array())
        .alias("recommended_actions"),
    )
    return response.first().asDict()
