"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import json
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keepline.jobs import (
    balance,
    campaign,
    end_to_end,
    evaluate,
    features,
    ingest,
    monitor,
    predict,
    preprocess,
    retrain,
    train,
)
from keepline.jobs.inputs import FORMATS, read_customers
from keepline.jobs.upsert import merge_outcomes, merge_scores
from keepline.models import shapley
from keepline.models.store import ModelStore
from keepline.operators.preparation import Preparation
from keepline.operators.splitting import TEST, TRAIN
from keepline.plans.catalog import QUERIES
from keepline.plans.inputs import MODELS_SETTING
from keepline.session import create_session
from keepline.settings import (
    CONTROL_PERCENT,
    DEFAULT_SETTINGS,
    RANDOM_FOREST,
    MODEL_NAMES,
    COOLDOWN_DAYS,
    RunSettings,
)
from keepline.sources import storage
from keepline.sources.csv_files import read_lines
from keepline.sources.tables import (
    read_with_schema,
    read_stream_with_schema,
    write_table,
)
from keepline.streaming import accuracy, cleaning, risk, scoring

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], Any]

_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"help": "file, folder or glob to read"},
    "output": {"help": "folder in which the job keeps its tables and reports"},
    "format": {
        "choices": FORMATS,
        "help": "of the input (default: csv if its name contains '.csv', else parquet)",
    },
    "settings": {"help": "TOML file with the choices of this run"},
    "models": {"help": "folder of saved models (where optional: OUTPUT/models)"},
    "model": {
        "choices": MODEL_NAMES,
        "default": RANDOM_FOREST,
        "help": "saved model to use (default: %(default)s)",
    },
    "only": {"nargs": "+", "choices": MODEL_NAMES, "help": "work on just these models"},
    "tune": {
        "action": "store_true",
        "help": "choose each model's parameters by cross-validation",
    },
    "resume": {
        "action": "store_true",
        "help": "skip the stages that a stopped run completed in OUTPUT",
    },
    "train": {"help": "prepared training vectors (default: OUTPUT/train)"},
    "test": {"help": "prepared test vectors (default: OUTPUT/test)"},
    "method": {
        "choices": ("repeat", "smote"),
        "default": "repeat",
        "help": "how to add rows of the rarer class",
    },
    "customer": {
        "type": json.loads,
        "help": "JSON object with at least tenure and MonthlyCharges",
    },
    "slots": {"help": "table of slots and weights of a stored logistic model"},
    "predictions": {"help": "the prediction log"},
    "outcomes": {"help": "the outcome reports"},
    "runs": {"help": "the table of past training runs"},
    "add": {
        "nargs": "+",
        "default": [],
        "help": "newer labelled customers to train on as well",
    },
    "at": {
        "type": datetime.fromisoformat,
        "help": "time of the check or start, in UTC unless it names a zone",
    },
    "contacts": {"help": "the table of customers picked by earlier campaigns"},
    "rest-days": {
        "type": int,
        "default": COOLDOWN_DAYS,
        "help": "skip those picked this recently (default: %(default)s)",
    },
    "control-percent": {
        "type": int,
        "default": CONTROL_PERCENT,
        "help": "share to hold out (default: %(default)s)",
    },
    "threshold": {
        "type": float,
        "help": "the lowest probability at which a customer is predicted to leave",
    },
    "interval": {
        "help": "keep running and look for input this often, e.g. '1 minute' (default: catch up and stop)"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of Parquet tables"},
}
_COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Handler], Handler]:
    """Register a command handler and its option names. The handler's docstring is used as the help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, required.split(), optional.split()
        return handler

    return register


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line into the selected command's `handler` and options."""
    parser = ArgumentParser(
        prog="keepline", description="Subscriber churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, only=None, tune=False)
        for option in [*required, *optional]:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON if it has one, and return the exit status."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keepline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(
        f"keepline {args.command}"
    )
    try:
        report = args.handler(spark, args)
    except (
        storage.MissingInputError,
        end_to_end.StageFailedError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 1
    if report is not None:
        print(json.dumps(report, indent=2, default=str))
    return 0


def _load_settings(spark: SparkSession, args: Namespace) -> RunSettings:
    settings = DEFAULT_SETTINGS
    if args.settings:
        text = storage.read_text(
            spark, storage.require_path(spark, args.settings, "the settings file")
        )
        settings = RunSettings.from_mapping(tomllib.loads(text))
    return replace(
        settings, models=args.only or settings.models, tune=args.tune or settings.tune
    )


def _get_model_store(spark: SparkSession, args: Namespace) -> ModelStore:
    return ModelStore(spark, args.models or storage.join(args.output, "models"))


def _load_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_customers(spark, args.input, args.output, args.format)


def _get_dataset_path(args: Namespace, name: str) -> str:
    return getattr(args, name) or storage.join(args.output, name)


def _read_history_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_with_schema(spark, args.predictions, "prediction_log"),
        read_with_schema(spark, args.outcomes, "outcomes"),
        read_with_schema(spark, args.runs, "model_runs"),
    )


@_register_command("run", "input output", "format settings models only tune resume")
def _run(spark: SparkSession, args: Namespace) -> dict:
    """Run all four stages, from a raw export to saved and evaluated models."""
    settings = _load_settings(spark, args)
    return end_to_end.run(
        _load_customers(spark, args),
        args.output,
        _get_model_store(spark, args),
        settings,
        args.resume,
    )


@_register_command("preprocess", "input output", "format settings")
def _preprocess(spark: SparkSession, args: Namespace) -> dict:
    """Stage 1: profile, clean, deduplicate and validate a raw export."""
    return preprocess.run(
        _load_customers(spark, args), args.output, _load_settings(spark, args)
    )


@_register_command("features", "output", "settings")
def _features(spark: SparkSession, args: Namespace) -> dict:
    """Stage 2: build train and test feature vectors from the cleaned rows in OUTPUT."""
    return features.run(spark, args.output, _load_settings(spark, args))


@_register_command("train", "output", "train test settings models only tune")
def _train(spark: SparkSession, args: Namespace) -> list[dict]:
    """Stage 3: fit the classifiers and save each with the fitted feature preparation from OUTPUT."""
    paths = (_get_dataset_path(args, TRAIN), _get_dataset_path(args, TEST))
    preparation = Preparation.find(spark, args.output)
    return train.run(
        spark,
        *paths,
        _get_model_store(spark, args),
        _load_settings(spark, args),
        preparation,
    )


@_register_command("evaluate", "output", "test settings models only")
def _evaluate(spark: SparkSession, args: Namespace) -> list[dict]:
    """Stage 4: evaluate and compare the saved models on the test set."""
    preparation = Preparation.find(spark, args.output)
    slots = preparation.slots if preparation else None
    return evaluate.run(
        spark,
        _get_dataset_path(args, TEST),
        _get_model_store(spark, args),
        args.output,
        _load_settings(spark, args),
        slots,
    )


@_register_command("baseline", "output", "train test")
def _baseline(spark: SparkSession, args: Namespace) -> None:
    """Fit a baseline logistic regression and write its ROC curve."""
    train.run_baseline(
        spark,
        _get_dataset_path(args, TRAIN),
        _get_dataset_path(args, TEST),
        args.output,
    )


@_register_command("balance", "output", "train method")
def _balance(spark: SparkSession, args: Namespace) -> None:
    """Oversample the minority class and write the balanced training set to OUTPUT/balanced."""
    oversample = balance.by_smote if args.method == "smote" else balance.by_repeating
    oversample(
        features.read_vectors(
            spark, _get_dataset_path(args, TRAIN), "the training set"
        ),
        args.output,
    )


@_register_command("ingest", "input output")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports using each file's own header, and quarantine malformed lines."""
    ingest.run(read_lines(spark, args.input), args.output)


@_register_command("predict", "input models output", "format")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score a batch of customers using the saved model with the highest AUC."""
    predict.score_with_best_model(
        _load_customers(spark, args), _get_model_store(spark, args), args.output
    )


@_register_command("tune-threshold", "input models output", "format")
def _tune_threshold(spark: SparkSession, args: Namespace) -> dict:
    """Find the threshold that maximizes F1 on labelled customers and save it with the best model for scoring."""
    return {
        "threshold": predict.tune_threshold(
            _load_customers(spark, args), _get_model_store(spark, args)
        )
    }


@_register_command("set-threshold", "threshold models", "model")
def _set_threshold(spark: SparkSession, args: Namespace) -> None:
    """Save a custom decision threshold with a model, such as the most profitable one."""
    store = _get_model_store(spark, args)
    store.save_threshold(store.load(args.model), args.threshold)


@_register_command("predict-csv", "input models output", "model")
def _predict_csv(spark: SparkSession, args: Namespace) -> None:
    """Score CSV exports with one saved model."""
    predict.score_csv_lines(
        read_lines(spark, args.input),
        _get_model_store(spark, args),
        args.output,
        args.model,
    )


@_register_command("predict-one", "customer models")
def _predict_one(spark: SparkSession, args: Namespace) -> dict:
    """Score one customer and recommend an action."""
    return predict.score_customer(spark, args.customer, _get_model_store(spark, args))


@_register_command("predict-stored", "input slots output")
def _predict_stored(spark: SparkSession, args: Namespace) -> None:
    """Score dated batches with a stored logistic model, overwriting only the affected dates."""
    batches_df = read_with_schema(spark, args.input, "scoring_batches")
    slots_df = read_with_schema(spark, args.slots, "model_slots")
    predict.score_with_stored_logistic(batches_df, slots_df, args.output)


@_register_command("explain", "input models output", "format model")
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Write each feature's Shapley contribution to each customer's tree-model score."""
    model = _get_model_store(spark, args).load(args.model)
    write_table(
        shapley.explain(model, _load_customers(spark, args)),
        args.output,
        "explanations",
    )


@_register_command(
    "campaign", "at predictions outcomes contacts output", "rest-days control-percent"
)
def _campaign(spark: SparkSession, args: Namespace) -> dict:
    """Plan and log a retention campaign with a control group."""
    paths = {
        "prediction_log": args.predictions,
        "outcomes": args.outcomes,
        "retention_contacts": args.contacts,
    }
    input_dfs = (read_with_schema(spark, path, table) for table, path in paths.items())
    plan_df = campaign.run(
        *input_dfs, args.output, args.at, args.rest_days, args.control_percent
    )
    return dict(plan_df.groupBy("decision").count().collect())


@_register_command("monitor", "predictions outcomes runs output", "at")
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Log each model's monthly accuracy and raise alerts."""
    monitor.run(*_read_history_tables(spark, args), args.output, args.at)


@_register_command(
    "retrain", "at input predictions outcomes runs output", "add format settings models"
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train and register new models if one is stale or underperforming."""
    predictions_df, outcomes_df, runs_df = _read_history_tables(spark, args)
    export_dfs = (
        read_customers(
            spark, path, storage.join(args.output, f"input-{index}"), args.format
        )
        for index, path in enumerate([args.input, *args.add])
    )
    customers_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), export_dfs
    )
    retrain.run(
        runs_df,
        predictions_df,
        outcomes_df,
        customers_df,
        args.output,
        _get_model_store(spark, args),
        args.at,
        _load_settings(spark, args),
    )


@_register_command("merge-scores", "predictions output")
def _merge_scores(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of predictions into the current scores table."""
    merge_scores(
        spark,
        [read_with_schema(spark, args.predictions, "prediction_log")],
        args.output,
    )


@_register_command("merge-outcomes", "outcomes output")
def _merge_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of outcome reports into the resolved outcomes table."""
    merge_outcomes(
        spark, [read_with_schema(spark, args.outcomes, "outcomes")], args.output
    )


@_register_command("stream-clean", "input output", "interval")
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate subscriber records as they arrive."""
    cleaning.start_cleaning_stream(
        read_stream_with_schema(spark, args.input, "subscribers"),
        args.output,
        args.interval,
    ).awaitTermination()


@_register_command("stream-requests", "input models output", "model interval")
def _stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Process JSON scoring requests as they arrive."""
    requests_df = read_stream_with_schema(spark, args.input, "score_requests")
    model = _get_model_store(spark, args).load(args.model)
    scoring.start_request_scoring(
        requests_df, model, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-deliveries", "input slots output", "interval")
def _stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Score batches with a stored logistic model as they arrive."""
    batches_df = read_stream_with_schema(spark, args.input, "scoring_batches")
    slots_df = read_with_schema(spark, args.slots, "model_slots")
    scoring.start_delivery_scoring(
        batches_df, slots_df, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-accuracy", "predictions outcomes output", "interval")
def _stream_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each model run's live accuracy."""
    streams = read_stream_with_schema(
        spark, args.predictions, "prediction_log"
    ), read_stream_with_schema(spark, args.outcomes, "outcomes")
    accuracy.start_live_accuracy(
        *streams, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-risk-counts", "predictions output", "interval")
def _stream_risk_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the daily counts per risk level."""
    predictions_df = read_stream_with_schema(spark, args.predictions, "prediction_log")
    risk.start_daily_counts(
        predictions_df, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-retention", "predictions output", "interval")
def _stream_retention(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the retention list."""
    predictions_df = read_stream_with_schema(spark, args.predictions, "prediction_log")
    risk.start_retention_list(
        predictions_df, args.output, args.interval
    ).awaitTermination()


@_register_command("query", "name data", "output models")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query; show its first rows, or write all of them to OUTPUT/NAME."""
    if args.models:
        spark.conf.set(MODELS_SETTING, args.models)
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output, args.name)
    else:
        result_df.show(truncate=40)
