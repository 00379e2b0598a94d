"""Business rules and model settings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

SEED = 42
TRAIN_PERCENT = 80
NUM_FOLDS = 5

# Probability thresholds for predicting churn and for the lower bounds of the risk levels.
DECISION_THRESHOLD = 0.5
MEDIUM_RISK_THRESHOLD = 0.4
HIGH_RISK_THRESHOLD = 0.7

# Recommended actions for customers on the retention call list.
RETENTION_ACTIONS = (
    "offer_discount_or_upgrade",
    "assign_success_manager",
    "resolve_support_tickets",
)

# Campaigns exclude customers selected within the cooldown period and hold out a percentage as a control group.
COOLDOWN_DAYS = 30
CONTROL_PERCENT = 20

# Supported metric names, mapped to their keys in the evaluation results.
METRICS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "f1": "weighted_f1",
    "auc_roc": "auc_roc",
    "auc_pr": "auc_pr",
    "mcc": "mcc",
}

# Monitoring thresholds for deployed models: age, live accuracy and month-over-month accuracy drop.
MAX_MODEL_AGE_DAYS = 30
TARGET_ACCURACY = 0.80
MAX_ACCURACY_DROP = 0.05

# Classifier names, in tie-breaking order.
LOGISTIC = "logistic_regression"
RANDOM_FOREST = "random_forest"
GBT = "gbt_classifier"
MODEL_NAMES = (LOGISTIC, RANDOM_FOREST, GBT)
TREE_MODELS = (RANDOM_FOREST, GBT)

# Spark ML parameters of each classifier.
MODEL_PARAMS = {
    LOGISTIC: {
        "maxIter": 200,
        "regParam": 0.01,
        "elasticNetParam": 0.0,
        "weightCol": "class_weight",
    },
    RANDOM_FOREST: {
        "numTrees": 150,
        "maxDepth": 10,
        "minInstancesPerNode": 2,
        "featureSubsetStrategy": "sqrt",
        "seed": SEED,
    },
    GBT: {
        "maxIter": 100,
        "maxDepth": 5,
        "stepSize": 0.1,
        "subsamplingRate": 0.8,
        "seed": SEED,
    },
}

# Hyperparameter grids for cross-validation; ties go to the value listed first.
TUNING_GRIDS = {
    LOGISTIC: {"regParam": (0.001, 0.01, 0.1), "elasticNetParam": (0.0, 0.5, 1.0)},
    RANDOM_FOREST: {"numTrees": (100, 150, 200), "maxDepth": (5, 10, 15)},
    GBT: {
        "maxIter": (50, 100, 150),
        "maxDepth": (3, 5, 7),
        "stepSize": (0.05, 0.1, 0.2),
    },
}


@dataclass(frozen=True)
class CampaignEconomics:
    """Campaign assumptions: customer value, cost per contact and the fraction of contacted churners retained."""

    customer_value: float = 1000.0
    contact_cost: float = 100.0
    success_rate: float = 0.30


@dataclass(frozen=True)
class FeatureRules:
    """Thresholds for derived features. Each tenure group has an inclusive upper bound in months."""

    tenure_groups: Sequence[tuple[int, str]] = (
        (12, "0-1yr"),
        (24, "1-2yr"),
        (48, "2-4yr"),
        (72, "4-6yr"),
    )
    longest_tenure_group: str = "6+yr"
    high_value_above: float = 70.0


DEFAULT_ECONOMICS = CampaignEconomics()
DEFAULT_FEATURE_RULES = FeatureRules()


@dataclass(frozen=True)
class RunSettings:
    """Configuration for one pipeline run, from the raw export through model evaluation.

    `trim_first` also deduplicates rows that differ only in surrounding whitespace. `stratify` uses an exact stratified
    split instead of splitting by customer. `model_params` overrides Spark ML parameters in `MODEL_PARAMS` by model name.

    `feature_columns` limits the features to those listed. `numeric_columns` and `categorical_columns` each list
    all features of that kind, regardless of data type. Any list left unset is inferred from the column types.
    """

    trim_first: bool = False
    rules: FeatureRules = DEFAULT_FEATURE_RULES
    ignored_columns: Sequence[str] = ()
    feature_columns: Sequence[str] | None = None
    numeric_columns: Sequence[str] | None = None
    categorical_columns: Sequence[str] | None = None
    train_percent: int = TRAIN_PERCENT
    split_seed: int = SEED
    stratify: bool = False
    models: Sequence[str] = MODEL_NAMES
    model_params: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    tune: bool = False
    folds: int = NUM_FOLDS
    tuning_grids: Mapping[str, Mapping[str, Sequence]] = field(default_factory=dict)
    metrics: Sequence[str] = tuple(METRICS)
    economics: CampaignEconomics = DEFAULT_ECONOMICS

    def __post_init__(self) -> None:
        if unknown := set(self.metrics) - set(METRICS):
            raise ValueError(
                f"Unknown metric {', '.join(sorted(unknown))}; choose from {', '.join(METRICS)}"
            )
        if overlap := set(self.numeric_columns or ()) & set(
            self.categorical_columns or ()
        ):
            raise ValueError(
                f"A column cannot be both numeric and categorical: {', '.join(sorted(overlap))}"
            )
        if unknown := {*self.models, *self.model_params, *self.tuning_grids} - set(
            MODEL_NAMES
        ):
            raise ValueError(
                f"Unknown model {', '.join(sorted(unknown))}; choose from {', '.join(MODEL_NAMES)}"
            )
        if not 0 < self.train_percent < 100:
            raise ValueError(
                f"train_percent must lie between 0 and 100, not at {self.train_percent}"
            )
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.folds}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "RunSettings":
        """Build settings from a parsed TOML or JSON document, using defaults for omitted keys."""
        try:
            rules = FeatureRules(**config.get("rules", {}))
            economics = CampaignEconomics(**config.get("economics", {}))
            return cls(**{**config, "rules": rules, "economics": economics})
        except TypeError as error:
            raise ValueError(f"Invalid settings: {error}") from error


DEFAULT_SETTINGS = RunSettings()
