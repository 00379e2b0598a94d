"""Retention campaign targeting and uplift measurement against a control group."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from keepline.functions.hashing import seeded_bucket
from keepline.functions.times import timestamp_literal, truncate_to_month
from keepline.operators.ordering import add_row_number
from keepline.operators.outcomes import (
    CASE_KEY,
    resolve_case_outcomes,
    filter_valid_reports,
)
from keepline.operators.risk import (
    filter_customer_scores,
    latest_scores,
    needs_retention,
)
from keepline.schema import ID_COLUMN
from keepline.settings import (
    CONTROL_PERCENT,
    DEFAULT_ECONOMICS,
    COOLDOWN_DAYS,
    CampaignEconomics,
)

LEFT = "left"
RECENT = "recent"
CONTROL = "control"
CONTACT = "contact"


def assign_campaign_decisions(
    score_log_df: DataFrame,
    reports_df: DataFrame,
    contacts_df: DataFrame,
    start: datetime,
    cooldown_days: int = COOLDOWN_DAYS,
    control_percent: int = CONTROL_PERCENT,
) -> DataFrame:
    """Assign each customer on the call list the first matching `decision`, plus a `call_rank` if they are to be contacted.

    A customer is `LEFT` if their latest reported month shows churn, and `RECENT` if they were selected in the
    `cooldown_days` up to `start`. The control group is assigned by hashing the start date and the customer ID.
    """
    latest_outcome = F.max(struct("outcome_month", "reported_at", "actual"))[
        "actual"
    ].alias("has_left")
    churned_df = (
        filter_valid_reports(reports_df)
        .groupBy(ID_COLUMN)
        .agg(latest_outcome)
        .where("has_left = 1")
    )
    cooldown_df = contacts_df.where(
        col("contacted_at").between(
            timestamp_literal(start - timedelta(cooldown_days)),
            timestamp_literal(start),
        )
    )
    decision = (
        when(col("has_left").isNotNull(), LEFT)
        .when(col("picks").isNotNull(), RECENT)
        .when(
            seeded_bucket(col(ID_COLUMN), 100, f"{start:%Y-%m-%d}") < control_percent,
            CONTROL,
        )
        .otherwise(CONTACT)
    )
    decisions_df = (
        latest_scores(filter_customer_scores(score_log_df))
        .where(needs_retention())
        .join(churned_df, ID_COLUMN, "left")
        .join(
            cooldown_df.groupBy(ID_COLUMN).agg(count("*").alias("picks")),
            ID_COLUMN,
            "left",
        )
        .select(ID_COLUMN, "churn_probability", decision.alias("decision"))
    )
    ranked_df = add_row_number(
        decisions_df,
        "call_rank",
        [col("churn_probability").desc(), ID_COLUMN],
        ["decision"],
    )
    return ranked_df.withColumn(
        "call_rank", when(col("decision") == CONTACT, col("call_rank"))
    )


def compute_uplift(
    contacts_df: DataFrame,
    reports_df: DataFrame,
    economics: CampaignEconomics = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Compute the churn reduction of contacted customers versus controls, and its net benefit, per action and overall.

    A case is one customer-month. Its group and action come from the customer's first contact record in that month.
    """
    action = coalesce("action", lit("Unknown")).alias("action")
    first_contact = F.min(
        struct("contacted_at", "contact_id", "is_control", action)
    ).alias("first")
    cases_df = (
        contacts_df.dropna(subset=[ID_COLUMN, "is_control"])
        .groupBy(ID_COLUMN, truncate_to_month("contacted_at").alias("score_month"))
        .agg(first_contact)
        .join(resolve_case_outcomes(reports_df), list(CASE_KEY), "left")
    )
    is_control = col("first.is_control")
    actual = col("actual")
    conditions = {
        "unreported": actual.isNull(),
        "contacted": ~is_control & actual.isNotNull(),
        "contacted_left": ~is_control & (actual == 1),
        "controls": is_control & actual.isNotNull(),
        "controls_left": is_control & (actual == 1),
    }
    by_action_df = cases_df.groupBy("first.action").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    # An all-zero row guarantees a total row even when there are no cases.
    zeros_df = contacts_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "true", "'all'", *["0"] * len(conditions)
    )
    rollup_df = (
        by_action_df.selectExpr(
            "stack(2, false, action, true, 'all') AS (is_total, action)", *conditions
        )
        .union(zeros_df)
        .groupBy("is_total", "action")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
    contacted = col("contacted")
    controls = col("controls")
    treated_rate = try_divide("contacted_left", contacted)
    control_rate = try_divide("controls_left", controls)
    uplift = control_rate - treated_rate
    variance = try_divide(treated_rate * (1 - treated_rate), contacted) + try_divide(
        control_rate * (1 - control_rate), controls
    )
    return rollup_df.withColumns(
        {
            "uplift": uplift,
            "uplift_se": sqrt(variance),
            "success_rate": try_divide(uplift, control_rate),
            "net_benefit": contacted
            * (economics.customer_value * uplift - economics.contact_cost),
        }
    )
