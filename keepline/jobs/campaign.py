"""Plan a retention campaign and log the selected customers so that its effect can be measured later."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keepline.functions.times import timestamp_literal
from keepline.operators.campaigns import CONTACT, CONTROL, assign_campaign_decisions
from keepline.settings import CONTROL_PERCENT, COOLDOWN_DAYS
from keepline.sources.tables import write_table

PLANS_TABLE = "campaign_plans"
LOG_TABLE = "campaign_log"


def run(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    contacts_df: DataFrame,
    output_dir: str,
    start_time: datetime,
    cooldown_days: int = COOLDOWN_DAYS,
    control_percent: int = CONTROL_PERCENT,
) -> DataFrame:
    """Write and return all decisions, and log the contact and control groups. A rerun overwrites only its partition."""
    if cooldown_days < 0 or not 0 <= control_percent <= 100:
        raise ValueError(
            "The days of rest cannot be negative, and the control share must be from 0 to 100 percent"
        )
    partition = f"campaign={start_time:%Y%m%dT%H%M%S}"
    decisions_df = assign_campaign_decisions(
        predictions_df,
        outcomes_df,
        contacts_df,
        start_time,
        cooldown_days,
        control_percent,
    )
    plan_df = write_table(decisions_df, output_dir, f"{PLANS_TABLE}/{partition}")
    selected_df = plan_df.where(col("decision").isin(CONTACT, CONTROL))
    entries_df = selected_df.withColumns(
        {
            "contacted_at": timestamp_literal(start_time),
            "is_control": col("decision") == CONTROL,
        }
    )
    write_table(entries_df.drop("decision"), output_dir, f"{LOG_TABLE}/{partition}")
    return plan_df
