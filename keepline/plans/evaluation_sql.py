"""DuckDB SQL equivalents of the evaluation and segment queries."""

from keepline.plans.inputs_sql import (
    CLEANED_CTE,
    HOLDOUT_CTE,
    LABELLED_CTE,
    MODEL_ORDER_SQL,
    FINANCIAL_METRICS_SQL,
    render_per_column,
)

_CELLS = """cells AS (
    SELECT model_name, count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp, count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM holdout GROUP BY model_name)"""

_CLASSES = """classes AS (
    SELECT model_name, class_label, support, predicted_count,
           coalesce(hits / nullif(predicted_count, 0), 0) AS class_precision,
           coalesce(hits / nullif(support, 0), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM (SELECT model_name, class_label, count(*) FILTER (label = class_label) AS support,
                 count(*) FILTER (prediction = class_label) AS predicted_count,
                 count(*) FILTER (label = class_label AND prediction = class_label) AS hits
          FROM (SELECT *, unnest([0, 1]) AS class_label FROM holdout) GROUP BY model_name, class_label))"""

_CONFUSION = f"""{_CELLS}, {_CLASSES},
confusion AS (
    SELECT model_name, tn, fp, fn, tp, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
           weighted_precision, weighted_recall, weighted_f1,
           coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
           coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)
               AS mcc
    FROM cells JOIN (
        SELECT model_name,
               {render_per_column("sum(class_@ * support) / sum(support) AS weighted_@", ["precision", "recall", "f1"])}
        FROM classes GROUP BY model_name) USING (model_name))"""


def _mid_rank_sql(group: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {group}, score)"
    return (
        f"(rank() OVER (PARTITION BY {group} ORDER BY score) + ({tie_count} - 1) / 2)"
    )


def _curves_sql(source: str = "holdout", group: str = "model_name") -> str:
    """Build the CTEs for curve points and AUCs. ROC AUC is computed from rank sums rather than from the points."""
    return f"""points AS (
    SELECT {group}, score AS threshold, row_number() OVER downwards AS point_no,
           (sum(sum(label)) OVER downwards)::BIGINT AS tp, (sum(sum(1 - label)) OVER downwards)::BIGINT AS fp,
           (sum(sum(label)) OVER whole)::BIGINT AS positives, (sum(sum(1 - label)) OVER whole)::BIGINT AS negatives
    FROM {source} GROUP BY {group}, score
    WINDOW whole AS (PARTITION BY {group}), downwards AS (PARTITION BY {group} ORDER BY score DESC)),
strips AS (
    SELECT {group}, (tp - lag(tp, 1, 0) OVER w) / nullif(positives, 0)
                    * (tp / (tp + fp) + lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER w) / 2 AS area
    FROM points WINDOW w AS (PARTITION BY {group} ORDER BY point_no)),
ranks AS (
    SELECT {group}, label, {_mid_rank_sql(group)} AS r
    FROM {source}),
areas AS (
    SELECT {group}, positives, negatives,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_roc, auc_pr
    FROM (SELECT {group}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
                 sum(r * label) AS rank_sum
          FROM ranks GROUP BY {group})
    JOIN (SELECT {group}, sum(area) AS auc_pr FROM strips GROUP BY {group}) USING ({group}))"""


_SUITE = f"""{HOLDOUT_CTE}, {_CONFUSION}, {_curves_sql()},
suite AS (SELECT *, {FINANCIAL_METRICS_SQL} FROM confusion JOIN areas USING (model_name))"""

CONFUSION_METRICS = f"WITH {HOLDOUT_CTE}, {_CONFUSION} SELECT * FROM confusion"

PER_CLASS_METRICS = f"WITH {HOLDOUT_CTE}, {_CLASSES} SELECT * FROM classes"

CURVE_AREAS = f"WITH {HOLDOUT_CTE}, {_curves_sql()} SELECT * FROM areas"

AUC_INTERVALS = f"""
WITH {HOLDOUT_CTE},
placements AS (
    SELECT model_name, label,
           ({_mid_rank_sql("model_name")} - {_mid_rank_sql("model_name, label")})
           / nullif(count(*) OVER (PARTITION BY model_name) - count(*) OVER (PARTITION BY model_name, label), 0)
               AS share
    FROM holdout)
SELECT model_name, avg(share) FILTER (label = 1) AS auc_roc,
       sqrt(var_samp(share) FILTER (label = 1) / sum(label) + var_samp(share) FILTER (label = 0) / sum(1 - label))
           AS std_error,
       if(std_error IS NULL, NULL, greatest(auc_roc - 1.959963984540054 * std_error, 0)) AS auc_low,
       if(std_error IS NULL, NULL, least(auc_roc + 1.959963984540054 * std_error, 1)) AS auc_high
FROM placements GROUP BY model_name"""

ROC_CURVE = f"""
WITH {HOLDOUT_CTE}, {_curves_sql()}
SELECT model_name, point_no, threshold, coalesce(fp / nullif(negatives, 0), 0) AS fpr,
       coalesce(tp / nullif(positives, 0), 0) AS tpr
FROM points
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM holdout"""

PR_CURVE = f"""
WITH {HOLDOUT_CTE}, {_curves_sql()}
SELECT model_name, point_no, threshold, tp + fp AS flagged_count, tp / (tp + fp) AS precision_value,
       coalesce(tp / nullif(positives, 0), 0) AS recall_value
FROM points"""

BEST_F1_THRESHOLD = f"""
WITH {HOLDOUT_CTE}, {_curves_sql()}
SELECT model_name, threshold, tp, fp, positives - tp AS fn, 2 * tp / (tp + fp + positives) AS f1, default_f1
FROM points JOIN (
    SELECT model_name,
           coalesce(2 * sum(label * (score >= 0.5)::INT) / nullif(sum(label + (score >= 0.5)::INT), 0), 0) AS default_f1
    FROM holdout GROUP BY model_name) USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""

CALIBRATION_BINS = f"""
WITH {HOLDOUT_CTE}
SELECT model_name, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS row_count, avg(score) AS mean_score,
       avg(label) AS churn_rate
FROM holdout GROUP BY model_name, bin_no"""

CALIBRATION_SUMMARY = f"""
WITH {HOLDOUT_CTE}
SELECT model_name, count(*) AS row_count, avg((score - label) ^ 2) AS brier_score,
       avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss, avg(score) - avg(label) AS bias,
       avg(abs(band_gap)) AS calibration_error
FROM (SELECT *, avg(score - label) OVER (PARTITION BY model_name, least(floor(10 * score), 9)) AS band_gap FROM holdout)
GROUP BY model_name"""

COMPARE_MODELS = f"""
WITH {_SUITE}
SELECT model_name, accuracy, weighted_f1, auc_roc, auc_pr, mcc, roi_percentage,
       weighted_f1 > 0 AND row_number() OVER (ORDER BY weighted_f1 DESC, {MODEL_ORDER_SQL}) = 1 AS best_by_f1,
       auc_roc IS NOT NULL AND row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, {MODEL_ORDER_SQL}) = 1 AS best_by_auc
FROM suite"""

EXPORT_EVALUATION_RESULTS = f"""
WITH {_SUITE}
SELECT model_name, metric_name, round(metric_value, 6) AS metric_value
FROM (SELECT model_name, COLUMNS(* EXCLUDE (model_name, positives, negatives))::DOUBLE FROM suite)
UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(* EXCLUDE (model_name))))"""

CAMPAIGN_ROI = f"WITH {HOLDOUT_CTE}, {_CELLS} SELECT model_name, tp, fp, fn, {FINANCIAL_METRICS_SQL} FROM cells"

ROI_BY_THRESHOLD = f"""
WITH {HOLDOUT_CTE},
cells AS (
    SELECT model_name, threshold_pct, count(*) FILTER (label = 1 AND score >= threshold_pct / 100::DOUBLE) AS tp,
           count(*) FILTER (label = 0 AND score >= threshold_pct / 100::DOUBLE) AS fp,
           count(*) FILTER (label = 1 AND score < threshold_pct / 100::DOUBLE) AS fn
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM holdout) GROUP BY model_name, threshold_pct)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY net_benefit DESC, threshold_pct DESC) = 1 AS is_best
FROM (SELECT *, {FINANCIAL_METRICS_SQL} FROM cells)"""

GAINS_BY_DECILE = f"""
WITH {HOLDOUT_CTE},
placed AS (
    SELECT model_name, avg(label) OVER (PARTITION BY model_name, score) AS chance,
           row_number() OVER (PARTITION BY model_name ORDER BY score DESC) - 1 AS above,
           count(*) OVER (PARTITION BY model_name) AS everyone
    FROM holdout)
SELECT model_name, decile, count(*) * decile / 10 AS contacted,
       sum(chance * least(greatest(everyone * decile / 10 - above, 0), 1)) AS leavers_reached,
       leavers_reached / nullif(sum(chance), 0) AS gain, gain / (decile / 10) AS lift,
       300 * leavers_reached - 100 * contacted AS net_benefit
FROM (SELECT *, unnest(range(1, 11))::INT AS decile FROM placed) GROUP BY model_name, decile"""

RETENTION_CURVE = f"""
WITH {LABELLED_CTE},
months AS (
    SELECT contract, tenure, (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk,
           sum(label)::BIGINT AS leavers
    FROM labelled WHERE tenure >= 0 GROUP BY contract, tenure)
SELECT *, leavers / at_risk AS hazard,
       product(1 - leavers / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM months"""

_SEGMENTS = [
    "contract",
    "tenure_group",
    "is_high_value",
    "internet_service",
    "payment_method",
]

CHURN_RATE_BY_SEGMENT = f"WITH {LABELLED_CTE} " + render_per_column(
    """SELECT '@' AS segment_column, @::VARCHAR AS segment_value, count(*) AS row_count, sum(label)::BIGINT AS leavers,
              avg(label) AS churn_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM labelled) AS churn_lift
       FROM (SELECT * REPLACE (is_high_value::INT AS is_high_value) FROM labelled) GROUP BY @""",
    _SEGMENTS,
    " UNION ALL ",
)

METRICS_BY_SEGMENT = f"""
WITH {HOLDOUT_CTE}, {CLEANED_CTE},
segmented AS (
    SELECT *, coalesce((SELECT min(contract) FROM cleaned WHERE customer_id = holdout.customer_id), 'Unknown')
                  AS contract
    FROM holdout),
{_curves_sql("segmented", "model_name, contract")}
SELECT model_name, contract, row_count, positives, accuracy, auc_roc, net_benefit
FROM areas JOIN (
    SELECT model_name, contract, count(*) AS row_count, avg((label = prediction)::INT) AS accuracy,
           sum(300 * label * prediction - 100 * prediction) AS net_benefit
    FROM segmented GROUP BY model_name, contract) USING (model_name, contract)"""
