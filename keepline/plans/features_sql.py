"""DuckDB SQL equivalents of the feature engineering, encoding and splitting queries."""

from keepline.plans.inputs_sql import (
    ACCEPTED_CTE,
    BATCHES_CTE,
    CATEGORICAL_COLUMNS,
    DERIVED_FEATURES_SQL,
    DERIVED_CTE,
    FILL_SQL,
    LABELLED_CTE,
    NUMERIC_COLUMNS,
    TRIM_SQL,
    render_per_column,
)
from keepline.schema import SUBSCRIBER_COLUMNS

DERIVE_FEATURES = f"WITH {DERIVED_CTE} SELECT * FROM derived"

_IF_IN_HEADER = "CASE WHEN list_contains(names, replace('@', '_', '')) THEN @ END AS @"

DERIVE_FEATURES_MISSING_COLUMNS = f"""
WITH {ACCEPTED_CTE},
own AS (
    SELECT file_name, line_no, {render_per_column(_IF_IN_HEADER, SUBSCRIBER_COLUMNS)}
    FROM (SELECT {TRIM_SQL} FROM (SELECT {FILL_SQL} FROM accepted)))
SELECT file_name, line_no, {DERIVED_FEATURES_SQL} FROM own"""

_NUMERIC_SLOT = (
    "SELECT '@', NULL::VARCHAR, NULL::BIGINT, stddev_samp(coalesce(@, 0)) FROM train"
)
_CATEGORY_SLOTS = """
    SELECT '@', category, rows, (SELECT stddev_samp((@ = category)::DOUBLE) FROM train)
    FROM (SELECT @ AS category, count(*) AS rows FROM train GROUP BY @)"""

_SLOTS = f"""{LABELLED_CTE},
measured (source_column, category, category_rows, spread) AS (
    {render_per_column(_NUMERIC_SLOT, NUMERIC_COLUMNS, " UNION ALL ")} UNION ALL {render_per_column(_CATEGORY_SLOTS, CATEGORICAL_COLUMNS, " UNION ALL ")}),
slots AS (
    SELECT row_number() OVER (
               ORDER BY list_position({NUMERIC_COLUMNS + CATEGORICAL_COLUMNS}, source_column), category_rows DESC, category
           )::INT - 1 AS slot,
           source_column, category,
           CASE WHEN category IS NOT NULL
                THEN row_number() OVER (PARTITION BY source_column ORDER BY category_rows DESC, category)::INT - 1
           END AS category_index,
           category_rows, coalesce(spread, 0) AS divisor
    FROM measured)"""

_VECTOR = f"""[
    coalesce(
        CASE s.source_column {render_per_column("WHEN '@' THEN @", NUMERIC_COLUMNS, " ")}
             {render_per_column("WHEN '@' THEN (@ = s.category)::DOUBLE", CATEGORICAL_COLUMNS, " ")} END / nullif(s.divisor, 0),
        0)
    FOR s IN layout] AS features"""
_LAYOUT = "(SELECT list(slots ORDER BY slot) FROM slots) AS layout"

FEATURE_SLOTS = f"WITH {_SLOTS} SELECT * FROM slots"

BUILD_FEATURE_SETS = f"""
WITH {_SLOTS} SELECT customer_id, split_name, {_VECTOR}, label, churn FROM (SELECT *, {_LAYOUT} FROM labelled)"""

PREPARE_BATCH_FEATURES = f"""
WITH {_SLOTS}, {BATCHES_CTE} SELECT row_id, customer_id, {_VECTOR} FROM (SELECT *, {_LAYOUT} FROM batches)"""

_INDEX = """coalesce((SELECT category_index FROM slots WHERE source_column = '@' AND category = @),
    (SELECT count(*) FROM slots WHERE source_column = '@'))::INT AS @_idx"""

INDEX_BATCH_CATEGORIES = f"WITH {_SLOTS}, {BATCHES_CTE} SELECT row_id, {render_per_column(_INDEX, CATEGORICAL_COLUMNS)} FROM batches"

UNSEEN_CATEGORIES = f"WITH {LABELLED_CTE}, {BATCHES_CTE} " + render_per_column(
    """SELECT batch_date, '@' AS column_name, @ AS category, count(*) AS row_count, count(*) / size AS batch_share
       FROM (SELECT *, count(*) OVER (PARTITION BY batch_date) AS size FROM batches)
       WHERE @ NOT IN (SELECT @ FROM train) GROUP BY batch_date, size, @""",
    CATEGORICAL_COLUMNS,
    " UNION ALL ",
)

SPLIT_RATES = f"""
WITH {LABELLED_CTE}
SELECT split_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       sum(label)::BIGINT AS positives, 100 * avg(label) AS churn_pct
FROM labelled GROUP BY split_name"""

STRATIFIED_SPLIT = f"""
WITH {LABELLED_CTE}
SELECT customer_id, label,
       CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5('42:' || customer_id))
                 <= (4 * count(*) OVER (PARTITION BY label)) // 5 THEN 'train' ELSE 'test' END AS split_name
FROM labelled"""

CLASS_WEIGHTED_ROWS = """
WITH weighted AS (
    SELECT row_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight
    FROM train_vectors WHERE label IN (0, 1) AND len([1 FOR x IN features IF x IS NULL OR isnan(x)]) = 0)
SELECT row_id, label, CASE WHEN label = 1 THEN balanced_weight ELSE 1 END AS class_weight, balanced_weight
FROM weighted"""
