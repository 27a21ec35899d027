"""DuckDB reference queries for the `evaluation` jobs."""

_OUTPUTS_CTE = """
WITH outputs AS (
    SELECT DISTINCT model_id, case_id, split_name, label, logits FROM model_outputs
    WHERE label BETWEEN 0 AND 4 AND len(logits) = 5
        AND len([z FOR z IN logits IF isfinite(z)]) = 5
)"""

# Derive per-case predictions and losses, confusion matrices and per-class metrics from `outputs`.
METRICS_CTES = """
cases AS (
    SELECT *, list_position(logits, peak) - 1 AS prediction,
        ln(list_sum([exp(z - peak) FOR z IN logits])) + (peak - logits[label + 1]) AS loss
    FROM (SELECT *, list_max(logits) AS peak FROM outputs)
),
grid AS (
    SELECT *, unnest(range(5))::INT AS prediction
    FROM (
        SELECT *, unnest(range(5))::INT AS label
        FROM (SELECT DISTINCT model_id, split_name FROM cases)
    )
),
matrix AS (
    SELECT grid.*, count(case_id) AS n_rows
    FROM grid LEFT JOIN cases USING (model_id, split_name, label, prediction) GROUP BY ALL
),
margins AS (
    SELECT model_id, split_name, label, n_rows AS tp,
        sum(n_rows) OVER (PARTITION BY model_id, split_name, label)::BIGINT AS support,
        sum(n_rows) OVER (PARTITION BY model_id, split_name, prediction)::BIGINT AS predicted
    FROM matrix QUALIFY label = prediction
),
report AS (
    SELECT *, if(tp = 0, 0, tp / predicted) AS precision_score,
        if(tp = 0, 0, tp / support) AS recall_score,
        if(tp = 0, 0, 2 * tp / (support + predicted)) AS f1, support + predicted > 0 AS occurs
    FROM margins
),
weights AS (
    SELECT model_id, label, sum(count(*)) OVER (PARTITION BY model_id) / (5 * count(*)) AS weight
    FROM cases WHERE split_name = 'train' GROUP BY model_id, label
),
losses AS (
    SELECT model_id, split_name, count(*) AS n_rows, coalesce(sum(weight), 0) AS weight_sum,
        sum(weight * loss) / sum(weight) AS log_loss
    FROM cases LEFT JOIN weights USING (model_id, label) GROUP BY model_id, split_name
)"""

_OUTPUT_METRICS_CTES = f"{_OUTPUTS_CTE}, {METRICS_CTES}"

WEIGHTED_LOG_LOSS = f"{_OUTPUT_METRICS_CTES} FROM losses"

CONFUSION_MATRIX = f"{_OUTPUT_METRICS_CTES} FROM matrix"

MACRO_F1 = f"""{_OUTPUT_METRICS_CTES}
SELECT model_id, split_name, sum(support)::BIGINT AS n_rows, count(*)::INT AS n_classes,
    avg(f1) AS macro_f1
FROM report WHERE occurs GROUP BY model_id, split_name
"""

CLASS_REPORT = f"""{_OUTPUT_METRICS_CTES}
SELECT model_id, split_name, label, class_name, support, precision_score, recall_score, f1
FROM report JOIN class_names USING (label)
"""

REPORT_AVERAGES = f"""{_OUTPUT_METRICS_CTES}
SELECT model_id, split_name, sum(support)::BIGINT AS n_rows, sum(tp) / n_rows AS accuracy,
    avg(precision_score) AS macro_precision, avg(recall_score) AS macro_recall, avg(f1) AS macro_f1,
    sum(support * precision_score) / n_rows AS weighted_precision,
    sum(support * recall_score) / n_rows AS weighted_recall,
    sum(support * f1) / n_rows AS weighted_f1
FROM report GROUP BY model_id, split_name
"""

COLLAPSE_CHECK = f"""{_OUTPUT_METRICS_CTES},
majorities AS (
    SELECT model_id, first(label ORDER BY support DESC, label) AS majority_label
    FROM report WHERE split_name = 'train' GROUP BY model_id
),
tested AS (
    SELECT *, label = majority_label AS is_majority,
        sum(support) OVER (PARTITION BY model_id)::BIGINT AS n_test
    FROM report JOIN majorities USING (model_id) WHERE split_name = 'test'
)
SELECT model_id, majority_label, n_test, count(*) FILTER (predicted > 0)::INT AS n_predicted,
    max(predicted) FILTER (is_majority) / n_test AS majority_share,
    majority_share = 1 AS collapsed, avg(f1) FILTER (occurs) AS test_f1,
    avg(if(is_majority, 2 * support / (support + n_test), 0))
        FILTER (is_majority OR support > 0) AS majority_f1
FROM tested GROUP BY model_id, majority_label, n_test
"""
