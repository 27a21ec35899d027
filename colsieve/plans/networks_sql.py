"""DuckDB reference queries for the `networks` jobs that do not train a model."""

from colsieve.plans.evaluation_sql import METRICS_CTES
from colsieve.plans.trials_sql import N_SELECTED, VALID_MASK


def _is_valid_vector(vector: str, length: int | str) -> str:
    return f"len({vector}) = {length} AND len([v FOR v IN {vector} IF isfinite(v)]) = {length}"


def _layer_sql(layer: int, inputs: str, lower_bound: str) -> str:
    weights = f"w{layer}[u * len({inputs}) + 1 : (u + 1) * len({inputs})]"
    pre_activation = f"b{layer}[u + 1] + list_dot_product({weights}, {inputs})"
    return f"[greatest({pre_activation}, {lower_bound}) FOR u IN range(len(b{layer}))]"


COHORT_CTES = f"""
vectors AS (FROM feature_rows WHERE {_is_valid_vector("features", 24)}),
cohort AS (FROM vectors WHERE label BETWEEN 0 AND 4 AND split_name IN ('train', 'val', 'test'))"""

_PARAM_LENGTHS = {
    "w1": f"32 * {N_SELECTED}",
    "b1": 32,
    "w2": 512,
    "b2": 16,
    "w3": 80,
    "b3": 5,
}

_FORWARD_PASS_CTES = f"""WITH {COHORT_CTES},
networks AS (
    FROM stored_networks
    WHERE {VALID_MASK} AND {N_SELECTED} > 0
        AND {" AND ".join(_is_valid_vector(name, length) for name, length in _PARAM_LENGTHS.items())}
),
inputs AS (
    SELECT *, [features[i] FOR i IN range(1, 25) IF mask_key[i] = '1'] AS x
    FROM (SELECT *, unnest((SELECT list(network_id) FROM networks)) AS network_id FROM vectors)
    JOIN networks USING (network_id)
),
first_layer AS MATERIALIZED (SELECT * EXCLUDE (w1), {_layer_sql(1, "x", "0")} AS h1 FROM inputs),
second_layer AS MATERIALIZED (SELECT * EXCLUDE (w2), {_layer_sql(2, "h1", "0")} AS h2 FROM first_layer),
forward AS MATERIALIZED (
    SELECT network_id, sample_id, split_name, label, {_layer_sql(3, "h2", "NULL")} AS logits
    FROM second_layer
)"""

CLASS_WEIGHTS = f"""WITH {COHORT_CTES}
SELECT label::INT AS label, class_name, count(sample_id) AS n_train,
    if(n_train = 0, 0, sum(n_train) OVER () / (5 * n_train)) AS class_weight
FROM class_names LEFT JOIN (FROM cohort WHERE split_name = 'train') USING (label)
GROUP BY label, class_name
"""

PREDICTED_CLASSES = f"""{_FORWARD_PASS_CTES}
SELECT network_id, sample_id, class_names.label::INT AS prediction, class_name
FROM forward JOIN class_names ON class_names.label = list_position(logits, list_max(logits)) - 1
"""

NETWORK_METRICS = f"""{_FORWARD_PASS_CTES},
outputs AS (
    SELECT network_id AS model_id, sample_id AS case_id, split_name, label, logits
    FROM forward SEMI JOIN cohort USING (sample_id)
),
{METRICS_CTES}
SELECT model_id AS network_id, split_name, n_rows, sum(tp) / n_rows AS accuracy,
    avg(f1) FILTER (occurs) AS macro_f1, log_loss
FROM report JOIN losses USING (model_id, split_name)
GROUP BY model_id, split_name, n_rows, log_loss
"""
