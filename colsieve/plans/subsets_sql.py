"""DuckDB reference queries for the `subsets` jobs that use no randomness."""

from colsieve.plans.networks_sql import COHORT_CTES
from colsieve.plans.trials_sql import (
    FITNESS,
    N_SELECTED,
    OVERALL_RANKING,
    VALID_MASK,
    BEST_TRIALS_CTES,
)

# Builds the `scores` CTE from `masks`, with each mask's nearest-centroid `f1` and `test_f1`.
_SCORING_CTES = f"""{COHORT_CTES},
centres AS (
    SELECT label AS class, list(mean ORDER BY i) AS centre
    FROM (
        SELECT label, i, avg(features[i]) AS mean
        FROM (SELECT *, unnest(range(1, 25)) AS i FROM cohort WHERE split_name = 'train')
        GROUP BY label, i
    )
    GROUP BY label
),
squares AS (
    SELECT sample_id, split_name, label, class,
        [(features[i] - centre[i]) ** 2 FOR i IN range(1, 25)] AS square
    FROM (SELECT *, unnest((SELECT list(class) FROM centres)) AS class FROM cohort)
    JOIN centres USING (class) WHERE split_name <> 'train'
),
distances AS (
    SELECT *, list_sum([square[i] FOR i IN range(1, 25) IF mask_key[i] = '1']) AS distance
    FROM (SELECT *, unnest((SELECT list(DISTINCT mask_key) FROM masks)) AS mask_key FROM squares)
    QUALIFY distance <= min(distance) OVER (PARTITION BY mask_key, sample_id) + 1e-9
),
mentions AS (
    SELECT mask_key, split_name, label = min(class) AS is_hit, unnest([label, min(class)]) AS named
    FROM distances GROUP BY mask_key, split_name, sample_id, label
),
class_scores AS (
    SELECT mask_key, split_name, named, avg(is_hit::INT) AS f1 FROM mentions GROUP BY ALL
),
scores AS (
    SELECT mask_key, {N_SELECTED} AS n_selected,
        coalesce(avg(f1) FILTER (split_name = 'val'), 0) AS f1,
        coalesce(avg(f1) FILTER (split_name = 'test'), 0) AS test_f1
    FROM masks LEFT JOIN class_scores USING (mask_key) GROUP BY mask_key
)"""

NEAREST_CENTRE_SCORES = f"""
WITH masks AS (SELECT DISTINCT mask_key FROM candidate_subsets WHERE {VALID_MASK}), {_SCORING_CTES}
SELECT mask_key, n_selected, f1, {FITNESS} AS fitness FROM scores
"""

FEATURE_ABLATION = f"""
WITH variants AS (
    SELECT feature_idx::INT AS feature_idx, feature_name,
        repeat('0', feature_idx) || '1' || repeat('0', 23 - feature_idx) AS alone,
        repeat('1', feature_idx) || '0' || repeat('1', 23 - feature_idx) AS others
    FROM feature_names
),
masks AS (SELECT DISTINCT unnest([alone, others, repeat('1', 24)]) AS mask_key FROM variants),
{_SCORING_CTES}
SELECT feature_idx, feature_name, (SELECT f1 FROM scores WHERE mask_key = alone) AS f1_alone,
    (SELECT f1 FROM scores WHERE mask_key = others) AS f1_without,
    (SELECT f1 FROM scores WHERE n_selected = 24) AS f1_all
FROM variants
"""

RANKING_CUTOFFS = f"""
WITH masks AS (
    SELECT feature_name,
        array_to_string([list_contains(top, i)::INT FOR i IN range(24)], '') AS mask_key
    FROM (SELECT *, list(feature_idx) OVER (ORDER BY rank_no) AS top FROM ({OVERALL_RANKING}))
),
{_SCORING_CTES}
SELECT n_selected, feature_name, mask_key, f1 AS val_f1, test_f1, {FITNESS} AS fitness,
    row_number() OVER (ORDER BY fitness DESC, n_selected) = 1 AS chosen
FROM masks JOIN scores USING (mask_key)
"""

PROJECTED_FEATURES = f"""WITH {COHORT_CTES}, {BEST_TRIALS_CTES},
best AS (FROM trials ORDER BY fitness DESC, study_id, run_id, trial_no LIMIT 1),
selected AS (
    SELECT *, row_number() OVER (ORDER BY feature_idx)::INT - 1 AS new_idx
    FROM feature_names WHERE (SELECT mask_key FROM best)[feature_idx + 1] = '1'
)
SELECT sample_id, feature_idx, feature_name, new_idx, split_name, label::INT AS label,
    features[feature_idx + 1] AS feature_value
FROM (SELECT *, unnest(range(24))::INT AS feature_idx FROM cohort) JOIN selected USING (feature_idx)
"""
