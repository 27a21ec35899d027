"""DuckDB SQL equivalents of the exact queries in `trials`."""

VALID_MASK = "regexp_full_match(mask_key, '[01]{24}')"
VALID_F1 = "isfinite(f1) AND f1 BETWEEN 0 AND 1"
N_SELECTED = "length(replace(mask_key, '0', ''))::INT"
FITNESS = (
    "if(n_selected = 0, 0, 0.9::DOUBLE * f1 + 0.1::DOUBLE * (1 - n_selected / 24))"
)

BEST_TRIALS_CTES = f"""
trials AS (
    SELECT DISTINCT * EXCLUDE (logged_at), {N_SELECTED} AS n_selected, {FITNESS} AS fitness
    FROM subset_trials WHERE {VALID_MASK} AND {VALID_F1}
),
winners AS (
    FROM trials
    QUALIFY row_number() OVER (PARTITION BY study_id, run_id ORDER BY fitness DESC, trial_no) = 1
),
holdings AS (
    SELECT study_id, feature_idx, feature_name, mask_key[feature_idx + 1] = '1' AS is_held
    FROM (SELECT *, unnest(range(24))::INT AS feature_idx FROM winners)
    JOIN feature_names USING (feature_idx)
)"""

PENALIZED_FITNESS = f"""
SELECT DISTINCT study_id, run_id, trial_no, if({VALID_MASK}, {N_SELECTED}, NULL) AS n_selected,
    if({VALID_F1}, {FITNESS}, NULL) AS fitness
FROM subset_trials
"""

BEST_SUBSETS = f"""WITH {BEST_TRIALS_CTES}
SELECT study_id, run_id, trial_no, generation, mask_key, f1, fitness,
    row_number() OVER (PARTITION BY study_id ORDER BY fitness DESC, run_id) = 1 AS study_best
FROM winners
"""

ELITE_SUBSETS = f"""WITH {BEST_TRIALS_CTES}
SELECT study_id,
    row_number() OVER (PARTITION BY study_id ORDER BY max(fitness) DESC, mask_key)::INT AS rank_no,
    mask_key, max(fitness) AS fitness, count(DISTINCT run_id) AS n_runs
FROM trials GROUP BY study_id, mask_key QUALIFY rank_no <= 10
"""

SIZE_TRADEOFF = f"""WITH {BEST_TRIALS_CTES},
sizes AS (
    SELECT study_id, n_selected, count(DISTINCT mask_key) AS n_masks, max(f1) AS best_f1,
        first(mask_key ORDER BY f1 DESC, mask_key) AS best_mask
    FROM trials WHERE n_selected > 0 GROUP BY study_id, n_selected
)
SELECT *, NOT EXISTS (
    FROM sizes AS smaller
    WHERE smaller.study_id = sizes.study_id AND smaller.n_selected < sizes.n_selected
        AND smaller.best_f1 >= sizes.best_f1
) AS on_frontier
FROM sizes
"""

SEARCH_HISTORIES = f"""WITH {BEST_TRIALS_CTES},
so_far AS (
    SELECT DISTINCT study_id, run_id, generation,
        count(*) OVER (PARTITION BY study_id, run_id, generation) AS n_trials,
        max(fitness) OVER run AS best_fitness,
        arg_min(mask_key, (-fitness, generation, trial_no)) OVER run AS best_mask
    FROM trials WINDOW run AS (PARTITION BY study_id, run_id ORDER BY generation)
)
SELECT *, best_fitness > lag(best_fitness, 1, -1) OVER run AS gained
FROM so_far WINDOW run AS (PARTITION BY study_id, run_id ORDER BY generation)
"""

STUDY_RANKINGS = f"""WITH {BEST_TRIALS_CTES}
SELECT study_id, feature_idx, feature_name, count(*) FILTER (is_held) AS n_winners,
    n_winners / count(*) AS selection_frequency,
    row_number() OVER (PARTITION BY study_id ORDER BY n_winners DESC, feature_idx)::INT AS rank_no
FROM holdings GROUP BY study_id, feature_idx, feature_name
"""

SELECTION_FREQUENCY = (
    f"SELECT * EXCLUDE (feature_name, rank_no) FROM ({STUDY_RANKINGS})"
)

OVERALL_RANKING = f"""WITH {BEST_TRIALS_CTES}
SELECT feature_idx, feature_name, count(*) FILTER (is_held) AS n_winners,
    n_winners / count(*) AS selection_frequency,
    row_number() OVER (ORDER BY n_winners DESC, feature_idx)::INT AS rank_no
FROM holdings GROUP BY feature_idx, feature_name
"""

STUDY_SUMMARIES = f"""WITH {BEST_TRIALS_CTES},
studies AS (
    SELECT study_id, count(*) AS runs, first(run_id ORDER BY fitness DESC, run_id) AS best_run_id,
        first(mask_key ORDER BY fitness DESC, run_id) AS best_mask, max(fitness) AS best_fitness,
        avg(fitness) AS mean_fitness, stddev_pop(fitness) AS std_fitness,
        first(n_selected ORDER BY fitness DESC, run_id) AS n_selected
    FROM winners GROUP BY study_id
)
SELECT *, (
    SELECT coalesce(string_agg(feature_name, ',' ORDER BY feature_idx), '')
    FROM feature_names WHERE best_mask[feature_idx + 1] = '1'
) AS chosen_features
FROM studies
"""

FITNESS_SUMMARY = (
    f"SELECT study_id, runs, mean_fitness, std_fitness FROM ({STUDY_SUMMARIES})"
)

MERGED_SCORES = f"""WITH {BEST_TRIALS_CTES},
stored AS (
    SELECT study_id, mask_key, first(f1 ORDER BY stored_at, f1) AS f1, 'stored' AS origin
    FROM stored_scores WHERE {VALID_MASK} AND {VALID_F1} GROUP BY study_id, mask_key
)
FROM stored
UNION ALL
SELECT study_id, mask_key, first(f1 ORDER BY run_id, trial_no), 'added'
FROM trials ANTI JOIN stored USING (study_id, mask_key) GROUP BY study_id, mask_key
"""

SELECTION_PROBABILITIES = f"""WITH {BEST_TRIALS_CTES},
leads AS (SELECT *, fitness - min(fitness) OVER (PARTITION BY study_id, run_id) AS gap FROM trials)
SELECT study_id, run_id, trial_no, fitness,
    if(max(gap) OVER run = 0, 1 / count(*) OVER run, gap / sum(gap) OVER run) AS probability
FROM leads WINDOW run AS (PARTITION BY study_id, run_id)
"""
