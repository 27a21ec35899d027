"""DuckDB reference queries for the `progress` jobs."""

PLATEAU_CUTOFF = """
WITH readings AS (
    SELECT DISTINCT study_id, run_id, metric_name, step_no, reading,
        if(isfinite(reading), if(metric_name = 'val_loss', -reading, reading), NULL) AS merit,
        if(metric_name = 'val_loss', 10, 20) AS patience
    FROM metric_log WHERE metric_name IN ('val_loss', 'best_fitness')
),
gains AS (
    SELECT *, merit IS NOT NULL AND coalesce(merit > max(merit) OVER (
        PARTITION BY study_id, run_id, metric_name ORDER BY step_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS gain
    FROM readings
),
streaks AS (
    SELECT *, count(*) FILTER (NOT gain) OVER (
        PARTITION BY study_id, run_id, metric_name ORDER BY step_no ROWS patience - 1 PRECEDING
    ) = patience AS stalled
    FROM gains
),
until_stop AS (
    FROM streaks
    QUALIFY coalesce(
        step_no <= min(step_no) FILTER (stalled) OVER (PARTITION BY study_id, run_id, metric_name),
        true
    )
)
SELECT study_id, run_id, metric_name, bool_or(stalled) AS stopped, max(step_no) AS stop_step,
    max(step_no) FILTER (gain) AS best_step, arg_max(reading, step_no) FILTER (gain) AS best_reading
FROM until_stop GROUP BY study_id, run_id, metric_name
"""

PADDED_HISTORIES = """
WITH readings AS (
    SELECT DISTINCT study_id, run_id, step_no, reading,
        max(step_no) OVER (PARTITION BY study_id) AS study_end
    FROM metric_log WHERE metric_name = 'best_fitness' AND isfinite(reading)
),
spans AS (
    SELECT study_id, run_id, unnest(range(min(step_no), study_end + 1))::INT AS generation
    FROM readings GROUP BY study_id, run_id, study_end
)
SELECT spans.*, reading AS best_fitness, step_no < generation AS padded
FROM spans ASOF JOIN readings
    ON spans.study_id = readings.study_id AND spans.run_id = readings.run_id
    AND generation >= step_no
"""

CONVERGENCE_CURVE = f"""
SELECT study_id, generation, count(*) AS n_runs, count(*) FILTER (NOT padded) AS n_logged,
    avg(best_fitness) AS mean_fitness
FROM ({PADDED_HISTORIES}) GROUP BY study_id, generation
"""
