"""DuckDB reference queries for the `profiles` jobs with exact results."""

from colsieve.plans.catalog import DENY_LIST, RECORD_COLUMNS, TARGET
from colsieve.plans.records_sql import CANDIDATE_FEATURES, CLEANING_CTES, unpivot_sql

RAW_CELLS_CTES = f"""{CLEANING_CTES},
cells AS ({unpivot_sql("normalized", "coalesce(estado, 'NULL') AS state", RECORD_COLUMNS)})
"""

# Round percentages to one decimal place in integer arithmetic for exact half-to-even rounding.
_MISSING_COUNTS_CTES = f"""{RAW_CELLS_CTES},
gap_counts AS (
    SELECT column_name, count(*) AS n_rows, count(*) - count(txt) AS n_missing,
        1000 * n_missing // n_rows AS tenths, 2 * (1000 * n_missing % n_rows) AS twice_left
    FROM cells GROUP BY column_name
),
gaps AS (
    SELECT column_name, n_missing,
        (tenths + (twice_left + tenths % 2 > n_rows)::INT) / 10 AS missing_pct
    FROM gap_counts WHERE n_missing > 0
)
"""

MISSING_PROFILE = f"{_MISSING_COUNTS_CTES} FROM gaps"

EXPLORATORY_REPORT = f"""{_MISSING_COUNTS_CTES},
classes AS (SELECT coalesce(label_cid, 'NULL') AS item, count(*) AS n FROM normalized GROUP BY 1)
SELECT 'missing' AS section, column_name AS item, n_missing AS n, missing_pct,
    row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank_no
FROM gaps
UNION ALL SELECT 'class', item, n, NULL, row_number() OVER (ORDER BY n DESC, item)::INT FROM classes
UNION ALL SELECT 'shape', 'rows', count(*), NULL, 1 FROM death_records
UNION ALL SELECT 'shape', 'columns', {len(RECORD_COLUMNS)}, NULL, 2
"""

TABLE_SHAPE = f"""{CLEANING_CTES}
SELECT (SELECT count(*) FROM death_records) AS raw_rows, {len(RECORD_COLUMNS)} AS raw_columns,
    (SELECT count(*) FROM labelled) AS labelled_rows, count(*) AS clean_rows,
    {" + ".join(f"(2 * count({name}) >= count(*))::INT" for name in CANDIDATE_FEATURES)} AS n_features,
    count(DISTINCT label_cid)::INT AS n_classes
FROM clean
"""

COLUMN_KINDS = f"""{RAW_CELLS_CTES}
SELECT column_name, count(txt) AS n_values, count(num) AS n_numeric,
    if(n_values = n_numeric, 'numeric', 'categorical') AS kind
FROM cells GROUP BY column_name
"""

CLASS_DISTRIBUTION = """
SELECT *, n_rows / sum(n_rows) OVER () AS share,
    row_number() OVER (ORDER BY n_rows DESC, label_cid)::INT AS rank_no
FROM (
    SELECT coalesce(label_cid, 'NULL') AS label_cid, count(*) AS n_rows
    FROM death_records GROUP BY 1
)
"""

CLASS_DISTRIBUTION_BY_TOWN = """
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY municipio) AS town_share,
    row_number() OVER (PARTITION BY municipio ORDER BY n_rows DESC, label_cid)::INT AS rank_no
FROM (
    SELECT coalesce(municipio, 'NULL') AS municipio, coalesce(label_cid, 'NULL') AS label_cid,
        count(*) AS n_rows
    FROM death_records GROUP BY 1, 2
)
"""

MISSING_PROFILE_BY_STATE = f"""{RAW_CELLS_CTES}
SELECT state AS estado, column_name, count(*) AS n_rows, count(*) - count(txt) AS n_missing,
    100 * n_missing / n_rows AS missing_pct
FROM cells GROUP BY state, column_name HAVING n_missing > 0
"""

_DOUBLE_COLUMNS = tuple(
    name for name, data_type in RECORD_COLUMNS.items() if data_type == "double"
)

# Leave-one-out accuracy: predict each row's label from the other rows with the same column value.
LEAKING_COLUMNS = f"""{CLEANING_CTES},
cells AS ({unpivot_sql("clean", f"{TARGET} AS label", RECORD_COLUMNS)}),
counts AS (
    SELECT column_name, label, count(*) AS n,
        if(txt = '-0.0' AND column_name IN {_DOUBLE_COLUMNS}, '0.0', txt) AS value
    FROM cells WHERE column_name <> '{TARGET}' GROUP BY ALL
),
majority AS (
    SELECT {TARGET} AS label, count(*) AS n FROM clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
),
guesses AS (
    SELECT own.column_name, own.value, own.label, own.n,
        first(other.label ORDER BY other.n - (other.label = own.label)::INT DESC, other.label)
            FILTER (other.label <> own.label OR other.n > 1) AS guess
    FROM counts own JOIN counts other
        ON own.column_name = other.column_name AND own.value IS NOT DISTINCT FROM other.value
    GROUP BY ALL
),
totals AS (
    SELECT column_name, count(DISTINCT [value]) AS n_distinct, sum(n) AS n_rows,
        sum(if(label = coalesce(guess, (SELECT label FROM majority)), n, 0))::BIGINT AS n_right
    FROM guesses GROUP BY column_name
)
SELECT column_name, column_name IN {DENY_LIST} AS deny_listed, n_distinct, n_right,
    n_right / n_rows AS accuracy, (SELECT n FROM majority) / n_rows AS majority_share,
    row_number() OVER (ORDER BY n_right DESC, column_name)::INT AS rank_no
FROM totals
"""
