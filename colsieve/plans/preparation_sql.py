"""DuckDB reference queries for the `preparation` jobs with exact results."""

from collections.abc import Iterable

from colsieve.plans.catalog import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
)
from colsieve.plans.records_sql import (
    CANDIDATE_FEATURES,
    CLEANING_CTES,
    NULL_NORMALIZED_COLUMNS,
    unpivot_sql,
)


def _column_types(columns: Iterable[str]) -> dict[str, str]:
    return {name: RECORD_COLUMNS[name] for name in columns}


def _pivot_sql(value_column: str, columns: Iterable[str]) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (column_name = '{name}') AS {name}"
        for name in columns
    )


def _fit_ctes(key: str, target: str, column_types: dict[str, str]) -> str:
    """Build the `fitted`, `codes` and `classes` CTEs from `normalized` and `clean`."""
    return f"""
kinds AS (
    SELECT position, column_name, count(txt) = count(num) AS is_number
    FROM ({unpivot_sql("normalized", key, column_types)}) GROUP BY ALL
),
cells AS ({unpivot_sql("clean", f"{key}, {target}", column_types)}),
codes AS (
    SELECT column_name, txt, count(*) AS n,
        row_number() OVER (PARTITION BY column_name ORDER BY txt) - 1 AS code
    FROM cells WHERE txt IS NOT NULL GROUP BY column_name, txt
),
modes AS (
    SELECT column_name, count(*) AS n_distinct, first(txt ORDER BY n DESC, txt) AS mode_text,
        first(code ORDER BY n DESC, txt) AS mode_code
    FROM codes GROUP BY column_name
),
numbers AS (
    SELECT column_name, count(*) - count(txt) AS n_missing, 2 * count(txt) >= count(*) AS kept,
        median(num) AS middle, min(num) AS lowest, max(num) AS highest
    FROM cells GROUP BY column_name
),
fitted AS (
    SELECT *, count(*) FILTER (kept) OVER (ORDER BY position)::INT - 1 AS feature_idx,
        if(is_number, middle, mode_code) AS fill, if(is_number, lowest, 0) AS low,
        if(is_number, highest, n_distinct - 1) AS high
    FROM kinds JOIN numbers USING (column_name) LEFT JOIN modes USING (column_name)
),
classes AS (
    SELECT {target}, row_number() OVER (ORDER BY {target})::INT - 1 AS label
    FROM clean GROUP BY {target}
)"""


def _scale_cte(source: str, target: str) -> str:
    """Build the `scaled` CTE: unpivoted `source` rows with `label`, scaled `x` and `is_unknown`."""
    return f"""
scaled AS (
    SELECT *, if(is_number, num, code) AS known,
        kept AND txt IS NOT NULL AND known IS NULL AS is_unknown,
        if(kept, (coalesce(known, fill) - low) / if(high = low, 1, high - low), NULL) AS x
    FROM {source} JOIN fitted USING (column_name)
    LEFT JOIN codes USING (column_name, txt) LEFT JOIN classes USING ({target})
)"""


_NUMERIC_CELLS_CTES = f"{CLEANING_CTES}, cells AS ({unpivot_sql('clean', 'record_id', _column_types(NUMERIC_FEATURES))})"

MEDIAN_IMPUTED = f"""{_NUMERIC_CELLS_CTES},
filled AS (SELECT *, coalesce(num, median(num) OVER (PARTITION BY column_name)) AS x FROM cells)
SELECT record_id, {_pivot_sql("x", NUMERIC_FEATURES)} FROM filled GROUP BY record_id
"""

MINMAX_SCALED = f"""{_NUMERIC_CELLS_CTES},
scaled AS (
    SELECT *, min(num) OVER w AS low, max(num) OVER w AS high,
        (num - low) / if(high = low, 1, high - low) AS x
    FROM cells WINDOW w AS (PARTITION BY column_name)
)
SELECT record_id, {_pivot_sql("x", NUMERIC_FEATURES)} FROM scaled GROUP BY record_id
"""

_MODE_IMPUTATION_CTES = f"""{CLEANING_CTES},
cells AS ({unpivot_sql("clean", "record_id", _column_types(CATEGORICAL_FEATURES))}),
modes AS (
    SELECT column_name, txt AS commonest FROM cells WHERE txt IS NOT NULL GROUP BY column_name, txt
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, txt) = 1
),
filled AS (
    SELECT *, coalesce(txt, commonest) AS category FROM cells LEFT JOIN modes USING (column_name)
)
"""

MODE_IMPUTED = f"""{_MODE_IMPUTATION_CTES}
SELECT record_id, {_pivot_sql("category", CATEGORICAL_FEATURES)} FROM filled GROUP BY record_id
"""

CATEGORY_CODES = f"""{_MODE_IMPUTATION_CTES}
SELECT column_name AS feature, category,
    row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code, count(*) AS n_rows
FROM filled WHERE category IS NOT NULL GROUP BY column_name, category
"""

CLASS_CODES = f"""{CLEANING_CTES}
SELECT record_id, label_cid AS class_name, dense_rank() OVER (ORDER BY label_cid)::INT - 1 AS label,
    count(DISTINCT label_cid) OVER ()::INT AS n_classes
FROM clean
"""

_FITTED_CTES = f"{CLEANING_CTES}, {_fit_ctes('record_id', 'label_cid', _column_types(CANDIDATE_FEATURES))}"
_SCALED_CTES = f"{_FITTED_CTES}, {_scale_cte('cells', 'label_cid')}"

FITTED_COLUMNS = f"""{_FITTED_CTES}
SELECT column_name, if(is_number, 'numeric', 'categorical') AS kind, n_missing, kept,
    if(kept, feature_idx, NULL) AS feature_idx,
    if(kept AND is_number, middle, NULL) AS fill_number,
    if(kept AND NOT is_number, mode_text, NULL) AS fill_text,
    if(kept AND NOT is_number, n_distinct, NULL) AS n_categories,
    if(kept, low, NULL) AS min_value, if(kept, high, NULL) AS max_value
FROM fitted
"""

PREPARED_RECORDS = f"""{_SCALED_CTES}
SELECT record_id, label, {_pivot_sql("x", CANDIDATE_FEATURES)} FROM scaled GROUP BY record_id, label
"""

FEATURE_VALUES = f"""{_SCALED_CTES}
SELECT record_id, label, feature_idx, x AS feature_value, column_name AS feature
FROM scaled WHERE kept
"""

_DELIVERY_CELLS = unpivot_sql(
    "deliveries", "delivery_id, record_id, label_cid", _column_types(CANDIDATE_FEATURES)
)

PREPARED_DELIVERIES = f"""{_FITTED_CTES},
deliveries AS (SELECT DISTINCT delivery_id, record_id, {NULL_NORMALIZED_COLUMNS} FROM record_deliveries),
arrived AS ({_DELIVERY_CELLS}),
{_scale_cte("arrived", "label_cid")}
SELECT delivery_id, record_id, label, count(*) FILTER (is_unknown)::INT AS n_unknown,
    {_pivot_sql("x", CANDIDATE_FEATURES)}
FROM scaled GROUP BY delivery_id, record_id, label
"""

_ORDER_COLUMNS = {
    "o_custkey": "bigint",
    "o_totalprice": "double",
    "o_orderdate": "timestamp",
    "o_orderpriority": "string",
}

PREPARED_ORDERS = f"""
WITH normalized AS (
    SELECT * REPLACE (
        nullif(o_orderstatus, 'NULL') AS o_orderstatus,
        nullif(o_orderpriority, 'NULL') AS o_orderpriority,
        if(isfinite(o_totalprice), o_totalprice, NULL) AS o_totalprice
    )
    FROM orders
),
clean AS (
    SELECT min(o_orderkey) AS o_orderkey, * EXCLUDE (o_orderkey)
    FROM normalized WHERE o_orderstatus IS NOT NULL GROUP BY ALL
),
{_fit_ctes("o_orderkey", "o_orderstatus", _ORDER_COLUMNS)},
{_scale_cte("cells", "o_orderstatus")}
SELECT o_orderkey, label, {_pivot_sql("x", _ORDER_COLUMNS)} FROM scaled GROUP BY o_orderkey, label
"""
