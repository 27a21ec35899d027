"""DuckDB reference queries for the final results of the `streams` jobs with no batch equivalent."""

from colsieve.plans.catalog import RECORD_COLUMNS
from colsieve.plans.records_sql import NULL_NORMALIZED_COLUMNS, unpivot_sql

NEW_CLEAN_RECORDS = f"""
SELECT {NULL_NORMALIZED_COLUMNS} FROM record_deliveries WHERE label_cid <> 'NULL'
EXCEPT
SELECT {NULL_NORMALIZED_COLUMNS} FROM death_records
"""

DAILY_CLASS_DISTRIBUTION = """
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY sent_day) AS day_share
FROM (
    SELECT sent_at::DATE AS sent_day, coalesce(label_cid, 'NULL') AS label_cid,
        count(DISTINCT delivery_id) AS n_rows
    FROM record_deliveries GROUP BY 1, 2
)
"""

DELIVERY_MISSING_PROFILE = f"""
WITH deliveries AS (SELECT DISTINCT delivery_id, {NULL_NORMALIZED_COLUMNS} FROM record_deliveries)
SELECT column_name, count(*) AS n_rows, count(*) - count(txt) AS n_missing,
    100 * n_missing / n_rows AS missing_pct, 2 * n_missing > n_rows AS too_sparse
FROM ({unpivot_sql("deliveries", "delivery_id", RECORD_COLUMNS)})
GROUP BY column_name
"""
