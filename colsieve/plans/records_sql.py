"""DuckDB reference queries for the `records` jobs, and cleaning CTEs shared with other queries."""

from colsieve.plans.catalog import DENY_LIST, RECORD_COLUMNS, TARGET

CANDIDATE_FEATURES = [
    name for name in RECORD_COLUMNS if name not in (*DENY_LIST, TARGET)
]

# Always detect NaN with a function: DuckDB prunes comparisons using file statistics that omit NaN.
_NULL_NORMALIZATION_TEMPLATES = {
    "string": "nullif({0}, 'NULL')",
    "double": "if(isnan({0}), NULL, {0})",
}
_DATA_COLUMNS = ", ".join(RECORD_COLUMNS)
_DENIED_COLUMNS = ", ".join(DENY_LIST)
NULL_NORMALIZED_COLUMNS = ", ".join(
    (
        f"{_NULL_NORMALIZATION_TEMPLATES[data_type].format(name)} AS {name}"
        if data_type in _NULL_NORMALIZATION_TEMPLATES
        else name
    )
    for name, data_type in RECORD_COLUMNS.items()
)

CLEANING_CTES = f"""
WITH normalized AS (SELECT record_id, {NULL_NORMALIZED_COLUMNS} FROM death_records),
labelled AS (
    SELECT *, min(record_id) OVER copies AS first_id, count(*) OVER copies AS n_copies
    FROM normalized WHERE label_cid IS NOT NULL
    WINDOW copies AS (PARTITION BY {_DATA_COLUMNS})
),
clean AS (SELECT * EXCLUDE (first_id, n_copies) FROM labelled WHERE record_id = first_id)
"""


def parse_number_sql(expr: str) -> str:
    """Build SQL that casts a plain decimal string to DOUBLE and yields null for anything else."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]+)?') THEN {expr}::DOUBLE END"


def unpivot_sql(source: str, keep: str, column_types: dict[str, str]) -> str:
    """Build SQL that unpivots `source` into `keep`, `position`, `column_name`, `txt` and `num`."""

    def to_double_sql(name: str) -> str:
        if column_types[name] == "string":
            return parse_number_sql(name)
        return (
            "NULL::DOUBLE"
            if column_types[name] in ("date", "timestamp")
            else f"{name}::DOUBLE"
        )

    return " UNION ALL ".join(
        f"SELECT {keep}, {position} AS position, '{name}' AS column_name,"
        f" {name}::VARCHAR AS txt, {to_double_sql(name)} AS num FROM {source}"
        for position, name in enumerate(column_types)
    )


RAW_RECORDS = "SELECT * FROM death_records"

MERGED_RECORDS = f"""
SELECT record_id, delivery_id, {_DATA_COLUMNS}
FROM (FROM record_deliveries UNION ALL BY NAME FROM death_records)
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC
) = 1
"""

NORMALIZED_RECORDS = f"{CLEANING_CTES} FROM normalized"

LABELLED_RECORDS = f"{CLEANING_CTES} FROM normalized WHERE label_cid IS NOT NULL"

DISTINCT_RECORDS = f"{CLEANING_CTES} FROM clean"

RECORDS_WITHOUT_LEAKAGE = f"SELECT * EXCLUDE ({_DENIED_COLUMNS}) FROM death_records"

CLEAN_RECORDS = f"""{CLEANING_CTES}
SELECT * EXCLUDE (first_id, {_DENIED_COLUMNS}) FROM labelled WHERE record_id = first_id
"""

REJECTED_RECORDS = f"""{CLEANING_CTES}
SELECT record_id, 'duplicate' AS reason, first_id AS kept_record_id
FROM labelled WHERE record_id > first_id
UNION ALL
SELECT record_id, 'unlabelled', NULL FROM normalized WHERE label_cid IS NULL
"""

SPARSE_COLUMNS = f"""{CLEANING_CTES}
SELECT column_name, count(*) AS n_rows, count(txt) AS n_filled, 2 * count(txt) >= count(*) AS kept
FROM ({unpivot_sql("clean", "record_id", RECORD_COLUMNS)})
GROUP BY column_name
"""
