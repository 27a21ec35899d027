"""Column expressions for parsing raw values as missing, numeric or categorical."""

import json
import zlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    crc32,
    expr,
    from_json,
    get,
    isnull,
    lit,
    lpad,
    nullif,
    timestamp_add,
    try_element_at,
    unhex,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

# Null marker used in database exports; also the group key for missing values in reports.
NULL_TEXT = "NULL"

# Plain decimals: no whitespace, plus sign or exponent. Unlike `$`, `\z` rejects a trailing newline.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

NUMERIC_TYPES = (NumericType, BooleanType)
FLOAT_TYPES = (FloatType, DoubleType)


def column(name: str) -> Column:
    """Reference a top-level column, quoting its name to allow dots, spaces and backticks."""
    return expr("`" + name.replace("`", "``") + "`")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def nullify_missing(
    field: StructField, null_values: Sequence[str] = (NULL_TEXT,)
) -> Column:
    """Replace null markers and non-finite floats with null.

    Markers must match the whole string and are case-sensitive.
    """
    col = column(field.name)
    if isinstance(field.dataType, StringType):
        return reduce(nullif, map(lit, null_values), col)
    if isinstance(field.dataType, FLOAT_TYPES):
        return finite_or_null(col)
    return col


def is_numeric_string(col: Column) -> Column:
    """Check whether the string is a plain decimal number."""
    # Digits and the minus sign sort before a colon, so most words skip the expensive regex.
    return (col < ":") & col.rlike(NUMBER_PATTERN)


def parse_number(col: Column) -> Column:
    """Parse a plain decimal string as a finite double, returning null for anything else."""
    return when(is_numeric_string(col), finite_or_null(col.try_cast("double")))


def as_number(field: StructField) -> Column:
    """Cast the field to double. Booleans become 0 or 1, and non-numeric values become null."""
    if isinstance(field.dataType, NUMERIC_TYPES):
        return call_function("double", column(field.name))
    if isinstance(field.dataType, StringType):
        return parse_number(column(field.name))
    return lit(None).cast("double")


def as_category(field: StructField) -> Column:
    """Cast the field to string.

    Dates and timestamps use ISO format in UTC, so they sort chronologically.
    """
    col = column(field.name)
    if isinstance(field.dataType, TimestampType):
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        col = timestamp_add("MICROSECOND", unix_micros(col), epoch)
    return call_function("string", col)


def to_group_key(field: StructField) -> Column:
    """Convert the field to a string group key for reports, mapping nulls to `NULL_TEXT`."""
    return coalesce(as_category(field), lit(NULL_TEXT))


def lookup_code(codes: Mapping[str, int], col: Column) -> Column:
    """Look up a string's code in a small mapping, returning null if it is absent.

    The mapping is embedded in the query plan as a literal. Spark map lookups are linear scans,
    so the entries are hashed into many small buckets.
    """
    buckets = [{} for _ in range(len(codes) // 8 + 1)]
    for key, code in codes.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = code
    lookup_table = from_json(lit(json.dumps(buckets)), "array<map<string, bigint>>")
    bucket_idx = (crc32(col) % len(buckets)).cast("int") if len(buckets) > 1 else 0
    return try_element_at(get(lookup_table, bucket_idx), col)


def scaled(value: Column | float, low: float, high: float) -> Column | float:
    """Min-max scale [low, high] to [0, 1] without clipping. A zero-width range only shifts."""
    return (value - low) / ((high - low) or 1.0)


def content_digest(columns: Sequence[str]) -> Column:
    """Compute a 128-bit row hash over the given columns, treating nulls as equal.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    cols = [column(name) for name in columns]
    # `xxhash64` skips nulls, so without these flags (x, null) and (null, x) would collide.
    null_flags = array([isnull(col) for col in cols])
    hashes = [xxhash64(lit(salt), null_flags, *cols) for salt in ("high", "low")]
    return unhex(concat(*(lpad(F.hex(hash_col), 16, "0") for hash_col in hashes)))
