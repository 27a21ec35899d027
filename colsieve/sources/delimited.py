"""CSV reader and writer that round-trip every value losslessly."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so read parallelism depends on the number of files.
ROWS_PER_FILE = 500_000

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. Nulls are empty fields; empty strings are `""`."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(folder, nullValue="", emptyValue='""', lineSep="\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    target: str | None = None,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV files with the given schema, or with all columns as strings if it is None.

    Raises ValueError if the `target` column is missing. A header that differs from the schema, or
    a value that cannot be parsed as its type, fails the read instead of producing nulls. Pass
    `line_end=None` for files with unknown line endings.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Any value equal to `nullValue` is read as null, so use a sentinel that won't match real data.
    read = partial(
        reader.csv, path, nullValue=uuid.uuid4().hex, emptyValue="", lineSep=line_end
    )
    if target is not None and target not in read().columns:
        raise ValueError(f"target {target!r} is not in the header of {path}")
    return read(schema)
