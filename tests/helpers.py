"""Test helpers for comparing results and inspecting query plans."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL on the Parquet tables in `data_dir`; `tables` overrides them by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def count_shuffles(plan: str) -> int:
    """Count the shuffles in a plan, excluding reused exchanges."""
    return len(re.findall(r"(?<=- )Exchange ", plan))


def macro_f1(labels, predictions) -> float:
    """Compute macro-F1 directly from its definition."""
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    scores = []
    for label in {*labels, *predictions}:
        is_true = labels == label
        is_predicted = predictions == label
        scores.append(
            2 * (is_true & is_predicted).sum() / (is_true.sum() + is_predicted.sum())
        )
    return float(np.mean(scores))


def majority_f1(labels) -> float:
    """Compute the macro-F1 of the majority-class baseline."""
    classes, counts = np.unique(np.asarray(labels), return_counts=True)
    return macro_f1(labels, [classes[counts.argmax()]] * len(labels))
