"""Categorical columns: mode imputation, ordinal encoding at any cardinality, and label encoding."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate as running_totals

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    row_number,
    struct,
    when,
)

from colsieve.bounded import collect_bounded, create_local_df
from colsieve.functions.cells import as_category, column, lookup_code
from colsieve.functions.vectors import name_at
from colsieve.operators.running import with_running_aggregate, with_position
from colsieve.operators.skew import salted_lookup
from colsieve.shared_folder import read_text, stage, write_text

# Cumulative size limits, applied to the smallest dictionaries first: inline as plan literals up to
# CONSTANT_BYTES, broadcast up to BROADCAST_BYTES, and use a shuffle join for the rest.
CONSTANT_BYTES = 2 * 2**20
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 64

# Maximum cardinality of a classification target.
MAX_CLASSES = 100_000

ENTRY_SCHEMA = "feature string, category string, code bigint, n_rows bigint"
CLASS_SCHEMA = "label int, class_name string"


@dataclass(frozen=True)
class CategoryStats:
    """Summary statistics for a categorical column. Ties for `mode` go to the smallest value."""

    n_rows: int
    n_missing: int
    n_categories: int
    n_bytes: int
    mode: str | None


@dataclass(frozen=True)
class Dictionary:
    """Zero-based ordinal codes for categorical features, assigned in code point order.

    Attributes:
        entries: All codes, as an `ENTRY_SCHEMA` DataFrame because cardinality may be as high as
            the row count. The mode's `n_rows` includes the nulls imputed with it.
        stats: Summary statistics for each feature.
        small: Features whose entries are small enough to broadcast.
        at_hand: Driver-side codes by feature and value: all if inlined, otherwise only the mode's.
    """

    entries: DataFrame
    stats: Mapping[str, CategoryStats]
    small: Sequence[str]
    at_hand: Mapping[str, Mapping[str, int]]

    def mode_codes(self) -> dict[str, int]:
        """Return the code of each feature's mode."""
        return {
            name: codes[self.stats[name].mode] for name, codes in self.at_hand.items()
        }

    def encode(
        self, rows: DataFrame, columns: Mapping[str, str], spread_by: Column
    ) -> DataFrame:
        """Replace categories with their ordinal codes. Unknown categories become null.

        `columns` maps each string column to the feature used to encode it. `spread_by` should
        vary across rows; it is used to salt skewed keys when a dictionary needs a shuffle join.
        """
        encoded_df, codes = rows, {}
        for i, (name, feature) in enumerate(columns.items()):
            local_codes = self.at_hand.get(feature, {})
            if not local_codes or len(local_codes) == self.stats[feature].n_categories:
                codes[name] = lookup_code(local_codes, column(name))
            else:
                keyed_df = encoded_df.withColumn("_category", column(name))
                encoded_df = self._join(keyed_df, feature, f"_code{i}", spread_by).drop(
                    "_category"
                )
                codes[name] = column(f"_code{i}")
        output_cols = [
            codes[name] if name in codes else column(name) for name in rows.columns
        ]
        return encoded_df.select(output_cols).toDF(*rows.columns)

    def save(self, folder: str) -> None:
        """Write the entries and metadata to a new folder that `load` can read."""
        self.entries.write.parquet(f"{folder}/entries")
        stats = {name: asdict(summary) for name, summary in self.stats.items()}
        metadata = {"stats": stats, "small": self.small, "at_hand": self.at_hand}
        write_text(
            self.entries.sparkSession, f"{folder}/features.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Dictionary":
        """Load a dictionary written by `save`."""
        entries_df = spark.read.schema(ENTRY_SCHEMA).parquet(f"{folder}/entries")
        metadata = json.loads(read_text(spark, f"{folder}/features.json"))
        stats = {
            name: CategoryStats(**summary)
            for name, summary in metadata["stats"].items()
        }
        return cls(entries_df, stats, metadata["small"], metadata["at_hand"])

    def _join(
        self, rows: DataFrame, feature: str, code_col: str, spread_by: Column
    ) -> DataFrame:
        feature_df = self.entries.filter(col("feature") == feature)
        fraction = col("n_rows") / self.stats[feature].n_rows
        lookup_df = feature_df.select("category", "code", fraction).toDF(
            "_category", code_col, "_share"
        )
        if feature in self.small:
            return rows.join(broadcast(lookup_df.drop("_share")), "_category", "left")
        return salted_lookup(rows, lookup_df, "_category", "_share", spread_by)


def count_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `feature` and `category`, including nulls, for all columns in one shuffle."""
    categories = array([as_category(rows.schema[name]) for name in columns])
    exploded_df = rows.select(posexplode(categories).alias("i", "category"))
    counts_df = exploded_df.groupBy("i", "category").count()
    feature = name_at(columns, "i")
    return counts_df.select(feature, "category", "count").toDF(
        "feature", "category", "n_rows"
    )


def category_stats(counts_df: DataFrame) -> dict[str, CategoryStats]:
    """Aggregate the output of `count_categories` into per-feature statistics."""
    n_rows = col("n_rows")
    is_not_null = isnotnull("category")
    stats_df = counts_df.groupBy("feature").agg(
        F.sum(n_rows),
        F.sum(when(is_not_null, 0).otherwise(n_rows)),
        count("category"),
        F.sum(
            when(is_not_null, octet_length("category") + _BYTES_PER_ENTRY).otherwise(0)
        ),
        min_by("category", when(is_not_null, struct(-n_rows, "category"))),
    )
    return {feature: CategoryStats(*values) for feature, *values in stats_df.collect()}


def impute_mode(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to strings and fill nulls with each column's mode."""
    return _fill_with_modes(
        rows, category_stats(count_categories(rows, columns)), columns
    )


def fit_dictionary(
    rows: DataFrame, columns: Sequence[str], broadcast_bytes: int = BROADCAST_BYTES
) -> Dictionary:
    """Fit an ordinal dictionary. Features too large to broadcast are indexed in parallel."""
    spark = rows.sparkSession
    if not columns:
        return Dictionary(create_local_df(spark, [], ENTRY_SCHEMA), {}, [], {})
    counts_df = stage(count_categories(rows, columns), "categories")
    stats = category_stats(counts_df)
    broadcast_features = _select_broadcast_features(stats, broadcast_bytes)

    # Safe to broadcast: one row per feature, so the size is bounded by the column count.
    modes = [
        (feature, summary.mode, summary.n_missing) for feature, summary in stats.items()
    ]
    modes = broadcast(
        create_local_df(spark, modes, "feature string, category string, gaps bigint")
    )
    values_df = (
        counts_df.filter(isnotnull("category"))
        .join(modes, ["feature", "category"], "left")
        .withColumn("n_rows", col("n_rows") + coalesce("gaps", lit(0)))
    )
    is_small = col("feature").isin(broadcast_features)
    code = row_number().over(Window.partitionBy("feature").orderBy("category")) - 1
    indexed_df = values_df.filter(is_small).withColumn("code", code.cast("bigint"))
    if len(broadcast_features) < len(stats):
        ordered_df = with_position(
            values_df.filter(~is_small), ["feature", "category"], "position"
        )
        ranked_df = with_running_aggregate(
            ordered_df, ["feature"], "position", lit(1), F.sum
        )
        large_df = ranked_df.withColumn("code", col("through") - 1).select(
            indexed_df.columns
        )
        indexed_df = stage(indexed_df.union(large_df), "dictionary")

    inlined = _select_broadcast_features(stats, min(CONSTANT_BYTES, broadcast_bytes))
    local_codes = {}
    for entry in indexed_df.filter(
        isnotnull("gaps") | col("feature").isin(inlined)
    ).collect():
        local_codes.setdefault(entry.feature, {})[entry.category] = entry.code
    entries_df = indexed_df.select("feature", "category", "code", "n_rows")
    return Dictionary(entries_df, stats, broadcast_features, local_codes)


def encode_categories(
    rows: DataFrame, columns: Sequence[str], key: Sequence[str], dictionary: Dictionary
) -> DataFrame:
    """Impute nulls with each column's mode, then replace categories with ordinal codes."""
    imputed_df = _fill_with_modes(rows, dictionary.stats, columns)
    return dictionary.encode(
        imputed_df, {name: name for name in columns}, struct(*map(column, key))
    )


def class_sizes(rows: DataFrame, label: Column) -> dict:
    """Return the row count per class, sorted by class. Raise `ValueError` on null labels."""
    sizes = dict(collect_bounded(rows.groupBy(label).count(), MAX_CLASSES, "classes"))
    if None in sizes:
        raise ValueError(f"{sizes[None]} rows have no label; drop them first")
    return dict(sorted(sizes.items()))


def find_classes(rows: DataFrame, target: str) -> list[str]:
    """Return distinct target values as strings in code point order, indexed by class code."""
    return list(class_sizes(rows, as_category(rows.schema[target])))


def class_code(classes: Sequence[str], class_name: Column) -> Column:
    """Return the code for a class name, or null if it is not in `classes`."""
    return lookup_code(
        {name: code for code, name in enumerate(classes)}, class_name
    ).cast("int")


def _fill_with_modes(
    rows: DataFrame, stats: Mapping[str, CategoryStats], columns: Sequence[str]
) -> DataFrame:
    modes = {name: summary.mode for name, summary in stats.items()}
    return rows.withColumns(
        {
            name: coalesce(as_category(rows.schema[name]), lit(modes.get(name)))
            for name in columns
        }
    )


def _select_broadcast_features(
    stats: Mapping[str, CategoryStats], max_bytes: int
) -> list[str]:
    by_size = sorted(stats, key=lambda feature: (stats[feature].n_bytes, feature))
    cumulative_bytes = running_totals(stats[feature].n_bytes for feature in by_size)
    return [
        feature
        for feature, total in zip(by_size, cumulative_bytes)
        if total <= max_bytes
    ]
