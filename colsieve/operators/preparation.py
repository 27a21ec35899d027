"""Preprocessing of a raw labelled table into scaled feature vectors and encoded labels.

The retained columns depend on the data, so fitting runs Spark jobs eagerly. The result is a
`Preparation` that can be saved for reuse on new data. Its `transform` is lazy and supports streams.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnull,
    lit,
    nvl,
    nvl2,
    size,
    struct,
    zip_with,
)

from colsieve.bounded import create_local_df
from colsieve.functions.cells import (
    NUMERIC_TYPES,
    as_category,
    as_number,
    column,
    scaled,
)
from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.operators.categories import (
    BROADCAST_BYTES,
    CLASS_SCHEMA,
    CategoryStats,
    Dictionary,
    class_code,
    class_sizes,
    fit_dictionary,
)
from colsieve.operators.cleaning import TableSpec, clean_rows, normalize_nulls
from colsieve.operators.numeric import NumericStats, compute_numeric_stats
from colsieve.operators.profiling import (
    missing_value_stats,
    column_kinds,
    is_too_sparse,
)
from colsieve.operators.splitting import stratified_split
from colsieve.session import run_concurrently
from colsieve.shared_folder import read_text, stage, write_text

COLUMN_FIT_SCHEMA = """
    column_name string, kind string, n_missing bigint, kept boolean, feature_idx int,
    fill_number double, fill_text string, n_categories bigint, min_value double, max_value double
"""


@dataclass(frozen=True)
class CleanTable:
    """A cleaned table, materialized once, with statistics from an initial profiling pass.

    These are the `numeric` candidates, row counts per class, and non-null counts per candidate.
    """

    rows: DataFrame
    spec: TableSpec
    numeric: set[str]
    class_sizes: dict[str, int]
    n_filled: dict[str, int]


@dataclass(frozen=True)
class ColumnFit:
    """Fitted parameters for one candidate column. Fields that do not apply are None."""

    name: str
    kind: str
    n_missing: int
    kept: bool = False
    feature_idx: int | None = None
    fill_number: float | None = None
    fill_text: str | None = None
    n_categories: int | None = None
    min_value: float | None = None
    max_value: float | None = None


@dataclass(frozen=True)
class Preparation:
    """Imputation values, category encodings and scaling ranges fitted on one table."""

    spec: TableSpec
    columns: Sequence[ColumnFit]
    classes: Sequence[str]
    dictionary: Dictionary

    @property
    def features(self) -> list[str]:
        """The names of the retained columns, in feature vector order."""
        return [fit.name for fit in self._kept]

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns, `label`, `n_unknown` and the `features` vector.

        Missing values are imputed, as are unseen categories and unparseable numbers, the two
        cases counted in `n_unknown`. Values are not clipped. A missing or unseen class yields a
        null label, and the target column is optional.
        """
        if conflicts := {"label", "n_unknown", "features"}.intersection(
            map(str.lower, keep)
        ):
            raise ValueError(
                f"rename {sorted(conflicts)}: prepared rows use the name themselves"
            )
        fits_by_alias = {f"_x{fit.feature_idx}": fit for fit in self._kept}
        imputed_df = self._filled_cells(
            normalize_nulls(df, self.spec.null_texts), keep, fits_by_alias
        )
        categorical_cols = {
            name: fit.name
            for name, fit in fits_by_alias.items()
            if fit.kind == "categorical"
        }
        encoded_df = self.dictionary.encode(
            imputed_df, categorical_cols, struct(*map(column, keep))
        )
        vector = array(*fits_by_alias).cast("array<double>")
        return encoded_df.withColumn("_known", self._scaled(vector)).select(
            *map(column, keep),
            class_code(self.classes, col("_class")).alias("label"),
            size(F.filter("_known", isnull)).alias("n_unknown"),
            zip_with("_known", self._scaled_fills(), nvl).alias("features"),
        )

    def as_columns(self, prepared_df: DataFrame) -> DataFrame:
        """Expand `features` into one column per candidate; dropped candidates are null.

        Names that collide with another column, such as `label`, get a `_feature` suffix.
        """
        other_cols = [name for name in prepared_df.columns if name != "features"]
        null = lit(None).cast("double")
        values = [
            get("features", fit.feature_idx) if fit.kept else null
            for fit in self.columns
        ]
        names = [fit.name for fit in self.columns]
        reserved = {name.lower() for name in other_cols}
        for position, name in enumerate(names):
            if name.lower() in reserved:
                while name.lower() in {*reserved, *map(str.lower, names)}:
                    name += "_feature"
                names[position] = name
        return prepared_df.select(*map(column, other_cols), *values).toDF(
            *other_cols, *names
        )

    def column_table(self) -> DataFrame:
        """Return the fitted parameters, one row per candidate column."""
        return create_local_df(
            self._spark, map(astuple, self.columns), COLUMN_FIT_SCHEMA
        )

    def name_tables(self) -> dict[str, DataFrame]:
        """Return the `features` and `classes` lookup tables, mapping indices and labels to names."""
        schema = "feature_idx int, feature string"
        return {
            "features": create_local_df(
                self._spark, enumerate(self.features), schema
            ).coalesce(1),
            "classes": create_local_df(
                self._spark, enumerate(self.classes), CLASS_SCHEMA
            ).coalesce(1),
        }

    def save(self, path: str) -> None:
        """Write everything that `load` needs to a new directory."""
        self.dictionary.save(f"{path}/categories")
        columns = [asdict(fit) for fit in self.columns]
        metadata = {
            "spec": asdict(self.spec),
            "columns": columns,
            "classes": self.classes,
        }
        write_text(
            self._spark, f"{path}/preparation.json", json.dumps(metadata, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a preparation written by `save`."""
        metadata = json.loads(read_text(spark, f"{path}/preparation.json"))
        columns = [ColumnFit(**fit) for fit in metadata["columns"]]
        dictionary = Dictionary.load(spark, f"{path}/categories")
        return cls(
            TableSpec(**metadata["spec"]), columns, metadata["classes"], dictionary
        )

    @property
    def _spark(self) -> SparkSession:
        return self.dictionary.entries.sparkSession

    @property
    def _kept(self) -> list[ColumnFit]:
        return [fit for fit in self.columns if fit.kept]

    def _scaled(self, vector: Column) -> Column:
        # Scale the vector in one expression. One expression per feature would push the whole-stage
        # codegen method past the JVM's JIT size limit and run several times slower.
        minimums = _double_array_literal(fit.min_value for fit in self._kept)
        ranges = _double_array_literal(
            (fit.max_value or 0) - (fit.min_value or 0) or 1 for fit in self._kept
        )
        return F.transform(vector, lambda value, i: (value - minimums[i]) / ranges[i])

    def _scaled_fills(self) -> Column:
        mode_codes = self.dictionary.mode_codes()
        return _double_array_literal(
            (
                scaled(
                    mode_codes.get(fit.name, fit.fill_number),
                    fit.min_value,
                    fit.max_value,
                )
                if fit.min_value is not None
                else None
            )
            for fit in self._kept
        )

    def _filled_cells(
        self, df: DataFrame, keep: Sequence[str], fits_by_alias: dict[str, ColumnFit]
    ) -> DataFrame:
        """Cast features to numbers or strings and impute nulls, so a later null means "unknown"."""
        imputed_cols = []
        for fit in fits_by_alias.values():
            if fit.name not in df.columns:
                raise ValueError(
                    f"feature {fit.name!r} is not a column of the rows to prepare"
                )
            field = df.schema[fit.name]
            if fit.kind == "numeric":
                imputed_cols.append(
                    nvl2(column(fit.name), as_number(field), lit(fit.fill_number))
                )
            else:
                imputed_cols.append(coalesce(as_category(field), lit(fit.fill_text)))
        if self.spec.target in df.columns:
            class_name = as_category(df.schema[self.spec.target])
        else:
            class_name = lit(None).cast("string")
        selected_df = df.select(*map(column, keep), class_name, *imputed_cols)
        return selected_df.toDF(*keep, "_class", *fits_by_alias)


def clean_table(raw_df: DataFrame, spec: TableSpec) -> CleanTable:
    """Clean a raw table. Column kinds are inferred from all rows, including unlabelled ones."""
    clean_df = stage(clean_rows(raw_df, spec), "clean")
    class_counts, kinds = run_concurrently(
        raw_df.sparkSession,
        lambda: class_sizes(clean_df, as_category(clean_df.schema[spec.target])),
        lambda: _collect_column_kinds(clean_df, spec.candidates(clean_df)),
    )
    numeric_cols = {name for name in kinds if kinds[name].kind == "numeric"} - {
        *spec.categorical
    }

    # Duplicates add no new values, so only unlabelled rows can still make a column categorical.
    recheck_cols = [
        name for name in sorted(numeric_cols) if not _is_numeric_column(raw_df, name)
    ]
    unlabelled_df = normalize_nulls(raw_df, spec.null_texts).filter(
        isnull(column(spec.target))
    )
    numeric_cols -= {
        name
        for name, row in _collect_column_kinds(unlabelled_df, recheck_cols).items()
        if row.kind != "numeric"
    }
    return CleanTable(
        clean_df,
        spec,
        numeric_cols,
        class_counts,
        {name: kinds[name].n_values for name in kinds},
    )


def fit_preparation(
    table: CleanTable,
    on: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Preparation:
    """Drop sparse candidates and fit the rest, using all cleaned rows or the subset `on`.

    On empty input no candidate is sparse, so all are retained without statistics and yield nulls.
    """
    df, n_rows, non_null_counts = (
        table.rows,
        sum(table.class_sizes.values()),
        table.n_filled,
    )
    if on is not None and non_null_counts:
        null_stats = missing_value_stats(on, list(non_null_counts)).collect()
        df, n_rows, non_null_counts = (
            on,
            null_stats[0].n_rows,
            {row.column_name: row.n_filled for row in null_stats},
        )
    feature_cols = [
        name for name, n in non_null_counts.items() if not is_too_sparse(n, n_rows)
    ]
    numeric_cols = [name for name in feature_cols if name in table.numeric]
    categorical_cols = [name for name in feature_cols if name not in table.numeric]
    numeric_stats, dictionary = run_concurrently(
        df.sparkSession,
        lambda: compute_numeric_stats(df, numeric_cols),
        lambda: fit_dictionary(df, categorical_cols, broadcast_bytes),
    )
    stats = {**numeric_stats, **dictionary.stats} if n_rows else {}
    fits = []
    for name, n in non_null_counts.items():
        fit = ColumnFit(
            name, "numeric" if name in table.numeric else "categorical", n_rows - n
        )
        fits.append(
            _fit_kept_column(fit, feature_cols.index(name), stats.get(name))
            if name in feature_cols
            else fit
        )
    return Preparation(table.spec, fits, list(table.class_sizes), dictionary)


def prepare(raw_df: DataFrame, spec: TableSpec) -> tuple[DataFrame, Preparation]:
    """Clean, fit and transform. Return the rows (key, `label`, `features`) and the preparation."""
    table = clean_table(raw_df, spec)
    preparation = fit_preparation(table)
    return preparation.transform(table.rows, spec.key).drop("n_unknown"), preparation


def prepare_and_split(
    raw_df: DataFrame,
    spec: TableSpec,
    seed: int = DEFAULT_SEED,
    fit_on_train: bool = False,
) -> tuple[DataFrame, Preparation]:
    """Like `prepare`, but also assign each row a `split_name` using an exact stratified split.

    With `fit_on_train`, held-out rows are excluded from fitting and may scale outside [0, 1].
    """
    table = clean_table(raw_df, spec)

    def assign_splits() -> DataFrame:
        labelled_df = table.rows.withColumn(
            "_class_name", as_category(table.rows.schema[spec.target])
        )
        return stratified_split(
            labelled_df, "_class_name", spec.key, seed, table.class_sizes
        )

    if fit_on_train:
        split_df = assign_splits()
        preparation = fit_preparation(
            table, on=split_df.filter(col("split_name") == "train")
        )
    else:
        split_df, preparation = run_concurrently(
            raw_df.sparkSession, assign_splits, lambda: fit_preparation(table)
        )
    return (
        preparation.transform(split_df, [*spec.key, "split_name"]).drop("n_unknown"),
        preparation,
    )


def _double_array_literal(values: Iterable[float | None]) -> Column:
    floats = [None if value is None else float(value) for value in values]
    return lit(floats).cast("array<double>")


def _is_numeric_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NUMERIC_TYPES)


def _collect_column_kinds(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    kind_rows = column_kinds(df, columns).collect() if columns else []
    return {row.column_name: row for row in kind_rows}


def _fit_kept_column(
    fit: ColumnFit, feature_idx: int, stats: NumericStats | CategoryStats | None
) -> ColumnFit:
    feature_fit = replace(fit, kept=True, feature_idx=feature_idx)
    if stats is None:
        return feature_fit
    if isinstance(stats, NumericStats):
        return replace(
            feature_fit,
            fill_number=stats.median,
            min_value=stats.minimum,
            max_value=stats.maximum,
        )
    return replace(
        feature_fit,
        fill_text=stats.mode,
        n_categories=stats.n_categories,
        min_value=0.0,
        max_value=stats.n_categories - 1.0,
    )
