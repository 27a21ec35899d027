"""Imputation, encoding and scaling of the death records, as single steps and as a full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from colsieve.bounded import create_local_df
from colsieve.functions.vectors import name_at
from colsieve.operators import categories, numeric, preparation
from colsieve.operators.cleaning import TableSpec, clean_rows
from colsieve.operators.preparation import Preparation
from colsieve.operators.splitting import summarize_splits
from colsieve.plans.catalog import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ORDERS_SPEC,
    RECORDS_SPEC,
    TARGET,
    table,
)
from colsieve.shared_folder import new_folder_path, releasing_stages, stage
from colsieve.sources.outputs import publish, publish_training_table


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric feature with its exact median."""
    return numeric.impute_median(
        _stage_clean_records(spark, data_dir, *NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each categorical feature with its mode."""
    clean_df = _stage_clean_records(spark, data_dir, *CATEGORICAL_FEATURES)
    return categories.impute_mode(clean_df, CATEGORICAL_FEATURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the numeric features to [0, 1] so that none dominates because of its units."""
    return numeric.minmax_scale(
        _stage_clean_records(spark, data_dir, *NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's class as an integer and publish the code-to-class dictionary.

    Codes are assigned in lexicographic label order, so 'T10' comes before 'T2'.
    """
    clean_df = _stage_clean_records(spark, data_dir, TARGET).withColumnRenamed(
        TARGET, "class_name"
    )
    classes = categories.find_classes(clean_df, "class_name")
    dictionary_df = create_local_df(spark, enumerate(classes), categories.CLASS_SCHEMA)
    publish(new_folder_path(spark, "classes"), {"classes": dictionary_df.coalesce(1)})
    label = categories.class_code(classes, col("class_name"))
    return clean_df.withColumns({"label": label, "n_classes": lit(len(classes))})


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical features, publish the result, and return the dictionary.

    Missing values are imputed with the mode first. Returns one row per feature and category, with
    its code and row count.
    """
    clean_df = _stage_clean_records(spark, data_dir, *CATEGORICAL_FEATURES)
    dictionary = categories.fit_dictionary(clean_df, CATEGORICAL_FEATURES)
    encoded_df = categories.encode_categories(
        clean_df, CATEGORICAL_FEATURES, RECORDS_SPEC.key, dictionary
    )
    tables = {"rows": encoded_df, "dictionary": dictionary.entries}
    return publish(new_folder_path(spark, "coded"), tables)["dictionary"]


def fit_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessor, then reload it and return its fitted parameters.

    Returns one row per candidate feature with its type, missing count, whether it is kept, and its
    fill value and range.
    """
    output_path = new_folder_path(spark, "preparation")
    with releasing_stages(spark):
        fit_on_records(spark, data_dir).save(output_path)
    return Preparation.load(spark, output_path).column_table()


def apply_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform new deliveries with the preprocessor fitted on the death records.

    Deliveries are deduplicated by ID. Unknown values are counted and imputed, and values outside
    the fitted range are scaled to outside [0, 1].
    """
    preprocessor = fit_on_records(spark, data_dir)
    deliveries_df = table(spark, data_dir, "record_deliveries").dropDuplicates(
        ["delivery_id"]
    )
    return preprocessor.as_columns(
        preprocessor.transform(deliveries_df, ["delivery_id", "record_id"])
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each clean record's vector into one row per feature, with its index and name."""
    prepared_df, preprocessor = preparation.prepare(
        table(spark, data_dir, "death_records"), RECORDS_SPEC
    )
    explode_expr = posexplode("features").alias("feature_idx", "feature_value")
    exploded_df = prepared_df.select("record_id", "label", explode_expr)
    return exploded_df.withColumn(
        "feature", name_at(preprocessor.features, "feature_idx")
    )


def prepare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records as a training table and return it with one column per candidate feature.

    Returns each clean record's encoded label and scaled features. Dropped features are null.
    """
    return publish_prepared(table(spark, data_dir, "death_records"), RECORDS_SPEC)


def prepare_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same preprocessing on the orders table; only the `TableSpec` differs."""
    prepared_df, preprocessor = preparation.prepare(
        table(spark, data_dir, "orders"), ORDERS_SPEC
    )
    return preprocessor.as_columns(prepared_df)


def prepare_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish train, validation and test splits, and compare their per-class feature statistics.

    Returns one row per class and feature with the row count and mean of each split. Large
    differences between the means suggest an unrepresentative split.
    """
    raw_df = table(spark, data_dir, "death_records")
    with releasing_stages(spark):
        prepared_df, preprocessor = preparation.prepare_and_split(raw_df, RECORDS_SPEC)
        published_df = publish_training_table(
            new_folder_path(spark, "sets"), prepared_df, preprocessor.name_tables()
        )
    return summarize_splits(published_df).select(
        name_at(preprocessor.classes, "label").alias("class_name"),
        name_at(preprocessor.features, "feature_idx").alias("feature"),
        "*",
    )


def prepare_on_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all records, fitting on the training split only to avoid data leakage.

    Returns the columns of `prepare_table` plus each record's split. Held-out values may fall
    outside [0, 1].
    """
    raw_df = table(spark, data_dir, "death_records")
    prepared_df, preprocessor = preparation.prepare_and_split(
        raw_df, RECORDS_SPEC, fit_on_train=True
    )
    return preprocessor.as_columns(
        prepared_df.select("record_id", "label", "split_name", "features")
    )


def fit_on_records(spark: SparkSession, data_dir: str) -> Preparation:
    """Clean the full death records table and fit the preprocessor on it."""
    cleaned = preparation.clean_table(
        table(spark, data_dir, "death_records"), RECORDS_SPEC
    )
    return preparation.fit_preparation(cleaned)


def publish_prepared(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Preprocess and publish a raw table; return the output with a column per candidate feature."""
    output_path = new_folder_path(raw_df.sparkSession, "training")
    with releasing_stages(raw_df.sparkSession):
        prepared_df, preprocessor = preparation.prepare(raw_df, spec)
        return preprocessor.as_columns(
            publish_training_table(output_path, prepared_df, preprocessor.name_tables())
        )


def _stage_clean_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stage(
        clean_rows(table(spark, data_dir, "death_records"), RECORDS_SPEC, columns),
        "clean",
    )
