"""Early stopping and convergence analysis of the metrics logged by training and search runs."""

from pyspark.sql import DataFrame, SparkSession

from colsieve.operators import histories
from colsieve.plans.catalog import table


def plateau_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the early stopping step and the best step of each training or search run.

    Training stops after 10 logged steps without a lower loss, and a search after 20 without a
    higher fitness. Returns one row per run and metric.
    """
    return histories.plateau_cutoff(table(spark, data_dir, "metric_log"))


def pad_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each run's history to its study's last generation so that runs can be compared.

    A generation is `padded` if the run logged no value for it and the last one is carried forward.
    """
    return histories.pad_histories(_load_fitness_histories(spark, data_dir))


def convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's mean best fitness per generation to show when the search converges."""
    return histories.convergence_curve(_load_fitness_histories(spark, data_dir))


def _load_fitness_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.fitness_histories(table(spark, data_dir, "metric_log"))
