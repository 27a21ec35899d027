"""Resume training from a table of saved networks."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from colsieve.bounded import create_local_df
from colsieve.learning.dataset import TrainingSet
from colsieve.learning.inference import NETWORK_SCHEMA, network_table, sound_networks
from colsieve.learning.training import TrainingSettings, train_data_parallel
from colsieve.sources.commits import CommitLog
from colsieve.sources.outputs import write_tables

CURVE_SCHEMA = (
    "network_id bigint, epoch int, train_loss double, val_loss double, is_best boolean"
)


class ResumedTrainingResult(NamedTuple):
    """The trained `networks` with their best-epoch weights, and their loss `curves`."""

    networks: DataFrame
    curves: DataFrame


def resume_training(
    data: TrainingSet,
    networks_df: DataFrame,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> ResumedTrainingResult:
    """Train each valid network from its saved weights and commit the results to `output_dir`.

    Networks are trained and written one batch at a time. Training is skipped if the validation
    rows have zero total weight, because there is no way to select the best epoch.
    """
    spark = data.spark
    batches = (
        sound_networks(networks_df, data.n_features, data.n_classes)
        if data.can_validate
        else []
    )
    with CommitLog(spark, output_dir).new() as version_dir:
        batch_log = CommitLog(spark, version_dir)
        for batch in batches:
            fits = dict(
                zip(batch, train_data_parallel(data, list(batch.values()), settings))
            )
            curves = [
                (network_id, epoch, train_loss, val_loss, epoch == fit.best_epoch)
                for network_id, fit in fits.items()
                for epoch, (train_loss, val_loss) in enumerate(
                    fit.losses.tolist(), start=1
                )
            ]
            tables = {
                "networks": network_table(
                    spark, {n: fit.network for n, fit in fits.items()}
                ),
                "curves": create_local_df(spark, curves, CURVE_SCHEMA),
            }
            with batch_log.new() as batch_dir:
                write_tables(batch_dir, tables)
    return ResumedTrainingResult(
        batch_log.read(NETWORK_SCHEMA, "networks"),
        batch_log.read(CURVE_SCHEMA, "curves"),
    )
