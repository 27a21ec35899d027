"""`pyspark.ml.Pipeline` stages for preprocessing, feature selection and classification.

The stages use MLlib vectors in `features` and class indices in `label`, so they are compatible
with built-in MLlib stages. Stages that train use `split_name` if present and otherwise split the
data themselves. A fitted pipeline is saved and loaded like any `PipelineModel`.
"""

import json

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, size, struct

from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.functions.vectors import predicted_label
from colsieve.learning.dataset import TrainingSet, usable_rows
from colsieve.learning.inference import apply_networks
from colsieve.learning.network import Network
from colsieve.learning.scorers import NetworkScorer, Scorer
from colsieve.learning.search import Search, SearchSettings, search_subsets
from colsieve.learning.subsets import project_subset
from colsieve.learning.training import TrainingSettings, train_data_parallel
from colsieve.operators.cleaning import TableSpec
from colsieve.operators.preparation import Preparation, clean_table, fit_preparation
from colsieve.operators.splitting import stable_split


class PreparationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Transforms raw rows into ID columns, `label` and `features` without dropping any rows."""

    def __init__(self, preparation: Preparation | None = None):
        super().__init__()
        self.preparation = preparation

    def write(self) -> DefaultParamsWriter:
        return _PreparationWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _PreparationReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prepared_df = self.preparation.transform(
            dataset, self.preparation.spec.identity
        )
        return _with_vectors(prepared_df.drop("n_unknown"))


class _PreparationWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.preparation.save(f"{path}/preparation")


class _PreparationReader(DefaultParamsReader):
    def load(self, path: str) -> PreparationModel:
        model = super().load(path)
        model.preparation = Preparation.load(self.sparkSession, f"{path}/preparation")
        return model


class TablePreparer(Estimator):
    """Cleans a raw table and fits imputation values, category encodings and scaling ranges."""

    def __init__(self, spec: TableSpec):
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        return PreparationModel(fit_preparation(clean_table(dataset, self.spec)))


class SubsetModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Projects `featuresCol` onto the best feature subset found by a search."""

    searchJson = Param(
        Params._dummy(), "searchJson", "the search as JSON", TypeConverters.toString
    )

    def __init__(self, search: Search | None = None):
        super().__init__()
        if search:
            self._set(searchJson=json.dumps(search.as_document()))

    @property
    def search(self) -> Search:
        """The search runs and scores that produced the mask."""
        return Search.from_document(json.loads(self.getOrDefault(self.searchJson)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_name = self.getFeaturesCol()
        subset_df = project_subset(
            _with_arrays(dataset, col_name), self.search.best.mask, col_name
        )
        return _with_vectors(subset_df, col_name)


class GeneticSelector(Estimator):
    """Selects the best subset of `features` with a genetic algorithm."""

    def __init__(
        self,
        scorer: Scorer = NetworkScorer(),
        settings: SearchSettings = SearchSettings(),
    ):
        super().__init__()
        self.scorer = scorer
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> SubsetModel:
        with _to_training_set(dataset) as data:
            return SubsetModel(search_subsets(data, self.scorer, self.settings))


class NetworkModel(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Adds `logits` and `predictionCol` to rows with a vector in `featuresCol`."""

    mask = Param(
        Params._dummy(), "mask", "the features in use", TypeConverters.toString
    )
    numClasses = Param(
        Params._dummy(), "numClasses", "the number of classes", TypeConverters.toInt
    )
    weights = Param(
        Params._dummy(), "weights", "all layers' weights", TypeConverters.toListFloat
    )

    def __init__(self, network: Network | None = None):
        super().__init__()
        if network:
            self._set(
                mask=network.mask, numClasses=network.n_classes, weights=network.weights
            )

    @property
    def network(self) -> Network:
        """The trained network."""
        mask, n_classes, weights = map(
            self.getOrDefault, ("mask", "numClasses", "weights")
        )
        return Network(mask, n_classes, np.array(weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(self.getFeaturesCol()).alias("features")
        input_df = dataset.select(struct("*").alias("row"), features)
        logits_df = apply_networks(input_df, {0: self.network})
        prediction = predicted_label(col("logits")).cast("double")
        return logits_df.select("row.*", "logits").withColumn(
            self.getPredictionCol(), prediction
        )


class NetworkClassifier(Estimator):
    """Trains the class-weighted network on all of `features`."""

    def __init__(
        self, settings: TrainingSettings = TrainingSettings(), seed: int = DEFAULT_SEED
    ):
        super().__init__()
        self.settings = settings
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        with _to_training_set(dataset) as data:
            network = Network.random("1" * data.n_features, data.n_classes, self.seed)
            return NetworkModel(
                train_data_parallel(data, [network], self.settings)[0].network
            )


def _to_training_set(dataset: DataFrame) -> TrainingSet:
    labelled_df = _with_arrays(dataset).filter(isnotnull("label"))
    if "split_name" not in labelled_df.columns:
        labelled_df = stable_split(labelled_df, ["label", "features"])
    n_features, max_label = labelled_df.agg(
        F.max(size("features")), F.max("label")
    ).first()
    if max_label is None:
        raise ValueError("there are no labelled rows to train on")
    n_classes = int(max_label) + 1
    return TrainingSet(
        usable_rows(labelled_df, n_features, n_classes), n_features, n_classes
    )


def _with_arrays(dataset: DataFrame, col_name: str = "features") -> DataFrame:
    return dataset.withColumn(col_name, vector_to_array(col_name))


def _with_vectors(dataset: DataFrame, col_name: str = "features") -> DataFrame:
    return dataset.withColumn(col_name, array_to_vector(col_name))
