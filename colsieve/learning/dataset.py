"""Pack prepared rows into matrices and cache them on the executors for iterative training.

Prepared rows have a `split_name`, a class index `label`, and a `features` vector.
"""

import gc
import math
import operator
import pickle
import threading
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, spark_partition_id, xxhash64

from colsieve.bounded import collect_bounded
from colsieve.functions.vectors import is_finite_vector
from colsieve.operators.splitting import SPLITS

# Samples per block. Powers of two are slower because their matrix rows cause CPU cache conflicts.
BLOCK_ROWS = 528

# Approximate maximum size of a cached partition.
PARTITION_BYTES = 512 * 2**20

# Maximum ratio of the largest partition's row count to the target rows per partition.
_MAX_SKEW = 1.15

# Maximum number of partial results merged at each node of the tree reduction.
FAN_IN = 32

# A worker with more GC-tracked objects than this has just imported its libraries.
_LIBRARY_OBJECTS = 20_000


class Block(NamedTuple):
    """A block of samples from one split. `inputs` has a row per feature, then a row of ones."""

    held_out: bool
    labels: np.ndarray
    inputs: np.ndarray


def filter_valid_samples(rows: DataFrame, n_features: int, n_classes: int) -> DataFrame:
    """Keep rows with a valid label and a complete vector of finite features."""
    return rows.filter(
        col("label").between(0, n_classes - 1)
        & is_finite_vector(col("features"), n_features)
    ).withColumn("label", col("label").cast("int"))


def usable_rows(rows: DataFrame, n_features: int, n_classes: int) -> DataFrame:
    """Keep rows that belong to a known split and pass `filter_valid_samples`."""
    return filter_valid_samples(
        rows.filter(col("split_name").isin(*SPLITS)), n_features, n_classes
    )


def to_input_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow vectors to a `Block.inputs` matrix."""
    features = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    inputs = np.ones((features.shape[1] + 1, len(vectors)))
    inputs[:-1] = features.T
    return inputs


class TrainingSet:
    """Usable rows from the training split and one held-out split. Models see no other rows.

    Use it as a context manager to unpersist cached data on exit. Cached blocks keep their lineage,
    so they are recomputed if an executor is lost. Multiple threads can run passes concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_features: int,
        n_classes: int,
        held_out: str = "val",
        partitions: int | None = None,
    ):
        split_name = col("split_name")
        self.rows = rows.filter(split_name.isin("train", held_out)).select(
            (split_name == held_out).alias("held_out"), "label", "features"
        )
        self.spark = rows.sparkSession
        self.n_features = n_features
        self.n_classes = n_classes
        self._partitions = partitions
        self._cached: dict[str, DataFrame | RDD] = {}
        self._caching = threading.RLock()
        self._last_task: dict[Callable, bytes] = {}

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info) -> None:
        while self._cached:
            self._cached.popitem()[1].unpersist()

    @cached_property
    def class_sizes(self) -> np.ndarray:
        """Row counts per class, with the training split at index 0 and the held-out split at 1."""
        sizes = np.zeros((2, self.n_classes), np.int64)
        counts_df = self.rows.groupBy("held_out", "label").count()
        for held_out, label, size in collect_bounded(
            counts_df, sizes.size, "labels in two splits"
        ):
            if label not in range(self.n_classes):
                raise ValueError(f"label {label} is no class code; see `usable_rows`")
            sizes[int(held_out), label] = size
        return sizes

    @cached_property
    def class_weights(self) -> np.ndarray:
        """Balanced class weights (inverse training frequency), or 0 for absent classes."""
        sizes = self.class_sizes[0]
        return np.where(
            sizes > 0, sizes.sum() / (self.n_classes * np.maximum(sizes, 1)), 0.0
        )

    @cached_property
    def loss_weights(self) -> np.ndarray:
        """Per-sample weight of each class in the mean loss: training split, then held-out split."""
        totals = self.class_sizes @ self.class_weights
        return self.class_weights / np.where(totals > 0, totals, np.inf)[:, None]

    @cached_property
    def class_means(self) -> np.ndarray:
        """Mean training feature vector per class, or NaN for classes with no training rows."""
        exploded_df = self.rows.filter(~col("held_out")).select(
            "label", posexplode("features")
        )
        means = np.full((self.n_classes, self.n_features), np.nan)
        for label, feature_idx, mean in (
            exploded_df.groupBy("label", "pos").avg("col").collect()
        ):
            means[label, feature_idx] = mean
        return means

    @property
    def can_validate(self) -> bool:
        """Whether any held-out row belongs to a class present in the training split."""
        return bool(self.class_sizes[1] @ self.class_weights > 0)

    @cached_property
    def spread_rows(self) -> DataFrame:
        """The rows repartitioned to the requested count, or by `rebalance_partitions` if unset."""
        if self._partitions:
            return self.rows.repartition(self._partitions)
        return rebalance_partitions(
            self.rows, int(self.class_sizes.sum()), self.n_features
        )

    def fingerprint(self) -> str:
        """Compute an order-independent checksum of the rows."""
        row_hash = xxhash64("held_out", "label", "features").cast("decimal(20,0)")
        n_rows, checksum = self.rows.agg(count("*"), F.sum(row_hash)).first()
        return f"{n_rows} rows, {self.n_features} features, {self.n_classes} classes, {checksum}"

    def cached(self, name: str, transform: Callable[[DataFrame], DataFrame | RDD]):
        """Return `transform(spread_rows)`, built once per `name` and persisted until exit."""
        with self._caching:
            if name not in self._cached:
                self._cached[name] = transform(self.spread_rows).persist(
                    StorageLevel.MEMORY_AND_DISK
                )
            return self._cached[name]

    def sum_over_blocks(
        self,
        measure: Callable[..., np.ndarray],
        *arguments,
        held_out_only: bool = False,
    ) -> np.ndarray:
        """Run `measure(blocks, *arguments)` on each partition and sum with a tree reduction.

        Blocks are stored in an RDD because training makes thousands of passes, and skipping query
        planning halves their startup time. A `measure` reused across consecutive passes is pickled
        only once, so any state that changes between passes must go in `arguments`.
        """
        predicate = "held_out" if held_out_only else "true"
        name = f"blocks where {predicate}"
        blocks = self.cached(
            name, lambda rows: pack_samples(rows.filter(predicate), _split_by_holdout)
        )
        if not (task := self._last_task.get(measure)):
            task = serialize_task(partial(_apply_to_blocks, measure))
            self._last_task = {measure: task}
        return tree_aggregate(blocks, task, arguments)


def rebalance_partitions(rows: DataFrame, n_rows: int, n_features: int) -> DataFrame:
    """Repartition the rows only if their partitions are skewed, too large or too numerous.

    Stragglers and task launch overhead would otherwise slow down each of hundreds of passes.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = max(1, math.ceil(n_rows * (n_features + 2) * 8 / PARTITION_BYTES))
    max_partitions = cores * math.ceil(min_partitions / cores)
    n_partitions = max(
        min_partitions, min(max_partitions, math.ceil(n_rows / BLOCK_ROWS))
    )
    sizes_df = rows.groupBy(spark_partition_id().alias("number")).count()
    max_id, max_size = sizes_df.agg(F.max("number"), F.max("count")).first()
    if not n_rows or (
        max_id < max_partitions and max_size <= _MAX_SKEW * n_rows / n_partitions
    ):
        return rows
    return rows.repartition(n_partitions)


def serialize_task(measure: Callable[[Iterator[tuple], Sequence], object]) -> bytes:
    """Serialize a per-partition function `measure(packed, arguments)` for `tree_aggregate`."""
    return cloudpickle.dumps(partial(_apply_to_partition, measure))


def tree_aggregate(
    packed: RDD, task: bytes, arguments: Sequence, combine: Callable = operator.add
):
    """Run a task from `serialize_task` on each partition and tree-reduce the results."""
    n_partitions = packed.getNumPartitions()
    if not n_partitions:
        (measure,) = pickle.loads(task).args
        return measure(iter(()), arguments)
    bc_args = packed.context.broadcast(arguments)
    try:
        partials = packed.mapPartitions(
            lambda part: [pickle.loads(task)(part, bc_args.value)]
        )
        return partials.treeReduce(
            combine, max(1, math.ceil(math.log(n_partitions, FAN_IN)))
        )
    finally:
        bc_args.destroy()


def _apply_to_partition(
    measure: Callable, packed: Iterator[tuple], arguments: Sequence
):
    # Python workers run a full GC after every task. Scanning library objects takes longer than
    # a small pass, so freeze them once to exclude them from later collections.
    if len(gc.get_objects()) > _LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()
    return measure(packed, arguments)


def _apply_to_blocks(
    measure: Callable, packed: Iterator[tuple], arguments: Sequence
) -> np.ndarray:
    return measure(unpack_blocks(packed), *arguments)


def pack_samples(
    rows: DataFrame, split_batch: Callable[[pa.RecordBatch], Iterator[tuple]]
) -> RDD:
    """Pack many samples into each RDD element to avoid per-row serialization to Python.

    `split_batch` yields (tag, samples) pairs. Each becomes a (tag, labels, features) element.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tag, samples in split_batch(batch):
                labels = downcast_codes(samples["label"].to_numpy())
                features = list(
                    map(_dictionary_encode, to_input_matrix(samples["features"])[:-1])
                )
                yield pa.record_batch(
                    {"cases": [pickle.dumps((tag, labels, features))]}
                )

    return rows.mapInArrow(serialize_batches, "cases binary").rdd.map(
        lambda row: pickle.loads(row.cases)
    )


def _split_by_holdout(batch: pa.RecordBatch) -> Iterator[tuple[bool, pa.RecordBatch]]:
    is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
    for held_out in (False, True):
        if len(samples := batch.filter(pa.array(is_held_out == held_out))):
            yield held_out, samples


def downcast_codes(codes: np.ndarray) -> np.ndarray:
    """Downcast codes to the smallest dtype that can represent them."""
    return codes.astype(np.min_scalar_type(codes.max()))


def _dictionary_encode(feature: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Return (distinct values, codes), or (feature, None) if encoding would not save space.

    Every pass transfers the whole cache to Python, which can cost more than the computation.
    """
    encoded = pa.array(feature.view(np.int64)).dictionary_encode()
    values = encoded.dictionary.to_numpy().view(float)
    codes = downcast_codes(encoded.indices.to_numpy())
    return (
        (values, codes)
        if values.nbytes + codes.nbytes < feature.nbytes
        else (feature, None)
    )


def unpack_blocks(packed: Iterator[tuple]) -> Iterator[Block]:
    """Decode packed samples into blocks, using each tag as the held-out flag."""
    for held_out, packed_labels, features in packed:
        labels = packed_labels.astype(np.int64)
        inputs = np.empty((len(features) + 1, len(labels)))
        inputs[-1] = 1
        for row, (values, codes) in zip(inputs, features):
            if codes is None:
                row[:] = values
            else:
                values.take(codes, out=row, mode="clip")
        for start in range(0, len(labels), BLOCK_ROWS):
            block_slice = slice(start, start + BLOCK_ROWS)
            yield Block(held_out, labels[block_slice], inputs[:, block_slice])
