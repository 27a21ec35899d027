"""Tests for network computations, distributed training and scoring."""

import os
import pickle
from dataclasses import replace
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext

from colsieve.bounded import create_local_df
from colsieve.learning import dataset, network, training
from colsieve.learning.dataset import TrainingSet, usable_rows
from colsieve.learning.network import Network
from colsieve.learning.scorers import NetworkScorer
from colsieve.learning.training import TrainingSettings, train_data_parallel
from tests.cohorts import (
    N_CLASSES,
    N_FEATURES,
    SCHEMA,
    make_cohort_df,
    make_synthetic_cohort,
    spy_on_passes,
)
from tests.helpers import (
    count_shuffles,
    macro_f1,
    get_executed_plan,
    collect_sorted_tuples,
)

SHORT_RUN_SETTINGS = TrainingSettings(max_epochs=5)
INITIAL_NETWORKS = [
    Network.random(mask, N_CLASSES, seed=1) for mask in ("111111", "101000")
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_cohort_df(spark, *make_synthetic_cohort())


def make_training_set(df, **options):
    return TrainingSet(df, N_FEATURES, N_CLASSES, **options)


def spy_on_train_losses(monkeypatch):
    losses = []
    advance = training._TrainingState.advance

    def advance_spy(state, totals):
        losses.append(totals[0])
        advance(state, totals)

    monkeypatch.setattr(training._TrainingState, "advance", advance_spy)
    return losses


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    net = INITIAL_NETWORKS[1]
    inputs = np.vstack([rng.random((2, 20)), np.ones(20)])
    targets = np.eye(N_CLASSES)[:, rng.integers(N_CLASSES, size=20)] * rng.random(20)

    def compute_loss(weights):
        return network.loss(replace(net, weights=weights).layers(), inputs, targets)

    perturbations = 1e-6 * np.eye(len(net.weights))
    numerical_gradient = [
        (compute_loss(net.weights + d) - compute_loss(net.weights - d)) / 2e-6
        for d in perturbations
    ]
    _, gradient = network.loss_and_gradient(net.layers(), inputs, targets)
    assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_pass_multiplies_only_selected_features(monkeypatch):
    rng = np.random.default_rng(3)
    positions = np.arange(41)
    masks = [
        ("0" * offset + "1" * (1 + offset % 3)).ljust(40, "0") for offset in range(11)
    ]
    networks = [Network.random(mask, N_CLASSES, seed=1) for mask in masks]
    labels = rng.integers(N_CLASSES, size=50)
    inputs = np.vstack([rng.random((40, 50)), np.ones(50)])
    weights, weight_masks = map(
        np.array, zip(*(training._pad_weights(net, positions) for net in networks))
    )
    input_masks = np.array([np.isin(positions, net.positions) for net in networks])
    operand_dims, matmul = set(), np.matmul

    def matmul_spy(left, right, **kwargs):
        operand_dims.update(right.shape)
        return matmul(left, right, **kwargs)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    blocks = [
        dataset.Block(held_out, labels, inputs) for held_out in (False, True, False)
    ]
    totals = training._compute_pass_totals(
        blocks, weights, input_masks, positions, np.ones((2, N_CLASSES))
    )
    assert operand_dims and len(positions) not in operand_dims
    targets = np.eye(N_CLASSES)[:, labels]
    for net, weight_mask, actual in zip(networks, weight_masks, totals, strict=True):
        loss, gradient = network.loss_and_gradient(
            net.layers(), inputs[net.positions], targets
        )
        assert_allclose(actual[:2], [2 * loss, loss], rtol=1e-12)
        assert_allclose(actual[2:][weight_mask], 2 * gradient, atol=1e-12)


@pytest.mark.parametrize("n_classes", [2, 5, 40])
@pytest.mark.parametrize("case_weight", [1e-12, 1, 1e12])
@pytest.mark.parametrize(
    ("precision", "tolerance"), [("float32", 1e-5), ("float64", 1e-13)]
)
def test_backpropagation_does_not_clip_gradients(
    n_classes, case_weight, precision, tolerance
):
    rng = np.random.default_rng(4)
    layers = Network.random("111", n_classes, seed=1).layers()
    layers[0][0] = layers[1][0] = 0
    layers[0][1] *= 1e-6
    activations = [np.vstack([rng.normal(size=(3, 50)), np.ones(50)])]
    one_hot_labels = np.eye(n_classes)[:, rng.integers(n_classes, size=50)]
    for layer in layers[:-1]:
        activations.append(
            np.vstack([np.maximum(layer @ activations[-1], 0), np.ones(50)])
        )
    exp_logits = np.exp(layers[-1] @ activations[-1])
    error = exp_logits / exp_logits.sum(axis=0) - one_hot_labels
    expected = []
    for layer, layer_input in zip(layers[::-1], activations[::-1]):
        expected.insert(0, error @ layer_input.T)
        error = (layer.T @ error * (layer_input > 0))[:-1]
    batch = (
        array.astype(precision)
        for array in (activations[0], case_weight * one_hot_labels)
    )
    _, gradient = network.loss_and_gradient(
        [layer.astype(precision) for layer in layers], *batch
    )
    assert_allclose(
        gradient / case_weight, np.concatenate(expected, axis=None), atol=tolerance
    )


def test_relu_is_one_vectorized_op_per_direction_for_eight_networks(monkeypatch):
    weights = np.tile(INITIAL_NETWORKS[0].weights, (8, 1))
    positions = np.arange(N_FEATURES + 1)
    block = dataset.Block(False, np.zeros(50, int), np.ones((len(positions), 50)))
    output_shapes = []

    def ufunc_spy(ufunc, *operands, out):
        output_shapes.append(out.shape)
        return ufunc(*operands, out=out)

    ufunc_names = ("minimum", "maximum", "multiply")
    spies = {name: partial(ufunc_spy, getattr(np, name)) for name in ufunc_names}
    spies["minimum"].reduce = np.minimum.reduce
    monkeypatch.setattr(network, "np", SimpleNamespace(**vars(np) | spies))
    input_masks = np.ones((8, len(positions)), bool)
    training._compute_pass_totals(
        [block], weights, input_masks, positions, np.ones((2, N_CLASSES))
    )
    assert [output_shapes.count((8, units, 50)) for units in network.HIDDEN_UNITS] == [
        2,
        2,
    ]


def test_large_pool_splits_layers_per_width_and_preserves_network_totals(monkeypatch):
    rng = np.random.default_rng(5)
    positions = np.arange(N_FEATURES + 1)
    networks = [
        Network.random(f"{1 + seed % 63:06b}", N_CLASSES, seed) for seed in range(301)
    ]
    weights, weight_masks = map(
        np.array, zip(*(training._pad_weights(net, positions) for net in networks))
    )
    input_masks = np.array([np.isin(positions, net.positions) for net in networks])
    labels = rng.integers(N_CLASSES, size=20)
    inputs = np.vstack([rng.random((N_FEATURES, 20)), np.ones(20)])
    split_layers = Mock(wraps=training.split_layers)
    monkeypatch.setattr(training, "split_layers", split_layers)
    blocks = [dataset.Block(False, labels, inputs)]
    totals = training._compute_pass_totals(
        blocks, weights, input_masks, positions, np.ones((2, N_CLASSES))
    )
    assert split_layers.call_count <= 3 * N_FEATURES + 1
    targets = np.eye(N_CLASSES)[:, labels]
    for net, weight_mask, actual in zip(networks, weight_masks, totals, strict=True):
        loss, gradient = network.loss_and_gradient(
            net.layers(), inputs[net.positions], targets
        )
        assert_allclose(
            [actual[0], *actual[2:][weight_mask]], [loss, *gradient], atol=1e-12
        )


def test_initial_weights_have_expected_shape_and_bounds():
    layers = INITIAL_NETWORKS[0].layers()
    assert [layer.shape for layer in layers] == [(32, 7), (16, 33), (4, 17)]
    for layer, fan_in in zip(layers, (6, 32, 16)):
        assert 0.9 < np.abs(layer).max() * np.sqrt(fan_in) <= 1
    with pytest.raises(ValueError, match="at least one"):
        Network.random("000000", N_CLASSES, seed=1)


def test_tree_aggregation_and_network_batching_do_not_change_weights(rows, monkeypatch):
    with make_training_set(rows) as data:
        expected_fits = train_data_parallel(
            data, INITIAL_NETWORKS, TrainingSettings(max_epochs=2)
        )
    monkeypatch.setattr(dataset, "FAN_IN", 2)
    monkeypatch.setattr(training, "WEIGHTS_PER_PASS", 1)
    with make_training_set(rows, partitions=5) as data:
        fits = train_data_parallel(
            data, INITIAL_NETWORKS, TrainingSettings(max_epochs=2)
        )
    for fit, expected_fit in zip(fits, expected_fits, strict=True):
        assert_allclose(fit.network.weights, expected_fit.network.weights, atol=1e-10)


def test_pools_share_one_cache_and_do_not_change_results(spark, rows, monkeypatch):
    networks = [
        Network.random(f"{mask_bits:06b}", N_CLASSES, seed=1)
        for mask_bits in range(1, 8)
    ]
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    monkeypatch.setattr(training, "MIN_POOL", 2)
    with make_training_set(rows, partitions=2) as data:
        passes = spy_on_passes(data, monkeypatch)
        multi_pool_fits = train_data_parallel(data, networks, SHORT_RUN_SETTINGS)
        assert (
            set(passes) == {3, 1} and len(set(get_cached_rdds()) - initial_rdd_ids) == 1
        )
        monkeypatch.setattr(training, "POOLS", 1)
        single_pool_fits = train_data_parallel(data, networks, SHORT_RUN_SETTINGS)
    for fit, expected_fit in zip(multi_pool_fits, single_pool_fits, strict=True):
        assert_allclose(fit.network.weights, expected_fit.network.weights, atol=1e-12)
        assert (fit.network.mask, fit.val_f1) == (
            expected_fit.network.mask,
            expected_fit.val_f1,
        )


def test_early_stopping_frees_slot_for_next_network(rows, monkeypatch):
    settings = TrainingSettings(max_epochs=20, learning_rate=0.3, patience=2)
    networks = [Network.random("111111", N_CLASSES, seed) for seed in range(5)]
    monkeypatch.setattr(training, "WEIGHTS_PER_PASS", 2 * len(networks[0].weights))
    with make_training_set(rows, partitions=1) as data:
        passes = spy_on_passes(data, monkeypatch)
        epochs = [
            len(fit.losses) for fit in train_data_parallel(data, networks, settings)
        ]
    training_passes = passes[:-3]
    assert len(set(epochs)) > 1 and sum(training_passes) == sum(epochs) + len(networks)
    assert (
        training_passes == sorted(training_passes, reverse=True)
        and training_passes[0] == 2
    )


def test_rows_are_cached_once_and_shuffled_only_if_unevenly_partitioned(
    spark, rows, tmp_path
):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with make_training_set(rows) as data:
        for precision in ("float32", "float64"):
            train_data_parallel(
                data,
                INITIAL_NETWORKS,
                TrainingSettings(max_epochs=1, precision=precision),
            )
        assert len(set(get_cached_rdds()) - initial_rdd_ids) == 1
    n_cores = spark.sparkContext.defaultParallelism
    for n_files, expected_shuffles in {1: 1, n_cores: 0}.items():
        rows.repartition(n_files).write.parquet(str(tmp_path / f"{n_files}"))
        data = make_training_set(spark.read.parquet(str(tmp_path / f"{n_files}")))
        assert count_shuffles(get_executed_plan(data.spread_rows)) == expected_shuffles


def test_cache_compresses_feature_vectors_losslessly(spark):
    splits, labels, features = make_synthetic_cohort()
    features[:, 1:5] = features[:, 1:5].round(1) / 3
    features[::2, 5] = -0.0
    is_train_or_val = splits != "test"

    def compute_checksums(blocks):
        return sum(
            block.inputs[:-1].view(np.int64) @ (block.labels + 1) for block in blocks
        )

    with make_training_set(
        make_cohort_df(spark, splits, labels, features), partitions=1
    ) as data:
        expected = features[is_train_or_val].T.view(np.int64) @ (
            labels[is_train_or_val] + 1
        )
        assert data.sum_over_blocks(compute_checksums).tolist() == expected.tolist()
        (cached_rdd,) = data._cached.values()
        assert (
            len(pickle.dumps(cached_rdd.collect()))
            < features[is_train_or_val].nbytes / 2
        )


@pytest.mark.parametrize("surplus", [1, 40])
def test_pass_runs_one_task_per_core_regardless_of_input_partitions(spark, surplus):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(
        0, 2 * n_cores * dataset.BLOCK_ROWS, 1, n_cores + surplus
    ).selectExpr(
        "'train' AS split_name",
        "0 AS label",
        f"array_repeat(id / 7, {N_FEATURES}) AS features",
    )
    with make_training_set(df) as data:
        assert data.sum_over_blocks(lambda blocks: np.array(1)) == n_cores


def test_training_stops_early_and_keeps_the_best_epoch(rows):
    settings = TrainingSettings(learning_rate=0.3, patience=3)
    with make_training_set(rows) as data:
        (fit,) = train_data_parallel(data, INITIAL_NETWORKS[:1], settings)
        (best_epoch_fit,) = train_data_parallel(
            data, INITIAL_NETWORKS[:1], replace(settings, max_epochs=fit.best_epoch)
        )
    assert len(fit.losses) == fit.best_epoch + 3 < 150
    assert (fit.network.weights == best_epoch_fit.network.weights).all()


def test_training_ignores_test_rows_and_unselected_features(spark, rows):
    splits, labels, features = make_synthetic_cohort()
    features[splits == "test"] = 9.0
    features[:, 1] = 5.0
    fits = []
    for df in (rows, make_cohort_df(spark, splits, labels, features).repartition(3)):
        with make_training_set(df) as data:
            fits += train_data_parallel(data, INITIAL_NETWORKS[1:], SHORT_RUN_SETTINGS)
    assert_allclose(fits[0].network.weights, fits[1].network.weights, atol=1e-10)


def test_scoring_skips_train_loss_without_changing_results(rows, monkeypatch):
    with make_training_set(rows) as data:
        fits = train_data_parallel(data, INITIAL_NETWORKS, SHORT_RUN_SETTINGS)
        no_train_loss_fits = train_data_parallel(
            data, INITIAL_NETWORKS, SHORT_RUN_SETTINGS, with_train_loss=False
        )
        losses = spy_on_train_losses(monkeypatch)
        scores = NetworkScorer(SHORT_RUN_SETTINGS, seed=1)(
            data, [net.mask for net in INITIAL_NETWORKS]
        )
    assert losses and np.isnan(losses).all()
    assert scores == [fit.val_f1 for fit in fits]
    for fit, no_train_loss_fit in zip(fits, no_train_loss_fits, strict=True):
        assert (fit.network.weights == no_train_loss_fit.network.weights).all()
        assert (fit.losses[:, 1] == no_train_loss_fit.losses[:, 1]).all()


def test_float32_losses_are_close_to_float64(rows):
    with make_training_set(rows) as data:
        (float64_fit,) = train_data_parallel(data, INITIAL_NETWORKS[:1])
        (float32_fit,) = train_data_parallel(
            data, INITIAL_NETWORKS[:1], TrainingSettings(precision="float32")
        )
    assert_allclose(float32_fit.losses, float64_fit.losses, rtol=1e-3)


def test_pass_recovers_from_lost_blocks_and_worker_crashes(spark, rows):
    def count_labels(blocks):
        counts = sum(np.bincount(block.labels, minlength=N_CLASSES) for block in blocks)
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            os._exit(1)
        return counts

    jsc = spark.sparkContext._jsc
    with make_training_set(rows, partitions=3) as data:
        initial_counts = data.sum_over_blocks(count_labels)
        block_manager = jsc.sc().env().blockManager()
        rdd_id = max(jsc.getPersistentRDDs())
        block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        assert block_manager.getStatus(block_id).isDefined()
        block_manager.removeRdd(rdd_id)
        assert block_manager.getStatus(block_id).isEmpty()
        recomputed_counts = data.sum_over_blocks(count_labels)
        assert (
            initial_counts.tolist()
            == recomputed_counts.tolist()
            == data.class_sizes.sum(axis=0).tolist()
        )


def test_cache_is_released(spark, rows):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with make_training_set(rows) as data:
        train_data_parallel(data, INITIAL_NETWORKS, TrainingSettings(max_epochs=1))
        assert set(get_cached_rdds()) - initial_rdd_ids
    assert not set(get_cached_rdds()) - initial_rdd_ids


@pytest.mark.parametrize("label", [None, -1, N_CLASSES])
def test_training_rejects_invalid_labels(spark, label):
    df = create_local_df(spark, [(1, "train", label, [0.5] * N_FEATURES)], SCHEMA)
    with pytest.raises(ValueError, match="no class code"):
        train_data_parallel(make_training_set(df), INITIAL_NETWORKS)


def test_invalid_rows_are_filtered_out(spark):
    valid_vector = [0.5] * N_FEATURES
    invalid_vectors = [
        None,
        valid_vector[1:],
        *([value, *valid_vector[1:]] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    invalid_rows = [(1, "train", 0, vector) for vector in invalid_vectors]
    invalid_rows += [
        (1, "Train", 0, valid_vector),
        (1, "val", None, valid_vector),
        (1, "val", 4, valid_vector),
    ]
    df = create_local_df(spark, [*invalid_rows, (2, "test", 3, valid_vector)], SCHEMA)
    assert collect_sorted_tuples(
        usable_rows(df, N_FEATURES, N_CLASSES), "sample_id"
    ) == [(2,)]
