"""Exact top-k inner product search over sharded ball trees, pruned with shared kth-best scores."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from colsieve.llm.ball_tree import LOWEST, ShardSearch
from colsieve.shared_folder import scratch, stage

# Growth factor for the number of shards searched in each round.
_WAVE_GROWTH = 16


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null unless all are finite numbers."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = 8192,
    block_rows: int = 8192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to k top candidates per query.

    Vectors are integer arrays (see `quantize`). Ties are broken by ascending id, and candidates
    with the query's id are excluded. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded, and scores are clamped to the range of a long. Duplicate candidate rows
    are ranked separately, query rows are deduplicated, and queries with the same id share one
    ranking. Other columns are ignored. The result is empty if either input is empty.

    Candidates are hash-partitioned into shards and queries into blocks. Each task processes one
    block-shard pair, so neither side is collected or broadcast. Shards are searched in rounds of
    increasing size, with each query's merged kth-best score as the next round's pruning threshold.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with scratch(queries.sparkSession, "top-k") as materialize:
        query_df = materialize(
            _filter_valid_vectors(queries, vec_id, vector).distinct()
        )
        # Cap identical rows at k: extra copies can never be ranked and would skew one shard.
        counts_df = (
            _filter_valid_vectors(candidates, vec_id, vector)
            .groupBy("id", "vector")
            .count()
        )
        repeated_ids = explode(array_repeat("id", least("count", lit(k)).cast("int")))
        candidate_df = materialize(counts_df.select(repeated_ids.alias("id"), "vector"))
        n_shards = max(math.ceil(candidate_df.count() / shard_rows), 1)
        n_blocks = max(math.ceil(query_df.count() / block_rows), 1)
        candidate_df = candidate_df.withColumn(
            "shard", pmod(F.hash("id", "vector"), lit(n_shards))
        )
        query_df = query_df.withColumn(
            "block", pmod(F.hash("id", "vector"), lit(n_blocks))
        )

        top_k_df, shard_ids = None, range(1)
        while shard_ids:
            hits_df = _search_shards(
                _with_score_thresholds(query_df, top_k_df, k),
                candidate_df,
                shard_ids,
                n_blocks,
                k,
                leaf_size,
            )
            top_k_df = _rank_top_k(
                (
                    hits_df
                    if top_k_df is None
                    else hits_df.unionByName(top_k_df.drop("rank"))
                ),
                k,
            )
            shard_ids = range(
                shard_ids.stop,
                min(shard_ids.stop + _WAVE_GROWTH * len(shard_ids), n_shards),
            )
            top_k_df = materialize(top_k_df) if shard_ids else stage(top_k_df, "top-k")
        return top_k_df


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed_df = df.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    return typed_df.filter(isnotnull("id") & forall("vector", lambda x: isnotnull(x)))


def _rank_top_k(df: DataFrame, k: int) -> DataFrame:
    """Keep the top k rows per query. Spark also applies the limit per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _with_score_thresholds(
    query_df: DataFrame, top_k_df: DataFrame | None, k: int
) -> DataFrame:
    """Add the pruning threshold `bar`: each query's current kth-best score, or null if none."""
    if top_k_df is None:
        return query_df.withColumn("bar", lit(None).cast("long"))
    thresholds_df = top_k_df.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    return query_df.join(thresholds_df, "id", "left")


def _search_shards(
    query_df: DataFrame,
    candidate_df: DataFrame,
    shard_ids: range,
    n_blocks: int,
    k: int,
    leaf_size: int,
) -> DataFrame:
    """Search every shard in `shard_ids` with every query block."""

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        queries, vectors = _padded_matrices(block["vector"], shard["vector"])
        query_ids = block["id"].to_numpy()
        state = ShardSearch(
            query_ids, queries, block["bar"].fill_null(LOWEST).to_numpy(), k
        )
        if len(block) and len(shard):
            state.run(shard["id"].to_numpy(), vectors, leaf_size)
        hits = np.nonzero(state.scores > LOWEST)
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "vec_id": state.ids[hits],
                "score": state.scores[hits],
            }
        )

    def explode_range(ids: range) -> Column:
        return explode(sequence(lit(ids[0]), lit(ids[-1])))

    shards_df = candidate_df.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
    left = query_df.withColumn("shard", explode_range(shard_ids)).groupBy(
        "block", "shard"
    )
    right = shards_df.withColumn("block", explode_range(range(n_blocks))).groupBy(
        "block", "shard"
    )
    return left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )


def _padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
    return matrices
