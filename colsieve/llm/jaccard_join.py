"""Document self-join on the Jaccard similarity of word shingles, using an LSH forest.

1. Exact duplicates are merged, and each distinct text gets a MinHash label in every tree.
2. Each tree is a prefix trie, stored as range-partitioned, sorted labels.
3. A text's candidates share a label prefix with it. The prefix starts as the full label and is
   shortened until the target recall is reached.
4. Texts with candidates are partitioned into bounded-size blocks that co-locate neighbours. Each
   pair of blocks that share a prefix (a tile) is verified exactly using matrix products.
5. Each tile emits link counts and local connected components instead of individual pairs.
6. A near-duplicate group that spans several blocks is first compared with its centroid. Texts close
   to the centroid (the core) are provably all linked, so tiles can skip pairs within the core.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search", 2005.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    make_valid_utf8,
    md5,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from colsieve.functions.randomness import DEFAULT_SEED
from colsieve.llm.components import connected_components
from colsieve.llm.rows import row_identity, unnest_columns, nest_columns
from colsieve.llm.shingles import (
    majority_shingles,
    in_core,
    minhash,
    hash_shingles,
    similar_pairs,
)
from colsieve.llm.texts import map_texts, apply_text_udf
from colsieve.operators.skew import SALT_BUCKETS, salted_lookup, with_group_totals
from colsieve.shared_folder import scratch, stage

MAX_DEPTH = 16


@dataclass(frozen=True)
class LSHForestSettings:
    """Similarity criteria and LSH forest index parameters.

    `target_recall` is the probability of finding all of a text's links, even if they are exactly at
    the threshold. `block_texts` and `block_shingles` are approximate upper bounds on block size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.999
    trees: int = 24
    block_texts: int = 512
    block_shingles: int = 2**19
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.trees <= 256:
            raise ValueError(
                "the threshold must lie in (0, 1], and trees between 1 and 256"
            )
        if self.miss(1) > 1 - self.target_recall:
            raise ValueError("too few trees for this threshold and recall")

    def miss(self, depth: int) -> float:
        """Return the probability that no tree matches a pair at the threshold at this depth."""
        return (1 - self.threshold**depth) ** self.trees

    @cached_property
    def depths(self) -> range:
        """Prefix depths in descending order. The first is sufficient for a text with one link."""
        valid = [
            d for d in range(1, MAX_DEPTH + 1) if self.miss(d) <= 1 - self.target_recall
        ]
        return range(valid[-1], (valid[-1] - 1) // 2, -1)

    @property
    def value_bytes(self) -> int:
        """Bytes stored per MinHash value. Short prefixes need more to avoid random collisions."""
        return 2 if self.depths[-1] >= 3 else 4

    def prefix_bytes(self, depth: int | Column) -> int | Column:
        """Return the byte length of a label prefix: the tree index plus `depth` MinHash values."""
        return 1 + depth * self.value_bytes

    def depth_for(self, n_neighbours: Column) -> Column:
        """Return the largest depth that meets the target recall, falling back to the smallest."""
        eligible_depths = [
            when(n_neighbours * self.miss(depth) <= 1 - self.target_recall, depth)
            for depth in self.depths
        ]
        return coalesce(*eligible_depths, lit(self.depths[-1]))


def jaccard_join(
    docs: DataFrame,
    forest: LSHForestSettings = LSHForestSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "similar",
) -> DataFrame:
    """Add the struct `(class_id, n_links, n_copies)` to every document.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold; every
    link is verified exactly. `n_links` counts the other rows linked to this one, and `n_copies` the
    exact duplicates among them. `class_id` is the minimum id in the row's cluster (its connected
    component).

    Null texts and texts without words have no links. A text shorter than a shingle links only to
    texts with the same words. Repeated rows count as exact duplicates. `class_id` is null only if
    all ids in the cluster are null, and empty input produces empty output.

    Runtime is linear in the number of exact duplicates, and of near duplicates within half the
    allowed distance of their group's centroid. Each text beyond that distance is compared with its
    entire group, with the work distributed across tiles.
    """
    nested_df = nest_columns(docs, id=col(doc_id), key=_text_key(doc_id, text))
    clusters = _find_duplicate_clusters(docs, forest, doc_id, text, _find_all_links)
    joined_df = salted_lookup(nested_df, clusters, "key", "share", col("id"))
    result = struct(
        coalesce("class_id", "id").alias("class_id"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_links", "n_copies")),
    )
    return unnest_columns(joined_df, output, result)


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForestSettings = LSHForestSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with the minimum id, per `jaccard_join` cluster. Columns are unchanged.

    Rows without words are deduplicated by id. Texts already known to be connected are not compared,
    so runtime is linear in the size of a near-duplicate group. Only a text that is close to a group
    but not linked to it must be compared with every member.
    """
    clusters = _find_duplicate_clusters(
        docs, forest, doc_id, text, _find_connecting_links
    )
    nested_df = nest_columns(
        docs, order=row_identity(doc_id, text), key=_text_key(doc_id, text)
    )
    return (
        nested_df.groupBy("key")
        .agg(min_by("row", "order").alias("row"))
        .join(clusters.filter(col("key") != col("class_key")), "key", "left_anti")
        .select("row.*")
    )


def _text_key(doc_id: str, text: str) -> Column:
    """Return a 128-bit hash of the text, falling back to the id for rows without words."""
    digest = when(col(text).rlike(r"\S"), unhex(md5(text)))
    return coalesce(digest, concat_ws("", col(doc_id).cast("string")).cast("binary"))


def _find_duplicate_clusters(
    docs: DataFrame,
    forest: LSHForestSettings,
    doc_id: str,
    text: str,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    """Return staged cluster assignments for each distinct text that has duplicates or links."""
    keyed_df = docs.select(
        col(doc_id).cast("long").alias("id"),
        _text_key(doc_id, text).alias("key"),
        col(text).alias("text"),
    )
    with scratch(docs.sparkSession, "forest") as keep:
        schema = "id long, key binary, shingles long, labels binary"
        signatures = keep(
            map_texts(keyed_df, partial(_compute_signatures, forest), schema)
        )
        entries = keep(_build_trie_entries(signatures, forest))
        deduplicated_df = keyed_df.groupBy("key").agg(
            first("text").alias("text"), count("*").alias("rows")
        )
        placed = keep(
            deduplicated_df.join(
                _assign_blocks(_assign_anchors(entries, forest), forest), "key"
            )
        )
        verified_links = find_links(entries, placed, forest, keep)

        combined_df = signatures.select("key", "id", lit(1).alias("rows"))
        for df in (
            verified_links.select("key", "links"),
            _find_component_roots(verified_links, keep),
        ):
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        text_stats = combined_df.groupBy("key").agg(
            F.min("id").alias("id"),
            (F.sum("rows") - 1).alias("n_copies"),
            (F.sum(coalesce("rows", "links")) - 1).alias("n_links"),
            coalesce(F.min("root"), "key").alias("root"),
        )
        cluster_aggs = {"first": F.min(struct(isnull("id"), "id", "key"))}
        clusters = with_group_totals(
            text_stats.filter("n_links > 0"), ["root"], cluster_aggs, col("key")
        )
        clusters = clusters.select(
            "key",
            "n_links",
            "n_copies",
            col("first.id").alias("class_id"),
            col("first.key").alias("class_key"),
            (col("n_copies") / max(signatures.count(), 1)).alias("share"),
        )
        return stage(clusters, "near-duplicates")


def _compute_signatures(
    forest: LSHForestSettings, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the concatenated MinHash labels of each text that has words."""
    text_indices, shingles = hash_shingles(chunk["text"], forest.shingle_words)
    offsets = np.flatnonzero(np.diff(text_indices, prepend=-1))
    depth = forest.depths[0]
    minhashes = minhash(offsets, shingles, forest.trees * depth, forest.seed)
    minhashes = minhashes.astype(f"<u{forest.value_bytes}", order="C").reshape(
        -1, forest.trees, depth
    )
    labels = np.empty(
        (len(offsets), forest.trees, forest.prefix_bytes(depth)), np.uint8
    )
    labels[:, :, 0] = np.arange(forest.trees)
    labels[:, :, 1:] = minhashes.view(np.uint8)
    return (
        chunk.select(["id", "key"])
        .take(text_indices[offsets])
        .append_column("shingles", pa.array(np.diff(offsets, append=len(text_indices))))
        .append_column(
            "labels", pa.array([row.tobytes() for row in labels], pa.binary())
        )
    )


def _build_trie_entries(signatures: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Build sorted trie entries, pruning those whose shortest prefix is unique.

    Range partitioning includes the key so that a skewed leaf is split across tasks.
    """
    label_bytes = forest.prefix_bytes(forest.depths[0])
    labels = [
        substring("labels", 1 + tree * label_bytes, label_bytes)
        for tree in range(forest.trees)
    ]
    label = explode(array(*labels)).alias("label")
    entries = signatures.dropDuplicates(["key"]).select(label, "key", "shingles")
    min_prefix_bytes = forest.prefix_bytes(forest.depths[-1])

    def drop_unique_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = pc.binary_slice(batch["label"], 0, min_prefix_bytes)
            matches_next = pc.equal(prefixes[:-1], prefixes[1:]).to_numpy(
                zero_copy_only=False
            )
            # Keep the first and last entries, since their neighbours may be in other batches.
            yield batch.filter(
                np.append(matches_next, True) | np.append(True, matches_next)
            )

    sorted_entries = entries.repartitionByRange("label", "key").sortWithinPartitions(
        "label"
    )
    return sorted_entries.mapInArrow(drop_unique_prefixes, entries.schema)


def _assign_anchors(entries: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Assign an anchor (`home`) and a minimum prefix `depth` to each text that shares a leaf.

    Almost all near duplicates share a leaf with the minimum-key text of their group, which becomes
    their anchor. The choice of anchor affects only the number of tiles.
    """
    leaf_aggs = {"members": count("*"), "least": F.min("key")}
    leaves = with_group_totals(
        entries, ["label"], leaf_aggs, col("key"), having="members > 1"
    )
    largest_leaf_first = struct(-floor(log(16.0, "members")), "least")
    return leaves.groupBy("key").agg(
        xxhash64(F.min(largest_leaf_first)["least"]).alias("home"),
        forest.depth_for(F.max("members") - 1).alias("depth"),
        F.max("shingles").alias("shingles"),
    )


def _assign_blocks(texts: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Add each text's `block`, adjacent blocks (`near`) and its anchor's block count (`blocks`).

    An anchor's blocks form a binary tree, and `near` lists the block itself, its parent and its
    children. `first_block` flags the root.
    """
    load = greatest(
        count("*") / forest.block_texts, F.sum("shingles") / forest.block_shingles
    )
    block_counts_df = with_group_totals(
        texts, ["home"], {"blocks": ceil(load)}, col("key")
    )
    block_idx = pmod(xxhash64("key"), col("blocks"))
    adjacent = array_distinct(
        array(block_idx, shiftright(block_idx, 1), 2 * block_idx, 2 * block_idx + 1)
    )
    adjacent = F.filter(adjacent, lambda idx: idx < col("blocks"))
    adjacent = transform(adjacent, lambda idx: xxhash64("home", idx))
    block_id = xxhash64("home", block_idx)
    return block_counts_df.withColumns(
        {"block": block_id, "near": adjacent, "first_block": block_idx == 0}
    )


def _find_all_links(
    entries: DataFrame, placed: DataFrame, forest: LSHForestSettings, keep: Callable
) -> DataFrame:
    """Verify each candidate pair exactly once, either by shared core membership or in one tile."""
    large_groups = keep(_with_core_flag(placed.filter("blocks > 1"), forest))
    # Give each core its own anchor, and compact the rest of its group into fewer blocks.
    large_groups = _assign_blocks(
        large_groups.withColumn("home", xxhash64("home", "in_core")), forest
    )
    small_groups = (
        placed.filter("blocks = 1").drop("text").withColumn("in_core", lit(False))
    )
    scope_id = when(col("in_core"), col("home")).otherwise(col("block")).alias("circle")
    assignments = keep(
        large_groups.unionByName(small_groups).select(
            "key", "rows", "depth", "block", "in_core", scope_id
        )
    )

    cores_first = struct((~col("in_core")).alias("loose"), "circle")
    remaining_blocks = _find_remaining_blocks(
        entries, assignments.withColumn("group", cores_first), forest, keep
    )
    candidate_blocks = coalesce("others", array())
    candidate_blocks = when(col("in_core"), candidate_blocks).otherwise(
        concat(candidate_blocks, array("block"))
    )
    texts = (
        placed.select("key", "text")
        .join(assignments, "key")
        .join(remaining_blocks, "key", "left")
    )

    core_aggs = {"total": F.sum("rows"), "root": F.min("key")}
    cores = with_group_totals(
        assignments.filter("in_core"), ["circle"], core_aggs, col("key")
    )
    core_links = cores.selectExpr("key", "total - rows AS links", "root")
    return keep(_verify_candidates(texts, candidate_blocks, forest).union(core_links))


def _with_core_flag(large_groups: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Flag texts as `in_core`, using a centroid computed from their anchor's first block.

    Results are correct for any centroid; a better one only makes the core larger.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = majority_shingles(
            block["text"].combine_chunks(), forest.shingle_words
        )
        return block.select(["home", "blocks"])[:1].append_column(
            "centre", pa.array([centroid])
        )

    n_salts = least("blocks", lit(SALT_BUCKETS))
    centroids = (
        large_groups.filter("first_block")
        .select("home", "blocks", make_valid_utf8("text").alias("text"))
        .groupBy("home")
        .applyInArrow(compute_centroid, "home long, blocks long, centre binary")
        .select("home", explode(sequence(lit(0), n_salts - 1)).alias("lane"), "centre")
    )
    is_in_core = partial(
        in_core, width=forest.shingle_words, threshold=forest.threshold
    )
    return (
        large_groups.withColumn("lane", pmod(xxhash64("key"), n_salts))
        .join(centroids, ["home", "lane"], "left")
        .withColumn("in_core", apply_text_udf(is_in_core, "boolean", "text", "centre"))
        .select("key", "rows", "home", "depth", "shingles", "in_core")
    )


def _find_connecting_links(
    entries: DataFrame, placed: DataFrame, forest: LSHForestSettings, keep: Callable
) -> DataFrame:
    """Verify adjacent blocks first, then only the candidates that are not yet connected."""
    adjacent_links = keep(_verify_candidates(placed, col("near"), forest))
    components_df = placed.join(
        _find_component_roots(adjacent_links, keep), "key", "left"
    )
    components_df = components_df.withColumns(
        {"group": coalesce("root", "key"), "circle": col("block")}
    )
    remaining_blocks = _find_remaining_blocks(entries, components_df, forest, keep)
    return adjacent_links.union(
        keep(
            _verify_candidates(
                placed.join(remaining_blocks, "key"), col("others"), forest
            )
        )
    )


def _find_component_roots(verified_links: DataFrame, keep: Callable) -> DataFrame:
    edges = verified_links.filter(col("key") != col("root")).selectExpr(
        "key AS node", "root"
    )
    return connected_components(edges, keep).withColumnRenamed("node", "key")


def _find_remaining_blocks(
    entries: DataFrame, placed: DataFrame, forest: LSHForestSettings, keep: Callable
) -> DataFrame:
    """Find the blocks outside each text's `circle` that may hold a candidate from another `group`.

    `circle` identifies a set of whole blocks whose internal links are found by the caller.

    The minimum group under a prefix is its main group, whose members need not be compared with each
    other. Group ids are hashes, so among components the minimum most likely belongs to the largest.
    """
    levels = explode(sequence("depth", lit(forest.depths[0])))
    prefix = (
        col("label").substr(lit(1), forest.prefix_bytes(col("level"))).alias("prefix")
    )
    exploded_df = entries.join(placed, "key").withColumn("level", levels)
    is_min_depth = (col("level") == col("depth")).alias("stops")
    nodes = keep(
        exploded_df.select(prefix, "key", "block", "circle", "group", is_min_depth)
    )
    # Skip a prefix if all its texts also use a shorter one, since they are paired there anyway.
    group_aggs = {
        "main": F.min("group"),
        "last": F.max("group"),
        "needed": bool_or("stops"),
    }
    multi_group_nodes = with_group_totals(
        nodes, ["prefix"], group_aggs, col("key"), "needed AND main < last"
    )
    is_outside_main = col("group") != col("main")
    assignment = struct("block", "circle")
    block_aggs = {
        "all": collect_set(assignment),
        "outside": collect_set(when(is_outside_main, assignment)),
    }
    candidate_blocks = when(is_outside_main, col("all")).otherwise(col("outside"))
    return (
        with_group_totals(keep(multi_group_nodes), ["prefix"], block_aggs, col("key"))
        .withColumn("other", explode(candidate_blocks))
        .filter(col("other.circle") != col("circle"))
        .groupBy("key")
        .agg(collect_set("other.block").alias("others"))
    )


def _verify_candidates(
    texts: DataFrame, candidate_blocks: Column, forest: LSHForestSettings
) -> DataFrame:
    """Replicate each text to one tile per candidate block and compare it with that block's texts.

    Returns one row per tile and linked text, with its link count and its component's minimum key.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = similar_pairs(
            tile["text"].combine_chunks(),
            left,
            right,
            forest.shingle_words,
            forest.threshold,
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        n_links = adjacency @ tile["rows"].to_numpy()
        roots = tile["key"].take(_min_component_indices(adjacency))
        return pa.table({"key": tile["key"], "links": n_links, "root": roots}).filter(
            n_links > 0
        )

    return (
        texts.withColumn("partner", explode(candidate_blocks))
        .select(
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            make_valid_utf8("text").alias("text"),
            "block",
            "key",
            "rows",
        )
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "key binary, links long, root binary")
    )


def _min_component_indices(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
