"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from colsieve.functions.randomness import DEFAULT_SEED, random_bits
from colsieve.llm.texts import (
    iter_chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from colsieve.llm.tokens import Encoder, broadcast_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
SHARD_BYTES = 2**24
# Bytes of text packed per chunk. Within a chunk, the longest pieces are placed first.
_LOOKAHEAD_BYTES = 2**22


class SumOfSquaresPacker:
    """Online bin packer that keeps the fill levels of open bins varied.

    `levels[h]` counts the open bins that hold exactly h tokens. Each item is placed to minimize the
    sum of squares of these counts, with ties going to the fullest bin. Varied fill levels let most
    later items fill a bin exactly.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows_at: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        candidates = np.append(
            np.flatnonzero(self.levels[: self.capacity - size + 1])[::-1], 0
        )
        cost_increase = np.where(
            candidates + size < self.capacity, 2 * self.levels[candidates + size] + 1, 0
        )
        cost_decrease = np.where(candidates > 0, 2 * self.levels[candidates] - 1, 0)
        level = int(candidates[np.argmin(cost_increase - cost_decrease)])
        if level:
            bin_id = self._windows_at[level].pop()
            self.levels[level] -= 1
        else:
            bin_id = self._opened
            self._opened += 1
        if level + size < self.capacity:
            self._windows_at[level + size].append(bin_id)
            self.levels[level + size] += 1
        return bin_id, level


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with only `PIECE_SCHEMA` columns.

    `eos_id` is appended to each document's token IDs, so null or empty text yields just that token.
    Only documents longer than `capacity` are split, into full sequences plus a remainder. `start`
    is the piece's token offset in the document, `offset` is its token offset in the sequence, and
    `ids` holds its token IDs as little-endian 32-bit integers. Every row is packed, including
    duplicates and rows with null IDs. Empty input returns an empty DataFrame.

    A single shuffle repartitions documents into shards of about `shard_bytes`, in a seeded order
    that mixes sources and is deterministic across task retries. Each shard is packed online with
    its own packer state, and token IDs are never shuffled. Sequence IDs are unique but not
    consecutive.
    """
    text_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        make_valid_utf8(text_col).alias("text"),
    )
    # Add a fixed per-row overhead so that empty rows count towards the size.
    total_bytes = (
        text_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 1
    )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            for chunk_slice in iter_chunks(batch["text"], _LOOKAHEAD_BYTES):
                yield _pack_chunk(batch[chunk_slice], get_encoder(), packer, eos_id)

    shuffle_key = random_bits(seed, "packing", "doc_id", "text")
    return (
        text_df.withColumn("arrival", shuffle_key)
        .repartition(math.ceil(total_bytes / shard_bytes), "arrival")
        .sortWithinPartitions("arrival", "doc_id")
        .select("doc_id", "text", spark_partition_id().alias("shard"))
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, piece `offsets` and padded `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    offsets = col("parts.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("ids")
    )


def _pack_chunk(
    chunk: pa.RecordBatch, encoder: Encoder, packer: SumOfSquaresPacker, eos_id: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(chunk["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
    doc_tokens = np.diff(doc_offsets) + 1
    first_piece_indices = lengths_to_offsets(-(-doc_tokens // packer.capacity))
    doc_indices = offsets_to_parent_indices(first_piece_indices)
    starts = (
        np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
    ) * packer.capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, packer.capacity)
    bin_ids, offsets = np.empty((2, len(doc_indices)), np.int64)
    for piece_idx in np.argsort(-lengths, kind="stable"):
        bin_ids[piece_idx], offsets[piece_idx] = packer.place(int(lengths[piece_idx]))
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(lengths)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": chunk["shard"][0].as_py() << 32 | bin_ids,
            "offset": offsets,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
