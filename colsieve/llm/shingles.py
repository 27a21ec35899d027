"""Executor-side helpers for word shingles: MinHash signatures and exact Jaccard comparison."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from colsieve.llm.texts import Words, distinct, hash_strings

# Number of shingles per block of the incidence matrix.
_SLICE_SIZE = 4096


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document index, in ascending order, and its 64-bit hash.

    Words are lowercased. A text with fewer than `width` words forms a single shingle.
    """
    words = Words(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    starts, shingles = words.windows(word_hashes, width)
    doc_indices = words.owners[starts]
    short_docs = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = [
        xxhash.xxh3_64_intdigest(word_hashes[slice(*words.offsets[i : i + 2])])
        for i in short_docs
    ]
    insert_at = np.searchsorted(doc_indices, short_docs)
    return np.insert(doc_indices, insert_at, short_docs), np.insert(
        shingles, insert_at, np.array(short_hashes, np.uint64)
    )


def minhash(
    offsets: np.ndarray, shingles: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Return a signature of `n_hashes` values for each non-empty set starting at `offsets`."""
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**32, n_hashes, np.uint32) | 1
    )
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((n_hashes, len(offsets)), np.uint32)
    for multiplier, row in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets, out=row
        )
    return signatures.T


def similar_pairs(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return a mask of the `left` x `right` index pairs with Jaccard similarity >= `threshold`."""
    doc_indices, shingles = hash_shingles(texts, width)
    shingle_codes = (
        pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    packed_keys = distinct(shingle_codes << 32 | doc_indices)
    shingle_codes = packed_keys >> 32
    doc_indices = packed_keys & 0xFFFFFFFF
    set_sizes = np.bincount(doc_indices, minlength=len(texts))
    is_shared = np.bincount(shingle_codes) > 1
    shared_mask = is_shared[shingle_codes]
    shingle_codes = (np.cumsum(is_shared) - 1)[shingle_codes[shared_mask]]
    doc_indices = doc_indices[shared_mask]

    intersection = np.zeros((len(left), len(right)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _SLICE_SIZE):
        block = slice(*np.searchsorted(shingle_codes, [start, start + _SLICE_SIZE]))
        incidence = np.zeros(
            (len(texts), min(_SLICE_SIZE, n_shared - start)), np.float32
        )
        incidence[doc_indices[block], shingle_codes[block] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = set_sizes[left, None] + set_sizes[right] - intersection
    min_similarity = _as_fraction(threshold)
    return intersection * min_similarity.denominator >= union * min_similarity.numerator


def majority_shingles(texts: pa.Array, width: int) -> bytes:
    """Return the hashes of the shingles that occur in more than half of the texts."""
    shingles, doc_freqs = np.unique(
        np.concatenate(_shingle_sets(texts, width)), return_counts=True
    )
    return shingles[2 * doc_freqs > len(texts)].tobytes()


def in_core(
    texts: pa.Array, centres: pa.Array, width: int, threshold: float
) -> pa.Array:
    """Flag texts close enough to their cluster centre that any two of them meet the threshold.

    If two texts are missing m and m' of a centre's c shingles and have e and e' extra shingles,
    their Jaccard similarity is at least (c - m - m') / (c + e + e'). This meets the threshold t if
    each text satisfies m + t * e <= (1 - t) * c / 2. A null centre is treated as an empty set.
    """
    min_similarity = _as_fraction(threshold)
    core_flags = []
    for doc_shingles, centre_bytes in zip(
        _shingle_sets(texts, width), centres.to_pylist()
    ):
        centre = np.frombuffer(centre_bytes or b"", np.uint64)
        intersection = len(np.intersect1d(doc_shingles, centre, assume_unique=True))
        distance = (
            len(centre)
            - intersection
            + min_similarity * (len(doc_shingles) - intersection)
        )
        core_flags.append(
            intersection > 0 and 2 * distance <= (1 - min_similarity) * len(centre)
        )
    return pa.array(core_flags, pa.bool_())


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    doc_indices, shingles = hash_shingles(texts, width)
    starts = np.searchsorted(doc_indices, np.arange(1, len(texts)))
    return [distinct(doc_shingles) for doc_shingles in np.split(shingles, starts)]


def _as_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10**6)
