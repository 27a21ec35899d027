"""Surface-level text statistics: character class and repetition counts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colsieve.llm.texts import (
    Words,
    code_points,
    distinct,
    hash_strings,
    offsets_to_parent_indices,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "pause",
    "punctuation",
    "symbol",
    "other",
)
# Character class by Unicode category, with the category's first letter as a fallback key.
_CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}
_IS_SYMBOL = bytes(chr(byte) in SYMBOLS for byte in range(256))


def character_class(character: str) -> int:
    """Return the index of the character's class in `CHARACTER_CLASSES`."""
    if character.isspace():
        name = "space"
    elif character in ".,":
        name = "pause"
    elif character in SYMBOLS:
        name = "symbol"
    else:
        category = unicodedata.category(character)
        name = _CATEGORY_CLASSES.get(category) or _CATEGORY_CLASSES.get(
            category[0], "other"
        )
    return CHARACTER_CLASSES.index(name)


_LATIN_CLASSES = np.array(
    [character_class(chr(codepoint)) for codepoint in range(256)], np.uint8
)


def class_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character counts with a row per text and a column per class."""
    codepoints, offsets = code_points(texts)
    classes = _LATIN_CLASSES.take(codepoints, mode="clip")
    non_latin1_indices = np.flatnonzero(codepoints >= len(_LATIN_CLASSES))
    unique_codepoints, inverse = np.unique(
        codepoints[non_latin1_indices], return_inverse=True
    )
    classes[non_latin1_indices] = np.array(
        [character_class(chr(codepoint)) for codepoint in unique_codepoints], np.uint8
    )[inverse]
    n_classes = len(CHARACTER_CLASSES)
    flat_indices = offsets_to_parent_indices(offsets) * n_classes + classes
    return np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def surface_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count words, word characters, symbols, duplicate lines and repeated-window words per text."""
    n_chars = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
    n_whitespace = np.diff(words.bounds) - 1 - words.total(words.ends - words.starts)
    symbol_positions = np.flatnonzero(
        np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
    )
    return {
        "n_words": words.counts,
        "word_chars": n_chars - n_whitespace,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.bounds)),
        "n_dup_lines": _count_repeated_lines(words),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_repeated_lines(words: Words) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(words.bytes == ord("\n")) + 1)
    line_codes = words.between(line_offsets).dictionary_encode().indices.to_numpy()
    text_indices = offsets_to_parent_indices(
        np.searchsorted(line_offsets, words.bounds)
    )
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    unique_line_text_indices = (
        distinct((text_indices << 32 | line_codes)[has_word]) >> 32
    )
    n_texts = len(words.counts)
    return np.bincount(text_indices[has_word], minlength=n_texts) - np.bincount(
        unique_line_text_indices, minlength=n_texts
    )


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    starts, hashes = words.windows(
        hash_strings(words.vocabulary)[words.codes], REPEAT_WINDOW
    )
    hashes += words.owners[starts].astype(np.uint64)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    in_repeated_window = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_window[repeated_starts + offset] = True
    return words.total(in_repeated_window)
