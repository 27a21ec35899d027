"""License notice detection using an exact set-similarity join of text blocks with templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are ordered by ascending corpus frequency, and the prefix, length and positional filters then prune
only pairs that cannot match.
See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from colsieve.bounded import create_local_df
from colsieve.llm.texts import (
    Words,
    distinct,
    lengths_to_offsets,
    apply_text_udf,
    to_struct_array,
)
from colsieve.shared_folder import stage

# After ASCII lowercasing, words consist of digits, a to z and any non-ASCII characters.
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_IS_WORD_BYTE = bytes(bool(_WORD_PATTERN.match(bytes([byte]))) for byte in range(256))
_SCAN_SCHEMA = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
    "blocks array<struct<start: long, tokens: array<int>>>"
)


class LicenseTemplate(NamedTuple):
    """A license label and the text of its notice."""

    label: str
    text: str


# Phrases for which an exact match is enough to assign the label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Standard notices and opening words of common licenses.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate(
        "mit", "Permission is hereby granted, free of charge, to any person obtaining"
    ),
    LicenseTemplate("apache-2", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "bsd", "Redistribution and use in source and binary forms, with or without"
    ),
    LicenseTemplate(
        "isc", "Permission to use, copy, modify, and/or distribute this software"
    ),
    LicenseTemplate(
        "mpl-2",
        "Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate("lgpl", "under the GNU Lesser General Public License, version"),
    LicenseTemplate("agpl", "under the GNU Affero General Public License, version"),
    LicenseTemplate("gpl-2", "under the GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "under the GNU General Public License, version 3"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Scan `docs` for license notices, returning one row per input row with only these columns.

    - `doc_id`, `n_words`.
    - `n_phrases`, `first_word`, `last_word`, `phrase_labels`: the number of exact phrase matches,
      the word offsets where the first and last start (null if none), and their sorted labels.
    - `matches`: for each matching template, its `label`, best `containment`, the word offset of
      that block (`start`), and the number of matching `blocks`.
    - `labels`: the distinct, sorted labels of phrase and template matches. If templates that share
      most of their words match in overlapping blocks, only the best contributes its label, ranked
      by highest containment, then most words, then earliest position in `templates`.
    - `score`: 1 if a phrase matched, otherwise the highest containment, or 0 if nothing matched.

    Blocks are twice as long as the longest template and overlap by half, so a notice always fits in
    one block regardless of line breaks. A null or empty text has no words. Ids are passed through
    and may be null or duplicated. Empty input produces empty output. Texts are read once and never
    shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    scanner = _LicenseScanner(templates, phrases)
    scanned_df = docs.select(
        col(doc_id).alias("doc_id"),
        apply_text_udf(scanner, _SCAN_SCHEMA, text).alias("scan"),
    )
    # Materialize the rows so that the generated row ids stay stable.
    indexed_df = scanned_df.select(
        monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
    )
    staged_df = stage(indexed_df, "blocks")
    blocks = staged_df.select("row", inline("blocks"))
    matches = _summarize_matches(
        match_blocks(blocks, scanner.template_tokens, threshold), templates
    )
    match_entries = coalesce("entries", array())
    labels = array_union(
        "phrase_labels",
        _suppress_overlapping_matches(match_entries, 2 * scanner.stride)["label"],
    )
    containment = coalesce(array_max(match_entries["containment"]), lit(0.0))
    return staged_df.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "n_phrases",
        "first_word",
        "last_word",
        "phrase_labels",
        transform(match_entries, lambda match: match.dropFields("contest")).alias(
            "matches"
        ),
        sort_array(labels).alias("labels"),
        when(col("n_phrases") > 0, 1.0).otherwise(containment).alias("score"),
    )


def match_blocks(
    blocks: DataFrame, templates: Sequence[set[int]], threshold: float
) -> DataFrame:
    """Join blocks `(row, start, tokens)` with every template whose containment meets `threshold`.

    Token ids are zero-based and must be unique within a block. Returns `row`, `start`, `template`
    (its index), `overlap` and `containment`.
    """
    vocabulary = range(1 + max((max(tokens) for tokens in templates), default=0))
    counts_df = blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    frequency = dict(counts_df.filter(col("token") < len(vocabulary)).collect())
    ranks = np.argsort(
        sorted(vocabulary, key=lambda token: frequency.get(token, 0))
    ).tolist()

    prefix_index = []
    for template_id, tokens in enumerate(templates):
        sorted_ranks = sorted(ranks[token] for token in tokens)
        min_overlap = max(math.ceil(round(threshold * len(sorted_ranks), 9)), 1)
        prefix = sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        prefix_index += [
            (rank, pos, template_id, sorted_ranks, min_overlap)
            for pos, rank in enumerate(prefix)
        ]
    schema = "rank int, template_place int, template int, wanted array<int>, needed int"
    min_tokens = min((min_overlap for *_, min_overlap in prefix_index), default=1)

    block_ranks = sort_array(transform("tokens", lambda token: lit(ranks)[token]))
    longest_prefix = F.slice("held", 1, size("held") - min_tokens + 1)
    probes = (
        blocks.filter(size("tokens") >= min_tokens)
        .select("row", "start", block_ranks.alias("held"))
        .select("*", posexplode(longest_prefix).alias("place", "rank"))
    )
    length_filter = size("held") >= col("needed")
    prefix_filter = col("place") <= size("held") - col("needed")
    # Positional filter: past the last shared prefix token, the shorter suffix caps further overlap.
    suffix_lengths = (
        size("held") - F.max("place") - 1,
        size("wanted") - F.max("template_place") - 1,
    )
    overlap = size(array_intersect("held", "wanted"))
    return (
        probes.join(
            broadcast(create_local_df(blocks.sparkSession, prefix_index, schema)),
            "rank",
        )
        .filter(length_filter & prefix_filter)
        .groupBy("row", "start", "template", "held", "wanted", "needed")
        .agg((count("*") + least(*suffix_lengths)).alias("reachable"))
        .withColumn("overlap", when(col("reachable") >= col("needed"), overlap))
        .filter(col("overlap") >= col("needed"))
        .withColumn("containment", col("overlap") / size("wanted"))
        .select("row", "start", "template", "overlap", "containment")
    )


def _summarize_matches(
    matches: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Aggregate block matches into an array per row, with one entry per matching template."""
    word_sets = [set(_tokenize(template.text)) for template in templates]
    template_lookup = [
        (
            template_id,
            template.label,
            [
                i
                for i, other in enumerate(word_sets)
                if _has_majority_overlap(words, other)
            ],
        )
        for template_id, (template, words) in enumerate(zip(templates, word_sets))
    ]
    schema = "template int, label string, rivals array<int>"
    template_lookup = create_local_df(matches.sparkSession, template_lookup, schema)
    per_template = matches.groupBy("row", "template").agg(
        F.max("containment").alias("containment"),
        F.max("overlap").alias("overlap"),
        min_by("start", struct(-col("overlap"), "start")).alias("start"),
        count("*").alias("blocks"),
    )
    priority = struct("containment", "overlap", -col("template")).alias("merit")
    ranking = struct("template", "rivals", priority).alias("contest")
    entry = struct("label", "containment", "start", "blocks", ranking)
    grouped = per_template.join(broadcast(template_lookup), "template").groupBy("row")
    return grouped.agg(sort_array(collect_list(entry)).alias("entries"))


def _suppress_overlapping_matches(matches: Column, block_words: int) -> Column:
    """Drop matches that are outranked by a similar template in an overlapping block."""

    def suppresses(match: Column, other: Column) -> Column:
        ranking = match["contest"]
        other_ranking = other["contest"]
        overlaps = F.abs(match["start"] - other["start"]) < block_words
        return (
            overlaps
            & array_contains(ranking.rivals, other_ranking.template)
            & (ranking.merit > other_ranking.merit)
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )


def _has_majority_overlap(left: set[bytes], right: set[bytes]) -> bool:
    return 2 * len(left & right) > min(len(left), len(right))


def _tokenize(text: str) -> list[bytes]:
    if not (words := _WORD_PATTERN.findall(text.encode().lower())):
        raise ValueError(f"{text!r} has no words")
    return words


class _LicenseScanner:
    """Extracts exact phrase matches and blocks of template tokens from texts."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
    ):
        token_ids: dict[bytes, int] = {}

        def encode(text: str) -> list[int]:
            return [
                token_ids.setdefault(word, len(token_ids)) for word in _tokenize(text)
            ]

        encoded_templates = [encode(template.text) for template in templates]
        self.template_tokens = [set(tokens) for tokens in encoded_templates]
        self.stride = max(map(len, encoded_templates), default=1)
        self._template_words = len(token_ids)
        self._labels = sorted(set(phrases.values()))
        self._phrases = [
            (encode(p), self._labels.index(label)) for p, label in phrases.items()
        ]
        self._vocabulary = pa.array(token_ids, pa.large_string())

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words(pc.ascii_lower(texts), _IS_WORD_BYTE)
        tokens = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        phrase_stats = self._find_phrases(words, tokens)
        return to_struct_array(
            n_words=words.counts, **phrase_stats, blocks=self._blocks(words, tokens)
        )

    def _find_phrases(self, words: Words, tokens: np.ndarray) -> dict:
        n_texts = len(words.counts)
        counts = np.zeros((n_texts, len(self._labels)), np.int64)
        first_word = np.full(n_texts, len(tokens))
        last_word = np.zeros(n_texts, np.int64)
        for phrase, label_idx in self._phrases:
            starts = np.flatnonzero(tokens == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.offsets[words.owners[starts] + 1]
            ]
            for offset, token in enumerate(phrase):
                starts = starts[tokens[starts + offset] == token]
            text_indices = words.owners[starts]
            np.add.at(counts[:, label_idx], text_indices, 1)
            np.minimum.at(
                first_word, text_indices, starts - words.offsets[text_indices]
            )
            np.maximum.at(last_word, text_indices, starts - words.offsets[text_indices])
        is_unmatched = ~counts.any(axis=1)
        labels = pa.array(self._labels, pa.string()).take(counts.nonzero()[1])
        return {
            "n_phrases": counts.sum(axis=1),
            "first_word": pa.array(first_word, mask=is_unmatched),
            "last_word": pa.array(last_word, mask=is_unmatched),
            "phrase_labels": pa.ListArray.from_arrays(
                lengths_to_offsets((counts > 0).sum(axis=1)), labels
            ),
        }

    def _blocks(self, words: Words, tokens: np.ndarray) -> pa.ListArray:
        """Build each text's blocks, omitting non-template words since they cannot add overlap."""
        positions = np.flatnonzero((tokens >= 0) & (tokens < self._template_words))
        positions_in_text = positions - words.offsets[words.owners[positions]]
        packed_keys = (positions - positions_in_text % self.stride) << 32 | tokens[
            positions
        ]
        unique_keys = distinct(
            np.append(
                packed_keys,
                packed_keys[positions_in_text >= self.stride] - (self.stride << 32),
            )
        )
        block_offsets = np.flatnonzero(np.diff(unique_keys >> 32, prepend=-1))
        block_starts = unique_keys[block_offsets] >> 32
        blocks = to_struct_array(
            start=block_starts - words.offsets[words.owners[block_starts]],
            tokens=pa.ListArray.from_arrays(
                np.append(block_offsets, len(unique_keys)), unique_keys.astype(np.int32)
            ),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(block_starts, words.offsets), blocks
        )
