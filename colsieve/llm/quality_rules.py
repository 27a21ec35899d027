"""Quality rules that reject documents that are too short, repetitive, or unlike any language.

Each language has two reference histograms computed over the whole corpus: character classes, and
its most frequent words plus one bin for all other words. Documents are compared with the nearest
reference by Jensen-Shannon distance, so a missing or incorrect language tag is not penalized.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from colsieve.bounded import collect_bounded
from colsieve.llm.measures import CHARACTER_CLASSES, class_counts, surface_counts
from colsieve.llm.texts import Words, map_texts, apply_text_udf, to_struct_array

MAX_LANGUAGES = 2000
QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double, reason string"
)
_REJECTION_REASONS = pa.array(
    [None, "too short", "repetitive", "odd characters", "odd words"], pa.string()
)
# Values of the `kind` column: character class count, per-word count, or total word count.
_CLASS, _WORD, _ALL_WORDS = range(3)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are ignored below their minimum length, as they are too noisy."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.3
    min_chars_for_distance: int = 100
    min_words_for_distance: int = 50
    common_words: int = 16
    min_reference_words: int = 1000

    def base_faults(
        self, counts: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for texts that are too short and texts that are repetitive."""
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return counts["n_words"] < self.min_words, is_repetitive


@dataclass
class LanguageHistograms:
    """Histograms for one language. The last bin of `word_counts` covers words not in `words`."""

    class_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def compute_language_histograms(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, LanguageHistograms]:
    """Compute exact histograms over documents that pass the base rules and are not symbol-heavy.

    Untagged documents are grouped under the language "". Languages with fewer words than
    `min_reference_words` are omitted. Counts are pre-aggregated map-side before a single shuffle.
    """
    tagged_df = docs.select(
        col(text_col).alias("text"),
        coalesce(col(lang_col).cast("string"), lit("")).alias("lang"),
    )
    schema = "lang string, kind byte, item string, n long"
    frequency_window = Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    top_n = max(rules.common_words, len(CHARACTER_CLASSES))
    top_items_df = (
        map_texts(tagged_df, partial(_count_items, rules), schema, max_bytes=2**21)
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= top_n)
    )
    counts_by_language: dict[str, tuple[dict, dict, dict]] = {}
    rows = collect_bounded(
        top_items_df, MAX_LANGUAGES * (2 * top_n + 1), "histogram bins"
    )
    for row in sorted(rows, key=lambda row: (row.lang, row.place)):
        counts_by_language.setdefault(row.lang, ({}, {}, {}))[row.kind][
            row.item
        ] = row.n
    histograms = {}
    for language, (char_counts, word_counts, total_words) in counts_by_language.items():
        if total_words[""] >= rules.min_reference_words:
            top_words = dict(list(word_counts.items())[: rules.common_words])
            histograms[language] = LanguageHistograms(
                np.array([char_counts[name] for name in CHARACTER_CLASSES]),
                list(top_words),
                np.array(
                    [*top_words.values(), total_words[""] - sum(top_words.values())]
                ),
            )
    return histograms


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    histograms: dict[str, LanguageHistograms] | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
    output: str = "quality",
) -> DataFrame:
    """Add each document's quality metrics and filter result as a `QUALITY_RESULT_SCHEMA` struct.

    Words are split on ASCII whitespace. `histograms` are computed from `docs` by default.
    Evaluation is a single pass with no shuffle, and identical texts get identical results. Null or
    empty text has no words and is rejected as too short. A distance is null, and its check is
    skipped, if the text is below its minimum length or no language has histograms. Empty input
    returns an empty DataFrame.
    """
    if histograms is None:
        histograms = compute_language_histograms(docs, rules, text_col, lang_col)
    return docs.withColumn(
        output,
        apply_text_udf(
            _QualityEvaluator(rules, [*histograms.values()]),
            QUALITY_RESULT_SCHEMA,
            text_col,
        ),
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, in [0, 1], from each row of `counts` to `reference`."""

    def entropy(probs):
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _count_items(rules: QualityRules, chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(chunk["text"])
    counts = surface_counts(chunk["text"], words)
    is_too_short, is_repetitive = rules.base_faults(counts)
    is_valid = (
        ~is_too_short & ~is_repetitive & (10 * counts["n_symbols"] <= counts["n_words"])
    )
    languages = chunk["lang"].dictionary_encode()
    vocabulary = words.plain_vocabulary().cast(pa.string()).dictionary_encode()

    # Item code order: character classes, the total word count, then individual words.
    doc_totals = np.column_stack([class_counts(chunk["text"]), words.counts])
    n_totals = doc_totals.shape[1]
    items = pa.concat_arrays(
        [pa.array([*CHARACTER_CLASSES, ""]), vocabulary.dictionary]
    )
    lang_codes = languages.indices.to_numpy().astype(np.int64)
    lang_totals = np.zeros((len(languages.dictionary), n_totals), np.int64)
    np.add.at(lang_totals, lang_codes[is_valid], doc_totals[is_valid])
    packed_keys = (
        lang_codes[words.owners] << 32
        | n_totals + vocabulary.indices.to_numpy()[words.codes]
    )
    packed_keys, word_counts = np.unique(
        packed_keys[is_valid[words.owners]], return_counts=True
    )
    packed_keys = np.append(
        np.arange(len(lang_totals))[:, None] << 32 | np.arange(n_totals), packed_keys
    )
    item_codes = packed_keys & 0xFFFFFFFF
    kind = np.select(
        [item_codes < n_totals - 1, item_codes < n_totals], [_CLASS, _ALL_WORDS], _WORD
    )
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(packed_keys >> 32),
            "kind": kind.astype(np.int8),
            "item": items.take(item_codes),
            "n": np.append(lang_totals, word_counts),
        }
    )


@dataclass
class _QualityEvaluator:
    rules: QualityRules
    languages: list[LanguageHistograms]

    @cached_property
    def _columns(self) -> dict[str, int]:
        common_words = sorted(
            {word for language in self.languages for word in language.words}
        )
        return {word: index for index, word in enumerate(common_words)}

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        rules, words = self.rules, Words(texts)
        counts = surface_counts(texts, words)
        char_counts = class_counts(texts)
        char_distance, word_distance = self._nearest(char_counts, words)
        n_chars = char_counts.sum(axis=1)
        char_distance[n_chars < rules.min_chars_for_distance] = np.nan
        word_distance[words.counts < rules.min_words_for_distance] = np.nan
        violations = [
            *rules.base_faults(counts),
            char_distance
            > _adjust_threshold_for_length(
                rules.max_char_distance, char_counts.shape[1], n_chars
            ),
            word_distance
            > _adjust_threshold_for_length(
                rules.max_word_distance, rules.common_words + 1, words.counts
            ),
        ]
        reason_codes = np.select(violations, range(1, len(_REJECTION_REASONS)))
        return to_struct_array(
            **counts,
            base_failed=violations[0] | violations[1],
            kept=reason_codes == 0,
            char_distance=pa.array(char_distance, from_pandas=True),
            word_distance=pa.array(word_distance, from_pandas=True),
            reason=_REJECTION_REASONS.take(reason_codes),
        )

    def _nearest(self, char_counts: np.ndarray, words: Words) -> np.ndarray:
        """Return the character and word distances to the language that minimizes their sum."""
        n_bins = len(self._columns) + 1
        common_words = pa.array(self._columns, pa.large_string())
        vocab_bins = (
            pc.index_in(words.plain_vocabulary(), common_words)
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        flat_indices = words.owners * n_bins + vocab_bins[words.codes]
        word_counts = np.bincount(
            flat_indices, minlength=len(char_counts) * n_bins
        ).reshape(-1, n_bins)
        nearest = np.full((2, len(char_counts)), np.nan)
        for language in self.languages:
            observed = word_counts[:, [self._columns[word] for word in language.words]]
            observed = np.column_stack([observed, words.counts - observed.sum(axis=1)])
            distances = np.stack(
                [
                    jensen_shannon_distance(char_counts, language.class_counts),
                    jensen_shannon_distance(observed, language.word_counts),
                ]
            )
            nearest = np.where(
                nearest.sum(axis=0) <= distances.sum(axis=0), nearest, distances
            )
        return nearest


def _adjust_threshold_for_length(
    threshold: float, n_bins: int, length: np.ndarray
) -> np.ndarray:
    """Raise the threshold to allow for the divergence expected from sampling noise at this length."""
    return np.sqrt(
        threshold**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(length, 1))
    )
