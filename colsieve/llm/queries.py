"""Predefined jobs that apply each operator to the tables of a corpus.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each stored as
NAME.parquet.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_extract,
    struct,
    try_parse_url,
)

from colsieve.llm.cotraining import build_document_views, fit_quality_classifier
from colsieve.llm.jaccard_join import jaccard_join
from colsieve.llm.language_id import fit_language_id
from colsieve.llm.licenses import scan_licenses
from colsieve.llm.mixing import TemperedTarget, mix_to_targets, words_and_topic
from colsieve.llm.packing import pack_documents
from colsieve.llm.quality_rules import apply_quality_rules
from colsieve.llm.quality_views import page_metadata_features, record_metadata_features
from colsieve.llm.rows import unique_column_name
from colsieve.llm.span_dedup import remove_repeated_spans
from colsieve.llm.top_k import quantize, top_k_inner_products
from colsieve.llm.toxicity import fit_toxicity
from colsieve.operators.skew import ensure_min_parallelism

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
TOPICS, KEEP_SHARE = 8, 0.5
TOPIC_TARGET = TemperedTarget(0.5)
LANGUAGE_TARGET = TemperedTarget(0.7)
SOURCE_TARGET = TemperedTarget(0.5)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with enough partitions to use all cores."""
    return ensure_min_parallelism(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def mix_corpus(docs: DataFrame, output: str) -> DataFrame:
    """Add `(n_words, topic, probability, selected)` for a more balanced sample of half the words."""
    stats_col = unique_column_name(docs, f"{output}_facts")
    targets = {
        f"{stats_col}.topic": TOPIC_TARGET,
        "lang": LANGUAGE_TARGET,
        "source": SOURCE_TARGET,
    }
    enriched_df = docs.withColumn(stats_col, words_and_topic("text", TOPICS))
    mixed_df = mix_to_targets(
        enriched_df, targets, f"{stats_col}.n_words", KEEP_SHARE, output=output
    )
    return mixed_df.withColumn(output, struct(f"{stats_col}.*", f"{output}.*")).drop(
        stats_col
    )


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return pieces packed into 4096-token sequences. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans and report how much was removed from each document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_spans(docs).select("doc_id", "deduplicated.*")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's toxicity with a model trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir))
    scored_df = docs.select(
        "doc_id", _held_out_flag(), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ID checksum."""
    pieces_df = pack_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_id(docs.filter(~_is_held_out()))
    predictions_df = docs.select(
        "doc_id", _held_out_flag(), model.predict("text").alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, match count and exact duplicate count."""
    return jaccard_join(read_table(spark, data_dir, "documents")).select(
        "doc_id", "similar.*"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view probability of high quality, and a keep flag.

    Pages are joined to documents on the ID at the end of the URL path.
    """
    url_path = try_parse_url("url", lit("PATH"))
    pages_df = read_table(spark, data_dir, "pages").select(
        regexp_extract(url_path, r"/(\d+)(?:\.\w+|/)?$", 1)
        .try_cast("long")
        .alias("doc_id"),
        page_metadata_features(col("url"), col("html")).alias("traits"),
    )
    metadata_features = record_metadata_features(
        col("source"), col("lang"), col("n_chars")
    )
    views_df = build_document_views(
        read_table(spark, data_dir, "documents"), metadata_features, pages_df
    )
    scored_df = fit_quality_classifier(
        views_df, _read_training_labels(spark, data_dir)
    ).score(views_df)
    keep_flag = (col("score") >= 0.5).alias("kept")
    return scored_df.select(
        "doc_id",
        _held_out_flag(),
        "score",
        keep_flag,
        "content_score",
        "metadata_score",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, with vectors quantized to 1/1024."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    vectors_df = vectors_df.select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(
        vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, by exact phrase only (base) and with fuzzy matches."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, calibrated sampling probability and selection flag."""
    mixed_df = mix_corpus(read_table(spark, data_dir, "documents"), "mix")
    return mixed_df.select("doc_id", "source", "lang", "mix.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's surface counts, distances to the nearest language and filter result."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs).select("doc_id", "quality.*")


def _is_held_out() -> Column:
    """Return true for the 25% of IDs held out for evaluation, or null if the ID is null."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _held_out_flag() -> Column:
    return _is_held_out().eqNullSafe(True).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
