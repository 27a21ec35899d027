"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve the columns of `docs`,
including extra ones. Every stage handles nulls in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, when

from colsieve.llm.jaccard_join import drop_near_duplicates
from colsieve.llm.quality_rules import apply_quality_rules
from colsieve.llm.queries import mix_corpus, pack_corpus
from colsieve.llm.rows import unique_column_name
from colsieve.llm.span_dedup import remove_repeated_spans
from colsieve.operators.skew import ensure_min_parallelism
from colsieve.shared_folder import (
    new_folder_path,
    releasing_stages,
    stage,
    write_and_read,
)


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    quality_col = unique_column_name(docs, "quality")
    checked_df = apply_quality_rules(ensure_min_parallelism(docs), output=quality_col)
    return checked_df.filter(col(quality_col)["kept"]).drop(quality_col)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(ensure_min_parallelism(docs))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans, recompute `n_chars` and drop documents that become empty."""
    dedup_col = unique_column_name(docs, "deduplicated")
    text = col(dedup_col)["text"]
    is_modified = col(dedup_col)["removed_sentences"] > 0
    n_chars = when(is_modified, length(text)).otherwise(col("n_chars"))
    return (
        remove_repeated_spans(ensure_min_parallelism(docs), output=dedup_col)
        # Use explode instead of a filter: predicate pushdown would run the span removal twice.
        .withColumn(
            dedup_col, explode(when(~is_modified | (text != ""), array(dedup_col)))
        )
        .withColumns({"text": text, "n_chars": n_chars})
        .drop(dedup_col)
    )


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus to half its words, rebalancing sources, languages and topics."""
    mix_col = unique_column_name(docs, "mix")
    return (
        mix_corpus(ensure_min_parallelism(docs), mix_col)
        .filter(col(mix_col)["selected"])
        .drop(mix_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document. Return one row per segment, with its token ids."""
    return pack_corpus(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("near_duplicates", keep_one_per_class),
    ("substring_dedup", cut_repeated_spans),
    ("source_mixing", sample_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared folder.

    Only the final table is retained.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, (final_name, final_stage_fn) = STAGES
    with releasing_stages(spark):
        for name, stage_fn in intermediate_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), name)
        return write_and_read(
            final_stage_fn(spark, docs, sf_dir), new_folder_path(spark, final_name)
        )
