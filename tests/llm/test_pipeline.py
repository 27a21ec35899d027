"""Per-stage and end-to-end tests for the corpus pipeline."""

import os
import random

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from colsieve.shared_folder import stage
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plain import assert_contiguous, encode_texts

NAMES, STAGES = zip(*corpus_pipeline.STAGES)


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(21)
    clean = [generate_text(rng, 200) for _ in range(100)]
    passage, first, second = (generate_text(rng, n_words) for n_words in (60, 150, 150))
    # The low-quality texts and duplicates are synthetic.
    duplicates = [
        f"{first}\n{passage}",
        f"{passage}\n{second}",
        clean[0],
        f"{clean[1]} More.",
    ]
    docs = documents(spark, [*clean, *duplicates, clean[2].upper(), None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    tables = [docs]
    for name, apply in corpus_pipeline.STAGES:
        tables.append(stage(apply(spark, tables[-1], str(tmp_path)), name))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])
    filtered, deduped, span_deduped, sampled = (
        dict(collect_sorted_tuples(table, "doc_id", "text")) for table in tables[1:-1]
    )
    assert list(filtered.values()) == clean + duplicates
    assert list(deduped.values()) == clean + duplicates[:2]
    assert list(span_deduped.values()) == [*clean, duplicates[0], second]
    assert tables[3].where("n_chars <> length(text)").isEmpty()
    assert sampled.items() < span_deduped.items() and 30 < len(sampled) < 70

    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_tuples(segments_df) == collect_sorted_tuples(tables[-1])
    token_ids = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in collect_sorted_tuples(segments_df, "doc_id", "ids")
    ]
    assert token_ids == encode_texts(sampled.values())
    assert_contiguous(segments_df.toPandas(), 4096)


@pytest.mark.parametrize("apply", STAGES[:-1], ids=NAMES[:-1])
def test_preserves_edge_case_columns_and_runs_udf_at_most_once(spark, apply):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "1 AS quality", "2 AS deduplicated", "3 AS MIX"
    )
    result_df = apply(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert_extra_columns_preserved(result_df)
    assert get_executed_plan(result_df).count("ArrowEvalPython") <= 1


@pytest.mark.parametrize("apply", STAGES, ids=NAMES)
def test_task_retry_does_not_change_output(spark, apply):
    def crash_on_first_attempt(batches):
        context = TaskContext.get()
        for batch in batches:
            yield batch[:1]
            if context.partitionId() == 0 and context.attemptNumber() == 0:
                os._exit(1)
            yield batch[1:]

    rng = random.Random(23)
    docs = documents(spark, [generate_text(rng, 60) for _ in range(30)] * 2)
    retried_df = apply(spark, docs.mapInArrow(crash_on_first_attempt, docs.schema), "")
    assert collect_sorted_tuples(retried_df) == collect_sorted_tuples(
        apply(spark, docs, "")
    )


@pytest.mark.parametrize("apply", STAGES, ids=NAMES)
def test_empty_table(spark, apply):
    assert apply(spark, documents(spark, []), "").collect() == []
