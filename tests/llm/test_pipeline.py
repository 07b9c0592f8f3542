"""Tests for the corpus pipeline on a mix of sample and synthetic documents."""

from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from skysieve.llm.frames import saved
from skysieve.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    read_sample_rows,
    table,
    collect_row_counts,
)


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_row_counts(df, "doc_id")}


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, sample_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    high_quality_ids, low_quality_ids = (
        {i for i, label in quality_by_id.items() if label == target}
        for target in (1, 0)
    )
    sample_rows = read_sample_rows(sample_dir, "documents")
    long_doc = next(
        row
        for row in sample_rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3_000
    )
    text = long_doc["text"]
    synthetic_rows = [(-1, None), (-2, "123 456"), (-3, text.replace(" ", "### "))]
    synthetic_rows += [
        (10**6, text),
        (10**6 + 1, text + " The end."),
        tuple(long_doc.values()),
    ]
    docs_df = table(
        spark,
        [*(row.values() for row in sample_rows), *synthetic_rows],
        SCHEMAS["documents"],
    )
    docs_df = add_conflicting_columns(
        docs_df, "score ambiguous predicted document length"
    )

    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = saved(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(collect_doc_ids(docs_df) - collect_doc_ids(filtered_df))
        docs_df = filtered_df
    assert (
        {-1, -2} <= dropped_ids[0]
        and -3 in dropped_ids[1]
        and {10**6, 10**6 + 1} <= dropped_ids[2]
    )
    assert len(high_quality_ids & (dropped_ids[0] | dropped_ids[1])) <= 0.01 * len(
        high_quality_ids
    )
    assert len(low_quality_ids & dropped_ids[1]) >= 0.95 * len(low_quality_ids)
    assert (
        docs_df.count()
        == len(collect_doc_ids(docs_df))
        == docs_df.select("text").distinct().count()
        > 700
    )
    assert collect_doc_ids(
        corpus_pipeline.pack(spark, docs_df, sample_dir)
    ) == collect_doc_ids(docs_df)


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_documents_without_languages_or_labels_are_still_packed(spark, tmp_path):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, [(5, None, None)], SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected_ids = {
        EDGE_CASE_TEXTS.index(text)
        for text in EDGE_CASE_TEXTS
        if any(map(str.isalpha, text or ""))
    }
    assert collect_doc_ids(corpus_pipeline.run(spark, str(tmp_path))) == expected_ids


def test_task_retries_do_not_lose_or_duplicate_rows(spark, small_dir):
    @F.udf("long", useArrow=False)
    def fail_on_first_attempt(doc_id):
        if doc_id % 40 == 39 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return doc_id

    docs_df = read_table(spark, small_dir, "documents")
    baseline_counts, retried_counts = (
        collect_row_counts(corpus_pipeline.pack(spark, df, small_dir))
        for df in (
            docs_df,
            docs_df.withColumn("doc_id", fail_on_first_attempt("doc_id")),
        )
    )
    assert retried_counts == baseline_counts
