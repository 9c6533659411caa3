"""End-to-end tests for the stages of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from offercast.llm import queries
from offercast.operators.small_tables import constant_table
from offercast.sources.sinks import write_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run the pipeline and return the input documents followed by each stage's output."""
    stage_dfs = [queries.table(spark, sample_dir, "documents")]

    def write_and_capture(df, path):
        stage_dfs.append(write_table(df, path))
        return stage_dfs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "write_table", write_and_capture)
        corpus_pipeline.run(spark, sample_dir)
    return stage_dfs


def test_stages_before_tokenization_preserve_schema_and_row_values(results):
    assert len(results) == 6
    for input_df, output_df in zip(results[:4], results[1:5], strict=True):
        assert output_df.dtypes == input_df.dtypes and set(
            to_sorted_rows(output_df)
        ) <= set(to_sorted_rows(input_df))


@pytest.mark.parametrize(("stage", "is_bad"), [(0, "quality = 0"), (1, "toxic = 1")])
def test_filters_drop_bad_documents_and_keep_clean_ones(
    spark, sample_dir, results, stage, is_bad
):
    labels_df = queries.table(spark, sample_dir, "labels").selectExpr(
        "doc_id", f"{is_bad} AS bad"
    )
    input_counts, output_counts = (
        Counter(row.bad for row in df.join(labels_df, "doc_id").collect())
        for df in results[stage : stage + 2]
    )
    assert (
        output_counts[True] < 0.1 * input_counts[True]
        and output_counts[False] > 0.9 * input_counts[False]
    )


def test_deduplication_keeps_one_document_per_group(results):
    groups = brute_force_near_duplicates(results[2].select("doc_id", "text").collect())
    assert to_sorted_rows(results[3].select("doc_id")) == [
        (doc_id,) for doc_id, *_, is_kept in groups if is_kept
    ]


def test_mixed_corpus_reaches_target_size_and_is_fully_tokenized(results, true_ids):
    deduplicated_rows, mixed_rows = (
        to_sorted_rows(df.select("doc_id", "text")) for df in results[3:5]
    )
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows)
        for rows in (deduplicated_rows, mixed_rows)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    tokenized_df = results[5].select("doc_id", "token_ids", "decodes_to_text")
    assert to_sorted_rows(tokenized_df) == [
        (doc_id, true_ids(text), True) for doc_id, text in mixed_rows
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, generate_text(200, 0), "en", "a", 1),
        (9, generate_text(100_000, 1), "en", "a", 1),
    ]
    rows += [(10, generate_text(200, 2), "en", None, 1)] * 2
    schema = queries.table(spark, small_dir, "documents").schema
    documents_df = constant_table(spark, rows, schema)
    documents_df = with_conflicting_columns(
        documents_df, "kept score size n_tokens decoded"
    )

    result_df = stage(spark, documents_df, small_dir)
    id_counts = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    assert (
        id_counts[None]
        and id_counts[9]
        and (id_counts[10] == 1) == (name == "near_duplicates")
    )
    assert (
        id_counts[0] == id_counts[1] == (name not in ("quality_rules", "source_mixing"))
    )
    assert result_df.columns == documents_df.columns or name == "bpe_encoding"
    assert dict(result_df.dtypes)["decoded"] == "string"
    assert stage(spark, documents_df.limit(0), small_dir).count() == 0
