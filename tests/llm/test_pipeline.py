"""Test that every corpus pipeline stage is applied, on both typical and edge-case rows."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortsmith.llm.documents import settle
from cohortsmith.llm.jobs import PACKING_TOKENIZER
from tests.llm import plain
from tests.llm.corpora import read_texts_by_id
from tests.support import collect_as_dict, read_pandas, to_pandas
from tests.test_lost_executors import losing_shuffle_output


def test_each_stage_consumes_previous_stage_output(
    spark, small_dir, tokenizer_dir, monkeypatch
):
    def capture_stage_output(docs):
        stage_outputs.append(settle(docs))
        return stage_outputs[-1]

    stage_outputs = []
    monkeypatch.setattr(corpus_pipeline, "settle", capture_stage_output)
    with losing_shuffle_output(spark):
        pieces_pdf = to_pandas(corpus_pipeline.run(spark, small_dir))
    filtered, deduped, decontaminated, redacted = (
        collect_as_dict(docs, "doc_id", "text") for docs in stage_outputs[:4]
    )
    assert {tuple(docs.columns) for docs in stage_outputs[:4]} == {
        (*read_pandas(small_dir, "documents"),)
    }

    labels_pdf = read_pandas(small_dir, "labels")
    assert (labels_pdf.doc_id.isin(filtered) == labels_pdf.quality).mean() > 0.95
    assert (
        set(deduped)
        == {root for root, _ in plain.classes(filtered).values()}
        != set(filtered)
    )
    contaminated_ids = {
        doc_id
        for doc_id, _ in plain.find_contamination(
            deduped, read_texts_by_id(small_dir, "benchmark")
        )
    }
    assert (
        contaminated_ids
        and set(redacted) == set(decontaminated) == set(deduped) - contaminated_ids
    )
    assert any(map(plain.base_spans, decontaminated.values()))
    assert not any(map(plain.base_spans, redacted.values()))
    assert all(
        redacted[i] == text
        for i, text in decontaminated.items()
        if not any(map(str.isdigit, text))
    )
    assert stage_outputs[3].where("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    expected_lengths = {
        doc_id: len(tokenizer.encode(text)) + 1 for doc_id, text in redacted.items()
    }
    assert dict(pieces_pdf.groupby("doc_id").length.sum()) == expected_lengths


@pytest.mark.parametrize("tables", ["odd_docs", "no_docs"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, small_dir, request, tables, name, stage
):
    docs = request.getfixturevalue(tables)
    input_ids = [row.doc_id for row in docs.collect()]
    result_df = stage(spark, docs, small_dir)
    output_ids = [row.doc_id for row in result_df.collect()]
    assert name == "packing" or result_df.dtypes == docs.dtypes
    if name == "near_duplicates":
        assert sorted(output_ids) == sorted(
            set(input_ids) - {None, 1, 2, 7, 10, 2**63 - 1}
        )
    else:
        assert (
            set(output_ids) <= set(input_ids)
            if name == "quality"
            else set(output_ids) == set(input_ids)
        )


def test_quality_stage_trains_on_labels_from_input_directory(spark, labelled_dir):
    docs = spark.read.parquet(f"{labelled_dir}/documents.parquet")
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs, labelled_dir)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 240, 2))
