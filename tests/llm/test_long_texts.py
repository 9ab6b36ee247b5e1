"""Test that every operator processes a 6 MB document without truncating it."""

import pytest
from pyspark.sql.functions import array, col, explode, lit
from tokenizers import Tokenizer

from cohortsmith import llm
from tests.llm import plain
from tests.llm.corpora import generate_text, table
from tests.support import collect_as_dict, frame

BODY_WORD_COUNT = 900_000
PASSAGE = generate_text("passage", 40)
# The email address and the toxic word are fictional test data.
ENDING = f"{PASSAGE} jo@example.org blorg {'so on ' * 5}."


@pytest.fixture(scope="module")
def text():
    return f"{generate_text('body', BODY_WORD_COUNT)}.\n{ENDING}"


@pytest.fixture(scope="module")
def docs(spark, text):
    return table(spark, [(0, None), (1, ENDING), (2, text)])


def get_long_doc_value(df, column):
    return df.filter("doc_id = 2").select(column).first()[0]


def test_near_duplicates(spark, text):
    rows = [
        (1, text),
        (2, text[: len(text) * 81 // 100]),
        (3, text[len(text) * 21 // 100 :]),
    ]
    classes_df = llm.JaccardJoin.of(table(spark, rows)).class_ids()
    assert collect_as_dict(classes_df, "doc_id", "class_id") == {1: 1, 2: 1, 3: 3}


def test_repeated_passages(docs):
    assert get_long_doc_value(
        llm.RepeatGraph.of(docs).deduplicated(), "n_removed"
    ) == len(ENDING.split())


def test_benchmark_contamination(spark, docs):
    leaks_df = llm.find_leaks(
        docs, frame(spark, "item_id INT, text STRING", [(1, PASSAGE)])
    )
    assert get_long_doc_value(leaks_df, "start") == BODY_WORD_COUNT


def test_toxicity_and_quality_classifiers(spark, docs):
    train_df = table(
        spark,
        [(i, f"{generate_text(i, 30)} {'blorg' * (i % 4 == 0)}") for i in range(200)],
    )
    labels_df = train_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS label")
    assert (
        get_long_doc_value(
            llm.ToxicityClassifier.fit(train_df, labels_df).score(docs), "score"
        )
        > 0.7
    )
    assert (
        0
        <= get_long_doc_value(
            llm.QualityClassifier.fit(train_df, labels_df).score(docs), "score"
        )
        <= 1
    )


def test_pii_redaction(docs, no_docs, text):
    redacted = get_long_doc_value(llm.PiiDetector.fit(no_docs).redact(docs), "text")
    assert redacted == text.replace("jo@example.org", "[EMAIL]")


def test_fingerprints(docs):
    positions_col = llm.shared_positions(col("own"), llm.winnow(lit(PASSAGE)))
    positions = get_long_doc_value(
        docs.withColumn("own", explode(array(llm.winnow("text")))), positions_col
    )
    assert max(left for left, _ in positions) >= BODY_WORD_COUNT


def test_token_counts(docs, text):
    counts_df = llm.count_tokens(docs, {"▁": -1.0, "ka": -2.0})
    assert get_long_doc_value(counts_df, "n_pre_tokens") == text.count(" ") + 1


def test_packing_and_sharding(docs, text, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    pieces_df = llm.pack(llm.token_pieces(llm.assign_shards(docs, 2), path))
    [encoding] = Tokenizer.from_file(path).encode_batch_fast(
        [text], add_special_tokens=False
    )
    id_bytes = b"".join(
        row.ids for row in pieces_df.filter("doc_id = 2").orderBy("piece").collect()
    )
    assert list(memoryview(id_bytes).cast("I")) == [*encoding.ids, 0]


def test_line_rules(docs, text):
    assert (
        get_long_doc_value(llm.apply_line_rules(docs), "n_repeat_words")
        == plain.compute_text_statistics(text)[-1]
    )


def test_periodic_runs(docs):
    assert get_long_doc_value(llm.periodic_runs(docs), "runs")[-1] == (
        BODY_WORD_COUNT + 42,
        10,
        2,
    )
