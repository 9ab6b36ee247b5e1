"""Predefined jobs over the ``documents``, ``labels``, ``benchmark`` and ``conversations`` tables.

The jobs report results for every document and return checksums instead of texts and token ids.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from cohortsmith.llm.conversations import FAULT_TYPES, ConversationRepair
from cohortsmith.llm.decontamination import mark_leaks
from cohortsmith.llm.documents import settle, sanitize_text
from cohortsmith.llm.jaccard import JaccardJoin
from cohortsmith.llm.line_rules import DEFAULT_RULES, apply_line_rules
from cohortsmith.llm.packing import pack
from cohortsmith.llm.periodic import longest_run, periodic_runs
from cohortsmith.llm.pii import PII_TYPES, PiiDetector
from cohortsmith.llm.pii_rules import BASE_PATTERNS
from cohortsmith.llm.quality import KEEP_THRESHOLD, QualityClassifier
from cohortsmith.llm.sharding import assign_shards
from cohortsmith.llm.substrings import RepeatGraph
from cohortsmith.llm.token_counts import count_tokens, read_vocabulary
from cohortsmith.llm.tokenizing import token_pieces
from cohortsmith.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityClassifier,
    calibrate,
    flag_toxic,
)
from cohortsmith.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# Hold out a third of the documents from training so classifiers can be evaluated on them.
_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 3 = 1"
_DIGEST_BATCH_SIZE = 10_000


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).classes()


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each chunk's position."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path)
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    scored = train_quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, KEEP_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating 13-word passages seen in earlier ones."""
    deduplicated = RepeatGraph.of(
        read_table(spark, data_dir, "documents")
    ).deduplicated()
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, classified at 0.7 and at a per-language threshold."""
    docs = read_table(spark, data_dir, "documents")
    labels = _load_labels(spark, data_dir, "toxic")
    classifier = ToxicityClassifier.fit(docs, labels)
    scored = settle(classifier.score(docs).select("doc_id", "lang", "score"))
    flagged = flag_toxic(scored, calibrate(scored, labels))
    return _select_predictions(flagged, DEFAULT_THRESHOLD, "threshold", "flagged")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for the base PII types."""

    def filter_spans(pii_type: str) -> Column:
        return expr(f"filter(spans, s -> s.kind = '{pii_type}')")

    def serialize_spans(pii_types: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, pii_types))
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = PiiDetector.fit(docs).find(docs)
    return detections.select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PATTERNS
        ),
        sha2(serialize_spans(tuple(BASE_PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(PII_TYPES).alias("spans"),
        size(detections["spans"]).cast("long").alias("n_spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_leaks(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle.

    The ``law`` value ``rows`` means that shards are balanced by row count. Rows are reassigned
    when the shard count changes, so ``grown_shard`` is always null.
    """
    text_bytes = sanitize_text().cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, shards).selectExpr(
        *doc_metadata.columns, "shard", "slot", "int(NULL) AS grown_shard", "row_number"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over a public vocabulary."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, lines removed per rule, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_line_exprs = (
        f"removed_lines['{rule}'] AS {rule}_lines" for rule in DEFAULT_RULES
    )
    return apply_line_rules(docs).selectExpr(
        "* EXCEPT (text, removed_lines, cleaned_text)",
        *removed_line_exprs,
        "sha2(cleaned_text, 256) AS cleaned_sha256",
    )


def repeating_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_run_digests` on the documents in ``data_dir``."""
    return compute_run_digests(read_table(spark, data_dir, "documents"))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_repair_digests` on the conversations in ``data_dir``."""
    turns = read_table(spark, data_dir, "conversations")
    return compute_repair_digests(turns, turns.select("conv_id"))


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count and longest run, with checksums of the results."""
    run_line_expr = "concat(run.start, ',', run.length, ',', run.period, '\\n')"
    return longest_run(periodic_runs(docs.select("doc_id", "text"))).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join(transform(runs, run -> {run_line_expr}), ''), 256) AS runs_sha256",
        "sha2(collapsed_text, 256) AS collapsed_sha256",
    )


def compute_repair_digests(turns: DataFrame, expected_ids: DataFrame) -> DataFrame:
    """Return the faults, edits and repaired transcript checksum for each ``conv_id`` in ``expected_ids``.

    Conversations without turns are reported with no faults and no edits.
    """
    repair = ConversationRepair.of(turns)
    report = expected_ids.distinct().join(repair.report(), "conv_id", "left")
    defaults = dict.fromkeys(["gaps", *FAULT_TYPES, "illegal", "cost"], 0)
    defaults |= {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    digests = _hash_transcripts(repair.transcripts())
    return report.join(digests, "conv_id", "left").fillna(defaults)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, with ``n_chars`` as the only metadata.

    Language and source are excluded so the model cannot learn to reject an entire language or source.
    """
    docs = read_table(spark, data_dir, "documents")
    return QualityClassifier.fit(
        docs, _load_labels(spark, data_dir, "quality"), ["n_chars"]
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _hash_transcripts(parts: DataFrame) -> DataFrame:
    """Compute each transcript's SHA-256. Multi-part transcripts are streamed, never concatenated."""

    def hash_parts(conv_rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256()
        for _, part in conv_rows:
            hasher.update(part)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (conv_id, hash_parts(conv_rows))
            for conv_id, conv_rows in groupby(rows, itemgetter(0))
        )
        for digest_batch in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.record_batch(
                list(map(list, zip(*digest_batch))), ["conv_id", "repaired_sha256"]
            )

    multi_part = (
        parts.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    encoded_parts = multi_part.selectExpr("bigint(conv_id)", "binary(text)")
    single_part_digests = parts.filter("n_parts = 1").selectExpr(
        "bigint(conv_id)", "sha2(text, 256)"
    )
    return encoded_parts.mapInArrow(
        hash_partition, "conv_id long, repaired_sha256 string"
    ).union(single_part_digests)


def _load_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    return labels.selectExpr("doc_id", f"{label_column} AS label")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        expr(_HOLDOUT_CONDITION).alias("held_out"),
        "score",
        predicted,
        *extra_columns,
    )
