"""Clean documents line by line, and reject those that lose too much text or are too repetitive.

Menus, banners and notices appear on their own lines, so a document-level filter would either keep
them or drop the prose along with them (Raffel et al., 2020; Penedo et al., 2023). This module
filters lines first, then uses the result to decide whether to keep the document.
Rows are processed within their partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from cohortsmith.functions.sql import quote_identifier
from cohortsmith.llm.documents import (
    prepare_for_python_workers,
    sanitize_text,
    pack_row_struct,
)
from cohortsmith.llm.words import (
    TokenizedTexts,
    get_list_offsets,
    split_words,
    lengths_to_offsets,
    batch_slices_by_bytes,
)

REPEAT_WINDOW = 3

# Character classes for symbols, sentence-ending punctuation, and the quotes or brackets after it.
_SYMBOLS = "#*$%&|<>"
_TERMINAL_PUNCTUATION = ".!?:…。！？؟।"
_CLOSING_PUNCTUATION = "\"')\\]»”’」"
# Standalone separators between menu or breadcrumb entries.
_MENU_SEPARATORS = "|>»›·•/"
# Patterns for lines that consist only of a button or link label.
_NAVIGATION_LINES = (
    "back to top",
    "home",
    "(log|sign) ?(in|out|up)",
    "(main )?menu",
    "(next|previous)( page| post| article)?",
    r"page \d+( of \d+)?",
    "(read|see|show|load) more",
    r"share( this| on \w+)?",
    "skip to (main )?content",
    r"\d+ (comments?|likes?|shares?|views?)",
)
# Phrases found in legal notices and web page boilerplate.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    r"(copyright|©) (\(c\) |© )?\d{4}",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of (use|service)",
    "(uses?|use of) cookies",
)
# Lines with at least this many words are paragraphs, too long to drop over an ending or one phrase.
_PARAGRAPH_WORDS = 30

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT_FIELDS = dict.fromkeys(_COUNT_FIELDS, "long") | {
    "base_failed": "boolean",
    "kept": "boolean",
    "lost_chars": "long",
    "removed_lines": "map<string, long>",
    "cleaned_text": "string",
}


@dataclass(frozen=True)
class LineBatch:
    """A batch of lines passed to a rule. Each attribute has one entry per line."""

    text: pa.Array
    words: TokenizedTexts
    is_repeat: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        """The number of words in each line."""
        return self.words.counts

    def match(self, pattern: str) -> np.ndarray:
        """Return whether each line contains a match for the regular expression."""
        return pc.match_substring_regex(self.text, pattern).to_numpy(
            zero_copy_only=False
        )

    def count_in_words(self, pattern: str) -> np.ndarray:
        """Count regular expression matches per line, matching against each word separately."""
        vocabulary = self.words.vocabulary
        has_match = pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        counts = np.zeros(len(vocabulary), np.int32)
        counts[has_match] = pc.count_substring_regex(
            vocabulary.filter(has_match), pattern
        )
        return self.total(counts)

    def total(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum values over each line's words, given one value per vocabulary entry."""
        return np.diff(
            lengths_to_offsets(vocabulary_values[self.words.codes])[self.words.bounds]
        )


# A rule returns a boolean mask of the lines that fail it.
LineRule = Callable[[LineBatch], np.ndarray]


def is_navigation(lines: LineBatch) -> np.ndarray:
    """Flag button or link labels, and menus of at least three short, delimited entries."""
    n_separators = lines.count_in_words(f"^[{_MENU_SEPARATORS}]$")
    is_menu = (n_separators >= 2) & (lines.n_words <= 4 * n_separators + 3)
    return is_menu | lines.match(
        rf"(?i)^[^\pL\pN]*({'|'.join(_NAVIGATION_LINES)})[^\pL\pN]*$"
    )


def is_boilerplate(lines: LineBatch) -> np.ndarray:
    """Flag notices shorter than a paragraph, and duplicates of an earlier line in the document."""
    is_notice = lines.match(f"(?i){'|'.join(_BOILERPLATE_PHRASES)}")
    return lines.is_repeat | (is_notice & (lines.n_words < _PARAGRAPH_WORDS))


def is_badly_punctuated(lines: LineBatch) -> np.ndarray:
    """Flag lines with no sentence ending, or with too many symbols and runs of ``!`` or ``?``.

    Too many means more than one, and more than half the word count. A line shorter than a
    paragraph must have its terminal punctuation at the end.
    """
    is_terminated = lines.match(
        rf"[{_TERMINAL_PUNCTUATION}][{_CLOSING_PUNCTUATION}]*\s*$"
    )
    has_sentences = lines.match(
        rf"[{_TERMINAL_PUNCTUATION}][{_CLOSING_PUNCTUATION}]*\s"
    ) & (lines.n_words >= _PARAGRAPH_WORDS)
    noise_count = lines.count_in_words(f"[{_SYMBOLS}]|[!?]{{2,}}")
    return ~(is_terminated | has_sentences) | (
        (noise_count > 1) & (2 * noise_count > lines.n_words)
    )


DEFAULT_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class CleaningRules:
    """Line-level ``rules`` and document-level thresholds.

    A document fails the base check if, before cleaning, it has fewer than ``min_words`` words or
    more than ``max_repeat_pct`` percent of them are in repeated n-grams. It is also rejected if the
    removed lines contain more than ``max_lost_pct`` percent of its word characters.
    """

    rules: Mapping[str, LineRule] = field(default_factory=DEFAULT_RULES.copy)
    min_words: int = 50
    max_repeat_pct: int = 50
    max_lost_pct: int = 40


def apply_line_rules(
    docs: DataFrame, settings: CleaningRules = CleaningRules()
) -> DataFrame:
    """Add text statistics, ``cleaned_text`` and a ``kept`` flag to each row.

    The statistics on the original text are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words``
    (words in trigrams that occur more than once). ``base_failed`` is derived from these.
    ``removed_lines`` counts removed lines by the first rule they failed, and ``lost_chars`` counts
    the code points in their words. Lines are split on line feeds; blank lines are never removed.

    Rows are evaluated independently, including duplicates and rows without an id. Input columns are
    preserved unless an added column has the same name. A null or empty text gets zero counts and is
    not kept. A loss exactly at the threshold is accepted. Very long texts are processed whole,
    using about twenty times their size in memory. Empty input produces empty output.
    """
    row = pack_row_struct(docs, *_VERDICT_FIELDS).alias("row")
    verdict = _build_verdict_column(settings).alias("verdict")
    return (
        prepare_for_python_workers(docs)
        .select(row, verdict)
        .select("row.*", "verdict.*")
    )


def clean_lines(
    docs: DataFrame,
    settings: CleaningRules = CleaningRules(),
    length_column: str = "n_chars",
) -> DataFrame:
    """Return the rows :func:`apply_line_rules` keeps, with their original columns and cleaned text.

    If ``length_column`` exists, it is updated to the length of the cleaned text in code points.
    """
    evaluated_df = apply_line_rules(
        docs.select("text", pack_row_struct(docs).alias("original")), settings
    )
    cleaned_row = col("original").withField("text", col("cleaned_text"))
    if length_column in docs.columns:
        cleaned_length = length("cleaned_text").cast(
            docs.schema[length_column].dataType
        )
        cleaned_row = cleaned_row.withField(
            quote_identifier(length_column), cleaned_length
        )
    return evaluated_df.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def _build_verdict_column(settings: CleaningRules) -> Column:
    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _VERDICT_FIELDS.items())
    )
    def line_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in batch_slices_by_bytes(texts):
                yield _apply_line_rules(texts[batch_slice], settings).to_struct_array()

    # Mark the UDF nondeterministic so filter pushdown does not duplicate it and evaluate it twice.
    return line_rules.asNondeterministic()(sanitize_text())


def _apply_line_rules(texts: pa.Array, settings: CleaningRules) -> pa.RecordBatch:
    line_lists = pc.split_pattern(texts, "\n")
    offsets = get_list_offsets(line_lists)
    flat_lines = line_lists.flatten()
    words = split_words(flat_lines)
    lines = LineBatch(
        flat_lines, words, _is_duplicate_line(flat_lines, offsets) & (words.counts > 0)
    )

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(line_values)[offsets])

    keep_mask = np.ones(len(flat_lines), bool)
    removed_counts = []
    for rule in settings.rules.values():
        fail_mask = keep_mask & (lines.n_words > 0) & rule(lines)
        removed_counts.append(sum_per_text(fail_mask))
        keep_mask &= ~fail_mask
    kept_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], flat_lines.filter(keep_mask)
    )

    line_chars = lines.total(pc.utf8_length(words.vocabulary).to_numpy())
    n_words = sum_per_text(lines.n_words)
    word_chars = sum_per_text(line_chars)
    lost_chars = sum_per_text(line_chars * ~keep_mask)
    n_repeat_words = _count_repeated_words(words._replace(bounds=words.bounds[offsets]))
    base_failed = (n_words < settings.min_words) | (
        100 * n_repeat_words > settings.max_repeat_pct * n_words
    )
    n_symbols = sum_per_text(lines.count_in_words(f"[{_SYMBOLS}]"))
    n_dup_lines = sum_per_text(lines.is_repeat)
    return pa.record_batch(
        dict(
            zip(
                _COUNT_FIELDS,
                [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words],
            )
        )
        | {
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * lost_chars <= settings.max_lost_pct * word_chars),
            "lost_chars": lost_chars,
            "removed_lines": _to_map_array(
                list(settings.rules), removed_counts, len(texts)
            ),
            "cleaned_text": pc.binary_join(
                kept_lines, pa.scalar("\n", flat_lines.type)
            ),
        }
    )


def _is_duplicate_line(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return whether each line duplicates an earlier line of the same text."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text.

    N-grams are dictionary-encoded one word at a time rather than hashed, so there are no collisions.
    """
    text_indices = words.owners
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.bounds[1:][text_indices]
    )
    ngram_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = pa.array(ngram_ids << 32 | words.codes[starts + offset])
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return np.diff(lengths_to_offsets(is_covered)[words.bounds])


def _to_map_array(
    keys: Sequence[str], columns: Sequence[np.ndarray], n_rows: int
) -> pa.Array:
    values = np.array(columns, np.int64).T.ravel()
    map_keys = pa.array(list(keys) * n_rows, pa.string())
    return pa.MapArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * len(keys), map_keys, values
    )
