"""Find and mask personal data by weak supervision (Ratner et al., 2016), with built-in functions.

E-mail addresses, IP addresses, card numbers and international phone numbers are settled by a
pattern and a check. Further spans are proposed generously, and regex, gazetteer and context
labelers vote on them. One pass counts the patterns of votes in the whole corpus, from which
expectation-maximisation estimates each labeler's reliability and a classifier is trained. That
classifier is again an expression, so finding and masking shuffle nothing.
"""

from __future__ import annotations

import math
from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from cohortsmith.functions.sql import literal_array
from cohortsmith.llm.arrays import let, with_columns_evaluated_once, scan
from cohortsmith.llm.documents import sanitize_text, pack_row_struct
from cohortsmith.llm.label_model import estimate_accuracies, fit_classifier
from cohortsmith.llm.pii_rules import (
    BASE_PATTERNS,
    CANDIDATE_PATTERN,
    SHAPE_FEATURES,
    WEAK_SUPERVISION_RULES,
    LabelingFunction,
)
from cohortsmith.session import repartition_small_input

PII_TYPES = (*BASE_PATTERNS, *WEAK_SUPERVISION_RULES)
CONFIDENCE_THRESHOLD = 0.8

_CONTEXT_CHARACTERS = 32
_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"


@dataclass(frozen=True)
class PiiDetector:
    """By kind, the estimated accuracy of each labeler and the weights of the span classifier."""

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, docs: DataFrame) -> PiiDetector:
        """Learn from all texts, without labels. Without any spans, all labelers count alike."""
        proposed = _add_candidate_spans(
            repartition_small_input(docs.select(sanitize_text().alias("text")))
        )
        spans = proposed.select(inline("proposals"))
        patterns = sorted(spans.groupBy("kind", "features").count().collect())
        accuracies, weights = {}, {}
        for name, kind in WEAK_SUPERVISION_RULES.items():
            own = [(features, count) for of, features, count in patterns if of == name]
            width = len(kind.labelers) + len(SHAPE_FEATURES) + 2
            features = np.array([row for row, _ in own], float).reshape(-1, width)
            counts = np.array([count for _, count in own], float)
            estimated = estimate_accuracies(features[:, : len(kind.labelers)], counts)
            accuracies[name] = {
                rule.name: float(a) for rule, a in zip(kind.labelers, estimated)
            }
            weights[name] = fit_classifier(features, counts, estimated).tolist()
        return cls(accuracies, weights)

    def find(
        self, docs: DataFrame, confidence: float = CONFIDENCE_THRESHOLD
    ) -> DataFrame:
        """Add ``spans``: an array of ``(start, end, kind)`` in code points, in that order.

        Spans of the base kinds always stay, and may overlap if their kinds differ. A proposed span
        is added if its probability reaches ``confidence`` and it overlaps none of them. Every row
        is read on its own, whatever its id, and keeps its columns. A null or empty text has no
        spans. A very long text is searched whole, in linear time. An empty table stays empty.
        """
        return self._found(docs, pack_row_struct(docs, "spans"), confidence).select(
            "row.*", "spans"
        )

    def redact(
        self, docs: DataFrame, confidence: float = CONFIDENCE_THRESHOLD
    ) -> DataFrame:
        """The same rows and columns, with each span of ``text`` replaced by a tag like ``[EMAIL]``.

        Overlapping spans become one tag, and a column ``n_chars`` gets the new length. A row
        without spans, also one with a null text, is unchanged.
        """
        found = self._found(docs, pack_row_struct(docs), confidence)
        has_spans = size("spans") > 0
        masked = with_columns_evaluated_once(
            found, masked=when(has_spans, _mask_spans(col("text"), col("spans")))
        )
        changed = col("row").withField("text", col("masked"))
        if length_type := dict(docs.dtypes).get("n_chars"):
            changed = changed.withField("n_chars", length("masked").cast(length_type))
        rows = masked.select(
            when(has_spans, changed).otherwise(col("row")).alias("row")
        )
        return rows.select("row.*")

    def _found(self, docs: DataFrame, row: Column, confidence: float) -> DataFrame:
        def is_likely(span: Column) -> Column:
            weights = _dispatch_by_kind(
                span, lambda name: literal_array(self.weights[name], "double")
            )
            terms = zip_with(
                span["features"], weights, lambda feature, weight: feature * weight
            )
            log_odds = aggregate(terms, lit(0.0), lambda total, term: total + term)
            return log_odds >= math.log(confidence / (1 - confidence))

        rows = _add_candidate_spans(
            repartition_small_input(docs).select(
                row.alias("row"), sanitize_text().alias("text")
            )
        )
        rows = with_columns_evaluated_once(
            rows,
            **{kind: _find_base_spans(col("text"), kind) for kind in BASE_PATTERNS},
        )
        likely = transform(
            F.filter("proposals", is_likely), lambda s: _build_span(s, s["kind"])
        )
        rows = with_columns_evaluated_once(
            rows, ordered=sort_array(concat(*BASE_PATTERNS, likely))
        )
        return with_columns_evaluated_once(
            rows, spans=_drop_overlapping_candidates(col("ordered"))
        )


def _find_regex_matches(text: Column, pattern: str, mark: str | None = None) -> Column:
    """The leftmost non-overlapping matches, each with its place and the text just ``before`` it.

    A text without the character ``mark``, which every match holds, is not searched.
    """

    def place(values: Column, gaps: Column) -> Column:
        def described(ends: Column, value: Column, i: Column) -> Column:
            return struct(
                (ends[i + 1] - length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
            )

        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return let(
            scan(steps, lit(0), add),
            lambda ends: transform(values, lambda value, i: described(ends, value, i)),
        )

    def place_all(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda gaps: place(values, gaps))

    searched = when(text.contains(mark), text).otherwise("") if mark else text
    return let(regexp_extract_all(searched, lit(pattern), 0), place_all)


def _find_base_spans(text: Column, kind: str) -> Column:
    def passes(match: Column) -> Column:
        digits = regexp_replace(match["value"], "[^0-9]", "")
        if kind == "card":
            return length(digits).between(16, 19) & call_function("luhn_check", digits)
        if kind == "phone":
            return length(digits).between(8, 15)
        if kind == "ip":
            return match["value"].rlike(
                rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
            )
        return lit(True)

    matches = _find_regex_matches(
        text, BASE_PATTERNS[kind], {"email": "@", "phone": "+"}.get(kind)
    )
    return transform(
        F.filter(matches, passes), lambda match: _build_span(match, lit(kind))
    )


def _add_candidate_spans(rows: DataFrame) -> DataFrame:
    """Add ``proposals``: the proposed spans of ``text`` with their ``kind`` and ``features``."""

    def with_kind(match: Column) -> Column:
        fitting = (
            when(match["value"].rlike(f"^(?:{kind.proposal})$"), name)
            for name, kind in WEAK_SUPERVISION_RULES.items()
        )
        return match.withField("kind", coalesce(*fitting))

    def with_features(span: Column) -> Column:
        def votes(labelers: tuple[LabelingFunction, ...]) -> Column:
            fired = (
                span[rule.reads].rlike(rule.pattern).cast("int") for rule in labelers
            )
            return array(*(flag * rule.vote for flag, rule in zip(fired, labelers)))

        def features(cast: Column) -> Column:
            unvoted = forall(cast, lambda vote: vote == 0).cast("int")
            return concat(cast, array(unvoted, lit(1)), votes(SHAPE_FEATURES))

        cast = _dispatch_by_kind(
            span, lambda name: votes(WEAK_SUPERVISION_RULES[name].labelers)
        )
        return span.withField("features", let(cast, features))

    matched = with_columns_evaluated_once(
        rows, matches=_find_regex_matches(col("text"), CANDIDATE_PATTERN)
    )
    return with_columns_evaluated_once(
        matched, proposals=transform(transform("matches", with_kind), with_features)
    )


def _dispatch_by_kind(span: Column, value: Callable[[str], Column]) -> Column:
    return coalesce(
        *(when(span["kind"] == name, value(name)) for name in WEAK_SUPERVISION_RULES)
    )


def _build_span(match: Column, kind: Column) -> Column:
    return struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def _running_max_ends(spans: Column) -> Column:
    """For each of the ordered spans, and after the last, the furthest end of those before."""
    return scan(spans["end"], lit(0), greatest)


def _drop_overlapping_candidates(spans: Column) -> Column:
    def stays(reaches: Column, span: Column, i: Column) -> Column:
        next_start = coalesce(get(spans, i + 1)["start"], span["end"])
        is_clear = (reaches[i] <= span["start"]) & (span["end"] <= next_start)
        return span["kind"].isin(*BASE_PATTERNS) | is_clear

    return let(
        _running_max_ends(spans),
        lambda ends: F.filter(spans, lambda span, i: stays(ends, span, i)),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Cut the text as UTF-32, where finding a code point does not take a walk from the start."""

    def assembled(wide: Column, reaches: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            cut = substring(wide, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(BOM_UTF32_BE), cut), "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            kept = between(reaches[i], span["start"])
            return when(reaches[i] <= span["start"], concat(kept, tag))

        rest = between(element_at(reaches, -1), length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    return let(
        encode(text, "UTF-32"),
        lambda wide: let(
            _running_max_ends(spans), lambda reaches: assembled(wide, reaches)
        ),
    )
