"""Unvectorized reference implementations of the models used by the corpus operators."""

import math
import string
from collections import Counter

import numpy as np
import regex
import xxhash

from cohortsmith.llm.pii_rules import (
    CANDIDATE_PATTERN,
    SHAPE_FEATURES,
    WEAK_SUPERVISION_RULES,
)
from tests.llm import plain


def normalize_words(text):
    return [
        w.lower().replace("ß", "ss").strip(string.punctuation)
        for w in plain.words(text)
    ]


def hash_word(word):
    return xxhash.xxh3_64_intdigest(word.encode())


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def score_toxicity(weights, text):
    def embed_word(word):
        hashes = [
            hash_word(word),
            hash_word(word) >> 32,
            hash_word(word[:5]),
            hash_word(word[:7]),
        ]
        return sum(table[h % 2**32 % len(table)] for table, h in zip(tables, hashes))

    tables = np.split(weights["embeddings"], 4)
    padding = 0 * weights["embeddings"][0]
    sequence = [
        padding,
        padding,
        *map(embed_word, normalize_words(text)),
        padding,
        padding,
    ]
    log_odds = weights["bias"][0]
    for kernel, offset, output_weight in zip(
        weights["filters"], weights["offsets"], weights["output"]
    ):
        max_activation = max(
            kernel @ np.concatenate(window) for window in plain.ngrams(sequence, 3)
        )
        log_odds += output_weight * max(max_activation + offset, 0)
    return sigmoid(log_odds)


def quality(weights, text, metadata):
    words = normalize_words(text)
    text_bytes = text.encode()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_bytes = max(len(text_bytes), 1)
    char_classes = [string.ascii_uppercase, string.digits, ".", ",", "!?", "\n", " "]
    char_classes.append(set(string.punctuation) - set(".,!?"))
    class_counts = [
        sum(chr(byte) in chars for byte in text_bytes) for chars in char_classes
    ]
    dense_features = [
        math.log(n_words),
        math.log(n_bytes / n_words),
        len(word_counts) / n_words,
        (len(set(plain.ngrams(words, 2))) + bool(words)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        *(
            math.sqrt(n / n_bytes)
            for n in [*class_counts, len(text_bytes) - sum(class_counts)]
        ),
        *map(math.asinh, metadata),
    ]
    standardized = np.clip(
        (dense_features - weights["mean"]) / weights["spread"], -6, 6
    )
    terms = list((weights["dense"] * standardized).T)
    for word, count in word_counts.items():
        bucket = (hash_word(word) >> 32) % weights["words"].shape[1]
        terms.append(
            weights["words"][:, bucket].astype(float) * math.sqrt(count / n_words)
        )
    linear = np.array(terms)[:, 0]
    factors = np.array(terms)[:, 1:]
    return sigmoid(
        weights["bias"][0] + linear.sum() + np.triu(factors @ factors.T, 1).sum()
    )


def find_pii_spans(weights, text):
    """Return ``(start, end, kind)`` for base spans and high-confidence candidates that overlap none of them."""

    def apply_rules(rules):
        matches = (
            regex.search(r.pattern.replace(r"\z", r"\Z"), context[r.reads])
            for r in rules
        )
        return [rule.vote * bool(match) for rule, match in zip(rules, matches)]

    base_spans, predicted_spans, end = (
        [(start, end, kind) for kind, start, end in plain.base_spans(text)],
        [],
        0,
    )
    for match in regex.finditer(CANDIDATE_PATTERN, text):
        context = {"value": match[0], "before": text[end : match.start()][-32:]}
        pii_kind = next(
            name
            for name, spec in WEAK_SUPERVISION_RULES.items()
            if regex.fullmatch(spec.proposal, match[0])
        )
        votes, (start, end) = (
            apply_rules(WEAK_SUPERVISION_RULES[pii_kind].labelers),
            match.span(),
        )
        probability = sigmoid(
            np.dot(
                [*votes, not any(votes), 1, *apply_rules(SHAPE_FEATURES)],
                weights[pii_kind],
            )
        )
        if probability >= 0.8 and all(
            base_end <= start or end <= base_start
            for base_start, base_end, _ in base_spans
        ):
            predicted_spans.append((start, end, pii_kind))
    return sorted(base_spans + predicted_spans)


def feistel_permute(index, size, seed):
    """Permute an index within ``range(size)`` using an eight-round Feistel network with cycle walking."""
    half_bits = next(bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, 2**half_bits)
        for round_index in range(8):
            mixed = (right + hash_word(f"{seed}:{round_index}")) % 2**64
            mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB % 2**64
            left, right = right, left ^ mixed >> (64 - half_bits)
        if (index := left * 2**half_bits + right) < size:
            return index
