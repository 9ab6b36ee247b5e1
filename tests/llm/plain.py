"""Naive reference implementations of the corpus operators, used as test oracles."""

import heapq
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, k):
    return [tuple(items[i : i + k]) for i in range(len(items) - k + 1)]


def links(texts, threshold=0.8):
    """Return the Jaccard similarity of every pair of ids at or above the threshold."""
    tokens_by_id = {i: words((text or "").lower()) for i, text in texts.items()}
    shingles = {
        i: {hash(gram) for gram in ngrams(tokens, 5) or [tuple(tokens)]}
        for i, tokens in tokens_by_id.items()
    }
    similarities = {}
    for a, b in combinations(sorted(shingles), 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            similarity := n_shared / (len(shingles[a]) + len(shingles[b]) - n_shared)
        ) >= threshold:
            similarities[a, b] = similarity
    return similarities


def classes(texts, threshold=0.8):
    """Return each id's connected component and degree in the similarity graph."""
    edges = links(texts, threshold)
    component = {i: i for i in texts}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    degree = Counter(node for edge in edges for node in edge)
    return {i: (component[i], degree[i]) for i in texts}


def remove_repeated_passages(texts, k=13):
    """Return each id's word count, removed word count and remaining text."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = ngrams(tokens, k)
        removed = {
            pos + j
            for pos, window in enumerate(windows)
            if window in seen
            for j in range(k)
        }
        results[doc_id] = (
            len(tokens),
            len(removed),
            " ".join(w for pos, w in enumerate(tokens) if pos not in removed),
        )
        seen.update(windows)
    return results


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((capacity if gap is None else gap) - length)
    return len(gaps)


def base_spans(text):
    """Return ``(kind, start, end)`` for each match of a base PII kind, using unoptimised patterns."""

    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn_check(value):
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(d, 10)) for d in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn_check),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def hash_words(text):
    """Return Spark's ``xxhash64`` of each alphanumeric token, as an unsigned integer."""
    normalized_chars = (
        c if unicodedata.category(c)[0] in "LMN" else " " for c in (text or "").lower()
    )
    return [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in "".join(normalized_chars).split()
    ]


def winnow(text, k, window_size):
    """Return ``(position, hash)`` for each winnowing fingerprint, without using a rolling hash."""

    def hash_gram(gram):
        value = 0
        for word_hash in gram:
            value = ((value << 1 | value >> 63) % 2**64) ^ word_hash
        return value - (value >> 63 << 64)

    word_hashes = hash_words(text)
    gram_hashes = list(
        enumerate(
            map(hash_gram, ngrams(word_hashes, k) or [word_hashes][: len(word_hashes)])
        )
    )
    windows = ngrams(gram_hashes, window_size) or [gram_hashes][: len(gram_hashes)]
    return sorted(
        {min(window, key=lambda entry: (entry[1], -entry[0])) for window in windows}
    )


def find_contamination(texts, items, radius_for=lambda length: 64, threshold=0.8):
    """Return the best ``(start, similarity)`` per document and item, by default at any Hamming distance."""

    def simhash(hashes):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
        return 2 * bits.sum(axis=0, dtype=int) > len(hashes)

    def count_shingles(hashes, item):
        return Counter(ngrams(hashes, min(5, len(item))))

    def total_weight(shingle_counts):
        return sum(
            n * weights.get(shingle, idf_weight(1))
            for shingle, n in shingle_counts.items()
        )

    def idf_weight(n_items):
        return round(1000 * math.log(1 + len(distinct_items) / n_items))

    items = {i: hashes for i, text in items.items() if (hashes := hash_words(text))}
    distinct_items = set(map(tuple, items.values()))
    item_frequencies = Counter(
        shingle for item in distinct_items for shingle in count_shingles(item, item)
    )
    weights = {s: idf_weight(n) for s, n in item_frequencies.items()}
    matches = defaultdict(list)
    for doc_id, text in texts.items():
        doc_hashes = hash_words(text)
        doc_ngrams = {gram for k in range(1, 6) for gram in ngrams(doc_hashes, k)}
        for item_id, item in items.items():
            if doc_ngrams.isdisjoint(item_shingles := count_shingles(item, item)):
                continue
            for start, window in enumerate(
                ngrams(doc_hashes, len(item)) or [doc_hashes]
            ):
                window_shingles = count_shingles(window, item)
                if (
                    similarity := total_weight(window_shingles & item_shingles)
                    / max(total_weight(window_shingles), total_weight(item_shingles))
                ) < threshold:
                    continue
                if (simhash(window) != simhash(item)).sum() <= radius_for(len(item)):
                    matches[doc_id, item_id].append((start, similarity))
    return {
        pair: max(candidates, key=lambda match: (match[1], -match[0]))
        for pair, candidates in matches.items()
    }


def compute_text_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := ngrams(tokens, 3))
    repeated_positions = {
        pos + j
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for j in range(3)
    }
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_periodic_runs(items, min_exponent=4, min_length=6):
    """Return ``(start, length, period)`` for each periodic run, by brute force over all periods."""
    codes, periods_by_span = (
        np.unique(np.array(items, object), return_inverse=True)[1],
        {},
    )
    for period in range(len(items) // min_exponent, 0, -1):
        is_equal = np.concatenate([[False], codes[period:] == codes[:-period], [False]])
        start, stop = np.flatnonzero(is_equal[1:] != is_equal[:-1]).reshape(-1, 2).T
        length = stop - start + period
        is_run = length >= max(min_length, min_exponent * period)
        periods_by_span |= dict.fromkeys(
            zip(start[is_run].tolist(), length[is_run].tolist()), period
        )
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(items, runs):
    removed = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(item for pos, item in enumerate(items) if pos not in removed)


def find_turn_errors(turns):
    """Return the error type of each ``(role, text)`` turn, or ``None`` if it is valid."""

    def classify_turn(index, text):
        if not words(text):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if words(text)[-1][-1] in ".!?" else "truncated"

    return [classify_turn(index, text) for index, (_, text) in enumerate(turns)]


def repair_turns(turns):
    """Return ``(cost, audit, repaired turns)`` using uniform-cost search over single edits."""
    errors = find_turn_errors(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, list(repaired)
        visited.add((index, role_initials[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            edits.append((4, "D", 1, []))
            if errors[index] in (None, "truncated"):
                penalty, text = 3 * bool(errors[index]), turns[index][1]
                edits.append((penalty, "K", 1, [turns[index]]))
                edits += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    index + step,
                    (*repaired, *new_turns),
                ),
            )


def repair_conversations(rows):
    """Return each conversation's report row and repaired turns, given ``(id, turn, role, text)`` rows."""
    rows_by_id, results = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        rows_by_id[conv_id].append(
            (-math.inf if turn is None else turn, role or "", text or "")
        )
    rows_by_id.pop(None, None)
    for conv_id, conv_rows in rows_by_id.items():
        turns, turn_numbers = [row[1:] for row in sorted(conv_rows)], {
            row[0] for row in conv_rows
        } - {-math.inf}
        n_missing = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = [
            find_turn_errors(turns).count(error)
            for error in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in ngrams(turns, 2)
        )
        cost, audit, repaired = repair_turns(turns)
        results[conv_id] = (
            n_missing,
            *error_counts,
            n_invalid_transitions,
            cost,
            audit,
        ), repaired
    return results
