"""Detect benchmark contamination in documents using only built-in Spark functions.

A window is a run of words as long as a benchmark item, or the whole document if that is shorter.
A window matches an item if

1. their 64-bit SimHash fingerprints (Charikar, 2002) are within a Hamming radius derived from the
   item's length, and
2. their weighted shingle similarity is at least ``threshold``. An item shorter than the shingle
   width is treated as a single shingle.

Candidates are found with multi-index hashing (Norouzi, Punjani and Fleet, 2012). Fingerprints are
split into blocks, and two fingerprints within the radius differ in at most ``radius // blocks``
bits of some block, so indexing every such variant of the items' blocks finds all of them.

A sliding window of every item length starts at every word. A prefilter skips only the windows that
share too few shingles with the items of their length to pass the second test, so it cannot change
the result. Only texts with at least one remaining window are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    getbit,
    inline,
    least,
    lit,
    map_from_arrays,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cohortsmith.functions.sql import (
    aggregate,
    with_expressions,
    double_literal,
    literal_array,
)
from cohortsmith.llm.arrays import (
    indices,
    let,
    with_columns_evaluated_once,
    scan,
    hash_words,
)
from cohortsmith.llm.documents import settle, pack_row_struct
from cohortsmith.operators.bloom import bloom_join, flag_possible_matches
from cohortsmith.operators.grouping import (
    join_skewed,
    broadcast_if_small,
    checkpoint_and_measure,
)
from cohortsmith.session import repartition_small_input

_ROW_KEYS = ["doc_id", "text_hash"]
_WINDOW_COLUMNS = ["stretch", "start", "item", "n_words"]
_MIN_SEGMENT_WORDS = 256


@dataclass(frozen=True)
class MatchSettings:
    """Parameters for matching windows to items. ``blocks`` trades index size for fewer false positives.

    Unless a fixed ``radius`` is set, each item uses the smallest Hamming radius that its
    worst-case match exceeds with probability at most ``miss``.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int | None = None
    blocks: int = 6
    miss: float = 0.02

    def __post_init__(self) -> None:
        if not (self.width > 0 and 0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                "Need a positive width, a threshold in (0, 1] and a miss in (0, 1)"
            )
        if not (0 <= (self.radius or 0) <= 64 and 0 < self.blocks <= 64):
            raise ValueError(
                "The radius and the blocks must fit a fingerprint of 64 bits"
            )

    def radius_for(self, length: int) -> int:
        """Return the Hamming radius for items of ``length`` words.

        Each changed word alters at least one shingle, which bounds the number of changed words. A
        fingerprint bit flips with the probability that a random hyperplane separates the two
        bag-of-words vectors.
        """
        if self.radius is not None:
            return self.radius
        max_changed_words = math.floor(
            (1 - self.threshold) * (max(length - self.width, 0) + 1) + 1e-9
        )
        flip_prob = math.acos(1 - max_changed_words / length) / math.pi
        pmf = (
            math.comb(64, n) * flip_prob**n * (1 - flip_prob) ** (64 - n)
            for n in range(64)
        )
        return sum(cdf < 1 - self.miss for cdf in accumulate(pmf))

    def block_variants(self, radius: int) -> list[dict[str, int]]:
        """Return each block's bit ``mask`` with every combination of bit ``flips`` to index.

        A smaller radius needs only the variants whose ``from_radius`` does not exceed it.
        """
        blocks = [range(first_bit, 64, self.blocks) for first_bit in range(self.blocks)]
        return [
            {
                "mask": _build_bitmask(block),
                "flips": _build_bitmask(flipped_bits),
                "from_radius": from_radius,
            }
            for first_bit, block in enumerate(blocks)
            for n_flips, from_radius in enumerate(
                range(first_bit, radius + 1, self.blocks)
            )
            for flipped_bits in combinations(block, n_flips)
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best window for each matching document and item, taking the earliest on a tie.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, ``start``
    and ``length`` in words, and ``similarity``: the weight of the shared shingles divided by the
    larger of the two total weights, using inverse document frequency over the items. Case and
    punctuation are ignored. An item shorter than a shingle matches wherever its words appear
    consecutively, so exclude items that are common phrases. Items without words, including null
    ones, match nothing.

    Very long texts are searched in full, in segments of bounded size. Empty inputs return no rows.
    """
    return _find_matches(docs, benchmark, settings).drop("text_hash")


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag, the match count ``n_items`` and the maximum ``similarity``.

    Every row is checked against its own text and keeps its columns, including duplicate rows and
    rows with a null id. Null or empty texts are uncontaminated with similarity 0, as are all texts
    if the benchmark is empty. Very long texts are searched in full. Empty input returns no rows.
    """
    agg_exprs = {"n_items": "count(*)", "similarity": "max(similarity)"}
    leaks = settle(
        aggregate(_find_matches(docs, benchmark, settings), _ROW_KEYS, **agg_exprs)
    )
    row_struct = pack_row_struct(docs, "contaminated", *agg_exprs).alias("row")
    keyed_docs = docs.select(row_struct, "doc_id", xxhash64("text").alias("text_hash"))
    return bloom_join(keyed_docs, leaks, _ROW_KEYS, "text_hash", "left").selectExpr(
        "row.*",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(similarity, 0D) AS similarity",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that :func:`mark_leaks` flags as contaminated, preserving the input schema."""
    packed_docs = docs.select("doc_id", "text", pack_row_struct(docs).alias("original"))
    return (
        mark_leaks(packed_docs, benchmark, settings)
        .filter("NOT contaminated")
        .select("original.*")
    )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Materialized benchmark lookup tables. Items with identical words share one ``item`` key."""

    named: DataFrame
    shingles: DataFrame
    unknown_weight: str
    lengths: list[int]

    @classmethod
    def of(cls, benchmark: DataFrame, settings: MatchSettings) -> _BenchmarkIndex:
        def build_idf_expr(item_frequency: str) -> str:
            return f"bigint(round(1000 * ln(1 + {n_items} / {item_frequency})))"

        tokenized = with_columns_evaluated_once(
            benchmark.select("item_id", "text"), words=hash_words("text")
        )
        keyed_items = tokenized.selectExpr(
            "item_id", "words", "xxhash64(words) item", "size(words) length"
        )
        nonempty_items = settle(keyed_items.filter("length > 0"))
        unique_items = nonempty_items.dropDuplicates(["item"])
        # Safe to collect: there are at most sqrt(2 * words in the benchmark) distinct lengths.
        counts_by_length = dict(unique_items.groupBy("length").count().collect())
        n_items = sum(counts_by_length.values())
        item_shingles = _explode_shingles(unique_items, lit(0), col("length"), settings)
        shingle_counts = aggregate(
            item_shingles, ["item", "length", "shingle"], in_item="count(*)"
        )
        weights = aggregate(
            shingle_counts, ["shingle"], weight=build_idf_expr("count(*)")
        )
        shingles = settle(shingle_counts.join(weights, "shingle"))
        return cls(
            nonempty_items,
            shingles,
            build_idf_expr("1"),
            sorted(counts_by_length) or [settings.width],
        )

    def totals(self) -> DataFrame:
        """Return each item's ``total`` and maximum (``heaviest``) shingle weight."""
        agg_exprs = {"total": "sum(weight * in_item)", "heaviest": "max(weight)"}
        return aggregate(self.shingles, ["item", "length"], **agg_exprs)

    def clues(self, threshold: float) -> DataFrame:
        """Return the distinct shingles per item length, with the minimum hits ``needed`` to match."""
        min_hits_expr = f"int(greatest(min(ceil({double_literal(threshold)} * total / heaviest - 1e-9)), 1))"
        min_hits_by_length = aggregate(self.totals(), ["length"], needed=min_hits_expr)
        return (
            self.shingles.select("shingle", "length")
            .distinct()
            .join(min_hits_by_length, "length")
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    index = _BenchmarkIndex.of(benchmark, settings)
    keyed_docs = repartition_small_input(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    )
    doc_segments = settle(
        _extract_segments(
            keyed_docs, settle(_find_candidate_starts(keyed_docs, index, settings))
        )
    )
    # Segments are small but expensive to process, so fix the partition count to stop AQE coalescing.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = doc_segments.select("stretch", "length", "starts", "words").repartition(
        n_partitions, "stretch"
    )
    segments = segments.dropDuplicates(["stretch"])
    candidates = _find_candidate_items(_fingerprint_windows(segments), index, settings)
    verified = _verify_candidates(candidates, segments, index, settings)

    matches = join_skewed(
        doc_segments.select(*_ROW_KEYS, "stretch", "offset"),
        checkpoint_and_measure(verified),
        ["stretch"],
    )
    matches = matches.join(
        broadcast_if_small(index.named.select("item", "item_id")), "item"
    )
    best_match_expr = "min(struct(-similarity AS distance, offset + start AS start, n_words AS length))"
    return aggregate(matches, [*_ROW_KEYS, "item_id"], best=best_match_expr).selectExpr(
        *_ROW_KEYS,
        "item_id",
        "best.start",
        "best.length",
        "-best.distance AS similarity",
    )


def _explode_shingles(
    df: DataFrame, start: Column, n_words: Column, settings: MatchSettings
) -> DataFrame:
    """Explode a range of ``words`` into one row per ``shingle``, with its offset ``at`` in the range.

    The shingle width is capped at the ``length`` of the items being matched.
    """
    width = least("length", lit(settings.width))
    exploded = df.select("*", explode(indices(n_words - width + 1)).alias("at"))
    shingle_start = start + col("at")
    shingle_words = (
        when(width > i, col("words")[shingle_start + i]) for i in range(settings.width)
    )
    return exploded.withColumn("shingle", xxhash64(*shingle_words))


def _find_candidate_starts(
    docs: DataFrame, index: _BenchmarkIndex, settings: MatchSettings
) -> DataFrame:
    """Return the ``starts`` of candidate windows per ``length``, for documents that have any.

    Start positions are grouped into ``parts`` of bounded size. A candidate window must contain
    enough benchmark shingles. A Bloom filter prefilters these without a shuffle, regardless of
    the benchmark's size.
    """
    widths = literal_array(
        sorted({min(n, settings.width) for n in index.lengths}), "int"
    )
    tokenized = with_columns_evaluated_once(docs, words=hash_words("text")).withColumn(
        "length", explode(widths)
    )
    probes = _explode_shingles(tokenized, lit(0), size("words"), settings)
    flagged = flag_possible_matches(
        probes.select(*_ROW_KEYS, "at", "shingle"), index.shingles, "shingle"
    )
    hits = flagged.filter("might_match").join(
        broadcast_if_small(index.clues(settings.threshold)), "shingle"
    )

    part_size = f"greatest({_MIN_SEGMENT_WORDS}, length)"
    max_offset = f"greatest(length - {settings.width}, 0)"
    part_expr = f"explode(sequence(greatest(at - {max_offset}, 0) DIV {part_size}, at DIV {part_size}))"
    group_keys = [*_ROW_KEYS, "length", "needed", "part"]
    grouped_hits = aggregate(
        with_expressions(hits, part=part_expr),
        group_keys,
        at="sort_array(collect_set(at))",
    )
    # Inclusive bounds on the start of any window whose first hit is the i-th hit.
    min_start = f"int(greatest(at[i + needed - 1] - {max_offset}, get(at, i - 1) + 1, part * {part_size}))"
    max_start = f"int(least(hit, (part + 1) * {part_size} - 1))"
    starts_expr = f"""flatten(transform(slice(at, 1, size(at) - needed + 1),
        (hit, i) -> IF({min_start} <= {max_start}, sequence({min_start}, {max_start}), array())))"""
    parts_expr = f"collect_list(struct(length, {starts_expr} AS starts))"
    return aggregate(
        grouped_hits.filter("size(at) >= needed"), _ROW_KEYS, parts=parts_expr
    )


def _extract_segments(docs: DataFrame, candidate_starts: DataFrame) -> DataFrame:
    """Extract the ``words`` covered by each part's windows. Identical segments share a ``stretch`` key."""
    candidate_docs = with_columns_evaluated_once(
        bloom_join(docs, candidate_starts, _ROW_KEYS, "text_hash"),
        all_words=hash_words("text"),
    )
    in_bounds_parts_expr = """filter(transform(parts, p -> struct(p.length,
        filter(p.starts, start -> start <= greatest(size(all_words) - p.length, 0)) AS starts)),
        p -> size(p.starts) > 0)"""
    segments_expr = f"""transform({in_bounds_parts_expr}, p -> struct(
        p.length AS length,
        p.starts[0] AS offset,
        transform(p.starts, start -> start - p.starts[0]) AS starts,
        slice(all_words, p.starts[0] + 1, array_max(p.starts) - p.starts[0] + p.length) words))"""
    segment_key_expr = "unhex(md5(to_json(struct(length, starts, words))))"
    return with_expressions(
        candidate_docs.selectExpr(*_ROW_KEYS, f"inline({segments_expr})"),
        stretch=segment_key_expr,
    )


def _fingerprint_windows(segments: DataFrame) -> DataFrame:
    """Return the ``start``, ``n_words`` and ``simhash`` of every window in the segments."""

    def build_windows(simhash: Callable[[Column, Column], Column]) -> Column:
        def build_window(start: Column) -> Column:
            return struct(
                start.alias("start"), simhash(start, col("n_words")).alias("simhash")
            )

        return transform("starts", build_window)

    sized_segments = with_columns_evaluated_once(
        segments, n_words=least("length", size("words"))
    )
    fingerprints = inline(_with_simhash(col("words"), build_windows))
    return sized_segments.select("stretch", "length", "n_words", fingerprints)


def _with_simhash(words: Column, body: Callable[[Callable], Column]) -> Column:
    """Return ``body(simhash)``, where ``simhash(start, length)`` fingerprints a window of ``words``.

    A bit is set if it is set in the majority of the window's word hashes. Prefix sums over the 64
    bits make the cost independent of the window length.
    """

    def count_bits(counts: Column, word: Column) -> Column:
        return transform(
            counts, lambda count, bit: count + getbit(word, bit).cast("int")
        )

    def append_bit(acc: Column, bit: Column) -> Column:
        return shiftleft(acc, 1).bitwiseOR(bit.cast("long"))

    def apply_body(prefix_sums: Column) -> Column:
        def simhash(start: Column, length: Column) -> Column:
            start_counts = prefix_sums[start]
            end_counts = prefix_sums[start + length]
            majority_bits = zip_with(
                start_counts, end_counts, lambda a, b: (b - a) * 2 > length
            )
            return F.aggregate(majority_bits, lit(0).cast("long"), append_bit)

        return body(simhash)

    return let(scan(words, array_repeat(lit(0), 64), count_bits), apply_body)


def _find_candidate_items(
    windows: DataFrame, index: _BenchmarkIndex, settings: MatchSettings
) -> DataFrame:
    """Pair each window with the items of its length whose fingerprint is within the Hamming radius."""
    radii = [settings.radius_for(length) for length in index.lengths]
    variants = settings.block_variants(max(radii))
    radius_by_length = map_from_arrays(
        *(literal_array(x, "int") for x in (index.lengths, radii))
    )
    item_simhash = _with_simhash(
        col("words"), lambda simhash: simhash(lit(0), col("length"))
    )
    unique_items = index.named.dropDuplicates(["item"])
    item_variants = with_columns_evaluated_once(
        unique_items, item_simhash=item_simhash, radius=radius_by_length[col("length")]
    ).select(
        "*",
        inline(
            literal_array(variants, "struct<mask: long, flips: long, from_radius: int>")
        ),
    )
    block_key_expr = "xxhash64(length, mask, (item_simhash ^ flips) & mask) AS block"
    required_variants = item_variants.filter("radius >= from_radius")
    block_index = required_variants.selectExpr(
        "item", "item_simhash", "radius", block_key_expr
    )
    masks = literal_array(sorted({variant["mask"] for variant in variants}), "long")
    window_masks = windows.select("*", explode(masks).alias("mask"))
    probes = with_expressions(
        window_masks, block="xxhash64(length, mask, simhash & mask)"
    )
    candidates = probes.join(broadcast_if_small(block_index), "block").filter(
        "bit_count(simhash ^ item_simhash) <= radius"
    )
    return candidates.select(*_WINDOW_COLUMNS).distinct()


def _verify_candidates(
    candidates: DataFrame,
    segments: DataFrame,
    index: _BenchmarkIndex,
    settings: MatchSettings,
) -> DataFrame:
    """Compute each candidate's exact ``similarity`` and keep those that meet the threshold."""
    weights = broadcast_if_small(index.shingles.select("shingle", "weight").distinct())
    item_shingle_counts = broadcast_if_small(
        index.shingles.select("item", "shingle", "in_item")
    )
    candidate_windows = candidates.join(segments.drop("starts"), "stretch")
    window_shingles = _explode_shingles(
        candidate_windows, col("start"), col("n_words"), settings
    )
    window_shingle_counts = aggregate(
        window_shingles, [*_WINDOW_COLUMNS, "shingle"], in_window="count(*)"
    )
    joined_counts = window_shingle_counts.join(
        item_shingle_counts, ["item", "shingle"], "left"
    ).join(weights, "shingle", "left")
    weight_sums = aggregate(
        with_expressions(joined_counts, weight=f"nvl(weight, {index.unknown_weight})"),
        _WINDOW_COLUMNS,
        shared="sum(weight * least(in_window, nvl(in_item, 0)))",
        own="sum(weight * in_window)",
    )
    with_item_totals = weight_sums.join(broadcast_if_small(index.totals()), "item")
    scored = with_item_totals.selectExpr(
        *_WINDOW_COLUMNS, "shared / greatest(own, total) AS similarity"
    )
    return scored.filter(col("similarity") >= settings.threshold)


def _build_bitmask(positions: tuple[int, ...] | range) -> int:
    """Return a signed 64-bit integer with only the given bit positions set."""
    return sum(-(2**63) if position == 63 else 2**position for position in positions)
