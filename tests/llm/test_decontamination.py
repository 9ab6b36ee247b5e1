"""Test benchmark decontamination against a brute-force comparison of every window with every item."""

import random
from collections import Counter

import pytest

from cohortsmith.llm import MatchSettings, drop_leaks, find_leaks, jobs, mark_leaks
from cohortsmith.operators.bloom import bloom_join, flag_possible_matches
from tests.llm import plain
from tests.llm.corpora import mutate_text, generate_text, read_texts_by_id, table
from tests.support import collect_as_dict, frame

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def test_benchmark_leaks_job_matches_reference(spark, small_dir):
    texts = read_texts_by_id(small_dir)
    leaks = plain.find_contamination(texts, read_texts_by_id(small_dir, "benchmark"))
    expected = dict.fromkeys(texts, 0) | Counter(doc_id for doc_id, _ in leaks)
    assert (
        leaks
        and collect_as_dict(jobs.benchmark_leaks(spark, small_dir), "doc_id", "n_items")
        == expected
    )


def test_detects_edited_and_truncated_items_at_any_position(spark):
    rng = random.Random(0)
    template = generate_text("template", 8)
    items = {n: generate_text(n, n) for n in (5, 6, 14, 30, 31, 60, 300)}
    items |= {1: None, 2: "too short", 3: items[30], 4: "la " * 20}
    items |= {100 + n: f"{template} {generate_text(-n, 25)}" for n in range(1, 4)}
    texts = {}
    for doc_id in range(90):
        item = rng.choice([text for text in items.values() if text])
        leaked_words = mutate_text(item, doc_id, rng.randrange(3)).split()[
            rng.choice([0, 0, 2]) :
        ]
        n_before, n_after = (rng.choice([0, 3, 280, 300, 590]) for _ in range(2))
        texts[doc_id] = " ".join(
            [
                generate_text(f"a{doc_id}", n_before),
                *leaked_words,
                generate_text(f"b{doc_id}", n_after),
            ]
        )
    texts[90] = "!! ".join(f"{items[14]} {items[60]} {items[14]}".upper().split())

    leaks = find_leaks(
        table(spark, texts.items()), frame(spark, BENCHMARK_SCHEMA, items.items())
    )
    expected = plain.find_contamination(texts, items, MatchSettings().radius_for)
    assert {row[:2]: (row.start, row.similarity) for row in leaks.collect()} == expected
    assert sum(similarity < 1 for _, similarity in expected.values()) > 10


def test_detects_leaks_with_short_items_and_short_documents(spark, small_dir):
    items = read_texts_by_id(small_dir, "benchmark")
    texts = {item_id: text.rsplit(maxsplit=1)[0] for item_id, text in items.items()}
    items |= {
        -1: "Name the fourth planet.",
        -2: "Xylograph",
        -3: "one two three four five six",
    }
    texts |= {
        -1: "name the fourth planet",
        -2: f"{generate_text(0, 300)} xylograph",
        -3: "one two three",
    }
    texts[-4] = "name the fourth large planet"
    leaks = find_leaks(
        table(spark, texts.items()), frame(spark, BENCHMARK_SCHEMA, items.items())
    )
    assert {row[:2] for row in leaks.collect()} == {(i, i) for i in items if i != -3}


def test_recall_is_high_for_items_of_every_length(spark):
    """Each leak has the maximum number of words replaced or truncated that still allows a match."""
    length_ranges = [
        range(1, 9),
        range(9, 14),
        range(14, 26),
        range(26, 60),
        range(60, 200),
    ]
    rng, items, texts = random.Random(0), {}, {}
    for i in range(100 * len(length_ranges)):
        words = (
            generate_text(f"item{i}", rng.choice(length_ranges[i % len(length_ranges)]))
            .replace(" ", f"{i} ")
            .split()
        )
        n_dropped = max(len(words) - 4, 0) // 5
        leaked_text = " ".join(
            words[n_dropped:] if i % 2 else words[: len(words) - n_dropped]
        )
        items[i] = " ".join(words)
        texts[i] = (
            leaked_text
            if i % 7 == 0
            else f"{generate_text(f'a{i}', 40)} {leaked_text} {generate_text(f'b{i}', 40)}"
        )
    actual = find_leaks(
        table(spark, texts.items()), frame(spark, BENCHMARK_SCHEMA, items.items())
    )
    actual, expected = {row[:2] for row in actual.collect()}, set(
        plain.find_contamination(texts, items)
    )
    assert actual <= expected
    for range_index in range(len(length_ranges)):
        injected = {(i, i) for i in range(range_index, len(items), len(length_ranges))}
        assert injected <= expected and len(actual & injected) >= 0.95 * len(injected)


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_excludes_non_matching_rows_from_shuffle(spark):
    left_df = spark.range(20_000)
    right_df = spark.range(0, 40_000, 100).selectExpr("id", "-id AS fact")
    assert (
        flag_possible_matches(left_df, right_df, "xxhash64(id)")
        .filter("might_match")
        .count()
        < 210
    )
    joined_df = bloom_join(left_df, right_df, ["id"], "xxhash64(id)", "left")
    assert sorted(joined_df.collect()) == [
        (i, None if i % 100 else -i) for i in range(20_000)
    ]


@pytest.mark.usefixtures("either_size")
def test_filters_edge_case_rows_by_their_own_text(spark, odd_docs):
    leaked_texts = [
        generate_text("nameless", 40),
        generate_text("first", 30),
        generate_text("long", 30_000)[-300:],
    ]
    benchmark = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(None, leaked_texts[0]), *enumerate(leaked_texts * 2), (9, None)],
    )
    expected = [
        row
        for row in odd_docs.collect()
        if not any(x in (row.text or "") for x in leaked_texts)
    ]
    clean_df = drop_leaks(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns and Counter(
        clean_df.collect()
    ) == Counter(expected)


def test_empty_benchmark_flags_no_documents(spark, odd_docs):
    flagged_df = mark_leaks(odd_docs, frame(spark, BENCHMARK_SCHEMA, []))
    assert [row[-3:] for row in flagged_df.collect()] == [
        (False, 0, 0)
    ] * odd_docs.count()


@pytest.mark.parametrize(
    ("radius", "blocks"), [(20, 6), (13, 6), (11, 6), (11, 4), (3, 4), (0, 1)]
)
def test_block_variants_cover_all_differences_within_hamming_radius(radius, blocks):
    rng = random.Random(0)
    all_variants = MatchSettings(blocks=blocks).block_variants(radius + 1)
    variants = [variant for variant in all_variants if variant["from_radius"] <= radius]
    for flipped_bits in [
        range(radius),
        *(rng.sample(range(64), radius) for _ in range(500)),
    ]:
        difference = sum(1 << bit for bit in flipped_bits)
        assert any((difference ^ v["flips"]) & v["mask"] % 2**64 == 0 for v in variants)
