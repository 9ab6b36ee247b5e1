"""Synthetic text generators and edge-case documents for tests."""

import random

import pandas as pd

from tests.support import frame

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "words",
    "score",
    "spans",
    "shard",
    "n_tokens",
    "similarity",
    "length",
    "count",
)
CONFLICTING_COLUMNS += ("_right_0", "kept", "verdict", "runs", "found", "original")
SCHEMA = ", ".join(
    ["doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"]
    + [f"`{name}` STRING" for name in CONFLICTING_COLUMNS]
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sé", "ta", "vo", "zü", "an", "or", "is"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate texts, rows and ids, and extreme ids."""
    long_text = generate_text("long", 30_000)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "one"),
        (4, generate_text("twice", 60)),
        (4, generate_text("twice", 60)),
        (5, "a " + generate_text("first", 30)),
        (5, "b " + generate_text("second", 30)),
        (None, generate_text("nameless", 40)),
        (None, None),
        (6, long_text),
        (7, mutate_text(long_text, 0, 100)),
        (8, "again " * 500),
        (9, "x" * 20_000),
        (10, "Ünïcode 😀 ça\xa0va\0 " + generate_text("twice", 60)),
        (-(2**63), generate_text("extreme", 50)),
        (2**63 - 1, generate_text("extreme", 50)),
    ]


def get_texts_by_id(rows):
    """Map each non-null id to its lexicographically greatest text, treating null as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)``. The first row's other columns are null."""
    full_rows = [
        (doc_id, text, "en", "web", len(text or ""), *CONFLICTING_COLUMNS)
        for doc_id, text in rows
    ]
    return frame(
        spark,
        SCHEMA,
        [row if index else row[:2] for index, row in enumerate(full_rows)],
    )


def read_texts_by_id(data_dir, table_name="documents"):
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return dict(zip(pdf.iloc[:, 0].tolist(), pdf.text))
