"""Test conversation repair against a reference search over single edits. All chat turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest

from cohortsmith.llm import ConversationRepair, EditCosts, jobs
from cohortsmith.llm.edit_search import (
    TransitionSet,
    find_best_routes,
    get_closing_transitions,
    generate_turn_transitions,
)
from tests.llm import plain
from tests.support import frame, read_pandas

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def format_transcript(turns):
    return "\n".join(f"{role}:{text}" for role, text in turns)


def expected_report_row(metrics, repaired):
    return *metrics, hashlib.sha256(format_transcript(repaired).encode()).hexdigest()


def generate_random_turns(conv_id, n_turns):
    rng, rows = random.Random(conv_id), []
    for turn in range(n_turns):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 7 + ["user", "system", "tool", None]
        )
        text = rng.choice(
            [f"No. {turn}."] * 6 + [f"Cut {turn}", "Again!", "So? \x0b", " \n", None]
        )
        rows.append(
            (conv_id, rng.choice([turn] * 12 + [turn - 1, turn + 50, None]), role, text)
        )
    return rows


def assert_optimal_repair(repair, rows):
    expected = plain.repair_conversations(rows)
    assert {row[0]: row[1:] for row in repair.report().collect()} == {
        conv_id: metrics for conv_id, (metrics, _) in expected.items()
    }
    assert sorted(repair.repaired().collect()) == sorted(
        (conv_id, turn, *content)
        for conv_id, (_, repaired) in expected.items()
        for turn, content in enumerate(repaired)
    )
    transcripts = dict.fromkeys(expected, "")
    for part in sorted(repair.transcripts().collect()):
        transcripts[part.conv_id] += part.text
    assert transcripts == {
        conv_id: format_transcript(repaired)
        for conv_id, (_, repaired) in expected.items()
    }


def test_edit_search_matches_reference_for_all_conversations_up_to_four_turns():
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["All {}.", "Cut {}"]),
        ("user", ""),
    ]
    for n_turns in range(5):
        for templates in product(turn_templates, repeat=n_turns):
            turns = [
                (role, text.format(index))
                for index, (role, text) in enumerate(templates)
            ]
            turn_features = zip(
                (role[0] for role, _ in turns), plain.find_turn_errors(turns)
            )
            transitions = [
                TransitionSet.of(generate_turn_transitions(*features, EditCosts()))
                for features in turn_features
            ]
            [route] = find_best_routes(
                [*transitions, TransitionSet.of(get_closing_transitions(EditCosts()))],
                is_first=True,
            )
            assert (route.cost, route.audit) == plain.repair_turns(turns)[:2]


def test_repair_job_matches_reference(spark, medium_dir):
    expected = plain.repair_conversations(
        read_pandas(medium_dir, "conversations").values.tolist()
    )
    actual = {
        row[0]: row[1:]
        for row in jobs.conversation_repairs(spark, medium_dir).collect()
    }
    assert actual == {
        conv_id: expected_report_row(*result) for conv_id, result in expected.items()
    }


@pytest.mark.parametrize("span_turns", [4, 32])
def test_repairs_long_conversations_in_spans(spark, request, span_turns):
    rows = [
        row
        for conv_id in range(150)
        for row in generate_random_turns(conv_id, conv_id % 37)
    ]
    rows += (
        generate_random_turns(1000, 200) + [(1000, 7, "user", "Over and over.")] * 50
    )
    if span_turns == 32:
        request.getfixturevalue("as_if_large")
    repair = ConversationRepair.of(
        frame(spark, TURNS_SCHEMA, rows), span_turns=span_turns
    )
    assert repair.spans.selectExpr("max(size(turns))").first()[0] == span_turns
    assert_optimal_repair(repair, rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, 0, "user", "Nobody's."),
        (1, None, None, None),
        (2, 0, "user", "Long " * 400_000 + "question?"),
        (2, 0, "user", "Long " * 400_000 + "question?"),
        (2, 2**62, "agent", "Ünïcode 😀\xa0"),
        (-(2**63), -5, "system", "Alone."),
        (3, 1, "a", ":b."),
        (3, 1, "a:", "b."),
    ]
    conflicting_columns = (
        ", span STRING, number STRING, content STRING, _right_0 STRING"
    )
    assert_optimal_repair(
        ConversationRepair.of(frame(spark, TURNS_SCHEMA + conflicting_columns, rows)),
        rows,
    )
    assert_optimal_repair(ConversationRepair.of(frame(spark, TURNS_SCHEMA, [])), [])


def test_reports_per_turn_edits_and_respects_edit_costs(spark):
    rows = [
        (1, 3, "user", "Hello?"),
        (1, 4, "user", "Hello?"),
        (1, 5, "user", "Anyone"),
    ]
    turns = frame(spark, TURNS_SCHEMA, rows)
    assert ConversationRepair.of(turns).edits().collect() == [
        (1, "K", 3, None, 0, "user", "Hello?"),
        (1, "D", 4, "duplicate", None, "user", "Hello?"),
        (1, "R", 5, "truncated", 1, "assistant", "Anyone"),
    ]
    assert ConversationRepair.of(turns, EditCosts(rerole=9)).report().first()[-2:] == (
        11,
        "KDDI",
    )
    with pytest.raises(ValueError, match="positive cost"):
        ConversationRepair.of(turns, EditCosts(insert=0))
