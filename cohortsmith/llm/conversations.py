"""Detect structural faults in conversations and repair them with minimum-cost edits.

Long conversations are never collected into a single row. Each is split into spans with a bounded
number of turns, and each span is searched for the best route (edit sequence) between every pair of
states. The same search then merges the routes of adjacent spans, level by level, and the selected
routes are propagated back down. Most conversations fit in one span and need only one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from cohortsmith.functions.numeric import to_wide_decimal
from cohortsmith.functions.sql import aggregate, with_expressions
from cohortsmith.llm.documents import settle, sanitize_text
from cohortsmith.llm.edit_search import (
    AFTER_USER,
    EditCosts,
    Transition,
    TransitionSet,
    find_best_routes,
    get_closing_transitions,
    generate_turn_transitions,
)
from cohortsmith.operators.grouping import (
    join_skewed,
    checkpoint_and_measure,
    with_range_partitioned_totals,
)

SPAN_TURNS = 32
FAULT_TYPES = ("blank", "duplicate", "truncated")

_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_SPAN_KEYS = ["conv_id", "span", "n_spans"]
_SHAPE_CACHE_SIZE = 4096
_FAULT_BY_INITIAL = {fault[0]: fault for fault in FAULT_TYPES}
# Above the leaf level, an audit has one character per span, encoding the index of its chosen route.
_FIRST_CHOICE_CODE = ord("A")
_ROUTE_FIELDS = {
    "audit": pa.string(),
    "source": pa.int32(),
    "target": pa.int32(),
    "cost": pa.int64(),
}
_ROUTES_TYPE = pa.list_(pa.struct(_ROUTE_FIELDS | {"n_turns": pa.int64()}))

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_TURN_FAULTS_SQL = f"""transform(turns, (t, i) -> CASE
    WHEN btrim(t.text, {_WHITESPACE_SQL}) = '' THEN 'blank'
    WHEN t.is_known OR (array_position(turns.text, t.text) <= i
        AND exists(slice(turns, 1, i), e -> e.role = t.role AND e.text = t.text)) THEN 'duplicate'
    WHEN right(btrim(t.text, {_WHITESPACE_SQL}), 1) NOT IN ('.', '!', '?') THEN 'truncated' END)"""
_ILLEGAL_PAIR_COUNT_SQL = """size(filter(turns, (t, i) ->
    left(IF(i = 0, t.before.role, turns[i - 1].role), 1) || left(t.role, 1)
    NOT IN ('su', 'ua', 'au')))"""
# Include the previous span's last turn number so that gaps at span boundaries are counted.
_TURN_NUMBERS_SQL = (
    "array_distinct(array_compact(array(turns[0].before.turn) || turns.turn))"
)
_GAP_COUNT_SQL = f"nvl({to_wide_decimal('array_max(numbers)')} - array_min(numbers) + 1 - size(numbers), 0)"


@dataclass(frozen=True)
class ConversationRepair:
    """The minimum-cost repair of every conversation in a table of ``conv_id, turn, role, text``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A turn is *blank* if it is
    empty or all whitespace, otherwise a *duplicate* if an earlier turn has the same role and text,
    otherwise *truncated* unless it ends in a full stop, an exclamation mark or a question mark.
    Blank and duplicate turns are always deleted. Roles are identified by their first letter, and
    ties between equal-cost repairs are broken by the lexicographically smallest audit string.

    A null role or text is treated as empty, and a repeated row as a duplicate. Rows with a null
    ``conv_id`` are dropped, and other columns are ignored. Texts may be very long, as they are kept
    in the rows but never passed to the search. Empty input produces empty results.
    """

    spans: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        span_turns: int = SPAN_TURNS,
    ) -> ConversationRepair:
        """Find each conversation's best repair. ``span_turns`` only affects how work is split."""
        if span_turns < 2 or min(costs[:3]) < 1 or costs.truncated < 0:
            raise ValueError("A span needs two turns, and every edit a positive cost")
        cleaned_turns = turns.where("conv_id IS NOT NULL").select(
            "conv_id",
            col("turn").cast("long"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        fields = ", ".join([*_TURN_SORT_COLUMNS, "number", "is_known", "before"])
        sorted_turns_sql = f"sort_array(collect_list(struct({fields})))"
        partitioned_turns = _assign_spans(cleaned_turns, span_turns).repartition(
            *_SPAN_KEYS
        )
        spans = aggregate(partitioned_turns, _SPAN_KEYS, turns=sorted_turns_sql)
        spans_with_routes = with_expressions(
            spans, faults=_TURN_FAULTS_SQL, numbers=_TURN_NUMBERS_SQL
        ).select(
            *_SPAN_KEYS,
            expr("transform(turns, t -> struct(t.turn, t.role, t.text)) AS turns"),
            "faults",
            expr(f"{_GAP_COUNT_SQL} AS gaps"),
            expr(f"{_ILLEGAL_PAIR_COUNT_SQL} AS illegal"),
            _find_span_routes(costs).alias("routes"),
        )
        return cls(_select_best_route(settle(spans_with_routes), span_turns))

    def report(self) -> DataFrame:
        """Return one row per conversation summarising its faults and repair.

        ``gaps`` counts the turn numbers missing between the first and last turn. ``blank``,
        ``duplicate`` and ``truncated`` count turns, and ``illegal`` counts invalid role transitions
        between adjacent turns. ``audit`` has the first letter of each edit, and ``cost`` is the
        total cost of those edits.
        """
        return aggregate(
            self.spans,
            ["conv_id"],
            gaps="try_cast(sum(gaps) AS BIGINT)",
            **{
                fault: f"sum(size(filter(faults, f -> f = '{fault}')))"
                for fault in FAULT_TYPES
            },
            illegal="sum(illegal)",
            cost="sum(route.cost)",
            audit="array_join(sort_array(collect_list(struct(span, route.audit))).audit, '')",
        )

    def edits(self) -> DataFrame:
        """Return one row per ``edit``, with the ``source_turn`` and ``fault`` of its input turn.

        ``turn``, ``role`` and ``text`` hold the result of the edit. Turns are renumbered
        consecutively from 0, and ``turn`` is null for deletions.
        """
        return self.spans.selectExpr("conv_id", f"inline({_build_span_edits_sql()})")

    def repaired(self) -> DataFrame:
        """Return the repaired turns as ``conv_id, turn, role, text``. Inserts have empty text."""
        return self.edits().where("edit != 'D'").select("conv_id", *_TURN_SORT_COLUMNS)

    def transcripts(self) -> DataFrame:
        """Render the repaired conversations as ``role:text`` lines, per span and without a shuffle.

        Each row has ``conv_id, part, n_parts, text``. Only long conversations have multiple parts;
        concatenate their texts in order, with no separator, to get the full transcript.
        """
        line_sql = "concat(IF(e.turn > 0, '\\n', ''), e.role, ':', e.text)"
        lines_sql = f"transform({_build_span_edits_sql()}, e -> IF(e.edit = 'D', '', {line_sql}))"
        return self.spans.selectExpr(
            "conv_id",
            "span AS part",
            "n_spans AS n_parts",
            f"array_join({lines_sql}, '') AS text",
        )


def _build_span_edits_sql() -> str:
    """Build SQL for the array of a span's edits, each with its source turn and resulting turn."""

    def count_prior_edits_except(edit: str) -> str:
        return f"length(replace(left(route.audit, step), '{edit}'))"

    remaining_turns = f"(route.n_turns - 1 - {count_prior_edits_except('D')})"
    is_user_turn = f"({remaining_turns} % 2 = 0) = (route.target = {AFTER_USER})"
    source_index = f"IF(edit = 'I', NULL, {count_prior_edits_except('I')})"
    return f"""transform(regexp_extract_all(route.audit, '.', 0), (edit, step) -> struct(
        edit,
        turns[{source_index}].turn AS source_turn,
        faults[{source_index}] AS fault,
        IF(edit = 'D', NULL, first_turn + {count_prior_edits_except("D")}) AS turn,
        IF(edit IN ('D', 'K'), turns[{source_index}].role, IF({is_user_turn}, 'user', 'assistant')) AS role,
        nvl(turns[{source_index}].text, '') AS text))"""


def _assign_spans(turns: DataFrame, span_turns: int) -> DataFrame:
    """Assign each turn to a span and add the context needed from a conversation's earlier spans.

    In multi-span conversations, ``before`` holds the turn that precedes a span's first turn, and
    ``is_known`` flags turns whose role and text already occurred in the conversation.
    """
    span_counts = aggregate(
        turns, ["conv_id"], n_spans=f"ceil(count(*) / {span_turns})"
    )
    long_conversations = checkpoint_and_measure(span_counts.where("n_spans > 1"))
    single_span_defaults = {
        "n_spans": "1L",
        "span": "0L",
        "number": "0L",
        "is_known": "false",
    }
    single_span_defaults["before"] = "CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>)"
    if long_conversations.frame.isEmpty():
        return with_expressions(turns, **single_span_defaults)
    with_span_counts = join_skewed(turns, long_conversations, ["conv_id"], "left")
    # Use the input partition ID as the last sort key so that even many identical rows can be split.
    multi_span_turns = with_expressions(
        with_span_counts.where("n_spans IS NOT NULL"), part="spark_partition_id()"
    )
    ranked = with_range_partitioned_totals(
        multi_span_turns, ["conv_id"], [*_TURN_SORT_COLUMNS, "part"], number="1"
    ).drop("part")
    numbered = settle(with_expressions(ranked, number="number - 1"))
    join_keys = ["conv_id", "number"]
    hashed = with_expressions(
        numbered, content="unhex(sha2(concat(length(role), ':', role, text), 256))"
    )
    first_occurrences = aggregate(
        hashed, ["conv_id", "content"], number="min(number)", is_known="false"
    )
    span_ends = numbered.where(f"(number + 1) % {span_turns} = 0")
    previous_turns = span_ends.selectExpr(
        "conv_id", "number + 1 AS number", "struct(turn, role) AS before"
    )
    with_context = numbered.join(
        first_occurrences.drop("content"), join_keys, "left"
    ).join(previous_turns, join_keys, "left")
    with_spans = with_expressions(
        with_context, span=f"number DIV {span_turns}", is_known="nvl(is_known, true)"
    )
    return with_spans.unionByName(
        with_expressions(
            with_span_counts.where("n_spans IS NULL"), **single_span_defaults
        )
    )


def _select_best_route(spans: DataFrame, fan_in: int) -> DataFrame:
    """Replace each span's ``routes`` with the ``route`` used in its conversation's best repair.

    Also add ``first_turn``, the number of turns before the span in the repaired conversation.
    """
    single_spans = with_expressions(
        spans.where("n_spans = 1"), route="routes[0]", first_turn="0L"
    ).drop("routes")
    child_spans = spans.where("n_spans > 1")
    if child_spans.isEmpty():
        return single_spans
    parent_keys = {"span": f"span DIV {fan_in}", "n_spans": f"ceil(n_spans / {fan_in})"}
    steps_sql = "sort_array(collect_list(step)).routes"
    parent_spans = aggregate(
        with_expressions(child_spans, step="struct(span, routes)", **parent_keys),
        _SPAN_KEYS,
        steps=steps_sql,
    )
    resolved_parents = _select_best_route(
        settle(parent_spans.withColumn("routes", _merge_span_routes())), fan_in
    )
    route_index = f"ascii(substr(route.audit, i + 1, 1)) - {_FIRST_CHOICE_CODE}"
    child_routes_sql = f"""transform(taken, (own, i) -> struct(
        span * {fan_in} + i AS span,
        own AS route,
        aggregate(slice(taken, 1, i), first_turn, (sum, r) -> sum + r.n_turns) AS first_turn))"""
    with_child_routes = with_expressions(
        resolved_parents,
        taken=f"transform(steps, (routes, i) -> routes[{route_index}])",
    )
    selected_routes = with_child_routes.selectExpr(
        "conv_id", f"inline({child_routes_sql})"
    )
    return single_spans.unionByName(
        child_spans.drop("routes").join(selected_routes, ["conv_id", "span"])
    )


def _find_span_routes(costs: EditCosts) -> Column:
    """Find the best routes through each span, caching results by shape (roles and faults)."""

    @arrow_udf(from_arrow_type(_ROUTES_TYPE))
    def find_routes_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        closing_transitions = TransitionSet.of(get_closing_transitions(costs))

        @lru_cache(_SHAPE_CACHE_SIZE)
        def get_transitions(role_initial: str, fault_initial: str) -> TransitionSet:
            return TransitionSet.of(
                generate_turn_transitions(
                    role_initial, _FAULT_BY_INITIAL.get(fault_initial), costs
                )
            )

        @lru_cache(_SHAPE_CACHE_SIZE)
        def search_span(
            role_initials: str, fault_initials: str, is_first: bool, is_last: bool
        ) -> list[tuple]:
            routes = find_best_routes(
                [*map(get_transitions, role_initials, fault_initials)]
                + [closing_transitions] * is_last,
                is_first,
            )
            return [(*route, len(route.audit.replace("D", ""))) for route in routes]

        for columns in batches:
            yield pa.array(
                [*map(search_span, *(column.to_pylist() for column in columns))],
                _ROUTES_TYPE,
            )

    def build_initials_sql(array_col: str) -> str:
        return f"array_join(transform({array_col}, name -> rpad(name, 1)), '', ' ')"

    shape_exprs = (
        build_initials_sql("turns.role"),
        build_initials_sql("faults"),
        "span = 0",
        "span = n_spans - 1",
    )
    return find_routes_udf(*map(expr, shape_exprs))


def _merge_span_routes() -> Column:
    """Find the best routes through adjacent spans, treating each span's routes as transitions."""

    def merge_routes(span_routes: list[list[dict]], is_first: bool) -> Iterator[tuple]:
        route_lookups = [
            {chr(_FIRST_CHOICE_CODE + i): r for i, r in enumerate(candidates)}
            for candidates in span_routes
        ]
        transitions = [
            TransitionSet.of(
                Transition(code, r["source"], r["target"], r["cost"])
                for code, r in lookup.items()
            )
            for lookup in route_lookups
        ]
        for route in find_best_routes(transitions, is_first):
            child_routes = (
                lookup[code] for lookup, code in zip(route_lookups, route.audit)
            )
            yield *route, sum(child_route["n_turns"] for child_route in child_routes)

    @arrow_udf(from_arrow_type(_ROUTES_TYPE))
    def merge_routes_udf(steps: pa.Array, is_first: pa.Array) -> pa.Array:
        spans = zip(steps, is_first.to_pylist())
        return pa.array(
            [
                list(merge_routes(span_routes.as_py(), is_first_span))
                for span_routes, is_first_span in spans
            ],
            _ROUTES_TYPE,
        )

    return merge_routes_udf("steps", expr("span = 0"))
