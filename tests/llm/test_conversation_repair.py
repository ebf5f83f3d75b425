"""All chat turns here are made up for the tests."""

import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffweave.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from staffweave.llm.hirschberg import Move, find_shortest_path, compose_steps
from staffweave.llm.turn_edits import END, START, EditCosts, steps_by_kind
from staffweave.session import session_settings
from tests.llm.corpora import with_conflicting_columns
from tests.llm.repairs import REPORT_COLUMNS, find_min_cost_repair, reference_report
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant", "system", "tool", "User", "admin", "", " ", None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "Again.",
    "Again.",
    "Cut off",
    "Cut off",
    "Why? \n",
    "End. ",
    "é😀!",
]

small_step_costs = st.dictionaries(
    st.tuples(st.integers(0, 2), st.integers(0, 2)), st.integers(0, 2), min_size=6
).map(
    lambda costs: [
        Move(*states, cost, label) for label, (states, cost) in enumerate(costs.items())
    ]
)


def generate_conversation(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    return [
        (
            conv_id,
            rng.choice([turn] * 12 + [turn + 1, turn + 9, -turn, None]),
            ROLES[turn % 2] if rng.random() < 0.7 else rng.choice(ROLES),
            (
                f"Turn {turn}."
                if rng.random() < 0.7
                else rng.choice([*EDGE_CASE_TEXTS, f"Turn {turn}"])
            ),
        )
        for turn in range(num_turns)
    ]


def reference_reports(rows: list[tuple], costs: EditCosts | None = None) -> list[tuple]:
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(tuple(row))
    return [
        reference_report(conv_id, turns, costs) for conv_id, turns in grouped.items()
    ]


@given(
    st.lists(small_step_costs, min_size=2, max_size=4),
    st.integers(0, 2),
    st.integers(0, 2),
)
@settings(deadline=None)
def test_shortest_path_matches_brute_force_including_composed_steps(steps, start, end):
    def is_connected(path) -> bool:
        return [start, *(move.target for move in path)] == [
            *(move.source for move in path),
            end,
        ]

    if paths := list(filter(is_connected, itertools.product(*steps))):
        best = min(
            paths,
            key=lambda path: (
                sum(move.cost for move in path),
                [move.label for move in path],
            ),
        )
        assert find_shortest_path(steps, start, end) == list(best)
        assert (
            find_shortest_path([compose_steps(steps[:-1]), steps[-1]], start, end)[-1]
            == best[-1]
        )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 2, 2, 0), EditCosts(0, 9, 1, 3)]
)
def test_min_cost_edit_script_matches_reference_for_all_short_conversations(costs):
    steps = steps_by_kind(costs)
    for num_turns in range(5):
        for kinds in itertools.product("suaoSUA-", repeat=num_turns):
            texts = (
                "" if kind == "-" else str(n) + "." * kind.islower()
                for n, kind in enumerate(kinds)
            )
            rows = [
                (0, kind.lower(), text) for kind, text in zip(kinds, texts, strict=True)
            ]
            path = find_shortest_path(
                [steps[kind] for kind in (*kinds, END)], START, START
            )
            audit = "".join(edit.letter for move in path for edit in move.label)
            assert (sum(move.cost for move in path), audit) == find_min_cost_repair(
                rows, costs
            )[:2]


def test_worked_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hello?")] * 2,
        (2, "user", "Hi!"),
        (5, "user", " "),
    ]
    repairs_df = repair_conversations(
        table(spark, SCHEMA, [(7, *turn) for turn in turns])
    )
    assert build_repair_report(repairs_df).first()[:8] == (7, 2, 1, 1, 0, 3, 5, "KKDRD")
    assert collect_sorted_rows(
        get_repaired_turns(repairs_df), "place", "turn", "role", "text"
    ) == [
        (0, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (2, 2, "assistant", "Hi!"),
    ]


@pytest.mark.parametrize(
    ("segment_rows", "costs"),
    [(2048, EditCosts()), (7, EditCosts()), (30, EditCosts(3, 4, 2, 1))],
)
def test_reports_match_reference_regardless_of_segment_size(
    spark, rng, segment_rows, costs
):
    rows = [
        row
        for conv_id in range(300)
        for row in generate_conversation(rng, conv_id, rng.randint(1, 12))
    ]
    rows += (
        generate_conversation(rng, -1, 400)
        + generate_conversation(rng, None, 50)
        + [(-2, None, None, None)]
    )
    rows += [(-3, 0, "user", "Same.")] * 70 + [
        (-3, 1, "assistant", "word " * 200_000 + "end.")
    ]
    rows += [(-4, None, ROLES[n % 2], f"No turn {n}.") for n in range(40)] + [
        (-5, n, "user", "") for n in range(40)
    ]
    rng.shuffle(rows)
    turns_df = with_conflicting_columns(table(spark, SCHEMA, rows)).withColumnRenamed(
        "shard", "segment"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        repairs_df = repair_conversations(turns_df, costs, segment_rows)
        assert_same_rows(
            build_repair_report(repairs_df).select(*REPORT_COLUMNS).collect(),
            reference_reports(rows, costs),
        )
        assert repairs_df.selectExpr("max(size(given))").first()[0] <= segment_rows


def test_inserted_turns_have_empty_text_and_null_turn_number(spark):
    turns_df = table(spark, SCHEMA, [(1, 4, "system", "Be brief.")])
    repairs_df = repair_conversations(turns_df, EditCosts(delete=99, rerole=99))
    assert collect_sorted_rows(
        get_repaired_turns(repairs_df), "place", "turn", "role", "text"
    ) == [
        (0, 4, "system", "Be brief."),
        (1, None, "user", ""),
        (2, None, "assistant", ""),
    ]


def test_text_is_shuffled_once_for_typical_conversations(spark, rng):
    plan = get_executed_plan(
        build_repair_report(
            repair_conversations(table(spark, SCHEMA, generate_conversation(rng, 1, 9)))
        )
    )
    # The second shuffle only moves one small row per conversation.
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (2, 1)


def test_empty_table_reports_only_expected_conversations(spark):
    repairs_df = repair_conversations(table(spark, SCHEMA, []))
    assert (
        build_repair_report(repairs_df).collect()
        == get_repaired_turns(repairs_df).collect()
        == []
    )
    expected_ids_df = table(spark, "conv_id long", [(1,), (1,), (None,)])
    assert collect_sorted_rows(build_repair_report(repairs_df, expected_ids_df)) == [
        reference_report(None, []),
        reference_report(1, []),
    ]


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="free"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="two rows"):
        repair_conversations(table(spark, SCHEMA, []), segment_rows=1)
