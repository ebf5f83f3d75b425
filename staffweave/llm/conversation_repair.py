"""Repair conversation structure with minimum-cost edits, and report the faults found in each conversation.

Spark detects the faults and encodes each row as one character. Only those characters are sent to Python, where
Hirschberg's algorithm computes the edits. Long conversations are split into segments, and the same algorithm first runs
over whole segments to resolve each boundary state. The segments are then repaired in parallel, with the same result.
"""

import hashlib
import itertools
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from staffweave.llm.hirschberg import Move, Step, find_shortest_path, compose_steps
from staffweave.llm.turn_edits import (
    DELETE,
    END,
    INSERT,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    steps_by_kind,
)
from staffweave.operators.sequences import numbered
from staffweave.operators.skew import hot_keys, lookup, salted_lookup
from staffweave.session import register_pickle_by_value
from staffweave.storage import (
    materialize,
    materialize_with_metrics,
    releases_intermediates,
)

register_pickle_by_value(__name__)

SEGMENT_ROWS = 2048
FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_KEY = ["conv_id", "segment"]
_CLOSING_SEGMENT = 2**63 - 1
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "letter": pa.string(),
            "role": pa.string(),
            "cost": pa.int64(),
            "row": pa.int32(),
        }
    )
)
_MOVES_TYPE = pa.list_(pa.struct(dict.fromkeys(Move._fields, pa.int64())))


@releases_intermediates
def repair_conversations(
    turns: DataFrame, costs: EditCosts | None = None, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Edit each conversation so that it is empty or has an optional system turn followed by user/assistant pairs.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Rows are ordered by turn, role
    and text, nulls first. Rows with a null `conv_id` form one conversation. Each row is flagged with the first of the
    `FAULTS` that applies: its text is null or whitespace, an earlier row has the same role and text (including exact
    duplicate rows), or it does not end in `.`, `!` or `?`. Blank and duplicate rows are always deleted. Roles are
    matched on their first letter, and a null role is never valid. Ties between minimum-cost edit sequences are broken
    by the ASCII order of their letter codes.

    Returns one row per `conv_id` and `segment` of at most `segment_rows` rows, with the arrays `given` (the input rows
    and their `fault`), `edits` and `repaired`, plus `is_whole`, which is true if the conversation was not split. Empty
    input returns no rows.
    """
    if segment_rows < 2:
        raise ValueError("A segment holds at least two rows")
    steps = steps_by_kind(costs or EditCosts())
    df = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
    )
    long_conv_ids = (
        df.groupBy("conv_id")
        .count()
        .where(col("count") > segment_rows)
        .select("conv_id")
    )
    long_conv_ids, metrics = materialize_with_metrics(
        long_conv_ids, conversations=count("*")
    )
    if not metrics["conversations"]:
        return _repair_segments(_build_single_segment(df), steps)
    skewed_keys = hot_keys(df, "conv_id")
    short_df, long_df = (
        salted_lookup(df, long_conv_ids, "conv_id", how, hot=skewed_keys)
        for how in ("left_anti", "left_semi")
    )
    return _repair_segments(_build_single_segment(short_df), steps).union(
        _repair_segments(_split_into_segments(long_df, steps, segment_rows), steps)
    )


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode `repair_conversations` output into turns. Sort by `segment` and `place`; `turn` is null if inserted."""
    exploded = repairs.select(
        *_SEGMENT_KEY, posexplode("repaired").alias("place", "repaired")
    )
    return exploded.select(*_SEGMENT_KEY, "place", "repaired.*")


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_conversations` output per conversation, with an empty row for each id only in `expected`.

    Counts missing turn numbers (`gaps`), each of the `FAULTS`, and invalid role transitions between adjacent rows
    (`illegal`). `cost` is the total edit cost and `audit` lists the edits' letter codes. `repaired_sha256` is the
    hash of the `role:text` lines. SHA-256 must be computed sequentially, so all segments of a conversation are
    streamed through one task.
    """
    transcript = expr(
        "array_join(transform(repaired, each -> each.role || ':' || each.text), '\\n')"
    )
    initials = array_join("given.initial", "")
    audit = array_join("edits.letter", "")
    with_turns = repairs.withColumn(
        "turns", expr("array_sort(array_distinct(array_compact(given.turn)))")
    )
    segment_stats = with_turns.select(
        "conv_id",
        expr("array_compact(array(array_min(turns), array_max(turns))) AS outer_turns"),
        expr("greatest(size(turns) - 2, 0) AS inner_turns"),
        *(
            expr(f"size(filter(given.fault, fault -> fault = '{fault}')) AS {fault}")
            for fault in FAULTS
        ),
        expr("aggregate(edits.cost, 0L, (total, cost) -> total + cost) AS cost"),
        struct("segment", initials.alias("initials"), audit.alias("audit")).alias(
            "part"
        ),
        when(col("is_whole"), sha2(transcript, 256)).alias("digest"),
    )
    split_segments = repairs.where("NOT is_whole AND size(repaired) > 0").withColumn(
        "lines", transcript.cast("binary")
    )
    sorted_segments = (
        split_segments.select(*_SEGMENT_KEY, "lines")
        .repartition("conv_id")
        .sortWithinPartitions(*_SEGMENT_KEY)
    )
    digests = sorted_segments.mapInArrow(
        _compute_digests, segment_stats.select("conv_id", "digest").schema
    )
    segment_stats = segment_stats.unionByName(digests, allowMissingColumns=True)
    if expected is not None:
        segment_stats = segment_stats.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )

    totals = segment_stats.groupBy("conv_id").agg(
        array_distinct(flatten(collect_list("outer_turns"))).alias("outer_turns"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("inner_turns", *FAULTS, "cost")
        ),
        sort_array(collect_list("part")).alias("parts"),
        F.max("digest").alias("digest"),
    )
    gaps = "try_subtract(array_max(outer_turns), array_min(outer_turns)) - (size(outer_turns) + inner_turns - 1)"
    return totals.withColumn("initials", array_join("parts.initials", "")).selectExpr(
        "conv_id",
        f"if(size(outer_turns) = 0, 0, {gaps}) AS gaps",
        *FAULTS,
        "bigint(regexp_count(initials, '(?!su|ua|au).(?=.)')) AS illegal",
        "cost",
        "array_join(parts.audit, '') AS audit",
        "coalesce(digest, sha2('', 256)) AS repaired_sha256",
    )


def _build_single_segment(df: DataFrame) -> DataFrame:
    grouped = _group_turns(df.withColumn("seen_before", lit(False)), ["conv_id"])
    segment_columns = {
        "segment": lit(0).cast("long"),
        "is_whole": lit(True),
        "source": lit(START),
        "target": lit(START),
    }
    return grouped.withColumns({**segment_columns, "kinds": concat("kinds", lit(END))})


def _split_into_segments(
    df: DataFrame, steps: Mapping[str, Step], segment_rows: int
) -> DataFrame:
    """Split each conversation into segments, append an empty closing segment, and resolve the boundary states."""
    segmented = numbered(df, "segment", "conv_id", "turn", "role", "text").withColumns(
        {
            "segment": expr(f"segment div {segment_rows}"),
            "message": sha2(to_json(struct("role", "text")), 256),
        }
    )
    segment_messages = segmented.select(*_SEGMENT_KEY, "message").distinct()
    in_earlier_segment = col("segment") > F.min("segment").over(
        Window.partitionBy("conv_id", "message")
    )
    duplicates = segment_messages.withColumn("seen_before", in_earlier_segment).where(
        "seen_before"
    )
    grouped = _group_turns(
        lookup(segmented, duplicates, segment_messages.columns), _SEGMENT_KEY
    )

    closing_columns = {
        "segment": lit(_CLOSING_SEGMENT),
        "given": array(),
        "kinds": lit(END),
    }
    segments = materialize(
        grouped.unionByName(
            segmented.select("conv_id").distinct().withColumns(closing_columns)
        )
    )

    def compute_segment_moves(kinds: pa.Array) -> pa.Array:
        return pa.array(
            [
                compose_steps([steps[kind] for kind in segment_kinds])
                for segment_kinds in kinds.to_pylist()
            ],
            _MOVES_TYPE,
        )

    segment_moves = segments.select(
        *_SEGMENT_KEY,
        arrow_udf(compute_segment_moves, from_arrow_type(_MOVES_TYPE))("kinds").alias(
            "moves"
        ),
    )
    boundary_states = materialize(_resolve_boundary_states(segment_moves, segment_rows))
    return lookup(segments, boundary_states, _SEGMENT_KEY).withColumn(
        "is_whole", lit(False)
    )


def _resolve_boundary_states(segment_moves: DataFrame, fan_in: int) -> DataFrame:
    """Compute each segment's start (`source`) and end (`target`) state from the segments' `moves`.

    No task processes more than `fan_in` segments of a conversation. If there are more, adjacent segments are merged
    into parent segments, whose states are resolved first.
    """
    segment_moves = materialize(segment_moves)
    is_top_level = (
        segment_moves.groupBy("conv_id").count().where(col("count") > fan_in).isEmpty()
    )
    parents = segment_moves.groupBy(
        "conv_id",
        expr("0L" if is_top_level else f"segment div {fan_in}").alias("wider"),
    ).agg(sort_array(collect_list(struct("segment", "moves"))).alias("parts"))
    parents = parents.withColumnRenamed("wider", "segment")
    if is_top_level:
        with_states = parents.withColumns({"source": lit(START), "target": lit(START)})
    else:
        moves = arrow_udf(_compose_moves, from_arrow_type(_MOVES_TYPE))("parts.moves")
        with_states = lookup(
            parents,
            _resolve_boundary_states(
                parents.select(*_SEGMENT_KEY, moves.alias("moves")), fan_in
            ),
            _SEGMENT_KEY,
        )
    path = arrow_udf(_find_shortest_paths, from_arrow_type(_MOVES_TYPE))(
        "parts.moves", "source", "target"
    )
    selected_moves = with_states.withColumn("path", path).select(
        "conv_id", inline(arrays_zip("parts", "path"))
    )
    return selected_moves.select(
        "conv_id", "parts.segment", "path.source", "path.target"
    )


def _group_turns(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each key's sorted rows (`given`) and their `kinds`. `seen_before` flags cross-segment duplicates."""
    is_duplicate = (
        row_number().over(Window.partitionBy(*keys, "role", "text").orderBy("turn")) > 1
    )
    last_character = right(rtrim(coalesce("text", lit("")), lit(" \t\n\v\f\r")), lit(1))
    flagged = df.repartition(*keys).withColumns(
        {"is_copy": is_duplicate, "last": last_character}
    )
    fault = (
        when(col("last") == "", "blank")
        .when(col("is_copy") | col("seen_before"), "duplicate")
        .when(~col("last").isin(".", "!", "?"), "truncated")
    )
    initial = expr(
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER_ROLE}')"
    )
    row = struct(
        "turn",
        "role",
        "text",
        "is_copy",
        fault.alias("fault"),
        initial.alias("initial"),
    )
    kind = f"nvl2(row.fault, if(row.fault = 'truncated', upper(row.initial), '{UNUSABLE}'), row.initial)"
    grouped = flagged.groupBy(*keys).agg(sort_array(collect_list(row)).alias("given"))
    return grouped.withColumn(
        "kinds", expr(f"array_join(transform(given, row -> {kind}), '')")
    )


def _repair_segments(segments: DataFrame, steps: Mapping[str, Step]) -> DataFrame:
    def compute_edits(kinds: str, source: int, target: int) -> list[tuple]:
        path = find_shortest_path([steps[kind] for kind in kinds], source, target)
        return [
            (*edit, None if edit.letter == INSERT else row_index)
            for row_index, move in enumerate(path)
            for edit in move.label
        ]

    def compute_batch_edits(
        kinds: pa.Array, sources: pa.Array, targets: pa.Array
    ) -> pa.Array:
        """Solve each distinct (kinds, source, target) pattern once, as most conversations in a batch share a few."""
        patterns = list(
            zip(
                kinds.to_pylist(), sources.to_pylist(), targets.to_pylist(), strict=True
            )
        )
        pattern_ids = {
            pattern: index for index, pattern in enumerate(dict.fromkeys(patterns))
        }
        return pa.array(
            [compute_edits(*pattern) for pattern in pattern_ids], _EDITS_TYPE
        ).take([pattern_ids[pattern] for pattern in patterns])

    def apply_edit(edit: Column) -> Column:
        original = col("given")[edit["row"]]
        role = coalesce(edit["role"], original["role"])
        text = coalesce(original["text"], lit(""))
        return struct(
            original["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    with_edits = segments.withColumn(
        "edits",
        arrow_udf(compute_batch_edits, from_arrow_type(_EDITS_TYPE))(
            "kinds", "source", "target"
        ),
    )
    repaired = transform(
        F.filter("edits", lambda edit: edit["letter"] != DELETE), apply_edit
    )
    return with_edits.select(
        *_SEGMENT_KEY, "is_whole", "given", "edits", repaired.alias("repaired")
    )


def _compose_moves(runs: pa.Array) -> pa.Array:
    return pa.array([compose_steps(_to_steps(run)) for run in runs], _MOVES_TYPE)


def _find_shortest_paths(
    runs: pa.Array, sources: pa.Array, targets: pa.Array
) -> pa.Array:
    problems = zip(
        map(_to_steps, runs), sources.to_pylist(), targets.to_pylist(), strict=True
    )
    return pa.array([find_shortest_path(*problem) for problem in problems], _MOVES_TYPE)


def _to_steps(run: pa.ListScalar) -> list[Step]:
    return [[Move(**move) for move in step] for step in run.as_py()]


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        segment
        for batch in batches
        for segment in zip(batch["conv_id"], batch["lines"], strict=True)
    )
    for conv_id, conv_segments in itertools.groupby(
        segments, lambda segment: segment[0]
    ):
        digest = hashlib.sha256()
        for index, (_, lines) in enumerate(conv_segments):
            digest.update(b"\n" * bool(index) + lines.as_py())
        yield pa.record_batch(
            {"conv_id": pa.repeat(conv_id, 1), "digest": [digest.hexdigest()]}
        )
