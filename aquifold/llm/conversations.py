"""Minimum-cost repair of conversation structure, using dynamic programming over a Re-Pair grammar.

Spark sorts the turns, detects faults, and encodes each turn's role and fault as a symbol. Only these symbols are sent
to Python, where all conversations in a batch share one grammar and its transfer matrices.

The unit of work is a *segment* of bounded size. A typical conversation fits in one segment, and its texts are shuffled
once. Longer ones are ranked using range partitioning and split. Their segment matrices are then multiplied level by
level to find the automaton state at each boundary, so the repair stays optimal and no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import sql_literal
from aquifold.llm.batches import column, apply_in_chunks, text_or_empty
from aquifold.llm.grammar import Grammar, TransferMatrices, multiply_chain
from aquifold.llm.turn_edits import (
    END,
    FAULT_TYPES,
    ROLE_INITIALS,
    START,
    STATES,
    EditCosts,
    TurnEdits,
)
from aquifold.operators.columns import with_column_evaluated_once
from aquifold.operators.joins import join_null_safe
from aquifold.operators.ranking import running_total_by_range
from aquifold.operators.sets import union_all
from aquifold.workspace import (
    BROADCAST_LIMIT,
    materialize_with_metric,
    materialize,
    target_partition_count,
)

SEGMENT_TURNS = 512
# Each multiple of this many bytes of text counts as one extra turn towards the segment size.
BYTES_PER_TURN = 8 * 2**10
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_HAS_CONTENT_PATTERN = sql_literal(r"[^\x20\x09-\x0D]")
_SENTENCE_END_PATTERN = sql_literal(r"[.!?][\x20\x09-\x0D]*+\z")
_VALID_ROLE_PAIR_PATTERN = sql_literal("[sa](?=u)|u(?=a)")
_MATRIX_SHAPE = 2, len(STATES), len(STATES)
_STEP_TYPE = pa.struct({"at": pa.int32(), "edit": pa.string(), "role": pa.string()})
_REPAIR_ARROW_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP_TYPE)}
)
_REPAIR_SPARK_TYPE = (
    "cost long, audit string, steps array<struct<at int, edit string, role string>>"
)
_SYMBOLS_SQL = f"IF(is_last, array_append(turns.symbol, {END}), turns.symbol)"
_DEFAULT_BOUNDARY_EXPRS = (
    f"{START} AS start",
    f"{START} AS finish",
    "cast(NULL AS struct<turn long, symbol int>) AS previous",
)


def repair_conversations(
    turns: DataFrame,
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: EditCosts = EditCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return one row per ``key`` and ``segment`` with the repaired ``turns``, edit ``audit`` and ``COUNT_COLUMNS``.

    Each repaired turn has ``turn`` (null if inserted), ``role``, ``text`` and ``edit`` fields. Ties between equal-cost
    repairs go to the lexicographically smallest audit. ``is_whole`` is true for single-segment conversations.

    Only a turn's first matching fault is counted: *blank* (only ASCII whitespace), *duplicate* (same role and text as
    an earlier turn) or *truncated* (does not end in . ! or ?). Blank and duplicate turns are always deleted.
    ``illegal`` counts invalid role transitions between adjacent turns, and ``gaps`` counts missing turn numbers. Roles
    are identified by their first letter.

    Turns are sorted by number (nulls first), then by role and text, so a repeated row is a duplicate. A null role or
    text is treated as empty, and rows with a null key form one conversation. Texts are read in full regardless of
    length. Other columns are ignored, and empty input produces empty output.
    """
    if segment_turns < 2:
        raise ValueError("a segment must have room for two turns")
    turns_df = turns.select(
        F.struct(column(key).alias("key")).alias("id"),
        column(turn).cast("long").alias("turn"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
    ).withColumn("weight", F.expr(f"1 + octet_length(text) div {BYTES_PER_TURN}"))
    sizes_df = (
        turns_df.groupBy("id")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > segment_turns)
    )
    oversized_df, (oversized_count, max_weight) = materialize_with_metric(
        materialize, sizes_df, "array(count(*), max(weight))"
    )

    edits = TurnEdits(costs)
    if not oversized_count:
        return _repair_segments(_build_single_segments(turns_df), edits, key)
    oversized_df = (
        F.broadcast(oversized_df)
        if oversized_count <= BROADCAST_LIMIT
        else oversized_df
    )
    segments_df = _split_into_segments(
        turns_df.join(oversized_df, "id", "left_semi"), segment_turns
    )
    with_states_df = _add_boundary_states(
        segments_df, edits, max_weight // segment_turns, segment_turns
    )
    return _repair_segments(
        _build_single_segments(
            turns_df.join(oversized_df, "id", "left_anti")
        ).unionByName(with_states_df),
        edits,
        key,
    )


def summarize_repairs(segments_df: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return one row per conversation with its ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The hash covers the conversation's ``role:text`` lines. ``segments_df`` is read twice, so materialize it first.
    SHA-256 cannot be parallelized, so the segments of a long conversation are streamed through a single task, one
    batch at a time. The audit takes one byte per turn.
    """
    lines_sql = "array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\\n')"
    segments_df = segments_df.withColumn("id", F.struct(column(key).alias("key")))
    stats_df = segments_df.selectExpr(
        "id",
        "segment",
        "audit",
        *COUNT_COLUMNS,
        f"IF(is_whole, sha2({lines_sql}, 256), NULL) AS digest",
    )
    parts_df = segments_df.where("NOT is_whole AND size(turns) > 0").selectExpr(
        "id", "segment", f"{lines_sql} AS lines"
    )
    sorted_parts_df = parts_df.repartition("id").sortWithinPartitions("id", "segment")
    digests_df = sorted_parts_df.mapInArrow(
        _hash_conversation_parts, stats_df.select("id", "digest").schema
    )
    return (
        union_all(stats_df, digests_df)
        .groupBy(F.col("id.key").alias(key))
        .agg(
            *(F.try_sum(name).alias(name) for name in COUNT_COLUMNS),
            F.expr(
                "array_join(sort_array(collect_list(struct(segment, audit))).audit, '') AS audit"
            ),
            F.expr("coalesce(max(digest), sha2('', 256)) AS repaired_sha256"),
        )
    )


def _turn_with_symbol_sql(turn: str, is_duplicate_sql: str) -> str:
    """Return SQL that adds a ``symbol`` field to the struct ``turn``."""
    fault_sql = f"""CASE
        WHEN {turn}.text NOT RLIKE {_HAS_CONTENT_PATTERN} THEN {FAULT_TYPES.index("blank")}
        WHEN {is_duplicate_sql} THEN {FAULT_TYPES.index("duplicate")}
        WHEN {turn}.text NOT RLIKE {_SENTENCE_END_PATTERN} THEN {FAULT_TYPES.index("truncated")}
        ELSE {FAULT_TYPES.index("sound")}
    END"""
    role_cases_sql = " ".join(
        f"WHEN '{initial}' THEN {index}" for index, initial in enumerate(ROLE_INITIALS)
    )
    symbol_sql = f"{fault_sql} * {len(ROLE_INITIALS)} + CASE left({turn}.role, 1) {role_cases_sql} ELSE {ROLE_INITIALS.index('?')} END"
    return f"struct({turn}.turn AS turn, {turn}.role AS role, {turn}.text AS text, {symbol_sql} AS symbol)"


def _build_single_segments(turns_df: DataFrame) -> DataFrame:
    """Build one segment per conversation known to fit in one. Each begins and ends in the ``START`` state."""
    is_duplicate_sql = "exists(slice(turns, 1, at), earlier -> earlier.text = t.text AND earlier.role = t.role)"
    grouped_df = turns_df.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    )
    return grouped_df.selectExpr(
        "id",
        "0L AS segment",
        f"transform(turns, (t, at) -> {_turn_with_symbol_sql('t', is_duplicate_sql)}) AS turns",
        "true AS is_last",
        *_DEFAULT_BOUNDARY_EXPRS,
    )


def _split_into_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments. Segment numbers increase with position, but large turns can leave gaps."""
    # The serial number is only a tiebreaker for otherwise identical rows.
    keyed_df = turns_df.selectExpr(
        "id",
        "weight",
        "struct(turn, role, text, monotonically_increasing_id() AS serial) AS t",
    )
    ranked_df = running_total_by_range(
        keyed_df, ["id"], "t", "weight", target_partition_count(turns_df.sparkSession)
    ).selectExpr(
        "id",
        "t",
        "running_total - weight AS place",
        "running_total = group_total AS is_last",
        "unhex(sha2(concat(length(t.role), ':', t.role, t.text), 256)) AS said",
    )
    first_seen_df = ranked_df.groupBy("id", "said").agg(
        F.min("place").alias("first_place")
    )
    encoded_turn_sql = (
        f"struct(place, {_turn_with_symbol_sql('t', 'place > first_place')} AS marked)"
    )
    segments_df = (
        join_null_safe(ranked_df, first_seen_df, ["id", "said"])
        .groupBy("id", F.expr(f"place div {segment_turns} AS segment"))
        .agg(
            F.expr(f"sort_array(collect_list({encoded_turn_sql})).marked AS turns"),
            F.expr("bool_or(is_last) AS is_last"),
        )
    )
    return materialize(segments_df)


def _add_boundary_states(
    segments_df: DataFrame, edits: TurnEdits, max_segment: int, fan_in: int
) -> DataFrame:
    """Add each segment's ``start`` and ``finish`` states in the minimum-cost repair, and its ``previous`` turn."""
    matrices_df = segments_df.select(
        "id",
        "segment",
        apply_in_chunks(
            partial(_compute_segment_matrices, edits),
            F.expr(_SYMBOLS_SQL),
            "array<double>",
        ).alias("matrix"),
        F.expr(
            "element_at(transform(turns, t -> struct(t.turn AS turn, t.symbol AS symbol)), -1) AS last"
        ),
    )
    return segments_df.join(
        _compute_boundary_states(matrices_df, max_segment, fan_in), ["id", "segment"]
    )


def _compute_boundary_states(
    matrices_df: DataFrame, max_segment: int, fan_in: int
) -> DataFrame:
    """Tree-reduce each conversation's matrices, ``fan_in`` at a time, then propagate the boundary states back down."""
    members_agg = F.expr(
        "sort_array(collect_list(struct(segment AS number, matrix, last))) AS members"
    )
    groups_df = materialize(
        matrices_df.groupBy("id", F.expr(f"segment div {fan_in} AS segment")).agg(
            members_agg
        )
    )
    if max_segment < fan_in:
        groups_df = groups_df.selectExpr("*", *_DEFAULT_BOUNDARY_EXPRS)
    else:
        product_col = apply_in_chunks(
            _multiply_matrix_chains, F.flatten("members.matrix"), "array<double>"
        )
        next_level_df = groups_df.select(
            "id",
            "segment",
            product_col.alias("matrix"),
            F.expr("element_at(members, -1).last AS last"),
        )
        groups_df = groups_df.join(
            _compute_boundary_states(next_level_df, max_segment // fan_in, fan_in),
            ["id", "segment"],
        )
    route_col = F.expr(
        "concat(array(double(start)), flatten(members.matrix), array(double(finish)))"
    )
    return groups_df.withColumn(
        "states", apply_in_chunks(_trace_chain_states, route_col, "array<int>")
    ).selectExpr(
        "id",
        """inline(transform(members, (member, at) -> struct(
            member.number AS segment, states[at] AS start, states[at + 1] AS finish,
            IF(at = 0, previous, members[at - 1].last) AS previous)))""",
    )


def _repair_segments(segments_df: DataFrame, edits: TurnEdits, key: str) -> DataFrame:
    route_col = F.expr(f"concat(array(start), {_SYMBOLS_SQL}, array(finish))")
    role_initial_sql = (
        f"substr('{ROLE_INITIALS}', symbol % {len(ROLE_INITIALS)} + 1, 1)"
    )
    repair_col = apply_in_chunks(
        partial(_find_min_cost_repairs, edits), F.col("route"), _REPAIR_SPARK_TYPE
    )
    repaired_df = with_column_evaluated_once(
        segments_df, "route", route_col
    ).withColumn("repair", repair_col)
    repaired_df = repaired_df.selectExpr(
        "*",
        "array_distinct(array_compact(array_prepend(turns.turn, previous.turn))) AS numbers",
        f"array_join(transform(array_prepend(turns.symbol, previous.symbol), symbol -> {role_initial_sql}), '') AS initials",
    )
    turn_span_sql = "try_subtract(array_max(numbers), array_min(numbers))"
    fault_count_exprs = (
        f"bigint(size(filter(turns, t -> t.symbol div {len(ROLE_INITIALS)} = {FAULT_TYPES.index(name)}))) AS {name}"
        for name in ("blank", "duplicate", "truncated")
    )
    return repaired_df.selectExpr(
        "id.key",
        "segment",
        "segment = 0 AND is_last AS is_whole",
        """transform(repair.steps, step -> struct(
            IF(step.edit = 'I', NULL, turns[step.at].turn) AS turn, coalesce(step.role, turns[step.at].role) AS role,
            IF(step.edit = 'I', '', turns[step.at].text) AS text, step.edit AS edit)) AS turns""",
        f"IF(size(numbers) = 0, 0, {turn_span_sql} - (size(numbers) - 1)) AS gaps",
        *fault_count_exprs,
        f"bigint(length(initials) - 1 - regexp_count(initials, {_VALID_ROLE_PAIR_PATTERN})) AS illegal",
        "repair.cost",
        "repair.audit",
    ).withColumnRenamed("key", key)


def _build_transfer_matrices(
    edits: TurnEdits, sequences: Iterable[tuple[int, ...]]
) -> tuple[TransferMatrices, dict[tuple[int, ...], int]]:
    """Build one grammar for the distinct sequences. Return its transfer matrices and each sequence's root symbol."""
    distinct_sequences = list(dict.fromkeys(sequences))
    grammar = Grammar.of(distinct_sequences, len(edits.matrices))
    return TransferMatrices(grammar, edits.matrices), dict(
        zip(distinct_sequences, grammar.roots)
    )


def _find_min_cost_repairs(edits: TurnEdits, routes: pa.Array) -> pa.Array:
    """Return the minimum-cost repair for each route, given as ``[start state, *segment symbols, end state]``.

    Each step's ``at`` field is the index of the turn it applies to.
    """
    route_ids: dict[tuple[int, ...], int] = {}
    repair_indices = [
        route_ids.setdefault(tuple(route), len(route_ids))
        for route in routes.to_pylist()
    ]
    (transfers, roots), repairs = (
        _build_transfer_matrices(edits, (route[1:-1] for route in route_ids)),
        [],
    )
    for route in route_ids:
        scripts = [
            edits.scripts[transition]
            for transition in transfers.moves(roots[route[1:-1]], route[0], route[-1])
        ]
        costs, audits, output_turns = zip(*scripts)
        steps = [
            (turn_index, edit, role)
            for turn_index, outputs in enumerate(output_turns)
            for edit, role in outputs
        ]
        repairs.append((sum(costs), "".join(audits), steps))
    return pa.array(repairs, _REPAIR_ARROW_TYPE).take(repair_indices)


def _compute_segment_matrices(edits: TurnEdits, symbols: pa.Array) -> pa.Array:
    sequences = list(map(tuple, symbols.to_pylist()))
    transfers, roots = _build_transfer_matrices(edits, sequences)
    return pa.array(
        [transfers.matrices[roots[sequence]].ravel() for sequence in sequences]
    )


def _multiply_matrix_chains(groups: pa.Array) -> pa.Array:
    chains = (
        multiply_chain(np.reshape(matrices, (-1, *_MATRIX_SHAPE)))
        for matrices in groups.to_pylist()
    )
    return pa.array([transfers.matrices[root].ravel() for transfers, root in chains])


def _trace_chain_states(routes: pa.Array) -> pa.Array:
    """Return the states on the minimum-cost path of each route, given as ``[start state, *matrices, end state]``."""
    paths = []
    for start, *matrices, finish in routes.to_pylist():
        transfers, root = multiply_chain(np.reshape(matrices, (-1, *_MATRIX_SHAPE)))
        paths.append(
            [
                int(start),
                *(
                    state
                    for _, _, state in transfers.moves(root, int(start), int(finish))
                ),
            ]
        )
    return pa.array(paths, pa.list_(pa.int32()))


def _hash_conversation_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in zip(batch["id"], batch["lines"]))
    for conversation_id, conversation_parts in groupby(parts, itemgetter(0)):
        digest = hashlib.sha256()
        for index, (_, lines) in enumerate(conversation_parts):
            digest.update(b"\n" * bool(index) + lines.as_buffer())
        yield pa.record_batch(
            {"id": pa.repeat(conversation_id, 1), "digest": [digest.hexdigest()]}
        )
