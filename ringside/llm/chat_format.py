"""Deduplicate and format chat logs for training, using only DataFrame operations.

A chat service logs the full conversation with every reply, so most logged conversations are a
prefix of a longer one. Each turn gets a rolling hash of all turns up to and including it. A
conversation whose final hash appears partway through another is a prefix, and is dropped by an
anti-join. Only hashes are compared, and only the remaining conversations are rendered.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringside.functions.sql import let, literal, literals, quote
from ringside.llm.prefix_sums import prefix_sums
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

# Maximum number of turns collected into one array when the output has one row per turn.
_TURN_BATCH_SIZE = 1024

# Number of salt buckets used to pre-aggregate identical prefixes before the final aggregation.
_LANES = 16

_TURN_COLS = ["conv_id", "turn", "role", "digest"]
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening`` with the role substituted, then the text, then ``closing``.

    Defaults to ChatML. The text and closing of each turn in ``trained_roles`` are training targets.

    To prevent turn injection, any ``markers`` in a text or role are escaped with a backslash after
    their first character, and line breaks in a role are replaced with spaces.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    trained_roles: Collection[str] = ("assistant",)
    markers: Collection[str] = ("<|im_start|>", "<|im_end|>")

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs at least two characters, and no backslash")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Combine ``drop_prefix_conversations`` and ``render_conversations``, saving one text shuffle."""
    turns = _normalize_turns(turns, id_col, turn_col, role_col, text_col)
    return _render_parts(_maximal_parts(turns, part_turns), template)


def drop_prefix_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Drop conversations that are a prefix of a longer one. Among duplicates, keep the smallest id.

    Returns one row per turn: ``conv_id``, zero-based ``position``, ``role`` and ``text``.
    Conversations are compared by their ordered roles and texts, regardless of turn numbering.
    Duplicate rows count once. Distinct turns that share a number are all kept, ordered by role and
    then by the text's SHA-256. Null turn numbers sort last. A null text becomes empty, and a null
    role becomes ``unknown``. Turns with a null conversation id are dropped.
    """
    parts = _maximal_parts(
        _normalize_turns(turns, id_col, turn_col, role_col, text_col), _TURN_BATCH_SIZE
    )
    return parts.selectExpr(
        *_PART_KEYS, "posexplode(turns) AS (place, said)"
    ).selectExpr(
        "conv_id",
        f"part * {_TURN_BATCH_SIZE} + place AS position",
        "said.role",
        "said.text",
    )


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render the output of ``drop_prefix_conversations`` as text, with the spans to train on.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``. Each span has
    zero-based ``start`` and ``end`` offsets in code points.

    By default, each conversation is a single row with ``part`` 0. If conversations may be too large
    for one row, set ``part_turns`` to split them into parts of at most that many turns.
    """
    turns_with_part = derive(turns, part=_part_number(part_turns))
    sorted_turns = "sort_array(collect_list(struct(position, role, text)))"
    return _render_parts(
        aggregate_by(turns_with_part, _PART_KEYS, turns=sorted_turns), template
    )


def _normalize_turns(
    turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    return turns.selectExpr(
        f"{quote(id_col)} AS conv_id",
        f"coalesce({quote(turn_col)}, {2**63 - 1}L) AS turn",
        f"coalesce({quote(role_col)}, 'unknown') AS role",
        f"coalesce({quote(text_col)}, '') AS text",
    ).filter("conv_id IS NOT NULL")


def _part_number(part_turns: int | None) -> str:
    if part_turns is not None and part_turns < 1:
        raise ValueError("A part needs at least one turn")
    return f"position DIV {part_turns}" if part_turns else "0L"


def _digest(text_expr: str) -> str:
    return f"unhex(sha2({text_expr}, 256))"


def _maximal_parts(turns: DataFrame, part_turns: int | None) -> DataFrame:
    """Return each ``part`` of each non-prefix conversation, with a sorted array of distinct ``turns``.

    Only turns after the first part need a part number lookup. As long as that lookup table is small
    enough to broadcast, grouping by part is the only shuffle of the text.
    """
    part_expr = _part_number(part_turns)
    turns = derive(turns, digest=_digest("text"))
    prefixes = derive(_prefix_hashes(turns.select(_TURN_COLS)), part=part_expr)
    prefixes = materialize(
        derive(prefixes, digest="IF(part > 0, digest, NULL)"), "prefixes"
    )
    full_hashes, proper_prefixes = (
        _first_prefix_occurrences(prefixes.filter(c))
        for c in ("is_last", "NOT is_last")
    )
    maximal = full_hashes.join(proper_prefixes.select("prefix"), "prefix", "left_anti")
    retained_keys = maximal.selectExpr(
        "last.conv_id", "explode(sequence(0, last.part)) AS part"
    )

    part_lookup = materialize(
        prefixes.filter("part > 0").select(*_TURN_COLS, "part"), "later-turns"
    )
    turns_with_part = derive(
        salted_join(turns, part_lookup, _TURN_COLS, "left"), part="coalesce(part, 0)"
    )
    parts = aggregate_by(
        turns_with_part, _PART_KEYS, turns="collect_set(struct(turn, role, text))"
    )
    sortable_turn = f"struct(t.turn, t.role, {_digest('t.text')} AS digest, t.text)"
    parts = parts.join(
        materialize(retained_keys, "kept-parts"), _PART_KEYS, "left_semi"
    )
    return derive(parts, turns=f"sort_array(transform(turns, t -> {sortable_turn}))")


def _first_prefix_occurrences(turns: DataFrame) -> DataFrame:
    """Return each distinct ``prefix`` with ``last``, the smallest ``(conv_id, part)`` it ends in.

    Common prefixes are hot keys, so the aggregation runs in two stages, salted by partition id.
    """
    salted = derive(turns, lane=f"pmod(spark_partition_id(), {_LANES})")
    partial_mins = aggregate_by(
        salted, ["prefix", "lane"], last="min(struct(conv_id, part))"
    )
    return aggregate_by(partial_mins, ["prefix"], last="min(last)").filter(
        "last IS NOT NULL"
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position``, ``is_last`` flag and rolling ``prefix`` hash.

    The hash is two running sums of 64-bit hashes of each turn and its position. The sums are
    computed over evenly sized range partitions, so a very large conversation is spread across
    tasks regardless of its turn numbering.
    """
    partitioned = turns.distinct().repartitionByRange(*_TURN_COLS)
    turns = materialize(derive(partitioned, stretch="spark_partition_id()"), "turns")
    window_keys = ("conv_id", "stretch", "turn, role, digest")
    numbered = prefix_sums(turns, *window_keys, turns="1L").withColumnRenamed(
        "turns_before", "position"
    )
    hash_exprs = {
        name: f"CAST(xxhash64('{name}', position, role, digest) AS DECIMAL(19))"
        for name in ("high", "low")
    }
    running_sums = ", ".join(
        f"{name}_before + {expr} AS {name}" for name, expr in hash_exprs.items()
    )
    return prefix_sums(numbered, *window_keys, **hash_exprs).selectExpr(
        *_TURN_COLS,
        "position",
        "position = turns_total - 1 AS is_last",
        f"struct({running_sums}) AS prefix",
    )


def _escape_markers(text_expr: str, markers: Collection[str]) -> str:
    pattern = "|".join(rf"\Q{marker[0]}\E(?=\Q{marker[1:]}\E)" for marker in markers)
    replacement = literal(r"$0\\")
    return (
        f"regexp_replace({text_expr}, {literal(pattern)}, {replacement})"
        if markers
        else text_expr
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    role = _escape_markers(r"translate(t.role, '\r\n', '  ')", template.markers)
    escaped_turn = (
        f"struct({role} AS role, {_escape_markers('t.text', template.markers)} AS text)"
    )
    parts = derive(parts, turns=f"transform(turns, t -> {escaped_turn})")

    opening = f"replace({literal(template.opening)}, '{{role}}', t.role)"
    rendered_turn = f"concat({opening}, t.text, {literal(template.closing)})"
    # Prefix sums by recursive doubling take O(n log n); appending to an array would take O(n^2).
    bounds = f"""aggregate(
        sequence(0, length(bin(size(turns))) - 1),
        array(0L) || transform(turns, t -> bigint(length({rendered_turn}))),
        (sums, step) -> transform(sums, (own, n) -> own + nvl(get(sums, n - (1 << step)), 0)))"""
    is_trained = f"t.role IN ({literals(template.trained_roles) or 'NULL'})"
    span = f"struct(bounds[n] + length({opening}) AS start, bounds[n + 1] AS `end`)"
    spans = f"array_compact(transform(turns, (t, n) -> IF({is_trained}, {span}, NULL)))"
    return parts.selectExpr(
        *_PART_KEYS,
        "bigint(size(turns)) AS n_turns",
        f"array_join(transform(turns, t -> {rendered_turn}), '') AS text",
        f"{let('bounds', bounds, spans)} AS trained_spans",
    )
