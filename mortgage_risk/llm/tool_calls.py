"""Format conversations with tool calls as canonical JSON, using only Spark SQL functions.

Messages have ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (a list of ``id``, ``name``
and JSON ``arguments``) and ``tool_call_id``, the call that a ``tool`` message responds to.
Arguments reference the result of another call as ``${id}``; ``$${`` is not treated as a reference.
Tools have a ``name`` and JSON Schema ``parameters``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortgage_risk.llm.json_schema import schema_violations
from mortgage_risk.operators.relational import (
    derive_columns,
    join_lookup,
    with_global_row_number,
    select_columns,
    aggregate_by,
    union_all,
)
from mortgage_risk.sources.scratch import materialize

_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
_CALL_KEY = ("conv_id", "call_id")
_TURN_KEY = ("conv_id", "turn")
_HAS_TOOL_CALLS = "coalesce(array_size(tool_calls) > 0, FALSE)"
_IS_TOOL_RESULT = f"role <=> 'tool' AND NOT {_HAS_TOOL_CALLS}"

# Spark stops parsing after the first JSON value, so append a sentinel to detect trailing content.
_ARGUMENTS_WITH_SENTINEL = (
    """try_parse_json(concat('[', call.arguments, ',"', md5(call.arguments), '"]'))"""
)
_IS_VALID_JSON = f"(try_variant_get({_ARGUMENTS_WITH_SENTINEL}, '$[1]', 'string') = md5(call.arguments)) IS TRUE"
# Numbers are parsed as 38-digit decimals, or as doubles if they have an exponent.
_ARGUMENTS_WITHOUT_STRINGS = (
    r"""regexp_replace(regexp_replace(call.arguments, r'\\.', ''), '"[^"]*"', '')"""
)
_PRECISION_OVERFLOW_PATTERN = (
    r"r'(\d\.?){39}|(\d\.?){18}[eE]|[eE][-+]?0*(29\d|[3-9]\d\d|[1-9]\d{3})'"
)
_CALL_REFERENCES = "regexp_extract_all(call.arguments, '(?<![$])[$][{]([^}]+)[}]')"
_VALIDATED_CALLS = f"""transform(array_compact(tool_calls), call -> named_struct(
    'id', call.id,
    'name', call.name,
    'arguments', call.arguments,
    'flaw', CASE WHEN NOT {_IS_VALID_JSON} THEN 'unreadable_arguments'
        WHEN {_ARGUMENTS_WITHOUT_STRINGS} RLIKE {_PRECISION_OVERFLOW_PATTERN} THEN 'inexact_number' END))"""
# Parsing JSON as a variant sorts keys and strips whitespace. Invalid arguments stay as raw text.
_PARSED_CALLS = f"""transform({_VALIDATED_CALLS}, call -> named_struct(
    'id', call.id,
    'name', call.name,
    'flaw', call.flaw,
    'arguments', to_json(nvl2(call.flaw, call.arguments::variant, try_parse_json(call.arguments))),
    'needs', coalesce(array_distinct({_CALL_REFERENCES}), array())))"""
# Kahn's algorithm: each pass emits the calls with no pending dependencies, preserving their order,
# and removes them from the dependencies of the remaining calls.
_TOPO_SORTED_CALLS = """aggregate(
    parsed,
    named_struct('ready', slice(parsed, 1, 0), 'waiting', transform(parsed, call -> named_struct(
        'call', call, 'awaits', filter(call.needs, id -> array_contains(parsed.id, id))))),
    (state, pass) -> IF(NOT exists(state.waiting, one -> size(one.awaits) = 0), state, transform(
        array(filter(state.waiting, one -> size(one.awaits) = 0).call),
        freed -> named_struct('ready', concat(state.ready, freed), 'waiting', transform(
            filter(state.waiting, one -> size(one.awaits) > 0),
            one -> named_struct('call', one.call, 'awaits', array_except(one.awaits, freed.id))
        )))[0]))"""
_CALLS_JSON = """transform(calls, call -> named_struct(
    'arguments', try_parse_json(call.arguments), 'id', call.id, 'name', call.name))"""


def _to_canonical_json(**fields: str) -> str:
    """Build SQL that serializes the fields as a JSON object with sorted keys, omitting nulls."""
    struct_args = ", ".join(f"'{name}', {sql}" for name, sql in sorted(fields.items()))
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true'))"


def _problem_names(**conditions: str) -> str:
    """Build SQL for an array of the names of the conditions that are true."""
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({name_exprs}))"


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition compute-heavy rows, for which size-based partitioning gives too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(num_partitions, F.xxhash64(*df.columns))


def _parse_tool_requests(messages: DataFrame) -> DataFrame:
    """Return the messages that call tools, with ``calls`` topologically sorted and cycles last."""
    parsed = derive_columns(
        _repartition_evenly(messages.filter(_HAS_TOOL_CALLS).distinct()),
        parsed=_PARSED_CALLS,
    )
    ordered = derive_columns(
        derive_columns(parsed, sorted=_TOPO_SORTED_CALLS),
        calls="concat(sorted.ready, sorted.waiting.call)",
        acyclic="size(sorted.ready)",
    )
    json_expr = _to_canonical_json(content="text", role="role", tool_calls=_CALLS_JSON)
    return select_columns(
        ordered, "conv_id", "turn", "calls", "acyclic", json=json_expr
    )


def _links(calls: DataFrame, tool_results: DataFrame) -> DataFrame:
    """Return each call id's ``first`` position and its counts of ``uses`` and ``results``.

    Both sides are aggregated before the join, so a frequently reused id causes no row explosion.
    """
    call_stats = aggregate_by(
        calls, _CALL_KEY, first="min(struct(turn, slot))", uses="count(*)"
    )
    result_counts = aggregate_by(tool_results, _CALL_KEY, results="count(*)").hint(
        "shuffle_hash"
    )
    return materialize(call_stats.join(result_counts, list(_CALL_KEY), "left")).hint(
        "shuffle_hash"
    )


def _find_invalid_arguments(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Return the (tool, arguments) pairs with schema ``faults``, validating each pair once."""
    pairs = calls.filter("flaw IS NULL").select("name", "arguments").distinct()
    with_schema = _repartition_evenly(join_lookup(pairs, schemas, ["name"], "inner"))
    parsed = derive_columns(
        with_schema,
        schema="try_parse_json(parameters)",
        given="try_parse_json(arguments)",
    )
    validated = materialize(
        select_columns(
            parsed, *pairs.columns, faults=schema_violations("given", "schema")
        )
    )
    return validated.filter("size(faults) > 0")


def _find_call_problems(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    schemas = derive_columns(
        aggregate_by(tools, ["name"], parameters="coalesce(min(parameters), '{}')"),
        readable="try_parse_json(parameters) IS NOT NULL",
    )
    invalid_arguments = _find_invalid_arguments(calls, schemas.filter("readable"))
    validated = join_lookup(
        join_lookup(calls, invalid_arguments, ["name", "arguments"]), schemas, ["name"]
    )
    call_problems = _problem_names(
        cyclic_reference="slot > acyclic",
        missing_result="results IS NULL",
        repeated_result="results > 1",
        unknown_tool="readable IS NULL",
        unreadable_schema="NOT readable",
    )
    problems = (
        f"concat({call_problems}, nvl2(flaw, array(flaw), coalesce(faults, array())))"
    )
    return select_columns(
        join_lookup(validated, links, _CALL_KEY), *_CALL_KEY, "turn", problems=problems
    )


def link_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each message's ``json`` and position, plus rows with null ``json`` for call problems.

    The sort key is ``turn`` and ``slot``. A result takes the turn of its call, regardless of where
    it was logged, and uses that call's topological position as its slot. A duplicate id makes the
    link ambiguous, so its results keep their original turns.
    """
    messages = messages.select(*_MESSAGE_COLUMNS)
    requests = materialize(_parse_tool_requests(messages))
    exploded = requests.selectExpr(
        "conv_id", "turn", "acyclic", "posexplode(calls) AS (place, call)"
    )
    calls = select_columns(
        exploded, "conv_id", "turn", "acyclic", "call.*", slot="place + 1"
    )
    calls = calls.withColumnRenamed("id", "call_id")
    tool_results = select_columns(
        messages.filter(_IS_TOOL_RESULT),
        "conv_id",
        "turn",
        call_id="tool_call_id",
        json=_to_canonical_json(
            content="text", role="role", tool_call_id="tool_call_id"
        ),
    ).distinct()
    links = _links(calls, tool_results)

    linked_results = select_columns(
        join_lookup(tool_results, links, _CALL_KEY),
        *_CALL_KEY,
        "json",
        logged="turn",
        turn="IF(uses = 1 AND results = 1, first.turn, turn)",
        slot="coalesce(first.slot, 0)",
        problems=_problem_names(orphan_result="uses IS NULL"),
    )
    references = select_columns(
        calls, "conv_id", "turn", caller="call_id", call_id="explode(needs)"
    )
    unresolved = join_lookup(references, links, _CALL_KEY).filter(
        "uses IS NULL OR first.turn > turn"
    )
    text_messages = messages.filter(
        f"NOT {_HAS_TOOL_CALLS} AND NOT ({_IS_TOOL_RESULT})"
    )
    return union_all(
        [
            select_columns(
                text_messages,
                "conv_id",
                "turn",
                slot="0",
                json=_to_canonical_json(content="text", role="role"),
            ),
            select_columns(
                requests, "conv_id", "turn", "json", slot="0", n_calls="size(calls)"
            ),
            linked_results,
            _find_call_problems(calls, links, tools),
            select_columns(
                unresolved,
                "conv_id",
                "turn",
                call_id="caller",
                problems="array('unresolved_reference')",
            ),
            select_columns(
                links.filter("uses > 1"),
                *_CALL_KEY,
                turn="first.turn",
                problems="array('repeated_call_id')",
            ),
        ]
    )


def _with_byte_offsets(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``before``: the total ``size`` of the key's preceding rows by numeric column ``order``.

    The running sum is computed in two stages so that a skewed key is spread across many tasks.
    """
    df = derive_columns(df, block=f"{order} DIV 4096")
    key_sql = ", ".join(keys)
    prefix_sum = (
        "sum(size) OVER (PARTITION BY {} ROWS UNBOUNDED PRECEDING) - size".format
    )
    block_sizes = aggregate_by(df, (*keys, "block"), size="sum(size)")
    block_offsets = select_columns(
        block_sizes, *keys, "block", start=prefix_sum(f"{key_sql} ORDER BY block")
    )
    offset_expr = f"start + {prefix_sum(f'{key_sql}, block ORDER BY {order}')}"
    return derive_columns(df.join(block_offsets, [*keys, "block"]), before=offset_expr)


def _find_overflow_turns(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Return turns past the first segment (``stretch``) or too large for one (``crowded``)."""
    size_expr = "coalesce(octet_length(text), 0) + coalesce(octet_length(string(tool_calls)), 0) + 64"
    keyed_messages = messages.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    turns = aggregate_by(
        keyed_messages, _TURN_KEY, size=f"sum({size_expr})", shared="count(*) > 1"
    )
    segmented = select_columns(
        _with_byte_offsets(turns, ["conv_id"], "turn"),
        *_TURN_KEY,
        stretch=f"before DIV {part_bytes}",
        crowded=f"shared AND size > {part_bytes}",
    )
    return materialize(segmented.filter("stretch > 0 OR crowded"))


def _assign_segments(
    linked: DataFrame, overflow_turns: DataFrame, part_bytes: int
) -> DataFrame:
    """Add ``stretch``, a segment key that sorts in part order. Split oversized turns by rank."""
    df = derive_columns(join_lookup(linked, overflow_turns, _TURN_KEY), piece="0L")
    if not overflow_turns.filter("crowded").isEmpty():
        # Materialize because a range sort scans its input twice, first to sample it.
        oversized = materialize(df.filter("crowded").distinct())
        sort_columns = (*_TURN_KEY, "slot", "logged", "json", "call_id", "problems")
        ranked = derive_columns(
            with_global_row_number(oversized, sort_columns, "rank"),
            size="nvl(octet_length(json), 0) + 64",
        )
        with_offsets = _with_byte_offsets(ranked, _TURN_KEY, "rank")
        segmented = derive_columns(with_offsets, piece=f"before DIV {part_bytes}")
        df = df.filter("crowded IS NOT TRUE").union(segmented.select(*df.columns))
    return derive_columns(df, stretch="struct(coalesce(stretch, 0) AS turns, piece)")


def format_conversations(
    messages: DataFrame, tools: DataFrame, part_bytes: int = 4 << 20
) -> DataFrame:
    """Link tool calls to their results, sort and validate them, and serialize as canonical JSON.

    The calls in a message are sorted so that each follows those it references, and their results
    follow the message in the same order. A reference to a later turn cannot be resolved and is
    reported, so the whole transcript is in topological order. Keys are sorted at every depth and
    there is no whitespace between tokens. Arguments that are not a single JSON value, or contain a
    number that would lose precision, are kept as text and reported.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``valid``, ``problems`` (pairs of
    ``call_id`` and ``problem``) and ``json``. Each conversation is one JSON document with a single
    ``valid`` value. To avoid collecting a very long conversation in one task, it is split into
    parts of about ``part_bytes``, numbered from 0, whose ``json`` concatenates to that document.
    Invalid records are retained and duplicate rows count once. Messages that share a turn are
    ordered by their JSON and may span several parts. A null role or text is omitted from the JSON.
    A message with a null conversation or turn cannot be ordered, and is returned as a standalone
    document with a null part.
    """
    linked = link_messages(messages, tools)
    segmented = derive_columns(
        _assign_segments(
            linked, _find_overflow_turns(messages, part_bytes), part_bytes
        ),
        stray="IF(conv_id IS NULL OR turn IS NULL, xxhash64(turn, call_id, json), NULL)",
        message="IF(json IS NULL, NULL, struct(turn, slot, logged, json))",
        found="transform(problems, name -> named_struct('call_id', call_id, 'problem', name))",
    )
    parts = aggregate_by(
        segmented,
        ["struct(conv_id, stray) AS document", "stretch"],
        messages="sort_array(collect_set(message)).json",
        n_calls="coalesce(sum(n_calls), 0)",
        problems="sort_array(array_distinct(flatten(collect_set(found))))",
    )
    parts = materialize(derive_columns(parts, n_messages="size(messages)"))

    document_window = "OVER (PARTITION BY document)"
    running_window = "OVER (PARTITION BY document ORDER BY stretch)"
    part_metadata = select_columns(
        parts,
        "document",
        "stretch",
        place=f"row_number() {running_window} - 1",
        following=f"count(*) {document_window} - row_number() {running_window}",
        continues=f"n_messages > 0 AND sum(n_messages) {running_window} > n_messages",
        all_valid=f"every(size(problems) = 0) {document_window}",
    ).filter("place + following > 0")
    json_prefix = """CASE WHEN continues THEN ',' WHEN place > 0 THEN '' ELSE '{"messages":[' END"""
    return select_columns(
        parts.join(materialize(part_metadata), ["document", "stretch"], "left"),
        "document.conv_id",
        "nvl2(document.stray, NULL, bigint(coalesce(place, 0))) AS part",
        "n_messages",
        "n_calls",
        "coalesce(all_valid, size(problems) = 0) AS valid",
        "problems",
        json=f"concat({json_prefix}, array_join(messages, ','), IF(following > 0, '', ']}}'))",
    )
