"""Format conversations as canonical JSON, with tool calls linked to their results. Runs entirely in the JVM.

Input messages have columns (conv_id, turn, role, text). Two kinds of message text are parsed as JSON:

- An ``assistant`` message may be ``{"content": ..., "tool_calls": [{"id": ..., "name": ..., "arguments": ..., "after":
  [...]}]}``. The arguments are an object or a JSON-encoded object; ``after`` lists the calls that a call depends on.
- A ``tool`` message is ``{"tool_call_id": ..., "content": ...}``.

Calls and results are joined using only their ids, without the payloads. Message text is shuffled once, by conversation;
only conversations that are too large for one row need a distributed sort first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    map_filter,
    md5,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from flowgravity.llm.call_order import sort_by_dependencies
from flowgravity.llm.exact_json import restore_numbers, with_parsed_json
from flowgravity.llm.joins import skew_join
from flowgravity.llm.json_schema import matches_schema, has_type
from flowgravity.llm.prefix_sums import with_prefix_sums
from flowgravity.runtime import broadcast_if_small, checkpoint, with_pushdown_barrier

CALL_ROLE, RESULT_ROLE = "tool_call", "tool"
ROLES = ("system", "developer", "user", "assistant", RESULT_ROLE)
# Documents up to this size fit in one row. Larger ones are split into fragments to bound row and group sizes.
FRAGMENT_BYTES = 8 * 1024 * 1024

_MAX_TURN = 2**63 - 1
_VARIANT_MAP_TYPE = "map<string, variant>"
# Fields that lenient parsing can still recover from a structured message with malformed JSON.
_FALLBACK_SCHEMA = (
    "content string, tool_call_id string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, after: array<string>>>"
)
_EVENT_FIELDS = dict.fromkeys(("role", "text", "id", "name", "arguments"), "string")
_EVENT_FIELDS |= {
    "after": "array<string>",
    "content": "variant",
    "extra": _VARIANT_MAP_TYPE,
}


def _event_struct(**fields: Column) -> Column:
    return struct(
        *(
            fields.get(name, lit(None).cast(dtype)).alias(name)
            for name, dtype in _EVENT_FIELDS.items()
        )
    )


def _get_string_field(value: Column, field_name: str) -> Column:
    return restore_numbers(
        try_variant_get(value, f"$.{field_name}", "string"), col("seal")
    )


def _extra_fields(value: Column, *known_fields: str | Column) -> Column:
    """Return a map of the object's fields, excluding ``known_fields``."""
    return map_filter(
        try_variant_get(value, "$", _VARIANT_MAP_TYPE),
        lambda name, _: ~name.isin(*known_fields),
    )


def _parse_tool_call(call: Column) -> Column:
    after = try_variant_get(call, "$.after", "array<string>")
    return _event_struct(
        role=lit(CALL_ROLE),
        id=_get_string_field(call, "id"),
        name=_get_string_field(call, "name"),
        arguments=coalesce(_get_string_field(call, "arguments"), lit("{}")),
        after=array_distinct(array_compact(coalesce(after, array()))),
        content=when(try_variant_get(call, "$", _VARIANT_MAP_TYPE).isNull(), call),
        extra=_extra_fields(
            call,
            "id",
            "name",
            "arguments",
            when(after.isNull(), "id").otherwise("after"),
        ),
    )


def _validate_arguments(tools: Mapping[str, Mapping]) -> Column:
    error = when(col("arguments").isNull(), None)
    error = error.when(
        col("exact").isNull() | ~has_type(col("parsed"), "object"),
        "malformed_arguments",
    )
    for name, schema in tools.items():
        error = error.when(
            col("name") == name,
            when(~matches_schema(col("parsed"), schema), "invalid_arguments"),
        )
    return error.otherwise("unknown_tool")


def _parse_bodies(messages: DataFrame) -> DataFrame:
    """Parse structured messages into a variant ``body``; ``salvaged`` flags those that needed the fallback parser."""
    text = col("text")
    df = messages.select(
        "conv_id", col("turn").cast("long").alias("turn"), "role", "text"
    )
    is_structured = col("role").isin("assistant", RESULT_ROLE) & text.rlike(r"^\s*\{")
    df = with_pushdown_barrier(df, "seal", when(is_structured, md5(text)))
    df = with_parsed_json(df, "body", when(col("seal").isNotNull(), text), col("seal"))
    df = df.withColumn(
        "salvaged",
        col("seal").isNotNull() & col("body").isNull() & text.contains("tool_call"),
    )
    fallback_body = try_parse_json(
        to_json(from_json(text, _FALLBACK_SCHEMA).withField("raw", text))
    )
    return with_pushdown_barrier(
        df, "body", when(col("salvaged"), fallback_body).otherwise(col("body"))
    )


def _extract_events(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per text, call or result, with its JSON, row-level errors and source position ``at``."""
    role = col("role")
    text = col("text")
    body = col("body")
    tool_calls = try_variant_get(body, "$.tool_calls", "array<variant>")
    parsed_df = with_pushdown_barrier(
        _parse_bodies(messages), "calls", transform(tool_calls, _parse_tool_call)
    )

    content = try_variant_get(body, "$.content", "variant")
    call_id = _get_string_field(body, "tool_call_id")
    preamble = array(
        _event_struct(
            role=role,
            content=content,
            extra=_extra_fields(body, "content", "tool_calls"),
        )
    )
    preamble = F.filter(
        preamble,
        lambda event: (event["content"].cast("string") != "")
        | (size(event["extra"]) > 0),
    )
    result = _event_struct(
        role=role,
        content=content,
        id=call_id,
        extra=_extra_fields(body, "content", "tool_call_id"),
    )
    message_events = (
        when(
            (role == "assistant") & (size("calls") > 0),
            concat(preamble, sort_by_dependencies(col("calls"))),
        )
        .when((role == RESULT_ROLE) & call_id.isNotNull(), array(result))
        .otherwise(array(_event_struct(role=role, text=coalesce(text, lit("")))))
    )
    errors = array(
        when(role.isNull(), "missing_role").when(~role.isin(*ROLES), "unknown_role"),
        when(col("turn").isNull(), "missing_turn"),
        when(text.isNull() | ~text.rlike(r"\S"), "empty_message").when(
            col("salvaged"), "malformed_message"
        ),
    )
    sort_key = struct(
        coalesce("turn", lit(_MAX_TURN)).alias("turn"),
        role,
        xxhash64(text).alias("tie"),
    )
    steps = parsed_df.select(
        "conv_id",
        "seal",
        errors.alias("flaws"),
        sort_key.alias("message"),
        message_events.alias("parts"),
    )
    steps = steps.select(
        "conv_id",
        "seal",
        "flaws",
        "message",
        posexplode("parts").alias("step", "event"),
    )
    events = steps.select(
        "conv_id", "seal", "flaws", struct("message", "step").alias("at"), "event.*"
    )
    events = with_parsed_json(events, "exact", col("arguments"), col("seal"))
    events = with_pushdown_barrier(events, "parsed", try_parse_json("arguments"))

    # Variants serialize with sorted keys and no whitespace, so the enclosing struct's fields are sorted to match.
    after, extra = (
        when(size(name) > 0, col(name)).alias(name) for name in ("after", "extra")
    )

    def serialize(*payload: Column | str) -> Column:
        return to_json(
            struct(after, *payload, extra, "id", "name", "role"),
            {"ignoreNullFields": "true"},
        )

    event_json = (
        when(text.isNotNull(), serialize(text.alias("content")))
        .when(col("exact").isNull(), serialize("arguments", "content"))
        .otherwise(serialize(col("exact").alias("arguments"), "content"))
    )
    is_call = col("arguments").isNotNull()
    id_error = when(
        (is_call | role.eqNullSafe(RESULT_ROLE)) & col("id").isNull(), "missing_id"
    )
    return with_pushdown_barrier(events, "json", event_json).select(
        "conv_id",
        "at",
        "id",
        coalesce("after", array()).alias("after"),
        is_call.alias("is_call"),
        restore_numbers(col("json"), col("seal")).alias("json"),
        array_compact(
            concat("flaws", array(_validate_arguments(tools), id_error))
        ).alias("problems"),
    )


def _match_results_to_calls(events: DataFrame) -> DataFrame:
    """Return (conv_id, at, follows, problems) for each result matched to a call and each invalid id reference."""
    event_type = when(col("is_call"), "call").otherwise("result")
    dependencies = transform(
        "after", lambda dep_id: struct(dep_id.alias("id"), lit("need").alias("use"))
    )
    refs = events.select(
        "conv_id",
        "at",
        inline(array_prepend(dependencies, struct("id", event_type.alias("use")))),
    )
    refs = refs.where("id IS NOT NULL").select(
        struct("conv_id", "id").alias("key"), "at", "use"
    )

    def first_position(ref_type: str) -> Column:
        return F.min(when(col("use") == ref_type, col("at"))).alias(ref_type)

    calls = (
        refs.where("use != 'result'")
        .groupBy("key")
        .agg(first_position("call"), F.count("*").alias("named"))
    )
    results = (
        refs.where("use = 'result'")
        .groupBy("key")
        .agg(first_position("result"), F.count("*").alias("answers"))
    )
    pairs = calls.join(results.hint("shuffle_hash"), "key", "full")
    ref_count = zeroifnull("named") + zeroifnull("answers")
    pairs = checkpoint(pairs.select("key", "call", "result", ref_count.alias("uses")))

    error = expr("""CASE
        WHEN use = 'need' THEN CASE WHEN call IS NULL OR call >= at THEN 'unmet_dependency' END
        WHEN use = 'call' AND call != at THEN 'repeated_call_id'
        WHEN use = 'call' THEN CASE WHEN result IS NULL THEN 'missing_result' END
        WHEN call IS NULL THEN 'orphan_result'
        WHEN result != at THEN 'repeated_result'
    END""")
    call_position = when((col("use") == "result") & error.isNull(), col("call"))
    validated = skew_join(refs, pairs, "key", "uses").where(
        (col("use") == "result") | error.isNotNull()
    )
    errors = array_compact(array(error))
    return validated.select(
        "key.conv_id", "at", call_position.alias("follows"), errors.alias("problems")
    )


def _find_duplicate_turns(events: DataFrame) -> DataFrame:
    """Return (conv_id, at, problems) for turns with multiple messages, ignoring results, which sort by their call."""
    first_events = events.where(
        f"at.message.turn != {_MAX_TURN} AND at.step = 0 AND (is_call OR id IS NULL)"
    )
    turns = first_events.groupBy("conv_id", "at.message.turn").agg(
        F.min("at").alias("first"), F.max("at").alias("at")
    )
    return turns.where("first != at").select(
        "conv_id", "at", array(lit("repeated_turn")).alias("problems")
    )


def _merge_problems(problems: Column) -> Column:
    return sort_array(array_distinct(flatten(problems)))


def _merge_event_records(records: DataFrame, *keys: str) -> DataFrame:
    """Merge event and link records into one row per event, and add the ``order`` sort key."""
    call_position = F.min("follows")
    return records.groupBy(*keys, "at").agg(
        call_position.alias("follows"),
        F.max("is_call").alias("is_call"),
        F.max("json").alias("json"),
        _merge_problems(collect_set("problems")).alias("problems"),
        struct(
            coalesce(call_position, "at").alias("at"),
            call_position.isNotNull().alias("is_answer"),
        ).alias("order"),
    )


def _event_record() -> Column:
    return struct("at", "follows", "is_call", "json", "problems")


def _fragment_metadata(
    index: Column, count: Column, first_position: Column, problems: Column
) -> Column:
    """Build a struct of the fragment index, fragment count, first position and, if split, conversation-wide errors."""
    fields = {"number": index, "count": count, "first": first_position}
    return struct(
        *(value.cast("long").alias(name) for name, value in fields.items()),
        problems.alias("problems"),
    )


def _split_into_fragments(records: DataFrame, fragment_bytes: int) -> DataFrame:
    """Assign each event of a large conversation to a ``fragment``, keeping every call together with its result."""
    groups = _merge_event_records(records, "conv_id").groupBy(
        struct("conv_id").alias("chat"), col("order.at").alias("lead")
    )
    groups = groups.agg(
        collect_list(_event_record()).alias("notes"),
        F.sum(octet_length("json")).alias("size"),
    )
    bucketed = with_prefix_sums(groups, ["lead"], "size", ["chat"]).withColumn(
        "cut", expr(f"offset div {fragment_bytes}")
    )

    counts = bucketed.groupBy("chat", "cut").agg(
        F.sum(size("notes")).alias("n"),
        _merge_problems(collect_set(flatten("notes.problems"))).alias("problems"),
    )
    conv_window = Window.partitionBy("chat")
    running_window = Window.partitionBy("chat").orderBy("cut")
    fragment = _fragment_metadata(
        row_number().over(running_window) - 1,
        F.count("*").over(conv_window),
        F.sum("n").over(running_window) - col("n"),
        _merge_problems(collect_set("problems").over(conv_window)),
    )
    fragments = broadcast_if_small(
        checkpoint(counts.select("chat", "cut", fragment.alias("fragment")))
    )
    return bucketed.join(fragments, ["chat", "cut"]).select(
        "chat.conv_id", "fragment", explode("notes").alias("note")
    )


def _collect_event_records(records: DataFrame, *keys: str) -> DataFrame:
    """Group records by ``keys`` and merge them into one row per event.

    ``collect_set`` deduplicates rows before the shuffle, and all later steps reuse its partitioning.
    """
    collected = records.groupBy(*keys).agg(collect_set("note").alias("notes"))
    return _merge_event_records(collected.select(*keys, inline("notes")), *keys)


def _order_events(
    messages: DataFrame, tools: Mapping[str, Mapping], fragment_bytes: int
) -> DataFrame:
    """Return one row per event, with its ``fragment`` metadata and ``order`` sort key."""
    if fragment_bytes < 1:
        raise ValueError("a fragment holds at least one byte")
    events = checkpoint(_extract_events(messages, tools))
    links = checkpoint(
        _match_results_to_calls(events).unionByName(
            _find_duplicate_turns(events), allowMissingColumns=True
        )
    )
    conv_key = struct("conv_id").alias("chat")
    records = events.unionByName(links, allowMissingColumns=True).select(
        "conv_id", conv_key, _event_record().alias("note")
    )
    single_fragment = _fragment_metadata(
        lit(0), lit(1), lit(0), lit(None).cast("array<string>")
    ).alias("fragment")

    conv_sizes = events.groupBy(conv_key).agg(F.sum(octet_length("json")).alias("size"))
    oversized = checkpoint(conv_sizes.where(col("size") > fragment_bytes))
    if oversized.isEmpty():
        return _collect_event_records(records, "conv_id").select("*", single_fragment)
    oversized = broadcast_if_small(oversized)
    split_df = _split_into_fragments(
        records.join(oversized, "chat", "left_semi").select("conv_id", "note.*"),
        fragment_bytes,
    )
    unsplit_df = records.join(oversized, "chat", "left_anti").select(
        "conv_id", single_fragment, "note"
    )
    return _collect_event_records(unsplit_df.union(split_df), "conv_id", "fragment")


def link_tool_calls(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    fragment_bytes: int = FRAGMENT_BYTES,
) -> DataFrame:
    """Return one row (conv_id, position, is_call, json, problems) per text, call and result. Positions start at 0.

    Messages are ordered by turn. Calls within a message are sorted so that each comes after its dependencies, and a
    result directly follows its call, regardless of where it was logged. ``tools`` maps each tool name to the JSON
    Schema of its arguments. Unknown fields are preserved under ``extra``, and numbers are never rounded.

    Invalid records are kept and flagged in ``problems``: ``unknown_tool``, ``malformed_arguments``,
    ``invalid_arguments``, ``unmet_dependency`` (unknown, later or circular), ``missing_result``, ``orphan_result``,
    ``repeated_call_id``, ``repeated_result``, ``missing_id``, ``missing_role``, ``unknown_role``, ``missing_turn``,
    ``repeated_turn``, ``empty_message``. A ``malformed_message`` has invalid JSON or a duplicate key. Any calls or
    result that can be recovered from it are still linked, and its full text is preserved, either in ``extra.raw`` or
    as a plain message.

    Duplicate rows are removed. Null text is treated as empty, null turns sort last, and rows with a null ``conv_id``
    form one conversation. Messages with the same turn are ordered by role, then by a deterministic tiebreaker. Other
    columns are ignored.
    """
    index_in_fragment = (
        row_number().over(Window.partitionBy("conv_id", "fragment").orderBy("order"))
        - 1
    )
    position = (col("fragment.first") + index_in_fragment).alias("position")
    return _order_events(messages, tools, fragment_bytes).select(
        "conv_id", position, "is_call", "json", "problems"
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    fragment_bytes: int = FRAGMENT_BYTES,
) -> DataFrame:
    """Serialize each conversation as one ``{"messages":[...]}`` document, with the messages from ``link_tool_calls``.

    Keys are sorted and whitespace is omitted, so equal content serializes identically. Returns (conv_id, fragment,
    n_fragments, n_messages, n_calls, problems, chat), with one row per conversation of up to ``fragment_bytes``. Larger
    conversations span multiple rows: concatenate ``chat`` in ``fragment`` order to get the document, and sum the
    message and call counts to get the totals. A call and its result are always in the same fragment. ``problems`` is a
    comma-separated list of errors for the whole conversation, empty if it is valid. Empty input returns no rows.
    """
    fragment_index = col("fragment.number")
    fragment_count = col("fragment.count")
    fragments = _order_events(messages, tools, fragment_bytes).groupBy(
        "conv_id", "fragment"
    )
    aggregated = fragments.agg(
        F.count("*").alias("n_messages"),
        count_if("is_call").alias("n_calls"),
        _merge_problems(collect_set("problems")).alias("problems"),
        array_join(
            sort_array(collect_list(struct("order", "json")))["json"], ","
        ).alias("listed"),
    )
    prefix = when(fragment_index == 0, '{"messages":[').otherwise(",")
    suffix = when(fragment_index == fragment_count - 1, "]}").otherwise("")
    return aggregated.select(
        "conv_id",
        fragment_index.alias("fragment"),
        fragment_count.alias("n_fragments"),
        "n_messages",
        "n_calls",
        array_join(coalesce("fragment.problems", "problems"), ",").alias("problems"),
        concat(prefix, "listed", suffix).alias("chat"),
    )
