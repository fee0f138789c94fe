"""Chat formatting: match tool calls to their results and serialize messages as canonical JSON.

A log has one row per message: ``conv_id``, ``turn``, ``role`` and ``text``. An assistant message
may contain tool calls, and a ``tool`` message contains the result of one call::

    <tool_call>{"id": "b", "name": "f", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    {"id": "b", "content": ...}

Logs list calls in arbitrary order and results in arrival order. For training, each call is placed
after its dependencies, and results follow the calling message in the same order as the calls.

Matching and numbering use only message metadata, which has ids and names but no content. The texts
are shuffled once, to join them to the validation results, and are never materialized.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    lit,
    lower,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from mealdesk.llm.columns import bind, text_or_empty
from mealdesk.llm.json_schema import JsonSchema, conforms_to_schema, has_type
from mealdesk.llm.offsets import with_offsets
from mealdesk.operators.joins import lookup, union_all
from mealdesk.sources.workspace import materialize

# Conversations are split into buckets of this many turns, and each bucket is numbered by one task.
TURNS_PER_BUCKET = 1024

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)</tool_call>"
_LAST_TURN = 2**63 - 1


def format_messages(log: DataFrame, tools: Mapping[str, JsonSchema]) -> DataFrame:
    """Validate, reorder and serialize the messages in a chat log.

    Returns ``conv_id``, ``position`` (zero-based), ``role``, ``message`` and ``problems``.
    ``tools`` maps each tool name to its argument schema. ``message`` is compact JSON with sorted
    keys and null fields omitted. Invalid messages are kept, with their errors in ``problems``:

    - Call errors: ``malformed_call``, ``unknown_tool``, ``invalid_arguments``, ``duplicate_call``,
      ``unanswered_call``, ``unmet_dependency`` (the dependency is missing or in a later message)
      and ``dependency_cycle`` (calls in a cycle and their dependents sort last).
    - Result errors, which leave the result in its logged position: ``malformed_result``,
      ``orphan_result`` and ``duplicate_result``.

    If several calls or results share an id, the earliest is matched. Duplicate rows are dropped.
    Null text is treated as empty, a null role becomes ``unknown``, null turns sort last, and rows
    with a null ``conv_id`` form one conversation. Ties on turn are broken by content hash. Other
    columns are ignored, and empty input returns no rows.
    """
    messages = log.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("turn"),
        coalesce(lower(trim("role")), lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumn("place", struct("turn", xxhash64("role", "text").alias("tie")))
    metadata = materialize(_parse_messages(messages, tools), "outlines")
    numbered = with_offsets(
        materialize(_validate_messages(metadata), "verdicts"),
        ["conv_id"],
        order=["new_place", "answers_rank"],
        stretch=floor(col("new_place.turn") / TURNS_PER_BUCKET),
        weight=lit(1),
        name="position",
    )
    return _with_texts(numbered, messages).select(
        "conv_id", "position", "role", _canonical_message().alias("message"), "problems"
    )


def _get_field(value: Column, name: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{name}", data_type)


def _extract_call_texts() -> Column:
    return regexp_extract_all("text", lit(_TOOL_CALL_PATTERN), 1)


def _parse_dependencies(call: Column) -> Column:
    dependencies = coalesce(_get_field(call, "depends_on", "array<string>"), array())
    return array_sort(array_distinct(array_compact(dependencies)))


def _parse_arguments(call: Column) -> Column:
    """Parse a call's arguments. Some logs encode them as a JSON string or omit them when empty."""

    def normalize(raw: Column) -> Column:
        decoded = when(has_type(raw, "string"), try_parse_json(raw.cast("string")))
        return coalesce(decoded, raw, parse_json(lit("{}")))

    return bind(_get_field(call, "arguments", "variant"), normalize)


def _is_malformed(call: Column) -> Column:
    return _get_field(call, "id").isNull() | _get_field(call, "name").isNull()


def _with_call_key(df: DataFrame) -> DataFrame:
    """Add a composite join ``key``, since ``id`` is unique only within a conversation.

    The key is null if ``id`` is null.
    """
    return df.withColumn("key", when(col("id").isNotNull(), struct("conv_id", "id")))


def _collect_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, JsonSchema]) -> DataFrame:
    """Extract each distinct message's sorted ``calls`` or, if ``is_result``, its call ``id``."""

    def parse_call(call: Column, index: Column) -> Column:
        name = _get_field(call, "name")

        def is_valid(arguments: Column) -> Column:
            checks = (
                when(name == tool, conforms_to_schema(arguments, tools[tool]))
                for tool in tools
            )
            return coalesce(*checks, lit(True))

        errors = _collect_errors(
            malformed_call=_is_malformed(call),
            unknown_tool=name.isNotNull() & ~name.isin(list(tools)),
            invalid_arguments=~bind(_parse_arguments(call), is_valid),
        )
        return struct(
            index.alias("logged_as"),
            _get_field(call, "id").alias("id"),
            name.alias("name"),
            _parse_dependencies(call).alias("needs"),
            errors.alias("problems"),
        )

    parsed = transform(_extract_call_texts(), lambda text: try_parse_json(text))
    calls = bind(transform(parsed, parse_call), _topological_sort)
    is_result = col("role") == "tool"
    return messages.select(
        *("conv_id", "place", is_result.alias("is_result")),
        when(col("role") == "assistant", calls).alias("calls"),
        when(is_result, _get_field(try_parse_json("text"), "id")).alias("id"),
    ).distinct()


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm, setting ``is_stuck`` on any left blocked.

    Calls from earlier messages already come first, so the sort never needs more than one row.
    """

    def make_state(done: Column, pending: Column, converged: Column) -> Column:
        return struct(
            done.alias("done"), pending.alias("waiting"), converged.alias("is_over")
        )

    def step(acc: Column, _: Column) -> Column:
        pending = acc["waiting"]

        def emit_ready_calls(pending_ids: Column) -> Column:
            ready = F.filter(
                pending, lambda call: ~arrays_overlap(call["needs"], pending_ids)
            )
            blocked = F.filter(
                pending, lambda call: arrays_overlap(call["needs"], pending_ids)
            )
            return make_state(concat(acc["done"], ready), blocked, size(ready) == 0)

        next_state = bind(array_compact(pending["id"]), emit_ready_calls)
        return when(acc["is_over"], acc).otherwise(next_state)

    def flag_calls(subset: Column, is_blocked: bool) -> Column:
        return transform(
            subset, lambda call: call.withField("is_stuck", lit(is_blocked))
        )

    return aggregate(
        calls,
        make_state(F.slice(calls, 1, 0), calls, lit(False)),
        step,
        lambda acc: concat(
            flag_calls(acc["done"], False), flag_calls(acc["waiting"], True)
        ),
    )


def _validate_messages(metadata: DataFrame) -> DataFrame:
    """Return each message's sort key, its ``problems`` and the metadata needed to serialize it."""
    ranked = metadata.select(
        "conv_id", "place", posexplode("calls").alias("rank", "call")
    )
    calls = _with_call_key(ranked.select("conv_id", "place", "rank", "call.*"))
    results = _with_call_key(
        metadata.filter("is_result").select("conv_id", "place", "id")
    )
    matches = materialize(_match_calls_to_results(calls, results), "links")

    call_order = col("calls.logged_as").alias("call_order")
    parts = [
        metadata.filter("NOT is_result").select("conv_id", "place", call_order),
        _find_invalid_calls(calls, matches),
        _find_unmet_dependencies(calls, matches),
    ]
    errors = array_sort(array_distinct(flatten(collect_set("problems"))))
    non_results = (
        union_all(parts)
        .groupBy("conv_id", "place")
        .agg(
            any_value("call_order", True).alias("call_order"), errors.alias("problems")
        )
        .withColumn("new_place", col("place"))
    )
    return union_all([non_results, _reorder_results(results, matches)])


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the ``first_call`` and the position of the ``first_result`` for each call key."""
    first_call = F.min(struct("place", "rank", "name")).alias("first_call")
    first_calls = calls.filter("key IS NOT NULL").groupBy("key").agg(first_call)
    first_results = results.groupBy("key").agg(F.min("place").alias("first_result"))
    return first_calls.join(first_results.hint("shuffle_hash"), "key", "left")


def _find_invalid_calls(calls: DataFrame, matches: DataFrame) -> DataFrame:
    is_first = expr("place = first_call.place AND rank = first_call.rank")
    errors = _collect_errors(
        dependency_cycle=col("is_stuck"),
        duplicate_call=~is_first,
        unanswered_call=is_first & col("first_result").isNull(),
    )
    return (
        lookup(calls, matches, ["key"], spread_by=["conv_id", "place"])
        .select("conv_id", "place", concat("problems", errors).alias("problems"))
        .filter(size("problems") > 0)
    )


def _find_unmet_dependencies(calls: DataFrame, matches: DataFrame) -> DataFrame:
    dependencies = calls.select("conv_id", "place", explode("needs").alias("id"))
    return (
        lookup(_with_call_key(dependencies), matches, ["key"])
        .filter("first_call IS NULL OR first_call.place > place")
        .select("conv_id", "place", array(lit("unmet_dependency")).alias("problems"))
    )


def _reorder_results(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Position each matched result after the calling message, with the same rank as its call."""
    is_matched = col("place") == col("first_result")
    errors = _collect_errors(
        malformed_result=col("key").isNull(),
        orphan_result=col("key").isNotNull() & col("first_call").isNull(),
        duplicate_result=~is_matched,
    )
    return lookup(results, matches, ["key"], spread_by=["conv_id", "place"]).select(
        *(
            "conv_id",
            "place",
            col("id").alias("tool_call_id"),
            errors.alias("problems"),
        ),
        when(is_matched, col("first_call.place"))
        .otherwise(col("place"))
        .alias("new_place"),
        when(is_matched, col("first_call.rank")).alias("answers_rank"),
        when(is_matched, col("first_call.name")).alias("name"),
    )


def _with_texts(validated: DataFrame, messages: DataFrame) -> DataFrame:
    """Join ``role`` and ``text`` back onto the validation results.

    The join keys are never null, so deduplication and the join share one shuffle.
    """
    keys = {
        "conversation": struct("conv_id"),
        "turn": col("place.turn"),
        "tie": col("place.tie"),
    }
    texts = (
        messages.withColumns(keys)
        .select(*keys, "role", "text")
        .dropDuplicates(list(keys))
    )
    return texts.join(validated.withColumns(keys), list(keys))


def _canonical_message() -> Column:
    """Serialize the non-null fields as JSON in key order. Nested variants sort their own keys."""
    stripped = when(
        col("role") == "assistant", regexp_replace("text", _TOOL_CALL_PATTERN, "")
    )
    content = when(
        col("tool_call_id").isNotNull(),
        _get_field(try_parse_json("text"), "content", "variant"),
    ).otherwise(coalesce(stripped, "text").cast("variant"))

    def format_calls(texts: Column) -> Column:
        return transform("call_order", lambda index: _canonical_call(texts[index]))

    calls = when(
        size("call_order") > 0, bind(_extract_call_texts(), format_calls)
    ).alias("tool_calls")
    fields = struct(content.alias("content"), "name", "role", "tool_call_id", calls)
    return to_json(fields, {"ignoreNullFields": "true"})


def _canonical_call(text: Column) -> Column:
    """Return a call's fields in key order, or only its ``unparsed`` text if it is malformed."""

    def to_struct(call: Column) -> Column:
        fields = {
            "arguments": _parse_arguments(call),
            "depends_on": bind(
                _parse_dependencies(call), lambda deps: when(size(deps) > 0, deps)
            ),
            "id": _get_field(call, "id"),
            "name": _get_field(call, "name"),
        }
        columns = (
            when(call.isNotNull(), value).alias(name) for name, value in fields.items()
        )
        return struct(*columns, when(call.isNull(), text).alias("unparsed"))

    call_or_null = bind(
        try_parse_json(text), lambda call: when(~_is_malformed(call), call)
    )
    return bind(call_or_null, to_struct)
