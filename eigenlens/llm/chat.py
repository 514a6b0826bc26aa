"""Convert logged tool-use conversations into canonical training records.

Logs store tool results in arrival order, sometimes many turns after the call. Calls and results are
hash-joined on call id. In the output record, each assistant message lists its calls in topological
order and is immediately followed by their results in the same order.
"""

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenlens import storage
from eigenlens.llm.documents import sanitize_text
from eigenlens.llm.tool_calls import (
    TOOL_TAG_PREFIX,
    sort_calls_topologically,
    canonical,
    dependencies,
    parse_turn,
    find_schema_violations,
)
from eigenlens.llm.words import map_texts
from eigenlens.operators.batches import replace_columns
from eigenlens.operators.ordering import add_row_numbers
from eigenlens.operators.skew import lookup_join

TURNS_PER_PART = 512


def _compute_part_splits(positions: DataFrame, part_turns: int) -> DataFrame:
    """Compute the ``section`` and number of ``pieces`` for each ``slot`` (a conversation and turn number).

    The section is derived from the count of earlier turns, computed without moving a whole conversation to one task.
    """
    numbered = add_row_numbers(positions.distinct(), ["conversation", "place"])
    starts = storage.materialize_as_table(
        numbered.groupBy("conversation").agg(F.min("row_no").alias("start"))
    )
    slots = numbered.groupBy("conversation", "place.turn").agg(
        F.min("row_no").alias("first"), F.count("*").alias("n")
    )
    return lookup_join(slots, starts, ["conversation"], "turn").select(
        F.struct("conversation", "turn").alias("slot"),
        F.floor((F.col("first") - F.col("start")) / part_turns).alias("section"),
        F.ceil(F.col("n") / part_turns).alias("pieces"),
    )


def _assign_turns_to_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return each turn's ``text``, position in the conversation (``place``) and output ``part``.

    Conversations are split every ``part_turns`` turns. Turns that share a number stay together, unless they
    alone exceed the part size, in which case they are split by hash.
    """
    turn_number = F.col("turn").cast("long")
    conversation = F.struct("conv_id").alias("conversation")
    position = F.struct(
        turn_number.alias("turn"),
        "role",
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    positioned = turns.select(conversation, position.alias("place"), sanitize_text())
    long_conversations = storage.materialize(
        turns.groupBy(conversation)
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    if long_conversations.isEmpty():
        return positioned.select(
            F.struct("conversation").alias("part"), "place", "text"
        )
    splits = storage.materialize_as_table(
        _compute_part_splits(
            lookup_join(
                positioned.drop("text"), long_conversations, ["conversation"], "place"
            ),
            part_turns,
        )
    )
    with_slot = positioned.withColumn("slot", F.struct("conversation", "place.turn"))
    hash_bucket = F.struct(
        F.col("place.turn"), F.pmod("place.text_hash", "pieces").alias("piece")
    )
    split_key = F.when(F.col("pieces") > 1, hash_bucket).alias("cut")
    part = F.struct("conversation", F.zeroifnull("section").alias("section"), split_key)
    return lookup_join(with_slot, splits, ["slot"], "place", "left").select(
        part.alias("part"), "place", "text"
    )


def _extract_call_references(turns: DataFrame) -> DataFrame:
    """Return one row per reference to a call id: a call, a result with its ``content``, or a dependency."""
    reference_type = pa.struct(
        {
            "kind": pa.string(),
            "id": pa.string(),
            "index": pa.int32(),
            "content": pa.string(),
        }
    )

    def extract_from_turn(role: str, text: str) -> list[tuple]:
        turn = parse_turn(role, text)
        dependency_ids = dependencies([call["arguments"] for call in turn.calls])
        return [
            *(
                ("call", call["id"], index, None)
                for index, call in enumerate(turn.calls)
            ),
            *(
                ("result", result["id"], index, canonical(result["content"]))
                for index, result in enumerate(turn.results)
            ),
            *(
                ("dependency", call_id, None, None)
                for call_id in dependency_ids
                if call_id.isprintable()
            ),
        ]

    def extract_from_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        references = map(
            extract_from_turn,
            batch["place"].field("role").to_pylist(),
            batch["text"].to_pylist(),
        )
        return [pa.array(references, pa.list_(reference_type))]

    output_schema = (
        "found array<struct<kind: string, id: string, index: int, content: string>>"
    )
    with_references = map_texts(
        turns.filter(F.col("text").contains(TOOL_TAG_PREFIX)),
        output_schema,
        extract_from_batch,
    )
    return with_references.select(
        "part", "part.conversation", "place", F.inline("found")
    )


def _resolve_call_links(references: DataFrame) -> DataFrame:
    """Return a ``link`` to the first call and first result of each id a part references, skipping ids never called."""
    join_keys = ["conversation", "id"]

    def get_earliest(kind: str) -> DataFrame:
        earliest = F.min(F.struct("place", "index", "content")).alias(kind)
        return references.filter(F.col("kind") == kind).groupBy(join_keys).agg(earliest)

    links = get_earliest("call").join(
        get_earliest("result").hint("shuffle_hash"), join_keys, "left"
    )
    referenced_ids = references.select("part", *join_keys).distinct()
    return referenced_ids.join(storage.materialize(links), join_keys).select(
        "part", F.struct("id", "call", "result").alias("link")
    )


def _position_sort_key(position: dict) -> tuple:
    """Return a sort key that matches Spark's nulls-first ordering of turn positions."""
    return (
        position["turn"] is not None,
        position["turn"] or 0,
        position["role"] or "",
        position["text_hash"],
    )


def _turn_to_messages(
    position: dict, text: str, links: dict, schemas: Mapping, problems: list[str]
) -> Iterator[dict]:
    """Yield the messages for one turn, appending any validation errors to ``problems``."""

    def is_linked(kind: str, call_id: str, index: int) -> bool:
        reference = links.get(call_id, {}).get(kind)
        return bool(reference) and (reference["place"], reference["index"]) == (
            position,
            index,
        )

    turn = parse_turn(position["role"], text)
    order, blocked = sort_calls_topologically(turn.calls)
    calls = [turn.calls[index] for index in order + blocked]
    matched_results = []
    problems += [f"malformed_block:{position['turn']}"] * turn.malformed
    problems += [f"cycle:{turn.calls[index]['id']}" for index in blocked]
    for index, call in zip(order + blocked, calls):
        call_id, arguments = call["id"], call["arguments"]
        if call["name"] in schemas:
            problems += [
                f"bad_argument:{call_id}:{violation}"
                for violation in find_schema_violations(
                    arguments, schemas[call["name"]]
                )
            ]
        else:
            problems.append(f"unknown_tool:{call_id}")
        for dependency_id in sorted(dependencies(arguments)):
            if dependency_id not in links or _position_sort_key(
                links[dependency_id]["call"]["place"]
            ) > _position_sort_key(position):
                problems.append(f"unmet_dependency:{call_id}:{dependency_id}")
        if not is_linked("call", call_id, index):
            problems.append(f"duplicate_call:{call_id}")
        elif result := links[call_id]["result"]:
            matched_results.append(
                {"id": call_id, "content": json.loads(result["content"])}
            )
        else:
            problems.append(f"unanswered_call:{call_id}")
    orphans = [
        result
        for index, result in enumerate(turn.results)
        if not is_linked("result", result["id"], index)
    ]
    problems += [f"orphan_result:{result['id']}" for result in orphans]

    if turn.content or not turn.results:
        yield {
            "role": position["role"] or "unknown",
            "content": turn.content,
            **({"tool_calls": calls} if calls else {}),
        }
    for result in matched_results + orphans:
        yield {
            "role": "tool",
            "tool_call_id": result["id"],
            "content": result["content"],
        }


def format_conversations(
    turns: DataFrame, schemas: Mapping[str, Mapping], part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Build one training record per conversation, or per part of a long conversation.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``schemas`` maps
    each tool name to the JSON schema of its arguments. The result has ``conv_id``, ``first_turn``, ``n_messages``,
    ``n_calls``, ``problems`` and ``record`` (canonical JSON). Invalid calls and results are kept in the record
    and reported in ``problems``, so the caller can decide what to train on.

    A conversation of up to ``part_turns`` turns produces one record, regardless of turn numbering. Longer ones
    are split so that no task has to hold them in full: a new record starts at the first turn number after every
    ``part_turns`` turns, and calls are linked to results across parts. Identical rows are deduplicated, and
    distinct rows with the same turn number are ordered by role and text hash. Null turn numbers sort first, a
    null role becomes "unknown", null text is treated as empty, and null conversation ids form one conversation.
    Empty input returns no rows.
    """
    assigned_turns = _assign_turns_to_parts(turns, part_turns)
    links = _resolve_call_links(
        storage.materialize_as_table(_extract_call_references(assigned_turns))
    )
    entries = links.unionByName(
        assigned_turns.select("part", F.struct("place", "text").alias("said")), True
    )
    parts = entries.groupBy("part").agg(
        F.sort_array(F.collect_set("said")).alias("turns"),
        F.collect_list("link").alias("links"),
    )

    def render_part(sorted_turns: list[dict], part_links: list[dict]) -> tuple:
        links_by_id = {link["id"]: link for link in part_links}
        problems = []
        messages = [
            m
            for turn in sorted_turns
            for m in _turn_to_messages(
                turn["place"], turn["text"], links_by_id, schemas, problems
            )
        ]
        n_calls = sum(len(message.get("tool_calls", [])) for message in messages)
        escaped_problems = [
            problem.encode("utf-8", "backslashreplace").decode() for problem in problems
        ]
        return (
            len(messages),
            n_calls,
            escaped_problems,
            canonical({"messages": messages}),
        )

    def render_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        columns = zip(
            *map(render_part, batch["turns"].to_pylist(), batch["links"].to_pylist())
        )
        return list(
            map(
                pa.array,
                columns,
                [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string()],
            )
        )

    first_turn = F.col("turns")[0]["place"]["turn"].alias("first_turn")
    return replace_columns(
        parts.select("part.conversation.conv_id", first_turn, "turns", "links"),
        ["turns", "links"],
        "n_messages long, n_calls long, problems array<string>, record string",
        lambda: render_batch,
    )
