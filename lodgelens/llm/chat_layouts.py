"""Normalize chat records into canonical turns, detecting their layout by schema fingerprint.

The fingerprint of a JSON record is a hash of its nested field paths, such as `messages[].role`.
It ignores values, field order and list lengths, so a dataset has only a few distinct fingerprints.
Each one maps to a declarative layout, and the layouts are compiled into Spark expressions.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    from_json,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)
from xxhash import xxh3_64_hexdigest

from lodgelens.llm.batches import make_arrow_udf, to_struct_array, to_list
from lodgelens.llm.columns import bind_once, sanitize_text, with_struct_fields

# By default, Spark's JSON parser rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}


class TurnSpec(NamedTuple):
    """Spec for a single turn with a fixed `role`, whose text is read from the path `text`.

    Text at the path `addition` is appended after a blank line, unless it is missing or empty. An
    `optional` turn is omitted if its text is missing.
    """

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must contain to match this spec."""
        return set() if self.optional else {self.text}

    def turns(self, record: Column) -> Column:
        """Extract the turn from a record, as an array of at most one element."""
        text = _extract_text(record, self.text)
        extra_texts = (
            [nullif(_extract_text(record, self.addition), lit(""))]
            if self.addition
            else []
        )
        turn = array(_build_turn(lit(self.role), concat_ws("\n\n", text, *extra_texts)))
        return when(text.isNull(), array()).otherwise(turn) if self.optional else turn


class TurnListSpec(NamedTuple):
    """Spec for one turn per element of the list at the path `each`.

    If `each` is None, the record itself is the only element. `role` and `text` are paths within the
    element, and `roles` maps the layout's role names to canonical ones.
    """

    each: str | None
    role: str
    text: str
    roles: Mapping[str, str] = {}

    def required_paths(self) -> set[str]:
        """Return the field paths a record must contain to match this spec."""
        return {
            f"{self.each}[].{path}" if self.each else path
            for path in (self.role, self.text)
        }

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a record."""

        def to_turn(element: Column) -> Column:
            raw_role = role = _extract_text(element, self.role)
            for alias, canonical in self.roles.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            return _build_turn(role, _extract_text(element, self.text))

        return transform(
            _extract_list(record, self.each) if self.each else array(record), to_turn
        )


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)

# Common layouts in priority order. A record uses the first one whose required paths it contains.
LAYOUTS: Mapping[str, Sequence[TurnSpec | TurnListSpec]] = {
    "message_parts": (_SYSTEM_TURN, TurnListSpec("messages", "role", "content[].text")),
    "messages": (_SYSTEM_TURN, TurnListSpec("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        TurnListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (
        TurnListSpec("contents", "role", "parts[].text", {"model": "assistant"}),
    ),
    "prompt_messages": (
        TurnListSpec("prompt", "role", "content"),
        TurnListSpec("completion", "role", "content"),
    ),
    "instruction": (
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM_TURN,
        TurnSpec("user", "instruction", "context"),
        TurnSpec("assistant", "response"),
    ),
    "prompt": (
        _SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ),
    "question": (
        _SYSTEM_TURN,
        TurnSpec("user", "question", "context"),
        TurnSpec("assistant", "answer"),
    ),
    "single_message": (TurnListSpec(None, "role", "content"),),
}


def field_paths(record: str) -> set[str]:
    """Return the paths of a JSON record's scalar values, or an empty set if it can't be parsed."""
    try:
        stack = [("", json.loads(record))]
    except (ValueError, RecursionError):
        return set()
    paths = set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", field) for name, field in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        else:
            paths.add(path.removeprefix("."))
    return paths


def normalize_turns(
    records: DataFrame,
    column: str = "record",
    layouts: Mapping[str, Sequence[TurnSpec | TurnListSpec]] = LAYOUTS,
) -> DataFrame:
    """Parse the JSON in `column`, adding or overwriting `schema_fingerprint`, `layout` and `turns`.

    `turns` is an array of (`role`, `text`) structs, with nulls replaced by empty strings. Records
    that are null, empty, malformed or match no layout are kept with null `turns`; count them by
    fingerprint to see which layouts to add. Records are converted independently, without truncation
    or a shuffle, so each input row produces exactly one output row.
    """
    required_paths_by_layout = {
        name: set().union(*(spec.required_paths() for spec in specs))
        for name, specs in layouts.items()
    }

    def detect_layouts(texts: pa.Array) -> pa.StructArray:
        fingerprints, layout_by_fingerprint = [], {}
        for paths in map(field_paths, to_list(texts)):
            fingerprints.append(xxh3_64_hexdigest(json.dumps(sorted(paths))))
            if fingerprints[-1] not in layout_by_fingerprint:
                matches = (
                    name
                    for name, required in required_paths_by_layout.items()
                    if required <= paths
                )
                layout_by_fingerprint[fingerprints[-1]] = next(matches, None)
        return to_struct_array(
            schema_fingerprint=pa.array(fingerprints, pa.string()),
            layout=pa.array(map(layout_by_fingerprint.get, fingerprints), pa.string()),
        )

    def extract_turns(record: Column) -> Column:
        turns = lit(None)
        for name, specs in layouts.items():
            layout_turns = concat(*(spec.turns(record) for spec in specs))
            turns = when(col("layout") == name, layout_turns).otherwise(turns)
        return when(record.isNotNull(), turns)

    layout_udf = make_arrow_udf(
        detect_layouts, "schema_fingerprint string, layout string"
    )
    # Stage the JSON in `turns`, which is written last, in case another output overwrites `column`.
    detected_df = with_struct_fields(
        records.withColumn("turns", sanitize_text(column)), layout_udf("turns")
    )
    parsed = from_json("turns", "variant", _JSON_OPTIONS)
    return detected_df.withColumn("turns", bind_once(parsed, extract_turns))


def collect_turns(turns_df: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `turns`) rows.

    Each part holds at most `turns_per_part` turns, so long conversations are spread across tasks;
    sort by `part` to restore their order. Null roles and texts become empty strings. Null turn
    numbers sort first, and rows with the same turn number are all kept, ordered by role and text.
    Rows with a null `conv_id` form one conversation, other columns are ignored, and empty input
    produces empty output.
    """
    sections_df = turns_df.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("section"),
        "turn",
        _build_turn(col("role"), col("text")).alias("content"),
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy("turn", "content")
    return (
        sections_df.withColumn("place", row_number().over(section_window) - 1)
        .groupBy(
            "conv_id", "section", floor(col("place") / turns_per_part).alias("piece")
        )
        .agg(
            sort_array(collect_list(struct("place", "content")))["content"].alias(
                "turns"
            )
        )
        .select("conv_id", struct("section", "piece").alias("part"), "turns")
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at `path`. A list is joined with newlines, and may also be a plain string."""
    head, _, element_path = path.partition("[].")
    plain_text = try_variant_get(value, f"$.{head}", "string")
    if not element_path:
        return plain_text
    lines = transform(
        _extract_list(value, head), lambda element: _extract_text(element, element_path)
    )
    return coalesce(array_join(lines, "\n"), plain_text)
