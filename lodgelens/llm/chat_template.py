"""Render canonical chat turns as training text with a loss mask, and parse them back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from lodgelens.llm.columns import bind_once, with_struct_fields


@dataclass(frozen=True)
class ChatTemplate:
    """Format each turn as `role_start`, role, `role_end`, a newline, text and `turn_end`.

    Roles and texts are escaped so they cannot inject a marker or one of the `reserved` special
    tokens: a backslash is inserted after the first character of each, and backslashes are doubled.
    Turns are simply concatenated, so parts of a conversation can be rendered independently.
    """

    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(f"{marker!r} must not end the way it begins.")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped."""
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, conversations: DataFrame) -> DataFrame:
        """Render `turns` into `formatted` and `loss_spans`, overwriting those columns if present.

        Spans are zero-based code point ranges [`start`, `end`). Each turn of the trained role gets
        one span over its text, even if the text is empty. Null roles and texts are treated as
        empty, an empty turn list yields an empty string, and a null list yields nulls. There is no
        truncation or shuffle, and each input row produces one output row.
        """

        def escape_turn(turn: Column) -> Column:
            role, text = (
                self.escape(coalesce(turn[f], lit(""))) for f in ("role", "text")
            )
            return struct(
                concat(lit(self.role_start), role, lit(f"{self.role_end}\n")).alias(
                    "header"
                ),
                text.alias("text"),
                turn["role"].eqNullSafe(self.trained_role).alias("trained"),
            )

        def render_turns(turns: Column) -> Column:
            end = lit(self.turn_end)
            texts = transform(
                turns, lambda turn: concat(turn["header"], turn["text"], end)
            )
            return struct(
                array_join(texts, "").alias("formatted"),
                self._loss_spans(turns).alias("loss_spans"),
            )

        return with_struct_fields(
            conversations, bind_once(transform("turns", escape_turn), render_turns)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(text: Column) -> Column:
            pattern = (
                f"(?s)^{re.escape(self.role_start)}(.*?){re.escape(self.role_end)}\n"
            )
            return struct(
                self.unescape(regexp_extract(text, pattern, 1)).alias("role"),
                self.unescape(split(text, pattern, 2)[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""
        texts = transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(array_join(texts, ""))

    def _loss_spans(self, turns: Column) -> Column:
        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(turn["header"])
            end = start + length(turn["text"])
            span = struct(start.alias("start"), end.alias("end"))
            updated_spans = array_append(acc["spans"], span)
            return struct(
                (end + len(self.turn_end)).alias("length"),
                when(turn["trained"], updated_spans)
                .otherwise(acc["spans"])
                .alias("spans"),
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial_state, accumulate_spans)["spans"]
