"""Chat template formatting for multimodal training conversations, using only Spark SQL expressions.

A message is a row ``(conv_id, turn, role, parts)``. Build its array of parts with ``text_part``,
``image_part``, ``audio_part`` and ``document_part``.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tastemesh.plans.ranking import row_numbers

ATTACHMENT_TYPES = ("image", "audio", "document")

PART_FIELDS = {
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def text_part(text: Column) -> Column:
    return _part("text", text=text)


def image_part(uri: Column, width: Column, height: Column) -> Column:
    return _part("image", uri=uri, width=width, height=height)


def audio_part(uri: Column, seconds: Column) -> Column:
    return _part("audio", uri=uri, seconds=seconds)


def document_part(uri: Column, pages: Column) -> Column:
    return _part("document", uri=uri, pages=pages)


def _part(part_type: str, **values: Column) -> Column:
    fields = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return struct(lit(part_type).alias("type"), *fields)


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages with a single text part."""
    return turns.select(
        "conv_id", "turn", "role", array(text_part(col("text"))).alias("parts")
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, ``content_start``, the parts and ``turn_end``.

    Roles and texts are escaped by doubling ``escape_mark`` and inserting it after the first
    character of every control string. This also covers the ``reserved`` strings of other templates,
    and a control string prefix at the end of a part, which the next part might complete.
    """

    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "<|end|>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|")
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape_mark) != 1 or any(
            len(control) < 2 or self.escape_mark in control
            for control in self.control_strings
        ):
            raise ValueError(
                "control strings need two characters, and the escape mark another"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        placeholders = map(self.placeholder.format, ATTACHMENT_TYPES)
        return (
            self.turn_start,
            self.content_start,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        lookarounds = []
        for control in self.control_strings:
            partial_matches = (
                re.escape(control[1:end]) + r"\z" for end in range(1, len(control))
            )
            suffix_pattern = "|".join([re.escape(control[1:]), *partial_matches])
            lookarounds.append(f"(?<={re.escape(control[0])})(?={suffix_pattern})")
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.control_strings}))
        )
        marks_escaped = replace(text, lit(self.escape_mark), lit(2 * self.escape_mark))
        pattern = f"[{first_chars}](?:{'|'.join(lookarounds)})"
        return regexp_replace(marks_escaped, pattern, f"$0\\{self.escape_mark}")

    def unescape(self, text: Column) -> Column:
        mark = re.escape(self.escape_mark)
        return regexp_replace(text, f"{mark}({mark}?)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into ``(role, text)`` turns, leaving placeholders in the text."""

        def parse_turn(turn: Column) -> Column:
            header, content = (
                substring_index(turn, self.content_start, side) for side in (1, -1)
            )
            role = substr(header, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span."""
        return transform(
            spans,
            lambda span: self.unescape(substr(formatted, span.start + 1, span.length)),
        )


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the type of a content part."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null or unknown type as text."""
        return (
            when(part.type == "image", self.image(part))
            .when(part.type == "audio", self.audio(part))
            .when(part.type == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens that an attachment's placeholder expands to; null for text parts.

    An attachment counts as at least one patch, second or page, even if its size is null or out of
    range.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return lit(None).cast("long")

    def image(self, part: Column) -> Column:
        return _billable_units(part.width / self.patch_pixels) * _billable_units(
            part.height / self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _billable_units(part.seconds) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        return _billable_units(part.pages) * self.tokens_per_page


def _billable_units(size: Column) -> Column:
    return when(size.between(1, 2**31), ceil(size)).otherwise(1)


@dataclass(frozen=True)
class _PartRenderer(PartVisitor):
    template: ChatTemplate

    def text(self, part: Column) -> Column:
        return self.template.escape(coalesce(part.text, lit("")))

    def image(self, part: Column) -> Column:
        return lit(self.template.placeholder.format("image"))

    def audio(self, part: Column) -> Column:
        return lit(self.template.placeholder.format("audio"))

    def document(self, part: Column) -> Column:
        return lit(self.template.placeholder.format("document"))


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    token_counter: PartVisitor = AttachmentTokenCounter(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_block: int = 256,
) -> DataFrame:
    """Apply the chat template to messages, using a single shuffle.

    Returns one row per ``conv_id``, ``block`` of turn numbers and ``part``. Overflow from null,
    negative or duplicate turn numbers goes to parts above 0, so no row exceeds ``turns_per_block``
    turns. Concatenating the rows in that order gives the full conversation. Each row has the
    ``formatted`` text, the ``loss_spans`` ``(start, length)`` covering the texts of ``loss_roles``,
    the ``attachments`` ``(start, turn, type, uri, n_tokens)`` in placeholder order, and their total
    ``attachment_tokens``. Offsets are zero-based and measured in code points.

    Null roles, texts, parts and part lists are treated as empty. Null turn numbers sort first, ties
    are broken by role and then content, and duplicate rows are kept as separate turns. Rows with a
    null ``conv_id`` form one conversation. Text length is not limited. Other columns are dropped,
    and empty input gives empty output.
    """
    block = expr(f"greatest(CAST(turn AS long), 0) div {turns_per_block} AS block")
    turns = messages.select(
        struct(col("conv_id").cast("long").alias("conv_id"), block).alias("stretch"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        coalesce("parts", array()).alias("parts"),
    )
    turns = row_numbers(turns, "stretch", ["turn", "role", "parts"], "turn_order")
    turns = turns.withColumn("part", expr(f"(turn_order - 1) div {turns_per_block}"))

    turn_segments = _build_turn_segments(
        template, token_counter, col("role").isin(*loss_roles)
    )
    segment_window = Window.partitionBy("stretch", "part").orderBy("turn_order", "pos")
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    segments = (
        turns.select("stretch", "part", "turn", "turn_order", posexplode(turn_segments))
        .select("stretch", "part", "turn", "turn_order", "pos", "col.*")
        .withColumn("length", length("text"))
        .withColumn(
            "start", (F.sum("length").over(running_window) - col("length")).cast("int")
        )
    )
    attachments = _collect_sorted_segments(
        isnotnull("n_tokens"), "turn", "type", "uri", "n_tokens"
    )
    formatted_df = segments.groupBy("stretch", "part").agg(
        array_join(_collect_sorted_segments(lit(True), "text").text, "").alias(
            "formatted"
        ),
        _collect_sorted_segments(col("has_loss"), "length").alias("loss_spans"),
        attachments.alias("attachments"),
        coalesce(F.sum("n_tokens"), lit(0)).alias("attachment_tokens"),
    )
    return formatted_df.select("stretch.*", *formatted_df.columns[1:])


def _build_turn_segments(
    template: ChatTemplate, token_counter: PartVisitor, is_loss_role: Column
) -> Column:
    """Build a turn's segment array: its header, one segment per part, and its end marker."""

    def make_segment(text: Column, has_loss: Column, part: Column) -> Column:
        return struct(
            text.alias("text"),
            has_loss.alias("has_loss"),
            part.type.alias("type"),
            part.uri.alias("uri"),
            token_counter.visit(part).alias("n_tokens"),
        )

    def render_part(part: Column) -> Column:
        is_attachment = coalesce(part.type.isin(*ATTACHMENT_TYPES), lit(False))
        return make_segment(
            _PartRenderer(template).visit(part), is_loss_role & ~is_attachment, part
        )

    def make_marker(*texts: Column) -> Column:
        return array(make_segment(concat(*texts), lit(False), _part("text")))

    role = template.escape(col("role"))
    header = make_marker(lit(template.turn_start), role, lit(template.content_start))
    return concat(
        header, transform("parts", render_part), make_marker(lit(template.turn_end))
    )


def _collect_sorted_segments(condition: Column, *fields: str) -> Column:
    """Collect ``start`` and ``fields`` of segments matching ``condition``, sorted by ``start``."""
    return sort_array(collect_list(when(condition, struct("start", *fields))))
