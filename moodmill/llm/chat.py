"""Format chat turns as training texts with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from moodmill.llm.frames import with_group_position, with_bloom_flag
from moodmill.workspace import checkpoint

_TURN_ORDER = ("no_turn", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings used to format a conversation. Example with two consecutive user turns:

    ``<s><|role|>user<|text|>Hi<|more|>Hello?<|over|><|role|>assistant<|text|>Yes<|over|></s>``
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    over: str = "<|over|>"
    end: str = "</s>"
    # Additional strings that a tokenizer might interpret as control tokens.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        has_nesting = any(
            left in right for left, right in permutations(self.controls, 2)
        )
        has_overlap = any(
            left.endswith(right[:length])
            for left, right in product(self.controls, repeat=2)
            for length in range(1, len(right))
        )
        if has_nesting or has_overlap:
            raise ValueError("Control strings must not contain or overlap each other.")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role,
            self.text,
            self.more,
            self.over,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert one after each control string's first character."""
        controls = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"(?s)\\|(?={controls}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.role), self.escape(role), lit(self.text))

    def turns_of(self, formatted: Column, open_role: Column) -> Column:
        """Parse a formatted part into an array of (role, text), one per original row."""

        def parse_message(message: Column) -> Column:
            role = self.unescape(substring_index(message, self.text, 1))
            body = substring_index(
                substring_index(message, self.over, 1), self.text, -1
            )
            return transform(
                split(body, re.escape(self.more)),
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        with_header = concat_ws("", self.header(open_role), formatted)
        messages = F.filter(
            split(with_header, re.escape(self.role)), lambda _, index: index > 0
        )
        turns = flatten(transform(messages, parse_message))
        return F.filter(turns, lambda _, index: (index > 0) | open_role.isNull())

    def under_mask(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array of the original texts covered by the loss spans."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    max_turns: int = 1000,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as a ``text`` with ``loss_spans`` per conv_id.

    Consecutive turns with the same role are merged into one message, with a separator so that the
    rows can be recovered exactly. ``loss_spans`` holds (start, end) in code points, end exclusive,
    for each text of a trained role.

    To bound row size, a conversation with more than `max_turns` rows is split into ``n_parts``
    parts, each with its own spans and a zero-based ``part`` number. Concatenating the parts gives
    the same text for any `max_turns`. ``open_role`` is the role whose message is still open at the
    start of a part, or null for the first part.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null conv_id form one conversation. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    normalized = turns.selectExpr(
        "conv_id",
        "isnull(turn) no_turn",
        "turn",
        "ifnull(role, '') role",
        "ifnull(text, '') text",
    )
    sorted_turns = sort_array(collect_list(struct("is_own", *_TURN_ORDER)))
    parts = _split_conversations(normalized, max_turns).groupBy(
        "conv_id", "part", "n_parts"
    )
    is_first = expr("part = 0")
    is_last = expr("part = n_parts - 1")
    part_pieces = F.filter(
        _pieces(col("messages"), template), lambda _, index: is_first | (index > 0)
    )
    with_pieces = parts.agg(_merge_turns(sorted_turns).alias("messages")).withColumn(
        "pieces", part_pieces
    )
    prefix = when(is_first, template.begin).otherwise("")
    suffix = when(is_last, template.over + template.end)
    rendered = transform("pieces", lambda piece: concat(piece.before, piece.body))
    return with_pieces.select(
        *("conv_id", "part", "n_parts"),
        when(~is_first, col("messages")[0].role).alias("open_role"),
        concat_ws("", prefix, rendered, suffix).alias("text"),
        _loss_spans(col("pieces"), F.length(prefix)).alias("loss_spans"),
    )


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part``, ``n_parts`` and ``is_own`` (false for a turn copied from the previous part).

    Turns of long conversations are ranked in parallel across ranges.
    """
    single_part_cols = ("0L AS part", "1L AS n_parts", "true AS is_own")
    long_convs = checkpoint(
        turns.groupBy("conv_id").count().filter(col("count") > max_turns)
    )
    if long_convs.isEmpty():
        return turns.selectExpr("*", *single_part_cols)
    flagged = with_bloom_flag(turns, long_convs, "conv_id", "is_long")
    turn_part = f"position DIV {max_turns}"
    next_turn_part = f"least(position + 1, n_fellows - 1) DIV {max_turns}"
    split_turns = (
        with_group_position(flagged.filter("is_long"), "conv_id", _TURN_ORDER)
        .selectExpr("*", f"explode(sequence({turn_part}, {next_turn_part})) AS part")
        .selectExpr(
            *turns.columns,
            "part",
            f"ceil(n_fellows / {max_turns})",
            f"part = {turn_part}",
        )
    )
    return (
        flagged.filter("NOT is_long")
        .selectExpr(*turns.columns, *single_part_cols)
        .union(split_turns)
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into (role, texts) messages."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = last.withField("texts", array_append(last.texts, turn.text))
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        preceding = F.slice(messages, 1, size(messages) - 1)
        return when(
            last.role == turn.role, array_append(preceding, extended)
        ).otherwise(array_append(messages, new_message))

    empty_messages = array().cast("array<struct<role:string,texts:array<string>>>")
    return aggregate(turns, empty_messages, append_turn)


def _pieces(messages: Column, template: ChatTemplate) -> Column:
    """Return (before, body, is_trained) per text: leading markers, escaped text and loss flag."""

    def render_message(message: Column, message_index: Column) -> Column:
        closing = when(message_index > 0, template.over).otherwise("")
        opening = concat(closing, template.header(message.role))
        return transform(
            message.texts,
            lambda text, index: struct(
                when(index == 0, opening).otherwise(template.more).alias("before"),
                template.escape(text).alias("body"),
                message.role.isin(*template.trained_roles).alias("is_trained"),
            ),
        )

    return flatten(transform(messages, render_message))


def _loss_spans(pieces: Column, offset: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("at"), spans.alias("spans"))

    def accumulate(acc: Column, piece: Column) -> Column:
        start = acc.at + F.length(piece.before)
        end = start + F.length(piece.body)
        extended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(piece.is_trained, extended).otherwise(acc.spans)
        return make_state(end, spans)

    empty_spans = array().cast("array<struct<start:int,end:int>>")
    return aggregate(pieces, make_state(offset, empty_spans), accumulate).spans
