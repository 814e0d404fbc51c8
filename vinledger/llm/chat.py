"""Format each conversation as a training text using only native Spark expressions.

With the default template, two user messages and an assistant reply become

    <s>user<|text|>Hello<|more|>Anyone there?</s><s>assistant<|text|>Yes</s>

A control string inside a message or role is escaped by inserting a backslash after its first
character, even if backslashes are already there. This prevents message content from being
parsed as a marker and makes unescaping lossless.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    floor,
    get,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from vinledger.functions.columns import ColumnOrName, explode_variants
from vinledger.functions.text import null_to_empty
from vinledger.llm.documents import DecisionTable
from vinledger.llm.prefix_sums import running_totals, with_total_before
from vinledger.operators.frames import expand_copies
from vinledger.operators.joins import balanced_join

MESSAGES_PER_PART = 1024


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class Template:
    """A chat template's turn markers, plus the tokenizer's other `reserved` special tokens."""

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    message_break: str = "<|more|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        unsafe_chars = {"\\", *(control[:1] for control in controls)}
        for control in controls:
            is_ambiguous = sum(other.startswith(control) for other in controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or unsafe_chars & set(control[1:])
                or is_ambiguous
            ):
                raise ValueError(
                    f"{control!r} could be confused with another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.message_break,
            self.turn_end,
            *self.reserved,
        )

    def _openings(self) -> str:
        """Return a regex matching the first character of any control string, escaped or not."""
        return "|".join(
            rf"{_escape_regex(control[0])}(?=\\*+{_escape_regex(control[1:])})"
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, f"({self._openings()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._openings()})\\", "$1")


def _merge_adjacent_messages(messages: Column) -> Column:
    """Group sorted messages into turns, each with a `role` and its consecutive message `texts`."""
    num_messages = size(messages)

    def get_role(index: Column) -> Column:
        return get(messages, index)["role"]

    def build_turn(start: Column, stop: Column) -> Column:
        texts = transform(
            sequence(start, stop - 1), lambda index: messages[index]["text"]
        )
        return struct(get_role(start).alias("role"), texts.alias("texts"))

    indices = sequence(lit(0), num_messages)
    boundaries = F.filter(
        indices, lambda index: ~get_role(index).eqNullSafe(get_role(index - 1))
    )
    return zip_with(
        array_remove(boundaries, num_messages), array_remove(boundaries, 0), build_turn
    )


def _render_turns(
    turns: Column, template: Template, starts_mid_turn: Column, ends_mid_turn: Column
) -> Column:
    """Render one part of a conversation as text. The part may start or end mid-turn."""

    def render_turn(turn: Column, index: Column) -> Column:
        header = concat(lit(template.turn_start), turn["role"], lit(template.role_end))
        prefix = when((index == 0) & starts_mid_turn, template.message_break).otherwise(
            header
        )
        return concat(prefix, array_join(turn["texts"], template.message_break))

    suffix = when(ends_mid_turn, "").otherwise(template.turn_end)
    return concat(array_join(transform(turns, render_turn), template.turn_end), suffix)


def _compute_loss_spans(
    messages: Column, template: Template, trained_role: str, starts_mid_turn: Column
) -> Column:
    """Compute the byte span of each `trained_role` message in the output of `_render_turns`."""
    header_len = len((template.turn_start + template.role_end).encode())
    separator_len = len(template.message_break.encode())
    footer_len = len(template.turn_end.encode())

    def count_rendered_bytes(message: Column, index: Column) -> Column:
        prefix_len = header_len + octet_length(message["role"])
        markers_len = (
            when(index == 0, when(starts_mid_turn, separator_len).otherwise(prefix_len))
            .when(message["role"] == get(messages, index - 1)["role"], separator_len)
            .otherwise(footer_len + prefix_len)
        )
        return markers_len + octet_length(message["text"])

    def build_span(message: Column, end: Column) -> Column:
        length = octet_length(message["text"])
        is_trained = message["role"] == template.escape(lit(trained_role))
        return when(
            is_trained, struct((end - length).alias("start"), length.alias("length"))
        )

    end_offsets = running_totals(transform(messages, count_rendered_bytes))
    return array_compact(zip_with(messages, end_offsets, build_span))


def _split_into_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Add each message's `part` index and the number of `parts` in its `conversation`.

    Extra rows with a null `message` hold the roles adjacent to each part, in `role_before` and
    `role_after`.
    """
    single_part_columns = {
        "part": lit(0).cast("bigint"),
        "parts": lit(1).cast("bigint"),
        **dict.fromkeys(("role_before", "role_after"), lit(None).cast("string")),
    }
    oversized = DecisionTable(
        df.groupBy("conversation").count().filter(col("count") > part_size)
    )
    if not oversized.count:
        return df.withColumns(single_part_columns)

    # Index messages with a distributed prefix sum so no oversized conversation lands in one task.
    multi_part_rows = oversized.attach_to(df, "conversation", "left_semi")
    distinct = multi_part_rows.groupBy(df.columns).agg(count("*").alias("copies"))
    message_offsets = with_total_before(
        distinct, ["conversation", "message"], col("copies"), "ahead"
    )
    conversation_offsets = with_total_before(
        oversized.rows, ["conversation"], col("count"), "start"
    )
    index = col("ahead") - col("start") + col("copy") - 1
    part = floor(index / part_size)
    role = col("message.role")
    entries = explode_variants(
        {"part": part, "message": col("message")},
        {
            "part": when(index % part_size == part_size - 1, part + 1),
            "role_before": role,
        },
        {"part": when(index % part_size == 0, part - 1), "role_after": role},
    )
    split_rows = (
        expand_copies(
            balanced_join(message_offsets, conversation_offsets, "conversation")
        )
        .select("conversation", ceil(col("count") / part_size).alias("parts"), entries)
        .filter(col("part").between(0, col("parts") - 1))
    )
    single_part_rows = oversized.attach_to(df, "conversation", "left_anti")
    return single_part_rows.withColumns(single_part_columns).unionByName(split_rows)


def format_conversations(
    messages: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, merging consecutive same-role rows.

    Returns `conv_id`, the zero-based `part` index, the number of `parts`, the `formatted` text
    and its `loss_spans`: the zero-based `start` and `length`, in UTF-8 bytes, of each
    `trained_role` message. Conversations are split every `messages_per_part` rows, regardless of
    turn numbers, to distribute very long ones across rows and tasks. Concatenating the parts in
    order reproduces the unsplit text exactly. If a part starts mid-turn, `resumed_role` is that
    turn's role; otherwise it is null. Span offsets are relative to the start of their part.

    Null text and roles are treated as empty. Null turn numbers sort last, ties are broken by
    role and text, and duplicate rows are preserved. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    if messages_per_part < 1:
        raise ValueError("a part must hold at least one message")
    message = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        template.escape(null_to_empty("role")).alias("role"),
        template.escape(null_to_empty("text")).alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_messages = messages.select(
        struct("conv_id").alias("conversation"), message.alias("message")
    )
    parts = _split_into_parts(keyed_messages, messages_per_part).groupBy(
        "conversation.conv_id", "part", "parts"
    )
    ordered = parts.agg(
        sort_array(collect_list("message")).alias("messages"),
        *(F.max(role).alias(role) for role in ("role_before", "role_after")),
    )
    part_messages = col("messages")
    starts_mid_turn = col("role_before") == element_at(part_messages, 1)["role"]
    ends_mid_turn = col("role_after") == element_at(part_messages, -1)["role"]
    return ordered.withColumns(
        {
            "formatted": _render_turns(
                _merge_adjacent_messages(part_messages),
                template,
                starts_mid_turn,
                ends_mid_turn,
            ),
            "loss_spans": _compute_loss_spans(
                part_messages, template, trained_role, starts_mid_turn
            ),
            "resumed_role": when(
                starts_mid_turn, template.unescape(col("role_before"))
            ),
        }
    ).drop("messages", "role_before", "role_after")


def parse_messages(
    formatted: ColumnOrName,
    template: Template = Template(),
    resumed_role: Column | None = None,
) -> Column:
    """Parse formatted text back into the `role` and `text` of each original message.

    A part that starts mid-turn has no role header for that turn. Those messages are assigned
    `resumed_role`, or null if it is not provided.
    """
    resumed_role = lit(None) if resumed_role is None else resumed_role

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, template.role_end, 1)
        header_role = template.unescape(
            substr(header, lit(len(template.turn_start) + 1))
        )
        is_continuation = turn.startswith(template.message_break)
        role = when(is_continuation, resumed_role).otherwise(header_role)
        remainder = substr(turn, lit(len(template.message_break) + 1))
        body = when(is_continuation, remainder).otherwise(
            substring_index(turn, template.role_end, -1)
        )
        texts = split(body, _escape_regex(template.message_break))
        return zip_with(
            array_repeat(role, size(texts)),
            texts,
            lambda role, text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    turns = array_remove(split(formatted, _escape_regex(template.turn_end)), "")
    return flatten(transform(turns, parse_turn))


def extract_loss_texts(
    formatted: Column, spans: Column, template: Template = Template()
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(data: Column) -> Column:
        def decode_span(span: Column) -> Column:
            return substring(data, span["start"] + 1, span["length"]).cast("string")

        return transform(spans, lambda span: template.unescape(decode_span(span)))

    # Pass the text as a lambda argument so it is cast to binary once, not once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]
