"""Render conversations as round-trip-verified training text, using only DataFrame functions.

    conversation = { opening role separator text closing "\\n" }

A rendered role or text never contains a control string. Each turn is rendered, parsed and compared
with its source at increasing escape levels until the two match, so ordinary content is left
unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.llm.texts import bind_once, text_or_empty

# Escape levels: none; control strings; control strings and backslashes. The last level always
# round-trips.
VERBATIM, CONTROLS, EVERYTHING = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The three turn delimiters, plus reserved strings that must not appear in rendered content.

    A control string is escaped by inserting a backslash after its first character.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "### Assistant:",
        "### User:",
        "### System:",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        if any(
            sum(control in other for other in self.controls) > 1
            for control in self.controls
        ):
            raise ValueError("no control string may contain another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    @property
    def _before_control(self) -> str:
        return f"(?={'|'.join(map(re.escape, self.controls))})"

    def escape(self, content: Column, level: int) -> Column:
        if level >= EVERYTHING:
            content = F.replace(content, F.lit("\\"), F.lit("\\\\"))
        if level >= CONTROLS:
            content = F.regexp_replace(
                content, f"(?s){self._before_control}(.)", r"$1\\"
            )
        return content

    def unescape(self, content: Column) -> Column:
        """Remove backslashes that `escape` could have inserted, keeping all others as content."""
        escapable = "".join(sorted({"\\", *(control[1] for control in self.controls)}))
        return F.regexp_replace(content, rf"\\([{re.escape(escapable)}])", "$1")

    def head(self, escaped_role: Column) -> Column:
        return F.concat(F.lit(self.opening), escaped_role, F.lit(self.separator))

    def tail(self) -> Column:
        return F.lit(self.closing + "\n")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text), or null if it is malformed."""

        def parse_tokens(tokens: Column) -> Column:
            def parse_field(index: Column, delimiter: str) -> Column:
                return self.unescape(F.substr(tokens[index], F.lit(len(delimiter) + 1)))

            def is_valid_turn(start: Column) -> Column:
                return (
                    tokens[start].startswith(self.opening)
                    & tokens[start + 1].startswith(self.separator)
                    & (tokens[start + 2] == self.tail())
                )

            def parse_turn(start: Column) -> Column:
                return _turn_struct(
                    parse_field(start, self.opening),
                    parse_field(start + 1, self.separator),
                )

            starts = F.sequence(F.lit(0), F.size(tokens) - 3, F.lit(3))
            parsed = F.when(
                F.forall(starts, is_valid_turn), F.transform(starts, parse_turn)
            )
            return F.when(F.size(tokens) % 3 == 0, parsed)

        return bind_once(F.split(formatted, self._before_control), parse_tokens)


def format_turns(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add `head`, `body` and `escaping` to each (conv_id, turn, role, text) row, without a shuffle.

    A null role or text is treated as empty. The job fails if a turn does not round-trip at any
    escape level, which can only happen when the template's delimiters overlap.
    """
    source = df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )

    def try_render(level: int) -> Column:
        head = template.head(template.escape(F.col("role"), level))
        body = template.escape(F.col("text"), level)
        parsed = template.parse(F.concat(head, body, template.tail()))
        rendered = F.struct(
            head.alias("head"), body.alias("body"), F.lit(level).alias("escaping")
        )
        return F.when(
            parsed == F.array(_turn_struct(F.col("role"), F.col("text"))), rendered
        )

    attempts = [try_render(level) for level in (VERBATIM, CONTROLS, EVERYTHING)]
    first_valid = F.coalesce(
        *attempts, F.raise_error("the template cannot carry a turn")
    )
    return source.select("*", F.inline(F.array(first_valid)))


def format_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate(), loss_role: str = "assistant"
) -> DataFrame:
    """Return one row per conv_id with `formatted`, `loss_spans` and the highest `escaping` level.

    Each span covers the text of one `loss_role` turn, with its zero-based start and length in both
    code points and UTF-8 bytes. Rows are ordered by turn (nulls last), then by role and text;
    duplicates are kept. Rows with a null conv_id form one conversation. Other columns are ignored,
    and empty input produces empty output.

    All rendering and validation happens before the shuffle. Each conversation then becomes a single
    value, so it must fit in a task's memory; write longer ones from `format_turns`.
    """
    rendered = F.concat("head", "body", template.tail())
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "tie"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    span_fields = []
    for prefix, len_fn in (("", F.length), ("byte_", F.octet_length)):
        start = (
            F.sum(len_fn(rendered)).over(running_window)
            - len_fn(rendered)
            + len_fn("head")
        )
        span_fields += [
            start.alias(f"{prefix}start"),
            len_fn("body").alias(f"{prefix}length"),
        ]

    # Shuffle the source text only when it differs from the body.
    original_text = F.when(F.col("escaping") != VERBATIM, F.col("text"))
    turns = (
        format_turns(df, template)
        .withColumn("text", original_text)
        .repartition("conv_id")
    )
    numbered_turns = turns.withColumn("tie", F.coalesce("text", "body")).select(
        "conv_id",
        "escaping",
        F.struct(F.row_number().over(turn_window), rendered.alias("rendered")).alias(
            "numbered"
        ),
        F.when(F.col("role") == loss_role, F.struct(*span_fields)).alias("span"),
    )
    return numbered_turns.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list("numbered"))["rendered"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
        F.max("escaping").alias("escaping"),
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            chunk = F.substring(
                data, (span["byte_start"] + 1).cast("int"), span["byte_length"]
            )
            return template.unescape(chunk.cast("string"))

        return F.array_join(F.transform(spans, extract_span), "")

    return bind_once(formatted.cast("binary"), concat_spans)


def compute_round_trip_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of parsed conversations, to compare with their source.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline.
    """
    parsed = conversations.select(
        "conv_id",
        template.parse(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans"), template).alias(
            "loss"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
