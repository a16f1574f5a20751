"""Chat formatting by prefix-target expansion, using only Spark SQL expressions.

Each assistant turn becomes a separate training example: all earlier turns are its context, and
the loss mask covers only that reply.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from truestars.operators.ordered import with_preceding_aggregates
from truestars.operators.skew import salted_join, get_shuffle_partitions
from truestars.sources.workspace import stage

PART_TURNS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `start`, its role, `separator`, its text and `end`.

    Within roles and texts, these markers and the `reserved` strings of other templates are escaped
    with a backslash after their first character. Already escaped occurrences get an additional
    backslash, so escaping is reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        first_chars = {control[0] for control in self.controls}
        if any(first_chars & set(control[1:]) for control in self.controls):
            raise ValueError("no control string may begin inside another")

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must be escaped in roles and texts."""
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        for prefix, suffix in self._control_patterns():
            text = regexp_replace(text, f"({prefix})(?={suffix})", r"$1\\")
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        for prefix, suffix in self._control_patterns():
            text = regexp_replace(text, rf"({prefix})\\(?={suffix})", "$1")
        return text

    def render(self, role: Column, escaped_text: Column) -> Column:
        """Format a single turn from its role and already escaped text."""
        start, separator, end = map(lit, (self.start, self.separator, self.end))
        return concat(start, self.escape(role), separator, escaped_text, end)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.start) + 1))
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def _control_patterns(self) -> list[tuple[str, str]]:
        """Return (prefix, suffix) regexes for the control strings, grouped by first character."""
        suffixes: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes.setdefault(re.escape(control[0]), []).append(
                re.escape(control[1:])
            )
        return [
            (prefix, rf"\\*+(?:{'|'.join(group)})")
            for prefix, group in suffixes.items()
        ]


def build_chat_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build one example per assistant turn from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `example` (the number of turns before the reply), `part`, the formatted
    `text`, the loss mask as the code point range [`loss_start`, `loss_end`), and `is_whole`, which
    flags the example containing the entire conversation. With `keep_unanswered`, a conversation
    that does not end in a reply gets an extra example with an empty mask, so no turn is dropped.

    Each row holds at most `part_turns` turns, so long conversations are distributed across tasks.
    Longer examples are split into consecutive parts numbered from 0, with the mask in the last.

    Turns are ordered by `turn` (nulls last), then by role and text, and are not deduplicated. A
    null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    keyed = turns.select(
        "conv_id",
        _conversation_key(),
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("said"),
    )
    turn_counts = keyed.groupBy("conversation").agg(count("*").alias("total"))
    long_conversations = stage(turn_counts.filter(col("total") > part_turns))
    if long_conversations.isEmpty():
        return _build_final_parts(
            _build_single_pages(keyed, template), template, keep_unanswered
        )

    joined = salted_join(
        keyed, long_conversations, ["conversation"], "left", spread_by=["said"]
    )
    is_long = col("total").isNotNull()
    pages = stage(_paginate_turns(joined.filter(is_long), template, part_turns))
    repartitioned = pages.repartition(get_shuffle_partitions(pages), "conv_id", "part")
    all_pages = _build_single_pages(joined.filter(~is_long), template).unionByName(
        repartitioned
    )
    final_parts = _build_final_parts(all_pages, template, keep_unanswered)
    return final_parts.unionByName(
        _build_context_parts(repartitioned, template, keep_unanswered)
    )


def masked_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by the loss mask of a `build_chat_examples` row."""
    start = col("loss_start")
    return template.unescape(substr("text", start + 1, col("loss_end") - start))


def _render_turns(template: ChatTemplate) -> Column:
    """Aggregate a bounded group of rows into a sorted array of formatted turns."""

    def render_turn(turn: Column) -> Column:
        text = template.escape(turn["text"])
        reply_chars = when(turn["role"] == "assistant", length(text))
        formatted = template.render(turn["role"], text)
        return struct(formatted.alias("text"), reply_chars.alias("reply_chars"))

    return transform(sort_array(collect_list("said")), render_turn).alias("turns")


def _build_single_pages(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    pages = turns.groupBy("conv_id").agg(
        count("*").alias("total"), _render_turns(template)
    )
    return pages.withColumns({name: lit(0).cast("long") for name in ("part", "first")})


def _paginate_turns(
    turns: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    # A sort cannot distinguish duplicate rows, so group them and assign a range of positions.
    distinct = turns.groupBy("conversation", "total", "said").agg(
        count("*").alias("times")
    )
    numbered = with_preceding_aggregates(
        distinct, ["conversation"], ["said"], {"before": col("times")}
    )
    positions = sequence("before", col("before") + col("times") - 1)
    exploded = numbered.withColumn("place", explode(positions))
    part = floor(col("place") / part_turns).alias("part")
    return exploded.groupBy("conversation.conv_id", "total", part).agg(
        F.min("place").alias("first"), _render_turns(template)
    )


def _build_final_parts(
    pages: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Build each example's final part: its last page, up to and including the target turn."""
    exploded = pages.select(
        "*", posexplode("turns.reply_chars").alias("at", "reply_chars")
    )
    turn_index = col("first") + col("at")
    is_whole = turn_index == col("total") - 1
    targets = exploded.filter(
        col("reply_chars").isNotNull() | (is_whole & keep_unanswered)
    )
    prefix = array_join(F.slice("turns.text", 1, col("at") + 1), "")
    loss_end = length("text") - len(template.end)
    return targets.withColumn("text", prefix).select(
        "conv_id",
        turn_index.alias("example"),
        "part",
        "text",
        (loss_end - zeroifnull("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_whole.alias("is_whole"),
    )


def _build_context_parts(
    pages: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Build each example's context parts: the full pages preceding its final part."""
    final_parts = _build_final_parts(
        pages.filter(col("part") > 0), template, keep_unanswered
    )
    prior_part = explode(sequence(lit(0), col("part") - 1)).alias("part")
    part_keys = final_parts.select(
        "conv_id", _conversation_key(), "example", prior_part, "is_whole"
    )
    texts = pages.select(
        _conversation_key(), "part", array_join("turns.text", "").alias("text")
    )
    joined = salted_join(
        part_keys, texts, ["conversation", "part"], spread_by=["example"]
    )
    return joined.drop("conversation").withColumns(
        {"loss_start": lit(0), "loss_end": lit(0)}
    )


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to make a null-safe join key."""
    return struct("conv_id").alias("conversation")
