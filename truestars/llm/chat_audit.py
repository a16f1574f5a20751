"""Parse formatted chat examples to verify that no content was lost or incorrectly masked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from truestars.llm.chat import ChatTemplate, masked_text


def reconstruct_conversations(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation and return one row with its counts and checksums.

    Expects the output of `build_chat_examples` with `keep_unanswered=True`.

    `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn) come from parsing
    the `is_whole` example. `loss_chars` and `loss_sha256` cover the unescaped text of all loss
    masks, in order. `formatted_chars` is the total length of all examples.

    SHA-256 cannot be partially aggregated, so each conversation's text must fit in a single row,
    though its expanded examples need not.
    """

    def to_transcript(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_ordered(order_col: str, text_col: str) -> Column:
        non_empty = when(col(text_col) != "", struct(order_col, text_col))
        return array_join(sort_array(collect_list(non_empty))[text_col], "")

    parsed = examples.withColumn(
        "turns", when(col("is_whole"), template.parse(col("text")))
    )
    part_summaries = parsed.select(
        "conv_id",
        "example",
        "part",
        array_size("turns").alias("n_turns"),
        array_join(transform("turns", to_transcript), "").alias("transcript"),
        masked_text(template).alias("masked"),
        length("text").alias("chars"),
    )
    return part_summaries.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(concat_ordered("part", "transcript"), 256).alias("turns_sha256"),
        F.sum(length("masked")).alias("loss_chars"),
        sha2(concat_ordered("example", "masked"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )
