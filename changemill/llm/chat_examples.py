"""Assemble formatted turns into training examples, each with its text and the spans included in the loss."""

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import integer_divide
from changemill.llm.chat import TURN_PARTS
from changemill.operators.joins import lookup_join
from changemill.operators.ordered import (
    SKEW_THRESHOLD_ROWS,
    Ordering,
    slice_skewed_keys,
    running_sum,
    with_running_aggregates,
)
from changemill.sources.scratch import materialize

EXAMPLE_CHARS = 1 << 17


def build_training_examples(
    formatted_df: DataFrame,
    example_chars: int = EXAMPLE_CHARS,
    skew_threshold_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Build examples (``conv_id``, ``offset``, ``text``, ``loss_spans``) from the output of ``format_turns``.

    Conversations with any violation are dropped. Long conversations are split at turn boundaries roughly every
    ``example_chars`` characters, so an example exceeds that length by at most one turn. Concatenating a conversation's
    examples in ``offset`` order reconstructs its full text.

    Offsets and spans (``start`` and ``stop``, relative to the example's text) are measured in code points. Empty
    segments produce no span. Empty input produces no rows, and extra columns are ignored.
    """
    if example_chars < 1:
        raise ValueError("example_chars must be at least 1")
    turns_df = materialize(
        formatted_df.select("conv_id", "position", "segments", "violation"), "turns"
    )
    invalid_ids_df = (
        turns_df.filter(F.isnotnull("violation")).select("conv_id").distinct()
    )
    valid_df = lookup_join(turns_df, invalid_ids_df, ["conv_id"], "left_anti")
    text = F.concat_ws("", "segments.text")

    turn_order = Ordering(
        ["conv_id"],
        ["position"],
        slice_skewed_keys(turns_df, ["conv_id"], "position", skew_threshold_rows),
    )
    with_offsets_df = with_running_aggregates(
        valid_df, turn_order, offset=running_sum(F.length(text))
    )
    turn = F.struct("position", text.alias("text"), _loss_spans().alias("spans"))
    examples_df = with_offsets_df.groupBy(
        "conv_id", integer_divide("offset", example_chars)
    ).agg(
        F.min("offset").alias("offset"),
        F.sort_array(F.collect_list(turn)).alias("turns"),
    )

    def to_relative_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[field] - F.col("offset")).alias(field)
                for field in ("start", "stop")
            )
        )

    spans = F.transform(F.flatten("turns.spans"), to_relative_span)
    return examples_df.select(
        "conv_id",
        "offset",
        F.concat_ws("", "turns.text").alias("text"),
        spans.alias("loss_spans"),
    )


def _loss_spans() -> Column:
    """Return conversation-relative spans for a turn's non-empty segments that are included in the loss."""
    segments = [F.col("segments")[index] for index in range(len(TURN_PARTS))]
    bounds = accumulate(
        (F.length(segment["text"]) for segment in segments), initial=F.col("offset")
    )
    spans = (
        F.when(
            segment["loss"] & (start < stop),
            F.struct(start.alias("start"), stop.alias("stop")),
        )
        for segment, (start, stop) in zip(segments, pairwise(bounds), strict=True)
    )
    return F.array_compact(F.array(*spans))
