"""Chat formatting for training: validate role order with a state machine and emit text segments with loss flags.

The state is the previous turn's role. Each turn is validated against its predecessor only and formatted in its own
row, so a conversation of any length can be distributed across tasks.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changemill.functions.columns import first_match
from changemill.llm.arrays import rows_to_batches, batches_to_rows
from changemill.llm.text import null_to_empty
from changemill.operators.ordered import (
    SKEW_THRESHOLD_ROWS,
    Ordering,
    slice_skewed_keys,
    running_max,
    running_sum,
    with_lead,
    with_running_aggregates,
)

TURN_PARTS = ("header", "text", "footer")

# A reserved string is escaped as its index enclosed in these brackets. The opening bracket itself has index 0.
_OPEN, _CLOSE = "⟦", "⟧"

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_violations": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: allowed role transitions, turn delimiters and the ``TURN_PARTS`` included in the loss.

    ``header`` must contain ``{role}`` followed by a delimiter. ``footer`` must start with one of the
    ``control_strings``, which are escaped wherever they occur in a turn's text or role.
    """

    opening: Sequence[str]
    transitions: Mapping[str, Sequence[str]]
    closing: Sequence[str]
    header: str
    footer: str
    control_strings: Sequence[str]
    loss: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        referenced_roles = {
            *self.opening,
            *self.closing,
            *self.loss,
            *(role for roles in self.transitions.values() for role in roles),
        }
        if unknown := referenced_roles - self.transitions.keys():
            raise ValueError(f"roles without transitions: {sorted(unknown)}")
        if unknown := {part for parts in self.loss.values() for part in parts} - set(
            TURN_PARTS
        ):
            raise ValueError(f"unknown parts of a turn: {sorted(unknown)}")
        if not self.header.partition("{role}")[2]:
            raise ValueError("the header needs {role} and a mark after it")
        if not any(
            self.footer.startswith(token) and token[0] not in token[1:]
            for token in self.control_strings
        ):
            raise ValueError(
                "the footer must begin with a control string that does not repeat its first character"
            )
        if any(
            token.isdigit() or _OPEN in token or _CLOSE in token
            for token in self._reserved(in_role=True)[1:]
        ):
            raise ValueError("a mark could be mistaken for an escape")

    def violation(self, previous_role: Column, role: Column, is_last: Column) -> Column:
        """Return the reason a turn fails role validation, or null if it is valid.

        ``previous_role`` is null for the first turn. Validation continues after a violation.
        """
        transition_cases = [
            (previous_role == state, role.isin(*next_roles))
            for state, next_roles in self.transitions.items()
        ]
        is_allowed = first_match(
            [(previous_role.isNull(), role.isin(*self.opening)), *transition_cases]
        )
        return (
            F.when(~role.isin(*self.transitions), "unknown role")
            .when(
                ~is_allowed,
                F.concat(
                    role, F.lit(" after "), F.coalesce(previous_role, F.lit("start"))
                ),
            )
            .when(
                is_last & ~role.isin(*self.closing), F.concat(F.lit("end after "), role)
            )
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn's header, text and footer as an array of (``text``, ``loss``) structs."""
        prefix, _, suffix = self.header.partition("{role}")
        header = F.concat(F.lit(prefix), self.escape(role, in_role=True), F.lit(suffix))
        texts = dict(
            zip(
                TURN_PARTS, (header, self.escape(text), F.lit(self.footer)), strict=True
            )
        )
        loss_flags = {
            part: role.isin(
                [name for name, parts in self.loss.items() if part in parts]
            )
            for part in TURN_PARTS
        }
        return F.array(
            *(
                F.struct(texts[part].alias("text"), loss_flags[part].alias("loss"))
                for part in TURN_PARTS
            )
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs using only the turn delimiters."""
        prefix, _, suffix = self.header.partition("{role}")
        turn_pattern = F.lit(
            rf"(?s)\Q{prefix}\E(.*?)\Q{suffix}\E(.*?)\Q{self.footer}\E"
        )

        def unescape_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.zip_with(
            F.regexp_extract_all(formatted_text, turn_pattern, 1),
            F.regexp_extract_all(formatted_text, turn_pattern, 2),
            unescape_turn,
        )

    def escape(self, text: Column, in_role: bool = False) -> Column:
        """Replace reserved strings with escape sequences, leaving other text unchanged."""
        for index, reserved in enumerate(self._reserved(in_role)):
            text = F.replace(text, F.lit(reserved), F.lit(f"{_OPEN}{index}{_CLOSE}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        for index, reserved in reversed(list(enumerate(self._reserved(in_role=True)))):
            text = F.replace(text, F.lit(f"{_OPEN}{index}{_CLOSE}"), F.lit(reserved))
        return text

    def _reserved(self, in_role: bool) -> list[str]:
        return [
            _OPEN,
            *self.control_strings,
            *([self.header.partition("{role}")[2]] if in_role else []),
        ]


CHATML = ChatTemplate(
    opening=("system", "user"),
    transitions={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    closing=("user", "assistant"),
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>"),
    loss={"assistant": ("text",)},
)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply a chat template, returning each turn's zero-based ``position``, ``segments`` and ``violation``.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns that violate the
    role order are still formatted, so the caller decides what to train on. A null role or text becomes an empty
    string, a null ``turn`` sorts first, and rows with a null ``conv_id`` form one conversation. Ties in ``turn`` are
    broken by role, then text, and duplicate rows are kept as separate turns.
    """
    df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    slices = slice_skewed_keys(df, ["conv_id"], "turn", crowded_rows)
    turn_order = Ordering(["conv_id"], ["turn", "role", "text"], slices)
    df = with_running_aggregates(
        df,
        turn_order,
        position=running_sum(F.lit(1)),
        state=running_max(F.struct("turn", "role")),
    )
    df = with_lead(
        df, Ordering(["conv_id"], ["position"], slices), following="position"
    )
    return df.select(
        "conv_id",
        "position",
        "role",
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        template.violation(
            F.col("state.role"), F.col("role"), F.isnull("following")
        ).alias("violation"),
    )


def audit_formatting(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of ``format_turns`` and compute per-conversation checksums to verify its content and loss mask.

    ``turns_sha256`` hashes the role and text of each parsed turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text of the segments included in the loss. Hashing is sequential, so each
    conversation is streamed through a single task, one turn at a time.
    """
    text = F.concat_ws("", "segments.text")
    loss_text = F.concat_ws(
        "", F.filter("segments", lambda segment: segment["loss"])["text"]
    )
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    parsed_df = sorted_df.select(
        F.col("conv_id").cast("long"),
        template.parse(text).alias("turns"),
        template.unescape(loss_text).alias("trained"),
        F.length(text).alias("chars"),
        F.isnotnull("violation").alias("violates"),
    )
    return parsed_df.mapInArrow(
        lambda batches: rows_to_batches(_digest_conversations(batches), _AUDIT_SCHEMA),
        from_arrow_schema(_AUDIT_SCHEMA),
    )


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(batches_to_rows(batches), lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_violations = 0
        for _, turns, loss_text, n_chars, has_violation in rows:
            turns_hash.update(
                "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += n_chars
            n_violations += has_violation
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_violations
