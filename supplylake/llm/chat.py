"""Format conversations for training with a chat template and validate their turn order with a state machine."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs

START_STATE = "<start>"
ESCAPE_CHAR = "\\"

AUDIT_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, well_ordered BOOLEAN, complete BOOLEAN"""
AUDIT_ARROW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
    }
    | {
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "well_ordered": pa.bool_(),
        "complete": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RoleMarkup:
    """Control tokens that wrap a role's text, with loss mask flags for the text and the closing token."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Serialization format and valid turn order for conversations.

    Attributes:
        begin: Control token that starts a conversation.
        roles: Markup for each known role.
        unknown: Control tokens for any other role, placed before its name, after its name and after its text.
        transitions: State machine mapping each state (``START_STATE`` or the previous turn's role) to the roles
            allowed next.
        final: Accepting states, in which a conversation is complete.
    """

    begin: str
    roles: Mapping[str, RoleMarkup]
    unknown: tuple[str, str, str]
    transitions: Mapping[str, tuple[str, ...]]
    final: tuple[str, ...]

    def __post_init__(self):
        opening_tokens = [
            self.begin,
            self.unknown[0],
            *(markup.opening for markup in self.roles.values()),
        ]
        if len(set(opening_tokens)) < len(opening_tokens):
            raise ValueError("every role needs an opening of its own")
        for token, other in product(self.controls, repeat=2):
            if len(token) < 2 or ESCAPE_CHAR in token:
                raise ValueError(
                    f"{token!r} cannot be escaped: it needs two characters and no {ESCAPE_CHAR!r}"
                )
            overlaps = any(
                other.startswith(token[offset:]) for offset in range(1, len(token))
            )
            if overlaps or (other != token and other in token):
                raise ValueError(
                    f"{token!r} and {other!r} overlap, so a text could forge one of them"
                )

    @property
    def controls(self) -> list[str]:
        role_tokens = (
            token
            for markup in self.roles.values()
            for token in (markup.opening, markup.closing)
        )
        return sorted({self.begin, *self.unknown, *role_tokens})

    def escape(self, text: Column) -> Column:
        """Insert a backslash after every backslash and after the first character of every control token."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(
            text,
            "|".join([re.escape(ESCAPE_CHAR), *patterns]),
            "$0" + re.escape(ESCAPE_CHAR),
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(f"(?s){re.escape(ESCAPE_CHAR)}(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield (role, unescaped text) pairs from a string of complete formatted turns."""
        role_by_token = {markup.opening: role for role, markup in self.roles.items()}
        parts = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        for before, token, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if token in role_by_token:
                yield role_by_token[token], self.unescape(after)
            elif token == self.unknown[1]:
                yield self.unescape(before), self.unescape(after)


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": RoleMarkup("<<SYS>>", "<</SYS>>"),
        "user": RoleMarkup("[INST]", "[/INST]"),
        "assistant": RoleMarkup("[REPLY]", "</s>", loss=True),
    },
    unknown=("[ROLE]", "[/ROLE]", "[END]"),
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    block_turns: int = 4096,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as segments of training text.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null text or role is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Duplicate rows count as separate turns and other columns are
    ignored. An invalid transition is flagged but still formatted, and its role becomes the next state.

    Long conversations are partitioned into blocks of ``block_turns`` turn numbers, each joined to its initial state.

    Returns:
        One row per turn: ``conv_id``, ``position`` (1-based), ``role``, ``segments`` (structs of ``text`` and
        ``loss`` that concatenate to the formatted conversation), ``allowed`` (whether the transition is valid) and
        ``final`` (whether the conversation may end here).
    """
    normalised_df = turns.selectExpr(
        f"struct(conv_id, turn DIV {block_turns} AS number) AS block",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    over_preceding = "OVER (PARTITION BY block.conv_id ORDER BY block.number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_states_df = (
        normalised_df.groupBy("block")
        .agg(*aliased_exprs(turns="count(*)", last="max(struct(turn, role))"))
        .select(
            "block",
            *aliased_exprs(
                turns_before=f"coalesce(sum(turns) {over_preceding}, 0)",
                entry=f"(max(last) {over_preceding}).role",
            ),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    turn_states_df = normalised_df.join(block_states_df, "block").select(
        "block.conv_id",
        (F.col("turns_before") + F.row_number().over(block_window)).alias("position"),
        F.coalesce(F.lag("role").over(block_window), "entry", F.lit(START_STATE)).alias(
            "state"
        ),
        "role",
        "text",
    )
    is_allowed = F.lit(False)
    for state, next_roles in template.transitions.items():
        is_allowed |= (F.col("state") == state) & F.col("role").isin(*next_roles)
    return turn_states_df.select(
        "conv_id",
        "position",
        "role",
        _build_turn_segments(template).alias("segments"),
        is_allowed.alias("allowed"),
        F.col("role").isin(*template.final).alias("final"),
    )


def _build_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(template: ChatTemplate) -> Column:
    role = F.col("role")
    text = template.escape(F.col("text"))
    before_name, after_name, after_text = template.unknown
    segments = F.array(
        *map(
            _build_segment,
            (before_name, template.escape(role), after_name, text, after_text),
        )
    )
    for name, markup in template.roles.items():
        role_segments = (
            _build_segment(markup.opening),
            _build_segment(text, markup.loss),
            _build_segment(markup.closing, markup.loss_on_closing),
        )
        segments = F.when(role == name, F.array(*role_segments)).otherwise(segments)
    return F.when(
        F.col("position") == 1,
        F.array_prepend(segments, _build_segment(template.begin)),
    ).otherwise(segments)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` to verify what the trainer will receive.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256`` of the parsed turns (hashing role and text, each
    followed by a newline); ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask;
    ``formatted_chars``; and the ``well_ordered`` and ``complete`` flags. SHA-256 must be computed sequentially, so
    each conversation is streamed through a single task, one turn at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(
        partial(_audit_partition, template=template), AUDIT_SCHEMA
    )


def _audit_partition(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    audits = (
        _audit_conversation(conv_id, conv_turns, template)
        for conv_id, conv_turns in groupby(turns, lambda turn: turn["conv_id"])
    )
    while rows := list(islice(audits, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, AUDIT_ARROW_SCHEMA)


def _audit_conversation(
    conv_id: int | None, turns: Iterable[dict], template: ChatTemplate
) -> dict:
    stats = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "well_ordered": True,
    }
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for turn in turns:
        formatted = "".join(segment["text"] for segment in turn["segments"])
        for role, text in template.parse(formatted):
            turns_digest.update(f"{role}\n{text}\n".encode())
            stats["n_turns"] += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        loss_digest.update(loss_text.encode())
        stats["loss_chars"] += len(loss_text)
        stats["formatted_chars"] += len(formatted)
        stats["well_ordered"] &= turn["allowed"]
        stats["complete"] = turn["final"]
    return stats | {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
