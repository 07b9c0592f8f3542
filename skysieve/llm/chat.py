"""Build training text from chat event logs using only DataFrame operations.

A log has one row per event: conv_id, the ``turn`` its message belongs to, a ``message_id`` that
identifies the message within that turn, a sequence number ``seq``, a ``kind``, a role and a text.

    message, edit    replace the message text with the event text
    regenerate       discard the response so far and restart from the event text
    delta            append the event text
    delete           remove the message until a message, edit or regenerate event restores it
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysieve.llm.frames import sanitize_text

_REPLACING_EVENT_TYPES = ["message", "edit", "regenerate", "delete"]


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation and turn delimiters, plus other reserved strings that must be escaped.

    In roles and texts, backslashes are doubled and each control string is escaped by inserting a
    backslash after its first character. Removing one backslash before any character undoes both.
    """

    begin: str = "<s>"
    open_role: str = "<|"
    close_role: str = "|>"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    learnt_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token or "\n" in token for token in self.controls
        ):
            raise ValueError(
                "a control string has two or more characters, and no \\ or line feed"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that are escaped in roles and texts."""
        return (
            self.begin,
            self.open_role,
            self.close_role,
            self.end_turn,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Break up the control strings of a text, even where they overlap."""
        patterns = (rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in self.controls)
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            without_prefix = F.substr(turn, F.lit(len(self.open_role) + 1))
            parts = F.split(without_prefix, re.escape(self.close_role + "\n"), 2)
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        body = F.substr(formatted, F.lit(len(self.begin) + 1))
        turns = F.split(body, re.escape(self.end_turn + "\n"))
        return F.transform(F.array_remove(turns, ""), parse_turn)

    def masked_texts(self, formatted: Column, mask: Column) -> Column:
        """Extract the unescaped text for each span of a loss mask.

        Spans are sliced from a fixed-width encoding to avoid rescanning the text for each one. The
        outer lambda binds that encoding once, and the byte-order mark preserves a leading U+FEFF.
        """

        def extract(utf32: Column, span: Column) -> Column:
            chunk = F.substr(
                utf32, (4 * span.start + 1).cast("int"), (4 * span.length).cast("int")
            )
            return self.unescape(
                F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), chunk), "UTF-32")
            )

        encoded = F.array(F.encode(formatted, "UTF-32"))
        return F.transform(
            encoded, lambda utf32: F.transform(mask, lambda s: extract(utf32, s))
        )[0]


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one delta per text.

    Every row becomes a message, including duplicates. The generated IDs only distinguish rows
    and do not affect ordering or content.
    """
    return turns.withColumn("message_id", F.monotonically_increasing_id()).selectExpr(
        "conv_id",
        "turn",
        "message_id",
        "stack(2, 0L, 'message', role, '', 1L, 'delta', role, text) AS (seq, kind, role, text)",
    )


def reconstruct_messages(events: DataFrame, *, section_turns: int = 256) -> DataFrame:
    """Replay a log into final messages: conv_id, section, turn, message_id, first_seq, role, text.

    Conversations are partitioned into sections of ``section_turns`` turns, so long ones are
    distributed across tasks. A message's events are applied in seq order. At equal seq, replacing
    events come before deltas, and remaining ties are broken by kind and text.

    Identical events are deduplicated. A message's role is its last non-null role, or empty. A null
    text is treated as empty and a null kind as "message". Unknown kinds are dropped. A null seq
    sorts first, and null is a valid conv_id, turn or message_id. Other columns are ignored.
    """
    log = events.select(
        "conv_id",
        F.floor(F.col("turn") / section_turns).alias("section"),
        "turn",
        "message_id",
        "seq",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        "role",
        sanitize_text().alias("text"),
    )
    log = log.filter(F.col("kind").isin("delta", *_REPLACING_EVENT_TYPES))
    log = log.repartition("conv_id", "section").distinct()
    message_keys = ["conv_id", "section", "turn", "message_id"]
    is_delta = F.col("kind") == "delta"
    log = log.withColumn(
        "event", F.struct("seq", is_delta.alias("appends"), "kind", "text")
    )
    history_df = log.groupBy(message_keys).agg(
        F.min("seq").alias("first_seq"),
        F.max(F.when(~is_delta, F.col("event"))).alias("base"),
        F.sort_array(F.collect_list(F.when(is_delta, F.col("event")))).alias("deltas"),
        F.max(F.when(F.isnotnull("role"), F.struct("seq", "role")))["role"].alias(
            "role"
        ),
    )
    deltas_after_base = F.filter(
        "deltas", lambda delta: F.isnull("base") | (delta > F.col("base"))
    )
    text = F.concat_ws("", F.col("base.text"), deltas_after_base["text"]).alias("text")
    active_df = history_df.filter(~F.col("base.kind").eqNullSafe("delete"))
    return active_df.select(
        *message_keys, "first_seq", sanitize_text("role").alias("role"), text
    )


def render_sections(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render reconstructed messages into conv_id, section, n_turns, formatted and loss_mask.

    Use this for conversations too long for one row. The full conversation is `ChatTemplate.begin`
    followed by the sections in order. Null turns sort last. Messages within a turn are ordered by
    first_seq, then role and text.
    """
    role = template.escape(F.col("role"))
    body = template.escape(F.col("text"))
    header = F.concat(
        F.lit(template.open_role), role, F.lit(template.close_role + "\n")
    )
    parts = messages.withColumns({"header": header, "body": body})
    span = _span(F.length("header"), F.length("body"))
    turns = parts.withColumns(
        {
            "n_turns": F.lit(1),
            "formatted": F.concat("header", "body", F.lit(template.end_turn + "\n")),
            "loss_mask": F.when(F.col("role") == template.learnt_role, F.array(span)),
        }
    )
    return _concat_parts(
        turns, ["conv_id", "section"], ["turn", "first_seq", "role", "text"], ""
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    section_turns: int = 256,
) -> DataFrame:
    """Return conv_id, n_turns, ``formatted`` text and ``loss_mask`` for each conversation in a log.

    The mask has one span (zero-based start, length), in code points, for each escaped text from
    the template's ``learnt_role``. Edge cases are handled as in `reconstruct_messages`. Texts are
    never truncated, and conversations with no remaining messages are omitted.
    """
    sections = render_sections(
        reconstruct_messages(events, section_turns=section_turns), template
    )
    return _concat_parts(sections, ["conv_id"], ["section"], template.begin)


def _span(start: Column, length: Column) -> Column:
    return F.struct(
        start.cast("long").alias("start"), length.cast("long").alias("length")
    )


def _concat_parts(
    parts: DataFrame, keys: list[str], order_by: list[str], prefix: str
) -> DataFrame:
    """Concatenate each key's formatted parts in order and shift their loss masks to match."""
    window = Window.partitionBy(*keys).orderBy(
        *(F.asc_nulls_last(name) for name in order_by)
    )
    length = F.length("formatted")
    end = F.sum(length).over(window.rowsBetween(Window.unboundedPreceding, 0))
    offsets_df = parts.withColumn("offset", len(prefix) + end - length)
    shifted_mask = F.transform(
        "loss_mask", lambda s: _span(s.start + F.col("offset"), s.length)
    )
    texts = F.sort_array(F.collect_list(F.struct("offset", "formatted")))["formatted"]
    return offsets_df.groupBy(keys).agg(
        F.sum("n_turns").alias("n_turns"),
        F.concat_ws("", F.lit(prefix), texts).alias("formatted"),
        F.sort_array(F.flatten(F.collect_list(shifted_mask))).alias("loss_mask"),
    )
