"""Chat formatting: conversations become one training text each, with a loss flag per text segment.

A finite-state machine over the roles checks the order of turns; a declarative template says how a turn is
marked and which roles are learned. All steps are DataFrame expressions over one array of turns per conversation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn, roles under the loss, and the allowed order of roles.

    ``transitions`` maps (state, role) to the next state; the machine starts in ``start`` and a conversation is
    valid when it ends in one of ``accepting``. The marks must begin with ``<|`` and hold no other ``<|``.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "open"
    accepting: tuple[str, ...] = ("answered",)
    transitions: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("open", "system"): "briefed",
        ("open", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })


def escape(text: Column) -> Column:
    """Double the first bar of every ``<|``, so that no control string can occur inside a text."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n>"), F.lit("\n")))


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: ``segments`` (text, loss), ``formatted`` (all segments joined) and ``valid``.

    Takes conv_id, turn, role, text; other columns are ignored. Turns are ordered by turn, then role and text, so
    that ties and repeated rows have a fixed place; every row is a turn. Null role or text counts as empty. A
    conversation whose roles break the template's order is formatted all the same, with ``valid`` false. An empty
    table gives an empty result.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text")))).alias("turns"))
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.transitions.items()
                           for x in (f"{state}/{role}", after)])
    final = F.aggregate("turns", F.lit(template.start), lambda state, turn: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit("/"), turn["role"])), F.lit("broken")))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        F.struct(F.concat(F.lit(template.turn_start), _escape_role(turn["role"]), F.lit("\n")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*template.loss_roles).alias("loss")),
        F.struct(F.lit(template.turn_end + "\n").alias("text"), F.lit(False).alias("loss")))))
    return (turns.select("conv_id", segments.alias("segments"), final.isin(*template.accepting).alias("valid"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped: the inverse of the formatting."""
    quoted = "".join("\\" + c if c in r"\|.()[]{}^$*+?" else c for c in template.turn_start)
    blocks = F.split(formatted, quoted, -1)
    tail = len(template.turn_end) + 1

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        at = F.char_length(head)
        return F.struct(_unescape_role(head).alias("role"),
                        unescape(F.substring(block, at + 2, F.char_length(block) - at - 1 - tail)).alias("text"))

    return F.transform(F.slice(blocks, F.lit(2), F.greatest(F.size(blocks) - 1, F.lit(0))), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def formatted_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every conversation and describe what can be read back from the formatted text: the number and
    digest of its turns (role, newline, text, newline each), length and digest of the learned text, and the order
    check. A digest that matches the source rows proves that the formatting lost nothing."""
    read = (format_conversations(conversations, template)
            .select("conv_id", "valid", F.char_length("formatted").cast("long").alias("formatted_chars"),
                    read_turns(F.col("formatted"), template).alias("turns"), loss_text(F.col("segments")).alias("loss")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(spoken, 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "valid")
