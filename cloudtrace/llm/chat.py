"""Turn conversation logs into training text with a loss mask.

A log holds events: the deltas of a streamed message, edits that replace its text, and regenerations that start it
anew. The events of each message are folded into its final text, messages are put in the order in which they began,
and a template renders the conversation. Text that looks like one of the template's control strings gets a backslash
after its first character, and loses it when the conversation is read back, so any text survives unchanged.

Null texts and roles count as empty. An event that a log holds twice counts once; a repeated row of a table of turns
is a turn of its own. Events are folded message by message, so a busy conversation meets in one row only when its
messages are finished; that row is the conversation's own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A conversation is START, then for each turn: ROLE, its role, TEXT, its text, END.
START, ROLE, TEXT, END = "<s>", "[INST]", "[/INST]", "</s>"
_CONTROL = r"/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_CONTROL}))", "$1$2")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A log in which every row of a table of turns (conv_id, turn, role, text) is one whole message."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        "conv_id", F.row_number().over(order).cast("long").alias("seq"), F.lit("delta").alias("kind"), "role", "text"
    ).withColumn("message", F.col("seq"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of a log with conv_id, seq, message, kind (delta, edit or regenerate), role and text.

    Returns conv_id, position (the message's first seq), role (the first one given) and text.
    """
    event = F.struct("seq", "kind", "role", "text")
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    anew = F.transform("log", lambda e, i: F.when(e.kind.isin("edit", "regenerate"), i).otherwise(0))
    log = log.withColumn("log_from", F.array_max(anew) + 1)
    lasting = F.slice("log", F.col("log_from"), F.size("log"))
    return log.select(
        "conv_id",
        F.col("log")[0].seq.alias("position"),
        F.coalesce(F.get(F.filter(F.col("log").role, lambda r: r.isNotNull()), F.lit(0)), F.lit("")).alias("role"),
        F.array_join(lasting.text, "").alias("text"),
    )


def render_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, and segments that make up formatted, each with its loss mask.

    Only the texts of ``trained_role`` are under the mask.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(turn: Column) -> Column:
        head = F.concat(F.lit(ROLE), escape(turn.role), F.lit(TEXT))
        no = F.lit(False)
        return F.array(segment(head, no), segment(escape(turn.text), turn.role == trained_role), segment(F.lit(END), no))

    start = F.array(segment(F.lit(START), F.lit(False)))
    segments = turns.select("conv_id", F.concat(start, F.flatten(F.transform("turns", render))).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments").text, ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.split(F.substring(formatted, len(START) + 1, 2**31 - 1), END)

    def read(turn: Column) -> Column:
        parts = F.split(turn, r"\[/?INST\]")
        return F.struct(unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns and read each conversation back, as proof that nothing was lost.

    Returns conv_id, n_turns, turns_sha256 (role and text of every turn, each with a line break), loss_chars and
    loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    chats = render_chats(fold_messages(turns_as_events(turns)))
    masked = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    chats = chats.withColumns({"turns": read_turns(F.col("formatted")), "trained": F.array_join(masked, "")})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
