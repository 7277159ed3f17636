"""Convert conversations into training examples, one per assistant turn with all preceding turns as context.

A turn is formatted as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Markers inside a role or text are
escaped by inserting a backslash after the ``<``, even if they are already escaped. This prevents turn injection,
is reversible, and leaves text without markers unchanged. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellflow.llm.corpus import sanitize_text

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
# Matches the rest of a marker after its "<", with any number of escaping backslashes.
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
# Longer conversations are split across tasks, because their output size is quadratic in the number of turns.
_TURNS_PER_TASK = 64


def escape(text: Column) -> Column:
    """Escape the turn and text markers in ``text``."""
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def expand_replies(
    turns: DataFrame, reply_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per reply in ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, n_turns, text, loss_start, loss_end, is_whole). ``text`` holds the first ``n_turns`` turns of the
    conversation, ending with the reply, and ``is_whole`` is true if no turns follow. The loss span covers only the
    reply's text, as zero-based code point offsets with an exclusive end. With ``keep_unanswered``, a conversation that
    does not end in a reply yields an extra example containing all its turns and an empty loss span. Other columns are
    ignored, and empty input yields no examples.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form a single conversation. Nothing is
    truncated, so each conversation must fit in a single row, as its last example does.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    formatted = conversations.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("written"),
        F.transform(
            "turns",
            lambda t: F.when(t["role"] == reply_role, F.length(escape(t["text"]))),
        ).alias("losses"),
    )

    is_long = F.size("written") > _TURNS_PER_TASK
    chunk_offset = F.explode(
        F.sequence(F.lit(0), F.size("written") - 1, F.lit(_TURNS_PER_TASK))
    )
    rebalanced = (
        formatted.filter(is_long)
        .withColumn("skipped", chunk_offset)
        .hint("rebalance", "conv_id", "skipped")
    )
    chunks = (
        formatted.filter(~is_long).withColumn("skipped", F.lit(0)).union(rebalanced)
    )

    chunk_loss_lengths = F.slice("losses", F.col("skipped") + 1, _TURNS_PER_TASK)
    n_turns = F.col("skipped") + F.col("place") + 1
    is_whole = n_turns == F.size("written")
    examples = (
        chunks.select("*", F.posexplode(chunk_loss_lengths).alias("place", "loss"))
        .filter(F.col("loss").isNotNull() | (is_whole & F.lit(keep_unanswered)))
        .withColumn("text", F.array_join(F.slice("written", 1, n_turns), ""))
    )
    loss_end = F.length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        n_turns.alias("n_turns"),
        "text",
        (loss_end - F.zeroifnull("loss")).alias("loss_start"),
        loss_end.alias("loss_end"),
        is_whole.alias("is_whole"),
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's ``text`` into an array of the original, unescaped (role, text) structs."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = F.substring_index(formatted_turn, TEXT_START, 1)
        content = F.substring_index(
            F.substring_index(formatted_turn, TEXT_START, -1), TURN_END, 1
        )
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_START), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Aggregate ``examples`` into one row per conversation for reconciliation against the input.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from the ``is_whole``
    example and are null if there is none. ``loss_chars`` and ``loss_sha256`` are the length and checksum of all
    trainable text, unescaped and in order. ``formatted_chars`` is the total length of all examples.
    """
    trainable_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    plain_text = F.array_join(
        F.transform(
            "turns", lambda t: F.format_string("%s\n%s\n", t["role"], t["text"])
        ),
        "",
    )
    replies = F.sort_array(
        F.collect_list(F.struct("n_turns", unescape(trainable_text).alias("reply")))
    )
    summary = (
        examples.withColumn(
            "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
        )
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(plain_text, 256)).alias("turns_sha256"),
            F.array_join(replies["reply"], "").alias("loss"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
    loss_columns = (
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
    )
    return summary.select(
        "conv_id", "n_turns", "turns_sha256", *loss_columns, "formatted_chars"
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        escape(turn["role"]),
        F.lit(TEXT_START),
        escape(turn["text"]),
        F.lit(TURN_END),
    )
