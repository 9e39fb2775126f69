"""Turn conversations into training examples, one per assistant turn.

Each example has all turns before the reply as its context, and only the reply
is trained on.  Turns are marked by control strings; where a text holds such a
string itself, it is escaped in a way that can be undone.  Everything runs as
Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """The text with a backslash put into every ``<|``, so that it holds no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role is one line without ``<``; such characters are percent-encoded."""
    role = F.replace(role, F.lit("%"), F.lit("%25"))
    return F.replace(F.replace(role, F.lit("<"), F.lit("%3C")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%3C"), F.lit("<"))
    return F.replace(role, F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` as marked text.

    ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) may hold more
    columns.  Turns are ordered by ``turn``; equal numbers by role, then text,
    and repeated rows stay repeated.  A NULL role or text is an empty one, a
    NULL ``turn`` comes first, and rows with a NULL ``conv_id`` form one
    conversation.  The output has an array of structs with the ``role`` and
    the ``marked`` text of each turn.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def marked(t: Column) -> Column:
        text = F.concat(
            F.lit(START), _escape_role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(f"{END}\n")
        )
        return F.struct(t["role"].alias("role"), text.alias("marked"))

    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", marked).alias("turns"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of formatted conversations.

    Columns: ``conv_id``, ``target`` (position of the reply, from 0),
    ``context`` (all turns before it and the opening of its own) and ``reply``
    (the reply and its end mark).  Loss counts on ``reply`` alone.  A
    conversation without an assistant turn gives no example.  ``rest`` has the
    turns after the last reply of a conversation and is NULL for earlier ones.
    """
    opening = f"{START}assistant\n"
    replies = F.filter(
        F.transform("turns", lambda t, i: F.struct(i.alias("target"), t["role"].alias("role"), t["marked"].alias("marked"))),
        lambda t: t["role"] == "assistant",
    )
    after = F.slice("turns", F.col("example.target") + 2, F.size("turns"))
    return conversations.select(
        "conv_id", "turns", F.explode(replies).alias("example")
    ).select(
        "conv_id",
        "example.target",
        F.concat(
            F.array_join(F.slice(F.col("turns.marked"), F.lit(1), F.col("example.target")), ""),
            F.lit(opening),
        ).alias("context"),
        F.expr(f"substring(example.marked, {len(opening) + 1})").alias("reply"),
        F.when(~F.exists(after, lambda t: t["role"] == "assistant"), F.array_join(F.transform(after, lambda t: t["marked"]), "")).alias("rest"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests read back from its training examples.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    text that is trained on, both with escapes undone.  ``formatted_chars``
    counts the characters of all examples.  A conversation without an example
    has its turns read back from its formatted text.
    """
    conversations = format_conversations(turns)

    def read_back(marked: Column) -> Column:
        body = F.substr(marked, F.lit(len(START) + 1), F.length(marked) - len(START) - len(END) - 1)
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.length(role) + 2)
        return F.concat(_unescape_role(role), F.lit("\n"), unescape(text), F.lit("\n"))

    text = unescape(F.expr(f"left(reply, length(reply) - {len(END) + 1})"))
    examples = training_examples(conversations).select(
        F.col("conv_id").alias("id"),
        F.struct("target", text.alias("text")).alias("reply"),
        (F.length("context") + F.length("reply")).cast("long").alias("chars"),
        F.when(F.col("rest").isNotNull(), F.concat("context", "reply", "rest")).alias("whole"),
    )
    read = examples.groupBy("id").agg(
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("chars"),
        F.max("whole").alias("whole"),
    )
    unanswered = F.when(~F.exists("turns", lambda t: t["role"] == "assistant"), F.array_join("turns.marked", ""))
    formatted = conversations.select("conv_id", unanswered.alias("unanswered")).join(
        read, F.col("conv_id").eqNullSafe(F.col("id")), "left"
    )
    # The text is cut at its marks again, as a reader of the output does.
    cut = F.filter(F.split(F.coalesce("whole", "unanswered"), r"(?<=<\|im_end\|>\n)", -1), lambda x: x != "")
    loss_text = F.coalesce("loss", F.lit(""))
    return formatted.withColumn("turns", F.transform(cut, read_back)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.coalesce("chars", F.lit(0)).cast("long").alias("formatted_chars"),
    )
