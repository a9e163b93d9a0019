"""Chat transcripts as training examples, one for each assistant turn.

A turn is written as ``[role]text</s>``. Each assistant turn becomes an example of its own: all
turns before it are the context, and only its text is trained on. Turns after the last assistant
turn form a closing example that trains on nothing, so the examples hold the whole conversation.

Roles and texts are escaped, so text that looks like a mark stays text, and ``unescaped`` gives
back exactly what was written.

Defined results: a null text or role is empty; turns are ordered by turn, role and text, nulls
first; repeated rows are turns of their own; a null conversation id is a conversation; other
columns are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"
TRAINED_ROLE = "assistant"

#: What may not stand in a text, and how it is written. In written text every backslash
#: begins one of these codes.
CODES = (("\\", "\\b"), ("[", "\\o"), ("]", "\\c"), ("<", "\\l"))


def escaped(text: Column) -> Column:
    """The text without any character that begins or ends a mark."""
    for plain, code in CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    for plain, code in reversed(CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``text``, ``loss_start`` and ``loss_chars``.

    ``example`` counts from 1 in the order of the turns. The trained part of ``text`` has
    ``loss_chars`` characters from the ``loss_start``-th on, counted from 1.
    """
    turns = F.sort_array(
        F.collect_list(
            F.struct(
                "turn",
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
            )
        )
    )
    written = F.transform(
        "turns",
        lambda t: F.struct(
            (t.role == TRAINED_ROLE).alias("trained"),
            F.concat(F.lit("["), escaped(t.role), F.lit("]")).alias("head"),
            escaped(t.text).alias("body"),
        ),
    )
    last = F.size("written")
    ends = F.filter(
        F.sequence(F.lit(1), last), lambda i: F.get("written", i - 1).trained | (i == last)
    )
    whole = F.transform("written", lambda t: F.concat(t.head, t.body, F.lit(END)))
    turn = F.get("written", F.col("end") - 1)
    return (
        conversations.groupBy("conv_id")
        .agg(turns.alias("turns"))
        .select("conv_id", written.alias("written"))
        .select("conv_id", "written", whole.alias("whole"), F.posexplode(ends).alias("n", "end"))
        .select(
            "conv_id",
            (F.col("n") + 1).alias("example"),
            F.array_join(F.slice("whole", 1, F.col("end")), "").alias("text"),
            F.when(turn.trained, F.length(turn.body)).otherwise(0).alias("loss_chars"),
        )
        .withColumn("loss_start", F.length("text") - len(END) - F.col("loss_chars") + 1)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read examples back: one row per conversation with digests of its turns and trained texts.

    ``formatted_chars`` counts the characters of all its examples.
    """
    loss = unescaped(F.substring("text", F.col("loss_start"), F.col("loss_chars")))
    turn_texts = F.transform(
        F.slice(F.split("last", END), 1, F.size(F.split("last", END)) - 1),
        lambda t: F.concat(
            unescaped(F.substring_index(F.substring(t, 2, 2**31 - 1), "]", 1)),
            F.lit("\n"),
            unescaped(F.substring_index(t, "]", -1)),
            F.lit("\n"),
        ),
    )
    return (
        formatted.select("conv_id", "example", "text", loss.alias("loss"))
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("last"),
            F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select("conv_id", turn_texts.alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
