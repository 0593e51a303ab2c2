"""Chat transcripts as one training string with a loss mask, and back again.

Format: ``<|turn|>ROLE\\nTEXT<|end|>\\n`` per turn.  Adjacent turns of one role
share a header; ``<|next|>`` stands between their texts, so the rows can be
told apart again.  The role is URL-encoded.  A control string inside a text
gets a backslash after its first character (``<\\|end|>``), and one that
already has backslashes there gets one more, so nothing in a text can be taken
for a mark and the text can be restored exactly.

The loss mask lists start and length, in code points of the formatted string,
of every assistant text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>\n"

#: What may follow < or [ in control strings of common chat templates.
CONTROL = r"(?=\||/?s>|<?/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, formatted, loss_spans: one row per conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Rows go by turn, a NULL turn first, equal turns by role and text.  NULL
    roles and texts count as empty; rows with NULL conv_id are one
    conversation.  A conversation is one training string, so its rows meet in
    one task.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("row"),
    )
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    pieces = chats.select(
        "conv_id",
        F.expr(f"""
            transform(rows, (r, i) -> named_struct(
              'head', case when i > 0 and get(rows, i - 1).role = r.role then '{NEXT}'
                           else concat(if(i > 0, '{END}', ''), '{TURN}', r.role, '\n') end,
              'text', r.text,
              'loss', r.role = 'assistant'))""").alias("pieces"),
    )
    return pieces.select(
        "conv_id",
        F.concat(F.expr("array_join(transform(pieces, p -> concat(p.head, p.text)), '')"), F.lit(END))
        .alias("formatted"),
        F.expr("""
            aggregate(
              pieces,
              named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>)),
              (done, p) -> named_struct(
                'at', done.at + char_length(p.head) + char_length(p.text),
                'spans', if(p.loss, array_append(done.spans, named_struct(
                  'start', done.at + char_length(p.head), 'length', char_length(p.text))), done.spans)),
              done -> done.spans)""").alias("loss_spans"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """conv_id, turns (array of role and text) and loss_text, read from formatted chats."""
    turn_parts = F.transform(
        F.expr(r"filter(split(formatted, '<\\|end\\|>\n'), piece -> piece != '')"),
        lambda piece: F.struct(
            F.url_decode(F.substring_index(F.substr(piece, F.lit(len(TURN) + 1)), "\n", 1)).alias("role"),
            F.split(F.substr(piece, F.instr(piece, "\n") + 1), r"<\|next\|>").alias("texts"),
        ),
    )
    return formatted.select(
        "conv_id",
        F.flatten(F.transform(turn_parts, lambda t: F.transform(
            t.texts, lambda text: F.struct(t.role.alias("role"), unescape(text).alias("text"))
        ))).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(
            F.substr("formatted", s.start + 1, s.length))), "").alias("loss_text"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the result back, and return per conversation its digests.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256
    covers all text under the loss mask.
    """
    chats = read_chats(format_chats(turns))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
