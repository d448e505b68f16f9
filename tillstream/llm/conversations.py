"""Format conversations for training and read them back.

Messages are sorted within their conversation and rendered as a stream, so one
very long conversation needs no more memory than a short one.  Control strings that
occur in a message are escaped: a backslash goes into ``<|`` and one more into any
``<\\|`` that is there already, which :func:`unescape` takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.chat_template import compile_template

START, END = "<|im_start|>", "<|im_end|>"
TEMPLATE = (
    "{% for message in messages %}{{ '<|im_start|>' + message.role }}\n"
    "{% if message.speaker == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}<|im_end|>\n{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)
BATCH_PIECES = 2048


def escape(text: str) -> str:
    """No control string is left in the result."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    """Roles are single lines in the output."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_conversations(messages: DataFrame, template: str = TEMPLATE, add_generation_prompt: bool = False) -> DataFrame:
    """The formatted conversations, as pieces in order: ``(conv_id, piece, text, trained)``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per
    message.  Messages follow their turn, null turns first; ties are ordered by
    role and text, and repeated rows stay.  A null role or text counts as empty.
    ``trained`` is the loss mask.  Joined by piece number, the texts of a
    conversation are its formatted form.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template)
        rows = (row for batch in batches for at in range(0, len(batch), 1024) for row in batch.slice(at, 1024).to_pylist())
        held: list[tuple] = []

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.bool_())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*pieces), kinds, strict=True)], ["conv_id", "piece", "text", "trained"]
            )

        for conv_id, turns in groupby(rows, key=lambda row: row["conv_id"]):
            stream = (
                {"role": _escape_role(row["role"]), "speaker": row["role"], "text": escape(row["text"])} for row in turns
            )
            names = {"messages": stream, "add_generation_prompt": add_generation_prompt}
            for piece, (text, trained) in enumerate(formatted(names)):
                held.append((conv_id, piece, text, trained))
                if len(held) == BATCH_PIECES:
                    yield batch_of(held)
                    held = []
        if held:
            yield batch_of(held)

    ordered = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, piece long, text string, trained boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the text under the loss mask.

    ``formatted`` comes straight from :func:`format_conversations`, whose order
    within partitions it relies on.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(conv_id: int, pieces: Iterator[dict]) -> tuple:
        turns, loss, n_turns, n_loss, n_chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, []
        for piece in pieces:
            n_chars += len(piece["text"])
            rest.append(piece["text"])
            if piece["trained"]:
                said = unescape(piece["text"])
                n_loss += len(said)
                loss.update(said.encode())
            if END in piece["text"]:
                *done, last = "".join(rest).split(END + "\n")
                rest = [last]
                for turn in done:
                    role, _, text = turn.removeprefix(START).partition("\n")
                    turns.update(f"{_unescape_role(role)}\n{unescape(text)}\n".encode())
                    n_turns += 1
        return conv_id, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 1024) for row in batch.slice(at, 1024).to_pylist())
        for conv_id, pieces in groupby(rows, key=lambda row: row["conv_id"]):
            found = read(conv_id, pieces)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], schema.replace(",", "").split()[::2])

    return formatted.mapInArrow(digest, schema)
