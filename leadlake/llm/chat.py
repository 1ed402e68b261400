"""Format conversations for training, with a mask of what the model learns to write.

Turns are marked by control strings. Such a string inside a role or a text is
escaped, so it can never open or close a turn, and the escape can be undone: the
formatted text reads back to exactly the turns that went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from leadlake.llm.templates import compile_template

START, END = "<|im_start|>", "<|im_end|>\n"
CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
#: A longer conversation is written in several parts, each cut after a turn.
PART_CHARACTERS = 1 << 20


def escape(text: str) -> str:
    """Break every `<|` by a backslash; where backslashes stand there already, add one."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def line(text: str) -> str:
    """Write line breaks as `\\n`, so that the text takes one line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unline(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start and end of the escaped text) of each turn of a formatted text."""
    at = 0
    while at < len(text):
        if not text.startswith(START, at):
            raise ValueError(f"no turn starts at character {at}")
        start = text.index("\n", at) + 1
        end = text.index(END, start)
        yield unline(unescape(text[at + len(START) : start - 1])), unescape(text[start:end]), start, end
        at = end + len(END)


def _rows(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _formatted(template: str, id_type: pa.DataType):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape, "line": line})

        def row(name: object, part: int, pieces: list[str], spans: list[tuple[int, int]]) -> pa.RecordBatch:
            values = [[name], [part], ["".join(pieces)], [[{"start": a, "end": b} for a, b in spans]]]
            types = [id_type, pa.int32(), pa.string(), spans_type]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], ["conv_id", "part", "text", "trained"])

        for name, turns in groupby(_rows(batches, ("conv_id", "role", "text")), key=lambda r: r[0]):
            part, size, pieces, spans = 0, 0, [], []
            for text, trained in write({"messages": ({"role": r or "", "text": t or ""} for _, r, t in turns)}):
                if trained:
                    spans.append((size, size + len(text)))
                pieces.append(text)
                size += len(text)
                if size > PART_CHARACTERS and text.endswith(END) and not trained:
                    yield row(name, part, pieces, spans)
                    part, size, pieces, spans = part + 1, 0, [], []
            if pieces:
                yield row(name, part, pieces, spans)

    return run


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Format all conversations, given as one row per turn.

    `conversations` has `conv_id`, `turn`, `role` and `text`. Returns `conv_id`,
    `part` (0, unless the conversation is very long), `text` and `trained`, the
    spans of `text` that the template marks as generated. Parts of a conversation
    follow each other within a partition, so a following step can go on from one
    to the next.

    Turns come in the order of `turn`, NULL first, then role and text. NULL roles
    and texts count as empty, repeated rows are turns of their own, and turns with
    a NULL `conv_id` form one conversation. Other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = ordered.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, part int, text string, trained array<struct<start:long,end:long>>"
    return ordered.mapInArrow(_formatted(template, to_arrow_type(kind)), schema)


def _summed(id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for name, parts in groupby(_rows(batches, ("conv_id", "text", "trained")), key=lambda r: r[0]):
            turns = loss_chars = formatted_chars = 0
            turns_digest, loss_digest = hashlib.sha256(), hashlib.sha256()
            for _, text, trained in parts:
                formatted_chars += len(text)
                for role, said, _, _ in read_turns(text):
                    turns += 1
                    turns_digest.update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                for span in trained:
                    learned = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(learned)
                    loss_digest.update(learned.encode("utf-8", "replace"))
            row = [name, turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

    return run


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: digests of their turns and of what is trained on."""
    formatted = format_conversations(conversations)
    kind = formatted.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_summed(to_arrow_type(kind)), schema)
