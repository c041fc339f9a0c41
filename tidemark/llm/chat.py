"""Write conversations as training text that can be read back exactly.

A turn is written ``<s>role``, a line end, its text and ``</s>``.  What is written is
parsed again and compared with the source; where they differ, or a text holds a
control string, a backslash goes into the conflicting strings, until both agree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
#: Strings that chat templates give a meaning, and so must not come from a text.
CONTROLS = (BEGIN, END, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: A part of a long conversation ends once it has this many characters.
PART = 1 << 20

_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
#: A control string with any number of backslashes after its first character.
_GUARDED = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Add a backslash to each control string, escaped before or not."""
    return _GUARDED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Take one backslash from each escaped control string."""
    return _GUARDED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def _role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[Turn]:
    """The turns of formatted text.  Raises ValueError where it isn't a run of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        line, end = formatted.find("\n", at), formatted.find(END, at)
        if not formatted.startswith(BEGIN, at) or not at < line < end:
            raise ValueError(f"no turn at character {at}")
        role, text = formatted[at + len(BEGIN) : line], formatted[line + 1 : end]
        if _CONTROL.search(role) or _CONTROL.search(text):
            raise ValueError(f"a control string within the turn at character {at}")
        turns.append(Turn(_read_role(role), unescape(text)))
        at = end + len(END)
    return turns


def write(turn: Turn) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends."""
    role, text = _role(turn.role), turn.text
    while True:
        out = f"{BEGIN}{role}\n{text}{END}"
        try:
            if parse(out) == [turn]:
                return out, len(BEGIN) + len(role) + 1, len(out) - len(END)
        except ValueError:
            pass
        text = escape(text)


FORMATTED = "part int, formatted string, loss array<struct<begin: long, end: long>>"


def format_conversations(turns: DataFrame, *, learned: str = "assistant") -> DataFrame:
    """Format whole conversations.

    ``turns`` needs conv_id, turn, role and text; every row is a turn, in the order of
    turn, then role and text; null roles and texts are empty.  Returns conv_id, part,
    formatted and loss: the spans of characters whose text the loss counts, those of
    role ``learned``.  Only conversations of over a million characters have more parts
    than one; parts hold whole turns and join without anything between.  All parts of a
    conversation follow each other in one partition, and no more than one is in memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, pieces, loss, size = None, 0, [], [], 0

        def done() -> pa.RecordBatch:
            spans = pa.array([loss], pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))
            return pa.RecordBatch.from_arrays(
                [now, pa.array([part], pa.int32()), pa.array(["".join(pieces)]), spans], ["conv_id", "part", "formatted", "loss"]
            )

        for batch in batches:
            conv = batch.column(0)
            for k, (role, body) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                if pieces and (new := not conv[k : k + 1].equals(now)) | (size >= PART):
                    yield done()
                    part, pieces, loss, size = 0 if new else part + 1, [], [], 0
                now = conv.slice(k, 1)
                out, begin, end = write(Turn(role, body))
                if role == learned:
                    loss.append({"begin": size + begin, "end": size + end})
                pieces.append(out)
                size += len(out)
        if pieces:
            yield done()

    return rows.mapInArrow(work, f"conv_id {kind}, {FORMATTED}")


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as parsed from its formatted parts.

    ``formatted`` is a result of `format_conversations`, whose order of rows it relies on.
    Returns conv_id; n_turns; turns_sha256 over role, line end, text and line end of each
    turn; loss_chars and loss_sha256 of all text that the loss counts, unescaped; and
    formatted_chars.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def done() -> pa.RecordBatch:
            values = [turns, every.hexdigest(), chars, learned.hexdigest(), size]
            return pa.RecordBatch.from_arrays([now, *(pa.array([v]) for v in values)], ["conv_id", *(c.split()[0] for c in DIGESTS.split(", "))])

        for batch in batches:
            for k in range(batch.num_rows):
                if batch.column(1)[k].as_py() == 0:
                    if now is not None:
                        yield done()
                    turns, chars, size, every, learned = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                now = batch.column(0).slice(k, 1)
                part = batch.column(2)[k].as_py()
                for turn in parse(part):
                    turns += 1
                    every.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in batch.column(3)[k].as_py():
                    text = unescape(part[span["begin"] : span["end"]])
                    chars += len(text)
                    learned.update(text.encode())
                size += len(part)
        if now is not None:
            yield done()

    return formatted.mapInArrow(work, f"conv_id {kind}, {DIGESTS}")
