"""Conversations as training text: typed content parts, turn marks, and a loss mask.

A message's content is a list of parts. A visitor turns them into one text: text parts stand as
they are, and images, audio and documents become placeholders in order, each with its reference
and the number of tokens that a model expands it to. Strings that mark turns or mean something to
other chat templates are escaped inside texts, so a formatted conversation can be read back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What surrounds a message; its role stands between the first two marks.
START, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

#: Beginnings of control strings: a first character, then one of these. Escaping puts a backslash
#: between the two, before any that stand there already.
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]|/?SYS>|start_of_turn>|end_of_turn>))"
_PLAIN = re.compile(r"([<\[])" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\" + _CONTROL)
_MESSAGE = re.compile(re.escape(START) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)

#: Pixels along the side of an image patch, milliseconds of audio and pages of a document; each is
#: a token, but a page is PAGE_TOKENS.
PATCH, AUDIO_STEP, PAGE_TOKENS = 28, 40, 256

#: Type of the column ``content``. ``size`` holds an image's width and height, a recording's
#: milliseconds, or a document's pages.
CONTENT = "array<struct<type: string, text: string, ref: string, size: array<long>>>"

FORMATTED = (
    "conv_id long, turn long, role string, formatted string, mask array<struct<start: long, `end`: long>>, "
    "attachments array<struct<ref: string, type: string, at: long, tokens: long>>"
)


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Flattener:
    """Visits the parts of one message; ``chunks`` and ``attachments`` hold what it has seen."""

    chunks: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _text: str = ""

    def visit(self, part: dict) -> None:
        """Calls the method of the part's type; parts of an unknown type fail."""
        getattr(self, f"visit_{part['type']}", self._unknown)(part)

    def _unknown(self, part: dict) -> None:
        raise ValueError(f"No such content part: {part['type']!r}")

    def visit_text(self, part: dict) -> None:
        # Neighbouring texts are escaped together: a control string may cross their border.
        self._text += part["text"] or ""

    def visit_image(self, part: dict) -> None:
        width, height = part["size"] or (PATCH, PATCH)
        self._attach(part, math.ceil(width / PATCH) * math.ceil(height / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["size"] or [0])[0] / AUDIO_STEP))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["size"] or [1])[0] * PAGE_TOKENS)

    def _attach(self, part: dict, tokens: int) -> None:
        self._close()
        at = sum(map(len, self.chunks))
        self.attachments.append({"ref": part["ref"], "type": part["type"], "at": at, "tokens": tokens})
        self.chunks.append(f"<|{part['type']}|>")

    def _close(self) -> None:
        self.chunks.append(escape(self._text))
        self._text = ""

    def flat(self, parts: list[dict] | None) -> str:
        """All parts as one text."""
        for part in parts or []:
            self.visit(part)
        self._close()
        return "".join(self.chunks)


def format_message(role: str | None, parts: list[dict] | None, learned: str = "assistant") -> dict:
    """A message in the template, the characters that count for the loss, and its attachments."""
    visitor = Flattener()
    body = visitor.flat(parts)
    head = START + escape(role or "") + BODY
    for attachment in visitor.attachments:
        attachment["at"] += len(head)
    mask = [{"start": len(head), "end": len(head) + len(body)}] if role == learned else []
    return {"formatted": head + body + END, "mask": mask, "attachments": visitor.attachments}


def format_chats(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """Every message formatted; a conversation's text is that of its messages in order of ``turn``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``content`` (see ``CONTENT``). Messages
    are formatted one by one where they lie, so a conversation may have any length. A null role or
    content is empty, and repeated rows are messages of their own. ``mask`` and ``at`` count
    characters in ``formatted``; the mask covers what ``learned`` says.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = [("ref", pa.string()), ("type", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]
        types = {"formatted": pa.string(), "mask": spans, "attachments": pa.list_(pa.struct(kinds))}
        for batch in batches:
            done = [format_message(r, c, learned) for r, c in zip(batch["role"].to_pylist(), batch["content"].to_pylist())]
            made = {k: pa.array([x[k] for x in done], t) for k, t in types.items()}
            yield pa.RecordBatch.from_pydict({c: batch[c] for c in ("conv_id", "turn", "role")} | made)

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("content").cast(CONTENT)]
    return messages.select(*columns).mapInArrow(render, FORMATTED)


def text_content(text: str = "text"):
    """A column of content with one text part."""
    part = F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("size"))
    return F.array(part).cast(CONTENT)


READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each conversation, with digests of what its formatted text says when parsed.

    ``turns_sha256`` is over role, newline, text and newline of each message, ``loss_sha256`` over
    the text under the mask. Messages stream by in order, so a conversation of any length needs
    memory for one batch; messages of the same turn follow each other by their text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in READ_BACK.split(", ")]
        current, state, out = None, None, []

        def row() -> tuple:
            return current[0], state["n"], state["turns"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"]

        for batch in batches:
            for conv_id, text, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "mask"))):
                if current != (conv_id,):
                    if current:
                        out.append(row())
                    current = (conv_id,)
                    state = {"n": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0}
                for role, body in _MESSAGE.findall(text):
                    state["n"] += 1
                    state["turns"].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                for span in mask:
                    learned = unescape(text[span["start"] : span["end"]])
                    state["loss_chars"] += len(learned)
                    state["loss"].update(learned.encode())
                state["chars"] += len(text)
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], _SCHEMA)
                out = []
        if current:
            out.append(row())
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], _SCHEMA)

    ordered = formatted.select("conv_id", "turn", "formatted", "mask").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").select("conv_id", "formatted", "mask").mapInArrow(digest, READ_BACK)


_SCHEMA = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in READ_BACK.split(", ")])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain text turns and reports what reads back from the result."""
    return read_back(format_chats(turns.select("conv_id", "turn", "role", text_content().alias("content"))))
