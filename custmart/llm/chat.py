"""Format conversations as marked-up turns for training, and read them back.

A turn's content is a list of typed parts. A visitor writes them in order:
texts with control strings escaped, and a placeholder for each image, audio
clip and document, whose reference and size in tokens are recorded beside the
text. The loss mask covers what assistants say, without the marks around it.

Every turn is formatted where its row lies. A conversation's text is its turns'
texts in order, so even a conversation with very many turns is never put
together in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>>"
ATTACHMENTS = "array<struct<kind: string, reference: string, place: long, tokens: long>>"
LEARNT_ROLE = "assistant"

# Every control string starts with these two characters. A backslash between them makes them text;
# text that already has some there gets one more, so that the last one added can be taken away again.
_CONTROL = re.compile(r"<(\\*\|)")
_ESCAPED = re.compile(r"<\\(\\*\|)")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)
_NAME = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(text: str) -> str:
    return _NAME.sub(lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


@dataclass(frozen=True)
class Sizes:
    """How many tokens a model spends on attachments."""

    image_patch: int = 28
    audio_second: float = 12.5
    document_page: int = 1024


@dataclass
class Flattener:
    """Visits the parts of one turn in order."""

    sizes: Sizes
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0

    def visit(self, part: dict) -> None:
        """A part of any other kind than the four is read as text; sizes that are not given count as none."""
        visits: dict[str, Callable[[dict], None]] = {"image": self.image, "audio": self.audio, "document": self.document}
        visits.get(part["kind"], self.text)(part)

    def text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def image(self, part: dict) -> None:
        across, down = (ceil((part[side] or 0) / self.sizes.image_patch) for side in ("width", "height"))
        self.attach(part, across * down)

    def audio(self, part: dict) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * self.sizes.audio_second))

    def document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * self.sizes.document_page)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "place": self.length, "tokens": tokens})
        self.write(f"<|{part['kind']}|>")

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def format_turns(turns: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """One row per row of ``turns``: conv_id, turn, formatted, loss_start, loss_length, attachments, attachment_tokens.

    ``turns`` has conv_id, turn, role and text, and may have ``parts`` (see
    ``PARTS``), which replace the text where they are not null. loss_start and
    loss_length say which characters of ``formatted`` are learnt; ``place`` of an
    attachment is where its placeholder starts in the content. Null texts,
    roles and parts are empty. Repeated rows are formatted each time; other
    columns are ignored.
    """
    parts = F.col("parts").cast(PARTS) if "parts" in turns.columns else F.lit(None).cast(PARTS)
    turns = turns.select("conv_id", "turn", "role", "text", parts.alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        for batch in batches:
            rows = []
            for role, text, given in zip(*(batch.column(c).to_pylist() for c in ("role", "text", "parts"))):
                content = Flattener(sizes)
                for part in [{"kind": "text", "text": text}] if given is None else given:
                    if part is not None:
                        content.visit(part)
                head = f"{START}{escape_role(role or '')}\n"
                rows.append(("".join([head, *content.pieces, END, "\n"]), len(head), content.length if role == LEARNT_ROLE else 0,
                             content.attachments, sum(a["tokens"] for a in content.attachments)))
            kind = kind or pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("place", pa.int64()), ("tokens", pa.int64())]))
            columns = zip(*rows) if rows else [()] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), kind, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *arrays], FORMATTED)

    types = dict(turns.dtypes)
    return turns.mapInArrow(run, f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, loss_start long, "
                                 f"loss_length long, attachments {ATTACHMENTS}, attachment_tokens long")


FORMATTED = ["conv_id", "turn", "formatted", "loss_start", "loss_length", "attachments", "attachment_tokens"]


class _Digest:
    """What one conversation's formatted turns say, gathered as they pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learnt, self.characters = conv_id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, length: int) -> None:
        role, text = _TURN.fullmatch(formatted).groups()
        learnt = unescape(formatted[start:start + length])
        self.said.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        self.loss.update(learnt.encode())
        self.turns, self.learnt, self.characters = self.turns + 1, self.learnt + len(learnt), self.characters + len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.learnt, self.loss.hexdigest(), self.characters


DIGESTS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
           "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of each conversation, read back from ``format_turns`` output alone.

    Turns come in order of turn, nulls first; of equal turns, by their text.
    turns_sha256 covers each role and text with a line end after both,
    loss_sha256 everything under the loss mask. Rows are sorted by Spark and
    stream by, so memory does not depend on a conversation's length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*turn)
            yield rows_of(done)
        yield rows_of([current.row()] if current else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * len(DIGESTS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, DIGESTS.values())], list(DIGESTS))

    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length").repartition(
        "conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
