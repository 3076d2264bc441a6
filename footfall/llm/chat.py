"""Chat formatting: conversations become marked-up text with a loss flag on every segment.

A template names the markers; a finite-state machine over roles checks the order
of turns. Markers that occur inside a text are escaped so that they can't end a
turn or start another one, and reading the output back restores every text.
Turns are handled one by one in order, so a conversation may be of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = "struct<text: string, loss: boolean>"


@dataclass(frozen=True)
class Template:
    """Markers of a turn, the roles whose texts are learned, and the turns that may follow each role."""

    start: str = "<|start|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: Marker strings of common chat formats; escaped too, as tokenizers may know them.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

    def follows(self) -> dict[str | None, tuple[str, ...]]:
        """The machine: roles that may come after each role; None is the state before the first turn."""
        return {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

    def _markers(self, slashes: str) -> re.Pattern:
        markers = {m.strip() for m in (self.start, self.text, self.end, *self.reserved)}
        longest_first = sorted(markers, key=lambda m: (-len(m), m))
        return re.compile("|".join(f"(?<={re.escape(m[0])}){slashes}(?={re.escape(m[1:])})" for m in longest_first))

    def escaping(self) -> re.Pattern:
        return self._markers(r"\\*")

    def unescaping(self) -> re.Pattern:
        return self._markers(r"\\+")


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn, in order within its partition: ``conv_id, position, in_order, segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Null roles and texts are empty. Turns with the same number follow
    each other by role, then text; a null number comes first. A turn that the
    machine doesn't allow is kept with ``in_order`` false. Joining all segment
    texts of a conversation gives its formatted text.
    """
    escape, follows = template.escaping(), template.follows()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, before = object(), 0, None
        for batch in batches:
            positions, in_order, segments = [], [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != current:
                    current, position, before = conv, 0, None
                positions.append(position)
                in_order.append(role in follows.get(before, ()))
                head = template.start + escape.sub(lambda m: m[0] + "\\", role) + template.text
                body = escape.sub(lambda m: m[0] + "\\", text)
                segments.append([{"text": head, "loss": False}, {"text": body, "loss": role in template.learned}, {"text": template.end, "loss": False}])
                position, before = position + 1, role
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "position": pa.array(positions, pa.int64()), "in_order": pa.array(in_order, pa.bool_()), "segments": pa.array(segments, kind)})

    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id long, position long, in_order boolean, segments array<{SEGMENT}>")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of every conversation, parsed from the segments that ``format_turns`` made.

    ``turns_sha256`` covers role, line break, text, line break per turn, and
    ``loss_sha256`` the text under the loss flags, both unescaped. Rows must
    come in the order and partitions in which ``format_turns`` returns them.
    """
    unescape = template.unescaping()
    turn = re.compile(f"{re.escape(template.start)}(.*?){re.escape(template.text)}(.*){re.escape(template.end)}", re.DOTALL)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def plain(text: str) -> str:
        return unescape.sub(lambda m: m[0][1:], text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None

        def closed() -> list:
            return [conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]]

        for batch in batches:
            done = []
            for key, position, in_order, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "in_order", "segments")), strict=True):
                if position == 0:
                    if state:
                        done.append(closed())
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                formatted_text = "".join(s["text"] for s in segments)
                role, text = map(plain, turn.fullmatch(formatted_text).groups())
                learned = plain("".join(s["text"] for s in segments if s["loss"]))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted_text)
                state[5] &= in_order
            yield _rows(done)
        if state:
            yield _rows([closed()])

    def _rows(rows: list[list]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
