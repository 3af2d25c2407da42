"""Rebuild conversations from chat event logs and render them for training.

A log has one row per event. Events are partitioned by conversation, sorted by
turn and sequence number, and folded into final messages as they stream by, so
a task holds one message at a time, however long a conversation is:

* ``message`` starts a message with a role and a text,
* ``delta`` appends streamed text to it,
* ``edit`` replaces its text,
* ``regenerate`` drops its text; the deltas that follow write it anew.

Rendered messages stand between marks, ``<turn user>Hello</turn>``. A backslash
before ``\\``, ``<`` and ``>`` in roles and texts keeps every mark unique and makes
the output readable again without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENDERED = "conv_id bigint, position bigint, role string, formatted string, loss_start int, loss_chars int"
RENDERED_TYPE = pa.schema(
    [("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_chars", pa.int32())]
)
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
DIGESTS_TYPE = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)
ROWS_OUT = 1000

TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message between its marks, and where the training loss applies: an assistant's text."""
    head, body = f"<turn {escape(role)}>", escape(text)
    return f"{head}{body}</turn>\n", len(head), len(body) if role == "assistant" else 0


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that rendered text stands for."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _fold(events: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """Final messages (conv_id, role, text) of a sorted event stream."""
    key, role, parts = None, "", []
    for batch in events:
        for conv, turn, kind, said_by, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "kind", "role", "text")), strict=True):
            if kind == "message" or (conv, turn) != key:
                if key is not None:
                    yield key[0], role, "".join(parts)
                key, role, parts = (conv, turn), said_by or "", []
            if kind in ("edit", "regenerate"):
                parts = []
            if kind != "regenerate":
                parts.append(text or "")
    if key is not None:
        yield key[0], role, "".join(parts)


def format_conversations(events: DataFrame) -> DataFrame:
    """Render an event log (``conv_id, turn, seq, kind, role, text``).

    Returns one row per final message, in order within its conversation:
    ``conv_id, position`` (from 0), ``role, formatted`` (joined in order they
    are the conversation), ``loss_start`` and ``loss_chars`` (the part of
    ``formatted`` that the model learns to write, in code points).

    Events of one turn apply in the order of ``seq``; equal numbers are taken
    by kind, role and text. A turn that starts without a ``message`` event
    starts one with the role of its first event. Two ``message`` events of one
    turn are two messages, so repeated rows stay. Null roles and texts are
    empty; null conversations form one conversation, and null turns come first. Other columns are ignored.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        last, position = object(), 0
        for conv, role, text in _fold(batches):
            position = position + 1 if conv == last else 0
            last = conv
            rows.append((conv, position, role, *render(role, text)))
            if len(rows) >= ROWS_OUT:
                yield _batch(rows, RENDERED_TYPE)
                rows = []
        yield _batch(rows, RENDERED_TYPE)

    # Message events sort before what changes them when their numbers are equal.
    order = ["conv_id", "turn", "seq", F.col("kind") != "message", "kind", "role", "text"]
    return (
        events.select("conv_id", "turn", "seq", "kind", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(rendered, RENDERED)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum each up in one row.

    Takes the rows of ``format_conversations`` in their order. ``turns_sha256``
    covers role, line break, text, line break of every turn, ``loss_sha256``
    all text under the loss mask, ``formatted_chars`` the rendered length. The
    digests grow with the stream, so no conversation is held as a whole.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        last, state = object(), None
        for batch in batches:
            for conv, formatted, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_chars")), strict=True):
                if state is None or conv != last:
                    if state is not None:
                        rows.append((last, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
                    last, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[start : start + length])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            if len(rows) >= ROWS_OUT:
                yield _batch(rows, DIGESTS_TYPE)
                rows = []
        if state is not None:
            rows.append((last, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))
        yield _batch(rows, DIGESTS_TYPE)

    return formatted.mapInArrow(digested, DIGESTS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
