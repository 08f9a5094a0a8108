r"""Render conversations as training text that parses back to the same turns.

A turn is ``<s>role[INST]text[/INST]</s>``.  Rendered turns are parsed again.  Where
that fails, since a role or text holds control strings, or gives something else,
control strings are escaped: a backslash goes behind their first character.  A control string that has
backslashes there already gets one more, so that escaping can always be undone.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.stored import stored
from patronage.session import run_folder

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_UNESCAPED = re.compile(r"</?s>|\[/?INST\]")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)
FORMATTED = "conv_id long, part int, text string, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(text: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns; anything else in ``text`` is an error, and so is a control string inside a turn."""
    turns, at = [], 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        if _UNESCAPED.search(turn[1]) or _UNESCAPED.search(turn[2]):
            raise ValueError(f"a control string inside the turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends."""
    for change in (str, escape):
        own_role, own_text = change(role), change(text)
        formatted = f"<s>{own_role}[INST]{own_text}[/INST]</s>"
        try:
            if parse(formatted) == [(role, text)]:
                start = len("<s>") + len(own_role) + len("[INST]")
                return formatted, start, start + len(own_text)
        except ValueError:
            pass
    raise ValueError("a turn doesn't survive the round trip")


def format_conversations(conversations: DataFrame, learn_from: str = "assistant", part_chars: int = 1 << 20) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text), one row a conversation.

    Turns stand in order of turn, nulls first; equal ones in order of role and text.
    A null role or text is empty, rows without conv_id are left out, repeated rows
    are turns of their own.  ``loss`` marks the texts of role ``learn_from``.  A
    conversation of more than ``part_chars`` characters continues in further
    parts, cut between turns, so no task holds a long one whole.
    """

    def turns(batches):
        for batch in batches:
            made = [render(r or "", t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            columns = list(zip(*made)) or [(), (), ()]
            yield pa.record_batch([*batch.columns, *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32())))], [*batch.schema.names, "formatted", "start", "end"])

    def join(batches):
        conv, part, texts, loss, size = None, 0, [], [], 0
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        row = lambda: pa.record_batch([pa.array([conv], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(texts)]), pa.array([loss], kind)], ["conv_id", "part", "text", "loss"])
        for batch in batches:
            for r in batch.to_pylist():
                if texts and (r["conv_id"] != conv or size >= part_chars):
                    yield row()
                    part, texts, loss, size = part + 1, [], [], 0
                if r["conv_id"] != conv:
                    conv, part = r["conv_id"], 0
                if r["role"] == learn_from:
                    loss.append({"start": size + r["start"], "end": size + r["end"]})
                texts.append(r["formatted"])
                size += len(r["formatted"])
        if texts:
            yield row()

    source = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    made = source.mapInArrow(turns, "conv_id long, turn long, role string, text string, formatted string, start int, end int")
    ordered = made.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "formatted", "start", "end").mapInArrow(join, FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and sum each one up.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of every
    turn), loss_chars and loss_sha256 (the texts under the loss mask, unescaped)
    and formatted_chars.
    """

    def read(batches):
        conv, state = None, None
        row = lambda: pa.record_batch([pa.array([v]) for v in (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
        for batch in batches:
            for r in batch.to_pylist():
                if r["conv_id"] != conv:
                    if state:
                        yield row()
                    conv, state = r["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(r["text"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for span in r["loss"]:
                    text = unescape(r["text"][span["start"] : span["end"]])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(r["text"])
        if state:
            yield row()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, write the result and return the digests of what was written."""
    folder = run_folder(conversations.sparkSession, "chat")
    return conversation_digests(stored(format_conversations(conversations), folder, "formatted"))
