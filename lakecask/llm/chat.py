"""Rebuild conversations from their event logs and write them as training text.

A log holds messages, pieces of streamed messages, edits and regenerations. Sorted by
sequence they fold into the final messages, which a template turns into one text with the
places that the model should learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import ship_package

#: A turn reads ``### role: text</turn>`` and a line end. These strings have a meaning in it.
START, SAYS, END = "### ", ": ", "</turn>"
LEARNED_ROLE = "assistant"
#: Columns of an event that knows its message.
PLACED = ["key", "at", "step", "event", "role", "text"]


def escape(text: str) -> str:
    """``text`` without the template's own strings: a backslash parts them after the first character."""
    text = text.replace("\\", "\\\\")
    for mark in (START, SAYS, END):
        text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans of its learned texts (code points, end exclusive)."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SAYS}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before ``render``."""
    turns, at = [], 0
    while at < len(formatted):
        says = formatted.index(SAYS, at)
        end = formatted.index(END, says)
        turns.append((unescape(formatted[at + len(START):says]), unescape(formatted[says + len(SAYS):end])))
        at = end + len(END) + 1
    return turns


def place(count: int, event: str, target: int | None) -> tuple[str, int | None, int]:
    """What an event does after ``count`` messages, to which one, and how many there are then.

    ``message`` adds one, ``delta`` continues the last one, ``edit`` gives message
    ``target`` (counted from 0) a new text, and ``regenerate`` takes back message
    ``target`` and all after it; without a target both mean the last message. Events for
    messages that aren't there are ignored, but a ``delta`` then starts one.
    """
    at = count - 1 if target is None else target
    if event == "message" or event == "delta" and not count:
        return "message", count, count + 1
    if event == "delta":
        return event, count - 1, count
    if event == "edit" and 0 <= at < count:
        return event, at, count
    return event, None, min(count, at) if event == "regenerate" and at >= 0 else count


def same(a: object, b: object) -> bool:
    """Whether two keys are equal; NaN equals itself."""
    return a == b or (a != a and b != b)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each event with the number of its message, and for each conversation a row -1 with its final count."""
    def opening(keys: list, counts: list, like: pa.RecordBatch) -> pa.RecordBatch:
        n = len(keys)
        return pa.RecordBatch.from_arrays([
            pa.array(keys, like.schema.field("key").type), pa.array([-1] * n, pa.int64()), pa.array(counts, pa.int64()),
            *[pa.array([""] * n, pa.string())] * 3], PLACED)

    nothing = object()
    current, count, step, batch = nothing, 0, 0, None
    for batch in batches:
        keys, counts, places = [], [], []
        for name, what, where in zip(*(batch[c].to_pylist() for c in ("key", "event", "target"))):
            if current is nothing or not same(name, current):
                if current is not nothing:
                    keys.append(current)
                    counts.append(count)
                current, count = name, 0
            what, at, count = place(count, what, where)
            places.append((what, at))
        at = pa.array([p[1] for p in places], pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch["key"], at, pa.array(range(step, step + len(places)), pa.int64()), pa.array([p[0] for p in places], pa.string()),
            batch["role"], batch["text"]], PLACED).filter(at.is_valid())
        step += len(places)
        if keys:
            yield opening(keys, counts, batch)
    if current is not nothing:
        yield opening([current], [count], batch)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(key, role, text) of each final message; (key, None, None) opens a conversation."""
    turn, last, total = None, -1, 0
    for batch in batches:
        for key, at, step, event, role, text in zip(*(batch[c].to_pylist() for c in PLACED)):
            if at != last or at < 0:
                if turn:
                    yield turn[0], turn[1], "".join(turn[2])
                turn, last = None, at
            if at < 0:
                total = step
                yield key, None, None
            elif at < total:
                if event == "message":
                    turn = [key, role, [text]]
                elif event == "edit":
                    turn[2] = [text]
                else:
                    turn[2].append(text)
    if turn:
        yield turn[0], turn[1], "".join(turn[2])


def format_chats(events: DataFrame, key: str = "conv_id", sequence: str = "turn", role: str = "role", text: str = "text",
                 event: str | None = None, target: str | None = None, longest: int = 1 << 24) -> DataFrame:
    """Each conversation as ``key``, ``part``, ``formatted`` and ``learned`` (spans in this part).

    A conversation is one row, part 0, unless its text is over ``longest`` code points: it
    then goes on in further parts, each of whole turns. ``event`` and ``target`` name the
    columns described at ``place``; without ``event`` every
    row is a whole message. Events of equal sequence are taken in the order of their event,
    role and text, so repeated rows stay and the result doesn't depend on the input's
    order. Null roles, texts and sequences count as empty and first; rows with a null key
    are one conversation. A task reads its conversations in order and holds one part at a
time, so only a single message has to fit into memory.
    """
    ship_package(events.sparkSession)
    known = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    kind = events.schema[key].dataType.simpleString()
    rows = events.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{sequence}`").alias("sequence"),
        (F.coalesce(F.col(f"`{event}`"), F.lit("message")) if event else F.lit("message")).alias("event"),
        known(role).alias("role"), known(text).alias("text"),
        (F.col(f"`{target}`").cast("int") if target else F.lit(None).cast("int")).alias("target"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        key_type = first.schema.field("key").type
        done, held, key, part, texts, spans, at = [], 0, None, -1, [], [], 0

        def rows_of(done: list) -> pa.RecordBatch:
            columns = zip(*done)
            types = (key_type, pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "part", "formatted", "learned"])

        for name, who, said in _messages(chain([first], batches)):
            body, learned = ("", []) if who is None else render([(who, said)])
            if who is None or texts and at + len(body) > longest:
                if part >= 0:
                    done.append((key, part, "".join(texts), spans))
                    held += at
                key, part, texts, spans, at = name, 0 if who is None else part + 1, [], [], 0
                if held >= longest or len(done) >= 10_000:
                    yield rows_of(done)
                    done, held = [], 0
            if who is not None:
                texts.append(body)
                spans += [{"start": at + a, "end": at + b} for a, b in learned]
                at += len(body)
        if part >= 0:
            yield rows_of([*done, (key, part, "".join(texts), spans)])

    ordered = rows.repartition("key").sortWithinPartitions("key", "sequence", "event", "role", "text", "target")
    placed = ordered.mapInArrow(_placed, f"key {kind}, at long, step long, event string, role string, text string")
    return placed.sortWithinPartitions("key", "at", "step").mapInArrow(
        write, f"key {kind}, part int, formatted string, learned array<struct<start:int,end:int>>").withColumnRenamed("key", key)


def read_back(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Parse formatted conversations again and give digests of what they hold.

    ``turns_sha256`` is over role, line end, text and line end of each turn;
    ``loss_sha256`` over the learned texts, one after the other; lengths are in code points.
    Comparing them with the source shows that formatting lost nothing. The parts of a
    conversation are read one at a time.
    """
    ship_package(chats.sparkSession)
    kind = chats.schema[key].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            done = []
            for name, part, text, spans in zip(*(batch[c].to_pylist() for c in ("key", "part", "formatted", "learned"))):
                if part == 0:
                    if found:
                        done.append(found)
                    found = [name, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns, loss = parse(text), "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                found[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                found[4].update(loss.encode())
                found[1], found[3], found[5] = found[1] + len(turns), found[3] + len(loss), found[5] + len(text)
            if done:
                yield written(done, batch.schema.field("key").type)
        if found:
            yield written([found], batch.schema.field("key").type)

    def written(done: list, key_type: pa.DataType) -> pa.RecordBatch:
        names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        rows = [(k, n, turns.hexdigest(), chars, loss.hexdigest(), length) for k, n, turns, chars, loss, length in done]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    parts = chats.select(F.col(f"`{key}`").alias("key"), "part", "formatted", "learned")
    return parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(
        digests, f"key {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ).withColumnRenamed("key", key)
