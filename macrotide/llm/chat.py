"""Chat transcripts as training text, assembled column by column.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line break.
Control strings inside roles and texts are escaped, so that no text can open or close a turn, and
:func:`turns` gets back exactly what went in. Headers, contents and ends are copied into one
preallocated Arrow buffer through computed byte positions; no text is joined one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control string, in this template and other common ones.
CONTROL = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|/?SYS>>"
#: Bytes of one conversation after which its text goes on in another row.
PART_BYTES = 32 << 20

FORMATTED = "conv_id long, part int, n_turns long, text string, loss array<struct<start:long,length:long>>"
_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(texts: pa.Array) -> pa.Array:
    """Put one more backslash behind the first character of every control string."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({CONTROL})", r"\1\\\2\3")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(rf"([<\[])\\(\\*)({CONTROL})", r"\1\2\3", text)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate string columns row by row: (bytes, where each row starts and the last one ends)."""
    parts = []
    for column in columns:
        column = column.cast(pa.large_string())
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
        parts.append((data, at[:-1] - at[0], np.diff(at)))
    rows = np.r_[0, np.cumsum(sum(lengths for _, _, lengths in parts))]
    out, to = np.empty(rows[-1], np.uint8), rows[:-1].copy()
    for data, first, lengths in parts:
        out[np.arange(len(data)) + np.repeat(to - first, lengths)] = data
        to += lengths
    return out, rows


def _format(table: pa.Table, parts: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """One row for each conversation; ``first`` has the index of its first turn."""
    role = pc.replace_substring(pc.replace_substring(table["role"].combine_chunks(), "\\", "\\\\"), "\n", "\\n")
    header = pc.binary_join_element_wise(START, escape(role), "\n", "")
    text = escape(table["text"].combine_chunks())
    ends = pa.array([END] * len(text), pa.large_string())
    data, rows = assemble([header, text, ends])
    last = np.r_[first[1:], len(text)]
    formatted = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.r_[rows[first], rows[-1]].astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
    lengths = pc.utf8_length(text).to_numpy()
    before = pc.utf8_length(header).to_numpy()
    chars = np.r_[0, np.cumsum(before + lengths + len(END))]
    start = chars[:-1] + before - np.repeat(chars[first], last - first)
    told = pc.equal(table["role"].combine_chunks(), "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(start[told], pa.int64()), pa.array(lengths[told], pa.int64())], ["start", "length"])
    loss = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(told)][np.r_[first, len(text)]].astype(np.int32)), spans)
    return pa.RecordBatch.from_arrays(
        [table["conv_id"].combine_chunks().take(pa.array(first)), pa.array(parts, pa.int32()), pa.array(last - first, pa.int64()),
         formatted, loss], ["conv_id", "part", "n_turns", "text", "loss"])


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format whole conversations; the last of a batch waits for the next batch unless it is long."""
    held, last, part = None, None, 0

    def formatted(table: pa.Table, keys: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        nonlocal last, part
        parts = np.zeros(len(first), np.int32)
        parts[0] = part + 1 if last is not None and (keys[0] == last).all() else 0
        last, part = keys[first[-1]], int(parts[-1])
        return _format(table, parts, first)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not len(table):
            continue
        ids = table["conv_id"]
        keys = np.stack([pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy()], axis=1)
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        cut = len(table) if table.slice(first[-1]).nbytes > PART_BYTES else int(first[-1])
        held = table.slice(cut) if cut < len(table) else None
        if cut:
            yield formatted(table.slice(0, cut), keys, first[first < cut])
    if held is not None:
        ids = held["conv_id"]
        keys = np.stack([pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy()], axis=1)
        yield formatted(held, keys, np.array([0]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of every conversation of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by turn, then role and text, nulls first; null texts and roles are empty and
    repeated rows are turns of their own. ``loss`` marks, in characters of ``text``, the escaped
    contents of assistant turns. A conversation of more than about 32 MB goes on in further rows
    (``part`` 1, 2, ...) that directly follow each other, so no task holds all of it.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_conversations, FORMATTED)


def turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted text, unescaped."""
    found = re.findall(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n", text)
    back = {"\\n": "\n", "\\\\": "\\"}
    return [(re.sub(r"\\[n\\]", lambda m: back[m[0]], unescape(role)), unescape(said)) for role, said in found]


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, now = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] == 0:
                if now:
                    done.append(now)
                now = {"conv_id": row["conv_id"], "n_turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(), "loss_chars": 0, "chars": 0}
            for role, said in turns(row["text"]):
                now["n_turns"] += 1
                now["all"].update(f"{role}\n{said}\n".encode())
            for span in row["loss"]:
                said = unescape(row["text"][span["start"]: span["start"] + span["length"]])
                now["loss"].update(said.encode())
                now["loss_chars"] += len(said)
            now["chars"] += len(row["text"])
        yield _digest_rows(done)
        done = []
    if now:
        yield _digest_rows([now])


def _digest_rows(rows: list[dict]) -> pa.RecordBatch:
    column = lambda get, kind: pa.array([get(r) for r in rows], kind)
    return pa.RecordBatch.from_arrays([
        column(lambda r: r["conv_id"], pa.int64()), column(lambda r: r["n_turns"], pa.int64()),
        column(lambda r: r["all"].hexdigest(), pa.string()), column(lambda r: r["loss_chars"], pa.int64()),
        column(lambda r: r["loss"].hexdigest(), pa.string()), column(lambda r: r["chars"], pa.int64())],
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted text gets back, as digests, one row per conversation.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256`` all
    text under the loss mask. Takes the result of :func:`format_conversations` as it is, because the
    parts of a long conversation must follow each other.
    """
    return formatted.mapInArrow(_digest, _DIGESTS)
