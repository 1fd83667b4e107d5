"""Repair of conversation structure by the cheapest edits, decided by integer minima.

A sound conversation is empty or has an optional system turn and then user and assistant turns in
turn. Every turn is kept, given the other role or deleted at a price. The states between two turns
(nothing kept yet, system, user, assistant) and the edits between them form a directed acyclic graph
whose weights are plain integers: the high digits hold the cost and the low digits, one of a fixed
width for each place, the letters of the edits made so far, with zeros behind them. The smallest
integer is then the cheapest repair and, of equally cheap ones, the one whose letters come first.

Inserting an empty turn is never part of the cheapest repair: it costs more than deleting two turns,
and deleting the turn beside it (and a system turn that then stands alone) is as good. So every turn
has exactly one letter, and letters of one place can be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prices of the edits; an unfinished turn that stays costs its own price on top.
RENAME, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"
#: Digit of each edit's letter: their order is that of the letters, and zero stands behind the last one.
DIGITS = {"D": 1, "K": 2, "R": 3}
LETTERS = {str(digit): letter for letter, digit in DIGITS.items()}
#: States after a turn, and the role initials that may follow: nothing kept, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

EDITED = ("conv_id long, place long, turn long, role string, text string, fault string, breaks_order boolean, "
          "edit string, new_role string")
_SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")
_BATCH_BYTES = 8 << 20


class _Repair:
    """The open part of one conversation: turns whose edit isn't settled yet, and the best way to each state."""

    def __init__(self, width: int = 64):
        self.width, self.at, self.place = width, 0, 0
        self.ways = {NONE: 0}
        self.open: list[dict] = []
        self.seen: set[bytes] = set()
        self.before = None
        self.kept = NONE  # state after the last settled turn

    def add(self, row: dict) -> None:
        role, text = row["role"], row["text"]
        told = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        shown = text.rstrip(SPACE)
        row["fault"] = "blank" if not shown else "duplicate" if told in self.seen else "truncated" if shown[-1] not in ".!?" else None
        self.seen.add(told)
        row["breaks_order"] = self.before is not None and self.before + role[:1] not in LEGAL
        self.before = role[:1]
        row["place"] = self.place
        self.place += 1
        self.open.append(row)
        if self.at == self.width:
            self.ways = {state: way << 3 * self.width for state, way in self.ways.items()}
            self.width *= 2
        top, low = 3 * self.width, 3 * (self.width - 1 - self.at)
        self.at += 1
        ways: dict[int, int] = {}

        def reach(state: int, weight: int) -> None:
            if state not in ways or weight < ways[state]:
                ways[state] = weight

        stays = UNFINISHED if row["fault"] == "truncated" else 0
        for state, way in self.ways.items():
            reach(state, way + (DELETE << top) + (DIGITS["D"] << low))
            if row["fault"] in ("blank", "duplicate"):
                continue
            for initial, after in NEXT[state].items():
                if role[:1] == initial:
                    reach(after, way + (stays << top) + (DIGITS["K"] << low))
                if after in NAMES:
                    reach(after, way + (stays + RENAME << top) + (DIGITS["R"] << low))
        if ASSISTANT in ways:  # whatever may follow another state may follow this one, one turn deleted at most
            most = (ways[ASSISTANT] >> top) + DELETE
            ways = {state: way for state, way in ways.items() if way >> top <= most}
        self.ways = ways

    def _edited(self, letters: str) -> list[dict]:
        """The first open turns with their edits."""
        done, self.open = self.open[: len(letters)], self.open[len(letters):]
        for row, digit in zip(done, letters, strict=True):
            row["edit"], row["new_role"] = LETTERS[digit], None
            if row["edit"] == "K":
                self.kept = NEXT[self.kept][row["role"][:1]]
                row["new_role"] = row["role"]
            elif row["edit"] == "R":
                self.kept = USER if self.kept != USER else ASSISTANT
                row["new_role"] = NAMES[self.kept]
        return done

    def _letters(self, way: int) -> str:
        return f"{way & (1 << 3 * self.width) - 1:0{self.width}o}"[: self.at]

    def settled(self) -> list[dict]:
        """Turns on whose edits all remaining ways agree; they take no more memory."""
        told = [self._letters(way) for way in self.ways.values()]
        same = next((i for i, digits in enumerate(zip(*told, strict=True)) if len(set(digits)) > 1), self.at)
        top = 3 * self.width
        self.ways = {state: (way >> top << top) + ((way << 3 * same) & (1 << top) - 1) for state, way in self.ways.items()}
        self.at -= same
        return self._edited(told[0][:same])

    def end(self) -> list[dict]:
        return self._edited(self._letters(min(way for state, way in self.ways.items() if state in (NONE, ASSISTANT))))


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("fault", pa.string()), ("breaks_order", pa.bool_()), ("edit", pa.string()), ("new_role", pa.string())])
    now, conv, done, size = None, None, [], 0
    for batch in batches:
        for k in range(0, len(batch), 1000):
            for row in batch.slice(k, 1000).to_pylist():
                if now is None or row["conv_id"] != conv:
                    done += now.end() if now else []
                    now, conv = _Repair(), row["conv_id"]
                now.add(row)
                size += len(row["text"])
                if now.at >= 256 and now.at % 256 == 0:
                    done += now.settled()
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done, size = [], 0
    done += now.end() if now else []
    yield pa.RecordBatch.from_pylist(done, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns(conv_id, turn, role, text)`` with its fault and the edit that repairs its conversation.

    Turns are ordered by turn, then role and text, nulls first; null roles and texts are empty, a null
    conv_id is a conversation of its own, other columns are ignored, and an empty table gives an empty result.
    ``fault`` is the first that holds: blank (only white space), duplicate (role and text seen earlier in
    the conversation) or truncated (the last character that shows is none of ``.!?``). ``breaks_order``
    marks a turn whose role may not follow the one before it. ``edit`` is K (kept), R (given the role
    ``new_role``) or D (deleted; ``new_role`` is null). Blank and repeated turns are always deleted.

    A conversation is read turn by turn. In memory are the turns whose edit is still open, seldom more
    than a few, and 16 bytes for each different turn seen. Rows of a conversation follow each other in the result.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_edits, EDITED)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def rows(done: list[dict]) -> pa.RecordBatch:
        for d in done:
            d["gaps"] = d["last"] - d["first"] + 1 - d["turns"] if d["turns"] else 0
            d["audit"], d["repaired_sha256"] = "".join(d["edits"]), d["sha"].hexdigest()
        return pa.RecordBatch.from_arrays([pa.array([d[n] for d in done], k) for n, k in zip(names, kinds, strict=True)], names)

    done, now = [], None
    for batch in batches:
        for k in range(0, len(batch), 1000):
            for row in batch.slice(k, 1000).to_pylist():
                if row["place"] == 0:
                    done += [now] if now else []
                    now = dict.fromkeys(names, 0) | {"conv_id": row["conv_id"], "first": None, "last": None, "turns": 0, "edits": [],
                                                     "kept": 0, "sha": hashlib.sha256()}
                if row["turn"] is not None and row["turn"] != now["last"]:
                    now["first"] = row["turn"] if now["first"] is None else now["first"]
                    now["last"] = row["turn"]
                    now["turns"] += 1
                if row["fault"]:
                    now[row["fault"]] += 1
                now["illegal"] += row["breaks_order"]
                now["edits"].append(row["edit"])
                now["cost"] += {"K": 0, "R": RENAME, "D": DELETE}[row["edit"]]
                if row["edit"] != "D":
                    now["cost"] += UNFINISHED if row["fault"] == "truncated" else 0
                    now["sha"].update(("\n" if now["kept"] else "").encode() + f"{row['new_role']}:{row['text']}".encode())
                    now["kept"] += 1
        yield rows(done)
        done = []
    if now:
        yield rows([now])


def summaries(edited: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits, a digest of what is left.

    ``gaps`` counts numbers missing between the first and the last turn. ``repaired_sha256`` covers
    ``role:text`` of the repaired turns, joined by line breaks. Takes the result of
    :func:`repair_conversations` as it is, because the turns of a conversation must follow each other.
    """
    return edited.mapInArrow(_summaries, _SUMMARY)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`summaries` of all ``conversations(conv_id)``; those without turns have zeros and an empty audit."""
    known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    found = summaries(repair_conversations(turns))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    joined = known.alias("k").join(found.alias("f"), F.col("k.conv_id").eqNullSafe(F.col("f.conv_id")), "left").drop(F.col("f.conv_id"))
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
