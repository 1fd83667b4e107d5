"""SentencePiece encoding and decoding with a given model file.

Text is cut into words that no piece reaches across. The most frequent words are segmented as a
relational lattice: every substring up to the longest piece's length is joined to the piece table,
the edges found are grouped by word, and a higher-order aggregate folds them into the segmentation.
For a unigram model the fold is Viterbi's best path; a byte-pair model defines its segmentation by
the order of merges instead, so there the fold merges edges in that order. Documents then look
their words up. A rare word is segmented where it occurs, by the same rules.
"""

from __future__ import annotations

import heapq
import math
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import bounded_batches

SPACE = "▁"
#: A word is a line break, or spaces and what follows them.
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Words whose segmentation every task holds; and the longest that the merge fold's bits can hold.
FREQUENT_WORDS, LONGEST_FOLDED = 100_000, 60
#: Other words that a task remembers, and rows that it encodes or decodes at a time. A worker keeps the memory that these once took.
REMEMBERED_WORDS, ROWS = 20_000, 100
#: Up to this length, merging in a plain list is faster than in a heap.
SHORT_WORD = 60
UNIGRAM, BYTE_PAIR = 1, 2
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
ENCODED, DECODED = "ids array<int>", "decoded string"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at: at + size]
        at += size


@dataclass
class Model:
    """Pieces of a model file: piece -> (id, score), the ids of single bytes, and what each id decodes to."""

    kind: int
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    unknown: int
    decoded: list[bytes]

    @classmethod
    def read(cls, data: bytes) -> Model:
        """Read a model file's bytes. Text normalisation other than none isn't supported."""
        pieces, byte_ids, decoded, unknown, kind = {}, [-1] * 256, [], 0, UNIGRAM
        for number, value in _fields(data):
            if number == 1:
                told = dict(_fields(value))
                piece, what = told[1].decode(), told.get(3, _NORMAL)
                if what in (_NORMAL, _USER_DEFINED):
                    pieces[piece] = len(decoded), struct.unpack("<f", told.get(2, bytes(4)))[0]
                    decoded.append(piece.replace(SPACE, " ").encode())
                elif what == _BYTE:
                    byte_ids[int(piece[3:5], 16)] = len(decoded)
                    decoded.append(bytes([int(piece[3:5], 16)]))
                else:
                    unknown = len(decoded) if what == _UNKNOWN else unknown
                    decoded.append(" ⁇ ".encode() if what == _UNKNOWN else b"")
            elif number == 2:
                kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                if rules.get(2) or rules.get(4, 1) or not rules.get(3, 1):
                    raise ValueError("the model normalises text, which isn't supported")
        if any(WORD.fullmatch(piece) is None for piece in pieces):
            raise ValueError("the model has pieces that reach across words")
        return cls(kind, pieces, byte_ids, unknown, decoded)

    def spelled(self, text: str) -> list[int]:
        """Ids of a text without a piece: its bytes, or the unknown id if the model has no bytes."""
        return [self.byte_ids[b] for b in text.encode()] if self.byte_ids[0] >= 0 else [self.unknown]

    def segment(self, word: str) -> list[int]:
        """Ids of one word; takes time in proportion to its length, up to a logarithm."""
        if self.kind == BYTE_PAIR:
            return self._merged_in_place(word) if len(word) <= SHORT_WORD else self._merged(word)
        return self._best_path(word)

    def _merged_in_place(self, word: str) -> list[int]:
        """As ``_merged``, in time that grows with the square of the length."""
        parts, found, missing = list(word), self.pieces.get, (0, -math.inf)
        scores = [found(a + b, missing)[1] for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -math.inf:
            k = scores.index(best)
            parts[k] += parts.pop(k + 1)
            del scores[k]
            if k:
                scores[k - 1] = found(parts[k - 1] + parts[k], missing)[1]
            if k < len(scores):
                scores[k] = found(parts[k] + parts[k + 1], missing)[1]
        ids = []
        for part in parts:
            if part in self.pieces:
                ids.append(self.pieces[part][0])
            else:
                ids += self.spelled(part)
        return ids

    def _merged(self, word: str) -> list[int]:
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))
        open_pairs: list[tuple[float, int, int]] = []

        def offer(first: int) -> None:
            if first >= 0 and after[first] < len(word):
                end = after[after[first]]
                if found := self.pieces.get(word[first:end]):
                    heapq.heappush(open_pairs, (-found[1], first, end))

        for k in range(len(word)):
            offer(k)
        alive = [True] * len(word)
        while open_pairs:
            _, first, end = heapq.heappop(open_pairs)
            if alive[first] and after[first] < end and after[after[first]] == end:
                alive[after[first]] = False
                after[first] = end
                before[end] = first
                offer(before[first])
                offer(first)
        ids, at = [], 0
        while at < len(word):
            part = word[at: after[at]]
            ids += [self.pieces[part][0]] if part in self.pieces else self.spelled(part)
            at = after[at]
        return ids

    def _best_path(self, word: str) -> list[int]:
        longest = max(map(len, self.pieces), default=1)
        missing = min((s for _, s in self.pieces.values()), default=0.0) - 10
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            choices = [(best[k][0] + self.pieces[word[k:end]][1], k) for k in range(max(0, end - longest), end) if word[k:end] in self.pieces]
            if word[end - 1] not in self.pieces:
                choices.append((best[end - 1][0] + missing, end - 1))
            best.append(max(choices, key=lambda c: c[0]))
        ids, end = [], len(word)
        while end:
            part = word[best[end][1]: end]
            ids = ([self.pieces[part][0]] if part in self.pieces else self.spelled(part)) + ids
            end = best[end][1]
        return ids


def _folded_merges(edges: Column, size: Column) -> Column:
    """Segment by merges: the best edge over exactly two present parts joins them, until none is left.

    ``edges`` is ordered by merge. The state has a bit for every boundary between two parts.
    """
    one = F.lit(1).cast("long")
    joins = lambda state: lambda e: (state.bitwiseAND(e.ends) == e.ends) & (F.bit_count(state.bitwiseAND(e.inside)) == 1)
    merged = F.aggregate(F.sequence(one, size.cast("long")), F.call_function("shiftleft", one, size + 1) - 1,
                         lambda state, _: state.bitwiseAND(F.bitwise_not(F.coalesce(F.get(F.filter(edges, joins(state)), F.lit(0)).inside, F.lit(0).cast("long")))))
    return F.filter(edges, lambda e: (merged.bitwiseAND(e.ends) == e.ends) & (merged.bitwiseAND(e.inside) == 0))


def _viterbi(edges: Column, size: Column) -> Column:
    """The edges of the path with the highest sum of scores."""
    kind = "array<struct<total:double,late:int,path:array<struct<first:int,n:int,id:int>>>>"

    def reach(state: Column, end: Column) -> Column:
        into = F.filter(edges, lambda e: e.first + e.n == end)
        paths = F.transform(into, lambda e: F.struct(
            (F.get(state, e.first).total + e.score).alias("total"), (-e.first).alias("late"),  # of equal paths, the longest last piece
            F.concat(F.get(state, e.first).path, F.array(F.struct(e.first.alias("first"), e.n.alias("n"), e.id.alias("id")))).alias("path")))
        return F.concat(state, F.array(F.array_max(F.filter(paths, lambda p: p.total.isNotNull()))))

    start = F.array(F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("late"), F.array().alias("path"))).cast(kind)
    return F.get(F.aggregate(F.sequence(F.lit(1), size), start, reach), size).path


def segment_words(words: DataFrame, model: Model) -> DataFrame:
    """(word, ids) for the distinct words of column ``word`` that consist of pieces.

    Words that need single bytes and words of more than 60 characters are left out.
    """
    spark = words.sparkSession
    table = F.broadcast(spark.createDataFrame([(p, i, s) for p, (i, s) in model.pieces.items()], "piece string, id int, score double"))
    longest = max(map(len, model.pieces), default=1)
    words = words.select("word", F.length("word").alias("size")).where(F.col("size").between(1, LONGEST_FOLDED))
    starts = words.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
    parts = starts.withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.col("size") - F.col("first")))))
    found = parts.withColumn("piece", F.substring("word", F.col("first") + 1, F.col("n"))).join(table, "piece")
    bit = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), n)
    end = F.col("first") + F.col("n")
    edge = F.struct((-F.col("score")).alias("rank"), "first", "n", "id", "score", (bit(F.col("first")) + bit(end)).alias("ends"),
                    (bit(end) - bit(F.col("first") + 1)).alias("inside"))
    # Exploding one-element arrays keeps the optimizer from repeating the sort and the fold at each use.
    once = lambda column: F.explode(F.array(column))
    lattice = found.groupBy("word", "size").agg(F.collect_list(edge).alias("edges")).select(
        "word", "size", once(F.array_sort("edges")).alias("edges"))
    fold = _folded_merges if model.kind == BYTE_PAIR else _viterbi
    path = lattice.select("word", "size", once(fold(F.col("edges"), F.col("size"))).alias("path"))
    covered = F.aggregate("path", F.lit(0), lambda n, e: n + e.n) == F.col("size")
    ordered = F.array_sort(F.transform("path", lambda e: F.struct(e.first.alias("first"), e.id.alias("id"))))
    return path.where(covered).select("word", F.transform(ordered, lambda e: e.id).alias("ids"))


def _marked(texts: pa.Array) -> list[str | None]:
    """Spaces as the marks that pieces use, one more in front."""
    return [None if text is None else SPACE + text.replace(" ", SPACE) for text in texts.to_pylist()]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter[str] = Counter()
        for text in _marked(batch.column("text")):
            words.update(WORD.findall(text or ""))
        yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])


class _Words(dict):
    """Word -> ids as bytes; segments a word that it lacks, and keeps a bounded number of those."""

    def __init__(self, model: Model, known: dict[str, bytes]):
        super().__init__(known)
        self.model, self.room = model, REMEMBERED_WORDS

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.model.segment(word), np.int32).tobytes()
        if self.room and len(word) <= LONGEST_FOLDED:
            self.room -= 1
            self[word] = ids
        return ids


def _encode(model: Model, known: dict[str, bytes]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = _Words(model, known).__getitem__
        for batch in batches:
            texts = batch.column("text")
            for start in range(0, len(texts), ROWS):
                some = texts.slice(start, ROWS)
                ids = [b"" if not raw else b"".join(map(look_up, WORD.findall(text)))
                       for raw, text in zip(some.to_pylist(), _marked(some), strict=True)]
                at = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=some.is_null())
                yield pa.RecordBatch.from_arrays([*batch.slice(start, ROWS).columns, lists], [*batch.schema.names, "ids"])
    return run


def encode(documents: DataFrame, model: Model, decoded: bool = False) -> DataFrame:
    """Add the piece ids of column ``text`` as ``ids``; null for a null text, none for an empty one.

    Other columns stay, but for an existing ``ids``. With a byte-pair model the ids equal those of the SentencePiece library.
    With ``decoded``, the ids are decoded too, as ``decode`` does, but by the same Python workers: half as many hold memory.
    """
    bounded_batches(documents.sparkSession)
    documents = documents.drop("ids", "decoded") if decoded else documents.drop("ids")
    counted = documents.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.length("word") <= LONGEST_FOLDED).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    # A word is a few bytes but much work, so the number of tasks doesn't go by the data's size.
    tasks = 8 * documents.sparkSession.sparkContext.defaultParallelism
    table = segment_words(frequent.select("word").repartition(tasks, "word"), model).toArrow()
    known = {word: np.array(ids, np.int32).tobytes() for word, ids in zip(table["word"].to_pylist(), table["ids"].to_pylist(), strict=True)}
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), ENCODED])
    to_ids, to_text = _encode(model, known), _decode(model)
    if decoded:
        return documents.mapInArrow(lambda batches: to_text(to_ids(batches)), f"{schema}, {DECODED}")
    return documents.mapInArrow(to_ids, schema)


def _decode(model: Model) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = model.decoded.__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                lists = rows.column("ids")
                ids, texts = lists.flatten().to_numpy(), []
                at = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]
                for k, missing in enumerate(lists.is_null().to_pylist()):
                    text = b"".join(map(piece, ids[at[k]: at[k + 1]].tolist())).decode("utf-8", "replace")
                    texts.append(None if missing else text[1:])  # without the space in front
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])
    return run


def decode(encoded: DataFrame, model: Model) -> DataFrame:
    """Add the text of column ``ids`` as ``decoded``, exactly as it was encoded (a mark reads as a space)."""
    encoded = encoded.drop("decoded")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), DECODED])
    return encoded.mapInArrow(_decode(model), schema)


def read_model(path: str) -> Model:
    with open(path, "rb") as file:
        return Model.read(file.read())


def encode_and_check(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, ids, n_pieces, and whether decoding gives back the text."""
    told = encode(documents.select("doc_id", "text"), model, decoded=True)
    same = F.col("decoded").eqNullSafe(F.replace("text", F.lit(SPACE), F.lit(" ")))
    return told.select("doc_id", "ids", F.size(F.coalesce("ids", F.array().cast("array<int>"))).alias("n_pieces"), same.alias("exact"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of all documents, by the model in the folder that TOKENIZER_DIR names."""
    import os

    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_and_check(spark.read.parquet(f"{root}/documents.parquet"), model)
