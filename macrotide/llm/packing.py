"""Training sequences filled with related documents that a BM25 index retrieves.

Documents are cut into token ids once and ordered by their rarest token that other documents hold too,
so that related ones lie together. Runs of bounded size are the shards: each has an inverted index of
its own, weighted by the token counts of all documents. A window starts with a seed document; its unused
neighbours follow, best first, until the window is full. The last one is cut there, and its rest is the
seed of the next window. What is left at a shard's end goes into short sequences whose lengths are
powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import bounded_batches, written

#: Tokens of one sequence.
WINDOW = 4096
#: Token ids below this bound fit the two bytes in which they are shuffled.
VOCABULARY = 1 << 16
#: Tokens of one shard of the index.
SHARD_TOKENS = 2_000_000
#: Strongest terms of a seed by which its neighbours are found.
QUERY_TERMS = 24
#: The usual BM25 constants: saturation of repeated terms and weight of the document's length.
K1, B = 1.2, 0.75
#: Words whose ids a task remembers, and bytes of text that it turns into words at once.
KNOWN_WORDS, SLICE_BYTES = 150_000, 2 << 20
#: Words of these characters are lower-cased and split here, because the tokenizer is slow on single words: visible ASCII
#: and the Latin letters up to U+017F, but for the one whose lower case is two characters.
COMMON = re.compile("[!-~\u00c0-\u012f\u0131-\u017f]+")
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+|[0-9]|[^a-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]+")
#: Common words that are one piece. Lower-casing them doesn't depend on the letters around.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
#: Byte-level vocabularies write visible Latin-1 characters as themselves and all other bytes from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_LEVEL = {b: 256 + i for i, b in enumerate(_HIDDEN)}
#: Punctuation that is always split from the word before it; fewer different words are left without it.
ENDS_WORD = r"([\pL\pN])([,.;:!?]+)(\s|$)"

_TOKENS = "doc_id long, n_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``most`` bytes of ``column``, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right"))
        end = max(end, start + 1)
        yield batch.slice(start, end - start)
        start = end


class WordIds:
    """Token ids of texts, a word at a time: no token reaches across white space, so words can be remembered."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.lately: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _pieces(self, word: str) -> bytes:
        """Ids of a word of common characters, split as the tokenizer splits it; its parts are remembered too."""
        ids = []
        for piece in SPLIT.findall(word.lower()):
            known = self.lately.get(piece)
            if known is None:
                told = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_LEVEL))
                known = self.lately[piece] = array("H", [t.id for t in told]).tobytes()
            ids.append(known)
        return b"".join(ids)

    def _whole(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters, which are lower-cased and spelled in bytes all at once."""
        spelled = "\n".join(words).lower().encode().decode("latin-1")
        for byte in range(128, 256):
            if byte in BYTE_LEVEL:
                spelled = spelled.replace(chr(byte), chr(BYTE_LEVEL[byte]))
        tokenize = self.tokenizer.model.tokenize
        return (array("H", [t.id for t in tokenize(word)]).tobytes() for word in spelled.split("\n"))

    def _of_words(self, words: list[str]) -> list[bytes]:
        if len(self.lately) > KNOWN_WORDS:  # words that keep coming move on, others are forgotten
            self.lately, self.before = {}, self.lately
        known, before, whole, odd = self.lately, self.before, [], []
        for word in words:
            if word not in known:
                if word in before:
                    known[word] = before[word]
                elif LETTERS.fullmatch(word):
                    whole.append(word)
                elif COMMON.fullmatch(word) and "<|" not in word:
                    known[word] = self._pieces(word)
                else:
                    odd.append(word)
        if whole:
            known.update(zip(whole, self._whole(whole), strict=True))
        for k in range(0, len(odd), 1000):
            some = odd[k: k + 1000]
            for word, told in zip(some, self.tokenizer.encode_batch(some, add_special_tokens=False), strict=True):
                known[word] = array("H", told.ids).tobytes()
        return [known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and where each text's ids start and the last ones end."""
        texts = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), ENDS_WORD, r"\1 \2\3")
        words = pc.ascii_split_whitespace(texts)
        counts = pc.list_value_length(words).to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.uint16), np.zeros(len(texts) + 1, np.int64)
        of = self._of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, of), np.int64, len(of)) // 2
        first = np.cumsum(lengths) - lengths
        which = coded.indices.to_numpy()
        n = lengths[which]
        ends = np.r_[0, np.cumsum(n)]
        ids = np.frombuffer(b"".join(of), np.uint16)[np.arange(ends[-1]) + np.repeat(first[which] - ends[:-1], n)]
        return ids, ends[np.r_[0, np.cumsum(counts)]]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One for each Python worker, which keeps its words from task to task."""
    return WordIds(tokenizer_json)


def _tokenise(tokenizer_json: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_json)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = words.encode(part["text"])
                rows = np.arange(len(part))
                ids = np.insert(ids, at[1:], end_id)
                ends = (at[1:] + rows + 1) * 2
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(np.r_[0, ends]) // 2), column.cast(pa.binary())], ["doc_id", "n_tokens", "ids"])

    return run


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a binary column and where each row starts and the last one ends."""
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[at[0]: at[-1]].view(np.uint16), (at - at[0]) // 2


def _holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each token occurs."""
    counts = np.zeros(VOCABULARY, np.int64)
    for batch in batches:
        for k in range(0, len(batch), 64):
            ids, at = _ids(batch["ids"].slice(k, 64))
            held = np.zeros((len(at) - 1, VOCABULARY), bool)
            held[np.repeat(np.arange(len(at) - 1), np.diff(at)), ids] = True
            counts += held.sum(axis=0)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["token", "n"])


def _rarest(holders: np.ndarray):
    """Add each document's rarest token that another document holds too."""
    rank = np.where(holders > 1, holders, np.iinfo(np.int64).max >> 17) * VOCABULARY + np.arange(VOCABULARY)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                ids, at = _ids(part["ids"])
                rarest = np.minimum.reduceat(rank[ids], at[:-1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rarest)], [*part.schema.names, "rarest"])

    return run


class Shard:
    """An inverted index over the documents of one shard, and which of them are still unused."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in documents], np.int64)
        doc = np.repeat(np.arange(len(documents)), lengths)
        pairs, n = np.unique(np.concatenate(documents).astype(np.int64) * len(documents) + doc, return_counts=True)
        self.terms, self.docs = pairs // len(documents), pairs % len(documents)
        self.weights = idf[self.terms] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[self.docs] / mean_length))
        self.starts = np.searchsorted(self.terms, np.arange(VOCABULARY + 1))
        order = np.lexsort((-self.weights, self.docs))
        ends = np.searchsorted(self.docs[order], np.arange(len(documents) + 1))
        #: The strongest terms of every document, by which it finds others.
        self.queries = [self.terms[order[a: min(b, a + QUERY_TERMS)]] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused documents that share a strong term with the seed, the best first."""
        spans = [(self.starts[t], self.starts[t + 1]) for t in self.queries[seed]]
        docs = np.concatenate([self.docs[a:b] for a, b in spans])
        scores = np.bincount(docs, np.concatenate([self.weights[a:b] for a, b in spans]), len(self.unused)) * self.unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(documents: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of one shard as lists of (document, first token, tokens); all are full or have a power of two tokens."""
    shard = Shard(documents, idf, mean_length)
    row, rest, first = [], window, 0

    def take(doc: int, start: int) -> int:
        """Put a document's tokens into the row as far as they fit; return how far it got."""
        nonlocal rest
        n = min(len(documents[doc]) - start, rest)
        row.append((doc, start, n))
        rest -= n
        return start + n

    seed, start = None, 0
    while True:
        if seed is None:
            while first < len(documents) and not shard.unused[first]:
                first += 1
            if first == len(documents):
                break
            seed, start = first, 0
            shard.unused[seed] = False
        start = take(seed, start)
        found = iter(shard.neighbours(seed)) if rest else iter(())
        cut = (seed, start) if start < len(documents[seed]) else None
        while rest:
            doc = next(found, None)
            if doc is None:
                break
            shard.unused[doc] = False
            start = take(doc, 0)
            cut = (doc, start) if start < len(documents[doc]) else None
        if not rest:
            yield row
            row, rest = [], window
        seed, start = cut or (None, 0)
    while row:  # the unfinished window, in powers of two
        size, short = 1 << (window - rest).bit_length() - 1, []
        while size:
            doc, start, n = row.pop(0)
            short.append((doc, start, min(n, size)))
            if n > size:
                row.insert(0, (doc, start + size, n - size))
            size -= min(n, size)
        rest += sum(n for _, _, n in short)
        yield short


def _pack(holders: np.ndarray, n_docs: int, mean_length: float, window: int):
    idf = np.log1p((n_docs - holders + 0.5) / (holders + 0.5))

    def packed(held: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        docs, rows, number = [ids for _, ids in held], [], first
        for number, sequence in enumerate(fill_windows(docs, idf, mean_length, window), first + 1):
            offset = 0
            for doc, start, n in sequence:
                rows.append((held[doc][0], start, n, len(docs[doc]), number - 1, offset, docs[doc][start: start + n].astype("<u4").tobytes()))
                offset += n
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary() if i == 6 else pa.int64()) for i in range(7)], names), number

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for part in slices(batch, "ids"):
                ids, at = _ids(part["ids"])
                for doc, a, b in zip(part["doc_id"].to_pylist(), at[:-1], at[1:], strict=True):
                    held.append((doc, ids[a:b]))
                    size += b - a
                    if size >= SHARD_TOKENS:
                        out, number = packed(held, number)
                        held, size = [], 0
                        yield out
        if held:
            yield packed(held, number)[0]

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 2) -> DataFrame:
    """Pack all ``documents(doc_id, text)`` into sequences of at most ``window`` tokens, one row for each piece.

    A document is its text's ids by the tokenizer file and then ``end_id``; a null or empty text has only
    that. ``start`` is the piece's place in its document and ``offset`` the one in its sequence, ``ids`` has
    the piece's ids as little-endian unsigned 32-bit numbers. Every id lies in exactly one piece. All
    sequences are full or have a power of two tokens. Repeated rows, rows without a doc_id and rows that
    share one are documents of their own; other columns are ignored; an empty table gives an empty result.

    The tokenizer file must be one that splits and lower-cases words as the installed lower-case byte-pair vocabulary
    does and has fewer than 65,536 ids. It is read once and sent to the tasks.
    """
    bounded_batches(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    tokens = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(_tokenise(tokenizer_json, end_id), _TOKENS), "document-tokens")
    n_docs, n_tokens = tokens.agg(F.count("*"), F.sum("n_tokens")).first()
    holders = np.zeros(VOCABULARY, np.int64)
    for row in tokens.select("ids").mapInArrow(_holders, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        holders[row["token"]] = row["n"]  # as many rows as the tokenizer has ids at most
    keyed = tokens.select("doc_id", "ids").mapInArrow(_rarest(holders), "doc_id long, ids binary, rarest long")
    tie = F.xxhash64("ids")
    return keyed.repartitionByRange("rarest", tie, "doc_id").sortWithinPartitions("rarest", tie, "doc_id").select("doc_id", "ids") \
        .mapInArrow(_pack(holders, n_docs, (n_tokens or 0) / max(n_docs, 1), window), _PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed, with a checksum for each piece instead of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
