"""Benchmark passages in training text, found through spaced seeds.

A seed is the hash of a few words under a fixed mask that ignores some positions. The masks are
chosen so that a run of 13 or more aligned words, 80 % of them the same, always shares a seed. Seeds of
the documents meet those of the benchmark in a join; each meeting fixes an alignment, along which
the words are then compared. Case, punctuation and white space don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import bounded_batches, written
from macrotide.llm.words import PUNCTUATION, mix, word_hashes

MASKS = ("11101011", "10001111", "111011001")
#: Words of an overlap at least, and how many in a hundred of them must be the same.
LEAST_WORDS, SAME_PERCENT = 13, 80
#: Items with fewer words than this are too common to tell; below LEAST_WORDS they must occur word for word.
SHORTEST_ITEM = 5
#: Size of the table that discards words without a seed in the benchmark; it doesn't grow with either side.
FILTER_SLOTS = 1 << 22

_ITEM = "item_id long, words array<long>, seeds array<struct<seed:long,at:int>>"
_RUN = "doc_id long, start long, words array<long>, hits array<struct<seed:long,at:int>>"
_MATCH = "doc_id long, item_id long, doc_word long, item_word long, n_words long, same_words long"


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed at every position where the mask fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    found = np.full(n, int(mask, 2) + (len(mask) << 32), np.uint64)
    for k in (k for k, used in enumerate(mask) if used == "1"):
        found *= np.uint64(0xD6E8FEB86659FD93)
        found += words[k: k + n]
        found ^= found >> np.uint64(32)
    return mix(found)


def _item_masks(n_words: int) -> tuple[str, ...]:
    if n_words >= LEAST_WORDS:
        return MASKS
    return ("1" * n_words,) if n_words >= SHORTEST_ITEM else ()


def _items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch.column("item_id").to_pylist(), []
        for start, hashes, at in word_hashes(batch.column("text"), PUNCTUATION):
            for i in range(len(at) - 1):
                words = hashes[at[i]: at[i + 1]]
                found = [{"seed": s, "at": k} for m in _item_masks(len(words)) for k, s in enumerate(seeds(words, m).view(np.int64).tolist())]
                rows.append({"item_id": ids[start + i], "words": words.view(np.int64).tolist(), "seeds": found})
        kind = pa.struct([("seed", pa.int64()), ("at", pa.int32())])
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("item_id", pa.int64()), ("words", pa.list_(pa.int64())), ("seeds", pa.list_(kind))]))


def _slots(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64(FILTER_SLOTS - 1)
    return (found & low).astype(np.int64), ((found >> np.uint64(32)) & low).astype(np.int64)


def _runs(filled: np.ndarray, masks: tuple[str, ...], longest: int) -> Callable:
    """Runs of document words around seeds that the benchmark may have, wide enough for any item."""
    kind = pa.struct([("seed", pa.int64()), ("at", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.list_(pa.int64())), ("hits", pa.list_(kind))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(filled).view(bool)
        for batch in batches:
            for start, hashes, at in word_hashes(batch.column("text"), PUNCTUATION):
                places, values = [], []
                for mask in masks:
                    found = seeds(hashes, mask)
                    one, two = _slots(found)
                    where = np.flatnonzero(table[one])
                    where = where[table[two[where]]]
                    end = at[np.searchsorted(at, where, "right")]
                    where = where[where + len(mask) <= end]  # a seed stays within its text
                    places.append(where)
                    values.append(found[where])
                place, value = np.concatenate(places), np.concatenate(values).view(np.int64)
                if not len(place):
                    continue
                order = np.argsort(place, kind="stable")
                place, value = place[order], value[order]
                text = np.searchsorted(at, place, "right") - 1
                cuts = np.flatnonzero((np.diff(place) > longest) | (np.diff(text) > 0)) + 1
                rows = []
                for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(place)], strict=True):
                    t = text[a]
                    low, high = max(at[t], place[a] - longest), min(at[t + 1], place[b - 1] + longest)
                    rows.append({"doc_id": batch.column("doc_id")[start + int(t)].as_py(), "start": int(low - at[t]),
                                 "words": hashes[low:high].view(np.int64).tolist(),
                                 "hits": [{"seed": s, "at": p} for s, p in zip(value[a:b].tolist(), (place[a:b] - low).tolist(), strict=True)]})
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def longest_overlap(same: np.ndarray) -> tuple[int, int]:
    """First and end of the longest span in which at least SAME_PERCENT of the positions are true."""
    score = np.r_[0, np.cumsum(np.where(same, 100 - SAME_PERCENT, -SAME_PERCENT))]
    lowest = np.minimum.accumulate(score)
    first = np.searchsorted(-lowest, -score)  # the first place from which the span's share is enough
    end = int(np.argmax(np.arange(len(score)) - first))
    return int(first[end]), end


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(x.split()[0], pa.int64()) for x in _MATCH.split(", ")])
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            words, item, shift = np.array(row["words"], np.int64), np.array(row["item"], np.int64), row["shift"]
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            same = item[low:high] == words[low + shift: high + shift]
            first, end = longest_overlap(same)
            least = min(LEAST_WORDS, len(item))
            if end - first >= least and (least == LEAST_WORDS or same.all()):
                rows.append({"doc_id": row["doc_id"], "item_id": row["item_id"], "doc_word": row["start"] + low + shift + first,
                             "item_word": low + first, "n_words": end - first, "same_words": int(same[first:end].sum())})
        yield pa.RecordBatch.from_pylist(rows, schema)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of ``documents(doc_id, text)`` with ``benchmark(item_id, text)``.

    An overlap is a run of at least 13 aligned words of which 80 % are the same. Returns the longest
    one for each document and item: doc_id, item_id, doc_word and item_word (where it starts, counted
    in words), n_words and same_words. Documents without an overlap, null and empty texts have no row;
    extra columns are ignored; repeated rows are told once.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    items = written(benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_items, _ITEM), "items")
    wanted = items.select("item_id", F.explode("seeds").alias("s")).select("item_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("item_at"))
    low = F.lit(FILTER_SLOTS - 1).cast("long")
    slots = wanted.select(F.explode(F.array(F.col("seed").bitwiseAND(low), F.shiftright("seed", 32).bitwiseAND(low))).alias("slot"))
    filled = np.zeros(FILTER_SLOTS, np.uint8)
    filled[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = 1
    sizes = items.select(F.size("words").alias("n")).where(f"n >= {SHORTEST_ITEM}")
    short = [r[0] for r in sizes.where(f"n < {LEAST_WORDS}").distinct().collect()]
    longest = sizes.agg(F.max("n")).first()[0] or 0
    masks = MASKS + tuple("1" * n for n in sorted(short))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    runs = written(texts.mapInArrow(_runs(np.packbits(filled), masks, longest), _RUN)
                   .withColumn("run", F.monotonically_increasing_id()), "runs")
    hits = runs.select("run", F.explode("hits").alias("h")).select("run", F.col("h.seed").alias("seed"), F.col("h.at").alias("at"))
    aligned = hits.join(wanted, "seed").select("run", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    both = aligned.join(runs.drop("hits"), "run").join(items.select("item_id", F.col("words").alias("item")), "item_id")
    found = both.select("doc_id", "item_id", "start", "words", "item", "shift").mapInArrow(_compare, _MATCH)
    best = F.max(F.struct("n_words", "same_words", "doc_word", "item_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.doc_word", "best.item_word", "best.n_words", "best.same_words")


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
