"""Document probabilities under a class-based bigram model (Brown clustering by exchange).

Every word belongs to a class; a text's probability is the product, over its words and its end, of
the class transition and of the word within its class. The classes are learned in two steps. First the
exchange algorithm moves the most frequent words and, for all other words, groups of equal endings
between classes until the training text becomes no more probable. Then Spark counts the classes
around each further word, and the word moves to the class that makes its neighbours most probable.
Words too rare to have a place among the known ones say little by their neighbours; they and words
not seen in training keep the class of their ending.

All counts cover all training documents. Only tables of fixed size reach the driver or a broadcast:
the unit bigrams, the class tables, and the counts and classes of the most frequent words. The counts
of rarer words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import written
from macrotide.llm.words import WHITE_SPACE, hash_words, mix, text_runs

#: Words that are exchanged one by one, groups of endings for the rest, and classes.
HEAD_WORDS, ENDINGS, CLASSES = 1000, 256, 48
#: Words whose counts and classes every task holds; the others' counts are joined.
KNOWN_WORDS = 200_000
#: How often the known words are moved to the best class by their neighbours.
MOVES = 2
#: Added to every class transition.
SMOOTHING = 0.5
#: Stands for the end of a text among the words.
END = np.uint64(0x6A09E667F3BCC908)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"): ord("Z") + 1] += np.uint64(32)
_BEFORE = np.where(WHITE_SPACE, np.uint64(0), _LOWER)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, tokens, endings, offsets per text); every text closes with END."""
    for start, data, at in text_runs(texts):
        hashes, offsets, last = hash_words(data, at)
        before = np.where(np.isin(last - 1, at), 0, _BEFORE[data[np.maximum(last - 2, 0)]])  # 0 if the word is one byte long
        ending = _LOWER[data[last - 1]] + (before << np.uint64(8))
        ending = (mix(ending) % np.uint64(ENDINGS)).astype(np.int64)
        yield start, np.insert(hashes, offsets[1:], END), np.insert(ending, offsets[1:], 0), offsets + np.arange(len(offsets))


def _summed(keys: list[np.ndarray], weights: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, None if weights is None else np.concatenate(weights), len(found)).astype(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, endings = [], []
        for _, found, ending, _ in tokens(batch.column("text")):
            words.append(found), endings.append(ending)
        if words:
            known, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(np.concatenate(endings)[first])],
                                             ["word", "n", "ending"])


def _lookup(table: np.ndarray, values: np.ndarray, words: np.ndarray, missing: np.ndarray | int) -> np.ndarray:
    """Values of ``words`` in an ascending ``table``."""
    if not len(table):
        return np.broadcast_to(missing, len(words)).copy()
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, values[at], missing)


def _count_pairs(head: np.ndarray) -> Callable:
    """Bigrams of units; unit 0 is END, then come the head words and the endings."""
    units = np.arange(1, len(head) + 1)
    total = 1 + len(head) + ENDINGS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for _, found, ending, _ in tokens(batch.column("text")):
                unit = _lookup(head, units, found, 1 + len(head) + ending)
                unit[found == END] = 0
                pair, n = np.unique(np.r_[0, unit[:-1]] * total + unit, return_counts=True)
                keys.append(pair), counts.append(n)
            if keys:
                pair, n = _summed(keys, counts)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])
    return run


def exchange(pairs: np.ndarray, classes: int, turns: int = 12) -> np.ndarray:
    """A class for every unit of a bigram count matrix, such that no single move raises the likelihood.

    Unit 0 (the end of a text) keeps class 0 for itself. In the first pass the most frequent units
    open the other classes and the rest join one by one; later passes only move units. Stops after
    ``turns`` passes at the latest.
    """
    n = len(pairs)
    gain = lambda x: x * np.log(np.maximum(x, 1))
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    order = order[order > 0]
    of = np.full(n, -1)
    of[0] = 0
    member = np.zeros((n, classes))
    member[0, 0] = 1
    after, before = pairs @ member, pairs.T @ member  # per unit: classes that follow it and precede it
    table = member.T @ after
    for _ in range(turns):
        moved = 0
        for rank, unit in enumerate(order):
            old, right, left, own = of[unit], after[unit].copy(), before[unit].copy(), pairs[unit, unit]
            if old >= 0:
                right[old] -= own
                left[old] -= own
                table[old] -= right
                table[:, old] -= left
                table[old, old] -= own
            rows, columns, now = table.sum(axis=1), table.sum(axis=0), gain(table)
            diagonal = np.diag(table)
            score = (gain(table + right) - now).sum(axis=1) + (gain(table + left[:, None]) - now).sum(axis=0)
            score += gain(diagonal + right + left + own) + gain(diagonal) - gain(diagonal + right) - gain(diagonal + left)
            score -= gain(rows + right.sum() + own) - gain(rows) + gain(columns + left.sum() + own) - gain(columns)
            score[0] = -np.inf
            new = int(np.argmax(score))
            if old < 0 and rank < classes - 1:
                new = 1 + rank
            elif old >= 0 and score[new] <= score[old] + 1e-6:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                of[unit] = new
                if old >= 0:
                    after[:, old] -= pairs[:, unit]
                    before[:, old] -= pairs[unit]
                after[:, new] += pairs[:, unit]
                before[:, new] += pairs[unit]
                moved += 1
        if not moved:
            break
    return of


def _count_neighbours(known: np.ndarray, classes: np.ndarray, by_ending: np.ndarray, fixed: np.ndarray | None) -> Callable:
    """Class bigrams (word -1) and, for each known word that isn't fixed, the classes after and before it.

    Context c stands for class c after the word, CLASSES + c for class c before it. Without ``fixed``
    only the bigrams are counted.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 * CLASSES
        counts = np.zeros(0 if fixed is None else len(known) * width, np.int32)
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, found, ending, _ in tokens(batch.column("text")):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                held = known[at] == found
                of = np.where(held, classes[at], by_ending[ending])
                of[found == END] = 0
                before = np.r_[0, of[:-1]]  # a text starts after an end
                table += np.bincount(before * CLASSES + of, minlength=len(table))
                if fixed is not None:
                    free = np.flatnonzero(held & ~fixed[at])  # never the last token, an end
                    key, n = np.unique(np.r_[at[free] * width + of[free + 1], at[free] * width + CLASSES + before[free]], return_counts=True)
                    counts[key] += n.astype(np.int32)
        kept = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), -1)), pa.array(kept), pa.array(table[kept])], ["word", "context", "n"])
        kept = np.flatnonzero(counts)
        for some in (kept[k: k + 50_000] for k in range(0, len(kept), 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(some // width), pa.array(some % width), pa.array(counts[some].astype(np.int64))], ["word", "context", "n"])
    return run


def best_classes(around: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The most probable class of each word, by the counts of classes after and before it (one row per word).

    ``table`` holds the smoothed class bigrams. Class 0 is for ends alone.
    """
    log, size = np.log(table), np.log(table.sum(axis=1))
    after, before = around[:, :len(table)], around[:, len(table):]
    score = after @ log.T + before @ log - (after.sum(axis=1) + before.sum(axis=1))[:, None] * size
    score[:, 0] = -np.inf
    return score.argmax(axis=1)


def _move(table: np.ndarray) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("around")
            around = np.zeros((batch.num_rows, 2 * CLASSES))
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            around[row, lists.flatten().field("context").to_numpy()] = lists.flatten().field("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(best_classes(around, table))], ["word", "class"])
    return run


def _class_table(counted: DataFrame) -> np.ndarray:
    rows = counted.where("word = -1").groupBy("context").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CLASSES * CLASSES)
    table[rows["context"].to_numpy(np.int64)] = rows["n"]
    return table.reshape(CLASSES, CLASSES)


def _frequent(vocabulary: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at the most; words of about the same count are in or out together."""
    step = F.greatest(F.lit(0), F.floor(F.log2("n")).cast("int") - 9)
    rounded = F.col("n") - F.col("n") % F.pow(F.lit(2), step).cast("long")  # to ten binary digits, so the table stays small
    sizes = vocabulary.groupBy(rounded.alias("n")).count().toPandas().sort_values("n", ascending=False)
    fitting = sizes["n"][sizes["count"].cumsum() <= most]
    return vocabulary.where(F.col("n") >= int(fitting.min())) if len(fitting) else vocabulary.limit(0)


@dataclass
class Model:
    """Class tables, and the counts and classes of frequent words; ``vocabulary`` holds all counts."""

    vocabulary: DataFrame
    total: int
    distinct: int
    known: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    by_ending: np.ndarray
    transition: np.ndarray
    within: np.ndarray


def fit(texts: DataFrame, moves: int = MOVES) -> Model:
    """Learn the model from column ``text``."""
    texts = texts.select("text")
    counted = texts.mapInArrow(_count_words, "word long, n long, ending long")
    vocabulary = written(counted.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "vocabulary")
    sums = vocabulary.agg(F.sum("n"), F.count("*")).first()
    frequent = _frequent(vocabulary, KNOWN_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
    column = lambda name: frequent[name].to_numpy(np.int64)
    known = column("word").view(np.uint64)  # holds END, unless there is no text
    head = np.sort(known[known != END][:HEAD_WORDS])
    order = np.argsort(known)
    known, counts, endings = known[order], column("n")[order], column("ending")[order]

    total = 1 + len(head) + ENDINGS
    found = texts.mapInArrow(_count_pairs(head), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(total * total)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"]
    units = exchange(pairs.reshape(total, total), CLASSES)
    units[1:][units[1:] < 0] = 1  # an ending that no training word has
    by_ending = units[1 + len(head):]
    classes = _lookup(head, units[1: 1 + len(head)], known, by_ending[endings])
    classes[known == END] = 0

    fixed = np.isin(known, head) | (known == END)
    around = F.collect_list(F.struct("context", "n")).alias("around")
    for _ in range(moves):
        counted = written(texts.mapInArrow(_count_neighbours(known, classes, by_ending, fixed), "word long, context long, n long"), "neighbours")
        by_word = counted.where("word >= 0").repartition("word").groupBy("word", "context").agg(F.sum("n").alias("n")).groupBy("word").agg(around)
        moved = by_word.mapInArrow(_move(_class_table(counted) + SMOOTHING), "word long, class long").toPandas()
        classes[moved["word"].to_numpy(np.int64)] = moved["class"]
    table = _class_table(texts.mapInArrow(_count_neighbours(known, classes, by_ending, None), "word long, context long, n long"))

    rest = np.zeros(ENDINGS)  # distinct words that have their ending's class
    rare = vocabulary.groupBy("ending").agg(F.count("*").alias("v")).toPandas()
    rest[rare["ending"].to_numpy(np.int64)] = rare["v"]
    rest -= np.bincount(endings, minlength=ENDINGS)
    distinct = np.bincount(classes, minlength=CLASSES) + np.bincount(by_ending, rest, CLASSES)
    room = table.sum(axis=0) + distinct + 1  # a word not seen in training has one place in each class
    table += SMOOTHING
    return Model(vocabulary, sums[0] or 0, sums[1], known, counts, classes, by_ending,
                 np.log10(table / table.sum(axis=1, keepdims=True)), np.log10(room))


_PARTS = ("doc_id long, held_out boolean, n_tokens long, n_known long, counted double, classed double, rare array<long>")


def _score(model: Model) -> Callable:
    known, classes, by_ending, transition, within = model.known, model.classes, model.by_ending, model.transition, model.within
    logs = np.log10(model.counts + 1.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, found, ending, at in tokens(batch.column("text")):
                of = _lookup(known, classes, found, by_ending[ending])
                of[found == END] = 0
                log = _lookup(known, logs, found, -1.0)
                rare = log < 0
                log[rare] = 0
                sums = lambda x, at=at: np.add.reduceat(x, at[:-1]).astype(x.dtype)
                missing = np.r_[0, np.cumsum(rare)][at]
                rows = batch.slice(start, len(at) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff(at)), pa.array(np.diff(at) - np.diff(missing)),
                     pa.array(sums(log)), pa.array(sums(transition[np.r_[0, of[:-1]], of] - within[of])),
                     pa.ListArray.from_arrays(pa.array(missing.astype(np.int32)), pa.array(found[rare].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "counted", "classed", "rare"])
    return run


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of ``documents(doc_id, text, held_out)``, by the model and by word counts alone.

    ``base_score`` takes every word on its own with one added to each count. Null and empty texts
    consist of their end. Repeated rows are scored one by one; extra columns are ignored; an empty
    table has no scores.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(_score(model), _PARTS)
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.vocabulary.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found"))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1)))).alias("base_score"),
        (counted + F.col("classed")).alias("score"))


def score_held_out(documents: DataFrame) -> DataFrame:
    """Learn from six sevenths of ``documents(doc_id, text)``, by a checksum of the id, and score all."""
    told = documents.select("doc_id", "text", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2).alias("held_out"))
    return score_documents(told, fit(told.where("not held_out")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of all documents; a seventh of them took no part in training."""
    return score_held_out(spark.read.parquet(f"{root}/documents.parquet"))
