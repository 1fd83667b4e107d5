"""Document quality by co-training a text view and a page-metadata view.

Two logistic classifiers start from the same labelled documents. In each round, each one labels the
unlabelled documents that it is surest of, and the other learns from them. Both are then calibrated
on labelled documents that took no part, and a combination of the two scores every document.

Only the fit uses samples, with bounds that are parameters; every document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import bounded_batches
from macrotide.llm.words import WHITE_SPACE, hash_words, text_runs

#: Hash groups of byte triples, and of language and source names.
TRIPLES, NAMES = 256, 32
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_SYMBOL = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def text_view(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Shares of hashed byte triples, share of distinct words and mean word length, one row per text."""
    rows = len(at) - 1
    counts = np.zeros((rows, TRIPLES))
    if len(data) > 2:
        codes = (data[:-2].astype(np.uint32) * 961 + data[1:-1] * np.uint32(31) + data[2:]) * np.uint32(2654435761) >> np.uint32(24)
        text = np.repeat(np.arange(rows), np.diff(at))
        whole = text[:-2] == text[2:]  # a triple doesn't reach into the next text
        counts = np.bincount(text[:-2][whole] * TRIPLES + codes[whole], minlength=rows * TRIPLES).reshape(rows, TRIPLES)
    words, first, _ = hash_words(data, at)
    n = np.diff(first)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
    shape = np.stack([np.log1p(distinct) - np.log1p(n), np.log1p(np.diff(at) / np.maximum(n, 1))], axis=1)
    return np.hstack([np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), shape]).astype(np.float32)


def metadata_view(data: np.ndarray, at: np.ndarray, names: list[tuple[str | None, str | None]]) -> np.ndarray:
    """Language, source, length and layout of the page, one row per text."""
    size = np.diff(at)
    total = lambda table: np.diff(np.r_[0, np.cumsum(table[data])][at])
    lines = total(np.arange(256) == 10)
    columns = [np.log1p(size), np.log1p(lines), np.log1p(size / (lines + 1))]
    columns += [np.sqrt(total(kind) / np.maximum(size, 1)) for kind in (_DIGIT, _UPPER, _SYMBOL, WHITE_SPACE)]
    named = np.zeros((len(size), 2 * NAMES))
    for i, pair in enumerate(names):
        for k, name in enumerate(pair):
            named[i, k * NAMES + zlib.crc32((name or "").encode()) % NAMES] = 1
    return np.hstack([np.stack(columns, axis=1), named]).astype(np.float32)


@dataclass
class Logistic:
    """Logistic regression on standardised columns, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.hstack([(x - mean) / scale, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
        ridge = penalty * np.eye(z.shape[1])
        ridge[-1, -1] = 1e-3
        w = np.zeros(z.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
            w += step
            if np.abs(step).max() < 1e-3:
                break
        return cls(mean, scale, w)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class CoTrained:
    views: tuple[Logistic, Logistic]
    calibrations: tuple[Logistic, Logistic]
    combined: Logistic

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Calibrated probability by each view and by both, one row per document."""
        odds = [c.log_odds(v.log_odds(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, views, strict=True)]
        both = self.combined.log_odds(np.stack(odds, axis=1))
        return 1 / (1 + np.exp(-np.stack([*odds, both], axis=1)))


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray],
             rounds: int = 4, exchanged: float = 0.05) -> CoTrained:
    """Fit both views; in each round each passes on its surest ``exchanged`` share of the unlabelled rows."""
    held = np.arange(len(y)) % 4 == 3  # kept for calibration
    sets = [(x[~held], y[~held]) for x in labelled]
    open_rows = np.ones(len(unlabelled[0]), bool)
    views = [Logistic.fit(*s) for s in sets]
    share = y.mean()
    for _ in range(rounds):
        news = []
        for k in (0, 1):
            rows = np.flatnonzero(open_rows)
            rows = rows[np.argsort(views[k].log_odds(unlabelled[k][rows]), kind="stable")]
            n = int(len(open_rows) * exchanged)
            low, high = rows[: int(round(n * (1 - share)))], rows[len(rows) - int(round(n * share)):]
            news.append((np.r_[low, high], np.r_[np.zeros(len(low)), np.ones(len(high))]))
        for k in (0, 1):
            rows, told = news[1 - k]
            sets[k] = np.vstack([sets[k][0], unlabelled[k][rows]]), np.r_[sets[k][1], told]
            open_rows[rows] = False
        views = [Logistic.fit(*s) for s in sets]
    odds = [v.log_odds(x[held])[:, None] for v, x in zip(views, labelled, strict=True)]
    calibrations = [Logistic.fit(o, y[held]) for o in odds]
    both = np.stack([c.log_odds(o) for c, o in zip(calibrations, odds, strict=True)], axis=1)
    return CoTrained(tuple(views), tuple(calibrations), Logistic.fit(both, y[held]))


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
    for start, data, at in text_runs(batch.column("text")):
        yield start, (text_view(data, at), metadata_view(data, at, names[start: start + len(at) - 1]))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, views in _views(batch):
            columns = [pa.array(list(x), pa.list_(pa.float32())) for x in views]
            yield pa.RecordBatch.from_arrays([batch.column("quality").slice(start, len(views[0])), *columns], ["quality", "text", "metadata"])


def _arrays(rows: DataFrame) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    table = rows.mapInArrow(_features, "quality int, text array<float>, metadata array<float>").toArrow().combine_chunks()
    view = lambda c, n: table[c].combine_chunks().flatten().to_numpy().reshape(-1, n) if len(table) else np.zeros((0, n), np.float32)
    return table["quality"].to_numpy(), (view("text", TRIPLES + 2), view("metadata", 7 + 2 * NAMES))


def fit(documents: DataFrame, labels: DataFrame, most_labelled: int = 8000, most_unlabelled: int = 8000) -> CoTrained | None:
    """Co-train on up to ``most_labelled`` labelled and ``most_unlabelled`` other documents.

    Both samples go by a hash of the doc_id. Returns None if the labels don't hold both classes.
    """
    bounded_batches(documents.sparkSession)
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("quality").cast("int").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(most_labelled)
    rows = documents.select(F.col("doc_id").cast("long"), "text", "lang", "source")
    y, labelled = _arrays(rows.join(F.broadcast(chosen), "doc_id").limit(2 * most_labelled))
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return None
    share = min(1.0, 2 * most_unlabelled / max(1, rows.count()))
    pool = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(1_000_000 * share))
    pool = pool.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti").limit(most_unlabelled)
    _, unlabelled = _arrays(pool.withColumn("quality", F.lit(None).cast("int")))
    return co_train(labelled, y.astype(np.float64), unlabelled)


def _score(model: CoTrained) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, views in _views(batch):
                found = model.scores(views)
                rows = batch.slice(start, len(found))
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(found[:, k].astype(np.float64)) for k in range(3))],
                                                 [*rows.schema.names, "text_score", "metadata_score", "score"])
    return run


def score_quality(documents: DataFrame, model: CoTrained | None, keep_above: float = 0.5) -> DataFrame:
    """Add text_score, metadata_score, score (probabilities of good quality) and keep to every document.

    ``documents`` needs doc_id, text, lang and source and keeps those and its other columns, but for
    the four that are added. Null and empty texts are scored by their metadata and an empty text.
    Without a model every document is kept with null scores.
    """
    bounded_batches(documents.sparkSession)
    names = ("text_score", "metadata_score", "score", "keep")
    documents = documents.drop(*names)
    if model is None:
        return documents.select("*", *(F.lit(None).cast("double").alias(n) for n in names[:3]), F.lit(True).alias("keep"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), *(f"{n} double" for n in names[:3])])
    return documents.mapInArrow(_score(model), schema).withColumn("keep", F.col("score") >= keep_above)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from the labels: doc_id, the three scores and keep."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(documents.select("doc_id", "text", "lang", "source"), model).drop("text", "lang", "source")
