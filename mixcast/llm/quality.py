"""Text quality by a factorisation machine.

A text is a set of features: its hashed words, statistics of its structure (cut into steps) and its
metadata. Each has a weight and a short vector, and every pair of features adds the product of their
vectors. The sum over all pairs is half of the squared sum minus the sum of squares, so scoring takes
time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import in_sample, map_slices, texts_of, word_hashes, words

WORD_FEATURES = 1 << 14
STEPS = 32
FACTORS = 8
# Passes over the training rows: at most so many, and none after one whose mean loss is this low.
EPOCHS, SETTLED_LOSS = 12, 0.002
BATCH_ROWS = 64
# About how many labelled rows the model is fitted on; of more, a sample picked by hash.
TRAINING_ROWS = 20_000
_MARKS = np.zeros(256, np.int64)
_MARKS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 1
_MARKS[list(b"0123456789")] = 2
_MARKS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 3
_MARKS[list(b"abcdefghijklmnopqrstuvwxyz")] = 4
_MARKS[list(b"\n")] = 5
_STATISTICS = 10
FEATURES = WORD_FEATURES + _STATISTICS * STEPS


def features(text: bytes, size: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text and the length that its metadata gives."""
    tokens = words(text)
    hashes = word_hashes(tokens)
    different, times = np.unique(hashes, return_counts=True)
    n, letters = max(1, len(tokens)), max(1, len(text))
    kinds = np.bincount(_MARKS[np.frombuffer(text, np.uint8)], minlength=6)
    shares = (
        np.log2(1 + len(tokens)) / 16,
        len(different) / n,
        times.max(initial=0) / n,
        (hashes[1:] == hashes[:-1]).sum() / n,
        letters / n / 32,
        4 * kinds[1] / letters,
        4 * kinds[2] / letters,
        kinds[3] / max(1, kinds[3] + kinds[4]),
        4 * kinds[5] / n,
        np.log2(1 + max(0.0, size or 0.0)) / 20,
    )
    steps = [WORD_FEATURES + i * STEPS + min(STEPS - 1, int(x * STEPS)) for i, x in enumerate(shares)]
    bucket = np.unique((different >> np.uint64(40)) % np.uint64(WORD_FEATURES)).astype(np.int32)
    return np.concatenate([bucket, np.array(steps, np.int32)]), np.concatenate([np.full(len(bucket), 1 / np.sqrt(max(1, len(bucket)))), np.ones(_STATISTICS)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of rows that begin at ``starts``, and each row's sum of vectors."""
        scaled = self.vectors[at] * values[:, None]
        total = np.add.reduceat(scaled, starts, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[at] * values, starts) + 0.5 * ((total * total).sum(axis=1) - squares), total


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Adaptive gradient steps on the logistic loss; without both labels, the model is a constant."""
    rng = np.random.default_rng(7)
    good = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(good / (1 - good))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        return model
    squares = np.full((FEATURES, FACTORS + 1), 1e-2, np.float32)
    for _ in range(EPOCHS):
        order, loss = rng.permutation(len(rows)), 0.0
        for i in range(0, len(order), BATCH_ROWS):
            chosen = order[i : i + BATCH_ROWS]
            lengths = np.array([len(rows[r][0]) for r in chosen])
            at, values = np.concatenate([rows[r][0] for r in chosen]), np.concatenate([rows[r][1] for r in chosen])
            margin, total = model.margins(at, values, np.cumsum(lengths) - lengths)
            missed = labels[chosen] - 1 / (1 + np.exp(-margin))
            loss -= np.log1p(-np.minimum(np.abs(missed), 1 - 1e-6)).sum()
            error = np.repeat(missed, lengths) * values
            change = np.empty((len(at), FACTORS + 1), np.float32)
            change[:, 0] = error
            change[:, 1:] = error[:, None] * (np.repeat(total, lengths, axis=0) - model.vectors[at] * values[:, None])
            by = np.argsort(at, kind="stable")
            touched, starts = np.unique(at[by], return_index=True)
            change = np.add.reduceat(change[by], starts, axis=0) / len(chosen)
            change -= 1e-5 * np.column_stack([model.weights[touched], model.vectors[touched]])
            squares[touched] += change * change
            change *= 0.1 / np.sqrt(squares[touched])
            model.weights[touched] += change[:, 0]
            model.vectors[touched] += change[:, 1:]
        if loss < SETTLED_LOSS * len(rows):
            break
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t, n) for t, n in zip(texts_of(batch.column("text")), batch.column("size").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([a.tobytes() for a, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
            ["label", "at", "values"],
        )


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                size_col: str = "n_chars", label_col: str = "quality", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on the labelled documents for which ``learn`` holds: all of them, or about ``rows`` if there are more.

    Rows that repeat id, text and label count once, so one document repeated many times takes one place.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    texts = docs.where(learn).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(size_col).cast("double").alias("size"))
    labelled = marked.join(texts.select("id").distinct(), "id").count()
    # Thinned out before the join, so that few texts are moved.
    chosen = texts.where(in_sample(rows / max(1, labelled), "id"))
    sample = chosen.join(marked, "id").dropDuplicates(["id", "label", "text"]).select("label", "text", "size")
    found = map_slices(sample, _described, "label int, at binary, values binary").collect()
    found.sort(key=lambda r: (r["at"], r["values"], r["label"]))  # every run learns in the same order
    return fit([(np.frombuffer(r["at"], np.int32), np.frombuffer(r["values"], np.float32)) for r in found], np.array([r["label"] for r in found], float))


def quality_scores(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """``score`` of every text, from 0 to 1: the chance that its label is 1.

    Returns one row per input row: the id and the score. Null and empty texts are scored like any
    other, by their length of 0. A null size counts as 0. Ids may be null or repeated, other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t, n) for t, n in zip(texts_of(batch.column("text")), batch.column("size").to_pylist())]
            scores = np.empty(0)
            if rows:
                lengths = np.array([len(at) for at, _ in rows])
                margin, _ = shared.value.margins(np.concatenate([a for a, _ in rows]), np.concatenate([v for _, v in rows]), np.cumsum(lengths) - lengths)
                scores = 1 / (1 + np.exp(-margin.astype(float)))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(scores, pa.float64())], [id_col, "score"])

    source = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.col(size_col).cast("double").alias("size"))
    return map_slices(source, run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, score double")
