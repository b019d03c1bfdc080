"""Text quality from supervised subword embeddings.

Words and byte n-grams hash to rows of one embedding table.  A document is the
mean of its rows, a softmax layer on top gives the label, and numpy trains both
by stochastic gradient descent in one Spark task over a bounded label sample.
The mean and the layer are linear, so scoring needs one number per table row:
every document is scored by a lookup and a mean, whatever the embedding size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import BYTE_VALUES, SPACE, U64, Words, mix
from vitrine.llm.texts import held_out, labelled_sample, pieces, read_documents
from vitrine.sources.tables import read_table

SAMPLE_ROWS = 4_000  # labelled documents to learn from, at most
TABLE_BITS = 16
SIZE = 8  # numbers in an embedding
GRAMS = (3, 4)  # bytes in an n-gram; one space at either side of a word belongs to it
REPEATED = 0  # the table row that marks a word equal to the one before it
EPOCHS, RATE = 5, 0.5
LEAST_QUALITY = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all features of some texts, and the text that each belongs to."""
    words = Words(texts)
    shift = U64(64 - TABLE_BITS)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    again = owner[1:][(words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])]
    rows, owners = [words.hashes >> shift, np.full(len(again), REPEATED, dtype=U64)], [owner, again]
    data, n = words.data, len(words.data)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.rows))
    space, value = SPACE[data], BYTE_VALUES[data]
    for size in GRAMS:
        if n < size:
            continue
        within = owner[: n - size + 1] == owner[size - 1 :]
        for i in range(1, size - 1):
            within &= ~space[i : n - size + 1 + i]
        gram = value[: n - size + 1].copy()
        for i in range(1, size):
            gram = gram * U64(0x9E3779B97F4A7C15) + value[i : n - size + 1 + i]
        rows.append(mix(gram[within]) >> shift)
        owners.append(owner[: n - size + 1][within])
    return np.concatenate(rows).astype(np.int64), np.concatenate(owners)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> np.ndarray:
    """Log-odds of label 1 per table row, the last entry being the constant.

    examples: distinct table rows of a document, their shares and its label.
    """
    draw = np.random.default_rng(seed)
    table = draw.uniform(-1 / SIZE, 1 / SIZE, (1 << TABLE_BITS, SIZE))
    layer, bias = np.zeros((2, SIZE)), np.zeros(2)
    steps = EPOCHS * len(examples)
    for step, i in enumerate(np.concatenate([draw.permutation(len(examples)) for _ in range(EPOCHS)]) if examples else []):
        rows, share, label = examples[i]
        mean = share @ table[rows]
        odds = np.exp((z := layer @ mean + bias) - z.max())
        error = odds / odds.sum()
        error[label] -= 1
        error *= RATE * (1 - step / steps)
        back = error @ layer
        layer -= np.outer(error, mean)
        bias -= error
        table[rows] -= np.outer(share * len(rows) ** 0.5, back)
    return np.append(table @ (layer[1] - layer[0]), bias[1] - bias[0]).astype(np.float32)


def train_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on all rows of one task, which the sample's bound keeps small."""
    examples = []
    for batch in batches:
        labels, at = batch["label"].to_pylist(), 0
        for part in pieces(batch["text"]):
            rows, owner = features(part)
            distinct, counts = np.unique((owner.astype(np.int64) << TABLE_BITS) | rows, return_counts=True)
            cut = np.searchsorted(distinct >> TABLE_BITS, np.arange(len(part) + 1))
            for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                if b > a:
                    examples.append((distinct[a:b] & ((1 << TABLE_BITS) - 1), counts[a:b] / counts[a:b].sum(), labels[at + i]))
            at += len(part)
    yield pa.RecordBatch.from_arrays([pa.array([train(examples).tobytes()], pa.binary())], ["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from the labels of at most ``sample_rows`` documents outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", sample_rows).select("doc_id", "text", "label")
    gathered = sample.repartition(1).sortWithinPartitions("doc_id", "text")
    found = gathered.select("text", "label").mapInArrow(train_task, "weights binary").collect()
    return np.frombuffer(found[0]["weights"], np.float32) if found else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Chance from 0 to 1 that a text has label 1.  A null text or one without features gets the constant's."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts):
            rows, owner = features(part)
            total = np.bincount(owner, weights[rows], minlength=len(part))
            mean = total / np.maximum(np.bincount(owner, minlength=len(part)), 1)
            out.append(1 / (1 + np.exp(-np.clip(mean + weights[-1], -50, 50))))
        return pa.array(np.concatenate(out))

    return score(text)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    weights = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))
