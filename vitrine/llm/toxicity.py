"""Toxic passages: maximum-scoring segments of word log-odds, calibrated by extreme-value statistics.

A word's score is the log-odds of the toxic label given the word, less the
log-odds of any text and less a fixed cost per word.  Counts are smoothed by
Dirichlet priors: a word's prior is the share of its first letters, and theirs
is the share of the whole sample, so unseen forms of a toxic stem still count.
One linear scan finds every maximal segment of positive total.  The best
segment of a clean text of n words follows an extreme-value law; its fitted
parameters turn a text's best segment into evidence that does not depend on
length, and a logistic curve turns evidence into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import U64, Words, mix
from vitrine.llm.texts import held_out, labelled_sample, pieces, read_documents
from vitrine.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled documents to learn from, at most
WORD_BITS, STEM_BITS = 20, 18  # sizes of the count tables
STEM_BYTES = 6
PRIOR = 4.0  # strength of each Dirichlet prior, in words
WORD_COST = 2.0
SHORTEST = 100  # texts of fewer words count as this long in the extreme-value law
RESULT = "n_words int, score double, passages array<struct<first_word:int,n_words:int,total:double>>"


def slots(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts with their places in the word and stem tables."""
    words = Words(texts, lower=True)
    if len(words.start) == 0:
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    stem = np.zeros(len(words.start), dtype=U64)
    for i in range(STEM_BYTES):
        at = words.start + i
        byte = words.data[np.minimum(at, len(words.data) - 1)]
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        stem = stem * U64(256) + np.where(at < words.end, byte, 0).astype(U64)
    return words, (words.hashes >> U64(64 - WORD_BITS)).astype(np.int64), (mix(stem) >> U64(64 - STEM_BITS)).astype(np.int64)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, total), disjoint and in order.

    Keeps a stack of candidates with the running total before and behind each,
    and the place of the nearest earlier candidate that began lower.  A new
    positive value joins that one if it ended no higher.  Following the links
    skips candidates for good, so the scan takes linear time.
    """
    places = np.flatnonzero(scores > 0)
    if not len(places):
        return []
    before = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(places.tolist(), before[places].tolist(), before[places + 1].tolist(), strict=True):
        start, lower = i, len(stack) - 1
        while lower >= 0 and stack[lower][2] >= low:
            lower = stack[lower][4]
        while lower >= 0 and stack[lower][3] < high:
            start, _, low, _, next_lower = stack[lower]
            del stack[lower:]
            lower = next_lower
        stack.append((start, i + 1, low, high, lower))
    return [(a, b, high - low) for a, b, low, high, _ in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem scores and the fitted curves; its size is fixed whatever it learned from."""

    words: np.ndarray  # by word slot; not a number where the sample had no such word
    stems: np.ndarray
    scale: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -5.0

    def evidence(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the log of how many segments this good a clean text of this length is expected to hold."""
        return self.scale * best - np.log(self.rate * np.maximum(n_words, SHORTEST))

    def score(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Chance from 0 to 1 that a text is toxic; 0 for a text without words."""
        x = self.slope * self.evidence(best, n_words) + self.offset
        return np.where(n_words > 0, 1 / (1 + np.exp(-np.clip(x, -50, 50))), 0.0)

    def least_total(self, n_words: int, score: float) -> float:
        """The segment total at which a text of this length reaches a score."""
        if self.slope <= 0:
            return np.inf
        evidence = (np.log(score / (1 - score)) - self.offset) / self.slope
        return float((evidence + np.log(self.rate * max(n_words, SHORTEST))) / self.scale)

    def passages(self, texts: pa.Array) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """For each text its number of words and all its maximal segments."""
        words, slot, stem = slots(texts)
        scores, first = self.words[slot].astype(np.float64), words.first.tolist()
        scores = np.where(np.isnan(scores), self.stems[stem], scores)
        return [(b - a, segments(scores[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]


def score_table(counts: pd.DataFrame) -> ToxicityModel:
    """Word and stem scores from rows of slot, stem, clean and toxic document counts."""
    stem_counts = np.zeros((1 << STEM_BITS, 2))
    np.add.at(stem_counts, counts["stem"].to_numpy(), counts[["clean", "toxic"]].to_numpy())
    clean, toxic = stem_counts.sum(axis=0)
    share = (toxic + 1) / (clean + toxic + 2)
    stem_share = (stem_counts[:, 1] + PRIOR * share) / (stem_counts.sum(axis=1) + PRIOR)
    seen = counts.groupby("slot").agg({"stem": "min", "clean": "sum", "toxic": "sum"})
    word_share = (seen["toxic"] + PRIOR * stem_share[seen["stem"]]) / (seen["clean"] + seen["toxic"] + PRIOR)
    log_odds = lambda p: np.log(p / (1 - p)) - np.log(share / (1 - share)) - WORD_COST
    words = np.full(1 << WORD_BITS, np.nan, dtype=np.float32)
    words[seen.index] = log_odds(word_share)
    return ToxicityModel(words, log_odds(stem_share).astype(np.float32))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts of a batch each word occurs."""
    for batch in batches:
        labels, at, keys = np.array(batch["label"]), 0, []
        for part in pieces(batch["text"]):
            words, slot, stem = slots(part)
            row = np.repeat(np.arange(len(part)), words.counts())
            keys.append(np.unique(np.stack([row + at, slot, stem], axis=1), axis=0))
            at += len(part)
        row, slot, stem = np.concatenate(keys).T
        word, which = np.unique((slot << STEM_BITS) | stem, return_inverse=True)
        toxic = np.bincount(which, labels[row] > 0, minlength=len(word)).astype(np.int64)
        total = np.bincount(which, minlength=len(word))
        yield pa.RecordBatch.from_arrays([pa.array(word >> STEM_BITS), pa.array(word & ((1 << STEM_BITS) - 1)), pa.array(total - toxic), pa.array(toxic)], ["slot", "stem", "clean", "toxic"])


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small ridge."""
    weights, inputs = np.zeros(2), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        slope = inputs.T @ (p - y) + 0.1 * weights
        weights = weights - np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the labels of at most ``sample_rows`` documents outside the held-out fold.

    A quarter of them is kept from the word counts to fit the extreme-value law
    and the logistic curve.  Without any labelled document, nothing is toxic.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    calibrating = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    counts = sample.filter(~calibrating).select("text", "label").mapInArrow(count_words, "slot long, stem long, clean long, toxic long")
    totals = counts.groupBy("slot", "stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    model = score_table(totals.select(*[F.col(c).cast("int") for c in totals.columns]).toArrow().to_pandas())
    found = sample.filter(calibrating).select("label", toxic_passages(F.col("text"), model).alias("found"))
    best = F.coalesce(F.array_max(F.transform("found.passages", lambda p: p["total"])), F.lit(0.0))
    rows = found.select("label", F.col("found.n_words").alias("n"), best.alias("best")).filter("n > 0").toArrow().to_pandas()
    clean = rows[rows["label"] == 0]
    if len(clean) < 2 or len(clean) == len(rows):
        return model
    chance = clean["best"][clean["best"] > 0]
    scale = np.log(2) / max(chance.median(), 0.1) if len(chance) else 1.0  # the law's tail is exponential
    rate = len(clean) / (np.maximum(clean["n"], SHORTEST) * np.exp(-scale * clean["best"])).sum()
    model = replace(model, scale=scale, rate=rate)
    slope, offset = fit_curve(model.evidence(rows["best"].to_numpy(), rows["n"].to_numpy()), rows["label"].to_numpy())
    return replace(model, slope=slope, offset=offset)


def toxic_passages(text: Column, model: ToxicityModel, least: float = 0.5) -> Column:
    """Score of a text column and its significant passages.

    A struct of n_words, score (0 to 1) and passages, those segments that alone
    would give the text a score of ``least``, or its best segment if none does;
    each has first_word, n_words and total.  A null or empty text scores 0.
    """

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for part in pieces(texts):
            found = model.passages(part)
            best = np.array([max((s[2] for s in x), default=0.0) for _, x in found])
            sizes = np.array([n for n, _ in found], dtype=np.int64)
            for (n, all_segments), score, top in zip(found, model.score(best, sizes).tolist(), best.tolist(), strict=True):
                bar = min(top, model.least_total(n, least))
                out.append((n, score, [(a, b - a, total) for a, b, total in all_segments if total >= bar]))
        n, score, passages = zip(*out, strict=True) if out else ((), (), ())
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("total", pa.float64())]))
        as_rows = [[{"first_word": a, "n_words": b, "total": t} for a, b, t in p] for p in passages]
        return pa.StructArray.from_arrays([pa.array(n, pa.int32()), pa.array(score, pa.float64()), pa.array(as_rows, kind)], ["n_words", "score", "passages"])

    return scan(text)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, n_passages."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxic_passages(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.size("found.passages").alias("n_passages"),
    )
