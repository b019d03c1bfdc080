"""Ranked lexical search: the best documents for each item of a query set, with exact integer scores.

The first pass over the documents counts them, their terms, and how many hold
each query term.  In the second, each task indexes its documents block by block,
query terms only, and answers every item term at a time, rarest first.  A
document gets an accumulator while it could still reach the item's k-th best
score; once what the remaining terms can add falls short of that, no new ones
are made and the survivors' scores are completed exactly.  The best rows of all
tasks are then ranked together.

Items are answered in blocks of bounded size, each of which goes to all tasks.

Edge cases: a null or empty text has no terms and matches nothing.  A repeated
document row is one more document; repeated item rows count once.  A document
without doc_id counts in the statistics but cannot be named in a result.  Texts are
read whole, however long.  Without documents or items there are no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.texts import read_documents, stored
from vitrine.sources.tables import read_table

BEST = 20
SCALE = 1_000_000_000
BLOCK_POSTINGS = 2_000_000  # entries of the index that a task builds at a time
ITEM_BLOCK_TERMS = 200_000  # distinct terms of the items that are answered together
# Letters and digits of ASCII and everything beyond ASCII belong to terms; A-Z become lower-case.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Items:
    """A block of query items as term numbers, repeats counted."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in rows]
        counted = [Counter(terms(text)) for _, text in rows]
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
        self.terms = [[(self.numbers[t], n) for t, n in c.items()] for c in counted]


def _statistics(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and the documents that hold each numbered term."""
    width = len(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(width, np.int64), 0, 0
        known = numbers.keys()
        for batch in batches:
            for text in batch.column(0):
                found = terms(text.as_py())
                n_docs += bool(found)
                n_terms += len(found)
                holding[[numbers[t] for t in known & set(found)]] += 1
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen.tolist()]), pa.array([n_docs, n_terms, *holding[seen].tolist()])], ["term", "n"])

    totals = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row.term: row.n for row in totals.collect()}  # one row per query term of the block
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(i, 0) for i in range(width)], dtype=np.int64)


class Best:
    """The best rows of one item so far: highest score first, equal scores by smaller document id."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def floor(self) -> int:
        """The score to reach; 0 while there is room."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 0

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[: self.size]
        self.scores, self.docs = scores[order], docs[order]


def kth_largest(values: np.ndarray, k: int) -> int:
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0


class Block:
    """An inverted index of some documents: for each query term, who holds it and what it adds there."""

    def __init__(self, doc_ids: list[int], lengths: list[int], entries: list[tuple[int, int, int]]):
        self.doc_ids = np.array(doc_ids, dtype=np.int64)
        term, doc, times = np.array(entries, dtype=np.int64).reshape(-1, 3).T
        order = np.argsort(term, kind="stable")
        term, self.doc, times = term[order], doc[order], times[order]
        self.gain = (SCALE * times) // (1000 * times + 12 * np.array(lengths, dtype=np.int64)[self.doc])
        self.term, at = np.unique(term, return_index=True)
        self.bounds = [*at.tolist(), len(term)]
        self.most = np.maximum.reduceat(self.gain, at).tolist() if len(at) else []
        self.place = {t: i for i, t in enumerate(self.term.tolist())}

    def answer(self, item: list[tuple[int, int]], best: Best) -> None:
        """Add this block's documents to an item's best: ``item`` has (term, factor), rarest first."""
        parts = [(self.place[t], factor) for t, factor in item if t in self.place and factor]
        remaining = sum(self.most[p] * factor for p, factor in parts)
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        live, at = None, 0
        for at, (p, factor) in enumerate(parts):
            # A document without an accumulator can gain at most ``remaining``; equal scores still count, by id.
            if remaining < max(best.floor(), kth_largest(scores[scores > 0], best.size)):
                live = np.flatnonzero(scores)
                break
            a, b = self.bounds[p], self.bounds[p + 1]
            scores[self.doc[a:b]] += self.gain[a:b] * factor
            remaining -= self.most[p] * factor
        if live is None:
            live = np.flatnonzero(scores)
        else:
            for p, factor in parts[at:]:
                a, b = self.bounds[p], self.bounds[p + 1]
                holders = self.doc[a:b]
                i = np.minimum(np.searchsorted(holders, live), b - a - 1)
                held = holders[i] == live
                scores[live[held]] += self.gain[a:b][i[held]] * factor
        if len(live):
            live = live[scores[live] >= max(1, best.floor(), kth_largest(scores[live], best.size))]
            best.add(scores[live], self.doc_ids[live])


def best_documents(docs: DataFrame, rows: list[tuple[int, str]], size: int = BEST) -> DataFrame:
    """The ``size`` best documents of each item of one block: item_id, rank, doc_id, score.

    docs: doc_id, text.  rows: (item_id, text) pairs that together stay small
    enough to send to every task.
    """
    items = Items(rows)
    n_docs, n_terms, holding = _statistics(docs, items.numbers)
    weights = [term_weight(n_docs, n) for n in holding.tolist()]
    plans = [sorted(((t, n * weights[t]) for t, n in item), key=lambda x: (holding[x[0]], x[0])) for item in items.terms]
    numbers, item_ids = items.numbers, items.ids

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(size) for _ in plans]
        known = numbers.keys()

        def answer() -> None:
            block = Block(doc_ids, lengths, entries)
            for plan, best in zip(plans, found, strict=True):
                block.answer(plan, best)

        doc_ids, lengths, entries = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = terms(text.as_py())
                times = Counter(words)
                held = known & times.keys()
                if not held or doc_id is None:
                    continue
                entries += [(numbers[t], len(doc_ids), times[t]) for t in held]
                doc_ids.append(doc_id)
                lengths.append(75 + (25 * len(words) * n_docs) // n_terms)
                if len(entries) > BLOCK_POSTINGS:
                    answer()
                    doc_ids, lengths, entries = [], [], []
        if entries:
            answer()
        for i, best in enumerate(found):
            if len(best.docs):
                columns = [np.full(len(best.docs), i), [item_ids[i]] * len(best.docs), best.docs, best.scores]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "item_id", "doc_id", "score"])

    candidates = docs.select("doc_id", "text").mapInArrow(search, "item bigint, item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= size).select("item_id", "rank", "doc_id", "score")


def item_blocks(items: DataFrame, block_terms: int = ITEM_BLOCK_TERMS) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of about ``block_terms`` terms; only one block is on the driver at a time."""
    block, held = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(terms(row.text))
        if held >= block_terms:
            yield block
            block, held = [], 0
    if block:
        yield block


def search_items(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """The best documents of every item, whatever the number of items."""
    results = [stored(best_documents(docs, block, size)) for block in item_blocks(items)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionAll(more)
    return whole


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item: item_id, rank, doc_id, score."""
    return search_items(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
