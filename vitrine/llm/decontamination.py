"""Benchmark passages in documents, found by the pigeonhole principle and verified by edit distance.

A test item that occurs with at most e edits, cut into e + 1 pieces, has one
piece untouched.  Documents are scanned for exact pieces by a hash of every
window of PIECE bytes, and each hit is checked with Myers' bit-parallel
distance.  Letters A-Z match their lower case and any white space matches any
other; distances count UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import GRAM, SPACE, U64, flat_bytes, gram_hashes
from vitrine.llm.texts import pieces, read_documents
from vitrine.sources.tables import read_table

PIECE = GRAM  # bytes of each piece that are looked up; shorter items are no evidence and match nothing
ERROR_RATE = 0.05
BLOCK_BYTES = 16 << 20  # items that one scan looks for; more items take more scans
FILTER_BITS = 22
MATCHES = "array<struct<item_id:bigint,edits:int,first_byte:int,last_byte:int>>"

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[SPACE] = 32


def edit_budget(size: int, rate: float = ERROR_RATE) -> int:
    """Edits allowed in an item: a share of its bytes, as long as every piece keeps PIECE bytes."""
    return max(0, min(int(size * rate), size // PIECE - 1))


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits that turn some substring of text into item, and where the first such substring ends."""
    n, ones = len(item), (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, byte in enumerate(item):
        places[byte] = places.get(byte, 0) | 1 << i
    top, up, down, distance = 1 << (n - 1), ones, 0, n
    best = (n, 0)
    for end, byte in enumerate(text, 1):
        same = places.get(byte, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up), up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & ones, rise & diagonal & ones
        if distance < best[0]:
            best = (distance, end)
    return best


class Finder:
    """A block of test items, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items, hashes, owners, offsets = [], [], [], []
        for item_id, text in items:
            data = FOLD[np.frombuffer(text.encode(), np.uint8)]
            if len(data) < PIECE:
                continue
            edits = edit_budget(len(data), rate)
            starts = np.arange(edits + 1) * len(data) // (edits + 1)
            hashes.append(gram_hashes(data)[starts])
            owners.append(np.full(edits + 1, len(self.items)))
            offsets.append(starts)
            self.items.append((item_id, data.tobytes(), edits))
        every = np.concatenate(hashes) if hashes else np.zeros(0, U64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.owners = np.concatenate(owners)[order] if owners else order
        self.offsets = np.concatenate(offsets)[order] if offsets else order
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[every >> U64(64 - FILTER_BITS)] = True

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """For each text, the items it holds: item_id, edits and the byte range of the best place."""
        data, rows = flat_bytes(texts)
        data = FOLD[data]
        seen = gram_hashes(data)
        at = np.flatnonzero(self.filter[seen >> U64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, seen[at], side) for side in ("left", "right"))
        row = np.searchsorted(rows, at, "right") - 1
        inside = (high > low) & (at + PIECE <= rows[row + 1])
        found: list[dict[int, tuple[int, int, int]]] = [{} for _ in range(len(texts))]
        tried: dict[tuple[int, int], int] = {}
        for place, i, a, b in zip(at[inside].tolist(), row[inside].tolist(), low[inside].tolist(), high[inside].tolist(), strict=True):
            for k in range(a, b):
                which = int(self.owners[k])
                item_id, item, edits = self.items[which]
                start = place - int(self.offsets[k])
                if tried.get((i, which)) == start or found[i].get(which, (1,))[0] == 0:
                    continue
                tried[i, which] = start
                first = max(int(rows[i]), start - edits)
                part = data[first : min(int(rows[i + 1]), start + len(item) + edits)].tobytes()
                distance, end = (0, part.find(item) + len(item)) if item in part else best_match(item, part)
                if distance <= edits and distance < found[i].get(which, (edits + 1,))[0]:
                    end += first - int(rows[i])
                    found[i][which] = (distance, max(0, end - len(item)), end)
        return [[(self.items[w][0], *m) for w, m in sorted(x.items())] for x in found]


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size.  Items without id or text are left out."""
    block, held = [], 0
    for row in benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        if block and held + len(row["text"]) > block_bytes:
            yield block
            block, held = [], 0
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
    if block:
        yield block


def benchmark_matches(text: Column, items: list[tuple[int, str]], rate: float = ERROR_RATE) -> Column:
    """Test items that a text column holds with few enough edits; an empty array for a null or empty text."""
    finder = Finder(items, rate)

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_byte", pa.int32()), ("last_byte", pa.int32())]))
        out = [x for part in pieces(texts) for x in finder.find(part)]
        return pa.array([[dict(zip(("item_id", "edits", "first_byte", "last_byte"), m, strict=True)) for m in x] for x in out], kind)

    return match(text)


def with_matches(docs: DataFrame, benchmark: DataFrame, column: str, rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` with an array column of all test items found in their ``text``; every row is kept."""
    found = [benchmark_matches(F.col("text"), block, rate) for block in item_blocks(benchmark)]
    return docs.withColumn(column, F.concat(*found) if found else F.array().cast(MATCHES))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, edits, first_byte, last_byte."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = with_matches(docs, read_table(spark, data_dir, "benchmark"), "matches")
    return found.select("doc_id", F.inline("matches"))
