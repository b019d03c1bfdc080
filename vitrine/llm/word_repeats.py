"""Removal of long word sequences that an earlier document already has, by recompression.

Every text is a string of word symbols.  In each round equal neighbours are
named as runs and then chosen neighbours as pairs.  A name is a hash of what it
stands for, so all tasks name alike.  Two equal windows of words therefore get
equal symbols except near their ends, whatever surrounds them.  Each window
picks one inner symbol; where two texts share a pick with its context, they may
share the window, and hashes of whole windows verify it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import U64, PrefixHash, Words, mix, sliding_min
from vitrine.llm.texts import pieces, read_documents, stored

WINDOW = 50
SPANS = (2, 3, 4)  # most words that a symbol may stand for after each round
#: Words at either end of a window whose symbols can depend on what lies outside: per round a run and a pair.
EDGE = sum(2 * (span - 1) for span in SPANS)
LEAST_WINDOW = 2 * EDGE + 2 * SPANS[-1] - 1  # so that some symbol lies between the ends
PLACE_BITS = 28
NOWHERE = np.uint64(2**64 - 1)
LAST = 2**63 - 1


def merged(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, round_: int) -> tuple[np.ndarray, ...]:
    """One round: name short runs of equal symbols, then pairs of a left and a right symbol."""
    span = SPANS[round_]
    new_run = np.ones(len(symbols), dtype=bool)
    new_run[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new_run)
    last = np.append(first[1:], len(symbols)) - 1
    short = (ends[last] - starts[first] <= span) & (last > first)
    keep = new_run | ~np.repeat(short, last - first + 1)
    named = symbols.copy()
    named[first[short]] = mix(symbols[first[short]] + (last - first + 1)[short].astype(U64) * U64(0x9E3779B97F4A7C15))
    ends = ends.copy()
    ends[first[short]] = ends[last[short]]
    symbols, starts, ends, owner = named[keep], starts[keep], ends[keep], owner[keep]

    right = (mix(symbols + U64(round_ + 1)) & U64(1)).astype(bool)
    pair = ~right[:-1] & right[1:] & (owner[1:] == owner[:-1]) & (ends[1:] - starts[:-1] <= span)
    at = np.flatnonzero(pair)
    symbols, ends = symbols.copy(), ends.copy()
    symbols[at] = mix(symbols[at] * U64(3) + mix(symbols[at + 1]))
    ends[at] = ends[at + 1]
    keep = np.ones(len(symbols), dtype=bool)
    keep[at + 1] = False
    return symbols[keep], starts[keep], ends[keep], owner[keep]


def picks(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, by their first word, and the word at which each one's picked symbol starts."""
    n = len(words.hashes)
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols = (words.hashes, np.arange(n), np.arange(1, n + 1), owner)
    for round_ in range(len(SPANS)):
        symbols = merged(*symbols, round_)
    rank = np.full(n, NOWHERE)
    rank[symbols[1]] = (mix(symbols[0]) >> U64(PLACE_BITS) << U64(PLACE_BITS)) | symbols[1].astype(U64)
    least = sliding_min(rank, window - 2 * EDGE - SPANS[-1] + 1)
    start = np.arange(n - window + 1)
    start = start[owner[start] == owner[start + window - 1]]
    return start, (least[start + EDGE] & U64((1 << PLACE_BITS) - 1)).astype(np.int64)


def pick_keys(words: Words, place: np.ndarray) -> np.ndarray:
    """Hashes of the words around picked symbols that every window with that pick contains."""
    return PrefixHash(words.hashes).of(place - EDGE, place + EDGE + SPANS[-1]).view(np.int64)


def emit_picks(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (key, text_id) for each distinct pick of a text."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["text_id"].to_numpy(), 0
            for part in pieces(batch["text"]):
                words = Words(part)
                place = np.unique(picks(words, window)[1])
                row = np.searchsorted(words.first, place, "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(pick_keys(words, place)), pa.array(ids[row + at])], ["key", "text_id"])
                at += len(part)

    return emit


def emit_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of (hash, first_id, text_id, word) for each window whose pick another text has too."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, at = batch["text_id"].to_numpy(), batch["first_id"].to_numpy(), 0
            keys = batch["keys"]
            for part in pieces(batch["text"]):
                words = Words(part)
                start, place = picks(words, window)
                shared = np.unique(keys.slice(at, len(part)).flatten().to_numpy())
                start = start[np.isin(pick_keys(words, place), shared)]
                row = np.searchsorted(words.first, start, "right") - 1
                hashes = PrefixHash(words.hashes).of(start, start + window).view(np.int64)
                columns = [hashes, firsts[row + at], ids[row + at], (start - words.first[row]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "first_id", "text_id", "word"])
                at += len(part)

    return emit


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window that begins at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, size), -1)
    return np.cumsum(change[:-1]) > 0


def keep_words(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's remaining words, joined by one space."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, copy in zip(batch["text"], batch["starts"], batch["copied"].to_pylist(), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if copy and len(words) >= window:
                    gone, kept = len(words), b""
                elif starts.is_valid:
                    mask = covered(starts.values.to_numpy(), window, len(words))
                    gone, kept = int(mask.sum()), b" ".join([w for w, m in zip(words, mask.tolist(), strict=True) if not m])
                else:
                    gone, kept = 0, b" ".join(words)
                out.append((len(words), gone, kept.decode("utf-8", "replace")))
            n, gone, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return keep


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words that a window shares with a document of smaller ``doc_id``.

    docs: doc_id (long) and text; other columns are ignored.  A null text has no
    words, and a null id counts as larger than all others.  Windows are judged
    on the given texts.  Returns doc_id, n_words, n_removed and kept, the other
    words joined by one space.
    """
    if window < LEAST_WINDOW:
        raise ValueError(f"a window needs at least {LEAST_WINDOW} words")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    heads = docs.groupBy("text_id").agg(F.coalesce(F.min("doc_id"), F.lit(LAST)).alias("first_id"))
    found = stored(docs.select("text_id", "text").mapInArrow(emit_picks(window), "key long, text_id long"))
    shared = found.groupBy("key").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).filter("a <> b").select("key")
    wanted = found.join(shared, "key").groupBy("text_id").agg(F.collect_set("key").alias("keys")).join(heads, "text_id")
    # No id is below the least, so this keeps one copy; an equality would make the join shuffle texts by id as well.
    one_each = docs.join(wanted, "text_id").filter(F.coalesce("doc_id", F.lit(LAST)) <= F.col("first_id"))
    windows = one_each.select("text_id", "first_id", "keys", "text").mapInArrow(emit_windows(window), "hash long, first_id long, text_id long, word int")
    earliest = windows.groupBy("hash").agg(F.min("first_id").alias("earliest_id"))
    repeated = windows.join(earliest, "hash").filter("earliest_id < first_id").groupBy("text_id").agg(F.collect_list("word").alias("starts"))
    judged = docs.join(heads.join(repeated, "text_id", "left"), "text_id")
    copied = F.coalesce("doc_id", F.lit(LAST)) > F.col("first_id")
    return judged.select("doc_id", "text", "starts", copied.alias("copied")).mapInArrow(keep_words(window), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document: doc_id, n_words, n_removed, kept_sha256."""
    kept = without_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
