"""Removal of long byte strings that occur more than once, by suffix arrays and common-prefix intervals.

Only some suffixes are sorted.  Every window of bytes picks one inner place by
its content alone, so equal windows pick alike, and each repeat long enough is
seen from a place that its occurrences have in common.  Places whose near
context is unique are dropped.  The others meet, with what surrounds them, in
tasks by context.  A task sorts the suffixes, takes common prefixes of
neighbours and scans them with a stack: every interval of the array is a string
with all its occurrences.  How far occurrences also agree to the left, and
where they start to differ, gives the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.hashing import BYTE_VALUES, GRAM, U64, PrefixHash, flat_bytes, gram_hashes, sliding_min
from vitrine.llm.texts import pieces, read_documents, stored

LEAST = 200  # bytes of a repeat
EDGE = 32  # bytes at either side of a place that every window with that pick holds
PLACE_BITS = 28
CHUNK_ROWS = 30_000  # suffixes sorted at once
GROUP_ROWS = 20_000  # places of one context that may meet in a task; windows of commoner ones are counted instead
OUTSIDE = 0xFF  # stands for what lies outside a text; UTF-8 has no such byte
BATCHES = Iterator[pa.RecordBatch]


def picks(data: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``least`` bytes inside the texts, by first byte, and the place that each one picks."""
    if len(data) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_hashes(data)
    rank = (grams >> U64(PLACE_BITS) << U64(PLACE_BITS)) | np.arange(len(grams), dtype=U64)
    lowest = sliding_min(rank, least - 2 * EDGE + 1)
    inside = np.ones(len(data) + 1, dtype=bool)
    for end in rows[1:]:
        inside[max(0, end - least + 1) : end] = False
    start = np.flatnonzero(inside[: len(data) - least + 1])
    return start, (lowest[start + EDGE] & U64((1 << PLACE_BITS) - 1)).astype(np.int64)


def context_keys(hashes: PrefixHash, place: np.ndarray) -> np.ndarray:
    return hashes.of(place - EDGE, place + EDGE).view(np.int64)


def emit_contexts(least: int) -> Callable[[BATCHES], BATCHES]:
    """Rows of (key, text_id, places) for each context of a picked place in a text."""

    def emit(batches: BATCHES) -> BATCHES:
        for batch in batches:
            ids, at = batch["text_id"].to_numpy(), 0
            for part in pieces(batch["text"]):
                data, rows = flat_bytes(part)
                place = np.unique(picks(data, rows, least)[1])
                keys = context_keys(PrefixHash(BYTE_VALUES[data]), place)
                row = np.searchsorted(rows, place, "right") - 1
                order = np.lexsort((keys, row))
                keys, row = keys[order], row[order]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[: len(keys)])
                counts = np.diff(np.append(first, len(keys))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(ids[row[first] + at]), pa.array(counts)], ["key", "text_id", "places"])
                at += len(part)

    return emit


def emit_places(least: int) -> Callable[[BATCHES], BATCHES]:
    """Rows of (key, text_id, place, around) for each picked place whose context occurs elsewhere."""

    def emit(batches: BATCHES) -> BATCHES:
        reach = least - EDGE
        for batch in batches:
            ids, at = batch["text_id"].to_numpy(), 0
            for part in pieces(batch["text"]):
                data, rows = flat_bytes(part)
                place = np.unique(picks(data, rows, least)[1])
                keys = context_keys(PrefixHash(BYTE_VALUES[data]), place)
                shared = np.isin(keys, batch["keys"].slice(at, len(part)).flatten().to_numpy())
                keys, place = keys[shared], place[shared]
                row = np.searchsorted(rows, place, "right") - 1
                for i in range(0, len(place), 4096):
                    some, own = place[i : i + 4096], row[i : i + 4096]
                    index = some[:, None] + np.arange(-reach, reach)
                    within = (index >= rows[own][:, None]) & (index < rows[own + 1][:, None])
                    around = np.where(within, data[np.clip(index, 0, len(data) - 1)], OUTSIDE).astype(np.uint8)
                    offsets = np.arange(len(some) + 1, dtype=np.int32) * 2 * reach
                    binary = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets), pa.py_buffer(around.tobytes())])
                    columns = [pa.array(keys[i : i + 4096]), pa.array(ids[own + at]), pa.array((some - rows[own]).astype(np.int32)), binary]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "text_id", "place", "around"])
                at += len(part)

    return emit


def emit_windows(least: int) -> Callable[[BATCHES], BATCHES]:
    """Rows of (hash, text_id, first) for each window whose picked place has a very common context."""

    def emit(batches: BATCHES) -> BATCHES:
        for batch in batches:
            ids, at = batch["text_id"].to_numpy(), 0
            for part in pieces(batch["text"]):
                data, rows = flat_bytes(part)
                hashes = PrefixHash(BYTE_VALUES[data])
                start, place = picks(data, rows, least)
                start = start[np.isin(context_keys(hashes, place), batch["common"].slice(at, len(part)).flatten().to_numpy())]
                row = np.searchsorted(rows, start, "right") - 1
                columns = [hashes.of(start, start + least).view(np.int64), ids[row + at], (start - rows[row]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "text_id", "first"])
                at += len(part)

    return emit


def agreement(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row has in common with the next, up to the end of either text."""
    differ = (rows[1:] != rows[:-1]) | (rows[1:] == OUTSIDE)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, prefix) of a suffix array, from the common prefixes of neighbours.

    The suffixes first..last share exactly ``prefix`` leading bytes, and no
    suffix next to them shares as many.  One pass with a stack finds all.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][1] > length:
            first, prefix = stack.pop()
            yield first, i, prefix
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def repeats(around: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """How far each place's repeats of at least ``least`` bytes reach to its left and to its right; 0 for none.

    around: for each place the bytes before and behind it, half each.
    """
    reach = around.shape[1] // 2
    suffixes = np.ascontiguousarray(around[:, reach - EDGE :])
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    before = np.ascontiguousarray(around[order, :reach][:, ::-1])
    left_rank = np.empty(len(order), dtype=np.int64)
    left_rank[np.argsort(before.view(f"S{reach}").ravel(), kind="stable")] = np.arange(len(order))
    common = agreement(suffixes[order])
    common[common < 2 * EDGE] = 0
    pair_left = agreement(before)
    left, right = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
    for first, last, prefix in prefix_intervals(common):
        behind = prefix - EDGE
        if last == first + 1:
            ahead = pair_left[first]
            if ahead + behind >= least:
                left[first : last + 1] = np.maximum(left[first : last + 1], ahead)
                right[first : last + 1] = np.maximum(right[first : last + 1], behind)
            continue
        members = first + np.argsort(left_rank[first : last + 1])
        shared = agreement(before[members])
        ahead = np.maximum(np.append(shared, 0), np.append(0, shared))
        members, ahead = members[ahead + behind >= least], ahead[ahead + behind >= least]
        left[members] = np.maximum(left[members], ahead)
        right[members] = np.maximum(right[members], behind)
    out = np.zeros((2, len(order)), dtype=np.int64)
    out[:, order] = left, right
    return out[0], out[1]


def find_repeats(least: int) -> Callable[[BATCHES], BATCHES]:
    """Byte ranges (text_id, first, size) of repeats, from places sorted by context."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(len(table), -1)
        left, right = repeats(around, least)
        some = right > 0
        first = table["place"].to_numpy()[some] - left[some]
        return pa.RecordBatch.from_arrays([pa.array(table["text_id"].to_numpy()[some]), pa.array(first.astype(np.int32)), pa.array((left + right)[some].astype(np.int32))], ["text_id", "first", "size"])

    def find(batches: BATCHES) -> BATCHES:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < CHUNK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last context may go on
            if cut:
                yield solve(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return find


def keep_bytes(least: int) -> Callable[[BATCHES], BATCHES]:
    """Each document's bytes outside its repeats."""

    def keep(batches: BATCHES) -> BATCHES:
        for batch in batches:
            out = []
            for text, ranges, copies in zip(batch["text"], batch["ranges"], batch["copies"].to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if copies > 1 and len(data) >= least:
                    out.append((len(data), len(data), 1, b""))
                elif ranges.is_valid and len(ranges.values):
                    change = np.zeros(len(data) + 2, dtype=np.int64)
                    first, size = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(change, first + 1, 1)
                    np.add.at(change, first + size + 1, -1)
                    gone = np.cumsum(change) > 0
                    spans = int((gone[1:] & ~gone[:-1]).sum())
                    gone = gone[1:-1]
                    out.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
                else:
                    out.append((len(data), 0, 0, data))
            columns = [*zip(*out, strict=True)] if out else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], *map(pa.array, columns, kinds)], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return keep


def _judged(docs: DataFrame, least: int, group_rows: int) -> DataFrame:
    """n_bytes, n_removed, n_spans and kept of every text, with the other columns of ``docs`` in the struct ``row``."""
    if least < 4 * EDGE:
        raise ValueError(f"repeats need at least {4 * EDGE} bytes")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    docs = docs.select(others.alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_id"))
    heads = docs.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    found = stored(docs.select("text_id", "text").mapInArrow(emit_contexts(least), "key long, text_id long, places int"))
    counts = found.groupBy("key").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"), F.max("places").alias("most"), F.sum("places").alias("n"))
    shared = counts.filter("a <> b or most > 1").select("key", (F.col("n") > group_rows).alias("common"))
    keys = F.collect_set(F.when(~F.col("common"), F.col("key"))).alias("keys"), F.collect_set(F.when(F.col("common"), F.col("key"))).alias("common")
    wanted = found.join(shared, "key").groupBy("text_id").agg(*keys).join(heads.select("text_id", "first_id"), "text_id")
    # No id is below the least, so this keeps one copy; an equality would make the join shuffle texts by id as well.
    one_each = docs.join(wanted, "text_id").filter(F.coalesce(F.col("doc_id") <= F.col("first_id"), F.lit(True)))
    # Tasks get the same document columns wherever texts are joined, so that Spark shuffles the texts once.
    texts = one_each.select("row", "doc_id", "text", "text_id", "keys", "common")
    places = texts.mapInArrow(emit_places(least), "key long, text_id long, place int, around binary")
    ranges = places.repartition("key").sortWithinPartitions("key").mapInArrow(find_repeats(least), "text_id long, first int, size int")
    if not shared.filter("common").isEmpty():
        windows = texts.filter(F.size("common") > 0).mapInArrow(emit_windows(least), "hash long, text_id long, first int")
        again = windows.groupBy("hash").count().filter("count > 1")
        ranges = ranges.unionAll(windows.join(again, "hash").select("text_id", "first", F.lit(least).alias("size")))
    spans = ranges.groupBy("text_id").agg(F.collect_list(F.struct("first", "size")).alias("ranges"))
    judged = docs.join(heads.join(spans, "text_id", "left"), "text_id").select("row", "doc_id", "text", "text_id", "ranges", "copies")
    schema = T.StructType([judged.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    return judged.mapInArrow(keep_bytes(least), schema)


def without_repeats(docs: DataFrame, least: int = LEAST, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Documents without the bytes of any string of ``least`` bytes that also starts elsewhere.

    docs: doc_id and text; other columns are ignored.  A null text is empty.
    Strings are judged on the given texts, never cross documents, and may
    repeat within one.  Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the other bytes.
    """
    judged = _judged(docs.select("doc_id", "text"), least, group_rows)
    return judged.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def cut_repeats(docs: DataFrame, least: int = LEAST, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs``, all columns kept, with those bytes cut out of ``text``.

    A document of which nothing but white space is left goes; one that lost
    nothing stays as it was, but a null text becomes empty.  Where a cut falls inside a
    letter, a replacement character stands for its rest.
    """
    judged = _judged(docs, least, group_rows)
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    judged = judged.withColumn("left", left).filter((F.col("n_removed") == 0) | (F.trim("left") != ""))
    return judged.select(*[F.col("left").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def documents_without_byte_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    kept = without_repeats(read_documents(spark, data_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
