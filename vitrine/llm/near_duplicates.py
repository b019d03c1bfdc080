"""Near-duplicate documents: bottom-k sketches, inverted lists and exact Jaccard similarity.

One hash function maps word shingles to numbers; a document's sketch is its k
smallest.  Documents with equal shingle sets are one class.  Inverted lists of
the retained values tell how much of each sketch others share.  A class with
too little has no partner; of the rest only the rarest shared values can be the
place where two partners meet, and lists of these give clusters of candidates.
Each cluster's members are held against one leader first, then those without a
link against all others, in blocks, by sketch and by full shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.components import components
from vitrine.llm.hashing import PrefixHash, U64, Words, mix
from vitrine.llm.texts import pieces, read_documents, stored

SHINGLE = 5  # words
SIMILARITY = 80  # percent
SKETCH = 64
#: Retained values that two similar sketches share.  At a similarity of exactly 0.8 fewer occur once in two million pairs.
SHARED = 32
#: Least estimate of similarity from a union's sketch that still gets an exact comparison, with the same margin.
ESTIMATE = 0.5
BLOCK_ROWS = 1_000
COLUMNS = 2_048


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin.

    A text with fewer words than a shingle has all its words as its only one.
    """
    words = Words(texts, lower=True)
    start = np.arange(len(words.hashes))
    row = np.repeat(np.arange(len(texts)), words.counts())
    end = np.minimum(start + size, words.first[1:][row])
    whole = (end - start == size) | (start == words.first[:-1][row])
    start, end, row = start[whole], end[whole], row[whole]
    hashes = PrefixHash(words.hashes).of(start, end).view(np.int64)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def sketches(text: Column, size: int) -> Column:
    """n_shingles, set_id (equal for equal shingle sets) and the sketch of a text column."""

    @F.arrow_udf("n_shingles long, set_id long, sketch array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for part in pieces(texts):
            hashes, first = shingle_sets(part, size)
            counts = np.diff(first)
            sums = np.concatenate([[U64(0)], np.cumsum(mix(hashes.view(U64)))])
            ids = mix(sums[first[1:]] - sums[first[:-1]] + counts.astype(U64)).view(np.int64)
            place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
            kept = lists(hashes[place < SKETCH], np.concatenate([[0], np.cumsum(np.minimum(counts, SKETCH))]))
            parts.append(pa.StructArray.from_arrays([pa.array(counts), pa.array(ids), kept], ["n_shingles", "set_id", "sketch"]))
        return pa.concat_arrays(parts)

    return sketch(text)


def full_sets(text: Column, size: int) -> Column:
    """All shingle hashes of a text column, ascending."""

    @F.arrow_udf("array<long>")
    def full(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([lists(*shingle_sets(part, size)) for part in pieces(texts)])

    return full(text)


def similar(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which sets of a are similar to which of b, exactly.  Unions are estimated from sketches first."""
    sizes = [np.array([len(x) for x in side]) for side in (a, b)]
    linked = 100 * np.minimum.outer(*sizes) >= SIMILARITY * np.maximum.outer(*sizes)
    if linked.sum() <= 64:
        for i, j in np.argwhere(linked):
            low = np.union1d(a[i][:SKETCH], b[j][:SKETCH])[:SKETCH]
            both = np.isin(low, a[i], assume_unique=True) & np.isin(low, b[j], assume_unique=True)
            n = len(np.intersect1d(a[i], b[j], assume_unique=True)) if both.mean() >= ESTIMATE else 0
            linked[i, j] = 100 * n >= SIMILARITY * (len(a[i]) + len(b[j]) - n)
        return linked
    flat = [np.concatenate(side) for side in (a, b)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]
    vocabulary = np.intersect1d(*flat)
    at = [np.searchsorted(vocabulary, x) for x in flat]
    known = [vocabulary[np.minimum(i, len(vocabulary) - 1)] == x for i, x in zip(at, flat, strict=True)] if len(vocabulary) else [np.zeros(len(x), bool) for x in flat]
    order = [np.flatnonzero(k)[np.argsort(i[k], kind="stable")] for i, k in zip(at, known, strict=True)]
    common = np.zeros(linked.shape, dtype=np.float32)
    for low in range(0, len(vocabulary), COLUMNS):
        tables = []
        for i, row, by, n in zip(at, rows, order, sizes, strict=True):
            some = by[np.searchsorted(i[by], low) : np.searchsorted(i[by], low + COLUMNS)]
            tables.append(np.zeros((len(n), COLUMNS), dtype=np.float32))
            tables[-1][row[some], i[some] - low] = 1
        common += tables[0] @ tables[1].T
    return linked & (100 * common >= SIMILARITY * (np.add.outer(*sizes) - common))


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (row, column) that connect whatever the links between rows and columns connect."""
    rows, columns = np.ones(linked.shape[0], dtype=bool), np.ones(linked.shape[1], dtype=bool)
    for start in range(len(rows)):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            i = waiting.pop()
            for j in np.flatnonzero(linked[i] & columns).tolist():
                columns[j] = False
                yield i, j
                for other in np.flatnonzero(linked[:, j] & rows).tolist():
                    rows[other] = False
                    waiting.append(other)
                    yield other, j


def link_block(loose: pa.Table, members: pa.Table) -> pa.Table:
    """Links between the loose members and the members of the same clusters in one block."""
    sides = []
    for table in (loose, members):
        table = table.sort_by("cluster").combine_chunks()
        values = table["shingles"].combine_chunks() if len(table) else pa.array([], pa.list_(pa.int64()))
        flat, bounds = values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(values.value_lengths().to_numpy())]).astype(np.int64)
        sides.append((table["cluster"].to_numpy(), table["set_id"].to_numpy(), [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]))
    found: list[tuple[int, int]] = []
    for cluster in np.unique(sides[0][0]):
        (ids_a, a), (ids_b, b) = ((ids[i:j], sets[i:j]) for clusters, ids, sets in sides for i, j in [np.searchsorted(clusters, [cluster, cluster + 1])])
        if a and b:
            found += [(int(ids_a[i]), int(ids_b[j])) for i, j in forest(similar(a, b)) if ids_a[i] != ids_b[j]]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """Classes that may have a similar one, with the least class of their cluster: set_id, cluster."""
    entries = classes.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    known = entries.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = entries.join(known, "value").groupBy("set_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"))
    least = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * SIMILARITY / 100)).cast("int")
    rarest = F.slice("shared", F.lit(1), F.size("shared") - least + 1)
    meeting = stored(shared.filter(F.size("shared") >= least).select("set_id", F.explode(rarest).alias("at")).select("set_id", "at.value"))
    heads = meeting.groupBy("value").agg(F.min("set_id").alias("head"))
    clusters = components(meeting.join(heads, "value").select("set_id", "head"))
    return clusters.select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The near-duplicate group of each document: doc_id, text_id, n_shingles, component_id, first.

    docs: doc_id (long) and text; other columns are ignored.  Documents are
    linked when their sets of ``shingle`` lower-cased words have a Jaccard
    similarity of 0.8 or more; component_id is the least doc_id that links
    lead to.  A document without words is linked with nothing.  text_id is a
    hash of the text, which tells apart texts that share a doc_id, and first
    marks the one text of each group to keep.  Null ids come last.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    found = docs.select("doc_id", "text_id", sketches(F.col("text"), shingle).alias("s"))
    found = stored(found.select("doc_id", "text_id", "s.*"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("first")
    classes = found.filter("n_shingles > 0").groupBy("set_id", "n_shingles").agg(first, F.first("sketch").alias("sketch"))
    clusters = stored(candidate_clusters(classes.select("set_id", "n_shingles", "sketch")))

    firsts = found.filter("n_shingles > 0").groupBy("set_id").agg(first).select("set_id", "first.doc_id", "first.text_id")
    wanted = clusters.join(firsts, "set_id").withColumnRenamed("doc_id", "first_id")
    texts = docs.join(wanted, "text_id").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    members = stored(texts.select("cluster", "set_id", full_sets(F.col("text"), shingle).alias("shingles")))

    leaders = members.filter("set_id = cluster").select("cluster", F.col("shingles").alias("leader"))
    both = F.size(F.array_intersect("shingles", "leader"))
    linked = 100 * both >= SIMILARITY * (F.size("shingles") + F.size("leader") - both)
    judged = stored(members.join(leaders, "cluster").select("cluster", "set_id", linked.alias("linked")))
    open_ = judged.groupBy("cluster").agg(F.count("*").alias("n"), F.count(F.when(~F.col("linked"), 1)).alias("loose")).filter("loose > 0")
    groups = max(1, -(-judged.count() // BLOCK_ROWS))
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    bucket = F.when(F.col("n") <= BLOCK_ROWS, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(F.col("cluster"))
    rows = members.join(judged, ["cluster", "set_id"]).join(open_.select("cluster", bucket.alias("bucket"), parts.alias("parts")), "cluster")
    own, every = F.pmod(F.xxhash64("set_id"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    loose = rows.filter(~F.col("linked")).select("bucket", own.cast("int").alias("i"), every.alias("j"), "cluster", "set_id", "shingles")
    others = rows.select("bucket", every.alias("i"), own.cast("int").alias("j"), "cluster", "set_id", "shingles")
    others = others.toDF(*others.columns)  # columns of their own, for the join with rows of the same table
    links = loose.groupBy("bucket", "i", "j").cogroup(others.groupBy("bucket", "i", "j")).applyInArrow(link_block, "a long, b long")
    links = links.unionAll(judged.filter("linked and set_id <> cluster").select("set_id", "cluster"))

    roots = components(links)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    least = roots.withColumnRenamed("node", "set_id").join(firsts, "set_id").groupBy("root").agg(F.min(order).alias("least"))
    grouped = roots.join(least, "root").select(F.col("node").alias("set_id"), "least")
    known = firsts.withColumn("own", order).join(grouped, "set_id", "left").select("set_id", F.coalesce("least", "own").alias("least"))
    out = found.select("doc_id", "text_id", "n_shingles", "set_id").join(known, "set_id", "left")
    is_first = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_id") == F.col("least.text_id"))
    linked = F.col("n_shingles") > 0
    component = F.when(linked, F.col("least.doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    return out.select("doc_id", "text_id", "n_shingles", component, (~linked | is_first).alias("first"))


def one_of_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs``, all columns kept, with one document of each near-duplicate group.

    It is the one with the least doc_id.  Rows with equal doc_id and text are one document.
    """
    first = near_duplicate_groups(docs, shingle).filter("first").select(F.struct("doc_id", "text_id").alias("_key")).distinct()
    keyed = docs.select(F.struct("*").alias("_row"), F.struct("doc_id", F.xxhash64("text").alias("text_id")).alias("_key"))
    number = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return keyed.join(first, "_key", "left_semi").withColumn("_number", number).filter("_number = 1").select("_row.*")


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words: doc_id, n_shingles, component_id, kept."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), shingle=4)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
