"""The prefix trie of a set of conversations, with what shared prefixes save.

Every distinct opening of one or more conversations is a node.  Conversations
are sorted by their turns, so that those with a common opening are neighbours.
Each task takes a range of them and joins neighbours by union-find, longest
common opening first: every merge makes the node where its members part.

A node that holds the first or last conversation of a range may go on in the
next one.  Such nodes, at most two paths a range, are kept apart under a digest
of their turns and merged over the range boundaries.  All counts are sums over
neighbours, so they add up, less what two ranges both count.

Edge cases: turns are ordered by number, nulls first, equal numbers by content;
a null role or text is empty, a row without conv_id is left out, and a repeated
row is one more turn.  Texts may be of any length: only their digests and
lengths are shuffled.  An empty table has no nodes.  A conversation's digests,
16 bytes a turn, must fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.texts import stored
from vitrine.sources.tables import read_table

DIGEST = 16  # bytes of a turn's digest
FAMILY = 100  # conversations that open like the first of them
OPENINGS = 6  # how many lengths a shared opening may have, 0 included
LIST_IDS = 2_000  # conversation ids handed over in one row where a node's list crosses ranges

LOCAL_SCHEMA = """range int, node binary, up binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,
 n_children bigint, n_leaves bigint, links bigint, above bigint, chars bigint, opens boolean, last_turns bigint, part int, ends string"""


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, turns (array of digest and length in code points), in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))
    ordered = F.sort_array(F.collect_list(turn))  # nulls come first
    known = conversations.filter("conv_id is not null")
    return known.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.digest, t.chars)).alias("turns"))


def with_shared_openings(lists: DataFrame) -> DataFrame:
    """Give conversations of one family the opening turns of its first one.

    Families are runs of FAMILY ids.  How many turns a conversation takes over,
    in place of as many of its own, follows from a checksum of its id.
    """
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % OPENINGS).cast("int")
    first = lists.filter(F.col("conv_id") % FAMILY == 0)
    first = first.select(F.col("conv_id").alias("family"), F.slice("turns", 1, OPENINGS - 1).alias("opening"))
    joined = lists.withColumn("family", family).join(first, "family", "left")
    opening = F.coalesce(F.slice("opening", F.lit(1), taken), F.slice("turns", 1, 0))
    own = F.slice("turns", taken + 1, F.greatest(F.size("turns") - taken, F.lit(0)))
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many digests two rows of digests have in common at the start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    if a[: high * DIGEST] == b[: high * DIGEST]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * DIGEST : middle * DIGEST] == b[low * DIGEST : middle * DIGEST]:
            low = middle
        else:
            high = middle
    return low


class RangeTrie:
    """Branching nodes over sorted conversations: leaves 0..n-1 stand for these, later nodes for merges.

    depth, least (smallest conv_id), members, links (characters shared with the
    sorted neighbour, summed over neighbours), leaves, children, ends (members
    that end at the node), first and last (sorted places), parent (-1: none).
    """

    def __init__(self, keys: list[bytes], ids: list[int], chars: np.ndarray, starts: np.ndarray):
        n = len(keys)
        self.depth = [len(k) // DIGEST for k in keys]
        self.least, self.members, self.links = list(ids), [1] * n, [0] * n
        self.leaves, self.children, self.ends = [0] * n, [0] * n, [1] * n
        self.first, self.last, self.parent = list(range(n)), list(range(n)), [-1] * n
        common = np.array([shared_turns(a, b) for a, b in zip(keys[:-1], keys[1:], strict=True)], dtype=np.int64)
        self.root, self.top = list(range(n)), list(range(n))  # union-find over conversations, and each set's node
        linked = chars[starts[1:-1] + common] if n > 1 else common
        for i in np.argsort(-common, kind="stable").tolist():
            self._join(i, i + 1, int(common[i]), int(linked[i]))

    def _find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def _join(self, i: int, j: int, depth: int, chars: int) -> None:
        a, b = self._find(i), self._find(j)
        node = self.top[a]
        if self.depth[node] > depth:
            node = self._above(node, depth)
        self._take(node, self.top[b], depth)
        self.links[node] += chars
        big, small = (a, b) if self.members[self.top[a]] >= self.members[self.top[b]] else (b, a)
        self.root[small] = big
        self.top[big] = node

    def _above(self, child: int, depth: int) -> int:
        """A new node at ``depth`` with one child."""
        node = len(self.depth)
        self.depth.append(depth)
        for values in (self.least, self.members, self.links, self.first, self.last):
            values.append(values[child])
        self.leaves.append(self.leaves[child] or 1)
        self.children.append(1)
        self.ends.append(0)
        self.parent.append(-1)
        self.parent[child] = node
        return node

    def _take(self, node: int, other: int, depth: int) -> None:
        """Add a neighbour's members: as one more child, or as equal conversations that end at the node too."""
        self.least[node] = min(self.least[node], self.least[other])
        self.members[node] += self.members[other]
        self.links[node] += self.links[other]
        self.last[node] = self.last[other]
        if self.depth[other] > depth:
            self.parent[other] = node
            self.children[node] += 1
            self.leaves[node] += self.leaves[other] or 1
        else:
            self.ends[node] += self.ends[other]
            self.depth[other] = -1  # absorbed


def _id_lists(ids: list[int]) -> Iterator[str]:
    for i in range(0, len(ids), LIST_IDS):
        yield ",".join(map(str, ids[i : i + LIST_IDS]))


def _path(key: bytes) -> list[bytes]:
    """A digest of each opening of a conversation, the empty one first."""
    state = hashlib.blake2b(digest_size=16)
    out = [state.digest()]
    for i in range(0, len(key), DIGEST):
        state.update(key[i : i + DIGEST])
        out.append(state.digest())
    return out


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one sorted range; those that may go on in another range carry their digest in ``node``."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    keys, ids = table.column("key").to_pylist(), table.column("conv_id").to_pylist()
    turns = np.array([len(k) // DIGEST for k in keys])
    starts = np.concatenate([[0], np.cumsum(turns + 1)])
    # chars[starts[i] + d]: code points of the first d turns of conversation i.
    steps = np.zeros(starts[-1], dtype=np.int64)
    inner = np.ones(len(steps), dtype=bool)
    inner[starts[:-1]] = False
    steps[inner] = table.column("chars").combine_chunks().flatten().to_numpy()
    total = np.cumsum(steps)
    chars = total - np.repeat(total[starts[:-1]], turns + 1)
    trie = RangeTrie(keys, ids, chars, starts)

    depth, parent = np.array(trie.depth), np.array(trie.parent)
    node = np.flatnonzero(depth >= 0)
    floor = np.where(parent[node] >= 0, depth[parent[node]], -1)
    # One row for each depth from just below the parent down to the node: between branches, a node has one child.
    copies = depth[node] - floor
    own = np.repeat(node, copies)
    at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(floor + 1, copies)
    bottom, top = at == depth[own], at == np.repeat(floor + 1, copies)
    least, members, links, leaves, children, ends, first, last = (
        np.array(x)[own] for x in (trie.least, trie.members, trie.links, trie.leaves, trie.children, trie.ends, trie.first, trie.last)
    )
    ends = np.where(bottom, ends, 0)
    up = np.where(top, parent[own], own)
    up_first, up_last = np.array(trie.first)[up], np.array(trie.last)[up]
    edge, up_edge = (first == 0) | (last == len(keys) - 1), ((up_first == 0) | (up_last == len(keys) - 1)) & (at > 0)
    paths = _path(keys[0]), _path(keys[-1])
    none = hashlib.sha256(b"").hexdigest()
    closed = [
        None if e else hashlib.sha256(",".join(map(str, ids[f : f + n])).encode()).hexdigest() if n else none
        for e, f, n in zip(edge.tolist(), first.tolist(), ends.tolist(), strict=True)
    ]
    known = (at > 0) & ~up_edge
    columns = {
        "range": pa.array(np.full(len(at), TaskContext.get().partitionId(), np.int32)),
        "node": pa.array([paths[f > 0][d] if e else None for e, f, d in zip(edge.tolist(), first.tolist(), at.tolist(), strict=True)], pa.binary()),
        "up": pa.array([paths[f > 0][d - 1] if e else None for e, f, d in zip(up_edge.tolist(), up_first.tolist(), at.tolist(), strict=True)], pa.binary()),
        "conv_id": pa.array(least),
        "depth": pa.array(at),
        "parent_conv_id": pa.array(np.array(trie.least)[up], mask=~known),
        "n_convs": pa.array(members),
        "n_children": pa.array(np.where(bottom, children, 1)),
        "n_leaves": pa.array(np.maximum(leaves, 1)),
        "links": pa.array(links),
        "above": pa.array(chars[starts[first] + np.maximum(at - 1, 0)]),
        "chars": pa.array(chars[starts[first] + at]),
        "opens": pa.array(first == 0),
        "last_turns": pa.array(np.full(len(at), turns[-1])),
        "part": pa.array(np.full(len(at), -1, np.int32)),
        "ends": pa.array(closed, pa.string()),
    }
    nodes = pa.table(columns)
    yield from nodes.to_batches(max_chunksize=10_000)
    for row in np.flatnonzero(edge & (ends > 0)).tolist():
        mine = ids[first[row] : first[row] + ends[row]]
        for part, listed in enumerate(_id_lists(mine)):
            line = nodes.slice(row, 1).to_pylist()[0] | {"part": part, "ends": listed}
            yield pa.RecordBatch.from_pylist([line], schema=nodes.schema)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's lists of ids, which arrive in order; one list is in memory at a time."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, listed in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(listed.encode())
            else:
                state.update(b"," + listed.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends"])


def _merge_over_boundaries(edge: DataFrame) -> DataFrame:
    """One row per node out of its parts in several ranges."""
    before = F.lag(F.struct("range", "last_turns")).over(Window.partitionBy("node").orderBy("range"))
    # The longest opening that a range's first conversation shares with the range before it.
    shared = (
        edge.select("range", "depth", "chars", before["last_turns"].alias("ended"))
        .filter("ended is not null")
        .groupBy("range")
        .agg(F.max(F.struct("depth", "chars", "ended")).alias("b"))
    )
    parts = edge.join(shared, "range", "left")
    crosses = F.coalesce(F.col("opens") & (F.col("depth") <= F.col("b.depth")), F.lit(False))
    return (
        parts.groupBy("node", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.max("up").alias("up"),
            F.sum("n_convs").alias("n_convs"),
            F.sum(F.col("n_children") - F.when(crosses & (F.col("b.depth") > F.col("depth")), 1).otherwise(0)).alias("n_children"),
            F.sum(F.col("n_leaves") - F.when(crosses & (F.col("b.depth") == F.col("b.ended")), 1).otherwise(0)).alias("n_leaves"),
            F.sum(F.col("links") + F.when(crosses, F.col("b.chars")).otherwise(0)).alias("links"),
            F.max("above").alias("above"),
        )
    )


def prefix_trie(lists: DataFrame) -> DataFrame:
    """All nodes of the trie over ``lists`` (conv_id, turns as made by ``turn_lists``), one row each.

    conv_id: the smallest member; depth; parent_conv_id: the parent's smallest
    member; n_convs, n_children, n_leaves; saved_tokens: the characters of the
    subtree's turns that need not be stored again for each further member;
    ends_sha256: digest of the ids that end at the node.
    """
    key = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t.digest)), ""))
    rows = lists.select("conv_id", key.alias("key"), F.col("turns.chars").alias("chars"))
    ranges = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    local = stored(ranges.mapInArrow(_range_nodes, LOCAL_SCHEMA))

    nodes, lists_of_ids = local.filter("part < 0"), local.filter("part >= 0")
    edge = nodes.filter("node is not null")
    merged = _merge_over_boundaries(edge)
    in_order = lists_of_ids.repartition("node").sortWithinPartitions("node", "range", "part").select("node", "ends")
    digests = in_order.mapInArrow(_list_digests, "node binary, ends string")
    merged = stored(merged.join(digests, "node", "left"))

    ids = merged.select("node", F.col("conv_id").alias("parent_conv_id"))
    over = merged.drop("node").join(ids.withColumnRenamed("node", "up"), "up", "left")
    # A node inside a range finds its parent among that range's own copies, so no parent is a hot key.
    copies = edge.select("range", "node").join(ids, "node").withColumnRenamed("node", "up")
    inside = nodes.filter("node is null")
    below = inside.filter("up is not null").drop("parent_conv_id").join(copies, ["range", "up"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "links", "above", "ends"]
    every = over.select(columns).unionAll(inside.filter("up is null").select(columns)).unionAll(below.select(columns))
    saved = F.col("links") - (F.col("n_convs") - 1) * F.col("above")
    ends = F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256))
    return every.select(*columns[:6], saved.alias("saved_tokens"), ends.alias("ends_sha256"))


def conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of the conversations table, once families share their openings."""
    return prefix_trie(with_shared_openings(turn_lists(read_table(spark, data_dir, "conversations"))))
