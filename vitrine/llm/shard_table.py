"""Placement of rows on shards by a permutation-filled lookup table.

Every shard lists the slots of a prime-sized table in an order of its own.
Taking turns, each claims its next free slot until the table is full.  A row's
key hashes to a slot and the slot names the shard.  Shards get equal shares to
within one slot, and adding or removing a shard moves few other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

TABLE_SIZE = 65537  # a prime far above the number of shards
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard index in each slot.  ``size`` must be prime, so that every preference order visits all slots."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one and at most the table size")
    if size < 2 or any(size % p == 0 for p in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size {size} is not prime")
    place, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:], "big") % (size - 1) + 1)
    table, free = [-1] * size, size
    while free:
        for i in range(len(shards)):
            while table[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % size
            table[place[i]] = i
            free -= 1
            if not free:
                break
    return table


def place_rows(
    rows: DataFrame,
    keys: Sequence[str],
    shards: Sequence[str] = SHARDS,
    size: int = TABLE_SIZE,
    without_key: Sequence[str] = (),
) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``, which replace columns of those names.

    The table is broadcast; its size is fixed, whatever the rows.  Equal keys
    share a shard, so repeated rows stay together.  Rows whose keys are all
    null are spread by the columns ``without_key``.
    """
    table = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*[F.lit(x) for x in shards])
    slots = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(table), ",")).alias("slot", "owner"))
    slots = slots.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    key = F.xxhash64(*keys)
    if without_key:
        key = F.when(F.coalesce(*[F.col(k).cast("string") for k in keys]).isNull(), F.xxhash64(*without_key)).otherwise(key)
    placed = rows.drop("shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slots), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows under ``path`` as one folder per shard of about ``files_per_shard`` files."""
    part = F.pmod(F.xxhash64(*[c for c, kind in placed.dtypes if "map<" not in kind]), F.lit(files_per_shard))
    placed.withColumn("_part", part).repartition("shard", "_part").drop("_part").write.partitionBy("shard").parquet(path)


def document_shards(spark, data_dir: str) -> DataFrame:
    """The shard of every document: doc_id, slot, shard."""
    return place_rows(read_table(spark, data_dir, "documents").select("doc_id"), ["doc_id"])
