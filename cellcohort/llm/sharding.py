"""Even, stable placement of rows on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by its own permutation; shards
take turns claiming their next free slot until the table is full (Eisenbud et al.,
2016). Shards get equal numbers of slots, and adding or removing a shard moves few
others. A row's shard is that of the slot its key hashes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each of ``size`` slots; ``size`` must be a prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and no more than the slots")
    if size < 2 or any(size % i == 0 for i in range(2, int(size**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    following = [zlib.crc32(f"start {s}".encode()) % size for s in shards]
    steps = [zlib.crc32(f"step {s}".encode()) % (size - 1) + 1 for s in shards]
    slots, free = [-1] * size, size
    while free:
        for k in range(min(len(shards), free)):
            while slots[following[k]] >= 0:
                following[k] = (following[k] + steps[k]) % size
            slots[following[k]] = k
        free -= min(len(shards), free)
    return slots


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows of ``slot`` and ``shard``: ``size`` rows, whatever the data."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, placed by the hash of ``key``.

    Repeated keys share a shard, and so do all null keys. Columns of these names that
    ``rows`` already has are replaced. The table has a fixed number of rows, so it is
    broadcast and no row is shuffled.
    """
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slot_table(rows.sparkSession, shards, size)), "slot").select(*placed.columns, "shard")
