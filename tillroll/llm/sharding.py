"""Assign documents to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Lookup table slots are spread evenly across shards. Adding or removing a shard remaps few keys besides its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

# Must be prime. It should stay the same between runs and be at least 100 times the number of shards.
TABLE_SIZE = 65_537
# Limits the size of the broadcast lookup table.
MAX_TABLE_SIZE = 2**21

Shards = Iterable[str] | Mapping[str, int]


def shard_names(count: int) -> list[str]:
    """Return `count` shard names. Increasing the count preserves existing names, and so most key assignments."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_maglev_table(shards: Shards, size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table by giving each shard its next preferred free slot, round-robin.

    A shard's preference list is a permutation of the slots that depends only on its name. If `shards` maps
    names to integer weights, each shard gets that many slots per round.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if min(weights.values(), default=0) < 1 or sum(weights.values()) > size:
        raise ValueError(
            "there must be shards, with positive weights that add up to no more than the table size"
        )
    preferences = {name: _slot_permutation(name, size) for name in weights}
    round_robin = cycle(name for name in sorted(weights) for _ in range(weights[name]))
    shard_by_slot: dict[int, str] = {}
    for name in islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(size)]


def build_lookup_df(
    spark: SparkSession, shards: Shards, size: int = TABLE_SIZE
) -> DataFrame:
    """Return the Maglev lookup table as a DataFrame with `size` rows of `slot` and `shard`."""
    table = build_maglev_table(shards, size)
    shard_ids = {name: index for index, name in enumerate(sorted(set(table)))}
    shard_id_array = split(lit(",".join(str(shard_ids[name]) for name in table)), ",")
    slots_df = spark.range(1, numPartitions=1).select(
        posexplode(shard_id_array).alias("slot", "number")
    )
    return slots_df.select(
        "slot", lit(list(shard_ids))[col("number").cast("int")].alias("shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    key_columns: Sequence[Column | str] = ("doc_id",),
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, overwriting any columns of those names.

    Assignment depends only on the key and the shards, so rows with equal keys, including null keys, go to the
    same shard even if their text is null, empty or very long. All rows and columns are preserved, including
    duplicate rows. Empty input produces empty output.
    """
    hashed_df = docs.select(
        struct("*").alias("row"),
        pmod(xxhash64(*key_columns), lit(size)).cast("int").alias("slot"),
    )
    sharded_df = hashed_df.join(
        broadcast(build_lookup_df(docs.sparkSession, shards, size)), "slot", "left"
    )
    row = col("row").withField("slot", col("slot")).withField("shard", col("shard"))
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet partitioned by shard, and read it back.

    Rebalancing by shard keeps the file count low while splitting large shards across several tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Permute the slots using an offset and step hashed from `name`. As `size` is prime, any step visits every slot."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(name.encode()).digest(), "big"), size
    )
    step = quotient % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))
