"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints within a small Hamming distance match exactly on several bit blocks, so each combination of blocks
defines a bucket, and searching only within buckets misses no matches. Buckets are partitioned into shards of
bounded size, each bucket is indexed as a BK-tree, and a shard's trees are sent to the tasks that hold its
fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillroll.llm.arrays import serialize_arrays, deserialize_arrays
from tillroll.llm.bk_tree import BkForest, build_forest
from tillroll.llm.chunks import make_text_udf
from tillroll.llm.documents import DOCUMENT_KEY_COLUMN, document_key, to_keyed_rows
from tillroll.llm.spanning import ForestSearch, find_spanning_edges
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 2**15

# Target bucket size for unrelated fingerprints, used to choose the number of bit blocks.
_BUCKET_SIZE = 256
_SHINGLE_BATCH_SIZE = 2**15


def simhash(
    spark: SparkSession, text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, so a tie gives 0. Text shorter than a shingle is treated as one shingle.
    Null and blank texts have fingerprint 0.
    """

    def fingerprint_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            packed = b"".join(
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            )
            yield pa.array(np.frombuffer(packed, np.int64))

    return make_text_udf(spark, fingerprint_chunks, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and sharing an id does not connect
    two rows. `component_id` is null only if all ids in the group are null. Texts may have any length, other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    grouped = _with_group_representatives(fingerprints, max_distance, shard_size)
    return grouped.select(
        f"{DOCUMENT_KEY_COLUMN}.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`, preserving all columns.

    Ties on id are broken by text hash, then arbitrarily, so exactly one row is kept per group.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _with_group_representatives(
        fingerprints, max_distance, shard_size
    ).where(col(DOCUMENT_KEY_COLUMN) == col("leader"))
    representatives = materialize(
        representatives.groupBy(DOCUMENT_KEY_COLUMN).count(),
        "leaders",
        expected_rows=fingerprints.count(),
    )
    deduplicated = lookup_join(
        to_keyed_rows(docs),
        representatives.where(col("count") == 1),
        DOCUMENT_KEY_COLUMN,
        "left_semi",
    )
    # Only rows with duplicate keys need to carry their text through an aggregation.
    duplicate_keys = representatives.where(col("count") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(
                to_keyed_rows(docs), duplicate_keys, DOCUMENT_KEY_COLUMN, "left_semi"
            ).dropDuplicates([DOCUMENT_KEY_COLUMN])
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Build edges (`node`, `hub`) between distinct fingerprints that preserve the similarity graph's connectivity.

    Each task computes only a spanning forest, which avoids comparing or emitting all pairs in a dense group.
    """
    count = fingerprints.count()
    masks = block_masks(count, max_distance)
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    members = members.withColumn(
        "shard", pmod("bucket", lit(count * len(masks) // shard_size + 1))
    )

    # Split skewed shards into sub-partitions; each pair of sub-partitions is one search task.
    split_counts = members.groupBy("shard").agg(
        ceil(F.count("*") / (2 * shard_size)).alias("pieces")
    )
    members = lookup_join(
        members, materialize(split_counts.where(col("pieces") > 1), "crowded"), "shard"
    ).fillna({"pieces": 1})
    members = members.withColumn("piece", pmod(xxhash64("fingerprint"), "pieces"))
    schema = "shard long, piece long, pieces long, members binary, trees binary"
    shards = materialize(
        members.groupBy("shard", "piece", "pieces").applyInArrow(_build_shard, schema),
        "trees",
    )

    high_ids = sequence("piece", col("pieces") - 1)
    low_ids = sequence(lit(0), "piece")
    low_side = shards.withColumn("low", col("piece")).withColumn(
        "high", explode(high_ids)
    )
    high_side = shards.withColumn("high", col("piece")).withColumn(
        "low", explode(low_ids)
    )
    # Pairs of different sub-partitions are searched in both directions.
    join_keys = ["shard", "low", "high"]
    is_cross_partition = col("low") != col("high")
    trees = low_side.select(
        *join_keys,
        "trees",
        when(is_cross_partition, col("members")).alias("return_members"),
    )
    queries = high_side.select(
        *join_keys,
        "members",
        when(is_cross_partition, col("trees")).alias("return_trees"),
    )
    # Spark broadcasts the trees if their materialized size is within the broadcast threshold, and shuffles otherwise.
    searches = queries.join(trees, join_keys).select(
        *(
            array_compact(array(name, f"return_{name}")).alias(name)
            for name in ("members", "trees")
        )
    )
    return searches.mapInArrow(
        partial(_search_shards, max_distance), "node long, hub long"
    )


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match under at least one mask.

    Larger inputs use more and wider masks. This affects performance only, not which fingerprints are connected.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    target_bits = math.log2(max(count / _BUCKET_SIZE, 1))
    blocks_per_mask = next(
        (
            blocks
            for blocks in (1, 2, 3)
            if 64 * blocks / (blocks + max_distance) >= target_bits
        ),
        4,
    )
    block_count = blocks_per_mask + max_distance
    blocks = [
        sum(1 << bit for bit in range(offset, 64, block_count))
        for offset in range(block_count)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = len(words) - width + 1
    for _ in range(0, shingle_count, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(docs.sparkSession, "text", shingle_words)
    return materialize(
        docs.select(document_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )


def _with_group_representatives(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add a `leader` column holding the minimum document key in each row's group."""
    row_count = fingerprints.count()
    checkpoint = partial(materialize, expected_rows=row_count)
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(DOCUMENT_KEY_COLUMN).alias("first")
        ),
        "distinct",
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance, shard_size), row_count
    )
    connected = checkpoint(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "linked",
    )
    representatives = lookup_join(
        connected.drop("first"),
        connected.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    lookup = distinct.join(representatives, "fingerprint", "left")
    return lookup_join(
        fingerprints,
        lookup.select("fingerprint", coalesce("leader", "first").alias("leader")),
        "fingerprint",
    )


def _build_shard(rows: pa.Table) -> pa.Table:
    members = rows["bucket"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    group_keys = {name: rows[name][:1] for name in ("shard", "piece", "pieces")}
    return pa.table(
        {
            **group_keys,
            "members": [serialize_arrays(members)],
            "trees": [serialize_arrays(build_forest(*members))],
        }
    )


def _search_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, trees in zip(batch["members"], batch["trees"]):
            serialized = zip(members.as_py(), trees.as_py())
            searches = [
                ForestSearch(
                    *deserialize_arrays(queries), BkForest(*deserialize_arrays(forest))
                )
                for queries, forest in serialized
            ]
            nodes, hubs = find_spanning_edges(searches, max_distance)
            yield pa.record_batch(
                {"node": nodes.view(np.int64), "hub": hubs.view(np.int64)}
            )
