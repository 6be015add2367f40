"""Exact top-k inner-product search with dual cover trees.

Queries and data are partitioned into blocks of bounded size, and each block is indexed once as a cover tree. Each
task searches a group of query trees against a group of data trees, and Spark merges the per-group top-k matches.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.arrays import serialize_arrays, deserialize_arrays
from tillroll.llm.cover_tree import CoverTree, DualTreeSearch, build_cover_tree
from tillroll.sources.scratch import materialize

# Approximate number of vector components per data tree. Query trees hold a quarter as many.
TREE_CELLS = 2**18
# Larger block groups reduce tree replication and improve pruning; smaller ones give more, smaller tasks.
_MAX_BLOCKS_PER_GROUP = 64
_MIN_BLOCKS_PER_DATA_GROUP = 8
# Minimum vector dimension assumed when sizing blocks, which bounds the number of points per tree.
_MIN_WIDTH = 32
_BLOCK_GROUP_COLUMNS = ("query_lane", "data_lane")


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, tree_cells: int = TREE_CELLS
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an integer array `vector`, such as the output of `quantize`; other
    columns are ignored. A query never matches its own id, and ties go to the smaller id. Rows with a null id,
    vector or component are dropped, and duplicate ids keep their maximum vector. Shorter vectors are
    zero-padded, and scores that overflow a long saturate. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_trees, num_query_blocks = _build_cover_trees(queries, tree_cells // 4)
    data_trees, num_data_blocks = _build_cover_trees(data, tree_cells)
    target_tasks = 4 * data.sparkSession.sparkContext.defaultParallelism
    blocks_per_group = min(
        math.isqrt(num_query_blocks * num_data_blocks // target_tasks) or 1,
        _MAX_BLOCKS_PER_GROUP,
    )
    num_query_groups = math.ceil(num_query_blocks / blocks_per_group)
    num_data_groups = math.ceil(
        num_data_blocks / max(blocks_per_group, _MIN_BLOCKS_PER_DATA_GROUP)
    )

    def explode_group_ids(num_groups: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_groups - 1)))

    query_side = query_trees.select(
        col("block") % num_query_groups, explode_group_ids(num_data_groups), "tree"
    ).toDF(*_BLOCK_GROUP_COLUMNS, "tree")
    data_side = data_trees.select(
        explode_group_ids(num_query_groups), col("block") % num_data_groups, "tree"
    ).toDF(*_BLOCK_GROUP_COLUMNS, "tree")
    cogrouped = query_side.groupBy(*_BLOCK_GROUP_COLUMNS).cogroup(
        data_side.groupBy(*_BLOCK_GROUP_COLUMNS)
    )
    matches = cogrouped.applyInArrow(
        partial(_search_block_groups, k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _build_cover_trees(vectors: DataFrame, tree_cells: int) -> tuple[DataFrame, int]:
    """Materialize one `tree` per `block` of valid vectors, and return the trees and the block count."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.where(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
    deduplicated = materialize(
        valid.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )
    num_vectors, max_dim = deduplicated.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = num_vectors * max(max_dim or 0, _MIN_WIDTH) // tree_cells + 1
    partitioned = deduplicated.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    return (
        materialize(
            partitioned.groupBy("block").applyInArrow(
                _build_tree, "block long, tree binary"
            ),
            "trees",
        ),
        num_blocks,
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    components = pc.list_flatten(rows["vector"]).to_numpy()
    # Trees are replicated to many tasks, so use the smallest integer dtype that fits.
    dtype = np.min_scalar_type(
        min(components.min(initial=-1), -1 - components.max(initial=0))
    )
    points = np.zeros((len(lengths), lengths.max()), dtype)
    points[np.arange(points.shape[1]) < lengths[:, None]] = components
    return pa.table(
        {
            "block": rows["block"][:1],
            "tree": [
                serialize_arrays(build_cover_tree(rows["vec_id"].to_numpy(), points))
            ],
        }
    )


def _search_block_groups(
    k: int, query_trees: pa.Table, data_trees: pa.Table
) -> pa.Table:
    matches = [np.zeros((0, 3), np.int64)]
    for query_tree in query_trees["tree"]:
        search = DualTreeSearch(CoverTree(*deserialize_arrays(query_tree.as_py())), k)
        for data_tree in data_trees["tree"]:
            search.search(CoverTree(*deserialize_arrays(data_tree.as_py())))
        matches.append(search.matches())
    return pa.table(
        list(np.concatenate(matches).T), names=["query_id", "vec_id", "score"]
    )
