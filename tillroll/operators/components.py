"""Connected components of records that are linked by shared keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task contracts at once, to bound memory use.
_MAX_BUFFERED_BATCHES = 100


def cluster_by_shared_keys(
    records: DataFrame, record_keys: DataFrame, id_col: str
) -> DataFrame:
    """Add a `component` id common to all records that are transitively connected by shared keys.

    `record_keys` contains the record id in `id_col`; its other columns form a composite key. Records that
    share a key are linked to the one with the minimum id, so a key with n records produces n - 1 edges.
    The component id is the id of an arbitrary member.
    """
    key_cols = [name for name in record_keys.columns if name != id_col]
    hubs = record_keys.groupBy(*key_cols).agg(
        F.min(id_col).alias("hub"), F.max(id_col).alias("_last")
    )
    shared_keys = lookup_join(
        record_keys, hubs.where(col("hub") != col("_last")), key_cols, "inner"
    )
    labels = connected_components(shared_keys.select(col(id_col).alias("node"), "hub"))
    labelled = records.join(labels.withColumnRenamed("node", id_col), id_col, "left")
    return labelled.withColumn("component", coalesce("component", id_col))


def connected_components(
    edges: DataFrame, expected_rows: int | None = None
) -> DataFrame:
    """Return the `component` of every `node` connected to another node by an edge (`node`, `hub`).

    Each iteration contracts every node into the lowest-hash node reachable within one partition of the
    edges. Reseeding the hash shrinks any graph by a constant factor per iteration, so the iteration count is
    logarithmic in component size and independent of diameter. Fully contracted components are removed from
    the graph. `expected_rows` is passed to `materialize` to size each iteration's output files.
    """
    node_type = edges.schema["node"].dataType.simpleString()
    mappings = []
    checkpoint = partial(materialize, expected_rows=expected_rows)
    edges = _simplify_edges(edges)
    for seed in count():
        hashed = edges.hint("rebalance", "hub").withColumns(
            {
                f"{endpoint}_hash": xxhash64(lit(seed), endpoint)
                for endpoint in ("node", "hub")
            }
        )
        star_edges = checkpoint(
            hashed.mapInPandas(
                _make_local_contraction(), f"node {node_type}, hub {node_type}"
            ),
            "stars",
        )
        min_hash_hub = F.min(struct(xxhash64(lit(seed), "hub"), "hub"))["hub"]
        mapping = star_edges.groupBy("node").agg(min_hash_hub.alias("component"))
        mappings.append(mapping)
        edges = checkpoint(
            _simplify_edges(
                _relabel_nodes(
                    _relabel_nodes(star_edges, mapping, "node"), mapping, "hub"
                )
            ),
            "edges",
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        labels = _relabel_nodes(prev_mapping, labels, "component")
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    oriented = edges.select(
        greatest("node", "hub").alias("node"), least("node", "hub").alias("hub")
    )
    return oriented.where(col("node") != col("hub")).distinct()


def _relabel_nodes(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace node ids in `column` with their components from `labels`, leaving unmatched ids unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_name"))
    return (
        lookup_join(df, lookup, column)
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def _make_local_contraction() -> (
    Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
):
    """Return a function that maps each node to the lowest-hash node reachable through the buffered edges.

    It is a closure so that Spark serializes it by value for executors that do not have this package installed.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            edges = pd.concat(chunk)
            endpoints = np.concatenate([edges["node"], edges["hub"]])
            hash_order = np.argsort(
                np.concatenate([edges["node_hash"], edges["hub_hash"]])
            )
            codes = np.empty(len(endpoints), dtype=np.int64)
            codes[hash_order], nodes = pd.factorize(endpoints[hash_order])
            left, right = np.split(codes, 2)
            root = np.arange(len(nodes))
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                left, right = root[left], root[right]
            yield pd.DataFrame({"node": nodes, "hub": nodes[root]})

    return contract_partition
