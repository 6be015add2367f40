"""Streaming top-N rows per key, tracked in Spark's state store and emitted as a changelog with retractions."""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, isnotnull, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each state entry covers 2**6 consecutive IDs, which bounds its size and reduces UDF calls when IDs are dense.
_BUCKET_BITS = 6
# Fixed-width timestamp strings sort in the same order as Spark timestamps.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class Ranking:
    """A top-N specification: the first `count` rows per `key`, sorted by `order` and deduplicated on `distinct_in`.

    Nulls sort lowest. The first `key` column must be an integer ID, and `order` must list all other columns.
    """

    key: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    count: int = 1
    distinct_in: Sequence[str] = ()

    def leaders(self, json_rows: Iterable[str]) -> dict[int, set[str]]:
        """Return the top-N JSON-encoded rows for each key, grouped by ID."""
        rows = {text: json.loads(text) for text in json_rows}
        sort_keys = {
            text: [(row[name] is not None, row[name]) for name in self.order]
            for text, row in rows.items()
        }
        seen_by_key = defaultdict(set)
        top_rows = defaultdict(set)
        for text in sorted(rows, key=sort_keys.get, reverse=self.descending):
            key, dedup_key = (
                tuple(rows[text][name] for name in columns)
                for columns in (self.key, self.distinct_in)
            )
            if len(seen_by_key[key]) < self.count and dedup_key not in seen_by_key[key]:
                seen_by_key[key].add(dedup_key)
                top_rows[key[0]].add(text)
        return top_rows


def top_n_changes(stream: DataFrame, ranking: Ranking) -> DataFrame:
    """For each ID whose top-N rows change in a batch, emit the old rows with `sign` -1 and the new rows with 1.

    Requires update output mode. An aggregation would emit only the new rows. Rows are reduced to a local top N before
    the shuffle to avoid skew from hot keys, and each batch reads state only for the IDs it contains.
    """

    def filter_local_top_n(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            top_rows = set(chain.from_iterable(ranking.leaders(pdf["row"]).values()))
            yield pdf[pdf["row"].isin(top_rows)].drop_duplicates()

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = current = ranking.leaders(state.get[0] if state.exists else [])
        for pdf in pdfs:
            current = ranking.leaders(chain(pdf["row"], *current.values()))
        state.update((list(chain.from_iterable(current.values())),))
        changed_ids = [id_ for id_ in current if current[id_] != previous[id_]]
        signed_rows = (-1, previous), (1, current)
        change_rows = [
            (text, sign)
            for sign, top_rows in signed_rows
            for id_ in changed_ids
            for text in top_rows[id_]
        ]
        if change_rows:
            yield pd.DataFrame(change_rows, columns=["row", "sign"])

    keyed = stream.where(isnotnull(ranking.key[0])).select(
        shiftright(ranking.key[0], _BUCKET_BITS).alias("bucket"),
        to_json(struct("*"), _JSON_OPTIONS).alias("row"),
    )
    buckets = keyed.mapInPandas(filter_local_top_n, keyed.schema).groupBy("bucket")
    changes = buckets.applyInPandasWithState(
        update_state,
        "row string, sign int",
        "rows array<string>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(
        from_json("row", stream.schema, _JSON_OPTIONS).alias("row"), "sign"
    ).select("row.*", "sign")
