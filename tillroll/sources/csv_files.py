"""CSV readers and writers that round-trip string values losslessly.

The files follow RFC 4180: quotes are escaped by doubling and backslashes are literal. An empty field is null,
while `""` is the empty string.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    row_number,
    shiftright,
    sort_array,
    struct,
    to_csv,
    when,
)

from tillroll.operators.joins import repartition_by_keys
from tillroll.operators.ordering import ORDINAL, with_ordinal
from tillroll.sources import files
from tillroll.sources.schemas import to_ddl

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Sorted files are assembled from blocks of at most 2**8 lines.
_BLOCK_BITS = 8


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV with a header. The output directory must not already exist."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def write_sorted_csv_files(
    df: DataFrame, path: str, partition_col: str, order_by: Sequence[str]
) -> None:
    """Write one sorted CSV file with a header per value of `partition_col`, each in its own directory.

    Sorting and encoding are distributed across tasks by range, regardless of partition skew.
    The task that writes a file only concatenates pre-encoded blocks of text.
    """
    data_cols = [name for name in df.columns if name != partition_col]
    line = to_csv(
        struct(*data_cols),
        {option: str(value) for option, value in _CSV_OPTIONS.items()},
    )
    sort_cols = [partition_col, *order_by]
    lines = with_ordinal(
        df.select(*sort_cols, line.alias("line")), sort_cols, ties=["line"]
    )
    block_text = array_join(
        sort_array(collect_list(struct(ORDINAL, "line")))["line"], "\n"
    )
    block_id = shiftright(ORDINAL, _BLOCK_BITS).alias("block")
    blocks = lines.groupBy(partition_col, block_id).agg(block_text.alias("text"))

    repartitioned = repartition_by_keys(blocks, partition_col)
    is_first_block = (
        row_number().over(Window.partitionBy(partition_col).orderBy("block")) == 1
    )
    output = repartitioned.select(
        partition_col,
        concat_ws("\n", when(is_first_block, ",".join(data_cols)), "text"),
    )
    output.write.option("maxRecordsPerFile", 0).partitionBy(partition_col).text(path)
    for part_file in files.glob_paths(df.sparkSession, path, "*/*.txt"):
        files.rename(df.sparkSession, part_file, part_file.removesuffix("txt") + "csv")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    line_sep: str = "\n",
    malformed: str | None = None,
) -> DataFrame:
    """Recursively read CSV files with an explicit schema, validating their headers against it.

    A record with the wrong field count or an invalid value raises an error, unless `malformed` names an extra
    corrupt-record column for its raw text. Multiline values are supported, so Spark reads each file in one task;
    large feeds should be split into many files.
    """
    # Spark compares every value with `nullValue`, so use a random sentinel: the default would turn "" into null.
    options = {
        **_CSV_OPTIONS,
        "lineSep": line_sep,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    if malformed:
        columns = {**columns, malformed: "string"}
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed}
    reader = spark.read.schema(to_ddl(columns)).options(**options)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, recursiveFileLookup=True
    )
