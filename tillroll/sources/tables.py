"""Read input tables from a directory of `<name>.parquet` files or subdirectories, or from the session catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.schemas import SCHEMAS, to_ddl

# A directory path, or a mapping from input name to an optionally schema-qualified table or view name.
Inputs = str | Mapping[str, str]


class InputError(ValueError):
    """An input table or one of its columns is missing."""


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read a table without casting and validate that all required columns exist. Extra columns are placed last."""
    df = _open(spark, inputs, name)
    actual_fields = set(_field_paths(df.schema))
    missing = [
        field
        for field in _field_paths(StructType.fromDDL(to_ddl(SCHEMAS[name])))
        if field not in actual_fields
    ]
    if missing:
        raise InputError(f"table {name} lacks the columns {', '.join(missing)}")
    ordered_columns = list(dict.fromkeys([*SCHEMAS[name], *df.columns]))
    return (
        df
        if ordered_columns == df.columns
        else df.select(*(f"`{column}`" for column in ordered_columns))
    )


def read_tables(spark: SparkSession, inputs: Inputs, *names: str) -> list[DataFrame]:
    """Read several tables, listing files concurrently and reporting all missing tables and columns in one error."""

    def try_read_table(name: str) -> DataFrame | InputError:
        try:
            return read_table(spark, inputs, name)
        except InputError as error:
            return error

    results = run_concurrently(
        spark, *(partial(try_read_table, name) for name in names)
    )
    errors = [str(result) for result in results if isinstance(result, InputError)]
    if errors:
        raise InputError("; ".join(errors))
    return results


def _open(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    if not isinstance(inputs, Mapping):
        path = f"{inputs}/{name}.parquet"
        if not files.exists(spark, path):
            raise InputError(f"table {name} is missing from {inputs}")
        return spark.read.parquet(path)
    if name not in inputs:
        raise InputError(f"table {name} is missing from the named tables")
    if not spark.catalog.tableExists(inputs[name]):
        raise InputError(f"table {name} is missing: there is no {inputs[name]}")
    return spark.table(inputs[name])


def _field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of every column and nested field."""
    if isinstance(data_type, ArrayType):
        yield from _field_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield prefix + field.name
            yield from _field_paths(field.dataType, f"{prefix}{field.name}.")
