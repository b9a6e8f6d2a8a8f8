"""Batch and streaming Parquet readers for the declared tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from formcast.functions.text import parse_decimal
from formcast.session import run_concurrently
from formcast.sources import paths
from formcast.sources.schemas import Table, to_ddl
from formcast.sources.store import StoredTable


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not found in the given directory."""


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's declared columns from a provider export or a job-managed directory."""
    return conform_to_schema(
        _read_with_schema_check(spark, folder, table, table.columns), table
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, validating their schemas concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, folder, table) for table in tables]
    )


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a raw provider export, leaving string-encoded decimals unparsed."""
    return _read_with_schema_check(
        spark, folder, table, table.export_columns
    ).selectExpr(*table.export_columns)


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an exported table as a file stream."""
    path = paths.table_path(folder, table.name)
    require_table(spark, path, table)
    # Spark puts the partition column last, and every micro-batch must have the same column order.
    columns = dict(
        sorted(
            table.export_columns.items(), key=lambda column: column[0] == table.split_by
        )
    )
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if paths.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = paths.table_path(folder, f"{{{table.name}}}")
    return conform_to_schema(reader.parquet(path), table)


def is_partitioned(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether a table is partitioned on disk by its ``split_by`` column."""
    return bool(table.split_by) and paths.has_glob_match(
        spark, paths.table_path(folder, table.name), f"{table.split_by}=*"
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in order, parsing string-encoded decimals."""
    actual_types = dict(df.dtypes)
    parsed_decimals = {
        name: parse_decimal(df[name])
        for name in table.text_decimals
        if actual_types[name] == "string"
    }
    return df.withColumns(parsed_decimals).selectExpr(*table.columns)


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals, so that evaluating it needs no Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows]).cast(
        f"array<struct<{to_ddl(columns)}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(structs))


def require_table(spark: SparkSession, path: str, table: Table) -> None:
    """Raise ``MissingTableError`` if the table's path does not exist."""
    if not paths.exists(spark, path):
        raise MissingTableError(
            f"The table {table.name} is missing: there is nothing at {path}."
        )


def _read_with_schema_check(
    spark: SparkSession, folder: str, table: Table, columns: Mapping[str, str]
) -> DataFrame:
    path = paths.table_path(folder, table.name)
    require_table(spark, path, table)
    stored_table = StoredTable(spark, folder, table.name)
    df = stored_table.read() if stored_table.is_begun() else spark.read.parquet(path)
    if is_partitioned(spark, folder, table):
        df = spark.read.schema(
            to_ddl(dict(df.dtypes) | {table.split_by: columns[table.split_by]})
        ).parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
        and not (name in table.text_decimals and actual_types.get(name) == "string")
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"The table at {path} does not match its schema: {'; '.join(mismatches)}."
        )
    return df
