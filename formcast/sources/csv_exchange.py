"""Lossless export and import of tables as CSV files with headers."""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, struct

from formcast.session import checkpointed
from formcast.sources.schemas import Table, to_ddl
from formcast.sources.tables import (
    SchemaMismatchError,
    conform_to_schema,
    require_table,
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, directory: str, table: Table) -> None:
    """Export a table as CSV. Nulls are written as empty fields and empty strings as ``""``."""
    writer = df.selectExpr(*table.export_columns).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        f"{directory}/{table.name}.csv",
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    )


def read_csv(
    spark: SparkSession, directory: str, table: Table, line_sep: str = "\n"
) -> DataFrame:
    """Read a CSV export using the table's declared schema.

    One header is validated eagerly to fail fast on the wrong table. Spark validates the remaining headers
    as it reads each file, and fails on any value that does not match its declared type.
    """
    path = f"{directory}/{table.name}.csv"
    require_table(spark, path, table)
    header = _build_reader(spark, line_sep).csv(path).columns
    expected_header = list(table.export_columns)
    if header != expected_header:
        raise SchemaMismatchError(
            f"The header of {path} should be {expected_header} but is {header}."
        )
    return _build_reader(spark, line_sep).csv(
        path, schema=to_ddl(table.export_columns), enforceSchema=False, mode="FAILFAST"
    )


def read_csv_by_name(
    spark: SparkSession,
    directory: str,
    table: Table,
    defaults: Mapping[str, Any] | None = None,
    aliases: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a table's declared columns by name, allowing extra columns, any column order and any line endings.

    All files must have the same header. A column missing from the header is resolved through ``aliases``
    first, then ``defaults``. Returns the valid rows and the corrupt records (wrong field count or data
    type), the latter with columns ``table, file, line``.
    """
    path, defaults, corrupt_column = (
        f"{directory}/{table.name}.csv",
        defaults or {},
        f"line_{uuid.uuid4().hex}",
    )
    require_table(spark, path, table)
    header = _build_reader(spark).csv(path).columns
    renames = {
        alias: name for name, alias in (aliases or {}).items() if name not in header
    }
    canonical_names = {name: renames.get(name, name) for name in header}
    missing_columns = [
        name for name in table.columns if name not in canonical_names.values()
    ]
    if missing_required := [name for name in missing_columns if name not in defaults]:
        raise SchemaMismatchError(f"The header of {path} lacks {missing_required}.")

    column_types = {
        name: (
            table.export_columns[canonical] if canonical in table.columns else "string"
        )
        for name, canonical in canonical_names.items()
    }
    reader = _build_reader(spark).options(
        enforceSchema=False, columnNameOfCorruptRecord=corrupt_column
    )
    parsed_df = reader.csv(path, to_ddl(column_types | {corrupt_column: "string"}))
    # Spark only detects malformed values in the selected columns, so parse all of them before dropping any.
    parsed_df = checkpointed(
        parsed_df.select(
            struct("*").alias("row"), col("_metadata.file_path").alias("file")
        )
    )
    corrupt_record = col("row")[corrupt_column]
    default_columns = {
        name: lit(defaults[name]).cast(table.columns[name]) for name in missing_columns
    }
    valid_df = (
        parsed_df.filter(corrupt_record.isNull())
        .select("row.*")
        .withColumnsRenamed(renames)
        .withColumns(default_columns)
    )
    corrupt_df = parsed_df.filter(corrupt_record.isNotNull()).select(
        lit(table.name).alias("table"), "file", corrupt_record.alias("line")
    )
    return conform_to_schema(valid_df, table), corrupt_df


def _build_reader(spark: SparkSession, line_sep: str | None = None) -> DataFrameReader:
    # Empty fields are null regardless of nullValue. A sentinel that never occurs preserves "" as an empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.option("lineSep", line_sep) if line_sep else reader
