"""Parquet tables maintained by the jobs, written with Spark's built-in writers and readable by any Parquet reader.

Full refreshes overwrite the table, individual leagues are replaced by dynamic partition overwrite, and logs and new
row versions are appended. A metadata file next to each table records its schema and whether its last write completed.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from enum import StrEnum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, lit, pmod
from pyspark.sql.types import StructType

from formcast.operators.leagues import get_num_league_buckets
from formcast.operators.pruning import make_league_filter, apply_bloom_filter
from formcast.operators.versions import keep_latest_per_key
from formcast.sources import paths
from formcast.sources.schemas import LEAGUE_KEY, to_ddl

BUCKET, WRITE_NUMBER = "bucket", "write_number"

# Approximate number of leagues per partition in a new table. Replacing one league rewrites its whole partition.
FOLDER_SETTING = "spark.formcast.leaguesPerFolder"
_LEAGUES_PER_FOLDER = 512

# Ids beyond this many ranges (e.g. hashes or timestamps) fall back to the first range, which bounds the partition count.
_MAX_SPANS = 256


class TableLayout(StrEnum):
    """The physical layout of a table's files."""

    PLAIN = auto()
    """Unpartitioned. For results and logs, where individual leagues are never replaced."""
    FOLDERS = auto()
    """Each range of league ids is hashed into its own partitions, so growth adds partitions rather than enlarging them.

    Several tasks write to one partition if a league is skewed.
    """
    BUCKETED = auto()
    """The same partitions, registered with Spark as buckets so that scans are already partitioned by league."""


class IncompleteTableError(FileNotFoundError):
    """Raised when a job was interrupted while overwriting a table's files."""


class _TableMetadata(NamedTuple):
    columns: dict[str, str]
    layout: str
    buckets: int
    span: int = 0
    """Size of each league id range, which has one partition per bucket; 0 means a single range for all ids."""
    finished: bool = True
    replacing: Sequence[str] = ()
    """Partition directories that an in-progress write is overwriting."""
    version: str = ""
    built_from: str = ""
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    """Upserts set ``key`` to the primary key and ``order`` to the columns that order a row's versions."""
    upserts: int = 0


class StoredTable:
    """A single-writer Parquet table; ``layout`` takes effect when the table is created or overwritten.

    Every write is safe to retry after a failure and may add columns, which are null in existing rows.
    DataFrames passed to the merge methods are evaluated more than once, so materialize or checkpoint
    expensive ones first. A derived table can record its source table's ``version`` in ``built_from``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        layout: TableLayout = TableLayout.PLAIN,
    ):
        self.spark = spark
        self.path = paths.table_path(base_dir, name)
        self._layout = layout
        self._marker_path = f"{base_dir}/_{name}.json"

    def is_begun(self) -> bool:
        """Return whether a write was ever started, even if it did not complete."""
        return self._last_marker() is not None

    def exists(self) -> bool:
        """Return whether the table exists and is readable."""
        return self._is_whole(self._last_marker())

    def columns(self) -> dict[str, str]:
        """Return the stored column names and types, or an empty dict before the first write."""
        return self._marker().columns if self.exists() else {}

    def version(self) -> str:
        """Return a version id that changes on every write, or an empty string before the first write."""
        return self._marker().version if self.exists() else ""

    def is_built_from(self, source: "StoredTable") -> bool:
        """Return whether this table exists and was derived from the current version of ``source``."""
        return self.exists() and self._marker().built_from == source.version() != ""

    def read(self) -> DataFrame:
        """Read the latest version of every row."""
        metadata = self._marker()
        if metadata.layout == TableLayout.BUCKETED:
            with self._declared(
                metadata.columns, metadata.buckets, "OPTIONS (recursiveFileLookup true)"
            ) as table_name:
                df = self.spark.table(table_name)
        else:
            df = self._scan(metadata)
        return _resolve_latest_versions(df, metadata)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df`` on all its columns. A small set of leagues is pushed down as a scan filter."""
        df = make_league_filter(keys_df)(self.read())
        return (
            df
            if keys_df.columns == LEAGUE_KEY
            else df.join(keys_df, keys_df.columns, "left_semi").select(*df.columns)
        )

    def absent(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet stored.

        Key columns must be integers or timestamps. Unrelated stored keys are pruned before the shuffle.
        """
        if not self.is_begun():
            return df
        existing_df = apply_bloom_filter(
            make_league_filter(df)(self.read()), df.select(*key_columns)
        )
        return df.join(existing_df, list(key_columns), "left_anti").select(*df.columns)

    def overwrite(self, df: DataFrame, built_from: str = "") -> DataFrame:
        """Overwrite the whole table and return it as read back from storage."""
        metadata = self._new_marker(df)
        self._note(metadata, finished=False)
        self._write(df, metadata, "overwrite")
        self._note(metadata, built_from=built_from)
        return self.read()

    def clear(self) -> None:
        """Truncate the table if there is one."""
        if metadata := self._last_marker():
            self.overwrite(self._no_rows(metadata))

    def insert_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows of ``df`` whose key is not yet stored."""
        if not (self.exists() and df.isEmpty()):
            new_df = self.absent(df, key_columns)
            metadata = self._widened_marker(df)
            self._note(metadata)
            self._write(
                new_df.hint("rebalance", "league_id").sortWithinPartitions("league_id"),
                metadata,
                "append",
            )

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        version_columns: Sequence[str] = (),
    ) -> None:
        """Upsert by appending ``df``, whose keys must be unique.

        Versions are merged on read: the whole row with the highest ``version_columns`` is kept, and the latest
        write breaks ties.
        """
        write_number = self._widened_marker(df).upserts + 1
        df = df.withColumn(WRITE_NUMBER, lit(write_number).cast("bigint"))
        metadata = self._widened_marker(df)
        self._note(
            metadata, key=key_columns, order=version_columns, upserts=write_number
        )
        self._write(df, metadata, "append")

    def replace(self, df: DataFrame, scope_df: DataFrame, built_from: str = "") -> None:
        """Replace the stored rows matching ``scope_df`` with ``df``, whose rows must all be within that scope."""
        metadata = self._widened_marker(df)
        if partition_dirs := self._folders_of(scope_df, metadata):
            retained_df = self._scan(metadata, partition_dirs).join(
                scope_df, scope_df.columns, "left_anti"
            )
            if metadata.layout == TableLayout.BUCKETED:
                # A union preserves its inputs' shared partitioning, so new rows partitioned by league avoid a shuffle.
                df, retained_df = (
                    input_df.repartition(metadata.buckets, "league_id")
                    for input_df in (df, retained_df)
                )
            df = retained_df.unionByName(df, allowMissingColumns=True)
        self._replace_folders(df, metadata, partition_dirs, built_from)

    def compact(self) -> None:
        """Drop superseded row versions, rewriting only the partitions with upserts since the last compaction."""
        metadata = self._marker()
        if metadata.key and (
            partition_dirs := self._folders_of(
                self._scan(metadata).filter(isnotnull(WRITE_NUMBER)), metadata
            )
        ):
            df = self._scan(metadata, partition_dirs)
            if metadata.layout == TableLayout.BUCKETED:
                # Repartition first so that deduplication and the write share one shuffle.
                df = df.repartition(metadata.buckets, "league_id")
            self._replace_folders(
                _resolve_latest_versions(df, metadata),
                metadata,
                partition_dirs,
                metadata.built_from,
            )

    def _replace_folders(
        self,
        df: DataFrame,
        metadata: _TableMetadata,
        partition_dirs: list[str],
        built_from: str,
    ) -> None:
        if metadata.layout == TableLayout.PLAIN:
            raise ValueError(
                f"{self.path} has no folders of leagues, so it can only be overwritten whole."
            )
        old_files = {
            partition_dir: self._files(partition_dir)
            for partition_dir in partition_dirs
        }
        self._note(metadata, replacing=partition_dirs, built_from="")
        self._write(df, metadata, "overwrite", partitions="dynamic")
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        for stale_dir in (
            partition_dir
            for partition_dir in partition_dirs
            if old_files[partition_dir] & self._files(partition_dir)
        ):
            empty_writer = self._no_rows(metadata).write.option(
                "partitionOverwriteMode", "static"
            )
            empty_writer.parquet(
                f"{self.path}/{stale_dir}", "overwrite", partitionBy="league_id"
            )
        self._note(metadata, replacing=(), built_from=built_from)

    def _write(
        self,
        df: DataFrame,
        metadata: _TableMetadata,
        mode: str,
        partitions: str = "static",
    ) -> None:
        if metadata.layout == TableLayout.PLAIN:
            df.write.parquet(self.path, mode)
        elif metadata.layout == TableLayout.FOLDERS:
            partitioned_df = df.withColumn(BUCKET, _bucket_id(metadata)).hint(
                "rebalance", BUCKET
            )
            writer = partitioned_df.sortWithinPartitions(BUCKET, "league_id").write
            writer.option("partitionOverwriteMode", partitions).parquet(
                self.path, mode, partitionBy=BUCKET
            )
        else:
            # Input that is already partitioned by league is not shuffled again.
            partitioned_df = df.repartition(metadata.buckets, "league_id").withColumn(
                BUCKET, _bucket_id(metadata)
            )
            clauses = f"OPTIONS (partitionOverwriteMode '{partitions}') PARTITIONED BY ({BUCKET})"
            with self._declared(
                dict(partitioned_df.dtypes), metadata.buckets, clauses
            ) as table_name:
                partitioned_df.write.insertInto(
                    table_name, overwrite=mode == "overwrite"
                )

    @contextmanager
    def _declared(
        self, columns: dict[str, str], num_buckets: int, clauses: str
    ) -> Iterator[str]:
        """Temporarily register the files as an external table, since Spark reads bucketing only from its catalog."""
        table_name = f"spark_catalog.default.formcast_{uuid.uuid4().hex}"
        location = paths.qualify_path(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(columns)}) USING parquet {clauses} "
            f"CLUSTERED BY (league_id) SORTED BY (league_id) INTO {num_buckets} BUCKETS LOCATION {location!r}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _scan(
        self, metadata: _TableMetadata, partition_dirs: Sequence[str] = ()
    ) -> DataFrame:
        """Read all stored row versions from the given partitions, or from the whole table by default."""
        scan_paths = [
            f"{self.path}/{partition_dir}" for partition_dir in partition_dirs
        ] or [self.path]
        return self.spark.read.schema(to_ddl(metadata.columns)).parquet(
            *scan_paths, recursiveFileLookup=True
        )

    def _no_rows(self, metadata: _TableMetadata) -> DataFrame:
        return self.spark.range(0).select(
            inline(array(lit(None).cast(StructType.fromDDL(to_ddl(metadata.columns)))))
        )

    def _folders(self) -> list[str]:
        return paths.list_names(self.spark, self.path, f"{BUCKET}=*")

    def _folders_of(self, df: DataFrame, metadata: _TableMetadata) -> list[str]:
        """Return the existing partition directories for the leagues in ``df``."""
        affected_dirs = {
            f"{BUCKET}={bucket}"
            for (bucket,) in df.select(_bucket_id(metadata)).distinct().collect()
        }
        return sorted(affected_dirs & set(self._folders()))

    def _files(self, partition_dir: str) -> set[str]:
        return set(
            paths.list_names(self.spark, f"{self.path}/{partition_dir}", "part-*")
        )

    def _last_marker(self) -> _TableMetadata | None:
        metadata_json = paths.exists(self.spark, self.path) and paths.read_marker_file(
            self.spark, self._marker_path
        )
        return _TableMetadata(**json.loads(metadata_json)) if metadata_json else None

    def _is_whole(self, metadata: _TableMetadata | None) -> bool:
        """Return whether the last write left the table readable.

        An interrupted replace leaves each partition in its old or new state, unless it failed mid-swap and
        left one missing.
        """
        return bool(
            metadata
            and metadata.finished
            and not (metadata.replacing and {*metadata.replacing} - {*self._folders()})
        )

    def _marker(self) -> _TableMetadata:
        metadata = self._last_marker()
        if metadata is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        if not self._is_whole(metadata):
            raise IncompleteTableError(
                f"A write to {self.path} did not finish; run the job that builds it again."
            )
        return metadata

    def _new_marker(self, df: DataFrame) -> _TableMetadata:
        """Build metadata for a new table.

        Rejects a path holding unmanaged files, so mixing up the input and data directories cannot overwrite
        the provider's data.
        """
        path_has_data = paths.is_file(self.spark, self.path) or paths.has_glob_match(
            self.spark, self.path, "[!_.]*"
        )
        if path_has_data and not self.is_begun():
            raise ValueError(
                f"{self.path} is not a stored table; write to a separate data folder."
            )
        num_buckets = get_num_league_buckets(self.spark)
        leagues_per_partition = int(
            self.spark.conf.get(FOLDER_SETTING, None) or _LEAGUES_PER_FOLDER
        )
        return _TableMetadata(
            dict(df.dtypes),
            self._layout,
            num_buckets,
            span=num_buckets * leagues_per_partition,
        )

    def _widened_marker(self, df: DataFrame) -> _TableMetadata:
        metadata = self._marker() if self.is_begun() else self._new_marker(df)
        if type_conflicts := [
            name
            for name, dtype in df.dtypes
            if metadata.columns.get(name, dtype) != dtype
        ]:
            raise ValueError(f"{self.path} stores {type_conflicts} with other types.")
        return metadata._replace(columns=metadata.columns | dict(df.dtypes))

    def _note(self, metadata: _TableMetadata, **changes) -> None:
        updated_metadata = metadata._replace(version=uuid.uuid4().hex, **changes)
        paths.write_marker_file_atomically(
            self.spark, self._marker_path, json.dumps(updated_metadata._asdict())
        )


def compact_tables(spark: SparkSession, data_dir: str) -> None:
    """Drop row versions superseded by later upserts from all tables in ``data_dir``. Query results are unchanged."""
    for metadata_file in paths.list_names(spark, data_dir, "_*.json"):
        table = StoredTable(
            spark, data_dir, metadata_file.removeprefix("_").removesuffix(".json")
        )
        if table.exists():
            table.compact()


def _resolve_latest_versions(df: DataFrame, metadata: _TableMetadata) -> DataFrame:
    return (
        keep_latest_per_key(df, metadata.key, [*metadata.order, WRITE_NUMBER]).drop(
            WRITE_NUMBER
        )
        if metadata.key
        else df
    )


def _bucket_id(metadata: _TableMetadata) -> Column:
    """Return a league's partition number. Modulo the bucket count, it equals Spark's own bucket id."""
    hash_bucket = pmod(F.hash(col("league_id").cast("bigint")), lit(metadata.buckets))
    if not metadata.span:
        return hash_bucket
    range_index = expr(
        f"IF(league_id >= 0 AND league_id < {metadata.span * _MAX_SPANS}, league_id DIV {metadata.span}, 0)"
    )
    return range_index * metadata.buckets + hash_bucket
