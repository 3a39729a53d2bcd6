"""A date-partitioned Parquet table with partition-level updates."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, regexp_substr, xxhash64
from pyspark.sql.types import StructType

from stakeline.operators.calendar import Span, distinct_dates, join_per_date
from stakeline.operators.latest import get_latest_per_key
from stakeline.schemas import PRICES, build_schema
from stakeline.session import parallelism, session_settings
from stakeline.sources import files
from stakeline.sources.tables import conform_to_schema, empty_table

# Opening a file per date partition dominates small writes, so they should still use every core.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table with Hive-style date partitions. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: PRICES)
    date_column: str = "price_date"

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def dates(self) -> list[date]:
        """Return the sorted partition dates from directory names, without opening any files."""
        prefix = f"{self.date_column}="
        names = files.list_names(self.spark, self.path)
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def span(self) -> Span:
        """Return the first and last partition dates."""
        return Span.of(self.dates())

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions."""
        paths = self._folders(dates)
        if not paths:
            return empty_table(self.spark, self.schema)
        return self._scan(paths, basePath=self.path).select(self.schema.names)

    def versions(self, dates: Iterable[date] | None = None) -> dict[date, int]:
        """Return a fingerprint for each selected partition that changes whenever its files do.

        The fingerprint hashes file paths, sizes and modification times, so no file is opened.
        """
        paths = self._folders(dates)
        if not paths:
            return {}
        with files.limit_listing_parallelism(self.spark):
            listing = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
        partition_date = regexp_substr("path", lit("[^/=]+(?=/[^/]+$)")).try_cast(
            "date"
        )
        fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
        by_date = listing.coalesce(parallelism(self.spark)).groupBy(
            partition_date.alias("day")
        )
        return dict(by_date.agg(fingerprint.alias("version")).dropna().collect())

    def with_row_counts(
        self, dates_df: DataFrame, date_column: str, alias: str
    ) -> DataFrame:
        """Add the table's row count for each date in ``dates_df`` as column ``alias``."""
        by_date = self.read().groupBy(col(self.date_column).alias(date_column))
        counts = by_date.agg(count("*").alias(alias))
        return join_per_date(dates_df, counts, date_column, "left").fillna({alias: 0})

    def read_located(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Like ``read``, but add the metadata columns ``file``, ``bytes`` and ``file_row``."""
        paths = self._folders(dates)
        if not paths:
            metadata_schema = build_schema(file="string", bytes="long", file_row="long")
            return empty_table(self.spark, StructType([*self.schema, *metadata_schema]))
        return self._scan(paths, basePath=self.path).select(
            *self.schema.names,
            col("_metadata.file_name").alias("file"),
            col("_metadata.file_size").alias("bytes"),
            col("_metadata.row_index").alias("file_row"),
        )

    def data_files(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return the partition date, name, size and row count of each non-empty data file."""
        by_file = self.read_located(dates).groupBy(self.date_column, "file", "bytes")
        return by_file.agg(count("*").alias("rows"))

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their date partitions."""
        self.recover()
        self._write(self._balanced(df), "append")

    def replace_dates(self, df: DataFrame, or_clear: Collection[date] = ()) -> None:
        """Overwrite the date partitions present in ``df``.

        Partitions in ``or_clear`` with no rows in ``df`` are truncated. All others are unchanged.
        """
        self.recover()
        clearable_dates = (
            set(or_clear).intersection(self.dates()) if or_clear else set()
        )
        self._write(self._balanced(df), "overwrite")
        if clearable_dates:
            for partition_date in clearable_dates.difference(
                distinct_dates(df, self.date_column)
            ):
                self._write_no_rows(partition_date)

    def rewrite_dates(
        self, dates: Sequence[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for ``dates`` by applying ``transform`` to their rows."""
        self.recover()
        if dates:
            self.swap_in(dates, self._balanced(transform(self.read(dates))))

    def swap_in(
        self,
        dates: Sequence[date],
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the partitions for ``dates`` with ``df``, which may read from those partitions.

        The data is staged in one write, without repartitioning, and ``validate`` may raise to
        reject it. A commit marker is written before the partitions are renamed into place, so
        ``recover`` can finish an interrupted swap. Old partitions are kept under ``_replaced``.
        """
        staging_dir = files.StagingFolder(self.spark, self._staging_root)
        staged_table = replace(self, path=staging_dir.path)
        try:
            staged_table._write(df, "append")
            if unexpected_dates := sorted(set(staged_table.dates()).difference(dates)):
                raise ValueError(
                    f"there are rows for {unexpected_dates[0]}, which is not to be replaced"
                )
            if validate:
                validate(staged_table.read())
        except Exception:
            staging_dir.discard()
            raise
        dates_to_drop = sorted(map(str, set(dates).difference(staged_table.dates())))
        files.write_text(
            self.spark, self._note, " ".join([staging_dir.name, *dates_to_drop]) + "\n"
        )
        self.recover()
        staging_dir.discard()

    def upsert(
        self, updates: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``updates``, keeping the latest row by ``order_by`` per date and ``key_columns``.

        ``updates`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        self.rewrite_dates(
            distinct_dates(updates, self.date_column),
            lambda existing: get_latest_per_key(
                existing.unionByName(conform_to_schema(updates, self.schema)),
                [self.date_column, *key_columns],
                order_by,
            ),
        )

    def recover(self) -> None:
        """Publish the staged rewrite, if one is pending. Called before every write."""
        if not files.exists(self.spark, self._note):
            return
        commit_marker = files.read_text(self.spark, self._note)
        # No trailing newline means the marker write was interrupted before the table was modified.
        if commit_marker.endswith("\n"):
            staging_name, *dates_to_drop = commit_marker.split()
            staged_table = replace(self, path=f"{self._staging_root}/{staging_name}")
            backup_table = replace(self, path=f"{self.path}/_replaced/{staging_name}")
            for partition_date in [
                *staged_table.dates(),
                *map(date.fromisoformat, dates_to_drop),
            ]:
                files.move(
                    self.spark,
                    self._folder(partition_date),
                    backup_table._folder(partition_date),
                )
                files.move(
                    self.spark,
                    staged_table._folder(partition_date),
                    self._folder(partition_date),
                )
            files.write_text(self.spark, self._note, "")

    @property
    def _staging_root(self) -> str:
        return f"{self.path}/_staging"

    @property
    def _note(self) -> str:
        return f"{self._staging_root}/pending"

    def _folder(self, partition_date: date) -> str:
        return f"{self.path}/{self.date_column}={partition_date}"

    def _folders(self, dates: Iterable[date] | None) -> list[str]:
        if dates is None:
            return [self.path] if self.exists() else []
        return [self._folder(d) for d in sorted(set(dates).intersection(self.dates()))]

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        with files.limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(self.schema).options(**options).parquet(*paths)
            )

    def _balanced(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return conform_to_schema(df, self.schema).hint("rebalance", self.date_column)

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = conform_to_schema(df, self.schema).write.mode(mode)
        writer = writer.option("partitionOverwriteMode", "dynamic")
        with session_settings(self.spark, _WRITE_SETTINGS):
            writer.partitionBy(self.date_column).parquet(self.path)

    def _write_no_rows(self, partition_date: date) -> None:
        # Dynamic overwrite skips partitions with no input rows, so use a static partition spec.
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION (`{self.date_column}` = DATE '{partition_date}') "
            f"SELECT * EXCEPT (`{self.date_column}`) FROM {{nothing}}",
            table=self._scan([self.path], partitionOverwriteMode="static"),
            nothing=empty_table(self.spark, self.schema),
        )
