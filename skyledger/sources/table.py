"""Versioned Parquet output tables that can be replaced without disrupting concurrent readers."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources import folders

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table stored as plain Parquet in ``path/v1``, ``path/v2`` and so on.

    The current version is the latest directory with a ``_SUCCESS`` marker. ``replace`` writes a new version, so a
    failed job leaves the current one intact, and a job can read the table it is replacing. Cleanup of old versions
    is left to the owner's retention policy.

    ``partition_by`` names either a column of ``schema`` or a string partition column that exists only in directory
    names. The latter is derived from each row by ``label`` or passed to ``write_partition``. ``options`` are passed
    to Spark's Parquet writer.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    label: Column | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> int | None:
        """Return the current version number, or None if the table does not exist."""
        versions_desc = sorted(self._folder_numbers(), reverse=True)
        return next(
            (
                version
                for version in versions_desc
                if self._is_complete(f"{self.path}/v{version}")
            ),
            None,
        )

    def versions(self) -> list[int]:
        """Return all committed version numbers, newest first."""
        return [
            n
            for n in sorted(self._folder_numbers(), reverse=True)
            if self._is_complete(f"{self.path}/v{n}")
        ]

    def exists(self) -> bool:
        return self.version() is not None

    def location(self) -> str:
        """Return the current version's directory, which any Parquet reader can open."""
        version = self.version()
        if version is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return f"{self.path}/v{version}"

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. The ``where`` filter may reference the partition column to enable partition pruning."""
        df = self.spark.read.schema(self.schema).parquet(self.location())
        if where is not None:
            # Spark infers the partition column from directory names, and an empty table has none.
            missing_partition_col = (
                self.partition_by is not None and self.partition_by not in df.columns
            )
            df = (
                df.withColumn(self.partition_by, lit(None))
                if missing_partition_col
                else df
            ).filter(where)
        return df.select(*self.schema.names)

    def partitions(self) -> list[str]:
        """List the partition values as they appear in the directory names."""
        names = folders.list_matching_names(
            self.spark, f"{self.location()}/{self.partition_by}=*"
        )
        return [name.partition("=")[2] for name in names]

    def read_partitions(self, values: Iterable[str | int]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        location = self.location()
        requested_paths = [
            f"{location}/{self.partition_by}={value}" for value in values
        ]
        existing_paths = [
            folder for folder in requested_paths if folders.exists(self.spark, folder)
        ]
        if not existing_paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", location)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def point_view(self, name: str) -> None:
        """Create or replace a catalog view over the current version, giving SQL users a stable name for the table."""
        columns = ", ".join(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in self.read().dtypes
        )
        folder = folders.absolute_path(self.spark, self.location()).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{folder}`"
        )

    def check_name(self, name: str) -> None:
        """Validate that a catalog name is well-formed, and either unused or an external table with this schema."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a table name such as weather.daily_temps"
            )
        if self.spark.catalog.tableExists(name):
            is_external = self.spark.catalog.getTable(name).tableType == "EXTERNAL"
            if (
                not is_external
                or self.spark.table(name).dtypes != self._no_rows().dtypes
            ):
                raise ValueError(f"the name {name} belongs to another kind of table")

    def register(self, name: str) -> None:
        """Point an external table in Spark's catalog at the current version, creating the table if needed.

        Only the table's location changes, so the switch is atomic for readers.
        """
        self.check_name(name)
        folder = folders.absolute_path(self.spark, self.location())
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=folder)
            return
        if database := name.rpartition(".")[0]:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.catalog.createTable(
            name, folder, "parquet", self.schema, recursiveFileLookup="true"
        )

    def create_if_missing(self) -> "Table":
        if not self.exists():
            self.replace(self._no_rows(), partition="empty")
        return self

    def replace(
        self,
        df: DataFrame,
        partition: str | None = None,
        written: Observation | None = None,
        clustered: bool = False,
    ) -> "Table":
        """Create the table, or replace its contents, by writing ``df`` as a new version.

        ``partition`` is the partition value to use when it is not derived from the data. ``written`` collects the
        row count as its ``rows`` metric. Set ``clustered`` to skip the shuffle if ``df`` is clustered by partition.
        """
        folder = f"{self.path}/v{max(self._folder_numbers(), default=0) + 1}"
        self._writer(df, partition, clustered, written).parquet(folder)
        return self

    def append(self, df: DataFrame) -> None:
        """Append rows to the current version. Unlike ``write_partition``, this is not idempotent."""
        self._writer(df).mode("append").parquet(self.location())

    def overwrite_partitions(
        self, df: DataFrame, clustered: bool = False, written: Observation | None = None
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``. They are committed only after all tasks succeed.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition, e.g. a copy of this table.
        """
        writer = self._writer(df, clustered=clustered, written=written)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.location()
        )

    def write_partition(self, value: str | int, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, which may be empty."""
        output_df = schemas.conform_to_schema(df, self.schema).drop(self.partition_by)
        self._marking(output_df).mode("overwrite").parquet(
            f"{self.location()}/{self.partition_by}={value}"
        )

    def has_partition(self, value: str | int) -> bool:
        """Return whether ``write_partition`` has committed this partition."""
        return self._is_complete(f"{self.location()}/{self.partition_by}={value}")

    def _writer(
        self,
        df: DataFrame,
        partition: str | None = None,
        clustered: bool = False,
        written: Observation | None = None,
    ) -> DataFrameWriter:
        output_df = schemas.conform_to_schema(df, self.schema)
        if self.label is not None:
            output_df = output_df.withColumn(self.partition_by, self.label)
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            output_df = (
                output_df
                if clustered
                else output_df.hint("rebalance", self.partition_by)
            )
        elif self.partition_by not in (None, *self.schema.names):
            output_df = output_df.withColumn(self.partition_by, lit(partition))
        writer = self._marking(
            output_df.observe(written, count("*").alias("rows"))
            if written
            else output_df
        )
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def _marking(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that creates the ``_SUCCESS`` marker even on clusters that disable it."""
        return df.write.options(**self.options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )

    def _folder_numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in folders.list_matching_names(self.spark, f"{self.path}/v*")
            if name[1:].isdigit()
        ]

    def _is_complete(self, folder: str) -> bool:
        return folders.exists(self.spark, f"{folder}/_SUCCESS")

    def _no_rows(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        ]
        return self.spark.range(0, numPartitions=1).selectExpr(*columns)


def store(df: DataFrame, path: str) -> Table:
    """Create or replace an unpartitioned table with the schema and contents of ``df``."""
    return Table(df.sparkSession, path, df.schema).replace(df)
