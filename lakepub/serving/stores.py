"""Storage backends for serving tables and their alias pointers."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import asdict, astuple, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakepub.errors import ConcurrentUpdateError
from lakepub.runtime import create_local_dataframe
from lakepub.serving.pointers import POINTER_DDL, Pointer
from lakepub.storage.paths import HadoopPath
from lakepub.storage.versions import VersionedDataset


class ServingStore(ABC):
    """A namespace of serving tables and their alias pointers."""

    #: Whether an appended row replaces the existing row with that key, as in a key-value database.
    appends_are_upserts = False
    #: Whether a failed overwrite preserves the existing rows.
    overwrites_atomically = True

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table."""

    @abstractmethod
    def truncate(self, table: str, schema: StructType) -> None:
        """Truncate the table, creating it with ``schema`` if it is missing."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, which must have the table's columns in the same order."""

    @abstractmethod
    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace all rows in one write, creating the table if it is missing."""

    @abstractmethod
    def pointer(self, alias: str) -> Pointer:
        """Read the alias's current pointer, or return a default pointer if it has none."""

    def save_pointer(self, pointer: Pointer) -> Pointer:
        """Save a pointer with optimistic locking, raising if it has changed since it was read."""
        if self.pointer(pointer.table_alias).version != pointer.version:
            raise ConcurrentUpdateError(
                f"another job has changed the alias {pointer.table_alias}"
            )
        saved = replace(pointer, version=pointer.version + 1)
        self._write_pointer(saved)
        self.expose(saved)
        return saved

    def expose(self, pointer: Pointer) -> None:
        """Sync derived objects, such as views, with a stored pointer."""

    @abstractmethod
    def _write_pointer(self, pointer: Pointer) -> None:
        """Write the pointer atomically."""


class FolderStore(ServingStore):
    """Stores tables as versioned directories under one path, with atomic writes and no catalog."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.folder = HadoopPath(spark, path)
        self.file_format = file_format
        self.options = options

    def versions(self, table: str) -> VersionedDataset:
        """Return the versioned dataset backing a table."""
        path = self.folder / "tables" / f"{quote(table, safe='')}.table"
        return VersionedDataset(self.spark, path.uri, self.file_format, self.options)

    def has_table(self, table: str) -> bool:
        return self.versions(table).exists()

    def read(self, table: str) -> DataFrame:
        return self.versions(table).read()

    def truncate(self, table: str, schema: StructType) -> None:
        self.versions(table).clear(schema)

    def append(self, table: str, df: DataFrame) -> None:
        self.versions(table).append(df)

    def overwrite(self, table: str, df: DataFrame) -> None:
        self.versions(table).replace(df)

    def pointer(self, alias: str) -> Pointer:
        files = [
            file
            for file in self._history(alias).children()
            if file.name.endswith(".json")
        ]
        return Pointer(**json.loads(files[-1].read_text())) if files else Pointer(alias)

    def _write_pointer(self, pointer: Pointer) -> None:
        file = self._history(pointer.table_alias) / f"{pointer.version:010d}.json"
        file.create_with_text(json.dumps(asdict(pointer)))

    def _history(self, alias: str) -> HadoopPath:
        return self.folder / "pointers" / f"{quote(alias, safe='')}.alias"


class CatalogStore(ServingStore):
    """Stores file-backed tables in an existing Spark catalog namespace.

    Each alias has an ``<alias>_live`` view for SQL readers, with the pointer as a view property.
    An overwrite points the table at a new location; the owner must clean up the old directory.
    """

    _POINTER_PROPERTY = "lakepub.pointer"

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.namespace = namespace
        self.file_format = file_format
        self.options = dict(options or {})

    def create_namespace(self, location: str) -> CatalogStore:
        """Create the namespace at ``location`` if it does not exist."""
        identifier = _quote_identifier(self.namespace)
        quoted_location = _quote_literal(location)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {identifier} LOCATION {quoted_location}"
        )
        return self

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        # The session caches a table's file list, and another job may have reloaded the table.
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def truncate(self, table: str, schema: StructType) -> None:
        if self.has_table(table):
            self.spark.sql(f"TRUNCATE TABLE {self._name(table)}")
        else:
            self._create(table, schema)

    def append(self, table: str, df: DataFrame) -> None:
        self._writer(df).insertInto(self._name(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        # INSERT OVERWRITE clears a file-backed table first, so a failed write would leave it empty.
        namespace = self.spark.catalog.getDatabase(_quote_identifier(self.namespace))
        location = f"{namespace.locationUri}/{table}-{uuid.uuid4().hex[:12]}"
        self._writer(df).save(location)
        if not self.has_table(table):
            self._create(table, df.schema)
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} SET LOCATION {_quote_literal(location)}"
        )

    def pointer(self, alias: str) -> Pointer:
        view = self._view(alias)
        if not self.spark.catalog.tableExists(view):
            return Pointer(alias)
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {view} ({_quote_literal(self._POINTER_PROPERTY)})"
        )
        return Pointer(**json.loads(property_df.first().value))

    def expose(self, pointer: Pointer) -> None:
        self.spark.sql(
            f"ALTER VIEW {self._view(pointer.table_alias)} AS {self._live(pointer)}"
        )

    def _write_pointer(self, pointer: Pointer) -> None:
        view = self._view(pointer.table_alias)
        props = f"{_quote_literal(self._POINTER_PROPERTY)} = {_quote_literal(json.dumps(asdict(pointer)))}"
        if pointer.version > 1:
            self.spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ({props})")
        else:
            self.spark.sql(
                f"CREATE VIEW {view} TBLPROPERTIES ({props}) AS {self._live(pointer)}"
            )

    def _create(self, table: str, schema: StructType) -> None:
        self.spark.catalog.createTable(
            self._name(table),
            source=self.file_format,
            schema=schema.toNullable(),
            **self.options,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(**self.options)

    def _live(self, pointer: Pointer) -> str:
        return f"SELECT * FROM {self._name(pointer.table('live'))}"

    def _view(self, alias: str) -> str:
        return self._name(f"{alias}_live")

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(table)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ConnectorStore(ServingStore):
    """Accesses existing tables in a key-value database through its Spark connector.

    ``options_for`` returns the connector options for a table name. Pointers are stored in
    ``pointer_table``, keyed by ``table_alias``, so native database clients can look them up.
    ``pointer_columns`` optionally maps pointer fields to the column names those clients expect.
    """

    appends_are_upserts = True
    overwrites_atomically = False

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        options_for: Callable[[str], Mapping[str, str]],
        pointer_table: str = "table_pointers",
        pointer_columns: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.connector = connector
        self.options_for = options_for
        self.pointer_table = pointer_table
        self.pointer_columns = dict(pointer_columns or {})

    def has_table(self, table: str) -> bool:
        return True

    def read(self, table: str) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self.options_for(table))
            .load()
        )

    def truncate(self, table: str, schema: StructType) -> None:
        self.overwrite(
            table, create_local_dataframe(self.spark, [], schema.toNullable().toDDL())
        )

    def append(self, table: str, df: DataFrame) -> None:
        self._save(table, df, "append")

    def overwrite(self, table: str, df: DataFrame) -> None:
        self._save(table, df, "overwrite")

    def pointer(self, alias: str) -> Pointer:
        column_to_field = {
            column: field for field, column in self.pointer_columns.items()
        }
        pointers_df = self.read(self.pointer_table).withColumnsRenamed(column_to_field)
        latest = (
            pointers_df.filter(F.col("table_alias") == alias)
            .orderBy(F.desc("version"))
            .first()
        )
        if latest is None:
            return Pointer(alias)
        return Pointer(
            **{name: v for name, v in latest.asDict().items() if v is not None}
        )

    def _write_pointer(self, pointer: Pointer) -> None:
        pointer_df = create_local_dataframe(self.spark, [astuple(pointer)], POINTER_DDL)
        self.append(
            self.pointer_table, pointer_df.withColumnsRenamed(self.pointer_columns)
        )

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.format(self.connector).options(**self.options_for(table)).mode(
            mode
        ).save()


# The Spark Cassandra Connector, which supports any CQL-compatible database.
WIDE_COLUMN_CONNECTOR = "org.apache.spark.sql.cassandra"


def create_wide_column_store(
    spark: SparkSession,
    cluster: str,
    keyspace: str,
    batch_rows: int = 10_000,
    concurrent_writes: int = 50,
    options: Mapping[str, str] | None = None,
) -> ConnectorStore:
    """Create a store for a keyspace in a named wide-column cluster.

    The connector JAR must be on the classpath. Hosts and credentials come from ``options`` or the
    session config for that cluster, such as ``<cluster>/spark.cassandra.connection.host``.
    """
    base_options = {
        "cluster": cluster,
        "keyspace": keyspace,
        "confirm.truncate": "true",
        "spark.cassandra.output.batch.size.rows": str(batch_rows),
        "spark.cassandra.output.concurrent.writes": str(concurrent_writes),
        **(options or {}),
    }
    return ConnectorStore(
        spark, WIDE_COLUMN_CONNECTOR, lambda table: {**base_options, "table": table}
    )
