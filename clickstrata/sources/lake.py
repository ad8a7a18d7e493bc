"""A data lake: medallion layers, auxiliary tables and streaming checkpoints under one root."""

import atexit
import posixpath
from collections.abc import Callable
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, StructType

from clickstrata.schemas import (
    BRONZE_SCHEMA,
    DATED_GOLD_SCHEMA,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    build_schema,
)
from clickstrata.session import configure
from clickstrata.sources.batches import stream_writer
from clickstrata.sources.folded import LOAD_COLUMN, MergeOnReadTable
from clickstrata.sources.folders import VersionedFolder
from clickstrata.sources.history import EMPTY_FOLDER, VersionHistory
from clickstrata.sources.iceberg import IcebergTable
from clickstrata.sources.layout import Layout, to_sql_literal
from clickstrata.sources.log import FileLog
from clickstrata.sources.plain import PlainFolder
from clickstrata.sources.scratch import create_scratch_folder
from clickstrata.sources.storage import Storage
from clickstrata.sources.tables import Table

SILVER_LAYOUT = Layout(SILVER_SCHEMA, "clickDate")

# Suffix of the sibling folder that holds a plain folder's staged data, old versions and metadata.
_WORK_FOLDER = ".work"


class Lake:
    """Opens each store lazily, creating it if it does not exist.

    If `iceberg_namespace` is set (e.g. "prod.clicks"), silver and gold are Iceberg tables in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "lake",
        iceberg_namespace: str | None = None,
    ):
        self.spark = configure(spark)
        self._storage = Storage(spark, root)
        self.root = self._storage.absolute(root)
        self.namespace = namespace
        self.iceberg_namespace = iceberg_namespace
        self._tables: dict[str, Table] = {}
        self._claim_namespace()
        if iceberg_namespace:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {iceberg_namespace}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake for a single run, with its own scratch folder and namespace."""
        lake = cls(spark, create_scratch_folder(spark), f"lake_{uuid4().hex}")
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(lake._drop_namespace)
        return lake

    @cached_property
    def log(self) -> FileLog:
        """The lake's file-based click log, for use without Kafka."""
        return FileLog(self.spark, self.path("log")).create()

    @cached_property
    def bronze(self) -> PlainFolder:
        """All raw, unparsed messages with their log offsets."""
        return self.plain_folder("bronze", Layout(BRONZE_SCHEMA))

    @cached_property
    def silver(self) -> Table | IcebergTable:
        """Valid, typed clicks, partitioned by clickDate."""
        open_table = self._iceberg_table if self.iceberg_namespace else self.table
        return open_table("silver", SILVER_LAYOUT)

    @cached_property
    def gold(self) -> Table | IcebergTable:
        """Clicks and revenue per campaign and window, fully overwritten by each rebuild."""
        open_table = self._iceberg_table if self.iceberg_namespace else self.table
        return open_table("gold", Layout(GOLD_SCHEMA))

    @cached_property
    def dated_gold(self) -> Table:
        """Gold partitioned by windowDate, for jobs that update a few dates at a time."""
        return self.table("dated_gold", Layout(DATED_GOLD_SCHEMA, "windowDate"))

    def path(self, name: str) -> str:
        """Return the path of the store `name`."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the store `name` exists in this lake."""
        return self._storage.exists(self.path(name))

    def plain_folder(self, name: str, layout: Layout) -> PlainFolder:
        """Open a store that external tools can read directly by path."""
        history = VersionHistory(self._storage, self.path(name + _WORK_FOLDER))
        return PlainFolder(self.spark, self.path(name), history, layout)

    def folder(self, name: str, layout: Layout) -> VersionedFolder:
        """Open a versioned store that does not require a catalog."""
        return VersionedFolder(
            self.spark, VersionHistory(self._storage, self.path(name)), layout
        )

    def folded_table(
        self, name: str, schema: StructType, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Open a merge-on-read table, suited to upserts spread across the whole table."""
        layout = Layout(
            build_schema(schema, **{LOAD_COLUMN: IntegerType()}), LOAD_COLUMN
        )
        return MergeOnReadTable(self.folder(name, layout), merge_fn)

    def table(self, name: str, layout: Layout) -> Table:
        """Open a catalog table in the lake's namespace."""
        if name not in self._tables:
            history = VersionHistory(self._storage, self.path(name))
            self._tables[name] = Table(
                self.spark, f"{self.namespace}.{name}", history, layout
            )
        return self._tables[name]

    def histories(self) -> dict[str, VersionHistory]:
        """Return the version history of each table and folder in the lake, keyed by name."""
        markers = self._storage.matching(self.path(f"*/{EMPTY_FOLDER}"))
        folders = (posixpath.dirname(marker) for marker in markers)
        return {
            posixpath.basename(folder).removesuffix(_WORK_FOLDER): VersionHistory(
                self._storage, folder
            )
            for folder in folders
        }

    def attach(self, name: str, path: str, layout: Layout) -> DataFrame:
        """Register unpartitioned Parquet data outside the lake as an external table and read it."""
        table = f"{self.namespace}.{name}"
        location = to_sql_literal(Storage(self.spark, path).absolute(path))
        self.spark.sql(f"{layout.create_statement(table)} LOCATION {location}")
        return self.spark.table(table)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for `stream_name`."""
        return self.path(f"checkpoints/{stream_name}")

    def stream_writer(
        self, stream_df: DataFrame, name: str, trigger: str
    ) -> DataStreamWriter:
        """Build a writer for a named stream that resumes from its own checkpoint in this lake."""
        writer = stream_writer(stream_df, self.checkpoint(name), trigger)
        return writer.queryName(f"{self.namespace}.{name}")

    def _iceberg_table(self, name: str, layout: Layout) -> IcebergTable:
        return IcebergTable(self.spark, f"{self.iceberg_namespace}.{name}", layout)

    def _claim_namespace(self) -> None:
        """Create the namespace, or verify that the existing one belongs to this lake."""
        description = f"Click lake at {self.root}"
        if not self.spark.catalog.databaseExists(self.namespace):
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} "
                f"COMMENT {to_sql_literal(description)} LOCATION {to_sql_literal(self.path('catalog'))}"
            )
        elif self.spark.catalog.getDatabase(self.namespace).description != description:
            raise ValueError(
                f"namespace {self.namespace} does not belong to {self.root}"
            )

    def _drop_namespace(self) -> None:
        """Drop a scratch lake's namespace to avoid orphaned tables in a persistent catalog."""
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP NAMESPACE IF EXISTS {self.namespace} CASCADE")
