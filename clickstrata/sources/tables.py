"""External catalog tables over Parquet directories, for querying the layers with SQL."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType

from clickstrata.schemas import build_schema
from clickstrata.sources.folders import VersionedFolder
from clickstrata.sources.history import UNPARTITIONED, VersionHistory
from clickstrata.sources.layout import Layout, to_sql_literal


class Table(VersionedFolder):
    """A `VersionedFolder` with an external table whose location tracks the latest version.

    The directory is the source of truth. Spark's default catalog does not persist tables across
    sessions, so initialization creates the table if it is missing and syncs its metadata.
    """

    def __init__(
        self, spark: SparkSession, name: str, history: VersionHistory, layout: Layout
    ):
        super().__init__(spark, history, layout)
        self.name = name
        self._added_columns = f"{history.path}/_columns"
        spark.sql(
            f"{layout.create_statement(name)} LOCATION {to_sql_literal(history.empty_folder)}"
        )
        for column in self._storage.names_in(self._added_columns):
            self.add_text_column(column)
        self._finish_moves()
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the table's current rows, with columns in schema order."""
        self._finish_moves()
        self._catch_up()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.layout.schema.names)

    def add_text_column(self, name: str) -> None:
        """Add a string column if missing. No files are rewritten; existing rows read it as null."""
        if not (name.isidentifier() and name[0].isalpha()):
            raise ValueError(f"not a plain column name: {name!r}")
        if name in self.layout.schema.names:
            return
        if name not in self.spark.table(self.name).columns:
            self._alter(f"ADD COLUMNS (`{name}` string)")
        self._storage.touch(f"{self._added_columns}/{name}")
        evolved_schema = build_schema(self.layout.schema, **{name: StringType()})
        self.layout = replace(self.layout, schema=evolved_schema)

    def _start_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        self._claim_for_sink()
        return writer.toTable(self.name)

    def _move_in(self, attempt_dir: str) -> None:
        super()._move_in(attempt_dir)
        self.spark.catalog.refreshTable(self.name)

    def _announce(self, locations: dict[str, str | None]) -> None:
        if UNPARTITIONED in locations:
            self._alter(f"SET LOCATION {to_sql_literal(locations[UNPARTITIONED])}")
            return
        existing_partitions = {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        add_clauses, drop_clauses = [], []
        for name, partition in zip(
            locations, self.layout.partitions_named(locations), strict=True
        ):
            clause = self.layout.partition_clause(partition)
            location = locations[name]
            if location and name in existing_partitions:
                self._alter(f"{clause} SET LOCATION {to_sql_literal(location)}")
            elif location:
                add_clauses.append(f"{clause} LOCATION {to_sql_literal(location)}")
            elif name in existing_partitions:
                drop_clauses.append(clause)
        if add_clauses:
            self._alter(f"ADD IF NOT EXISTS {' '.join(add_clauses)}")
        if drop_clauses:
            self._alter(f"DROP IF EXISTS {', '.join(drop_clauses)}")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
