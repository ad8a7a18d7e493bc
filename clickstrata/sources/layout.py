"""Schema, partitioning and DDL generation shared by all table types."""

from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType


def to_sql_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Layout:
    """A table schema with an optional date or numeric partition column.

    Partition values are represented as strings because client clocks can produce dates outside
    the range of Python's date type.
    """

    schema: StructType
    partition_column: str | None = None

    def create_statement(self, table: str, table_format: str = "parquet") -> str:
        """Build the `CREATE TABLE IF NOT EXISTS` statement for `table`."""
        columns = ", ".join(
            f"`{c.name}` {c.dataType.simpleString()}" for c in self.schema
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {table_format}"
        )
        if self.partition_column:
            statement += f" PARTITIONED BY (`{self.partition_column}`)"
        return statement

    def partition_clause(self, partition: str) -> str:
        """Build the DDL `PARTITION` clause for a partition value."""
        return f"PARTITION (`{self.partition_column}` = {to_sql_literal(partition)})"

    def subfolder(self, partition: str) -> str:
        """Return the Hive-style folder name for a partition value."""
        return f"{self.partition_column}={partition}"

    def partitions_named(self, subfolders: Iterable[str]) -> list[str]:
        """Parse partition values from the given folder names."""
        prefix = self.subfolder("")
        return [
            unquote(name[len(prefix) :])
            for name in subfolders
            if name.startswith(prefix)
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `rows`."""
        values_df = rows.select(self.partition_column).distinct()
        string_values_df = values_df.select(col(self.partition_column).cast("string"))
        return sorted(partition for (partition,) in string_values_df.collect())

    def within(self, partitions: Iterable[str]) -> Column:
        """Build a filter that prunes a scan to `partitions`."""
        sql_type = self.schema[self.partition_column].dataType.simpleString()
        values = ", ".join(
            f"CAST({to_sql_literal(partition)} AS {sql_type})"
            for partition in partitions
        )
        return (
            expr(f"`{self.partition_column}` IN ({values})") if values else lit(False)
        )

    def writer(self, rows: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        """Build a Parquet writer for `rows` using this layout.

        Rebalancing coalesces each small partition into one file and splits large ones across
        tasks. Disable it when `rows` is already clustered by the partition column.
        """
        rows = rows.select(*self.schema.names)
        if not self.partition_column:
            return rows.write.format("parquet")
        if rebalance:
            rows = rows.hint("rebalance", self.partition_column)
        return rows.write.format("parquet").partitionBy(self.partition_column)
