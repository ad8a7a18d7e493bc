"""Iceberg-backed silver and gold tables, for sessions with an Iceberg catalog configured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickstrata.sources.layout import Layout


class IcebergTable:
    """Implements the subset of the table interface required by the log-to-gold pipeline.

    Iceberg natively commits atomically and skips replayed batches. For table maintenance, use its
    own `MERGE`, `DELETE` and stored procedures.
    """

    def __init__(self, spark: SparkSession, name: str, layout: Layout):
        self.spark = spark
        self.name = name
        self.layout = layout
        spark.sql(layout.create_statement(name, "iceberg"))

    def read(self) -> DataFrame:
        """Read the table's current snapshot."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        df.writeTo(self.name).append()

    def start_appending(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from `writer` with this table as its sink."""
        return writer.format("iceberg").toTable(self.name)

    def publish(self, df: DataFrame) -> None:
        """Overwrite the table with `df` in a single commit."""
        df.writeTo(self.name).overwrite(lit(True))
