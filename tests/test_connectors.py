"""Tests for calls to the Kafka and Iceberg connectors, using mocks instead of their JARs."""

from unittest.mock import MagicMock

from clickstrata import KafkaLog
from clickstrata.sources.iceberg import IcebergTable
from clickstrata.sources.lake import SILVER_LAYOUT


def kafka_log(**kwargs):
    spark = MagicMock(**{"sparkContext.defaultParallelism": 40})
    # The broker address is a test placeholder.
    return KafkaLog(spark, "broker.invalid:9092", **kwargs)


def get_passed_options(reader_or_writer):
    reader_or_writer.format.assert_called_with("kafka")
    return reader_or_writer.format.return_value.options.call_args.kwargs


def test_kafka_stream_starts_at_earliest_offset_and_limits_batch_size():
    log = kafka_log(max_batch_messages=1000, options={"kafka.security.protocol": "SSL"})
    log.stream()
    assert get_passed_options(log.spark.readStream) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "ad-clicks",
        "startingOffsets": "earliest",
        "minPartitions": "40",
        "maxOffsetsPerTrigger": "1000",
    }


def test_publishes_messages_to_configured_topic():
    messages_df = MagicMock()
    kafka_log(topic="other").publish(messages_df)
    messages_df.select.assert_called_with("key", "value")
    assert get_passed_options(messages_df.select.return_value.write)["topic"] == "other"


def test_batch_read_starts_at_previous_batch_end_offsets():
    log = kafka_log()
    log.spark.read.text.return_value.first.return_value.value = (
        'v1\n{}\n{"ad-clicks":{"0":42}}'
    )
    log.batches("checkpoint", 8)
    assert log.spark.read.text.call_args.args == ("checkpoint/offsets/7",)
    assert (
        get_passed_options(log.spark.read)["startingOffsets"]
        == '{"ad-clicks":{"0":42}}'
    )
    log.batches("checkpoint", 0, 0)
    assert (
        get_passed_options(log.spark.read)["endingOffsets"] == '{"ad-clicks":{"0":42}}'
    )


def test_iceberg_table_create_streaming_append_and_overwrite(spark):
    mock_spark = MagicMock()
    mock_writer = MagicMock()
    mock_df = MagicMock()
    table = IcebergTable(mock_spark, "catalog.lake.silver", SILVER_LAYOUT)
    (statement,) = mock_spark.sql.call_args.args
    assert statement.startswith(
        "CREATE TABLE IF NOT EXISTS catalog.lake.silver (`eventId` string"
    )
    assert statement.endswith("USING iceberg PARTITIONED BY (`clickDate`)")

    table.start_appending(mock_writer)
    mock_writer.format.assert_called_with("iceberg")
    mock_writer.format.return_value.toTable.assert_called_with("catalog.lake.silver")
    table.publish(mock_df)
    mock_df.writeTo.return_value.overwrite.assert_called_once()
