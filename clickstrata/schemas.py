"""Schemas for the click log and the bronze, silver and gold layers."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by the nullable `columns`."""
    fields = [field for base in bases for field in base]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The fields of a click, in the order in which they are sent and stored. All are strings.
CLICK_FIELDS = (
    "eventId",
    "userId",
    "adId",
    "campaignId",
    "country",
    "device",
    "eventTime",
    "cost",
)

# The composite key that identifies a message in the log.
POSITION_COLUMNS = ("topic", "partition", "offset")

CLICK_SCHEMA = build_schema(**dict.fromkeys(CLICK_FIELDS, StringType()))

LOG_POSITION_SCHEMA = build_schema(
    topic=StringType(), partition=IntegerType(), offset=LongType()
)

# Matches the schema of Spark's Kafka source.
LOG_SCHEMA = build_schema(
    build_schema(key=BinaryType(), value=BinaryType()),
    LOG_POSITION_SCHEMA,
    timestamp=TimestampType(),
    timestampType=IntegerType(),
)

BRONZE_SCHEMA = build_schema(
    LOG_POSITION_SCHEMA,
    kafka_timestamp=TimestampType(),
    kafka_key=StringType(),
    raw_json=StringType(),
)

SILVER_SCHEMA = build_schema(
    CLICK_SCHEMA, clickTS=TimestampType(), clickDate=DateType(), revenue=DoubleType()
)

CAMPAIGN_WINDOW_SCHEMA = build_schema(
    campaignId=StringType(), windowStart=TimestampType(), windowEnd=TimestampType()
)

GOLD_SCHEMA = build_schema(
    CAMPAIGN_WINDOW_SCHEMA, clickCount=LongType(), totalRevenue=DoubleType()
)

DATED_GOLD_SCHEMA = build_schema(GOLD_SCHEMA, windowDate=DateType())


def payload_fields(silver_schema: StructType) -> list[str]:
    """Return the payload keys that populate a silver table: click fields plus any added columns."""
    return [
        *CLICK_FIELDS,
        *(name for name in silver_schema.names if name not in SILVER_SCHEMA.names),
    ]
