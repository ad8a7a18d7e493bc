"""Per-advertiser CSV exports of clicks, with pseudonymized user IDs."""

import secrets
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StringType, TimestampType

from clickstrata.functions.digests import hmac_sha256
from clickstrata.schemas import build_schema
from clickstrata.sources.datasets import read_history, read_table
from clickstrata.sources.history import CURRENT_ONLY
from clickstrata.sources.lake import Lake
from clickstrata.sources.layout import Layout

EXPORT_FOLDER = "advertiser_export"

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.clickstrata.export.secret"

_EPHEMERAL_SECRET = secrets.token_hex()

_TEXT_COLUMNS = (
    "advertiserId",
    "eventId",
    "userToken",
    "adId",
    "campaignId",
    "country",
    "device",
)
_EXPORT_SCHEMA = build_schema(
    **dict.fromkeys(_TEXT_COLUMNS, StringType()),
    clickTS=TimestampType(),
    cost=StringType()
)

# Quotes are doubled and whitespace is preserved. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_clicks(
    clicks: DataFrame, campaigns: DataFrame, lake: Lake, secret: str
) -> None:
    """Overwrite the lake's export with CSV files partitioned by advertiser.

    Each userId is replaced by an HMAC of the advertiser and user IDs, so an advertiser can count
    distinct users but cannot identify them or match them with another advertiser's.
    """
    if not secret:
        raise ValueError("user tokens need a secret")
    campaign_advertisers = campaigns.select("campaignId", "advertiserId").dropna()
    token = hmac_sha256(secret, to_json(array("advertiserId", "userId")))
    # The hash suffix distinguishes IDs that would otherwise collide as folder names.
    sanitized_id = regexp_replace(
        substring("advertiserId", 1, 40), "[^A-Za-z0-9-]", "_"
    )
    folder = concat_ws("-", sanitized_id, substring(sha2("advertiserId", 256), 1, 16))
    export_df = clicks.join(campaign_advertisers, "campaignId").withColumns(
        {"userToken": when(col("userId").isNotNull(), token), "advertiser": folder}
    )
    writer = (
        export_df.select(*_EXPORT_SCHEMA.names, "advertiser")
        .hint("rebalance", "advertiser")
        .write
    )
    export = lake.plain_folder(EXPORT_FOLDER, Layout(_EXPORT_SCHEMA))
    export.replace(writer.partitionBy("advertiser").options(**_CSV_OPTIONS).csv)
    export.history.clean_up(CURRENT_ONLY)


def read_export(lake: Lake) -> DataFrame:
    """Read the exported CSV files of all advertisers."""
    # Set nullValue to a unique sentinel, otherwise Spark would also read "" as null.
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "recursiveFileLookup": True,
        "nullValue": uuid4().hex,
    }
    return (
        lake.spark.read.schema(_EXPORT_SCHEMA)
        .options(**options)
        .csv(lake.path(EXPORT_FOLDER))
    )


def advertiser_click_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each advertiser's clicks as CSV with tokenized user IDs, and read the files back.

    The HMAC key comes from the session's `SECRET_CONFIG_KEY`, defaulting to a per-run secret.
    """
    lake = Lake.scratch(spark)
    campaigns = read_table(spark, data_dir, "campaigns")
    secret = spark.conf.get(SECRET_CONFIG_KEY, _EPHEMERAL_SECRET)
    export_clicks(read_history(spark, data_dir), campaigns, lake, secret)
    return read_export(lake)
