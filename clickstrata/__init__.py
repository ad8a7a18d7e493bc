"""An ad-click data lake built on PySpark.

Incoming clicks are timestamped and appended to a log. Two streams load the log into bronze (all
raw messages) and silver (valid clicks). Gold aggregates clicks and revenue by campaign and
five-minute window. This module exports the core pipeline API; the rest is in the subpackages.
"""

from clickstrata.plans.browse import newest_clicks, newest_messages, newest_windows
from clickstrata.plans.gold import rebuild_gold
from clickstrata.plans.intake import ingest
from clickstrata.session import open_session
from clickstrata.sources.batches import AVAILABLE_NOW
from clickstrata.sources.lake import Lake
from clickstrata.sources.log import FileLog, KafkaLog
from clickstrata.streaming.layers import start_layers

__all__ = [
    "AVAILABLE_NOW",
    "FileLog",
    "KafkaLog",
    "Lake",
    "ingest",
    "newest_clicks",
    "newest_messages",
    "newest_windows",
    "open_session",
    "rebuild_gold",
    "start_layers",
]
