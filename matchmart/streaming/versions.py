"""Track the version of each match that a stream has applied, to handle out-of-order messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from matchmart.load.feed import get_latest_versions
from matchmart.schema import FEED_SCHEMA
from matchmart.scratch import materialize
from matchmart.sources.upsert import KeyedTable


def open_version_table(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> KeyedTable:
    """Open a table storing each match's ``sent_at``, ``message_id`` and the given ``columns``."""
    field_names = ["match_id", "sent_at", "message_id", *columns]
    return KeyedTable(
        spark,
        path,
        StructType([FEED_SCHEMA[name] for name in field_names]),
        ["match_id"],
    )


def get_newer_versions(messages: DataFrame, version_table: KeyedTable) -> DataFrame:
    """Return the latest complete message per match, if it is newer than any applied version.

    The result is materialized. ``version`` holds the message's tracked columns, and ``replaced``
    holds those of the version it supersedes.
    """
    # Versions are ordered by (sent_at, message_id), and a null sent_at sorts first.
    version = struct(*version_table.schema.names[1:])
    incoming = materialize(get_latest_versions(messages))
    current = version_table.rows_near(incoming).select(
        "match_id", version.alias("replaced")
    )
    return materialize(
        incoming.withColumn("version", version)
        .join(current, "match_id", "left")
        .filter("replaced IS NULL OR version > replaced")
    )
