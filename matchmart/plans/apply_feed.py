"""Three incremental load strategies for applying the feed to the match table.

Each works on a copy of the stored matches in ``output_dir``, or in place if that is the model's own
directory. The copy is created on first use and then reused, so feeds accumulate and replaying a
feed is idempotent. The rejected records table reflects only the latest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from matchmart.load import feed as rules
from matchmart.schema import LONG, MATCHES, TEXT, optional_field
from matchmart.scratch import materialize, scratch_dir, scratch_scope
from matchmart.sources.store import open_model, get_or_create_working_tables
from matchmart.sources.tables import read_feed, replace_table, table_path
from matchmart.sources.upsert import KeyedTable


def _open_working_matches(
    spark: SparkSession, data_dir: str, folder: str
) -> KeyedTable:
    return get_or_create_working_tables(open_model(spark, data_dir), folder, [MATCHES])[
        MATCHES
    ]


def insert_new_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the earliest valid record for each new match, and quarantine invalid records."""
    model = open_model(spark, data_dir)
    folder = output_dir or scratch_dir(spark, "matches")
    matches = _open_working_matches(spark, data_dir, folder).with_columns(
        optional_field("message_id", LONG)
    )
    with scratch_scope(spark):
        validated = materialize(
            rules.with_invalid_reason(read_feed(spark, data_dir), model)
        )
        replace_table(
            rules.filter_rejected(validated), table_path(folder, rules.REJECTED_TABLE)
        )
        matches.append(
            rules.get_earliest_new_records(
                rules.filter_accepted(validated), matches.read()
            )
        )
    return matches.read()


def append_fixtures_with_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's unplayed matches with the default score, and return the appended rows."""
    matches = _open_working_matches(
        spark, data_dir, output_dir or scratch_dir(spark, "matches")
    )
    fixtures = materialize(
        rules.get_new_fixtures(read_feed(spark, data_dir), matches.read())
    )
    matches.append(fixtures)
    return matches.rows_near(fixtures).join(fixtures, "match_id", "left_semi")


def _detect_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are new or differ from ``existing``, with their ``change_kind``."""
    row_struct = struct(*MATCHES.columns)
    return (
        incoming.join(
            existing.select("match_id", row_struct.alias("known")), "match_id", "left"
        )
        .filter(~row_struct.eqNullSafe(col("known")))
        .withColumn(
            "change_kind", when(isnull("known"), "inserted").otherwise("updated")
        )
    )


def upsert_match_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest complete version of each match.

    Only new or changed rows are written. ``change_kind`` records this job's last change to a row.
    """
    folder = output_dir or scratch_dir(spark, "matches")
    feed = read_feed(spark, data_dir)
    matches = _open_working_matches(spark, data_dir, folder).with_columns(
        optional_field("change_kind", TEXT)
    )
    incomplete = rules.filter_rejected(rules.with_missing_reason(feed))
    replace_table(incomplete, table_path(folder, rules.REJECTED_TABLE))
    matches.upsert(
        _detect_changes(rules.get_latest_versions(feed), matches.rows_near(feed))
    )
    return matches.read().fillna({"change_kind": "unchanged"})
