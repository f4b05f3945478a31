"""Steps that read the same rows share a scan, without changing the results for dirty data."""

import pytest

from matchmart import open_model
from matchmart.load.dimensions import (
    extend_dimensions,
    build_dimensions,
    build_dimension,
)
from matchmart.load.facts import match_facts
from matchmart.model import Model
from matchmart.operators.lookup import PIECE
from matchmart.reports.book import REPORTS, publish_reports
from matchmart.sources.tables import read_raw
from matchmart.sources.upsert import KeyedTable
from tests.samples import match, make_raw_row
from tests.support import (
    assert_same_rows,
    make_df_from_columns,
    get_executed_plan,
    read_records,
    collect_rows,
    count_rows_read,
    write_tables,
)

ROWS = 2000
NUMBERS = range(1, ROWS + 1)
FINAL_REPORTS = ["report_unbeaten_finalists", "report_finalists_without_title"]
EDITION_REPORTS = ["report_edition_goals", "report_draw_rate"]
DIMENSIONS = {
    "stored_editions": [(1, 2002)],
    "stored_stages": [(1, "Final"), (2, "Replay")],
    "stored_teams": [(1, "Avalon", None), (2, "Borea", None), (3, "Corin", None)],
}


def test_compaction_needs_no_extra_scan_for_replaced_rows(spark, tmp_path, as_if_large):
    df = spark.range(ROWS).selectExpr("id", "0L AS value")
    table = KeyedTable(spark, str(tmp_path / "rows"), df.schema, ["id"])
    table.overwrite(df)
    table.upsert(spark.range(10).selectExpr("id", "1L AS value"))
    # Expect four scans: count, sample for range partitioning, sort, and copy into place.
    assert count_rows_read(spark, table.compact) < 4.5 * ROWS
    assert_same_rows(
        collect_rows(table.read()), [(i, int(i < 10)) for i in range(ROWS)]
    )


def test_compaction_preserves_read_results_for_duplicate_and_null_keys(spark, tmp_path):
    base_df = make_df_from_columns(spark, key=[1, 1, 2, 2, None, None], value="abcdef")
    table = KeyedTable(spark, str(tmp_path / "rows"), base_df.schema, ["key"])
    table.overwrite(base_df)
    table.upsert(make_df_from_columns(spark, key=[2, 3, None], value="ghi"))
    table.upsert(make_df_from_columns(spark, key=[3, 3, None], value="jjk"))
    expected = [
        (1, "a"),
        (1, "b"),
        (2, "g"),
        (3, "j"),
        (None, "e"),
        (None, "f"),
        (None, "k"),
    ]
    assert_same_rows(collect_rows(table.read()), expected)
    table.compact()
    assert_same_rows(collect_rows(table.read()), expected)


@pytest.mark.parametrize("reports", [FINAL_REPORTS, EDITION_REPORTS])
def test_related_reports_share_one_scan(spark, tmp_path, as_if_large, reports):
    data_dir = write_tables(
        tmp_path, stored_matches=[match(i) for i in NUMBERS], **DIMENSIONS
    )
    model = open_model(spark, data_dir)
    assert (
        count_rows_read(
            spark, lambda: publish_reports(model, f"{data_dir}/out", reports)
        )
        < 1.5 * ROWS
    )


@pytest.mark.parametrize("stage", ["Final", "Replay"])
def test_shared_scan_reports_match_standalone_reports(spark, tmp_path, stage):
    matches = [
        *[match(1, 1, 2, (2, 0))] * 2,
        match(2, 3, 3, (1, 1)),
        match(3, None, 2, (None, 0)),
        match(4, 2, 1, (1, 0)) | {"stage_id": 2, "edition_id": None},
    ]
    data_dir = write_tables(tmp_path, stored_matches=matches, **DIMENSIONS)
    model = open_model(spark, data_dir)
    report_params = dict.fromkeys(FINAL_REPORTS + EDITION_REPORTS, {})
    report_params["report_unbeaten_finalists"] = {"stage": stage}
    publish_reports(model, data_dir, report_params)
    for name, parameters in report_params.items():
        published_rows = [tuple(row.values()) for row in read_records(data_dir, name)]
        assert_same_rows(
            published_rows, collect_rows(REPORTS[name](model, **parameters))
        )


def test_six_dimensions_take_three_scans_of_raw_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_matches=[make_raw_row(i) for i in NUMBERS])
    raw_df = read_raw(spark, data_dir)
    model = open_model(spark, data_dir)
    assert count_rows_read(spark, lambda: build_dimensions(raw_df)) < 3.5 * ROWS
    assert count_rows_read(spark, lambda: extend_dimensions(raw_df, model)) < 3.5 * ROWS


def test_shared_scan_dimensions_match_standalone_dimensions(spark, tmp_path):
    # Synthetic rows with deliberately missing and malformed strings.
    raw_rows = [
        *[make_raw_row(1, edition_year=" 2002x", stage_name=None, stadium_name=None)]
        * 2,
        make_raw_row(
            2, edition_year="n/a", stage_name=" ", stadium_name="Bowl", city_name=None
        ),
        make_raw_row(3, edition_year=None, stadium_name="", city_name=" Lonely "),
        make_raw_row(4, edition_year="9" * 30, stage_name="\t", stadium_name=" Arena"),
        make_raw_row(5, edition_year="2002"),
        {"row_no": 6},
    ]
    raw_df = read_raw(spark, write_tables(tmp_path, raw_matches=raw_rows))
    for table, shared_scan_df in build_dimensions(raw_df).items():
        standalone_df = build_dimension(raw_df, table)
        assert_same_rows(
            collect_rows(shared_scan_df.select(*standalone_df.columns)),
            collect_rows(standalone_df),
        )


def test_skewed_ids_and_names_are_counted_in_one_scan(spark, tmp_path, as_if_large):
    raw_df = read_raw(
        spark, write_tables(tmp_path, raw_matches=[make_raw_row(i) for i in NUMBERS])
    )
    dimensions = Model.of(build_dimensions(raw_df))
    # The other two scans count the rows and load them.
    assert (
        count_rows_read(spark, lambda: match_facts(raw_df, dimensions).collect())
        < 3.5 * ROWS
    )


def test_load_prunes_skewed_id_and_salts_skewed_name(spark, tmp_path, as_if_large):
    raw_rows = [make_raw_row(i, match_id=str(min(i, ROWS // 2))) for i in NUMBERS]
    raw_rows += [make_raw_row(-1, match_id=None), make_raw_row(-2, match_id=" ")]
    raw_df = read_raw(spark, write_tables(tmp_path, raw_matches=raw_rows))
    facts_df = match_facts(raw_df, Model.of(build_dimensions(raw_df)))
    assert "hashpartitioning(match_id" in get_executed_plan(
        facts_df
    ) and PIECE in get_executed_plan(facts_df)
    loaded_rows = [
        (row.match_id, row.row_no, row.home_team_id) for row in facts_df.collect()
    ]
    assert_same_rows(loaded_rows, [(i, i, 1) for i in NUMBERS[: ROWS // 2]])


def test_upserts_without_base_table_are_scanned_once(spark, tmp_path, as_if_large):
    df = spark.range(ROWS).selectExpr("nullif(id, 0) AS id", "0L AS value")
    table = KeyedTable(spark, str(tmp_path / "rows"), df.schema, ["id"]).for_writing()
    table.upsert(df)
    table.upsert(make_df_from_columns(spark, id=[None, 1, 1], value=[1, 1, 1]))
    assert count_rows_read(spark, lambda: table.read().collect()) < 1.5 * ROWS
    assert_same_rows(
        collect_rows(table.read()), [(i or None, int(i < 2)) for i in range(ROWS)]
    )
