"""CSV import tests. The input files are synthetic, and their malformed lines are intentional."""

import csv
import gzip
import random

from matchmart.sources.csv_import import import_csv_folder
from tests.support import read_records, collect_rows, measure_row_metrics


def run_csv_import(spark, tmp_path, file_contents):
    inbox = tmp_path / "in box"
    inbox.mkdir(exist_ok=True)
    for name, text in file_contents.items():
        maybe_compress = gzip.compress if name.endswith(".gz") else bytes
        (inbox / name).write_bytes(maybe_compress(text.encode()))
    return import_csv_folder(spark, str(inbox), str(tmp_path / "out")).orderBy("row_no")


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    raw_df = run_csv_import(
        spark,
        tmp_path,
        {
            "a.csv": '\ufeffYear,City,MatchID\r\n1930," Alfa, ""North""",1\r\n,"",\r\n',
            "b.csv.gz": 'MatchID,Unknown,"Year",city\n2,x,1934,Beta',
            "c.csv": "Year,City\n",
            "d.csv": "",
            "e.csv": "Year\n  \n#1\n",
        },
    )
    assert collect_rows(raw_df.select("match_id", "edition_year", "city_name")) == [
        ("1", "1930", ' Alfa, "North"'),
        (None, None, None),
        ("2", "1934", None),
        (None, "  ", None),
        (None, "#1", None),
    ]


def test_malformed_lines_are_quarantined_with_file_and_line_number(spark, tmp_path):
    lines = [
        "Year,City",
        "1930,Alfa",
        "",
        "1934",
        "1938,Beta,x",
        '1950,"Gam',
        "  ",
        "Year,City",
    ]
    raw_df = run_csv_import(spark, tmp_path, {"a.csv": "\n".join(lines)})
    assert collect_rows(raw_df.select("line_no", "edition_year")) == [
        (2, "1930"),
        (8, "Year"),
    ]

    malformed = read_records(tmp_path / "out", "malformed_lines")
    assert all(line["source_file"].endswith("/a.csv") for line in malformed)
    assert sorted(
        (line["line_no"], line["reason"], line["line"]) for line in malformed
    ) == [
        (4, "wrong_field_count", "1934"),
        (5, "wrong_field_count", "1938,Beta,x"),
        (6, "bad_quoting", '1950,"Gam'),
        (7, "wrong_field_count", "  "),
    ]


def test_parsing_matches_python_csv_module(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        '1930,The "Old" Bowl,1',
        '1930,"The" Old "Bowl",1',
        '1930,6" Gun,1',
        '1930,"Bowl,1',
    ]
    lines += [
        "".join(rng.choices('a,,"" ', k=rng.randrange(1, 10))) for _ in range(3000)
    ]
    raw_df = run_csv_import(
        spark, tmp_path, {"a.csv": "\n".join(["Year,Stadium,MatchID", *lines])}
    )

    # After an unclosed quote, csv.reader consumes the next line as part of the same record.
    parsed = {
        line_no: list(csv.reader([line, "next"]))
        for line_no, line in enumerate(lines, 2)
    }
    assert collect_rows(
        raw_df.select("line_no", "edition_year", "stadium_name", "match_id")
    ) == [
        (line_no, *(field or None for field in fields))
        for line_no, (fields, *remaining_rows) in parsed.items()
        if remaining_rows and len(fields) == 3
    ]
    assert raw_df.first().stadium_name == 'The "Old" Bowl'
    malformed = read_records(tmp_path / "out", "malformed_lines")
    bad_quoting_lines = {
        line["line_no"] for line in malformed if line["reason"] == "bad_quoting"
    }
    assert bad_quoting_lines == {
        line_no for line_no, rows in parsed.items() if len(rows) == 1
    }


def test_every_line_is_written_once(spark, tmp_path):
    text = "Year,City\n" + "1930,Alfa\n" * 900 + "1934\n" * 100
    metrics = measure_row_metrics(
        spark, lambda: run_csv_import(spark, tmp_path, {"a.csv": text})
    )
    assert metrics["written"] == 1000 + 1 and metrics["shuffled"] < 10


def test_empty_folder_returns_empty_table(spark, tmp_path):
    assert run_csv_import(spark, tmp_path, {}).isEmpty()


def test_preserves_values_and_order_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(3)

    def make_field():
        return "".join(
            rng.choices('a,"" \\\t\r#\'é\U0001f3c6\x00\uffff', k=rng.randrange(6))
        )

    expected = [(make_field(), make_field(), make_field()) for _ in range(3000)]
    expected[1234] = ("long", 'a "note", ' * 5000, "")
    (tmp_path / "in box").mkdir()
    for i, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        with open(
            tmp_path / "in box" / f"{i}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            data_rows = expected[1500 * i : 1500 * (i + 1)]
            csv.writer(file, quoting=quoting).writerows(
                [("Stage", "City", "Referee"), *data_rows]
            )

    raw_df = run_csv_import(spark, tmp_path, {})
    actual = collect_rows(raw_df.select("stage_name", "city_name", "referee"))
    assert actual == [tuple(value or None for value in row) for row in expected]
    assert [row.line_no for row in raw_df.select("line_no").collect()] == 2 * list(
        range(2, 1502)
    )
