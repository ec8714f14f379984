"""Tests for strict CSV validation and file audits. The malformed lines are synthetic."""

import gzip

from flagfall.quality import file_audits
from flagfall.services import GREEN, YELLOW
from flagfall.sources.csv_files import get_csv_columns, parse_lines
from tests.support import multiset, make_csv_line, make_df, values, write_csv

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_malformed_lines_report_failure_reason(spark):
    expected_reasons = {
        make_csv_line(YELLOW): None,
        make_csv_line(
            YELLOW,
            vendorid='"a,b"',
            fare_amount='"-7.00"',
            tip_amount=".5",
            passenger_count="+2",
        ): None,
        make_csv_line(YELLOW, pickup_datetime="2021-03-14 02:30:00"): None,
        "," * 17: None,
        "": "field_count",
        make_csv_line(GREEN): "field_count",
        make_csv_line(YELLOW, vendorid='"open'): "field_count",
        ",".join(['"1"'] * 20_000): "field_count",
        make_csv_line(
            YELLOW, pickup_datetime="2021-02-29 10:00:00", fare_amount="free"
        ): "bad_timestamp",
        make_csv_line(YELLOW, pickup_datetime="2021-2-3 10:00:00"): "bad_timestamp",
        make_csv_line(YELLOW, dropoff_datetime="2021-02-03 24:00:00"): "bad_timestamp",
        make_csv_line(YELLOW, dropoff_datetime='""'): "bad_timestamp",
        make_csv_line(YELLOW, passenger_count="1.0"): "bad_number",
        make_csv_line(YELLOW, payment_type="2147483648"): "bad_number",
        **{
            make_csv_line(YELLOW, fare_amount=text): "bad_number"
            for text in ("1e3", "NaN", " 7", "7d", ".", '""', "٧")
        },
    }
    numbered_lines = [
        ("yellow_x.csv", line_no, line)
        for line_no, line in enumerate(expected_reasons, 2)
    ]
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        ("yellow_x.csv", 1, "header"),
        ("yellowish.csv", 2, "ignored"),
        *numbered_lines,
    )
    malformed_df = file_audits.malformed_lines(lines_df)
    assert values(malformed_df, "line_text", "reason") == multiset(
        *(item for item in expected_reasons.items() if item[1])
    )


def test_strings_are_unquoted_but_not_trimmed(spark):
    flags = {"": None, '""': "", " n ": " n ", '"a,""b"""': 'a,"b"'}
    lines_df = make_df(
        spark,
        "line_text string",
        *((make_csv_line(YELLOW, store_and_fwd_flag=flag),) for flag in flags),
    )
    assert values(
        parse_lines(lines_df, get_csv_columns(YELLOW)), "store_and_fwd_flag"
    ) == multiset(*flags.values())


def test_single_mismatched_value_widens_inferred_type(spark):
    lines = [
        'Whole,"Frac,tion",At,Mixed,Blank',
        '1,7,2021-01-01 00:00:00,2021-01-01 00:00:00,""',
        "-99999999999,.5,,3,",
        "too,few",
        '"open,x,x,x,x',
    ]
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        *(("a.csv", n, line) for n, line in enumerate(lines, 1)),
        ("headless.csv", 2, "1"),
    )
    assert values(file_audits.infer_column_types(lines_df)) == multiset(
        ("a.csv", 1, "Whole", 2, "integer"),
        ("a.csv", 2, "Frac,tion", 2, "double"),
        ("a.csv", 3, "At", 1, "timestamp"),
        ("a.csv", 4, "Mixed", 2, "string"),
        ("a.csv", 5, "Blank", 0, "string"),
    )


def test_audit_counts_bytes_and_empty_lines_and_deduplicates_headers(spark, tmp_path):
    write_csv(tmp_path / "odd name+1%.csv.gz", ["h"], "é", "", "a\rb")
    write_csv(tmp_path / "header_only.csv.gz", ["head"])
    write_csv(tmp_path / "parted.csv.gz/part-0.gz", ["head"], "1")
    write_csv(tmp_path / "parted.csv.gz/part-1.gz", ["head"], "2", "a longer line")
    uncompressed_size = len(
        gzip.decompress((tmp_path / "odd name+1%.csv.gz").read_bytes())
    )
    assert values(
        file_audits.audit_files(spark, [str(path) for path in tmp_path.iterdir()])
    ) == multiset(
        ("odd name+1%.csv", 3, uncompressed_size),
        ("header_only.csv", 0, 5),
        ("parted.csv", 3, 23),
    )


def test_audit_counts_byte_order_mark_and_lists_empty_files(spark, tmp_path):
    for name in ("marked.csv", "zipped.csv.gz", "parted.csv/part-0"):
        write_csv(tmp_path / name, ["\N{ZERO WIDTH NO-BREAK SPACE}a,b"], "1,2")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "hollow.csv.gz").write_bytes(gzip.compress(b""))
    assert values(
        file_audits.audit_files(spark, [str(path) for path in tmp_path.iterdir()])
    ) == multiset(
        ("marked.csv", 1, 11),
        ("zipped.csv", 1, 11),
        ("parted.csv", 1, 11),
        ("empty.csv", 0, 0),
        ("hollow.csv", 0, 0),
    )
