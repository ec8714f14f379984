"""Tests for lenient casting of green taxi codes that arrive as strings. The invalid values are synthetic."""

from flagfall import cli
from flagfall.operators.shapes import literal_frame
from flagfall.plans.staging import LENIENT_CODE_COLUMNS, STG_GREEN
from flagfall.quality.value_audits import audit_code_casts
from flagfall.services import GREEN
from flagfall.sources.dataset import Dataset
from flagfall.tables.table import Table
from tests.support import multiset, get_physical_plan, make_trip_values, values

STRING_CODE_SCHEMA = GREEN.columns | dict.fromkeys(LENIENT_CODE_COLUMNS, "string")


def make_trips_with_codes(spark, *codes):
    row_overrides = [
        *(dict.fromkeys(LENIENT_CODE_COLUMNS, code) for code in codes),
        {"vendorid": None, "ratecodeid": "dropped"},
    ]
    return literal_frame(
        spark,
        [
            make_trip_values(STRING_CODE_SCHEMA, overrides)
            for overrides in row_overrides
        ],
        STRING_CODE_SCHEMA,
    )


def test_code_columns_share_cast_rule_within_their_integer_range(spark):
    padded = "\N{NO-BREAK SPACE}+2 "
    int_overflow = 2**31
    audit_df = audit_code_casts(
        make_trips_with_codes(
            spark, "1", "1", padded, None, "", "1.0", "3\x01", int_overflow
        )
    )
    common_rows = [("1", 1, False, 2), (padded, 2, False, 1), (None, None, False, 1)]
    common_rows += [
        (invalid_code, None, True, 1) for invalid_code in ("", "1.0", "3\x01")
    ]
    assert values(audit_df) == multiset(
        *((name, *row) for name in LENIENT_CODE_COLUMNS for row in common_rows),
        ("ratecodeid", str(int_overflow), None, True, 1),
        ("trip_type", str(int_overflow), None, True, 1),
        ("payment_type", str(int_overflow), int_overflow, False, 1),
    )


def test_numeric_codes_skip_string_parsing(spark, sample):
    assert (
        get_physical_plan(STG_GREEN.rows(Dataset(spark, sample))).count(
            "regexp_extract"
        )
        == 1
    )


def test_audit_codes_lists_failed_casts_first(spark, namespace, capsys):
    Table(namespace, GREEN.raw_table).replace(
        make_trips_with_codes(spark, "1", "1", "junk")
    )
    assert cli.main(["audit-codes", "--namespace", namespace.name]) == 0
    output = capsys.readouterr().out
    assert output.rindex("junk") < output.index("false")
