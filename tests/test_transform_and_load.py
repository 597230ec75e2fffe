"""Tests for the transform job and the warehouse load, using synthetic CSV files."""

import pytest

from sales_margin import CostingRule, load_csv, run_transform
from sales_margin.jobs.loading import LoadError
from sales_margin.schemas import MissingColumnError
from sales_margin.sources.scratch import unique_name
from tests.helpers import (
    make_timestamp,
    get_file_mtimes,
    published,
    to_sorted_tuples,
    write_text,
)

SALES_HEADER = "VIN,Options_Code,Model_Text,Sales_Price,Colour"
OUTPUT_HEADER = (
    *("vin", "options_code", "model_text", "sales_price", "Colour"),
    *("model_code", "production_cost", "profit"),
)


@pytest.fixture
def transform(spark, tmp_path):
    costs_path = write_text(
        tmp_path / "costs.csv",
        "Options_Code,Model,Material_Cost",
        "A,K412,30",
        "A,K412,10",
    )

    def run(*lines, header=SALES_HEADER, **options):
        sales_path = write_text(tmp_path / "sales.csv", header, *lines)
        output_paths = [str(tmp_path / "out"), str(tmp_path / "archive")]
        return run_transform(spark, sales_path, costs_path, output_paths, **options)

    return run


def test_writes_same_rows_to_both_destinations(transform, tmp_path):
    result = transform(
        "V1,A,K412 Estate,100,red",
        " v1 ,A,K412 Estate,100.0,red",
        "v1,A,K412 Estate,100,blue",
        "v2,B,Coachbuilt,200,NA",
        "v3,A,K412,0,red",
        "v3,A,K412,0,red",
        "Unknown,A,K412,100,red",
    )
    assert (result.written, result.rows_valid, result.duplicates_removed) == (
        True,
        6,
        2,
    )
    expected = [
        ("v1", "A", "K412 Estate", "100.0", "blue", "K412", "30.0", "70.0"),
        ("v1", "A", "K412 Estate", "100.0", "red", "K412", "30.0", "70.0"),
        ("v2", "B", "Coachbuilt", "200.0", "", "Coachbuilt", "90.0", "110.0"),
    ]
    for destination in ("out", "archive"):
        assert published(tmp_path / destination) == ({OUTPUT_HEADER}, expected)


def test_all_matches_rule_does_not_affect_audit_counts(transform, tmp_path):
    result = transform(*["v1,A,K412,100,red"] * 3, rule=CostingRule(all_matches=True))
    assert (result.rows_valid, result.duplicates_removed) == (3, 2)
    _, records = published(tmp_path / "out")
    assert [record[-2:] for record in records] == [("10.0", "90.0"), ("30.0", "70.0")]


def test_skips_write_without_valid_vins_but_overwrites_without_valid_prices(
    transform, tmp_path
):
    transform("v1,A,K412,100,red")
    mtimes_before = get_file_mtimes(tmp_path)
    assert not transform("unknown,A,K412,100,red", ",A,K412,100,red").written
    assert not transform().written
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert transform("v1,A,K412,0,red", "v1,A,K412,-5,red").written
    assert published(tmp_path / "out") == ({OUTPUT_HEADER}, [])


def test_missing_column_fails_before_writing(transform, tmp_path):
    with pytest.raises(MissingColumnError, match="vin"):
        transform("A,K412,100", header="Options_Code,Model_Text,Sales_Price")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("line", "options", "fault"),
    [
        ("v1,A,K412,1,250.00,red", {}, "more fields"),
        ("v1,A,K412,1,250.00,red", {"multi_line": True}, "more fields"),
        ('v1,A,"K412\nEstate",500,red', {}, "broken quoting"),
        ('unknown,A,"never closed,0,red', {"multi_line": True}, "broken quoting"),
        ("v1,A,K412,100", {"strict": True}, "fewer fields"),
    ],
)
def test_malformed_record_fails_job(transform, tmp_path, line, options, fault):
    with pytest.raises(Exception, match=f"sales.csv, with {fault}"):
        transform(line, "v2,A,K412,100,red", **options)
    assert not (tmp_path / "out").exists()


def test_pads_short_records_and_reads_multiline_records_when_enabled(
    transform, tmp_path
):
    assert transform("v1,A,K412,100").rows.first().Colour is None
    result = transform(
        'v1,A,"K412\r\n""Estate""",500', "v2,A,K412,100,red", multi_line=True
    )
    assert result.rows_valid == 2
    assert [record[2:4] for record in published(tmp_path / "out")[1]] == [
        ('K412\r\n"Estate"', "500.0"),
        ("K412", "100.0"),
    ]


def test_writes_nothing_unless_all_destinations_are_writable(transform, tmp_path):
    write_text(tmp_path / "archive" / "notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        transform("v1,A,K412,100,red")
    assert not (tmp_path / "out").exists()


@pytest.fixture
def table():
    return unique_name("loaded")


def test_load_infers_schema_without_altering_values(spark, tmp_path, table):
    path = write_text(
        tmp_path / "in.csv",
        "id,amount,seen,zeros,exponent,long,note,options_code,profit",
        "9223372036854775807,1,2024-01-01T00:00:00.000001Z,0085,203E1,1,n/a,12,",
        "-1,1.0E7,2024-01-02 00:00:00,12,1,12345678901234567890,,13,",
    )
    assert load_csv(spark, path, table) == 2
    dtypes = [dtype for _, dtype in spark.table(table).dtypes]
    assert dtypes == ["bigint", "double", "timestamp", *["string"] * 5, "double"]
    assert to_sorted_tuples(spark.table(table)) == [
        (
            -1,
            1e7,
            make_timestamp(1),
            "12",
            "1",
            "12345678901234567890",
            None,
            "13",
            None,
        ),
        (
            2**63 - 1,
            1.0,
            make_timestamp(microseconds=1),
            "0085",
            "203E1",
            "1",
            "n/a",
            "12",
            None,
        ),
    ]


def test_load_handles_lf_and_crlf_and_preserves_quoted_newlines(spark, tmp_path, table):
    for filename, line_ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        lines = ["note,profit,last", '"x\r\ny",70.0,"z\r"', "n/a,1.5,plain", ""]
        (tmp_path / filename).write_bytes(line_ending.join(lines).encode())
    load_csv(spark, str(tmp_path), table)
    assert spark.table(table).columns == ["note", "profit", "last"]
    assert (
        to_sorted_tuples(spark.table(table))
        == [("n/a", 1.5, "plain")] * 2 + [("x\r\ny", 70, "z\r")] * 2
    )


def test_load_infers_type_when_values_do_not_fit_default_type(spark, tmp_path, table):
    load_csv(
        spark,
        write_text(tmp_path / "in.csv", "dealer_id,profit", "1.5,tbc", "2,7"),
        table,
    )
    assert to_sorted_tuples(spark.table(table)) == [(1.5, "tbc"), (2.0, "7")]


def test_load_appends_by_column_name_unless_replace_is_set(spark, tmp_path, table):
    load_csv(spark, write_text(tmp_path / "one.csv", "code,amount", "x,1.5"), table)
    second_path = write_text(tmp_path / "two.csv", "Amount,Code", "2,7")
    load_csv(spark, second_path, table)
    assert to_sorted_tuples(spark.table(table)) == [("7", 2.0), ("x", 1.5)]
    load_csv(spark, second_path, table, replace=True)
    assert to_sorted_tuples(spark.table(table)) == [("7", 2.0)]


@pytest.mark.parametrize(
    "lines",
    [None, ("amount", "2.5", "tbc"), ("amount,extra", "1,2"), ("amount", "1", "2,3")],
)
def test_failed_load_raises_and_leaves_table_unchanged(spark, tmp_path, table, lines):
    load_csv(spark, write_text(tmp_path / "good.csv", "amount", "1.5"), table)
    path = (
        write_text(tmp_path / "bad.csv", *lines)
        if lines
        else str(tmp_path / "absent.csv")
    )
    with pytest.raises(LoadError):
        load_csv(spark, path, table)
    assert to_sorted_tuples(spark.table(table)) == [(1.5,)]
