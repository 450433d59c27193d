"""Tests for line-by-line parsing of hotel CSV exports and for CSV export. Malformed lines are synthetic."""

import codecs
import gzip

import pytest
from pyspark.sql import functions as F

from roomtally.errors import MissingInputError, InvalidLocationError
from roomtally.operators.cleaning import nans_to_nulls
from roomtally.plans.exploratory import export_for_analysts
from roomtally.schema import RAW_BOOKINGS
from roomtally.sources.csv_files import NULL_VALUES, read_csv, read_export, write_csv
from roomtally.sources.exports import (
    get_accepted_bookings,
    parse_lines,
    read_exports,
    restore_exports,
)
from tests.comparison import (
    assert_same_rows,
    collect_in_load_order,
    collect_sorted_tuples,
)
from tests.rows import (
    CSV_HEADER,
    booking,
    csv_line,
    history,
    make_dirty_bookings,
    table,
)


def _parse_text_lines(spark, lines):
    return parse_lines(
        table(spark, "line_id long, line_text string", enumerate(lines, start=1))
    )


def test_every_line_is_skipped_accepted_or_rejected_with_a_reason(spark):
    valid_line = csv_line(booking())
    cases = {
        "": ("skipped",),
        CSV_HEADER: ("skipped",),
        valid_line: ("accepted", None, None),
        valid_line + ",": ("rejected", "field_count", None),
        valid_line.rsplit(",", 1)[0]: ("rejected", "field_count", None),
        '"' + valid_line: ("rejected", "field_count", None),
        " ": ("rejected", "field_count", None),
        "," * 30_000: ("rejected", "field_count", None),
        csv_line(booking(adults="two", adr="€95")): (
            "rejected",
            "bad_number",
            "adults",
        ),
        csv_line(booking(adults="2.0")): ("rejected", "bad_number", "adults"),
        csv_line(booking(lead_time=2**63)): ("rejected", "bad_number", "lead_time"),
        csv_line(booking(adr="84,50")): ("rejected", "bad_number", "adr"),
        csv_line(booking(adr="95d")): ("rejected", "bad_number", "adr"),
        csv_line(booking(adr="Infinity")): ("rejected", "bad_number", "adr"),
    }
    results = collect_sorted_tuples(
        _parse_text_lines(spark, cases), "line_id", "outcome", "reason", "bad_column"
    )
    for (_, *actual), expected in zip(results, cases.values(), strict=True):
        assert tuple(actual[: len(expected)]) == expected


def test_parsing_preserves_string_values(spark):
    names = [
        'The "Ritz", Spa',
        " padded ",
        "back\\",
        'a\\"b',
        '"',
        '""',
        "#1",
        "Null",
        "日本",
    ]
    rows = [
        booking(hotel=name, reservation_status_date=name)
        for name in [*names, '",' * 30_000]
    ]
    assert_same_rows(
        get_accepted_bookings(_parse_text_lines(spark, map(csv_line, rows))),
        history(spark, rows),
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_unicode_noncharacter_does_not_corrupt_current_or_next_line(spark, partitions):
    rows = [
        booking(country="a\uffffb"),
        booking(),
        booking(reservation_status_date="2024\uffff"),
    ]
    rows += [booking(), booking(hotel="A, B", country="\uffff\x00"), booking()]
    lines = [*map(csv_line, rows), csv_line(rows[2]) + ",x,y"]
    lines_df = table(spark, "line_id long, line_text string", enumerate(lines, start=1))
    parsed_df = parse_lines(
        lines_df.repartition(partitions).sortWithinPartitions("line_id")
    )
    assert_same_rows(get_accepted_bookings(parsed_df), history(spark, rows))
    assert collect_sorted_tuples(
        parsed_df.filter("outcome = 'rejected'"), "line_id", "reason"
    ) == [(7, "field_count")]


@pytest.mark.parametrize("letters", [0, 50_000])
def test_unescaped_quotes_are_literal_regardless_of_line_length(spark, letters):
    countries = [name + "x" * letters for name in ('"Sea" view', '5" nail', 'a ""b""')]
    lines = [csv_line(booking(country="{}")).format(country) for country in countries]
    assert (
        collect_in_load_order(
            get_accepted_bookings(_parse_text_lines(spark, lines)), "country"
        )
        == countries
    )


def test_parses_signed_numbers_and_doubles_in_scientific_notation(spark):
    line = csv_line(booking(lead_time="-4", adults="+2", adr="+1.5E2", children="-.5"))
    accepted_df = get_accepted_bookings(_parse_text_lines(spark, [line]))
    assert collect_sorted_tuples(
        accepted_df, "lead_time", "adults", "adr", "children"
    ) == [(-4, 2, 150, -0.5)]


def test_quoted_and_unquoted_null_markers_parse_as_null(spark):
    template = csv_line(booking(country="{0}", adults="{0}", adr="{0}"))
    lines = [
        template.format(text)
        for marker in NULL_VALUES
        for text in (marker, f'"{marker}"')
    ]
    actual = collect_sorted_tuples(
        get_accepted_bookings(_parse_text_lines(spark, lines)),
        "country",
        "adults",
        "adr",
    )
    assert actual == [(None, None, None)] * len(lines)


def test_restore_exports_preserves_special_file_names(spark):
    names = ["", "_hidden.csv", "a/b c.csv", "50%+=[x]*.csv"]
    lines = [(line_id, name, "junk") for line_id, name in enumerate(names)]
    archive_df = table(spark, "line_id long, file_name string, line_text string", lines)
    restored_df = read_exports(spark, restore_exports(archive_df))
    assert collect_sorted_tuples(restored_df, "file_name") == [
        (name,) for name in sorted(names)
    ]


def test_missing_exports_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_exports(spark, str(tmp_path / "nowhere"))


def test_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    special_values = ["one\r\ntwo", "return\r", '"', ",", "\\", "tab\t"]
    raw_df = nans_to_nulls(
        history(
            spark,
            make_dirty_bookings(400) + [booking(country=v) for v in special_values],
        )
    )
    write_csv(raw_df.limit(3), str(tmp_path))
    write_csv(raw_df, str(tmp_path))
    assert_same_rows(read_export(spark, str(tmp_path), raw_df.schema), raw_df)


def _get_max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_single_partition_export_is_read_into_multiple_partitions(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).withColumn("note", F.lit('a,\n"b"'))
    write_csv(df, str(tmp_path))
    exported_df = read_export(spark, str(tmp_path), df.schema)
    assert _get_max_partition_rows(exported_df) <= 200_000
    assert_same_rows(exported_df, df)


def test_analyst_export_limits_rows_per_file_and_writes_headers(
    spark, tmp_path, warehouse
):
    ids_df = spark.range(120_000, numPartitions=1).toDF("row_id")
    group_booking_df = history(spark, [booking(market_segment="Groups")]).drop("row_id")
    warehouse.load(RAW_BOOKINGS, ids_df.crossJoin(F.broadcast(group_booking_df)))
    exported_df, report = export_for_analysts(warehouse, str(tmp_path / "export"))
    parts = [path.read_text().splitlines() for path in tmp_path.glob("export/part-*")]
    assert sorted(len(lines) - 1 for lines in parts) == [20_000, 100_000]
    assert {lines[0] for lines in parts} == {",".join(exported_df.columns)}
    assert report.rows_kept == exported_df.count() == 120_000


def test_previous_export_is_preserved_on_failure_and_backed_up_on_success(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    df = spark.range(2)
    export_dir.mkdir()
    (export_dir / "part-0.csv").write_text("id\n7\n")
    with pytest.raises(Exception, match="Lost"):
        write_csv(
            df.selectExpr("if(id < 1, id, raise_error('Lost')) AS id"), str(export_dir)
        )
    assert collect_sorted_tuples(read_export(spark, str(export_dir), df.schema)) == [
        (7,)
    ]
    write_csv(df, str(export_dir))
    assert collect_sorted_tuples(read_export(spark, str(export_dir), df.schema)) == [
        (0,),
        (1,),
    ]
    (backup_dir,) = set(tmp_path.iterdir()) - {export_dir}
    assert (backup_dir / "part-0.csv").read_text() == "id\n7\n"


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.csv").write_text("keep me")
    with pytest.raises(InvalidLocationError, match="budget.csv"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "budget.csv").read_text() == "keep me"


def test_schema_inference_picks_narrowest_column_types(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        "rooms,mean.rate,name\n1,NA,7\nNULL,2.5,Harbour\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("rooms", "bigint"),
        ("mean.rate", "double"),
        ("name", "string"),
    ]
    assert collect_sorted_tuples(df) == [(None, 2.5, "Harbour"), (1, None, "7")]
