"""End-to-end CLI tests, from CSV ingestion to printed results."""

import pyarrow.parquet as pq
import pytest

from roomtally import schema
from roomtally.cli import main
from roomtally.sources.tables import Warehouse
from roomtally.streaming.status import BOOKING_STATUS
from tests.comparison import collect_sorted_tuples
from tests.rows import CSV_HEADER, make_arrow_table, booking, change, csv_line, history


def test_refresh_with_on_exceed_drop_builds_tables_that_can_be_listed(
    tmp_path, warehouse, capsys
):
    export_path = tmp_path / "export.csv"
    export_path.write_text("\n".join([CSV_HEADER, *[csv_line(booking())] * 3]))
    assert (
        main(["refresh", warehouse.location, str(export_path), "--on-exceed", "drop"])
        == 0
    )
    assert collect_sorted_tuples(warehouse.read(schema.INVENTORY)) == [
        ("Harbour", "A", 1)
    ]
    assert main(["tables", warehouse.location]) == 0
    assert "|clean_bookings|1|44|" in capsys.readouterr().out.replace(" ", "")
    assert [main(["drop", warehouse.location, "cpor"]) for _ in range(2)] == [0, 0]
    assert not warehouse.exists("cpor")


def test_etl_accepts_custom_table_names(spark, warehouse):
    warehouse.load("summer", history(spark, [booking()]))
    assert (
        main(
            [
                "etl",
                warehouse.location,
                "--raw-table",
                "summer",
                "--clean-table",
                "tidy",
            ]
        )
        == 0
    )
    assert warehouse.table_names() == ["summer", "tidy"]


def test_query_prints_result_or_writes_to_target(spark, tmp_path, warehouse, capsys):
    warehouse.load(schema.RAW_BOOKINGS, history(spark, [booking(adr=123.45)]))
    assert main(["query", warehouse.location, "top_rates"]) == 0
    assert "123.45" in capsys.readouterr().out
    assert (
        main(["query", warehouse.location, "top_rates", "--target", str(tmp_path)]) == 0
    )
    assert collect_sorted_tuples(
        Warehouse(spark, tmp_path).read("top_rates"), "adr"
    ) == [(123.45,)]


def test_stream_processes_landing_directory(tmp_path, warehouse, caplog):
    assert main(["stream", warehouse.location, "status"]) == 1
    assert "needs --changes" in caplog.text
    landing_dir = tmp_path / "changes"
    landing_dir.mkdir()
    cancellation = make_arrow_table([change(1, 7, 1)], schema.STATUS_CHANGES_SCHEMA)
    pq.write_table(cancellation, landing_dir / "1.parquet")
    assert (
        main(["stream", warehouse.location, "status", "--changes", str(landing_dir)])
        == 0
    )
    assert collect_sorted_tuples(
        warehouse.read(BOOKING_STATUS), "row_id", "is_canceled"
    ) == [(7, 1)]


@pytest.mark.parametrize(
    ("arguments", "explanation"),
    [
        (["etl", "no/such/folder"], "There is no table raw_bookings"),
        (["tables", "catalog:absent"], "There is no namespace absent"),
        (["tables", "jdbc:absent://db.invalid"], "Cannot open the database"),
    ],
)
def test_user_error_is_logged_and_returns_nonzero_exit_code(
    spark, caplog, arguments, explanation
):
    assert main(arguments) == 1
    assert explanation in caplog.text


def test_rejects_unknown_query(warehouse):
    with pytest.raises(SystemExit):
        main(["query", warehouse.location, "no_such_query"])
