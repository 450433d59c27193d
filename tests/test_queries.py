"""Tests that compare each built-in query with its reference SQL, run in DuckDB."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roomtally import schema
from roomtally.queries import get_all_queries, get_query_sql
from tests import rows
from tests.comparison import assert_same_rows, run_duckdb_query

QUERIES = get_all_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_query_sql(query))

_SCHEMAS = {
    schema.RAW_BOOKINGS: schema.RAW_BOOKINGS_SCHEMA,
    schema.INCOMING_BOOKINGS: schema.INCOMING_BOOKINGS_SCHEMA,
    schema.STATUS_CHANGES: schema.STATUS_CHANGES_SCHEMA,
    schema.CSV_LINES: schema.CSV_LINES_SCHEMA,
    schema.ROOM_TYPE_NAMES: schema.ROOM_TYPE_NAMES_SCHEMA,
    schema.BOOKING_DEPOSITS: schema.BOOKING_DEPOSITS_SCHEMA,
}
# Start well above the sample tables' IDs to avoid collisions and leave a large gap in the ID range.
_FIRST_ID = 10**10


def _make_dirty_rows() -> dict[str, list[dict]]:
    """Generate synthetic rows with deliberate data quality issues for each table."""
    rng = random.Random(1)
    incoming = [
        rows.make_feed_row(row_id, row, rng.randrange(500), rng.choice([0, 24, 25]))
        for row_id, row in enumerate(
            rows.make_dirty_bookings(200, seed=2), _FIRST_ID + 790
        )
    ]
    changes = [
        rows.change(
            change_id, _FIRST_ID + rng.randrange(700, 1100), flag, rng.randrange(4)
        )
        for change_id, flag in enumerate(
            rng.choices([0, 1, 1, 2, None], k=400), _FIRST_ID
        )
    ]
    records = [rows.csv_line(row) for row in rows.make_dirty_bookings(100, seed=3)]
    lines = [
        rows.CSV_HEADER,
        "",
        "junk",
        records[0] + ",",
        *(r for r in records if "\n" not in r),
    ]
    room_type_rows = [
        ("Harbour", "A", "Sea view"),
        ("Harbour", "A", "Annex"),
        ("Harbour", "B", None),
    ]
    return {
        schema.RAW_BOOKINGS: rows.add_row_ids(rows.make_dirty_bookings(800), _FIRST_ID),
        schema.INCOMING_BOOKINGS: incoming + incoming[::7],
        schema.STATUS_CHANGES: changes + changes[::7],
        schema.CSV_LINES: [
            {"line_id": line_id, "file_name": "z 50%+ ä=1.csv", "line_text": line}
            for line_id, line in enumerate(lines, _FIRST_ID)
        ],
        schema.ROOM_TYPE_NAMES: [
            dict(zip(schema.ROOM_TYPE_NAMES_SCHEMA.names, row))
            for row in room_type_rows
        ],
        schema.BOOKING_DEPOSITS: [
            {
                "row_id": row_id,
                "nightly_deposit": rng.choice([25.5, 900.0, 0.0, -1.0, rows.NAN, None]),
                "due_date": rng.choice(
                    ["2024-03-01", "2025-07-01", "2024-02-30", "soon", None]
                ),
            }
            for row_id in range(_FIRST_ID, _FIRST_ID + 1100)
        ],
    }


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables with dirty rows appended and return their directory."""
    folder = tmp_path_factory.mktemp("tables")
    for name, dirty_rows in _make_dirty_rows().items():
        dirty_table = rows.make_arrow_table(dirty_rows, _SCHEMAS[name])
        sample_table = pq.read_table(sample_dir / f"{name}.parquet").cast(
            dirty_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, dirty_table]), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, table_schema in _SCHEMAS.items():
        pq.write_table(
            rows.make_arrow_table([], table_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _assert_matches_sql(spark, name: str, folder: str) -> None:
    query = QUERIES[name]
    assert_same_rows(
        query(spark, folder), run_duckdb_query(get_query_sql(query), folder)
    )


@pytest.fixture(scope="class")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(_assert_matches_sql, spark.newSession(), name, data_dir)
        for name in (item.callspec.params["name"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "clean_bookings",
        "deposit_settlement",
        "flag_repeated_rows",
        "flag_system_errors",
        "occupancy_density",
        "overbooking_exposure",
        "rate_outliers",
        "status_upsert",
    ],
)
def test_query_matches_reference_sql_on_large_input_code_paths(
    spark, data_dir, as_if_large, name
):
    _assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clean_table_switchover",
        "dedup_guard",
        "deposit_settlement",
        "exact_duplicate_count",
        "feature_correlations",
        "full_refresh_job",
        "head_rows",
        "profile_columns",
        "stream_land_bookings",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    _assert_matches_sql(spark, name, empty_dir)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
