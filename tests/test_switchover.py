"""Tests for migrating the clean table to a new name. The old table is dropped only on success."""

import pytest

from roomtally import schema
from roomtally.cli import main
from roomtally.errors import RowCountError, InvalidLocationError
from roomtally.plans.switchover import switch_clean_table
from roomtally.sources.tables import Warehouse
from tests.comparison import collect_sorted_tuples
from tests.rows import booking, history


@pytest.fixture
def store(spark, warehouse) -> Warehouse:
    warehouse.load(schema.RAW_BOOKINGS, history(spark, [booking(), booking(adults=1)]))
    warehouse.load(schema.CLEAN_BOOKINGS, spark.range(7))
    return warehouse


def test_switch_is_idempotent(store):
    assert [main(["switch", store.location, "tidy"]) for _ in range(2)] == [0, 0]
    assert store.table_names() == [schema.RAW_BOOKINGS, "tidy"]
    assert collect_sorted_tuples(store.read("tidy"), "row_id") == [(1,), (2,)]


def test_switch_rolls_back_on_row_count_mismatch(spark, store):
    class LossyWarehouse(Warehouse):
        def _write(self, table_name, df, mode):
            return super()._write(table_name, df.limit(1), mode) + 1

    with pytest.raises(RowCountError):
        switch_clean_table(LossyWarehouse(spark, store.location), "tidy")
    assert not store.exists("tidy") and store.read(schema.CLEAN_BOOKINGS).count() == 7


def test_switch_rejects_target_or_raw_table_as_old_table(store):
    for old_table in ("TIDY", schema.RAW_BOOKINGS):
        with pytest.raises(InvalidLocationError):
            switch_clean_table(store, "tidy", old_table)
    assert store.table_names() == [schema.CLEAN_BOOKINGS, schema.RAW_BOOKINGS]
