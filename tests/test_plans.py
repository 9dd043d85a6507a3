"""Plan shapes the jobs rely on at scale."""

import os

from innsight.plans import stays
from tests.plans import plan_text


def test_country_counts_read_two_booking_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    schemas = [line for line in plan_text(stays.bookings_by_country(spark, root)).splitlines()
               if "ReadSchema" in line and "srch_ci" in line]
    assert schemas, "bookings scan not found"
    for line in schemas:
        assert "srch_co" not in line and "user_id" not in line


def test_booking_reading_join_is_sort_merge_on_cell_and_part(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_text(stays.bookings_with_weather(spark, root))
    assert "SortMergeJoin" in plan and "_part_left" in plan
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
