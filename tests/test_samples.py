"""Jobs without expected-result SQL: samples and the sampled validation."""

import os

from innsight.operators import bookings as bk
from innsight.plans import bookings as pb
from innsight.plans import weather as pw
from innsight.sources.tables import POSITION, read_table


def test_booking_sample_is_a_sub_multiset_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sample = pb.bookings_sample_25pct(spark, root)
    full = read_table(spark, root, "bookings")
    n, k = full.count(), sample.count()
    assert sample.columns == full.columns
    assert sample.exceptAll(full).count() == 0
    assert abs(k - 0.25 * n) <= 4 * (0.1875 * n) ** 0.5
    again = pb.bookings_sample_25pct(spark, root)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_weather_sample_is_a_sub_multiset_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    sample = pw.weather_sample_1pct(spark, root)
    full = read_table(spark, root, "weather")
    n, k = full.count(), sample.count()
    assert sample.exceptAll(full).count() == 0
    assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5


def test_sampled_validation_equals_scoring_the_sample(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = pb.sampled_booking_validation(spark, root)
    sampled = bk.hash_sample(read_table(spark, root, "bookings", with_row_position=True), 0.25, pb.SAMPLE_SEED)
    want = bk.valid_bookings(bk.idle_days(sampled)).drop(*POSITION)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # every sampled valid booking is a booking
    assert got.drop("idle_days").exceptAll(read_table(spark, root, "bookings")).count() == 0
