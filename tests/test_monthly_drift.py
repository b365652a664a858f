"""Monthly drift on a small made-up table."""

from datetime import date, datetime, timezone

from lakewarden.plans.monthly_drift import drift_from_profiles, month_profiles


def test_months_are_compared_with_the_stored_month_before(spark):
    at = lambda month: datetime(2026, month, 15, tzinfo=timezone.utc)
    rows = [(None if i < 1 else "x", at(1)) for i in range(3)] + [("x", at(3))] * 4 + [(None, at(4))] * 4 + [("x", None)]
    profiles = month_profiles(spark.createDataFrame(rows, "a string, landed_at timestamp"), "t")
    later = spark.createDataFrame([("t", date(2026, 4, 1), "new", 50.0)], profiles.schema)
    found = {(r.month.month, r.column_name): r for r in drift_from_profiles(profiles.union(later)).collect()}
    assert set(found) == {(3, ""), (3, "a"), (3, "landed_at"), (4, ""), (4, "a"), (4, "landed_at"), (4, "new")}
    volume, nulls = found[3, ""], found[3, "a"]
    assert (volume.drift_type, volume.baseline_value, volume.current_value, volume.drift_detected) == ("volume_drift", 3.0, 4.0, True)
    assert (nulls.baseline_value, nulls.current_value, nulls.change_ratio, nulls.drift_detected) == (33.33, 0.0, 1.0, True)
    assert not found[4, ""].drift_detected and found[4, "a"].change_ratio == 100.0
    assert (found[4, "new"].baseline_value, found[4, "new"].change_ratio) == (0.0, 50.0)
