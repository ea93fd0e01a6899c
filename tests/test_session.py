"""Where outputs go, and the session settings the pipeline relies on."""

from skyloom import session


def test_explicit_lake_wins(spark):
    assert session.lake_root(spark) == spark.conf.get(session.LAKE_CONF).rstrip("/")
    a, b = session.new_run_folder(spark, "x"), session.new_run_folder(spark, "x")
    assert a != b and a.startswith(session.lake_root(spark))


def test_configure_sets_utc_and_micros(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_run_stamp_format():
    from datetime import datetime, timezone
    assert session.run_stamp(datetime(2026, 3, 9, 1, 2, 3, tzinfo=timezone.utc)) == "20260309T010203Z"
