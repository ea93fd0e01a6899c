"""Spark results against independent DuckDB statements over the same tables."""

import pytest

from skyloom.plans import duckdb_sql as sql
from skyloom.plans import queries as q
from tests.compare import assert_same_rows, data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def validated_run(request, spark):
    folder = data_dir(request.param)
    lake, run = q._validated_run(spark, folder)
    return folder, lake, run


def test_validated_reports(spark, validated_run):
    from skyloom.plans import stages
    folder, _, run = validated_run
    assert assert_same_rows(stages.validated_of(spark, run), sql.VALIDATED_REPORTS_SQL, folder) > 0


def test_rejected_reports(spark, validated_run):
    from skyloom.plans import stages
    folder, _, run = validated_run
    assert assert_same_rows(stages.rejected_of(spark, run), sql.REJECTED_REPORTS_SQL, folder) > 0


def test_quarantined_files(spark, validated_run):
    from skyloom.plans import stages
    folder, _, run = validated_run
    assert_same_rows(stages.quarantined_of(spark, run), sql.QUARANTINED_FILES_SQL, folder)


def test_clean_tracks(spark, validated_run):
    from skyloom.plans import stages
    folder, lake, _ = validated_run
    clean = stages.clean_of(spark, stages.run_transform(spark, lake))
    assert assert_same_rows(clean, sql.CLEAN_TRACKS_SQL, folder) > 0


@pytest.mark.parametrize("name,statement", [
    ("aircraft_count_by_type", sql.AIRCRAFT_COUNT_BY_TYPE_SQL),
    ("avg_altitude_by_region", sql.AVG_ALTITUDE_BY_REGION_SQL),
    ("speed_stats_by_type", sql.SPEED_STATS_BY_TYPE_SQL),
    ("fact_join_aircraft", sql.FACT_JOIN_AIRCRAFT_SQL),
])
@pytest.mark.parametrize("scale", SCALES)
def test_star_schema_reports(spark, name, statement, scale):
    folder = data_dir(scale)
    assert_same_rows(getattr(q, name)(spark, folder), statement, folder)


def test_flagship(spark):
    folder = data_dir("sf0.001")
    assert assert_same_rows(q.region_altitude_flagship(spark, folder),
                            sql.REGION_ALTITUDE_FROM_SNAPSHOTS_SQL, folder) > 0
