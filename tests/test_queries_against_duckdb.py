"""Every registered job with a DuckDB statement, compared row for row."""

import math

import pytest
from pyspark.sql import functions as F

from skyloom.plans import duckdb_sql as sql
from skyloom.plans import queries as q
from tests.compare import assert_same_rows, data_dir, duckdb_rows

ORDERED = {"sort_tracks"}


def test_sort_tracks_order(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(q.sort_tracks(spark, folder), sql.SORT_TRACKS_SQL, folder, ordered=True)


def test_approximate_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.day: r for r in q.approx_distinct_aircraft_by_day(spark, folder).collect()}
    _, exact = duckdb_rows(sql.APPROX_DISTINCT_EXACT_SQL, folder)
    assert len(got) == len(exact)
    for day, n_exact, n_obs in exact:
        assert got[day].n_obs == n_obs
        assert abs(got[day].n_aircraft_est - n_exact) <= 0.05 * n_exact


def test_approximate_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    clean = q.clean_tracks(spark, folder)
    got = {r.region: r for r in q.approx_altitude_quantiles_by_region(spark, folder).collect()}
    for region, row in got.items():
        values = sorted(r.alt_baro for r in clean.where((F.col("region") == region)
                                                         & F.col("alt_baro").isNotNull())
                        .select("alt_baro").collect())
        assert row.n == len(values)
        for p, value in ((0.5, row.q50), (0.9, row.q90)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values)
