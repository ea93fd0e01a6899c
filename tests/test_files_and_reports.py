"""File-level quarantine and report-level rules on small hand-made inputs."""

from pyspark.sql import functions as F

from skyloom.functions.lookups import TYPE_CLASSES, class_of, region_of
from skyloom.operators import normalize
from skyloom.plans import stages
from skyloom.sources import snapshots
from tests.conftest import landing_frame

AS_OF = 1773014400000
NOW = 1773000000000


def _report_doc(*reports: str, now: int = NOW) -> str:
    return '{"ac":[' + ",".join(reports) + '],"now":' + str(now) + "}"


def _checked(spark, lake, *reports: str):
    files = [("raw_aircraft_x.json", "2026-03-08T00:00:00", _report_doc(*reports))]
    run = stages.run_validate(spark, landing_frame(spark, files), lake, AS_OF)
    valid = {r.report_pos: r for r in stages.validated_of(spark, run).collect()}
    rejected = {r.report_pos: r for r in stages.rejected_of(spark, run).collect()}
    return valid, rejected


def test_file_reasons(spark, lake):
    good = _report_doc('{"hex":"ae0001","seen":1,"lat":1,"lon":1}')
    files = [
        ("feed_status_1.json", "2026-03-02T00:00:00", good),
        ("retry/raw_aircraft_1.json", "2026-03-02T00:00:00", good),
        ("raw_aircraft_empty.json", "2026-03-02T00:00:00", b""),
        ("raw_aircraft_utf8.json", "2026-03-02T00:00:00", b'{"ac":[],"now":1,"x":"\xc3\x28"}'),
        ("raw_aircraft_cut.json", "2026-03-02T00:00:00", good[:-5]),
        ("raw_aircraft_array.json", "2026-03-02T00:00:00", "[1,2]"),
        ("raw_aircraft_noac.json", "2026-03-02T00:00:00", '{"msg":"upstream timeout"}'),
        ("raw_aircraft_nullac.json", "2026-03-02T00:00:00", '{"ac":null,"now":1}'),
        ("raw_aircraft_nonow.json", "2026-03-02T00:00:00", '{"ac":[]}'),
        ("raw_aircraft_textnow.json", "2026-03-02T00:00:00", '{"ac":[],"now":"1"}'),
        ("raw_aircraft_emptyac.json", "2026-03-02T00:00:00", '{"ac":[],"now":1}'),
        ("raw_aircraft_ok.json", "2026-03-02T00:00:05", good),
        ("raw_aircraft_ok.json", "2026-03-02T00:00:01", good),
    ]
    run = stages.run_validate(spark, landing_frame(spark, files), lake, AS_OF)
    reasons = {r.file_name: r.reason for r in stages.quarantined_of(spark, run).collect()}
    assert reasons == {
        "feed_status_1.json": "not_snapshot_name",
        "retry/raw_aircraft_1.json": "not_snapshot_name",
        "raw_aircraft_empty.json": "empty",
        "raw_aircraft_utf8.json": "bad_utf8",
        "raw_aircraft_cut.json": "bad_json",
        "raw_aircraft_array.json": "bad_json",
        "raw_aircraft_noac.json": "no_ac",
        "raw_aircraft_nullac.json": "no_ac",
        "raw_aircraft_nonow.json": "no_now",
        "raw_aircraft_textnow.json": "no_now",
    }
    valid = stages.validated_of(spark, run).collect()
    assert [(r.source_file, r.report_pos) for r in valid] == [("raw_aircraft_ok.json", 0)]


def test_scan_counts_repeated_names_once(spark):
    files = [("raw_aircraft_a.json", "2026-03-02T00:00:00", "{}"),
             ("raw_aircraft_a.json", "2026-03-02T00:00:00", "{}"),
             ("raw_aircraft_b.json", "2026-03-02T00:00:00", b"\xff")]
    rows = {r.file_name: r for r in snapshots.scan_files(landing_frame(spark, files)).collect()}
    assert len(rows) == 2
    assert rows["raw_aircraft_a.json"].readable and rows["raw_aircraft_a.json"].n_bytes == 2
    assert not rows["raw_aircraft_b.json"].readable


def test_id_rules(spark, lake):
    base = '"seen":1,"lat":1,"lon":1'
    valid, rejected = _checked(
        spark, lake,
        '{"hex":"AE0001",' + base + '}', '{"hex":"ae001",' + base + '}',
        '{"hex":"ae00011",' + base + '}', '{"hex":"ae0001\\n",' + base + '}',
        '{"hex":"ae0001",' + base + '}', '{' + base + '}')
    assert set(valid) == {4}
    assert {p: r.reason for p, r in rejected.items()} == {
        0: "bad_id", 1: "bad_id", 2: "bad_id", 3: "bad_id", 5: "null_id"}
    assert rejected[5].reasons == ["null_id"]


def test_position_rules(spark, lake):
    valid, rejected = _checked(
        spark, lake,
        '{"hex":"ae0001","seen":1,"lat":0,"lon":0}',
        '{"hex":"ae0002","seen":1,"lat":90,"lon":-180}',
        '{"hex":"ae0003","seen":1,"lat":-90.0001,"lon":0,"rr_lat":1,"rr_lon":1}',
        '{"hex":"ae0004","seen":1,"lastPosition":{}}',
        '{"hex":"ae0005","seen":1,"lat":"12.5","lon":"13"}',
        '{"hex":"ae0006","seen":1,"lat":1,"rr_lat":2,"rr_lon":3}',
        '{"hex":"ae0007","seen":1,"lat":null,"lon":1,"lastPosition":{"lat":4,"lon":5}}',
        '{"hex":"ae0008","seen":1,"lat":"abc","lon":1}')
    assert (valid[0].lat, valid[0].lon, valid[0].position_source) == (0.0, 0.0, "exact")
    assert valid[1].position_source == "exact"
    assert rejected[2].reason == "bad_lat"
    assert rejected[3].reasons == ["bad_lat", "bad_lon"]
    assert (valid[4].lat, valid[4].lon) == (12.5, 13.0)
    assert (valid[5].lat, valid[5].lon, valid[5].position_source) == (2.0, 3.0, "rounded")
    assert (valid[6].lat, valid[6].lon, valid[6].position_source) == (4.0, 5.0, "stale")
    assert rejected[7].reason == "bad_lat"


def test_altitude_speed_time_rules(spark, lake):
    p = '"hex":"ae0001","lat":1,"lon":1'
    valid, rejected = _checked(
        spark, lake,
        '{' + p + ',"seen":1,"alt_baro":"GROUND"}',
        '{' + p + ',"seen":1,"alt_baro":-200}',
        '{' + p + ',"seen":1,"alt_baro":100.0}',
        '{' + p + ',"seen":1,"alt_baro":"100"}',
        '{' + p + ',"seen":1,"gs":"n/a"}',
        '{' + p + ',"seen":1,"gs":"12.5"}',
        '{' + p + ',"seen":null}',
        '{' + p + '}',
        '{' + p + ',"seen":' + str((NOW - AS_OF) / 1000) + '}',
        '{' + p + ',"seen":' + str(NOW / 1000) + '}',
        '{' + p + ',"seen":1,"alt_baro":"n/a","gs":-1}')
    assert rejected[0].reason == "bad_altitude"
    assert valid[1].alt_baro == -200
    assert valid[2].alt_baro == 100 and valid[3].alt_baro == 100
    assert rejected[4].reason == "bad_speed"
    assert valid[5].gs == 12.5
    assert rejected[6].reasons == ["bad_timestamp"]
    assert rejected[7].reasons == ["bad_timestamp"]
    assert 8 in valid, "a time equal to the validation clock passes"
    assert rejected[9].reason == "bad_timestamp"
    assert rejected[10].reasons == ["bad_altitude", "bad_speed"]


def test_callsign_and_climb_rate(spark):
    # Made-up reports for the test.
    docs = ['{"flight":"\\tRCH123\\u00a0\\r\\n","baro_rate":null,"geom_rate":5}',
            '{"flight":"   ","geom_rate":"7"}', '{"flight":null,"baro_rate":3}',
            '{"flight":" A B "}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string").select(
        F.try_parse_json("doc").alias("report"))
    rows = df.select(*normalize.identity_columns(),
                     normalize.reported_climb_rate().alias("climb")).collect()
    assert [r.callsign for r in rows] == ["RCH123", "", None, "A B"]
    assert [r.climb for r in rows] == [None, 7.0, 3.0, None]


def test_lookups(spark):
    codes = [(code, cls) for cls, cs in TYPE_CLASSES.items() for code in cs]
    assert len(codes) == 77
    df = spark.createDataFrame(codes + [("c17", "unknown"), ("C17 ", "unknown"), (None, "unknown")],
                               "code string, cls string")
    bad = df.where(class_of(F.col("code")) != F.col("cls")).count()
    assert bad == 0
    points = [(24.0, -125.0, "CONUS"), (50.0, -66.0, "CONUS"), (40.0, 35.0, "Europe"),
              (12.0, 63.0, "Middle East"), (-50.0, 180.0, "Indo-Pacific"),
              (0.0, -180.0, "other"), (71.0001, 0.0, "other")]
    pdf = spark.createDataFrame(points, "lat double, lon double, want string")
    assert pdf.where(region_of(F.col("lat"), F.col("lon")) != F.col("want")).count() == 0


def test_validation_reads_each_report_once(spark):
    reports = spark.sql("SELECT 'f' AS source_file, 1e12D AS snapshot_ms, 0 AS report_pos, parse_json('{\"gs\": 7}') AS report")
    fields = normalize.flatten_reports(reports)
    assert fields.first().gs == 7.0
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = fields._jdf.queryExecution().analyzed().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("try_variant_get(") <= 4
