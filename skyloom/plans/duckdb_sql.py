"""DuckDB statements that state what each query returns, independently of Spark.

Tests run these over the same Parquet tables, registered as views under their
table names (``snapshot_files``, ``dim_aircraft``, ``dim_location``,
``fact_aircraft_activity``), and compare the rows with the Spark queries.
They are written for clarity, not speed: each is a separate implementation of
the same rules, so a mistake in one shows up as a difference.
"""

from __future__ import annotations

from skyloom.functions.lookups import OTHER_REGION, REGION_BOXES, TYPE_CLASSES, UNKNOWN_CLASS
from skyloom.functions.text import UNICODE_SPACES

AS_OF_MS = 1773014400000
REBUILD_START = "2026-03-02 00:00:00"


def _spaces_sql() -> str:
    return " || ".join(f"chr({ord(c)})" for c in UNICODE_SPACES)


def _class_case(col: str) -> str:
    arms = " ".join(f"WHEN '{code}' THEN '{cls}'" for cls, codes in TYPE_CLASSES.items()
                    for code in codes)
    return f"CASE {col} {arms} ELSE '{UNKNOWN_CLASS}' END"


def _region_case(lat: str, lon: str) -> str:
    arms = " ".join(
        f"WHEN {lat} BETWEEN {a} AND {b} AND {lon} BETWEEN {c} AND {d} THEN '{name}'"
        for name, a, b, c, d in REGION_BOXES)
    return f"CASE {arms} ELSE '{OTHER_REGION}' END"


def _has(key: str) -> str:
    return f"(json_type(r, '$.{key}') IS NOT NULL AND json_type(r, '$.{key}') <> 'NULL')"


def _num(key: str) -> str:
    return f"TRY_CAST(json_extract_string(r, '$.{key}') AS DOUBLE)"


def _txt(key: str) -> str:
    return f"json_extract_string(r, '$.{key}')"


# Distinct files, their quarantine reason, every report of readable files,
# the typed report fields, validation reasons and status.
SNAPSHOT_CTES = f"""
WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, any_value(body) AS body
    FROM snapshot_files GROUP BY file_name
), decoded AS (
    SELECT file_name, landed_at, octet_length(body) AS n_bytes,
           (strpos(file_name, '/') = 0 AND strpos(file_name, 'aircraft_') > 0) AS matched,
           try(decode(body)) AS txt
    FROM files
), judged AS (
    SELECT *, CASE
        WHEN NOT matched THEN 'not_snapshot_name'
        WHEN n_bytes = 0 THEN 'empty'
        WHEN txt IS NULL THEN 'bad_utf8'
        WHEN NOT coalesce(json_valid(txt), false) OR json_type(txt) <> 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_type(txt, '$.ac'), '') <> 'ARRAY' THEN 'no_ac'
        WHEN coalesce(json_type(txt, '$.now'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN 'no_now'
    END AS reason
    FROM decoded
), read_files AS (
    SELECT file_name, landed_at, CAST(json_extract(txt, '$.now') AS DOUBLE) AS snapshot_ms,
           json_extract(txt, '$.ac[*]') AS ac
    FROM judged WHERE reason IS NULL
), reports AS (
    SELECT file_name AS source_file, landed_at, snapshot_ms,
           CAST(generate_subscripts(ac, 1) - 1 AS INTEGER) AS report_pos, unnest(ac) AS r
    FROM read_files
), typed AS (
    SELECT source_file, landed_at, snapshot_ms, report_pos, r,
        {_txt('hex')} AS acft_ID,
        trim({_txt('flight')}, {_spaces_sql()}) AS callsign,
        {_txt('r')} AS registration, {_txt('t')} AS type_code, {_txt('desc')} AS "desc",
        {_txt('ownOp')} AS owner, {_txt('category')} AS category,
        CASE WHEN {_has('lat')} AND {_has('lon')} THEN 'exact'
             WHEN {_has('rr_lat')} AND {_has('rr_lon')} THEN 'rounded'
             WHEN {_has('lastPosition')} THEN 'stale' END AS position_source,
        {_txt('alt_baro')} AS alt_txt, {_num('alt_baro')} AS alt_num, {_has('alt_baro')} AS alt_has,
        {_num('alt_geom')} AS geom_alt, {_num('gs')} AS gs, {_has('gs')} AS gs_has,
        {_num('track')} AS heading,
        CASE WHEN json_type(r, '$.baro_rate') IS NOT NULL THEN {_num('baro_rate')}
             ELSE {_num('geom_rate')} END AS climb_rate,
        snapshot_ms - {_num('seen')} * 1000.0 AS "timestamp",
        {_num('seen')} AS seen, {_num('seen_pos')} AS seen_pos,
        {_txt('squawk')} AS squawk, {_txt('emergency')} AS emergency
    FROM reports
), flat AS (
    SELECT *,
        CASE position_source WHEN 'exact' THEN {_num('lat')} WHEN 'rounded' THEN {_num('rr_lat')}
             WHEN 'stale' THEN {_num('lastPosition.lat')} END AS lat,
        CASE position_source WHEN 'exact' THEN {_num('lon')} WHEN 'rounded' THEN {_num('rr_lon')}
             WHEN 'stale' THEN {_num('lastPosition.lon')} END AS lon,
        coalesce(alt_txt = 'ground' AND json_type(r, '$.alt_baro') = 'VARCHAR', false) AS on_ground,
        (alt_num IS NOT NULL AND isfinite(alt_num) AND alt_num = floor(alt_num)) AS alt_whole
    FROM typed
), checked AS (
    SELECT *,
        CASE WHEN on_ground THEN 0 WHEN alt_whole THEN CAST(alt_num AS BIGINT) END AS alt_baro,
        list_filter([
            CASE WHEN acft_ID IS NULL THEN 'null_id' END,
            CASE WHEN position_source IS NULL THEN 'no_position' END,
            CASE WHEN position_source IS NOT NULL AND NOT coalesce(lat BETWEEN -90 AND 90, false)
                 THEN 'bad_lat' END,
            CASE WHEN position_source IS NOT NULL AND NOT coalesce(lon BETWEEN -180 AND 180, false)
                 THEN 'bad_lon' END,
            CASE WHEN alt_has AND NOT on_ground AND NOT alt_whole THEN 'bad_altitude' END,
            CASE WHEN gs_has AND NOT coalesce(gs >= 0, false) THEN 'bad_speed' END,
            CASE WHEN NOT coalesce("timestamp" > 0, false) THEN 'bad_timestamp' END,
            CASE WHEN "timestamp" > {AS_OF_MS} THEN 'future_timestamp' END,
            CASE WHEN acft_ID IS NOT NULL AND NOT regexp_full_match(acft_ID, '[0-9a-f]{{6}}')
                 THEN 'bad_id' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM flat
), valid AS (
    SELECT * FROM checked WHERE len(reasons) = 0
), rejected AS (
    SELECT source_file, report_pos, acft_ID, reasons[1] AS reason, reasons
    FROM checked WHERE len(reasons) > 0
), ranked AS (
    SELECT *, CAST(trunc("timestamp") AS BIGINT) AS ts_ms,
        row_number() OVER (PARTITION BY acft_ID, CAST(trunc("timestamp") AS BIGINT)
                           ORDER BY snapshot_ms, source_file, report_pos) AS survivor
    FROM valid
), deduped AS (
    SELECT *, lag(ts_ms) OVER w AS p_ts, lag(alt_baro) OVER w AS p_alt,
           lag(gs) OVER w AS p_gs, lag(heading) OVER w AS p_heading
    FROM ranked WHERE survivor = 1
    WINDOW w AS (PARTITION BY acft_ID ORDER BY ts_ms)
), clean AS (
    SELECT acft_ID, callsign, registration, type_code, "desc", owner, category, lat, lon,
        position_source, alt_baro, on_ground, geom_alt, gs, heading, climb_rate,
        epoch_ms(ts_ms) AS "timestamp", seen, seen_pos, squawk, emergency,
        (ts_ms - p_ts) // 1000 AS time_delta_s,
        CASE WHEN (ts_ms - p_ts) // 1000 = 0 THEN NULL
             ELSE CAST(alt_baro - p_alt AS DOUBLE) / (CAST((ts_ms - p_ts) // 1000 AS DOUBLE) / 60.0)
        END AS computed_climb_rate_fpm,
        CASE WHEN (ts_ms - p_ts) // 1000 = 0 THEN NULL
             ELSE (gs - p_gs) / CAST((ts_ms - p_ts) // 1000 AS DOUBLE)
        END AS acceleration_kts_per_s,
        ((((heading - p_heading + 180.0) % 360.0) + 360.0) % 360.0) - 180.0 AS heading_change_deg,
        gs * CAST(1.15078 AS DOUBLE) AS speed_mph,
        {_class_case('type_code')} AS aircraft_type,
        {_region_case('lat', 'lon')} AS region,
        ts_ms
    FROM deduped
)
"""

VALIDATED_REPORTS_SQL = SNAPSHOT_CTES + """
SELECT source_file, snapshot_ms, report_pos, acft_ID, callsign, registration, type_code, "desc",
       owner, category, lat, lon, position_source, alt_baro, on_ground, geom_alt, gs, heading,
       climb_rate, "timestamp", seen, seen_pos, squawk, emergency
FROM valid
"""

REJECTED_REPORTS_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, acft_ID, reason, reasons FROM rejected
"""

QUARANTINED_FILES_SQL = SNAPSHOT_CTES + """
SELECT file_name, landed_at, reason FROM judged WHERE reason IS NOT NULL
"""

CLEAN_TRACKS_SQL = SNAPSHOT_CTES + """
SELECT * EXCLUDE (ts_ms) FROM clean
"""

REGION_ALTITUDE_FROM_SNAPSHOTS_SQL = SNAPSHOT_CTES + """
SELECT region, avg(alt_baro) AS avg_altitude, count(*) AS n_rows FROM clean GROUP BY region
"""

AIRCRAFT_COUNT_BY_TYPE_SQL = """
SELECT aircraft_type, count(*) AS n FROM dim_aircraft GROUP BY aircraft_type
"""

AVG_ALTITUDE_BY_REGION_SQL = """
SELECT region, avg(altitude) AS avg_altitude, count(*) AS n_rows
FROM fact_aircraft_activity GROUP BY region
"""

SPEED_STATS_BY_TYPE_SQL = """
SELECT d.aircraft_type, min(f.speed) AS min_speed, max(f.speed) AS max_speed,
       avg(f.speed) AS avg_speed
FROM fact_aircraft_activity f JOIN dim_aircraft d ON f.aircraft_id = d.aircraft_id
GROUP BY d.aircraft_type
"""

FACT_JOIN_AIRCRAFT_SQL = """
SELECT f.aircraft_id, f.region, f."timestamp", f.lat, f.lon, f.altitude, f.speed, f.climb_rate,
       f.acceleration, f.heading_change, f.on_ground, d.registration, d.type_code, d.aircraft_type
FROM fact_aircraft_activity f JOIN dim_aircraft d ON f.aircraft_id = d.aircraft_id
"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(2 * 3440.065 * asin(sqrt(least(1.0, greatest(0.0, {a})))))"


def _utc(col: str) -> str:
    """A stored TIMESTAMP WITH TIME ZONE as a UTC wall-clock TIMESTAMP."""
    return f"timezone('UTC', {col})"


SNAPSHOT_SCAN_SQL = """
WITH rows AS (
    SELECT file_name, (strpos(file_name, '/') = 0 AND strpos(file_name, 'aircraft_') > 0) AS matched,
           try(decode(body)) IS NOT NULL AS utf8, octet_length(body) AS n_bytes
    FROM snapshot_files
)
SELECT file_name, bool_or(matched) AS matched, bool_and(matched AND utf8) AS readable,
       CAST(max(n_bytes) AS BIGINT) AS n_bytes
FROM rows GROUP BY file_name
"""

SNAPSHOT_EXPLODE_SQL = SNAPSHOT_CTES + """
SELECT source_file, snapshot_ms, report_pos, json_extract_string(r, '$.hex') AS hex,
       CAST(len(json_keys(r)) AS INTEGER) AS n_keys
FROM reports
"""

SNAPSHOT_COUNTS_SQL = SNAPSHOT_CTES + """
SELECT file_name AS source_file, snapshot_ms, CAST(len(ac) AS INTEGER) AS n_aircraft,
       CAST(len(list_distinct(list_filter(list_transform(ac, lambda x: json_extract_string(x, '$.hex')),
                                          lambda h: h IS NOT NULL))) AS INTEGER) AS n_distinct_hex
FROM read_files
"""

PROJECT_IDENTITY_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, acft_ID, callsign, registration, type_code, "desc", owner, category
FROM typed
"""

EVENT_TIME_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, "timestamp" FROM typed
"""

REPORTED_CLIMB_RATE_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, climb_rate FROM typed
"""

GROUND_ALTITUDE_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, alt_baro AS altitude, on_ground FROM checked
"""

RESOLVE_POSITION_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, lat, lon, position_source FROM flat
"""

REJECT_COUNTS_BY_REASON_SQL = SNAPSHOT_CTES + """
SELECT reason, count(*) AS n FROM rejected GROUP BY reason
"""

NORMALIZE_TIMESTAMP_SQL = SNAPSHOT_CTES + """
SELECT source_file, report_pos, epoch_ms(CAST(trunc("timestamp") AS BIGINT)) AS event_ts,
       CAST(trunc("timestamp") AS BIGINT) AS event_ms
FROM valid
"""

DEDUPE_OBSERVATIONS_SQL = SNAPSHOT_CTES + """
SELECT acft_ID, epoch_ms(ts_ms) AS "timestamp", source_file, snapshot_ms, report_pos
FROM ranked WHERE survivor = 1
"""

SORT_TRACKS_SQL = SNAPSHOT_CTES + """
SELECT row_number() OVER (ORDER BY acft_ID, ts_ms) AS seq, acft_ID, "timestamp"
FROM clean ORDER BY seq
"""

TIME_DELTA_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", time_delta_s FROM clean'
COMPUTED_CLIMB_RATE_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", computed_climb_rate_fpm FROM clean'
ACCELERATION_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", acceleration_kts_per_s FROM clean'
HEADING_CHANGE_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", heading_change_deg FROM clean'
CONVERT_SPEED_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", speed_mph FROM clean'
CLASSIFY_TYPE_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", type_code, aircraft_type FROM clean'
ASSIGN_REGION_SQL = SNAPSHOT_CTES + 'SELECT acft_ID, "timestamp", region FROM clean'

DATA_QUALITY_DAILY_SQL = SNAPSHOT_CTES + """
, daily AS (
    SELECT CAST(epoch_ms(CAST(trunc(snapshot_ms) AS BIGINT)) AS DATE) AS day,
           CASE WHEN len(reasons) = 0 THEN 'valid' ELSE reasons[1] END AS status, count(*) AS n
    FROM checked GROUP BY ALL
)
SELECT day, status, n, n / sum(n) OVER (PARTITION BY day) AS share FROM daily
"""

FILE_LANDING_LATENCY_SQL = SNAPSHOT_CTES + """
SELECT file_name, epoch_ms(CAST(trunc(snapshot_ms) AS BIGINT)) AS poll_ts,
       landed_at,
       CAST(trunc((epoch_us(landed_at) - 1000 * CAST(trunc(snapshot_ms) AS BIGINT)) / 1000) AS BIGINT)
           AS latency_ms,
       CAST(trunc((epoch_us(landed_at) - 1000 * CAST(trunc(snapshot_ms) AS BIGINT)) / 1000) AS BIGINT)
           > 3600000 AS late
FROM read_files
"""

DUPLICATE_REPORT_SHARE_SQL = SNAPSHOT_CTES + """
, v AS (SELECT CAST(epoch_ms(CAST(trunc("timestamp") AS BIGINT)) AS DATE) AS day, count(*) AS n_valid
        FROM valid GROUP BY 1),
  c AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n_clean FROM clean GROUP BY 1)
SELECT v.day, n_valid, coalesce(n_clean, 0) AS n_clean, 1 - coalesce(n_clean, 0) / n_valid AS dup_share
FROM v LEFT JOIN c USING (day)
"""

POSITION_SOURCE_MIX_SQL = SNAPSHOT_CTES + """
, m AS (SELECT region, position_source, count(*) AS n FROM clean GROUP BY ALL)
SELECT region, position_source, n, n / sum(n) OVER (PARTITION BY region) AS share FROM m
"""

ALTITUDE_BAND_HISTOGRAM_SQL = SNAPSHOT_CTES + """
SELECT aircraft_type, CAST(floor(alt_baro / 5000) * 5000 AS BIGINT) AS band_ft, count(*) AS n
FROM clean WHERE alt_baro IS NOT NULL GROUP BY ALL
"""

SPEED_PERCENTILES_BY_TYPE_SQL = SNAPSHOT_CTES + """
SELECT aircraft_type, count(*) AS n, quantile_cont(speed_mph, 0.5) AS p50,
       quantile_cont(speed_mph, 0.9) AS p90, quantile_cont(speed_mph, 0.99) AS p99
FROM clean WHERE speed_mph IS NOT NULL GROUP BY aircraft_type
"""

HOURLY_ACTIVE_AIRCRAFT_SQL = SNAPSHOT_CTES + """
SELECT date_trunc('hour', "timestamp") AS hour, region, count(DISTINCT acft_ID) AS n_aircraft,
       count(*) AS n_obs
FROM clean GROUP BY ALL
"""

DAILY_CLASS_REGION_COUNTS_SQL = SNAPSHOT_CTES + """
SELECT CAST("timestamp" AS DATE) AS day, aircraft_type, region, count(*) AS n_obs,
       count(DISTINCT acft_ID) AS n_aircraft
FROM clean
GROUP BY GROUPING SETS ((CAST("timestamp" AS DATE), aircraft_type, region),
                        (CAST("timestamp" AS DATE), aircraft_type), (CAST("timestamp" AS DATE)))
"""

EMERGENCY_SQUAWK_EVENTS_SQL = SNAPSHOT_CTES + """
SELECT acft_ID, "timestamp", squawk, emergency, callsign, lat, lon, region FROM clean
WHERE squawk IN ('7500', '7600', '7700') OR (emergency IS NOT NULL AND emergency <> 'none')
"""

TOP_FASTEST_AIRCRAFT_SQL = SNAPSHOT_CTES + """
, per AS (
    SELECT acft_ID, max(speed_mph) AS max_speed_mph,
           arg_min(aircraft_type, (-speed_mph, ts_ms)) AS aircraft_type
    FROM clean WHERE speed_mph IS NOT NULL GROUP BY acft_ID
)
SELECT CAST(row_number() OVER (ORDER BY max_speed_mph DESC, acft_ID) AS INTEGER) AS rank,
       acft_ID, max_speed_mph, aircraft_type
FROM per ORDER BY rank LIMIT 10
"""

BUSIEST_AIRCRAFT_SQL = SNAPSHOT_CTES + """
, per AS (SELECT acft_ID, count(*) AS n_obs, min("timestamp") AS first_ts, max("timestamp") AS last_ts
          FROM clean GROUP BY acft_ID)
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, acft_ID) AS INTEGER) AS rank, acft_ID, n_obs,
       first_ts, last_ts
FROM per ORDER BY rank LIMIT 10
"""

_PAIRS = """
, pairs AS (
    SELECT acft_ID, "timestamp", ts_ms, lat, lon, region, on_ground, callsign,
           heading_change_deg, alt_baro,
           lag(ts_ms) OVER w AS p_ts, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon,
           lag(region) OVER w AS p_region, lag(on_ground) OVER w AS p_ground,
           lag("timestamp") OVER w AS p_timestamp
    FROM clean WINDOW w AS (PARTITION BY acft_ID ORDER BY ts_ms)
)
"""

DISTANCE_FLOWN_PER_DAY_SQL = SNAPSHOT_CTES + _PAIRS + f"""
SELECT acft_ID, CAST("timestamp" AS DATE) AS day,
       sum({_haversine('p_lat', 'p_lon', 'lat', 'lon')}) AS distance_nm, count(*) AS n_legs
FROM pairs WHERE p_ts IS NOT NULL AND ts_ms - p_ts <= 1800000 GROUP BY ALL
"""

COVERAGE_GAPS_SQL = SNAPSHOT_CTES + _PAIRS + """
SELECT acft_ID, p_timestamp AS gap_start, "timestamp" AS gap_end, (ts_ms - p_ts) // 1000 AS gap_s,
       p_region AS region_before, region AS region_after
FROM pairs WHERE ts_ms - p_ts > 3600000
"""

SHARED_ADDRESS_SUSPECTS_SQL = SNAPSHOT_CTES + _PAIRS + f"""
, per AS (
    SELECT acft_ID, count(*) AS n_pairs,
           count(*) FILTER (WHERE {_haversine('p_lat', 'p_lon', 'lat', 'lon')}
                                  / ((ts_ms - p_ts) / 3600000.0) > 1200) AS n_jumps
    FROM pairs WHERE p_ts IS NOT NULL GROUP BY acft_ID
)
SELECT acft_ID, n_pairs, n_jumps, n_jumps / n_pairs AS jump_share FROM per WHERE n_jumps > 0
"""

TAKEOFF_LANDING_EVENTS_SQL = SNAPSHOT_CTES + _PAIRS + """
SELECT acft_ID, "timestamp", CASE WHEN on_ground THEN 'landing' ELSE 'takeoff' END AS event,
       region, lat, lon
FROM pairs WHERE p_ground IS NOT NULL AND p_ground <> on_ground
"""

REGION_TRANSITIONS_SQL = SNAPSHOT_CTES + _PAIRS + """
SELECT p_region AS from_region, region AS to_region, count(*) AS n,
       count(DISTINCT acft_ID) AS n_aircraft
FROM pairs WHERE p_region IS NOT NULL AND p_region <> region GROUP BY ALL
"""

CALLSIGN_CHANGES_SQL = SNAPSHOT_CTES + """
, counted AS (
    SELECT acft_ID, "timestamp", callsign,
           lag(callsign) OVER (PARTITION BY acft_ID ORDER BY ts_ms) AS old_callsign
    FROM clean WHERE callsign IS NOT NULL AND callsign <> ''
)
SELECT acft_ID, "timestamp", old_callsign, callsign AS new_callsign
FROM counted WHERE old_callsign IS NOT NULL AND old_callsign <> callsign
"""

_SEGMENTS = """
, segs AS (
    SELECT *, CAST(sum(CASE WHEN p_ts IS NULL OR ts_ms - p_ts > 1800000 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY acft_ID ORDER BY ts_ms) AS INTEGER) AS segment_no,
           (p_ts IS NULL OR ts_ms - p_ts > 1800000) AS seg_start
    FROM pairs
)
"""

FLIGHT_SEGMENTS_SQL = SNAPSHOT_CTES + _PAIRS + _SEGMENTS + """
SELECT acft_ID, segment_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       count(*) AS n_obs, max(alt_baro) AS max_alt, CAST(count(DISTINCT region) AS INTEGER) AS n_regions
FROM segs GROUP BY acft_ID, segment_no
"""

LOITER_SEGMENTS_SQL = SNAPSHOT_CTES + _PAIRS + _SEGMENTS + """
, per AS (
    SELECT acft_ID, segment_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
           coalesce(sum(CASE WHEN NOT seg_start THEN abs(heading_change_deg) END), 0.0) AS total_turn,
           arg_min(region, ts_ms) AS region
    FROM segs GROUP BY acft_ID, segment_no
)
SELECT * FROM per WHERE total_turn >= 720
"""

FORMATION_PAIRS_SQL = SNAPSHOT_CTES + f"""
, air AS (
    SELECT acft_ID, date_trunc('minute', "timestamp") AS minute, lat, lon, alt_baro
    FROM clean WHERE NOT on_ground AND alt_baro IS NOT NULL
)
SELECT a.acft_ID AS acft_a, b.acft_ID AS acft_b, a.minute,
       min({_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS min_distance_nm
FROM air a JOIN air b ON a.minute = b.minute AND a.acft_ID < b.acft_ID
WHERE abs(a.alt_baro - b.alt_baro) <= 1000
  AND {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 5.0
GROUP BY ALL
"""

ML_FEATURE_TABLE_SQL = SNAPSHOT_CTES + """
SELECT acft_ID, "timestamp", computed_climb_rate_fpm AS climb_rate,
       acceleration_kts_per_s AS acceleration, heading_change_deg AS heading_change,
       CAST(alt_baro - lag(alt_baro) OVER w AS DOUBLE) AS altitude_change,
       stddev_samp(speed_mph) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS speed_variability,
       aircraft_type, region
FROM clean WINDOW w AS (PARTITION BY acft_ID ORDER BY ts_ms)
"""

APPROX_DISTINCT_EXACT_SQL = SNAPSHOT_CTES + """
SELECT CAST("timestamp" AS DATE) AS day, CAST(count(DISTINCT acft_ID) AS DOUBLE) AS n_aircraft_est,
       count(*) AS n_obs
FROM clean GROUP BY 1
"""

# -- star schema after loading the snapshot week ------------------------------------

_LOADED = f"""
, stored_facts AS (
    SELECT aircraft_id, region, {_utc('"timestamp"')} AS "timestamp", lat, lon, altitude, speed,
           climb_rate, acceleration, heading_change, on_ground
    FROM fact_aircraft_activity
), new_facts AS (
    SELECT acft_ID AS aircraft_id, region, "timestamp", lat, lon, CAST(alt_baro AS DOUBLE) AS altitude,
           speed_mph AS speed, computed_climb_rate_fpm AS climb_rate,
           acceleration_kts_per_s AS acceleration, heading_change_deg AS heading_change, on_ground
    FROM clean
), loaded_facts AS (
    SELECT * FROM stored_facts
    UNION ALL
    SELECT n.* FROM new_facts n ANTI JOIN stored_facts s USING (aircraft_id, "timestamp")
), loaded_dim AS (
    SELECT aircraft_id, registration, type_code, aircraft_type FROM dim_aircraft
    UNION ALL
    SELECT acft_ID, arg_min(registration, ts_ms), arg_min(type_code, ts_ms),
           arg_min(aircraft_type, ts_ms)
    FROM clean WHERE acft_ID NOT IN (SELECT aircraft_id FROM dim_aircraft) GROUP BY acft_ID
), loaded_regions AS (
    SELECT region FROM dim_location
    UNION
    SELECT DISTINCT region FROM clean
)
"""

LOAD_STAR_SCHEMA_SQL = SNAPSHOT_CTES + _LOADED + "SELECT * FROM loaded_facts"
LOAD_DIM_AIRCRAFT_SQL = SNAPSHOT_CTES + _LOADED + "SELECT * FROM loaded_dim"
LOAD_DIM_LOCATION_SQL = SNAPSHOT_CTES + _LOADED + "SELECT * FROM loaded_regions"

POST_LOAD_SPEED_STATS_SQL = SNAPSHOT_CTES + _LOADED + """
SELECT d.aircraft_type, min(f.speed) AS min_speed, max(f.speed) AS max_speed, avg(f.speed) AS avg_speed
FROM loaded_facts f JOIN loaded_dim d USING (aircraft_id) GROUP BY d.aircraft_type
"""

END_TO_END_REFRESH_SQL = SNAPSHOT_CTES + _LOADED + """
SELECT region, avg(altitude) AS avg_altitude, count(*) AS n_rows FROM loaded_facts GROUP BY region
"""

REBUILD_SNAPSHOT_WEEK_SQL = SNAPSHOT_CTES + _LOADED + f"""
SELECT * FROM stored_facts WHERE "timestamp" < TIMESTAMP '{REBUILD_START}'
UNION ALL
SELECT * FROM new_facts WHERE "timestamp" >= TIMESTAMP '{REBUILD_START}'
"""


def _differs(col: str) -> str:
    s, n = f"s.{col}", f"n.{col}"
    if col in ("region", "on_ground"):
        return f"{s} IS DISTINCT FROM {n}"
    return (f"CASE WHEN {s} IS NOT NULL AND {n} IS NOT NULL "
            f"THEN abs({s} - {n}) > 1e-9 * greatest(abs({s}), abs({n})) "
            f"ELSE ({s} IS NULL) <> ({n} IS NULL) END")


_COMPARED = ("region", "lat", "lon", "altitude", "speed", "climb_rate", "acceleration",
             "heading_change", "on_ground")

LATE_FACT_CORRECTIONS_SQL = SNAPSHOT_CTES + _LOADED + """
, diffs AS (
    SELECT s.aircraft_id, s."timestamp",
           list_filter([""" + ", ".join(
    f"CASE WHEN {_differs(c)} THEN '{c}' END" for c in _COMPARED) + """], lambda x: x IS NOT NULL) AS changed,
           s.climb_rate AS stored_climb_rate, n.climb_rate AS new_climb_rate
    FROM stored_facts s JOIN new_facts n USING (aircraft_id, "timestamp")
)
SELECT * FROM diffs WHERE len(changed) > 0
"""

DIM_ATTRIBUTE_DRIFT_SQL = SNAPSHOT_CTES + """
, latest AS (
    SELECT acft_ID AS aircraft_id, arg_max(registration, ts_ms) AS latest_registration,
           arg_max(type_code, ts_ms) AS latest_type_code
    FROM clean GROUP BY acft_ID
)
SELECT d.aircraft_id, d.registration AS stored_registration, l.latest_registration,
       d.type_code AS stored_type_code, l.latest_type_code
FROM dim_aircraft d JOIN latest l USING (aircraft_id)
WHERE d.registration IS DISTINCT FROM l.latest_registration
   OR d.type_code IS DISTINCT FROM l.latest_type_code
"""

KEY_INTEGRITY_AUDIT_SQL = f"""
SELECT 'dup_aircraft' AS "check", 'dim_aircraft' AS table_name, aircraft_id AS key_value, count(*) AS n
FROM dim_aircraft WHERE aircraft_id IS NOT NULL GROUP BY aircraft_id HAVING count(*) > 1
UNION ALL
SELECT 'dup_fact', 'fact_aircraft_activity',
       aircraft_id || '|' || strftime({_utc('"timestamp"')}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z', count(*)
FROM fact_aircraft_activity WHERE aircraft_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY aircraft_id, "timestamp" HAVING count(*) > 1
UNION ALL
SELECT 'orphan_aircraft', 'fact_aircraft_activity', aircraft_id, count(*)
FROM fact_aircraft_activity WHERE aircraft_id IS NOT NULL
  AND aircraft_id NOT IN (SELECT aircraft_id FROM dim_aircraft WHERE aircraft_id IS NOT NULL)
GROUP BY aircraft_id
UNION ALL
SELECT 'orphan_region', 'fact_aircraft_activity', region, count(*)
FROM fact_aircraft_activity WHERE region IS NOT NULL
  AND region NOT IN (SELECT region FROM dim_location WHERE region IS NOT NULL)
GROUP BY region
"""

ARCHIVE_SNAPSHOTS_SQL = f"""
SELECT file_name AS source_file, any_value(body) AS payload, min(landed_at) AS ingested_at,
       CAST({_utc('min(landed_at)')} AS DATE) AS ingest_date
FROM snapshot_files GROUP BY file_name
"""

RUN_METRICS_SQL = SNAPSHOT_CTES + _LOADED + """
SELECT 'validate' AS stage, (SELECT count(*) FROM read_files) AS files_loaded,
       (SELECT count(*) FROM judged WHERE reason IS NOT NULL AND reason <> 'not_snapshot_name')
           AS files_failed,
       (SELECT count(*) FROM checked) AS rows_read, (SELECT count(*) FROM valid) AS rows_written
UNION ALL
SELECT 'transform', NULL, NULL, (SELECT count(*) FROM valid), (SELECT count(*) FROM clean)
UNION ALL
SELECT 'load', NULL, NULL, (SELECT count(*) FROM clean),
       (SELECT count(*) FROM new_facts n ANTI JOIN stored_facts s USING (aircraft_id, "timestamp"))
"""

AIRCRAFT_DAILY_SUMMARY_SQL = SNAPSHOT_CTES + _PAIRS + f"""
SELECT acft_ID, CAST("timestamp" AS DATE) AS day, count(*) AS n_obs, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, max(alt_baro) AS max_alt,
       coalesce(sum(CASE WHEN ts_ms - p_ts <= 1800000
                         THEN {_haversine('p_lat', 'p_lon', 'lat', 'lon')} END), 0.0) AS distance_nm,
       CAST(count(DISTINCT region) AS INTEGER) AS n_regions
FROM pairs GROUP BY ALL
"""

REGION_DWELL_TIME_SQL = SNAPSHOT_CTES + _PAIRS + """
SELECT region, CAST("timestamp" AS DATE) AS day,
       coalesce(sum(CASE WHEN ts_ms - p_ts <= 1800000 AND p_region = region
                         THEN (ts_ms - p_ts) / 3600000.0 END), 0.0) AS dwell_hours,
       count(DISTINCT acft_ID) AS n_aircraft
FROM pairs GROUP BY ALL
"""

# Increments by landing day: a key's row comes from the earliest day's batch
# that holds it (survivor order inside the batch); its previous row is the
# latest earlier row of the aircraft stored by the same or an earlier batch.
INCREMENTAL_TRACK_APPEND_SQL = SNAPSHOT_CTES + f"""
, inc_rows AS (
    SELECT *, CAST(trunc("timestamp") AS BIGINT) AS t_ms,
           CAST({_utc('landed_at')} AS DATE) AS batch_day
    FROM valid
), inc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY acft_ID, t_ms
                                     ORDER BY batch_day, snapshot_ms, source_file, report_pos) AS k
        FROM inc_rows) WHERE k = 1
), inc_prev AS (
    SELECT f.*,
           (SELECT arg_max(struct_pack(ts := g.t_ms, alt := g.alt_baro, gs := g.gs,
                                       hd := g.heading), g.t_ms)
            FROM inc g WHERE g.acft_ID = f.acft_ID AND g.t_ms < f.t_ms
                         AND g.batch_day <= f.batch_day) AS p
    FROM inc f
)
SELECT acft_ID, callsign, registration, type_code, "desc", owner, category, lat, lon,
    position_source, alt_baro, on_ground, geom_alt, gs, heading, climb_rate,
    epoch_ms(t_ms) AS "timestamp", seen, seen_pos, squawk, emergency,
    (t_ms - p.ts) // 1000 AS time_delta_s,
    CASE WHEN (t_ms - p.ts) // 1000 = 0 THEN NULL
         ELSE CAST(alt_baro - p.alt AS DOUBLE) / (CAST((t_ms - p.ts) // 1000 AS DOUBLE) / 60.0)
    END AS computed_climb_rate_fpm,
    CASE WHEN (t_ms - p.ts) // 1000 = 0 THEN NULL
         ELSE (gs - p.gs) / CAST((t_ms - p.ts) // 1000 AS DOUBLE)
    END AS acceleration_kts_per_s,
    ((((heading - p.hd + 180.0) % 360.0) + 360.0) % 360.0) - 180.0 AS heading_change_deg,
    gs * CAST(1.15078 AS DOUBLE) AS speed_mph,
    {_class_case('type_code')} AS aircraft_type,
    {_region_case('lat', 'lon')} AS region
FROM inc_prev
"""

SEGMENT_PROFILE_FEATURES_SQL = SNAPSHOT_CTES + _PAIRS + _SEGMENTS + f"""
, rows AS (
    SELECT s.acft_ID, segment_no, seg_start, s.ts_ms, s."timestamp", s.lat, s.lon, s.heading_change_deg,
           CASE WHEN seg_start THEN NULL ELSE {_haversine('p_lat', 'p_lon', 's.lat', 's.lon')} END AS leg,
           CASE WHEN c.on_ground THEN 0 ELSE c.alt_baro END AS alt, c.speed_mph, c.on_ground,
           c.computed_climb_rate_fpm AS climb, c.acceleration_kts_per_s AS accel, c.aircraft_type, c.region
    FROM segs s JOIN clean c ON s.acft_ID = c.acft_ID AND s.ts_ms = c.ts_ms
), ends AS (
    SELECT *, first_value(lat) OVER w AS lat1, first_value(lon) OVER w AS lon1,
           last_value(lat) OVER w AS lat2, last_value(lon) OVER w AS lon2
    FROM rows WINDOW w AS (PARTITION BY acft_ID, segment_no ORDER BY ts_ms
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT acft_ID, segment_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS n_obs,
       (max(ts_ms) - min(ts_ms)) / 1000.0 AS duration_s, coalesce(sum(leg), 0.0) AS distance_nm,
       {_haversine('any_value(lat1)', 'any_value(lon1)', 'any_value(lat2)', 'any_value(lon2)')} AS displacement_nm,
       coalesce(sum(abs(heading_change_deg)) FILTER (WHERE NOT seg_start), 0.0) AS total_turn,
       max(abs(climb)) FILTER (WHERE NOT seg_start) AS max_climb,
       max(abs(accel)) FILTER (WHERE NOT seg_start) AS max_acceleration,
       avg(speed_mph) AS mean_speed, stddev_samp(speed_mph) AS speed_variability,
       CAST(min(alt) AS BIGINT) AS min_alt, avg(alt) AS mean_alt, CAST(max(alt) AS BIGINT) AS max_alt,
       avg(CASE WHEN on_ground THEN 1.0 ELSE 0.0 END) AS ground_share,
       arg_min(aircraft_type, ts_ms) AS aircraft_type, arg_min(region, ts_ms) AS region
FROM ends GROUP BY acft_ID, segment_no
"""

TRACK_SEPARATION_SUMMARY_SQL = SNAPSHOT_CTES.replace("WITH", "WITH RECURSIVE", 1) + _PAIRS + f"""
, suspects AS (
    SELECT DISTINCT acft_ID FROM pairs
    WHERE p_ts IS NOT NULL AND {_haversine('p_lat', 'p_lon', 'lat', 'lon')} / ((ts_ms - p_ts) / 3600000.0) > 1200
), seen AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY acft_ID, t, lat, lon, kind) AS id
    FROM (SELECT DISTINCT acft_ID, CAST(trunc("timestamp") AS BIGINT) AS t, lat, lon,
                 upper(trim(type_code, {_spaces_sql()})) AS kind
          FROM valid WHERE acft_ID IN (SELECT acft_ID FROM suspects))
), parents AS MATERIALIZED (
    SELECT b.id, a.id AS parent
    FROM seen b JOIN seen a ON a.acft_ID = b.acft_ID AND a.kind IS NOT DISTINCT FROM b.kind
                           AND a.t < b.t AND a.t >= b.t - 1800000
    WHERE {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} / ((b.t - a.t) / 3600000.0) <= 1200
    QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')},
                               a.t DESC, a.lat, a.lon) = 1
), walk AS (
    SELECT id, id AS root FROM seen WHERE id NOT IN (SELECT id FROM parents)
    UNION ALL
    SELECT p.id, w.root FROM parents p JOIN walk w ON p.parent = w.id
), daily AS (
    SELECT acft_ID, CAST(epoch_ms(t) AS DATE) AS day, root, min(id) AS first_id, count(*) AS n_reports
    FROM walk JOIN seen USING (id) GROUP BY ALL
)
SELECT d.acft_ID, day,
       CAST(row_number() OVER (PARTITION BY d.acft_ID, day ORDER BY t, lat, lon, kind NULLS FIRST) AS INTEGER) AS track_no,
       count(*) OVER (PARTITION BY d.acft_ID, day) AS n_tracks, n_reports,
       n_reports / sum(n_reports) OVER (PARTITION BY d.acft_ID, day) AS share
FROM daily d JOIN seen s ON s.id = d.first_id
"""

FEED_FIELD_DRIFT_SQL = SNAPSHOT_CTES + """
, dated AS (
    SELECT CAST(epoch_ms(CAST(trunc(snapshot_ms) AS BIGINT)) AS DATE) AS day, r FROM reports
), totals AS (
    SELECT day, count(*) AS n_all FROM dated GROUP BY day
), entries AS (
    SELECT day, e.key AS field, CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
                                     WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS json_type
    FROM dated, json_each(r) e
), counts AS (
    SELECT day, field, json_type, count(*) AS n_reports FROM entries GROUP BY ALL
)
SELECT day, field, json_type, n_reports, n_reports / n_all AS share,
       day = min(day) OVER (PARTITION BY field, json_type) AS is_new,
       field IN ('hex', 'flight', 'r', 't', 'desc', 'ownOp', 'category', 'seen', 'seen_pos', 'lat', 'lon', 'rr_lat',
                 'rr_lon', 'lastPosition', 'alt_baro', 'alt_geom', 'track', 'gs', 'baro_rate', 'geom_rate', 'squawk',
                 'emergency') AS is_used
FROM counts JOIN totals USING (day)
"""

REGIONAL_ACTIVITY_SURGES_SQL = SNAPSHOT_CTES + _LOADED + """
, seen AS (
    SELECT DISTINCT CAST("timestamp" AS DATE) AS d, f.region, aircraft_type, aircraft_id
    FROM loaded_facts f JOIN loaded_dim USING (aircraft_id)
), counts AS (
    SELECT d, region, aircraft_type, count(*) AS n FROM seen GROUP BY ALL
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-03-02', DATE '2026-03-08', INTERVAL 1 DAY)) AS DATE) AS day
), groups AS (
    SELECT DISTINCT day, region, aircraft_type FROM days JOIN counts ON d BETWEEN day - 28 AND day
), filled AS (
    SELECT day, g.region, g.aircraft_type, back, coalesce(n, 0) AS n
    FROM groups g CROSS JOIN range(0, 29) b(back)
    LEFT JOIN counts c ON c.d = g.day - CAST(back AS INTEGER) AND c.region = g.region AND c.aircraft_type = g.aircraft_type
), stats AS (
    SELECT day, region, aircraft_type, CAST(sum(n) FILTER (WHERE back = 0) AS BIGINT) AS n_aircraft,
           avg(n) FILTER (WHERE back > 0) AS baseline_mean, stddev_samp(n) FILTER (WHERE back > 0) AS baseline_sd
    FROM filled GROUP BY ALL
)
SELECT *, CASE WHEN baseline_sd > 0 THEN (n_aircraft - baseline_mean) / baseline_sd END AS score FROM stats
"""

REPAIR_STORED_DIFFERENCES_SQL = f"""
WITH rows AS (
    SELECT aircraft_id, region, {_utc('"timestamp"')} AS "timestamp", lat, lon, altitude, speed, heading_change, on_ground
    FROM fact_aircraft_activity
), prev AS (
    SELECT *, lag(altitude) OVER w AS p_alt, lag(speed) OVER w AS p_speed,
           (epoch_ms("timestamp") - epoch_ms(lag("timestamp") OVER w)) // 1000 AS s
    FROM rows WINDOW w AS (PARTITION BY aircraft_id ORDER BY "timestamp")
)
SELECT aircraft_id, region, "timestamp", lat, lon, altitude, speed,
       CASE WHEN s > 0 THEN (altitude - p_alt) / (s / 60.0) END AS climb_rate,
       CASE WHEN s > 0 THEN (speed - p_speed) / 1.15078 / s END AS acceleration, heading_change, on_ground
FROM prev
"""
