"""DuckDB statements, one per job, written independently of the Spark code.

Each statement reads the input tables as views named ``sensor_files``,
``aircraftutilization``, ``maintenanceevents`` and ``sensordata_archive`` and
states what the job of the same name returns. The tests run both and compare
the rows. Rounding follows the jobs: ``printf('%.2f', x)`` rounds the exact
binary value half-even, and ``trunc`` truncates toward zero.
"""

# Shared definitions: current copies of valid files, their lines, readings and daily means.
_FILES_TEMPLATE = r"""
names AS (
  SELECT file_name, max(received_at) AS received_at, count(*) AS copies
  FROM {source} GROUP BY file_name
), checked AS (
  SELECT *,
    regexp_full_match(file_name, '[0-9]{6}-[A-Z]{3}-[A-Z]{3}-[0-9]{4}-[A-Z]{2}-[A-Z]{3}\.csv')
    AND try_strptime('20' || substr(file_name, 5, 2) || substr(file_name, 3, 2)
                     || substr(file_name, 1, 2), '%Y%m%d') IS NOT NULL AS valid
  FROM names
), valid_names AS (
  SELECT file_name, received_at, copies,
    substr(file_name, 21, 6) AS aircraft_id,
    CAST(strptime('20' || substr(file_name, 5, 2) || substr(file_name, 3, 2)
                  || substr(file_name, 1, 2), '%Y%m%d') AS DATE) AS flight_date,
    substr(file_name, 8, 3) AS origin, substr(file_name, 12, 3) AS destination,
    substr(file_name, 16, 4) AS flight_number
  FROM checked WHERE valid
), current_files AS (
  SELECT DISTINCT v.*, f.content
  FROM valid_names v JOIN {source} f
    ON f.file_name = v.file_name AND f.received_at = v.received_at
), raw_lines AS (
  SELECT file_name, aircraft_id, flight_date,
    unnest(string_split(content, chr(10))) AS raw,
    generate_subscripts(string_split(content, chr(10)), 1) AS line_no
  FROM current_files
), lines AS (
  SELECT file_name, aircraft_id, flight_date, CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line
  FROM raw_lines
), fielded AS (
  SELECT *, string_split(line, ';') AS f FROM lines
  WHERE line <> '' AND line <> 'date;series;value'
), judged AS (
  SELECT file_name, aircraft_id, flight_date, line_no, line,
    CASE
      WHEN len(f) <> 3 THEN 'fields'
      WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}')
           OR try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') IS NULL THEN 'timestamp'
      WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           OR NOT isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN 'value'
    END AS reason,
    f
  FROM fielded
), readings AS (
  SELECT file_name, line_no, aircraft_id, flight_date,
    CAST(strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS ts,
    f[2] AS series, CAST(f[3] AS DOUBLE) AS value
  FROM judged WHERE reason IS NULL
), means AS (
  SELECT aircraft_id, flight_date, avg(value) AS sensor_avg, count(*) AS n_readings
  FROM readings GROUP BY aircraft_id, flight_date
)"""
_FILES = _FILES_TEMPLATE.replace("{source}", "sensor_files")

_EVENTS = """
qualifying AS (
  SELECT DISTINCT maintenanceid, aircraftregistration AS aircraft_id, starttime AS start_time,
    CAST(starttime AS DATE) AS event_date, kind, reported_at
  FROM maintenanceevents
  WHERE subsystem = '3453' AND kind IN ('Delay', 'AircraftOnGround', 'Safety')
    AND starttime IS NOT NULL
), util_days AS (
  SELECT DISTINCT aircraftid AS aircraft_id, timeid AS flight_date FROM aircraftutilization
), kpis AS (
  SELECT aircraftid AS aircraft_id, timeid AS flight_date,
    CAST(printf('%.2f', flighthours) AS DOUBLE) AS flight_hours,
    CAST(trunc(flightcycles) AS INTEGER) AS flight_cycles,
    CAST(trunc(delayedminutes) AS INTEGER) AS delayed_minutes
  FROM aircraftutilization
  WHERE flighthours IS NOT NULL AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL
)"""


def _label(day: str, horizon: int = 7, extra: str = "") -> str:
    return (f"CASE WHEN EXISTS (SELECT 1 FROM qualifying q WHERE q.aircraft_id = {day}.aircraft_id"
            f" AND q.event_date BETWEEN {day}.flight_date AND {day}.flight_date + {horizon - 1}"
            f"{extra}) THEN 1 ELSE 0 END")


_MATRIX = f"""
matrix AS (
  SELECT k.aircraft_id, k.flight_date, k.flight_hours, k.flight_cycles, k.delayed_minutes,
    m.sensor_avg, {_label('k')} AS label
  FROM kpis k JOIN means m ON m.aircraft_id = k.aircraft_id AND m.flight_date = k.flight_date
)"""

SENSOR_FILE_NAME_CHECK = f"""WITH {_FILES}
SELECT c.file_name, c.valid, v.aircraft_id, v.flight_date, v.origin, v.destination,
  v.flight_number, c.received_at, c.copies
FROM checked c LEFT JOIN valid_names v ON v.file_name = c.file_name"""

SENSOR_FILE_READINGS = f"""WITH {_FILES}
SELECT file_name, line_no, aircraft_id, flight_date, ts, series, value FROM readings"""

SENSOR_LINE_QUARANTINE = f"""WITH {_FILES}
SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""

SENSOR_MEANS_STORE = f"""WITH {_FILES}
SELECT aircraft_id, flight_date, sensor_avg, n_readings FROM means"""

STORED_MEANS_READ = """
SELECT _1._1 AS aircraft_id, CAST(_1._2 AS DATE) AS flight_date, _2 AS sensor_avg
FROM sensordata_archive"""

SENSOR_MEANS_HISTORY = f"""WITH {_FILES}
SELECT aircraft_id, flight_date, sensor_avg, 'files' AS source FROM means
UNION ALL
SELECT _1._1, CAST(_1._2 AS DATE), _2, 'store' FROM sensordata_archive a
WHERE NOT EXISTS (SELECT 1 FROM means m
                  WHERE m.aircraft_id = a._1._1 AND m.flight_date = CAST(a._1._2 AS DATE))"""

SENSOR_DAILY_STATS = f"""WITH {_FILES}
SELECT aircraft_id, flight_date, count(*) AS n_readings, count(DISTINCT file_name) AS n_files,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
  stddev_samp(value) AS stddev_value
FROM readings GROUP BY aircraft_id, flight_date"""

SENSOR_ROLLING_MEAN_7D = f"""WITH {_FILES}
SELECT d.aircraft_id, d.flight_date, sum(w.sensor_avg * w.n_readings) / sum(w.n_readings)
  AS rolling_avg_7d, CAST(count(*) AS INTEGER) AS days_with_data, sum(w.n_readings) AS n_readings
FROM means d JOIN means w ON w.aircraft_id = d.aircraft_id
  AND w.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.aircraft_id, d.flight_date"""

SENSOR_DAILY_MEAN_BY_READING_DATE = f"""WITH {_FILES}
SELECT aircraft_id, CAST(ts AS DATE) AS reading_date, avg(value) AS sensor_avg,
  count(*) AS n_readings
FROM readings GROUP BY aircraft_id, CAST(ts AS DATE)"""

FILE_DATE_MISMATCH = f"""WITH {_FILES}
SELECT file_name, aircraft_id, flight_date, count(*) AS n_readings,
  count(*) FILTER (WHERE CAST(ts AS DATE) <> flight_date) AS n_other_date,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM readings GROUP BY file_name, aircraft_id, flight_date
HAVING count(*) FILTER (WHERE CAST(ts AS DATE) <> flight_date) > 0"""

FLIGHT_SENSOR_SUMMARY = f"""WITH {_FILES}
SELECT c.file_name, c.aircraft_id, c.flight_date, c.origin, c.destination, c.flight_number,
  (SELECT count(*) FROM readings r WHERE r.file_name = c.file_name) AS n_readings,
  (SELECT count(*) FROM judged j WHERE j.file_name = c.file_name AND j.reason IS NOT NULL)
    AS n_malformed,
  (SELECT min(ts) FROM readings r WHERE r.file_name = c.file_name) AS first_ts,
  (SELECT max(ts) FROM readings r WHERE r.file_name = c.file_name) AS last_ts,
  (SELECT avg(value) FROM readings r WHERE r.file_name = c.file_name) AS mean_value
FROM valid_names c"""

ROUTE_SENSOR_STATS = f"""WITH {_FILES}
SELECT c.origin, c.destination, count(DISTINCT c.file_name) AS n_flights,
  count(DISTINCT c.aircraft_id) AS n_aircraft, count(r.value) AS n_readings,
  avg(r.value) AS mean_value
FROM valid_names c LEFT JOIN readings r ON r.file_name = c.file_name
GROUP BY c.origin, c.destination"""

LATE_SENSOR_FILES = f"""WITH {_FILES}
SELECT file_name, aircraft_id, flight_date, received_at,
  CAST(CAST(received_at AS DATE) - flight_date AS INTEGER) AS delay_days
FROM valid_names WHERE CAST(received_at AS DATE) - flight_date > 2"""

UTILIZATION_KPIS = f"""WITH {_EVENTS}
SELECT * FROM kpis"""

UTILIZATION_DUPLICATES = """
SELECT aircraftid, timeid, count(*) AS n_rows,
  count(DISTINCT (flighthours, flightcycles, scheduledoutofservice, unscheduledoutofservice,
                  delays, delayedminutes, cancellations, loaded_at)) AS n_distinct,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM aircraftutilization GROUP BY aircraftid, timeid HAVING count(*) > 1"""

UTILIZATION_MERGE = """
SELECT DISTINCT u.* FROM aircraftutilization u
WHERE u.loaded_at = (SELECT max(loaded_at) FROM aircraftutilization v
                     WHERE v.aircraftid = u.aircraftid AND v.timeid = u.timeid)"""

UTILIZATION_MONTHLY = f"""WITH cur AS ({UTILIZATION_MERGE})
SELECT aircraftid AS aircraft_id, CAST(date_trunc('month', timeid) AS DATE) AS month,
  count(*) AS days, sum(flighthours) AS flight_hours, sum(flightcycles) AS flight_cycles,
  sum(delayedminutes) AS delayed_minutes, sum(delays) AS delays,
  sum(cancellations) AS cancellations, sum(unscheduledoutofservice) AS unscheduled_oos
FROM cur GROUP BY 1, 2"""

MAINTENANCE_EVENTS_DEDUP = "SELECT DISTINCT * FROM maintenanceevents"

UNSCHEDULED_EVENTS = f"""WITH {_EVENTS}
SELECT * FROM qualifying"""

UNKNOWN_AIRCRAFT_EVENTS = """
SELECT DISTINCT maintenanceid, aircraftregistration, subsystem, kind, starttime
FROM maintenanceevents e
WHERE NOT EXISTS (SELECT 1 FROM aircraftutilization u WHERE u.aircraftid = e.aircraftregistration)"""

LATE_MAINTENANCE_REPORTS = """
SELECT DISTINCT maintenanceid, aircraftregistration, starttime, reported_at,
  CAST(CAST(reported_at AS DATE) - CAST(starttime AS DATE) AS INTEGER) AS delay_days,
  (subsystem IS NOT DISTINCT FROM '3453'
   AND coalesce(kind IN ('Delay', 'AircraftOnGround', 'Safety'), false)) AS qualifying
FROM maintenanceevents
WHERE starttime IS NOT NULL AND CAST(reported_at AS DATE) - CAST(starttime AS DATE) > 2"""

EVENT_COUNTS_BY_SUBSYSTEM_KIND = """
WITH ev AS (SELECT DISTINCT * FROM maintenanceevents)
SELECT subsystem, kind, CAST(date_trunc('month', starttime) AS DATE) AS month,
  count(*) AS n_events, count(DISTINCT aircraftregistration) AS n_aircraft,
  sum(duration) AS total_duration
FROM ev GROUP BY 1, 2, 3"""

MEAN_DAYS_BETWEEN_EVENTS = f"""WITH {_EVENTS}
SELECT aircraft_id, count(*) AS n_events, count(DISTINCT event_date) AS n_event_days,
  min(event_date) AS first_event_date, max(event_date) AS last_event_date,
  CASE WHEN count(DISTINCT event_date) > 1
    THEN CAST(max(event_date) - min(event_date) AS DOUBLE) / (count(DISTINCT event_date) - 1)
  END AS mean_gap_days
FROM qualifying GROUP BY aircraft_id"""

HORIZON_LABELS = f"""WITH {_EVENTS}
SELECT d.aircraft_id, d.flight_date, {_label('d')} AS label FROM util_days d"""

HORIZON_LABELS_MULTI = f"""WITH {_EVENTS}
SELECT d.aircraft_id, d.flight_date,
  {_label('d', 1)} AS label_1, {_label('d', 3)} AS label_3, {_label('d', 7)} AS label_7,
  {_label('d', 14)} AS label_14, {_label('d', 30)} AS label_30
FROM util_days d"""

LABELS_BY_KIND = f"""WITH {_EVENTS}
SELECT d.aircraft_id, d.flight_date,
  {_label('d', 7, " AND q.kind = 'Delay'")} AS label_delay,
  {_label('d', 7, " AND q.kind = 'AircraftOnGround'")} AS label_aog,
  {_label('d', 7, " AND q.kind = 'Safety'")} AS label_safety,
  {_label('d')} AS label_any
FROM util_days d"""

DAYS_TO_NEXT_EVENT = f"""WITH {_EVENTS}, nxt AS (
  SELECT d.aircraft_id, d.flight_date, q.event_date, q.maintenanceid,
    row_number() OVER (PARTITION BY d.aircraft_id, d.flight_date
                       ORDER BY q.event_date, q.start_time, q.maintenanceid) AS rn
  FROM util_days d JOIN qualifying q
    ON q.aircraft_id = d.aircraft_id AND q.event_date >= d.flight_date
)
SELECT d.aircraft_id, d.flight_date,
  CAST(n.event_date - d.flight_date AS INTEGER) AS days_to_next, n.maintenanceid AS next_event_id,
  (SELECT CAST(min(d.flight_date - q.event_date) AS INTEGER) FROM qualifying q
   WHERE q.aircraft_id = d.aircraft_id AND q.event_date < d.flight_date) AS days_since_last
FROM util_days d LEFT JOIN nxt n
  ON n.aircraft_id = d.aircraft_id AND n.flight_date = d.flight_date AND n.rn = 1"""

TRAINING_MATRIX_BUILD = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}
SELECT * FROM matrix"""

TRAINING_MATRIX_FROM_STORE = f"""WITH {_EVENTS}, means AS (
  SELECT _1._1 AS aircraft_id, CAST(_1._2 AS DATE) AS flight_date, _2 AS sensor_avg
  FROM sensordata_archive
), {_MATRIX}
SELECT * FROM matrix"""

SCORING_MATRIX = f"""WITH {_FILES}, {_EVENTS}
SELECT k.aircraft_id, k.flight_date, k.flight_hours, k.flight_cycles, k.delayed_minutes,
  m.sensor_avg
FROM kpis k JOIN means m ON m.aircraft_id = k.aircraft_id AND m.flight_date = k.flight_date
WHERE k.flight_date >= DATE '2024-12-01'"""

JOIN_LOSS_REPORT = f"""WITH {_FILES}, {_EVENTS}
SELECT aircraft_id, flight_date, 'utilization_only' AS side, CAST(NULL AS BIGINT) AS n_readings
FROM util_days u WHERE NOT EXISTS (
  SELECT 1 FROM means m WHERE m.aircraft_id = u.aircraft_id AND m.flight_date = u.flight_date)
UNION ALL
SELECT aircraft_id, flight_date, 'sensor_only', n_readings FROM means m WHERE NOT EXISTS (
  SELECT 1 FROM util_days u WHERE m.aircraft_id = u.aircraft_id AND m.flight_date = u.flight_date)"""

CLASS_COUNTS = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}
SELECT count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE label = 0) AS negatives,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = 1) / count(*) END AS positive_share
FROM matrix"""

AIRCRAFT_LABEL_RATE = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}
SELECT aircraft_id, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE label = 1) / count(*) AS positive_share
FROM matrix GROUP BY aircraft_id"""

LABEL_RATE_BY_MONTH = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}
SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE label = 1) AS positives,
  count(*) FILTER (WHERE label = 1) / count(*) AS positive_share,
  count(DISTINCT aircraft_id) AS n_aircraft
FROM matrix GROUP BY 1"""

MATRIX_PREVIEW = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}
SELECT * FROM matrix ORDER BY aircraft_id, flight_date, flight_hours, flight_cycles,
  delayed_minutes, sensor_avg, label LIMIT 5"""

FEATURE_SUMMARY_BY_LABEL = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}, stacked AS (
  SELECT label, 'flight_hours' AS feature, CAST(flight_hours AS DOUBLE) AS v FROM matrix
  UNION ALL SELECT label, 'flight_cycles', flight_cycles FROM matrix
  UNION ALL SELECT label, 'delayed_minutes', delayed_minutes FROM matrix
  UNION ALL SELECT label, 'sensor_avg', sensor_avg FROM matrix
)
SELECT label, feature, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
  min(v) AS min, max(v) AS max
FROM stacked GROUP BY label, feature"""

FEATURE_LABEL_CORRELATION = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}, stacked AS (
  SELECT label, 'flight_hours' AS feature, CAST(flight_hours AS DOUBLE) AS v FROM matrix
  UNION ALL SELECT label, 'flight_cycles', flight_cycles FROM matrix
  UNION ALL SELECT label, 'delayed_minutes', delayed_minutes FROM matrix
  UNION ALL SELECT label, 'sensor_avg', sensor_avg FROM matrix
)
SELECT feature, count(*) AS n,
  CASE WHEN stddev_pop(v) > 0 AND stddev_pop(label) > 0 THEN corr(v, label) END AS correlation
FROM stacked GROUP BY feature"""

FLEET_DAILY_SUMMARY = f"""WITH {_FILES}, {_EVENTS}, cur AS ({UTILIZATION_MERGE})
SELECT c.timeid AS day, count(DISTINCT c.aircraftid) AS aircraft_flying,
  sum(c.flighthours) AS flight_hours, sum(c.flightcycles) AS flight_cycles,
  sum(c.delayedminutes) AS delayed_minutes,
  (SELECT count(DISTINCT maintenanceid) FROM qualifying q WHERE q.event_date = c.timeid)
    AS qualifying_events,
  (SELECT count(DISTINCT aircraft_id) FROM means m WHERE m.flight_date = c.timeid)
    AS aircraft_with_sensor
FROM cur c GROUP BY c.timeid"""

LABEL_INDEX = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}, counts AS (
  SELECT label, count(*) AS n FROM matrix GROUP BY label
)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS index
FROM counts"""

LABEL_CHANGES_ASOF = f"""WITH {_EVENTS}, known AS (
  SELECT * FROM qualifying WHERE reported_at <= TIMESTAMP '2024-12-01 00:00:00'
)
SELECT d.aircraft_id, d.flight_date, 0 AS label_asof, 1 AS label_final
FROM util_days d
WHERE d.flight_date <= DATE '2024-12-01'
  AND EXISTS (SELECT 1 FROM qualifying q WHERE q.aircraft_id = d.aircraft_id
              AND q.event_date BETWEEN d.flight_date AND d.flight_date + 6)
  AND NOT EXISTS (SELECT 1 FROM known q WHERE q.aircraft_id = d.aircraft_id
                  AND q.event_date BETWEEN d.flight_date AND d.flight_date + 6)"""

INPUT_QUALITY_REPORT = f"""WITH {_FILES}
SELECT 'sensor_files' AS table_name, 'rows' AS "check", count(*) AS n FROM sensor_files
UNION ALL SELECT 'sensor_files', 'distinct_names', count(*) FROM names
UNION ALL SELECT 'sensor_files', 'extra_copies', (SELECT count(*) FROM sensor_files) - count(*)
  FROM names
UNION ALL SELECT 'sensor_files', 'invalid_names', count(*) FROM checked WHERE NOT valid
UNION ALL SELECT 'sensor_files', 'malformed_lines', count(*) FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT 'sensor_files', 'readings', count(*) FROM readings
UNION ALL SELECT 'aircraftutilization', 'rows', count(*) FROM aircraftutilization
UNION ALL SELECT 'aircraftutilization', 'distinct_days', count(*) FROM
  (SELECT DISTINCT aircraftid, timeid FROM aircraftutilization)
UNION ALL SELECT 'aircraftutilization', 'null_flighthours', count(*) FROM aircraftutilization
  WHERE flighthours IS NULL
UNION ALL SELECT 'aircraftutilization', 'null_flightcycles', count(*) FROM aircraftutilization
  WHERE flightcycles IS NULL
UNION ALL SELECT 'aircraftutilization', 'null_delayedminutes', count(*) FROM aircraftutilization
  WHERE delayedminutes IS NULL
UNION ALL SELECT 'aircraftutilization', 'padded_ids', count(*) FROM aircraftutilization
  WHERE aircraftid <> trim(aircraftid)
UNION ALL SELECT 'maintenanceevents', 'rows', count(*) FROM maintenanceevents
UNION ALL SELECT 'maintenanceevents', 'distinct_ids', count(DISTINCT maintenanceid)
  FROM maintenanceevents
UNION ALL SELECT 'maintenanceevents', 'null_kind', count(*) FROM maintenanceevents
  WHERE kind IS NULL
UNION ALL SELECT 'maintenanceevents', 'null_subsystem', count(*) FROM maintenanceevents
  WHERE subsystem IS NULL
UNION ALL SELECT 'maintenanceevents', 'null_starttime', count(*) FROM maintenanceevents
  WHERE starttime IS NULL
UNION ALL SELECT 'maintenanceevents', 'odd_kind', count(*) FROM maintenanceevents
  WHERE kind IS NOT NULL
    AND kind NOT IN ('Delay', 'AircraftOnGround', 'Safety', 'Maintenance', 'Revision')
UNION ALL SELECT 'sensordata_archive', 'rows', count(*) FROM sensordata_archive"""

TRAINING_MATRIX_EXTENDED = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}, stats AS (
  SELECT aircraft_id, flight_date, count(*) AS n_readings, min(value) AS min_value,
    max(value) AS max_value, stddev_samp(value) AS stddev_value
  FROM readings GROUP BY aircraft_id, flight_date
)
SELECT x.*, s.n_readings, s.min_value, s.max_value, s.stddev_value,
  (SELECT sum(w.sensor_avg * w.n_readings) / sum(w.n_readings) FROM means w
   WHERE w.aircraft_id = x.aircraft_id
     AND w.flight_date BETWEEN x.flight_date - 6 AND x.flight_date) AS rolling_avg_7d,
  (SELECT CAST(min(x.flight_date - q.event_date) AS INTEGER) FROM qualifying q
   WHERE q.aircraft_id = x.aircraft_id AND q.event_date < x.flight_date) AS days_since_last,
  (SELECT count(DISTINCT q.maintenanceid) FROM qualifying q
   WHERE q.aircraft_id = x.aircraft_id
     AND q.event_date BETWEEN x.flight_date - 30 AND x.flight_date - 1) AS events_last_30
FROM matrix x LEFT JOIN stats s
  ON s.aircraft_id = x.aircraft_id AND s.flight_date = x.flight_date"""

SENSOR_STREAM_LATE_CUTOFF = r"""WITH on_time AS (
  SELECT * FROM sensor_files
  WHERE CAST(received_at AS DATE)
        - CAST(try_strptime('20' || substr(file_name, 5, 2) || substr(file_name, 3, 2)
                            || substr(file_name, 1, 2), '%Y%m%d') AS DATE) <= 2
), """ + _FILES_TEMPLATE.replace("{source}", "on_time") + """
SELECT aircraft_id, flight_date, sensor_avg, n_readings FROM means"""

LIBSVM_EXPORT = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}
SELECT CAST(CAST(label AS DOUBLE) AS VARCHAR) || ' 1:' || CAST(flight_hours AS VARCHAR)
  || ' 2:' || CAST(CAST(flight_cycles AS DOUBLE) AS VARCHAR)
  || ' 3:' || CAST(CAST(delayed_minutes AS DOUBLE) AS VARCHAR) AS line
FROM matrix"""

SCORING_LIBSVM_EXPORT = f"""WITH {_FILES}, {_EVENTS}
SELECT '99.0 1:' || CAST(k.flight_hours AS VARCHAR)
  || ' 2:' || CAST(CAST(k.flight_cycles AS DOUBLE) AS VARCHAR)
  || ' 3:' || CAST(CAST(k.delayed_minutes AS DOUBLE) AS VARCHAR) AS line
FROM kpis k JOIN means m ON m.aircraft_id = k.aircraft_id AND m.flight_date = k.flight_date
WHERE k.flight_date >= DATE '2024-12-01'"""

SENSOR_MEANS_AVRO_STORE = SENSOR_MEANS_STORE

SENSOR_MEANS_SOURCE = f"""WITH {_FILES}
SELECT aircraft_id, flight_date, sensor_avg FROM means"""

FEATURE_INDEX = f"""WITH {_FILES}, {_EVENTS}, {_MATRIX}, vals AS (
  SELECT DISTINCT 'flight_hours' AS feature, CAST(flight_hours AS DOUBLE) AS v FROM matrix
  UNION SELECT DISTINCT 'flight_cycles', CAST(flight_cycles AS DOUBLE) FROM matrix
  UNION SELECT DISTINCT 'delayed_minutes', CAST(delayed_minutes AS DOUBLE) FROM matrix
), nd AS (
  SELECT feature, count(*) AS n_distinct FROM vals GROUP BY feature
)
SELECT v.feature, true AS categorical, nd.n_distinct, v.v AS value,
  CAST(row_number() OVER (PARTITION BY v.feature ORDER BY (v.v <> 0), v.v) - 1 AS INTEGER)
    AS category
FROM vals v JOIN nd ON nd.feature = v.feature WHERE nd.n_distinct <= 5
UNION ALL
SELECT feature, false, n_distinct, CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER)
FROM nd WHERE n_distinct > 5"""

# Later deliveries of sensor files; of copies received at the same time the first one delivered counts.
DELIVERED = """delivered AS (
  SELECT *, 1 AS delivery FROM sensor_delivery_1 UNION ALL SELECT *, 2 FROM sensor_delivery_2
  UNION ALL SELECT *, 3 FROM sensor_delivery_3
), """ + _FILES_TEMPLATE.replace("{source}", "delivered")

SENSOR_STREAM_READINGS_BATCHES = f"""WITH {DELIVERED}
SELECT r.*, (SELECT CAST(min(d.delivery) AS INTEGER) FROM delivered d
             WHERE d.file_name = r.file_name AND d.received_at = v.received_at) AS delivery
FROM readings r JOIN valid_names v USING (file_name)"""

DELIVERED_MEANS = f"""WITH {DELIVERED}
SELECT aircraft_id, flight_date, sensor_avg, n_readings FROM means"""

EVENT_RISK_BY_SUBSYSTEM = """WITH log AS (SELECT max(CAST(starttime AS DATE)) AS last_day FROM maintenanceevents
), events AS (
  SELECT DISTINCT subsystem, aircraftregistration AS aircraftid, CAST(starttime AS DATE) AS day FROM maintenanceevents
  WHERE subsystem IS NOT NULL AND kind IN ('Delay', 'AircraftOnGround', 'Safety') AND starttime IS NOT NULL
), observed AS (
  SELECT s.subsystem, u.aircraftid, u.timeid, last_day
  FROM (SELECT DISTINCT aircraftid, timeid FROM aircraftutilization) u, (SELECT DISTINCT subsystem FROM events) s, log
  WHERE timeid <= last_day
), waits AS (
  SELECT o.subsystem, e.day IS NOT NULL AS ended, coalesce(e.day, last_day) - timeid AS wait
  FROM observed o ASOF LEFT JOIN events e ON e.subsystem = o.subsystem AND e.aircraftid = o.aircraftid AND e.day >= o.timeid
), counted AS (
  SELECT subsystem, wait AS days, count(*) AS n, count(*) FILTER (ended) AS events FROM waits GROUP BY ALL
), risks AS (
  SELECT subsystem, days, sum(n) OVER (PARTITION BY subsystem ORDER BY days DESC) AS at_risk, events FROM counted
)
SELECT subsystem, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, events,
  product(1 - events / at_risk) OVER (PARTITION BY subsystem ORDER BY days) AS survival
FROM risks WHERE events > 0"""

SENSOR_PROFILE_AROUND_EVENTS = f"""WITH {_EVENTS}, history AS ({SENSOR_MEANS_HISTORY}
), ratios AS (
  SELECT aircraft_id, flight_date, sensor_avg / avg(sensor_avg) OVER (PARTITION BY aircraft_id) AS ratio FROM history
  QUALIFY avg(sensor_avg) OVER (PARTITION BY aircraft_id) <> 0
)
SELECT CAST(r.flight_date - e.event_date AS INTEGER) AS day_offset, count(*) AS n_days, count(DISTINCT aircraft_id) AS n_aircraft,
  avg(ratio) AS mean_ratio, stddev_samp(ratio) AS stddev_ratio
FROM (SELECT DISTINCT aircraft_id, event_date FROM qualifying) e JOIN ratios r USING (aircraft_id)
WHERE r.flight_date - e.event_date BETWEEN -30 AND 7 GROUP BY ALL"""

BY_QUERY = {
    "sensor_stream_readings_batches": SENSOR_STREAM_READINGS_BATCHES,
    "event_risk_by_subsystem": EVENT_RISK_BY_SUBSYSTEM,
    "sensor_profile_around_events": SENSOR_PROFILE_AROUND_EVENTS,
    "sensor_file_name_check": SENSOR_FILE_NAME_CHECK,
    "sensor_file_readings": SENSOR_FILE_READINGS,
    "sensor_line_quarantine": SENSOR_LINE_QUARANTINE,
    "sensor_means_store": SENSOR_MEANS_STORE,
    "stored_means_read": STORED_MEANS_READ,
    "sensor_means_history": SENSOR_MEANS_HISTORY,
    "sensor_daily_stats": SENSOR_DAILY_STATS,
    "sensor_rolling_mean_7d": SENSOR_ROLLING_MEAN_7D,
    "sensor_daily_mean_by_reading_date": SENSOR_DAILY_MEAN_BY_READING_DATE,
    "file_date_mismatch": FILE_DATE_MISMATCH,
    "flight_sensor_summary": FLIGHT_SENSOR_SUMMARY,
    "route_sensor_stats": ROUTE_SENSOR_STATS,
    "late_sensor_files": LATE_SENSOR_FILES,
    "utilization_kpis": UTILIZATION_KPIS,
    "utilization_duplicates": UTILIZATION_DUPLICATES,
    "utilization_merge": UTILIZATION_MERGE,
    "utilization_monthly": UTILIZATION_MONTHLY,
    "maintenance_events_dedup": MAINTENANCE_EVENTS_DEDUP,
    "unscheduled_events": UNSCHEDULED_EVENTS,
    "unknown_aircraft_events": UNKNOWN_AIRCRAFT_EVENTS,
    "late_maintenance_reports": LATE_MAINTENANCE_REPORTS,
    "event_counts_by_subsystem_kind": EVENT_COUNTS_BY_SUBSYSTEM_KIND,
    "mean_days_between_events": MEAN_DAYS_BETWEEN_EVENTS,
    "horizon_labels": HORIZON_LABELS,
    "horizon_labels_multi": HORIZON_LABELS_MULTI,
    "labels_by_kind": LABELS_BY_KIND,
    "days_to_next_event": DAYS_TO_NEXT_EVENT,
    "label_changes_asof": LABEL_CHANGES_ASOF,
    "training_matrix_build": TRAINING_MATRIX_BUILD,
    "training_matrix_from_store": TRAINING_MATRIX_FROM_STORE,
    "scoring_matrix": SCORING_MATRIX,
    "join_loss_report": JOIN_LOSS_REPORT,
    "class_counts": CLASS_COUNTS,
    "aircraft_label_rate": AIRCRAFT_LABEL_RATE,
    "label_rate_by_month": LABEL_RATE_BY_MONTH,
    "matrix_preview": MATRIX_PREVIEW,
    "feature_summary_by_label": FEATURE_SUMMARY_BY_LABEL,
    "feature_label_correlation": FEATURE_LABEL_CORRELATION,
    "fleet_daily_summary": FLEET_DAILY_SUMMARY,
    "label_index": LABEL_INDEX,
    "input_quality_report": INPUT_QUALITY_REPORT,
    "training_matrix_extended": TRAINING_MATRIX_EXTENDED,
    "sensor_means_incremental": SENSOR_MEANS_STORE,
    "sensor_stream_readings": SENSOR_FILE_READINGS,
    "sensor_stream_daily_means": SENSOR_MEANS_STORE,
    "sensor_stream_late_cutoff": SENSOR_STREAM_LATE_CUTOFF,
    "maintenance_stream_labels": HORIZON_LABELS,
    "training_matrix_incremental": TRAINING_MATRIX_BUILD,
    "libsvm_export": LIBSVM_EXPORT,
    "scoring_libsvm_export": SCORING_LIBSVM_EXPORT,
    "sensor_means_avro_store": SENSOR_MEANS_AVRO_STORE,
    "sensor_means_source": SENSOR_MEANS_SOURCE,
    "feature_index": FEATURE_INDEX,
}
