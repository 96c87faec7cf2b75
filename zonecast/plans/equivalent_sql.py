"""The deterministic jobs restated in SQL (DuckDB dialect), used to test them.

Each statement reads the input tables registered as views under their own names
(``trip_records``, ``pickup_arrivals``) and states what a job returns, independently
of the Spark code.  Statements share building blocks through common table
expressions assembled below; ``QUERIES`` maps job names to complete statements.
"""

from __future__ import annotations

# Conformed raw trips: the 18 declared columns, cast by name.
RAW_TRIPS_CTE = """
raw AS (
  SELECT CAST(VendorID AS INTEGER) AS VendorID,
         CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(RatecodeID AS DOUBLE) AS RatecodeID,
         CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
         CAST(PULocationID AS INTEGER) AS PULocationID,
         CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(payment_type AS INTEGER) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge
  FROM trip_records
)"""

# Exact nearest-rank 0.995 quantile of non-NULL raw distances (NaN sorts last).
DISTANCE_CAP_CTE = """
cap AS (
  SELECT trip_distance AS distance_cap, n FROM (
    SELECT trip_distance,
           row_number() OVER (ORDER BY trip_distance) AS r,
           count(*) OVER () AS n
    FROM raw WHERE trip_distance IS NOT NULL
  ) WHERE r = CAST(ceil(0.995 * n) AS BIGINT)
)"""

# The cleaning chain over distinct raw rows.
CLEAN_TRIPS_CTE = """
clean AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         coalesce(passenger_count, 1.0) AS passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge,
         (CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT)
          - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) / 60.0 AS trip_duration_min,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date
  FROM (SELECT DISTINCT * FROM raw) d, cap
  WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= cap.distance_cap
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND year(tpep_pickup_datetime) BETWEEN 2009 AND 2030
    AND (CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT)
         - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) / 60.0 BETWEEN 1 AND 180
)"""

# Hourly panel, calendar, history features and the warm-up drop.
FEATURES_CTE = """
panel AS (
  SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
         count(*) AS pickup_count, avg(trip_distance) AS avg_distance,
         avg(fare_amount) AS avg_fare, avg(trip_duration_min) AS avg_duration
  FROM clean GROUP BY 1, 2
),
calendar AS (
  SELECT *, CAST(hour(pickup_hour) AS INTEGER) AS hour,
         CAST(dayofweek(pickup_hour) + 1 AS INTEGER) AS dow,
         CAST(CASE WHEN dayofweek(pickup_hour) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CAST(month(pickup_hour) AS INTEGER) AS month,
         CAST(day(pickup_hour) AS INTEGER) AS day
  FROM panel
),
lagged AS (
  SELECT *,
         lag(pickup_count, 1) OVER w AS lag_1h,
         lag(pickup_count, 24) OVER w AS lag_24h,
         lag(pickup_count, 168) OVER w AS lag_168h
  FROM calendar WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_hour)
),
rolled AS (
  SELECT *, avg(pickup_count) OVER (PARTITION BY PULocationID ORDER BY pickup_hour
                                    ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24h
  FROM lagged
),
features AS (
  SELECT * FROM rolled
  WHERE lag_1h IS NOT NULL AND lag_24h IS NOT NULL AND lag_168h IS NOT NULL AND roll_mean_24h IS NOT NULL
)"""

# Exact row-quantile cut points of feature-row hours and the labelled split.
SPLIT_CTE = """
ranked_hours AS (
  SELECT pickup_hour, row_number() OVER (ORDER BY pickup_hour) AS r, count(*) OVER () AS n FROM features
),
cuts AS (
  SELECT max(CASE WHEN r = CAST(ceil(0.70 * n) AS BIGINT) THEN pickup_hour END) AS cut_1,
         max(CASE WHEN r = CAST(ceil(0.85 * n) AS BIGINT) THEN pickup_hour END) AS cut_2,
         max(n) AS n
  FROM ranked_hours
),
labelled AS (
  SELECT f.*, CASE WHEN f.pickup_hour < c.cut_1 THEN 'train'
                   WHEN f.pickup_hour < c.cut_2 THEN 'validation' ELSE 'test' END AS split
  FROM features f, cuts c
)"""

HISTORY_METRICS_CTE = """
history AS (
  SELECT split, CAST(pickup_count AS DOUBLE) AS actual, predictor, CAST(prediction AS DOUBLE) AS prediction
  FROM (SELECT split, pickup_count,
               CAST(lag_1h AS DOUBLE) AS lag_1h, CAST(lag_24h AS DOUBLE) AS lag_24h,
               CAST(lag_168h AS DOUBLE) AS lag_168h, roll_mean_24h
        FROM labelled)
  UNPIVOT (prediction FOR predictor IN (lag_1h, lag_24h, lag_168h, roll_mean_24h))
),
scored AS (
  SELECT predictor, split, count(*) AS n_scored,
         sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
         avg(abs(prediction - actual)) AS mae,
         CASE WHEN var_pop(actual) > 0
              THEN 1 - avg((prediction - actual) * (prediction - actual)) / var_pop(actual) END AS r2
  FROM history
  WHERE actual IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(actual) AND NOT isnan(prediction)
  GROUP BY 1, 2
),
metrics AS (
  SELECT p.predictor, s.split, m.rmse, m.mae, m.r2, coalesce(m.n_scored, 0) AS n_scored
  FROM (VALUES ('lag_1h'), ('lag_24h'), ('lag_168h'), ('roll_mean_24h')) p(predictor)
  CROSS JOIN (VALUES ('train'), ('validation'), ('test')) s(split)
  LEFT JOIN scored m ON m.predictor = p.predictor AND m.split = s.split
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_TRIPS = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE, CLEAN_TRIPS_CTE)
_FEATURES = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE, CLEAN_TRIPS_CTE, FEATURES_CTE)
_SPLIT = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE, CLEAN_TRIPS_CTE, FEATURES_CTE, SPLIT_CTE)
_METRICS = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE, CLEAN_TRIPS_CTE, FEATURES_CTE, SPLIT_CTE, HISTORY_METRICS_CTE)

CONFORMED_TRIPS_SQL = _with(RAW_TRIPS_CTE) + " SELECT * FROM raw"

QUALITY_AUDIT_SQL = _with(RAW_TRIPS_CTE) + """
, c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger,
         count(*) FILTER (WHERE trip_distance IS NULL) AS null_distance,
         count(*) FILTER (WHERE fare_amount IS NULL) AS null_fare,
         count(*) FILTER (WHERE fare_amount <= 0) AS nonpositive_fare,
         count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance,
         count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS bad_timestamps
  FROM raw
)
SELECT "check", CAST(cnt AS BIGINT) AS count, round(cnt * 100.0 / total, 3) AS pct
FROM c UNPIVOT (cnt FOR "check" IN (null_passenger, null_distance, null_fare, nonpositive_fare,
                                    nonpositive_distance, bad_timestamps))"""

DISTINCT_TRIPS_SQL = _with(RAW_TRIPS_CTE) + " SELECT DISTINCT * FROM raw"

DISTANCE_CAP_SQL = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE) + " SELECT distance_cap, n FROM cap"

CLEAN_TRIPS_SQL = _TRIPS + " SELECT * FROM clean"

CLEAN_TRIPS_MARCH_SQL = _TRIPS + (
    " SELECT * FROM clean WHERE pickup_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
)

CLEANING_FUNNEL_SQL = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE) + """
, d AS (SELECT DISTINCT * FROM raw),
s AS (
  SELECT (SELECT count(*) FROM raw) AS s1, count(*) AS s2,
    count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0) AS s3,
    count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= distance_cap) AS s4,
    count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= distance_cap
                     AND tpep_dropoff_datetime > tpep_pickup_datetime) AS s5,
    count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= distance_cap
                     AND tpep_dropoff_datetime > tpep_pickup_datetime
                     AND year(tpep_pickup_datetime) BETWEEN 2009 AND 2030) AS s6,
    count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance <= distance_cap
                     AND tpep_dropoff_datetime > tpep_pickup_datetime
                     AND year(tpep_pickup_datetime) BETWEEN 2009 AND 2030
                     AND (CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT)
                          - CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT)) / 60.0 BETWEEN 1 AND 180) AS s7
  FROM d, cap
),
steps AS (
  SELECT * FROM (VALUES (1, 'raw'), (2, 'dedup'), (3, 'positive_fare_distance'), (4, 'distance_cap'),
                        (5, 'dropoff_after_pickup'), (6, 'year_2009_2030'), (7, 'duration_1_180')) t(step_no, step)
),
lefts AS (
  SELECT step_no, step,
         CASE step_no WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3 WHEN 4 THEN s4
                      WHEN 5 THEN s5 WHEN 6 THEN s6 ELSE s7 END AS rows_left
  FROM steps, s
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS BIGINT) AS rows_removed
FROM lefts"""

STAGE_ROW_COUNTS_SQL = _FEATURES + """
, counts AS (
  SELECT 'raw' AS stage, (SELECT count(*) FROM raw) AS rows
  UNION ALL SELECT 'distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM raw))
  UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)
  UNION ALL SELECT 'panel', (SELECT count(*) FROM panel)
  UNION ALL SELECT 'features', (SELECT count(*) FROM features)
)
SELECT stage, CAST(rows AS BIGINT) AS rows,
       round(rows * 100.0 / (SELECT count(*) FROM raw), 2) AS pct_of_raw
FROM counts"""

HOURLY_PANEL_SQL = _FEATURES + " SELECT * FROM panel"
CALENDAR_FEATURES_SQL = _FEATURES + " SELECT * FROM calendar"
LAG_FEATURES_SQL = _FEATURES + " SELECT * FROM lagged"
ROLLING_MEAN_SQL = _FEATURES + " SELECT * FROM rolled"
FEATURE_TABLE_SQL = _FEATURES + " SELECT * FROM features"

WARMUP_COVERAGE_SQL = _FEATURES + """
SELECT PULocationID, count(*) AS panel_hours, CAST(greatest(count(*) - 168, 0) AS BIGINT) AS feature_hours,
       min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
       CAST(sum(pickup_count) AS BIGINT) AS total_pickups
FROM panel GROUP BY PULocationID"""

TIME_BOUNDS_SQL = _FEATURES + (
    " SELECT min(pickup_hour) AS lo, max(pickup_hour) AS hi, count(*) AS rows FROM features"
)

SPLIT_CUT_POINTS_SQL = _SPLIT + " SELECT cut_1, cut_2, n FROM cuts"

SPLIT_LABELS_SQL = _SPLIT + " SELECT * FROM labelled"

SPLIT_BY_TIME_SPAN_SQL = _FEATURES + """
, b AS (SELECT epoch_us(min(pickup_hour)) AS lo, epoch_us(max(pickup_hour)) AS hi FROM features)
SELECT PULocationID, pickup_hour,
       CASE WHEN (epoch_us(pickup_hour) - lo) * 10 < 7 * (hi - lo) THEN 'train'
            WHEN (epoch_us(pickup_hour) - lo) * 100 < 85 * (hi - lo) THEN 'validation'
            ELSE 'test' END AS split
FROM features, b"""

SPLIT_ROW_COUNTS_SQL = _SPLIT + """
SELECT s.split, CAST(count(l.split) AS BIGINT) AS rows, min(l.pickup_hour) AS first_hour,
       max(l.pickup_hour) AS last_hour, CAST(count(DISTINCT l.PULocationID) AS BIGINT) AS zones
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split"""

TRAILING_DAY_SQL = _FEATURES + """
SELECT * FROM features WHERE pickup_hour >= (SELECT max(pickup_hour) FROM features) - INTERVAL 24 HOUR"""

PERSISTENCE_FORECAST_SQL = _SPLIT + """
SELECT PULocationID, pickup_hour, split, pickup_count, CAST(lag_1h AS DOUBLE) AS prediction FROM labelled"""

HISTORY_METRICS_SQL = _METRICS + " SELECT predictor, split, rmse, mae, r2, n_scored FROM metrics"

HISTORY_WINNER_SQL = _METRICS + """
, board AS (
  SELECT CASE WHEN predictor = 'lag_1h' THEN 'persistence_lag1h' ELSE predictor END AS model, rmse
  FROM metrics WHERE split = 'validation' AND rmse IS NOT NULL
),
w AS (SELECT model, rmse FROM board ORDER BY rmse, model LIMIT 1),
b AS (SELECT model, rmse FROM board WHERE model <> 'persistence_lag1h' ORDER BY rmse, model LIMIT 1)
SELECT w.model AS overall_winner, w.rmse AS winner_rmse, b.model AS best_ml_model, b.rmse AS best_ml_rmse
FROM w, b"""

HISTORY_LIFT_SQL = _METRICS + """
, board AS (
  SELECT predictor, rmse FROM metrics
  WHERE split = 'validation' AND rmse IS NOT NULL AND predictor <> 'lag_1h'
),
best AS (SELECT predictor FROM board ORDER BY rmse, predictor LIMIT 1),
t AS (SELECT predictor, rmse FROM metrics WHERE split = 'test')
SELECT best.predictor AS best_ml_model, bt.rmse AS baseline_rmse, mt.rmse AS best_rmse,
       mt.rmse < bt.rmse AS ml_beats_persistence,
       CASE WHEN bt.rmse <> 0 THEN (bt.rmse - mt.rmse) / bt.rmse * 100.0 END AS lift_pct
FROM best
JOIN t mt ON mt.predictor = best.predictor
JOIN t bt ON bt.predictor = 'lag_1h'"""

DEMAND_BY_HOUR_SQL = _FEATURES + """
SELECT hour, avg(pickup_count) AS avg_pickups, count(*) AS rows FROM features GROUP BY hour"""

DEMAND_BY_DOW_SQL = _FEATURES + """
SELECT dow, ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][dow] AS day_name,
       avg(pickup_count) AS avg_pickups, count(*) AS rows
FROM features GROUP BY dow"""

ZONE_TOTALS_SQL = _FEATURES + """
SELECT PULocationID, CAST(sum(pickup_count) AS BIGINT) AS total_pickups, count(*) AS hours
FROM features GROUP BY PULocationID"""

TOP_ZONES_SQL = _FEATURES + """
, totals AS (SELECT PULocationID, CAST(sum(pickup_count) AS BIGINT) AS total_pickups FROM features GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_pickups DESC, PULocationID ASC NULLS LAST) AS INTEGER) AS rank,
       PULocationID, total_pickups
FROM totals ORDER BY rank LIMIT 15"""

EARLIEST_TRIPS_SQL = _TRIPS + """
SELECT tpep_pickup_datetime, PULocationID, fare_amount, trip_distance FROM clean
ORDER BY tpep_pickup_datetime, PULocationID NULLS FIRST, fare_amount, trip_distance LIMIT 30000"""

ZONE_INDEX_SQL = _SPLIT + """
, labels AS (
  SELECT PULocationID, row_number() OVER (ORDER BY count(*) DESC, CAST(PULocationID AS VARCHAR)) - 1 AS idx
  FROM labelled WHERE split = 'train' AND PULocationID IS NOT NULL GROUP BY PULocationID
)
SELECT l.PULocationID, l.pickup_hour,
       CAST(coalesce(z.idx, (SELECT count(*) FROM labels)) AS DOUBLE) AS zone_idx
FROM labelled l LEFT JOIN labels z ON z.PULocationID = l.PULocationID"""

# The stream's rules over the landing history: one micro-batch per landing file.
ARRIVALS_CTE = """
arr AS (
  SELECT arrival_id, landing_file, CAST(tpep_pickup_datetime AS TIMESTAMP) AS ts, PULocationID, fare_amount,
         date_trunc('hour', CAST(tpep_pickup_datetime AS TIMESTAMP)) AS ws
  FROM pickup_arrivals
),
per_file AS (SELECT landing_file, max(ts) AS mx FROM arr GROUP BY 1),
marks AS (
  SELECT landing_file,
         max(mx) OVER (ORDER BY landing_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 HOUR AS wm
  FROM per_file
),
judged AS (
  SELECT a.*, m.wm, coalesce(a.ws + INTERVAL 1 HOUR <= m.wm, false) AS late
  FROM arr a JOIN marks m USING (landing_file)
),
final_wm AS (SELECT max(ts) - INTERVAL 2 HOUR AS w FROM arr)"""

STREAM_LATE_ROWS_SQL = _with(ARRIVALS_CTE) + """
SELECT arrival_id, landing_file, ts AS tpep_pickup_datetime, PULocationID, wm AS watermark
FROM judged WHERE late"""

STREAM_OUTPUT_SQL = _with(ARRIVALS_CTE) + """
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, PULocationID,
       count(*) AS pickup_count, avg(fare_amount) AS avg_fare
FROM judged, final_wm WHERE NOT late
GROUP BY ws, PULocationID, final_wm.w
HAVING ws + INTERVAL 1 HOUR <= final_wm.w"""

STREAM_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start, PULocationID NULLS FIRST) AS INTEGER) AS ordinal, *
FROM (""" + STREAM_OUTPUT_SQL + """) o
ORDER BY window_start, PULocationID NULLS FIRST LIMIT 20"""

STREAM_CLOSED_BATCH_SQL = _with(ARRIVALS_CTE) + """
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, PULocationID,
       count(*) AS pickup_count, avg(fare_amount) AS avg_fare
FROM arr, final_wm
GROUP BY ws, PULocationID, final_wm.w
HAVING ws + INTERVAL 1 HOUR <= final_wm.w"""

STREAM_OPEN_WINDOWS_SQL = _with(ARRIVALS_CTE) + """
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, PULocationID, count(*) AS pickup_count
FROM judged, final_wm WHERE NOT late
GROUP BY ws, PULocationID, final_wm.w
HAVING ws + INTERVAL 1 HOUR > final_wm.w"""

LANDED_TRIPS_SQL = """
SELECT VendorID, CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file
FROM trip_records"""

# What each landed file adds to a table without repeats: a trip belongs to the first file that has it.
INCREMENTAL_LOAD_SQL = """
WITH trips AS (
  SELECT COLUMNS(* EXCLUDE (airport_fee, source_file)), min(source_file) AS source_file
  FROM trip_records GROUP BY ALL
), files AS (
  SELECT source_file, count(*) AS input_rows FROM trip_records GROUP BY source_file
), new AS (
  SELECT source_file, count(*) AS n,
         count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) + max(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) AS dates
  FROM trips GROUP BY source_file
)
SELECT source_file, input_rows, coalesce(n, 0) AS new_trips, input_rows - coalesce(n, 0) AS repeated_rows,
       coalesce(dates, 0) AS dates_changed, CAST(sum(coalesce(n, 0)) OVER (ORDER BY source_file) AS BIGINT) AS stored_trips
FROM files LEFT JOIN new USING (source_file)
"""

# Discarded trips with every rule that each fails; a comparison with NULL isn't passed.
REJECTED_TRIPS_SQL = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE) + """
, first AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
         PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, min(source_file) AS first_file
  FROM trip_records GROUP BY ALL
), judged AS (
  SELECT * EXCLUDE (first_file, distance_cap, n), list_filter([
           CASE WHEN (fare_amount > 0 AND trip_distance > 0) IS NOT TRUE THEN 'positive_fare_distance' END,
           CASE WHEN (trip_distance <= distance_cap) IS NOT TRUE THEN 'distance_cap' END,
           CASE WHEN (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE THEN 'dropoff_after_pickup' END,
           CASE WHEN (year(tpep_pickup_datetime) BETWEEN 2009 AND 2030) IS NOT TRUE THEN 'year_2009_2030' END,
           CASE WHEN ((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60.0 BETWEEN 1 AND 180) IS NOT TRUE
                THEN 'duration_1_180' END], lambda rule: rule IS NOT NULL) AS failed_rules, first_file
  FROM first, cap
)
SELECT * FROM judged WHERE len(failed_rules) > 0"""

TAXI_BALANCE_SQL = _TRIPS + """
, started AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n FROM clean GROUP BY ALL
), ended AS (
  SELECT DOLocationID AS zone, date_trunc('hour', tpep_dropoff_datetime) AS hour_start, count(*) AS n FROM clean GROUP BY ALL
), hours AS (
  SELECT coalesce(s.zone, e.zone) AS LocationID, coalesce(s.hour_start, e.hour_start) AS hour_start,
         coalesce(s.n, 0) AS pickups, coalesce(e.n, 0) AS dropoffs
  FROM started s FULL JOIN ended e ON coalesce(s.zone, -1) = coalesce(e.zone, -1) AND s.hour_start = e.hour_start
)
SELECT *, dropoffs - pickups AS net,
       CAST(sum(dropoffs - pickups) OVER (PARTITION BY LocationID, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT) AS net_today
FROM hours"""

STREAM_AND_BATCH_SQL = _with(RAW_TRIPS_CTE, DISTANCE_CAP_CTE, CLEAN_TRIPS_CTE, FEATURES_CTE, ARRIVALS_CTE) + """
, streamed AS (SELECT PULocationID, ws AS pickup_hour, count(*) AS n FROM judged WHERE NOT late GROUP BY ALL),
both_sides AS (
  SELECT PULocationID, pickup_hour, n AS stream_pickups, 0 AS batch_pickups FROM streamed
  UNION ALL SELECT PULocationID, pickup_hour, 0, pickup_count FROM panel
)
SELECT PULocationID, pickup_hour, CAST(sum(stream_pickups) AS BIGINT) AS stream_pickups, CAST(sum(batch_pickups) AS BIGINT) AS batch_pickups,
       CAST(sum(stream_pickups) - sum(batch_pickups) AS BIGINT) AS difference
FROM both_sides, final_wm WHERE pickup_hour + INTERVAL 1 HOUR <= w GROUP BY PULocationID, pickup_hour"""

# The two naive forecasts over every clock hour of 2025.
CLOCK_HOUR_BASELINES_SQL = _TRIPS + """
, seen AS (
  SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n
  FROM clean WHERE year(tpep_pickup_datetime) = 2025 GROUP BY ALL
), hours AS (
  SELECT zone, unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS h FROM (SELECT DISTINCT zone FROM seen)
), counts AS (
  SELECT hours.zone, hours.h, coalesce(n, 0) AS y
  FROM hours LEFT JOIN seen ON coalesce(hours.zone, -1) = coalesce(seen.zone, -1) AND hours.h = seen.h
), lagged AS (
  SELECT *, lag(y, 1) OVER w AS persistence_lag1h, lag(y, 168) OVER w AS same_hour_last_week
  FROM counts WINDOW w AS (PARTITION BY zone ORDER BY h)
), kept AS (SELECT * FROM lagged WHERE same_hour_last_week IS NOT NULL),
cuts AS (SELECT quantile_disc(h, 0.70) AS cut_1, quantile_disc(h, 0.85) AS cut_2 FROM kept),
long AS (
  SELECT CASE WHEN h < cut_2 THEN 'validation' ELSE 'test' END AS split, y, model, p
  FROM (FROM kept, cuts SELECT * WHERE h >= cut_1) UNPIVOT (p FOR model IN (persistence_lag1h, same_hour_last_week))
)
SELECT model, split, count(*) AS n_scored, sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y)) AS mae, 1 - avg((p - y) ** 2) / var_pop(y) AS r2
FROM long GROUP BY model, split"""

QUERIES: dict[str, str] = {
    "rejected_trips": REJECTED_TRIPS_SQL,
    "zone_taxi_balance": TAXI_BALANCE_SQL,
    "stream_batch_reconciliation": STREAM_AND_BATCH_SQL,
    "incremental_trip_load": INCREMENTAL_LOAD_SQL,
    "landing_scan": LANDED_TRIPS_SQL,
    "conform_schema": CONFORMED_TRIPS_SQL,
    "quality_audit": QUALITY_AUDIT_SQL,
    "dedup_trips": DISTINCT_TRIPS_SQL,
    "distance_cap_exact": DISTANCE_CAP_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "trip_landing_to_clean_table": CLEAN_TRIPS_SQL,
    "clean_trips_date_range": CLEAN_TRIPS_MARCH_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "hourly_zone_panel": HOURLY_PANEL_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_mean_24h": ROLLING_MEAN_SQL,
    "demand_feature_table": FEATURE_TABLE_SQL,
    "warmup_zone_coverage": WARMUP_COVERAGE_SQL,
    "time_bounds": TIME_BOUNDS_SQL,
    "split_cut_points": SPLIT_CUT_POINTS_SQL,
    "split_by_row_quantile": SPLIT_LABELS_SQL,
    "split_by_time_span": SPLIT_BY_TIME_SPAN_SQL,
    "split_row_counts": SPLIT_ROW_COUNTS_SQL,
    "trailing_day_slice": TRAILING_DAY_SQL,
    "persistence_forecast": PERSISTENCE_FORECAST_SQL,
    "regression_metrics": HISTORY_METRICS_SQL,
    "select_winner": HISTORY_WINNER_SQL,
    "baseline_lift": HISTORY_LIFT_SQL,
    "demand_by_hour_of_day": DEMAND_BY_HOUR_SQL,
    "demand_by_day_of_week": DEMAND_BY_DOW_SQL,
    "zone_total_pickups": ZONE_TOTALS_SQL,
    "top_zones_by_pickups": TOP_ZONES_SQL,
    "earliest_trips_for_stream": EARLIEST_TRIPS_SQL,
    "zone_index": ZONE_INDEX_SQL,
    "stream_late_rows": STREAM_LATE_ROWS_SQL,
    "stream_hourly_zone_counts": STREAM_OUTPUT_SQL,
    "stream_restart_from_checkpoint": STREAM_OUTPUT_SQL,
    "ordered_stream_preview": STREAM_PREVIEW_SQL,
    "stream_closed_windows_batch": STREAM_CLOSED_BATCH_SQL,
    "stream_open_windows": STREAM_OPEN_WINDOWS_SQL,
    "stream_expected_output": STREAM_OUTPUT_SQL,
}
