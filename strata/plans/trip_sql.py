"""Independent SQL (DuckDB dialect) for the trip jobs, over tables registered under their names.

Each statement restates what a job returns in plain SQL so tests can compare
the Spark result with an independent engine. ``CONFORMED_TRIPS`` and
``VALID_TRIPS`` are the shared building blocks: the two raw layouts brought to
the 19-column contract (doubles truncated toward zero when cast to integers),
and the rows passing every gold rule with the run time 2025-01-01.
"""

from __future__ import annotations

_YEARS = " OR ".join(f"file_name LIKE '%{y}%'" for y in range(2015, 2025))

CONFORMED_TRIPS = f"""
conformed AS (
  SELECT VendorID, CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
         passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, file_name
  FROM taxi_trips WHERE {_YEARS}
  UNION ALL
  SELECT VendorID, CAST(tpep_pickup_datetime AS TIMESTAMP), CAST(tpep_dropoff_datetime AS TIMESTAMP),
         TRY_CAST(trunc(passenger_count) AS BIGINT), trip_distance, TRY_CAST(trunc(RatecodeID) AS INTEGER),
         store_and_fwd_flag, TRY_CAST(PULocationID AS INTEGER), TRY_CAST(DOLocationID AS INTEGER),
         TRY_CAST(payment_type AS INTEGER), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee, file_name
  FROM legacy_trips WHERE {_YEARS}
)"""

VALID_TRIPS = CONFORMED_TRIPS + """,
valid AS (
  SELECT * FROM conformed
  WHERE coalesce(passenger_count <= 8, false) AND coalesce(trip_distance <= 125, false)
    AND coalesce(fare_amount <= 500, false) AND coalesce(total_amount <= 500, false)
    AND coalesce(tip_amount <= 500, false) AND coalesce(tolls_amount <= 500, false)
    AND coalesce(improvement_surcharge <= 500, false)
    AND coalesce(tpep_pickup_datetime >= TIMESTAMP '2011-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01', false)
    AND coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false)
)"""

US_DAYS = """
us_days AS (SELECT CAST(date AS DATE) AS day FROM holidays WHERE countryOrRegion = 'United States')"""

HOLIDAY_TRIP_SUMMARY_SQL = "WITH " + VALID_TRIPS + "," + US_DAYS + """
SELECT CASE WHEN h.day IS NULL THEN 'WorkingDay' ELSE 'Holiday' END AS IsHoliday,
       count(*) AS trips, CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare
FROM valid v LEFT JOIN us_days h ON CAST(v.tpep_pickup_datetime AS DATE) = h.day
GROUP BY 1"""

TRIP_FACT_SQL = "WITH " + VALID_TRIPS + "," + US_DAYS + """
SELECT VendorID, strftime(tpep_pickup_datetime, '%Y%m%d') AS shortpickupdate,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS onlypickupdate, tpep_pickup_datetime,
       strftime(tpep_dropoff_datetime, '%Y%m%d') AS shortdropoffdate,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d') AS onlydropoffdate, tpep_dropoff_datetime,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee,
       CASE WHEN h.day IS NULL THEN 'WorkingDay' ELSE 'Holiday' END AS IsHoliday
FROM valid v LEFT JOIN us_days h ON CAST(v.tpep_pickup_datetime AS DATE) = h.day"""

TRIP_FACT_BY_MONTH_SQL = TRIP_FACT_SQL.replace("IsHoliday\nFROM", """IsHoliday,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       CASE WHEN strftime(tpep_pickup_datetime, '%Y-%m') IN (
         SELECT strftime(tpep_pickup_datetime, '%Y-%m') FROM valid WHERE file_name LIKE '%2024%') THEN 2 ELSE 1 END AS run
FROM""")

HOLIDAY_DIM_SQL = """
SELECT *, strftime(date, '%Y%m%d') AS shortdate, strftime(date, '%Y-%m-%d') AS onlyDate
FROM holidays
WHERE countryOrRegion = 'United States' AND date BETWEEN TIMESTAMP '2011-01-01' AND TIMESTAMP '2025-01-01'"""

BRONZE_ROWS_SQL = "WITH " + CONFORMED_TRIPS + " SELECT * FROM conformed"

SILVER_ROW_COUNT_SQL = "WITH " + CONFORMED_TRIPS + " SELECT count(*) AS silver_rows FROM conformed"

SELECT_TRIP_FILES_SQL = """
SELECT file_name, count(*) AS rows FROM (
  SELECT file_name FROM taxi_trips UNION ALL SELECT file_name FROM legacy_trips)
WHERE file_name LIKE '%2016%' OR file_name LIKE '%2022%' OR file_name LIKE '%2022-0%'
GROUP BY file_name"""

BRONZE_FILE_INVENTORY_SQL = "WITH " + CONFORMED_TRIPS + """
SELECT file_name, count(*) AS rows, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS pickup_days
FROM conformed GROUP BY file_name"""

TRIP_QUALITY_REPORT_SQL = "WITH " + CONFORMED_TRIPS + """,
flags AS (
  SELECT file_name,
    NOT coalesce(passenger_count <= 8, false) AS bp,
    NOT coalesce(trip_distance <= 125, false) AS bd,
    NOT (coalesce(fare_amount <= 500, false) AND coalesce(total_amount <= 500, false)
         AND coalesce(tip_amount <= 500, false) AND coalesce(tolls_amount <= 500, false)
         AND coalesce(improvement_surcharge <= 500, false)) AS ba,
    NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2011-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01', false) AS bpu,
    NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) AS bo
  FROM conformed)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE bp) AS bad_passengers,
       count(*) FILTER (WHERE bd) AS bad_distance, count(*) FILTER (WHERE ba) AS bad_amounts,
       count(*) FILTER (WHERE bpu) AS bad_pickup, count(*) FILTER (WHERE bo) AS bad_order,
       count(*) FILTER (WHERE NOT (bp OR bd OR ba OR bpu OR bo)) AS valid
FROM flags GROUP BY file_name"""

QUARANTINE_SQL = "WITH " + CONFORMED_TRIPS + """
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT coalesce(passenger_count <= 8, false) THEN 'passengers'
    WHEN NOT coalesce(trip_distance <= 125, false) THEN 'distance'
    WHEN NOT (coalesce(fare_amount <= 500, false) AND coalesce(total_amount <= 500, false)
         AND coalesce(tip_amount <= 500, false) AND coalesce(tolls_amount <= 500, false)
         AND coalesce(improvement_surcharge <= 500, false)) THEN 'amounts'
    WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2011-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01', false) THEN 'pickup_window'
    WHEN NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) THEN 'pickup_order'
  END AS reason FROM conformed) WHERE reason IS NOT NULL"""

LATE_TRIP_ROWS_SQL = "WITH " + CONFORMED_TRIPS + """
SELECT * FROM (
  SELECT file_name, regexp_extract(file_name, '(\\d{4}-\\d{2})', 1) AS file_month,
         strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
         CAST((CAST(substr(regexp_extract(file_name, '(\\d{4}-\\d{2})', 1), 1, 4) AS INTEGER) * 12
               + CAST(substr(regexp_extract(file_name, '(\\d{4}-\\d{2})', 1), 6, 2) AS INTEGER))
              - (year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) AS INTEGER) AS months_late,
         tpep_pickup_datetime, PULocationID, fare_amount
  FROM conformed WHERE tpep_pickup_datetime IS NOT NULL) WHERE months_late >= 1"""

TRIPS_BY_ZONE_DAILY_SQL = "WITH " + VALID_TRIPS + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, z.Borough, z.Zone, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS fare,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total,
       avg(trip_distance) AS avg_distance
FROM valid v LEFT JOIN taxi_zones z ON v.PULocationID = z.LocationID
GROUP BY 1, 2, 3, 4"""

PAYMENT_MIX_MONTHLY_SQL = "WITH " + VALID_TRIPS + """,
m AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, payment_type, count(*) AS trips,
             CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS tips
      FROM valid GROUP BY 1, 2)
SELECT m.month, m.payment_type, p.Payment_type AS payment_label, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.month) AS share, m.tips
FROM m LEFT JOIN payment_codes p ON m.payment_type = p.Payment_code"""

AIRPORT_PICKUP_SHARE_SQL = "WITH " + VALID_TRIPS + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       count(*) FILTER (WHERE z.service_zone = 'Airports') AS airport_trips,
       count(*) FILTER (WHERE z.service_zone = 'Airports') / count(*) AS share
FROM valid v LEFT JOIN taxi_zones z ON v.PULocationID = z.LocationID GROUP BY 1"""

TOP_ZONE_PAIRS_MONTHLY_SQL = "WITH " + VALID_TRIPS + """,
p AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, PULocationID, DOLocationID, count(*) AS trips
      FROM valid GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trips DESC, PULocationID NULLS FIRST,
                                   DOLocationID NULLS FIRST) AS rank FROM p)
SELECT month, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips FROM r WHERE rank <= 10"""

HOURLY_PICKUP_PROFILE_SQL = "WITH " + VALID_TRIPS + """
SELECT z.Borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM valid v LEFT JOIN taxi_zones z ON v.PULocationID = z.LocationID GROUP BY 1, 2, 3"""

TIP_RATE_BY_BOROUGH_SQL = "WITH " + VALID_TRIPS + """
SELECT z.Borough, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, count(*) AS trips,
       avg(tip_amount / fare_amount) AS avg_tip_rate
FROM valid v LEFT JOIN taxi_zones z ON v.PULocationID = z.LocationID
WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1, 2"""

VENDOR_REVENUE_MONTHLY_SQL = "WITH " + VALID_TRIPS + """
SELECT VendorID, strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM valid GROUP BY 1, 2"""

TRIP_SPEED_OUTLIERS_SQL = "WITH " + VALID_TRIPS + """,
d AS (SELECT file_name, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
             (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS duration_min
      FROM valid)
SELECT *, trip_distance / (duration_min / 60.0) AS mph FROM d
WHERE (trip_distance / (duration_min / 60.0) > 80 AND duration_min >= 1) OR duration_min > 720"""

BOROUGH_FLOW_MATRIX_SQL = "WITH " + VALID_TRIPS + """
SELECT pz.Borough AS pu_borough, dz.Borough AS do_borough, count(*) AS trips,
       avg((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0) AS avg_duration_min,
       avg(fare_amount) AS avg_fare
FROM valid v LEFT JOIN taxi_zones pz ON v.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON v.DOLocationID = dz.LocationID GROUP BY 1, 2"""

HOLIDAY_UPLIFT_BY_ZONE_SQL = "WITH " + VALID_TRIPS + "," + US_DAYS + """,
d AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n FROM valid GROUP BY 1, 2),
t AS (SELECT d.*, d.day IN (SELECT day FROM us_days) AS hol FROM d)
SELECT PULocationID,
       CAST(coalesce(sum(n) FILTER (WHERE hol), 0) AS BIGINT) AS holiday_trips, count(*) FILTER (WHERE hol) AS holiday_days,
       CAST(coalesce(sum(n) FILTER (WHERE NOT hol), 0) AS BIGINT) AS workday_trips,
       count(*) FILTER (WHERE NOT hol) AS workday_days,
       CASE WHEN count(*) FILTER (WHERE hol) = 0 OR count(*) FILTER (WHERE NOT hol) = 0 THEN NULL
            ELSE (sum(n) FILTER (WHERE hol) / count(*) FILTER (WHERE hol))
                 / (sum(n) FILTER (WHERE NOT hol) / count(*) FILTER (WHERE NOT hol)) END AS uplift
FROM t GROUP BY 1"""

ENRICHED_TRIP_FACT_SQL = "WITH fact AS (" + TRIP_FACT_SQL + """)
SELECT f.*, p.Payment_type AS payment_label, r.RateCodeDesc AS rate_label, pz.Borough AS pu_borough,
       pz.Zone AS pu_zone, dz.Borough AS do_borough, dz.Zone AS do_zone
FROM fact f LEFT JOIN payment_codes p ON f.payment_type = p.Payment_code
LEFT JOIN rate_codes r ON f.RatecodeID = r.RateCodeID
LEFT JOIN taxi_zones pz ON f.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON f.DOLocationID = dz.LocationID"""

LOOKUP_DIM_COUNTS_SQL = """
SELECT 'dim_payment_code' AS table_name, count(*) AS row_count FROM payment_codes
UNION ALL SELECT 'dim_rate_code', count(*) FROM rate_codes
UNION ALL SELECT 'dim_taxi_zones', count(*) FROM taxi_zones"""

GOLD_COUNTS_SQL = "WITH " + VALID_TRIPS + "," + US_DAYS + """
SELECT 'dim_holidays' AS table_name, (SELECT count(*) FROM (""" + HOLIDAY_DIM_SQL + """)) AS row_count
UNION ALL SELECT 'fact_trips', (SELECT count(*) FROM valid v LEFT JOIN us_days h
                                ON CAST(v.tpep_pickup_datetime AS DATE) = h.day)
UNION ALL SELECT 'dim_payment_code', (SELECT count(*) FROM payment_codes)
UNION ALL SELECT 'dim_rate_code', (SELECT count(*) FROM rate_codes)
UNION ALL SELECT 'dim_taxi_zones', (SELECT count(*) FROM taxi_zones)"""

APPROX_ROUTES_EXACT_SQL = "WITH " + VALID_TRIPS + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       CAST(count(DISTINCT (PULocationID, DOLocationID)) AS DOUBLE) AS routes
FROM valid GROUP BY 1"""

HOLIDAY_TRIPS_BY_NAME_SQL = "WITH " + VALID_TRIPS + """,
daily AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS d, count(*) AS trips,
                 sum(CAST(fare_amount AS DECIMAL(18,2))) AS fare, sum(trip_distance) AS distance
          FROM valid GROUP BY 1),
dim AS (""" + HOLIDAY_DIM_SQL + """)
SELECT dim.onlyDate AS holiday_date, dim.holidayName, dim.isPaidTimeOff, coalesce(daily.trips, 0) AS trips,
       CAST(coalesce(daily.fare, 0) AS DECIMAL(28,2)) AS fare, daily.distance / daily.trips AS avg_distance
FROM dim LEFT JOIN daily ON dim.onlyDate = daily.d"""

GOLD_RUN_HISTORY_SQL = "SELECT 2 AS run, TIMESTAMP '2025-01-01' AS as_of, *, true AS is_current FROM (" + GOLD_COUNTS_SQL + """)
UNION ALL SELECT 1, TIMESTAMP '2024-01-01', *, false FROM (""" + GOLD_COUNTS_SQL.replace("2025-01-01", "2024-01-01") + ")"
