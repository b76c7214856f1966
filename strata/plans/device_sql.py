"""Independent SQL (DuckDB dialect) for the sensor jobs."""

from __future__ import annotations

DECODED_SENSORS = """
raw AS (SELECT event_hub, partition_id, sequence_number, enqueued_time,
               CASE WHEN json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT' THEN decode(body) END AS j
        FROM device_messages WHERE event_hub = 'sensor-readings'),
decoded AS (SELECT event_hub, partition_id, sequence_number,
                   json_extract_string(j, '$."id"') AS id,
                   TRY_CAST(json_extract_string(j, '$."timestamp"') AS TIMESTAMP) AS "timestamp",
                   TRY_CAST(json_extract(j, '$."uv"') AS DOUBLE) AS uv,
                   TRY_CAST(json_extract(j, '$."temperature"') AS INTEGER) AS temperature,
                   TRY_CAST(json_extract(j, '$."humidity"') AS INTEGER) AS humidity
            FROM raw)"""

INGESTED_SENSORS_SQL = "WITH " + DECODED_SENSORS + ' SELECT id, "timestamp", uv, temperature, humidity FROM decoded'

CLEAN_READINGS = DECODED_SENSORS + """,
clean AS (SELECT DISTINCT ON (event_hub, partition_id, sequence_number) * FROM decoded
          WHERE id IS NOT NULL AND "timestamp" IS NOT NULL)"""

SENSOR_WINDOW_STATS_SQL = "WITH " + CLEAN_READINGS + """
SELECT id, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, count(*) AS readings,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(humidity) AS avg_humidity, max(uv) AS max_uv
FROM clean GROUP BY 1, 2"""

SENSOR_SLIDING_SQL = "WITH " + CLEAN_READINGS + """
SELECT id, time_bucket(INTERVAL 5 MINUTE, "timestamp") - INTERVAL (k * 5) MINUTE AS window_start,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM clean, (SELECT unnest([0, 1, 2]) AS k) GROUP BY 1, 2"""

SENSOR_OUTLIERS_SQL = "WITH " + CLEAN_READINGS + """,
r AS (SELECT * FROM clean WHERE temperature IS NOT NULL),
s AS (SELECT id, avg(temperature) AS m, stddev_pop(temperature) AS sd FROM r GROUP BY id)
SELECT r.id, r."timestamp", r.temperature, s.m AS mean_temperature, (r.temperature - s.m) / s.sd AS z
FROM r JOIN s USING (id) WHERE s.sd > 0 AND abs(r.temperature - s.m) > 3 * s.sd"""

DEVICE_MESSAGE_DEDUP_SQL = "SELECT DISTINCT partition_id, sequence_number, enqueued_time, event_hub, body FROM device_messages"
