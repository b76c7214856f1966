"""Independent SQL (DuckDB dialect) for the flight jobs.

``DECODED_FLIGHTS`` restates the message decoding: keys are matched exactly,
numbers that do not fit their type and invalid JSON give NULL, time texts are
read as UTC wall-clock.
"""

from __future__ import annotations


def _num(name: str, sql_type: str) -> str:
    return f"TRY_CAST(json_extract(j, '$.\"{name}\"') AS {sql_type}) AS {name}"


def _text(name: str) -> str:
    return f"json_extract_string(j, '$.\"{name}\"') AS {name}"


def _time(name: str) -> str:
    return f"TRY_CAST(json_extract_string(j, '$.\"{name}\"') AS TIMESTAMP) AS {name}"


DECODED_FLIGHTS = """
raw AS (SELECT partition_id, sequence_number, enqueued_time,
               CASE WHEN json_valid(decode(body)) AND json_type(decode(body)) = 'OBJECT'
                    THEN decode(body) END AS j
        FROM flight_messages),
decoded AS (SELECT """ + ", ".join([
    _text("icao24"), _num("firstSeen", "INTEGER"), _time("firstSeen_time"), _text("estDepartureAirport"),
    _num("lastSeen", "INTEGER"), _time("lastseen_time"), _text("estArrivalAirport"),
    _num("durationOfFlightInMinutes", "DOUBLE"), _text("callsign"),
    _num("estDepartureAirportHorizDistance", "INTEGER"), _num("estDepartureAirportVertDistance", "INTEGER"),
    _num("estArrivalAirportHorizDistance", "INTEGER"), _num("estArrivalAirportVertDistance", "INTEGER"),
    _num("departureAirportCandidatesCount", "INTEGER"), _num("arrivalAirportCandidatesCount", "INTEGER"),
]) + """, partition_id, sequence_number, enqueued_time FROM raw)"""

FLIGHT_COLUMNS_SQL = ("icao24, firstSeen, firstSeen_time, estDepartureAirport, lastSeen, lastseen_time, "
                      "estArrivalAirport, durationOfFlightInMinutes, callsign, estDepartureAirportHorizDistance, "
                      "estDepartureAirportVertDistance, estArrivalAirportHorizDistance, "
                      "estArrivalAirportVertDistance, departureAirportCandidatesCount, arrivalAirportCandidatesCount")

INGESTED_FLIGHTS_SQL = "WITH " + DECODED_FLIGHTS + " SELECT " + FLIGHT_COLUMNS_SQL + " FROM decoded"

FLIGHTS_FROM_TIME_SQL = ("WITH " + DECODED_FLIGHTS + " SELECT " + FLIGHT_COLUMNS_SQL
                         + " FROM decoded WHERE enqueued_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00'")

CURRENT_FLIGHTS = DECODED_FLIGHTS + """,
current AS (SELECT * FROM decoded WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY icao24, firstSeen
                                       ORDER BY enqueued_time DESC, partition_id DESC, sequence_number DESC) = 1)"""

PARTITION_INVENTORY_SQL = ("WITH " + DECODED_FLIGHTS
                           + " SELECT estDepartureAirport, count(*) AS flights FROM decoded GROUP BY 1")

DEPARTURES_HOURLY_SQL = "WITH " + CURRENT_FLIGHTS + """
SELECT estDepartureAirport, date_trunc('hour', make_timestamp(CAST(firstSeen AS BIGINT) * 1000000)) AS hour_start,
       count(*) AS flights, count(DISTINCT icao24) AS aircraft, avg(durationOfFlightInMinutes) AS avg_duration_min
FROM current GROUP BY 1, 2"""

ROUTES_DAILY_SQL = "WITH " + CURRENT_FLIGHTS + """
SELECT CAST(make_timestamp(CAST(firstSeen AS BIGINT) * 1000000) AS DATE) AS day, estDepartureAirport,
       estArrivalAirport, count(*) AS flights, avg(durationOfFlightInMinutes) AS avg_duration_min,
       max(durationOfFlightInMinutes) AS max_duration_min
FROM current GROUP BY 1, 2, 3"""

BUSIEST_AIRCRAFT_SQL = "WITH " + CURRENT_FLIGHTS + """,
per AS (SELECT strftime(make_timestamp(CAST(firstSeen AS BIGINT) * 1000000), '%Y-%m') AS month, icao24,
               count(*) AS flights FROM current GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, icao24, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY flights DESC, icao24) AS rank FROM per)
WHERE rank <= 10"""

DELIVERY_LAG_SQL = "WITH " + DECODED_FLIGHTS + """,
u AS (SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY partition_id, sequence_number) = 1),
l AS (SELECT CAST(enqueued_time AS DATE) AS day,
             CAST(floor(epoch(enqueued_time)) AS BIGINT) - CAST(lastSeen AS BIGINT) AS lag_s
      FROM u WHERE lastSeen IS NOT NULL)
SELECT day, count(*) AS messages, count(*) FILTER (WHERE lag_s > 3600) AS late_messages, max(lag_s) AS max_lag_s,
       avg(lag_s) AS avg_lag_s FROM l GROUP BY 1"""

INVALID_MESSAGES_SQL = "WITH " + DECODED_FLIGHTS + """,
b AS (SELECT d.*, decode(m.body) AS body_text, m.body FROM decoded d JOIN
      (SELECT partition_id, sequence_number, enqueued_time, body,
              row_number() OVER () AS rn FROM flight_messages) m USING (partition_id, sequence_number, enqueued_time))
SELECT DISTINCT partition_id, sequence_number, enqueued_time, body_text, problem FROM (
  SELECT *, CASE WHEN NOT json_valid(body_text) THEN 'invalid_json'
                 WHEN icao24 IS NULL OR firstSeen IS NULL OR firstSeen_time IS NULL OR lastSeen IS NULL
                      OR lastseen_time IS NULL THEN 'missing_required' END AS problem FROM b)
WHERE problem IS NOT NULL"""

MESSAGE_DEDUP_SQL = "SELECT DISTINCT partition_id, sequence_number, enqueued_time, body FROM flight_messages"

APPROX_AIRCRAFT_EXACT_SQL = "WITH " + CURRENT_FLIGHTS + """
SELECT CAST(make_timestamp(CAST(firstSeen AS BIGINT) * 1000000) AS DATE) AS day, count(*) AS flights,
       CAST(count(DISTINCT icao24) AS DOUBLE) AS aircraft FROM current GROUP BY 1"""

FLIGHT_RECORD_UPSERT_SQL = "WITH " + DECODED_FLIGHTS + """,
keyed AS (SELECT * FROM decoded WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL),
l1 AS (SELECT * FROM keyed WHERE enqueued_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY icao24, firstSeen
                                  ORDER BY enqueued_time DESC, partition_id DESC, sequence_number DESC) = 1),
l2 AS (SELECT * FROM keyed WHERE enqueued_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
       QUALIFY row_number() OVER (PARTITION BY icao24, firstSeen
                                  ORDER BY enqueued_time DESC, partition_id DESC, sequence_number DESC) = 1),
merged AS (SELECT * FROM l2 UNION ALL
           SELECT * FROM l1 WHERE (icao24, firstSeen) NOT IN (SELECT (icao24, firstSeen) FROM l2))
SELECT """ + FLIGHT_COLUMNS_SQL + """, enqueued_time FROM merged"""

DEPARTURE_COUNTS_SQL = "WITH " + CURRENT_FLIGHTS + """
SELECT estDepartureAirport, count(*) AS n FROM current WHERE estDepartureAirport IS NOT NULL GROUP BY 1"""

TURNAROUNDS_SQL = "WITH " + CURRENT_FLIGHTS + """
SELECT icao24, firstSeen, previous_lastSeen, (firstSeen - previous_lastSeen) / 60.0 AS ground_min, arrived_at,
       estDepartureAirport AS departed_from, arrived_at <> estDepartureAirport AS flight_missing
FROM (SELECT *, lag(lastSeen) OVER w AS previous_lastSeen, lag(estArrivalAirport) OVER w AS arrived_at,
             row_number() OVER w AS nth FROM current WINDOW w AS (PARTITION BY icao24 ORDER BY firstSeen))
WHERE nth > 1"""

RECORD_HISTORY_SQL = "WITH " + DECODED_FLIGHTS + """,
single AS (SELECT * FROM decoded WHERE icao24 IS NOT NULL AND firstSeen IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY icao24, firstSeen, enqueued_time
                                      ORDER BY partition_id DESC, sequence_number DESC) = 1),
marked AS (SELECT *, row(""" + FLIGHT_COLUMNS_SQL + """) AS record FROM single),
opening AS (SELECT * FROM marked WINDOW w AS (PARTITION BY icao24, firstSeen ORDER BY enqueued_time)
            QUALIFY row_number() OVER w = 1 OR record IS DISTINCT FROM lag(record) OVER w)
SELECT """ + FLIGHT_COLUMNS_SQL + """, enqueued_time AS valid_from,
       lead(enqueued_time) OVER (PARTITION BY icao24, firstSeen ORDER BY enqueued_time) AS valid_to FROM opening"""
