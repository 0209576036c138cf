"""Reference SQL (DuckDB) for the final results of the streaming jobs.

A stream's final result equals a batch statement over the whole table; these
state it independently of the DataFrame code.
"""

from aerocast.plans.fetch_health_sql import REQUEST_STATUS
from aerocast.plans.forecasting_sql import AQI_FORECAST_JOB
from aerocast.plans.ingest_sql import REQUEST_LOG_CLEAN

STREAM_REQUEST_INTAKE = f"""
SELECT request_id, id_location, request_ts, arrival_ts FROM ({REQUEST_LOG_CLEAN}) WHERE reason IS NULL
"""

STREAM_REQUEST_STATUS = REQUEST_STATUS

_ACKED = r"""
SELECT DISTINCT try_cast(value ->> '$.request_id' AS BIGINT) AS request_id
FROM (SELECT value FROM status_messages
      WHERE topic = 'data_status' AND json_valid(value) AND regexp_full_match(value, '\s*\{.*\}\s*'))
WHERE (value ->> '$.status') = 'GREAT'
"""

STREAM_FORECAST = f"""
SELECT f.* FROM ({AQI_FORECAST_JOB}) f WHERE f.request_id IN ({_ACKED})
"""

STREAM_REQUEST_VOLUME = f"""
SELECT id_location, date_trunc('hour', request_ts) AS window_start, count(*) AS requests
FROM ({REQUEST_LOG_CLEAN})
WHERE reason IS NULL AND request_ts IS NOT NULL
  AND epoch_us(arrival_ts) <= epoch_us(date_trunc('hour', request_ts)) + CAST(25 AS BIGINT) * 3600 * 1000000
GROUP BY 1, 2
"""

_STARTS = r"""
SELECT request_id, arg_min(id_location, ts) AS id_location, arg_min(request_time, ts) AS request_time
FROM (SELECT ts, try_cast(value ->> '$.request_id' AS BIGINT) AS request_id,
             try_cast(value ->> '$.id_location' AS BIGINT) AS id_location, value ->> '$.request_time' AS request_time
      FROM (SELECT ts, value FROM status_messages
            WHERE topic = 'starter' AND json_valid(value) AND regexp_full_match(value, '\s*\{.*\}\s*'))
      WHERE (value ->> '$.status') = 'START')
WHERE request_id IS NOT NULL
GROUP BY 1
"""

STREAM_INGEST = rf"""
WITH s AS ({_STARTS}),
dim AS (
  SELECT id_location, trim(localita) AS localita,
         CASE WHEN regexp_full_match(replace(trim(lat), ',', '.'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN try_cast(replace(trim(lat), ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(replace(trim(lon), ',', '.'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN try_cast(replace(trim(lon), ',', '.') AS DOUBLE) END AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY id_location ORDER BY line_no DESC) AS rn FROM locations)
  WHERE rn = 1
)
SELECT s.request_id, s.id_location, s.request_time, d.localita, d.lat, d.lon,
       CASE WHEN d.id_location IS NULL THEN 'unknown_location'
            WHEN s.request_id IN (SELECT request_id FROM traffic_docs)
             AND s.request_id IN (SELECT request_id FROM air_docs)
             AND s.request_id IN (SELECT request_id FROM weather_docs) THEN 'GREAT'
            ELSE 'missing_feed' END AS status
FROM s LEFT JOIN dim d USING (id_location)
"""

STREAM_CACHE_GATE = rf"""
WITH RECURSIVE
acc AS (SELECT * FROM ({REQUEST_LOG_CLEAN}) WHERE reason IS NULL AND request_ts IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY id_location ORDER BY arrival_ts, request_id) AS rn FROM acc),
walk(id_location, rn, request_id, ts, anchor_ts, anchor_id, is_hit, served_by) AS (
  SELECT id_location, rn, request_id, request_ts, request_ts, request_id, false, request_id FROM s WHERE rn = 1
  UNION ALL
  SELECT n.id_location, n.rn, n.request_id, n.request_ts,
         CASE WHEN abs(epoch_us(n.request_ts) - epoch_us(w.anchor_ts)) < 1800000000 THEN w.anchor_ts
              WHEN n.request_ts >= w.anchor_ts THEN n.request_ts ELSE w.anchor_ts END,
         CASE WHEN abs(epoch_us(n.request_ts) - epoch_us(w.anchor_ts)) < 1800000000 THEN w.anchor_id
              WHEN n.request_ts >= w.anchor_ts THEN n.request_id ELSE w.anchor_id END,
         abs(epoch_us(n.request_ts) - epoch_us(w.anchor_ts)) < 1800000000,
         CASE WHEN abs(epoch_us(n.request_ts) - epoch_us(w.anchor_ts)) < 1800000000 THEN w.anchor_id
              ELSE n.request_id END
  FROM walk w JOIN s n ON n.id_location = w.id_location AND n.rn = w.rn + 1
)
SELECT request_id, id_location, is_hit, served_by FROM walk
"""
