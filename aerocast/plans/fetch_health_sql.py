"""Reference SQL (DuckDB) for the fetch-health jobs, used to test the Spark plans."""

REQUEST_STATUS_CTE = r"""
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM status_messages) WHERE rn = 1),
p AS (
  SELECT m.*, coalesce(json_valid(value) AND regexp_full_match(value, '\s*\{.*\}\s*'), false) AS parse_ok
  FROM m
),
j AS (
  SELECT msg_id, topic, ts, parse_ok, CAST(CASE WHEN parse_ok THEN value END AS JSON) AS body FROM p
),
d AS (
  SELECT msg_id, topic, ts, parse_ok, try_cast(body ->> '$.request_id' AS BIGINT) AS request_id,
         try_cast(body ->> '$.id_location' AS BIGINT) AS id_location, body ->> '$.status' AS status
  FROM j
),
starts AS (
  SELECT request_id, arg_min(id_location, (ts, msg_id)) AS id_location, min(ts) AS start_ts
  FROM d WHERE topic = 'starter' AND parse_ok AND status = 'START' AND request_id IS NOT NULL
  GROUP BY 1
),
acks AS (SELECT request_id, ts, msg_id, status FROM d WHERE topic = 'data_status' AND parse_ok AND request_id IS NOT NULL),
matched AS (
  SELECT s.request_id, s.id_location, s.start_ts,
         arg_min(a.status, (a.ts, a.msg_id)) AS status, min(a.ts) AS ack_ts, count(a.ts) AS n_acks
  FROM starts s LEFT JOIN acks a
    ON a.request_id = s.request_id AND a.ts >= s.start_ts AND a.ts <= s.start_ts + INTERVAL 10 MINUTE
  GROUP BY 1, 2, 3
),
status AS (
  SELECT request_id, id_location, start_ts,
         CASE WHEN n_acks > 0 THEN status ELSE 'timeout' END AS ack_status,
         CASE WHEN n_acks > 0 THEN (epoch_us(ack_ts) - epoch_us(start_ts)) / 1e6 END AS latency_s
  FROM matched
)
"""

REQUEST_STATUS = "WITH " + REQUEST_STATUS_CTE + "SELECT * FROM status"

ACK_LATENCY_DAILY = "WITH " + REQUEST_STATUS_CTE + """
SELECT CAST(start_ts AS DATE) AS start_date, count(*) AS dispatched,
       count(*) FILTER (WHERE ack_status = 'GREAT') AS great,
       count(*) FILTER (WHERE ack_status IS DISTINCT FROM 'GREAT' AND ack_status IS DISTINCT FROM 'timeout') AS failed,
       count(*) FILTER (WHERE ack_status = 'timeout') AS timeouts,
       avg(latency_s) FILTER (WHERE ack_status IS DISTINCT FROM 'timeout') AS mean_latency_s,
       max(latency_s) FILTER (WHERE ack_status IS DISTINCT FROM 'timeout') AS max_latency_s
FROM status GROUP BY 1
"""
