"""Reference SQL (DuckDB) for the recovery of unfinished requests, used to test the Spark plan."""

from aerocast.plans.ingest_sql import MESSAGE_DECODE

REQUEST_RECOVERY = f"""
WITH ok AS (SELECT topic, request_id FROM ({MESSAGE_DECODE}) WHERE accepted),
r AS (
  SELECT DISTINCT request_id, id_location, request_time FROM requests
  WHERE status = 'START' AND id_location IN (SELECT id_location FROM locations)
),
s AS (
  SELECT r.*,
         request_id NOT IN (SELECT request_id FROM traffic_docs) AS traffic_missing,
         request_id NOT IN (SELECT request_id FROM air_docs) AS air_missing,
         request_id NOT IN (SELECT request_id FROM weather_docs) AS weather_missing,
         EXISTS (SELECT 1 FROM ok WHERE topic = 'starter' AND ok.request_id = r.request_id) AS dispatched,
         EXISTS (SELECT 1 FROM ok WHERE topic = 'data_status' AND ok.request_id = r.request_id) AS acknowledged
  FROM r
)
SELECT request_id, id_location, request_time,
       CASE WHEN NOT dispatched THEN 'dispatch'
            WHEN traffic_missing OR air_missing OR weather_missing THEN 'fetch'
            ELSE 'acknowledge' END AS resume_at,
       traffic_missing, air_missing, weather_missing
FROM s WHERE NOT dispatched OR traffic_missing OR air_missing OR weather_missing OR NOT acknowledged
"""
