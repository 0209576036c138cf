"""Reference SQL (DuckDB) for what the storage jobs store and report."""

from aerocast.plans.forecasting_sql import FORECAST_BASE

_STAMP = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast({c} AS TIMESTAMP) END"""

RAW_ZONE_WRITE = f"""
SELECT feed, CAST({_STAMP.format(c='request_time')} AS DATE) AS request_date, count(*) AS documents,
       count(DISTINCT request_id) AS requests
FROM (SELECT 'traffic' AS feed, request_id, request_time FROM traffic_docs
      UNION ALL SELECT 'air', request_id, request_time FROM air_docs
      UNION ALL SELECT 'weather', request_id, request_time FROM weather_docs)
GROUP BY 1, 2
"""

_PREPARED = FORECAST_BASE.rstrip() + """,
prepared AS (
  SELECT r.request_id, r.id_location
  FROM routed r JOIN t1 USING (request_id) JOIN a1 USING (request_id) JOIN w1 USING (request_id)
  WHERE r.route_reason IS NULL
)
"""

FEED_PREPARE = _PREPARED + """
SELECT p.request_id, p.id_location, CAST(coalesce(k.n_kept, 0) AS INTEGER) AS weather_hours, 97 AS traffic_hours,
       CAST(coalesce(len(a1.data), 0) AS INTEGER) AS air_readings
FROM prepared p LEFT JOIN kstat k USING (request_id) JOIN a1 USING (request_id)
"""

PREPARED_ZONE_SCAN = _PREPARED + """
SELECT k.request_id, CAST(k.pos AS INTEGER) AS pos, k.hour_ts, k.precip, k.prob_prec, k.wind
FROM kept k JOIN prepared USING (request_id)
"""

TRAFFIC_HISTORY_APPEND = f"""
SELECT sample_id, any_value(id_location) AS id_location, any_value({_STAMP.format(c='request_time')}) AS sample_ts,
       date_trunc('hour', any_value({_STAMP.format(c='request_time')})) AS sample_hour,
       any_value(traffic_level) AS traffic_level, any_value(request_data.currentSpeed) AS current_speed,
       any_value(request_data.freeFlowSpeed) AS free_flow_speed
FROM traffic_history GROUP BY sample_id
"""
