"""Reference SQL (DuckDB) for the serving jobs, used to test the Spark plans.

The reuse rule is restated as a recursive walk over each location's requests
in time order, carrying the latest miss.
"""

from aerocast.plans.forecasting_sql import FORECAST_BASE

_STAMP = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast({c} AS TIMESTAMP) END"""

_STARTS = f"""(SELECT request_id, any_value(id_location) AS id_location, any_value(request_time) AS request_time,
          any_value({_STAMP.format(c='request_time')}) AS request_ts
   FROM requests WHERE status = 'START' GROUP BY request_id)"""

_REPLAY = f"""
WITH RECURSIVE
s AS (SELECT *, row_number() OVER (PARTITION BY id_location ORDER BY request_ts, request_id) AS rn
      FROM {_STARTS} WHERE request_ts IS NOT NULL),
walk(id_location, rn, request_id, request_ts, anchor_ts, anchor_id, is_hit) AS (
  SELECT id_location, rn, request_id, request_ts, request_ts, request_id, false FROM s WHERE rn = 1
  UNION ALL
  SELECT n.id_location, n.rn, n.request_id, n.request_ts,
         CASE WHEN epoch_us(n.request_ts) - epoch_us(w.anchor_ts) < 1800000000 THEN w.anchor_ts ELSE n.request_ts END,
         CASE WHEN epoch_us(n.request_ts) - epoch_us(w.anchor_ts) < 1800000000 THEN w.anchor_id ELSE n.request_id END,
         epoch_us(n.request_ts) - epoch_us(w.anchor_ts) < 1800000000
  FROM walk w JOIN s n ON n.id_location = w.id_location AND n.rn = w.rn + 1
),
replay AS (
  SELECT request_id, id_location, request_ts, is_hit, anchor_id AS served_by,
         (epoch_us(request_ts) - epoch_us(anchor_ts)) / 1e6 AS age_s
  FROM walk
  UNION ALL
  SELECT request_id, id_location, request_ts, false, request_id, 0.0 FROM {_STARTS} WHERE request_ts IS NULL
)
"""

CACHE_REPLAY = _REPLAY + "SELECT * FROM replay"

CACHE_HIT_RATE_DAILY = _REPLAY + """
SELECT id_location, CAST(request_ts AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE is_hit) AS hits, count(*) FILTER (WHERE NOT is_hit) AS misses,
       (count(*) FILTER (WHERE is_hit)) / count(*) AS hit_rate
FROM replay GROUP BY 1, 2
"""

_LATEST = f"""(SELECT * FROM (
     SELECT pred_id, id_location, predictions, exp_traffic, {_STAMP.format(c='request_time')} AS request_ts,
            row_number() OVER (PARTITION BY id_location
                               ORDER BY {_STAMP.format(c='request_time')} DESC NULLS LAST, pred_id DESC) AS rn
     FROM prediction_store) WHERE rn = 1)"""

LATEST_PREDICTION = f"SELECT id_location, pred_id, request_ts FROM {_LATEST}"

_FRESH = f"""(SELECT r.request_id, r.id_location, r.request_time, l.pred_id,
          abs(epoch_us(r.request_ts) - epoch_us(l.request_ts)) / 1e6 AS age_s,
          coalesce(abs(epoch_us(r.request_ts) - epoch_us(l.request_ts)) / 1e6 < 1800, false) AS is_fresh,
          l.predictions, l.exp_traffic
   FROM {_STARTS} r LEFT JOIN {_LATEST} l USING (id_location))"""

FRESH_PREDICTION_LOOKUP = f"SELECT request_id, id_location, pred_id, age_s, is_fresh FROM {_FRESH}"

CACHE_ROUTE = f"""
SELECT request_id, id_location, request_time, pred_id, 'GREAT' AS status, predictions, exp_traffic
FROM {_FRESH} WHERE is_fresh
"""

_FRESH_CTE = _FRESH.replace("\n", " ")

RESPONSE_UNION = FORECAST_BASE.rstrip() + f""",
fresh AS {_FRESH_CTE},
computed AS (
  SELECT a.request_id, a.id_location, a.request_time,
         (SELECT list(s.aqi ORDER BY s.step) FROM series s WHERE s.request_id = a.request_id) AS predictions,
         (SELECT list(e.traffic ORDER BY e.k) FROM (
            SELECT 0 AS k, traffic FROM tseries t WHERE t.request_id = a.request_id AND t.pos = 0
            UNION ALL SELECT pos + 1, traffic FROM tseries t WHERE t.request_id = a.request_id) e) AS exp_traffic
  FROM acc a
)
SELECT request_id, id_location, request_time, 'GREAT' AS status, 'cache' AS source, predictions, exp_traffic
FROM fresh WHERE is_fresh
UNION ALL
SELECT c.request_id, c.id_location, c.request_time, 'GREAT', 'computed', c.predictions, c.exp_traffic
FROM computed c JOIN fresh f USING (request_id) WHERE NOT f.is_fresh
"""

LATEST_PREDICTION_MERGE = FORECAST_BASE.rstrip() + f""",
cand AS (
  SELECT id_location, request_ts, 'store' AS source, pred_id AS ref_id, predictions FROM {_LATEST.replace(chr(10), ' ')}
  UNION ALL
  SELECT a.id_location, a.request_ts, 'computed', a.request_id,
         (SELECT list(s.aqi ORDER BY s.step) FROM series s WHERE s.request_id = a.request_id)
  FROM acc a
)
SELECT id_location, request_ts, source, ref_id, predictions FROM (
  SELECT *, row_number() OVER (PARTITION BY id_location
                               ORDER BY request_ts DESC NULLS LAST, CASE WHEN source = 'computed' THEN 0 ELSE 1 END,
                                        ref_id DESC) AS rn
  FROM cand) WHERE rn = 1
"""
