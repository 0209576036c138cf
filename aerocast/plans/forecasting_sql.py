"""Reference SQL (DuckDB) for the forecast jobs, used to test the Spark plans.

Each constant is a complete query over the landed tables registered as views
under their own names.  ``FORECAST_BASE`` is the shared ``WITH`` prefix: it
restates the request routing, first-document choice, bulletin horizon,
reject reasons and the recursive AQI series in plain SQL, independently of
the DataFrame code.
"""

_BASE_TEMPLATE = r"""
WITH RECURSIVE
req AS (
  SELECT request_id, any_value(id_location) AS id_location, any_value(status) AS status,
         any_value(request_time) AS request_time
  FROM requests GROUP BY request_id
),
parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(request_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_cast(request_time AS TIMESTAMP) END AS request_ts
  FROM req r
),
routed AS (
  SELECT p.*, date_trunc('hour', request_ts) AS h0,
         CASE WHEN status IS DISTINCT FROM 'START' THEN 'bad_status'
              WHEN id_location NOT IN (SELECT id_location FROM locations) THEN 'unknown_location' END AS route_reason
  FROM parsed p
),
t1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY landed_at, doc_id) AS rn
                      FROM traffic_docs) WHERE rn = 1),
a1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY landed_at, doc_id) AS rn
                      FROM air_docs) WHERE rn = 1),
w1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY landed_at, doc_id) AS rn
                      FROM weather_docs) WHERE rn = 1),
wd AS (
  SELECT request_id, unnest(localita.previsione_giorno) AS day,
         generate_subscripts(localita.previsione_giorno, 1) - 1 AS day_pos
  FROM w1
),
wh AS (
  SELECT request_id, day_pos, day.data AS data, unnest(day.previsione_oraria) AS hr,
         generate_subscripts(day.previsione_oraria, 1) - 1 AS hour_pos
  FROM wd
),
whx AS (
  SELECT request_id, day_pos, hour_pos, hr.ora AS ora,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') AND try_cast(data AS DATE) IS NOT NULL
                   AND hr.ora BETWEEN 0 AND 23
              THEN CAST(try_cast(data AS DATE) AS TIMESTAMP) + hr.ora * INTERVAL 1 HOUR END AS hour_ts,
         hr.precipitazioni AS precip, hr.probabilita_prec AS prob_prec,
         CASE WHEN regexp_full_match(hr.vento.intensita, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN try_cast(trim(hr.vento.intensita) AS DOUBLE) END AS wind,
         hr.vento IS NOT NULL AS vento_present
  FROM wh
),
wbad AS (
  SELECT request_id,
         bool_or(NOT (coalesce(ora BETWEEN 0 AND 23, false) AND vento_present AND wind IS NOT NULL)) AS any_bad
  FROM whx GROUP BY request_id
),
kept AS (
  SELECT x.request_id, x.hour_ts, x.precip, x.prob_prec, x.wind,
         row_number() OVER (PARTITION BY x.request_id ORDER BY x.day_pos, x.hour_pos) - 1 AS pos
  FROM whx x JOIN routed r USING (request_id)
  WHERE x.hour_ts BETWEEN r.h0 AND r.h0 + INTERVAL 96 HOUR
),
kstat AS (
  SELECT request_id, count(*) AS n_kept,
         bool_or(pos < 97 AND (precip IS NULL OR prob_prec IS NULL)) AS used_bad
  FROM kept GROUP BY request_id
),
checked AS (
  SELECT r.request_id, r.id_location, r.request_time, r.request_ts, r.h0,
         a1.data[1].aqi AS seed,
         (t1.request_data.freeFlowSpeed - t1.request_data.currentSpeed) / t1.request_data.freeFlowSpeed AS live,
         CASE
           WHEN r.route_reason IS NOT NULL THEN r.route_reason
           WHEN t1.doc_id IS NULL OR a1.doc_id IS NULL OR w1.doc_id IS NULL THEN 'missing_feed'
           WHEN coalesce(len(a1.data), 0) = 0 OR a1.data[1].aqi IS NULL THEN 'missing_seed'
           WHEN t1.request_data.freeFlowSpeed = 0 THEN 'zero_free_flow'
           WHEN t1.request_data.currentSpeed IS NULL OR t1.request_data.freeFlowSpeed IS NULL
                OR coalesce(wbad.any_bad, false) OR coalesce(kstat.used_bad, false) THEN 'bad_feature'
           WHEN coalesce(kstat.n_kept, 0) < 97 THEN 'short_horizon'
         END AS reason
  FROM routed r
  LEFT JOIN t1 USING (request_id) LEFT JOIN a1 USING (request_id) LEFT JOIN w1 USING (request_id)
  LEFT JOIN wbad USING (request_id) LEFT JOIN kstat USING (request_id)
),
acc AS (SELECT * FROM checked WHERE reason IS NULL),
profile AS (SELECT day_type, CAST(hour AS INTEGER) AS hour, any_value(level) AS level
            FROM traffic_profile GROUP BY day_type, hour),
tseries AS (
  SELECT a.request_id, s.pos,
         CASE WHEN s.pos = 0 THEN a.live ELSE p.level END AS traffic
  FROM acc a CROSS JOIN generate_series(0, 96) AS s(pos)
  LEFT JOIN profile p
    ON p.hour = hour(a.h0 + s.pos * INTERVAL 1 HOUR)
   AND p.day_type = CASE WHEN dayname(a.h0 + s.pos * INTERVAL 1 HOUR) IN (@HOLIDAYS@)
                         THEN 'festivo' ELSE 'feriale' END
),
feat AS (
  SELECT k.request_id, k.pos, t.traffic, k.precip, k.prob_prec, k.wind
  FROM kept k JOIN tseries t USING (request_id, pos)
  WHERE k.pos < 97
),
series(request_id, step, aqi) AS (
  SELECT request_id, 0, CAST(seed AS DOUBLE) FROM acc
  UNION ALL
  SELECT s.request_id, s.step + 1,
         greatest(CAST(1 AS DOUBLE),
                  s.aqi + f.traffic * CAST(15.0 AS DOUBLE)
                        + (f.precip * f.prob_prec) * CAST(-0.05 AS DOUBLE)
                        + f.wind * CAST(-0.1 AS DOUBLE))
  FROM series s JOIN feat f ON f.request_id = s.request_id AND f.pos = s.step
  WHERE s.step < 97
),
wacc AS (
  SELECT r.request_id, r.id_location, r.h0
  FROM routed r JOIN w1 USING (request_id)
  LEFT JOIN wbad USING (request_id) LEFT JOIN kstat USING (request_id)
  WHERE r.route_reason IS NULL AND NOT coalesce(wbad.any_bad, false) AND NOT coalesce(kstat.used_bad, false)
    AND coalesce(kstat.n_kept, 0) >= 97
),
wfeat AS (SELECT k.* FROM kept k WHERE k.pos < 97 AND k.request_id IN (SELECT request_id FROM wacc)),
wseries(request_id, step, aqi) AS (
  SELECT request_id, 0, CAST(50 AS DOUBLE) FROM wacc
  UNION ALL
  SELECT s.request_id, s.step + 1,
         greatest(CAST(1 AS DOUBLE),
                  s.aqi + (f.prob_prec * f.precip) * CAST(-0.1 AS DOUBLE) + f.wind * CAST(-0.5 AS DOUBLE))
  FROM wseries s JOIN wfeat f ON f.request_id = s.request_id AND f.pos = s.step
  WHERE s.step < 97
),
aseries(request_id, step, aqi) AS (
  SELECT request_id, 0, CAST(seed AS DOUBLE) FROM acc
  UNION ALL
  SELECT s.request_id, s.step + 1,
         s.aqi + f.traffic * CAST(1.0 AS DOUBLE) + (f.precip + f.prob_prec) * CAST(-0.1 AS DOUBLE)
               + f.wind * CAST(-0.5 AS DOUBLE)
  FROM aseries s JOIN feat f ON f.request_id = s.request_id AND f.pos = s.step
  WHERE s.step < 96
)
"""

FORECAST_BASE = _BASE_TEMPLATE.replace("@HOLIDAYS@", "'Thursday', 'Sunday'")
SUNDAY_BASE = _BASE_TEMPLATE.replace("@HOLIDAYS@", "'Sunday'")

AQI_FORECAST = FORECAST_BASE + r"""
SELECT s.request_id, CAST(s.step AS INTEGER) AS step,
       a.h0 + s.step * INTERVAL 1 HOUR AS valid_hour, s.aqi
FROM series s JOIN acc a USING (request_id)
"""

FORECAST_REJECTS = FORECAST_BASE + r"""
SELECT request_id, id_location, reason FROM checked WHERE reason IS NOT NULL
"""

EXPECTED_TRAFFIC = FORECAST_BASE + r"""
SELECT request_id, CAST(step AS INTEGER) AS step, traffic AS exp_traffic
FROM (
  SELECT request_id, 0 AS step, traffic FROM tseries WHERE pos = 0
  UNION ALL
  SELECT request_id, pos + 1 AS step, traffic FROM tseries
)
"""

BAND_EXPR = """CASE WHEN {v} IS NULL THEN NULL WHEN {v} > 200 THEN 5 WHEN {v} > 150 THEN 4
     WHEN {v} > 100 THEN 3 WHEN {v} > 70 THEN 2 WHEN {v} > 50 THEN 1 ELSE 0 END"""

BAND_HOURS_BY_LOCATION = FORECAST_BASE + r"""
SELECT a.id_location, CAST(""" + BAND_EXPR.format(v="s.aqi") + r""" AS INTEGER) AS band,
       count(*) AS hours, count(DISTINCT s.request_id) AS forecasts
FROM series s JOIN acc a USING (request_id)
GROUP BY 1, 2
"""

PEAK_AQI_PER_REQUEST = FORECAST_BASE + r"""
SELECT request_id, id_location, peak_aqi, CAST(peak_step AS INTEGER) AS peak_step,
       h0 + peak_step * INTERVAL 1 HOUR AS peak_hour,
       CAST(""" + BAND_EXPR.format(v="peak_aqi") + r""" AS INTEGER) AS peak_band
FROM (
  SELECT s.request_id, a.id_location, a.h0, max(s.aqi) AS peak_aqi,
         arg_min(s.step, struct_pack(neg := -s.aqi, st := s.step)) AS peak_step
  FROM series s JOIN acc a USING (request_id)
  GROUP BY 1, 2, 3
)
"""

FLOOR_HIT_REQUESTS = FORECAST_BASE + r"""
SELECT s.request_id, a.id_location, CAST(min(step) AS INTEGER) AS first_floor_step,
       CAST(max(step) AS INTEGER) AS last_floor_step, CAST(count(*) AS INTEGER) AS floor_steps
FROM series s JOIN acc a USING (request_id)
WHERE s.step >= 1 AND s.aqi = 1
GROUP BY 1, 2
"""

DAILY_FORECAST_OUTLOOK = FORECAST_BASE + r"""
SELECT request_id, valid_date, CAST(count(*) AS INTEGER) AS hours, min(aqi) AS min_aqi,
       max(aqi) AS max_aqi, avg(aqi) AS mean_aqi,
       CAST(""" + BAND_EXPR.format(v="max(aqi)") + r""" AS INTEGER) AS worst_band
FROM (
  SELECT s.request_id, CAST(a.h0 + s.step * INTERVAL 1 HOUR AS DATE) AS valid_date, s.aqi
  FROM series s JOIN acc a USING (request_id)
)
GROUP BY 1, 2
"""

AQI_FORECAST_SUNDAY_HOLIDAY = SUNDAY_BASE + r"""
SELECT s.request_id, CAST(s.step AS INTEGER) AS step,
       a.h0 + s.step * INTERVAL 1 HOUR AS valid_hour, s.aqi
FROM series s JOIN acc a USING (request_id)
"""

AQI_FORECAST_ADDITIVE = FORECAST_BASE + r"""
SELECT request_id, CAST(step AS INTEGER) AS step, aqi FROM aseries
"""

AQI_FORECAST_WEATHER_ONLY = FORECAST_BASE + r"""
SELECT request_id, CAST(step AS INTEGER) AS step, aqi FROM wseries
"""

AQI_FORECAST_JOB = FORECAST_BASE + r"""
SELECT a.request_id, a.id_location, a.request_time,
       (SELECT list(s.aqi ORDER BY s.step) FROM series s WHERE s.request_id = a.request_id) AS predictions,
       (SELECT list(e.traffic ORDER BY e.k) FROM (
          SELECT 0 AS k, traffic FROM tseries t WHERE t.request_id = a.request_id AND t.pos = 0
          UNION ALL SELECT pos + 1, traffic FROM tseries t WHERE t.request_id = a.request_id) e) AS exp_traffic
FROM acc a
"""

HOUR_SPINE = FORECAST_BASE + r"""
SELECT r.request_id, CAST(s.pos AS INTEGER) AS pos, r.h0 + s.pos * INTERVAL 1 HOUR AS hour_ts,
       dayname(r.h0 + s.pos * INTERVAL 1 HOUR) AS day_of_week,
       CAST(hour(r.h0 + s.pos * INTERVAL 1 HOUR) AS INTEGER) AS hour
FROM routed r CROSS JOIN generate_series(0, 96) AS s(pos)
WHERE r.route_reason IS NULL
"""

TRAFFIC_PROFILE_JOIN = FORECAST_BASE + r"""
SELECT x.request_id, x.pos, x.hour_ts, x.day_type, p.level
FROM (
  SELECT r.request_id, CAST(s.pos AS INTEGER) AS pos, r.h0 + s.pos * INTERVAL 1 HOUR AS hour_ts,
         CASE WHEN dayname(r.h0 + s.pos * INTERVAL 1 HOUR) IN ('Thursday', 'Sunday') THEN 'festivo'
              ELSE 'feriale' END AS day_type,
         hour(r.h0 + s.pos * INTERVAL 1 HOUR) AS hr
  FROM routed r CROSS JOIN generate_series(0, 96) AS s(pos)
  WHERE r.route_reason IS NULL
) x LEFT JOIN profile p ON p.day_type = x.day_type AND p.hour = x.hr
"""

_OUTLOOK = r"""
outlook AS (
  SELECT x.request_id, CAST(x.pos AS INTEGER) AS pos, x.hour_ts,
         CASE WHEN x.pos = 0 THEN (t1.request_data.freeFlowSpeed - t1.request_data.currentSpeed)
                                  / t1.request_data.freeFlowSpeed ELSE p.level END AS traffic
  FROM (
    SELECT r.request_id, s.pos, r.h0 + s.pos * INTERVAL 1 HOUR AS hour_ts,
           CASE WHEN dayname(r.h0 + s.pos * INTERVAL 1 HOUR) IN ('Thursday', 'Sunday') THEN 'festivo'
                ELSE 'feriale' END AS day_type,
           hour(r.h0 + s.pos * INTERVAL 1 HOUR) AS hr
    FROM routed r CROSS JOIN generate_series(0, 96) AS s(pos)
    WHERE r.route_reason IS NULL
  ) x
  JOIN t1 USING (request_id)
  LEFT JOIN profile p ON p.day_type = x.day_type AND p.hour = x.hr
  WHERE t1.request_data.currentSpeed IS NOT NULL AND t1.request_data.freeFlowSpeed IS NOT NULL
    AND t1.request_data.freeFlowSpeed <> 0
)
"""

TRAFFIC_OUTLOOK = FORECAST_BASE.rstrip() + "," + _OUTLOOK + "SELECT * FROM outlook"

HORIZON_FILTER = FORECAST_BASE + r"""
SELECT request_id, CAST(pos AS INTEGER) AS pos, hour_ts, precip, prob_prec, wind FROM kept
"""

FEATURE_ALIGN_POSITIONAL = FORECAST_BASE + r"""
SELECT k.request_id, CAST(k.pos AS INTEGER) AS pos, a.h0 + k.pos * INTERVAL 1 HOUR AS hour_ts,
       k.hour_ts AS weather_hour_ts, t.traffic, k.precip, k.prob_prec, k.wind
FROM kept k JOIN acc a USING (request_id) JOIN tseries t USING (request_id, pos)
WHERE k.pos < 97
"""

FEATURE_ALIGN_DATETIME = FORECAST_BASE.rstrip() + "," + _OUTLOOK + r"""
SELECT o.request_id, o.hour_ts, o.traffic, k.precip, k.prob_prec, k.wind
FROM outlook o JOIN kept k ON k.request_id = o.request_id AND k.hour_ts = o.hour_ts
"""

LIVE_VS_PROFILE_DEVIATION = FORECAST_BASE.rstrip() + "," + _OUTLOOK + r"""
SELECT r.id_location, count(*) AS requests, avg(o.traffic - p.level) AS mean_deviation,
       avg(abs(o.traffic - p.level)) AS mean_abs_deviation, max(abs(o.traffic - p.level)) AS max_abs_deviation
FROM outlook o JOIN routed r USING (request_id)
LEFT JOIN profile p
  ON p.hour = hour(r.h0)
 AND p.day_type = CASE WHEN dayname(r.h0) IN ('Thursday', 'Sunday') THEN 'festivo' ELSE 'feriale' END
WHERE o.pos = 0
GROUP BY 1
"""

FORECAST_NEST = FORECAST_BASE + r"""
SELECT w.request_id, CAST(coalesce(k.n, 0) AS INTEGER) AS n_hours, coalesce(k.forecasts, []) AS forecasts
FROM w1 w LEFT JOIN (
  SELECT request_id, count(*) AS n,
         list(struct_pack(datetime := strftime(hour_ts, '%Y-%m-%d:%H'), precipitazioni := precip,
                          prob_prec := prob_prec, wind := wind) ORDER BY pos) AS forecasts
  FROM kept GROUP BY 1) k USING (request_id)
"""
