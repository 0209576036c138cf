"""Reference SQL (DuckDB) for the observation jobs, used to test the Spark plans."""

from aerocast.plans.forecasting_sql import FORECAST_BASE

_STAMP = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast({c} AS TIMESTAMP) END"""

_HOUR = r"""CASE WHEN regexp_full_match(r.datetime, '\d{4}-\d{2}-\d{2}:\d{2}')
                  AND try_cast(substr(r.datetime, 1, 10) AS DATE) IS NOT NULL
                  AND CAST(substr(r.datetime, 12, 2) AS INTEGER) BETWEEN 0 AND 23
             THEN CAST(try_cast(substr(r.datetime, 1, 10) AS DATE) AS TIMESTAMP)
                  + CAST(substr(r.datetime, 12, 2) AS INTEGER) * INTERVAL 1 HOUR END"""

_OBSERVED = f"""
readings AS (
  SELECT doc_id, id_location, landed_at, pos, r, {_HOUR} AS obs_hour
  FROM (SELECT doc_id, id_location, landed_at, unnest(data) AS r, generate_subscripts(data, 1) - 1 AS pos
        FROM air_docs)
),
per_doc AS (
  SELECT id_location, obs_hour, doc_id, any_value(landed_at) AS landed_at, arg_min(r, pos) AS r
  FROM readings WHERE r.aqi IS NOT NULL AND obs_hour IS NOT NULL
  GROUP BY 1, 2, 3
),
observed AS (
  SELECT id_location, obs_hour, arg_max(r, (landed_at, doc_id)) AS reading, count(*) AS n_docs,
         min(r.aqi) AS aqi_min, max(r.aqi) AS aqi_max
  FROM per_doc GROUP BY 1, 2
)
"""

OBSERVED_AQI_HOURLY = "WITH " + _OBSERVED + """
SELECT id_location, obs_hour, reading.aqi AS aqi, n_docs, aqi_min, aqi_max FROM observed
"""

POLLUTANT_DAILY_MEANS = "WITH " + _OBSERVED + """
SELECT id_location, CAST(obs_hour AS DATE) AS obs_date, count(*) AS hours, avg(reading.aqi) AS mean_aqi,
       avg(reading.pm25) AS mean_pm25, avg(reading.pm10) AS mean_pm10, avg(reading.no2) AS mean_no2,
       avg(reading.o3) AS mean_o3
FROM observed GROUP BY 1, 2
"""

WEATHER_LATEST_HOURLY = r"""
WITH wh AS (
  SELECT doc_id, id_location, landed_at, day_pos, hour_pos,
         CASE WHEN regexp_full_match(data, '\d{4}-\d{2}-\d{2}') AND try_cast(data AS DATE) IS NOT NULL
                   AND hr.ora BETWEEN 0 AND 23
              THEN CAST(try_cast(data AS DATE) AS TIMESTAMP) + hr.ora * INTERVAL 1 HOUR END AS hour_ts,
         hr.precipitazioni AS precip, hr.probabilita_prec AS prob_prec,
         CASE WHEN regexp_full_match(hr.vento.intensita, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
              THEN try_cast(trim(hr.vento.intensita) AS DOUBLE) END AS wind
  FROM (
    SELECT doc_id, id_location, landed_at, day_pos, day.data AS data,
           unnest(day.previsione_oraria) AS hr, generate_subscripts(day.previsione_oraria, 1) - 1 AS hour_pos
    FROM (SELECT doc_id, id_location, landed_at, unnest(localita.previsione_giorno) AS day,
                 generate_subscripts(localita.previsione_giorno, 1) - 1 AS day_pos FROM weather_docs)
  )
),
per_doc AS (
  SELECT id_location, hour_ts, doc_id, any_value(landed_at) AS landed_at,
         arg_min(struct_pack(precip := precip, prob_prec := prob_prec, wind := wind), (day_pos, hour_pos)) AS w
  FROM wh WHERE hour_ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT id_location, hour_ts, w.precip AS precip, w.prob_prec AS prob_prec, w.wind AS wind, n_bulletins
FROM (SELECT id_location, hour_ts, arg_max(w, (landed_at, doc_id)) AS w, count(*) AS n_bulletins
      FROM per_doc GROUP BY 1, 2)
"""

_SAMPLES = f"""(SELECT sample_id, any_value(id_location) AS id_location,
          any_value({_STAMP.format(c='request_time')}) AS sample_ts, any_value(traffic_level) AS traffic_level
   FROM traffic_history GROUP BY sample_id)"""

TRAFFIC_PROFILE_BUILD = f"""
WITH cells AS (
  SELECT CASE WHEN dayname(sample_ts) = 'Sunday' THEN 'festivo' ELSE 'feriale' END AS day_type,
         CAST(hour(sample_ts) AS INTEGER) AS hour, avg(traffic_level) AS level, count(*) AS samples
  FROM {_SAMPLES} WHERE sample_ts IS NOT NULL GROUP BY 1, 2
),
grid AS (SELECT d.day_type, CAST(h.hour AS INTEGER) AS hour
         FROM (VALUES ('feriale'), ('festivo')) d(day_type), generate_series(0, 23) h(hour))
SELECT g.day_type, g.hour, c.level, coalesce(c.samples, 0) AS samples
FROM grid g LEFT JOIN cells c USING (day_type, hour)
"""

TRAFFIC_PROFILE_BY_LOCATION = f"""
SELECT id_location, CASE WHEN dayname(sample_ts) = 'Sunday' THEN 'festivo' ELSE 'feriale' END AS day_type,
       CAST(hour(sample_ts) AS INTEGER) AS hour, avg(traffic_level) AS level, count(*) AS samples,
       min(traffic_level) AS min_level, max(traffic_level) AS max_level
FROM {_SAMPLES} WHERE sample_ts IS NOT NULL GROUP BY 1, 2, 3
"""

FORECAST_VERIFICATION = FORECAST_BASE.rstrip() + "," + _OBSERVED + """
SELECT CAST(s.step AS INTEGER) AS lead, count(*) AS pairs, avg(abs(s.aqi - o.reading.aqi)) AS mae,
       avg(s.aqi - o.reading.aqi) AS bias
FROM series s JOIN acc a USING (request_id)
JOIN observed o ON o.id_location = a.id_location AND o.obs_hour = a.h0 + s.step * INTERVAL 1 HOUR
WHERE s.step >= 1
GROUP BY 1
"""

AQI_RESPONSE_FIT = "WITH " + _OBSERVED + f""",
traffic AS (
  SELECT id_location, date_trunc('hour', sample_ts) AS obs_hour, avg(traffic_level) AS x2
  FROM {_SAMPLES} GROUP BY 1, 2
),
train AS (
  SELECT CAST(o.reading.aqi AS DOUBLE) AS y, CAST(p.reading.aqi AS DOUBLE) AS x1, t.x2
  FROM observed o
  JOIN observed p ON p.id_location = o.id_location AND p.obs_hour = o.obs_hour - INTERVAL 1 HOUR
  JOIN traffic t ON t.id_location = o.id_location AND t.obs_hour = o.obs_hour
),
c AS (
  SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
         sum((x1 - (SELECT avg(x1) FROM train)) ^ 2) AS c11,
         sum((x2 - (SELECT avg(x2) FROM train)) ^ 2) AS c22,
         sum((x1 - (SELECT avg(x1) FROM train)) * (x2 - (SELECT avg(x2) FROM train))) AS c12,
         sum((x1 - (SELECT avg(x1) FROM train)) * (y - (SELECT avg(y) FROM train))) AS c1y,
         sum((x2 - (SELECT avg(x2) FROM train)) * (y - (SELECT avg(y) FROM train))) AS c2y,
         sum((y - (SELECT avg(y) FROM train)) ^ 2) AS cyy
  FROM train
),
b AS (
  SELECT *, (c22 * c1y - c12 * c2y) / (c11 * c22 - c12 * c12) AS b1,
            (c11 * c2y - c12 * c1y) / (c11 * c22 - c12 * c12) AS b2
  FROM c
)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_prev, b2 AS coef_traffic, n AS n_rows,
       sqrt(greatest(cyy - b1 * c1y - b2 * c2y, 0) / n) AS rmse
FROM b
"""

FORECAST_SKILL_BY_LOCATION = FORECAST_BASE.rstrip() + "," + _OBSERVED + """
SELECT a.id_location, CAST(s.step AS INTEGER) AS lead, count(*) AS pairs, avg(abs(s.aqi - o.reading.aqi)) AS mae,
       avg(s.aqi - o.reading.aqi) AS bias
FROM series s JOIN acc a USING (request_id)
JOIN observed o ON o.id_location = a.id_location AND o.obs_hour = a.h0 + s.step * INTERVAL 1 HOUR
WHERE s.step >= 1
GROUP BY 1, 2
"""

POLLUTION_EPISODES = FORECAST_BASE.rstrip() + "," + _OBSERVED + """,
bad AS (
  SELECT id_location, obs_hour, reading.aqi AS aqi,
         coalesce(lag(obs_hour) OVER (PARTITION BY id_location ORDER BY obs_hour) <> obs_hour - INTERVAL 1 HOUR, true) AS starts
  FROM observed WHERE reading.aqi > 100
),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id_location ORDER BY obs_hour) AS run FROM bad),
episodes AS (
  SELECT id_location, min(obs_hour) AS start_hour, max(obs_hour) AS end_hour, count(*) AS hours, max(aqi) AS peak_aqi
  FROM runs GROUP BY id_location, run
),
met AS (
  SELECT e.id_location, e.start_hour, a.request_id, any_value(a.h0) AS h0, bool_or(s.aqi > 100) AS warned
  FROM episodes e JOIN acc a ON a.id_location = e.id_location AND a.h0 < e.start_hour
  JOIN series s ON s.request_id = a.request_id AND a.h0 + s.step * INTERVAL 1 HOUR BETWEEN e.start_hour AND e.end_hour
  GROUP BY 1, 2, 3
)
SELECT e.*, count(m.request_id) AS forecasts, count(*) FILTER (WHERE m.warned) AS warnings,
       CAST(max(date_diff('hour', m.h0, m.start_hour)) FILTER (WHERE m.warned) AS INTEGER) AS first_warning_h
FROM episodes e LEFT JOIN met m ON m.id_location = e.id_location AND m.start_hour = e.start_hour
GROUP BY ALL
"""

PROFILE_DRIFT = """
WITH rebuilt AS (""" + TRAFFIC_PROFILE_BUILD + """),
stored AS (
  SELECT day_type, CAST(hour AS INTEGER) AS hour, any_value(level) AS level
  FROM traffic_profile WHERE day_type IN ('feriale', 'festivo') AND try_cast(hour AS INTEGER) BETWEEN 0 AND 23
  GROUP BY 1, 2
)
SELECT r.day_type, r.hour, s.level AS stored_level, r.level AS rebuilt_level, r.samples, r.level - s.level AS drift
FROM rebuilt r LEFT JOIN stored s USING (day_type, hour)
"""
