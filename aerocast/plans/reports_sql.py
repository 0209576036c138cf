"""Reference SQL (DuckDB) for the report jobs, built on the forecast's shared prefix."""

from aerocast.plans.forecasting_sql import (
    BAND_HOURS_BY_LOCATION,
    FORECAST_BASE,
    DAILY_FORECAST_OUTLOOK,
    FLOOR_HIT_REQUESTS,
    PEAK_AQI_PER_REQUEST,
)

AQI_BAND = r"""
SELECT pred_id, CAST(i - 1 AS INTEGER) AS step, predictions[i] AS aqi,
       CAST(CASE WHEN predictions[i] IS NULL THEN NULL WHEN predictions[i] > 200 THEN 5
            WHEN predictions[i] > 150 THEN 4 WHEN predictions[i] > 100 THEN 3
            WHEN predictions[i] > 70 THEN 2 WHEN predictions[i] > 50 THEN 1 ELSE 0 END AS INTEGER) AS band,
       CASE WHEN predictions[i] IS NULL THEN NULL WHEN predictions[i] > 200 THEN 'rgb(222, 74, 135)'
            WHEN predictions[i] > 150 THEN 'rgb(239, 89, 76)' WHEN predictions[i] > 100 THEN 'rgb(229, 137, 61)'
            WHEN predictions[i] > 70 THEN 'rgb(231, 215, 68)' WHEN predictions[i] > 50 THEN 'rgb(101, 207, 15)'
            ELSE 'rgb(51, 164, 251)' END AS colour
FROM (SELECT pred_id, predictions, generate_subscripts(predictions, 1) AS i FROM prediction_store)
"""

DISPLAY_TIME = r"""
WITH p AS (
  SELECT pred_id, try_cast(request_time AS TIMESTAMP) AS t, generate_subscripts(predictions, 1) - 1 AS step
  FROM prediction_store
)
SELECT pred_id, CAST(step AS INTEGER) AS step,
       format('{}.00 {}/{}/{}', (hour(t) + step + 2) % 24, day(t) + (hour(t) + step + 2) // 24,
              month(t), year(t)) AS label,
       date_trunc('hour', t) + (step + 2) * INTERVAL 1 HOUR AS valid_ts
FROM p
"""

FORECAST_REPORT = FORECAST_BASE + r"""
SELECT s.request_id, CAST(s.step AS INTEGER) AS step, d.localita AS city,
       format('{}.00 {}/{}/{}', (hour(a.request_ts) + s.step + 2) % 24, day(a.request_ts) + (hour(a.request_ts) + s.step + 2) // 24,
              month(a.request_ts), year(a.request_ts)) AS label,
       a.h0 + (s.step + 2) * INTERVAL 1 HOUR AS valid_ts,
       CAST(trunc(s.aqi) AS INTEGER) AS aqi_int,
       CAST(CASE WHEN s.aqi > 200 THEN 5 WHEN s.aqi > 150 THEN 4 WHEN s.aqi > 100 THEN 3
            WHEN s.aqi > 70 THEN 2 WHEN s.aqi > 50 THEN 1 ELSE 0 END AS INTEGER) AS band,
       CASE WHEN s.aqi > 200 THEN 'rgb(222, 74, 135)' WHEN s.aqi > 150 THEN 'rgb(239, 89, 76)'
            WHEN s.aqi > 100 THEN 'rgb(229, 137, 61)' WHEN s.aqi > 70 THEN 'rgb(231, 215, 68)'
            WHEN s.aqi > 50 THEN 'rgb(101, 207, 15)' ELSE 'rgb(51, 164, 251)' END AS colour,
       e.traffic AS exp_traffic
FROM series s JOIN acc a USING (request_id)
JOIN (SELECT request_id, 0 AS k, traffic FROM tseries WHERE pos = 0
      UNION ALL SELECT request_id, pos + 1, traffic FROM tseries) e ON e.request_id = s.request_id AND e.k = s.step
LEFT JOIN (SELECT id_location, trim(localita) AS localita FROM
             (SELECT *, row_number() OVER (PARTITION BY id_location ORDER BY line_no DESC) AS rn FROM locations)
           WHERE rn = 1) d ON d.id_location = a.id_location
"""

_BAND = """CASE WHEN {v} > 200 THEN 5 WHEN {v} > 150 THEN 4 WHEN {v} > 100 THEN 3
     WHEN {v} > 70 THEN 2 WHEN {v} > 50 THEN 1 ELSE 0 END"""

BAND_CHANGE_HOURS = FORECAST_BASE + r"""
SELECT request_id, id_location, CAST(step AS INTEGER) AS step, h0 + step * INTERVAL 1 HOUR AS valid_hour,
       CAST(band_before AS INTEGER) AS band_before, CAST(band_after AS INTEGER) AS band_after
FROM (
  SELECT s.request_id, a.id_location, a.h0, s.step,
         """ + _BAND.format(v="p.aqi") + r""" AS band_before, """ + _BAND.format(v="s.aqi") + r""" AS band_after
  FROM series s JOIN series p ON p.request_id = s.request_id AND p.step = s.step - 1
  JOIN acc a ON a.request_id = s.request_id
)
WHERE band_before <> band_after
"""

LOCATION_ALERT_SUMMARY = FORECAST_BASE + r"""
SELECT id_location, CAST(hour AS DATE) AS valid_date, count(*) FILTER (WHERE aqi > 150 AND aqi <= 200) AS band4_hours,
       count(*) FILTER (WHERE aqi > 200) AS band5_hours, min(hour) FILTER (WHERE aqi > 150) AS first_alert_hour
FROM (
  SELECT a.id_location, a.h0 + s.step * INTERVAL 1 HOUR AS hour, s.aqi,
         row_number() OVER (PARTITION BY a.id_location, a.h0 + s.step * INTERVAL 1 HOUR
                            ORDER BY a.request_ts DESC, a.request_id DESC) AS rn
  FROM series s JOIN acc a USING (request_id)
)
WHERE rn = 1 GROUP BY 1, 2
"""

__all__ = [
    "LOCATION_ALERT_SUMMARY",
    "BAND_CHANGE_HOURS",
    "FORECAST_REPORT",
    "AQI_BAND",
    "BAND_HOURS_BY_LOCATION",
    "DAILY_FORECAST_OUTLOOK",
    "DISPLAY_TIME",
    "FLOOR_HIT_REQUESTS",
    "PEAK_AQI_PER_REQUEST",
]
