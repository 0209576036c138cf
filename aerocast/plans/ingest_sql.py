"""Reference SQL (DuckDB) for the ingest jobs, used to test the Spark plans."""

_STAMP = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
              THEN try_cast({c} AS TIMESTAMP) END"""

_WIND = r"""CASE WHEN regexp_full_match({c}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') THEN try_cast(trim({c}) AS DOUBLE) END"""

_COORD = _WIND.format(c="replace(trim({c}), ',', '.')")

_REQ = """(SELECT request_id, any_value(id_location) AS id_location, any_value(status) AS status,
          any_value(request_time) AS request_time, any_value(arrival_ts) AS arrival_ts
   FROM requests GROUP BY request_id)"""

_FIRST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY landed_at, doc_id) AS rn
                  FROM {t}) WHERE rn = 1)"""

_DIM = f"""(SELECT id_location, line_no, trim(localita) AS localita, trim(prov) AS prov,
          {_COORD.format(c='lat')} AS lat, {_COORD.format(c='lon')} AS lon
   FROM (SELECT *, row_number() OVER (PARTITION BY id_location ORDER BY line_no DESC) AS rn FROM locations)
   WHERE rn = 1)"""

_CLEAN = f"""(SELECT request_id, id_location, {_STAMP.format(c='request_time')} AS request_ts, arrival_ts,
          coalesce(status = 'START', false) AS status_ok,
          id_location IN (SELECT id_location FROM locations) AS known_location,
          CASE WHEN NOT coalesce(status = 'START', false) THEN 'bad_status'
               WHEN id_location NOT IN (SELECT id_location FROM locations) THEN 'unknown_location' END AS reason
   FROM {_REQ})"""

_WHOURS = f"""(
  SELECT doc_id, request_id, id_location, landed_at, day_pos, hour_pos, data, hr.ora AS ora,
         CASE WHEN regexp_full_match(data, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_cast(data AS DATE) IS NOT NULL
                   AND hr.ora BETWEEN 0 AND 23
              THEN CAST(try_cast(data AS DATE) AS TIMESTAMP) + hr.ora * INTERVAL 1 HOUR END AS hour_ts,
         hr.precipitazioni AS precip, hr.probabilita_prec AS prob_prec,
         {_WIND.format(c='hr.vento.intensita')} AS wind
  FROM (
    SELECT doc_id, request_id, id_location, landed_at, day_pos, day.data AS data,
           unnest(day.previsione_oraria) AS hr, generate_subscripts(day.previsione_oraria, 1) - 1 AS hour_pos
    FROM (SELECT doc_id, request_id, id_location, landed_at, unnest(localita.previsione_giorno) AS day,
                 generate_subscripts(localita.previsione_giorno, 1) - 1 AS day_pos
          FROM {{src}})
  )
)"""

LOCATION_LOAD = f"SELECT * FROM {_DIM}"

TRAFFIC_PROFILE_LOAD = """
SELECT day_type, CAST(hour AS INTEGER) AS hour, any_value(level) AS level
FROM traffic_profile WHERE day_type IN ('feriale', 'festivo') AND try_cast(hour AS INTEGER) BETWEEN 0 AND 23
GROUP BY 1, 2
"""

TRAFFIC_DOC_INGEST = f"""
SELECT doc_id, request_id, id_location, {_STAMP.format(c='request_time')} AS request_ts, landed_at,
       request_data.currentSpeed AS current_speed, request_data.freeFlowSpeed AS free_flow_speed,
       CASE WHEN request_data.freeFlowSpeed <> 0
            THEN (request_data.freeFlowSpeed - request_data.currentSpeed) / request_data.freeFlowSpeed END AS traffic_level
FROM traffic_docs
"""

AIR_DOC_INGEST = f"""
SELECT doc_id, request_id, id_location, {_STAMP.format(c='request_time')} AS request_ts, landed_at,
       CAST(coalesce(len(data), 0) AS INTEGER) AS n_readings,
       data[1].datetime AS first_datetime, data[1].aqi AS first_aqi,
       list_max([r.datetime FOR r IN data]) AS newest_datetime
FROM air_docs
"""

WEATHER_DOC_INGEST = f"""
SELECT doc_id, request_id, id_location, {_STAMP.format(c='request_time')} AS request_ts, landed_at,
       CAST(coalesce(len(localita.previsione_giorno), 0) AS INTEGER) AS n_days,
       CAST(coalesce(list_sum([coalesce(len(d.previsione_oraria), 0) FOR d IN localita.previsione_giorno]), 0) AS INTEGER) AS n_hours,
       localita.previsione_giorno[1].data AS first_date,
       localita.previsione_giorno[-1].data AS last_date
FROM weather_docs
"""

REQUEST_LOG_CLEAN = f"SELECT * FROM {_CLEAN}"

MESSAGE_DECODE = r"""
WITH m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM status_messages) WHERE rn = 1),
p AS (
  SELECT m.*, coalesce(json_valid(value) AND regexp_full_match(value, '\s*\{.*\}\s*'), false) AS parse_ok
  FROM m
),
j AS (SELECT p.*, CAST(CASE WHEN parse_ok THEN value END AS JSON) AS body FROM p)
SELECT msg_id, topic, ts,
       try_cast(body ->> '$.request_id' AS BIGINT) AS request_id,
       try_cast(body ->> '$.id_location' AS BIGINT) AS id_location,
       body ->> '$.request_time' AS request_time,
       body ->> '$.status' AS status,
       parse_ok,
       coalesce(parse_ok AND (body ->> '$.status') = CASE topic WHEN 'starter' THEN 'START' WHEN 'data_status' THEN 'GREAT' END, false) AS accepted
FROM j
"""

REQUEST_SELECT = """
SELECT feed, request_id, arg_min(doc_id, (landed_at, doc_id)) AS doc_id, min(landed_at) AS landed_at,
       CAST(count(*) AS INTEGER) AS n_docs
FROM (SELECT 'traffic' AS feed, request_id, doc_id, landed_at FROM traffic_docs
      UNION ALL SELECT 'air', request_id, doc_id, landed_at FROM air_docs
      UNION ALL SELECT 'weather', request_id, doc_id, landed_at FROM weather_docs)
GROUP BY 1, 2
"""

WEATHER_FLATTEN = "SELECT doc_id, request_id, CAST(day_pos AS INTEGER) AS day_pos, CAST(hour_pos AS INTEGER) AS hour_pos, data, ora, hour_ts, precip, prob_prec, wind FROM " + _WHOURS.replace("{src}", "weather_docs")

HOUR_KEY = r"""
SELECT doc_id, CAST(day_pos AS INTEGER) AS day_pos, CAST(hour_pos AS INTEGER) AS hour_pos,
       hour_ts IS NOT NULL AS valid,
       CASE WHEN hour_ts IS NOT NULL THEN data || ':' || lpad(CAST(ora AS VARCHAR), 2, '0') END AS hour_text,
       hour_ts
FROM """ + _WHOURS.replace("{src}", "weather_docs")

WEATHER_EFFECT = """
SELECT doc_id, CAST(day_pos AS INTEGER) AS day_pos, CAST(hour_pos AS INTEGER) AS hour_pos,
       (prob_prec * precip) * CAST(-0.1 AS DOUBLE) + wind * CAST(-0.5 AS DOUBLE) AS effect
FROM """ + _WHOURS.replace("{src}", "weather_docs")

_READINGS = """(SELECT doc_id, request_id, id_location, landed_at, unnest(data) AS r,
          generate_subscripts(data, 1) - 1 AS pos FROM {src})"""

CALENDAR_PARTS = r"""
SELECT doc_id, CAST(pos AS INTEGER) AS pos, CAST(h AS DATE) AS reading_date, CAST(hour(h) AS INTEGER) AS hour,
       dayname(h) AS day_of_week
FROM (SELECT doc_id, pos,
             CASE WHEN regexp_full_match(r.datetime, '\d{4}-\d{2}-\d{2}:\d{2}')
                       AND try_cast(substr(r.datetime, 1, 10) AS DATE) IS NOT NULL
                       AND CAST(substr(r.datetime, 12, 2) AS INTEGER) BETWEEN 0 AND 23
                  THEN CAST(try_cast(substr(r.datetime, 1, 10) AS DATE) AS TIMESTAMP)
                       + CAST(substr(r.datetime, 12, 2) AS INTEGER) * INTERVAL 1 HOUR END AS h
      FROM """ + _READINGS.format(src="air_docs") + ")"

AIR_PROJECT = "SELECT request_id, CAST(pos AS INTEGER) AS pos, r.datetime AS hour_key, r.aqi AS aqi FROM " + _READINGS.format(
    src=_FIRST.format(t="air_docs")
)

AQI_SEED = f"SELECT request_id, doc_id, data[1].datetime AS seed_datetime, data[1].aqi AS aqi0 FROM {_FIRST.format(t='air_docs')}"

TRAFFIC_LEVEL = """
SELECT sample_id, any_value(id_location) AS id_location,
       any_value(CASE WHEN request_data.freeFlowSpeed <> 0
                      THEN (request_data.freeFlowSpeed - request_data.currentSpeed) / request_data.freeFlowSpeed END) AS level
FROM traffic_history GROUP BY sample_id
"""

DAY_TYPE = f"""
SELECT sample_id, ts AS sample_ts,
       CASE WHEN ts IS NULL THEN NULL WHEN dayname(ts) IN ('Thursday', 'Sunday') THEN 'festivo' ELSE 'feriale' END AS day_type,
       CASE WHEN ts IS NULL THEN NULL WHEN dayname(ts) = 'Sunday' THEN 'festivo' ELSE 'feriale' END AS day_type_sunday
FROM (SELECT sample_id, any_value({_STAMP.format(c='request_time')}) AS ts FROM traffic_history GROUP BY sample_id)
"""

HORIZON_BOUNDS = f"""
SELECT request_id, ts AS request_ts, date_trunc('hour', ts) AS lo, date_trunc('hour', ts) + INTERVAL 96 HOUR AS hi
FROM (SELECT request_id, {_STAMP.format(c='request_time')} AS ts FROM {_REQ})
"""

FEED_COMPLETENESS = f"""
WITH r AS {_REQ},
t AS (SELECT request_id, count(*) AS n FROM traffic_docs GROUP BY 1),
a AS (SELECT request_id, count(*) AS n FROM air_docs GROUP BY 1),
w AS (SELECT request_id, count(*) AS n FROM weather_docs GROUP BY 1)
SELECT r.request_id, r.id_location,
       CAST(coalesce(t.n, 0) AS INTEGER) AS traffic_docs, CAST(coalesce(a.n, 0) AS INTEGER) AS air_docs,
       CAST(coalesce(w.n, 0) AS INTEGER) AS weather_docs,
       coalesce(t.n, 0) >= 1 AND coalesce(a.n, 0) >= 1 AND coalesce(w.n, 0) >= 1 AS complete,
       coalesce(t.n, 0) > 1 OR coalesce(a.n, 0) > 1 OR coalesce(w.n, 0) > 1 AS duplicated
FROM r LEFT JOIN t USING (request_id) LEFT JOIN a USING (request_id) LEFT JOIN w USING (request_id)
"""

REQUEST_FEEDS_JOIN = f"""
SELECT c.request_id, c.id_location, t.doc_id AS traffic_doc_id, a.doc_id AS air_doc_id, w.doc_id AS weather_doc_id
FROM {_CLEAN} c
JOIN {_FIRST.format(t='traffic_docs')} t USING (request_id)
JOIN {_FIRST.format(t='air_docs')} a USING (request_id)
JOIN {_FIRST.format(t='weather_docs')} w USING (request_id)
WHERE c.reason IS NULL
"""

CITY_COORDINATES_JOIN = f"""
SELECT r.request_id, r.id_location, d.localita, d.lat, d.lon
FROM {_REQ} r JOIN {_DIM} d USING (id_location) WHERE r.status = 'START'
"""

CITY_NAME_JOIN = f"""
SELECT r.request_id, r.id_location, coalesce(d.localita, 'Aula 16') AS city
FROM {_REQ} r LEFT JOIN {_DIM} d USING (id_location)
"""

LATE_ARRIVAL_AUDIT = f"""
SELECT request_id, id_location, request_ts, arrival_ts, delay_s
FROM (SELECT request_id, id_location, {_STAMP.format(c='request_time')} AS request_ts, arrival_ts,
             (epoch_us(arrival_ts) - epoch_us({_STAMP.format(c='request_time')})) / 1e6 AS delay_s
      FROM {_REQ})
WHERE delay_s > 600
"""

REQUEST_VOLUME_HOURLY = f"""
SELECT id_location, date_trunc('hour', request_ts) AS request_hour, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(request_ts) > 600000000) AS late
FROM {_CLEAN} WHERE reason IS NULL GROUP BY 1, 2
"""

BUSIEST_LOCATIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, id_location) AS INTEGER) AS rank, id_location, d.localita, n AS requests
FROM (SELECT id_location, count(*) AS n FROM {_CLEAN} WHERE reason IS NULL GROUP BY 1)
LEFT JOIN {_DIM} d USING (id_location)
ORDER BY rank LIMIT 10
"""

DAILY_ACTIVE_LOCATIONS_APPROX = f"""
SELECT CAST(request_ts AS DATE) AS request_date, count(DISTINCT id_location) AS locations, count(*) AS requests
FROM {_CLEAN} WHERE reason IS NULL GROUP BY 1
"""
