"""Explicit schemas of the landed tables.

Nothing is inferred: every read names its schema, so a drifting payload shows
up as nulls in known columns rather than as a silently different table.
"""

from pyspark.sql import types as T

TRAFFIC_PAYLOAD = T.StructType([
    T.StructField("frc", T.StringType()),
    T.StructField("currentSpeed", T.DoubleType()),
    T.StructField("freeFlowSpeed", T.DoubleType()),
    T.StructField("currentTravelTime", T.LongType()),
    T.StructField("freeFlowTravelTime", T.LongType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("roadClosure", T.BooleanType()),
])

AIR_READING = T.StructType([
    T.StructField("aqi", T.IntegerType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("no2", T.DoubleType()),
    T.StructField("o3", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("so2", T.DoubleType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("timestamp_local", T.StringType()),
    T.StructField("timestamp_utc", T.StringType()),
    T.StructField("ts", T.LongType()),
])

WEATHER_HOUR = T.StructType([
    T.StructField("ora", T.IntegerType()),
    T.StructField("temperatura", T.DoubleType()),
    T.StructField("precipitazioni", T.DoubleType()),
    T.StructField("probabilita_prec", T.IntegerType()),
    T.StructField("vento", T.StructType([
        T.StructField("intensita", T.StringType()),
        T.StructField("direzione", T.StringType()),
    ])),
])

WEATHER_DAY = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("previsione_oraria", T.ArrayType(WEATHER_HOUR)),
])

WEATHER_BULLETIN = T.StructType([
    T.StructField("nome", T.StringType()),
    T.StructField("id_localita", T.LongType()),
    T.StructField("previsione_giorno", T.ArrayType(WEATHER_DAY)),
])

_DOC_KEYS = [
    T.StructField("doc_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("id_location", T.LongType()),
    T.StructField("request_time", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
]

TABLES = {
    "locations": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("localita", T.StringType()),
        T.StructField("prov", T.StringType()),
        T.StructField("id_location", T.LongType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
    ]),
    "traffic_profile": T.StructType([
        T.StructField("day_type", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("level", T.DoubleType()),
    ]),
    "requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("id_location", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("request_time", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "traffic_docs": T.StructType(_DOC_KEYS + [
        T.StructField("request_data", TRAFFIC_PAYLOAD),
    ]),
    "air_docs": T.StructType(_DOC_KEYS + [
        T.StructField("city_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("data", T.ArrayType(AIR_READING)),
    ]),
    "weather_docs": T.StructType(_DOC_KEYS + [
        T.StructField("localita", WEATHER_BULLETIN),
    ]),
    "status_messages": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    "traffic_history": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("id_location", T.LongType()),
        T.StructField("request_time", T.StringType()),
        T.StructField("traffic_level", T.DoubleType()),
        T.StructField("request_data", TRAFFIC_PAYLOAD),
    ]),
    "prediction_store": T.StructType([
        T.StructField("pred_id", T.LongType()),
        T.StructField("request_time", T.StringType()),
        T.StructField("id_location", T.LongType()),
        T.StructField("predictions", T.ArrayType(T.DoubleType())),
        T.StructField("exp_traffic", T.ArrayType(T.DoubleType())),
    ]),
}

# Broker message body shared by the dispatch and acknowledgement topics.
STATUS_MESSAGE = T.StructType([
    T.StructField("request_time", T.StringType()),
    T.StructField("id_location", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("request_id", T.LongType()),
])

# Stored shape of the prepared weather series (one array per request).
PREPARED_WEATHER_HOUR = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("precipitazioni", T.DoubleType()),
    T.StructField("prob_prec", T.IntegerType()),
    T.StructField("wind", T.DoubleType()),
])

PREPARED_WEATHER = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("id_location", T.LongType()),
    T.StructField("request_time", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("forecasts", T.ArrayType(PREPARED_WEATHER_HOUR)),
])

PREPARED_TRAFFIC_HOUR = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("actual_traffic", T.DoubleType()),
])

PREPARED_AIR_HOUR = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
])
