"""Table schemas, key lists and column limits of the two stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

AIR_KEYS = ["station_code", "dt", "pollutant"]
AIR_REPLACED = ["station_name", "value", "unit"]
AIR_KEPT = ["valid_flag", "source", "created_at"]
AIR_COLUMNS = [
    "station_code", "station_name", "dt", "pollutant", "value", "unit",
    "valid_flag", "source", "created_at",
]
AIR_SCHEMA = StructType([
    StructField("station_code", StringType(), False),
    StructField("station_name", StringType()),
    StructField("dt", TimestampNTZType(), False),
    StructField("pollutant", StringType(), False),
    StructField("value", DoubleType()),
    StructField("unit", StringType()),
    StructField("valid_flag", ByteType()),
    StructField("source", StringType()),
    StructField("created_at", TimestampType()),
])

# Character limits of the air table's string columns.
AIR_LIMITS = {"station_code": 20, "station_name": 100, "pollutant": 16, "unit": 16}
# Source label given to keys inserted by the loaders.
AIR_SOURCE = "AGENCY"

WEATHER_MEASURES = ["temp_c", "umid_pct", "press_hpa", "wind_dir_deg", "wind_vel_mps", "rain_mm"]
WEATHER_KEYS = ["station_code", "dt"]
WEATHER_KEPT = ["created_at"]
WEATHER_COLUMNS = ["station_code", "dt", *WEATHER_MEASURES, "created_at"]
WEATHER_SCHEMA = StructType(
    [StructField("station_code", StringType(), False), StructField("dt", TimestampNTZType(), False)]
    + [StructField(m, DoubleType()) for m in WEATHER_MEASURES]
    + [StructField("created_at", TimestampType())]
)
# Character limit of the weather station code.
WEATHER_STATION_LIMIT = 10

# Weather measure -> (primary field of the main API dialect, fallback field of the other dialect).
WEATHER_FIELDS = {
    "temp_c": ("TEM_INS", "temp"),
    "umid_pct": ("UMD_INS", "umidade"),
    "press_hpa": ("PRE_INS", "pressao"),
    "wind_dir_deg": ("VEN_DIR", "vento_direcao"),
    "wind_vel_mps": ("VEN_VEL", "vento_velocidade"),
    "rain_mm": ("CHUVA", "precip"),
}

# Normalised export header names that identify a row rather than hold a pollutant.
EXPORT_ID_NAMES = ["dt", "data", "hora", "date", "time", "unidade", "estacao", "estação", "local"]
