"""Column names and Spark schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# Series key of the raw daily table: one daily series per location and member.
SERIES = ("location_id", "member")

# Measures of the raw daily table (32-bit floats, as stored).
MEASURES = ("temperature_min", "temperature_max", "precipitation")

# Measure names as they appear in archive payloads and landed CSV headers,
# in the order of the raw table's measures.
SOURCE_MEASURES = ("temperature_2m_min", "temperature_2m_max", "precipitation_sum")

# The header a well-formed landed yearly file starts with.
CSV_HEADER = ("time",) + SOURCE_MEASURES

RAW_DAILY = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("member", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("temperature_min", T.FloatType()),
        T.StructField("temperature_max", T.FloatType()),
        T.StructField("precipitation", T.FloatType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_DAILY.fields)

MONTHLY_STATS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("avg_temp_min", T.DoubleType()),
        T.StructField("avg_temp_max", T.DoubleType()),
        T.StructField("min_temp", T.FloatType()),
        T.StructField("max_temp", T.FloatType()),
        T.StructField("avg_precip", T.DoubleType()),
        T.StructField("min_precip", T.FloatType()),
        T.StructField("max_precip", T.FloatType()),
    ]
)
MONTHLY_STATS_COLUMNS = tuple(f.name for f in MONTHLY_STATS.fields)

# What is kept of a month's rows so that later rows can be added: sums and
# numbers of values, extremes, and the load that brought the rows.
MONTHLY_SUMS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        *[T.StructField(f"{part}_{m}", kind) for m in MEASURES
          for part, kind in (("sum", T.DoubleType()), ("n", T.LongType()), ("min", T.FloatType()), ("max", T.FloatType()))],
        T.StructField("load", T.StringType()),
    ]
)

CLIMATOLOGY = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("avg_temp_min", T.DoubleType()),
        T.StructField("avg_temp_max", T.DoubleType()),
        T.StructField("avg_precip", T.DoubleType()),
    ]
)
CLIMATOLOGY_COLUMNS = tuple(f.name for f in CLIMATOLOGY.fields)

LANDED_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

ARCHIVE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DAILY_ROWS = T.StructType(
    [
        T.StructField("time", T.DateType()),
        T.StructField("temperature_2m_min", T.DoubleType()),
        T.StructField("temperature_2m_max", T.DoubleType()),
        T.StructField("precipitation_sum", T.DoubleType()),
    ]
)
