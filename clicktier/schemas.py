"""Fixed schemas of every stored table; nothing is inferred."""

from pyspark.sql import types as T

LOG_LINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("uploader", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# The six columns of an event, in the order the cold tier and the views use.
EVENT_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "time"]
# The hot tier's own column order.
HOT_COLUMNS = ["ip", "time", "url", "cms_type", "cms_id", "traffic"]
PARTITION_COLUMNS = ["year", "month", "day"]
PROFILE_COLUMNS = ["ip", "city", "register_day"]
ENRICHED_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "register_day", "time"]

EVENT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("cms_type", T.StringType()),
    T.StructField("cms_id", T.IntegerType()),
    T.StructField("traffic", T.IntegerType()),
    T.StructField("ip", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
])

HOT_EVENT = T.StructType([EVENT[c] for c in HOT_COLUMNS])

STORED_EVENT = T.StructType(list(EVENT.fields) + [
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("day", T.ShortType()),
])

PROFILE = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("register_day", T.DateType()),
])

IP_RANGE = T.StructType([
    T.StructField("start_ip", T.LongType()),
    T.StructField("end_ip", T.LongType()),
    T.StructField("region", T.StringType()),
])

TAG = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("day", T.ShortType()),
])

DIAGNOSTIC = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("dropped", T.BooleanType()),
])
