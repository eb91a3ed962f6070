"""Fixed record schemas of the two telemetry streams.

Both records start with the sample instant and the trip identifier. The field
lists below are the wire order of the records, which the topic decoder follows.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP = "trip_id"
TS = "timestamp"

# Vehicle-bus record: field name and kind, in wire order.
# Kinds: "ts" = timestamp-millis long, "string", "long", "int", "double",
# "opt_double" = union of null and double (null first).
CAN_FIELDS: list[tuple[str, str]] = [
    ("timestamp", "ts"),
    ("trip_id", "string"),
    ("steering_angle", "long"),
    ("abs", "long"),
    ("esp", "long"),
    ("trc", "long"),
    ("yaw", "double"),
    ("gx", "double"),
    ("gy", "double"),
    ("dashboard_speed", "long"),
    ("ecozone", "long"),
    ("ambient_temp", "long"),
    ("brake", "long"),
    ("wiper", "long"),
    ("washer", "long"),
    ("accelerator", "double"),
    ("power", "long"),
    ("ev_status", "long"),
    ("soc_bar", "long"),
    ("regen", "opt_double"),
    ("fuel_ml", "opt_double"),
    ("current", "long"),
    ("voltage", "long"),
]

# Position and road record, in wire order.
FCDS_FIELDS: list[tuple[str, str]] = [
    ("timestamp", "ts"),
    ("trip_id", "string"),
    ("location_longitude", "double"),
    ("location_latitude", "double"),
    ("location_heading", "double"),
    ("location_distance", "double"),
    ("fuel", "double"),
    ("rpm", "double"),
    ("wheel_speed", "double"),
    ("speedLimit", "long"),
    ("slope", "double"),
    ("curvature", "opt_double"),
    ("functionalRoadClass", "long"),
    ("formOfWay", "long"),
    ("builtupArea", "long"),
    ("linkid", "string"),
    ("dir", "int"),
    ("offset", "double"),
    ("mmLat", "double"),
    ("mmLon", "double"),
]

_SPARK_TYPES = {
    "ts": T.TimestampType(),
    "string": T.StringType(),
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "opt_double": T.DoubleType(),
}

RECORDS = {"can": CAN_FIELDS, "fcds": FCDS_FIELDS}


def spark_schema(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in fields])


CAN_SCHEMA = spark_schema(CAN_FIELDS)
FCDS_SCHEMA = spark_schema(FCDS_FIELDS)
CAN_COLUMNS = [n for n, _ in CAN_FIELDS]
FCDS_COLUMNS = [n for n, _ in FCDS_FIELDS]
# Road columns carried by the as-of join: every fcds field but the two keys.
ROAD_COLUMNS = FCDS_COLUMNS[2:]

# Raw topic record as a topic reader delivers it.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

SPEED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("trip_id", T.StringType(), True),
        T.StructField("speed", T.DoubleType(), True),
    ]
)
