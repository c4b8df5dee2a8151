"""Fixed schemas of the inputs and the stored tables."""

from pyspark.sql import types as T

# The envelope every topic message arrives in: the body plus the broker's
# timestamp, partition and offset.
ENVELOPE = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("part", T.IntegerType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)
