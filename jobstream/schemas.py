"""Field lists and schemas shared by every job."""

from pyspark.sql import types as T

# The six nullable string fields of a posting, in declaration order. This
# order is the order of the encoded JSON message.
POSTING_FIELDS = ("company_name", "post_link", "job", "salary", "location", "deadline")

# Fields of a document-store document, in the store's order; `job` is renamed.
STORE_FIELDS = ("company_name", "job_title", "salary", "deadline", "post_link", "location")

# Fields hashed into a search document id, in this order.
DOC_ID_FIELDS = ("company_name", "post_link", "job", "location")

# Topic name written by the publishers.
DEFAULT_TOPIC = "job-postings"

# A message as a Kafka source yields it; the Parquet topic log uses the same shape.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Headers of a message, where a reader asks for them.
HEADERS = T.StructField("headers", T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])))

# Identity of a message: rows equal on these columns are copies of one message.
MESSAGE_ID = ("topic", "partition", "offset")

# Order in which messages are considered later than one another.
MESSAGE_ORDER = ("timestamp", "partition", "offset")

FEED_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("file", T.StringType(), True),
    T.StructField("crawled_at", T.TimestampType(), True),
    T.StructField("content", T.BinaryType(), True),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.LongType(), True),
    T.StructField("group_id", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("committed_offset", T.LongType(), True),
    T.StructField("committed_at", T.TimestampType(), True),
    T.StructField("metadata", T.StringType(), True),
])
