"""Fixed schemas and labels shared by every job.

The tweet table has six columns whose names and order are also the keys, in
order, of each JSON object the jobs write. Only ``userId`` and ``userName``
may be NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Output columns of the tweet table, in output order.
TWEET_COLUMNS = ["tweetId", "text", "userId", "userName", "language", "timestampMs"]

TWEET_SCHEMA = T.StructType(
    [
        T.StructField("tweetId", T.LongType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("userId", T.LongType(), True),
        T.StructField("userName", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("timestampMs", T.LongType(), True),
    ]
)

TWEET_DDL = (
    "tweetId BIGINT, text STRING, userId BIGINT, userName STRING, "
    "language STRING, timestampMs BIGINT"
)

# Top-level keys the decoder reads, in the order records are checked.
# Every other key of a line is ignored.
REQUIRED_KEYS = ["id", "text", "user", "lang", "timestamp_ms"]

# Reasons a raw line is dropped, in the order the checks run; the first
# failing check names the line. A kept line has a NULL reason.
MALFORMED = "malformed"
REASONS = [
    MALFORMED,
    "missing_id",
    "invalid_id",
    "missing_text",
    "invalid_text",
    "missing_user",
    "invalid_user",
    "invalid_user_id",
    "invalid_user_name",
    "missing_lang",
    "invalid_lang",
    "missing_timestamp_ms",
    "invalid_timestamp_ms",
]

# Save modes a write accepts (case is ignored); None means "errorifexists".
SAVE_MODES = ["errorifexists", "error", "overwrite", "append", "ignore"]
