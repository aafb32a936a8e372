"""Table schemas and the fixed values the reports rely on.

Schemas are applied on read; nothing is inferred.  Codes are digit text and
stay strings everywhere: leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Message store export: one row per stored version of a message.
MESSAGES = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("mes_value", T.StringType()),
    T.StructField("create_date", T.StringType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("write_ts", T.TimestampNTZType()),
])

# Workflow change log.
STATUS_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("handler", T.StringType()),
])

# Count table that report runs append to.
COUNT_SNAPSHOTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("warn_count", T.LongType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("created_time", T.StringType()),
    T.StructField("process_status", T.StringType()),
])

# Business catalog that report runs append to.
BUSI_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("busi_code", T.StringType()),
    T.StructField("busi_desc", T.StringType()),
    T.StructField("sys_code", T.StringType()),
])

SYS_ROSTER = T.StructType([
    T.StructField("sys_code", T.StringType()),
    T.StructField("sys_desc", T.StringType()),
])

KEYWORD_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("match_kind", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("ignore_case", T.BooleanType()),
    T.StructField("category", T.StringType()),
])

SCRUB_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("search", T.StringType()),
    T.StructField("replacement", T.StringType()),
    T.StructField("ignore_case", T.BooleanType()),
    T.StructField("priority", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "err_messages": MESSAGES,
    "status_updates": STATUS_UPDATES,
    "count_snapshots": COUNT_SNAPSHOTS,
    "count_archive": COUNT_SNAPSHOTS,
    "busi_catalog": BUSI_CATALOG,
    "sys_roster": SYS_ROSTER,
    "keyword_rules": KEYWORD_RULES,
    "scrub_rules": SCRUB_RULES,
}

# JSON payload fields, in the producer's declaration order, with the
# snake_case column each one becomes once decoded.
PAYLOAD_FIELDS = [
    ("errId", "err_id"),
    ("sysCode", "sys_code"),
    ("busiCode", "busi_code"),
    ("busiDesc", "busi_desc"),
    ("errCode", "err_code"),
    ("errDesc", "err_desc"),
    ("sysErrCode", "sys_err_code"),
    ("sysErrDesc", "sys_err_desc"),
    ("throwableDesc", "throwable_desc"),
    ("createDate", "payload_create_date"),
    ("errLevel", "err_level"),
    ("flag", "flag"),
    ("processStatus", "payload_process_status"),
]

# Report key range: from '10' followed by 28 zeros (inclusive) to '20'
# followed by 28 nines (exclusive), in binary order.  Prefix '11' (invalid
# warnings) sorts inside it; '21' (invalid errors) does not.
KEY_RANGE_LOW = "10" + "0" * 28
KEY_RANGE_HIGH = "20" + "9" * 28

# Severity levels and validity flags encoded in the id.
LEVEL_WARNING = "1"
LEVEL_ERROR = "2"
FLAG_VALID = "0"
FLAG_INVALID = "1"

# Workflow states.
STATUS_UNPROCESSED = "0"
STATUS_IN_PROGRESS = "1"
STATUS_DONE = "2"

# Widths of the three group codes cut from the id at position 3: system,
# system+business, system+business+error; 11 adds the system-error code.
LEVEL_WIDTHS = {"sys": 2, "busi": 5, "err": 8, "sysErr": 11}
REPORT_WIDTHS = (2, 5, 8)

# Shortest id that holds all six code parts.
MIN_ID_LENGTH = 13

# Systems expected to report when no roster table is given.
DEFAULT_ROSTER = "04,05,06,07,08,10,11,12,13,14,15,16,17,18,20,21,22,30,90,93"

# Record type tags of the interchange lines.
TAG_COUNTS = "mesAllProcessReq"
TAG_CATALOG = "busiInfo"

# Text layout of report times.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
