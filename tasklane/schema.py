"""Declared schemas of the task tables and the names shared by every job.

Times are wall-clock values without a zone (``TIMESTAMP_NTZ``): they are
compared and subtracted as written and never move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The task table and the recurring templates share these 19 columns.
TASK_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("task_group", T.StringType()),
        T.StructField("subgroup", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("recurring", T.BooleanType()),
        T.StructField("interval_days", T.IntegerType()),
        T.StructField("due_at", T.TimestampNTZType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("estimated_time", T.StringType()),
        T.StructField("logged_hours", T.DoubleType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("completed_at", T.TimestampNTZType()),
    ]
)

# Create commands, one row per delivery (a command may be delivered twice).
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("task", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("task_group", T.StringType()),
        T.StructField("subgroup", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("recurring", T.BooleanType()),
        T.StructField("interval_text", T.StringType()),
        T.StructField("due_text", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("estimated_time", T.StringType()),
    ]
)

# Button clicks: start, pause or complete on a task name.
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("action_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("task", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# List selections: a zero-based position in the owner's ranked list.
PICK_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("pick_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("idx", T.IntegerType()),
    ]
)

EMBED_FIELD = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
)
EMBED = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("fields", T.ArrayType(EMBED_FIELD)),
    ]
)

# Messages of the task channel: list, detail and receipt cards or plain text.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
        T.StructField("embeds", T.ArrayType(EMBED)),
    ]
)

TASK_COLUMNS = [f.name for f in TASK_SCHEMA.fields]

# A task name is looked up per owner: clicks and templates address tasks by it.
PAIR = ["owner_id", "task"]
# A task row is identified by the command that defined it and its creation.
ROW_KEY = ["owner_id", "request_id", "seq"]

# The six statuses of the task model, in their declared order.
STATUSES = ["Not Started", "In Progress", "Pending", "Blocked", "Hiatus", "Completed"]
NOT_STARTED = "Not Started"
IN_PROGRESS = "In Progress"
HIATUS = "Hiatus"
COMPLETED = "Completed"

# Click kinds.
START, PAUSE, COMPLETE = "start", "pause", "complete"
ACTIONS = [START, PAUSE, COMPLETE]

# The interactive list shows at most this many tasks.
LIST_SIZE = 9
