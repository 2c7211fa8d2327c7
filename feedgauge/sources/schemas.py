"""Schemas of the tables shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# ``time`` is the event time from the device's clock; ``loaded_at`` is the ingestion time.
FEED_ACTIONS_SCHEMA = schema(
    user_id=LONG,
    post_id=LONG,
    action=STRING,
    time=TIMESTAMP,
    gender=INT,
    age=INT,
    os=STRING,
    source=STRING,
    exp_group=INT,
    loaded_at=TIMESTAMP,
)

# ``user_id`` is the sender.
MESSAGE_ACTIONS_SCHEMA = schema(
    user_id=LONG, receiver_id=LONG, time=TIMESTAMP, loaded_at=TIMESTAMP
)

EXPORT_LINES_SCHEMA = schema(line_id=LONG, file_name=STRING, line=STRING)

METRIC_READINGS_SCHEMA = schema(metric=STRING, ts=TIMESTAMP, value=DOUBLE)

# A null ``end_date`` means that the experiment is still running.
EXPERIMENTS_SCHEMA = schema(
    experiment_id=LONG,
    title=STRING,
    start_date=DATE,
    end_date=DATE,
    control_group=INT,
    treatment_group=INT,
)

# The planned allocation of each arm, as a fraction of all users.
EXPERIMENT_PLANS_SCHEMA = schema(
    experiment_id=LONG, control_share=DOUBLE, treatment_share=DOUBLE
)

# ``origin`` is the metric's source. A null ``ended_at`` means that the incident is ongoing.
KNOWN_INCIDENTS_SCHEMA = schema(
    incident_id=LONG,
    origin=STRING,
    metric=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)

SEGMENT_SUMMARY_SCHEMA = schema(
    event_date=DATE,
    gender=STRING,
    os=STRING,
    age=INT,
    views=LONG,
    likes=LONG,
    messages_received=LONG,
    messages_sent=LONG,
    users_received=LONG,
    users_sent=LONG,
)

NOTICES_SCHEMA = schema(notice_key=STRING, channel=STRING, ts=TIMESTAMP, text=STRING)
