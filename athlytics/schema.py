"""Schemas of the data lake tables, as DDL strings."""

READING_COLUMNS = (
    "event_uuid",
    "athlete_id",
    "timestamp",
    "heart_rate",
    "speed",
    "location",
)
TEXT_FIELDS = ("event_uuid", "athlete_id", "timestamp", "location")
NUMBER_FIELDS = ("heart_rate", "speed")
ROSTER_COLUMNS = ("athlete_id", "name", "country")
SILVER_COLUMNS = (*READING_COLUMNS, "name", "country")

READING_SCHEMA = "event_uuid string, athlete_id string, timestamp string, heart_rate double, speed double, location string"
BRONZE_SCHEMA = f"{READING_SCHEMA}, landed_at timestamp_ntz"
SILVER_SCHEMA = f"{READING_SCHEMA}, name string, country string"
ROSTER_SCHEMA = "athlete_id string, name string, country string"
ROSTER_UPLOAD_SCHEMA = "file_id bigint, uploaded_at timestamp_ntz, body string"
BRONZE_LINE_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, line string"
)
MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, broker_time timestamp_ntz, msg_key binary, msg_value binary"

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "bronze_lines": BRONZE_LINE_SCHEMA,
    "bronze_telemetry": BRONZE_SCHEMA,
    "warehouse_telemetry": SILVER_SCHEMA,
    "athletes": ROSTER_SCHEMA,
    "roster_files": ROSTER_UPLOAD_SCHEMA,
}
