"""Declared schemas of the raw dialer exports and of the history table.

Raw exports are read with these schemas instead of inferring them, so a
missing or retyped column fails the read instead of changing results.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "array<date>": ArrayType(DateType()),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "array<string>": ArrayType(StringType()),
}


def struct_of(columns: str) -> StructType:
    """Schema from ``"name type, name type"``; every column nullable."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

CALL_LOG = struct_of(
    "call_center string, uniqueid string, lead_id bigint, campaign_id string, "
    "call_date timestamp_ntz, length_in_sec int, status string, phone_number string, "
    "user string, user_group string, term_reason string, alt_dial string, comments string"
)

AGENT_LOG = struct_of(
    "call_center string, agent_log_id bigint, user string, server_ip string, "
    "event_time timestamp_ntz, lead_id bigint, campaign_id string, pause_sec int, "
    "wait_sec int, talk_sec int, dispo_sec int, dead_sec int, status string, "
    "sub_status string, user_group string"
)

DIALER_USERS = struct_of(
    "call_center string, user string, full_name string, user_level int, "
    "user_group string, active string"
)

ACCOUNT_CHANGES = struct_of(
    "call_center string, change_id bigint, changed_at timestamp_ntz, action string, "
    "user string, full_name string, user_group string, active string"
)

SYSTEM_STATUSES = struct_of(
    "call_center string, status string, status_name string, selectable string, "
    "human_answered string, sale string, customer_contact string"
)

CAMPAIGN_STATUSES = struct_of(
    "call_center string, campaign_id string, status string, status_name string, "
    "human_answered string, sale string"
)

REGISTRY = struct_of(
    "pr string, server_ip string, activate_report string, live_date string, "
    "dialer_url string, portal_url string, changed string"
)

SHEET_HEADERS = struct_of(
    "source string, exported_at timestamp, header array<string>"
)

REPORT_SHEETS = struct_of("book string, title string, position int")

#: Column order and types of one scorecard row, as stored in history.
SCORECARD = struct_of(
    "call_center string, agent_id string, full_name string, total_calls bigint, "
    "human_answered_calls bigint, drop_calls bigint, booked_calls bigint, "
    "answering_machine_calls bigint, adc_calls bigint, average_wait_sec double, "
    "log_date date, total_dialer_time double"
)

SCORECARD_COLUMNS = SCORECARD.fieldNames()

#: Scorecard key: one row per agent name and day within a tenant.
SCORECARD_KEY = ["call_center", "log_date", "agent_id", "full_name"]

#: History partition columns, outermost first.
HISTORY_PARTITIONS = ["log_date", "call_center"]

RAW_TABLES = {
    "call_log": CALL_LOG,
    "agent_log": AGENT_LOG,
    "dialer_users": DIALER_USERS,
    "account_changes": ACCOUNT_CHANGES,
    "system_statuses": SYSTEM_STATUSES,
    "campaign_statuses": CAMPAIGN_STATUSES,
    "registry": REGISTRY,
    "sheet_headers": SHEET_HEADERS,
    "report_sheets": REPORT_SHEETS,
}
