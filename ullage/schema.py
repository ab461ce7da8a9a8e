"""Column names and explicit schemas. The library never uses schema inference."""

TANK_COL = "tank_id"
TIME_COL = "server_date_time"
VOLTAGE_COL = "analog_in1"
LEVEL_COL = "fuel_level"
DATE_COL = "reading_date"
MONTH_COL = "yyyymm"

READING_COLUMNS = (TANK_COL, TIME_COL, VOLTAGE_COL)
MAX_VOLTAGE = 65535

READING_FIELDS = "tank_id bigint, server_date_time timestamp_ntz, analog_in1 int"
_WORKBOOK_FIELDS = "workbook_id bigint, tank_id bigint, sheet_name string, row_no int, cells array<string>"

TABLE_SCHEMAS = {
    "fuel_readings": f"{READING_FIELDS}, stored_at timestamp_ntz",
    "sensor_messages": (
        "topic_partition bigint, msg_offset bigint, block_id bigint, "
        "appended_at timestamp_ntz, tank_id bigint, payload string"
    ),
    "workbook_rows": _WORKBOOK_FIELDS,
    "typed_workbook_rows": _WORKBOOK_FIELDS,
    "level_requests": (
        "request_id bigint, tank_id bigint, target_date_time timestamp_ntz, "
        "requested_at timestamp_ntz"
    ),
    "dip_checks": (
        "check_id bigint, tank_id bigint, checked_at timestamp_ntz, analog_in1 int, "
        "measured_liters double"
    ),
    "tanks": (
        "tank_id bigint, depot string, curve_id bigint, reserve_liters double, service_note string"
    ),
    "calibration_knots": "curve_id bigint, analog_in1 int, liters double",
}
