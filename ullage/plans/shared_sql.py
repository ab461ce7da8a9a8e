"""Common table expressions (CTEs) and SQL fragments shared by several queries.

They favour readability over performance, and use a different approach from the library where possible.
"""

LITERS = """
calibrated AS (
    SELECT *, CAST(server_date_time AS DATE) AS reading_date,
           70 - 30 * (least(greatest(analog_in1, 477), 2561) - 477) / 2084
              - 20 * (least(greatest(analog_in1, 2561), 4464) - 2561) / 1903
              - 20 * (least(greatest(analog_in1, 4464), 5836) - 4464) / 1372 AS liters
    FROM readings
)"""

CALIBRATED_CTES = f"readings AS (SELECT * FROM fuel_readings), {LITERS}"

POINTS_CTE = """
points AS (
    SELECT tank_id, reading_date, server_date_time, count(*) AS readings, avg(liters) AS liters
    FROM calibrated GROUP BY ALL
)"""


def seconds_between_sql(start: str, end: str) -> str:
    """Return SQL for the fractional seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def decayed_mean_sql(time_constant_s: object, as_of: str = "p.server_date_time") -> str:
    """Return SQL for the exponentially weighted mean of the earlier points ``e`` at ``as_of``."""
    weight = f"e.readings * exp(-{seconds_between_sql('e.server_date_time', as_of)} / {time_constant_s})"
    return f"sum(e.liters * {weight}) / sum({weight})"


def rounded_level_sql(liters_expr: str) -> str:
    """Return SQL that rounds half-even to two places, using DECIMAL so that ties are exact."""
    return f"round_even(CAST({liters_expr} AS DECIMAL(18, 10)) * 100, 0)::DOUBLE / 100"


EARLIER_POINTS_JOIN = """
points p JOIN points e ON e.tank_id = p.tank_id AND e.reading_date = p.reading_date
                      AND e.server_date_time <= p.server_date_time"""

SMOOTHING_CTES = f"""{POINTS_CTE},
levels AS (
    SELECT p.tank_id, p.reading_date, p.server_date_time, p.readings,
           {decayed_mean_sql(3600)} AS smoothed_liters,
           {rounded_level_sql(decayed_mean_sql(3600))} AS fuel_level
    FROM {EARLIER_POINTS_JOIN}
    GROUP BY 1, 2, 3, 4
)"""

LEVELS_CTES = f"{CALIBRATED_CTES}, {SMOOTHING_CTES}"

MONTH_EXPR = (
    "CAST(year(server_date_time) * 100 + month(server_date_time) AS INTEGER) AS yyyymm"
)

PAYLOAD_EXPR = """'{"ServerDateTime":"' || strftime(server_date_time, '%Y-%m-%d %H:%M:%S.%g')
    || '","AnalogIN1":' || analog_in1 || '}' AS payload"""

DEPOT_EXPR = "coalesce(nullif(lower(trim(depot, ' ')), ''), 'unknown')"

REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT request_id, tank_id, requested_at,
           date_trunc('second', target_date_time) AS target,
           CAST(target_date_time AS DATE) AS target_date
    FROM level_requests
)"""

MATCHES_CTES = f"""{REQUESTS_CTE},
matches AS (
    SELECT r.*, l.server_date_time AS matched_time, l.fuel_level
    FROM requests r ASOF LEFT JOIN levels l
      ON r.tank_id = l.tank_id AND r.target_date = l.reading_date AND r.target <= l.server_date_time
)"""

RESPONSE_EXPRS = """CAST(coalesce(fuel_level, 0) AS FLOAT) AS fuel_level,
    CASE WHEN fuel_level IS NULL THEN 'No Valid Data Available' END AS message"""

STEADY_SERIES_CTES = f"""{CALIBRATED_CTES},
quarters AS (
    SELECT tank_id, time_bucket(INTERVAL 15 MINUTE, server_date_time) AS quarter_start,
           median(liters) AS liters
    FROM calibrated GROUP BY ALL
),
steadied AS (
    SELECT tank_id, quarter_start,
           CASE WHEN count(*) OVER w = 3 THEN median(liters) OVER w ELSE liters END AS liters
    FROM quarters
    WINDOW w AS (
        PARTITION BY tank_id ORDER BY quarter_start ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    )
),
steady AS (
    SELECT *, liters - lag(liters) OVER w AS step, lag(quarter_start) OVER w AS previous_start,
           row_number() OVER w AS place
    FROM steadied WINDOW w AS (PARTITION BY tank_id ORDER BY quarter_start)
)"""

MESSAGES_CTES = r"""
objects AS (
    SELECT *, regexp_extract(payload, '(?s)^\s*(\{.*\})', 1) AS braced FROM sensor_messages
),
members AS (
    SELECT *, CASE WHEN json_valid(braced) THEN braced END AS object,
           json_extract_string(object, '$.ServerDateTime') AS time_text,
           CAST(json_extract(object, '$.AnalogIN1') AS VARCHAR) AS value_text
    FROM objects
),
messages AS (
    SELECT topic_partition, msg_offset, block_id, appended_at, tank_id, payload,
           CASE WHEN regexp_full_match(
               time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}'
           ) THEN try_cast(time_text AS TIMESTAMP) END AS server_date_time,
           CASE WHEN regexp_full_match(value_text, '-?\d+')
                THEN try_cast(value_text AS INTEGER) END AS analog_in1,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
                WHEN object IS NULL THEN 'not_object'
                WHEN server_date_time IS NULL THEN 'bad_time'
                WHEN analog_in1 IS NULL OR analog_in1 NOT BETWEEN 0 AND 65535 THEN 'bad_value'
                WHEN tank_id IS NULL THEN 'no_tank' END AS reason
    FROM members
),
good AS (SELECT * FROM messages WHERE reason IS NULL),
failed_blocks AS (SELECT block_id FROM messages GROUP BY block_id HAVING count(reason) > 10)"""

SHEET_ROWS_CTES = r"""
sheet AS (SELECT DISTINCT * FROM workbook_rows WHERE sheet_name = 'Result 1'),
headers AS (
    SELECT workbook_id, list_position(cells, 'ServerDateTime') AS time_at,
           list_position(cells, 'AnalogIN1') AS value_at
    FROM sheet WHERE row_no = 1 AND time_at > 0 AND value_at > 0
),
picked AS (
    SELECT workbook_id, row_no, tank_id, cells[time_at] AS time_cell, cells[value_at] AS value_cell,
           regexp_replace(time_cell, '^[\s\v]+|[\s\v]+$', '', 'g') AS time_text,
           regexp_replace(value_cell, '^[\s\v]+|[\s\v]+$', '', 'g') AS value_text,
           regexp_extract(
               time_text,
               '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?'
               || '(?: ?(?:Z|([+-])(\d\d):(\d\d)))?$',
               ['digits', 'fraction', 'sign', 'hours', 'minutes']
           ) AS iso
    FROM sheet JOIN headers USING (workbook_id) WHERE row_no > 1
),
parsed AS (
    SELECT workbook_id, row_no, tank_id, time_cell, value_cell,
           CASE WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?')
                THEN try_strptime(time_text, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
                ELSE try_cast(iso.digits || left(iso.fraction, 4) AS TIMESTAMP)
                     - to_hours(coalesce(try_cast(iso.sign || iso.hours AS INTEGER), 0))
                     - to_minutes(coalesce(try_cast(iso.sign || iso.minutes AS INTEGER), 0))
           END AS server_date_time,
           CASE WHEN regexp_full_match(value_text, '[+-]?\d+')
                THEN CAST(try_cast(value_text AS SMALLINT) AS INTEGER) END AS analog_in1,
           CASE WHEN coalesce(time_text, '') = '' OR coalesce(value_text, '') = '' THEN 'blank'
                WHEN server_date_time IS NULL THEN 'bad_timestamp'
                WHEN analog_in1 IS NULL THEN 'bad_value' END AS reason
    FROM picked
),
accepted AS (SELECT * FROM parsed WHERE reason IS NULL),
storable AS (SELECT * FROM accepted WHERE analog_in1 >= 0)"""

# Requires WITH RECURSIVE and a ``settings`` CTE with one row per pair of noise parameters (q, r).
KALMAN_STEPS_CTES = f"""
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER w AS place,
           {seconds_between_sql("lag(server_date_time) OVER w", "server_date_time")} AS s
    FROM points WINDOW w AS (PARTITION BY tank_id, reading_date ORDER BY server_date_time)
),
steps AS (
    SELECT tank_id, reading_date, server_date_time, place, q, r,
           liters AS x, r / readings AS p, NULL::DOUBLE AS loss
    FROM numbered JOIN settings ON place = 1
    UNION ALL
    SELECT tank_id, reading_date, server_date_time, place, q, r,
           x + (liters - x) * v / spread, v * (1 - v / spread),
           ln(spread) + pow(liters - x, 2) / spread
    FROM (
        SELECT n.*, q, r, x, p + q * s AS v, v + r / n.readings AS spread
        FROM steps k JOIN numbered n
          ON n.tank_id = k.tank_id AND n.reading_date = k.reading_date AND n.place = k.place + 1
    )
)"""
