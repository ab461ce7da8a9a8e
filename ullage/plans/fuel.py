"""Fuel stock, consumption, refuel and loss queries at tank, depot and fleet level."""

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics import consumption, fleet, stock
from ullage.operators.steady import build_steady_series
from ullage.plans import shared_sql as sql
from ullage.sources.datasets import load

_CONSUMED = "round(coalesce(-sum(step) FILTER (step <= 6), 0), 2) AS consumed_liters"


def daily_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opening, closing, minimum, maximum and time-weighted mean level per tank-day."""
    return stock.build_daily_summary(load(spark, data_dir, "fuel_readings"))


DAILY_LEVEL_SUMMARY_SQL = f"""
WITH {sql.LEVELS_CTES},
held AS (
    SELECT *, lead(server_date_time, 1, reading_date + INTERVAL 1 DAY) OVER (
        PARTITION BY tank_id, reading_date ORDER BY server_date_time
    ) AS held_until, {sql.seconds_between_sql("server_date_time", "held_until")} AS held_s
    FROM levels
)
SELECT tank_id, reading_date, sum(readings)::BIGINT AS readings,
       arg_min(fuel_level, server_date_time) AS opening_level,
       arg_max(fuel_level, server_date_time) AS closing_level,
       min(fuel_level) AS min_level, max(fuel_level) AS max_level,
       sum(fuel_level * held_s) / sum(held_s) AS mean_level
FROM held GROUP BY 1, 2
"""


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the liters consumed and refilled per tank-day."""
    return consumption.compute_daily_consumption(_load_steady_series(spark, data_dir))


DAILY_CONSUMPTION_SQL = f"""
WITH {sql.STEADY_SERIES_CTES}
SELECT tank_id, CAST(quarter_start AS DATE) AS reading_date, {_CONSUMED},
       round(coalesce(sum(step) FILTER (step > 6), 0), 2) AS refilled_liters
FROM steady GROUP BY 1, 2
"""


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refuel events in the noisy readings and return their time range and volume."""
    return consumption.detect_refuel_events(_load_steady_series(spark, data_dir))


REFUEL_EVENTS_SQL = f"""
WITH {sql.STEADY_SERIES_CTES},
rises AS (
    SELECT *, place - row_number() OVER (PARTITION BY tank_id ORDER BY place) AS run
    FROM steady WHERE step > 6
)
SELECT tank_id, min(previous_start) AS start_time, max(quarter_start) AS end_time,
       round(arg_min(liters - step, place), 2) AS liters_before,
       round(arg_max(liters, place), 2) AS liters_after, round(sum(step), 2) AS liters_added
FROM rises GROUP BY tank_id, run
"""


def sudden_drain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level drops too fast to be engine consumption, such as thefts or leaks."""
    return consumption.detect_sudden_drains(_load_steady_series(spark, data_dir))


SUDDEN_DRAIN_EVENTS_SQL = f"""
WITH {sql.STEADY_SERIES_CTES},
suspects AS (
    SELECT s.tank_id, s.quarter_start, max(e.liters - s.liters) AS lost,
           s.place - row_number() OVER (PARTITION BY s.tank_id ORDER BY s.place) AS run
    FROM steady s JOIN steady e ON e.tank_id = s.tank_id AND e.quarter_start < s.quarter_start
     AND e.quarter_start >= s.quarter_start - INTERVAL 60 MINUTE
    GROUP BY s.tank_id, s.quarter_start, s.place HAVING lost > 12
)
SELECT tank_id, min(quarter_start) AS start_time, max(quarter_start) AS end_time,
       round(max(lost), 2) AS liters_lost
FROM suspects GROUP BY tank_id, run
"""


def low_fuel_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a tank's level was below its reserve threshold."""
    readings = load(spark, data_dir, "fuel_readings")
    return stock.low_fuel_episodes(readings, load(spark, data_dir, "tanks"))


LOW_FUEL_EPISODES_SQL = f"""
WITH {sql.LEVELS_CTES},
marked AS (
    SELECT *, fuel_level < coalesce(reserve_liters, 10) AS low,
           count(*) FILTER (NOT low) OVER w AS run, lead(server_date_time) OVER w AS next_time
    FROM levels LEFT JOIN tanks USING (tank_id)
    WINDOW w AS (PARTITION BY tank_id ORDER BY server_date_time)
)
SELECT tank_id, min(server_date_time) AS start_time, max(server_date_time) AS end_time,
       last(next_time ORDER BY server_date_time) AS recovered_at, min(fuel_level) AS min_level
FROM marked WHERE low GROUP BY tank_id, run
"""


def depot_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day fuel stock per depot, forward-filling tanks with no readings that day."""
    return stock.compute_depot_stock(
        load(spark, data_dir, "fuel_readings"), load(spark, data_dir, "tanks")
    )


DEPOT_DAILY_STOCK_SQL = f"""
WITH {sql.LEVELS_CTES},
stocks AS (
    SELECT tank_id, stock_date, max(reading_date) < stock_date AS carried,
           arg_max(fuel_level, server_date_time) AS liters
    FROM (SELECT DISTINCT reading_date AS stock_date FROM points)
    JOIN levels ON reading_date <= stock_date GROUP BY 1, 2
)
SELECT {sql.DEPOT_EXPR} AS depot, stock_date, count(*) AS tanks,
       count(*) FILTER (carried) AS carried_tanks, round(sum(liters), 2) AS stock_liters
FROM stocks LEFT JOIN tanks USING (tank_id) GROUP BY 1, 2
"""


def top_consumers_by_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tanks by fuel consumption for each depot and month."""
    return consumption.rank_top_consumers(
        _load_steady_series(spark, data_dir), load(spark, data_dir, "tanks")
    )


TOP_CONSUMERS_BY_DEPOT_SQL = f"""
WITH {sql.STEADY_SERIES_CTES},
monthly AS (
    SELECT {sql.DEPOT_EXPR} AS depot, strftime(quarter_start, '%Y%m')::INTEGER AS yyyymm, tank_id,
           {_CONSUMED}
    FROM steady LEFT JOIN tanks USING (tank_id) GROUP BY 1, 2, 3
)
SELECT depot, yyyymm,
       row_number() OVER (PARTITION BY depot, yyyymm ORDER BY consumed_liters DESC, tank_id)::INT
           AS place,
       tank_id, consumed_liters
FROM monthly QUALIFY place <= 5
"""


def approx_liters_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate low, middle and high quantiles of liters across the fleet per day."""
    return fleet.compute_liters_quantiles(load(spark, data_dir, "fuel_readings"))


def _load_steady_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_steady_series(load(spark, data_dir, "fuel_readings"))
