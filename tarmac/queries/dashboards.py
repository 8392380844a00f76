"""Dashboard queries: trends, hotspots, causes and the route network."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import causes, centrality, hotspots, propagation, sketches, trends
from tarmac.queries.cleaning import cast_sql
from tarmac.queries.reports import (
    DELAY_METRICS_SQL,
    DISRUPTION_METRICS_SQL,
    DISTANCE_METRIC_SQL,
)
from tarmac.sources.dataset import flight_history, raw_flights


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and monthly flight counts and mean delays across all carriers."""
    return trends.delay_trend(flight_history(spark, data_dir))


DELAY_TREND_SQL = f"""
    SELECT GRAIN, PERIOD, count(*) AS TOTAL_FLIGHTS, {DELAY_METRICS_SQL}
    FROM (SELECT 'day' AS GRAIN, FL_DATE AS PERIOD, * FROM flight_history
          UNION ALL SELECT 'month', date_trunc('month', FL_DATE)::date, * FROM flight_history)
    GROUP BY ALL"""


def carrier_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's seven-day rolling mean arrival delay."""
    return trends.rolling_delay(flight_history(spark, data_dir))


CARRIER_ROLLING_DELAY_SQL = """
    SELECT DISTINCT ON (OP_CARRIER, FL_DATE)
           OP_CARRIER, FL_DATE, count(*) OVER span AS FLIGHTS_7D, avg(ARR_DELAY) OVER span AS AVG_ARR_DELAY_7D
    FROM flight_history
    WINDOW span AS (PARTITION BY OP_CARRIER ORDER BY FL_DATE RANGE INTERVAL 6 DAYS PRECEDING)"""


def carrier_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly delay, cancellation rate and distance year over year."""
    return trends.year_over_year(flight_history(spark, data_dir))


CARRIER_YEAR_OVER_YEAR_SQL = f"""
    WITH months AS (
        SELECT OP_CARRIER, YEAR, MONTH, avg(ARR_DELAY) AS AVG_ARR_DELAY,
               count(*) FILTER (CANCELLED = 1) / count(*) * 100 AS CANC_PERC, {DISTANCE_METRIC_SQL}
        FROM flight_history GROUP BY ALL)
    SELECT this.*, past.AVG_ARR_DELAY AS PREV_AVG_ARR_DELAY, past.CANC_PERC AS PREV_CANC_PERC,
           past.TOTAL_DISTANCE AS PREV_TOTAL_DISTANCE
    FROM months this LEFT JOIN months past
      ON past.OP_CARRIER IS NOT DISTINCT FROM this.OP_CARRIER
     AND past.YEAR = this.YEAR - 1 AND past.MONTH = this.MONTH"""


def carrier_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers within each month by ascending mean arrival delay."""
    return trends.monthly_ranking(flight_history(spark, data_dir))


CARRIER_MONTHLY_RANKING_SQL = """
    WITH arrivals AS (
        SELECT *, avg(ARR_DELAY) OVER (PARTITION BY YEAR, MONTH) AS month_mean
        FROM flight_history WHERE OP_CARRIER IS NOT NULL AND ARR_DELAY IS NOT NULL)
    SELECT OP_CARRIER, YEAR, MONTH, count(*) AS N_ARRIVALS, avg(ARR_DELAY) AS AVG_ARR_DELAY,
           (rank() OVER (PARTITION BY YEAR, MONTH ORDER BY avg(ARR_DELAY)))::int AS DELAY_RANK,
           max(month_mean) AS MONTH_AVG_ARR_DELAY
    FROM arrivals GROUP BY OP_CARRIER, YEAR, MONTH"""


def airport_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay metrics per departure airport."""
    return hotspots.delay_hotspots(flight_history(spark, data_dir))


AIRPORT_DELAY_HOTSPOTS_SQL = f"""
    SELECT ORIGIN, count(*) AS TOTAL_FLIGHTS, {DELAY_METRICS_SQL}, avg(IS_DELAY) * 100 AS DELAY_PERC
    FROM flight_history GROUP BY ALL"""


def route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays, cancellations, diversions and miles per route at the four time grains."""
    return hotspots.route_reports(flight_history(spark, data_dir))


ROUTE_REPORTS_SQL = f"""
    SELECT CASE WHEN MONTH IS NOT NULL THEN 'year_month' WHEN YEAR IS NOT NULL THEN 'year'
                WHEN DAYOFWEEK IS NOT NULL THEN 'dayofweek' ELSE 'total' END AS GRAIN,
           ORIGIN, DEST, YEAR, MONTH, DAYOFWEEK, {DELAY_METRICS_SQL}, avg(IS_DELAY) * 100 AS DELAY_PERC,
           {DISRUPTION_METRICS_SQL}, {DISTANCE_METRIC_SQL}
    FROM flight_history GROUP BY ORIGIN, DEST, GROUPING SETS ((), (YEAR), (YEAR, MONTH), (DAYOFWEEK))"""


def hourly_delay_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay and taxi-out time by airport, weekday and scheduled hour."""
    return hotspots.hourly_heatmap(flight_history(spark, data_dir))


HOURLY_DELAY_HEATMAP_SQL = r"""
    SELECT ORIGIN, DAYOFWEEK,
           CASE WHEN CRSDepTime = '2400' THEN 0
                WHEN regexp_full_match(CRSDepTime, '\d{4}') AND CRSDepTime[:2] < '24' AND CRSDepTime[3:] < '60'
                THEN CRSDepTime[:2]::int END AS DEP_HOUR,
           count(*) AS TOTAL_FLIGHTS, avg(DEP_DELAY) AS AVG_DEP_DELAY, avg(TAXI_OUT) AS AVG_TAXI_OUT
    FROM flight_history GROUP BY ALL"""


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by total arrival delay for each carrier and year."""
    return hotspots.worst_routes(flight_history(spark, data_dir))


WORST_ROUTES_SQL = """
    WITH routes AS (
        SELECT OP_CARRIER, YEAR, ORIGIN, DEST, count(*) AS DELAYED_FLIGHTS, sum(ARR_DELAY) AS DELAY_MINUTES
        FROM flight_history WHERE ARR_DELAY > 0 AND OP_CARRIER || ORIGIN || DEST IS NOT NULL GROUP BY ALL)
    SELECT OP_CARRIER, YEAR, (row_number() OVER worst_first)::int AS ROUTE_RANK,
           ORIGIN, DEST, DELAYED_FLIGHTS, DELAY_MINUTES
    FROM routes
    WINDOW worst_first AS (PARTITION BY OP_CARRIER, YEAR ORDER BY DELAY_MINUTES DESC, ORIGIN, DEST)
    QUALIFY ROUTE_RANK <= 10"""


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by the five reported causes."""
    return causes.summarise_delay_causes(flight_history(spark, data_dir))


DELAY_CAUSES_SQL = f"""
    WITH causes AS (
        SELECT OP_CARRIER, YEAR, MONTH, unnest({list(causes.DELAY_CAUSES)}) AS CAUSE,
               unnest([{", ".join(causes.DELAY_CAUSES)}]) AS late
        FROM flight_history),
    totals AS (
        SELECT OP_CARRIER, YEAR, MONTH, CAUSE, count(*) FILTER (late > 0) AS N_FLIGHTS,
               coalesce(sum(late) FILTER (late > 0), 0) AS DELAY_MINUTES
        FROM causes GROUP BY ALL)
    SELECT *, DELAY_MINUTES / nullif(sum(DELAY_MINUTES) OVER carrier_month, 0) * 100 AS SHARE_PERC
    FROM totals WINDOW carrier_month AS (PARTITION BY OP_CARRIER, YEAR, MONTH)"""


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly cancellations by reason."""
    return causes.summarise_cancellation_reasons(flight_history(spark, data_dir))


CANCELLATION_REASONS_SQL = """
    WITH reasons AS (
        SELECT OP_CARRIER, YEAR, MONTH,
               CASE CANCELLATION_CODE WHEN 'A' THEN 'carrier' WHEN 'B' THEN 'weather' WHEN 'C' THEN 'nas'
                                      WHEN 'D' THEN 'security' ELSE 'unknown' END AS REASON,
               count(*) AS CANC_COUNT
        FROM flight_history WHERE CANCELLED = 1 GROUP BY ALL)
    SELECT *, CANC_COUNT / sum(CANC_COUNT) OVER (PARTITION BY OP_CARRIER, YEAR, MONTH) * 100 AS SHARE_PERC
    FROM reasons"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail arrival delays per carrier and month, which the mean alone does not show."""
    return sketches.delay_percentiles(flight_history(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of routes, flight numbers and legs per carrier and year."""
    return sketches.estimate_distinct_flights(flight_history(spark, data_dir))


def airport_delay_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's centrality by the delayed traffic that reaches it across the route network."""
    return centrality.compute_delay_centrality(flight_history(spark, data_dir))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay through each aircraft's daily flight sequence back to the root flight."""
    return propagation.find_delay_chains(raw_flights(spark, data_dir))


DELAY_PROPAGATION_CHAINS_SQL = rf"""
    WITH RECURSIVE flights AS (
        SELECT Tail_Number AS tail, {cast_sql("FlightDate", "date")} AS FL_DATE, CRSDepTime, Origin, Dest,
               coalesce(max({cast_sql("ArrDelay", "double")}), 0) AS late,
               coalesce(max({cast_sql("LateAircraftDelay", "double")}), 0) AS inherited
        FROM raw_flights
        WHERE FL_DATE IS NOT NULL AND regexp_full_match(CRSDepTime, '\d{{4}}')
          AND Tail_Number <> '' AND Origin <> '' AND Dest <> ''
        GROUP BY ALL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY tail, FL_DATE ORDER BY CRSDepTime, Origin, Dest) AS n
        FROM flights),
    continuing AS (
        SELECT f.* FROM numbered f JOIN numbered p ON (p.tail, p.FL_DATE, p.n + 1) = (f.tail, f.FL_DATE, f.n)
        WHERE f.inherited > 0 AND p.late > 0 AND p.Dest = f.Origin),
    chains AS (
        SELECT tail, FL_DATE, n AS root, n, Dest, 0::double AS inherited
        FROM numbered ANTI JOIN continuing USING (tail, FL_DATE, n)
        UNION ALL
        SELECT f.tail, f.FL_DATE, c.root, f.n, f.Dest, f.inherited
        FROM chains c JOIN continuing f ON (c.tail, c.FL_DATE, c.n + 1) = (f.tail, f.FL_DATE, f.n))
    SELECT r.tail AS TAIL_NUMBER, r.FL_DATE, r.CRSDepTime, r.Origin AS ORIGIN, r.Dest AS DEST,
           r.late AS ROOT_ARR_DELAY, count(*)::int AS N_FLIGHTS, arg_max(c.Dest, c.n) AS LAST_DEST,
           sum(c.inherited) AS INHERITED_MINUTES
    FROM chains c JOIN numbered r ON (r.tail, r.FL_DATE, r.n) = (c.tail, c.FL_DATE, c.root)
    GROUP BY ALL HAVING count(*) > 1"""
