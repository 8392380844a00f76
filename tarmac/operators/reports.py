"""The 13 per-carrier reports: three metric families at four time grains, and the delay streaks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import metrics
from tarmac.operators.streaks import to_daily_delay, longest_streak

METRIC_FAMILIES = {
    "delay": metrics.DELAY,
    "canc_div": metrics.DISRUPTION,
    "dist": metrics.DISTANCE,
}
STREAK_REPORT = "s_max_consec_delay_year_carrier"


@dataclass(frozen=True)
class Report:
    """A report ready to publish. Row IDs are generated if ``id_columns`` is empty."""

    name: str
    rows: DataFrame
    id_columns: tuple[str, ...] = ()


def report_name(family: str, grain: str) -> str:
    """Return a report's published name, without the job's prefix."""
    return f"s_{family}_{grain}_carrier"


def build_carrier_report(flights: DataFrame, family: str, grain: str) -> DataFrame:
    """Compute one family of metrics per carrier and period.

    Distance reports exclude groups whose distances are all null; other reports keep every group.
    """
    if family == "dist":
        flights = flights.filter(F.col("DISTANCE").isNotNull())
    return metrics.aggregate_metrics(
        flights, ("OP_CARRIER", *metrics.TIME_GRAINS[grain]), METRIC_FAMILIES[family]
    )


def sort_report(report: DataFrame, grain: str) -> DataFrame:
    """Sort a report in ascending order by the grain's time keys, then by carrier."""
    return report.orderBy(*metrics.TIME_GRAINS[grain], "OP_CARRIER")


def aggregate_daily_carrier_totals(flights: DataFrame) -> DataFrame:
    """Compute the totals required by all 13 reports per carrier and date, in a single scan."""
    all_metrics = [metric for family in METRIC_FAMILIES.values() for metric in family]
    return metrics.aggregate_totals(
        flights, ("OP_CARRIER", "FL_DATE", "YEAR", "MONTH", "DAYOFWEEK"), all_metrics
    )


def build_all_reports(daily_totals: DataFrame, ordered: bool = False) -> list[Report]:
    """Build the 13 reports from ``aggregate_daily_carrier_totals`` output.

    If ``ordered`` is true, the disruption and distance reports are sorted.
    """
    reports = []
    for grain, time_keys in metrics.TIME_GRAINS.items():
        for family, family_metrics in METRIC_FAMILIES.items():
            report_df = metrics.roll_up(
                daily_totals, ("OP_CARRIER", *time_keys), family_metrics
            )
            if family == "dist":
                report_df = report_df.filter(F.col("TOTAL_DISTANCE").isNotNull())
            if ordered and family != "delay":
                report_df = sort_report(report_df, grain)
            reports.append(
                Report(
                    report_name(family, grain),
                    report_df,
                    () if time_keys else ("OP_CARRIER",),
                )
            )
    daily_delays = to_daily_delay(
        metrics.roll_up(daily_totals, ("OP_CARRIER", "FL_DATE"), ["AVG_ARR_DELAY"])
    )
    return [*reports, Report(STREAK_REPORT, longest_streak(daily_delays))]
