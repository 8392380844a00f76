"""Flight metric definitions shared by reports, dashboards and streams.

Each metric is derived from additive totals. Flights can therefore be aggregated once at a fine
grain, and any coarser grain or sliding window computed from that small table without another scan.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BASE_AGGREGATES = {
    "flights": "count(*)",
    "departures": "count(DEP_DELAY)",
    "departure_minutes": "sum(DEP_DELAY)",
    "arrivals": "count(ARR_DELAY)",
    "arrival_minutes": "sum(ARR_DELAY)",
    "labelled": "count(IS_DELAY)",
    "delayed": "sum(IS_DELAY)",
    "taxi_outs": "count(TAXI_OUT)",
    "taxi_out_minutes": "sum(TAXI_OUT)",
    "cancellations": "count_if(CANCELLED = 1)",
    "diversions": "count_if(DIVERTED = 1)",
    "cancelled_flags": "sum(CANCELLED)",
    "diverted_flags": "sum(DIVERTED)",
    "miles": "sum(DISTANCE)",
}


class _Metric(NamedTuple):
    total: str
    per: str | None = None
    scale: int = 1

    @property
    def sql(self) -> str:
        return (
            f"try_divide({self.total}, {self.per}) * {self.scale}"
            if self.per
            else self.total
        )


_METRICS = {
    "TOTAL_FLIGHTS": _Metric("flights"),
    "N_ARRIVALS": _Metric("arrivals"),
    "AVG_DEP_DELAY": _Metric("departure_minutes", per="departures"),
    "AVG_ARR_DELAY": _Metric("arrival_minutes", per="arrivals"),
    "AVG_TAXI_OUT": _Metric("taxi_out_minutes", per="taxi_outs"),
    "DELAY_PERC": _Metric("delayed", per="labelled", scale=100),
    "CANC_COUNT": _Metric("cancellations"),
    "CANC_PERC": _Metric("cancellations", per="flights", scale=100),
    "DIV_COUNT": _Metric("diversions"),
    "DIV_PERC": _Metric("diversions", per="flights", scale=100),
    "TOTAL_CANCELLED": _Metric("cancelled_flags"),
    "TOTAL_DIVERTED": _Metric("diverted_flags"),
    "TOTAL_DISTANCE": _Metric("miles"),
}

DELAY = ("AVG_DEP_DELAY", "AVG_ARR_DELAY")
DISRUPTION = ("CANC_PERC", "CANC_COUNT", "DIV_PERC", "DIV_COUNT", "TOTAL_FLIGHTS")
DISTANCE = ("TOTAL_DISTANCE",)
MONTHLY_STATS = (*DELAY, "TOTAL_CANCELLED", "TOTAL_DIVERTED", *DISTANCE)

TIME_GRAINS = {
    "total": (),
    "year": ("YEAR",),
    "year_month": ("YEAR", "MONTH"),
    "dayofweek": ("DAYOFWEEK",),
}


def get_required_totals(metrics: Iterable[str]) -> list[str]:
    """Return the names of the totals required to compute ``metrics``."""
    required = {
        name
        for metric in metrics
        for name in (_METRICS[metric].total, _METRICS[metric].per)
    }
    return [name for name in _BASE_AGGREGATES if name in required]


def from_totals(metric: str) -> Column:
    """Return the expression that computes ``metric`` from a row of totals."""
    return F.expr(f"{_METRICS[metric].sql} AS {metric}")


def aggregate_totals(
    flights: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute the totals required by ``metrics`` per group, with partial aggregation before the shuffle."""
    return flights.groupBy(*keys).agg(
        *(
            F.expr(f"{_BASE_AGGREGATES[name]} AS {name}")
            for name in get_required_totals(metrics)
        )
    )


def aggregate_metrics(
    flights: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``metrics`` per group of flights or events. Supports batch and streaming DataFrames."""
    return aggregate_totals(flights, keys, metrics).select(
        *keys, *map(from_totals, metrics)
    )


def roll_up(
    totals: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``metrics`` per group from finer-grained ``aggregate_totals`` output."""
    return (
        totals.groupBy(*keys)
        .agg(*_sum_expressions(metrics))
        .select(*keys, *map(from_totals, metrics))
    )


def roll_up_grains(
    totals: DataFrame, grains: Mapping[str, Sequence[str]], metrics: Sequence[str]
) -> DataFrame:
    """Roll up totals to several named grains in one pass. GRAIN holds the name; unused keys are null."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    names_by_grouping_id = []
    for name, grain in grains.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        names_by_grouping_id += [F.lit(grouping_id).cast("long"), F.lit(name)]
    return (
        totals.groupingSets([list(grain) for grain in grains.values()], *keys)
        .agg(
            F.create_map(*names_by_grouping_id)[F.grouping_id()].alias("GRAIN"),
            *_sum_expressions(metrics),
        )
        .select("GRAIN", *keys, *map(from_totals, metrics))
    )


def _sum_expressions(metrics: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in get_required_totals(metrics)]
