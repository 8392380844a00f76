"""PageRank of airports over the network of delayed flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null
from tarmac.runtime import reliable_checkpoint
from tarmac.schema import ROUTE_KEYS

_ITERATIONS_PER_CHECKPOINT = 6
_MAX_CHECKPOINTS = 200


def compute_delay_centrality(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of delayed flights.

    Each airport distributes a ``damping`` fraction of its score over its outgoing edges, or uniformly
    if it has none; the rest is distributed uniformly. Scores sum to 1, and each is within the relative
    ``tolerance`` of the exact solution. Flights are scanned once; the iteration runs on route counts.
    """
    delayed_flights = flights.filter(
        (F.col("ARR_DELAY") > 0) & all_not_null(ROUTE_KEYS)
    )
    route_counts = reliable_checkpoint(
        delayed_flights.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("flights"))
    )
    airports = _aggregate_airport_traffic(route_counts)
    scores = _run_power_iteration(
        reliable_checkpoint(_build_weighted_edges(route_counts, airports)),
        damping,
        tolerance,
    )
    return airports.join(scores, "AIRPORT")


def _aggregate_airport_traffic(route_counts: DataFrame) -> DataFrame:
    endpoints = route_counts.unpivot("flights", list(ROUTE_KEYS), "end", "AIRPORT")
    departures, arrivals = (
        F.sum(F.when(F.col("end") == key, F.col("flights")).otherwise(0))
        for key in ROUTE_KEYS
    )
    return endpoints.groupBy("AIRPORT").agg(
        departures.alias("DELAYED_DEPARTURES"), arrivals.alias("DELAYED_ARRIVALS")
    )


def _build_weighted_edges(route_counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Weight each route by its share of the origin's departures and add a zero-weight self-loop per airport.

    Self-loops, marked by a non-null ``dead_end``, keep airports without incoming edges in the iteration
    and give each airport access to its previous score.
    """
    route_edges = route_counts.join(
        airports, F.col("ORIGIN") == F.col("AIRPORT")
    ).select(
        *ROUTE_KEYS, (F.col("flights") / F.col("DELAYED_DEPARTURES")).alias("share")
    )
    self_loops = airports.select(
        *(F.col("AIRPORT").alias(key) for key in ROUTE_KEYS),
        F.lit(0.0).alias("share"),
        (F.col("DELAYED_DEPARTURES") == 0).alias("dead_end"),
    )
    return route_edges.unionByName(self_loops, allowMissingColumns=True)


def _run_power_iteration(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration on scores that average about 1, then normalise them to sum to 1.

    ``base_score``, the uniform contribution from teleportation and dangling nodes, is updated only at
    checkpoints. Its value affects only the scale of the solution. Once no score changes by more than
    a given fraction of it in one iteration, that fraction bounds every score's relative error.
    """
    is_self_loop = F.col("dead_end").isNotNull()
    scores = edges.filter(is_self_loop).select("ORIGIN", F.lit(1.0).alias("score"))
    base_score = 1 - damping
    for _ in range(_MAX_CHECKPOINTS):
        agg_exprs = (
            (base_score + damping * F.sum(F.col("share") * F.col("score"))).alias(
                "score"
            ),
            F.max(F.when(is_self_loop, F.col("score"))).alias("previous"),
            F.max("dead_end").alias("dead_end"),
        )
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = edges.join(scores.select("ORIGIN", "score"), "ORIGIN")
            scores = (
                contributions.groupBy("DEST")
                .agg(*agg_exprs)
                .withColumnRenamed("DEST", "ORIGIN")
            )
        scores = reliable_checkpoint(scores)
        total_score, max_delta, next_base_score = scores.agg(
            F.sum("score"),
            F.max(F.abs(F.col("score") - F.col("previous"))),
            F.avg(
                F.col("score") * F.when(F.col("dead_end"), 1.0).otherwise(1 - damping)
            ),
        ).first()
        # Reserve half of the tolerance for error in the total used for normalisation.
        if total_score is None or max_delta <= base_score * tolerance / 2:
            return scores.select(
                F.col("ORIGIN").alias("AIRPORT"),
                (F.col("score") / total_score).alias("SCORE"),
            )
        base_score = next_base_score
    raise RuntimeError(
        f"scores did not settle in {_MAX_CHECKPOINTS * _ITERATIONS_PER_CHECKPOINT} steps"
    )
