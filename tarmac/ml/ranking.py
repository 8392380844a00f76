"""Rank flights by predicted risk for a daily watch list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.derived import all_not_null, calendar_parts
from tarmac.ml.linear import LinearModel, score
from tarmac.schema import LEG_KEYS

CANDIDATE_COLUMNS = (*LEG_KEYS, "DISTANCE")


def rank_flights_by_risk(
    flights: DataFrame, model: LinearModel | None, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` distinct flights by margin for each date, or no rows if there is no model.

    Candidates are counted separately from the ranking. This lets Spark apply the top-N limit within
    each partition before the shuffle, so no task has to sort a full day of flights.
    """
    candidates = (
        flights.select(*CANDIDATE_COLUMNS)
        .filter(all_not_null(CANDIDATE_COLUMNS) & F.lit(model is not None))
        .distinct()
    )
    daily_counts = candidates.groupBy("FL_DATE").agg(F.count("*").alias("N_CANDIDATES"))
    risk_window = Window.partitionBy("FL_DATE").orderBy(
        F.desc("MARGIN"), *CANDIDATE_COLUMNS[1:]
    )
    return (
        score(candidates.withColumns(calendar_parts("FL_DATE")), model)
        .withColumn("RISK_RANK", F.row_number().over(risk_window))
        .filter(F.col("RISK_RANK") <= top_n)
        .join(daily_counts, "FL_DATE")
        .select(
            "FL_DATE", "RISK_RANK", "N_CANDIDATES", *CANDIDATE_COLUMNS[1:], "MARGIN"
        )
    )
