"""The rating statistics as SQL text over named views.

Teams that keep their statistics as SQL can run these statements unchanged; Catalyst plans
them exactly like the DataFrame operators in ``reelstats.operators.stats``. Months come
from the registered SQL month function, so the time zone is an argument of the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.time import register_month_function

RATINGS_PER_MOVIE = "SELECT mid, count(*) AS cnt FROM {ratings} GROUP BY mid"

RATINGS_PER_MOVIE_AND_MONTH = """
SELECT mid, count(*) AS count, yearmonth
FROM (SELECT mid, {month_fn}(`timestamp`, '{zone}') AS yearmonth FROM {ratings})
GROUP BY yearmonth, mid
"""

AVERAGE_PER_MOVIE = "SELECT mid, avg(score) AS avg FROM {ratings} GROUP BY mid"


def statistics_by_sql(
    spark: SparkSession, ratings: DataFrame, zone: str = "UTC", view: str = "ratings_view"
) -> dict[str, DataFrame]:
    """Register ``ratings`` as a view and return the three rating statistics computed by
    SQL text: ratings per movie, per movie and month, and average score."""
    ratings.createOrReplaceTempView(view)
    month_fn = register_month_function(spark)
    return {
        "rate_more_movies": spark.sql(RATINGS_PER_MOVIE.format(ratings=view)),
        "rate_more_recently_movies": spark.sql(
            RATINGS_PER_MOVIE_AND_MONTH.format(ratings=view, month_fn=month_fn, zone=zone)
        ),
        "average_movies": spark.sql(AVERAGE_PER_MOVIE.format(ratings=view)),
    }
