"""Movies that a user has not rated and would probably like best.

A rating is predicted as a global mean plus shrunken offsets of the movie, of
the user, and of the user for the movie's director. For most movies the last
offset is zero, and without it every user orders the movies alike. So only two
kinds of movies can be among a user's best: those by directors the user has
rated, which are few, and the first of all others in the common order.

The latter are found by counting. Let r(1) < r(2) < ... be the places in the
common order that the user skips (rated movies and known directors). Then n +
the number of i with r(i) - i < n is the n-th place that is not skipped. No user
is thus joined with all movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.rating_model import RATING_MAX, RATING_MIN, train_bias_model

#: Ratings of a director at which the director's offset counts half.
DIRECTOR_WEIGHT = 5.0


def in_order(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their ``place`` from 1 in the given order, numbered within sorted ranges.

    Only the sizes of the ranges, one row each, are summed in one task.
    """
    ranged = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("range").orderBy(*order)
    numbered = ranged.withColumn("number", F.row_number().over(within)).join(F.broadcast(starts), "range")
    return numbered.withColumn("place", F.col("start") + F.col("number")).drop("range", "number", "start")


def recommend_movies(current: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """(user_nickname, rank, imdb_id, predicted_rating): the ``k`` best unrated movies of every user.

    ``current`` holds one rating per movie and user, ``ratings`` every row ever
    given; a movie with any row of a user is not recommended to that user. Users
    and movies without a rated row in ``current`` are left out. A user with
    fewer than ``k`` unrated movies gets them all.
    """
    examples = current.filter(F.col("rating").isNotNull()).select(
        "imdb_id", "user_nickname", F.col("rating").cast("double").alias("rating"), F.col("movie_director").alias("director")
    ).checkpoint()
    if examples.isEmpty():
        return examples.select("user_nickname", F.lit(0).alias("rank"), "imdb_id", F.col("rating").alias("predicted_rating"))
    model = train_bias_model(examples)
    directors = examples.groupBy("imdb_id").agg(F.max("director").alias("director"))
    movies = in_order(model.movie_bias.join(directors, "imdb_id"), F.desc("b_movie"), F.asc("imdb_id")).checkpoint()
    users = model.user_bias

    rest = F.col("rating") - F.lit(model.mu) - F.col("b_movie") - F.col("b_user")
    liking = (
        examples.drop("director").join(movies.filter("director IS NOT NULL"), "imdb_id").join(users, "user_nickname")
        .groupBy("user_nickname", "director").agg((F.sum(rest) / (F.count(F.lit(1)) + F.lit(DIRECTOR_WEIGHT))).alias("b_director"))
    )
    rated = ratings.join(users, "user_nickname", "left_semi").select("user_nickname", "imdb_id").distinct()
    rated = rated.join(movies.select("imdb_id", "place"), "imdb_id").select("user_nickname", "place", F.lit(True).alias("rated"))
    known = liking.join(movies.select("director", "place"), "director").select("user_nickname", "place", "b_director")
    # A user skips each movie at most once, so the window holds no more rows than there are movies.
    skipped = known.join(rated, ["user_nickname", "place"], "full").checkpoint()
    number = F.row_number().over(Window.partitionBy("user_nickname").orderBy("place"))
    free_before = skipped.select("user_nickname", (F.col("place") - number).alias("free")).filter(F.col("free") < k)
    counts = free_before.groupBy("user_nickname").agg(*[F.count_if(F.col("free") < n).alias(f"n{n}") for n in range(1, k + 1)])
    places = F.explode(F.array(*[F.lit(n).cast("long") + F.coalesce(f"n{n}", F.lit(0)) for n in range(1, k + 1)])).alias("place")
    others = users.join(counts, "user_nickname", "left").select("user_nickname", places, F.lit(0.0).alias("b_director"))
    candidates = others.unionByName(skipped.filter("rated IS NULL").select("user_nickname", "place", "b_director"))

    value = F.lit(model.mu) + F.col("b_movie") + F.col("b_user") + F.col("b_director")
    scored = candidates.join(movies, "place").join(users, "user_nickname").withColumn("value", value)
    best = Window.partitionBy("user_nickname").orderBy(F.desc("value"), "imdb_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "user_nickname", "rank", "imdb_id", F.least(F.lit(RATING_MAX), F.greatest(F.lit(RATING_MIN), "value")).alias("predicted_rating")
    )
