"""A rating predictor trained with DataFrame aggregations.

The model is the classic baseline of collaborative filtering: a global mean
plus a shrunken per-movie offset plus a shrunken per-user offset,

    prediction = mu + b_movie + b_user, clipped to the rating scale,

where ``b_movie = sum(r - mu) / (n_movie + lambda)`` and
``b_user = sum(r - mu - b_movie) / (n_user + lambda)``. Each term is one
``groupBy().agg()`` over the training rows, so training scales with the data
and no group is ever gathered in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_MIN = 0.5
RATING_MAX = 10.0


def holdout_flag(keys: list[str], buckets: int = 10) -> Column:
    """True for a fixed, reproducible 1/``buckets`` share of keys (by hash, not by label)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)) == 0


@dataclass
class BiasModel:
    mu: float
    movie_bias: DataFrame  # imdb_id, b_movie
    user_bias: DataFrame  # user_nickname, b_user

    def predict(self, rows: DataFrame) -> DataFrame:
        pred = F.lit(self.mu) + F.coalesce("b_movie", F.lit(0.0)) + F.coalesce("b_user", F.lit(0.0))
        return (
            rows.join(self.movie_bias, "imdb_id", "left")
            .join(self.user_bias, "user_nickname", "left")
            .withColumn("prediction", F.least(F.lit(RATING_MAX), F.greatest(F.lit(RATING_MIN), pred)))
            .drop("b_movie", "b_user")
        )

    def save(self, path: str) -> None:
        self.movie_bias.write.mode("errorifexists").parquet(f"{path}/movie_bias")
        self.user_bias.write.mode("errorifexists").parquet(f"{path}/user_bias")
        self.movie_bias.sparkSession.createDataFrame([(self.mu,)], "mu double").coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{path}/global_mean")


def train_bias_model(train: DataFrame, label: str = "rating", reg: float = 5.0) -> BiasModel:
    rated = train.select("imdb_id", "user_nickname", F.col(label).cast("double").alias("r"))
    mu = rated.agg(F.avg("r")).first()[0]
    movie_bias = rated.groupBy("imdb_id").agg(
        (F.sum(F.col("r") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_movie")
    ).checkpoint()
    user_bias = (
        rated.join(movie_bias, "imdb_id", "left")
        .groupBy("user_nickname")
        .agg(
            (
                F.sum(F.col("r") - F.lit(mu) - F.coalesce("b_movie", F.lit(0.0)))
                / (F.count(F.lit(1)) + F.lit(reg))
            ).alias("b_user")
        )
        .checkpoint()
    )
    return BiasModel(mu, movie_bias, user_bias)


def rmse(df: DataFrame, label: str, prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(label).cast("double") - prediction, 2)))
