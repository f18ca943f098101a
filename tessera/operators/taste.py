"""A rating model: the general mean, how much better each movie is liked, and how much kinder each user is.

Both deviations are learned in turns, each from what the others leave unexplained, and are drawn towards 0
where there are few ratings. The model is two tables and can be saved and used by later jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.session import write_aside
from tessera.sources.ratings import MAX_STARS, MIN_STARS

ROUNDS = 3
#: A deviation counts as if so many more ratings without any had been seen.
CAUTION = {"movie_id": 5.0, "user_id": 5.0}


@dataclass
class TasteModel:
    mean: float
    movies: DataFrame  # movie_id, movie_part
    users: DataFrame  # user_id, user_part

    def save(self, path: str) -> None:
        self.movies.write.parquet(f"{path}/movies")
        self.users.write.parquet(f"{path}/users")
        self.movies.sparkSession.createDataFrame([(self.mean,)], "mean double").coalesce(1).write.parquet(f"{path}/mean")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TasteModel:
        return TasteModel(spark.read.parquet(f"{path}/mean").first()["mean"], spark.read.parquet(f"{path}/movies"), spark.read.parquet(f"{path}/users"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted``, from 1 to 5. Unknown movies and users count as average."""
        known = lookup_join(lookup_join(rows, self.movies, "movie_id", "left"), self.users, "user_id", "left")
        stars = F.lit(self.mean) + F.coalesce("movie_part", F.lit(0.0)) + F.coalesce("user_part", F.lit(0.0))
        return known.withColumn("predicted", F.greatest(F.lit(float(MIN_STARS)), F.least(F.lit(float(MAX_STARS)), stars))).select(*rows.columns, "predicted")


def learn_taste(ratings: DataFrame, rounds: int = ROUNDS) -> TasteModel:
    """Learn from rows (movie_id, user_id, rating). Without any, every prediction is the middle of the scale."""
    ratings = write_aside(ratings.select("movie_id", "user_id", F.col("rating").cast("double").alias("rating")), "training-ratings")
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean = (MIN_STARS + MAX_STARS) / 2
    users = ratings.select("user_id", F.lit(0.0).alias("user_part")).limit(0)

    def part(key: str, others: DataFrame, other: str, name: str, other_part: str) -> DataFrame:
        left = lookup_join(ratings, others, other, "left")
        rest = F.sum(F.col("rating") - mean - F.coalesce(other_part, F.lit(0.0)))
        return write_aside(left.groupBy(key).agg((rest / (F.count(F.lit(1)) + CAUTION[key])).alias(name)), name)

    for _ in range(rounds):
        movies = part("movie_id", users, "user_id", "movie_part", "user_part")
        users = part("user_id", movies, "movie_id", "user_part", "movie_part")
    return TasteModel(mean, movies, users)
