"""Rating prediction and movie recommendation jobs."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import recommend as R
from tessera.plans.common import materialize, output_folder, rounded
from tessera.sources.tables import read_table


def rating_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the model on all but each user's latest rating and predict that rating.

    The model is saved to ``<out>/model``; ``<out>/report`` holds the held-out
    RMSE and the movie-mean baseline's RMSE.
    """
    out = output_folder(spark, output_dir, "rating-model")
    rows = materialize(R.training_ratings(read_table(spark, tables_dir, "ratings")))
    train, held = R.split_latest(rows)
    train, held = materialize(train), materialize(held)
    model = R.fit_rating_model(train)
    model.save(f"{out}/model")
    predicted = materialize(model.predict(held.select("userid", "movieid", "rating")))
    report = [(R.rmse(predicted), R.rmse(R.movie_mean_baseline(train, held)))]
    spark.createDataFrame(report, "rmse DOUBLE, baseline_rmse DOUBLE").write.mode("overwrite").parquet(
        f"{out}/report")
    return predicted.select("userid", "movieid", "rating", rounded("prediction").alias("prediction"))


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, rank: int = 10,
                          seed: int = 7) -> DataFrame:
    """Top k unrated catalog movies per user from ALS factors fitted on every rating.

    Ratings of movies missing from the movies table are left out, so every
    recommendation names a known movie. A movie counts as rated if the user has any
    row for it, also one with an invalid rating.
    """
    movies = read_table(spark, tables_dir, "movies").select("movieid", "title")
    ratings = read_table(spark, tables_dir, "ratings").join(movies.select("movieid"), "movieid", "left_semi")
    rows = materialize(R.training_ratings(ratings))
    users, items = R.dense_ids(rows, "userid", "user"), R.dense_ids(rows, "movieid", "item")
    data = rows.join(users, "userid").join(items, "movieid").select("user", "item", "rating")
    model = ALS(rank=rank, maxIter=10, regParam=0.1, userCol="user", itemCol="item", ratingCol="rating",
                coldStartStrategy="drop", seed=seed).fit(data)
    seen = materialize(ratings.select("userid", "movieid").distinct().join(users, "userid").join(items, "movieid").select("user", "item"))
    recs = R.recommend_unrated(model, seen, k).join(users, "user").join(items, "item")
    return (recs.join(movies, "movieid", "left")
            .select("userid", "rank", "movieid", "title", rounded("score").alias("predicted_rating")))
