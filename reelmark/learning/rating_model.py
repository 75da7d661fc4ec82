"""Predict a title's rating from its metadata and the ratings of other titles by its cast and crew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.text import fill_unknown, parse_genres, parse_year
from reelmark.learning import common
from reelmark.operators.credits import DIRECTOR, PERFORMER_CATEGORIES
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.sources import storage
from reelmark.sources.scratch import materialize, materialize_with_metrics

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
# Pseudocount of titles at the global mean rating added to each person's target encoding.
_SMOOTHING = 3.0
_NUM_HASH_FEATURES = 512
_TARGET_ENCODING_COLUMNS = ("director_record", "cast_record", "crew_record")
_PERSON_STATS_SCHEMA = "nconst string, rated_titles bigint, surplus double"


@dataclass(frozen=True)
class RatingModel:
    """Rating regressor. ``people`` holds each person's training title count and sum of residuals from ``mean``."""

    mean: float
    people: DataFrame
    regression: LinearRegressionModel | None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RatingModel:
        params = storage.read_json(spark, storage.join_uri(folder, "model.json"))
        regression = (
            LinearRegressionModel.load(storage.join_uri(folder, "regression"))
            if params["is_fitted"]
            else None
        )
        return cls(params["mean"], _read_person_stats(spark, folder), regression)

    def predict(self, titles: DataFrame, credits: DataFrame) -> DataFrame:
        """Return ``tconst`` and ``predicted_rating`` for titles that the model was not trained on."""
        roles = _get_primary_roles(credits).withColumn(
            "own_surplus", F.lit(None).cast("double")
        )
        features = _add_target_encodings(
            titles.select("tconst", _feature_tokens()), roles, self.people
        )
        return self._score(features).select("tconst", "predicted_rating")

    def _score(self, features: DataFrame) -> DataFrame:
        if self.regression is None:
            return features.withColumn("predicted_rating", F.lit(self.mean))
        clipped = F.least(
            F.greatest("prediction", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        return self.regression.transform(_assemble_features(features)).withColumn(
            "predicted_rating", clipped
        )


def train_model(
    titles: DataFrame, ratings: DataFrame, credits: DataFrame, folder: str
) -> common.TrainingResult:
    """Train on about 90% of the rated titles, save the model in ``folder``, and predict every title's rating."""
    spark = titles.sparkSession
    is_train = common.in_split(common.TRAIN)
    split = common.data_split(
        F.isnotnull("average_rating"), F.col("tconst").endswith("0")
    )
    train_rating = F.when(is_train, F.col("average_rating"))
    title_features, train_stats = materialize_with_metrics(
        titles.join(ratings, "tconst", "left").select(
            "tconst", split, "average_rating", _feature_tokens()
        ),
        mean=F.avg(train_rating),
        spread=F.max(train_rating) - F.min(train_rating),
    )
    mean = train_stats["mean"] or (LOWEST_RATING + HIGHEST_RATING) / 2

    residuals = title_features.filter(is_train).select(
        "tconst", (F.col("average_rating") - mean).alias("own_surplus")
    )
    roles = materialize(
        lookup(
            _get_primary_roles(credits),
            residuals,
            "tconst",
            "left",
            find_hot_keys(credits, "tconst"),
        )
    )
    person_stats = (
        roles.filter(F.isnotnull("own_surplus"))
        .groupBy("nconst")
        .agg(F.count("*").alias("rated_titles"), F.sum("own_surplus").alias("surplus"))
    )
    person_stats.write.parquet(storage.join_uri(folder, "people"))
    person_stats = _read_person_stats(spark, folder)
    features = materialize(_add_target_encodings(title_features, roles, person_stats))

    regression = None
    # Skip fitting if the training ratings are constant, since the mean already predicts them exactly.
    if train_stats["spread"]:
        estimator = LinearRegression(
            labelCol="average_rating", regParam=0.02, solver="normal"
        )
        regression = estimator.fit(_assemble_features(features.filter(is_train)))
        regression.save(storage.join_uri(folder, "regression"))
    storage.write_json(
        spark,
        storage.join_uri(folder, "model.json"),
        {"mean": mean, "is_fitted": regression is not None},
    )

    scored = RatingModel(mean, person_stats, regression)._score(features)
    predictions = scored.select(
        "tconst", "data_split", "average_rating", "predicted_rating"
    )
    metrics = predictions.filter(common.in_split(common.TEST)).agg(
        F.count("*").alias("test_rows"),
        _root_mean_squared_error(F.col("predicted_rating")).alias("rmse"),
        _root_mean_squared_error(F.lit(mean)).alias("baseline_rmse"),
    )
    return common.save_report(predictions, metrics.first().asDict(), folder)


def _feature_tokens() -> Column:
    """Encode a title's metadata as categorical tokens. A missing or invalid field gets its own token."""
    minutes = F.col("runtime_minutes").try_cast("int")
    fields = {
        "type": fill_unknown("title_type"),
        "adult": F.col("is_adult") == "1",
        "decade": F.floor(parse_year("start_year") / 10),
        "length": F.when(minutes > 0, F.floor(2 * F.log2(minutes))),
    }
    tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.array(*tokens), parse_genres("genres")).alias("traits")


def _get_primary_roles(credits: DataFrame) -> DataFrame:
    """Return one row per title and person, with their primary role as an index into ``_TARGET_ENCODING_COLUMNS``."""
    role = (
        F.when(F.col("category") == DIRECTOR, 0)
        .when(F.col("category").isin(*PERFORMER_CATEGORIES), 1)
        .otherwise(2)
    )
    return credits.groupBy("tconst", "nconst").agg(F.min(role).alias("role"))


def _add_target_encodings(
    titles: DataFrame, roles: DataFrame, person_stats: DataFrame
) -> DataFrame:
    """Add the smoothed mean rating residual of each title's cast and crew, averaged by role.

    The encoding is leave-one-out: a training title's own rating is excluded to prevent target leakage.
    """
    other_title_count = F.col("rated_titles") - F.isnotnull("own_surplus").cast("int")
    encoding = F.zeroifnull(
        (F.col("surplus") - F.zeroifnull("own_surplus"))
        / (other_title_count + _SMOOTHING)
    )
    role_aggs = [
        F.avg(F.when(F.col("role") == role, encoding)).alias(name)
        for role, name in enumerate(_TARGET_ENCODING_COLUMNS)
    ]
    hot_keys = find_hot_keys(roles, "nconst")
    encodings = (
        lookup(roles, person_stats, "nconst", "left", hot_keys)
        .groupBy("tconst")
        .agg(*role_aggs)
    )
    return titles.join(encodings, "tconst", "left").fillna(
        0.0, list(_TARGET_ENCODING_COLUMNS)
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    hashed = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
    ).transform(features)
    return VectorAssembler(
        inputCols=["hashed", *_TARGET_ENCODING_COLUMNS], outputCol="features"
    ).transform(hashed)


def _read_person_stats(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PERSON_STATS_SCHEMA).parquet(
        storage.join_uri(folder, "people")
    )


def _root_mean_squared_error(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(prediction - F.col("average_rating"), 2)))
