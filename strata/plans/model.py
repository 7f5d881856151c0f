"""Model jobs: feature numbering and vectors, split, forest training, scoring, evaluation, persistence.

The model rows are the silver rows whose income and amount are not NaN. Training
input is written once to a table in the run folder and read back, so the forest's
repeated passes read stored rows instead of re-running the silver aggregate, and a
lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schema
from strata.operators import features as feat
from strata.operators import regression as reg
from strata.functions.bands import age_band, income_band
from strata.operators.silver import clean_purchases, model_rows
from strata.session import run_dir, stash
from strata.sources import landing

_KEY = ["purchase_id", "ingested_at"]
_VECS = [f"{c}_vec" for c in schema.CATEGORICAL_FEATURES]
#: Numbers in whole vectors that one task writes.
TASK_NUMBERS = 100_000_000


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_rows(clean_purchases(landing.purchases(spark, source_dir)))


def index_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.label_numbering(_model_rows(spark, source_dir)).select("column_name", "value", "rows", "label_index")


def _tasks(rows: DataFrame, model: feat.FeatureModel) -> int:
    """As many tasks as the rows' whole vectors need: these are as long as there are labels, however small the rows are."""
    numbers = rows.count() * sum(model.sizes.values())
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-numbers // TASK_NUMBERS))


def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = stash(_model_rows(spark, source_dir), "model-rows")
    model = feat.fit_feature_model(rows)
    out = feat.as_arrays(model.transform(rows, _tasks(rows, model)), _VECS)
    return out.select(*_KEY, *_VECS)


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = stash(_model_rows(spark, source_dir), "model-rows")
    model = feat.fit_feature_model(rows)
    out = feat.as_arrays(feat.transform_features(model, rows, _tasks(rows, model)), ["features"])
    return out.select(*_KEY, "features", F.col(schema.LABEL_COLUMN).alias("label"))


def request_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring requests with income and age bands derived as in the silver transform."""
    return landing.score_requests(spark, source_dir).withColumns(
        {"income_category": income_band("income"), "age_group": age_band("age")}
    )


def fit_feature_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the model rows, save the feature model, and apply the saved model to the requests."""
    model = feat.fit_feature_model(_model_rows(spark, source_dir))
    path = run_dir(spark, "feature_model") + "/feature_pipeline"
    model.save(path)
    loaded = feat.FeatureModel.load(spark, path)
    requests = request_rows(spark, source_dir)
    out = feat.as_arrays(feat.transform_features(loaded, requests, _tasks(requests, loaded)), ["features"])
    return out.select("request_id", "features")


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return reg.split_flag(_model_rows(spark, source_dir)).select(*_KEY, "in_train")


def evaluate_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE over the model rows of predicting each row by its product category's mean amount."""
    rows = _model_rows(spark, source_dir)
    return reg.group_mean_rmse(rows)


@dataclass
class TrainedModel:
    feature_model: feat.FeatureModel
    forest: RandomForestRegressionModel
    featured: DataFrame
    folder: str


def train_from_silver(spark: SparkSession, silver: DataFrame, folder: str,
                      num_trees: int = schema.FOREST_TREES, max_depth: int = schema.FOREST_DEPTH) -> TrainedModel:
    """Fit features on all model rows, split, persist the featured rows, and fit the forest on the training rows.

    The model rows are stored once, so fitting the numbering and building the
    features read stored rows instead of re-running the silver aggregate. They are
    spread evenly over the cluster's task slots before that, because each stored
    partition is one task of every later scan, and silver's files differ much in size.
    """
    feature_model, featured = featured_rows(spark, silver, folder)
    forest = reg.train_forest(featured.where("in_train"), num_trees=num_trees, max_depth=max_depth)
    return TrainedModel(feature_model, forest, featured, folder)


def featured_rows(spark: SparkSession, silver: DataFrame, folder: str) -> tuple[feat.FeatureModel, DataFrame]:
    """The feature model of the model rows, and those rows with features, label and split, stored in ``folder``."""
    rows_path = f"{folder}/model_rows"
    model_rows(silver).repartition(spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    feature_model = feat.fit_feature_model(rows)
    featured_path = f"{folder}/featured"
    featured = reg.split_flag(feat.transform_features(feature_model, rows)).select(
        *_KEY, "product_category", "features", schema.LABEL_COLUMN, "in_train"
    )
    featured.write.mode("overwrite").parquet(featured_path)
    return feature_model, spark.read.parquet(featured_path)


def train(spark: SparkSession, source_dir: str, num_trees: int = schema.FOREST_TREES,
          max_depth: int = schema.FOREST_DEPTH) -> TrainedModel:
    silver = clean_purchases(landing.purchases(spark, source_dir))
    return train_from_silver(spark, silver, run_dir(spark, "training"), num_trees, max_depth)


def train_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the forest and return its predictions over the training rows."""
    trained = train(spark, source_dir)
    scored = trained.forest.transform(trained.featured.where("in_train"))
    return scored.select(*_KEY, F.col(schema.LABEL_COLUMN).alias("label"), "prediction")


def training_run(spark: SparkSession, trained: TrainedModel, runs_path: str, models_path: str | None = None) -> DataFrame:
    """Evaluate on the test rows, append the run record to ``runs_path`` and save both models."""
    scored = trained.forest.transform(trained.featured.where(~F.col("in_train")))
    record = reg.rmse(scored).select(
        F.lit(schema.EXPERIMENT).alias("experiment"),
        F.lit(trained.forest.getNumTrees).cast("int").alias("num_trees"),
        F.lit(trained.forest.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        F.lit(trained.featured.where("in_train").count()).alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "rmse",
    )
    record.write.mode("append").parquet(runs_path)
    reg.save_models(trained.feature_model, trained.forest, models_path or f"{trained.folder}/models")
    return record


def training_report(spark: SparkSession, source_dir: str) -> DataFrame:
    trained = train(spark, source_dir)
    runs = f"{trained.folder}/runs"
    training_run(spark, trained, runs)
    return spark.read.parquet(runs)


def _score_requests(spark: SparkSession, source_dir: str, feature_model: feat.FeatureModel,
                    forest: RandomForestRegressionModel) -> DataFrame:
    featured = feat.transform_features(feature_model, request_rows(spark, source_dir))
    return reg.score(forest, featured).select("request_id", "prediction")


def score_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, score every request, write the scores table and read it back."""
    trained = train(spark, source_dir)
    path = f"{trained.folder}/scores"
    _score_requests(spark, source_dir, trained.feature_model, trained.forest).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def persist_and_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score with the models in memory, save and reload both, score again, and pair the results."""
    trained = train(spark, source_dir)
    before_path = f"{trained.folder}/scores_before"
    _score_requests(spark, source_dir, trained.feature_model, trained.forest).write.mode("overwrite").parquet(
        before_path
    )
    models = f"{trained.folder}/models"
    reg.save_models(trained.feature_model, trained.forest, models)
    feature_model, forest = reg.load_models(spark, models)
    after = _score_requests(spark, source_dir, feature_model, forest).withColumnRenamed(
        "prediction", "prediction_after"
    )
    before = spark.read.parquet(before_path).withColumnRenamed("prediction", "prediction_before")
    return before.join(after, "request_id", "full_outer").select(
        "request_id", "prediction_before", "prediction_after"
    )


def tune_forest(spark: SparkSession, source_dir: str, trees: tuple[int, ...] = (20, 100), depths: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Compare forests of several sizes on a quarter of the training rows, and keep the best one.

    The best setting is fitted again to all training rows, saved with its feature model and measured on the
    test rows. Every run is recorded with its settings and error; ties go to fewer trees, then to less depth.
    """
    folder = run_dir(spark, "tuning")
    feature_model, featured = featured_rows(spark, clean_purchases(landing.purchases(spark, source_dir)), folder)
    training = featured.where("in_train").drop("in_train")
    split = reg.split_flag(training, seed=schema.SPLIT_SEED + 1, train_share=0.75)

    def error(forest: RandomForestRegressionModel, rows: DataFrame) -> float | None:
        return reg.rmse(forest.transform(rows)).first()["rmse"]

    settings = [(n, d) for n in sorted(trees) for d in sorted(depths)]
    forests = reg.train_forests(split.where("in_train"), settings)
    runs = [(*setting, error(forest, split.where("not in_train"))) for setting, forest in zip(settings, forests)]
    best = min(runs, key=lambda run: (run[2] is None, run[2]))
    forest = reg.train_forest(training, num_trees=best[0], max_depth=best[1])
    reg.save_models(feature_model, forest, f"{folder}/models")
    test_error = error(forest, featured.where("not in_train"))
    rows = [(schema.EXPERIMENT, *run, run is best, test_error if run is best else None) for run in runs]
    kinds = "experiment string, num_trees int, max_depth int, validation_rmse double, chosen boolean, test_rmse double"
    spark.createDataFrame(rows, kinds).write.mode("append").parquet(f"{folder}/runs")
    return spark.read.parquet(f"{folder}/runs").drop("experiment")
