"""Logistic models for absence and missing school type. Both train on earlier batches and hold out the latest one."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from scoregap.codes import MAX_SCORE, NOT_STATED
from scoregap.functions.labels import COHORT_FILTERS
from scoregap.functions.parsing import parse_integer
from scoregap.functions.scores import clip
from scoregap.functions.text import literal
from scoregap.layers.silver import HAS_ALL_SCORES, cleaned_candidates
from scoregap.operators.frames import aggregate, with_columns, project
from scoregap.operators.staging import create_temp_dir, stage
from scoregap.schema import SCORES
from scoregap.sources.tables import read_table


def _latest_batch_year(df: DataFrame) -> str:
    return literal(aggregate(df, [], latest="max(batch_year)").first().latest)


def _fit_predict(
    train_df: DataFrame,
    inference_df: DataFrame,
    feature_cols: Sequence[str],
    hash_bits: int,
    shrinkage: float,
) -> DataFrame:
    """Fit a logistic regression on the boolean `label`, weighted by `weight`, and add `probability` to `inference_df`.

    Feature hashing keeps the model size fixed and handles null or unseen categories. `shrinkage` is the precision
    of a normal prior on the coefficients (L2 regularization). It shrinks rare categories towards the average, and
    its effect decreases as the training set grows.
    """
    class_totals = aggregate(
        train_df, [], yes="sum(if(label, weight, 0))", no="sum(if(label, 0, weight))"
    ).first()
    if not (class_totals.yes and class_totals.no):
        positives = class_totals.yes or 0
        negatives = class_totals.no or 0
        return with_columns(
            inference_df,
            probability=literal((positives + 1) / (positives + negatives + 2)),
        )

    hasher = FeatureHasher(
        numFeatures=2**hash_bits, inputCols=list(feature_cols), outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=shrinkage / (class_totals.yes + class_totals.no),
        standardization=False,
        tol=1e-4,
    )
    # Save and reload the model to drop its training summary, which holds the session and can't be sent to executors.
    temp_dir = create_temp_dir(inference_df.sparkSession, "model")
    estimator.fit(hasher.transform(with_columns(train_df, label="double(label)"))).save(
        f"{temp_dir.path}/logistic"
    )
    model = LogisticRegressionModel.load(f"{temp_dir.path}/logistic")
    temp_dir.remove()
    return model.transform(hasher.transform(inference_df)).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def predict_absence(raw_df: DataFrame) -> DataFrame:
    """Return an absence flag (any score missing) and its predicted probability for each raw row of the latest batch.

    The model uses only registration features: income letter, school code, state and municipality. Training rows are
    pre-aggregated, so training cost scales with the number of feature combinations rather than candidates.
    """
    feature_cols = ["q006", "school_code", "sg_uf_prova", "co_municipio_prova"]
    labeled_df = with_columns(
        raw_df,
        school_code=f"string({parse_integer('tp_escola')})",
        label=f"{HAS_ALL_SCORES} IS NOT TRUE",
    )
    latest_year = _latest_batch_year(raw_df)
    train_df = stage(
        aggregate(
            labeled_df.filter(f"batch_year < {latest_year}"),
            [*feature_cols, "label"],
            weight="count(*)",
        )
    ).frame
    holdout_df = labeled_df.filter(f"batch_year = {latest_year}").select(
        "row_id", "label", *feature_cols
    )
    predictions_df = _fit_predict(
        train_df, holdout_df, feature_cols, hash_bits=15, shrinkage=20
    )
    return project(
        predictions_df, "row_id", is_absent="label", absence_probability="probability"
    )


def impute_school_type(silver: DataFrame) -> DataFrame:
    """Predict the private school probability from scores, income and state where the school type is not stated.

    The latest batch's public and private candidates are also scored, marked 'held_out', for model evaluation.
    """
    feature_cols = [*SCORES, "renda_codigo", "uf"]
    scaled_scores = {score: f"{clip(score)} / {MAX_SCORE / 10} - 5" for score in SCORES}
    label_expr = (
        f"if(tipo_escola = {literal(NOT_STATED)}, NULL, {COHORT_FILTERS['private']})"
    )
    staged_df = stage(
        silver.select("row_id", "batch_year", "tipo_escola", *feature_cols)
    ).frame
    latest_year = _latest_batch_year(staged_df)
    features_df = with_columns(
        staged_df.filter("tipo_escola IS NOT NULL"), **scaled_scores, label=label_expr
    )

    train_df = with_columns(
        features_df.filter(f"label IS NOT NULL AND batch_year < {latest_year}"),
        weight="1L",
    )
    inference_df = features_df.filter(f"label IS NULL OR batch_year = {latest_year}")
    return project(
        _fit_predict(train_df, inference_df, feature_cols, hash_bits=12, shrinkage=1),
        "row_id",
        row_role="if(label IS NULL, 'imputed', 'held_out')",
        is_private="label",
        private_probability="probability",
    )


def absence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a missing score for each row in the latest batch of `candidates`."""
    return predict_absence(read_table(spark, data_dir, "candidates"))


def school_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the private school probability for cleaned candidates with no stated school type."""
    return impute_school_type(cleaned_candidates(spark, data_dir))
