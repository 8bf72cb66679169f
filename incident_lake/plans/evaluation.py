"""Evaluation queries for each model in the score log. Rows without a label or a valid score are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, isnotnull, to_date, trunc

from incident_lake.operators import metrics, roc
from incident_lake.sources.tables import read_table

_MODEL = ["model_name"]


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        _read_valid_scores(spark, data_dir), metrics.dispatches(), _MODEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for the victims label at the dispatch threshold."""
    return metrics.unpivot_confusion_counts(
        _load_confusion_counts(spark, data_dir), _MODEL
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy, precision, recall and F1 at the dispatch threshold."""
    return metrics.with_metrics(_load_confusion_counts(spark, data_dir)).drop(
        "tp", "fp", "fn", "tn"
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages."""
    return metrics.per_class_report(_load_confusion_counts(spark, data_dir), _MODEL)


def dispatch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise predictions as victims attended, victims missed and unnecessary dispatches."""
    return metrics.summarise_dispatch_impact(
        _load_confusion_counts(spark, data_dir), _MODEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics across six dispatch thresholds."""
    return metrics.compare_thresholds(_read_valid_scores(spark, data_dir), _MODEL)


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of four metrics across validation folds, treating scores above 0.5 as positive."""
    fold_scores = _read_valid_scores(spark, data_dir).filter(isnotnull("fold"))
    return metrics.summarise_folds(
        metrics.compute_confusion_counts(
            fold_scores, col("score") > 0.5, [*_MODEL, "fold"]
        ),
        _MODEL,
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve, with one point per distinct score."""
    return roc.curve_points(_read_valid_scores(spark, data_dir), _MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return roc.area_under_curve(_read_valid_scores(spark, data_dir), _MODEL)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly ROC AUC to within 0.003 in a single pass."""
    monthly_scores = _read_valid_scores(spark, data_dir).withColumn(
        "score_month", trunc(to_date("scored_at"), "month")
    )
    monthly_auc = roc.estimate_area(monthly_scores, [*_MODEL, "score_month"])
    return monthly_auc.withColumn("score_month", date_format("score_month", "yyyy-MM"))


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises balanced accuracy and compare it with the default."""
    return roc.best_threshold(_read_valid_scores(spark, data_dir), _MODEL)
