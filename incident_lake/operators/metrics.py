"""Binary classification metrics.

``compute_confusion_counts`` aggregates scored rows into four counts per group in one pass; all other metrics are
derived from those counts. ``by`` lists the grouping columns, such as the model or the fold, and may be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from incident_lake.functions.numbers import percentage, share
from incident_lake.settings import DISPATCH_THRESHOLD

# Dispatch thresholds to compare, and the display names of labels 0 and 1 in reports.
COMPARED_THRESHOLDS = (0.3, 0.37, 0.4, 0.5, 0.6, 0.7)
CLASS_NAMES = ("Sem Vítimas", "Com Vítimas")
_CLASS_METRICS = ("precision", "recall", "f1")


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1], excluding unknown outcomes and scoring failures."""
    return score_log.filter(col("label").isin(0, 1) & col("score").between(0.0, 1.0))


def dispatches(
    score_column: str = "score", threshold: float = DISPATCH_THRESHOLD
) -> Column:
    """Return whether the predicted probability of victims meets the dispatch threshold."""
    return col(score_column) >= threshold


def _confusion_count_columns(predicted: Column) -> list[Column]:
    actual = col("label") == 1
    return [
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    ]


def compute_confusion_counts(
    scored: DataFrame, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group by comparing predictions with the ``label`` column."""
    return scored.groupBy(*by).agg(*_confusion_count_columns(predicted))


def _class_metric_columns(label: int) -> dict[str, Column]:
    tp, fp, fn = map(col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
        "support": tp + fn,
        "occurs": tp + fp + fn > 0,
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``row_count``, ``accuracy``, ``balanced_accuracy``, ``precision``, ``recall`` and ``f1``.

    Undefined metrics are 0, and balanced accuracy averages only over classes with non-zero support.
    """
    negative = _class_metric_columns(0)
    positive = _class_metric_columns(1)
    row_count = negative["support"] + positive["support"]
    num_classes = (negative["support"] > 0).cast("int") + (
        positive["support"] > 0
    ).cast("int")
    return counts.withColumns(
        {
            "row_count": row_count,
            "accuracy": share(col("tp") + col("tn"), row_count),
            "balanced_accuracy": share(
                negative["recall"] + positive["recall"], num_classes
            ),
            **{name: positive[name] for name in _CLASS_METRICS},
        }
    )


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion matrix to one row per (actual, predicted) pair, including zero counts."""
    cells = expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, row_count)"
    )
    return counts.select(*by, cells)


def per_class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus accuracy and macro and weighted averages."""
    class_metrics = counts.select(
        *by,
        (col("tp") + col("tn")).alias("right"),
        *(
            struct(
                *(
                    value.alias(name)
                    for name, value in _class_metric_columns(label).items()
                )
            ).alias(column)
            for label, column in enumerate(("no", "yes"))
        ),
    )
    negative, positive = col("no"), col("yes")
    row_count = negative["support"] + positive["support"]
    num_classes = negative["occurs"].cast("int") + positive["occurs"].cast("int")

    def build_summary_entry(entry: str, **metrics: Column) -> Column:
        values = (
            metrics.get(name, lit(None).cast("double")).alias(name)
            for name in _CLASS_METRICS
        )
        return struct(
            *values,
            row_count.alias("support"),
            lit(True).alias("occurs"),
            lit(entry).alias("entry"),
        )

    macro = {
        name: share(negative[name] + positive[name], num_classes)
        for name in _CLASS_METRICS
    }
    weighted = {
        name: share(
            negative[name] * negative["support"] + positive[name] * positive["support"],
            row_count,
        )
        for name in _CLASS_METRICS
    }
    entries = array(
        *(
            metrics.withField("entry", lit(name))
            for metrics, name in zip((negative, positive), CLASS_NAMES)
        ),
        build_summary_entry("accuracy", f1=share(col("right"), row_count)),
        build_summary_entry("macro avg", **macro),
        build_summary_entry("weighted avg", **weighted),
    )
    return (
        class_metrics.select(*by, inline(entries))
        .filter("occurs")
        .select(*by, "entry", *_CLASS_METRICS, "support")
    )


def summarise_dispatch_impact(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report confusion counts as dispatch outcomes: attended (TP), missed (FN), needless (FP), withheld (TN)."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return counts.select(
        *by,
        (tp + fp + fn + tn).alias("total"),
        tp.alias("attended"),
        percentage(tp, tp + fn, 1).alias("attended_pct"),
        tn.alias("rightly_withheld"),
        fp.alias("needless"),
        percentage(fp, fp + tn, 1).alias("needless_pct"),
        fn.alias("missed"),
        percentage(fn, tp + fn, 1).alias("missed_pct"),
    )


def compare_thresholds(
    scored: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = COMPARED_THRESHOLDS,
    default_threshold: float = DISPATCH_THRESHOLD,
) -> DataFrame:
    """Compute metrics and error counts at each threshold in a single pass over the scores."""
    counts = (
        struct(
            lit(float(threshold)).alias("threshold"),
            *_confusion_count_columns(dispatches(threshold=threshold)),
        )
        for threshold in thresholds
    )
    sweep = (
        scored.groupBy(*by)
        .agg(array(*counts).alias("sweep"))
        .select(*by, inline("sweep"))
    )
    is_default = (col("threshold") == default_threshold).alias("is_default")
    return with_metrics(sweep).select(
        *by, "threshold", "accuracy", *_CLASS_METRICS, "fn", "fp", is_default
    )


def spread(stddev: Column) -> Column:
    """Return twice the standard deviation, treating floating-point noise as 0."""
    return when(2 * stddev >= 1e-9, 2 * stddev).otherwise(0.0)


def summarise_folds(fold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each metric's mean and spread across a group's folds, given one row of confusion counts per fold."""
    scores = with_metrics(fold_counts).unpivot(
        list(by), ["accuracy", *_CLASS_METRICS], "metric", "value"
    )
    # Sum the folds in a fixed order so floating-point results are deterministic.
    sorted_scores = scores.repartition(*by, "metric").sortWithinPartitions("value")
    return sorted_scores.groupBy(*by, "metric").agg(
        count("*").cast("int").alias("folds"),
        avg("value").alias("mean_score"),
        spread(stddev_pop("value")).alias("spread"),
    )
