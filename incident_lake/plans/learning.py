"""Queries over encoded training rows: splitting, scaling, balancing, resampling and decision trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from incident_lake.functions.vectors import to_sparse, width_of
from incident_lake.jobs.training import balance, cross_validate
from incident_lake.operators import oversampling, sampling, scaling
from incident_lake.operators.forest import tree_rules
from incident_lake.operators.neighbours import APPROXIMATE_SLACK, nearest_neighbours
from incident_lake.operators.splits import screen_features
from incident_lake.sources.scratch import resolve_output_dir, checkpoint_frame
from incident_lake.sources.tables import read_table
from incident_lake.sources.versions import Output


def _read_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_vectors")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_training_vectors(spark, data_dir).select("row_id", "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of each class for testing."""
    return sampling.split_by_label(_read_labels(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of all rows for testing, without stratification."""
    return sampling.split_at_random(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five folds that preserve the class proportions."""
    return sampling.deal_folds(_read_labels(spark, data_dir)).drop("position")


def bootstrap_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each row is drawn in each of 300 bootstrap samples."""
    return sampling.bootstrap_draws(_read_labels(spark, data_dir))


def min_max_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale every feature to [0, 1] and save the fitted ``bounds`` for reuse on new data."""
    training_df = _read_training_vectors(spark, data_dir)
    bounds = Output(spark, f"{resolve_output_dir(spark, output_dir)}/bounds").replace(
        scaling.feature_bounds(training_df)
    )
    return scaling.scale(training_df, bounds).withColumnRenamed("features", "scaled")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours of each row within the minority class."""
    training_df = _read_training_vectors(spark, data_dir)
    return nearest_neighbours(oversampling.minority(training_df), width_of(training_df))


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority row, pruning the least promising cells."""
    training_df = _read_training_vectors(spark, data_dir)
    return nearest_neighbours(
        oversampling.minority(training_df),
        width_of(training_df),
        slack=APPROXIMATE_SLACK,
    )


def minority_oversampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Balance the classes with synthetic rows and write the before and after class counts to ``balancing``."""
    training_df = _read_training_vectors(spark, data_dir)
    balanced_df = checkpoint_frame(
        oversampling.oversample(training_df, width_of(training_df))
    )
    Output(spark, f"{resolve_output_dir(spark, output_dir)}/balancing").replace(
        oversampling.balance_report(balanced_df)
    )
    return balanced_df


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold with the lowest weighted Gini impurity for each feature."""
    return screen_features(_read_training_vectors(spark, data_dir))


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a deterministic decision tree on all rows and features and return its nodes."""
    training_df = _read_training_vectors(spark, data_dir)
    return tree_rules(
        checkpoint_frame(
            training_df.withColumn("features", to_sparse(col("features")))
        ),
        width_of(training_df),
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's five-fold cross-validation F1 scores on the balanced data, with their mean and spread."""
    training_df = _read_training_vectors(spark, data_dir)
    num_features = width_of(training_df)
    return cross_validate(balance(training_df, num_features), num_features).drop(
        "accuracy", "precision", "recall"
    )
