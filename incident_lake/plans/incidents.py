"""Queries over incident records: data quality, the victims label and categorical features."""

from pyspark.sql import DataFrame, SparkSession

from incident_lake.operators import features
from incident_lake.operators.encoding import feature_list
from incident_lake.operators.ordering import take_first_by_key
from incident_lake.sources.scratch import resolve_output_dir
from incident_lake.sources.tables import INCIDENT_TEXT_COLUMNS, read_table
from incident_lake.sources.versions import Output


def _read_categories(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return features.with_categories(read_table(spark, data_dir, "incidents")).select(
        "source_row", *columns
    )


def incident_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records exactly as they were loaded."""
    return take_first_by_key(read_table(spark, data_dir, "incidents"), "source_row", 10)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, missing-value markers, populated values and distinct values in each text column."""
    return features.profile_missing_values(
        read_table(spark, data_dir, "incidents"), INCIDENT_TEXT_COLUMNS
    )


def severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity class and victims label of each classified record."""
    return features.filter_labelled(read_table(spark, data_dir, "incidents")).select(
        "source_row", "severity", "label"
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hour, time-of-day bucket, dangerous-hour flag and weekend flag."""
    return _read_categories(
        spark, data_dir, "hora", "faixa_horaria", "horario_perigoso", "fim_de_semana"
    )


def region_and_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's region and simplified road layout."""
    return _read_categories(spark, data_dir, "regiao", "tracado_simplificado")


def cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's free-text cause to a cause group."""
    return _read_categories(spark, data_dir, "causa_agrupada")


def incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table: the label and fourteen categorical features for each classified record."""
    return features.build_modelling_table(read_table(spark, data_dir, "incidents"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the classified records with and without victims."""
    return features.class_shares(severity_labels(spark, data_dir))


def severity_by_region_and_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of incidents with victims and the most frequent cause, by region and time-of-day bucket."""
    return features.summarize_victims(
        incident_features(spark, data_dir), ["regiao", "faixa_horaria"]
    )


def category_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini impurity of the label for each level of each categorical feature."""
    return features.level_impurity(incident_features(spark, data_dir))


def feature_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the model's ordered feature list."""
    output = Output(spark, f"{resolve_output_dir(spark, output_dir)}/features")
    return output.replace(feature_list(incident_features(spark, data_dir)))
