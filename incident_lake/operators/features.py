"""Labels, categorical features and summary statistics for incident records. No derivation rule needs a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from incident_lake.functions import categories as rules
from incident_lake.functions.numbers import percentage, deterministic_sum, sum_or_zero
from incident_lake.functions.text import is_missing_marker, lower_or_empty
from incident_lake.operators.skew import broadcast_if_small
from incident_lake.sources.scratch import checkpoint_frame

# The model's categorical columns, in feature order.
CATEGORICAL_COLUMNS = (
    "dia_semana",
    "uf",
    "causa_agrupada",
    "tipo_acidente",
    "fase_dia",
    "sentido_via",
    "condicao_metereologica",
    "tipo_pista",
    "uso_solo",
    "faixa_horaria",
    "fim_de_semana",
    "regiao",
    "tracado_simplificado",
    "horario_perigoso",
)


def with_severity(incidents: DataFrame) -> DataFrame:
    """Add ``severity`` and ``label``; both are null for unclassified records."""
    classification = col("classificacao_acidente")
    severity = when(
        rules.has_severity(classification), rules.classify_severity(col("_lowered"))
    )
    return (
        incidents.withColumn("_lowered", lower_or_empty(classification))
        .withColumn("severity", severity)
        .withColumn("label", rules.victims_label(col("severity")))
        .drop("_lowered")
    )


def filter_labelled(incidents: DataFrame) -> DataFrame:
    """Return the classified records, with ``severity`` and ``label`` added."""
    return with_severity(
        incidents.filter(rules.has_severity(col("classificacao_acidente")))
    )


def filter_unlabelled(incidents: DataFrame) -> DataFrame:
    """Return the records with unknown severity."""
    return incidents.filter(~rules.has_severity(col("classificacao_acidente")))


def with_categories(incidents: DataFrame) -> DataFrame:
    """Add the hour column ``hora`` and the ``CATEGORICAL_COLUMNS``, none of which is ever null."""
    temp_columns = {
        "_cause": lower_or_empty("causa_acidente"),
        "_layout": lower_or_empty("tracado_via"),
    }
    hour = col("hora")
    derived_columns = {
        "causa_agrupada": rules.classify_cause(col("_cause")),
        "faixa_horaria": rules.classify_day_part(hour),
        "fim_de_semana": rules.weekend_flag(lower_or_empty("dia_semana")),
        "regiao": rules.map_state_to_region(col("uf")),
        "tracado_simplificado": rules.classify_road_layout(col("_layout")),
        "horario_perigoso": rules.is_dangerous_hour(hour),
    }
    filled_columns = {
        name: rules.fill_missing_category(col(name))
        for name in CATEGORICAL_COLUMNS
        if name not in derived_columns
    }
    staged = incidents.withColumns(
        {**temp_columns, "hora": rules.parse_hour(col("horario"))}
    )
    return staged.withColumns(derived_columns | filled_columns).drop(*temp_columns)


def build_modelling_table(
    incidents: DataFrame, keep: Sequence[str] = ("source_row", "id")
) -> DataFrame:
    """Return the labelled records with the ``keep`` columns, the label and the categorical features."""
    return with_categories(filter_labelled(incidents)).select(
        *keep, "label", *CATEGORICAL_COLUMNS
    )


def level_counts(df: DataFrame) -> DataFrame:
    """Count rows and rows with victims per level of each categorical feature, in one pass over a modelling table."""
    unpivoted = df.unpivot("label", list(CATEGORICAL_COLUMNS), "category", "level")
    return unpivoted.groupBy("category", "level").agg(
        count("*").alias("row_count"), F.sum("label").alias("victim_rows")
    )


def level_impurity(df: DataFrame) -> DataFrame:
    """Compute the label's Gini impurity per level, and its row-weighted mean per categorical feature."""
    row_count = col("row_count")
    victim_rows = col("victim_rows")
    level_stats = checkpoint_frame(
        level_counts(df).withColumn(
            "gini",
            2 * ((victim_rows / row_count) * ((row_count - victim_rows) / row_count)),
        )
    )
    weighted_means = level_stats.groupBy("category").agg(
        (deterministic_sum(col("gini") * row_count) / F.sum(row_count)).alias(
            "weighted_gini"
        )
    )
    return level_stats.join(
        broadcast_if_small(weighted_means, len(CATEGORICAL_COLUMNS)), "category"
    )


def class_shares(df: DataFrame) -> DataFrame:
    """Return the class distribution as a row count and percentage per label."""
    counts = df.groupBy("label").agg(count("*").alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("percentage", percentage(col("row_count"), total, 2))


def summarize_victims(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's total, victim and weekend incident counts, victim share and most frequent cause."""
    cause_counts = df.groupBy(*group_by, "causa_agrupada").agg(
        count("*").alias("rows"),
        F.sum("label").alias("victims"),
        count_if(col("fim_de_semana") == "Sim").alias("weekend"),
    )
    return cause_counts.groupBy(*group_by).agg(
        F.sum("rows").alias("row_count"),
        F.sum("victims").alias("victim_rows"),
        F.sum("weekend").alias("weekend_rows"),
        (F.sum("victims") / F.sum("rows")).alias("victim_share"),
        min_by("causa_agrupada", struct(-col("rows"), "causa_agrupada")).alias(
            "top_cause"
        ),
    )


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, missing-value markers, non-missing values and distinct non-missing values per text column."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row per column so that every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    is_marker = is_missing_marker(col("value"))
    row_count = col("count")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(isnull("value"), row_count)).alias("null_rows"),
            sum_or_zero(when(is_marker, row_count)).alias("marker_rows"),
            sum_or_zero(when(~is_marker, row_count)).alias("present_rows"),
            count_if(~is_marker).alias("distinct_values"),
        )
    )
