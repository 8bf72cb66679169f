"""Compute the result of merging a series of exports into an empty ledger, processing all exports in one batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, min_by, when

from incident_lake.functions.numbers import sum_or_zero
from incident_lake.operators.ledger import new_requests
from incident_lake.settings import Rendering


def aggregate_export_locations(incidents: DataFrame) -> DataFrame:
    """Aggregate to one row per export and location. Each export's invalid records are grouped under the null key."""
    return incidents.groupBy("export_no", "coordinate_key").agg(
        count("*").alias("occurrences"), F.min("source_row").alias("first_source_row")
    )


def count_queue_changes(export_locations: DataFrame) -> DataFrame:
    """Count the locations each export inserts, retains, restores and drops, from ``aggregate_export_locations``.

    The unpartitioned windows run on per-export counts rather than on individual locations.
    """
    export_window = Window.orderBy("export_no")
    last_seen = lag("export_no").over(
        Window.partitionBy("coordinate_key").orderBy("export_no")
    )
    transitions = (
        export_locations.withColumn("last_seen", last_seen)
        .groupBy("export_no", "last_seen")
        .agg(count("coordinate_key").alias("places"))
    )
    previous_export = F.max("export_no").over(
        export_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    location_count = col("places")
    export_counts = (
        transitions.withColumn("preceding", previous_export)
        .groupBy("export_no")
        .agg(
            F.sum(location_count).alias("present"),
            sum_or_zero(when(isnull("last_seen"), location_count)).alias("inserted"),
            sum_or_zero(
                when(col("last_seen") == col("preceding"), location_count)
            ).alias("kept"),
            sum_or_zero(
                when(col("last_seen") < col("preceding"), location_count)
            ).alias("returned"),
        )
    )
    return export_counts.withColumns(
        {
            "dropped": lag("present", 1, 0).over(export_window) - col("kept"),
            "ledger_rows": F.sum("inserted").over(export_window),
        }
    )


def build_final_ledger(
    export_locations: DataFrame, render_settings: Rendering, now: str
) -> DataFrame:
    """Build the final ledger, with counts from the last export and queue positions from each location's first."""
    in_last_export = (
        col("export_no") == export_locations.select(F.max("export_no")).scalar()
    )
    latest_counts = export_locations.withColumn(
        "occurrences", when(in_last_export, col("occurrences")).otherwise(0)
    )
    totals = latest_counts.groupBy("coordinate_key").agg(
        F.sum("occurrences").alias("occurrences"),
        min_by("first_source_row", "export_no").alias("first_source_row"),
    )
    return new_requests(totals, render_settings, now)
