"""Visual features of map images, computed from the arrays returned by ``sources.pictures.scan_images``.

Each transform adds columns to the image's single row, so transforms can be chained without a join or a second
decode. Features of an unreadable image are null unless stated otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    explode_outer,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from incident_lake.functions import colour as colours
from incident_lake.functions.numbers import share, sum_or_zero
from incident_lake.functions.text import base_name, file_stem
from incident_lake.kernels.pixels import MODEL_INPUT_SIZE

BASIC_FEATURES = (
    "channels",
    "aspect_ratio",
    "brightness_mean",
    "brightness_std",
    "contrast",
    "red_mean",
    "green_mean",
    "blue_mean",
)
SEGMENTATION_FEATURES = (
    "bg_hue",
    "bg_sat",
    "bg_val",
    "pct_area_construida",
    "pct_vegetacao",
)
TEXTURE_FEATURES = (
    "texture_contrast",
    "texture_homogeneity",
    "texture_energy",
    "texture_correlation",
)
MAP_SHARES = ("prop_via_principal", "prop_vegetacao")

# HSV values are rounded down to multiples of these steps before the mode is taken as the background colour.
_BACKGROUND_STEPS = {"hue": 4, "sat": 8, "val": 8}


def _area() -> Column:
    return col("width").cast("bigint") * col("height")


def _total(
    array_column: str,
    value_fn: Callable[[Column], Column],
    weight_field: str = "pixel_count",
) -> Column:
    """Sum ``value_fn`` over an array, weighting each entry by the pixel or pair count in ``weight_field``."""
    return aggregate(
        array_column,
        lit(0.0),
        lambda acc, entry: acc + value_fn(entry).cast("double") * entry[weight_field],
    )


def _tones(array_column: str) -> Column:
    return transform(
        array_column,
        lambda colour: struct(*colours.to_hsv_columns(colour), colour["pixel_count"]),
    )


def with_file_details(scanned: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``image_id``."""
    path = col("file_path")
    return scanned.withColumns(
        {"file_name": base_name(path), "image_id": file_stem(path)}
    )


def build_colour_table(scanned: DataFrame) -> DataFrame:
    """Return one row per image and colour, with its grey level and HSV values. Requires the ``colours`` measure."""
    colour = col("colour")
    return scanned.select("file_path", explode("colours").alias("colour")).select(
        "file_path",
        "colour.*",
        colours.to_greyscale(colour).alias("grey"),
        *colours.to_hsv_columns(colour),
    )


def with_basic_features(scanned: DataFrame) -> DataFrame:
    """Add the ``BASIC_FEATURES``. Requires the ``colours`` measure."""
    mean = col("_mean")
    variance = (
        _total(
            "colours", lambda colour: F.pow(colours.brightness_units(colour) - mean, 2)
        )
        / _area()
    )
    brightness_levels = transform("colours", colours.brightness_units)
    features = {
        "channels": when(col("readable"), 3),
        "aspect_ratio": col("width") / col("height"),
        "brightness_mean": mean / 10_000,
        "brightness_std": sqrt(variance) / 10_000,
        "contrast": (array_max(brightness_levels) - array_min(brightness_levels))
        / 10_000,
        "red_mean": _total("colours", lambda colour: colour["r"]) / _area(),
        "green_mean": _total("colours", lambda colour: colour["g"]) / _area(),
        "blue_mean": _total("colours", lambda colour: colour["b"]) / _area(),
    }
    with_mean = scanned.withColumn(
        "_mean", _total("colours", colours.brightness_units) / _area()
    )
    return with_mean.withColumns(features).drop("_mean")


def _background(hsv_column: str) -> Column:
    """Return the most frequent quantised HSV colour. Sorting groups equal colours into runs; ties go to the first."""

    def quantise(hsv: Column) -> Column:
        fields = (
            (hsv[name] - hsv[name] % step).alias(name)
            for name, step in _BACKGROUND_STEPS.items()
        )
        return struct(struct(*fields).alias("tone"), hsv["pixel_count"].alias("pixels"))

    def update_mode(acc: Column, entry: Column) -> Column:
        run, best = acc["run"], acc["best"]
        pixels = entry["pixels"] + when(
            run["tone"] == entry["tone"], run["pixels"]
        ).otherwise(0)
        updated_run = entry.withField("pixels", pixels)
        return struct(
            updated_run.alias("run"),
            when(best["pixels"] >= pixels, best).otherwise(updated_run).alias("best"),
        )

    entry_type = "struct<tone: struct<hue: int, sat: int, val: int>, pixels: bigint>"
    initial_value = lit(None).cast(f"struct<run: {entry_type}, best: {entry_type}>")
    return aggregate(
        sort_array(transform(hsv_column, quantise)), initial_value, update_mode
    )["best"]["tone"]


def with_segmentation(scanned: DataFrame) -> DataFrame:
    """Add the ``SEGMENTATION_FEATURES``: background HSV, built-up and vegetation percentages. Requires ``colours``."""
    background = col("_background")
    built_up_pixels = _total(
        "_tones", lambda hsv: colours.is_building(hsv, background["val"])
    )
    return (
        scanned.withColumn("_tones", _tones("colours"))
        .withColumn("_background", _background("_tones"))
        .withColumns(
            {
                **{f"bg_{name}": background[name] for name in _BACKGROUND_STEPS},
                "pct_area_construida": 100 * built_up_pixels / _area(),
                "pct_vegetacao": 100
                * _total("_tones", colours.is_vegetation)
                / _area(),
            }
        )
        .drop("_tones", "_background")
    )


def with_map_shares(scanned: DataFrame) -> DataFrame:
    """Replace the ``resampled_colours`` measure with the main road and vegetation ``MAP_SHARES`` (0 if unreadable).

    Resampling produces thousands of blended colours, for which a code-generated aggregation is much faster than
    array functions. All aggregation happens map-side, so only one row per image is shuffled.
    """
    image_columns = scanned.drop("resampled_colours").columns
    hsv = struct("hue", "sat", "val")
    exploded = scanned.select(
        *image_columns, explode_outer("resampled_colours").alias("colour")
    )
    with_hsv = exploded.select(
        *image_columns, "colour.pixel_count", *colours.to_hsv_columns(col("colour"))
    )
    shares = (
        (
            sum_or_zero(when(predicate(hsv), col("pixel_count"))) / MODEL_INPUT_SIZE**2
        ).alias(name)
        for name, predicate in zip(
            MAP_SHARES, (colours.is_main_road, colours.is_vegetation)
        )
    )
    return with_hsv.groupBy(*image_columns).agg(*shares)


def with_texture(scanned: DataFrame) -> DataFrame:
    """Add the ``TEXTURE_FEATURES``, which are 0, 0, 0 and 1 if there are no pixel pairs. Requires ``grey_pairs``."""

    def weighted_mean(value_fn: Callable[[Column], Column]) -> Column:
        return share(_total("grey_pairs", value_fn, "pairs"), col("_pairs"))

    mean_level = col("_level")
    covariance = weighted_mean(
        lambda pair: (pair["i"] - mean_level) * (pair["j"] - mean_level)
    )
    variance = weighted_mean(lambda pair: F.pow(pair["i"] - mean_level, 2))
    features = {
        "texture_contrast": weighted_mean(lambda pair: F.pow(pair["i"] - pair["j"], 2)),
        "texture_homogeneity": weighted_mean(
            lambda pair: 1 / (1 + F.pow(pair["i"] - pair["j"], 2))
        ),
        "texture_energy": sqrt(
            weighted_mean(lambda pair: pair["pairs"] / col("_pairs"))
        ),
        "texture_correlation": coalesce(try_divide(covariance, variance), lit(1.0)),
    }
    return (
        scanned.withColumn("_pairs", _total("grey_pairs", lambda pair: lit(1), "pairs"))
        .withColumn("_level", weighted_mean(lambda pair: pair["i"]))
        .withColumns(features)
        .drop("_pairs", "_level")
    )


def with_edge_density(scanned: DataFrame, measure: str) -> DataFrame:
    """Add ``edge_density`` and the counts from the ``traced_edges`` or ``smoothed_edges`` measure."""
    return scanned.select("*", inline_outer(measure)).withColumn(
        "edge_density", col("edge_count") / _area()
    )


def explode_segments(scanned: DataFrame) -> DataFrame:
    """Return one row per line segment, numbered from 1 within each image. Requires the ``segments`` measure."""
    exploded = scanned.select(
        "file_path", "width", "height", posexplode("segments").alias("place", "segment")
    )
    return exploded.select(
        "file_path",
        (col("place") + 1).alias("segment_no"),
        "segment.*",
        "width",
        "height",
    )
