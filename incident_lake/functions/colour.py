"""Integer colour conversions and colour-based classification of street map pixels.

A ``colour`` is an RGB struct with 8-bit fields ``r``, ``g`` and ``b``. A ``tone`` is an HSV struct with fields
``hue``, ``sat`` and ``val``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit, pmod, shiftright, when

from incident_lake.kernels.edges import BRIGHTNESS_WEIGHTS

# Inclusive ranges of hue (0-179), saturation and value (0-255) for each map feature.
VEGETATION = {"hue": (35, 85), "sat": (40, 255), "val": (40, 255)}
ORANGE_ROAD = {"hue": (0, 15), "sat": (70, 180), "val": (180, 255)}
PINK_ROAD = {"hue": (165, 180), "sat": (40, 180), "val": (180, 255)}
# Buildings have low saturation and are darker than the background by an amount within this range.
BUILDING_MAX_SATURATION = 35
BUILDING_DARKNESS_RANGE = (6, 55)


def to_greyscale(colour: Column) -> Column:
    """Convert an RGB colour to a greyscale value from 0 to 255."""
    return floor(
        (299 * colour["r"] + 587 * colour["g"] + 114 * colour["b"] + 500) / 1000
    ).cast("int")


def brightness_units(colour: Column) -> Column:
    """Return brightness as an integer scaled by 10,000, so that sums over pixels are exact."""
    red_weight, green_weight, blue_weight = BRIGHTNESS_WEIGHTS
    return (
        red_weight * colour["r"]
        + green_weight * colour["g"]
        + blue_weight * colour["b"]
    )


def _scale_fixed_point(value: Column, scale: int, divisor: Column) -> Column:
    """Compute ``value * scale / divisor`` in 12-bit fixed-point arithmetic, matching 8-bit imaging libraries."""
    factor = (scale * 4096 / greatest(divisor, lit(1)) + 0.5).cast("int")
    return shiftright(value * factor + 2048, 12)


def to_hsv_columns(colour: Column) -> list[Column]:
    """Convert an RGB colour to ``hue``, ``sat`` and ``val`` columns."""
    red = colour["r"]
    green = colour["g"]
    blue = colour["b"]
    value = greatest(red, green, blue)
    chroma = value - least(red, green, blue)
    hue_numerator = (
        when(value == red, green - blue)
        .when(value == green, blue - red + 2 * chroma)
        .otherwise(red - green + 4 * chroma)
    )
    hue = pmod(_scale_fixed_point(hue_numerator, 30, chroma), lit(180))
    return [
        hue.alias("hue"),
        _scale_fixed_point(chroma, 255, value).alias("sat"),
        value.alias("val"),
    ]


def _in_hsv_range(tone: Column, ranges: dict[str, tuple[int, int]]) -> Column:
    hue_in_range, sat_in_range, val_in_range = (
        tone[channel].between(*bounds) for channel, bounds in ranges.items()
    )
    return hue_in_range & sat_in_range & val_in_range


def is_vegetation(tone: Column) -> Column:
    """Return whether an HSV colour is in the green range used for vegetation."""
    return _in_hsv_range(tone, VEGETATION)


def is_main_road(tone: Column) -> Column:
    """Return whether an HSV colour is in the orange or pink range used for main roads."""
    return _in_hsv_range(tone, ORANGE_ROAD) | _in_hsv_range(tone, PINK_ROAD)


def is_building(tone: Column, background_value: Column) -> Column:
    """Return whether an HSV colour meets the building thresholds for the given background."""
    return (tone["sat"] <= BUILDING_MAX_SATURATION) & (
        background_value - tone["val"]
    ).between(*BUILDING_DARKNESS_RANGE)
