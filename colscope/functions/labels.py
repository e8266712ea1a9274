"""Profile labels for variable types, distribution shapes, modes and missing-value severity."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    format_string,
    lit,
    when,
)

from colscope.functions.columns import ColumnKind

# Output labels. They are in Spanish, and downstream consumers match on their exact text.
DISCRETE = "Numérica-Discreta"
CONTINUOUS = "Numérica-Continua"
EMPTY_NUMERIC = "Numérica (vacía)"
ORDINAL = "Categórica-Ordinal"
NOMINAL = "Categórica-Nominal"
TEMPORAL, COMPOSITE = "Temporal", "Compuesta"
RIGHT_TAIL = "Positivo (cola derecha)"
LEFT_TAIL = "Negativo (cola izquierda)"
SYMMETRIC = "Aprox. simétrica"
HEAVY_TAILS = "Leptocúrtica (colas pesadas)"
LIGHT_TAILS = "Platicúrtica (colas ligeras)"
NORMAL_TAILS = "Mesocúrtica (≈ normal)"
FEW_MODES = "Bimodal: [%s]"
SEVERAL_MODES = "Trimodal: [%s]"
MANY_MODES = "Multimodal (%d modas)"
SEVERITIES = ("OK", "BAJO", "MEDIO", "ALTO")

# Thresholds for assigning the labels above.
SKEWNESS_THRESHOLD = 0.5
MOST_FEW_MODES, MOST_LISTED_MODES = 3, 5
MEDIUM_MISSING_PCT, HIGH_MISSING_PCT = 5, 30


def variable_type(kind: Column, all_integers: Column, is_ordinal: Column) -> Column:
    """Label a column's statistical type. ``all_integers`` and ``is_ordinal`` are null for a column without values."""
    numeric_label = (
        when(all_integers, DISCRETE)
        .when(~all_integers, CONTINUOUS)
        .otherwise(EMPTY_NUMERIC)
    )
    return (
        when(kind == ColumnKind.NUMERIC.value, numeric_label)
        .when(kind == ColumnKind.TEMPORAL.value, TEMPORAL)
        .when(kind == ColumnKind.NESTED.value, COMPOSITE)
        .when(is_ordinal, ORDINAL)
        .otherwise(NOMINAL)
    )


def skew_label(skewness: Column) -> Column:
    """Label the direction of skew. Undefined skewness is treated as symmetric."""
    direction = when(skewness > SKEWNESS_THRESHOLD, RIGHT_TAIL).when(
        skewness < -SKEWNESS_THRESHOLD, LEFT_TAIL
    )
    return direction.otherwise(SYMMETRIC)


def kurtosis_label(kurtosis: Column) -> Column:
    """Label tail weight relative to a normal distribution. Undefined kurtosis is treated as normal."""
    return (
        when(kurtosis > 0, HEAVY_TAILS)
        .when(kurtosis < 0, LIGHT_TAILS)
        .otherwise(NORMAL_TAILS)
    )


def shape_labels() -> dict[str, Column]:
    """Return labels for the unrounded ``skewness`` and ``kurtosis`` columns, or null where ``value_count`` is 0."""
    has_values = col("value_count") > 0
    return {
        "skew_label": when(has_values, skew_label(col("skewness"))),
        "kurtosis_label": when(has_values, kurtosis_label(col("kurtosis"))),
    }


def mode_label(mode_count: Column, modes: Column) -> Column:
    """Format the string array ``modes`` as a single value, a list of up to five, or a count if there are more."""
    joined_modes = array_join(modes, ", ")
    return (
        when(mode_count > MOST_LISTED_MODES, format_string(MANY_MODES, mode_count))
        .when(mode_count > MOST_FEW_MODES, format_string(SEVERAL_MODES, joined_modes))
        .when(mode_count > 1, format_string(FEW_MODES, joined_modes))
        .when(mode_count == 1, joined_modes)
    )


def severity(missing_pct: Column) -> Column:
    """Return the severity level for a missing percentage that is already rounded to two decimals."""
    ok, low, medium, high = SEVERITIES
    return (
        when(missing_pct >= HIGH_MISSING_PCT, high)
        .when(missing_pct >= MEDIUM_MISSING_PCT, medium)
        .when(missing_pct > 0, low)
        .otherwise(ok)
    )


def is_more_severe(level: Column, other_level: Column) -> Column:
    """Check whether one ``severity`` level is higher than another."""
    levels = lit(list(SEVERITIES))
    return array_position(levels, level) > array_position(levels, other_level)
