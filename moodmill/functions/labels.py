"""The three sentiment classes and their mapping from five-point ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, when

# Class names, indexed by label (0, 1, 2).
CLASS_NAMES = ("Negative", "Neutral", "Positive")
N_CLASSES = len(CLASS_NAMES)
NEGATIVE, NEUTRAL, POSITIVE = LABELS = range(N_CLASSES)
# Ratings range from 0 (very negative) to 4 (very positive).
N_RATINGS = 5


def rating_to_label(sentiment: Column) -> Column:
    """Map a rating to its class label. Ratings outside 0 to 4 map to negative; null stays null."""
    return (
        when(sentiment == 2, NEUTRAL)
        .when(sentiment.isin(3, 4), POSITIVE)
        .when(sentiment.isNotNull(), NEGATIVE)
    )


def class_name(label: Column | str) -> Column:
    """Return the display name of a label."""
    return get(lit(list(CLASS_NAMES)), label)


def class_column_names(prefix: str) -> list[str]:
    """Return one column name per class: 'p' gives p_negative, p_neutral and p_positive."""
    return [f"{prefix}_{name.lower()}" for name in CLASS_NAMES]


def unpack_class_columns(array_col: str, prefix: str) -> list[Column]:
    """Unpack an array with one value per class into columns named by `class_column_names`."""
    return [
        expr(f"{array_col}[{label}] AS {name}")
        for label, name in enumerate(class_column_names(prefix))
    ]
