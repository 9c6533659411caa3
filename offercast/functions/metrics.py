"""Binary classification metrics, with 1 as the positive label."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, expr, try_divide

# The cells of the confusion matrix as (actual, predicted).
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(label_col: str, pred_col: str) -> list[Column]:
    """Build ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, ignoring values other than 0 and 1."""
    return [
        count_if((col(label_col) == label) & (col(pred_col) == prediction)).alias(cell)
        for cell, (label, prediction) in CONFUSION_MATRIX_CELLS.items()
    ]


def evaluated() -> Column:
    """Sum the confusion counts to get the number of evaluated examples."""
    return expr("tp + fp + fn + tn")


def accuracy() -> Column:
    """Compute accuracy from the confusion counts; null if there are no examples."""
    return try_divide(expr("tp + tn"), evaluated())


def f1() -> Column:
    """Compute positive-class F1 (MLlib's ``f1`` averages over both classes); 0 if undefined."""
    return expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)")


def precision() -> Column:
    """Compute precision; null if there are no predicted positives."""
    return expr("try_divide(tp, tp + fp)")


def recall() -> Column:
    """Compute recall; null if there are no actual positives."""
    return expr("try_divide(tp, tp + fn)")
