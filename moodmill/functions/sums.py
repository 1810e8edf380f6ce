"""SQL expressions for sums over classes, unrolled so that Spark can use code generation."""

from collections.abc import Sequence


def sql_sum(exprs: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree so that thousands of expressions still parse."""
    if len(exprs) == 1:
        return exprs[0]
    mid = len(exprs) // 2
    return f"({sql_sum(exprs[:mid])} + {sql_sum(exprs[mid:])})"


def class_sums(array_col: str, n_classes: int) -> str:
    """Build a SQL aggregate for the element-wise sum of an array with one value per class."""
    return f"array({', '.join(f'sum({array_col}[{label}])' for label in range(n_classes))})"
