"""Array column functions for image tensors and class scores.

All are built-in higher-order expressions (``transform``, ``aggregate``), so
they run in the JVM next to the data. The maximum and the sum are computed once
per row and referenced, rather than recomputed inside a lambda.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

PIXEL_DEPTH = 255.0


def normalize_pixels(pixels: Column, depth: float = PIXEL_DEPTH) -> Column:
    """Unsigned bytes to floats in [-0.5, 0.5]: (x - depth / 2) / depth."""
    half = depth / 2.0
    return F.transform(pixels, lambda x: ((x - F.lit(half)) / F.lit(depth)).cast("float"))


def reshape_tensor(flat: Column, rows: int, cols: int) -> Column:
    """Flat row-major array to ``rows`` nested arrays of ``cols`` values."""
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(flat, r * cols + 1, cols))


def flatten_tensor(nested: Column) -> Column:
    """Nested rows back to one row-major array."""
    return F.flatten(nested)


def argmax(scores: Column) -> Column:
    """Zero-based index of the largest value; the first one wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - F.lit(1)).cast("bigint")


def softmax(logits: Column) -> Column:
    """Logits to probabilities, shifted by the maximum so large logits do not overflow."""
    top = F.array_max(logits)
    shifted = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def log_sum_exp(logits: Column) -> Column:
    top = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    return top + F.log(total)


def cross_entropy_term(logits: Column, label: Column) -> Column:
    """-ln softmax(logits)[label] for one row, from logits."""
    return log_sum_exp(logits) - F.get(logits, label.cast("int"))


def probability_loss_term(probabilities: Column, label: Column) -> Column:
    """-ln p(label) for one row, from probabilities; a probability of zero counts as the least double."""
    return -F.log(F.greatest(F.get(probabilities, label.cast("int")), F.lit(sys.float_info.min)))
