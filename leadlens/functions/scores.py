"""SQL expressions for purchase predictions, priorities, display text and classification metrics."""

from __future__ import annotations

THRESHOLD = 0.5


def is_probability(probability: str) -> str:
    """Check whether the value is in [0, 1]; false for NaN."""
    return f"({probability} BETWEEN 0 AND 1)"


def prediction(probability: str) -> str:
    """Return 1 above the threshold and 0 at or below it."""
    return f"int({probability} > {THRESHOLD}D)"


def priority(probability: str) -> str:
    """Return 'high' for a predicted buyer and 'low' for a predicted non-buyer."""
    return f"CASE {prediction(probability)} WHEN 1 THEN 'high' WHEN 0 THEN 'low' END"


def percent_text(probability: str) -> str:
    """Format the probability as a percentage such as '6.2%', exactly matching Python's `format(p, '.1%')`.

    `bround` rounds a double's shortest decimal representation, so it treats near-ties as ties.
    Instead, ten times the percentage is computed as 8x + 2x, whose rounding error can be
    recovered exactly. The sign of that error decides which way to round an apparent tie.
    """
    percent = f"({probability} * 100D)"
    tenths = f"({percent} * 8D + {percent} * 2D)"
    error = f"({percent} * 2D - ({tenths} - {percent} * 8D))"
    rounded = f"int(rint({tenths} + IF({tenths} % 1D = 0.5D, sign({error}) / 4D, 0D)))"
    return f"concat({rounded} div 10, '.', {rounded} % 10, '%')"


def outcome_text(label: str) -> str:
    """Map a 0/1 label to its display text, and anything else to null."""
    return f"CASE {label} WHEN 0 THEN 'Not Purchased' WHEN 1 THEN 'Purchased' END"


def yes_or_no(flag: str) -> str:
    """Return 'Yes' for 1 and 'No' for anything else."""
    return f"IF({flag} = 1, 'Yes', 'No')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Computed from the confusion matrix columns tp, fp, fn and tn.
METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1_score": safe_divide("2 * tp", "2 * tp + fp + fn"),
}
