"""Shared SQL fragments for the DuckDB reference queries.

The SQL is written for clarity on small tables, using plain windows and joins, and shares no
expressions with the Spark code under test.
"""

from __future__ import annotations

from collections.abc import Iterable

from leadlens.functions.text import NA_TOKENS
from leadlens.schema import FEATURE_FIELDS, FEATURES, TEXT_FEATURES, Field

FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
DOUBLE_FEATURES = tuple(
    field.name for field in FEATURE_FIELDS if field.dtype == "double"
)
PROSPECT_TEXT_COLUMNS = (*TEXT_FEATURES, "campaign", "referral_code")
PROSPECT_VALUE_COLUMNS = (
    "prod_taken",
    *FEATURES,
    "campaign",
    "referral_code",
    "newsletter",
)
NA_TOKENS_SQL = ", ".join(f"'{token}'" for token in NA_TOKENS)

_WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for every @ in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """Render a SELECT template once per name and combine the results with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def recode(column_name: str, expr: str) -> str:
    """Return SQL that maps the named column's category synonyms to their canonical values."""
    return f"""CASE WHEN {column_name} IN ('gender', 'Gender') AND {expr} IN ('Fe Male', 'FeMale')
                    THEN 'Female'
                    WHEN {column_name} IN ('marital_status', 'MaritalStatus') AND {expr} = 'Unmarried'
                    THEN 'Single' ELSE {expr} END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that casts a value to double, yielding null for NaN or infinity."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_double(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null if it is invalid."""
    parsed = finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN {parsed} END"


def cast_to_field_type(expr: str, field: Field) -> str:
    """Return SQL that casts a string to the field's type, yielding null if it is invalid."""
    if field.dtype in ("string", "double"):
        return expr if field.dtype == "string" else parse_double(expr)
    return f"CASE WHEN ({parse_double(expr)}) % 1 = 0 THEN TRY_CAST({expr} AS {field.dtype}) END"


def breaks(feature: str) -> str:
    """Return a SQL predicate that is true when a feature violates its validation rule.

    The feature's form_fields row must be joined under the alias `rule`.
    """
    if feature in TEXT_FEATURES:
        return f"coalesce(NOT list_contains(rule.allowed_texts, {feature}), false)"
    out_of_range = f"{feature} < rule.min_value OR {feature} > rule.max_value"
    not_allowed = f"NOT list_contains(rule.allowed_numbers, {feature}::DOUBLE)"
    return f"coalesce(NOT isnan({feature}::DOUBLE) AND ({out_of_range} OR {not_allowed}), false)"


NAN_AS_NULL = expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", DOUBLE_FEATURES)
NORMALIZED_TEXT_EXPRS = expand_template(
    recode("'@'", strip("@")) + " AS @", PROSPECT_TEXT_COLUMNS
)

RAW_PROSPECTS = f"(SELECT * REPLACE ({NAN_AS_NULL}) FROM prospects)"
NORMALIZED_PROSPECTS = f"(SELECT * REPLACE ({NORMALIZED_TEXT_EXPRS}) FROM (SELECT DISTINCT * FROM {RAW_PROSPECTS}))"
CLEAN_PROSPECTS = f"(SELECT * FROM {NORMALIZED_PROSPECTS} WHERE prod_taken IS NOT NULL)"
DISTINCT_REQUESTS = f"(SELECT DISTINCT * REPLACE ({NAN_AS_NULL}) FROM score_requests)"

CLASSIFICATION_METRICS = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

# Parquet statistics exclude NaN, so DuckDB may optimize away a range check unless NaN is tested explicitly.
IS_PROBABILITY = "NOT isnan(probability) AND probability BETWEEN 0 AND 1"
CONFUSION_COUNTS = f"""
    count(*) FILTER ({IS_PROBABILITY} AND prod_taken = 1 AND probability > 0.5) AS tp,
    count(*) FILTER ({IS_PROBABILITY} AND prod_taken = 0 AND probability > 0.5) AS fp,
    count(*) FILTER ({IS_PROBABILITY} AND prod_taken = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER ({IS_PROBABILITY} AND prod_taken = 0 AND probability <= 0.5) AS tn"""
