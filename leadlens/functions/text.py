"""SQL expressions for string cleaning and missing-value handling."""

from __future__ import annotations

from collections.abc import Mapping

from leadlens.functions.sql import literal, is_in

# All characters that `str.strip` removes; Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Missing-value markers written by spreadsheets and DataFrame libraries.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming with a large character set is slow, so skip it when both ends are visible ASCII, as most are.
    is_trimmed = f"{text} BETWEEN '!' AND '~' AND right({text}, 1) BETWEEN '!' AND '~'"
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def replace_synonyms(text: str, synonyms: Mapping[str, str]) -> str:
    """Replace values that exactly match a key in `synonyms` (case-sensitive)."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in synonyms.items()
    )
    return f"CASE {text} {cases} ELSE {text} END" if cases else text


def is_na_token(text: str) -> str:
    """Check whether the text exactly matches a missing-value marker."""
    return is_in(text, NA_TOKENS)


def na_to_null(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({is_na_token(text)}, NULL, {text})"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"
