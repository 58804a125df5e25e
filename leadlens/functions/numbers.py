"""SQL expressions for strict numeric parsing, type inference and row hashing."""

from __future__ import annotations

from collections.abc import Iterable

from leadlens.functions.sql import quoted
from leadlens.functions.text import is_na_token, matches

# Stricter than Spark's cast, which also accepts "1d", "0x1p3" and "Infinity".
_NUMBER = r" *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_INTEGER = r" *+[+-]?[0-9]++ *+"
_PLAIN_NUMBER = r"-?[0-9]{1,18}+(?:\.[0-9]*+)?"
_BOOLEAN = r"(?i)true|false"

# Bit flags for a field's inferred type. A column's type is derived from the bitwise OR over its fields.
_MISSING = 1
_WHOLE = 2
_FRACTIONAL = 4
_TRUTH = 8
_WORD = 16


def finite_or_null(number: str) -> str:
    """Cast the number to double, or return null if it is NaN or infinite."""
    return f"IF(abs(double({number})) < double('inf'), double({number}), NULL)"


def _is_short_integer(text: str) -> str:
    """Check whether the text is one or two digits. This fast path skips the regex for most fields."""
    return f"(octet_length({text}) <= 2 AND {text} >= '0' AND {text} < ':' AND right({text}, 1) BETWEEN '0' AND '9')"


def decimal_to_double(text: str) -> str:
    """Parse decimal notation as a double. Overflow gives infinity; any other text gives null."""
    return f"IF({_is_short_integer(text)} OR {matches(text, _NUMBER)}, try_cast({text} AS double), NULL)"


def is_number(text: str) -> str:
    """Check whether the text is decimal notation for a finite double."""
    return f"coalesce(abs({decimal_to_double(text)}) < double('inf'), false)"


def narrow_number(number: str, text: str, dtype: str) -> str:
    """Cast `number`, parsed from `text`, to double, int or bigint; return null if it does not fit."""
    if dtype == "double":
        return finite_or_null(number)
    is_integer = f"{number} = rint({number})"
    if dtype == "int":
        return f"IF({is_integer} AND {number} BETWEEN {-(2**31)} AND {2**31 - 1}, int({number}), NULL)"
    if dtype != "bigint":
        raise ValueError(f"Cannot parse text as {dtype}.")
    # Doubles lose precision on long identifiers, so reparse those from the text as decimals.
    exact = f"try_cast({text} AS decimal(38, 18))"
    return f"""CASE WHEN abs({number}) < 1e12 THEN IF({is_integer}, bigint({number}), NULL)
                    WHEN abs({number}) < 1e19 AND {exact} % 1 = 0 THEN try_cast({exact} AS bigint)
               END"""


def field_kind(text: str) -> str:
    """Return the bit flag for a CSV field's type; see `inferred_type`."""
    return f"""CASE WHEN {_is_short_integer(text)} THEN {_WHOLE}
                    WHEN {text} IS NULL OR {is_na_token(text)} THEN {_MISSING}
                    WHEN {text} >= 'A' THEN IF(
                        octet_length({text}) <= 5 AND {matches(text, _BOOLEAN)}, {_TRUTH}, {_WORD})
                    WHEN {matches(text, _PLAIN_NUMBER)} THEN IF(contains({text}, '.'), {_FRACTIONAL}, {_WHOLE})
                    WHEN {is_number(text)} THEN IF(
                        {matches(text, _INTEGER)} AND try_cast({text} AS bigint) IS NOT NULL,
                        {_WHOLE}, {_FRACTIONAL})
                    ELSE {_WORD} END"""


def inferred_type(type_flags: str) -> str:
    """Infer a column's type from the `bit_or` of its `field_kind` flags, which is null for empty input.

    Missing values promote an integer column to float and a boolean column to text.
    """
    return f"""CASE WHEN {type_flags} = {_WHOLE} THEN 'integer'
                    WHEN {type_flags} < {_TRUTH} THEN 'float'
                    WHEN {type_flags} = {_TRUTH} THEN 'boolean'
                    ELSE 'text' END"""


def row_hash(columns: Iterable[str], seed: int) -> str:
    """Return a seeded 64-bit hash of the columns that, unlike plain `xxhash64`, is sensitive to null positions."""
    parts = [f"{quoted(name)}, isnull({quoted(name)})" for name in columns]
    return f"xxhash64({', '.join([f'{seed}L', *parts])})"
