"""SQL expressions to parse and serialize individual CSV lines.

Spark's CSV reader requires a single schema and silently repairs bad quoting. Each delivery has
its own header, and malformed lines must be detected, so lines are parsed here instead.
"""

from __future__ import annotations

from leadlens.functions.sql import literal
from leadlens.functions.text import matches

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = f"(?:{_FIELD})(?:,(?:{_FIELD}))*+"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNCLOSED_LINE = f'(?:(?:{_FIELD}),)*+"{_QUOTED_CONTENT}'
_NEEDS_QUOTES = '[",\r\n]'


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only spaces and tabs."""
    return f"({line} < '!' AND btrim({line}, ' \\t') = '')"


def classify_quoting(line: str) -> str:
    """Classify a line by its quoting, allowing for multiline values.

    'whole' is a complete record. 'opens' and 'closes' begin and end a multiline value, and 'either'
    may do one or the other. 'inside' starts and ends within a multiline value. 'bad' is malformed.
    """
    opens = matches(line, _UNCLOSED_LINE)
    closes = matches(line, f'{_QUOTED_CONTENT}"(?:,{_LINE})?')
    inside = matches(line, f'{_QUOTED_CONTENT}(?:",{_UNCLOSED_LINE})?')
    return f"""CASE WHEN NOT contains({line}, '"') OR {matches(line, _LINE)} THEN 'whole'
                    WHEN {opens} THEN IF({closes}, 'either', 'opens')
                    WHEN {closes} THEN 'closes'
                    WHEN {inside} THEN 'inside'
                    ELSE 'bad' END"""


def split_fields(line: str) -> str:
    """Split the line into unquoted fields, or return null if a quote is unclosed or misplaced."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    unquoted = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN {matches(line, _LINE)} THEN transform({raw_fields}, f -> {unquoted})
               END"""


def join_fields(fields: str) -> str:
    """Serialize an array of fields as a CSV line; null becomes an empty field."""
    quoted_field = """concat('"', replace(f, '"', '""'), '"')"""
    serialized_field = f"IF(f RLIKE {literal(_NEEDS_QUOTES)}, {quoted_field}, f)"
    return f"array_join(transform({fields}, f -> {serialized_field}), ',', '')"
