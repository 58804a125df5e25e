"""Cleaning steps for a customer table with an arbitrary schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from leadlens.functions.sql import (
    with_sql_columns,
    column_list,
    aliased_columns,
    quoted,
)
from leadlens.functions.text import replace_synonyms, strip_whitespace
from leadlens.schema import CSV_TO_COLUMN_NAME, TABLE_SPEC, SchemaError, TableSpec

_SAMPLE_ROWS = 1000


def columns_of_type(df: DataFrame, *dtypes: str) -> list[str]:
    """Return the names of the columns with one of the given SQL types."""
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise `SchemaError` listing any missing required columns. Matching is case-sensitive."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        raise SchemaError(f"The table lacks required columns: {', '.join(missing)}.")


def trim_headers(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names, raising `SchemaError` if the result has duplicates."""
    names = [name.strip() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(
            f"Column names occur twice once trimmed: {', '.join(duplicates)}."
        )
    return df.toDF(*names)


def with_table_names(df: DataFrame) -> DataFrame:
    """Rename CSV headers to table column names, so that one model serves both kinds of input."""
    return df.toDF(*(CSV_TO_COLUMN_NAME.get(name, name) for name in df.columns))


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the columns with exactly these names; `DataFrame.drop` would ignore case."""
    retained_columns = {
        f"c{i}": name for i, name in enumerate(df.columns) if name not in names
    }
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return positional_df.selectExpr(*retained_columns).toDF(*retained_columns.values())


def drop_identifiers(df: DataFrame, spec: TableSpec = TABLE_SPEC) -> DataFrame:
    """Drop any identifier columns that are present."""
    return drop_columns(df, spec.identifiers)


def drop_unlabeled(df: DataFrame, label: str) -> DataFrame:
    """Drop rows with a missing label; the label column must exist."""
    require_columns(df, [label])
    return df.dropna(subset=[quoted(label)])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_columns = columns_of_type(df, "float", "double")
    return with_sql_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, treating NaN as null."""
    return nan_to_null(df).distinct()


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate like `distinct_rows`, adding each row's occurrence count as `count_col`."""
    groups = nan_to_null(df).groupBy(*map(quoted, df.columns))
    return groups.agg(*aliased_columns(**{count_col: "count(*)"}))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim Unicode whitespace from every string value."""
    return with_sql_columns(
        df,
        {
            name: strip_whitespace(quoted(name))
            for name in columns_of_type(df, "string")
        },
    )


def recode_values(
    df: DataFrame, synonyms: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace synonyms using per-column mappings. Missing and non-string columns are skipped."""
    string_columns = [
        name for name in columns_of_type(df, "string") if name in synonyms
    ]
    return with_sql_columns(
        df,
        {
            name: replace_synonyms(quoted(name), synonyms[name])
            for name in string_columns
        },
    )


def normalize_text(df: DataFrame, spec: TableSpec = TABLE_SPEC) -> DataFrame:
    """Trim, then recode, so that a padded synonym is recognised."""
    return recode_values(trim_strings(df), spec.synonyms)


def clean_rows(df: DataFrame, spec: TableSpec = TABLE_SPEC) -> DataFrame:
    """Deduplicate, normalise text and drop unlabelled rows, keeping all columns.

    Deduplication runs first, so rows that differ only in an identifier or in padding are all kept.
    """
    return drop_unlabeled(
        normalize_text(distinct_rows(trim_headers(df)), spec), spec.label
    )


def is_constant(expr: str) -> str:
    """Return a SQL aggregate that checks for at most one distinct value, counting null as a value.

    Comparing min and max avoids shuffling the distinct values.
    """
    return f"(count({expr}) = 0 OR (count({expr}) = count(*) AND min({expr}) = max({expr})))"


def find_constant_columns(df: DataFrame, keep: Collection[str] = ()) -> list[str]:
    """Return the names of the constant columns, excluding those in `keep`.

    A small sample rules out most columns, so the full scan reads only the remaining candidates.
    """

    def find_constants(input_df: DataFrame, names: list[str]) -> list[str]:
        constant_flags = (
            input_df.selectExpr(*(is_constant(quoted(name)) for name in names)).first()
            if names
            else ()
        )
        return [name for name, constant in zip(names, constant_flags) if constant]

    # A single task stops after its first rows, whereas a plain limit would open every file.
    sample_df = df.coalesce(1).limit(_SAMPLE_ROWS)
    return find_constants(
        df, find_constants(sample_df, [name for name in df.columns if name not in keep])
    )


def drop_constant_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop constant columns, except those in `keep`."""
    return drop_columns(df, find_constant_columns(df, keep))


def latest_rows(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Return the row with the greatest `version_col` for each value of `key_col`.

    Unlike a window, an aggregate reduces the rows of a hot key before the shuffle.
    """
    value_columns = column_list(name for name in df.columns if name != key_col)
    latest = aliased_columns(
        _latest=f"max_by(struct({value_columns}), {quoted(version_col)})"
    )
    return df.groupBy(quoted(key_col)).agg(*latest).select(quoted(key_col), "_latest.*")
