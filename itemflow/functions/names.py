"""Column name helpers. Parameter column names come from producers, so they are never interpolated into SQL."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_safe_column_names(
    df: DataFrame, prefix: str = "c"
) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame with numbered, SQL-safe column names and a mapping from original to safe names."""
    safe_names = {name: f"{prefix}{index}" for index, name in enumerate(df.columns)}
    return df.toDF(*safe_names.values()), safe_names


def text_literal(text: str) -> str:
    """Encode a string as a SQL literal, using hexadecimal to bypass quoting rules and variable substitution."""
    return f"string(X'{text.encode().hex()}')"


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal from arbitrary strings."""
    return f"array({', '.join(map(text_literal, values))})"


def all_not_null(*column_names: str) -> Column:
    """Return whether all given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))
