"""Normalize and quote column names, including names derived from data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character replacements applied when normalizing an input name to a column name.
NAME_REPLACEMENTS = {"-": "__", ".": "_", " ": "_"}


def column_name(raw_name: Column) -> Column:
    """Normalize an input name to a column name: 'No-Claims Years' becomes 'no__claims_years'."""
    for old, new in NAME_REPLACEMENTS.items():
        raw_name = F.replace(raw_name, F.lit(old), F.lit(new))
    return F.lower(raw_name)


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, allowing special characters and reserved words."""
    return _escape_variable_substitution(_quote_identifier(name))


def sql_string_literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return _escape_variable_substitution(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def named(name: str) -> Column:
    """Reference a column by its exact name, treating dots and backticks literally."""
    return F.col(_quote_identifier(name))


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _escape_variable_substitution(sql: str) -> str:
    # Spark substitutes ${...} in SQL in a single pass. Inserting an empty variable preserves a literal "${".
    return sql.replace("${", "$${nothing}{")
