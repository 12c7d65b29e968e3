"""String column expressions. Values are never trimmed or case-folded unless documented."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind_sql_expr(value: ColumnOrName, sql: str) -> Column:
    """Evaluate a SQL expression with `it` bound to `value`, which is computed once however often it is referenced."""
    return F.get(
        F.call_function("transform", F.array(value), F.expr(f"it -> {sql}")), 0
    )


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty. Never null, and supports Parquet predicate pushdown."""
    text = to_column(text)
    return text.isNotNull() & (text != "")


def is_blank(text: ColumnOrName) -> Column:
    return ~is_non_empty(text)


def blank_to_null(text: ColumnOrName) -> Column:
    text = to_column(text)
    return F.when(text != "", text)


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `^...$`, this does not ignore a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast only strings that fully match `pattern`; Spark's own casts also accept padding and other formats."""
    return F.when(matches_fully(text, pattern), to_column(text).try_cast(data_type))


def join_path(base: ColumnOrName, path: Column) -> Column:
    """Strip trailing slashes from `base` and append `path`. Null if `base` is blank."""
    return F.concat(F.rtrim(blank_to_null(base), F.lit("/")), path)


def form_encode(text: ColumnOrName) -> Column:
    """URL-encode a query value: keep letters, digits and `-_.~`, convert spaces to `+` and percent-encode the rest."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that the result does not depend on Unicode tables or locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
