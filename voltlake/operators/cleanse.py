"""Map positional records to typed columns, then filter and normalize them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.numbers import parse_integer


@dataclass(frozen=True)
class Field:
    """A named field at a zero-based position in a string array. ``clean`` is applied after casting."""

    name: str
    position: int
    is_integer: bool = False
    max_length: int | None = None
    clean: Callable[[Column], Column] | None = None

    def text(self, record_col: str) -> Column:
        """Return the raw value, or null if the position is out of bounds."""
        return F.get(record_col, self.position)

    def problem(self, record_col: str) -> Column | None:
        """Return the strict-cast error code (null if valid), or ``None`` if the field has no constraints."""
        raw_value = self.text(record_col)
        if self.is_integer:
            return F.when(
                F.isnotnull(raw_value) & F.isnull(parse_integer(raw_value)),
                "NOT_A_NUMBER",
            )
        if self.max_length is not None:
            return F.when(F.length(raw_value) > self.max_length, "TOO_LONG")
        return None


@cache
def field_value(field: Field, record_col: str) -> Column:
    """Return the typed and cleaned value. Cached because rebuilding the expression per plan takes many JVM calls."""
    value = (
        parse_integer(field.text(record_col))
        if field.is_integer
        else field.text(record_col)
    )
    return field.clean(value) if field.clean else value


def _cast_problems_by_field(
    record_col: str, fields: Sequence[Field]
) -> dict[Field, Column]:
    return {
        field: error
        for field in fields
        if (error := field.problem(record_col)) is not None
    }


def with_cast_problems(
    df: DataFrame, record_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Return the rows that fail strict casting, with a ``problems`` array of (field, raw_value, problem)."""
    errors = _cast_problems_by_field(record_col, fields)
    error_structs = [
        F.struct(
            F.lit(field.name).alias("field"),
            field.text(record_col).alias("raw_value"),
            error.alias("problem"),
        )
        for field, error in errors.items()
    ]
    invalid = df.where(F.isnotnull(F.coalesce(*errors.values())))
    return invalid.withColumn(
        "problems",
        F.filter(F.array(*error_structs), lambda e: F.isnotnull(e["problem"])),
    )


def project_positional(
    df: DataFrame, record_col: str, fields: Sequence[Field], strict: bool = False
) -> DataFrame:
    """Add one typed and cleaned column per field.

    Invalid numbers become null and overlong strings are kept. With ``strict``, either one fails the job,
    regardless of which columns are selected downstream.
    """
    if strict:
        messages = [
            F.concat(error, F.lit(f" in {f.name}"))
            for f, error in _cast_problems_by_field(record_col, fields).items()
        ]
        message = F.coalesce(*messages)
        df = df.where(F.isnull(F.assert_true(F.isnull(message), message)))
    return df.withColumns(
        {field.name: field_value(field, record_col) for field in fields}
    )


def normalize_text(
    df: DataFrame, rules: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Apply each column's normalization function, such as ``F.trim``."""
    return df.withColumns({column: rule(column) for column, rule in rules.items()})


def require_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    for key in keys:
        df = df.where(F.isnotnull(key))
    return df


def active_rows(df: DataFrame) -> DataFrame:
    """Return the rows that are not soft-deleted. Rows with a null ``is_deleted`` flag are excluded."""
    return df.where("is_deleted = false")


def within_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    return df.where(f"`{column}` BETWEEN {low} AND {high}")
