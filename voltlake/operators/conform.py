"""Enforce a table's schema on incoming JSON rows: defaults, types, required columns and length limits."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from voltlake.functions.json_text import object_fields

NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\s*\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _convert(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, or null on failure. Numbers round half away from zero to the type's scale."""
    if isinstance(data_type, IntegralType):
        return _convert(text, DecimalType(20, 0)).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def conform(
    df: DataFrame,
    payload_col: str,
    schema: str,
    required: Collection[str] = (),
    defaults: Mapping[str, Column] | None = None,
    max_lengths: Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the JSON object in ``payload_col`` into the schema's columns, and add ``accepted`` and ``bad_columns``.

    Defaults apply only to missing keys; an explicit null stays null. For duplicate keys, the first value is used.
    A rejected row has null in all of the schema's columns, or fails the job if ``strict`` is set.
    """
    fields = StructType.fromDDL(schema)
    defaults = defaults or {}
    max_lengths = max_lengths or {}
    extracted = df.withColumn("_fields", object_fields(F.col(payload_col))).selectExpr(
        "*", *[f"_fields['{name}'] AS `_text_{name}`" for name in fields.names]
    )

    values, error_exprs = {}, []
    for field in fields:
        name, text_col = field.name, f"`_text_{field.name}`"
        values[name] = _convert(F.col(text_col), field.dataType)
        if name in defaults:
            values[name] = F.when(
                F.map_contains_key("_fields", name), values[name]
            ).otherwise(defaults[name])
        is_invalid = (
            f"`{name}` IS NULL"
            if name in required
            else f"(`{name}` IS NULL AND {text_col} IS NOT NULL)"
        )
        if name in max_lengths:
            is_invalid += f" OR length({text_col}) > {max_lengths[name]}"
        error_exprs.append(f"if({is_invalid}, array('{name}'), array())")

    validated = extracted.withColumns(values).selectExpr(
        "*",
        f"if(_fields IS NULL, array('{payload_col}'), concat({', '.join(error_exprs)})) AS bad_columns",
        "array_size(bad_columns) = 0 AS accepted",
    )
    if strict:
        raise_expr = "raise_error('row refused for ' || array_join(bad_columns, ', '))"
        validated = validated.withColumn(
            "accepted", F.expr(f"if(accepted, true, {raise_expr})")
        )
    output_exprs = [
        f"if(accepted, `{name}`, NULL) AS `{name}`" for name in fields.names
    ]
    return validated.selectExpr(*df.columns, "accepted", "bad_columns", *output_exprs)
