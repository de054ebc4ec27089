"""Binary search over a bounded list of sorted literals, without a join or a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, from_json, lit, to_json
from pyspark.sql.types import ArrayType, DataType

# Spark's default JSON format would truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_lossless_json(value: Column) -> Column:
    """Serialize a struct to JSON at full precision, for use as a bound in ``with_rank``."""
    return to_json(value, _LOSSLESS_JSON_OPTIONS)


def _array_literal(json_array: str, element_type: DataType) -> Column:
    """Parse a JSON array as one literal, far cheaper to plan than an expression per element."""
    return from_json(lit(json_array), ArrayType(element_type), _LOSSLESS_JSON_OPTIONS)


def with_rank(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence[str]
) -> DataFrame:
    """Add a column counting the ``bounds`` (ascending, JSON-encoded) that are at most ``value``.

    The binary search is unrolled into one projection per level. That keeps it in generated code,
    where it is many times faster than a loop in ``aggregate``.
    """
    element_type = df.select(value).schema.toNullable()[0].dataType
    keyed = df.withColumn("_sought", value.cast(element_type))
    depth = len(bounds).bit_length()
    pivot_cols, step_exprs = {}, ["0 AS _path_0"]
    for level in range(depth):
        stride = 1 << (depth - level - 1)
        pivots = ",".join(bounds[stride - 1 :: 2 * stride])
        pivot_cols[f"_pivots_{level}"] = _array_literal(f"[{pivots}]", element_type)
        goes_right = f"get(_pivots_{level}, _path_{level}) <= _sought"
        step_exprs.append(
            f"2 * _path_{level} + if({goes_right}, 1, 0) AS _path_{level + 1}"
        )
    searched = keyed.withColumns(pivot_cols).selectExpr("*", *step_exprs)
    # The explode blocks predicate pushdown: a pushed-down filter would double in size at each step.
    return searched.select(
        *df.columns, explode(array(f"_path_{depth}")).alias(output_col)
    )
