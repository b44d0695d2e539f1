"""Strict wrappers around Spark's JSON parser that let callers validate the parsed results."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, isnull
from pyspark.sql.types import ArrayType, DataType, StructType

from itemflow.schemas import BIGINT, STRING, build_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def read(text: Column, schema: StructType) -> Column:
    """Parse the JSON object at the start of the text. Validate the result with ``has_no_error``."""
    return from_json(
        text, StructType([*schema, *build_struct(_error=STRING)]), _STRICT_JSON_OPTIONS
    )


def has_no_error(parsed_col: str) -> Column:
    """Return whether ``parsed_col`` is null or was parsed from well-formed JSON with no type mismatches."""
    return isnull(f"{parsed_col}._error")


def parse_strict_object(json_col: str, schema: StructType) -> Column:
    """Parse a column that must contain exactly one JSON object. Validate the result with ``is_valid_object``.

    Spark ignores trailing content after an object. To detect it, a sentinel field (``_seal``) holding the input's
    hash is inserted before the last brace. The sentinel is parsed only if that brace closes the object.
    """
    trimmed = rf"TRIM(TRAILING ' \t\n\r' FROM {json_col})"
    normalized = f"IF(endswith({json_col}, '}}'), {json_col}, {trimmed})"
    unclosed = (
        f"string(substring(binary({normalized}), 1, octet_length({normalized}) - 1))"
    )
    with_sentinel = f"""IF(endswith({normalized}, '}}'), concat({unclosed}, ',"_seal":', xxhash64({json_col}), '}}'), NULL)"""
    return read(expr(with_sentinel), StructType([*schema, *build_struct(_seal=BIGINT)]))


def is_valid_object(parsed_col: str, json_col: str) -> Column:
    """Return whether the ``parse_strict_object`` result in ``parsed_col`` covers the entire input without errors."""
    return expr(
        f"{parsed_col}._error IS NULL AND {parsed_col}._seal <=> xxhash64({json_col})"
    )


def may_be_reserialized(parsed_col: str, schema: StructType) -> Column:
    """Return whether a string field of ``parsed_col`` may hold an object or a long number in scientific notation.

    When Spark reserializes these, it preserves duplicate object keys and may give numbers unnecessary digits.
    """
    return expr(f"coalesce({_may_be_reserialized_sql(parsed_col, schema)}, false)")


def is_array_field(json_col: str, field_name: str) -> Column:
    """Return whether the given field of the JSON object in ``json_col`` is an array."""
    return from_json(json_col, build_struct(**{field_name: ArrayType(STRING)}))[
        field_name
    ].isNotNull()


def _may_be_reserialized_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"exists({value}, element -> {_may_be_reserialized_sql('element', data_type.elementType)})"
    concat_args = ", ".join(
        [
            "' '",
            *(
                f"{value}.{field.name}"
                for field in data_type
                if field.dataType == STRING
            ),
        ]
    )
    nested = (
        field
        for field in data_type
        if isinstance(field.dataType, ArrayType | StructType)
    )
    predicate = rf"""concat_ws({concat_args}) RLIKE r'\{{"|\.\d{{14,}}+E'"""
    return " OR ".join(
        [
            predicate,
            *(
                _may_be_reserialized_sql(f"{value}.{field.name}", field.dataType)
                for field in nested
            ),
        ]
    )
