"""Grammar of the items text format, with Java regular expressions for its regular subset.

The format has no quoting or escaping. ``[]`` encloses a list and ``{}`` an object. Their contents are split
into fragments at top-level commas, i.e. those preceded by equally many opening and closing brackets. Object
fragments are split at the first ``=``, fragments without one are dropped, and duplicate keys keep the last value.

A regex cannot match arbitrarily nested brackets. However, the schema has a fixed depth and nearly all inputs are
*regular*: lists of objects whose values match their field types and contain only balanced, non-nested brackets.

Possessive quantifiers (``*+``) and atomic groups (``(?>...)``) prevent backtracking into matched fragments, so
matching takes linear time and constant stack space for inputs of any length.
"""

from collections.abc import Iterator
from enum import Enum, auto

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from itemflow.schemas import BIGINT, DOUBLE, NOT_SET, STRING

# Non-string scalar literals.
NULL_LITERALS = ("", "null", NOT_SET)
BOOLEAN_LITERALS = ("true", "false")
INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = (
    r"(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)"
)

# Below, \s matches only ASCII whitespace. Other leading or trailing whitespace in a value makes the input irregular.
UNICODE_WHITESPACE = r"\p{IsWhite_Space}"
# Brackets, plus the ASCII separator characters reserved as delimiters for matched tokens.
_SPECIAL = r"()\[\]{}\x1c-\x1f"

# Matches e.g. "(red, blue)". The opening and closing bracket types need not match.
_BRACKETED = rf"[(\[{{][^{_SPECIAL}]*[)\]}}]"
# Matches e.g. "Shirt (red, blue)", excluding trailing whitespace.
_WORDS = rf"(?:\s*+(?:[^\s,{_SPECIAL}]+|{_BRACKETED}))*+"
# Fast path for the most common values, such as "SKU-12".
_PLAIN_WORDS = r"(?>[\w -]+)(?<! )(?=[,}])"
_TEXT = rf"(?:{_PLAIN_WORDS}|(?![\[{{{UNICODE_WHITESPACE}]){_WORDS}(?<!{UNICODE_WHITESPACE}))"
_SCALARS = {STRING: _TEXT, DOUBLE: NUMBER_PATTERN, BIGINT: r"[+-]?[0-9]{1,18}+"}
_NULL = r"(?:null|\(not set\))(?=,|\s*+[,}])"
_FRAGMENT_END = r"(?>\s*(?:,\s*|(?=\})))"
# An item has three nested levels: the parameter list, a parameter and its value.
_MAX_NESTING = 3

# A fragment without "=", such as "blue" in "item_name=Shirt, blue". A leading quote is rejected so that JSON
# arrays containing object fields never count as regular.
_ORPHAN_FRAGMENT = rf'(?!")[^,={_SPECIAL}]*+'
_ORPHAN_FRAGMENTS = rf"(?:\s*+,{_ORPHAN_FRAGMENT}(?=[,}}]))*+"
# The first pattern captures the orphan fragments after a scalar as group 1; the second finds the non-blank ones.
VALUE_WITH_ORPHAN_FRAGMENTS = rf"=\s*+{_TEXT}({_ORPHAN_FRAGMENTS})"
NON_BLANK_ORPHAN_FRAGMENT = rf",{UNICODE_WHITESPACE}*+[^,]"


class KeyMode(Enum):
    """Allowed object keys: schema keys in schema order, unique schema keys in any order, or arbitrary keys."""

    IN_ORDER, DISTINCT, ANY = auto(), auto(), auto()


def build_element_pattern(element_schema: StructType) -> str:
    """Build a regex for one element of a regular list, with the groups listed by ``iter_capture_groups``.

    Each match must start where the previous one ended, and only the match that closes the list may reach the end
    of the input.
    """
    prefix = r"\G(?:\A\s*+\[|(?!\A))"
    suffix = r"(?:,?+\s*+\]\s*+\z|,(?!\z))"
    return rf"{prefix}\s*+(?:null|{_object(element_schema, KeyMode.ANY, capture=True)})\s*+{suffix}"


def build_full_list_pattern(element_schema: StructType, key_mode: KeyMode) -> str:
    """Build a regex for an entire regular list whose object keys satisfy ``key_mode``."""
    return rf"\A\s*+{_build_list_pattern(element_schema, key_mode)}\s*+\z"


def iter_capture_groups(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Yield the path and type of each capture group in ``build_element_pattern``.

    An object's group captures its opening brace; a list's group captures its full text.
    """
    yield path, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_capture_groups(field.dataType, f"{path}.{field.name}")


def _build_list_pattern(element_schema: StructType, key_mode: KeyMode) -> str:
    return rf"\[\s*+(?:(?:{_object(element_schema, key_mode, capture=False)}|null)\s*+(?:,\s*+|(?=\])))*+\]"


def _object(schema: StructType, key_mode: KeyMode, capture: bool) -> str:
    body = "".join(
        _build_optional_pair_pattern(field, key_mode, capture) for field in schema
    )
    if key_mode is KeyMode.DISTINCT:
        body = rf"{_build_unique_keys_lookahead(schema)}(?:(?!\}}){body})*+"
    elif key_mode is KeyMode.ANY:
        # Repeat the field patterns to consume out-of-order and duplicate keys.
        unknown_pair = rf"(?!(?:{'|'.join(schema.names)})\s*+=)\w++\s*+={_WORDS}"
        body = rf"(?:(?!\}}){body}(?>(?:{unknown_pair}|{_ORPHAN_FRAGMENT}){_FRAGMENT_END}|))*+"
    open_brace = r"(\{)" if capture else r"\{"
    return rf"{open_brace}\s*+{body}\}}"


def _build_unique_keys_lookahead(schema: StructType) -> str:
    """Build a lookahead that rejects duplicate keys by checking each key against the object's later fragments."""
    group_name = schema.names[0].replace("_", "")
    nested = _BRACKETED
    for _ in range(_MAX_NESTING):
        nested = rf"[(\[{{](?:[^{_SPECIAL}]++|{nested})*+[)\]}}]"
    fragment = rf"(?!\}})(?:[^,{_SPECIAL}]++|{nested})*+,?+\s*+"
    same_key = rf"\k<{group_name}>\s*+="
    duplicate_key = (
        rf"(?<{group_name}>\w++)\s*+=(?:(?!{same_key}){fragment})*+{same_key}"
    )
    return rf"(?=(?:(?!{duplicate_key}){fragment})*+\}})"


def _build_optional_pair_pattern(
    field: StructField, key_mode: KeyMode, capture: bool
) -> str:
    """Build a regex for an optional ``name=value`` pair and its comma. Null literals yield an empty value."""
    group_open = "(" if capture else "(?:"
    if isinstance(field.dataType, StructType):
        # A nested object must come last in its parent, or a duplicate could keep stale captures from the earlier one.
        value = rf"(?:|{_object(field.dataType, key_mode, capture)}(?=\s*+\}}))"
    elif isinstance(field.dataType, ArrayType):
        value = (
            f"{group_open}|{_build_list_pattern(field.dataType.elementType, key_mode)})"
        )
    else:
        value = f"{group_open}|{_SCALARS[field.dataType]}{'' if key_mode is KeyMode.ANY else _ORPHAN_FRAGMENTS})"
    return rf"(?>{field.name}\s*=(?>\s*(?:{_NULL}|)){value}{_FRAGMENT_END}|)"
