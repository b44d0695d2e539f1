"""Map item parameters to columns. Each parameter has a free-form key and a value in one of four typed variants."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, replace, upper

from itemflow.functions.numbers import double_text_sql
from itemflow.schemas import FIXED_COLUMNS

RESERVED_PREFIX = "_itemflow_"
HANDLE_COLUMN = f"{RESERVED_PREFIX}receipt_handle"
# Internal columns that the library adds to item rows. These are never treated as parameters.
INTERNAL_COLUMN_PATTERN = re.compile(
    rf"(?i){RESERVED_PREFIX}(action|cells|digest|page|period|rank|receipt_handle|right_.*|was)"
)
# Spark cannot read stored columns with these names.
UNUSABLE_NAMES = ("", "_tmp_metadata_row_index")
_TAG_SEPARATOR = "__"
_TAG_DIGITS = 12
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


def param_text_sql(value: str) -> str:
    """Build SQL that returns the first non-null variant of a parameter value as a string."""
    float_sql = double_text_sql(f"coalesce({value}.float_value, {value}.double_value)")
    return f"coalesce({value}.string_value, string({value}.int_value), {float_sql})"


def tagged_name(key: str) -> str:
    """Return the hash-suffixed column name used on a name collision. It depends only on the key and is reversible."""
    return key + _TAG_SEPARATOR + hashlib.sha256(key.encode()).hexdigest()[:_TAG_DIGITS]


def may_be_reserved(key: Column) -> Column:
    """Flag every key that ``assign_columns`` renames even without a collision. False positives are possible."""
    has_hash_suffix = key.rlike(rf"(?i){_TAG_SEPARATOR}[0-9a-f]{{{_TAG_DIGITS}}}\z")
    return has_hash_suffix | loose_casefold(key).startswith(RESERVED_PREFIX.upper())


def loose_casefold(name: Column) -> Column:
    """Normalize case so that names Spark resolves to the same column are equal. Distinct names may also collide."""
    return upper(lower(replace(name, lit(_DOTTED_I), lit("i"))))


def get_param_columns(columns: Iterable[str]) -> dict[str, str]:
    """Return a mapping from parameter key to column name for an item table's parameter columns."""
    param_columns = {}
    for name in columns:
        key = name.rpartition(_TAG_SEPARATOR)[0]
        if name == tagged_name(key):
            param_columns[key] = name
        elif name not in FIXED_COLUMNS and not INTERNAL_COLUMN_PATTERN.fullmatch(name):
            param_columns[name] = name
    return param_columns


def assign_columns(
    keys: Iterable[str], existing_columns: Iterable[str] = FIXED_COLUMNS
) -> dict[str, str]:
    """Assign a column name to each parameter key and return the mapping sorted by key.

    Existing keys keep their columns. A new key is used as its own column name unless that causes a case-insensitive
    collision. Among new keys that differ only in case, the first in ``keys`` gets the unsuffixed name.
    Hash-suffixed names are reserved up front so that no key can take another key's fallback name.
    """
    keys = list(keys)
    existing_columns = list(existing_columns)
    existing_params = get_param_columns(existing_columns)
    assigned = {}
    reserved_names = set(
        map(
            _casefold_name,
            [*UNUSABLE_NAMES, *existing_columns, *map(tagged_name, keys)],
        )
    )
    for key in keys:
        is_available = _casefold_name(
            key
        ) not in reserved_names and not INTERNAL_COLUMN_PATTERN.fullmatch(key)
        use_key_as_name = is_available and get_param_columns([key]) == {key: key}
        assigned[key] = existing_params.get(
            key, key if use_key_as_name else tagged_name(key)
        )
        reserved_names.add(_casefold_name(assigned[key]))
    return dict(sorted(assigned.items()))


def _casefold_name(name: str) -> str:
    """Normalize case to match Spark's column resolution, which compares names character by character."""
    lowercase_name = name.replace(_DOTTED_I, "i").lower()
    return "".join(
        char.upper() if len(char.upper()) == 1 else char for char in lowercase_name
    )
