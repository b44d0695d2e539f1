"""Items text, the unquoted ``[{item_id=A7, price=9.5}]`` form in which most senders write item lists.

Regular texts (see :mod:`itemflow.functions.items_grammar`) are read here with built-in functions, in two steps:

1. ``as_records`` rewrites each object as a record of its words in layout order. This one pass checks the
   text, drops unknown keys and settles repeated ones. With ``|`` and ``;`` for the two separators, and a
   layout of id, name and price, ``[{price=9.5, id=A7}, null]`` becomes ``{|A7||9.5|;||||;``.
2. ``typed_list`` splits the records and casts their words; ``scalars`` lists the words as they are.

All other texts are left to :mod:`itemflow.functions.irregular`.
"""

from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    exists,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from itemflow.functions import items_grammar as grammar
from itemflow.functions.items_grammar import (
    BOOLEAN_LITERALS,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
)
from itemflow.functions.numbers import double_text_sql
from itemflow.schemas import ITEM, STRING

# ASCII separator characters, which no regular text holds.
_RECORD_END, _WORD_END = "\x1e", "\x1f"


def to_records(text: str) -> Column:
    """Rewrite the column ``text``, a list of objects, as records. Only if ``is_regular`` is the result whole."""
    return expr(_records_sql(text, ITEM))


def is_fully_parsed(text: Column, records: Column) -> Column:
    """Whether ``as_records`` got through the text. If it did not, the unread rest follows its last record."""
    return (text == "[]") | (
        records.endswith(_RECORD_END) & ~text.endswith(_RECORD_END)
    )


def record_count(records: str) -> Column:
    """The length of the list that the column ``records`` stands for."""
    return array_size(split(records, _RECORD_END)) - 1


def parse_records(records: str) -> Column:
    """The array of structs that the column ``records`` stands for."""
    return expr(_parse_records_sql(records, ITEM))


def extract_scalars(text: str) -> Column:
    """``path`` and spelling, as ``value``, of each non-null scalar in a text column that ``follows_layout``."""
    return expr(_scalars_sql(text, ITEM, "'$'"))


def follows_layout(text: Column) -> Column:
    """Whether the text is regular and none of its fields is unknown or repeated. Layout order shows that soonest."""
    in_order, in_any_order = (
        grammar.build_full_list_pattern(ITEM, keys)
        for keys in (grammar.KeyMode.IN_ORDER, grammar.KeyMode.DISTINCT)
    )
    return text.rlike(in_order) | text.rlike(in_any_order)


def may_have_orphan_fragments(text: Column) -> Column:
    """A cheap test that is true for every text with a non-blank piece without ``=``, and for few others."""
    return exists(
        split(text, ","), lambda part: ~part.contains("=") & (trim(part) != "")
    )


def count_orphan_fragments(text: Column) -> Column:
    """How many non-blank pieces of a text that follows the layout have no ``=``."""
    strays = array_join(
        regexp_extract_all(text, lit(grammar.VALUE_WITH_ORPHAN_FRAGMENTS)), ""
    )
    return when(
        may_have_orphan_fragments(text),
        regexp_count(strays, lit(grammar.NON_BLANK_ORPHAN_FRAGMENT)),
    ).otherwise(0)


def bracket_balance(text: Column) -> Column:
    """Opening minus closing brackets of any kind."""
    return regexp_count(text, lit(r"[(\[{]")) - regexp_count(text, lit(r"[)\]}]"))


def infer_scalar_type(scalar: Column) -> Column:
    """``boolean``, ``whole``, ``decimal`` or ``text`` for a trimmed scalar that is not null."""
    return (
        when(scalar.isin(*BOOLEAN_LITERALS), "boolean")
        .when(~scalar.rlike(rf"\A{NUMBER_PATTERN}\z"), "text")
        .when(scalar.rlike(rf"\A{INTEGER_PATTERN}\z"), "whole")
        .otherwise("decimal")
    )


def scalar_text_sql(word: str) -> str:
    """SQL for a trimmed scalar as a text field takes it: ``007`` as ``7``, ``1.50`` as ``1.5``, nothing as null."""
    # A word that starts with a letter keeps its spelling, and a comparison finds that out faster than a pattern.
    return rf"""CASE
        WHEN {word} = '' THEN NULL
        WHEN {word} >= 'A' OR {word} NOT RLIKE r'\A{NUMBER_PATTERN}\z' THEN {word}
        WHEN {word} RLIKE r'\A{INTEGER_PATTERN}\z' THEN regexp_replace({word}, r'\A(?:\+|-(?=0+\z)|(-))?0*(?=\d)', '$1')
        ELSE {double_text_sql(f"double({word})")} END"""


def is_blank(text: Column) -> Column:
    """Whether the text is empty or only white space."""
    return text.rlike(rf"\A[{grammar.UNICODE_WHITESPACE}\x1c-\x1f]*+\z")


def _records_sql(text: str, element: StructType) -> str:
    record = "".join(
        f"${group}{_WORD_END}"
        for group, _ in enumerate(grammar.iter_capture_groups(element), start=1)
    )
    return f"regexp_replace({text}, r'{grammar.build_element_pattern(element)}', '{record}{_RECORD_END}')"


def _tokens_sql(records: str, word_sql: str | None = None) -> str:
    """SQL for the words of each record, each passed through an expression of ``word`` if one is given."""
    words = f"split(record, '{_WORD_END}')"
    words = f"transform({words}, word -> {word_sql})" if word_sql else words
    whole_records = f"filter(split({records}, '{_RECORD_END}'), record -> endswith(record, '{_WORD_END}'))"
    return f"transform({whole_records}, record -> {words})"


def _parse_records_sql(records: str, element: StructType) -> str:
    # ``read`` visits the layout in the order of its slots, so each call takes the next word.
    places = count()

    def read(data_type: DataType) -> str:
        word = f"words[{next(places)}]"
        if isinstance(data_type, ArrayType):
            return _parse_records_sql(
                _records_sql(word, data_type.elementType), data_type.elementType
            )
        if isinstance(data_type, StructType):
            fields = ", ".join(
                f"'{field.name}', {read(field.dataType)}" for field in data_type
            )
            return f"IF({word} IS NULL, NULL, named_struct({fields}))"
        return (
            word
            if data_type == STRING
            else f"CAST({word} AS {data_type.simpleString()})"
        )

    return f"transform({_tokens_sql(records, scalar_text_sql('word'))}, words -> {read(element)})"


def _scalars_sql(text: str, element: StructType, path: str, depth: int = 0) -> str:
    index = f"index{depth}"
    path = f"{path} || '[' || {index} || ']'"
    own = []
    nested = []
    for place, (name, data_type) in enumerate(grammar.iter_capture_groups(element)):
        if isinstance(data_type, ArrayType):
            nested.append(
                _scalars_sql(
                    f"words[{place}]",
                    data_type.elementType,
                    f"{path} || '{name}'",
                    depth + 1,
                )
            )
        elif not isinstance(data_type, StructType):
            own.append(f"named_struct('place', {place}, 'name', '{name}')")
    filled = f"filter(array({', '.join(own)}), slot -> words[slot.place] != '')"
    found = f"transform({filled}, slot -> named_struct('path', {path} || slot.name, 'value', words[slot.place]))"
    per_element = " || ".join([found, *nested])
    return f"flatten(transform({_tokens_sql(_records_sql(text, element))}, (words, {index}) -> {per_element}))"
