"""Parsing of string columns holding lists of flat records, such as `[{'id': 7, 'name': "D'Or", 'logo': None}]`.

The text is a Python literal, for which `from_json` is both too strict (`None`, `\\xa0`) and too
lenient (trailing garbage, a record outside a list). Instead, a single regex pass per cell validates
the whole list and extracts the requested values. All quantifiers are possessive, so matching takes
linear time and constant stack depth regardless of cell length.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal

# Python's single-character escape sequences.
_SHORT_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\a",
    "\\b": "\b",
    "\\f": "\f",
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\v",
    "\\\n": "",
}

_ESCAPE = (
    r"\\(?:[^xuU\x00]|x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
)
_STRING = "(?:{})".format(
    "|".join(
        rf"{q}[^{q}\\\n\r\x00]*+(?:{_ESCAPE}[^{q}\\\n\r\x00]*+)*+{q}"
        for q in ("'", '"')
    )
)
_VALUE = (
    rf"(?:{_STRING}|None|[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+|True|False)"
)
_PLAIN_STRING = r"'[^'\\\n\r\x00]*+'"
_LIST_PREFIX = r"(?:\A\s*+\[|(?!\A))\s*+"
_STRING_SEGMENT = r"(?s)[^\\]+|\\(?:x.{2}|u.{4}|U.{8}|[0-7]{1,3}|.)"
_SEPARATOR = "\x00"


@dataclass(frozen=True)
class RecordListSpec:
    """Schema of a record list column: its name, the key naming each item, and the expected fields with SQL types."""

    column: str
    item_key: str
    fields: Mapping[str, str] = field(default_factory=dict)


def extract_record_values(
    specs: Sequence[RecordListSpec], all_fields: bool = False
) -> Column:
    """Extract each record's `item_key` value, or all declared field values, as strings.

    The result has one array per list column: null for a null or malformed cell, otherwise one entry
    per record and key, with null where the key is missing or `None`.
    """
    cells = [
        _extract_literals(spec, list(spec.fields) if all_fields else [spec.item_key])
        for spec in specs
    ]
    return F.transform(F.array(*cells), _decode_cell)


def extract_extra_fields(specs: Sequence[RecordListSpec]) -> Column:
    """For each list column and record, return a string map of the entries that don't match the schema.

    These are undeclared keys and values that can't be cast to their declared type. A cell whose records
    all have exactly the declared keys with simple values skips parsing and returns null.
    """
    cells = F.array(
        *[
            F.when(
                ~F.col(spec.column).rlike(_canonical_list_pattern(spec.fields)),
                F.col(spec.column),
            )
            for spec in specs
        ]
    )
    schemas = collection_literal(
        [dict(spec.fields) for spec in specs], "array<map<string,string>>"
    )
    dtypes = sorted({dtype for spec in specs for dtype in spec.fields.values()})
    entry_pattern = F.lit(rf"(?s)({_STRING})\s*+:\s*+({_VALUE})")

    def extract_from_record(record: Column, fields: Column) -> Column:
        def is_extra_field(key: Column, value: Column) -> Column:
            castable_types = F.array(
                *[
                    F.when(value.isNull() | value.try_cast(dtype).isNotNull(), dtype)
                    for dtype in dtypes
                ]
            )
            return ~F.coalesce(
                F.array_contains(castable_types.cast("array<string>"), fields[key]),
                F.lit(False),
            )

        def upsert_entry(acc: Column, entry: Column) -> Column:
            return F.map_concat(
                F.map_filter(acc, lambda key, _: ~F.map_contains_key(entry, key)), entry
            )

        keys, values = (
            F.transform(
                F.regexp_extract_all(record, entry_pattern, group), _decode_literal
            )
            for group in (1, 2)
        )
        entries = F.zip_with(keys, values, lambda key, value: F.create_map(key, value))
        return F.map_filter(
            F.aggregate(
                entries, collection_literal({}, "map<string,string>"), upsert_entry
            ),
            is_extra_field,
        )

    def extract_from_cell(cell: Column, fields: Column) -> Column:
        records = F.regexp_extract_all(
            cell, F.lit(rf"(?s)\G[^{{]*+\{{({_generic_record_pattern([])})\}}"), 1
        )
        return F.transform(records, lambda record: extract_from_record(record, fields))

    return F.zip_with(cells, schemas, extract_from_cell)


def build_typed_records(
    values: Column, extras: Column, fields: Mapping[str, str]
) -> Column:
    """Convert one column's `extract_record_values` output to structs with the given field names and SQL types.

    The last field, `other`, holds the record's `extract_extra_fields` map, or null if there are no extra fields.
    """

    def build_record(start: Column, record_idx: Column) -> Column:
        typed_fields = [
            F.get(values, start + i).try_cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(fields.items())
        ]
        return F.struct(
            *typed_fields,
            F.when(
                F.size(F.get(extras, record_idx)) > 0, F.get(extras, record_idx)
            ).alias("other"),
        )

    size = F.array_size(values)
    return F.transform(
        F.array_remove(F.sequence(F.lit(0), size, F.lit(len(fields))), size),
        build_record,
    )


def _canonical_list_pattern(fields: Mapping[str, str]) -> str:
    """Build a regex for lists whose records have the declared keys in order and values that are safe to cast."""
    type_patterns = {"string": _STRING, "int": r"\d{1,9}+", "bigint": r"\d{1,18}+"}
    entries = [
        f"'{re.escape(name)}': (?:{type_patterns.get(dtype, 'None')}|None)"
        for name, dtype in fields.items()
    ]
    return rf"\A\[(?:\{{{', '.join(entries)}\}}(?:, )?+)*+\]\z"


def _extract_literals(spec: RecordListSpec, keys: Sequence[str]) -> Column:
    """Extract each record's literals for `keys`, followed by the closing bracket, or '' if the list is malformed."""
    patterns = [_generic_record_pattern(keys)]
    if set(keys) <= set(spec.fields):
        patterns.insert(0, _canonical_record_pattern(spec.fields, keys))
    record_pattern = rf"{_LIST_PREFIX}\{{(?:{'|'.join(patterns)})\}}\s*+(?:,|(?=\]))"
    malformed_tail = rf"(?!{_LIST_PREFIX}\]\s*+\z).++"
    # Each pattern has its own capture group per key; only the matching pattern's groups are populated.
    group_refs = [f"${i + 1}" for i in range(len(patterns) * len(keys))]
    replacement = "".join(
        "".join(group_refs[i :: len(keys)]) + _SEPARATOR for i in range(len(keys))
    )
    return F.split(
        F.regexp_replace(
            spec.column, rf"(?s)\G(?:{record_pattern}|{malformed_tail})", replacement
        ),
        _SEPARATOR,
    )


def _generic_record_pattern(keys: Sequence[str]) -> str:
    capture_patterns = "".join(
        rf"""(?:'{key}'|"{key}")\s*+:\s*+({_VALUE})|""" for key in map(re.escape, keys)
    )
    return rf"\s*+(?:(?:{capture_patterns}{_STRING}\s*+:\s*+{_VALUE})\s*+(?:,\s*+|(?=\}})))*+"


def _canonical_record_pattern(fields: Mapping[str, str], keys: Sequence[str]) -> str:
    """Build a regex for the declared keys in order, in `repr` format. It is 4x as fast as the generic pattern."""
    entries = []
    for name, dtype in fields.items():
        fast_pattern = rf"{_PLAIN_STRING}|None" if dtype == "string" else r"\d++"
        entries.append(
            f"'{re.escape(name)}': ({'' if name in keys else '?:'}(?>{fast_pattern}|{_VALUE}))"
        )
    return ", ".join(entries)


def _decode_cell(pieces: Column) -> Column:
    literals = F.slice(pieces, 1, F.array_size(pieces) - 1)
    return F.when(
        F.element_at(pieces, -1) != "", F.transform(literals, _decode_literal)
    )


def _decode_literal(literal: Column) -> Column:
    body = F.substring(literal, 2, F.length(literal) - 2)
    unescaped = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit(_STRING_SEGMENT), 0), _decode_escape
        ),
        "",
    )
    return (
        F.when(F.contains(literal, F.lit("\\")), unescaped)
        .when(F.substring(literal, 1, 1).isin("'", '"'), body)
        .when(~literal.isin("", "None"), literal)
    )


def _decode_escape(piece: Column) -> Column:
    """Decode one escape sequence, leaving plain text and unknown escapes unchanged."""
    hex_code = F.when(
        F.rlike(piece, F.lit(r"\A\\[xuU]")), F.substring(piece, 3, 8)
    ).when(F.rlike(piece, F.lit(r"\A\\[0-7]")), F.conv(F.substring(piece, 2, 3), 8, 16))
    # Prepend a byte order mark (BOM) so an escaped U+FEFF isn't consumed as the BOM.
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(hex_code, 8, "0"))), "UTF-32"
    )
    return F.coalesce(
        F.try_element_at(
            collection_literal(_SHORT_ESCAPES, "map<string,string>"), piece
        ),
        character,
        piece,
    )
