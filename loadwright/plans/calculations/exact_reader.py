"""Reference parser that defines document semantics. Runs in Python on documents that Spark would not read verbatim."""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadwright.functions.json_text import RawJson, parse_json

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_TYPE = pa.struct(dict.fromkeys(["name", "value", "type"], pa.string()))
PARSE_RESULT_TYPE = pa.struct(
    {
        "flaw": pa.string(),
        "oid": pa.string(),
        "created": pa.int64(),
        "modified": pa.int64(),
        "inputs": pa.list_(ENTRY_TYPE),
    }
)
# Nesting depth of an entry's value: document, inputs array, array element.
VALUE_DEPTH = 3


def parse_exact(json_col: Column) -> Column:
    """Parse JSON into a struct of flaw, oid, both timestamps in epoch milliseconds, and inputs (name, value, JSON type)."""

    @F.arrow_udf(from_arrow_type(PARSE_RESULT_TYPE))
    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if text is None else parse_document(text)
                for text in texts.to_pylist()
            ],
            PARSE_RESULT_TYPE,
        )

    return parse_batch(F.make_valid_utf8(json_col))


def parse_document(text: str) -> tuple:
    try:
        document = parse_json(text, VALUE_DEPTH)
    except ValueError:
        document = None
    oid = _to_utf8_string(_get_member(_get_member(document, "_id"), "$oid"))
    date_fields = (
        _get_member(document, key) for key in ("created_date", "last_modified_date")
    )
    created, modified = (
        _parse_integer(_get_member(field, "$date")) for field in date_fields
    )
    error_checks = {
        "not_json_object": not isinstance(document, dict),
        "no_oid": oid is None,
        "no_created": created is None,
        "no_modified": modified is None,
    }
    elements = _get_member(document, "inputs")
    entries = [
        (name, *_get_text_and_type(element.get("value")))
        for element in (elements if isinstance(elements, list) else [])
        if (name := _to_utf8_string(_get_member(element, "name")))
    ]
    return (
        next((error for error, failed in error_checks.items() if failed), None),
        oid,
        created,
        modified,
        entries,
    )


def _get_member(parent: object, key: str) -> object:
    return parent.get(key) if isinstance(parent, dict) else None


def _to_utf8_string(value: object) -> str | None:
    """Replace unpaired surrogates, which UTF-8 cannot encode, with question marks. Return None for non-strings."""
    return value.encode(errors="replace").decode() if type(value) is str else None


def _parse_integer(value: object) -> int | None:
    """Parse a JSON integer, truncated to 18 characters. Longer values are outside the timestamp range either way."""
    return (
        int(value[:18])
        if isinstance(value, RawJson) and value.lstrip("-").isdigit()
        else None
    )


def _get_text_and_type(value: object) -> tuple[str | None, str]:
    if isinstance(value, RawJson):
        return value, "nested" if value[0] in "[{" else "number"
    if isinstance(value, bool):
        return str(value).lower(), "boolean"
    return _to_utf8_string(value), "null" if value is None else "string"
