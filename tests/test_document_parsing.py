"""All documents in these tests are synthetic, including the malformed ones."""

import json
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.plans.calculations.documents import explode_entries, parse_saves
from loadwright.plans.calculations.parsing import parse_documents
from loadwright.plans.calculations.reports import profile_inputs, find_name_collisions
from tests.support import make_document, documents, values

VALID_DOCUMENT = make_document("a", "2025-01-01", {"x": "placeholder"})


def parse_value_literals(spark, literals):
    texts = [
        VALID_DOCUMENT.replace('"a"', f'"{n:04d}"').replace('"placeholder"', text)
        for n, text in enumerate(literals)
    ]
    return [
        value
        for _, value in values(
            explode_entries(parse_saves(documents(spark, texts))),
            "calculation_oid",
            "value",
        )
    ]


def test_reports_first_validation_error_per_document(spark):
    expected_errors = {
        None: "null_document",
        **dict.fromkeys(
            [
                "",
                " ",
                "[]",
                "null",
                '"text"',
                VALID_DOCUMENT[:-1],
                VALID_DOCUMENT.replace('"', "'"),
            ],
            "not_json_object",
        ),
        **dict.fromkeys(
            [
                VALID_DOCUMENT + " x",
                VALID_DOCUMENT + "]",
                VALID_DOCUMENT + ",1",
                VALID_DOCUMENT + VALID_DOCUMENT,
            ],
            "not_json_object",
        ),
        **dict.fromkeys(
            ["{}", '{"_id": "a"}', VALID_DOCUMENT.replace('"a"', "5")], "no_oid"
        ),
        VALID_DOCUMENT.replace("1730419200000", '"1730419200000"'): "no_created",
        VALID_DOCUMENT.replace("1735689600000", "1735689600000.0"): "no_modified",
        **dict.fromkeys(
            VALID_DOCUMENT.replace("1735689600000", extreme_millis)
            for extreme_millis in ("253402300800000", "9" * 18, "-" + "9" * 5000)
        ),
        VALID_DOCUMENT + '],"mark":"end of document"} junk': "not_json_object",
        **{
            VALID_DOCUMENT.replace('"placeholder"', value): "not_json_object"
            for value in ("NaN", "[-Infinity]", "01", "[1,]")
        },
        **dict.fromkeys(
            VALID_DOCUMENT.replace('"placeholder"}]', f'{number}}}], "x": 1, "x": 2')
            for number in ("1.5", "1.50")
        ),
        VALID_DOCUMENT[:-1] + ', "_id": 5}': "no_oid",
        f"\n {VALID_DOCUMENT}\t": None,
    }
    assert (
        dict(
            values(
                parse_documents(documents(spark, expected_errors)),
                "json_string",
                "flaw",
            )
        )
        == expected_errors
    )


def test_preserves_value_literals(spark):
    preserved = [
        "1.50",
        "100.0",
        "1e3",
        "-1.5E-7",
        "-0",
        "0.0000001",
        "12345678.9",
        "9" * 45,
        "false",
        "[]",
        "{}",
    ]
    preserved += [
        '{"z":1,"a":[1.10,null]}',
        '["\\u00e9","🚗","a b"]',
        '{"value":"]},"}',
    ]
    normalized = {
        '[ 1 , { "b" : " " } ]': '[1,{"b":" "}]',
        '"\\u00e9 \\"value\\": 1.0"': 'é "value": 1.0',
        "null": None,
    }
    assert parse_value_literals(spark, [*preserved, *normalized]) == [
        *preserved,
        *normalized.values(),
    ]


def test_preserves_values_with_deep_nesting_or_escaped_keys(spark):
    nested_json = "[" * 30_000 + '{"z":1.50,"a":2}' + "]" * 30_000
    inputs = f'[{{"name":"deep","value":{nested_json}}},{{"name":"near","value":1,"\\u0076alue":1.50}}]'
    export_df = documents(
        spark, [VALID_DOCUMENT[:-1] + f',"other":{nested_json},"inputs":{inputs}}}']
    )
    assert values(explode_entries(parse_saves(export_df)), "raw_name", "value") == [
        ("deep", nested_json),
        ("near", "1.50"),
    ]
    profile = values(
        profile_inputs(export_df), "input_name", "entries", "numbers", "nested"
    )
    assert profile == [("deep", 1, 0, 1), ("near", 1, 1, 0)]


def test_finds_name_collisions_when_names_exceed_column_limit(spark):
    inputs = {f"name {number}": number for number in range(10_001)} | {"Name.7": 0}
    collisions_df = find_name_collisions(
        parse_saves(documents(spark, [make_document("a", "2025-01-01", inputs)]))
    )
    assert collisions_df.collect() == [("name_7", 2, "Name.7|name 7", 1, 1)]


def test_preserves_numeric_literals_of_varying_length(spark):
    rng = Random(0)

    def random_digits(max_length):
        return "".join(rng.choices("0001234567899", k=rng.randint(1, max_length)))

    numbers = [
        f"{rng.choice(['', '-'])}{int(random_digits(9))}.{random_digits(10)}"
        for _ in range(3000)
    ]
    literals = numbers + [f"[{number}]" for number in numbers]
    assert parse_value_literals(spark, literals) == literals


JSON_TEXT = st.text('ab é🚗"\\{}[],:\n', max_size=5) | st.just("value")
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_TEXT, children, max_size=3),
    max_leaves=6,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    json_values=st.lists(JSON_VALUES, min_size=25, max_size=25), escaped=st.booleans()
)
def test_values_are_parsed_as_compact_json(spark, json_values, escaped):
    expected = [
        (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, ensure_ascii=escaped, separators=",:")
        )
        for value in json_values
    ]
    assert (
        parse_value_literals(
            spark,
            [
                json.dumps(value, ensure_ascii=escaped, indent=1)
                for value in json_values
            ],
        )
        == expected
    )


def test_long_values_are_not_truncated(spark):
    long_list = json.dumps(['a"b'] * 50_000, separators=",:")
    assert parse_value_literals(spark, [json.dumps("x\n" * 200_000), long_list]) == [
        "x\n" * 200_000,
        long_list,
    ]


class RawJsonNumber(str):
    """The source text of a JSON number."""


def decode_with_source_text(text):
    """Return the decoded JSON and a map from each array's or object's id() to its minified source text."""
    source_by_id = {}
    decoder = json.JSONDecoder(
        parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
    )

    def with_source_capture(parse_container):
        def parse_and_record(text_and_offset, *args):
            value, end = parse_container(text_and_offset, *args)
            source_by_id[id(value)] = "".join(
                re.findall(r'"(?:\\.|[^"])*"|\S', text[text_and_offset[1] - 1 : end])
            )
            return value, end

        return parse_and_record

    decoder.parse_array, decoder.parse_object = with_source_capture(
        decoder.parse_array
    ), with_source_capture(decoder.parse_object)
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    return decoder.decode(text), source_by_id


def reference_parse(text):
    """Return the document's first validation error, or its ID and entries if it is valid."""
    try:
        document, source_by_id = decode_with_source_text(text)
    except ValueError:
        return "not_json_object"

    def get_field(parent, key):
        return parent.get(key) if isinstance(parent, dict) else None

    oid = get_field(get_field(document, "_id"), "$oid")
    inputs = get_field(document, "inputs")
    if type(oid) is not str:
        return "no_oid" if isinstance(document, dict) else "not_json_object"
    for key, error_code in {
        "created_date": "no_created",
        "last_modified_date": "no_modified",
    }.items():
        timestamp = get_field(document.get(key), "$date")
        if not (
            isinstance(timestamp, RawJsonNumber) and timestamp.lstrip("-").isdigit()
        ):
            return error_code
    entries = []
    for element in inputs if isinstance(inputs, list) else []:
        name = get_field(element, "name")
        value = get_field(element, "value")
        if type(name) is str and name:
            text_by_type = {
                bool: str(value).lower(),
                list: source_by_id.get(id(value)),
                dict: source_by_id.get(id(value)),
            }
            entries.append((name, text_by_type.get(type(value), value)))
    return oid, entries


@pytest.mark.parametrize("exact_reader_only", [False, True])
def test_fuzzed_documents_match_reference_parser(spark, exact_reader_only):
    rng = Random(0)
    valid_json = make_document(
        "a",
        "2025-01-01",
        {"n": 10.5, "s": 'q"', "b": True, "l": ["x", 1], "o": {"k": 0}, "z": None},
    )
    valid_json = valid_json[:-1] + ', "other": {"k": 0}, "k": 1}'
    insertions = [
        *"{}[]\",:\\ \t\n0-.eé🚗\x7f'",
        "",
        "",
        "null",
        "{}",
        '"name":',
        '"value":',
        "\\u0061",
        "\\/",
    ]
    insertions += [
        f'"{key}": 1.0,' for key in ("k", "name", "value", "inputs", "$date", "$oid")
    ]

    def mutate(text):
        start = rng.randrange(len(text) + 1)
        delete_count = rng.choice([0, 0, 1, 1, 3, rng.randrange(60)])
        return text[:start] + rng.choice(insertions) + text[start + delete_count :]

    texts = {mutate(valid_json) for _ in range(12_000)} | {
        mutate(mutate(valid_json)) for _ in range(6000)
    }
    parsed_df = parse_documents(
        documents(spark, texts), with_types=exact_reader_only
    ).drop("created_date", "last_modified_date")
    actual = {
        r.json_string: r.flaw or (r.calculation_oid, [entry[:2] for entry in r.inputs])
        for r in parsed_df.collect()
    }
    assert len(actual) == len(texts)
    assert {
        text: (actual[text], expected)
        for text in texts
        if actual[text] != (expected := reference_parse(text))
    } == {}
