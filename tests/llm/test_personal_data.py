"""Test PII detection and masking. All addresses, numbers and credentials are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import queries
from loadwright.llm.filters.personal_data import (
    find_personal_data,
    mask_personal_data,
    masked,
    find_pii_spans,
)
from tests.llm.corpora import create_corpus_df, read_stored_texts

CARD_NUMBER = "4111 1111 1111 1111"


def find_reference_spans(text):
    """Find spans of the four counted PII kinds using simple reference regexes."""

    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


FRAGMENTS = [
    *"a_@.+- ()019é🚗\n",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0001.",
    CARD_NUMBER,
    "+4930",
    "123456",
    " order ",
    " tel ",
]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_counted_pii_kinds_match_reference_patterns(text):
    assert [
        span[:3]
        for span in find_pii_spans(text, 0.5)
        if span[0] in queries.COUNTED_PII_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            f"pay {CARD_NUMBER} or {CARD_NUMBER[:-1]}2",
            f"pay <CARD> or {CARD_NUMBER[:-1]}2",
        ),
        (
            "to GB82 WEST 1234 5698 7654 32, not GB83WEST12345698765432",
            "to <IBAN>, not GB83WEST12345698765432",
        ),
        ("ES91 2100 0418 4502 0005 1332 BIC CAIXESBB", "<IBAN> BIC CAIXESBB"),
        ("BE68539007547034 2024 100 EUR", "<IBAN> 2024 100 EUR"),
        ("BE68 5390 0754 7034 BE68 5390 0754 7034", "<IBAN> <IBAN>"),
        (
            f"{CARD_NUMBER} 12/27 or {CARD_NUMBER[:-1]}2 12/27",
            f"<DATED_CARD> 12/27 or {CARD_NUMBER[:-1]}2 12/27",
        ),
        (
            f"visa 2024 {CARD_NUMBER} 5555555555554444",
            "visa 2024 <LISTED_CARD> <LISTED_CARD>",
        ),
        (f"totals 2024 {CARD_NUMBER} 7300", f"totals 2024 {CARD_NUMBER} 7300"),
        ("amex 378282246310005", "amex <SHORT_CARD>"),
        ("parcel 378282246310005", "parcel 378282246310005"),
        ("SSN: 123-45-6789 or 666-45-6789", "SSN: <SSN> or 666-45-6789"),
        ("part 123-45-6789", "part 123-45-6789"),
        ("call (202) 555-0143 or +1 (202) 555-0143", "call <LOCAL_PHONE> or <PHONE>"),
        ("from 2001:db8::1 at 10:30:15", "from <IPV6> at 10:30:15"),
        (
            'password=made0up0value token = "placeholder"',
            'password=<SECRET> token = "placeholder"',
        ),
        ("🚗 root@10.0.0.1!", "🚗 <EMAIL>!"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert masked(text, find_pii_spans(text, 0.5)) == expected


def test_context_words_raise_and_lower_a_score():
    penalized_score, base_score, boosted_score = (
        find_pii_spans(f"{word} 10.0.0.1", 0)[0][3]
        for word in ("version", "see", "Server")
    )
    assert 0.5 <= penalized_score < base_score < boosted_score


@pytest.mark.parametrize(
    "run",
    ["a", "1", "1.", "1 ", "a@", "+1", "+1 (", "a.", "AB12", "AB12 ", "4000 ", "abcd:"],
)
def test_scans_long_repetitive_input_in_linear_time(run):
    start_time = time.process_time()
    assert find_pii_spans(f"{run * 300_000} ; a@example.org", 0.5)[0][0] == "email"
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (None, "a@example.org"), (3, "plain"), (3, "plain")]
    docs_df = create_corpus_df(spark, rows, ["spans", "masked", "doc"])
    results = {
        row.doc_id: (row.spans, row.masked)
        for row in find_personal_data(docs_df).collect()
    }
    assert results == {
        1: ([], None),
        2: ([], ""),
        None: ([("email", 0, 13, 0.85)], "<EMAIL>"),
        3: ([], "plain"),
    }
    masked_df = mask_personal_data(docs_df)
    assert (masked_df.count(), masked_df.exceptAll(docs_df).collect()) == (
        5,
        [(None, "<EMAIL>", "spans", "masked", "doc")],
    )
    assert find_personal_data(docs_df.limit(0)).isEmpty()


def test_personal_data_query_matches_reference_patterns(spark, sample_dir):
    results = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_texts(sample_dir):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.COUNTED_PII_KINDS
        ]
        assert results[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert results[doc_id].spans.startswith(serialized_spans)
