"""PII detection and masking: regexes find candidate spans, validators check them and context words adjust the score."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.frames import prepare_for_python_udf, sanitize_text

# Number of characters before and after a span to search for context words.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.3, 0.15
# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
# Every pattern below requires one of these characters, so texts without any are skipped.
PII_PREFILTER_PATTERN = "[0-9@:=]"
WORD_PATTERN = re.compile(r"[^\W\d_]+")
ALPHANUMERIC_TO_DIGITS = str.maketrans(
    {c: str(int(c, 36)) for c in string.digits + string.ascii_letters}
)


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate an IBAN (ISO 13616): move the first four characters to the end, map letters to numbers, check mod 97 is 1."""
    compact = iban.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int((compact[4:] + compact[:4]).translate(ALPHANUMERIC_TO_DIGITS)) % 97 == 1
    )


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(
        digits := extract_digits(text)
    ) <= max_digits and passes_luhn(digits)


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Regex recognizer for one kind of PII. If the pattern has a capture group, that group defines the span.

    `run` is the repeated character class at the start of the pattern. Searches skip start positions inside such a
    run, which keeps them linear in the text length. Set `overshoots` if the pattern may also match trailing words.
    """

    kind: str
    pattern: str
    score: float
    context: str = ""
    confirm: Callable[[str], bool] = bool
    run: str = ""
    overshoots: bool = False

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield valid leftmost non-overlapping matches. With `overshoots`, trim trailing words until a match is valid."""
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        pos = 0
        while match := match_regex.match(text, pos) or search_regex.search(text, pos):
            pos, (start, end) = match.end(), match.span(match_regex.groups)
            while (
                self.overshoots
                and " " in text[start:end]
                and not self.confirm(text[start:end])
            ):
                pos = end = text.rindex(" ", start, end)
            if self.confirm(text[start:end]):
                context_text = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
                yield self.kind, start, end, self._score_among(
                    set(WORD_PATTERN.findall(context_text.lower()))
                )

    def _score_among(self, words: set[str]) -> float:
        has_positive_context = not words.isdisjoint(self.context.split())
        has_negative_context = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                1.0,
                self.score
                + SUPPORT * has_positive_context
                - DOUBT * has_negative_context,
            ),
            2,
        )


CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)
IP_CONTEXT_WORDS = "address client host ip ipv server"
EMAIL_LOCAL_CHAR_CLASS = "[A-Za-z0-9._%+-]"
IBAN_PATTERN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
# Card numbers adjacent to an expiry date (DATED_CARD) or any digits (LISTED_CARD, which can start at any digit group).
CARD_16_DIGIT_PATTERN = (
    r"(?<![0-9])[2-6][0-9]{3}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[0-9]{12})(?![0-9])"
)
DATED_CARD = rf"{CARD_16_DIGIT_PATTERN}(?=[ -][01][0-9] ?/ ?[0-9][0-9])"
LISTED_CARD = rf"(?=({CARD_16_DIGIT_PATTERN}))(?:(?<=[0-9][ -])|(?=\1[ -][0-9]))[0-9]"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|secret|token|api[_-]?key) ?[=:] ?["']?([\w+/-]{8,}+)"""
)

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"{EMAIL_LOCAL_CHAR_CLASS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        0.85,
        "contact email mail",
        run=EMAIL_LOCAL_CHAR_CLASS,
    ),
    Recognizer(
        "ip", r"[0-9]++(?:\.[0-9]++){3}", 0.7, IP_CONTEXT_WORDS, _is_ipv4, run="[0-9]"
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        PHONE_CONTEXT_WORDS,
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
    Recognizer(
        "iban", IBAN_PATTERN, 0.85, "account bank iban", passes_mod97, overshoots=True
    ),
    Recognizer(
        "dated_card", DATED_CARD, 0.8, CARD_CONTEXT_WORDS, _make_card_validator(16, 16)
    ),
    Recognizer(
        "listed_card",
        LISTED_CARD,
        0.35,
        CARD_CONTEXT_WORDS,
        _make_card_validator(16, 16),
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.35,
        CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        0.35,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.35,
        "security social ssn",
        _is_social_security_number,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        0.6,
        IP_CONTEXT_WORDS,
        _is_ipv6,
    ),
    Recognizer("access_key", r"\bAKIA[A-Z0-9]{16}\b", 0.85, "access key"),
    Recognizer(
        "secret",
        SECRET_ASSIGNMENT_PATTERN,
        0.65,
        confirm=lambda text: bool(extract_digits(text)),
    ),
)


def find_pii_spans(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    return [
        span
        for recognizer in RECOGNIZERS
        for span in recognizer.spans(text)
        if span[3] >= min_score
    ]


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """Replace each span with a placeholder such as <EMAIL>. Overlapping spans are merged and use the first span's kind."""
    parts, last_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= last_end:
            parts += [text[last_end:start], f"<{kind.upper()}>"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add the PII `spans` (kind, start, end, score) scoring at least `min_score` and the `masked` text, without a shuffle.

    Spans are ordered by kind, as listed in RECOGNIZERS, then by start. Offsets are in code points, end exclusive.
    The default threshold includes every validated email, ip, card, phone and iban, as well as cards followed by an
    expiry date. Short card numbers, cards adjacent to other numbers, local phone numbers and social security numbers
    require a nearby context word.

    Null and empty texts have no spans and are left unchanged. Rows are processed independently, and empty input
    returns an empty result.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
    result_type = pa.struct({"spans": pa.list_(span_type), "masked": pa.string()})

    def detect_and_mask(text: str | None) -> tuple:
        spans = find_pii_spans(text, min_score) if text else []
        return spans, masked(text, spans) if spans else None

    @F.arrow_udf(
        "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>, masked string"
    )
    def detect_and_mask_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN), texts, None
        )
        return pa.array(
            [detect_and_mask(text) for text in candidates.to_pylist()], result_type
        )

    annotated_docs = prepare_for_python_udf(docs).withColumn(
        "spans", detect_and_mask_batch(sanitize_text())
    )
    return annotated_docs.withColumns(
        {"spans": F.col("spans.spans"), "masked": F.coalesce("spans.masked", "text")}
    )


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace `text` with the masked text from `find_personal_data`, preserving all other columns."""
    annotated_docs = find_personal_data(
        docs.select(F.struct("*").alias("doc"), "text"), min_score
    )
    return annotated_docs.select(
        F.col("doc").withField("text", F.col("masked")).alias("doc")
    ).select("doc.*")
