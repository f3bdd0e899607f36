"""JSON parsing that preserves source text. Spark's parsers normalize 1.50 to 1.5, rewrite escapes or sort keys."""

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches up to the next bracket outside a string. Also stops at an unterminated string, NaN or Infinity.
NEXT_BRACKET_PATTERN = re.compile(
    rf'(?:{STRING_PATTERN}|[^"\[\]{{}}NI]++)*+(.|\Z)', re.DOTALL
)
WHITESPACE_PATTERN = re.compile(rf"({STRING_PATTERN})|[ \t\n\r]++")


class RawJson(str):
    """The source text of a JSON number, array or object, with whitespace between tokens removed."""


def parse_json(text: str, max_depth: int) -> object:
    """Parse JSON, returning numbers and any containers nested deeper than `max_depth` as `RawJson`.

    For duplicate keys, the last value wins. Raises ValueError unless the text is exactly one complete
    JSON value. Each container beyond `max_depth` is validated separately and replaced with a NaN
    placeholder, so arbitrarily deep nesting is supported.
    """
    fragment_stack = [[]]
    raw_values = []
    depth = 0
    offset = 0
    for match in NEXT_BRACKET_PATTERN.finditer(text):
        if match[1] in ("[", "{"):
            depth += 1
            if depth > max_depth:
                fragment_stack[-1].append(text[offset : match.start(1)])
                fragment_stack.append([])
                offset = match.start(1)
            if depth == max_depth + 1:
                raw_start = offset
        elif match[1] in ("]", "}"):
            if depth > max_depth:
                json.loads(
                    "".join([*fragment_stack.pop(), text[offset : match.end()]]),
                    parse_int=str,
                )
                fragment_stack[-1].append(" NaN ")
                offset = match.end()
            if depth == max_depth + 1:
                raw_values.append(
                    RawJson(WHITESPACE_PATTERN.sub(r"\1", text[raw_start:offset]))
                )
            depth -= 1
        elif match[1]:
            raise ValueError(f"no JSON at character {match.start(1)}")
    if depth:
        raise ValueError("the brackets do not match")
    outer_json = "".join([*fragment_stack[0], text[offset:]])
    raw_iter = iter(raw_values)
    return json.loads(
        outer_json,
        parse_int=RawJson,
        parse_float=RawJson,
        parse_constant=lambda _: next(raw_iter),
    )
