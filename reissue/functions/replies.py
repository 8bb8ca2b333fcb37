"""Parse the video service's JSON responses."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESPONSE_SCHEMA = "struct<columnHeaders: array<struct<name: string>>, rows: array<array<string>>, end_mark: string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON token patterns. The next float is found by skipping whole tokens, so digits inside a string never match.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Repeating a group costs far more than matching a character, so punctuation and digits are consumed in runs. A run
# never ends in a digit, which might start a float. Digits are listed because Java is slow on ranges in mixed classes.
_PLAIN_RUN_PATTERN = r'[^"0123456789-][\[\], \t\r\n0123456789]*(?<![0-9])'
_PLAIN_STRING_PATTERN = r'"[^"\\]*"'
_SKIP_TOKEN_PATTERN = (
    f"{_PLAIN_RUN_PATTERN}|{_PLAIN_STRING_PATTERN}|{_STRING_PATTERN}|{_INTEGER_PATTERN}"
)
_NEXT_FLOAT_PATTERN = (
    rf"\G((?:{_SKIP_TOKEN_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*[,\]}}])"
)


def parse_response(body: Column) -> Column:
    """Parse a response body into a struct of ``columnHeaders`` and string ``rows``, which are null if it is malformed.

    Spark ignores trailing content after the closing brace. To detect it, the body is parsed as the first element of
    a two-element array whose second element is a random sentinel that the body cannot forge.
    """
    sentinel = uuid.uuid4().hex
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',{{"end_mark": "{sentinel}"}}]'))

    def unwrap_body(elements: Column) -> Column:
        return F.when(F.get(elements, 1)["end_mark"] == sentinel, F.get(elements, 0))

    return F.transform(
        F.array(
            F.from_json(
                wrapped_body, f"array<{_RESPONSE_SCHEMA}>", _STRICT_JSON_OPTIONS
            )
        ),
        unwrap_body,
    )[0]


def quote_floats(body: Column) -> Column:
    """Quote numbers that JSON parsing would otherwise reformat, such as ``1.50`` and ``1e-05``."""
    return F.regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"$2"')


def get_response_rows(response: Column) -> Column:
    """Return the rows of a parsed response, or null if it lacks the column headers needed to read them."""
    return F.when(response["columnHeaders"].isNotNull(), response["rows"])
