"""Splitting text that holds JSON objects written back to back.

Spark's JSON readers return only the first object of such a line. This helper
finds the object boundaries the way a JSON parser does - braces inside strings,
such as ``}{`` in a tag, do not count - and returns each object's text. Parsing
the pieces stays in Spark (``try_parse_json``); the helper only cuts the text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

_SPECIAL = re.compile(r'[{}"\\]')


def split_objects(text: str | None) -> list[str] | None:
    """The top-level ``{...}`` pieces of ``text`` in order. Text between objects is
    skipped; an object cut off at the end is returned as its unfinished text."""
    if text is None:
        return None
    pieces: list[str] = []
    depth = 0
    in_string = False
    escape_at = -1  # index of the character a backslash escapes
    start = -1
    for m in _SPECIAL.finditer(text):
        ch = m.group()
        i = m.start()
        if in_string:
            if i == escape_at:
                continue
            if ch == "\\":
                escape_at = i + 1
            elif ch == '"':
                in_string = False
            continue
        if ch == '"':
            if depth > 0:
                in_string = True
        elif ch == "{":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "}" and depth > 0:
            depth -= 1
            if depth == 0:
                pieces.append(text[start : i + 1])
    if depth > 0:
        pieces.append(text[start:])
    return pieces


@pandas_udf(ArrayType(StringType()))
def json_objects(lines: pd.Series) -> pd.Series:
    """Arrow-batched column version of ``split_objects``."""
    return lines.map(split_objects)
