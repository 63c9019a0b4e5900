"""A plain-Python statement of the export line rules, used to check the Spark parser.

Deliberately written as a character-by-character scanner, independent of the
regular expressions the library uses.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def split(line: str):
    """List of field texts (unquoted, '' kept), or None when quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            seg = line[i:] if j < 0 else line[i:j]
            if '"' in seg:
                return None
            fields.append(seg)
            if j < 0:
                return fields
            i = j + 1


def convert(text: str, type_name: str):
    """(ok, value) for one field text; an empty text is a NULL that always converts."""
    if text == "":
        return True, None
    if type_name == "String":
        return True, text
    if type_name == "Long":
        if not re.fullmatch(r"-?[0-9]+", text):
            return False, None
        v = int(text)
        return (LONG_MIN <= v <= LONG_MAX), v
    if type_name == "BigDecimal":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return False, None
        v = Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        return abs(v) < Decimal(10) ** 12, v
    raise ValueError(type_name)


def classify(line: str, columns):
    """(reason, values): reason is None for a kept line, values its converted fields."""
    if line == "":
        return "blank", None
    fields = split(line)
    if fields is None:
        return "quoting", None
    if len(fields) != len(columns):
        return "field_count", None
    values = []
    for text, (_, type_name) in zip(fields, columns):
        ok, v = convert(text, type_name)
        if not ok:
            return "type", None
        values.append(v)
    return None, tuple(values)
