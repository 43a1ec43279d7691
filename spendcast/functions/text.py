"""Text expressions: category normalisation, keyword rules, money labels."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """Whether the text is exactly one complete JSON object; white space around it is fine.

    The JSON reader stops after the first value, so the text is read as the only element
    of an array and as the value of a key: anything after the object breaks one of them.
    """
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    keyed = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x map<string,string>", strict)
    starts = F.regexp_like(text, F.lit(r"^\s*\{"))
    return F.coalesce(starts & (F.size(listed) == 1) & listed[0].isNotNull() & keyed["x"].isNotNull(), F.lit(False))


@dataclass(frozen=True)
class KeywordRule:
    """A keyword group: per column, substrings searched in the lower-cased text.

    A row matches when any listed column contains any of its keywords. NULL
    text never matches, and matching is by substring, so ``car`` matches
    ``card``.
    """

    name: str
    keywords: dict = field(default_factory=dict)

    def columns(self) -> list[str]:
        return list(self.keywords)


def match_rule(rule: KeywordRule) -> Column:
    """Boolean column, never NULL: does the row match ``rule``."""
    tests = []
    for column, words in rule.keywords.items():
        pattern = "|".join(re.escape(w.lower()) for w in words)
        tests.append(F.coalesce(F.lower(F.col(column)).rlike(pattern), F.lit(False)))
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def normalize_category(col: str | Column) -> Column:
    """First character upper-cased and the rest lower-cased; not trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def format_money(col: str | Column) -> Column:
    """``$`` and the amount rounded half-to-even to two decimals, no separators."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.bround(c, 2).cast("decimal(38,2)").cast("string"))
