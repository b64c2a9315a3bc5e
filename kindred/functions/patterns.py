"""Long lists of literal strings in one expression.

``any_of`` turns them into one regular expression whose alternatives share their
beginnings, so looking for 100,000 patterns costs a text little more than looking
for a few. ``strings`` turns them into a single array literal.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from itertools import count, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(patterns: Iterable[str]) -> str:
    """A regular expression that finds any of the literal ``patterns``; without patterns it finds nothing."""
    distinct = sorted(set(patterns))
    return _alternatives(distinct) if distinct else "(?!)"


def _alternatives(texts: list[str]) -> str:
    """One alternative for each first character of the sorted, distinct ``texts``."""
    branches = []
    for _, group in groupby(texts, key=lambda text: text[:1]):
        same = list(group)
        start = os.path.commonprefix([same[0], same[-1]])
        rest = _alternatives([text[len(start):] for text in same]) if len(same) > 1 else ""
        branches.append(re.escape(start) + rest)
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def is_one_of(col: Column, texts: Iterable[str]) -> Column:
    """Whether ``col`` equals one of ``texts``; null for null."""
    return col.rlike(rf"\A(?:{any_of(texts)})\z")


def ends_with_any(col: Column, endings: Iterable[str]) -> Column:
    return col.rlike(rf"(?:{any_of(endings)})\z")


def strings(values: Sequence[str]) -> Column:
    """``values`` as one array, split at a character that none of them holds."""
    if not values:
        return F.array().cast("array<string>")
    used = set("".join(values))
    between = next(chr(c) for c in count(0xE000) if chr(c) not in used)
    return F.split(F.lit(between.join(values)), between)
