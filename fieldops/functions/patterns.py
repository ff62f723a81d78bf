"""Search-term patterns.

A search term matches a text when the lower-cased text contains the lower-cased term read as
a LIKE pattern: ``%`` is any run of characters, ``_`` any one character and ``\\`` makes the
next character literal.  A term ending in a lone ``\\`` matches nothing, and terms shorter than
``MIN_TERM_LENGTH`` characters match nothing.

Spark's LIKE only lets the escape character precede ``%``, ``_`` or itself, so an escaped
ordinary character is rewritten to the bare character first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest term the global and project searches answer.
MIN_TERM_LENGTH = 3

ESCAPE = "\\"
_ESCAPE_PAIR = r"(?s)(\\[%_\\])|\\(.)"
_LONE_TRAILING_ESCAPE = r"(?s)(^|[^\\])(\\\\)*\\\z"


def term_like_pattern(term: str | None, min_length: int = MIN_TERM_LENGTH) -> str | None:
    """The containment LIKE pattern of one term, or None when the term matches nothing."""
    if term is None or len(term) < min_length:
        return None
    out = []
    chars = term.lower()
    i = 0
    while i < len(chars):
        c = chars[i]
        if c == ESCAPE:
            if i + 1 == len(chars):
                return None
            nxt = chars[i + 1]
            out.append(ESCAPE + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(c)
        i += 1
    return "%" + "".join(out) + "%"


def term_like_pattern_col(term: Column, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Column form of :func:`term_like_pattern` for a column of terms."""
    lowered = F.lower(term)
    body = F.regexp_replace(lowered, _ESCAPE_PAIR, "$1$2")
    return (
        F.when(F.char_length(term) < min_length, F.lit(None))
        .when(lowered.rlike(_LONE_TRAILING_ESCAPE), F.lit(None))
        .otherwise(F.concat(F.lit("%"), body, F.lit("%")))
    )


def matches(text: Column, pattern: Column | str) -> Column:
    """True when ``text`` matches a pattern built by the functions above."""
    pat = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.like(F.lower(text), pat, F.lit(ESCAPE))


def contains_ci(text: Column, q: str) -> Column:
    """Filter of the paged lists: ``text`` contains ``q`` ignoring case, ``%`` and ``_``
    being wildcards, with no minimum length."""
    pattern = term_like_pattern(q, min_length=0)
    if pattern is None:
        return F.lit(False)
    return matches(text, pattern)
