"""Text expressions: line cutting, case folding, tokens, term and hashtag matching.

Two matching rules coexist on purpose. Hashtags match whole tokens exactly (``#covid,`` is not
``#covid``), while topics match keyword substrings anywhere in a line (``coconut`` holds ``ocon``).
Feed subscription terms match at word edges. All three stay JVM-side regular or array expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break is "\r\n", a lone "\r" or a lone "\n"; "\r\n" is tried first so it counts once.
LINE_BREAK = "\r\n|\r|\n"

# Characters stripped from both ends of a token to get its word for lexicon lookup.
WORD_EDGE_CHARS = '.,!?;:"()'

# Trailing characters whose removal turns a near miss into a watched hashtag.
NEAR_MISS_TRAILING = ".,!?;:)'\"…"

# A term is mentioned when neither neighbour is a Unicode letter, decimal digit or underscore.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def lines_of(text: Column) -> Column:
    """Array of the lines of a text; keeps empty lines, including one after a final break."""
    return F.split(text, LINE_BREAK, -1)


def fold_case(c: Column) -> Column:
    """Locale-independent Unicode lower case, without normalization."""
    return F.lower(c)


def tokens_of(line: Column) -> Column:
    """Split a (lowercased) line at every U+0020, keeping empty tokens and attached punctuation."""
    return F.split(line, " ", -1)


def text_tokens(text: Column) -> Column:
    """All space-separated tokens of a text across its lines, lowercased.

    Equivalent, token for token, to cutting lines and then splitting each at spaces; used where only
    the tokens (not their line numbers) matter.
    """
    return F.split(F.lower(text), " |" + LINE_BREAK, -1)


def java_quote(term: str) -> str:
    """A Java regular expression that matches ``term`` literally (quoted with \\Q...\\E)."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def mention_pattern(terms: list[str]) -> str:
    """Java regex matching any term at word edges: not preceded or followed by a letter/digit/_."""
    alts = "|".join(java_quote(t.lower()) for t in sorted(set(terms), key=lambda s: (-len(s), s)))
    # A letter beyond U+FFFF takes two places before the term.
    return f"(?<!{_WORD_CHAR}{{1,2}})(?:{alts})(?!{_WORD_CHAR})"


def mentions_any(text: Column, terms: list[str]) -> Column:
    """True when the lowercased text mentions any term as a whole word; false for null text."""
    if not terms:
        return F.lit(False)
    return F.coalesce(F.lower(text).rlike(mention_pattern(terms)), F.lit(False))


def mentions_term(lowered: Column, term: str) -> Column:
    """True when an already lowercased text mentions one term; a cheap substring test runs first."""
    t = term.lower()
    return lowered.contains(t) & lowered.rlike(mention_pattern([t]))


def is_hashtag(token: Column) -> Column:
    """A hashtag token starts with '#' and has at least one more character."""
    return token.startswith("#") & (F.length(token) > 1)


def strip_trailing(token: Column, chars: str = NEAR_MISS_TRAILING) -> Column:
    """Remove a run of trailing characters drawn from ``chars``."""
    return F.regexp_replace(token, "[" + re.escape(chars) + "]+$", "")


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of one character."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def interval_end(ts: Column, seconds: int) -> Column:
    """Exclusive end of the ``seconds``-long interval (aligned to the epoch, so to UTC midnight)."""
    return F.timestamp_seconds((F.floor(F.unix_micros(ts) / (seconds * 1_000_000)) + 1) * seconds)
