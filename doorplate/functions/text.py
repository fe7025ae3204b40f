"""Trim, normalise and tokenise address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), which do not include tabs.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

_ASCII_SPACE = r" \t\n\f\r"
_WORD = r"\p{L}\p{M}\p{N}"


def trim_spaces(text: Column | str) -> Column:
    """Strip Unicode space separators from both ends."""
    return F.btrim(text, F.lit(SPACE_SEPARATORS))


def normalise_address(text: Column | str) -> Column:
    """Normalise for the flatfile: remove apostrophes and collapse the first whitespace run to one space.

    Later runs are left unchanged because downstream consumers use these exact strings as keys.
    """
    first_whitespace_pattern = rf"\A([^{_ASCII_SPACE}]*+)[{_ASCII_SPACE}]++"
    return F.regexp_replace(
        F.replace(text, F.lit("'")), first_whitespace_pattern, "$1 "
    )


def tidy_address(text: Column | str) -> Column:
    """Remove apostrophes, collapse every whitespace run to one space, and trim."""
    whitespace_pattern = rf"[{_ASCII_SPACE}\p{{Zs}}]++"
    return F.trim(
        F.regexp_replace(F.replace(text, F.lit("'")), whitespace_pattern, " ")
    )


def _normalise_text(text: Column | str) -> Column:
    return F.upper(F.replace(F.replace(text, F.lit("'")), F.lit("\u2019")))


def tokens(text: Column | str) -> Column:
    """Tokenise into uppercase runs of letters, marks and numbers, after removing apostrophes."""
    return F.regexp_extract_all(_normalise_text(text), F.lit(f"[{_WORD}]++"), 0)


def match_text(text: Column | str) -> Column:
    """Return the tokens in order, separated by single spaces, or null if there are none."""
    return F.nullif(
        F.trim(F.regexp_replace(_normalise_text(text), f"[^{_WORD}]++", " ")), F.lit("")
    )


def postcode_key(postcode: Column | str) -> Column:
    """Normalise a postcode to uppercase ASCII letters and digits, or null if it contains none."""
    return F.nullif(
        F.upper(F.regexp_replace(postcode, "[^A-Za-z0-9]++", "")), F.lit("")
    )


def postcode_district(postcode: Column | str) -> Column:
    """Extract the outward code, or return ``UNKNOWN`` if the postcode length is invalid."""
    outward_code = F.regexp_extract(postcode_key(postcode), r"\A(.{2,4}).{3}\z", 1)
    return F.coalesce(F.nullif(outward_code, F.lit("")), F.lit("UNKNOWN"))


def seeded_hash(seed: int, *values: Column | str) -> Column:
    """Return the MD5 hash of the colon-separated seed and values, for deterministic sampling."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *values))
