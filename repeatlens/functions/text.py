"""Text rules of the cleaning: vendor labels, pseudonyms, gift flag, attribution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repeatlens import schema as S

# The characters Python's str.isspace() treats as whitespace, as one regex class
# body valid in both Java and RE2 syntax: tab, newline, vertical tab, form feed,
# carriage return, the four ASCII separators 0x1C-0x1F, space, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE = f"[{WHITESPACE_CHARS}]"


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode whitespace at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def is_blank(c: Column) -> Column:
    """True for a string made only of whitespace (including the empty string)."""
    return c.rlike(f"^{WHITESPACE}*$")


def standardise_label(c: Column, missing: str = S.MISSING_VENDOR_LABEL) -> Column:
    """Fold a brand name as typed in the back office into one label.

    Missing becomes ``missing``; then strip whitespace, lower-case, delete every
    character that is not a letter, digit, underscore or whitespace (combining
    marks of decomposed letters go too), and turn whitespace runs into ``_``.
    ``' Verde  Home! '`` becomes ``verde_home``.
    """
    text = F.coalesce(c, F.lit(missing))
    text = F.lower(strip_whitespace(text))
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS}]", "")
    return F.regexp_replace(text, f"{WHITESPACE}+", "_")


def pseudonymise(c: Column, length: int = 12) -> Column:
    """First ``length`` hex digits of SHA-256 of the text; null or blank stay as they are."""
    return F.when(c.isNull() | is_blank(c), c).otherwise(F.substring(F.sha2(c, 256), 1, length))


def is_gift(name: Column, token: str = S.GIFT_TOKEN) -> Column:
    """Free gift lines carry the token in their name, in any case; a missing name is no gift."""
    return F.coalesce(name.ilike(f"%{token}%"), F.lit(False))


def attribute_value(notes: Column, key: str, strict: bool = False) -> Column:
    """Value of a ``key: value`` line of the note attributes, null when the key or the value is absent.

    As in the shop's exports, the whitespace after the colon may cross a newline,
    so an empty value yields the following line; ``strict`` stops at the line end.
    """
    gap = "[ \\t]*" if strict else f"{WHITESPACE}*"
    pattern = f"{key}:{gap}([^\\n]*)"
    return F.nullif(F.regexp_extract(notes, pattern, 1), F.lit(""))


def yes_no(c: Column) -> Column:
    """``yes`` → true, ``no`` → false, anything else null."""
    return F.when(c == "yes", F.lit(True)).when(c == "no", F.lit(False))
