"""Text expressions over Spark columns.

All of them compile to built-in JVM expressions (regexes, string functions,
higher-order functions), so they stay inside whole-stage code generation.
Unicode classes use Java's ``\\p{java...}`` properties, which follow the same
Unicode tables as Python's ``str.isupper`` / ``str.islower``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded characters repaired in layout text: the UTF-8 bytes of a
# bullet (U+2022) and of an en dash (U+2013) read as Windows-1252, and the
# characters they are replaced with.
MISDECODED_BULLET = "\u00e2\u20ac\u00a2"
MISDECODED_EN_DASH = "\u00e2\u20ac\u201c"
BULLET = "\u2022"
DASH = "-"

# Unicode white space as Python's str.strip sees it: Java's White_Space
# class plus the information separators U+001C..U+001F.  U+200B is not
# white space.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"
_WS_RUN_RE = rf"(?U){_WS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_misdecoded(c) -> Column:
    """Replace the mis-decoded bullet and dash with their intended characters."""
    c = _col(c)
    return F.replace(F.replace(c, F.lit(MISDECODED_BULLET), F.lit(BULLET)),
                     F.lit(MISDECODED_EN_DASH), F.lit(DASH))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (U+200B stays)."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def collapse_unicode_space(c) -> Column:
    """Every run of Unicode white space becomes one ASCII space."""
    return F.regexp_replace(_col(c), _WS_RUN_RE, " ")


def starts_upper(c) -> Column:
    """First character is an uppercase letter (Unicode, incl. Other_Uppercase)."""
    return _col(c).rlike(r"^\p{javaUpperCase}")


def starts_lower(c) -> Column:
    return _col(c).rlike(r"^\p{javaLowerCase}")


def is_all_caps(c) -> Column:
    """At least one uppercase character and no lowercase or titlecase one."""
    c = _col(c)
    return c.rlike(r"\p{javaUpperCase}") & ~c.rlike(r"[\p{javaLowerCase}\p{javaTitleCase}]")


def flag(cond: Column) -> Column:
    """Boolean condition as 0/1 integer, null counted as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clean_paragraph_text(c) -> Column:
    """Normalise a joined paragraph text.

    In order: white-space runs to one space; runs of non-ASCII characters to
    one space (double spaces may remain); white space before . , ! ? ; :
    removed; punctuation followed by optional space and an ASCII letter gets
    exactly one space; outer spaces trimmed.
    """
    c = collapse_unicode_space(c)
    c = F.regexp_replace(c, r"[^\x{00}-\x{7F}]+", " ")
    c = F.regexp_replace(c, r"\s+([.,!?;:])", "$1")
    c = F.regexp_replace(c, r"([.,!?;:])\s*([A-Za-z])", "$1 $2")
    return F.trim(c)


def basename(c) -> Column:
    return F.element_at(F.split(_col(c), "/"), -1)


def parent_folder(c) -> Column:
    """Path without its last '/'-separated part."""
    c = _col(c)
    return F.regexp_replace(c, r"/?[^/]*$", "")


def ends_with_ci(c, suffix: str) -> Column:
    return F.lower(_col(c)).endswith(suffix.lower())
