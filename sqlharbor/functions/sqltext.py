"""Normalising logged SQL text so that repeated query shapes group together.

The normalised text keeps the statement's structure and drops what varies
between runs of the same shape: literal values, comments, letter case and
spacing. It is computed with JVM regular expressions only, so fingerprinting
a log of billions of statements stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted string literal; a doubled quote '' stands for one quote inside it.
# Possessive repeats are matched without recursion, so neither long literals nor
# very many doubled quotes overflow the JVM regex engine's stack.
_STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
# A line comment, up to (not including) the end of the line.
_LINE_COMMENT = r"--[^\r\n]*"
# A number that is not part of an identifier such as t1 or c_2.
_NUMBER = r"(?<![A-Za-z0-9_$.])(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?(?![A-Za-z0-9_$])"
# A parenthesised list of placeholders, such as the IN-list (?, ?, ?). Written
# with a character class, not a repeated group, so an IN-list of thousands of
# values is matched iteratively instead of by one recursion per value.
_PLACEHOLDER_LIST = r"\(\s*\?[\s?,]*\)"


def normalized_sql(text: str | Column) -> Column:
    """The normalised form of a SQL text.

    Line comments are removed, string literals and numbers become ``?``,
    parenthesised runs of placeholders become ``(?)``, letters are lower-cased,
    every run of white space becomes one space and outer spaces and trailing
    semicolons are removed.
    """
    t = F.col(text) if isinstance(text, str) else text
    # Matched together, so that -- inside a literal stays and a quote inside a comment goes.
    t = F.regexp_replace(t, f"({_STRING_LITERAL})|{_LINE_COMMENT}", "$1")
    t = F.regexp_replace(t, _STRING_LITERAL, "?")
    t = F.regexp_replace(t, _NUMBER, "?")
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.regexp_replace(t, _PLACEHOLDER_LIST, "(?)")
    t = F.lower(t)
    return F.regexp_replace(t, r"^[ ]+|[ ;]+$", "")


def fingerprint(normalized: str | Column) -> Column:
    """Lower-case hex SHA-256 of the normalised text in UTF-8."""
    n = F.col(normalized) if isinstance(normalized, str) else normalized
    return F.sha2(F.encode(n, "UTF-8"), 256)
