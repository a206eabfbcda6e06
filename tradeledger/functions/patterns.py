"""LIKE patterns built from product-group names.

A group matches a product when the product's name contains the group's name
read as a LIKE pattern: ``_`` is any one character, ``%`` any run, a backslash
escapes the next character, everything else matches itself, case-sensitively.

Spark's LIKE refuses a backslash before an ordinary character and would let a
trailing backslash escape the closing ``%``, so names are first tokenised into
single characters and escaped pairs and rewritten into a pattern Spark accepts
with the same meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: an escaped pair or a single character (newlines included).
_TOKEN = r"(?s)\\.|."
# Separator standing for a wildcard when literal runs are cut out of a name.
_GAP = "\u0000"


def name_tokens(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(_TOKEN), 0)


def contains_pattern(name: Column) -> Column:
    """``'%' || <name as a Spark LIKE pattern> || '%'``."""
    tokens = name_tokens(name)
    rewritten = F.transform(
        tokens,
        lambda t: F.when(
            (F.length(t) == 2) & ~F.substring(t, 2, 1).isin("%", "_", "\\"),
            F.substring(t, 2, 1),
        )
        .when(t == F.lit("\\"), F.lit("\\\\"))
        .otherwise(t),
    )
    return F.concat(F.lit("%"), F.array_join(rewritten, ""), F.lit("%"))


def literal_text(name: Column) -> Column:
    """The name with escapes resolved and each wildcard replaced by a gap mark."""
    tokens = name_tokens(name)
    chars = F.transform(
        tokens,
        lambda t: F.when(t.isin("%", "_"), F.lit(_GAP))
        .when(F.length(t) == 2, F.substring(t, 2, 1))
        .otherwise(t),
    )
    return F.array_join(chars, "")


def literal_runs(name: Column) -> Column:
    """The stretches of characters that every match must contain verbatim."""
    return F.split(literal_text(name), _GAP)


def substrings(text: Column, length: Column) -> Column:
    """All substrings of one length above 0, in order; none if the text is shorter."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.when(F.length(text) >= length, F.transform(starts, lambda i: F.substring(text, i, length))).otherwise(
        F.array().cast("array<string>")
    )


def underscore_count(name: Column) -> Column:
    """Number of single-character wildcards: the shortest text a pattern matches."""
    tokens = name_tokens(name)
    return F.size(F.filter(tokens, lambda t: t == F.lit("_")))
