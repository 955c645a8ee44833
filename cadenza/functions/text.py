"""Name normalisation: the artist key that joins catalogue tracks to artist origins.

The key is built only from Spark's built-in string expressions, so it runs
inside whole-stage code generation with no Python on the hot path.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A shortest span from '(' or '[' to the next ')' or ']' on the same line;
# (?d) makes only '\n' end a line, and the bracket kinds need not pair.
BRACKET_SPAN = r"(?d)[(\[].*?[)\]]"
# Any run of characters outside lower-case Latin letters and digits.
NON_ALNUM_RUN = r"[^a-z0-9]+"
# A whole word naming a featured guest, and everything after it.
FEATURING_TAIL = r"(^| )(feat|ft|featuring)( .*)?$"


@lru_cache(maxsize=1)
def accent_folding_map() -> tuple[str, str]:
    """Characters whose canonical decomposition, marks dropped, is one ASCII character.

    Derived from the Unicode database rather than listed: each such character
    maps to its base letter (``é`` to ``e``, ``Å`` to ``A``, the Kelvin sign to
    ``K``). Characters that decompose to non-ASCII bases can only ever become
    separators in the key, so they need no entry.
    """
    sources, targets = [], []
    for cp in range(0x110000):
        ch = chr(cp)
        if unicodedata.category(ch).startswith("M"):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if base != ch and len(base) == 1 and base.isascii():
            sources.append(ch)
            targets.append(base)
    return "".join(sources), "".join(targets)


@lru_cache(maxsize=1)
def combining_marks() -> str:
    """Every combining mark (general category M) in the Unicode database.

    Taken from the same database as :func:`accent_folding_map`, so folding
    and mark removal always agree on which characters are accents.
    """
    return "".join(chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)).startswith("M"))


def strip_accents(col: Column) -> Column:
    """Canonically decompose and drop combining marks; undecomposable letters stay.

    One ``translate``: folded characters map to their base letter, and the
    marks, listed last with no replacement, are deleted.
    """
    sources, targets = accent_folding_map()
    return F.translate(col, sources + combining_marks(), targets)


@lru_cache(maxsize=1)
def key_folding_map() -> tuple[str, str]:
    """The accent folding map with every target lower-cased, plus A-Z to a-z.

    One ``translate`` with this map (which also deletes combining marks) gives
    the same key as stripping accents and then lower-casing: only ASCII letters
    and digits survive into a key, and the only characters outside ASCII
    whose lower case is ASCII (the Kelvin sign, capital I with dot) are
    already folded by decomposition. It also avoids Spark's full Unicode
    case mapping, which is slow to start on every executor.
    """
    sources, targets = accent_folding_map()
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Marks come last with no replacement, so translate deletes them.
    return sources + upper + combining_marks(), targets.lower() + upper.lower()


def name_key(col: Column) -> Column:
    """Normalised join key of a name.

    In order: strip accents, lower-case, blank out each shortest bracketed
    span, turn every run outside ``a-z0-9`` into one space, trim. A name with
    no Latin letter or digit gives ``''``; NULL stays NULL. The key of a key
    is itself.
    """
    sources, targets = key_folding_map()
    folded = F.translate(col, sources, targets)
    unbracketed = F.regexp_replace(folded, BRACKET_SPAN, " ")
    return F.trim(F.regexp_replace(unbracketed, NON_ALNUM_RUN, " "))


def artist_key(col: Column | str = "artist_name", blank_as_null: bool = False) -> Column:
    """The artist key used on both sides of the track-to-origin join.

    Names with no Latin letter or digit all share the key ''. That is the
    catalogue's rule, and it merges unrelated artists into one, so
    ``blank_as_null=True`` makes those keys NULL instead (never matched, no
    artist row).
    """
    key = name_key(F.col(col) if isinstance(col, str) else col)
    return F.when(key != "", key) if blank_as_null else key


def primary_artist_key(key: Column) -> Column:
    """An artist key cut before its first whole word 'feat', 'ft' or 'featuring'.

    Applied to an existing key (words already single-space separated); a key
    starting with such a word gives ''.
    """
    return F.trim(F.regexp_replace(key, FEATURING_TAIL, ""))


# Characters counted as surrounding white space in raw text fields.
WHITESPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks, form feed, vertical tab)."""
    return F.btrim(col, F.lit(WHITESPACE))
