"""Column expressions for the three tokenizers and for file names.

The tokenizers are not interchangeable:

* whitespace tokens -- maximal runs of characters other than space, tab, LF, CR and form feed;
  case, punctuation, digits and accents stay (a no-break space is part of a token);
* normalized terms  -- the text lowercased, then maximal runs of ``a``-``z``; digits, accented
  letters and other scripts separate terms;
* letter tokens     -- maximal runs of ASCII letters ``A-Z a-z`` with case kept.

All are ``regexp_extract_all`` expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Normalized terms: runs of lowercase ASCII letters, taken after lowercasing.
NORMALIZED_TERM = r"[a-z]+"
# Letter tokens: runs of ASCII letters, case kept.
LETTER_TOKEN = r"[A-Za-z]+"
# Separators of stop-list words.
STOPWORD_TOKEN = WHITESPACE_TOKEN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_all(text, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern`` in ``text``, left to right."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def whitespace_tokens(text) -> Column:
    """Array of whitespace-separated tokens of ``text``."""
    return extract_all(text, WHITESPACE_TOKEN)


def normalized_terms(text, pattern: str = NORMALIZED_TERM) -> Column:
    """Array of terms of the lowercased ``text``; ``pattern`` may widen the alphabet."""
    return extract_all(F.lower(_col(text)), pattern)


def letter_tokens(text) -> Column:
    """Array of ASCII-letter runs of ``text``, case kept."""
    return extract_all(text, LETTER_TOKEN)


def base_name(path) -> Column:
    """The characters after the last ``/`` of a path, kept exactly as written."""
    return F.substring_index(_col(path), "/", -1)


def utf8_length(text) -> Column:
    """Length of ``text`` in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("long")
