"""Wiki page and link rules as column expressions (no Python UDF).

Pages: a dump line holds ``&lttitle&gtTITLE&lt/title&gt&lttext xml:space...BODY&lt/text&gt``
(the markers literally so, without semicolons). The title is the text from the first title
opener to the next closer, with each comma turned into ``_``; the body is the text after the
first ``&lttext xml:space`` up to the next ``&lt/text&gt``.

Links, in order:

1. candidates match ``\\[.+?\\]`` left to right, so ``[[Foo]]`` yields ``[[Foo]``;
2. the prefix is ``[[`` if the candidate starts so, else ``[``; a candidate shorter than the
   prefix plus 2 characters, or longer than 100, is rejected;
3. so is one whose first target character is one of ``# , . & ' - {``,
4. or one containing ``:``, ``,`` or ``&`` anywhere;
5. the target runs from the prefix to the first ``#``, failing that the first ``|``, failing
   that the first ``]`` (a ``#`` inside a label therefore wins over an earlier pipe);
6. every whitespace character becomes ``_``; empty targets are dropped.

``normalized=True`` ends the target at the earliest of ``#``, ``|`` and ``]`` instead.
Each rule is a higher-order array expression over the matches of one body, so link extraction
is a narrow, per-row step inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page markers, literally as they appear in the dump (no semicolons).
TITLE_OPEN = "&lttitle&gt"
TITLE_CLOSE = "&lt/title&gt"
TEXT_OPEN = "&lttext xml:space"
TEXT_CLOSE = "&lt/text&gt"

# Candidate links: a '[' then one or more characters up to the nearest ']'.
LINK_CANDIDATE = r"\[.+?\]"
# Characters that may not start a link target.
BAD_FIRST_CHARS = "#,.&'-{"
# Characters that reject a link wherever they appear.
BAD_ANYWHERE = (":", ",", "&")
MAX_LINK_LENGTH = 100


def _between(line: Column, opener: str, closer: str) -> Column:
    """Text between the first ``opener`` and the next ``closer`` (NULL if either is missing)."""
    pattern = "(?s)" + re.escape(opener) + "(.*?)" + re.escape(closer)
    found = line.rlike(pattern)
    return F.when(found, F.regexp_extract(line, pattern, 1))


def page_title(line: Column) -> Column:
    """The page title with commas turned into ``_`` (NULL when the markers are missing)."""
    return F.translate(_between(line, TITLE_OPEN, TITLE_CLOSE), ",", "_")


def page_body(line: Column) -> Column:
    """The page body (NULL when the markers are missing)."""
    return _between(line, TEXT_OPEN, TEXT_CLOSE)


def _target(c: Column, normalized: bool) -> Column:
    start = F.when(c.startswith("[["), F.lit(2)).otherwise(F.lit(1))
    length = F.length(c)
    first = F.substring(c, start + 1, 1)
    hash_at = F.instr(c, "#")
    pipe_at = F.instr(c, "|")
    close_at = F.instr(c, "]")
    if normalized:
        ends = F.array_min(F.filter(F.array(hash_at, pipe_at, close_at), lambda x: x > 0))
    else:
        ends = (F.when(hash_at > 0, hash_at).when(pipe_at > 0, pipe_at).otherwise(close_at))
    bad_first = F.lit(False)
    for ch in BAD_FIRST_CHARS:
        bad_first = bad_first | (first == F.lit(ch))
    bad_anywhere = F.lit(False)
    for ch in BAD_ANYWHERE:
        bad_anywhere = bad_anywhere | (F.instr(c, ch) > 0)
    rejected = (length < start + 2) | (length > MAX_LINK_LENGTH) | bad_first | bad_anywhere
    raw = F.substring(c, start + 1, F.greatest(ends - start - 1, F.lit(0)))
    cleaned = F.regexp_replace(raw, r"\s", "_")
    return F.when(~rejected & (cleaned != ""), cleaned)


def link_targets(body, normalized: bool = False) -> Column:
    """Array of accepted, cleaned link targets of ``body`` in text order."""
    col = F.col(body) if isinstance(body, str) else body
    candidates = F.regexp_extract_all(col, F.lit(LINK_CANDIDATE), 0)
    targets = F.transform(candidates, lambda c: _target(c, normalized))
    return F.filter(targets, lambda t: t.isNotNull())
