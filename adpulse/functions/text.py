"""Column builders for text: line-break cleanup, contender labels, trimming and track terms.

Everything here is a native Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post terms for each contender, matched case-insensitively as substrings.
CALLOWAY_TERMS = ("harriet", "calloway")
TRUMBULL_TERMS = ("dexter", "trumbull")

# Feed spellings of the contenders in the ad feed's candidates text (case-sensitive).
FEED_TRUMBULL = "Trumbull"
FEED_CALLOWAY = "Calloway"

# Terms the stream subscribes to.
TRACK_TERMS = ("calloway", "harriet", "dexter", "trumbull", "@HarrietCalloway", "@RealDexterTrumbull")


def strip_newlines(c: Column) -> Column:
    """Each CR and each LF becomes one space (a CRLF becomes two)."""
    return F.regexp_replace(c, r"[\r\n]", " ")


def _first_end(lowered: Column, terms: Sequence[str]) -> Column:
    """1-based position of the last character of the earliest-ending occurrence of any term."""
    ends = [F.when(F.instr(lowered, t) > 0, F.instr(lowered, t) + (len(t) - 1)) for t in terms]
    return F.least(*ends) if len(ends) > 1 else ends[0]


def _last_start(lowered: Column, terms: Sequence[str]) -> Column:
    """1-based start of the latest occurrence of any term (found in the reversed text)."""
    rev = F.reverse(lowered)
    starts = []
    for t in terms:
        hit = F.instr(rev, t[::-1])
        starts.append(F.when(hit > 0, F.length(lowered) - hit - len(t) + 2))
    return F.greatest(*starts) if len(starts) > 1 else starts[0]


def mention_label(text: Column, first_terms: Sequence[str] = CALLOWAY_TERMS,
                  second_terms: Sequence[str] = TRUMBULL_TERMS,
                  first_label: str = "calloway", second_label: str = "trumbull") -> Column:
    """Which contender a post mentions: ``both``, the second, the first, or ``none``.

    Terms are case-insensitive substrings without word boundaries.  ``both`` needs an
    occurrence of one contender's term followed, at least one character later, by an
    occurrence of the other's; otherwise any second-contender term wins over a
    first-contender term.  Computed from first/last occurrence positions, which is
    linear in the text and equivalent to the ``A.+B | B.+A`` rule.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    first_terms = [t.lower() for t in first_terms]
    second_terms = [t.lower() for t in second_terms]
    a_then_b = _last_start(lowered, second_terms) >= _first_end(lowered, first_terms) + 2
    b_then_a = _last_start(lowered, first_terms) >= _first_end(lowered, second_terms) + 2
    any_second = F.greatest(*[F.instr(lowered, t) for t in second_terms]) > 0
    any_first = F.greatest(*[F.instr(lowered, t) for t in first_terms]) > 0
    return (F.when(F.coalesce(a_then_b, F.lit(False)) | F.coalesce(b_then_a, F.lit(False)), "both")
            .when(any_second, second_label)
            .when(any_first, first_label)
            .otherwise("none"))


def feed_candidate_label(candidates: Column, first: str = FEED_TRUMBULL, second: str = FEED_CALLOWAY) -> Column:
    """Label of an airing from its candidates text: case-sensitive substring tests.

    ``first`` alone gives its lower-cased name, ``second`` alone likewise, both give
    ``both``; anything else (including null or empty text) stays null.
    """
    has_first = candidates.contains(first)
    has_second = candidates.contains(second)
    return (F.when(has_first & has_second, "both")
            .when(has_first, first.lower())
            .when(has_second, second.lower()))


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF; inner white space is kept."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


# White space as Python's ``str.isspace`` defines it: Unicode White_Space plus the
# four information-separator controls U+001C to U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_white_space(c: Column) -> Column:
    """Remove surrounding white space (Unicode white space and U+001C to U+001F)."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalise_text(c: Column) -> Column:
    """Lower case, each run of white space as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), f"{WHITE_SPACE}+", " "))


def track_tokens(text: Column) -> Column:
    """Lower-cased tokens: maximal runs of ASCII letters, digits and ``_``, each with a
    directly preceding ``#`` or ``@`` attached."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[#@]?[A-Za-z0-9_]+"), 0)
    return F.split(F.lower(F.array_join(tokens, " ")), " ")


def track_match(text: Column, terms: Sequence[str] = TRACK_TERMS) -> Column:
    """True when the text mentions a tracked term.

    A bare term matches the token itself or its ``#``/``@`` form; an ``@`` term matches
    only the equal token.  Case is ignored.
    """
    wanted: list[str] = []
    for term in terms:
        t = term.lower()
        if t.startswith("@") or t.startswith("#"):
            wanted.append(t)
        else:
            wanted.extend([t, "#" + t, "@" + t])
    return F.arrays_overlap(track_tokens(text), F.array(*[F.lit(w) for w in sorted(set(wanted))]))
