"""Column expressions over span text.

Every function takes and returns a :class:`pyspark.sql.Column`, so it stays
inside whole-stage code generation.  Character classes follow Python's
``str`` semantics (the semantics the annotated corpora were produced with):
Java's own ``\\s`` and ``\\w`` differ from Python's, so the classes are spelled
out with Unicode properties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace sees it: the Unicode White_Space
# property plus the four information separators U+001C..U+001F.
WS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
# Word characters as Python's ``\w`` sees them: letters, numerals and "_".
WORD = r"\p{L}\p{N}_"
# Upper- and title-case letters, and lower-case letters.
UP = r"\p{IsUppercase}\p{Lt}"
LO = r"\p{IsLowercase}"
CASED = UP + LO


def _digit_class() -> str:
    """Characters for which Python's ``str.isdigit`` holds, as a regex class body.

    Decimal digits are ``\\p{Nd}``; the remaining digits (superscripts,
    subscripts, circled and parenthesised digits) are derived from Python's
    own tables so that the two stay in step.
    """
    extra = [c for c in range(0x110000) if chr(c).isdigit() and not chr(c).isdecimal()]
    ranges: list[tuple[int, int]] = []
    for c in extra:
        if ranges and ranges[-1][1] == c - 1:
            ranges[-1] = (ranges[-1][0], c)
        else:
            ranges.append((c, c))
    parts = [
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges
    ]
    return r"\p{Nd}" + "".join(parts)


DIGIT = _digit_class()

# Lower-cased, stripped texts that mark page furniture rather than content:
# page numbers, "N of M", dates, version and document numbers, notices,
# addresses and continuation marks.  The prefix rules have no word boundary,
# so "drafting" matches "draft"; the domain rules match the bare suffix only.
BOILERPLATE_PATTERNS = [
    r"\p{Nd}+",
    rf"\p{{Nd}}+[{WS}]*of[{WS}]*\p{{Nd}}+",
    rf"\p{{Nd}}+[{WS}]*/[{WS}]*\p{{Nd}}+",
    r"\p{Nd}{1,2}[/-]\p{Nd}{1,2}[/-]\p{Nd}{2,4}",
    r"\p{Nd}{4}[/-]\p{Nd}{1,2}[/-]\p{Nd}{1,2}",
    rf"page[{WS}]*\p{{Nd}}.*",
    rf"version[{WS}]*\p{{Nd}}.*",
    rf"rev[{WS}]*\p{{Nd}}.*",
    rf"document[{WS}]*#.*",
    rf"doc[{WS}]*#.*",
    r"copyright.*",
    r"©.*",
    r"confidential.*",
    r"proprietary.*",
    r"draft.*",
    r"www\..*",
    r"http.*",
    r"continued.*",
    r"cont\..*",
    r"\.com",
    r"\.org",
    r"\.net",
]


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python ``str.strip``)."""
    return F.regexp_replace(c, rf"^[{WS}]+|[{WS}]+\z", "")


def match_key(c: Column) -> Column:
    """Lower-case, then keep only letters, numerals and ``_``."""
    return F.regexp_replace(F.lower(c), rf"[^{WORD}]+", "")


def text_length(c: Column) -> Column:
    """Number of code points."""
    return F.length(c).cast("int")


def word_count(c: Column) -> Column:
    """Number of runs of non-white-space characters."""
    return F.regexp_count(c, F.lit(rf"[^{WS}]+")).cast("int")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def is_uppercase(c: Column) -> Column:
    """Has a cased letter and no lower- or title-case letter (``str.isupper``)."""
    return _flag(c.rlike(r"\p{IsUppercase}") & ~c.rlike(rf"[{LO}\p{{Lt}}]"))


def is_titlecase(c: Column) -> Column:
    """Each cased run is one capital followed by lower case (``str.istitle``)."""
    has_cased = c.rlike(rf"[{CASED}]")
    upper_after_cased = c.rlike(rf"[{CASED}][{UP}]")
    lower_after_uncased = c.rlike(rf"(?:^|[^{CASED}])[{LO}]")
    return _flag(has_cased & ~upper_after_cased & ~lower_after_uncased)


def is_all_lower(c: Column) -> Column:
    """``str.islower``: has a lower-case letter and no upper- or title-case one."""
    return c.rlike(rf"[{LO}]") & ~c.rlike(rf"[{UP}]")


def ends_with_punctuation(c: Column) -> Column:
    """The last non-white-space character is one of ``. ! ? :``."""
    return _flag(c.rlike(rf"[.!?:][{WS}]*\z"))


def starts_with_number(c: Column) -> Column:
    """The first token, with dots removed, is non-empty and all digits."""
    token = F.replace(F.regexp_extract(c, rf"^[{WS}]*([^{WS}]+)", 1), F.lit("."), F.lit(""))
    return _flag(token.rlike(rf"^[{DIGIT}]+\z"))


def has_colon(c: Column) -> Column:
    return _flag(c.contains(":"))


def has_digits(c: Column) -> Column:
    """Contains a Unicode decimal digit."""
    return _flag(c.rlike(r"\p{Nd}"))


def has_special_chars(c: Column) -> Column:
    """Contains a character that is neither a word character nor white space."""
    return _flag(c.rlike(rf"[^{WORD}{WS}]"))


def starts_with_capital(c: Column) -> Column:
    """First character is an ASCII capital."""
    return _flag(c.rlike(r"^[A-Z]"))


TEXT_FEATURES = [
    ("text_length", text_length),
    ("word_count", word_count),
    ("is_uppercase", is_uppercase),
    ("is_titlecase", is_titlecase),
    ("ends_with_punctuation", ends_with_punctuation),
    ("starts_with_number", starts_with_number),
    ("has_colon", has_colon),
    ("has_digits", has_digits),
    ("has_special_chars", has_special_chars),
    ("starts_with_capital", starts_with_capital),
]


def text_feature_columns(c: Column) -> dict[str, Column]:
    """The ten per-span text features, keyed by column name."""
    return {name: fn(c) for name, fn in TEXT_FEATURES}


def numbering_template(c: Column) -> Column:
    """Digit runs become ``#NUM#``, then Roman-numeral-like words ``#ROM#``.

    A word is bounded by non-word characters or the ends of the text; the
    digit pass runs first, so ``3D`` becomes ``#NUM##ROM#``.
    """
    nums = F.regexp_replace(c, r"\p{Nd}+", "#NUM#")
    return F.regexp_replace(nums, rf"(?<![{WORD}])[ivxlcdmIVXLCDM]+(?![{WORD}])", "#ROM#")


def is_boilerplate(c: Column) -> Column:
    """Whether a text looks like a page number, notice, date, address or mark."""
    s = F.lower(strip_text(c))
    pattern = "^(?:" + "|".join(BOILERPLATE_PATTERNS) + r")\z"
    return F.coalesce(s.rlike("(?s)" + pattern), F.lit(False))


def font_bold(font: Column) -> Column:
    """1 when the lower-cased font name contains ``bold``; a null font gives 0."""
    return _flag(F.lower(font).contains("bold"))


def font_italic(font: Column, oblique: bool = True) -> Column:
    """1 when the font name contains ``italic`` (or ``oblique``, if enabled)."""
    f = F.lower(font)
    cond = f.contains("italic")
    if oblique:
        cond = cond | f.contains("oblique")
    return _flag(cond)
