"""Column expressions that read wiki markup out of one dump line.

All of them are built from Spark's own functions, so they run inside the
JVM. Patterns use Java regex semantics: ``.`` stops at ``\\n``, ``\\r``,
U+0085, U+2028 and U+2029, tags are case-sensitive, and matches are lazy and
do not overlap. Higher-order functions (``transform``) are interpreted rather
than code-generated, which is why the ranking loop never evaluates these: the
graph is extracted once and then kept as typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup patterns of a one-page-per-line dump: the page title, the body of a
# text element (the capture keeps the start tag's attributes and its closing
# '>'), and a wiki link between double brackets.
TITLE_PATTERN = r"<title>(.*?)</title>"
TEXT_PATTERN = r"<text(.*?)</text>"
LINK_PATTERN = r"\[\[(.*?)\]\]"

# A redirect page's text: right after the start tag, the redirect word in any
# ASCII case, spaces if any, and the link to follow.
REDIRECT_PATTERN = r"^[^>]*>(?i:#redirect) *\[\[(.*?)\]\]"

# Small Greek letters with iota subscript and their one-letter capitals; their
# full upper case spells two letters.
IOTA_SMALL = "".join(map(chr, [*range(0x1F80, 0x1F88), *range(0x1F90, 0x1F98), *range(0x1FA0, 0x1FA8), 0x1FB3, 0x1FC3, 0x1FF3]))
IOTA_CAPITAL = "".join(map(chr, [*range(0x1F88, 0x1F90), *range(0x1F98, 0x1FA0), *range(0x1FA8, 0x1FB0), 0x1FBC, 0x1FCC, 0x1FFC]))

# A word: letters, marks and decimal digits of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Characters that make a line blank: tab, newline, vertical tab, form feed,
# carriage return and space (U+0009 to U+000D and U+0020).
BLANK_PATTERN = r"^[\t\n\u000B\f\r ]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(line: str | Column = "line") -> Column:
    """The line with a missing value read as the empty string."""
    return F.coalesce(_col(line), F.lit(""))


def is_counted_line(line: str | Column = "line") -> Column:
    """True for lines that count as pages: neither null nor empty.

    Lines of blanks count; nothing is trimmed first.
    """
    return F.coalesce(_col(line) != F.lit(""), F.lit(False))


def title_matches(line: str | Column = "line") -> Column:
    """All title captures on the line, in order."""
    return F.regexp_extract_all(line_text(line), F.lit(TITLE_PATTERN), 1)


def title_of(line: str | Column = "line") -> Column:
    """The capture of the last title element, or null when there is none."""
    return F.try_element_at(title_matches(line), F.lit(-1))


def bodies_of(line: str | Column = "line") -> Column:
    """Every text element body on the line, in order."""
    return F.regexp_extract_all(line_text(line), F.lit(TEXT_PATTERN), 1)


def after_start_tag(body: Column) -> Column:
    """A text body without the rest of its start tag: what follows the first '>', '' without one."""
    end = F.instr(body, ">")
    return F.when(end > 0, F.substr(body, end + F.lit(1))).otherwise(F.lit(""))


def words_of(text: Column) -> Column:
    """All words of a text in order, each in lower case; entities and links are read as plain text."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def strip_brackets(target: Column) -> Column:
    """Remove every '[[' and then every ']]' left inside a link capture.

    The order matters: '[[a][[]b]]' captures 'a][[]b', which becomes 'a]]b'
    and then 'ab'.
    """
    return F.replace(F.replace(target, F.lit("[["), F.lit("")), F.lit("]]"), F.lit(""))


def links_of_bodies(bodies: str | Column = "bodies") -> Column:
    """Link targets of all bodies, body by body and in order within each."""
    per_body = F.transform(
        _col(bodies), lambda body: F.regexp_extract_all(body, F.lit(LINK_PATTERN), 1)
    )
    return F.transform(F.flatten(per_body), strip_brackets)


def links_of(line: str | Column = "line") -> Column:
    """Link targets of a line, literally as written, repeats and '' kept."""
    return links_of_bodies(bodies_of(line))


def redirect_of(line: str | Column = "line") -> Column:
    """Where a redirect page's text points, literally as written; null for other pages."""
    first_body = F.try_element_at(bodies_of(line), F.lit(1))
    found = F.regexp_extract_all(first_body, F.lit(REDIRECT_PATTERN), 1)
    return strip_brackets(F.try_element_at(found, F.lit(1)))


def out_degree_of(links: str | Column = "links") -> Column:
    """1-based position of the last non-empty link, 0 when there is none.

    Empty links before a real one hold a slot; trailing empty ones do not.
    """
    slots = F.transform(
        _col(links), lambda x, i: F.when(x != F.lit(""), i + F.lit(1)).otherwise(F.lit(0))
    )
    return F.coalesce(F.array_max(slots), F.lit(0)).cast("int")


def is_blank(line: str | Column = "line") -> Column:
    """True for a non-empty line made only of ASCII whitespace."""
    return F.regexp_like(_col(line), F.lit(BLANK_PATTERN))


def namespace_prefix_of(title: str | Column = "title") -> Column:
    """The text before the first ':' of a title, or null without a ':'.

    Namespace prefixes hold no ':', so a title is in the namespace whose
    prefix equals this value, and otherwise in the main namespace.
    """
    t = _col(title)
    return F.when(F.instr(t, ":") > 0, F.substring_index(t, ":", 1))


def cleaned_target(target: str | Column = "target") -> Column:
    """A link target after light cleanup, for near-miss reports only.

    Cut at the first '|', then at the first '#', trim U+0020 spaces at both
    ends, then upper-case the first character.
    """
    t = F.substring_index(_col(target), "|", 1)
    t = F.substring_index(t, "#", 1)
    t = F.btrim(t, F.lit(" "))
    first = F.substring(t, 1, 1)
    # Simple case mapping keeps one character: a letter whose upper case
    # spells several (such as 'ß') stays as it is.
    capital = F.translate(first, IOTA_SMALL, IOTA_CAPITAL)
    upper_first = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(capital)
    return F.concat(upper_first, F.substring(t, 2, 1 << 30))
