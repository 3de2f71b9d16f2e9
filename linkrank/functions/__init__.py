"""Column expressions for wiki markup."""

from linkrank.functions.markup import (
    BLANK_PATTERN,
    LINK_PATTERN,
    TEXT_PATTERN,
    TITLE_PATTERN,
    bodies_of,
    cleaned_target,
    is_blank,
    is_counted_line,
    line_text,
    links_of,
    links_of_bodies,
    namespace_prefix_of,
    out_degree_of,
    strip_brackets,
    title_matches,
    title_of,
)

__all__ = [
    "BLANK_PATTERN",
    "LINK_PATTERN",
    "TEXT_PATTERN",
    "TITLE_PATTERN",
    "bodies_of",
    "cleaned_target",
    "is_blank",
    "is_counted_line",
    "line_text",
    "links_of",
    "links_of_bodies",
    "namespace_prefix_of",
    "out_degree_of",
    "strip_brackets",
    "title_matches",
    "title_of",
]
