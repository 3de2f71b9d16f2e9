"""Reference SQL for the jobs of :mod:`linkrank.plans.catalog`, as tests.

Each constant is one DuckDB query over views named ``dump_lines``,
``saved_state`` and ``namespaces`` that states what the job of the same
name returns. The tests run both and compare. DuckDB's regex engine lets
``.`` match U+0085, U+2028 and U+2029, so the patterns spell out Java's
``.`` as a character class. Ranking rounds are unrolled into one
materialised common table expression per round.
"""

from __future__ import annotations

# Java's '.' : any character but \n, \r, U+0085, U+2028 and U+2029.
_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_TITLE_RE = "<title>(" + _ANY + "*?)</title>"
_TEXT_RE = "<text(" + _ANY + "*?)</text>"
_LINK_RE = r"\[\[(" + _ANY + r"*?)\]\]"
_BLANK_RE = r"[\t\n\x{0B}\f\r ]+"


def _deg(links: str) -> str:
    return (
        f"coalesce(list_max(list_transform({links}, lambda v, i: "
        f"CASE WHEN v <> '' THEN i ELSE 0 END)), 0)"
    )


_PARSED = (
    "parsed AS (SELECT dump_file, line_no, line AS raw, coalesce(line, '') AS line, "
    "regexp_extract_all(coalesce(line, ''), '" + _TITLE_RE + "', 1) AS titles, "
    "regexp_extract_all(coalesce(line, ''), '" + _TEXT_RE + "', 1) AS bodies FROM dump_lines)"
)
_EXTRACTED = (
    "extracted AS (SELECT *, titles[-1] AS title, "
    "list_transform(flatten(list_transform(bodies, lambda b: regexp_extract_all(b, '"
    + _LINK_RE
    + "', 1))), lambda x: replace(replace(x, '[[', ''), ']]', '')) AS links FROM parsed)"
)
_RECORDS = (
    "records AS (SELECT dump_file, line_no, title, links FROM extracted "
    "WHERE title IS NOT NULL AND title <> '')"
)
_N = (
    "n AS (SELECT count(*) FILTER (WHERE line IS NOT NULL AND line <> '')::BIGINT AS n "
    "FROM dump_lines)"
)
_PAGES = "pages AS (SELECT title, max(links) AS links FROM records GROUP BY title)"
_REDGES = (
    "redges AS (SELECT src, dst, out_degree FROM (SELECT title AS src, unnest(links) AS dst, "
    + _deg("links")
    + " AS out_degree FROM records) WHERE dst <> '')"
)
_PEDGES = (
    "pedges AS (SELECT src, dst, out_degree FROM (SELECT title AS src, unnest(links) AS dst, "
    + _deg("links")
    + " AS out_degree FROM pages) WHERE dst <> '')"
)
_REASON = (
    "CASE WHEN raw IS NULL THEN 'null' WHEN raw = '' THEN 'empty' "
    "WHEN regexp_full_match(raw, '" + _BLANK_RE + "') THEN 'blank' "
    "WHEN len(titles) = 0 THEN 'no_title' WHEN titles[-1] = '' THEN 'empty_title' "
    "WHEN len(titles) >= 2 THEN 'several_titles' WHEN len(bodies) = 0 THEN 'no_text' END"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_GRAPH = (_PARSED, _EXTRACTED, _RECORDS)


def _num(x: float) -> str:
    return repr(float(x)) + "::DOUBLE"


def _round_ctes(iterations: int, damping: float) -> list[str]:
    """``r1`` .. ``rK``: the ranks after each round, one CTE per round."""
    base = _num(round(1.0 - damping, 15))
    d = _num(damping)
    ctes = [
        "r1 AS MATERIALIZED (SELECT p.title, " + base + " + " + d + " * coalesce(s.inbound, 0.0::DOUBLE) AS rank "
        "FROM pages p LEFT JOIN (SELECT dst, sum((1.0::DOUBLE / n.n) / out_degree) AS inbound "
        "FROM redges, n GROUP BY dst) s ON p.title = s.dst)"
    ]
    for k in range(2, iterations + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT p.title, " + base + " + " + d + " * coalesce(s.inbound, 0.0::DOUBLE) AS rank "
            f"FROM pages p LEFT JOIN (SELECT e.dst, sum(r.rank / e.out_degree) AS inbound "
            f"FROM pedges e JOIN r{k - 1} r ON e.src = r.title GROUP BY e.dst) s ON p.title = s.dst)"
        )
    return ctes


def _ranked(iterations: int = 10, damping: float = 0.85) -> str:
    ctes = [*_GRAPH, _N, _PAGES, _REDGES, _PEDGES, *_round_ctes(iterations, damping)]
    return _with(*ctes)


_POSITIONED = (
    "SELECT row_number() OVER (ORDER BY rank DESC, title ASC)::BIGINT AS position, title, rank "
)

READ_PAGE_LINES = "SELECT dump_file, line_no, coalesce(line, '') AS line FROM dump_lines"

DROP_EMPTY_LINES = (
    "SELECT dump_file, line_no, line FROM dump_lines WHERE line IS NOT NULL AND line <> ''"
)

COUNT_PAGES = (
    "SELECT count(*) FILTER (WHERE line IS NOT NULL AND line <> '')::BIGINT AS n FROM dump_lines"
)

VALIDATE_DUMP_LINES = (
    _with(_PARSED)
    + "SELECT dump_file, line_no, reason FROM (SELECT dump_file, line_no, "
    + _REASON
    + " AS reason FROM parsed) WHERE reason IS NOT NULL"
)

EXTRACT_TITLES = _with(_PARSED) + "SELECT dump_file, line_no, titles[-1] AS title FROM parsed"

EXTRACT_TEXT_BODIES = _with(_PARSED) + "SELECT dump_file, line_no, bodies FROM parsed"

EXTRACT_LINKS = _with(_PARSED, _EXTRACTED) + "SELECT dump_file, line_no, links FROM extracted"

DROP_UNTITLED = _with(*_GRAPH) + "SELECT dump_file, line_no, title FROM records"

BUILD_LINK_GRAPH = _with(*_GRAPH) + "SELECT title, links FROM records"

DUMP_FILE_REPORT = (
    _with(_PARSED, _EXTRACTED)
    + "SELECT dump_file, count(*)::BIGINT AS lines, "
    "count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '')::BIGINT AS counted, "
    "count(*) FILTER (WHERE title <> '')::BIGINT AS records, "
    "count(*) FILTER (WHERE " + _REASON + " IS NOT NULL)::BIGINT AS flagged, "
    "count(DISTINCT CASE WHEN title <> '' THEN title END)::BIGINT AS titles "
    "FROM extracted GROUP BY dump_file"
)

DUPLICATE_TITLES = (
    _with(*_GRAPH)
    + "SELECT title, count(*)::BIGINT AS records, count(DISTINCT links)::BIGINT AS link_lists "
    "FROM records GROUP BY title HAVING count(*) >= 2"
)

OUT_DEGREES = _with(*_GRAPH) + "SELECT title, " + _deg("links") + "::INT AS out_degree FROM records"

LINK_EDGES = _with(*_GRAPH, _REDGES) + "SELECT src, dst, out_degree::INT AS out_degree FROM redges"

RESOLVE_LINKS = (
    _with(*_GRAPH, _REDGES)
    + "SELECT src, dst, out_degree::INT AS out_degree FROM redges e "
    "WHERE EXISTS (SELECT 1 FROM records r WHERE r.title = e.dst)"
)

COLLAPSE_DUPLICATE_TITLES = _with(*_GRAPH, _PAGES) + "SELECT title, links FROM pages"

EDGE_MULTIPLICITY = (
    _with(*_GRAPH, _PAGES, _PEDGES)
    + "SELECT src, dst, count(*)::INT AS multiplicity, any_value(out_degree)::INT AS out_degree "
    "FROM pedges e WHERE EXISTS (SELECT 1 FROM pages p WHERE p.title = e.dst) GROUP BY src, dst"
)

MISSING_LINK_TARGETS = (
    _with(*_GRAPH, _REDGES)
    + "SELECT dst AS target, count(*)::BIGINT AS links, count(DISTINCT src)::BIGINT AS pages "
    "FROM redges e WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.title = e.dst) GROUP BY dst"
)

NEAR_MISS_TARGETS = (
    _with(
        *_GRAPH,
        _REDGES,
        "missing AS (SELECT dst AS target, count(*)::BIGINT AS links FROM redges e "
        "WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.title = e.dst) GROUP BY dst)",
        "trimmed AS (SELECT target, links, "
        "trim(split_part(split_part(target, '|', 1), '#', 1), ' ') AS t FROM missing)",
        "cleaned AS (SELECT target, links, (CASE WHEN left(t, 1) = 'ß' THEN 'ß' "
        "ELSE upper(left(t, 1)) END) || substr(t, 2) AS candidate FROM trimmed)",
    )
    + "SELECT target, candidate, links FROM cleaned c WHERE candidate <> target "
    "AND EXISTS (SELECT 1 FROM records r WHERE r.title = c.candidate)"
)

DANGLING_PAGES = _with(*_GRAPH, _PAGES) + "SELECT title FROM pages WHERE " + _deg("links") + " = 0"

ORPHAN_PAGES = (
    _with(*_GRAPH, _PAGES, _PEDGES)
    + "SELECT title FROM pages p WHERE NOT EXISTS (SELECT 1 FROM pedges e WHERE e.dst = p.title)"
)

_IN_DEGREES = (
    "indeg AS (SELECT p.title, count(e.dst)::BIGINT AS in_links, "
    "count(DISTINCT e.src)::BIGINT AS in_pages FROM pages p LEFT JOIN pedges e "
    "ON e.dst = p.title GROUP BY p.title)"
)

IN_DEGREES = _with(*_GRAPH, _PAGES, _PEDGES, _IN_DEGREES) + "SELECT title, in_links, in_pages FROM indeg"

IN_DEGREE_DISTRIBUTION = (
    _with(*_GRAPH, _PAGES, _PEDGES, _IN_DEGREES)
    + "SELECT in_links, count(*)::BIGINT AS pages FROM indeg GROUP BY in_links"
)

OUT_DEGREE_DISTRIBUTION = (
    _with(*_GRAPH, _PAGES)
    + "SELECT " + _deg("links") + "::INT AS out_degree, count(*)::BIGINT AS pages FROM pages GROUP BY 1"
)

LARGEST_PAGES = (
    _with(*_GRAPH, _PAGES)
    + "SELECT position, title, out_degree, link_count FROM (SELECT row_number() OVER "
    "(ORDER BY " + _deg("links") + " DESC, title ASC)::INT AS position, title, "
    + _deg("links")
    + "::INT AS out_degree, len(links)::INT AS link_count FROM pages) WHERE position <= 100"
)

HUB_TARGETS = (
    _with(
        *_GRAPH,
        _REDGES,
        "counts AS (SELECT dst AS target, count(*)::BIGINT AS links FROM redges GROUP BY dst)",
    )
    + "SELECT position, target, links, EXISTS (SELECT 1 FROM records r WHERE r.title = t.target) "
    "AS is_page FROM (SELECT row_number() OVER (ORDER BY links DESC, target ASC)::INT AS position, "
    "target, links FROM counts) t WHERE position <= 100"
)

SELF_LINKS = (
    _with(*_GRAPH, _PAGES)
    + "SELECT title, self_links FROM (SELECT title, len(list_filter(links, lambda x: x = title))"
    "::BIGINT AS self_links FROM pages) WHERE self_links > 0"
)

RECIPROCAL_LINKS = (
    _with(
        *_GRAPH,
        _PAGES,
        _PEDGES,
        "pairs AS (SELECT DISTINCT src, dst FROM pedges WHERE src <> dst)",
    )
    + "SELECT a.src AS page_a, a.dst AS page_b FROM pairs a JOIN pairs b "
    "ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"
)

CATEGORY_MEMBERS = (
    _with(
        *_GRAPH,
        _PAGES,
        "cats AS (SELECT title, c FROM (SELECT title, unnest(links) AS c FROM pages) "
        "WHERE starts_with(c, 'Category:'))",
    )
    + "SELECT c AS category, count(DISTINCT title)::BIGINT AS members, "
    "EXISTS (SELECT 1 FROM pages p WHERE p.title = cats.c) AS is_page FROM cats GROUP BY c"
)

GRAPH_SUMMARY = (
    _with(*_GRAPH, _N, _PAGES, _REDGES, _PEDGES)
    + "SELECT (SELECT count(*) FROM dump_lines)::BIGINT AS lines, (SELECT n FROM n)::BIGINT AS n, "
    "(SELECT count(*) FROM records)::BIGINT AS records, "
    "(SELECT count(DISTINCT title) FROM records)::BIGINT AS pages, "
    "(SELECT coalesce(sum(" + _deg("links") + "), 0) FROM records)::BIGINT AS link_slots, "
    "(SELECT count(*) FROM redges)::BIGINT AS edges, "
    "(SELECT count(*) FROM redges e WHERE EXISTS (SELECT 1 FROM records r WHERE r.title = e.dst))"
    "::BIGINT AS resolved_edges, "
    "(SELECT count(*) FROM redges e WHERE e.src = e.dst AND EXISTS "
    "(SELECT 1 FROM records r WHERE r.title = e.dst))::BIGINT AS self_edges, "
    "(SELECT count(*) FROM pages WHERE " + _deg("links") + " = 0)::BIGINT AS dangling, "
    "(SELECT count(*) FROM pages p WHERE NOT EXISTS (SELECT 1 FROM pedges e "
    "WHERE e.dst = p.title))::BIGINT AS orphans"
)

SAVED_STATE_DRIFT = (
    _with(*_GRAPH)
    + "SELECT DISTINCT title, 'gone' AS status FROM saved_state s WHERE NOT EXISTS "
    "(SELECT 1 FROM records r WHERE r.title = s.title) UNION ALL "
    "SELECT DISTINCT title, 'new' AS status FROM records r WHERE NOT EXISTS "
    "(SELECT 1 FROM saved_state s WHERE s.title = r.title)"
)

LINK_CONTRIBUTIONS = (
    _with(*_GRAPH, _N, _REDGES)
    + "SELECT src, dst, (1.0::DOUBLE / n.n) / out_degree AS contribution FROM redges, n"
)

_SUMS1 = (
    "sums AS (SELECT dst, sum((1.0::DOUBLE / n.n) / out_degree) AS inbound FROM redges, n GROUP BY dst)"
)

INBOUND_SUMS = _with(*_GRAPH, _N, _REDGES, _SUMS1) + "SELECT dst, inbound FROM sums"

ATTACH_INBOUND = (
    _with(*_GRAPH, _N, _PAGES, _REDGES, _SUMS1)
    + "SELECT p.title, p.links, coalesce(s.inbound, 0.0::DOUBLE) AS inbound "
    "FROM pages p LEFT JOIN sums s ON p.title = s.dst"
)

DAMPED_RANKS = (
    _with(*_GRAPH, _N, _PAGES, _REDGES, _SUMS1)
    + "SELECT p.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0.0::DOUBLE) AS rank "
    "FROM pages p LEFT JOIN sums s ON p.title = s.dst"
)

RANK_STEP = (
    _ranked(1) + "SELECT r1.title, r1.rank, p.links FROM r1 JOIN pages p ON p.title = r1.title"
)

PROJECT_RANKS = "SELECT title, rank FROM saved_state"

RANK_PAGES = _ranked(10) + "SELECT title, rank FROM r10"

RANK_PAGES_CUSTOM = _ranked(20, 0.9) + "SELECT title, rank FROM r20"

RANK_WIKI = _ranked(10) + _POSITIONED + "FROM r10"

RANK_WIKI_TOP100 = (
    _ranked(10) + "SELECT * FROM (" + _POSITIONED + "FROM r10) WHERE position <= 100"
)

# Stopping after round 4 and resuming from the written state gives the
# uninterrupted result.
RANK_WITH_RESTART = RANK_WIKI

BUILD_GRAPH_STATE = (
    _with(*_GRAPH, _N) + "SELECT title, 1.0::DOUBLE / n.n AS rank, links FROM records, n"
)

RANK_HISTORY = _ranked(10) + " UNION ALL ".join(
    f"SELECT {k}::INT AS round, title, rank FROM r{k}" for k in range(1, 11)
)

ROUND_TOTALS = (
    _ranked(10)
    + ", r0 AS (SELECT title, 1.0::DOUBLE / n.n AS rank FROM pages, n)\n"
    + " UNION ALL ".join(
        f"SELECT {k}::INT AS round, count(*)::BIGINT AS pages, sum(a.rank) AS total_rank, "
        f"max(abs(a.rank - b.rank)) AS max_change FROM r{k} a JOIN r{k - 1} b ON a.title = b.title"
        for k in range(1, 11)
    )
)


def _resume_sql(total_rounds: int = 10) -> str:
    ctes = [
        "st AS (SELECT DISTINCT title, rank, links, round FROM saved_state)",
        f"meta AS (SELECT greatest({total_rounds} - max(round), 0) AS rounds_left FROM st)",
        "sedges AS (SELECT src, dst, out_degree FROM (SELECT title AS src, unnest(links) AS dst, "
        + _deg("links")
        + " AS out_degree FROM st) WHERE dst <> '')",
        "s0 AS MATERIALIZED (SELECT title, rank FROM st)",
    ]
    for k in range(1, total_rounds + 1):
        ctes.append(
            f"s{k} AS MATERIALIZED (SELECT p.title, CASE WHEN {k} <= (SELECT rounds_left FROM meta) "
            f"THEN 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0.0::DOUBLE) ELSE p.rank END AS rank "
            f"FROM s{k - 1} p LEFT JOIN (SELECT e.dst, sum(r.rank / e.out_degree) AS inbound "
            f"FROM sedges e JOIN s{k - 1} r ON e.src = r.title GROUP BY e.dst) s ON p.title = s.dst)"
        )
    return _with(*ctes) + _POSITIONED + f"FROM s{total_rounds}"


RESUME_SAVED_STATE = _resume_sql(10)

SAVE_AND_LOAD_STATE = "SELECT title, rank, links, round FROM saved_state"

SORT_RANKS = (
    "WITH st AS (SELECT DISTINCT title, rank FROM saved_state) " + _POSITIONED + "FROM st"
)

TOP_RANKS = (
    "WITH st AS (SELECT DISTINCT title, rank FROM saved_state) SELECT * FROM ("
    + _POSITIONED
    + "FROM st) WHERE position <= 100"
)

WRITE_RANKS_TSV = SORT_RANKS

_NS = (
    "tagged AS (SELECT r.title, r.rank, coalesce(ns.ns_id, 0)::BIGINT AS ns_id FROM r10 r "
    "LEFT JOIN (SELECT ns_id, prefix FROM namespaces WHERE prefix <> '') ns "
    "ON strpos(r.title, ':') > 0 AND split_part(r.title, ':', 1) = ns.prefix)"
)

RANKS_BY_NAMESPACE = (
    _ranked(10)
    + ", "
    + _NS
    + "\nSELECT t.ns_id, coalesce(any_value(n.prefix), '') AS prefix, count(*)::BIGINT AS pages, "
    "sum(t.rank) AS total_rank, max(t.rank) AS max_rank, "
    "first(t.title ORDER BY t.rank DESC, t.title ASC) AS top_title "
    "FROM tagged t LEFT JOIN namespaces n ON n.ns_id = t.ns_id GROUP BY t.ns_id"
)

TOP_RANKS_PER_NAMESPACE = (
    _ranked(10)
    + ", "
    + _NS
    + "\nSELECT ns_id, position, title, rank FROM (SELECT ns_id, row_number() OVER "
    "(PARTITION BY ns_id ORDER BY rank DESC, title ASC)::INT AS position, title, rank FROM tagged) "
    "WHERE position <= 10"
)

RANK_DISTRIBUTION = (
    _ranked(10)
    + "SELECT bucket, count(*)::BIGINT AS pages, min(rank) AS min_rank, max(rank) AS max_rank "
    "FROM (SELECT rank, CASE WHEN rank = 0.15::DOUBLE THEN 0 "
    "ELSE floor(log2(rank / 0.15::DOUBLE))::INT END AS bucket FROM r10) GROUP BY bucket"
)

# Streaming jobs end in the same state as their batch counterparts.
STREAM_COUNT_PAGES = COUNT_PAGES
STREAM_LINK_GRAPH = _with(*_GRAPH) + "SELECT dump_file, line_no, title, links FROM records"
STREAM_VALIDATE_LINES = VALIDATE_DUMP_LINES
STREAM_WANTED_PAGES = MISSING_LINK_TARGETS
STREAM_RANK_REFRESH = RANK_WIKI


def by_query() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
    }
