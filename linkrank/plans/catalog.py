"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the wiki's tables as Parquet: ``dump_lines.parquet``,
``later_dump_lines.parquet``, ``saved_state.parquet`` and ``namespaces.parquet``. Each function reads
what it needs, runs its job and returns the result as a DataFrame. Jobs
that write files put them in a fresh folder beside the session's
checkpoints and return what they wrote, read back.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes as C
from linkrank.operators import communities as U
from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators import numbered as N
from linkrank.operators import order as O
from linkrank.operators import rank as R
from linkrank.operators import reach as W
from linkrank.operators import redirects as D
from linkrank.operators import reports as P
from linkrank.operators import search as Q
from linkrank.operators import sketches as S
from linkrank.operators import structure as T
from linkrank.plans import jobs as J
from linkrank.plans import saved_runs as V
from linkrank.session import scratch_path, stored
from linkrank.sources.dump import read_dump_lines, read_namespaces, read_page_lines as _read_lines
from linkrank.sources.ranking_file import read_ranks, write_ranks
from linkrank.sources.state import read_saved_state, write_graph


def dump_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/dump_lines.parquet"


def later_dump_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/later_dump_lines.parquet"


def saved_state_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/saved_state.parquet"


def namespaces_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/namespaces.parquet"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_dump_lines(spark, dump_path(tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracted records, stored because callers read them twice."""
    return stored(X.build_link_graph(_lines(spark, tables_dir)), "records")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir))), "pages")


def _saved_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved state with exact repeats dropped: one row per title."""
    return read_saved_state(spark, saved_state_path(tables_dir)).distinct()


def _ranks(spark: SparkSession, tables_dir: str, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    lines = _lines(spark, tables_dir)
    n = X.page_count(lines)
    ranks, _ = R.rank_records(stored(X.build_link_graph(lines), "records"), n, iterations, damping)
    return ranks


# Lines and extraction.


def read_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_lines(spark, dump_path(tables_dir))


def drop_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.drop_empty_lines(_lines(spark, tables_dir))


def count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.count_pages(_lines(spark, tables_dir))


def validate_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged lines, also written to a quarantine table with per-reason counts."""
    return J.quarantine_lines(spark, dump_path(tables_dir), scratch_path(spark, "quarantine"))


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_titles(_lines(spark, tables_dir)).select("dump_file", "line_no", "title")


def extract_text_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_text_bodies(_lines(spark, tables_dir)).select("dump_file", "line_no", "bodies")


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_links(_lines(spark, tables_dir)).select("dump_file", "line_no", "links")


def drop_untitled(spark: SparkSession, tables_dir: str) -> DataFrame:
    titled = X.extract_titles(_lines(spark, tables_dir))
    return X.drop_untitled(titled).select("dump_file", "line_no", "title")


def join_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.join_page_lines(spark, dump_path(tables_dir), scratch_path(spark, "joined-pages"))


def build_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.build_link_graph(_lines(spark, tables_dir))


def dump_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dump_file_report(_lines(spark, tables_dir))


# Graph.


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_titles(X.build_link_graph(_lines(spark, tables_dir)))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degrees(X.build_link_graph(_lines(spark, tables_dir))).select("title", "out_degree")


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.link_edges(X.build_link_graph(_lines(spark, tables_dir)))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return G.resolve_links(G.link_edges(records), stored(G.record_titles(records), "titles"))


def collapse_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir)))


def edge_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edge_multiplicity(_pages(spark, tables_dir))


def missing_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return P.missing_link_targets(G.link_edges(records), G.record_titles(records))


def near_miss_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    titles = G.record_titles(records)
    return P.near_miss_targets(P.missing_link_targets(G.link_edges(records), titles), titles)


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dangling_pages(G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir))))


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.orphan_pages(_pages(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.in_degrees(_pages(spark, tables_dir))


def in_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.in_degree_distribution(_pages(spark, tables_dir))


def out_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.out_degree_distribution(
        G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir)))
    )


def largest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.largest_pages(G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir))))


def hub_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return P.hub_targets(G.link_edges(records), records.select("title"))


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.self_links(G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir))))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reciprocal_links(_pages(spark, tables_dir))


def category_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.category_members(_pages(spark, tables_dir))


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    pages = stored(G.collapse_duplicate_titles(records), "pages")
    return P.graph_summary(_lines(spark, tables_dir), records, pages)


def saved_state_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved = read_saved_state(spark, saved_state_path(tables_dir)).select("title")
    dumped = X.build_link_graph(_lines(spark, tables_dir)).select("title")
    return P.saved_state_drift(saved, dumped)


# First-round pieces.


def link_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    n = X.page_count(lines)
    return R.link_contributions(G.link_edges(X.build_link_graph(lines)), n)


def inbound_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.inbound_sums(link_contributions(spark, tables_dir))


def _first_round_attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    n = X.page_count(lines)
    records = stored(X.build_link_graph(lines), "records")
    sums = R.inbound_sums(R.link_contributions(G.link_edges(records), n))
    return R.attach_inbound(G.collapse_duplicate_titles(records), sums)


def attach_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_round_attached(spark, tables_dir).select("title", "links", "inbound")


def damped_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    attached = _first_round_attached(spark, tables_dir).select("title", "inbound")
    return R.damped_ranks(attached, 0.85)


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    n = X.page_count(lines)
    return R.rank_step(stored(X.build_link_graph(lines), "records"), n, 0.85)


def project_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.project_ranks(read_saved_state(spark, saved_state_path(tables_dir)))


# Ranking.


def rank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranks(spark, tables_dir)


def rank_pages_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ranks(spark, tables_dir, iterations=20, damping=0.9)


def rank_to_convergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_to_convergence(spark, dump_path(tables_dir))


def rank_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_wiki(spark, dump_path(tables_dir), scratch_path(spark, "rank-wiki"))


def rank_wiki_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_wiki_top(spark, dump_path(tables_dir), scratch_path(spark, "rank-wiki-top"), k=100)


def build_graph_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, _ = J.build_graph_state(spark, dump_path(tables_dir), scratch_path(spark, "graph-state"))
    return state


def resume_saved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.resume_saved_state(spark, saved_state_path(tables_dir), scratch_path(spark, "resume"))


def rank_with_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_with_restart(spark, dump_path(tables_dir), scratch_path(spark, "restart"))


def resume_bucketed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounds in two runs, the second from bucketed tables in the session's catalog."""
    return V.rank_in_two_runs(spark, dump_path(tables_dir), f"linkrank_run_{uuid4().hex}")


def rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_history(spark, dump_path(tables_dir), scratch_path(spark, "history"))


def round_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.round_totals(spark, dump_path(tables_dir))


def incremental_rank_warm_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.warm_start_ranks(spark, dump_path(tables_dir), saved_state_path(tables_dir))


# Saved state, sorting and files.


def save_and_load_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = read_saved_state(spark, saved_state_path(tables_dir))
    path = scratch_path(spark, "state")
    write_graph(state, path)
    return read_saved_state(spark, path)


def sort_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.sort_ranks(_saved_pages(spark, tables_dir).select("title", "rank"))


def top_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.top_ranks(_saved_pages(spark, tables_dir).select("title", "rank"), 100)


def write_ranks_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "ranks-tsv")
    write_ranks(_saved_pages(spark, tables_dir).select("title", "rank"), path)
    return read_ranks(spark, path)


# Reports over ranks.


def ranks_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ranks_by_namespace(_ranks(spark, tables_dir), read_namespaces(spark, namespaces_path(tables_dir)))


def top_ranks_per_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.top_ranks_per_namespace(
        _ranks(spark, tables_dir), read_namespaces(spark, namespaces_path(tables_dir)), 10
    )


def rank_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rank_distribution(_ranks(spark, tables_dir), 0.15)


def namespace_link_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.namespace_link_matrix(
        resolve_links(spark, tables_dir), read_namespaces(spark, namespaces_path(tables_dir))
    )


def rank_share_of_lost_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the tenth round loses: pages send the rank they hold after nine."""
    lines = _lines(spark, tables_dir)
    ranks, graph = R.rank_records(stored(X.build_link_graph(lines), "records"), X.page_count(lines), 9)
    return P.lost_rank_by_namespace(graph, ranks, read_namespaces(spark, namespaces_path(tables_dir)))


def ranking_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ranking_movers(_saved_pages(spark, tables_dir), _ranks(spark, tables_dir))


# Redirects, a start page, and a later dump.

START_PAGE = "Portal:Contents"


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = stored(_ranks(spark, tables_dir), "ranks")
    return D.redirect_targets(D.redirect_pages(_lines(spark, tables_dir)), ranks)


def rank_clean_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_clean_links(spark, dump_path(tables_dir))


def click_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.click_distances(R.prepare_graph(_pages(spark, tables_dir)), START_PAGE)


def rank_around_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.ranks_around(R.prepare_graph(_pages(spark, tables_dir)), START_PAGE)


def pages_within_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.pages_within_clicks(_numbered(spark, tables_dir), 3)


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.hubs_and_authorities(G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir))))


def dump_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    later = X.build_link_graph(read_dump_lines(spark, later_dump_path(tables_dir)))
    return C.dump_changes(_pages(spark, tables_dir), G.collapse_duplicate_titles(later))


def rank_later_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.rank_later_dump(spark, dump_path(tables_dir), later_dump_path(tables_dir))


# How pages hang together.


def _numbered(spark: SparkSession, tables_dir: str) -> N.NumberedGraph:
    return N.number_pages(G.collapse_duplicate_titles(X.build_link_graph(_lines(spark, tables_dir))))


def mutual_reach_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.mutual_reach_groups(_numbered(spark, tables_dir))


def neighbour_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.neighbour_triangles(_numbered(spark, tables_dir))


def topic_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.topic_communities(_numbered(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.core_numbers(_numbered(spark, tables_dir))


def pages_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.pages_by_word(Q.page_words(_lines(spark, tables_dir)), rank_pages(spark, tables_dir))


# Sketches.


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_distinct_targets(G.link_edges(X.build_link_graph(_lines(spark, tables_dir))))


def approx_heavy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.heavy_targets(G.link_edges(X.build_link_graph(_lines(spark, tables_dir))), 0.001)


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_rank_quantiles(_ranks(spark, tables_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "annotations")]
