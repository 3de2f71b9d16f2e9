"""Readers and writers: dump lines, rank state tables and ranking files."""

from linkrank.sources.dump import read_dump_lines, read_dump_text, read_namespaces, read_page_lines
from linkrank.sources.ranking_file import read_ranks, write_ranks
from linkrank.sources.state import read_graph, read_saved_state, write_graph
from linkrank.sources.text import read_numbered_lines

__all__ = [
    "read_dump_lines",
    "read_dump_text",
    "read_graph",
    "read_namespaces",
    "read_numbered_lines",
    "read_page_lines",
    "read_ranks",
    "read_saved_state",
    "write_graph",
    "write_ranks",
]
