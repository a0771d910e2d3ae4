"""Readers and writers: project tables, raw line files and tab-separated outputs."""

from lexlink.sources.tables import read_table
from lexlink.sources.lines import (
    read_lines, read_indexed_lines, read_side_list, write_key_values, write_keys, write_table,
)
from lexlink.sources.links import (
    classify_link_lines, adjacency, link_quarantine, read_adjacency,
)
from lexlink.sources.stopwords import DEFAULT_STOP_WORDS, SHORT_STOP_WORDS, stop_word_frame

__all__ = [
    "read_table", "read_lines", "read_indexed_lines", "read_side_list", "write_key_values", "write_keys",
    "write_table", "classify_link_lines", "adjacency", "link_quarantine", "read_adjacency",
    
    
    "DEFAULT_STOP_WORDS", "SHORT_STOP_WORDS", "stop_word_frame",
]
