"""Readers and writers: raw delimited lines, declared-schema table reads, a versioned table
store with replace/append/upsert publishing, and key-clustered lookup copies."""

from reelstats.sources.lines import Parsed, parse_movie_lines, parse_rating_lines, parse_tag_lines
from reelstats.sources.read import read_lines, read_table

__all__ = [
    "Parsed",
    "parse_movie_lines",
    "parse_rating_lines",
    "parse_tag_lines",
    "read_lines",
    "read_table",
]
