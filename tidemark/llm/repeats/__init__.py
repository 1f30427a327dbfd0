"""Exact substring deduplication of long passages, using a suffix array sorted by Spark.

A *window* is ``min_length`` bytes of a text, and it is repeated if the same bytes occur at any
other position. ``candidates`` filters out text that cannot contain a repeated window, ``doubling``
ranks the remaining suffixes to determine which windows are repeated, and ``removal`` deletes them
from the documents. The first two rely on ``sampling``, which selects the same positions in
identical substrings.
"""

from tidemark.llm.repeats.removal import find_repeats, remove_repeats

__all__ = ["find_repeats", "remove_repeats"]
