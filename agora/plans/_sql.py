"""Pieces shared by the SQL statements (DuckDB dialect) that state what the jobs compute."""

from __future__ import annotations

from agora.functions.stopwords import ENGLISH_STOP_WORDS

# The 32 ASCII punctuation characters as an RE2 character-class body.
PUNCT = r"!-/:-@\[-`{-~"


def sql_string_list(words) -> str:
    """``'a', 'b', ...``: the distinct words, sorted, as SQL string literals."""
    return ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words)))


STOP_LIST = sql_string_list(ENGLISH_STOP_WORDS)
