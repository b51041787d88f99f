"""Search term matching. A term is treated as the pattern %term%, with % and _ as wildcards and \\ as escape."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    substr,
    transform,
    when,
)


def _like_pattern(term: Column) -> Column:
    return concat(lit("%"), term, lit("%"))


def is_literal_term(term: Column) -> Column:
    """Check whether a term has no wildcards or escapes and can be matched as a plain substring."""
    return ~term.rlike(r"[%_\\]")


def literal_segments(term: Column) -> Column:
    """Extract the literal segments between a term's wildcards. Every match contains all of them."""
    segments = regexp_extract_all(_like_pattern(term), lit(r"(?s)(?:\\.|[^%_\\])++"), 0)
    return transform(
        segments, lambda segment: regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def term_regex(term: Column) -> Column:
    """Convert a search term to an equivalent regular expression.

    Unlike LIKE, it accepts a backslash before any character. Atomic groups commit to the first match
    of each segment between % signs, so catastrophic backtracking cannot stall a task.
    """
    tokens = regexp_extract_all(_like_pattern(term), lit(r"(?s)\\.|%++|."), 0)

    def token_to_regex(token: Column) -> Column:
        literal = regexp_replace(right(token, lit(1)), r"\p{Punct}", r"\\$0")
        return (
            when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(literal)
        )

    return concat(
        lit(r"(?s)\A(?>"),
        array_join(transform(tokens, token_to_regex), ""),
        lit(r"\z)"),
    )


def char_ngrams(text: Column, n: Column) -> Column:
    """Return the distinct n-grams of ``n`` code points in ``text``, or an empty array if it is too short."""
    starts = when(length(text) >= n, sequence(lit(1), length(text) - n + 1))
    ngrams = transform(starts, lambda start: substr(text, start, n))
    return coalesce(array_distinct(ngrams), array())
