"""Column expressions for processing document text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"
# A sequence of letters and digits in any Unicode script.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element inside an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def runs(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words, in order. Too few words give an empty array.

    ``words`` is evaluated several times per window, so bind it with ``let``.
    """
    first_words = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        first_words,
        lambda first, i: combine(
            first, *[words[i + offset] for offset in range(1, width)]
        ),
    )


def shingles(words: Column, width: int) -> Column:
    """Return the n-grams of ``width`` words as space-separated strings."""

    def join_with_spaces(first: Column, *rest: Column) -> Column:
        return F.concat(first, *[part for word in rest for part in (F.lit(" "), word)])

    return runs(words, width, join_with_spaces)


def shingles_or_whole(words: Column, width: int) -> Column:
    """Return ``shingles``, falling back to a single shingle for non-empty input shorter than ``width``."""
    single_shingle = F.array(F.concat_ws(" ", words))
    return F.when(F.size(words).between(1, width - 1), single_shingle).otherwise(
        shingles(words, width)
    )
