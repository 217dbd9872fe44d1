"""Helpers for codes, symbols and market names. Matching is exact; only :func:`normalize_code` normalizes text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    exists,
    left,
    length,
    lit,
    translate,
    upper,
    when,
)

from candlemill.conventions import EXCLUDED_MARKET_KEYWORDS, SYMBOL_SUFFIX
from candlemill.functions.columns import ColumnOrName, to_column

Words = Iterable[str | None] | Column

# Printable ASCII characters and the full-width equivalents produced by Japanese input methods.
_HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_PADDING = " \t\r\n\u3000'\""


def contains_any(text: ColumnOrName, words: Words) -> Column:
    """Check whether ``text`` contains any of ``words`` (a list or array column) as a literal substring.

    Null words are ignored. Returns false if there are no words; otherwise returns null for null text.
    """
    if isinstance(words, str):
        raise TypeError(
            "words must be a list of words or an array column, not one string"
        )
    text = to_column(text)
    if isinstance(words, Column):
        return words.isNotNull() & exists(
            words, lambda word: word.isNotNull() & text.contains(word)
        )
    return reduce(
        or_, (text.contains(word) for word in words if word is not None), lit(False)
    )


def is_eligible(
    market: ColumnOrName, excluded_keywords: Words = EXCLUDED_MARKET_KEYWORDS
) -> Column:
    """Check whether a market should be loaded: its name is null or contains none of ``excluded_keywords``."""
    market = to_column(market)
    return market.isNull() | ~contains_any(market, excluded_keywords)


def to_symbol(code: ColumnOrName, suffix: str = SYMBOL_SUFFIX) -> Column:
    """Convert a stock code to the provider's symbol."""
    return concat(code, lit(suffix))


def to_code(symbol: ColumnOrName, suffix: str = SYMBOL_SUFFIX) -> Column:
    """Strip the trailing ``suffix`` from a symbol. Returns null for symbols from other exchanges."""
    symbol = to_column(symbol)
    return when(symbol.endswith(suffix), left(symbol, length(symbol) - len(suffix)))


def normalize_code(raw_code: ColumnOrName, suffix: str = SYMBOL_SUFFIX) -> Column:
    """Convert a user-entered code to half-width uppercase and strip surrounding whitespace, quotes and ``suffix``."""
    normalized = upper(
        btrim(translate(raw_code, _FULL_WIDTH, _HALF_WIDTH), lit(_PADDING))
    )
    return coalesce(to_code(normalized, suffix), normalized)
