"""Tokens and word n-grams for TF-IDF.

Tokenisation: lowercase, fold accents to ASCII, then maximal runs of two or
more of ``a-z 0-9 _``; stop words are removed before n-grams of 1 to 3
remaining tokens are formed, joined by one space.

Paragraph texts are already ASCII after cleaning, so accent folding (which
needs Unicode NFKD decomposition, not available as a SQL function) is only
applied to request texts, through a small Arrow-batched pandas UDF.

Tokens are materialised as a column before n-grams are built, and n-grams
come from ``zip_with`` over shifted slices, so each text is tokenised once
and n-gram building is linear in the number of tokens.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache
from importlib import resources

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_RE = r"[a-z0-9_]{2,}"

# The Python helpers here run inside executors; shipping this module by value
# means the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    text = resources.files("pagewise.functions").joinpath(
        "english_stop_words.txt").read_text(encoding="utf-8")
    return tuple(w for line in text.splitlines() if not line.startswith("#")
                 for w in line.split())


def _fold(s):
    if s is None:
        return None
    return unicodedata.normalize("NFKD", s.lower()).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def fold_to_ascii(s: pd.Series) -> pd.Series:
    """Lowercase, decompose (NFKD) and drop what is not ASCII."""
    return s.map(_fold)


def words(text: Column, stop_words=None) -> Column:
    """Lowercased word tokens of an (ASCII) text, stop words removed."""
    toks = F.regexp_extract_all(F.coalesce(F.lower(text), F.lit("")), F.lit(TOKEN_RE), 0)
    stop = list(stop_words or english_stop_words())
    return F.filter(toks, lambda w: ~w.isin(*stop))


def ngrams(ws: Column) -> Column:
    """1-, 2- and 3-grams of a token column, joined by one space."""
    rest2 = F.slice(ws, 2, F.size(ws))
    rest3 = F.slice(ws, 3, F.size(ws))
    two = F.zip_with(ws, rest2, lambda a, b: F.concat(a, F.lit(" "), b))
    three = F.zip_with(two, rest3, lambda ab, c: F.concat(ab, F.lit(" "), c))
    return F.concat(ws, F.filter(two, lambda x: x.isNotNull()),
                    F.filter(three, lambda x: x.isNotNull()))


def with_terms(df: DataFrame, text_col: str, out_col: str = "terms",
               fold_accents: bool = False, stop_words=None) -> DataFrame:
    """Add ``out_col``: the n-gram terms of ``text_col``, one entry per occurrence."""
    src = F.col(text_col)
    if fold_accents:
        df = df.withColumn("__folded", fold_to_ascii(src))
        src = F.col("__folded")
    df = df.withColumn("__words", words(src, stop_words))
    return df.withColumn(out_col, ngrams(F.col("__words"))).drop("__words", "__folded")
