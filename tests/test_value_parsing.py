"""The measurement-text parser against Python's float parsing on generated text.

The texts are generated here from an alphabet chosen to hit the edge cases:
signs, dots, exponents, padding, the words NaN and Infinity, and suffixes such
as ``d`` that a plain Java parse would accept.
"""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careline.functions.values import text_to_double

ALPHABET = " \t0123456789+-.eEnaNifItyd_x"
WORDS = ["NaN", "nan", "Infinity", "-Infinity", "+inf", "INF", "1d", "2f", "0x10", "1e400",
         "  7  ", "\t-3.5e-2\n", "5.", ".5", "+.5", "e5", ".", "-nan", "+NaN", "1_000", "1e", ""]


def python_number(text: str):
    """Python's float parsing, limited to plain decimal, scientific, NaN and infinity text."""
    t = text.strip(" \t\n\r\x0b\x0c")
    if "_" in t:
        return None
    try:
        return float(t)
    except ValueError:
        return None


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=10), min_size=150, max_size=150))
def test_parser_matches_python(spark, texts):
    texts = texts + WORDS
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = [r[0] for r in df.orderBy("i").select(text_to_double(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        assert same(value, python_number(text)), (text, value, python_number(text))
