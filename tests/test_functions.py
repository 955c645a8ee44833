"""Name keys and lenient numbers, on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.functions import artist_key, decade_of, lenient_double, lenient_int, primary_artist_key
from tests.builders import plain_name_key

KEY_CASES = [
    ("Beyoncé", "beyonce"),
    ("Beyoncé (Live)", "beyonce"),
    ("Mötley Crüe", "motley crue"),
    ("AC/DC", "ac dc"),
    ("MØ", "m"),
    ("Straße", "stra e"),
    ("A (b [c] d) e", "a d e"),
    ("Sơn Tùng [VN)", "son tung"),
    ("A (open", "a open"),
    ("X feat. Y", "x feat y"),
    ("宇多田", ""),
    ("!!!", ""),
    ("Renée (Live)", "renee"),
    ("  Spaced   Out  ", "spaced out"),
    ("Line (one\ntwo)", "line one two"),
    (None, None),
]


def test_artist_key_examples(spark):
    df = spark.createDataFrame([(n,) for n, _ in KEY_CASES], "name string")
    got = [r[0] for r in df.select(artist_key("name")).collect()]
    assert got == [k for _, k in KEY_CASES]


def test_artist_key_is_idempotent_and_ignores_case_and_accents(spark):
    names = ["Beyoncé", "BEYONCÉ", "beyonce", "Ærø Ōsaka", "Çé (x) [y]", "Ünïcödé Ñame"]
    df = spark.createDataFrame([(n,) for n in names], "name string").select(
        artist_key("name").alias("k"), artist_key(F.upper("name")).alias("ku"))
    once = df.select("k", "ku", artist_key("k").alias("kk")).collect()
    for r in once:
        assert r["k"] == r["kk"] == r["ku"]


def test_primary_key_drops_featured_guests(spark):
    keys = [("x feat y", "x"), ("a ft b c", "a"), ("featuring z", ""), ("ftx y", "ftx y"),
            ("left", "left"), ("a featuringx b", "a featuringx b")]
    df = spark.createDataFrame(keys, "k string, want string")
    for r in df.select(primary_artist_key(F.col("k")).alias("p"), "want").collect():
        assert r["p"] == r["want"]


@pytest.mark.parametrize("text,dbl,integer", [
    (" 12 ", 12.0, 12), ("12.5", 12.5, 13), ("-2.5", -2.5, -3), ("63.0", 63.0, 63),
    ("5.4e-06", 5.4e-06, 0), ("1E3", 1000.0, 1000), (".5", 0.5, 1), ("5.", 5.0, 5),
    ("n/a", None, None), ("NaN", None, None), ("0,512", None, None), ("3:35", None, None),
    ("20l9", None, None), ("1e999", None, None), ("Infinity", None, None), ("", None, None),
    (None, None, None), ("1.5d", None, None), ("\t7\n", 7.0, 7), ("99999999999", 99999999999.0, None),
])
def test_lenient_numbers(spark, text, dbl, integer):
    row = spark.createDataFrame([(text,)], "v string").select(
        lenient_double("v").alias("d"), lenient_int("v").alias("i")).first()
    assert row["d"] == dbl
    assert row["i"] == integer


def test_decade(spark):
    df = spark.createDataFrame([(1999,), (2000,), (0,), (-5,), (None,)], "y int")
    assert [r[0] for r in df.select(decade_of("y")).collect()] == [1990, 2000, 0, -10, None]


def test_key_folding_equals_strip_then_lower_for_every_character(spark):
    from cadenza.functions.text import BRACKET_SPAN, NON_ALNUM_RUN, strip_accents

    def reference(c):
        lowered = F.lower(strip_accents(c))
        return F.trim(F.regexp_replace(F.regexp_replace(lowered, BRACKET_SPAN, " "), NON_ALNUM_RUN, " "))

    chars = [chr(cp) for cp in range(0x10000) if not 0xD800 <= cp <= 0xDFFF]
    rows = [(f"a{ch}b ({ch}) {ch}",) for ch in chars]
    df = spark.createDataFrame(rows, "name string")
    differing = df.where(~artist_key("name").eqNullSafe(reference(F.col("name"))))
    assert differing.count() == 0


def _reference_double(text):
    import math
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _reference_int(text):
    from decimal import ROUND_HALF_UP, Decimal

    d = _reference_double(text)
    if d is None or abs(d) > 2 ** 32:
        return None
    r = int(Decimal(d).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return r if -(2 ** 31) <= r < 2 ** 31 else None


def test_lenient_numbers_match_a_plain_python_reading(spark):
    import random

    rng = random.Random(11)
    alphabet = "0123456789+-.eE ,nNaI\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 10))) for _ in range(3000)]
    texts += [f"{rng.uniform(-1e6, 1e6):.{rng.randint(0, 6)}f}" for _ in range(1000)]
    texts += [f"{rng.randint(-300, 300)}.5" for _ in range(200)] + ["2147483647.4", "2147483647.5", "1e308", "1e309"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", lenient_double("v").alias("d"), lenient_int("v").alias("i")).collect()
    for r in rows:
        assert r["d"] == _reference_double(r["v"]), r["v"]
        assert r["i"] == _reference_int(r["v"]), r["v"]


def test_artist_key_matches_a_plain_python_reading(spark):
    import random

    rng = random.Random(5)
    pieces = list("abcXYZ019 ()[]-_/.!\n\t") + ["é", "Ö", "ñ", "Å", "ø", "ß", "İ", "K", "́",
                                               "̈", "宇", "ﬁ", "Ǆ", "ǅ", "한", "ά", "Ⅻ", "①"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += [f"x{chr(cp)}y ({chr(cp)}) {chr(cp)}" for cp in range(0x80, 0x3000)]
    df = spark.createDataFrame([(t,) for t in texts], "name string")
    for r in df.select("name", artist_key("name").alias("k")).collect():
        assert r["k"] == plain_name_key(r["name"]), repr(r["name"])
