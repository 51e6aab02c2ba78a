import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wideml.functions.parse import parsed_double, parsed_numbers
from wideml.functions.split import fold_of, hash_bucket, part_of


def test_strict_decimal_parsing(spark):
    cases = {
        "abc": None, " 1.5 ": 1.5, "": None, " ": None, "NaN": None, "1d": None,
        "1,5": None, "0x1F": None, "+2": 2.0, "\t0": 0.0, "1e999": None, ".5": 0.5,
        "5.": 5.0, "-3.25e2": -325.0, "0.00.0": None, "Infinity": None, "1.0\n": None,
        "?": None, "-": None, "null": None, "  172  ": 172.0, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r["x"]: r["v"] for r in df.select("x", parsed_double(F.col("x")).alias("v")).collect()}
    assert got == cases


def _bucket(text, modulus):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % modulus


def test_hash_split_matches_md5_and_ignores_partitioning(spark):
    keys = [1, 2, 3, 1000022, 4611686019427387913, 987654321]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for d in (df, df.repartition(5)):
        rows = d.select(
            "k",
            hash_bucket(F.lit(1000), F.col("k")).alias("b"),
            part_of(F.lit(1000), F.col("k")).alias("p"),
            fold_of(F.lit(987), F.col("k")).alias("f"),
        ).collect()
        for r in rows:
            b = _bucket(f"1000:{r['k']}", 10000)
            assert r["b"] == b
            assert r["p"] == ("train" if b < 7000 else "test")
            assert r["f"] == _bucket(f"fold:987:{r['k']}", 5)


def test_arrays_of_texts_parse_like_columns(spark):
    texts = ["abc", " 1.5 ", "", "NaN", "1d", "1,5", "0x1F", "+2", "\t0", "1e999", ".5", "5.", "-3.25e2", "Infinity", "1.0\n", "-", "٣", None, " 1.5 "]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, x string")
    expected = [r.v for r in df.select("k", parsed_double(F.col("x")).alias("v")).orderBy("k").collect()]
    got = parsed_numbers(pa.array(texts))
    assert [None if np.isnan(v) else v for v in got.tolist()] == expected
    assert len(parsed_numbers(pa.array([], pa.string()))) == 0
