"""Laws of the facts and randomized brute-force checks of the cleaning rules."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from haulwise.functions import (
    coerce_numeric,
    normalize_header,
    parse_dayfirst,
    with_equipment_key,
)
from haulwise.operators import monthly as M
from haulwise.plans.common import dated_orders, weighings

from compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def fact(spark, small_dir):
    return M.monthly_fact(weighings(spark, small_dir), dated_orders(spark, small_dir))


def test_fact_conserves_rows_and_tonnage(spark, small_dir, fact):
    w = weighings(spark, small_dir)
    totals = fact.agg(F.sum("dias_registros"), F.sum("om_total"), F.sum("toneladas_total")).collect()[0]
    assert totals[0] == spark.read.parquet(f"{small_dir}/pesajes.parquet").count()
    assert totals[1] == spark.read.parquet(f"{small_dir}/ordenes.parquet").count()
    assert math.isclose(totals[2], w.agg(F.sum("toneladas")).collect()[0][0], rel_tol=1e-9)
    assert fact.where(F.col("om_pmm1") + F.col("om_pmm2") > F.col("om_total")).count() == 0


def test_clean_rows_have_one_dimension_row(fact):
    clean = M.monthly_fact_clean(fact)
    dim = M.equipment_dimension(clean)
    assert dim.count() == dim.select("equipo").distinct().count() == dim.select("equipo_id").distinct().count()
    assert clean.join(dim, ["equipo", "equipo_id"], "left_anti").count() == 0
    assert clean.where((F.col("toneladas_total") <= 0) | (F.col("equipo") == "")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir, fact):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = M.monthly_fact(weighings(spark, small_dir), dated_orders(spark, small_dir))
        ok, why = same_rows(spark_rows(other), spark_rows(fact))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert ok, why


# ----------------------------------------------------------- brute force

def py_strip(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def py_key(raw):
    if raw is None:
        return ""
    s = py_strip(raw).upper().strip()
    tokens = re.findall(r"[A-Z0-9]+", s)
    if not tokens:
        return re.sub(r"[\s_-]", "", s)
    longest = max(tokens, key=len)
    return longest if len(longest) >= 3 else "".join(tokens)


def py_number(raw):
    if raw is None:
        return None
    t = raw.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_date(raw):
    if raw is None:
        return None
    t = raw.strip()
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?", t)
    if m:
        d, mo, y = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?", t)
        if not m:
            return None
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.datetime(y, mo, d, int(m[4] or 0), int(m[5] or 0), int(m[6] or 0), int((m[7] or "0").ljust(6, "0")))
    except ValueError:
        return None


def py_header(raw):
    s = py_strip(raw).strip().lower()
    return re.sub(r"[^a-z0-9_]", "", re.sub(r"\s+", "_", s))


# Random texts over the characters the raw cells use, plus odd ones (made up
# for the test, not real vehicle or date values).
ALPHABET = list("TMtm-_ /.:#?,eE+019234 ") + ["\t", "\xa0", "　", "á", "Ñ", "ü", "ß", "Tractomula", "sin"]


def random_texts(n: int, seed: int, min_len: int = 0, max_len: int = 12) -> list:
    rnd = random.Random(seed)
    out = [None]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(min_len, max_len))))
    return out


def random_dates(n: int, seed: int) -> list:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        d, m, y = rnd.randint(0, 32), rnd.randint(0, 13), rnd.choice([2020, 2021, 2024, 1999])
        time = rnd.choice(["", f" {rnd.randint(0, 25)}:{rnd.randint(0, 61):02d}", f"T{rnd.randint(0, 23)}:00:{rnd.randint(0, 60):02d}", f" 7:05:09.{rnd.randint(0, 9999999)}"])
        form = rnd.choice([f"{d}/{m}/{y}", f"{d:02d}/{m:02d}/{y}", f"{y}-{m}-{d}", f"{y}-{m:02d}-{d:02d}", f"{d}-{m}-{y}"])
        pad = rnd.choice(["", " ", "\t"])
        out.append(pad + form + time + pad)
    return out


def compare(spark, fn, py, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(fn(F.col("v"))).collect()]
    bad = [(v, g, py(v)) for v, g in zip(values, got) if g != py(v)]
    assert not bad, bad[:5]


def test_canonical_key_matches_brute_force(spark):
    texts = random_texts(1500, 1)
    table = spark.createDataFrame([(v,) for v in texts], "v string")
    assert [r.k for r in with_equipment_key(table, "v", "k").collect()] == [py_key(v) for v in texts]


def test_coerce_numeric_matches_brute_force(spark):
    compare(spark, coerce_numeric, py_number, random_texts(1500, 2, max_len=6))


def test_parse_dayfirst_matches_brute_force(spark):
    compare(spark, parse_dayfirst, py_date, random_dates(1500, 3))


def test_normalize_header_matches_brute_force(spark):
    texts = [t for t in random_texts(1000, 4) if t is not None]
    compare(spark, normalize_header, py_header, texts)
