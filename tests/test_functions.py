"""Cleaning rules on small hand-built columns, odd values included."""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from haulwise.functions import (
    coerce_numeric,
    duration_days,
    normalize_header,
    normalize_order_class,
    parse_dayfirst,
    repair_year,
    strip_accents,
    unicode_trim,
    validate_month,
    with_equipment_key,
    with_parsed_date,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_accents(spark):
    values = ["Año", "Duración", "ñ", "é", "plain text, 12!", None, "Ça va"]
    assert apply(spark, strip_accents, values) == ["Ano", "Duracion", "n", "e", "plain text, 12!", None, "Ca va"]
    values += ["한글 año", "각가\n한", "ො", "\U0001d15e", "\U0001f600ñ"]
    marks_dropped = ["".join(x for x in unicodedata.normalize("NFD", v) if unicodedata.category(x) != "Mn") for v in values if v]
    assert [v for v in apply(spark, strip_accents, values) if v] == marks_dropped
    twice = apply(spark, lambda c: strip_accents(strip_accents(c)), values)
    assert twice == apply(spark, strip_accents, values)


def test_unicode_trim(spark):
    values = ["　x\xa0", "\t a b \n", "ab", "", None, "\xa0"]
    assert apply(spark, unicode_trim, values) == ["x", "a b", "ab", "", None, ""]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Año", "ano"),
        ("Días OM", "dias_om"),
        ("Peso - Neto", "peso__neto"),
        ("Peso Neto (t)", "peso_neto_t"),
        ("Fecha de Movimiento", "fecha_de_movimiento"),
        ("  FECHA Inicio ", "fecha_inicio"),
        ("%%", ""),
    ],
)
def test_normalize_header(spark, raw, expected):
    assert apply(spark, normalize_header, [raw]) == [expected]


CANONICAL = [
    ("TM-101", "101"),
    ("tm_101", "101"),
    ("TM101", "TM101"),
    ("T-01", "T01"),
    ("ABC 123", "ABC"),
    ("Camión 7", "CAMION"),
    ("--", ""),
    ("# ?", "#?"),
    ("한 -", "\u1112\u1161\u11ab"),
    (None, ""),
    ("Tractomula 10234", "TRACTOMULA"),
    (" TM-10234\xa0", "10234"),
    ("\ttm - 500", "500"),
    ("S/N", "SN"),
    ("0010234", "0010234"),
    ("a-b", "AB"),
]


def keys(spark, raws):
    return [r.k for r in with_equipment_key(one_column(spark, raws), "v", "k").collect()]


def test_equipment_key(spark):
    assert keys(spark, [r for r, _ in CANONICAL]) == [e for _, e in CANONICAL]


def test_no_combining_mark_stays(spark):
    """Also marks that are newer than the tables of the Java runtime."""
    marks = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Mn"]
    assert set(apply(spark, strip_accents, [f"a{m}b" for m in marks])) == {"ab"}


def test_canonical_key_ignores_case_accents_and_padding(spark):
    variants = ["tm-1023", "TM-1023", " Tm-1023 ", "TM-1023　"]
    assert set(keys(spark, variants)) == {"1023"}
    assert keys(spark, ["Tractomulá 9", "TRACTOMULA 9"]) == ["TRACTOMULA"] * 2


def test_normalize_order_class(spark):
    values = ["pmm1", " PMM2", "PMM 1", None, "Pmm1\t"]
    assert apply(spark, normalize_order_class, values) == ["PMM1", "PMM2", "PMM 1", None, "PMM1"]


DATES = [
    ("03/04/2021", dt.datetime(2021, 4, 3)),
    ("31/02/2021", None),
    ("00/01/2021", None),
    ("2021-04-03", dt.datetime(2021, 4, 3)),
    ("4/3/2021 06:15", dt.datetime(2021, 3, 4, 6, 15)),
    ("2021-04-03T10:20:30", dt.datetime(2021, 4, 3, 10, 20, 30)),
    (" 2021-4-3 ", dt.datetime(2021, 4, 3)),
    ("sin fecha", None),
    ("", None),
    (None, None),
    ("2021/04/03", None),
    ("03-04-2021", None),
    ("24/12/2021 25:00", None),
    ("2023-12-02 09:35:00.000000", dt.datetime(2023, 12, 2, 9, 35)),
    ("2/12/2023 9:35:07.25", dt.datetime(2023, 12, 2, 9, 35, 7, 250000)),
    ("2023-12-02 09:35:00.", None),
    ("2023-12-02 09:35:00.1234567", None),
    ("2023-12-02 09:35.5", None),
]


def test_parse_dayfirst(spark):
    raws = [r for r, _ in DATES]
    expected = [e for _, e in DATES]
    assert apply(spark, parse_dayfirst, raws) == expected
    staged = with_parsed_date(one_column(spark, raws), "v", "ts").select("ts").collect()
    assert [r[0] for r in staged] == expected


SPLITS = [
    ("03/2021", (3.0, 2021.0)),
    ("2021-03", (3.0, 2021.0)),
    ("marzo", (3.0, None)),
    ("enero 2021", (1.0, 2021.0)),
    ("Marzo 2021", (3.0, 2021.0)),
    ("3.202", (3.0, 202.0)),
    ("3.2021", (3.0, 2021.0)),
    ("13/2021", (13.0, 2021.0)),
    ("3", (3.0, None)),
    ("2021-03-15", (3.0, 2021.0)),
    ("sin mes", (None, None)),
    (None, (None, None)),
    ("foo 2021", (None, None)),
]


NUMBERS = [
    ("1e3", 1000.0),
    ("3.341e1", 33.41),
    ("-2.5", -2.5),
    (".5", 0.5),
    (" 12 ", 12.0),
    ("1,5", None),
    ("1d", None),
    ("NaN", None),
    ("Infinity", None),
    ("", None),
    ("33.4 t", None),
    ("n/d", None),
    (None, None),
    ("33410", 33410.0),
]


def test_coerce_numeric(spark):
    assert apply(spark, coerce_numeric, [r for r, _ in NUMBERS]) == [e for _, e in NUMBERS]


def test_duration_days(spark):
    rows = [
        ("01/01/2021 23:00", "02/01/2021 01:00", 0.0),
        ("01/01/2021 10:00", "01/01/2021 09:00", -1.0),
        ("04/01/2021", "06/01/2021", 2.0),
        ("04/01/2021", None, None),
        ("sin fecha", "06/01/2021", None),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "a string, b string")
    got = [r[0] for r in df.select(duration_days(parse_dayfirst("a"), parse_dayfirst("b"))).collect()]
    assert got == [r[2] for r in rows]


def test_repair_year(spark):
    values = ["2021", "202", "21", "1999", "2101", "199", "999", " 2021", "", None, "2021.7", "201.5"]
    got = apply(spark, lambda c: repair_year(coerce_numeric(c)), values)
    assert got == [2021, 2020, None, None, None, None, None, 2021, None, None, 2021, 2015]


def test_validate_month(spark):
    got = apply(spark, validate_month, [0.0, 13.0, 3.5, 12.0, 1.0, None, 12.5], "double")
    assert got == [None, None, 3, 12, 1, None, None]
