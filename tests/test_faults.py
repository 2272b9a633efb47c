"""Fault names against all pairs of texts; returns and dimensions on made-up orders."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from haulwise.operators import faults as A
from haulwise.plans.faults import write_failure_star
from haulwise.schemas import DATED_ORDERS
from haulwise.sources.versions import current_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_similar_texts_are_all_found(spark):
    """Short and long words with up to four typing errors."""
    r = random.Random(3)
    texts = {"", "A", "AB", "LUZ", "LUX"}
    for n in [4, 5, 7, 8, 9, 11, 12, 15, 23, 40] * 3:
        word = "".join(r.choice("ABC ") for _ in range(n))
        for _ in range(12):
            typed = list(word)
            for _ in range(r.randint(0, 4)):
                k = r.randrange(len(typed) + 1)
                typed[k : k + r.randint(0, 1)] = r.choice(["", "A", "X"])
            texts.add("".join(typed))
    texts = dict(enumerate(texts))
    expected = {
        (a, b)
        for a, x in texts.items()
        for b, y in texts.items()
        if a < b and abs(len(x) - len(y)) <= 2 and edits(x, y) <= min(2, min(len(x), len(y)) // 4)
    }
    found = A.similar_texts(spark.createDataFrame(list(texts.items()), "id long, text string")).collect()
    assert {(min(p), max(p)) for p in found} == expected and len(expected) > 100


def order(number, text, start="01/03/2021", end=None, vehicle="TM-1023", kind="PMM1", landed=1):
    return (number, vehicle, kind, start, end, text, "2021", "a.xlsx", dt.datetime(2021, 5, landed))


def test_fault_names(spark):
    texts = ["Fuga hidráulica #12", "FUGA HIDRAULCA", "fuga  hidraulica", "LUZ", "LUX", "12", "--", None, "fuga hidraulca 7"]
    rows = [order(k, t) for k, t in enumerate(texts)] + [order(0, texts[0], landed=2), order(1, texts[0])]
    found = {r.descripcion: tuple(r)[1:] for r in A.fault_descriptions(spark.createDataFrame(rows, DATED_ORDERS)).collect()}
    leak = ("FUGA HIDRAULICA", 2, 4)
    assert found == {
        texts[0]: ("FUGA HIDRAULICA", *leak),
        texts[1]: ("FUGA HIDRAULCA", *leak),
        texts[2]: ("FUGA HIDRAULICA", *leak),
        texts[8]: ("FUGA HIDRAULCA", *leak),
        "LUZ": ("LUZ", "LUZ", 1, 1),
        "LUX": ("LUX", "LUX", 1, 1),
        "12": ("", "", 1, 2),
        "--": ("", "", 1, 2),
    }


def test_recurring_faults(spark):
    rows = [
        order(1, "frenos", "01/03/2021", "03/03/2021"),
        order(2, "frenos", "20/03/2021", "19/03/2021"),
        order(3, "frenos 2", "20/03/2021"),
        order(4, "frenos", "01/06/2021"),
        order(5, "frenos", "02/06/2021", vehicle="TM-77777"),
        order(6, "frenos", "03/06/2021", kind="PMM2"),
        order(7, "frenos", "sin fecha"),
        order(8, "luces"),
    ]
    orders = spark.createDataFrame(rows, DATED_ORDERS)
    found = A.recurring_faults(A.order_faults(orders, A.fault_descriptions(orders))).collect()
    assert {tuple(r) for r in found} == {("FRENOS", 5, 2, 2, 2.0), ("LUCES", 1, 1, 0, None)}


def test_dimensions_keep_their_ids(spark):
    out = tempfile.mkdtemp(prefix="haulwise-star-")
    first = [order(1, "frenos"), order(2, None, vehicle=None), order(3, "luces", "sin fecha")]
    more = [order(4, "alternador", "05/03/2021", vehicle="TM-00001"), order(1, "frenos", landed=3)]
    before = {r.orden: r for r in write_failure_star(spark.createDataFrame(first, DATED_ORDERS), out).collect()}
    after = {r.orden: r for r in write_failure_star(spark.createDataFrame(first + more, DATED_ORDERS), out).collect()}
    assert set(after) == {1, 2, 3, 4}
    assert all((after[k].equipo_id, after[k].falla_id) == (r.equipo_id, r.falla_id) for k, r in before.items())
    assert (after[2].equipo, after[2].falla, after[2].falla_id) == ("", None, 0)
    for key in ("equipo", "falla"):
        issued = [tuple(r) for r in current_table(spark, f"{out}/dim_{key}").collect()]
        assert len(issued) == len(set(dict(issued))) == len({name for _, name in issued})
    dates = {r.fecha for r in current_table(spark, f"{out}/dim_fecha").collect()}
    assert dates == {dt.date(2021, 3, 1), dt.date(2021, 3, 5)}
