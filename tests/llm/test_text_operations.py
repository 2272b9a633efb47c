"""Mixing, boilerplate, contamination, licences, personal data and chat formatting on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulwise.llm import boilerplate, chat, contamination, licenses, mixing
from haulwise.llm.license_texts import LICENSES
from haulwise.llm.personal_data import SegmentModel, certain_spans, find_personal_data, learn_segment_model, passages


def test_mixture_uses_every_document_and_repeats_small_sources(spark, words):
    docs = [(k, " ".join(words(k, 50)), "big" if k < 180 else f"s{k % 2}") for k in range(220)]
    got = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), evenness=0.95).toPandas()
    assert got.doc_id.nunique() == 220
    share = got.groupby("source").tokens.sum() / got.tokens.sum()
    weight = got.groupby("source").weight.first()
    assert (share - weight).abs().max() < 0.02
    uses = got.groupby("doc_id").size()
    assert uses.max() <= mixing.MOST_REPEATS + 1 and uses[uses.index < 180].max() == 1


def test_boilerplate_is_dropped_per_host(spark, words):
    pages = [(k, "\n".join(["menu", " ".join(words(k, 9)), ""]), "a") for k in range(20)]
    pages += [(100 + k, "\n".join(["menu", "copied page"]) if k else "menu", "b") for k in range(20)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[3].text == " ".join(words(3, 9)) + "\n" and rows[3].dropped_lines == 1
    assert rows[105].text == "menu\ncopied page" and rows[105].dropped_lines == 0


def test_boilerplate_is_dropped_at_any_share_of_a_host(spark):
    every = {"on a fifth": 5, "on 2 %": 50, "on 0.5 %": 200, "on 0.2 %": 500, "on 0.08 %": 1250}
    pages = [(k, "\n".join([f"page {k}", *(line for line, n in every.items() if k % n == 0)]), "large") for k in range(10_000)]
    pages += [(10_000 + k, f"page {k}" + "\non four pages" * (k < 4) + "\non five pages" * (k < 5), "small") for k in range(40)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    left = got.select(F.explode(F.split("text", "\n")).alias("line")).where("line like 'on %'").groupBy("line").count()
    assert {tuple(r) for r in left.collect()} == {("on 0.08 %", 8), ("on four pages", 4)}


def test_benchmark_passages_are_found_where_similar_enough(spark, words):
    item = words(1, 60)
    changed = item[:30] + ["other"] + item[31:]
    docs = {
        1: words(2, 80) + item + words(3, 80),
        2: words(4, 10) + changed + words(5, 10),
        3: words(6, 50) + item[:25] + words(7, 50),
        4: words(8, 200),
        5: ["Short", "item"],
        6: ["short", "item", "here", "short"],
    }
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in docs.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "short item"), (3, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in contamination.find_benchmark_passages(docs, items).collect()}
    assert got == {(1, 1): (1.0, 80), (2, 1): (round(51 / 61, 3), 10), (5, 2): (1.0, 0), (6, 2): (1.0, 0)}


def test_benchmark_passages_at_the_limit_are_found_whatever_their_fingerprints(spark, words):
    seeds = [48, 134, 188, 213, 219, 417, 422, 522]
    items = spark.createDataFrame([(k, " ".join(words(k, 18))) for k in seeds], "item_id long, text string")
    docs = spark.createDataFrame([(k, " ".join(words(k, 16) + words(k + 100_000, 2))) for k in seeds], "doc_id long, text string")
    got = contamination.find_benchmark_passages(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in got) == [(k, k, 0.75) for k in seeds]


def test_licence_in_another_wording(spark):
    mit = "Copyright (c) 2020 Somebody\n\n" + LICENSES["MIT"].upper().replace("SUBLICENSE", "SUB-LICENSE").replace("\n", "  \n")
    docs = [(1, mit), (2, mit + " and more"), (3, "Some text.\nReleased under the MIT licence\n"), (4, "no terms")]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), licenses.known_licenses(spark))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "MIT", "text"), (3, "MIT", "line")]


def test_long_licences_in_any_layout(spark):
    names = "Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 CC0-1.0 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-SA-4.0".split()
    docs = []
    for name in names:
        text = LICENSES[name]
        parts = [p if re.search(r"(?mi)^\W*copyright (\(c\)|\[)", p) else textwrap.fill(" ".join(p.split()), 61, break_on_hyphens=False) for p in re.split(r"\n\s*\n", text)]
        docs += [(name, text), (name + " wrapped", "\n\n".join(parts)), (name + " cut", text[: len(text) // 2])]
    old = LICENSES["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307 ")
    docs += [("GPL-2.0 old", old), ("Apache-2.0 terms", LICENSES["Apache-2.0"].split("END OF TERMS")[0])]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id string, text string"), licenses.known_licenses(spark))
    expected = {(d, d.split()[0], "text") for d, _ in docs if not d.endswith(" cut")}
    assert {tuple(r) for r in found.collect() if r.scope == "text"} == expected


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_certain_spans_equal_plain_patterns():
    r = random.Random(1)
    parts = ["1", "25", "0", "a", "b.c", ".", "@", "@a.b", "+", "-", " ", "(", "é", "\n", "_", "1.2.3.4", "256"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 14)))
        plain = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text)]
        plain = [
            s for s in plain
            if s[0] == "email"
            or s[0] == "ip" and all(int(x) <= 255 for x in text[s[1] : s[2]].split("."))
            or s[0] == "phone" and 8 <= len(re.sub("[^0-9]", "", text[s[1] : s[2]])) <= 15
        ]
        assert [s for s in certain_spans(text) if s[0] != "card"] == plain


def test_segment_model_finds_written_variants():
    """Made-up contact details teach the model and test it."""
    r = random.Random(2)
    rows = []
    for k in range(60):
        detail = [f"ann.{k}@mail{k}.example.com", f"+1 ({r.randint(200, 999)}) 555-{r.randint(1000, 9999)}", "nothing 12 here"][k % 3]
        text = f"some words before {detail} and some after"
        rows += [(text[a:b], [(n, s - a, e - a) for n, s, e in certain_spans(text)]) for a, b in passages(text, [])]
    model = SegmentModel(learn_segment_model(rows).weights)

    def found(text: str) -> list[str]:
        return [text[a:b] for _, a, b in model.best(text)]

    assert found("please call (415) 555-2671 today") == ["(415) 555-2671"]
    assert found("write to bob(at)example.org please") == ["bob(at)example.org"]
    assert found("version 1.2.3 of 2021-05-06 cost 1,234,567.89") == []


def test_events_fold_into_final_messages(spark):
    """A made-up log with a streamed answer, an edit and two regenerations."""
    log = [
        (1, 1, 0, "user", "message", "Hi <|end|>\n\\"),
        (1, 2, 1, "assistant", "delta", "Hel"), (1, 3, 1, "assistant", "delta", "lo"),
        (1, 4, 2, "user", "message", "dropped by the next line"),
        (1, 5, 1, "assistant", "regenerate", None), (1, 6, 1, "assistant", "delta", "Good "), (1, 7, 1, "assistant", "delta", "day"),
        (1, 8, 2, "user", "message", "Bye"), (1, 9, 2, "user", "edit", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, event string, text string")
    row = chat.format_conversations(events).select(
        "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).first()
    assert [tuple(t) for t in row.turns] == [("user", "Hi <|end|>\n\\"), ("assistant", "Good day"), ("user", "")]
    assert row.learned == "Good day"
    assert chat.format_conversations(events.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "\\", "<|", "\\<|text|>\\\\", "a\n<\\|b", "<<||end|>\n"])
def test_escape_round_trip(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(chat.escape(F.col("t")).alias("e"), chat.unescape(chat.escape(F.col("t"))).alias("u")).first()
    assert row.u == text and "<|" not in row.e


def test_near_copies_keep_their_lines(spark, words):
    """Six near copies of a long page among others that share a menu: the menu goes, the page stays."""
    page = [" ".join(words(500 + k, 12)) for k in range(20)]
    docs = [(k, "\n".join([*page[:9], f"version {k} of this page as it was then", *page[9:], "site menu"])) for k in range(6)]
    docs += [(10 + k, "\n".join([*(" ".join(words(900 + 9 * k + i, 12)) for i in range(8)), "site menu"])) for k in range(60)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame([(*d, "a") for d in docs], "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {k: text.removesuffix("\nsite menu") for k, text in docs}


@pytest.mark.parametrize("budget", [None, 40_000, 200_000])
def test_no_document_repeats_too_often(spark, words, budget):
    docs = [(k, " ".join(words(k, 50)), "big" if k < 400 else f"s{k % 3}") for k in range(420)]
    got = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), budget=budget).toPandas()
    assert got.groupby("doc_id").size().max() <= mixing.MOST_REPEATS
    assert abs(got.tokens.sum() / min(budget or got.tokens.sum(), 4 * 21_000) - 1) < 0.05


def test_an_article_with_a_licence_below_is_no_licence(spark):
    """Also in a script other than Latin, and a long text takes little time."""
    article = "Это статья о грузовиках.\nОна не о лицензиях.\n"
    mit = "Copyright (c) 2020 Somebody\n" + LICENSES["MIT"]
    docs = [(1, article + mit), (2, "* " + mit), (3, article * 12_000 + mit), (4, "--\n© Кто-то\n" + LICENSES["MIT"])]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), licenses.known_licenses(spark))
    assert sorted(r.doc_id for r in found.collect() if r.scope == "text") == [2, 4]


def test_known_texts_of_any_wording_are_found(spark):
    known = spark.createDataFrame([("house", "line", "Free for all uses.")], "license string, scope string, text string")
    docs = spark.createDataFrame([(1, "A text.\nfree for ALL uses"), (2, "Nothing here")], "doc_id long, text string")
    assert [tuple(r) for r in licenses.find_licenses(docs, known).collect()] == [(1, "house", "line")]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def test_personal_data_digests_equal_plain_patterns(spark):
    """Made-up details in short texts and in one long access log."""
    r = random.Random(4)
    card = next(c for k in range(10) if luhn(c := f"411111111111111{k}"))
    parts = ["ann@example.org", "10.0.0.1", "300.1.1.1", card, f"{card[:4]} {card[4:8]}-{card[8:]}", "4111111111111112", "+1 (415) 555-2671", "text", "7", "\n", "é"]
    texts = [" ".join(r.choice(parts) for _ in range(r.randint(0, 9))) for _ in range(200)] + [None]
    texts.append("\n".join(f"10.0.{k % 250}.{k % 199} - - [10/Jan/2021:10:{k % 60:02}:00] GET /p/{k} 200 {k * 7}" for k in range(10_000)))

    def digest(text: str) -> tuple:
        found = []
        for kind, pattern in (PATTERNS | {"card": r"[0-9]([\x20-]?[0-9])+"}).items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {
                    "email": True,
                    "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "phone": 8 <= len(digits) <= 15,
                    "card": 16 <= len(digits) <= 19 and luhn(digits),
                }
                if fits[kind]:
                    found.append((["email", "ip", "card", "phone"].index(kind), m.start(), f"{kind}:{m.start()}:{m.end()}"))
        spans = [s for *_, s in sorted(found)]
        return hashlib.sha256(",".join(spans).encode()).hexdigest(), set(spans)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        expected, spans = digest(texts[row.doc_id] or "")
        assert row.base_sha256 == expected and spans <= set(row.spans.split(",")), texts[row.doc_id]


def test_benchmark_passages_equal_those_of_every_window(spark):
    """Few different words, so that many windows are nearly similar enough."""
    r = random.Random(8)

    def text(n: int) -> list[str]:
        return [r.choice("abcdefgh") for _ in range(n)]

    items = {k: text(r.choice([1, 3, 4, 5, 9, 20, 30])) for k in range(12)}
    docs = {}
    for k in range(40):
        item = list(items[k % 12])
        if len(item) > 5 and k % 3:
            item[r.choice([0, -1, len(item) // 2])] = "x"
        docs[k] = text(r.randint(0, 12)) + item + text(r.randint(0, 12))

    def similarity(a: list[str], b: list[str]) -> float:
        one, two = (Counter(" ".join(x[i : i + 5]) for i in range(max(1, len(x) - 4))) for x in (a, b))
        return (one & two).total() / (one | two).total()

    expected = {}
    for d, words in docs.items():
        for i, item in items.items():
            found = [similarity(words[s : s + len(item)], item) for s in range(len(words) - len(item) + 1)]
            if max(found, default=0) >= 0.75:
                expected[d, i] = found
    tables = [spark.createDataFrame([(k, " ".join(w)) for k, w in rows.items()], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): r for r in contamination.find_benchmark_passages(*tables).collect()}
    assert got.keys() == expected.keys() and len(expected) > 40
    assert all(r.similarity == max(expected[pair]) == expected[pair][r.first_word] for pair, r in got.items())
