"""Finding personal data with patterns and a semi-Markov conditional random field.

Four patterns give the certain spans: e-mail addresses, IPv4 addresses, payment cards
and international phone numbers.  A segment model then looks at the rest of the text
near digits and at signs.  It scores whole candidate spans (how many digits, which
separators, does the checksum hold) and picks the best set of non-overlapping spans,
so it also finds written variants such as ``ann [at] example [dot] org`` or a phone
number without its country code.  The model learns from the certain spans of a
bounded sample of documents, each shown as it stands and in such variants.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents and passages that the segment model learns from, at most.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES = 1000, 400
#: Longest span in tokens, and how much likelier than no span a found span must be (log odds).
MAX_TOKENS, MARGIN = 24, 2.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r"@|[\[({]at[\])}]", re.I)
_TRIGGER = re.compile(r"[0-9@]|[\[({]at[\])}]", re.I)
_GOES_ON = re.compile(r"[\w@\])}]|[.-]\w|\s?[\[({](?:at|dot|\.)[\])}]", re.I)
_TOKEN = re.compile(r"[^\W_]+|\s+|[^\w\s]|_")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by kind and then start; failing matches are dropped, not retried."""
    out: list[Span] = []
    end = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            out.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def covered_parts(spans: list[Span]) -> list[tuple[int, int]]:
    """The parts of a text that spans cover, in order and apart from each other."""
    parts: list[tuple[int, int]] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if parts and a < parts[-1][1]:
            parts[-1] = (parts[-1][0], max(b, parts[-1][1]))
        else:
            parts.append((a, b))
    return parts


def passages(text: str, taken: list[Span], reach: int = 48) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs outside ``taken`` spans, each with its surroundings."""
    covered = covered_parts(taken)
    k, start, stop = 0, -1, -1
    for m in _TRIGGER.finditer(text):
        at = m.start()
        while k < len(covered) and covered[k][1] <= at:
            k += 1
        if k < len(covered) and covered[k][0] <= at:
            continue
        if at > stop:
            if start >= 0:
                yield start, stop
            start = max(0, at - reach, stop)
        stop = min(len(text), at + reach)
    if start >= 0:
        yield start, stop


def _possible(kind: str, span: str) -> bool:
    """Whether a span has the parts that every way of writing this kind has."""
    if _AT.search(span):
        return kind == "email"
    digits = re.findall(r"[0-9]", span)
    if kind == "card":
        return 15 <= len(digits) <= 19 and "," not in span and _luhn("".join(digits))
    parts = re.findall(r"[0-9]+", span)
    if kind == "phone":
        grouped = span[0] == "+" or len(parts) >= 3 and len(parts[0]) >= 3 and len(parts[-1]) >= 4
        return 9 <= len(digits) <= 15 and grouped and not re.search(r"[^0-9 ().+/-]", span)
    return kind == "ip" and len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts) and "." in span


def _features(span: str, before: str, after: str) -> list[str]:
    digits = "".join(c for c in span if "0" <= c <= "9")
    marks = "".join(sorted({c for c in span if not c.isalnum()}))
    parts = re.findall(r"[0-9]+", span)
    words = re.findall(r"[^\W\d_]+", span)
    at = bool(_AT.search(span))
    out = [
        "any",
        f"digits {min(len(digits), 20)}",
        f"runs {min(len(parts), 6)}",
        f"marks {marks[:8]}",
        f"first {'digit' if span[0].isdigit() else 'letter' if span[0].isalpha() else span[0]}",
        f"address {at} {min(len(words), 6)}",
        f"cut {before in _LOCAL} {bool(_GOES_ON.match(after))}",
    ]
    if at:
        out.append(f"dotted {'.' in span[_AT.search(span).end():] or 'dot' in span.lower()}")
    elif words:
        out.append("words")
    if len(digits) in (7, 10, 11) and not words:
        out.append(f"last runs {'-'.join(str(len(p)) for p in parts[-3:])}")
    return out


def _candidates(text: str, closed: list[tuple[int, int]] = ()) -> tuple[list[int], list[tuple[int, int, list[str], list[str]]]]:
    """Token boundaries of a passage and its candidate spans with possible kinds and features.

    ``closed`` parts, in order and apart from each other, are in no candidate.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    cuts = [a for a, _ in tokens] + [len(text)]
    spans = []
    k = 0
    for i, (a, _) in enumerate(tokens):
        while k < len(closed) and closed[k][1] <= a:
            k += 1
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        limit = closed[k][0] if k < len(closed) else len(text)
        for j in range(i + 1, min(len(tokens), i + MAX_TOKENS) + 1):
            b = cuts[j]
            span = text[a:b]
            if b > limit or "\n" in span:
                break
            if not span[-1].isalnum():
                continue
            if kinds := [k for k in KINDS if _possible(k, span)]:
                spans.append((i, j, kinds, _features(span, text[a - 1 : a], text[b : b + 6])))
    return cuts, spans


class SegmentModel:
    """Semi-Markov conditional random field: a weight for each kind and whole-span feature."""

    def __init__(self, weights: dict[str, float] | None = None) -> None:
        self.weights = defaultdict(float, weights or {})

    def score(self, kind: str, features: list[str]) -> float:
        w = self.weights
        return sum(w.get(f"{kind} {f}", 0.0) for f in features)

    def best(self, text: str, closed: list[tuple[int, int]] = ()) -> list[Span]:
        """The likeliest set of spans outside ``closed`` ones: text left out scores nothing, a span its weights."""
        cuts, spans = _candidates(text, closed)
        ending = defaultdict(list)
        for i, j, kinds, features in spans:
            kind, score = max(((k, self.score(k, features)) for k in kinds), key=lambda x: x[1])
            if score > MARGIN:
                ending[j].append((i, kind, score))
        if not ending:
            return []
        total, back = [0.0] * len(cuts), [None] * len(cuts)
        for j in range(1, len(cuts)):
            total[j] = total[j - 1]
            for i, kind, score in ending[j]:
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (i, kind)
        found, j = [], len(cuts) - 1
        while j > 0:
            if back[j]:
                i, kind = back[j]
                found.append((kind, cuts[i], cuts[j]))
                j = i
            else:
                j -= 1
        return found[::-1]

    def learn(self, examples: list[tuple[str, list[Span]]], rounds: int = 6, rate: float = 0.3, decay: float = 1e-3) -> None:
        """Gradient steps on the likelihood of the marked spans of each example."""
        ready = []
        for text, marked in examples:
            cuts, spans = _candidates(text)
            gold = {(cuts.index(a), cuts.index(b)): kind for kind, a, b in marked if a in cuts and b in cuts}
            ready.append((len(cuts), spans, gold))
        order = random.Random(5)
        for _ in range(rounds):
            order.shuffle(ready)
            for n, spans, gold in ready:
                scored = [(i, j, k, f, self.score(k, f)) for i, j, kinds, f in spans for k in kinds]
                starting, ending = defaultdict(list), defaultdict(list)
                for s in scored:
                    starting[s[0]].append(s)
                    ending[s[1]].append(s)
                ahead, behind = [0.0] * n, [0.0] * n
                for j in range(1, n):
                    ahead[j] = _log_sum([ahead[j - 1], *(ahead[s[0]] + s[4] for s in ending[j])])
                for i in range(n - 2, -1, -1):
                    behind[i] = _log_sum([behind[i + 1], *(behind[s[1]] + s[4] for s in starting[i])])
                for i, j, kind, features, score in scored:
                    step = (gold.get((i, j)) == kind) - math.exp(min(0.0, ahead[i] + score + behind[j] - ahead[-1]))
                    if abs(step) > 1e-3:
                        for f in features:
                            w = self.weights[f"{kind} {f}"]
                            self.weights[f"{kind} {f}"] = w + rate * (step - decay * w)


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _variants(kind: str, span: str) -> list[str]:
    """The same piece of personal data as people also write it."""
    if kind == "email":
        name, _, host = span.partition("@")
        return [f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name}(at){host}", f"{name} @ {host}"]
    if kind == "ip":
        return [span.replace(".", "[.]")]
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "card":
        fours = [digits[k : k + 4] for k in range(0, len(digits), 4)]
        return [mark.join(fours) for mark in (" ", "-", ".")]
    area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}"] if area else []


def learn_segment_model(passage_rows: list[tuple[str, list[Span]]]) -> SegmentModel:
    """Fit a model to passages with their certain spans; every span is also shown in its variants."""
    examples = []
    for text, marked in passage_rows:
        examples.append((text, marked))
        if len(marked) == 1:
            kind, a, b = marked[0]
            for other in _variants(kind, text[a:b]):
                examples.append((text[:a] + other + text[b:], [(kind, a, a + len(other))]))
    model = SegmentModel()
    model.learn(examples)
    return model


def _sample_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch["text"].to_pylist():
            spans = certain_spans(text or "")
            for a, b in passages(text or "", []):
                if b - a <= 400:
                    inside = [f"{k}:{s - a}:{e - a}" for k, s, e in spans if a <= s and e <= b]
                    out.append((text[a:b], ",".join(inside)))
        yield pa.record_batch([pa.array([r[k] for r in out], pa.string()) for k in (0, 1)], names=["passage", "spans"])


def _parse(spans: str) -> list[Span]:
    return [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in spans.split(",") if s)]


def fit_segment_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SegmentModel:
    """Learn from at most ``SAMPLE_PASSAGES`` passages of ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of the id.

    The hashes are chosen first, so that only chosen texts leave their partition.
    """
    able = docs.where(F.col(text_column).rlike("[0-9@]")).select(
        F.xxhash64(id_column).alias("pick"), F.col(text_column).alias("text")
    )
    picks = able.select("pick").distinct().orderBy("pick").limit(SAMPLE_DOCUMENTS)
    rows = (
        able.join(F.broadcast(picks), "pick", "left_semi")
        .groupBy("pick")
        .agg(F.min("text").alias("text"))
        .mapInArrow(_sample_passages, "passage string, spans string")
        .orderBy(F.xxhash64("passage"), "passage")
        .limit(SAMPLE_PASSAGES)
        .collect()
    )
    return learn_segment_model([(r.passage, _parse(r.spans)) for r in rows])


def _finder(weights: dict[str, float]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SegmentModel(weights)
        rank = {k: n for n, k in enumerate(KINDS)}

        def joined(spans: list[Span]) -> str:
            return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (rank[s[0]], s[1])))

        for batch in batches:
            counts, digests, everything = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                certain = certain_spans(text)
                more, closed = [], covered_parts(certain)
                begins, ends = [s for s, _ in closed], [e for _, e in closed]
                for a, b in passages(text, certain):
                    inside = closed[bisect_right(ends, a) : bisect_left(begins, b)]
                    inside = [(s - a, e - a) for s, e in inside]
                    more += [(k, s + a, e + a) for k, s, e in model.best(text[a:b], inside)]
                counts.append([sum(s[0] == k for s in certain) for k in KINDS])
                digests.append(hashlib.sha256(joined(certain).encode()).hexdigest())
                everything.append(joined(certain + more))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.record_batch(
                [batch["id"], *columns, pa.array(digests, pa.string()), pa.array(everything, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return find


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: SegmentModel | None = None
) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: ``doc_id``, the number of certain spans of each kind
    (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (digest of the
    certain spans) and ``spans``: all spans as ``kind:start:end``, in code points with
    the end exclusive, joined by commas.  A null text counts as empty and has no spans;
    repeated rows repeat their result; an empty table gives an empty result; other
    columns are ignored.  Without ``model``, one is fitted to ``docs``.
    """
    model = model or fit_segment_model(docs, id_column, text_column)
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _finder(dict(model.weights)), f"doc_id bigint, {counts}, base_sha256 string, spans string"
    )
