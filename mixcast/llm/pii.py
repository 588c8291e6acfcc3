"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other mentions (a card
number with a typing error, a phone number without its country code) are labelled by a conditional
random field: the mentions of a document are its nodes, with features of their shape and of the words
around them. Each mention is tied to the next one, and repeated or similar mentions are linked however
far apart they stand. Messages are passed along the links until
they stop changing; mentions that a pattern confirmed keep their label.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import map_slices, texts_of

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "")
# Messages that change by less have settled.
SETTLED = 1e-4
# Least probability of a kind for a mention to be reported.
CERTAIN = 0.9
# Digits (up to 39), dots (up to 7), and whether there are hyphens, brackets and spaces; two more for addresses.
SHAPES = 40 * 64 + 2
# Cells of the hashed words around mentions, and how many sightings the overall shares count as.
WORD_CELLS, PRIOR = 4096, 100
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_POSSIBLE = re.compile(r"[0-9@]")
# A mention: text around an @, a number in brackets and groups, or a run of digits, dots and hyphens.
_MENTION = re.compile(r"(?<![^\s@])[^\s@]{1,64}@[^\s@]{1,255}|\([0-9]{2,4}\) ?[0-9][0-9-]{4,}[0-9]|(?<![0-9A-Za-z.-])[0-9][0-9.-]{5,38}[0-9](?![0-9A-Za-z])")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of every pattern match: leftmost, not overlapping within a kind."""
    found: list[Span] = []
    if not _POSSIBLE.search(text):
        return found
    over, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > over and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (m := _DOMAIN.match(text, at)):
            found.append((begin, 0, m.end()))
            over = m.end()
        at = text.find("@", max(at + 1, over))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(text: str) -> int:
    """A number for the form of a mention: its digits and separators, or an address."""
    if "@" in text:
        return SHAPES - 2 + ("." in text.partition("@")[2])
    digits = sum(c.isdigit() for c in text)
    return min(39, digits) * 64 + min(7, text.count(".")) * 8 + ("-" in text) * 4 + ("(" in text) * 2 + (" " in text)


def _around(text: str, start: int, end: int) -> tuple[int, int]:
    """The cells of the words before and after a mention; all digits count as the same."""
    before, after = text[max(0, start - 40) : start].split()[-1:], text[end : end + 40].split()[:1]
    return tuple(crc32(re.sub("[0-9]", "0", "".join(w).lower()).encode("utf-8", "replace")) % WORD_CELLS for w in (before, after))


@dataclass
class Mentions:
    """The mentions of a document: places, shapes, confirmed labels (-1: none), links to similar ones and words around."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    confirmed: np.ndarray
    links: np.ndarray
    around: np.ndarray


def mentions(text: str, base: list[Span]) -> Mentions:
    spans = [(s, e, k) for s, k, e in base]
    taken, i = sorted((s, e) for s, _, e in base), 0
    for m in _MENTION.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            spans.append((*m.span(), -1))
    spans.sort()
    similar, links = {}, []
    for n, (s, e, _) in enumerate(spans):
        digits = "".join(filter(str.isdigit, text[s:e]))
        # The same address name, the same first or the same last seven digits.
        keys = (text[s:e].partition("@")[0].lower(),) if "@" in text[s:e] else ((1, digits[:7]), (2, digits[-7:])) if len(digits) >= 7 else ()
        for other in sorted({similar[k] for k in keys if k in similar}):
            links.append((other, n))
        similar.update(dict.fromkeys(keys, n))
    return Mentions(
        [(s, e) for s, e, _ in spans],
        np.array([_shape(text[s:e]) for s, e, _ in spans], int),
        np.array([k for *_, k in spans], int),
        np.array(links, int).reshape(-1, 2),
        np.array([_around(text, s, e) for s, e, _ in spans], int).reshape(-1, 2),
    )


@dataclass
class Field:
    """Log weights of each label by shape and by the words around, of two labels in a row, and of linked mentions agreeing."""

    shapes: np.ndarray
    agree: float
    follow: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def marginals(self, found: Mentions) -> np.ndarray:
        """The probability of each label for every mention, by loopy message passing."""
        own = self.shapes[found.shapes] + self.before[found.around[:, 0]] + self.after[found.around[:, 1]]
        sure = np.flatnonzero(found.confirmed >= 0)
        own[sure] = -50.0
        own[sure, found.confirmed[sure]] = 0.0
        if len(own) > 1:
            chain = np.stack([np.arange(len(own) - 1), np.arange(1, len(own))], axis=1)
            edges, n = np.concatenate([chain, found.links]), len(chain)
            source, target = np.concatenate([edges, edges[:, ::-1]]).T
            back = np.roll(np.arange(len(source)), len(edges))
            follow, alike = np.exp(self.follow), 1 + np.expm1(self.agree) * np.eye(len(LABELS))
            messages = np.zeros((len(source), len(LABELS)))
            # A label needs at most one round for each mention to reach all others.
            for _ in range(len(own) + 10):
                total = own.copy()
                np.add.at(total, target, messages)
                belief = np.exp(_level(total[source] - messages[back]))
                there, again = belief[: len(edges)], belief[len(edges) :]
                sums = np.concatenate([there[:n] @ follow, there[n:] @ alike, again[:n] @ follow.T, again[n:] @ alike])
                before, messages = messages, _level(np.log(sums))
                if np.abs(messages - before).max() < SETTLED:
                    break
            np.add.at(own, target, messages)
        chance = np.exp(_level(own))
        return chance / chance.sum(axis=1, keepdims=True)


def _level(x: np.ndarray) -> np.ndarray:
    return x - x.max(axis=1, keepdims=True)


def fit_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Weights learned from the pattern matches in all documents; tasks return counts, never texts.

    The weight of a label for a shape is its smoothed log share there. A word beside a mention, and a
    pair of labels in a row, weigh by how much more often they occur than the labels' overall shares
    say. The weight of a link is the log odds of agreement between linked mentions. Without any mention, no label but the empty one is likely.
    """
    possible = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(int)
        for batch in batches:
            for t in texts_of(batch.column("text")):
                found = mentions(t.decode(), pattern_spans(t.decode()))
                labels = (found.confirmed % len(LABELS)).tolist()
                for shape, (before, after), label in zip(found.shapes.tolist(), found.around.tolist(), labels):
                    seen["shape", shape, label] += 1
                    seen["before", before, label] += 1
                    seen["after", after, label] += 1
                for a, b in zip(labels, labels[1:]):
                    seen["follow", a, b] += 1
                for a, b in found.links:
                    seen["link", 0, int(found.confirmed[a] == found.confirmed[b])] += 1
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in seen], t) for i, t in enumerate(kinds)] + [pa.array(seen.values(), pa.int64())], ["feature", "cell", "label", "n"])

    sizes = {"shape": SHAPES, "before": WORD_CELLS, "after": WORD_CELLS, "follow": len(LABELS), "link": 1}
    counts = {feature: np.zeros((size, len(LABELS))) for feature, size in sizes.items()}
    for r in map_slices(possible, count, "feature string, cell long, label long, n long").groupBy("feature", "cell", "label").agg(F.sum("n").alias("n")).collect():
        counts[r.feature][r.cell, r.label] = r.n
    smooth = np.array([0.01] * len(KINDS) + [1.0])
    shapes, links = counts["shape"] + smooth, counts["link"][0, :2] + 1
    share = counts["shape"].sum(axis=0) + smooth
    share /= share.sum()

    def lift(n: np.ndarray) -> np.ndarray:
        return np.log((n / share + PRIOR) / (n.sum(axis=1, keepdims=True) + PRIOR))

    return Field(
        np.log(shapes / shapes.sum(axis=1, keepdims=True)), float(np.clip(np.log(links[1] / links[0]), 0.0, 6.0)),
        lift(counts["follow"]), lift(counts["before"]), lift(counts["after"]),
    )


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The pattern matches, and the mentions that the field adds to them."""
    base = pattern_spans(text)
    if not _POSSIBLE.search(text):
        return base, []
    found = mentions(text, base)
    if (found.confirmed >= 0).all():
        return base, []
    chance = field.marginals(found)
    label = chance.argmax(axis=1)
    added = [
        (start, int(k), end)
        for (start, end), k, p, sure in zip(found.spans, label, chance.max(axis=1), found.confirmed)
        if sure < 0 and k < len(KINDS) and p >= CERTAIN
    ]
    return base, added


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in square brackets; overlapping spans are one."""
    parts, over = [], 0
    for start, kind, end in sorted(spans):
        if start >= over:
            parts += (text[over:start], f"[{KINDS[kind].upper()}]")
        over = max(over, end)
    return "".join(parts) + text[over:]


def personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text, and the text without it.

    Returns one row per input row: the id, ``spans`` (an array of ``kind``, ``start``, ``end`` in code
    points, end exclusive, and ``base``: whether a pattern matched), ordered by start and kind, and
    ``masked``, the text with its spans replaced by their kinds. A null text has no spans and stays
    null. Ids may be null or repeated, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, spans = batch.column("text"), []
            texts = column.to_pylist()
            for i, text in enumerate(texts):
                base, added = all_spans(text or "", shared.value)
                spans.append([{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in sorted([(*x, True) for x in base] + [(*x, False) for x in added])])
                if base or added:
                    texts[i] = masked(text, base + added)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind), pa.array(texts, pa.string())], ["id", "spans", "masked"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_slices(source, run, f"id {source.schema['id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long, base: boolean>>, masked string")
    return found.withColumnRenamed("id", id_col)
