"""License notices in whole texts, found by patience alignment with templates.

A stretch of text and a template are aligned on the words that occur exactly
once in each; the longest increasing run of those anchors is kept, and each
gap between anchors is aligned in the same way, where other words have become
unique.  The share of the template's words that are aligned is its coverage.

Only stretches that can reach the needed coverage are aligned.  If a
template may miss at most m words, any m + 1 of them include one that the
text holds, so every notice shows up at one of m + 1 chosen words.  Templates
that share too few words with the whole text are not looked for.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from importlib import resources

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.sources.tables import table_path

COVERAGE = 0.8
WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")

#: Templates of at least so many words are full texts: once found, a stretch is not searched for them again.
FULL_TEXT_WORDS = 60


def _templates() -> dict[str, tuple[str, ...]]:
    """Notices by which authors put a text under a license, and the full texts of licenses.

    A notice is found only with the words that stand between asterisks.
    """
    found: dict[str, tuple[str, ...]] = {}
    folder = resources.files("txmetrics.llm")
    for line in (folder / "license_notices.txt").read_text("utf-8").splitlines():
        name, _, text = line.partition(": ")
        found[name] = (*found.get(name, ()), text)
    for file in sorted((folder / "license_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt")
        found[name] = (*found.get(name, ()), file.read_text("utf-8").replace("*", " "))
    return found


TEMPLATES = _templates()
#: Words of any prose, which say little about where a notice stands.
COMMON = frozenset("a any by for in is of the this to with work under use you may not be except version general".split())


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, in which the second rises too."""
    ends, tops, before = [], [], []
    for at, (_, j) in enumerate(pairs):
        place = bisect_left(ends, j)
        before.append(tops[place - 1] if place else -1)
        ends[place:place + 1], tops[place:place + 1] = [j], [at]
    kept, at = [], tops[-1] if tops else -1
    while at >= 0:
        kept.append(pairs[at])
        at = before[at]
    return kept[::-1]


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions of equal words in both lists, rising in both."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once: dict[str, list[int]] = {}
        for side, words, start, end in ((0, text, a, b), (1, template, c, d)):
            for i in range(start, end):
                counts = once.setdefault(words[i], [0, 0, 0, 0])
                counts[side] += 1
                counts[2 + side] = i
        anchors = _rising(sorted((i, j) for n, m, i, j in once.values() if n == m == 1))
        if anchors:
            found += anchors
            for (i, j), (k, l) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
                if k > i + 1 and l > j + 1:
                    gaps.append((i + 1, k, j + 1, l))
    return sorted(found)


def common_words(text: list[str], template: list[str]) -> list[int]:
    """How much of the template each beginning of the text can hold in order, as bits.

    Of the lowest k bits of number i, as many are set as the longest common
    subsequence of the text's first i words and the template's first k has words.
    """
    places: dict[str, int] = {}
    for j, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << j
    whole = (1 << len(template)) - 1
    free, held = whole, [0]
    for word in text:
        if word in places:
            met = free & places[word]
            free = (free + met | free - met) & whole
        held.append(whole ^ free)
    return held


class Reach:
    """The most words of a template that any alignment within a stretch of text can have."""

    def __init__(self, text: list[str], start: int, template: list[str]):
        self.start, self.size = start, len(template)
        self.before, self.after = common_words(text, template), common_words(text[::-1], template[::-1])[::-1]

    def through(self, i: int, j: int) -> int:
        """With word ``i`` of the whole text on word ``j`` of the template."""
        before, after = self.before[i - self.start], self.after[i - self.start]
        return (before & (1 << j) - 1).bit_count() + (after & (1 << self.size - j) - 1).bit_count()


@dataclass(frozen=True)
class Notice:
    license: str
    start: int
    end: int
    coverage: float


class Scanner:
    """Finds the notices of ``templates`` that are covered to at least ``coverage``."""

    def __init__(self, templates: dict[str, tuple[str, ...]] = TEMPLATES, coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates = [(name, WORD.findall(text.lower())) for name, texts in templates.items() for text in texts]
        #: For each template the places of the words that no notice may lack.
        self.musts = [_marked(text.lower()) for texts in templates.values() for text in texts]
        self.counts = [Counter(words) for _, words in self.templates]
        #: For each chosen word its templates, the word's places in them, and whether it has others there.
        self.keys: dict[str, list[tuple[int, int, bool]]] = {}
        for t, (_, words) in enumerate(self.templates):
            may_miss, again = len(words) - self._needed(words), [self.counts[t][w] > 1 for w in words]
            rare = sorted(range(len(words)), key=lambda j: (len(words) >= FULL_TEXT_WORDS and again[j], words[j] in COMMON, -len(words[j]), j))
            for j in rare[: may_miss + 1]:
                self.keys.setdefault(words[j], []).append((t, j, again[j]))

    def _needed(self, words: list[str]) -> int:
        return -int(-self.coverage * len(words) // 1)

    def notices(self, text: str | None) -> list[Notice]:
        """Notices from left to right; where several overlap, the one with the most words beyond those it lacks stands."""
        words = [(m[0], m.start(), m.end()) for m in WORD.finditer((text or "").translate(_LOWER))]
        plain = [w for w, _, _ in words]
        held = Counter(plain)
        possible = {t for t, (_, template) in enumerate(self.templates) if self._may_hold(t, held, len(plain), self._needed(template))}
        if not possible:
            return []
        places = sorted((again, i, t, j) for i, word in enumerate(plain) for t, j, again in self.keys.get(word, ()) if t in possible)
        found: dict[tuple[int, int, int], tuple] = {}
        full: dict[int, list[tuple[int, int]]] = {}
        reaches: dict[tuple[int, int], Reach] = {}
        for _, i, t, j in places:
            name, template = self.templates[t]
            slack = len(template) // 2
            if len(template) >= FULL_TEXT_WORDS:
                if any(a <= i <= b for a, b in full.get(t, ())):
                    continue
                # Words at about the same place share a stretch, which tells what no alignment from them can exceed.
                step = slack // 2
                place = (i - j) // step
                if (t, place) not in reaches:
                    start = max(0, place * step - slack)
                    reaches[t, place] = Reach(plain[start:max(0, (place + 1) * step + len(template) + slack)], start, template)
                if reaches[t, place].through(i, j) < self._needed(template):
                    continue
            # Both parts are aligned from the key on, so the notice may hold up to half as many further words.
            left, right = max(0, i - j - slack), min(len(plain), i + len(template) - j + slack)
            before = aligned(plain[left:i], template[:j])
            after = aligned(plain[i:right], template[j:])
            covered = len(before) + len(after)
            if covered >= self._needed(template) and self.musts[t] <= {k for _, k in before} | {j + k for _, k in after}:
                first, last = left + before[0][0] if before else i, i + after[-1][0]
                full.setdefault(t, []).append((first, last))
                found[t, first, last] = (2 * covered - len(template), covered / len(template), -first, last, name)
        chosen: list[tuple] = []
        for hit in sorted(found.values(), reverse=True):
            if all(hit[3] < -other[2] or -hit[2] > other[3] for other in chosen):
                chosen.append(hit)
        return [Notice(name, words[-first][1], words[last][2], share) for _, share, first, last, name in sorted(chosen, key=lambda h: -h[2])]

    def _may_hold(self, t: int, held: Counter, size: int, needed: int) -> bool:
        return size >= needed and sum(min(n, held.get(word, 0)) for word, n in self.counts[t].items()) >= needed


def _marked(text: str) -> frozenset[int]:
    """Places of the words between asterisks."""
    parts = [len(WORD.findall(part)) for part in text.split("*")]
    return frozenset(at for k in range(1, len(parts), 2) for at in range(sum(parts[:k]), sum(parts[: k + 1])))


#: Lower case for A-Z alone, which moves no character.
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def license_notices(text: Column, templates: dict[str, tuple[str, ...]] = TEMPLATES, coverage: float = COVERAGE) -> Column:
    """Notices in each whole text as an array of structs; null and empty texts have none.

    ``start`` and ``end`` count code points from 0, the end being exclusive.
    """

    @F.pandas_udf("array<struct<license: string, start: long, end: long, coverage: double>>")
    def find(texts: pd.Series) -> pd.Series:
        scanner = Scanner(templates, coverage)
        return pd.Series([[vars(n) for n in scanner.notices(t)] for t in texts], dtype=object)

    return find(text)


def licensed_documents(spark, tables_dir: str) -> DataFrame:
    """Every license notice in every document, with its place and coverage."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select("doc_id", F.explode(license_notices(F.col("text"))).alias("notice")).select("doc_id", "notice.*")
