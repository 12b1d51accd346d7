"""Personal data in whole texts, disguised or plain, with spans in the source text.

Plain identifiers are matched as they stand.  Disguised ones are found by a
transducer: it rewrites look-alike letters, spelled digits and written-out
"at" and "dot" while it records the source position of every character it
emits.  The same patterns then run over the rewritten text, and each match
is mapped back to the source characters that it came from.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.sources.tables import table_path

Span = tuple[int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield m.span()


def luhn_valid(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}

#: Cyrillic and Greek letters beside the Latin letters that they look like.
LOOKALIKES = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "У": "Y",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X",
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "υ": "u",
}
#: Full-width forms stand at a fixed distance from their ASCII characters.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
#: Spelled digits in a row, perhaps after "plus", which may also stand before a number.
SPELLED = re.compile(rf"(?i)\b(?:plus[\s-]+)?{_DIGIT}(?:[\s-]+{_DIGIT})*\b|\bplus[\s-]+(?=[0-9])")
SPELLED_PART = re.compile(rf"(?i)plus[\s-]+|{_DIGIT}|[\s-]+")
SEPARATORS = " \t\r\n()[]{}<>.-"
NUMBER_AFTER = re.compile(rf"(?i)[{re.escape(SEPARATORS)}]*(?:[0-9]|dot\b)")
#: "name at host dot tld", with or without brackets around the two words or signs.
_AT, _DOT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+)", r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
WRITTEN = re.compile(rf"(?i)(?<=[a-z0-9_])(?P<at>{_AT})(?P<host>[a-z0-9-]+)(?:(?:{_DOT}|\.)[a-z0-9-]+)+")
WRITTEN_DOT = re.compile(rf"(?i)(?<=[a-z0-9]){_DOT}(?=[a-z0-9])")
#: Without brackets, common words can read like an address; it then has to end in a country's domain or one of the usual others.
DOMAINS = frozenset((
    "com org net edu gov mil int info biz name pro io ai app dev cloud online site shop store tech xyz blog email live club mobi travel jobs museum coop aero asia cat "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bl bm bn bo bq br bs bt bv bw by bz ca cc cd cf cg "
    "ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg eh er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl "
    "gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb "
    "lc li lk lr ls lt lu lv ly ma mc md me mf mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu "
    "nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy "
    "sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk um us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw "
).split())
#: Words that make "dot" a noun, as in "at the dot in the middle".
ARTICLES = frozenset("the a an this that each every one another any some its his her their your my our which no".split())
#: Words before "at" that lead to a web site, as in "available at example.com", and are no mailbox.
SITE_WORDS = frozenset("available found find located hosted published online live more look looking see read visit us me it them here out is are was be site website page".split())
FOREIGN = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")


def _names_a_site(text: str, written: re.Match) -> bool:
    """Whether a plain "at" before unspelled dots tells where a site is, or runs over the end of a sentence."""
    if re.search(r"(?i)\bdot\b", written[0]):
        return False
    start = written.start()
    while start and text[start - 1] in LOCAL_PART:
        start -= 1
    host, _, last = written[0].split()[-1].rpartition(".")
    return text[start : written.start()].lower() in SITE_WORDS or last.istitle() and not host.istitle()


def _is_address(text: str, written: re.Match) -> bool:
    if written["at"].strip().lower() != "at":
        return True
    if _names_a_site(text, written):
        return False
    last = re.split(r"[\s.]", written[0])[-1].lower()
    return bool(set("[({<") & set(written[0])) or last in DOMAINS and written["host"].lower() not in ARTICLES


def _beside_number(text: str, start: int, end: int) -> bool:
    """Whether only separators stand between the range and a digit, a plus sign or a written dot."""
    while start and text[start - 1] in SEPARATORS:
        start -= 1
    return text[start - 1 : start] in tuple("+0123456789") or text[max(0, start - 3) : start].lower() == "dot" or bool(NUMBER_AFTER.match(text, end))


def _edits(text: str) -> list[tuple[int, int, str]]:
    """Source ranges and what they are rewritten to, in order and without overlaps."""
    found = [(*m.span("at"), "@") for m in WRITTEN.finditer(text) if _is_address(text, m)]
    found += [(*m.span(), ".") for m in WRITTEN_DOT.finditer(text)]
    for m in SPELLED.finditer(text):
        # A single digit far from any other is part of no identifier.
        if m[0].isalpha() and not _beside_number(text, *m.span()):
            continue
        for part in SPELLED_PART.finditer(text, m.start(), m.end()):
            word = part[0].strip(" \t\r\n-").lower()
            found.append((*part.span(), "+" if word == "plus" else DIGIT_WORDS.get(word, "")))
    found.sort()
    apart = []
    for start, end, new in found:
        if not apart or start >= apart[-1][1]:
            apart.append((start, end, new))
    return apart


def rewritten(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The text without disguises, and for each of its characters the source range it stands for; None if nothing changes."""
    plain = text if text.isascii() or not FOREIGN.search(text) else text.translate(str.maketrans(LOOKALIKES))
    edits = _edits(plain)
    if plain is text and not edits:
        return None
    parts, starts, ends, at = [], [], [], 0
    for start, end, new in [*edits, (len(plain), len(plain), "")]:
        parts += [plain[at:start], new]
        starts += [np.arange(at, start), np.full(len(new), start)]
        ends += [np.arange(at, start) + 1, np.full(len(new), end)]
        at = end
    return "".join(parts), np.concatenate(starts), np.concatenate(ends)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    return [(*span, kind) for kind, find in FINDERS.items() for span in find(text)]


def disguised_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans found only in the rewritten text that touch no known span of their kind."""
    if (clear := rewritten(text)) is None:
        return []
    clean, starts, ends = clear
    taken = {kind: sorted((s, e) for s, e, k in known if k == kind) for kind in FINDERS}
    begins = {kind: [s for s, _ in spans] for kind, spans in taken.items()}
    added = []
    for start, end, kind in plain_spans(clean):
        start, end = int(starts[start]), int(ends[end - 1])
        at = bisect_left(begins[kind], end)
        if not at or taken[kind][at - 1][1] <= start:
            added.append((start, end, kind))
    return added


def _joined(spans: list[tuple[int, int, str]]) -> str:
    kinds = list(FINDERS)
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], kinds.index(s[2]))))


def personal_data(text: Column) -> Column:
    """Per text the spans of plain identifiers and of all, as ``kind:start:end`` joined by commas.

    Positions count code points from 0, the end is exclusive, and spans are
    ordered by start, then kind (email, ip, card, phone).  A null text is empty.
    """

    @F.pandas_udf("plain string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain = plain_spans(text or "")
            rows.append((_joined(plain), _joined(plain + disguised_spans(text or "", plain))))
        return pd.DataFrame(rows, columns=["plain", "spans"], dtype=object)

    return find(text)


def _count(spans: str, kind: str) -> Column:
    return F.regexp_count(spans, F.lit(f"{kind}:")).cast("long")


def personal_data_report(spark, tables_dir: str) -> DataFrame:
    """Every document with its plain identifiers counted by kind, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")
    counts = [_count("plain", kind).alias(f"n_{kind}") for kind in FINDERS]
    disguised = (F.regexp_count("spans", F.lit(":")) - F.regexp_count("plain", F.lit(":"))) / 2
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans", disguised.cast("long").alias("n_disguised"))


def mask(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind in capitals and angle brackets."""
    if not text:
        return text
    plain = plain_spans(text)
    out, at = [], 0
    for start, end, kind in sorted(plain + disguised_spans(text, plain)):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` counted anew; other columns and null texts stay."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    clean = docs.withColumn("text", replace("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
