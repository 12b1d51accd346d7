"""Toxicity from a weighted lexicon that an Aho-Corasick automaton matches in folded text.

Folding lower-cases, strips accents, maps look-alike letters and the digits
and signs that stand in for letters, and turns everything else into single
spaces, so that disguised spellings meet the same entry.  An entry is the
beginning of a word with its weight.  Exception phrases silence the entries
that they cover.  The score rises with the weight per word of the text.

The lexicon is learned from labelled texts: an entry's weight is the
logarithm of how much more often toxic texts hold it than others.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.pii import LOOKALIKES
from txmetrics.sources.tables import table_path

#: Learning reads at most so many labelled texts, those with the least hash of their id.
SAMPLE_TEXTS = 20_000
#: Lengths of word beginnings that can become entries, and the toxic texts and weight that an entry needs.
PREFIX_LETTERS = range(4, 11)
LEAST_TEXTS, LEAST_WEIGHT = 5, 2.5
#: Words added to each text's length, so that one hit in a very short text does not decide alone.
EXTRA_WORDS = 20

#: Digits and signs that stand in for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases that hold a word of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "sore loser", "pathetic fallacy")


class _Folding(dict):
    """What ``str.translate`` makes of each character, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", LOOKALIKES.get(chr(code), chr(code)))
        base = "".join(c for c in char if not unicodedata.combining(c)).lower()
        base = "".join(STAND_INS.get(c, c) for c in base)
        self[code] = base if base.isalnum() or not base else " "
        return self[code]


_FOLDING = _Folding()


def folded(text: str | None) -> str:
    """Words of the folded text, each with a space before it."""
    words = (text or "").translate(_FOLDING).split()
    return " " + " ".join(words) if words else ""


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the line that turns weight per word into a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    intercept: float

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(" " + word, (len(word) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(folded(phrase), (len(folded(phrase)), None))
        found.make_automaton()
        return found

    def density(self, text: str, automaton: ahocorasick.Automaton) -> float:
        """Weight of the entries in the folded text for each of its words; the heaviest entry counts for a word."""
        hits: dict[int, float] = {}
        silent = []
        if len(automaton):
            for end, (length, weight) in automaton.iter(text):
                start = end + 1 - length
                if weight is None:
                    silent.append((start, end))
                else:
                    hits[start] = max(weight, hits.get(start, 0.0))
        silent.sort()
        begins, ends = [start for start, _ in silent], list(accumulate((end for _, end in silent), max))
        heard = (weight for at, weight in hits.items() if not (i := bisect_right(begins, at)) or ends[i - 1] < at)
        return sum(heard) / (text.count(" ") + EXTRA_WORDS)

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-700.0, self.slope * math.sqrt(density) + self.intercept)))


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``labelled(text, toxic)``, a sample of bounded size; rows without a label are ignored.

    Without both labels in the sample no entry is learned and every score is
    the share of toxic texts (0 if there are none).
    """
    sample = labelled.where("toxic IS NOT NULL")
    words = F.udf(folded, "string")
    known = sample.select(words("text").alias("text"), (F.col("toxic") == 1).alias("toxic")).persist()
    try:
        totals = known.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
        toxic, clean = totals[0], totals[1]
        if not toxic or not clean:
            return Lexicon({}, exceptions, 0.0, 700.0 if toxic else -700.0)
        counts = _prefix_counts(known)
        weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
        entries = counts.where(F.col("toxic") >= LEAST_TEXTS).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
        weights = _shortest({r["prefix"]: r["weight"] for r in entries.select("prefix", "weight").collect()})
        bare = Lexicon(weights, exceptions, 0.0, 0.0)
        measured = known.select(_density(F.col("text"), bare).alias("density"), "toxic").toPandas()
    finally:
        known.unpersist()
    slope, intercept = _logistic(np.sqrt(measured["density"].to_numpy(float)), measured["toxic"].to_numpy(float))
    return Lexicon(weights, exceptions, slope, intercept)


def _prefix_counts(known: DataFrame) -> DataFrame:
    """For each word beginning the number of toxic and of other texts that hold it."""
    words = known.select("toxic", F.explode(F.array_distinct(F.split("text", " "))).alias("word"), F.monotonically_increasing_id().alias("text_id"))
    lengths = F.sequence(F.lit(PREFIX_LETTERS[0]), F.least(F.length("word"), F.lit(PREFIX_LETTERS[-1])))
    long_enough = words.where(F.length("word") >= PREFIX_LETTERS[0])
    prefixes = long_enough.select("toxic", "text_id", F.explode(F.transform(lengths, lambda n: F.substr("word", F.lit(1), n))).alias("prefix"))
    return prefixes.groupBy("prefix").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))


def _shortest(weights: dict[str, float]) -> dict[str, float]:
    """Entries without those that a shorter entry covers at about the same weight."""
    kept: dict[str, float] = {}
    for word in sorted(weights, key=len):
        if not any(kept.get(word[:n], -math.inf) >= weights[word] - math.log(2) for n in range(PREFIX_LETTERS[0], len(word))):
            kept[word] = weights[word]
    return kept


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a ridge-regularised logistic regression by Newton's method."""
    features, line = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ line, -30, 30)))
        gradient = features.T @ (p - y) + ridge * line
        change = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(2), gradient)
        line = line - np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-9:
            break
    return float(line[0]), float(line[1])


def _density(text: Column, lexicon: Lexicon) -> Column:
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return pd.Series([lexicon.density(t, automaton) for t in texts], dtype=float)

    return of(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 for each text; a null or empty text has no hits."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        automaton = lexicon.automaton()
        return pd.Series([lexicon.score(lexicon.density(folded(t), automaton)) for t in texts], dtype=float)

    return of(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the CRC-32 of its id: never used for learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_from_tables(spark, tables_dir: str) -> Lexicon:
    """The lexicon of the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out() & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample is drawn from the ids, so that only its texts are shuffled.
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return learn_lexicon(docs.join(F.broadcast(drawn), "doc_id"))


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, the verdict at one half, and whether learning left it out."""
    lexicon = learned_from_tables(spark, tables_dir)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half."""
    return docs.where(toxicity(F.col("text"), lexicon) < 0.5)
