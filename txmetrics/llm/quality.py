"""Quality rules on text statistics, with robust outlier detection per language and source.

Every text gets a vector of statistics, transformed so that ordinary prose
spreads about evenly.  For each language and source a minimum covariance
determinant estimate describes the bulk: starting from medians, the half of
the texts nearest to the current centre gives the next centre and
covariance, again and again.  Junk cannot shift such an estimate while it
makes up less than half.  Texts whose Mahalanobis distance from their
source's bulk is too large are rejected.  Few texts say little about their
source, so each source leans on its language, and each language on all
texts, the more the fewer texts it has.

Everything is DataFrame expressions.  Distances come from a Cholesky factor
that is itself computed in columns, and the nearest half is cut with a
histogram, so one large source is counted by all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.llm.storage import broadcast_if_small, checkpointed
from txmetrics.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: The vector's parts, each with the least spread that counts: how much good prose of one source varies anyway.
SPREAD = {"word_length": 0.05, "symbols": 0.04, "dup_lines": 0.15, "repeats": 0.15}
#: Squared distance beyond which a text is an outlier; a normal vector of four parts exceeds it once in three million times.
MAX_DISTANCE = 36.0
#: The variance of the nearest half of a four-part normal vector, multiplied by this, is that of the whole.
HALF_TO_WHOLE = 2.11
#: The estimate of the next wider pool counts as much as so many of a pool's own texts.
WIDER_POOL_WEIGHT = 40
#: Usual word length is a trait of each language, so there all texts together count as one more text only.
WIDER_WORD_LENGTH_WEIGHT = 1
#: The pool of all texts; no language or source has this key.
EVERYTHING = "*"
CONCENTRATION_STEPS = 3
#: Histogram cells for each factor e of squared distance.
CELLS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _fields(**columns: Column) -> Column:
    return F.named_struct(*[x for name, column in columns.items() for x in (F.lit(name), column)])


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: _fields(h=h, i=i)))

        def total(s: Column) -> Column:
            same = lambda j, other: F.coalesce(F.get(s, j)["h"] == F.get(s, other)["h"], F.lit(False))
            again = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: same(j, j - 1) | same(j, j + 1))
            places = F.sort_array(F.transform(again, lambda j: F.get(s, j)["i"]))
            # Each window covers three words, less what the next one covers too.
            return _let(places, lambda p: F.aggregate(
                p, _fields(n=F.lit(0), last=F.lit(-3)),
                lambda acc, i: _fields(n=acc["n"] + F.least(F.lit(3), i - acc["last"]), last=i),
                lambda acc: acc["n"],
            ))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(pairs, total))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, covered))


def text_statistics(text: Column) -> Column:
    """Counts over the whole text as a struct of longs; a null text has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line) and ``n_repeat_words`` (words in repeated three-word windows).
    """
    text = F.coalesce(text, F.lit(""))

    def over_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
        return _let(lines, lambda rows: _fields(
            n_words=F.size(words).cast("long"),
            word_chars=F.length(F.array_join(words, "")).cast("long"),
            n_symbols=F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
            n_lines=F.size(rows).cast("long"),
            n_dup_lines=(F.size(rows) - F.size(F.array_distinct(rows))).cast("long"),
            n_repeat_words=_repeated_words(words).cast("long"),
        ))

    return _let(F.array_remove(F.split(text, SPACE), ""), over_words)


def fails_rules(stats: Column) -> Column:
    """Too few words, or more than half of the words in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def _vector(stats: Column) -> Column:
    share = lambda part, whole: F.sqrt(stats[part] / F.greatest(stats[whole], F.lit(1)))
    return _fields(
        word_length=F.log(F.greatest(stats["word_chars"], F.lit(1)) / F.greatest(stats["n_words"], F.lit(1))),
        symbols=share("n_symbols", "word_chars"),
        dup_lines=share("n_dup_lines", "n_lines"),
        repeats=share("n_repeat_words", "n_words"),
    )


def _pool(lang: Column, source: Column | None = None) -> Column:
    """A text key for a language and source that keeps nulls apart from any text."""
    return F.to_json(_fields(lang=lang) if source is None else _fields(lang=lang, source=source, own=F.lit(1)))


def _distance(vector: Column, estimate: Column) -> Column:
    """Squared Mahalanobis distance: the length of the centred vector times the inverse Cholesky factor."""
    centred = [vector[name] - estimate[f"mean_{i}"] for i, name in enumerate(SPREAD)]
    turned = [sum((estimate[f"inverse_{i}_{j}"] * centred[j] for j in range(1, i + 1)), estimate[f"inverse_{i}_0"] * centred[0]) for i in range(len(centred))]
    return sum((F.pow(z, F.lit(2)) for z in turned[1:]), F.pow(turned[0], F.lit(2)))


def _start(vectors: DataFrame) -> DataFrame:
    """Medians, and the variances that interquartile ranges suggest, as if the parts were independent."""
    quartiles = [F.percentile_approx(F.col("vector")[name], [0.25, 0.5, 0.75], 1000).alias(name) for name in SPREAD]
    found = vectors.groupBy("pool", "wider").agg(F.count("*").alias("texts"), *quartiles)
    fields = [F.col(name)[1].alias(f"mean_{i}") for i, name in enumerate(SPREAD)]
    for i, name in enumerate(SPREAD):
        fields += [F.lit(0.0).alias(f"cov_{i}_{j}") for j in range(i)]
        fields.append((F.pow((F.col(name)[2] - F.col(name)[0]) / 1.349, F.lit(2)) / HALF_TO_WHOLE).alias(f"cov_{i}_{i}"))
    return found.select("pool", "wider", "texts", *fields)


def _concentrated(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Mean and covariance of the half of each pool that is nearest by the given estimates."""
    near = vectors.join(broadcast_if_small(estimates), "pool").select("pool", "wider", "vector", _distance(F.col("vector"), F.col("estimate")).alias("distance"))
    near = near.withColumn("cell", F.floor(CELLS * F.log(F.col("distance") + 1e-6)))
    cells = near.groupBy("pool", "cell").agg(F.count("*").alias("n"))
    upward = Window.partitionBy("pool").orderBy("cell")
    summed = cells.select("pool", "cell", F.sum("n").over(upward).alias("below"), F.sum("n").over(Window.partitionBy("pool")).alias("texts"))
    cut = checkpointed(summed.where("2 * below >= texts").groupBy("pool").agg(F.min("cell").alias("last"), F.max("texts").alias("texts")))
    half = near.join(broadcast_if_small(cut), "pool").where("cell <= last")
    names = list(SPREAD)
    value = [F.col("vector")[name] for name in names]
    moments = [F.avg(value[i]).alias(f"mean_{i}") for i in range(len(names))]
    moments += [F.covar_pop(value[i], value[j]).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)]
    return half.groupBy("pool", "wider").agg(F.max("texts").alias("texts"), *moments)


def _supported(moments: DataFrame) -> DataFrame:
    """The moments of each pool, averaged with those of the next wider one by numbers of texts.

    Sources lean on languages that already lean on all texts.
    """
    names = [c for c in moments.columns if c.startswith(("mean_", "cov_"))]

    def averaged(pools: DataFrame, word_length_weight: int) -> DataFrame:
        def average(name: str) -> Column:
            weight = word_length_weight if name == "mean_0" else WIDER_POOL_WEIGHT
            return ((F.col("texts") * F.col(name) + weight * F.col("support")[name]) / (F.col("texts") + weight)).alias(name)

        return pools.select("pool", "wider", "texts", *map(average, names))

    support = F.struct(*names).alias("support")
    everything = moments.where(F.col("wider").isNull())
    # The pool of all texts is one row.
    languages = averaged(moments.where(F.col("wider") == EVERYTHING).crossJoin(F.broadcast(everything.select(support))), WIDER_WORD_LENGTH_WEIGHT)
    sources = moments.where(F.col("wider") != EVERYTHING).join(broadcast_if_small(languages.select(F.col("pool").alias("wider"), support)), "wider")
    return everything.unionByName(languages).unionByName(averaged(sources, WIDER_POOL_WEIGHT))


def _factored(found: DataFrame) -> DataFrame:
    """The estimates with the inverse Cholesky factor of each covariance, worked out column by column."""
    size = range(len(SPREAD))
    for i, least in enumerate(SPREAD.values()):
        for j in range(i + 1):
            rest = HALF_TO_WHOLE * F.col(f"cov_{i}_{j}") - sum((F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}") for k in range(j)), F.lit(0.0))
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + least**2) if i == j else rest / F.col(f"factor_{j}_{j}")
            found = found.withColumn(f"factor_{i}_{j}", entry)
        for j in range(i):
            below = sum((F.col(f"factor_{i}_{k}") * F.col(f"inverse_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            found = found.withColumn(f"inverse_{i}_{j}", -below / F.col(f"factor_{i}_{i}"))
        found = found.withColumn(f"inverse_{i}_{i}", 1 / F.col(f"factor_{i}_{i}"))
    fields = [f"mean_{i}" for i in size] + [f"inverse_{i}_{j}" for i in size for j in range(i + 1)]
    return found.select("pool", "texts", F.struct(*fields).alias("estimate"))


def fit_outliers(measured: DataFrame) -> DataFrame:
    """One estimate for each source of each language, for each language and for all texts, from ``measured(lang, source, stats)``.

    Texts that fail the fixed rules take no part.
    """
    good = measured.where(~fails_rules(F.col("stats")))
    source, language = _pool(F.col("lang"), F.col("source")), _pool(F.col("lang"))
    pools = F.array(_fields(pool=source, wider=language), _fields(pool=language, wider=F.lit(EVERYTHING)), _fields(pool=F.lit(EVERYTHING), wider=F.lit(None).cast("string")))
    vectors = checkpointed(good.select(F.inline(pools), _vector(F.col("stats")).alias("vector")))
    moments = checkpointed(_start(vectors))
    for _ in range(CONCENTRATION_STEPS):
        estimates = checkpointed(_factored(_supported(moments)))
        moments = checkpointed(_concentrated(vectors, estimates))
    return checkpointed(_factored(_supported(moments)))


def judged(measured: DataFrame, estimates: DataFrame) -> DataFrame:
    """``measured`` plus ``failed`` (a fixed rule), ``distance`` (null where no text of the source passes the fixed rules) and ``kept``."""
    own = broadcast_if_small(estimates.select(F.col("pool").alias("_pool"), F.col("estimate").alias("_estimate")))
    found = measured.join(own, _pool(F.col("lang"), F.col("source")) == F.col("_pool"), "left")
    distance = _distance(_vector(F.col("stats")), F.col("_estimate"))
    found = found.withColumn("failed", fails_rules(F.col("stats"))).withColumn("distance", distance)
    kept = ~F.col("failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))
    return found.withColumn("kept", kept).drop("_pool", "_estimate")


def quality_report(spark, tables_dir: str) -> DataFrame:
    """Every document with its text statistics, the verdict of the fixed rules, and the final one."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    measured = checkpointed(docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("stats")))
    found = judged(measured, fit_outliers(measured))
    counts = [f"stats.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.select("doc_id", *counts, F.col("failed").alias("base_failed"), "kept", "distance")


def without_outliers(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed rules and are no outliers of their source.

    Whole rows travel in one column, so further columns may have any name.
    They are stored once with their statistics, which cost far more to work out than to read.
    """
    measured = checkpointed(docs.select(F.struct("*").alias("row"), "lang", "source", text_statistics(F.col("text")).alias("stats")))
    estimates = fit_outliers(measured.select("lang", "source", "stats"))
    return judged(measured, estimates).where("kept").select("row.*")
