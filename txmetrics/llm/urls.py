"""URL filter rules, found through their rarest literal token.

A rule is a regular expression with an action.  Testing every rule on every
URL does not scale with the number of rules, so each rule is filed under the
one of its literal tokens that the fewest URLs hold.  A URL looks up its own
tokens, and only the rules filed there run their expression.  The files are
one constant array, addressed by each token's checksum, so that a lookup
takes as long with a hundred thousand rules as with ten.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.sources.tables import table_path

#: A filed rule: what the choice between matching rules goes by, in that order, then the way to match it.
FILED_RULE = "struct<listed: boolean, length: int, allows: boolean, name: string, token: string, pattern: string>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched anywhere in ``//host/path``; ``tokens`` are words that every match holds whole."""

    name: str
    action: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool = True


def site_rule(action: str, site: str) -> Rule:
    """A rule for a host with its subdomains and, after the first slash, the beginning of a path."""
    host, slash, path = site.partition("/")
    # The path's last word may go on in the URL, so it is no token unless a slash ends it.
    words = re.findall(r"[a-z0-9]+", host) + re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    return Rule(site, action, rf"^//([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(words))


def word_rule(action: str, word: str) -> Rule:
    """A rule for a whole word anywhere in host or path."""
    return Rule(word, action, rf"(?i)(^|[^A-Za-z0-9]){re.escape(word)}([^A-Za-z0-9]|$)", (word.lower(),), listed=False)


#: Sites allowed or blocked by name.
SITE_RULES = (site_rule("block", "net/"), site_rule("allow", "example.net/en/"), site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"))
#: Words of pages that hold no prose worth keeping: adult sites, gambling, advertising and log-in forms.
WORD_RULES = tuple(word_rule("block", w) for w in ("porn", "xxx", "casino", "betting", "doubleclick", "adserver", "login", "signin", "checkout"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower-case ASCII, and path; both empty for a null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))


def token_counts(addresses: DataFrame, rules: tuple[Rule, ...]) -> dict[str, int]:
    """How many addresses hold each token of the rules; the answer is as small as the rule list."""
    words = sorted({t.lower() for rule in rules for t in rule.tokens})
    held = addresses.select(F.explode(F.array_intersect(_tokens(F.col("address")), F.array(*map(F.lit, words)).cast("array<string>"))).alias("token"))
    return dict(held.groupBy("token").count().collect())


def matching_rule(address: Column, rules: tuple[Rule, ...], counts: dict[str, int]) -> Column:
    """The rule that decides, as a struct with its ``name`` and whether it ``allows`` and is ``listed``; null if none matches.

    Listed rules go before others, then the longest name, then an ``allow``.
    """
    files: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        rarest = min((t.lower() for t in rule.tokens), key=lambda t: (counts.get(t, 0), t))
        files[zlib.crc32(rarest.encode()) % len(files)].append(
            {"listed": rule.listed, "length": len(rule.name), "allows": rule.action == "allow", "name": rule.name, "token": rarest, "pattern": rule.pattern}
        )
    filed = F.from_json(F.lit(json.dumps(files)), f"array<array<{FILED_RULE}>>")

    def best(token: Column) -> Column:
        candidates = F.get(filed, (F.crc32(token) % len(files)).cast("int"))
        return F.array_max(F.filter(candidates, lambda rule: (rule["token"] == token) & F.rlike(address, rule["pattern"])))

    return F.array_max(F.transform(_tokens(address), best))


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding listed ``rule`` or null, ``verdict`` (allow or block) and any other ``word`` that decided.

    Pages that no rule matches are allowed, and so are null urls and those without a host.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    addressed = split.withColumn("address", F.concat(F.lit("//"), "host", "path"))
    counts = token_counts(addressed, rules)
    found = addressed.withColumn("found", matching_rule(F.col("address"), rules, counts))
    name, listed = F.col("found")["name"], F.col("found")["listed"]
    verdict = F.when(F.coalesce(F.col("found")["allows"], F.lit(True)), "allow").otherwise("block")
    return found.select("page_id", "host", "path", F.when(listed, name).alias("rule"), verdict.alias("verdict"), F.when(~listed, name).alias("word"))


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judged_urls(spark.read.parquet(table_path(tables_dir, "pages")))
