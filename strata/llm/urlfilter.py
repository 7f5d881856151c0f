"""Allow or block web pages by their URL: declared rules first, mined token combinations for the rest.

A declared rule is a host with the start of a path; it holds for the host and its subdomains, and the
longest one wins. The pages that these rules decide are the labels from which frequent-pattern growth
mines combinations of URL tokens that go with a verdict. Combinations need a minimum support and
confidence, and are dropped where a part of them is at least as sure. They are found again through an
inverted index from their rarest token. Of all that match, the surest decides, then the better
supported, then block; a page that none matches is allowed.

Every URL gives at most one token for each of ``TOKENS``, so the number of combinations is bounded by the
minimum support, whatever the URLs look like.

Edge cases: a NULL URL or one without ``://`` has an empty host and path and is allowed. Host labels are
compared in lower case, paths as they are. With no labelled page nothing is mined. Repeated rows count
again and come back as often.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.6


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty where there is no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part(r"(?s)^.*?://([^/?#]*)"), UPPER, LOWER), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


#: Name of each token and how it is read from host, path and URL; an empty one is left out.
TOKENS = {
    "top": lambda host, path, url: F.element_at(F.split(host, r"\."), -1),
    "site": lambda host, path, url: F.when(host.contains("."), F.substring_index(host, ".", -2)),
    "sub": lambda host, path, url: F.when(F.size(F.split(host, r"\.")) > 2, F.substring_index(host, ".", 1)),
    "first": lambda host, path, url: F.get(F.split(path, "/"), F.lit(1)),
    "second": lambda host, path, url: F.get(F.split(path, "/"), F.lit(2)),
    "ending": lambda host, path, url: F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1),
    "query": lambda host, path, url: F.regexp_extract(url, r"\?([^=&#]+)", 1),
}


def tokens(host: Column, path: Column, url: Column) -> Column:
    each = [F.when(F.length(x) > 0, F.concat(F.lit(name + "="), x)) for name, of in TOKENS.items() if (x := of(host, path, url)) is not None]
    return F.array_compact(F.array(*each))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[tuple[frozenset[str], str, float, float]]:
    """Combinations of ``tokens`` with their verdict, confidence and support, from rows with both columns."""
    if labelled.isEmpty():
        return []
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    found = rules.where(F.col("consequent")[0].startswith("verdict=")).select("antecedent", F.substring_index(F.col("consequent")[0], "=", -1), "confidence", "support").collect()
    best = {(frozenset(r[0]), r[1]): (r[2], r[3]) for r in found}
    surer = defaultdict(list)
    for (parts, verdict), (confidence, support) in sorted(best.items(), key=lambda x: (len(x[0][0]), sorted(x[0][0]), x[0][1])):
        if not any(known < parts and sure >= confidence for known, sure in surer[verdict]):
            surer[verdict].append((parts, confidence))
    return [(parts, verdict, sure, best[parts, verdict][1]) for verdict, kept in surer.items() for parts, sure in kept]


def judge(pages: DataFrame, rules: list[Rule], min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """page_id, host, path, the declared rule that decides (or NULL), the verdict, and how sure a mined combination is."""
    host, path = split_url(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda r: (-len(r.text), r.text))
    first = lambda value: F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest_first), F.lit(None).cast("string"))
    ruled = parts.select("page_id", "host", "path", first(lambda r: r.text).alias("rule"), first(lambda r: r.verdict).alias("verdict"), tokens(F.col("host"), F.col("path"), F.col("url")).alias("tokens"))
    mined = mine(ruled.where("verdict is not null"), min_support, min_confidence)
    rarity = defaultdict(float)
    for combination, _, _, support in mined:
        for token in combination:
            rarity[token] = max(rarity[token], support)
    index = defaultdict(list)
    for combination, verdict, sure, support in mined:
        index[min(combination, key=lambda t: (rarity[t], t))].append((combination, verdict, sure, support))
    index = dict(index)

    @F.pandas_udf("verdict string, confidence double")
    def match(column: pd.Series) -> pd.DataFrame:
        found = []
        for own in column:
            own = set(own)
            fitting = [(sure, support, verdict) for token in own for combination, verdict, sure, support in index.get(token, ()) if combination <= own]
            sure, _, verdict = max(fitting, default=(0.0, 0.0, "allow"))
            found.append((verdict, sure))
        return pd.DataFrame(found, columns=["verdict", "confidence"])

    matched = ruled.withColumn("mined", match("tokens"))
    return matched.select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined.verdict").alias("verdict"), F.when(F.col("rule").isNull(), F.col("mined.confidence")).alias("confidence"))
