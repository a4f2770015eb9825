"""URL filter: explicit rules for hosts and paths, and boosted trees for what no rule covers."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.boosting import BoostedTrees

#: Labelled URLs that the trees and the suffix statistics are fitted on, at most.
LABELLED_URLS = 10_000
_PRIOR_WEIGHT = 5


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty for a null or a text without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(whole, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(whole, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule, written ``host/path``, that fits the host or a domain above it and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # later ones take precedence
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(url: Column, host: Column, path: Column) -> Column:
    """What the spelling of a URL says: lengths, depth, digits, entropy, parameters and host shape."""
    text = F.coalesce(url, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    letters = F.array_distinct(F.split(text, ""))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / n
    entropy = F.aggregate(letters, F.lit(0.0), lambda s, c: s - F.when(share(c) > 0, share(c) * F.log(share(c))).otherwise(0.0))
    count = lambda t, pattern: F.regexp_count(t, F.lit(pattern))
    return F.array(*(x.cast("double") for x in (
        F.length(text), F.length(host), count(path, "/[^/]"), count(text, "[0-9]") / n, entropy, count(text, "[?&][^&=]+="),
        count(host, "-"), count(host, "[.]"), count(host, "[0-9]"), text.startswith("https:").cast("int"))))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every URL: by the longest rule that fits, else by trees trained on labelled URLs.

    ``pages`` has ``page_id`` and ``url``, ``labelled`` has ``url`` and
    ``blocked`` (boolean); other columns are ignored. At most
    ``LABELLED_URLS`` labelled rows are used, picked by hash. Returns one row
    per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict``. A null URL has an empty host and path and is judged
    by the trees. With no labelled URLs, all that no rule blocks is allowed.
    """
    host, path = split_url()
    suffix = F.substring_index("host", ".", -1)
    described = lambda df, *cols: (df.select(*cols, F.col("url").cast("string").alias("url"))
                                   .select("*", host.alias("host"), path.alias("path"))
                                   .select("*", suffix.alias("suffix"), _lexical(F.col("url"), F.col("host"), F.col("path")).alias("x")))
    sample = (described(labelled.filter("url is not null and blocked is not null").select("url", "blocked").distinct()
                        .orderBy(F.xxhash64("url"), "url", "blocked").limit(LABELLED_URLS), "blocked")
              .select("suffix", "x", "blocked").toPandas())
    y = sample["blocked"].to_numpy(float)
    usual = y.mean() if len(y) else 0.0
    seen = sample.groupby("suffix")["blocked"].agg(["sum", "count"])
    rate = {s: (float(b) + _PRIOR_WEIGHT * usual) / (c + _PRIOR_WEIGHT) for s, b, c in seen.itertuples()}

    def features(x: pd.Series, suffixes: pd.Series) -> np.ndarray:
        return np.column_stack([np.stack(x.to_numpy()), suffixes.map(rate).fillna(usual).to_numpy(float)])

    trees = BoostedTrees(features(sample["x"], sample["suffix"]), y) if len(y) else None

    @F.pandas_udf("boolean")
    def blocked(x: pd.Series, suffixes: pd.Series) -> pd.Series:
        return pd.Series(trees.score(features(x, suffixes)) > 0.5 if trees and len(x) else np.zeros(len(x), bool))

    by_rule = F.create_map(*(F.lit(v) for pair in rules.items() for v in pair))[F.col("rule")] if rules else F.lit(None)
    return (described(pages, F.col("page_id").cast("long").alias("page_id"))
            .withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
            .withColumn("blocked", blocked("x", "suffix"))
            .select("page_id", "host", "path", "rule",
                    F.coalesce(by_rule, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))
