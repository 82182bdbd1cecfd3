"""Allows or blocks web addresses by rules and by the words in them.

A rule names a host, which stands for its subdomains too, and the start of a path.
Where no rule fits, a logistic regression on hashed character n-grams of host and
path decides.  It is trained on a small table of labelled addresses.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import training
from tripwire.llm.texts import Memo
from tripwire.llm.variants import LOWER, UPPER

SLOTS = 1 << 16
GRAMS = (3, 4, 5)

# The share of addresses that are unwanted, as a guess where nothing is known.
SHARE = 0.1
PRIOR = float(np.log(SHARE / (1 - SHARE)))

# Addresses made up as examples, one kind a line.  Both labels have the same
# endings, subdomains and kinds of path, so that only the names tell them apart.
UNWANTED = """
https://www.casino-royal.example/en/12 http://m.online-casino.example/slots?id=4 https://casino24.example.com/
https://best-bets.example.org/de/7 http://www.sports-betting.example/en/33.html https://bets-now.example.net/fr/1
https://buy-pills.example.com/en/9 http://pills-online.example.net/shop https://m.diet-pills.example/es/21
http://cheap-meds.example.org/en/5 https://www.cheap-viagra.example/en/8 https://cheap-watches.example.com/de/2
https://adult-chat.example.net/en/17 http://www.adult-video.example/fr/3 https://m.xxx-adult.example.com/en/6
http://porn-tube.example.org/es/11 https://www.sexcams.example/en/2.html https://hot-porn.example.net/de/15
https://ads-server.example.com/click?id=5 http://www.ads-network.example/en/4 https://popup-ads.example.net/fr/8
https://track-ads.example.org/pixel http://adtracker.example.com/en/19 https://tracking-pixel.example/de/6
https://spam-links.example.com/en/3 http://www.link-spam.example.net/es/14 https://link-farm.example.org/en/22
http://free-followers.example/en/7 https://www.free-money.example.com/de/13 https://free-jackpot.example.net/en/1
https://payday-loans.example.org/en/16 http://m.fast-loans.example/fr/2 https://win-prizes.example.com/es/9
http://win-lottery.example.net/en/25 https://poker-win.example.org/de/4 http://www.poker-bonus.example/en/10
https://cracked-games.example.com/download http://keygen-warez.example.net/en/18 https://warez.example.org/fr/5
"""
WANTED = """
https://www.city-library.example/en/12 http://m.library-catalogue.example/search?id=4 https://library.example.com/
https://river-museum.example.org/de/7 http://www.art-museum.example/en/33.html https://museums.example.net/fr/1
https://physics-notes.example.com/en/9 http://lecture-notes.example.net/maths https://m.field-notes.example/es/21
http://garden-club.example.org/en/5 https://www.chess-club.example/en/8 https://book-club.example.com/de/2
https://health-advice.example.net/en/17 http://www.family-doctor.example/fr/3 https://m.hospital.example.com/en/6
http://local-news.example.org/es/11 https://www.daily-news.example/en/2.html https://weather-news.example.net/de/15
https://docs-server.example.com/page?id=5 http://www.open-docs.example/en/4 https://manuals.example.net/fr/8
https://bus-timetable.example.org/stops http://railways.example.com/en/19 https://hiking-trails.example/de/6
https://history-blog.example.com/en/3 http://www.cooking-blog.example.net/es/14 https://farm-life.example.org/en/22
http://free-software.example/en/7 https://www.free-lectures.example.com/de/13 https://open-data.example.net/en/1
https://town-council.example.org/en/16 http://m.parliament.example/fr/2 https://wind-power.example.com/es/9
http://winter-sports.example.net/en/25 https://school-orchestra.example.org/de/4 http://www.university.example/en/10
https://classic-games.example.com/reviews http://translation.example.net/en/18 https://astronomy.example.org/fr/5
"""


class Rule(NamedTuple):
    """Fits addresses whose host is ``host`` or below it and whose path starts
    with ``path``; ``verdict`` is allow or block."""
    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What follows the first ``://``, up to /, ? or #, with A to Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def examples(spark: SparkSession) -> DataFrame:
    """(url, label): labelled addresses to start with; label 1 is unwanted."""
    return spark.createDataFrame([(u, 1) for u in UNWANTED.split()] + [(u, 0) for u in WANTED.split()],
                                 "url string, label int")


def slots(part: str, text: str) -> np.ndarray:
    """Hashed n-grams of one part of an address, which is marked at both ends."""
    marked = f"^{text}$" if text else ""
    grams = {marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)}
    return np.array([zlib.crc32(f"{part}{g}".encode()) % SLOTS for g in sorted(grams)], np.int64)


def train(hosts: list[str], paths: list[str], labels: np.ndarray, passes: int = 1500, rate: float = 0.16,
          decay: float = 2.5e-3) -> np.ndarray:
    """Weights of a logistic regression whose intercept is the prior, so that names
    unlike all examples are not blocked.  Labels weigh by their share, which leaves
    n-grams that both have alike at zero."""
    weights = np.zeros(SLOTS)
    if len(labels):
        found = [np.concatenate([slots("h", h), slots("p", p)]) for h, p in zip(hosts, paths, strict=True)]
        rows, columns = np.repeat(np.arange(len(found)), [len(s) for s in found]), np.concatenate(found)
        share = np.where(labels == 1, SHARE / max(labels.sum(), 1), (1 - SHARE) / max((1 - labels).sum(), 1))
        for _ in range(passes):
            logits = PRIOR + np.bincount(rows, weights[columns], len(labels))
            error = (labels - 1 / (1 + np.exp(-logits))) * share
            weights += rate * (np.bincount(columns, error[rows], SLOTS) - decay * weights)
    return weights


def fit(labelled: DataFrame, rows: int = 20_000) -> np.ndarray:
    """Train on (url, label).  At most ``rows`` addresses are used, picked by a
    hash; null labels and addresses without a host do not count."""
    known = labelled.where(F.col("label").isin(0, 1) & (host(F.col("url")) != "")).select(
        F.xxhash64("url").alias("doc_id"), F.col("url").alias("text"), "label").orderBy("doc_id").limit(rows)
    parts = known.select("doc_id", F.concat_ws("/", host(F.col("text")), path(F.col("text"))).alias("text"), "label")

    def run(texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
        hosts, _, paths = zip(*(t.partition("/") for t in texts)) if texts else ((), (), ())
        return {"weights": train(list(hosts), list(paths), labels)}

    return training.train_once(parts, run)["weights"]


def score(host: Column, path: Column, weights: np.ndarray) -> Column:
    """How likely an address is unwanted, from 0 to 1."""
    used = np.flatnonzero(weights)
    kept = weights[used].astype(np.float32)

    @F.pandas_udf("double")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        full = np.zeros(SLOTS)
        full[used] = kept
        # Hosts, and the first parts of paths, repeat a lot.
        logit = {p: Memo(lambda text, p=p: full[slots(p, text)].sum()) for p in "hp"}
        for hosts, paths in batches:
            yield pd.Series([1 / (1 + np.exp(-PRIOR - logit["h"][h] - logit["p"][p])) for h, p in zip(hosts, paths, strict=True)],
                            dtype=float)

    return judged(host, path)


def fitting(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, rules: list[Rule], weights: np.ndarray) -> DataFrame:
    """``pages`` with host, path, rule, verdict and score; same-named columns are
    replaced.

    The longest of the fitting rules decides (of equals, the last by host).  Where
    none fits, addresses with a score above one half are blocked.  A null address,
    or one without ``://``, has an empty host and path and is allowed.  Rules are
    part of the query plan: a list of hundreds, not of millions.
    """
    parts = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    known = parts.withColumns({"rule": fitting(F.col("host"), F.col("path"), rules),
                               "score": score(F.col("host"), F.col("path"), weights)})
    verdict = F.coalesce("rule.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return known.withColumn("verdict", verdict).withColumn("rule", F.col("rule.rule"))
