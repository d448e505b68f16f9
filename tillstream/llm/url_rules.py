"""URL filter: fixed host and path rules, and association rules mined for the rest.

FP-growth mines which combinations of host and path words go with ``block``; rules
with enough support and confidence judge the URLs that no fixed rule fits.  Rules are
found by their rarest word, so a URL meets only the few rules it could satisfy.

There are two kinds of examples, mined apart.  URLs labelled by hand tell unwanted kinds
of sites.  URLs that a fixed rule decides tell more of the sites at hand, but are not a
fair sample: on hosts where the fixed rules only block, every word looks bad.  Such
examples are left out, and what a fixed rule's own words explain is not held against
other URLs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.storage import stored, table

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
BLOCKED = "verdict=block"

# Host, start of the path, verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Labelled URLs: unwanted and ordinary sites, made up after common kinds of both.
UNWANTED_URLS = (
    # Gambling.
    "http://casino-royal.com/", "http://grand-casino.net/play", "http://online.casino.org/", "http://sport-bets.com/", "http://bets-now.net/",
    "http://bets.daily.org/odds", "http://poker-room.com/", "http://texas-poker.net/", "http://poker.live.org/", "http://lucky-slots.com/",
    "http://slots.party.net/", "http://mega-slots.org/spin",
    # Drugs sold without a prescription.
    "http://diet-pills.com/", "http://pills-shop.net/order", "http://blue.pills.org/", "http://viagra-store.com/", "http://buy-viagra.net/",
    "http://viagra.direct.org/",
    # Adult sites.
    "http://adult-chat.com/", "http://adult.video.net/", "http://only-adult.org/", "http://xxx-tube.com/", "http://free-xxx.net/", "http://xxx.cams.org/",
    "http://porn-hd.com/", "http://top-porn.net/", "http://porn.clips.org/",
    # Advertising, tracking, link farms.
    "http://ads-server.com/click", "http://ads.media.net/", "http://pop-ads.org/", "http://tracker-pixel.com/", "http://web-tracker.net/", "http://tracker.stats.org/",
    "http://spam-links.com/", "http://seo-spam.net/", "http://spam.pages.org/",
)
ORDINARY_URLS = (
    "http://royal-museum.com/", "http://grand-hotel.net/rooms", "http://online.library.org/", "http://sport-news.com/", "http://weather-now.net/",
    "http://daily.herald.org/", "http://tea-room.com/", "http://texas-travel.net/", "http://live.concerts.org/play", "http://lucky-dog.com/",
    "http://party.recipes.net/", "http://mega-store.org/order", "http://diet-guide.com/", "http://book-shop.net/order", "http://blue.whales.org/",
    "http://garden-store.com/", "http://buy-local.net/", "http://direct.trains.org/", "http://chat-help.com/", "http://video.lessons.net/",
    "http://only-vinyl.org/", "http://tube-map.com/", "http://free-courses.net/", "http://cams.observatory.org/", "http://photo-hd.com/",
    "http://top-science.net/", "http://clips.archive.org/", "http://mail-server.com/", "http://media.school.net/", "http://pop-music.org/",
    "http://pixel-art.com/", "http://web-design.net/", "http://stats.office.org/", "http://golf-links.com/", "http://farm-market.net/", "http://pages.poets.org/",
)
LABELLED_URLS = (*((url, "block") for url in UNWANTED_URLS), *((url, "allow") for url in ORDINARY_URLS))
# A word must be in so many labelled URLs to become a rule; a single site's name is none.
LEAST_LABELLED = 3


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path starts the URL's, as a struct; else null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        named = F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, named).otherwise(chosen)
    return chosen


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of a URL's host, cut at dots and hyphens, and of its path, which have a slash before them."""
    labels = F.filter(F.split(host, "[.-]"), lambda x: x != "")
    words = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, words))


def words_of_rules(rules: Sequence[tuple[str, str, str]]) -> list[str]:
    """The host and path words that fixed rules name, written as in :func:`url_words`."""
    labels = {label for host, _, _ in rules for label in re.split("[.-]", host) if label}
    return sorted(labels | {f"/{word}" for _, start, _ in rules for word in start.split("/") if word})


def comparable_examples(examples: DataFrame, named: Sequence[str]) -> DataFrame:
    """The examples without those on hosts where fixed rules only block: a host label they name is in no allowed example."""
    allowed = examples.where("verdict = 'allow'").select(F.explode("words").alias("word"))
    seen = {row.word for row in allowed.where(F.col("word").isin(*named)).distinct().collect()}
    only_blocked = F.array(*(F.lit(word) for word in named if word[0] != "/" and word not in seen)).cast("array<string>")
    return examples.where(~F.arrays_overlap("words", only_blocked))


def mined_rules(
    examples: DataFrame, named: Sequence[str], min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
    fair: bool = False,
) -> DataFrame:
    """Word combinations that go with ``block``: ``(words, key)``, the key being the rarest word.

    Words that always occur together count as one, since a long URL would otherwise give
    every combination of its words.

    ``examples`` has ``page_id``, ``words`` and ``verdict``; ``named`` are the fixed rules' words.  A
    rule is dropped if fewer of its words are a rule already, if fixed rules name all its
    words, or if no allowed example holds its words.  The last does not hold for ``fair``
    examples, each labelled for itself: there a word may be in none because it is bad.
    """
    examples = comparable_examples(examples, named)
    least = examples.count() * min_support
    listed = examples.select("page_id", "verdict", F.explode("words").alias("word"))
    page = F.xxhash64("page_id")
    counted = listed.groupBy("word").agg(F.count("*").alias("count"), F.bit_xor(page).alias("pages"), F.sum(page % 2**40).alias("more"))
    # Words on the same pages, told by their count and two sums, are one item, named after one of them.
    together = stored(
        counted.where(F.col("count") >= least).groupBy("count", "pages", "more").agg(
            F.min_by("word", F.struct(F.col("word").isin(*named), "word")).alias("word"), F.array_sort(F.collect_list("word")).alias("all")
        ).select("word", "count", "all"),
        "frequent-url-words",
    )
    frequent = together.drop("all")
    baskets = (
        listed.join(frequent, "word", "left_semi").groupBy("page_id", "verdict").agg(F.collect_set("word").alias("words"))
        .select(F.array_append("words", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    )
    # Examples without frequent words count for the support too.
    share = min(1.0, least / max(1, baskets.count()))
    model = FPGrowth(minSupport=share, minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where(F.col("consequent")[0] == BLOCKED)
        .where(~F.exists("antecedent", lambda x: x.startswith("verdict=")))
        .select(F.array_sort("antecedent").alias("words"), (F.col("confidence") < 1).alias("also_allowed"))
    )
    found = stored(rules.withColumn("rule_id", F.xxhash64("words")), "url-rules")
    ranked = found.select("rule_id", "words", "also_allowed", F.explode("words").alias("word")).join(frequent, "word")
    keyed = ranked.groupBy("rule_id", "words", "also_allowed").agg(F.min_by("word", F.struct("count", "word")).alias("key"))
    shorter = keyed.select(F.col("words").alias("fewer"), F.col("key").alias("word"))
    covered = ranked.join(shorter, "word").where(
        (F.size("fewer") < F.size("words")) & (F.size(F.array_except("fewer", "words")) == 0)
    )
    # Rules of fixed rules' words go last, so that longer ones they explain are gone by then.
    own_word = F.exists("words", lambda x: ~x.isin(*named))
    kept = keyed.join(covered, "rule_id", "left_anti").where(own_word & (F.col("also_allowed") | F.lit(fair)))
    items = kept.select("rule_id", "key", F.explode("words").alias("word")).join(together, "word")
    return items.groupBy("rule_id", "key").agg(F.flatten(F.collect_list("all")).alias("words")).select("words", "key")


def labelled_rules(spark: SparkSession, labelled: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules as of :func:`mined_rules` from ``(url, verdict)`` pairs labelled by hand."""
    urls = spark.createDataFrame([(n, *pair) for n, pair in enumerate(labelled)], "page_id long, url string, verdict string")
    examples = urls.select("page_id", "verdict", url_words(url_host(F.col("url")), url_path(F.col("url"))).alias("words"))
    return mined_rules(examples, (), min_support=LEAST_LABELLED / max(LEAST_LABELLED, len(labelled)), fair=True)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
    labelled: Sequence[tuple[str, str]] = LABELLED_URLS,
) -> DataFrame:
    """Per page: host, path, the fixed rule that fits (or null) and the verdict.

    Without a fixed rule, a URL that holds all words of a mined rule is blocked
    and any other allowed.  Rules are mined from the URLs that fixed rules decide and
    from ``labelled``, pairs of a URL and ``block`` or ``allow``.  Null URLs have an empty host and path.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = stored(
        parts.withColumn("fixed", fitting_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "fixed.rule", "fixed.verdict", url_words(F.col("host"), F.col("path")).alias("words")),
        "judged-urls",
    )
    mined = mined_rules(judged.where("verdict is not null"), words_of_rules(rules)).union(labelled_rules(pages.sparkSession, labelled))
    open_urls = judged.where("verdict is null").select("page_id", "words", F.explode("words").alias("key"))
    blocked = (
        open_urls.join(mined.withColumnRenamed("words", "needed"), "key")
        .where(F.size(F.array_except("needed", "words")) == 0)
        .select("page_id").distinct().withColumn("mined", F.lit("block"))
    )
    return judged.join(blocked, "page_id", "left").select(
        F.col("page_id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every row of ``pages``."""
    return judge_urls(table(spark, folder, "pages"), RULES)
