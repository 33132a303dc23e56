"""URL filtering by association rules, in DataFrame operations only.

Listed rules (a host and a path prefix, allow or block) judge the URLs they fit.
Those verdicts are the labels from which frequent-pattern growth mines
combinations of URL tokens that point to blocked pages. Tokens that only occur
together, such as the keys of a tracking link, are mined as one item, since their
subsets would double with every token. Rules with enough
support and confidence are kept in an inverted index from token to rule, and a
URL that no listed rule fits is blocked when it holds all tokens of a mined one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callscope.llm.text import LOWER, UPPER

BLOCKED = "verdict=block"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule is written ``host/path`` and fits its host and all subdomains where
    the URL's path starts with the rule's. Of equally long rules the first wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, judged in sorted(reversed(rules), key=lambda r: len(r[0])):
        own_host, _, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(f"/{own_path}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host labels, words of the path and keys of the query; digits count as one token ``0``."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    words = F.regexp_replace(F.translate(path, UPPER, LOWER), r"[0-9]+", "0")
    keys = F.regexp_replace(F.translate(query, UPPER, LOWER), r"=[^&]*", "")
    tagged = lambda tag, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))
    return F.array_distinct(F.concat(tagged("host=", F.split(host, r"\.")), tagged("path=", F.split(words, r"[/.\-_]+")),
                                     tagged("query=", F.split(keys, "&"))))


def joint_tokens(urls: DataFrame, support: float) -> DataFrame:
    """Frequent tokens (token, item): those found in exactly the same URLs share an item, the smallest of them.

    ``urls`` holds distinct texts ``url`` with arrays ``tokens``. Sets of URLs are
    compared by their size and two 64-bit hashes.
    """
    least = F.ceil(F.lit(support) * F.lit(urls.count()))
    places = (urls.select("url", F.explode("tokens").alias("token")).groupBy("token")
              .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("url")).alias("one"),
                   F.bit_xor(F.xxhash64("url", F.lit(1))).alias("two")).where(F.col("n") >= least))
    return places.withColumn("item", F.min("token").over(Window.partitionBy("n", "one", "two"))).select("token", "item")


def mine_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.9) -> DataFrame:
    """Token sets that point to blocked URLs: rule_id, tokens, confidence, support.

    ``labelled`` holds arrays ``tokens`` and a text ``verdict``. A rule with a
    more general kept rule inside it is dropped. At most ``1 / support`` tokens
    are frequent for each position of a URL, which bounds the rules at any size.
    """
    baskets = labelled.select(F.when(F.col("verdict") == "block", F.array_append("tokens", BLOCKED))
                              .otherwise(F.col("tokens")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = (mined.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
             .withColumn("rule_id", F.xxhash64("tokens")))
    general = rules.select(F.col("tokens").alias("fewer"))
    covered = (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0)
    needless = (rules.withColumn("token", F.explode("tokens"))
                .join(general.withColumn("token", F.element_at("fewer", 1)), "token").where(covered).select("rule_id"))
    return rules.join(needless, "rule_id", "left_anti")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], support: float = 0.005,
               confidence: float = 0.9) -> DataFrame:
    """Add ``url_filter`` (host, path, rule, verdict) to each row; an input column of that name is replaced.

    Every row keeps its place, also with a null, empty or repeated URL; those
    without a host match no mined rule and are allowed.
    """
    host, path = split_url(F.col("url"))
    urls = (pages.select(F.col("url").cast("string").alias("url")).where("url is not null").groupBy("url")
            .agg(F.count("*").alias("n")).select("url", "n", host.alias("host"), path.alias("path")))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("verdict", verdict).withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    labelled = urls.where("verdict is not null")
    items = joint_tokens(labelled, support)
    baskets = (labelled.select("url", "verdict", F.explode_outer("tokens").alias("token")).join(items, "token", "left")
               .groupBy("url", "verdict").agg(F.collect_set("item").alias("tokens")))
    mined = mine_rules(baskets, support, confidence)
    index = mined.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("item")).join(items, "item")
    blocked = (urls.where("verdict is null").select("url", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("url", "rule_id").agg(F.count_distinct("item").alias("held"), F.first("needed").alias("needed"))
               .where("held = needed").select(F.col("url").alias("blocked_url")).distinct())
    columns = [F.col(f"`{c}`") for c in pages.columns if c != "url_filter"]
    rule, verdict = listed_rule(host, path, rules)
    judged = F.coalesce(verdict, F.when(F.col("blocked_url").isNotNull(), "block").otherwise("allow"))
    return (pages.join(blocked, F.col("url") == F.col("blocked_url"), "left")
            .select(*columns, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"),
                                       judged.alias("verdict")).alias("url_filter")))
