"""Judge URLs by host and path rules and by a list of blocked pages.

Rules and blocked pages share one index of canonical keys. A URL asks for the
keys that could cover it: each suffix of its host with each path prefix whose
length some rule has, and its own canonical form. Most of those are absent, so a
blocked Bloom filter, sized by the index and small enough to broadcast,
turns them away first; only possible hits reach the exact hash join against the index,
which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnflow.llm.ascii import lower_ascii
from cairnflow.llm.bloom import keep_possible
from cairnflow.session import written

# (verdict, host, path prefix). A rule covers its host and all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Without a list of blocked pages, those on advertising, spam, gambling and adult sites are listed:
# sites whose host has one of these labels, or a label with one of these words between its hyphens.
LISTED_LABELS = ("ads-track", "cheap-pills", "free-bets", "spam-farm", "adult-x",
                 "casino", "casinos", "poker", "betting", "gambling", "roulette", "porn", "porno", "xxx")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of ``url``; both empty for NULL or a URL without ``://``."""
    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def canonical_page(host: Column, path: Column) -> Column:
    """One key for the usual spellings of a page: no www or mobile prefix, port, file ending or final slash."""
    plain_host = F.regexp_replace(host, r"^(?:www|m)\.|:\d+$", "")
    return F.concat(F.lit("="), plain_host, F.regexp_replace(path, r"(?:/index)?(?:\.html?)?/*$", ""))


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each row.

    ``rules`` has (verdict, host, path); the longest fitting rule decides. Where
    none fits, a page in ``listed`` (a column ``url``) is blocked and any other
    allowed. A NULL or malformed URL has an empty host and path, fits no rule
    and is allowed. Existing columns with the new names are replaced; repeated rows are judged alike.
    """
    listed_key = canonical_page(*host_and_path(F.col("url")))
    index = written(
        rules.select(F.concat("host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
        .unionByName(listed.where(F.col("url").contains("://"))
                     .select(listed_key.alias("key"), F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")))
        .groupBy("key").agg(F.max("rule").alias("rule"), F.max("verdict").alias("verdict")), "url-index")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    host, path = host_and_path(F.col("_url"))
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").contains("://")).distinct()
    urls = urls.select("_url", host.alias("_host"), path.alias("_path"))
    labels = F.split("_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.when(F.length("_path") >= n, F.substring("_path", 1, n)) for n in lengths])
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(F.array_compact(prefixes), lambda p: F.concat(s, p))))
    asked = urls.select("_url", F.explode(F.array_append(keys, canonical_page(F.col("_host"), F.col("_path")))).alias("key"))
    possible = keep_possible(asked, F.col("key"), index, "key")
    # A rule always outranks a listed page, and a longer rule a shorter one.
    rank = F.struct(F.coalesce(F.length("rule"), F.lit(-1)), "rule")
    judged = (possible.join(index, "key").groupBy("_url")
              .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("_judged")))
    host, path = host_and_path(F.col(url))
    out = pages.join(judged, pages[url] == judged["_url"], "left")
    return (out.withColumns({"host": host, "path": path, "rule": F.col("_judged.rule"),
                             "verdict": F.coalesce("_judged.verdict", F.lit("allow"))})
            .drop("_url", "_judged"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def listed_pages(pages: DataFrame, labels: tuple[str, ...] = LISTED_LABELS) -> DataFrame:
    """The URLs of pages on sites that carry one of ``labels`` in their host, as a label or a word of one."""
    host, _ = host_and_path(F.col("url"))
    parts = F.concat(F.split(host, r"\."), F.split(host, r"[.-]"))
    return pages.where(F.arrays_overlap(parts, F.array(*map(F.lit, labels)))).select("url")


def page_verdicts(pages: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Per page: its host, path, the rule that fits it and the verdict.

    ``listed`` (a column ``url``) holds the blocked pages; by default they are those of ``listed_pages``.
    """
    listed = listed_pages(pages) if listed is None else listed
    judged = judge_urls(pages.select("page_id", "url"), rule_table(pages.sparkSession), listed)
    return judged.select("page_id", "host", "path", "rule", "verdict")
