"""URL filtering by host and path rules, with built-in functions only.

A rule names a host, which stands for its subdomains too, and the start of a
path. Comparing every URL with every rule would be a cross join. Instead each
URL is expanded into the expressions that could name it: every suffix of its
host with every directory at the start of its path. Expressions and rules meet
in an equi-join on a short prefix of their digests; the full digest and the
rest of the rule's path are then confirmed, and the longest rule decides.

The work is done once for each distinct host and path. Rules may be a large
list: nothing here needs them to fit in memory.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tables import replaced_columns, table, written

#: Hexadecimal digits of a digest that serve as join key.
KEY_DIGITS = 8


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, directory: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), directory), 256)


def _first(text: Column, mark: str, count: Column) -> Column:
    """``text`` up to the ``count``-th ``mark``, from the end if negative."""
    return F.call_function("substring_index", text, F.lit(mark), count)


def _directory(path: Column, depth: Column) -> Column:
    """The start of ``path`` up to and including its slash number ``depth``."""
    return F.when(depth == 0, F.lit("")).otherwise(F.concat(_first(path, "/", depth), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of
    those names are replaced.

    ``rules(action, host, path)`` holds ``allow`` and ``block`` rules. A rule
    fits a URL on its host or a subdomain whose path starts with the rule's.
    The longest fitting rule (host and path together) gives ``rule``, its host
    and path, and ``verdict``; between equally long ones ``block`` wins, then
    the smaller text. Without a fitting rule ``rule`` is null and the verdict
    is ``default``. Null and malformed URLs have an empty host and path.
    """
    slashes = F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"), F.lit("")))
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        "action", "host", "path", slashes.alias("depth"), F.size(F.split("host", r"\.")).alias("labels")
    )
    most = known.agg(F.max("depth"), F.max("labels")).first()
    max_depth, max_labels = most[0] or 0, most[1] or 0

    split = pages.select(F.struct("*").alias("row"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    own_labels = F.size(F.split("host", r"\."))
    expanded = (
        split.select("host", "path").where(F.col("host") != "").distinct()
        .withColumn("labels", F.explode(F.sequence(F.lit(1), F.least(own_labels, F.lit(max(1, max_labels))))))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.least(slashes, F.lit(max_depth)))))
        .withColumn("digest", _digest(_first(F.col("host"), ".", -F.col("labels")), _directory(F.col("path"), F.col("depth"))))
        .select("host", "path", "digest", F.substring("digest", 1, KEY_DIGITS).alias("key"))
    )
    rule_digest = _digest(F.col("host"), _directory(F.col("path"), F.col("depth")))
    named = known.select(
        F.substring(rule_digest, 1, KEY_DIGITS).alias("key"),
        rule_digest.alias("rule_digest"),
        F.col("path").alias("rule_path"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            (F.col("action") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
        ).alias("found"),
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path"))
    decided = written(
        expanded.join(named, "key").where(fits)
        .groupBy(F.col("host").alias("rule_host"), F.col("path").alias("full_path")).agg(F.max("found").alias("found")),
        "url_verdicts",
    )
    verdict = F.when(F.col("found.blocks"), "block").when(~F.col("found.blocks"), "allow").otherwise(default)
    return (
        split.join(decided, (F.col("host") == F.col("rule_host")) & (F.col("path") == F.col("full_path")), "left")
        .select("row", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
        .select(*replaced_columns(pages, "row", {name: name for name in ("host", "path", "rule", "verdict")}))
    )


#: Sections of the example domains, as (action, host, path).
SECTION_RULES = """
VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
       ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
AS rules(action, host, path)
"""


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of :data:`SECTION_RULES` on every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(f"SELECT * FROM {SECTION_RULES}")).drop("url")


#: The same result in DuckDB's SQL, over ``pages``.
URL_FILTER_SQL = r"""
WITH split AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
    FROM pages
), rules(action, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), ranked AS (
    SELECT split.*, rule_host || rule_path AS rule, action,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC NULLS LAST) AS place
    FROM split LEFT JOIN rules
    ON (host = rule_host OR host LIKE '%.' || rule_host) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict FROM ranked WHERE place = 1
"""
