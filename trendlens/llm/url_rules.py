"""Allow and block rules for URLs, found with a sort-merge range join.

A rule names a host, which stands for its subdomains too, and the beginning of a path. The key of a rule or
a URL is the host with its labels reversed, followed by the path. All keys that begin with a rule's key form
an interval, and intervals are either nested or apart. One sorted sweep passes where rules begin and end and
where URLs lie, and keeps a stack of the rules that are active; its top is the longest rule that fits.
The stack is two window functions: its height is a running sum, and its top the last rule that began at
that height.

A URL takes part once for each domain it belongs to (``a.b.com``, ``b.com``, ``com``), as deep as rules go,
since a rule for ``com`` holds below it whatever the subdomain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: URLs are dealt into parts of about this many, as a third of all can share a domain; each part is swept apart, past
#: all rules of the domain.
PART_PAGES = 1 << 20
#: Fewest parts, so that small tables use many cores too.
LEAST_PARTS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark or hash, in lower case; else empty."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From behind the host up to a question mark, a hash or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", parts: int | None = None) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of equal rules with different verdicts, the last in
    alphabetical order holds (block before allow); of equally long rules, the one with the longer host. Where
    none fits, ``rule`` is null and the verdict is ``default``. A null URL has an empty host and path. The number of
    ``parts`` follows that of the pages unless it is given.
    """
    parts = parts or max(LEAST_PARTS, pages.count() // PART_PAGES)
    unique = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    deepest = unique.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    urls = (
        pages.groupBy("page_id", "url").count()
        .select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"), "count")
    )
    levels = urls.withColumn("level", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))))
    reversed_host = lambda parts: F.array_join(F.reverse(parts), ".")
    places = levels.select(
        reversed_host(F.slice(labels, -F.col("level"), F.col("level"))).alias("domain"),
        F.pmod(F.xxhash64("page_id", "url"), F.lit(parts)).cast("int").alias("part"),
        F.col("path").cast("binary").alias("at"),
        F.lit(0).alias("step"),
        F.struct("page_id", "url", "host", "path", "count").alias("page"),
        F.lit(None).cast("struct<host:string,path:string,verdict:string>").alias("rule"),
    )
    each = unique.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("step", F.explode(F.array(F.lit(1), F.lit(-1))))
    edges = each.select(
        reversed_host(labels).alias("domain"),
        "part",
        # No UTF-8 text has the byte FF, so this end lies behind all paths that begin with the rule's.
        F.when(F.col("step") == 1, F.col("path").cast("binary")).otherwise(F.concat(F.col("path").cast("binary"), F.lit(b"\xff"))).alias("at"),
        "step",
        F.lit(None).cast(places.schema["page"].dataType).alias("page"),
        F.when(F.col("step") == 1, F.struct("host", "path", "verdict")).alias("rule"),
    )
    sweep = Window.partitionBy("domain", "part").orderBy("at", F.desc("step"))
    stack = places.unionByName(edges).withColumn("height", F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, 0)))
    level = Window.partitionBy("domain", "part", "height").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    top = F.when(F.col("height") > 0, F.last("rule", ignorenulls=True).over(level))
    fitting = stack.withColumn("rule", top).where(F.col("page").isNotNull())
    rank = F.when(F.col("rule").isNotNull(), F.struct((F.length("rule.host") + F.length("rule.path")).alias("length"), F.length("rule.host").alias("host_length"), F.col("rule")))
    best = fitting.select("page.*", rank.alias("best")).groupBy("page_id", "url", "host", "path", "count").agg(F.max("best").alias("best"))
    return best.withColumn("copy", F.explode(F.expr("sequence(1L, count)"))).select(
        "page_id", "host", "path",
        F.concat("best.rule.host", "best.rule.path").alias("rule"),
        F.coalesce("best.rule.verdict", F.lit(default)).alias("verdict"),
    )
