"""Allow and block rules on url prefixes, found by a sorted sweep over nested intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexlink.llm.columns import ascii_lower

# Pieces into which the urls of one domain are dealt for the sweep.
SPLITS = 64
RESULTS = ("host", "path", "rule", "verdict")


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def nested_rules(rules: DataFrame) -> DataFrame:
    """``domain, path, stack``: each rule with the rules that enclose it, outermost first.

    ``rules`` holds ``host, path, verdict``. If a rule is given twice, ``block`` wins.
    Rules with a null field are ignored.
    """
    flat = (rules.dropna(subset=["host", "path", "verdict"])
            .groupBy(_reversed_host(ascii_lower(F.col("host"))).alias("domain"), "path")
            .agg(F.max("verdict").alias("verdict")))
    lengths = flat.groupBy("domain").agg(F.collect_set(F.length("path")).alias("lengths"))
    outer = flat.select("domain", F.col("path").alias("start"), "verdict")
    return (flat.join(lengths, "domain")
            .select("domain", "path", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("n"))
            .withColumn("start", F.expr("substring(path, 1, n)"))
            .join(outer, ["domain", "start"])
            .groupBy("domain", "path")
            .agg(F.sort_array(F.collect_list(F.struct("n", "start", "verdict"))).alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
               splits: int = SPLITS) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``: what the longest fitting rule says.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's path. Reversing a host puts a domain before its subdomains, so each
    url is looked up under the key ``reversed domain + path`` of its host and of
    every parent domain that has rules. Under such a key a rule is the interval
    of strings that start with it. A sweep over rules and urls in key order
    carries the stack of rules open at the last rule start; the innermost one
    that the url starts with is the longest fit of that domain.

    Equal urls are judged once. The urls of one domain are dealt over
    ``splits`` sweeps, each with a copy of that domain's rules, so no domain
    fills a single task. Urls that no rule fits, nulls and texts without
    ``://`` get ``default`` and a null rule. Columns of ``pages`` named like the
    four results are replaced.
    """
    judged = pages.select(F.struct(*[c for c in pages.columns if c not in RESULTS]).alias("page"),
                          host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    stacks = nested_rules(rules)
    labels = F.reverse(F.split("host", r"\."))
    starts = stacks.select("domain", "path", "stack",
                           F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"))
    # Dealt before the first join, because one domain may hold most urls.
    keys = (judged.select("host", "path").where("host != ''").distinct()
            .select("host", "path", F.explode(F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("domain"),
                F.pmod(F.xxhash64("host", "path"), F.lit(splits)).cast("int").alias("split"))
            .join(starts.select("domain", "split").distinct(), ["domain", "split"], "left_semi"))
    sweep = (Window.partitionBy("domain", "split").orderBy("path", F.col("host").isNotNull())
             .rowsBetween(Window.unboundedPreceding, 0))
    fits = (keys.unionByName(starts, allowMissingColumns=True)
            .withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
            .where("host is not null")
            .withColumn("fit", F.try_element_at(
                F.filter("open", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(-1)))
            .where("fit is not null")
            .withColumn("rule", F.concat(_reversed_host(F.col("domain")), F.col("fit.start"))))
    best = (fits.groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), F.length("domain").alias("m"), "rule",
                                F.col("fit.verdict").alias("verdict"))).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select("page.*", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
