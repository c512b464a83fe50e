"""Allow or block web addresses by rules, and by what labelled pages of a host show.

For addresses that no rule covers, each host gets a tree of path templates.
Segments that vary, such as numbers and titles, become wildcards; branches whose
labelled pages are alike are merged; and templates with too few good pages are
blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.store import saved

#: Verdict, and host and path that an address must have; subdomains are included.
Rule = tuple[str, str, str]
RULES: list[Rule] = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
WILDCARD = "*"


def host_of(url: Column) -> Column:
    """The part after the first ``://``, with small ASCII letters; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, capitals, small), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, site, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        named = F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def path_templates(pages: DataFrame, *, min_share: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Add ``template``: the path with a wildcard for each segment that varies.

    ``pages`` has columns ``host`` and ``path``. Going down from the host, a
    segment keeps its name if it holds at least ``min_share`` of the pages below
    its parent template and ``min_pages`` of them. This goes on until no template
    with ``min_pages`` pages has another segment; below smaller ones no segment
    can keep its name.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = pages.withColumn("parts", parts).withColumn("template", F.lit(""))
    step, more = F.get("parts", F.lit(0)), F.size("parts") > 0
    while True:
        rows = rows.withColumn("step", step)
        counts = rows.where("step is not null").groupBy("host", "template", "step").agg(F.count("*").alias("n"))
        totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        known = counts.join(totals, ["host", "template"]).select(
            "host",
            "template",
            "step",
            ((F.col("n") >= min_pages) & (F.col("n") >= min_share * F.col("total"))).alias("fixed"),
            (F.col("total") < min_pages).alias("few"),
        )
        name = F.when(F.col("fixed"), F.col("step")).otherwise(WILDCARD)
        rest = F.repeat(F.lit(f"/{WILDCARD}"), F.size("parts"))
        ending = F.when(F.col("step").isNull(), "").when(F.col("few"), rest).otherwise(F.concat(F.lit("/"), name))
        left = F.when(F.col("few"), F.slice("parts", 1, 0)).otherwise(F.slice("parts", 2, 1 << 20))
        rows = saved(
            rows.join(known, ["host", "template", "step"], "left")
            .withColumn("template", F.concat("template", ending))
            .withColumn("parts", left)
            .drop("step", "fixed", "few"),
            "templates",
        )
        if rows.where(more).isEmpty():
            return rows.drop("parts")


def _merge_similar(branches: Column, similar: float) -> Column:
    """Groups of branches, ordered by share, whose shares of good pages don't differ."""

    def group(templates: Column, n: Column, g: Column) -> Column:
        return F.struct(templates.alias("templates"), n.alias("n"), g.alias("g"))

    def add(groups: Column, branch: Column) -> Column:
        last = F.get(groups, F.size(groups) - 1)
        n, g = last["n"] + branch["n"], last["g"] + branch["g"]
        share = F.try_divide(g, n)
        variance = share * (1 - share) * F.try_divide(n, last["n"] * branch["n"])
        gap = branch["share"] - F.try_divide(last["g"], last["n"])
        alike = gap * gap <= similar * similar * variance + 1e-12  # null without labels
        own = group(F.array(branch["template"]), branch["n"], branch["g"])
        with_last = group(F.concat(last["templates"], F.array(branch["template"])), n, g)
        return F.when(
            alike,
            F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(with_last)),
        ).otherwise(F.concat(groups, F.array(own)))

    none = F.array().cast("array<struct<templates:array<string>,n:bigint,g:double>>")
    return F.aggregate(branches, none, add)


def template_purity(
    pages: DataFrame, *, strength: float = 10.0, similar: float = 1.96
) -> DataFrame:
    """The share of good pages of each template, smoothed towards its surroundings.

    ``pages`` has ``host``, ``template`` and ``good`` (null: not labelled).
    Templates below one parent are branches. In the order of their shares, each
    is merged with those before it unless the two shares differ by more than
    ``similar`` standard errors; merged branches have one share. A branch without
    labels takes that of all branches of its parent. Shares are smoothed
    as if ``strength`` more pages were as good as the host's, and those of hosts
    likewise towards all pages.
    """
    count = [F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("double")), F.lit(0.0)).alias("g")]
    leaves = pages.groupBy("host", "template").agg(*count)
    parent = F.regexp_replace("template", "/[^/]*$", "")
    leaves = saved(leaves.withColumn("parent", parent), "purity")
    hosts = leaves.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("g").alias("host_g"))
    total = leaves.agg(F.sum("n"), F.sum("g")).first()
    overall = (total[1] or 0.0) / total[0] if total[0] else 1.0

    def smoothed(g: Column, n: Column, towards: Column) -> Column:
        return (g + strength * towards) / (n + strength)

    # named segments hold a least share of their parent's pages each, so a parent has few branches
    branch = F.struct(F.try_divide("g", "n").alias("share"), "template", "n", "g")
    families = leaves.groupBy("host", "parent").agg(
        F.sort_array(F.collect_list(branch)).alias("branches"),
        F.sum("n").alias("branch_n"),
        F.sum("g").alias("branch_g"),
    )
    merged = families.withColumn("merged", _merge_similar(F.col("branches"), similar)).select(
        "host", "branch_n", "branch_g", F.inline("merged")
    )
    known = F.col("n") > 0
    return (
        merged.join(hosts, "host")
        .withColumn("host_purity", smoothed(F.col("host_g"), F.col("host_n"), F.lit(overall)))
        .select(
            "host",
            F.explode("templates").alias("template"),
            smoothed(
                F.when(known, F.col("g")).otherwise(F.col("branch_g")),
                F.when(known, F.col("n")).otherwise(F.col("branch_n")),
                F.col("host_purity"),
            ).alias("purity"),
        )
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    key: str = "page_id",
    url: str = "url",
    good: str = "good",
    min_purity: float = 0.5,
) -> DataFrame:
    """Allow or block each address.

    The longest rule that fits decides. Otherwise an address is blocked if the
    smoothed purity of its path template is below ``min_purity``; ``good`` says
    of labelled pages whether they are good, and is null for the others. Returns
    the key, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``template`` and ``purity``, one row for each row of ``pages``.

    Null addresses and those without ``://`` have an empty host and path, and are
    judged together. Null and repeated keys are kept; other columns aren't read;
    an empty table gives an empty one.
    """
    rows = pages.select(
        pages[key].alias("key"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"), pages[good].alias("good")
    )
    rows = path_templates(rows)
    purity = template_purity(rows)
    ruled = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return (
        rows.join(purity, ["host", "template"])
        .withColumn("ruled", ruled)
        .select(
            F.col("key").alias(key),
            "host",
            "path",
            "ruled.rule",
            F.coalesce("ruled.verdict", own).alias("verdict"),
            "template",
            "purity",
        )
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's address.

    The number at the end of an address is that of the document it shows. A page
    is good if this document is labelled as of good quality and not toxic.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})[^0-9/]*/?$", 1)
    labelled = pages.withColumn("shown", F.nullif(number, F.lit("")).cast("long")).join(
        labels, F.col("shown") == F.col("doc_id"), "left"
    )
    return judge_urls(labelled, RULES)
