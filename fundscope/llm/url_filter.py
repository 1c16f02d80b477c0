"""URL filter: explicit site rules, and a tree of path templates judged by labelled pages.

The paths of a host form a tree. A segment value that enough pages of its branch share is part of the
template, at any depth and however large the host; all others become the wildcard ``*``. Each branch has a smoothed share of bad labelled
pages, shrunk towards its parent's. Sibling branches whose shares differ by no more than chance are merged and
judged together. Pages are blocked whose template ends with too large a share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import gather, materialise, read_table

MIN_PAGES = 20
PRIOR_PAGES = 20.0
MIN_LABELLED = 10
SIMILAR_DEVIATIONS = 2.0
MAX_BAD_SHARE = 0.6

# (verdict, host and path): a rule holds for its host, all subdomains, and paths that start with its path.
SITE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACE = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, lower-cased (A-Z); empty for a null url or one without it."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PLACE, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PLACE, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (verdict, rule); null if none does."""
    fitting = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fitting)
    return fitting


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, pages, ...), written, with ``template``: the path's segments, those of few pages as ``*``.

    Each round fixes one segment of the paths whose branch still has enough pages for more; all others leave
    with wildcards. So a few very long paths cost rounds over themselves, not over the whole table.
    """
    def rounds() -> Iterator[DataFrame]:
        segments = F.filter(F.split("path", "/"), lambda s: s != "")
        current, depth = paths.withColumns({"_segments": segments, "template": F.array().cast("array<string>")}), 0
        while True:
            here = F.get("_segments", F.lit(depth))
            counts = materialise(current.where(here.isNotNull()).groupBy("host", "template", here.alias("segment"))
                                 .agg(F.sum("pages").alias("n")), "url-segments")
            fixed = counts.where(F.col("n") >= MIN_PAGES).select("host", "template", "segment", F.lit(True).alias("fixed"))
            others = (counts.where(F.col("n") < MIN_PAGES).groupBy("host", "template").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= MIN_PAGES).select("host", "template", F.lit(True).alias("many")))
            joined = current.withColumn("segment", here).join(fixed, ["host", "template", "segment"], "left").join(others, ["host", "template"], "left")
            longer = F.concat("template", F.array(F.when(F.col("fixed"), F.col("segment")).otherwise("*")))
            step = materialise(joined.select(
                *paths.columns, "_segments", F.when(F.col("segment").isNull(), F.col("template")).otherwise(longer).alias("template"),
                (F.col("segment").isNotNull() & F.coalesce("fixed", "many", F.lit(False))).alias("open")), "url-branches")
            rest = F.array_repeat(F.lit("*"), F.size("_segments") - F.size("template"))
            yield step.where(~F.col("open")).select(*paths.columns, F.concat("template", rest).alias("template"))
            current, depth = step.where("open").drop("open"), depth + 1
            if current.isEmpty():
                return

    return gather(rounds(), "url-templates")


def _similar_siblings(nodes: DataFrame) -> DataFrame:
    """(host, parent, depth, n, b, all, bad): the counts of a branch, and those of all siblings like it.

    By rising share, a branch joins the group before it unless their shares differ by more than chance
    explains among that many siblings. Siblings with equal counts are handled as one row.
    """
    counts = nodes.where(F.col("n") >= MIN_LABELLED).groupBy("host", "parent", "depth", "n", "b").agg(F.count("*").alias("k"))
    ranked = counts.groupBy("host", "parent", "depth").agg(F.sum("k").alias("siblings"), F.sort_array(F.collect_list(
        F.struct(((F.col("b") + 0.5) / (F.col("n") + 1)).alias("rate"), "n", "b", "k"))).alias("ranked"))
    group = "struct(g.start AS start, g.at - g.start AS length, g.all AS all, g.bad AS bad)"
    both = "((g.bad + x.b + 1D) / (g.all + x.n + 2D))"
    apart = (f"g.at > 1 AND x.rate - (g.bad + 0.5D) / (g.all + 1D) > greatest({SIMILAR_DEVIATIONS}D, sqrt(2 * ln(siblings))) "
             f"* sqrt({both} * (1 - {both}) * (1D / x.n + 1D / g.all))")
    state = "struct({0} AS closed, {1} AS at, {2} AS start, {3} AS all, {4} AS bad)"
    start = state.format("CAST(array() AS array<struct<start: int, length: int, all: bigint, bad: bigint>>)", "1", "1", "0L", "0L")
    new = state.format(f"array_append(g.closed, {group})", "g.at + 1", "g.at", "x.n * x.k", "x.b * x.k")
    more = state.format("g.closed", "g.at + 1", "g.start", "g.all + x.n * x.k", "g.bad + x.b * x.k")
    groups = F.expr(f"aggregate(ranked, {start}, (g, x) -> IF({apart}, {new}, {more}), g -> array_append(g.closed, {group}))")
    return (ranked.select("host", "parent", "depth", "ranked", F.explode(groups).alias("g"))
            .select("host", "parent", "depth", "g.all", "g.bad", F.explode(F.expr("slice(ranked, g.start, g.length)")).alias("x"))
            .select("host", "parent", "depth", "x.n", "x.b", "all", "bad"))


def template_shares(templates: DataFrame) -> DataFrame:
    """(host, template, bad_share) from (host, template, labelled, bad)."""
    leaves = templates.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    chains = leaves.select("host", "template", "labelled", "bad", F.explode(F.expr("sequence(0, size(template))")).alias("depth"))
    chains = chains.withColumn("node", F.expr("slice(template, 1, depth)"))
    nodes = chains.groupBy("host", "node").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b")).withColumns({
        "parent": F.expr("slice(node, 1, greatest(size(node) - 1, 0))"), "depth": F.size("node")})
    # Branches with few labelled pages stand alone.
    grouped = nodes.join(_similar_siblings(nodes), ["host", "parent", "depth", "n", "b"], "left").select(
        "host", "node", "n", F.coalesce("all", "n").alias("all"), F.coalesce("bad", "b").alias("bad"))
    line = (chains.select("host", "template", "depth", "node").join(grouped, ["host", "node"])
            .groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("depth", "n", "all", "bad"))).alias("line")))
    overall = leaves.agg(F.sum("labelled").alias("all_n"), F.sum("bad").alias("all_b"))
    # From the host down, each group moves its parent's share; an only branch repeats its parent and doesn't.
    step = (f"struct(CASE WHEN x.depth > 0 AND x.n = s.n THEN s.share ELSE (x.bad + {PRIOR_PAGES}D * s.share) / (x.all + {PRIOR_PAGES}D) END "
            "AS share, x.n AS n)")
    start = "struct(coalesce((all_b + 1D) / (all_n + 2D), 0.5D) AS share, -1L AS n)"
    return line.crossJoin(F.broadcast(overall)).select(
        "host", "template", F.expr(f"aggregate(line, {start}, (s, x) -> {step}, s -> s.share)").alias("bad_share"))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", bad: str = "bad",
               rules: Sequence[tuple[str, str]] = SITE_RULES, max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, bad_share) for every row of ``pages``.

    ``bad`` is a boolean label, null for pages without one. The longest explicit rule decides, else the
    template. Null or malformed urls share the empty host and path. Without any label the share is one half
    and nothing is blocked but by rule.
    """
    placed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                          F.col(bad).alias("bad"))
    counted = placed.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    templates = path_templates(materialise(counted, "url-paths"))
    shares = template_shares(templates)
    judged = templates.select("host", "path", "template").join(shares, ["host", "template"])
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_share") > max_bad_share, "block").otherwise("allow")
    return placed.drop("bad").join(judged, ["host", "path"]).withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "bad_share")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every landed page's url.

    The last number in a page's path names its document; the document's label is the page's.
    """
    labels = read_table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("document")).agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), r"([0-9]{1,18})[^0-9/]*/?$", 1)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", number.try_cast("long").alias("document"))
    return judge_urls(pages.join(labels, "document", "left"))
