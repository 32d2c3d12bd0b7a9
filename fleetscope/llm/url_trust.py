"""URL filtering by host rules, and by trust spread over the links between hosts where no rule fits.

Trust starts from hosts whose pages the rules allow and follows links; distrust
starts from hosts whose pages they block and goes against links, to whoever
links there.  Both are personalised PageRanks, and a host is blocked when
distrust outweighs trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
ROUNDS = 8                   # rounds between checkpoints
LINKS_PER_TASK = 500_000
COMMON = 1000                # a host with more than one in so many pages is common
SPREAD = 64                  # tasks among which the pages of a common host are dealt


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for null or a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: every rule for the host or a domain above it, the longest first."""
    labels = F.split("host", r"\.")
    names = hosts.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    split = rules.select(F.substring_index("rule", "/", 1).alias("domain"), "rule", "verdict",
                         F.expr("substring(rule, instr(rule, '/'))").alias("prefix"))
    return names.join(split, "domain").groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
        F.length("rule").alias("length"), F.length("domain").alias("host_length"), "verdict", "rule", "prefix")),
        asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: shares of a host's links that lead to other hosts.

    Besides the absolute links in a page, a host is linked with its parent
    domain, down to two labels, in both directions.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(
        "html", F.lit(r"(?i)\bhref\s*=\s*[\"']?\s*((?:https?:)?//[^\s\"'<>]+)"), F.lit(1))).alias("url")) \
        .select("source", host_of(F.regexp_replace("url", "^//", "http://")).alias("target"))
    linked = linked.groupBy("source", "target").agg(F.count("*").alias("n"))
    parent = F.expr("substring(host, instr(host, '.') + 1)")
    below = pages.select("host").distinct().filter("size(split(host, '[.]')) > 2").select("host", parent.alias("parent"))
    return (linked.unionByName(below.select(F.col("host").alias("source"), F.col("parent").alias("target"), F.lit(1).alias("n")))
             .unionByName(below.select(F.col("parent").alias("source"), F.col("host").alias("target"), F.lit(1).alias("n")))
             .filter("source <> target and source <> '' and target <> ''")
             .groupBy("source", "target").agg(F.sum("n").alias("n")))


def join_spread(left: DataFrame, right: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Left join that splits the rows of common keys among tasks; ``right`` has one row per key.

    ``sizes`` (``key``, ``n``) counts the rows of ``left``.  Keys with over a
    thousandth of them, which are fewer than a thousand, are dealt to many
    tasks, each with a copy of the key's row in ``right``.
    """
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.broadcast(sizes.filter(F.col("n") * COMMON > total).select(key, F.lit(True).alias("common")))
    parts = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    dealt = left.join(common, key, "left").withColumn(
        "part", F.when(F.col("common"), F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")).otherwise(0))
    copies = right.join(common, key, "left").withColumn(
        "part", F.explode(F.when(F.col("common"), parts).otherwise(F.array(F.lit(0)))))
    return dealt.drop("common").join(copies.drop("common"), [key, "part"], "left").drop("part")


def _normalised(edges: DataFrame, kind: str, start: str, end: str) -> DataFrame:
    total = edges.groupBy(F.col(start).alias("u")).agg(F.sum("n").alias("total"))
    return edges.select(F.lit(kind).alias("kind"), F.col(start).alias("u"), F.col(end).alias("v"), "n") \
        .join(total, "u").select("kind", "u", "v", (F.col("n") / F.col("total")).alias("share"))


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, missing: float = 1e-6) -> DataFrame:
    """``(host, trust, distrust)`` by personalised PageRank from ``seeds`` (``host, trusted, blocked`` weights).

    Trust follows the edges and distrust goes against them; both run in the
    same rounds.  What a host without links would pass on is lost.  Seeds of
    a kind are scaled to sum to one; hosts that nothing reaches are absent.

    Masses only grow from round to round, and ever more slowly.  Rounds end when
    all that is still to come, over all hosts, is at most ``missing`` of each kind.
    """
    # Rounds are many and a host graph is often small, so the tasks of a round follow the number of links.
    tasks = edges.count() * 2 // LINKS_PER_TASK + 1
    steps = _normalised(edges, "trust", "source", "target").unionByName(
        _normalised(edges, "distrust", "target", "source")).coalesce(tasks).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trusted", F.lit("distrust"), "blocked"))
                         .alias("kind", "weight")).filter("weight > 0")
    total = start.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = start.join(F.broadcast(total), "kind").select(
        "kind", F.col("host").alias("u"), ((1 - damping) * F.col("weight") / F.col("total")).alias("mass")) \
        .coalesce(tasks).checkpoint()
    rank, before, left = start, {}, 1.0
    slower = damping ** ROUNDS
    while left > missing:
        for _ in range(ROUNDS):
            passed = rank.join(steps, ["kind", "u"]).select("kind", F.col("v").alias("u"),
                                                            (damping * F.col("mass") * F.col("share")).alias("mass"))
            rank = passed.coalesce(tasks).unionByName(start).groupBy("kind", "u").agg(F.sum("mass").alias("mass")) \
                .coalesce(tasks)
        rank = rank.checkpoint()
        sums = dict(rank.groupBy("kind").agg(F.sum("mass")).collect())
        left = max((m - before.get(k, 0.0) for k, m in sums.items()), default=0.0) * slower / (1 - slower)
        before = sums
    return rank.groupBy(F.col("u").alias("host")).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          tolerance: float = 1.0) -> DataFrame:
    """One row per page: ``(id_col, host, path, rule, verdict, trust, distrust)``.

    ``rules`` has ``rule`` (``host/path-prefix``) and ``verdict`` (allow or
    block).  A rule fits its host and all hosts below it where the path begins
    with the rule's; the longest decides (then the longest host, then block).
    Without a fitting rule, a page is blocked if its host's distrust exceeds
    ``tolerance`` times its trust.  A null url, or one without ``://``, has an
    empty host and path, no rule, and is allowed.  Repeated rows are judged
    alike.  The rules for one host must fit in a row.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col(f"`{url_col}`")
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    counts = rows.groupBy("host", "path").agg(F.count("*").alias("n")).checkpoint()
    ruled = _rules_by_host(counts.select("host").distinct(), rules).checkpoint()
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"])), F.lit(0))
    sizes = counts.groupBy("host").agg(F.sum("n").alias("n"))
    seeds = (join_spread(counts, ruled, "host", sizes).withColumn("fit", fitting["verdict"]).groupBy("host").agg(
        F.sum(F.when(F.col("fit") == ALLOW, F.col("n")).otherwise(0)).alias("trusted"),
        F.sum(F.when(F.col("fit") == BLOCK, F.col("n")).otherwise(0)).alias("blocked"), F.sum("n").alias("all"))
        .select("host", (F.col("trusted") / F.col("all")).alias("trusted"), (F.col("blocked") / F.col("all")).alias("blocked")))
    links = host_links(pages.select(host_of(url).alias("host"), F.col(f"`{html_col}`").alias("html"))).checkpoint()
    hosts = (spread_trust(links, seeds).join(ruled, "host", "full")
             .select(F.col("host"), "rules", F.coalesce("trust", F.lit(0.0)).alias("trust"),
                     F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
    spread = F.when(F.col("distrust") > tolerance * F.col("trust"), BLOCK).otherwise(ALLOW)
    return join_spread(rows, hosts, "host", sizes).select(
        F.col("id").alias(id_col), "host", "path", fitting["rule"].alias("rule"),
        F.coalesce(fitting["verdict"], spread).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
