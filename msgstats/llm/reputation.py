"""URL filter: explicit rules first, then an empirical-Bayes reputation of the host.

A host with few judged pages says little by itself, so its share of good pages is
shrunk towards that of its registered domain, the domain's towards that of its
public suffix, and the suffix's towards that of all pages. How strongly is read off
the data: the more the groups of a level differ, the less they are shrunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgstats.llm.shared import stored, without

#: Second-level labels under which domains are registered, as in ``example.co.uk``.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Bounds of the number of imaginary pages that a parent level weighs.
PRIOR_PAGES = (2.0, 1000.0)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the url is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def match_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct(size, rule, verdict), or NULL.

    A rule is (``allow`` or ``block``, ``host/path``). It fits its host and all
    subdomains if the path starts with the rule's. Of equally long rules the last in
    alphabetical order counts. The list is one expression of the plan: meant for
    hand-written rules, some hundreds at most.
    """
    fits = []
    for verdict, rule in rules:
        own, slash, start = rule.partition("/")
        inside = (host == own) | F.endswith(host, F.lit(f".{own}"))
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & F.startswith(path, F.lit(slash + start)), found))
    if not fits:
        return F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.array_max(F.array_compact(F.array(*fits)))


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host name, by its last labels."""
    labels = F.split(host, r"\.")
    shared = (F.size(labels) > 2) & F.element_at(labels, -2).isin(*SHARED_SECOND_LEVELS) & (
        F.length(F.element_at(labels, -1)) == 2
    )
    one, two, three = (F.array_join(F.slice(labels, -F.least(F.lit(n), F.size(labels)), n), ".") for n in (1, 2, 3))
    return F.when(shared, three).otherwise(two), F.when(shared, two).otherwise(one)


def _shrunk(stats: DataFrame, level: str, parent_mean: Column) -> DataFrame:
    """Add ``<level>_mean``: (good + weight * parent mean) / (pages + weight) for each row.

    The weight is that of a beta-binomial prior fitted by moments: the spread of the
    groups' shares around their parents, beyond what chance gives, over all groups.
    """
    share, p, n = F.col("good") / F.col("pages"), F.col("_parent"), F.col("pages")
    stats = stats.withColumn("_parent", parent_mean)
    chance = p * (1 - p)
    moments = stats.agg(
        F.sum(n * (share - p) * (share - p)).alias("seen"),
        F.sum(chance).alias("by_chance"),
        F.sum((n - 1) * chance).alias("room"),
    ).select(
        # spread = rho * chance, where rho = 1 / (1 + weight)
        F.when(F.col("room") > 0, (F.col("seen") - F.col("by_chance")) / F.col("room")).otherwise(0.0).alias("rho")
    )
    low, high = PRIOR_PAGES
    weight = F.when(F.col("rho") > 0, F.least(F.greatest(1 / F.col("rho") - 1, F.lit(low)), F.lit(high))).otherwise(high)
    weight = moments.select(weight.alias("_weight"))
    # One row: the join is with a single number.
    return (
        stats.join(F.broadcast(weight))
        .withColumn(f"{level}_mean", (F.col("good") + F.col("_weight") * p) / (n + F.col("_weight")))
        .withColumn(f"{level}_pages", n + F.col("_weight"))
        .drop("_parent", "_weight")
    )


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior of every host's share of good pages: host, domain, suffix, mean, pages.

    ``pages`` has a row per page: host (string), good (boolean, NULL if not judged). Rows
    without a host are ignored. ``pages`` of the result is the posterior's weight in pages.
    A host without judged pages has the posterior of its registered domain, or else that
    of its suffix, or else that of all pages; NULL if no page at all is judged.
    """
    counts = [F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good"), F.count("good").alias("pages")]
    hosts = pages.where("host is not null").groupBy("host").agg(*counts)
    domain, suffix = registered_domain(F.col("host"))
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")  # every level reads it
    judged = hosts.where("pages > 0")
    add = [F.sum("good").alias("good"), F.sum("pages").alias("pages")]
    overall = judged.agg(
        ((F.sum("good") + 1) / (F.sum("pages") + 2)).alias("all_mean"), (F.sum("pages") + 2.0).alias("all_pages")
    )
    suffixes = _shrunk(
        judged.groupBy("suffix").agg(*add).join(F.broadcast(overall)), "suffix", F.col("all_mean")
    ).select("suffix", "suffix_mean", "suffix_pages")
    domains = _shrunk(
        judged.groupBy("domain", "suffix").agg(*add).join(suffixes, "suffix"), "domain", F.col("suffix_mean")
    ).select("domain", "domain_mean", "domain_pages")
    known = _shrunk(judged.join(domains, "domain"), "host", F.col("domain_mean"))
    others = hosts.where("pages = 0").join(domains, "domain", "left").join(suffixes, "suffix", "left")
    others = others.join(F.broadcast(overall)).withColumns(
        {f"host_{c}": F.coalesce(f"domain_{c}", f"suffix_{c}", f"all_{c}") for c in ("mean", "pages")}
    )
    columns = ["host", "domain", "suffix", F.col("host_mean").alias("mean"), F.col("host_pages").alias("pages")]
    return known.select(*columns).unionByName(others.select(*columns))


def filter_urls(
    pages: DataFrame,
    judged: DataFrame,
    rules: list[tuple[str, str]],
    least_good: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """Judge every url: adds host, path, rule, reputation, bound and verdict (allow or block).

    A fitting rule decides. Otherwise the host's posterior does: the page is blocked if
    even the upper bound of the share of good pages, ``deviations`` standard deviations
    above the mean, is below ``least_good``. A host without judged pages is judged by its
    registered domain, suffix or all pages (see ``host_reputation``). A url without a host
    is allowed, as is every url if no page is judged.

    ``judged`` has page_id and good (boolean); the pages' own urls give their hosts. Its
    repeated page_ids count once each, good only if all are. Columns of ``pages`` with
    the added names are replaced. The host table is joined on the host; adaptive
    execution splits a host with very many pages.
    """
    pages = without(pages, "host", "path", "rule", "reputation", "bound", "verdict", "_url", "_rule")
    host, path = url_parts(F.col("_url"))
    parted = pages.withColumn("_url", F.col("url")).withColumns({"host": host, "path": path}).drop("_url")
    once = judged.where("page_id is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    outcomes = parted.where("host != ''").select("page_id", "host").join(once, "page_id", "left")
    posterior = host_reputation(outcomes).select("host", F.col("mean").alias("reputation"), F.col("pages").alias("_pages"))
    spread = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("_pages") + 1))
    judged_pages = (
        parted.join(posterior, "host", "left")
        .withColumn("bound", F.least(F.col("reputation") + deviations * spread, F.lit(1.0)))
        .withColumn("_rule", match_rules(F.col("host"), F.col("path"), rules))
    )
    learned = F.when(F.col("bound") < least_good, "block").otherwise("allow")
    return judged_pages.select(
        *[F.col(f"`{c}`") for c in pages.columns],
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        "reputation",
        "bound",
        F.coalesce("_rule.verdict", learned).alias("verdict"),
    )
