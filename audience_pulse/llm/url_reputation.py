"""URL filtering by allow and block rules, and by host reputation where no rule fits.

Reputation is learned from pages whose document has a quality label.  The share of
bad pages of a host is shrunk towards that of its registered domain, which is shrunk
towards that of its suffix: a host with few labelled pages is judged by the company it
keeps.  A host is blocked if even a cautious bound on its share of bad pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.llm.tables import lower_ascii, read, stored

#: Verdict for hosts (and their subdomains) and the start of the path; the longest rule that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Suffixes of two labels under which anyone can register a domain.
PUBLIC_SUFFIXES = [f"{name}.{country}" for country, names in {
    "ar": "com net org gob edu", "au": "com net org edu gov id asn", "br": "com net org gov edu", "cn": "com net org gov edu ac",
    "hk": "com net org gov edu", "id": "co or ac go web", "il": "co org net ac gov", "in": "co net org gov ac edu firm gen ind",
    "jp": "co or ne ac go ed gr ad lg", "kr": "co or ne re go ac pe", "mx": "com net org gob edu", "my": "com net org gov edu",
    "nz": "co net org ac govt geek gen school", "pl": "com net org edu gov", "sg": "com net org gov edu", "th": "co or ac go in net",
    "tr": "com net org gov edu", "tw": "com net org gov edu", "ua": "com net org gov edu", "uk": "co org me ltd plc net ac gov sch nhs",
    "za": "co net org ac gov web"}.items() for name in names.split()]


def host_of(url: Column) -> Column:
    """The part after the first '://' up to a slash, question mark or hash; empty without '://'."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def shown_document(url: Column) -> Column:
    """The number of the document that a page shows: the second part of its path, as in `/en/25`; else NULL."""
    return F.regexp_extract(path_of(url), r"^/[^/]*/(\d{1,18})(?:\D|$)", 1).try_cast("long")


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three if the last two are a public suffix."""
    last = F.substring_index(host, ".", -2)
    return F.when(last.isin(PUBLIC_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last)


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _shrunk(bad: str, pages: str, prior: Column, strength: float) -> Column:
    return (F.col(bad) + strength * prior) / (F.col(pages) + strength)


def prior_strength(hosts: DataFrame, share: float) -> float:
    """How many pages the prior weighs, from how much more hosts differ than chance alone explains.

    This is the moment estimate for a beta-binomial distribution, kept between 1 and 1000.
    """
    hosts = hosts.where(F.col("labelled") > 0)
    spread, pages, count = hosts.agg(F.sum((F.col("bad") - share * F.col("labelled")) ** 2 / F.col("labelled")),
                                     F.sum("labelled"), F.count("*")).first()
    if not count or pages == count:
        return 10.0
    likeness = (spread / (share * (1 - share)) - count) / (pages - count)
    return min(1000.0, max(1.0, 1 / likeness - 1)) if likeness > 0 else 1000.0


def host_reputation(outcomes: DataFrame, asked: DataFrame, caution: float = 1.64) -> DataFrame:
    """(host, labelled, bad_share, bad_bound) for the hosts of `outcomes` and of `asked` (host).

    `outcomes` has one row per labelled page: host and bad (0 or 1).  A host without
    any has the share of its domain, or of the next level that has labelled pages.

    Each level's share is a beta-binomial posterior mean whose prior has the mean of
    the level above and the weight that `prior_strength` finds; the suffixes' prior is
    the overall share.  `bad_bound` lies `caution` posterior deviations below the share.
    """
    rows = outcomes.select("host", F.col("bad").cast("long").alias("bad"), F.lit(1).alias("pages")).union(
        asked.select("host", F.lit(0).cast("long"), F.lit(0)))
    hosts = stored(rows.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("pages").alias("labelled")), "host-outcomes")
    hosts = hosts.withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix_of(F.col("host"))})
    total = lambda of, name: of.groupBy(name).agg(F.sum("bad").alias(f"{name}_bad"), F.sum("labelled").alias(f"{name}_pages"))
    overall = hosts.agg((F.sum("bad") + 1) / (F.sum("labelled") + 2)).first()[0] or 0.5
    strength = prior_strength(hosts, overall)
    suffixes = total(hosts, "suffix").withColumn("suffix_share", _shrunk("suffix_bad", "suffix_pages", F.lit(overall), strength))
    domains = total(hosts, "domain").withColumn("suffix", suffix_of(F.col("domain"))).join(suffixes, "suffix").select(
        "domain", _shrunk("domain_bad", "domain_pages", F.col("suffix_share"), strength).alias("domain_share"))
    share = _shrunk("bad", "labelled", F.col("domain_share"), strength)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("labelled") + strength + 1))
    return (hosts.join(domains, "domain").select("host", "labelled", share.alias("bad_share"))
            .withColumn("bad_bound", F.greatest(F.lit(0.0), F.col("bad_share") - caution * deviation)))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.3) -> DataFrame:
    """`pages` as structs `page` with `host`, `path`, `rule`, `bad_bound` and `verdict` (allow or block).

    `outcomes` has one row per labelled page: host and bad (0 or 1).  Hosts without a
    labelled page are judged by their domain, suffix or all pages.  URLs without a host
    are allowed unless a rule blocks them.
    """
    named = F.col("host") != ""
    asked = pages.select(host_of(F.col("url")).alias("host"))
    known = stored(host_reputation(outcomes.where(named), asked.where(named)), "host-reputation")
    rows = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = rows.join(known.select("host", "bad_bound"), "host", "left")
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None))
    by_host = F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")
    return rows.select("page", "host", "path", "rule", "bad_bound", F.coalesce(by_rule, by_host).alias("verdict"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page URL.  A page's outcome is the quality label of the document it shows."""
    pages = read(spark, tables, "pages").select("page_id", "url")
    labels = read(spark, tables, "labels").groupBy("doc_id").agg((1 - F.min("quality")).cast("long").alias("bad"))
    outcomes = pages.select(host_of(F.col("url")).alias("host"), shown_document(F.col("url")).alias("doc_id"))
    outcomes = outcomes.join(labels, "doc_id").where(F.col("bad").isNotNull()).select("host", "bad")
    return judge_urls(pages, outcomes, RULES).select("page.page_id", "host", "path", "rule", "verdict", "bad_bound")
