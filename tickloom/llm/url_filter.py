"""URL allowlist and blocklist filtering, with blocks propagated through redirects and canonical links.

Explicit rules are applied first. URLs that are linked by redirects or canonical links, or that
normalize to the same address, are aliases of one page. A block propagates through the connected
components of this alias graph to every alias with no matching rule. An explicit allow takes
precedence: an allowed address neither inherits nor propagates a block. A blocked site therefore
cannot get an allowed page's other aliases blocked by declaring that page as its canonical URL.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.columns import ascii_lower
from tickloom.llm.components import connected_components
from tickloom.llm.frames import aggregate_for_join
from tickloom.llm.urls import (
    normalize_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from tickloom.operators.lookup import join_lookup
from tickloom.storage import SharedPath, materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(action, host, path)`` tuples."""
    schema = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``pages`` (``page_id``, ``url``, ``html``) against ``rules`` (``action``, ``host``, ``path``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule wins; ties go to an allow rule, then to the longer host. ``redirects`` optionally adds
    redirects observed by a crawler, as ``url`` and ``target``; neither has to appear in ``pages``.

    Returns ``page_id``, ``host``, ``path``, the winning ``rule`` or null, the ``verdict``, and
    ``blocked_by``: the rule that blocks the page or one of its aliases. Pages are allowed by default.
    A null URL, or one without ``://``, has an empty host and path, matches no rules and has no
    aliases. Null HTML declares no aliases. Rows are deduplicated on ID (including null) and URL.
    A rule's null path is treated as empty, and rules without a host or action are ignored. Extra
    columns are ignored, and empty input produces an empty result.
    """
    with scratch_folder(pages.sparkSession, "url-filter") as scratch:
        rules = _validate_rules(rules, scratch)
        page_aliases = pages.select(
            "page_id", "url", extract_declared_aliases(F.col("html")).alias("targets")
        )
        page_aliases = materialize(page_aliases, "pages", scratch)
        links = page_aliases.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        links = materialize(
            links.withColumn("target", resolve_url(F.col("url"), F.col("target"))),
            "links",
            scratch,
        )

        link_urls = links.select(
            F.explode(F.array("url", "target")).alias("url"),
            F.lit(False).alias("is_page"),
        )
        page_urls = page_aliases.select("page_id", "url", F.lit(True).alias("is_page"))
        urls_with_rules = materialize(
            _with_matching_rule(
                page_urls.unionByName(link_urls, allowMissingColumns=True), rules
            ),
            "ruled-urls",
        )
        blocked = materialize(
            _find_blocked_addresses(urls_with_rules, links, scratch),
            "blocked-addresses",
        )

    action = F.col("action")
    inherited_block = F.col("blocked_by")
    blocked_by = F.when(action == BLOCK, F.col("rule")).when(
        action.isNull(), inherited_block
    )
    return (
        urls_with_rules.filter("is_page")
        .join(blocked, "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK).alias("verdict"),
            blocked_by.alias("blocked_by"),
        )
    )


def _validate_rules(rules: DataFrame, scratch: SharedPath) -> DataFrame:
    normalized = rules.filter(
        (F.col("host") != "") & F.col("action").isNotNull()
    ).select(
        "action",
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    materialized = materialize(normalized, "rules", scratch)
    if invalid_rule := materialized.filter(~F.col("action").isin(ALLOW, BLOCK)).first():
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {invalid_rule.action!r}")
    return materialized


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's best matching rule. Matching on host suffixes allows an equi-join for any number of rules."""
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    parsed = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    candidates = join_lookup(
        parsed.withColumn("domain", F.explode(suffixes)), rules, ["domain"]
    )

    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule),
        F.col("action") == ALLOW,
        F.length("domain"),
        rule.alias("rule"),
        "action",
    )
    best = F.max(F.when(F.col("path").startswith(F.col("prefix")), priority)).alias(
        "best"
    )
    urls_with_rules = (
        candidates.groupBy(parsed.columns)
        .agg(best)
        .withColumn("address", normalize_url(F.col("url")))
    )
    return urls_with_rules.select(
        "page_id", "is_page", "host", "path", "address", "best.rule", "best.action"
    )


def _find_blocked_addresses(
    urls_with_rules: DataFrame, links: DataFrame, scratch: SharedPath
) -> DataFrame:
    """Return each directly or transitively blocked ``address``, with its first rule by name as ``blocked_by``."""
    verdicts = urls_with_rules.filter(F.col("action").isNotNull()).groupBy("address")
    verdicts = verdicts.agg(
        F.bool_or(F.col("action") == ALLOW).alias("allowed"),
        F.min("rule").alias("blocked_by"),
    )
    verdicts = materialize(verdicts, "stances", scratch)
    allowed = verdicts.filter("allowed").select("address")
    blocked = verdicts.filter(~F.col("allowed")).drop("allowed")

    edges = links.select(
        *(normalize_url(F.col(endpoint)).alias(endpoint) for endpoint in links.columns)
    )
    edges = materialize(edges, "edges", scratch).filter(F.col("url") != F.col("target"))
    for endpoint in links.columns:
        edges = edges.join(allowed.toDF(endpoint), endpoint, "anti")
    members = connected_components(edges, scratch).toDF("address", "component")

    seeds = blocked.join(members, "address", "left").withColumn(
        "component", F.coalesce("component", "address")
    )
    blocked_components = aggregate_for_join(
        seeds, "component", F.min("blocked_by").alias("blocked_by")
    )
    return (
        members.join(blocked_components, "component")
        .select("address", "blocked_by")
        .union(blocked_components)
    )
