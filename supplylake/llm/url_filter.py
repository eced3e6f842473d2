"""URL classification by explicit rules, falling back to the host's reputation in the link graph.

Trust propagates along links from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust propagates
backwards from blocked hosts (Krishnan and Raj, 2006), so a host is penalised for outbound links, not inbound ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylake.frames import observe_metrics
from supplylake.functions.columns import aliased_exprs
from supplylake.llm.rows import pack_rows, unpack_rows
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
LINK_HOST_PATTERN = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*[\x22\x27]?\s*(?:https?:)?//([^/?#\x22\x27\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    threshold: float = 0.05,
) -> DataFrame:
    """Classify each (``url``, ``html``) row by the longest matching rule, falling back to its host's trust scores.

    Block rules take precedence over allow rules of the same length. A host is blocked if its distrust is at least
    ``threshold`` and exceeds its trust. ``seeds`` has the columns (``host``, ``trusted``) and defaults to the hosts
    where the rules allow, or block, a majority of pages.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML yields no links. All input rows are returned, including duplicates, with these columns added or replaced:
    ``host``, ``path``, ``rule`` (null if none matches), ``verdict``, ``trust`` and ``distrust``.
    """
    parsed = pack_rows(
        pages,
        host=_extract_host("url"),
        path=f"coalesce(regexp_extract(url, r'{URL_PATTERN}', 2), '')",
    )
    with_rules = parsed.withColumn("rule", _match_longest_rule(rules))
    host_scores = compute_host_trust(
        extract_host_links(pages),
        _select_seeds_by_majority(with_rules) if seeds is None else seeds,
    )
    graph_verdict = (
        f"if(distrust >= {threshold} AND distrust > trust, 'block', 'allow')"
    )
    return unpack_rows(
        lookup(with_rules, host_scores, ["host"], spread_by="original.url"),
        host="host",
        path="path",
        rule="rule.name",
        verdict=f"coalesce(rule.verdict, {graph_verdict})",
        trust="coalesce(trust, 0)",
        distrust="coalesce(distrust, 0)",
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) host pairs connected by a hyperlink, excluding self-links."""
    targets_expr = f"explode(array_distinct(regexp_extract_all(html, r'{LINK_HOST_PATTERN}', 1))) AS target"
    links = pages.selectExpr(f"{_extract_host('url')} AS source", targets_expr)
    links = links.select("source", *aliased_exprs(target=_ascii_lower("target")))
    return links.filter("source != '' AND source != target").distinct()


def compute_host_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Run two personalised PageRanks and return (``host``, ``trust``, ``distrust``) for every host either one reaches.

    Each seed starts with a mass of 1, so scores do not shrink as the graph grows. A host splits a ``damping`` fraction
    of its incoming mass equally among its neighbours; dangling hosts propagate nothing. Iteration stops once all
    remaining iterations combined could add at most ``tolerance`` to the scores. The bound is on total mass because
    small contributions can later accumulate on a single host. Each iteration is materialized, so losing an executor
    recomputes at most one.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping lies between 0 and 1, and tolerance is positive")
    bidirectional_links = links.selectExpr(
        "inline(array(struct(true AS trusted, source AS host, target AS neighbour),"
        " struct(false AS trusted, target AS host, source AS neighbour)))"
    )
    edges = materialize(bidirectional_links, "host-edges")
    degrees = materialize(
        edges.groupBy("trusted", "host").agg(*aliased_exprs(degree="count(*)")),
        "host-degrees",
    )
    seed_mass = (
        seeds.select("trusted", "host")
        .dropna()
        .distinct()
        .withColumn("mass", F.lit(1.0))
    )
    frontiers = [materialize(seed_mass, "host-wave")]
    frontier_mass = float("inf")
    while frontier_mass * damping / (1 - damping) > tolerance:
        contributions = frontiers[-1].join(degrees, ["trusted", "host"])
        contributions = contributions.selectExpr(
            "trusted", "host", f"mass * {damping} / degree AS share"
        )
        received = (
            lookup(edges, contributions, ["trusted", "host"], spread_by="neighbour")
            .filter("share IS NOT NULL")
            .groupBy("trusted", F.col("neighbour").alias("host"))
            .agg(*aliased_exprs(mass="sum(share)"))
        )
        frontier, observation = observe_metrics(received, moving="sum(mass)")
        frontiers.append(materialize(frontier, "host-wave"))
        frontier_mass = observation.get["moving"] or 0.0
    score_aggs = aliased_exprs(
        trust="sum(if(trusted, mass, 0))", distrust="sum(if(trusted, 0, mass))"
    )
    return reduce(DataFrame.union, frontiers).groupBy("host").agg(*score_aggs)


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _extract_host(url_col: str) -> str:
    return _ascii_lower(f"coalesce(regexp_extract({url_col}, r'{URL_PATTERN}', 1), '')")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == "block"), reverse=True
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            rule_struct,
        )
    return matched_rule


def _select_seeds_by_majority(pages: DataFrame) -> DataFrame:
    majority_expr = "count_if(rule.verdict = '{}') * 2 > count(*)".format
    votes = (
        pages.filter("host != ''")
        .groupBy("host")
        .agg(
            *aliased_exprs(
                trusted=majority_expr("allow"), blocked=majority_expr("block")
            )
        )
    )
    return votes.filter("trusted OR blocked").drop("blocked")
