"""Filter URLs with a per-host tree of path templates learned from labelled examples.

Numbers and hexadecimal ids in a path are normalized to ``{n}`` and ``{id}``. The tree is then built level
by level. Sibling segments that are rare, or whose bad rate is close to the pooled rate of all siblings,
are merged into ``*`` along with their subtrees. Segments with a significantly higher rate are merged into
one branch, and those with a significantly lower rate into another. A template's purity is its fraction of
bad examples, smoothed towards the host's rate, which in turn is smoothed towards the global rate.

A null or malformed URL has an empty host and path and is classified like any other. Examples with a null
label are ignored, and duplicates all count. A URL without a learned template falls back to its host's
purity; on an unknown host its purity is null and it is allowed. Training uses counts aggregated by host
and normalized path, so even a very large host is distributed across the cluster.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns
from billweave.llm.tables import checkpoint_table, unpack_rows
from billweave.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    match_longest_rule,
    url_host,
    url_path,
)
from billweave.operators.skew import adaptive_skew_join

# Segments beyond this depth are collapsed into a trailing "**".
_MAX_DEPTH = 8
_HEX_ID_PATTERN = r"(?<![0-9A-Za-z-])(?=[0-9-]*[A-Fa-f])(?=[A-Fa-f-]*[0-9])[0-9A-Fa-f-]{16,}+(?![A-Za-z])"
_COUNT_AGGREGATES = {"examples": "sum(examples)", "bad": "sum(bad)"}


@dataclass(frozen=True)
class TemplateTree:
    """A fitted template tree, stored as DataFrames.

    Attributes:
        levels: One table per depth, mapping ``host``, ``template`` and ``step`` to a ``branch``. Omits ``*`` branches.
        templates: ``host``, ``template``, ``examples``, ``bad`` and ``purity``.
        hosts: ``host`` and ``host_purity``.
    """

    levels: list[DataFrame]
    templates: DataFrame
    hosts: DataFrame


def fit_template_tree(
    examples: DataFrame,
    min_support: int = 5,
    z_threshold: float = 3.0,
    smoothing: float = 2.0,
) -> TemplateTree:
    """Fit a template tree on ``url`` and the boolean label ``bad``.

    A segment is split from the wildcard if it has at least ``min_support`` examples and its bad rate is more
    than ``z_threshold`` standard errors from its siblings'. ``smoothing`` is the pseudo-count of each prior.
    """
    labelled = examples.filter("bad IS NOT NULL").select("bad", *_normalize_url("url"))
    path_counts = labelled.groupBy("host", "steps").agg(
        *aliased_columns(examples="count(*)", bad="count_if(bad)")
    )
    paths = checkpoint_table(path_counts.withColumn("template", F.lit("")))
    depth, global_bad_rate = paths.selectExpr(
        "coalesce(max(size(steps)), 0)", "coalesce(sum(bad) / sum(examples), 0)"
    ).first()
    levels = []
    for level in range(depth):
        levels.append(
            checkpoint_table(_select_branches(paths, level, min_support, z_threshold))
        )
        paths = checkpoint_table(_extend_templates(paths, level, levels[-1]))

    def build_purity_expr(prior: str) -> str:
        return f"(bad + {smoothing}D * {prior}) / (examples + {smoothing}D)"

    hosts = paths.groupBy("host").agg(*aliased_columns(**_COUNT_AGGREGATES))
    hosts = checkpoint_table(
        hosts.select(
            "host",
            *aliased_columns(host_purity=build_purity_expr(f"{global_bad_rate}D")),
        )
    )
    templates = adaptive_skew_join(
        paths.groupBy("host", "template").agg(*aliased_columns(**_COUNT_AGGREGATES)),
        hosts,
        ["host"],
    )
    templates = templates.select(
        "host",
        "template",
        *_COUNT_AGGREGATES,
        *aliased_columns(purity=build_purity_expr("host_purity")),
    )
    return TemplateTree(levels, templates, hosts)


def classify_urls(
    df: DataFrame,
    tree: TemplateTree,
    rules: Iterable[UrlRule] = (),
    reject_purity: float = 0.7,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    The longest matching rule takes precedence. If none matches, a URL is blocked when ``purity >= reject_purity``.
    """
    paths = (
        df.select(*_normalize_url("url")).distinct().withColumn("template", F.lit(""))
    )
    for level, branches in enumerate(tree.levels):
        paths = _extend_templates(paths, level, branches)
    paths = adaptive_skew_join(paths, tree.templates, ["host", "template"], "left")
    paths = adaptive_skew_join(paths, tree.hosts, ["host"], "left")
    paths = checkpoint_table(
        paths.selectExpr(
            "host", "steps", "template", "coalesce(purity, host_purity) AS purity"
        )
    )
    scored = adaptive_skew_join(
        df.select(F.struct("*").alias("row"), *_normalize_url("url")),
        paths,
        ["host", "steps"],
        "left",
    )
    host = F.col("host")
    path = url_path("row.url")
    purity = F.col("purity")
    rule = match_longest_rule(host, path, rules)
    return unpack_rows(
        scored,
        host=host,
        path=path,
        rule=rule["name"],
        verdict=F.coalesce(
            rule["verdict"], F.when(purity >= reject_purity, BLOCK).otherwise(ALLOW)
        ),
        template=F.expr("if(template = '', '/', template)"),
        purity=purity,
    )


def _normalize_url(url: str) -> list[Column]:
    """Return ``host`` and ``steps``, the path segments with variable parts replaced by placeholders."""
    normalized = F.regexp_replace(
        F.regexp_replace(url_path(url), _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    truncated = F.regexp_replace(
        normalized, f"(?s)^((?:/++[^/]++){{{_MAX_DEPTH}}})/+[^/].*", "$1/**"
    )
    return [
        url_host(url).alias("host"),
        F.regexp_extract_all(truncated, F.lit("[^/]+"), 0).alias("steps"),
    ]


def _select_branches(
    paths: DataFrame, level: int, min_support: int, z_threshold: float
) -> DataFrame:
    """Select one level's non-wildcard branches. A segment without siblings is a constant and keeps its name."""
    paths_at_level = paths.filter(f"size(steps) > {level}")
    children = paths_at_level.groupBy(
        "host", "template", *aliased_columns(step=f"steps[{level}]")
    ).agg(*aliased_columns(**_COUNT_AGGREGATES))
    parent_stats = children.groupBy("host", "template").agg(
        *aliased_columns(pool="sum(examples)", rate="sum(bad) / sum(examples)")
    )
    residual = "bad - examples * rate"
    variance = "examples * rate * (1 - rate) * (1 - examples / pool)"
    should_split = (
        f"examples = pool OR abs({residual}) > {z_threshold} * sqrt({variance})"
    )
    split_segments = (
        adaptive_skew_join(children, parent_stats, ["host", "template"])
        .filter(f"examples >= {min_support} AND ({should_split})")
        .select("host", "template", "step", *aliased_columns(worse=f"{residual} > 0"))
    )
    branches = split_segments.groupBy("host", "template", "worse").agg(
        *aliased_columns(
            branch="if(count(*) = 1, min(step), concat('{', min(step), '+', count(*) - 1, '}'))"
        )
    )
    return adaptive_skew_join(
        split_segments, branches, ["host", "template", "worse"]
    ).drop("worse")


def _extend_templates(paths: DataFrame, level: int, branches: DataFrame) -> DataFrame:
    with_segment = paths.select(
        "*", *aliased_columns(step=f"coalesce(get(steps, {level}), '')")
    )
    extended_template = (
        "if(step = '', template, concat(template, '/', coalesce(branch, '*')))"
    )
    with_branch = adaptive_skew_join(
        with_segment, branches, ["host", "template", "step"], "left"
    )
    return with_branch.withColumn("template", F.expr(extended_template)).drop(
        "step", "branch"
    )
