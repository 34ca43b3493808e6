"""URL filtering with explicit rules and a learned tree of path templates.

Each host has a tree with one level per path segment. Numbers and IDs in a segment are replaced by
placeholders, and low-support segments by the wildcard ``*``. Sibling branches with similar label
distributions are merged into one node: those that don't differ significantly from their host form
one group, and the rest are bucketed by bad-page rate. A template is blocked if its node's smoothed
bad-page rate (purity) is high. All steps are DataFrame operations on aggregated counts.

Path depth is unlimited. A node is not split until its fork, the first level at which its branches
do not all merge. Each round advances every node to its fork, so the number of rounds depends on
the number of forks along a path rather than the number of segments.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.llm.frames import skew_join, unpack_row_struct
from pathcast.session import release_tables, materialize_parquet, stored_with

OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")
NODE_COLUMNS = ["host", "node"]
BRANCH_COLUMNS = [*NODE_COLUMNS, "level", "segment"]
# Branches that reach this absolute z-score are significant and merge by purity band of this width.
MIN_Z_SCORE = 3.0
BAND_WIDTH = 0.2


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree: frequent branches and forks per round, plus leaf and host purities."""

    rounds: Sequence[tuple[DataFrame, DataFrame]]
    ends: DataFrame
    hosts: DataFrame

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), min_purity: float = 0.8
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for ``url``.

        The longest matching rule takes precedence, and ``block`` wins ties. If no rule matches, a
        URL is blocked when its template's purity is at least ``min_purity``. Unseen templates fall
        back to their host's purity, and unknown hosts to 0.

        URLs that are null or lack ``://`` get an empty host and path and are classified as one
        group. Duplicate rows get identical results. Each URL is exploded to one intermediate row
        per segment, with no limit on the segment count.
        """
        paths = _aggregate_paths(pages, F.lit(None).cast("boolean"))
        for branches, forks in self.rounds:
            paths = _descend(paths, branches, forks)
        paths = skew_join(paths, self.ends, NODE_COLUMNS, "node_pages", ["path_id"])
        paths = skew_join(paths, self.hosts, ["host"], "host_pages", ["path_id"])
        paths = materialize_parquet(
            paths.select("path_id", "n", "template", "purity", "host_purity")
        )
        # Salt hot paths with a hash of the whole row, since the URL itself may be skewed too.
        row_hash = F.xxhash64(F.struct("*").cast("string")).alias("ticket")
        parsed_pages = pages.select(
            F.struct("*").alias("row"), row_hash, *_parse_url_columns()
        )
        parsed_pages = parsed_pages.withColumn("path_id", _path_id())
        parsed_pages = skew_join(parsed_pages, paths, ["path_id"], "n", ["ticket"])

        rule = _match_rule(rules)
        purity = F.coalesce("purity", "host_purity", F.lit(0.0))
        tree_verdict = F.when(purity >= min_purity, "block").otherwise("allow")
        verdict = F.coalesce(rule["verdict"], tree_verdict)
        classified = parsed_pages.withColumns(
            {"rule": rule["name"], "verdict": verdict, "purity": purity}
        )
        return unpack_row_struct(classified, OUTPUT_COLUMNS)


def fit_template_tree(
    pages: DataFrame, is_bad: Column, min_support: int = 5, smoothing: float = 2.0
) -> TemplateTree:
    """Fit the tree on the full ``url`` of all ``pages``; ``is_bad`` is null for unlabelled pages.

    Segments with fewer than ``min_support`` pages become wildcards. Node purity is smoothed toward
    the host's bad-page rate with a pseudocount of ``smoothing``, and the host's rate is likewise
    smoothed toward the global rate. Without labels, every purity is 0.
    """
    paths = _aggregate_paths(pages, is_bad)
    global_bad_rate = paths.selectExpr("try_divide(sum(bad), sum(labelled))").first()[0]
    host_purity = _smoothed_bad_rate(F.lit(global_bad_rate or 0.0), smoothing).alias(
        "host_purity"
    )
    hosts = paths.groupBy("host").agg(*_sum_page_counts())
    hosts = materialize_parquet(
        hosts.select("host", F.col("n").alias("host_pages"), host_purity)
    )
    paths = materialize_parquet(
        skew_join(paths, hosts, ["host"], "host_pages", ["path_id"])
    )

    purity = _smoothed_bad_rate(F.col("host_purity"), smoothing)
    expected_bad = F.expr("labelled * host_purity")
    z_score = F.try_divide(
        F.col("bad") - expected_bad, F.sqrt(expected_bad * (1 - F.col("host_purity")))
    )
    is_frequent = F.col("support") >= min_support
    band = F.when(
        is_frequent & (F.abs(z_score) >= MIN_Z_SCORE), F.floor(purity / BAND_WIDTH)
    )
    rounds, has_forks = [], True
    while has_forks:
        branches = (
            _explode_remaining_segments(paths)
            .groupBy(*BRANCH_COLUMNS, "host_purity")
            .agg(*_sum_page_counts())
        )
        branches = branches.withColumnRenamed("n", "support")
        branches = materialize_parquet(
            branches.select(*BRANCH_COLUMNS, "support", band.alias("band"))
        )
        forks, metrics = stored_with(_select_forks(branches), n_forks="count(fork)")
        rounds.append((branches.filter(is_frequent), forks))
        paths = _descend(paths, branches, forks)
        has_forks = metrics["n_forks"] > 0
    leaves = paths.groupBy(*NODE_COLUMNS, "host_purity").agg(*_sum_page_counts())
    leaves = materialize_parquet(
        leaves.select(
            *NODE_COLUMNS, F.col("n").alias("node_pages"), purity.alias("purity")
        )
    )
    return TemplateTree(rounds, leaves, hosts)


def _parse_url_columns() -> list[Column]:
    """Parse ``url`` into ``host``, ``path`` and normalised ``segments`` columns."""
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    masked_path = F.regexp_replace(
        path, r"(?<![\w-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?!\w)", "{id}"
    )
    segments = F.array_remove(
        F.split(F.regexp_replace(masked_path, "[0-9]+", "{n}"), "/"), ""
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path"), segments.alias("segments")]


def _path_id() -> Column:
    return F.unhex(F.md5(F.concat_ws("/", "host", "segments")))


def _sum_page_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "labelled", "bad")]


def _aggregate_paths(pages: DataFrame, is_bad: Column) -> DataFrame:
    """Aggregate page counts per normalised path, starting each path at its host's root node."""
    page_counts = pages.select(
        *_parse_url_columns(), is_bad.alias("is_bad")
    ).selectExpr(
        "*",
        "1 AS n",
        "int(is_bad IS NOT NULL) AS labelled",
        "int(is_bad IS TRUE) AS bad",
    )
    root_columns = {
        "path_id": _path_id(),
        "node": F.lit(""),
        "template": F.lit(""),
        "depth": F.lit(0),
    }
    return materialize_parquet(
        page_counts.groupBy("host", "segments")
        .agg(*_sum_page_counts())
        .withColumns(root_columns)
    )


def _explode_remaining_segments(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per ``level`` and ``segment`` not yet traversed."""
    segments = paths.selectExpr(
        "* EXCEPT (segments)", "posexplode(segments) AS (level, segment)"
    )
    return segments.filter("level >= depth")


def _select_forks(branches: DataFrame) -> DataFrame:
    """Return each node's ``fork`` level (null if none) and its pages' remaining ``n_steps``."""
    return (
        branches.groupBy(*NODE_COLUMNS, "level")
        .agg(
            F.expr("min(nvl(band, -1)) < max(nvl(band, -1)) AS splits"),
            F.sum("support").alias("n_steps"),
        )
        .groupBy(NODE_COLUMNS)
        .agg(
            F.expr("min(IF(splits, level, NULL)) AS fork"),
            F.sum("n_steps").alias("n_steps"),
        )
    )


def _descend(paths: DataFrame, branches: DataFrame, forks: DataFrame) -> DataFrame:
    """Advance each path through its node's fork, or to its last segment if there is no fork.

    Materializes the result and releases the input ``paths`` table.
    """
    steps = _explode_remaining_segments(paths).select("path_id", *BRANCH_COLUMNS)
    steps = skew_join(steps, forks, NODE_COLUMNS, "n_steps", ["path_id"])
    steps = steps.filter("level <= nvl(fork, level)")
    steps = skew_join(steps, branches, BRANCH_COLUMNS, "support", ["path_id"])
    step_expr = """struct(level, concat('/', nvl(string(band), '*')) AS node,
                     concat('/', nvl2(support, segment, '*')) AS template)"""
    steps_by_path = steps.groupBy("path_id").agg(
        F.expr(f"sort_array(collect_list({step_expr})) AS taken")
    )
    extended_columns = {
        name: F.concat_ws("", name, f"taken.{name}") for name in ("node", "template")
    }
    depth = F.expr("depth + nvl(array_size(taken), 0)")
    updated_paths = paths.join(steps_by_path, "path_id", "left").withColumns(
        {**extended_columns, "depth": depth}
    )
    updated_paths = materialize_parquet(updated_paths.drop("taken"))
    release_tables(paths)
    return updated_paths


def _smoothed_bad_rate(prior: Column, smoothing: float) -> Column:
    return (F.col("bad") + smoothing * prior) / (F.col("labelled") + smoothing)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the best match for ``host`` and ``path``, or null."""
    host, path = F.col("host"), F.col("path")
    candidates = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        candidates.append(
            F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )
