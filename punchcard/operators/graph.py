"""Linking student numbers and names that belong to one person.

Within a class, every roster line and punch record that carries both a
cleaned student number and a cleaned name joins the two by an edge; the
connected groups show which records belong to one person. Groups are found by
linking neighbours to ever smaller nodes until every group is a star around
its smallest node. Each round is joins and partial aggregates over a stored
table of links, so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.text import clean_text, strip_all_space
from punchcard.plans.workspace import stored

NUMBER_RANK = "0"
NAME_RANK = "1"


def identity_edges(roster_lines: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and edges per class from roster lines and punch records."""
    pairs = roster_lines.select(
        "cohort", strip_all_space("student_no").alias("no"), clean_text("name").alias("name")
    ).unionByName(
        feed.select("cohort", strip_all_space("student_no").alias("no"), clean_text("name").alias("name"))
    )
    pairs = pairs.distinct()
    nodes = (
        pairs.where(F.col("no").isNotNull())
        .select("cohort", F.concat(F.lit(NUMBER_RANK), F.col("no")).alias("node"))
        .unionByName(
            pairs.where(F.col("name").isNotNull()).select(
                "cohort", F.concat(F.lit(NAME_RANK), F.col("name")).alias("node")
            )
        )
        .distinct()
    )
    edges = pairs.where(F.col("no").isNotNull() & F.col("name").isNotNull()).select(
        "cohort",
        F.concat(F.lit(NUMBER_RANK), F.col("no")).alias("a"),
        F.concat(F.lit(NAME_RANK), F.col("name")).alias("b"),
    )
    return nodes, edges


def linked_groups(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of the undirected edges ``a``, ``b``.

    Returns ``node`` and ``component`` for every node on an edge to another
    node. Nodes may be of any type with an order. Each round links a node's
    larger neighbours to its smallest one, then its smaller neighbours; a
    chain of n edges settles in a number of rounds that grows with the
    logarithm of n, and the rounds end only when nothing changes.
    """
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = _content(links)
    while seen[0]:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least(a, low).alias("low"))
        large = both.join(lowest, "a").where(b > a).select(b.alias("a"), low.alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where(b != low).select(b.alias("a"), low.alias("b"))
        links = stored(small.unionByName(lowest.select("a", low.alias("b"))).distinct())
        now = _content(links)
        if now == seen:
            break
        seen = now
    return links.select(a.alias("node"), b.alias("component")).unionByName(
        links.select(b.alias("node"), b.alias("component")).distinct()
    )


def _content(links: DataFrame) -> tuple[int, int | None]:
    """Row count and combined hash of a set of links, to tell whether a round changed it."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's connected group, per class.

    Node ids sort numbers before names, so a group's label is its smallest
    number when it has one. A node without edges is its own group.
    """
    ends = [F.struct("cohort", F.col(end).alias("node")).alias(end) for end in ("a", "b")]
    groups = linked_groups(edges.select(*ends))
    groups = groups.select("node.cohort", "node.node", F.col("component.node").alias("label"))
    return nodes.join(groups, ["cohort", "node"], "left").select(
        "cohort", "node", F.coalesce("label", "node").alias("label")
    )


def identity_components(roster_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per class and node with its group and the group's node counts."""
    nodes, edges = identity_edges(roster_lines, feed)
    labels = connected_labels(nodes, edges)
    labelled = labels.select(
        "cohort",
        F.when(F.substring("node", 1, 1) == NUMBER_RANK, F.lit("no")).otherwise(F.lit("name")).alias("kind"),
        F.expr("substring(node, 2)").alias("value"),
        F.when(F.substring("label", 1, 1) == NUMBER_RANK, F.expr("substring(label, 2)"))
        .otherwise(F.concat(F.lit("name:"), F.expr("substring(label, 2)")))
        .alias("component"),
    )
    sizes = labelled.groupBy("cohort", "component").agg(
        F.sum(F.when(F.col("kind") == "no", 1).otherwise(0)).cast("bigint").alias("numbers"),
        F.sum(F.when(F.col("kind") == "name", 1).otherwise(0)).cast("bigint").alias("names"),
    )
    return labelled.join(sizes, ["cohort", "component"]).select(
        "cohort", "kind", "value", "component", "numbers", "names"
    )
