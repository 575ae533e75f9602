"""Walks over parent links: transitive closure, chains to the top, cycles.

A hierarchy is given as edges ``(child, parent)``.  The closure doubles the length of
its paths each round.  Where chains are asked for, the walk climbs one link per
round as a join of the current frontier with the edges, carrying the chain of ids
visited so far.  A step that returns to the start marks the start as lying on a
cycle; a step to any other visited id stops that chain.  Every round is cut from
its lineage (checkpoint), so the plan stays short however deep the hierarchy is.

Skew: the join key of a round is the frontier's current ancestor, which is hot
near the top (a country may hold a third of all cities).  The edges side has one
row per key, so adaptive execution splits the hot partitions of the frontier
side; no group is ever collected into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgledger.session import cut_lineage


class HierarchyCycleError(RuntimeError):
    """Raised by jobs that must not proceed when parent links form a cycle."""

    def __init__(self, ids: list[str]):
        super().__init__(f"parent links form a cycle through: {', '.join(ids)}")
        self.ids = ids


@dataclass
class Walk:
    """Result of :func:`climb`.

    * ``pairs``: ``(id, ancestor_id, distance)`` for every step taken, distance >= 1.
    * ``tops``: ``(id, top_id, depth, chain)`` for chains that end at an id with no
      further link; ``chain`` runs from the id up to the top.
    * ``cycles``: ``(id, cycle_length)`` for ids whose chain returns to themselves.
    * ``revisits``: ``(id)`` for ids whose chain reaches a cycle (themselves or not).
    """

    pairs: DataFrame
    tops: DataFrame
    cycles: DataFrame
    revisits: DataFrame


def edges_within(links: DataFrame, nodes: DataFrame, child: str = "id",
                 parent: str = "is_part_of") -> DataFrame:
    """Distinct ``(child, parent)`` links whose parent is one of ``nodes.id``.

    A link to an id outside the node set ends a chain.
    """
    e = (links.select(F.col(child).alias("child"), F.col(parent).alias("parent"))
         .where(F.col("parent").isNotNull()).distinct())
    known = nodes.select(F.col("id").alias("parent")).distinct()
    return e.join(known, "parent", "left_semi").select("child", "parent")


def _hop(frontier: DataFrame, edges: DataFrame, gcols: list[str]) -> DataFrame:
    """One link upward from every frontier row, classified by what was found."""
    f, e = frontier.alias("f"), edges.alias("e")
    # An edge whose group is NULL is shared by every group.
    cond = F.col("f.ancestor_id") == F.col("e.child")
    for g in gcols:
        cond = cond & (F.col(f"e.{g}").isNull() | (F.col(f"f.{g}") == F.col(f"e.{g}")))
    step = f.join(e, cond, "left").select(
        *[F.col(f"f.{g}").alias(g) for g in gcols],
        *[F.col(f"f.{c}").alias(c) for c in ("id", "ancestor_id", "distance", "chain")],
        F.col("e.parent").alias("parent"))
    return step.withColumn(
        "kind",
        F.when(F.col("parent").isNull(), F.lit("top"))
        .when(F.col("parent") == F.col("id"), F.lit("cycle"))
        .when(F.array_contains("chain", F.col("parent")), F.lit("revisit"))
        .otherwise(F.lit("up")),
    )


def _advance(step: DataFrame, gcols: list[str]) -> DataFrame:
    """The rows that moved up one link, as the next frontier."""
    return step.where(F.col("kind") == "up").select(
        *gcols, "id", F.col("parent").alias("ancestor_id"),
        (F.col("distance") + 1).alias("distance"),
        F.concat("chain", F.array(F.col("parent"))).alias("chain"))


def climb(starts: DataFrame, edges: DataFrame, group: str | None = None) -> Walk:
    """Follow ``edges`` (child, parent) upward from every id of ``starts``, keeping the chains.

    ``group``, when given, names a column present in both inputs; links are then
    followed only within the same group value.  Edges whose group is NULL are
    shared by all groups.  Each path is one row, so this is for links with one
    parent per id; :func:`shortest_pairs` and :func:`find_cycles` take any links.
    """
    gcols = [group] if group else []
    frontier = starts.select(*gcols, "id", F.col("id").alias("ancestor_id"),
                             F.lit(0).alias("distance"),
                             F.array(F.col("id")).alias("chain"))
    edges = cut_lineage(edges.select(*gcols, "child", "parent"))
    frontier = cut_lineage(frontier)
    every = _hop(frontier.limit(0), edges, gcols)
    # Visited ids end every chain, so the walk stops whatever the links are.
    while not frontier.isEmpty():
        step = cut_lineage(_hop(frontier, edges, gcols))
        every = every.unionByName(step)
        frontier = _advance(step, gcols)
    pairs = _advance(every, gcols).select(*gcols, "id", "ancestor_id", "distance")
    tops = every.where(F.col("kind") == "top").select(
        *gcols, "id", F.col("ancestor_id").alias("top_id"), F.col("distance").alias("depth"),
        "chain")
    cycles = every.where(F.col("kind") == "cycle").groupBy(*gcols, "id").agg(
        F.min(F.col("distance") + 1).alias("cycle_length"))
    revisits = every.where(F.col("kind").isin("cycle", "revisit")).select(*gcols, "id").distinct()
    return Walk(pairs=pairs, tops=tops, cycles=cycles, revisits=revisits)


def shortest_pairs(edges: DataFrame) -> DataFrame:
    """Every ``(id, ancestor_id, distance)`` reachable over ``edges``, at its smallest distance.

    Each round joins the pairs found so far with themselves, which doubles the
    length of the paths covered: a hierarchy of any depth d takes about log2(d)
    rounds.  An id on a cycle is paired with itself at the length of its shortest cycle.
    """
    pairs = cut_lineage(edges.select(F.col("child").alias("id"), F.col("parent").alias("ancestor_id"),
                                     F.lit(1).alias("distance")).distinct())
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("links")).first()
        if now == state:
            return pairs
        state = now
        on = pairs.select(F.col("id").alias("_via"), F.col("ancestor_id").alias("_up"), F.col("distance").alias("_more"))
        longer = pairs.join(on, F.col("ancestor_id") == F.col("_via")).select(
            "id", F.col("_up").alias("ancestor_id"), (F.col("distance") + F.col("_more")).alias("distance"))
        pairs = cut_lineage(pairs.unionByName(longer).groupBy("id", "ancestor_id").agg(
            F.min("distance").alias("distance")))


def descend(edges: DataFrame, root_id: str) -> DataFrame:
    """Every ``id`` below ``root_id`` over ``edges`` (child, parent), with its smallest ``distance``.

    Walks down from the root one link a round, so nothing outside its subtree is touched.
    """
    edges = cut_lineage(edges.select(F.col("child").alias("id"), "parent"))
    latest = edges.where(F.col("parent") == root_id).where(F.col("id") != root_id).select("id", F.lit(1).alias("distance")).distinct()
    every = latest = cut_lineage(latest)
    while not latest.isEmpty():
        above = latest.select(F.col("id").alias("parent"), (F.col("distance") + 1).alias("distance"))
        further = edges.where(F.col("id") != root_id).join(above, "parent").select("id", "distance").distinct()
        latest = cut_lineage(further.join(every, "id", "left_anti"))
        every = cut_lineage(every.unionByName(latest))
    return every


def find_cycles(starts: DataFrame, edges: DataFrame, group: str, lasting: str | None = None) -> DataFrame:
    """``(group, id, cycle_length)`` of starts that lie on a cycle of their group's links.

    Links whose group is NULL are shared by all groups, those marked in the boolean column
    ``lasting`` also by all groups after their own.  Each round goes one link up from
    the pairs that were new in the round before, so each pair of a start and an ancestor
    is followed once, at its smallest distance, however many paths join them.
    """
    theirs = F.col(f"_{group}").isNull() | (F.col(group) == F.col(f"_{group}"))
    if lasting:
        theirs = theirs | (F.col("_lasting") & (F.col(group) > F.col(f"_{group}")))
    # An id without children can't lie on a cycle.
    inner = edges.select(F.col("parent").alias("child")).distinct()
    edges = cut_lineage(edges.join(inner, "child", "left_semi").select(
        F.col(group).alias(f"_{group}"), "child", F.col("parent").alias("_next"),
        (F.col(lasting) if lasting else F.lit(False)).alias("_lasting")))
    starts = starts.join(inner.withColumnRenamed("child", "id"), "id", "left_semi")
    new = cut_lineage(starts.select(group, "id", F.col("id").alias("at")).distinct())
    seen, found, distance = new, None, 0
    while not new.isEmpty():
        distance += 1
        step = cut_lineage(new.join(edges, (F.col("at") == F.col("child")) & theirs)
                           .select(group, "id", F.col("_next").alias("at")).distinct())
        closed = step.where(F.col("id") == F.col("at")).select(group, "id", F.lit(distance).alias("cycle_length"))
        found = closed if found is None else found.unionByName(closed)
        new = cut_lineage(step.join(seen, [group, "id", "at"], "left_anti"))
        seen = seen.unionByName(new)
    if found is None:
        return starts.select(group, "id", F.lit(0).alias("cycle_length"))
    return found.groupBy(group, "id").agg(F.min("cycle_length").alias("cycle_length"))


def split_leaves(ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Separate inner nodes (those with children) from leaves.

    Returns the inner ids, the edges between inner nodes, and the edges from a
    leaf to its parent.  Only inner nodes need the iterative walk: every parent
    is inner by definition and a node on a cycle always has a child, so a leaf's
    ancestors are its parent's ancestors one link further.  In an actor table
    the cities are leaves, so the rounds run over countries and subdivisions only.
    """
    inner = edges.select(F.col("parent").alias("id")).distinct()
    inner_edges = edges.join(inner.withColumnRenamed("id", "child"), "child", "left_semi")
    leaf_edges = edges.join(inner.withColumnRenamed("id", "child"), "child", "left_anti")
    return inner, inner_edges, leaf_edges


def ancestor_closure(nodes: DataFrame, links: DataFrame, child: str = "id",
                     parent: str = "is_part_of") -> tuple[DataFrame, DataFrame]:
    """Every ``(ancestor_id, id, distance)`` pair, including ``(id, id, 0)``.

    ``distance`` is the smallest number of links.  Returns the closure and the
    ``(id, cycle_length)`` rows of ids that lie on a cycle.
    """
    ids = nodes.select("id").distinct()
    edges = cut_lineage(edges_within(links, ids, child, parent))
    inner, inner_edges, leaf_edges = split_leaves(ids, edges)
    pairs = shortest_pairs(inner_edges)
    loops = pairs.where(F.col("id") == F.col("ancestor_id"))
    inner_up = pairs.where(F.col("id") != F.col("ancestor_id")).select("ancestor_id", "id", "distance")
    inner_all = inner.select(F.col("id").alias("ancestor_id"), "id",
                             F.lit(0).alias("distance")).unionByName(inner_up)
    # A leaf reaches everything its parent reaches (including the parent), one link further.
    leaf_up = leaf_edges.join(inner_all.withColumnRenamed("id", "parent"), "parent").select(
        "ancestor_id", F.col("child").alias("id"), (F.col("distance") + 1).alias("distance"))
    self_pairs = ids.select(F.col("id").alias("ancestor_id"), "id", F.lit(0).alias("distance"))
    # A leaf with several parents can reach an ancestor along paths of different
    # lengths; keep the shortest.  With one parent per leaf every pair is unique.
    if not leaf_edges.groupBy("child").count().where("count > 1").isEmpty():
        leaf_up = leaf_up.groupBy("ancestor_id", "id").agg(F.min("distance").alias("distance"))
    # Materialized once: rollups read the closure several times.
    return (cut_lineage(self_pairs.unionByName(inner_up).unionByName(leaf_up)),
            loops.select("id", F.col("distance").alias("cycle_length")))


def cycle_members(nodes: DataFrame, links: DataFrame, child: str = "id",
                  parent: str = "is_part_of") -> DataFrame:
    """``(id, cycle_length)`` of ids whose parent links lead back to themselves.

    Only nodes with children can lie on a cycle, so only they are walked.
    """
    ids = nodes.select("id").distinct()
    edges = cut_lineage(edges_within(links, ids, child, parent))
    pairs = shortest_pairs(split_leaves(ids, edges)[1])
    return pairs.where(F.col("id") == F.col("ancestor_id")).select("id", F.col("distance").alias("cycle_length"))


def chains(ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chain from each id up to its top, for edges with at most one parent per id.

    Returns ``(id, top_id, depth, chain)`` rows (``chain`` runs upward from the
    id) and the ``(id)`` rows whose chain runs into a cycle.  Leaves are attached
    to their parent's chain in one join instead of being walked.
    """
    edges = cut_lineage(edges)
    inner, inner_edges, leaf_edges = split_leaves(ids, edges)
    walk = climb(inner, inner_edges)
    parent_tops = walk.tops.withColumnRenamed("id", "parent")
    leaf_tops = leaf_edges.join(parent_tops, "parent").select(
        F.col("child").alias("id"), "top_id", (F.col("depth") + 1).alias("depth"),
        F.concat(F.array(F.col("child")), F.col("chain")).alias("chain"))
    linked = edges.select(F.col("child").alias("id")).unionByName(inner).distinct()
    lone = ids.join(linked, "id", "left_anti").select(
        "id", F.col("id").alias("top_id"), F.lit(0).alias("depth"), F.array(F.col("id")).alias("chain"))
    leaf_revisits = leaf_edges.join(walk.revisits.withColumnRenamed("id", "parent"), "parent",
                                    "left_semi").select(F.col("child").alias("id"))
    return (walk.tops.unionByName(leaf_tops).unionByName(lone),
            walk.revisits.unionByName(leaf_revisits))


def single_parent(links: DataFrame, nodes: DataFrame, child: str = "id",
                  parent: str = "is_part_of") -> DataFrame:
    """One link per child (the smallest parent among known nodes), for chain queries."""
    e = edges_within(links, nodes.select("id"), child, parent)
    return e.groupBy("child").agg(F.min("parent").alias("parent"))
