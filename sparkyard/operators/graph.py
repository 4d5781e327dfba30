"""Graph algorithms over edge tables ``(src, dst)`` as DataFrame loops.

Every iterative algorithm here keeps one row per vertex (or per vertex and
landmark) as its state, advances it with joins and grouped aggregations
(map-side combined, so a vertex with a huge in-degree is summed in parts),
materialises each round, and cuts the lineage with a reliable checkpoint in
the session's checkpoint folder every few rounds.  Loops that run to
convergence have no round limit.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.operators.ranges import with_position
from sparkyard.operators.relational import top_k_per_group
from sparkyard.session import checkpoint_root

# Rounds between reliable checkpoints.  Each round's plan refers to the previous
# state more than once, so the logical plan grows geometrically between cuts.
CHECKPOINT_EVERY = 2


def advance_state(new: DataFrame, old: DataFrame | None, round_no: int,
                  every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Materialise a loop's new state (checkpointing every ``every`` rounds) and release the old."""
    if round_no % every == 0:
        checkpoint_root(new.sparkSession)
        new = new.checkpoint(eager=True)
    else:
        new = new.persist()
        new.count()
    if old is not None:
        old.unpersist()
    return new


def advance_measured(new: DataFrame, measure, round_no: int, every: int = CHECKPOINT_EVERY):
    """Materialise a loop's new state and compute one aggregate over it in the same job.

    Returns the persisted (and, every few rounds, checkpointed) state and the
    aggregate's value.
    """
    new = new.persist()
    value = new.agg(measure.alias("_m")).first()["_m"]
    if round_no % every == 0:
        checkpoint_root(new.sparkSession)
        kept = new.checkpoint(eager=True)
        new.unpersist()
        new = kept
    return new, value


def vertices_of(edges: DataFrame) -> DataFrame:
    """Every endpoint of the edge table, once."""
    return (edges.select(F.col("src").alias("id"))
            .union(edges.select(F.col("dst").alias("id"))).distinct())


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Direction dropped, self-loops removed, parallel and reverse edges merged (a < b)."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def busy_vertices(edges: DataFrame, end: str) -> DataFrame:
    """Column ``id``: the vertices that are the ``end`` of so many edges that these would fill a quarter of a task.

    There are at most four for every shuffle partition.
    """
    most = 4 * int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    degrees = edges.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    return degrees.where(F.col("_n") > edges.count() / most).select("id")


def with_value(edges: DataFrame, end: str, values: DataFrame, busy: DataFrame | None) -> DataFrame:
    """Join ``values (id, ...)`` to the ``end`` of the edges that have one.

    Edges of most vertices meet the vertex's value in the task of their key.  The
    edges of ``busy`` vertices stay where they are, in many tasks, and the values of
    these vertices, a bounded number, are sent to all.  ``edges`` has a boolean
    column ``busy`` if ``busy`` is given.
    """
    named = values.withColumnRenamed("id", end)
    if busy is None:
        return edges.join(named, end)
    sent = named.join(F.broadcast(busy.withColumnRenamed("id", end)), end)
    return (edges.where(~F.col("busy")).join(named, end)
            .unionByName(edges.where("busy").join(F.broadcast(sent), end)))


# ------------------------------------------------------------------ PageRank

def weighted_links(edges: DataFrame, distinct: bool = False) -> DataFrame:
    """(src, dst, w) with w = multiplicity / out-degree of src."""
    e = edges.select("src", "dst")
    if distinct:
        e = e.distinct()
    counted = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_c"))
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    return counted.join(outdeg, "src").select("src", "dst", (F.col("_c") / F.col("_out")).alias("w"))


def pagerank(edges: DataFrame, rounds: int | None = 10, reset: float = 0.15,
             tol: float | None = None, rescale: bool = True, distinct_edges: bool = False,
             source=None, snapshots: dict | None = None) -> DataFrame:
    """PageRank as ``r = reset + (1 - reset) * sum r_src / outdeg_src`` from r = 1.

    With ``tol`` it iterates until no rank moves by more than ``tol``; with
    ``rescale`` the final ranks are scaled to sum to the vertex count.  With
    ``source`` it is personalised: all start and reset mass sits on that one
    vertex (ranks then sum to 1).  ``snapshots`` maps round numbers to None
    and is filled with the (equally rescaled) ranks after those rounds.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = weighted_links(edges, distinct_edges).persist()
    busy = busy_vertices(links, "src").persist()
    if busy.count():
        # The links of a busy source are spread by their other end.
        links, source_links = (links.join(F.broadcast(busy.select(F.col("id").alias("src"), F.lit(True).alias("busy"))), "src", "left")
                               .withColumn("busy", F.coalesce("busy", F.lit(False)))
                               .repartition(n, F.when(F.col("busy"), F.col("dst")).otherwise(F.col("src"))).persist()), links
    else:
        busy.unpersist()
        busy, source_links = None, links
        links = links.repartition(n, "src").persist()
    if source is None:
        start, base = F.lit(1.0), F.lit(reset)
    else:
        start = F.when(F.col("id") == source, 1.0).otherwise(0.0)
        base = reset * start
    ranks = advance_state(vertices_of(edges).repartition(n, "id").select("id", start.alias("rank"), F.lit(0.0).alias("moved")),
                          None, 1)
    source_links.unpersist()
    for r in range(1, rounds + 1) if tol is None else count(1):
        # The ranks are used several times a round, so the plan is cut every round.
        # Every vertex also sends its own rank to itself, so that one grouping finds the new rank and how far it moved.
        flows = (with_value(links, "src", ranks.select("id", "rank"), busy)
                 .select(F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("flow"), F.lit(0.0).alias("old")))
        new = (flows.union(ranks.select("id", F.lit(0.0), "rank")).groupBy("id")
               .agg(F.sum("flow").alias("flow"), F.sum("old").alias("old"))
               .withColumn("rank", base + (1 - reset) * F.col("flow"))
               .select("id", "rank", F.abs(F.col("rank") - F.col("old")).alias("moved")))
        if tol is not None:
            new, moved = advance_measured(new, F.max("moved"), r + 1, every=1)
            ranks.unpersist()
            ranks = new
        else:
            ranks = advance_state(new, ranks, r + 1, every=1)
        if snapshots is not None and r in snapshots:
            checkpoint_root(edges.sparkSession)
            snapshots[r] = ranks.select("id", "rank").checkpoint(eager=True)
        if tol is not None and (moved is None or moved <= tol):
            break
    links.unpersist()
    ranks = ranks.select("id", "rank")
    if rescale:
        ranks = _rescaled(ranks)
        if snapshots:
            for k, snap in list(snapshots.items()):
                if snap is not None:
                    snapshots[k] = _rescaled(snap)
    return ranks


def _rescaled(ranks: DataFrame) -> DataFrame:
    """Ranks multiplied by one factor so that they sum to the vertex count."""
    from sparkyard.operators.metrics import join_one_row
    total = ranks.agg(F.sum("rank").alias("_t"), F.count(F.lit(1)).alias("_n"))
    return join_one_row(ranks, total).select("id", (F.col("rank") * F.col("_n") / F.col("_t")).alias("rank"))


# ------------------------------------------------------------------ components

def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest vertex id of each weakly connected component.

    Edges are rewritten until every vertex points to the lowest of its component.
    In turns, every vertex ties its higher neighbours to the lowest vertex that it
    knows (which brings distant vertices together), and its lower neighbours and
    itself to the lowest of them (which leaves one edge for each).  The rounds grow
    with the logarithm of the number of vertices, not with the longest path.  A
    vertex that very many point to is the work of many tasks.
    """
    links = advance_state(undirected_simple(edges).select(F.col("b").alias("high"), F.col("a").alias("low")), None, 1)
    before = None
    for r in count(1):
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy(F.col("high").alias("id")).agg(F.least(F.min("low"), F.min("high")).alias("lowest"))
        # Links by their lower end, where one vertex can have most of them.
        large = _tied(links, "low", lowest).select("high", F.col("lowest").alias("low")).distinct()
        large = advance_state(large, links, 2 * r)
        lowest = large.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("lowest"))
        small = (large.join(lowest.withColumnRenamed("id", "high"), "high")
                 .select(F.explode(F.array(F.struct("high", F.col("lowest").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("link"))
                 .select("link.*").where("high <> low").distinct())
        # The links are final when a round leaves the same ones.
        new, after = advance_measured(small, F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))), 2 * r + 1)
        large.unpersist()
        links = new
        if after == before:
            break
        before = after
    found = (vertices_of(edges).join(links.select(F.col("high").alias("id"), "low"), "id", "left")
             .select("id", F.coalesce("low", "id").alias("component"))).checkpoint()
    links.unpersist()
    return found


def _tied(links: DataFrame, end: str, values: DataFrame) -> DataFrame:
    """``links`` with the values of their ``end``; the links of a busy vertex stay spread over tasks."""
    busy = busy_vertices(links, end)
    marked = links.join(F.broadcast(busy.select(F.col("id").alias(end), F.lit(True).alias("busy"))), end, "left")
    return with_value(marked.withColumn("busy", F.coalesce("busy", F.lit(False))), end, values, busy)


def _propagate_min(colour: DataFrame, edges: DataFrame) -> DataFrame:
    """Forward min-colour propagation along edges until stable."""
    for r in count(1):
        m = (edges.join(colour.withColumnRenamed("id", "src").withColumnRenamed("colour", "_c"), "src")
             .groupBy(F.col("dst").alias("id")).agg(F.min("_c").alias("_m")))
        new = (colour.join(m, "id", "left")
               .select("id", F.least("colour", F.coalesce("_m", "colour")).alias("colour"),
                       F.col("colour").alias("_old")))
        new, changed = advance_measured(new, F.count_if(F.col("colour") != F.col("_old")), r)
        colour.unpersist()
        colour = new.drop("_old")
        if changed == 0:
            return colour


def _bypass(e: DataFrame, r: int):
    """Take vertices that can't join two cycles out of the edges ``e``; (edges, bypasses), or None if there are none.

    A vertex without edges in or without edges out lies on no cycle, and its edges go.
    One with a single edge out (or in) is on a cycle only with the vertex at its other
    end, its anchor. Its other edges are led past it, to the anchor. Of neighbours, only
    some can go at once; a coin decides. So a chain loses over a third of its vertices.

    ``bypasses`` has the vertex, its anchor and each vertex (``other``) at the far end of its
    other edges. It is in the anchor's component if one of these is.
    """
    out = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out"), F.min("dst").alias("next"))
    into = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_in"), F.min("src").alias("prev"))
    coin = F.pmod(F.xxhash64("id", F.lit(r)), F.lit(5)) < 3
    ends = (out.join(into, "id", "full").withColumn("dead", F.col("n_out").isNull() | F.col("n_in").isNull())
            .where("dead or n_out = 1 or n_in = 1").withColumn("coin", coin & ~F.col("dead")))
    ends, found = advance_measured(ends, F.count(F.lit(1)), 1)
    if not found:
        ends.unpersist()
        return None
    going = ends.where("coin").select("id")
    moves = (ends.where("dead or coin")
             .join(going.select(F.col("id").alias("next"), F.lit(True).alias("next_goes")), "next", "left")
             .join(going.select(F.col("id").alias("prev"), F.lit(True).alias("prev_goes")), "prev", "left")
             .select("id", "dead", F.when(F.expr("not dead and n_out = 1 and next_goes is null"), F.col("next")).alias("to_next"),
                     F.when(F.expr("not dead and n_in = 1 and prev_goes is null"), F.col("prev")).alias("to_prev"))
             .withColumn("to_prev", F.when(F.col("to_next").isNull(), F.col("to_prev")))
             .where("dead or to_next is not null or to_prev is not null"))
    source, target = (moves.select(*[F.col(c).alias(f"{end}_{c}") for c in moves.columns]) for end in ("s", "t"))
    led = (e.join(source, F.col("src") == F.col("s_id"), "left").join(target, F.col("dst") == F.col("t_id"), "left")
           .where("not coalesce(s_dead, false) and not coalesce(t_dead, false) and s_to_next is null and t_to_prev is null")
           .select("src", "dst", "s_to_prev", "t_to_next",
                   F.coalesce("s_to_prev", "src").alias("a"), F.coalesce("t_to_next", "dst").alias("b")))
    # Stored, so that the bypassed vertices can be read again at the end.
    led = advance_state(led, None, CHECKPOINT_EVERY)
    bypasses = (led.where("t_to_next is not null").select(F.col("dst").alias("id"), F.col("b").alias("anchor"), F.col("a").alias("other"))
                .union(led.where("s_to_prev is not null").select("src", "a", "b")))
    shorter = led.where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    shorter = advance_state(shorter, e, 1)
    ends.unpersist()
    return shorter, bypasses


def _shorten(e: DataFrame, bypasses: list):
    """Bypass vertices until each has two edges in and two out; adds to ``bypasses``."""
    for r in count(1):
        shorter = _bypass(e, r)
        if shorter is None:
            return e
        e, passed = shorter
        if not passed.isEmpty():
            bypasses.append(passed)


def _component_of(vertex: str, components: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the component of ``vertex``; one that ``components`` lacks is alone so far."""
    named = components.select(F.col("id").alias(vertex), F.col("component").alias("_c"))
    return df.join(named, vertex, "left").withColumn(f"{vertex}_component", F.coalesce("_c", vertex)).drop("_c")


def strong_components(edges: DataFrame) -> DataFrame:
    """Lowest id of each strongly connected component (edges as stored, src -> dst).

    Vertices with a single edge in or out are bypassed first, so that chains and rings
    of any length take a number of rounds that grows with the logarithm of their length.
    The rest is found by forward-backward colouring: every vertex takes the lowest id
    that reaches it; a colour's root (the vertex whose id is the colour) collects, by
    backward search inside the colour, exactly its strong component.  Those vertices are
    removed and the rest is shortened and coloured again.  At last the bypassed
    vertices return, latest first, each to its neighbour's component or alone.
    """
    bypasses: list[DataFrame] = []
    parts = []
    e = advance_state(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), None, 1)
    for outer in count(1):
        e = _shorten(e, bypasses)
        if e.isEmpty():
            break
        colour = advance_state(vertices_of(e).withColumn("colour", F.col("id")), None, 1)
        colour = _propagate_min(colour, e)
        same = (e.join(colour.select(F.col("id").alias("src"), F.col("colour").alias("_cs")), "src")
                .join(colour.select(F.col("id").alias("dst"), F.col("colour").alias("_cd")), "dst")
                .where(F.col("_cs") == F.col("_cd")).select("src", "dst", F.col("_cs").alias("colour")))
        same = same.persist()
        reached = advance_state(colour.where(F.col("id") == F.col("colour")).select("id", "colour"), None, 1)
        current = reached
        for r in count(1):
            step = (same.join(current.select(F.col("id").alias("dst"), "colour"), ["dst", "colour"])
                    .select(F.col("src").alias("id"), "colour").distinct()
                    .join(reached.select("id"), "id", "left_anti"))
            step, found = advance_measured(step, F.count(F.lit(1)), r)
            if r > 1:
                current.unpersist()
            if not found:
                step.unpersist()
                break
            reached = advance_state(reached.union(step), reached, r)
            current = step
        part = advance_state(reached.select("id", F.col("colour").alias("component")), reached, CHECKPOINT_EVERY)
        parts.append(part)
        e = advance_state(e.join(part.select(F.col("id").alias("src")), "src", "left_anti")
                          .join(part.select(F.col("id").alias("dst")), "dst", "left_anti"), e, CHECKPOINT_EVERY)
        same.unpersist()
        colour.unpersist()
    vertices = vertices_of(edges)
    found = vertices.select("id", F.col("id").alias("component")).limit(0)
    for part in parts:
        found = found.union(part)
    for r, passed in enumerate(reversed(bypasses), 1):
        back = _component_of("other", found, _component_of("anchor", found, passed))
        back = back.where("anchor_component = other_component").select("id", F.col("anchor_component").alias("component"))
        found = advance_state(found.union(back.distinct()), found if r > 1 else None, r)
    # A component bears the id of one of its vertices; name it by the lowest.
    named = vertices.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("_c"))
    lowest = named.groupBy("_c").agg(F.min("id").alias("component"))
    return named.join(lowest, "_c").select("id", "component")


# ------------------------------------------------------------------ cores and suggestions

def core_numbers(edges: DataFrame) -> DataFrame:
    """Column ``core``: the greatest k for which a vertex is in a group whose members have k neighbours in it.

    Direction, repeats and self-loops don't matter; a vertex without another link has 0.
    Every vertex starts with its number of neighbours and takes, round after round, the
    greatest k such that k neighbours have at least k, until nothing changes. The
    neighbours' values are counted before they meet, so that a busy vertex brings together
    only the different ones. Rounds grow with the longest chain that has to wear away.
    """
    pairs = undirected_simple(edges)
    links = pairs.union(pairs.select("b", "a")).toDF("id", "other").persist()
    core = advance_state(links.groupBy("id").agg(F.count(F.lit(1)).alias("core")), None, 1)
    for r in count(1):
        seen = (links.join(core.select(F.col("id").alias("other"), "core"), "other")
                .groupBy("id", "core").agg(F.count(F.lit(1)).alias("n")))
        values = F.sort_array(F.collect_list(F.struct("core", "n")), asc=False)
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("best"))
        best = F.aggregate("values", start, lambda s, v: F.struct(
            (s.n + v.n).alias("n"), F.greatest(s.best, F.least(v.core, s.n + v.n)).alias("best")), lambda s: s.best)
        new = (seen.groupBy("id").agg(values.alias("values")).select("id", best.alias("new"))
               .join(core, "id").select("id", F.col("new").alias("core"), F.col("core").alias("old")))
        new, changed = advance_measured(new, F.count_if(F.col("core") != F.col("old")), r)
        core.unpersist()
        core = new.drop("old")
        if not changed:
            break
    links.unpersist()
    return (vertices_of(edges).join(core, "id", "left")
            .select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core")))


# As many hubs at most: there are 2^n sets of them that a vertex can link to.
MOST_HUBS = 6


def _hubs(e: DataFrame) -> list:
    """The vertices that join the most pairs of others, if each joins more of them than there are edges."""
    into = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("_in"))
    out = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("_out"))
    pairs = into.join(out, "id").select("id", (F.col("_in") * F.col("_out")).alias("_pairs"))
    return [r.id for r in pairs.where(F.col("_pairs") > e.count()).orderBy(F.desc("_pairs"), "id").limit(MOST_HUBS).collect()]


def _linked_by_hubs(e: DataFrame, hubs: list, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the ``hubs`` link to, once for every set of hubs that some vertex links to.

    Returns the sets ``id, hubs`` (a bit for each hub), the targets ``hubs, suggested, common``,
    and for each vertex the first targets of its set: enough for ``k`` that it doesn't link to.
    """
    bits = F.sum(F.coalesce(*[F.when(F.col("dst") == h, F.lit(1 << i)) for i, h in enumerate(hubs)]))
    sets = e.where(F.col("dst").isin(hubs)).groupBy(F.col("src").alias("id")).agg(bits.alias("hubs"))
    members = F.array_compact(F.array(*[F.when(F.col("hubs").bitwiseAND(F.lit(1 << i)) > 0, F.lit(h))
                                        for i, h in enumerate(hubs)]))
    targets = (sets.select("hubs").distinct().select("hubs", F.explode(members).alias("via"))
               .join(e.toDF("via", "suggested"), "via").groupBy("hubs", "suggested")
               .agg(F.count(F.lit(1)).alias("common"))).persist()
    listed = with_position(targets, ["hubs", F.desc("common"), "suggested"], "place").persist()
    bounds = listed.groupBy("hubs").agg(F.min("place").alias("_from"), F.max("place").alias("_to"))
    # A vertex passes over itself and what it links to already.
    enough = e.groupBy(F.col("src").alias("id")).agg((F.count(F.lit(1)) + k).alias("_n"))
    first = (sets.join(enough, "id").join(bounds, "hubs")
             .select("id", F.explode(F.sequence("_from", F.least(F.col("_from") + F.col("_n"), "_to"))).alias("place"))
             .join(listed.select("place", "suggested", "common"), "place").select("id", "suggested", "common"))
    return sets, targets, first


def suggested_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each ``src``, the ``k`` vertices to which most of its targets link and it doesn't itself.

    ``common`` counts these targets; ties go to the lower id. Repeated edges and
    self-loops change nothing.

    A hub with many links in and out would join a large part of all pairs. What hubs link to
    is therefore counted once for all vertices that link to the same hubs, and each takes
    from that ranking only as much as it can need.
    """
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().persist()
    known = e.toDF("id", "suggested")
    hubs = _hubs(e)

    def best(found: DataFrame) -> DataFrame:
        return top_k_per_group(found, "id", [F.desc("common"), F.asc("suggested")], k)

    found = (e.where(~F.col("dst").isin(hubs)).toDF("id", "via").join(e.toDF("via", "suggested"), "via")
             .where("id <> suggested").groupBy("id", "suggested").agg(F.count(F.lit(1)).alias("common"))
             .join(known, ["id", "suggested"], "left_anti"))
    if hubs:
        sets, targets, first = _linked_by_hubs(e, hubs, k)
        more = targets.withColumnRenamed("common", "_more")
        found = (found.join(sets, "id", "left").join(more, ["hubs", "suggested"], "left")
                 .select("id", "suggested", (F.col("common") + F.coalesce("_more", F.lit(0))).alias("common")))
        first = first.where("id <> suggested").join(known, ["id", "suggested"], "left_anti")
        found = (best(found).unionByName(best(first)).groupBy("id", "suggested").agg(F.max("common").alias("common")))
    return best(found).select("id", "suggested", "rank", "common")


# ------------------------------------------------------------------ triangles, labels, hops

def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph, zeros included.

    Edges are oriented from the lower to the higher (degree, id) rank, so a
    vertex only pairs its higher-ranked neighbours, of which it has at most
    about sqrt(2m); each triangle is found once, at its lowest-ranked vertex.
    """
    und = undirected_simple(edges).persist()
    deg = (und.select(F.col("a").alias("id")).union(und.select(F.col("b").alias("id")))
           .groupBy("id").agg(F.count(F.lit(1)).alias("deg")))
    da = deg.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    lower_a = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = (und.join(da, "a").join(db, "b")
                .select(F.when(lower_a, F.col("a")).otherwise(F.col("b")).alias("x"),
                        F.when(lower_a, F.col("b")).otherwise(F.col("a")).alias("y"),
                        F.when(lower_a, F.col("db")).otherwise(F.col("da")).alias("dy"))).persist()
    o1 = oriented.select("x", F.col("y").alias("p"), F.col("dy").alias("dp"))
    o2 = oriented.select("x", F.col("y").alias("q"), F.col("dy").alias("dq"))
    first = (F.col("dp") < F.col("dq")) | ((F.col("dp") == F.col("dq")) & (F.col("p") < F.col("q")))
    wedges = o1.join(o2, "x").where(first)
    closing = oriented.select(F.col("x").alias("p"), F.col("y").alias("q"))
    tri = wedges.join(closing, ["p", "q"]).select("x", "p", "q")
    per_vertex = (tri.select(F.explode(F.array("x", "p", "q")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices_of(edges).join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def label_propagation(edges: DataFrame, steps: int = 20) -> DataFrame:
    """Synchronous label propagation: every vertex takes its neighbours' commonest label.

    Each edge row sends each end's label to the other end (repeats count
    again); ties go to the lowest label; a vertex that receives nothing keeps
    its label.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both directions, stored by the end that sends its label.  Labels are kept in the same partitions, so a
    # step shuffles only what it has counted.
    sends = (edges.select(F.col("src").alias("id"), F.col("dst").alias("to"))
             .union(edges.select("dst", "src")).groupBy("id", "to").agg(F.count(F.lit(1)).alias("times"))
             .repartition(n, "id").persist())
    labels = advance_state(vertices_of(edges).repartition(n, "id").withColumn("label", F.col("id")), None, 1)
    for s in range(1, steps + 1):
        counts = (sends.join(labels, "id").groupBy(F.col("to").alias("id"), "label").agg(F.sum("times").alias("n")))
        # A vertex's own label has count 0, so it stays only where none arrives.
        new = (counts.unionByName(labels.withColumn("n", F.lit(0).cast("long"))).groupBy("id")
               .agg(F.max(F.struct("n", (-F.col("label")).alias("lowest"))).alias("best"))
               .select("id", (-F.col("best.lowest")).alias("label")))
        labels = advance_state(new, labels, s + 1)
    sends.unpersist()
    return labels


def landmark_distances(edges: DataFrame, landmarks: list[int]) -> DataFrame:
    """Least total ``weight`` of a directed path from each vertex to each landmark.

    ``edges (src, dst, weight)`` with weights of 0 or more.  Each round carries the
    distances that the last one lowered one edge further back, until none is lowered.
    Unreachable pairs, and landmarks without any edge, are absent.
    """
    e = (edges.where(F.col("weight") >= 0).groupBy("src", "dst").agg(F.min("weight").cast("long").alias("weight"))).persist()
    start = edges.sparkSession.createDataFrame([(int(x), int(x), 0) for x in landmarks], "id long, landmark long, distance long")
    known = advance_state(start.distinct().join(vertices_of(edges), "id", "left_semi")
                          .withColumn("lowered", F.lit(True)), None, 1)
    for r in count(1):
        further = (e.join(known.where("lowered").select(F.col("id").alias("dst"), "landmark", "distance"), "dst")
                   .select(F.col("src").alias("id"), "landmark", F.col("distance") + F.col("weight"),
                           F.lit(None).cast("long")))
        new = (known.select("id", "landmark", "distance", F.col("distance").alias("old")).union(further)
               .groupBy("id", "landmark").agg(F.min("distance").alias("distance"), F.max("old").alias("old"))
               .select("id", "landmark", "distance", F.coalesce(F.col("distance") < F.col("old"), F.lit(True)).alias("lowered")))
        new, lowered = advance_measured(new, F.count_if("lowered"), r + 1)
        known.unpersist()
        known = new
        if not lowered:
            e.unpersist()
            return known.select("id", "landmark", "distance")


def landmark_hops(edges: DataFrame, landmarks: list[int]) -> DataFrame:
    """Fewest edges on a directed path from each vertex to each landmark.

    A breadth-first search runs backwards from all landmarks at once over the
    reversed edges; unreachable pairs are absent.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").distinct().persist()
    start = spark.createDataFrame([(int(x), int(x)) for x in landmarks], "id long, landmark long")
    start = start.join(vertices_of(edges), "id", "left_semi")
    visited = advance_state(start.withColumn("hops", F.lit(0)), None, 1)
    frontier = visited
    for r in count(1):
        step = (e.join(frontier.select(F.col("id").alias("dst"), "landmark"), "dst")
                .select(F.col("src").alias("id"), "landmark").distinct()
                .join(visited.select("id", "landmark"), ["id", "landmark"], "left_anti")
                .withColumn("hops", F.lit(r)))
        step = advance_state(step, None, r)
        if frontier is not visited:
            frontier.unpersist()
        if step.limit(1).count() == 0:
            e.unpersist()
            return visited.select("id", "landmark", F.col("hops").cast("int"))
        visited = advance_state(visited.union(step), visited, r + 1)
        frontier = step
