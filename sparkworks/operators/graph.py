"""Property-graph operators on a pair of DataFrames: ``vertices(id, ...)`` and
``edges(src, dst, ...)``, an edge running from follower (src) to followed (dst).

Parallel edges and self-loops are kept. Degrees and neighbour aggregates are
grouped sums with map-side combining, so a vertex that is the target of a large
share of all edges sends one partial row per partition through the shuffle.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each
round is two grouped minimums and two joins, the number of rounds grows with the
logarithm of the graph size rather than its diameter, and every round is
written as a table, so the plan stays short, and deleted once the next is there. The loop ends when every edge points from a
vertex to the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.session import checkpoint_root
from sparkworks.storage import JobTables


def vertex_ids(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Every id of the vertex table or at either end of an edge, once: ``(id)``."""
    return (vertices.select(F.col(id_col).alias("id"))
            .union(edges.select(F.col("src").alias("id")))
            .union(edges.select(F.col("dst").alias("id")))
            .distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` for every id at an end of an edge."""
    ends = edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")).union(
        edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))
    return ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                  F.sum("o").cast("long").alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edge count per id with at least one incoming edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def with_degrees(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Every vertex with its in- and out-degree, 0 when it has none."""
    deg = degrees(edges).withColumnRenamed("id", id_col)
    return vertices.join(deg, id_col, "left").select(
        *[F.col(c) for c in vertices.columns],
        F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"))


def balanced_vertices(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    return with_degrees(vertices, edges, id_col).where(F.col("in_degree") == F.col("out_degree"))


def spread(vertices: DataFrame, edges: DataFrame, message: Column, received: Column, rewrite: dict[str, Column]) -> DataFrame:
    """Rewrite the attributes of ``vertices`` by messages from their neighbours until none changes.

    In each turn the vertices that changed in the last one send ``message``, made of their columns, along their
    edges from src to dst. ``received`` reduces what arrives, as ``msg``, at a vertex, and ``rewrite`` gives its new
    attributes from its columns and ``received``. The first turn starts at the vertices where ``active`` is true.
    """
    tables = JobTables(vertices.sparkSession)
    attributes = [c for c in vertices.columns if c not in ("id", "active")]
    links = tables.store(edges.select("src", "dst").distinct(), "edges")
    state = tables.store(vertices, "vertices")
    while not state.where("active").isEmpty():
        sent = state.where("active").select(F.col("id").alias("src"), message.alias("msg"))
        arrived = links.join(sent, "src").groupBy(F.col("dst").alias("id")).agg(received.alias("received"))
        told = state.drop("active").join(arrived, "id", "left")
        new = {c: F.when(F.col("received").isNull(), F.col(c)).otherwise(rewrite[c]) if c in rewrite else F.col(c) for c in attributes}
        changed = ~F.struct(*new.values()).eqNullSafe(F.struct(*attributes))
        state = tables.replace(told.select("id", *[v.alias(c) for c, v in new.items()], changed.alias("active")), "vertices", state)
    tables.drop(links)
    return state.drop("active")


def distances(ids: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``(id, steps, before)``: how many edges lead from the nearest of ``starts`` to each vertex, and the smallest
    id before it on such a way. Both are null where none leads, ``before`` also at a start."""
    first = starts.select("id").distinct().withColumn("active", F.lit(True))
    vertices = vertex_ids(ids, edges).where(F.col("id").isNotNull()).join(first, "id", "left").select(
        "id", F.when(F.col("active"), 0).alias("steps"), F.lit(None).cast("long").alias("before"),
        F.coalesce("active", F.lit(False)).alias("active"))
    nearer = F.col("steps").isNull()  # whoever is reached first is reached by a shortest way
    return spread(vertices, edges, F.struct((F.col("steps") + 1).alias("steps"), F.col("id").alias("before")), F.min("msg"), {
        c: F.when(nearer, F.col(f"received.{c}")).otherwise(F.col(c)) for c in ("steps", "before")})


def filter_vertices(vertices: DataFrame, predicate: Column) -> DataFrame:
    return vertices.where(predicate)


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str], id_col: str = "id") -> DataFrame:
    """Each edge with ``src_<attr>`` and ``dst_<attr>`` from both ends (null when unknown)."""
    src = vertices.select(F.col(id_col).alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col(id_col).alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def filter_triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str], predicate: Column,
                    id_col: str = "id") -> DataFrame:
    """Triplets satisfying ``predicate``; edge-only predicates are applied before the joins."""
    return triplets(vertices, edges.where(predicate), attrs, id_col)


def aggregate_neighbors(edges: DataFrame, message: Column, aggs: list[Column]) -> DataFrame:
    """Send ``message`` along each edge and reduce the messages at the destination ``id``."""
    return (edges.select(F.col("dst").alias("id"), message.alias("msg"))
            .groupBy("id").agg(*aggs))


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column, edge_pred: Column | None = None,
             id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Vertices satisfying ``vertex_pred`` and the edges with both ends among them."""
    kept = vertices.where(vertex_pred)
    ids = kept.select(F.col(id_col))
    chosen = edges if edge_pred is None else edges.where(edge_pred)
    chosen = (chosen.join(ids.withColumnRenamed(id_col, "src"), "src", "left_semi")
              .join(ids.withColumnRenamed(id_col, "dst"), "dst", "left_semi"))
    return kept, chosen


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct ``(hi, lo)`` pairs with ``hi > lo``; direction and self-loops dropped."""
    return edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()


def _min_lower(e: DataFrame) -> DataFrame:
    """``(v, m)``: for every ``hi`` vertex, the smallest of its lower neighbours."""
    return e.groupBy(F.col("hi").alias("v")).agg(F.min("lo").alias("m"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the minimum of ``u``'s closed neighbourhood."""
    m = _min_lower(e)
    joined = e.join(m, e["lo"] == m["v"], "left")
    return joined.select(F.col("hi"), F.least(F.col("lo"), F.coalesce(F.col("m"), F.col("lo"))).alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    m = _min_lower(e)
    joined = e.join(m, e["hi"] == m["v"])
    moved = joined.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(m.select(F.col("v").alias("hi"), F.col("m").alias("lo"))).distinct()


def _converged(e: DataFrame) -> bool:
    """True when each vertex points to one root and no root points anywhere."""
    multi = e.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    chained = e.join(e.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi").limit(1).count()
    return chained == 0


def connected_components(ids: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, component)``: the smallest id of each vertex's weakly connected component.

    ``ids`` lists every vertex (isolated ones become their own component); edges may
    mention ids outside it, which then join the result.
    """
    tables = JobTables(edges.sparkSession)
    e = tables.store(_undirected(edges), "component-links")
    while not _converged(e):
        e = tables.replace(_small_star(_large_star(e)), "component-links", e)
    parents = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    every = ids.select(F.col(id_col).alias("id")).union(
        edges.select(F.col("src").alias("id"))).union(edges.select(F.col("dst").alias("id"))).distinct()
    return every.join(parents, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "id").alias("component"))


def circles(ids: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, contacts, triangles, closeness)``: how many neighbours of each vertex are neighbours themselves.

    ``closeness`` is the part of all pairs of neighbours that are, null with fewer than two. Direction, parallel
    edges and self-loops don't matter. Every edge is kept at the end with fewer neighbours, so no vertex holds more
    than the square root of twice the number of edges, however many neighbours it has; a triangle is found once, in
    what both ends of its first edge hold.
    """
    tables = JobTables(edges.sparkSession)
    links = tables.store(_undirected(edges), "contact-links")
    contacts = tables.store(links.select(F.explode(F.array("hi", "lo")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("contacts")), "contacts")
    order = lambda end: contacts.select(F.col("id").alias(end), F.struct("contacts", "id").alias(f"{end}_order"))
    outward = tables.replace(links.join(order("hi"), "hi").join(order("lo"), "lo").select(
        F.least("hi_order", "lo_order")["id"].alias("few"), F.greatest("hi_order", "lo_order")["id"].alias("many")),
        "contact-links", links)
    held = outward.groupBy("few").agg(F.collect_list("many").alias("held"))
    shared = outward.join(held, "few").join(held.select(F.col("few").alias("many"), F.col("held").alias("others")), "many").select(
        "few", "many", F.array_intersect("held", "others").alias("third")).where(F.size("third") > 0)
    corner = lambda vertex, n: F.struct(vertex.alias("id"), n.cast("long").alias("n"))
    found = shared.select(F.explode(F.concat(
        F.array(corner(F.col("few"), F.size("third")), corner(F.col("many"), F.size("third"))),
        F.transform("third", lambda v: corner(v, F.lit(1))))).alias("corner"))
    triangles = found.groupBy("corner.id").agg(F.sum("corner.n").alias("triangles"))
    n, closed = F.coalesce("contacts", F.lit(0)).cast("long"), F.coalesce("triangles", F.lit(0)).cast("long")
    return vertex_ids(ids, edges, id_col).where(F.col("id").isNotNull()).join(contacts, "id", "left").join(
        triangles, "id", "left").select(F.col("id").alias(id_col), n.alias("contacts"), closed.alias("triangles"),
                                        F.when(n > 1, closed / (n * (n - 1) / 2)).alias("closeness"))


def component_sizes(components: DataFrame, id_col: str = "id") -> DataFrame:
    """Components with the number of vertices in each: ``(id, component, size)``."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(id_col, "component", "size")


def influence(ids: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``(id, followers, influence)``: being followed counts more when the follower is influential.

    Influences sum to 1. Each vertex passes ``damping`` of its own on, in equal parts to those it follows, or
    to everybody if it follows nobody; the rest is shared out evenly. Parallel edges count once, self-loops not
    at all. No value is further than ``tolerance`` from the exact one, as a part of it: once no vertex changes
    by more than that part of the smallest influence possible, what further steps could add is smaller still.
    The edges are dealt to tasks by src once and kept there, so a step only sends influences.
    """
    checkpoint_root(edges.sparkSession)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().repartition(parts, "src").persist()
    every = vertex_ids(ids, edges).where(F.col("id").isNotNull())
    degree = degrees(links)
    vertices = every.join(degree, "id", "left").select(
        "id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("followers"),
        F.coalesce("out_degree", F.lit(0)).alias("following")).checkpoint()
    n = max(1, vertices.count())
    ranks = vertices.withColumn("influence", F.lit(1.0 / n))
    of_idle = F.sum(F.when(F.col("following") == 0, F.col("influence")).otherwise(0.0))
    idle = ranks.agg(of_idle).first()[0] or 0.0
    while True:
        passed = ranks.where(F.col("following") > 0).select(
            F.col("id").alias("src"), (F.col("influence") / F.col("following")).alias("part"))
        received = links.join(passed, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("part").alias("received"))
        value = F.lit((1 - damping + damping * idle) / n) + damping * F.coalesce("received", F.lit(0.0))
        ranks = ranks.join(received, "id", "left").select(
            "id", "followers", "following", value.alias("influence"), F.abs(value - F.col("influence")).alias("change")).checkpoint()
        idle, change = ranks.agg(of_idle, F.max("change")).first()
        if (change or 0.0) <= tolerance * (1 - damping) / n:
            links.unpersist()
            return ranks.select("id", "followers", "influence")
