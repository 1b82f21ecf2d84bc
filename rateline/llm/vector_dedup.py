"""Near-duplicate vectors, found by range search on a pruned neighbour graph.

Equal vectors count as one with a weight. Vectors are dealt to overlapping clusters, cut
into blocks of bounded size; so are the queries of a cluster. In each block
every vector is joined to close ones, robustly pruned: a neighbour is left out when one
already kept is much nearer to it. The lists that a vector got in different blocks are
united. The search starts at medoids, walks greedily toward the query, and then widens
from everything within range. Some queries of each block are also answered by brute
force; while the search misses links of theirs, it walks further.

Every vector joins the same number of nearest clusters, whatever the table's size. Some
vectors are compared with all others first, and that number covers every link of theirs.
A linked pair is counted once, at both of its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateline.llm.components import connected_components
from rateline.llm.neighbours import clean_vectors
from rateline.session import materialize

#: Vectors that the cluster centres are fitted on, at most.
SAMPLE = 20_000
BLOCK = 2000
#: Queries that are compared with a block in one task: their cosines take 64 MB.
QUERIES = 4000
#: Nearest clusters that a vector joins, at least.
PLACES = 3
#: Vectors whose links to all others tell whether more clusters must be joined.
PROBES = 200
DEGREE, CANDIDATES, SLACK = 12, 48, 1.2
MEDOIDS, WALK, AUDITED = 8, 16, 40


def centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit centres of ``count`` clusters of unit vectors, by a few rounds of k-means."""
    found = sample[np.random.default_rng(5).choice(len(sample), count, replace=False)]
    for _ in range(8):
        home = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def pruned_neighbours(near: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Robustly pruned links (from, to) among the allowed couples of a matrix of cosines."""
    size = min(CANDIDATES, len(near) - 1)
    if size < 1:
        return np.empty(0, int), np.empty(0, int)
    masked = np.where(allowed, near, -2)
    np.fill_diagonal(masked, -2)
    places = np.argpartition(-masked, size - 1, axis=1)[:, :size]
    rows = np.arange(len(near))[:, None]
    places = places[rows, np.argsort(-masked[rows, places], axis=1)]
    far = 1 - masked[rows, places]
    alive, kept = far < 3, np.zeros(places.shape, bool)
    for i in range(size):
        keep = alive[:, i] & (kept.sum(axis=1) < DEGREE)
        kept[:, i] = keep
        between = 1 - near[places[:, i, None], places]
        alive &= ~(keep[:, None] & (SLACK * between <= far))
    start, column = np.nonzero(kept)
    return start, places[start, column]


def block_graph(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between a block's vectors, both ways: half to copies within range, half to find the way."""
    vectors, ids = np.stack(block["vector"].to_list()), block["vec_id"].to_numpy()
    near = vectors @ vectors.T
    links = [pruned_neighbours(near, near >= least), pruned_neighbours(near, near < least)]
    start, end = (np.concatenate(x) for x in zip(*links, strict=True))
    both = pd.DataFrame({"vec_id": ids[np.r_[start, end]], "near": ids[np.r_[end, start]]}).drop_duplicates()
    return both.groupby("vec_id", as_index=False).agg(list)


def range_search(queries: np.ndarray, vectors: np.ndarray, lists: list[np.ndarray], least: float) -> np.ndarray:
    """Which vectors lie within range of which queries, as far as the graph leads there."""
    found = np.full((len(queries), len(vectors)), -2.0)
    ready = np.zeros(found.shape, bool)
    sizes = np.array([len(x) for x in lists])
    starts, ends = np.cumsum(sizes) - sizes, np.concatenate([*lists, np.empty(0, int)]).astype(int)

    def look(query: np.ndarray, place: np.ndarray) -> None:
        """Compare queries with places not seen yet."""
        flat = np.unique(query * len(vectors) + place)
        flat = flat[found.ravel()[flat] == -2]
        for part in np.array_split(flat, len(flat) // 200_000 + 1):
            q, p = np.divmod(part, len(vectors))
            found[q, p] = np.einsum("ij,ij->i", queries[q], vectors[p])

    def widen(query: np.ndarray, place: np.ndarray) -> None:
        """Compare queries with the neighbours of places."""
        ready[query, place] = True
        for at in range(0, len(query), 50_000):
            q, p = query[at:at + 50_000], place[at:at + 50_000]
            n = sizes[p]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            look(np.repeat(q, n), ends[np.repeat(starts[p], n) + step])

    groups = np.arange(len(vectors)) % min(MEDOIDS, len(vectors))
    for group in range(groups.max() + 1):
        rows = np.flatnonzero(groups == group)
        medoid = rows[(vectors[rows] @ vectors[rows].mean(axis=0)).argmax()]
        look(np.arange(len(queries)), np.full(len(queries), medoid))
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    true = queries[audited] @ vectors.T >= least
    walk = WALK
    while True:
        for _ in range(walk):
            place = np.where(ready, -2, found).argmax(axis=1)
            query = np.flatnonzero((found[np.arange(len(queries)), place] > -2) & ~ready[np.arange(len(queries)), place])
            if not len(query):
                break
            widen(query, place[query])
        while len((new := np.nonzero((found >= least) & ~ready))[0]):
            widen(*new)
        if (found[audited] >= least)[true].all() or not len(query):
            return found >= least
        walk *= 2


def fold_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, vector) with copy_of, the least vec_id of an equal vector, and copies, how many are equal."""
    prints = [F.xxhash64("vector").alias("print"), F.xxhash64(F.lit(1), "vector").alias("other_print")]
    rows = materialize(rows.select("vec_id", "vector", *prints), "unit-vectors")
    same = rows.groupBy("print", "other_print").agg(F.min("vec_id").alias("copy_of"), F.count("*").alias("copies"))
    return materialize(rows.join(same, ["print", "other_print"]).drop("print", "other_print"), "folded-vectors")


def places_needed(rows: DataFrame, middle: np.ndarray, least: float) -> int:
    """How many nearest clusters vectors must join so that one end of each probed link meets the other.

    The probes are compared with all ``rows`` (vec_id, vector). Only counts leave the tasks.
    """
    probes = np.stack(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toPandas()["vector"].to_list())
    ranks = np.argsort(np.argsort(-(probes @ middle.T), axis=1), axis=1)
    homes = ranks.argmin(axis=1)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["vector"].to_list())
            probed, other = np.nonzero(probes @ vectors.T >= least)
            near = vectors @ middle.T
            beyond = np.array([(near[o] > near[o, homes[p]]).sum() for p, o in zip(probed, other, strict=True)], int)
            needed = np.minimum(beyond, ranks[probed, near.argmax(axis=1)[other]])
            yield pd.DataFrame({"needed": [int(needed.max(initial=0)) + 1]})

    return rows.select("vector").mapInPandas(probe, "needed int").agg(F.max("needed")).first()[0]


def pair_blocks(dealt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors and queries by (cluster, block, query_block), so that each query meets all its home cluster's vectors once.

    ``dealt`` has vec_id, vector, copies, cluster, joined (all clusters of the vector, its home first),
    block, blocks and home. The first result keeps all its columns.
    """
    parts = dealt.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count_if("home") / QUERIES), F.lit(1)).cast("int").alias("query_blocks"))
    dealt = dealt.join(F.broadcast(parts), "cluster")
    known = dealt.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    asking = dealt.where("home").withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.col("query_blocks")).cast("int"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asking = asking.select("cluster", "block", "query_block", "vec_id", "vector", "copies", "joined")
    return known, asking.toDF(*asking.columns)


def near_duplicate_vectors(table: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine is ``least`` or more, and name each linked set.

    ``table`` has vec_id and embedding. Returns a row per row: vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id reachable by links) and
    kept (whether that is its own). Vectors that are null, zero or hold null or non-finite
    components link with nothing. A repeated vec_id counts as one vector, its least.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = clean_vectors(table).where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    members = fold_copies(rows.withColumn("norm", norm).select(
        "vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector")))
    rows = members.where("vec_id = copy_of").select("vec_id", "vector", "copies")
    own = table.select(F.col("vec_id").cast("long").alias("vec_id"))
    count = rows.count()
    if not count:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    sample = np.stack(rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["vector"].to_list())
    middle = centres(sample, min(-(-count // BLOCK), -(-len(sample) // 10)))

    places = min(max(PLACES, places_needed(rows, middle, least)), len(middle))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = np.stack(batch["vector"].to_list()) @ middle.T
            yield batch.assign(joined=np.argsort(-near, axis=1, kind="stable")[:, :places].tolist())

    dealt = rows.mapInPandas(deal, "vec_id long, vector array<double>, copies long, joined array<int>")
    dealt = dealt.select("*", F.posexplode("joined").alias("at", "cluster")).withColumn("home", F.col("at") == 0).drop("at")
    dealt = materialize(dealt, "clusters")
    blocks = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(F.broadcast(blocks), "cluster").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    graph = dealt.groupBy("cluster", "block").applyInPandas(
        lambda block: block_graph(block, least), "vec_id long, near array<long>")
    graph = materialize(graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"vec_id": [], "n": [], "root": []})
        ids, asking = block["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        place = pd.Series(np.arange(len(ids)), ids)
        lists = [place.reindex(x if x is not None else []).dropna().to_numpy(int) for x in block["near"]]
        linked = range_search(np.stack(queries["vector"].to_list()), np.stack(block["vector"].to_list()), lists, least)
        # Where the other end searches for this one too, only the search of the smaller id counts the pair.
        homes, joined = block["home_cluster"].to_numpy(), np.stack(queries["joined"].to_list())
        mutual = (joined[:, :, None] == homes).any(axis=1)
        counted = linked & np.where(mutual, asking[:, None] < ids, asking[:, None] != ids)
        counts, other_counts = counted @ block["copies"].to_numpy(), queries["copies"].to_numpy() @ counted
        rows, roots = asking.copy(), ids.copy()
        while True:  # the least id that links lead to, on either side
            rows = np.minimum(rows, np.where(linked, roots, rows[:, None]).min(axis=1))
            new = np.minimum(roots, np.where(linked, rows[:, None], roots).min(axis=0))
            if (new == roots).all():
                break
            roots = new
        hung = (roots != ids) | (other_counts > 0)
        return pd.DataFrame({"vec_id": np.r_[asking, ids[hung]], "n": np.r_[counts, other_counts[hung]],
                             "root": np.r_[rows, roots[hung]]})

    keys = ["cluster", "block", "query_block"]
    known, asking = pair_blocks(dealt)
    known = known.join(graph, "vec_id", "left").select(
        *keys, "vec_id", "vector", "copies", "near", F.col("joined")[0].alias("home_cluster"))
    found = known.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(search, "vec_id long, n long, root long")
    found = materialize(found, "vector-links")
    sets = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    sets = materialize(counts.join(sets.withColumnRenamed("node", "vec_id"), "vec_id", "left"), "vector-sets")
    named = own.join(members.select("vec_id", "copy_of", "copies"), "vec_id", "left")
    named = named.withColumn("copy_of", F.coalesce("copy_of", "vec_id")).join(
        sets.withColumnRenamed("vec_id", "copy_of"), "copy_of", "left")
    name = F.coalesce("component", "copy_of")
    return named.select("vec_id", F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                        name.alias("component_id"), F.coalesce(name == F.col("vec_id"), F.lit(True)).alias("kept"))
