"""Near-duplicate documents by a chosen-path join of their word shingles.

A document is the set of its five-word shingles and has one minwise token per
hash function. Each of several trees branches documents by one minwise token
after another until a node is small; documents that share many shingles end in
the same node of some tree. Every tree has its own hash functions, so trees
miss a pair independently, and there are as many as the wanted recall takes
for a pair right at the threshold that is followed to the deepest level. Small
nodes are compared exhaustively on the minwise tokens, which leaves clusters of
possible links. The links themselves are confirmed on full shingle sets.

Documents with equal sets are one from the start, so copies cost nothing.
In a node that no token splits, most documents are like its first one. Those
join its cluster by that one comparison; only the others are compared with all
of the node, block by block. Clusters too large for one task are confirmed in
blocks as well: every two documents of a cluster meet at any size.

Rows without a document id are left out. Texts without words are linked with
nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import text_slices
from linkrank.llm.components import connected_components
from linkrank.llm.tables import BITMAP_BITS, key_filter, maybe_in, read_table, tasks_for, texts_of, without_gc
from linkrank.session import stored

WIDTH = 5
#: Minwise tokens of a document, and the most trees: each begins with another token.
TOKENS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def hash_factors(seed: int, *shape: int) -> np.ndarray:
    """A random odd factor for every hash function."""
    return np.random.default_rng(seed).integers(1, 1 << 63, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


FACTORS = hash_factors(11, TOKENS)


#: Most words whose hashes a task keeps at a time, about 30 MB.
KEPT_WORDS = 1 << 18


class WordHashes(dict):
    """Hashes of the words a task has met; they go when the task ends."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes], hashes: WordHashes) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; with fewer words, the whole sequence as one."""
    for text in texts:
        if len(hashes) > KEPT_WORDS:
            hashes.clear()
        words = text.lower().split()
        width = min(WIDTH, len(words))
        if not width:
            yield np.empty(0, np.uint64)
            continue
        hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        out = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            out = (out ^ hashed[k : k + len(out)]) * MIX
            out ^= out >> np.uint64(32)
        yield np.unique(out)


def minwise(shingles: np.ndarray, factors: np.ndarray = FACTORS) -> np.ndarray:
    """The least hash of a set by each factor's hash function."""
    tokens = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    step = max(1, (1 << 18) // len(factors))
    for start in range(0, len(shingles), step):
        values = (shingles[start : start + step, None] * factors) >> np.uint64(32)
        tokens = np.minimum(tokens, values.min(0).astype(np.uint32))
    return tokens


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for rows, texts in text_slices(batches, 1 << 22):
        with without_gc():
            sets = list(shingle_sets(texts, hashes))
        tokens = np.concatenate([minwise(s) for s in sets]).view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, len(tokens) + 1, TOKENS, dtype=np.int32), pa.array(tokens)),
            ],
            ["doc_id", "n_shingles", "digest", "tokens"],
        )


def in_groups(key: str, work: Callable[[pa.Table], pa.RecordBatch | None]):
    """Hand each stretch of equal ``key`` to ``work``; rows must arrive sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            if held and held[-1].column(key)[0].as_py() != keys[0]:
                yield from filter(None, [work(pa.Table.from_batches(held))])
                held = []
            for a, b in zip(cuts, cuts[1:]):
                held.append(batch.slice(a, b - a))
                if b < len(keys):
                    yield from filter(None, [work(pa.Table.from_batches(held))])
                    held = []
        if held:
            yield from filter(None, [work(pa.Table.from_batches(held))])

    return run


def forest(ids: np.ndarray, neighbours: Iterator[np.ndarray]) -> pa.RecordBatch | None:
    """Link every member of a group to the least id it is connected with."""
    parent = np.arange(len(ids))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for k, near in enumerate(neighbours):
        for j in near:
            a, b = sorted((root(k), root(j)), key=lambda x: ids[x])
            parent[b] = a
    roots = ids[[root(k) for k in range(len(ids))]]
    moved = roots != ids
    if not moved.any():
        return None
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(roots[moved])], ["a", "b"])


def _alike(least: float):
    """Links between the documents of a node whose minwise tokens agree often enough."""

    def compare(node: pa.Table) -> pa.RecordBatch | None:
        ids, first = np.unique(node.column("doc_id").to_numpy(), return_index=True)
        tokens = node.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)[first]
        close = ((tokens == t).sum(1) >= least * TOKENS for t in tokens)
        return forest(ids, (np.flatnonzero(c) for c in close))

    return in_groups("node", compare)


def _confirmed(percent: int):
    """Links between a cluster's documents, by intersection and union of their full sets."""

    def compare(cluster: pa.Table) -> pa.RecordBatch | None:
        ids, first = np.unique(cluster.column("doc_id").to_numpy(), return_index=True)
        sets = [np.frombuffer(cluster.column("shingles")[int(k)].as_py(), np.uint64) for k in first]
        sizes = np.array([len(s) for s in sets])
        _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingle, kind="stable")
        holders, starts = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
        ends = np.cumsum(sizes)

        def near() -> Iterator[np.ndarray]:
            for k, end in enumerate(ends):
                own = shingle[end - sizes[k] : end]
                lengths = starts[own + 1] - starts[own]
                skip = np.repeat(starts[own] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
                shared = np.bincount(holders[skip + np.arange(lengths.sum())], minlength=len(sets))
                yield np.flatnonzero(100 * shared >= percent * (sizes + sizes[k] - shared))

        return forest(ids, near())

    return in_groups("cluster", compare)


def forest_shape(share: float, recall: float, depth: int) -> tuple[int, int]:
    """How many trees, and how deep, let a pair of similarity ``share`` meet with a chance of ``recall``.

    Two documents stay together on a level with a chance of their similarity.
    Trees are less deep than ``depth`` where more than ``TOKENS`` were needed;
    that costs comparisons, not links.
    """
    while True:
        together = share**depth
        trees = math.ceil(math.log(1 - recall) / math.log(1 - together)) if together < 1 else 1
        if trees <= TOKENS or depth == 1:
            return min(trees, TOKENS), depth
        depth -= 1


def _paths(trees: int, depth: int):
    """Follow documents down from the ``roots (tree, node)`` that are crowded, by each tree's own hash functions."""
    factors = hash_factors(12, trees, depth - 1)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows, texts in text_slices(batches, 1 << 20):
            roots = rows.column("roots")
            counts = roots.value_lengths().to_numpy()
            tree, node = (c.to_numpy() for c in roots.flatten().flatten())
            ends, nodes = np.cumsum(counts), np.empty((len(tree), depth - 1), np.uint64)
            for shingles, end, n in zip(shingle_sets(texts, hashes), ends, counts):
                tokens = minwise(shingles, factors[tree[end - n : end]].ravel()).reshape(n, -1)
                key = node[end - n : end].view(np.uint64)
                for level in range(depth - 1):
                    key = (key ^ tokens[:, level]) * MIX
                    key ^= key >> np.uint64(32)
                    nodes[end - n : end, level] = key
            lists = np.arange(len(tree) + 1, dtype=np.int32) * (depth - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows.column("doc_id").to_numpy().repeat(counts)),
                    pa.array(tree),
                    pa.ListArray.from_arrays(lists, pa.array(nodes.view(np.int64).ravel())),
                ],
                ["doc_id", "tree", "nodes"],
            )

    return follow


def nodes_of(
    sketches: DataFrame, texts: DataFrame, trees: int, node_size: int, depth: int, least: float
) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, node)``: every document's final node in each tree, unless it is alone there; and links ``(a, b)``.

    The links hang documents of a node that stays large on its first one, if
    ``least`` of their minwise tokens agree.
    """
    roots = sketches.select("doc_id", F.posexplode(F.slice("tokens", 1, trees)).alias("tree", "token")).select(
        "doc_id", "tree", F.xxhash64("tree", F.array("token")).alias("node")
    )
    crowded = stored(roots.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "crowded")
    shared = stored(roots.join(crowded, "node"), "nodes")
    final = shared.select("doc_id", "node", "size")
    if depth > 1:
        final = final.where(F.col("size") <= node_size).unionByName(_ends(shared, texts, trees, node_size, depth))
    final = stored(final, "path-ends")
    rest, links = _like_the_first(final.where(F.col("size") > node_size), sketches, node_size, least)
    return final.where(F.col("size") <= node_size).select("doc_id", "node").unionByName(rest), links


def _like_the_first(large: DataFrame, sketches: DataFrame, node_size: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Links of large nodes' documents to the first one there, and ``(doc_id, node)`` for what must still meet.

    Documents like the first are in one cluster already. The others meet each
    other and all of the node, in nodes of two blocks each.
    """
    large = large.select("doc_id", "node").distinct().join(sketches.select("doc_id", "tokens"), "doc_id")
    first = F.min(F.struct("doc_id", "tokens")).alias("first")
    agree = F.size(F.filter(F.zip_with("tokens", "first.tokens", lambda x, y: x == y), lambda same: same))
    large = stored(large, "large-nodes")
    judged = stored(
        large.join(large.groupBy("node").agg(first), "node").select(
            "doc_id", "node", F.col("first.doc_id").alias("first"), (agree >= least * TOKENS).alias("like")
        ),
        "judged-nodes",
    )
    blocks = lambda rows: F.ceil(F.count_if(rows) / node_size).cast("int")
    unlike = judged.groupBy("node").agg(blocks(F.col("like")).alias("near"), blocks(~F.col("like")).alias("far")).where("far > 0")
    place = F.xxhash64("doc_id")
    own = F.when(F.col("like"), F.pmod(place, "near")).otherwise(F.col("near") + F.pmod(place, "far")).cast("int")
    others = F.sequence(F.when(F.col("like"), F.col("near")).otherwise(0), F.col("near") + F.col("far") - 1)
    rest = judged.join(unlike, "node").select("doc_id", "node", own.alias("own"), F.explode(others).alias("other"))
    links = judged.where("like AND doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return rest.select("doc_id", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node")), links.distinct()


def _ends(shared: DataFrame, texts: DataFrame, trees: int, node_size: int, depth: int) -> DataFrame:
    """``(doc_id, node, size)`` of documents with crowded roots: where their paths end."""
    deeper = stored(
        shared.where(F.col("size") > node_size).groupBy("doc_id").agg(F.collect_set(F.struct("tree", "node")).alias("roots")),
        "crowded-roots",
    )
    paths = stored(
        maybe_in(texts, "doc_id", key_filter(deeper, "doc_id"))
        .join(deeper, "doc_id")
        .mapInArrow(_paths(trees, depth), "doc_id long, tree int, nodes array<long>"),
        "paths",
    )
    sizes = paths.select(F.explode("nodes").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("size"))
    large = texts.sparkSession.sparkContext.broadcast(_marked(sizes.where(F.col("size") > node_size)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nodes = batch.column("nodes").flatten().to_numpy().reshape(len(batch), -1)
                place = nodes & (PLACES - 1)
                goes_on = (large.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1
                # The first small enough node on a document's path, or the deepest.
                goes_on[:, -1] = 0
                end = nodes[np.arange(len(nodes)), goes_on.argmin(1)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(end)], ["doc_id", "node"])

    ends = stored(paths.mapInArrow(settle, "doc_id long, node long"), "settled")
    crowded = ends.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return ends.join(crowded, "node").select("doc_id", "node", "size")


#: Places of the bitmap that marks nodes, 8 MB in all.
PLACES = 1 << 26


def _marked(nodes: DataFrame) -> np.ndarray:
    """A bitmap of nodes by their lowest bits. One marked in error is split once more, for all its documents alike."""
    place = F.pmod("node", F.lit(PLACES))
    parts = (
        nodes.select(F.floor(place / BITMAP_BITS).alias("part"), (place % BITMAP_BITS).alias("place"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("place").alias("bits"))
    )
    marked = np.zeros((PLACES // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        marked[row.part] = np.frombuffer(row.bits, np.uint8)
    return marked.ravel()


def near_components(
    documents: DataFrame,
    percent: int = 85,
    recall: float = 0.99,
    node_size: int = 100,
    depth: int = 12,
    cluster_docs: int = 5000,
    cluster_shingles: int = 4_000_000,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their shingle sets; ``component_id`` is the least id reachable over links.
    ``recall`` is the least chance of a link right at the threshold to be
    looked at; closer documents have a better one. Clusters beyond
    ``cluster_docs`` or ``cluster_shingles`` are cut into blocks, and every two
    blocks are confirmed in a task of their own.
    """
    spark = documents.sparkSession
    texts = texts_of(documents)
    schema = "doc_id long, n_shingles long, digest binary, tokens array<int>"
    sketches = stored(texts.mapInArrow(_sketch, schema), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("leader")), "set-classes"
    )
    leaders = sketches.join(classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    leaders = stored(leaders.select("doc_id", "n_shingles", "tokens"), "leaders")

    share = percent / 100
    trees, depth = forest_shape(share, recall, depth)
    # Three standard deviations of the estimate below the threshold.
    least = share - 3 * (share * (1 - share) / TOKENS) ** 0.5
    nodes, like_first = nodes_of(leaders, texts, trees, node_size, depth, least)
    nodes = stored(nodes, "final-nodes")
    tasks = tasks_for(spark)
    guesses = (
        nodes.join(leaders.select("doc_id", "tokens"), "doc_id")
        .repartition(tasks, "node")
        .sortWithinPartitions("node")
        .mapInArrow(_alike(least), "a long, b long")
    )
    clusters = connected_components(guesses.unionByName(like_first))
    weights = (
        clusters.join(leaders.select(F.col("doc_id").alias("member"), "n_shingles"), "member")
        .groupBy("root")
        .agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    )
    fits = (F.col("docs") <= cluster_docs) & (F.col("shingles") <= cluster_shingles)
    # Two blocks together are as large as a cluster may be.
    halves = F.ceil(2 * F.greatest(F.col("docs") / cluster_docs, F.col("shingles") / cluster_shingles))
    blocks = F.when(fits, 1).otherwise(F.least("docs", halves)).cast("int")
    weighed = stored(
        clusters.join(weights, "root").select(F.col("member").alias("doc_id"), "root", blocks.alias("blocks")), "clusters"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks").cast("long")).cast("int")
    in_pairs = (
        weighed.where("blocks > 1")
        .select("doc_id", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("own != other")
        .select("doc_id", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("cluster"))
    )
    groups = weighed.where("blocks = 1").select("doc_id", F.col("root").alias("cluster")).unionByName(in_pairs)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for rows, some in text_slices(batches, 1 << 22):
            sets = [s.tobytes() for s in shingle_sets(some, hashes)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    members = weighed.select("doc_id")
    full = maybe_in(texts, "doc_id", key_filter(members, "doc_id")).mapInArrow(shingled, "doc_id long, shingles binary")
    links = stored(
        full.join(groups, "doc_id")
        .repartition(tasks, "cluster")
        .sortWithinPartitions("cluster")
        .mapInArrow(_confirmed(percent), "a long, b long"),
        "links",
    )
    if not weighed.where("blocks > 1").isEmpty():
        links = connected_components(links).select(F.col("member").alias("a"), F.col("root").alias("b"))
    roots = stored(
        classes.join(links.withColumnRenamed("a", "leader"), "leader", "left").select(
            "digest", F.coalesce("b", "leader").alias("component_id")
        ),
        "components",
    )
    return sketches.select("doc_id", "n_shingles", "digest").join(roots, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(documents: DataFrame, **options) -> DataFrame:
    """One document of every component of near duplicates: the one with the least id."""
    dropped = near_components(documents, **options).where("doc_id != component_id").select("doc_id")
    return documents.where(F.col("doc_id").isNotNull()).join(dropped, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return near_components(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )
