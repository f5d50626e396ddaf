"""Exact Jaccard join of documents on word n-grams, with a prefix tree per block.

The n-grams of a document are hashed and sorted, one order for the whole corpus, so every
set is a path in a prefix tree. Documents meet where they can link at all: the hash range
is cut into more pieces than two linked sets can differ in n-grams, so linked sets agree on
at least one whole piece of their paths. Sets that meet there, and that a small sketch does
not rule out, form a block, and each block is joined by walking the tree of its paths.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.arrow import map_texts
from shelfcast.llm.components import connected_components
from shelfcast.operators.common import split_by_key
from shelfcast.session import checkpointed

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
#: Bytes of n-gram sets that one task joins at a time; a larger block is joined in parts.
BLOCK_BYTES = 8 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> _HALF)


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams; a shorter text is one n-gram."""
    import xxhash

    words = text.encode().translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        grams = _mixed(grams + hashes[k : len(words) - size + 1 + k])
    return np.unique(grams)


def node_of(grams: np.ndarray) -> int | None:
    """One number for a whole set; equal sets are one node. None for the empty set."""
    return int(_mixed(grams + np.uint64(len(grams))).sum().view(np.int64)) if len(grams) else None


class Bands:
    """Sizes cut into bands, so that two linked sets lie in one band or in neighbours."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.starts = [1]

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.starts, size, side="right"))

    def pieces(self, band: int) -> tuple[int, int]:
        """How many pieces the sets of a band are cut into, and how many may be empty.

        The spare pieces are those that nearly all of the smallest sets leave empty at most.
        """
        self.of(self.starts[-1]) if band >= len(self.starts) else None
        largest = self.starts[band] - 1
        differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
        smallest = largest * self.percent**2 / 10_000
        pieces = differ + 3
        for _ in range(4):
            empty = pieces * math.exp(-smallest / pieces)
            spare = 1 + math.ceil(empty + 4 * math.sqrt(empty))
            pieces = differ + 1 + spare
        return (pieces, spare) if differ else (0, 0)


def _piece_keys(grams: np.ndarray, pieces: int, place: int, spare: int) -> tuple[np.ndarray, bool]:
    """A hash for each filled piece of a path, and whether more than ``spare`` are empty."""
    piece = ((grams >> _HALF) * np.uint64(pieces)) >> _HALF
    starts = np.flatnonzero(np.diff(piece, prepend=np.uint64(pieces)))
    filled = np.add.reduceat(_mixed(grams), starts) if len(starts) else grams
    return _mixed(filled + _mixed(piece[starts] + np.uint64(place << 32))), pieces - len(starts) > spare


def meeting_keys(grams: np.ndarray, bands: Bands, common: np.ndarray) -> np.ndarray:
    """A hash for each piece of the set's path, for its own size band and the next.

    The sorted ``common`` n-grams are left out, which can only make linked sets agree on more
    pieces. Linked sets then share a filled piece, unless both have more empty pieces than
    the cut allows for. Such sets also meet on the pieces of their whole paths and, if these
    too are empty too often, on the empty ones.
    """
    if not len(grams):
        return grams
    own, keys = bands.of(len(grams)), [grams[:0]]
    at = np.searchsorted(common, grams)
    rare = grams[np.append(common, 0)[at] != grams] if len(common) else grams
    for band in (own, own + 1):
        pieces, spare = bands.pieces(band)
        if not pieces:
            continue
        found, sparse = _piece_keys(rare, pieces, 4 * band, spare)
        keys.append(found)
        if sparse:
            found, sparse = _piece_keys(grams, pieces, 4 * band + 1, spare)
            keys.append(found)
        if sparse:
            filled = ((grams >> _HALF) * np.uint64(pieces)) >> _HALF
            empty = np.setdiff1d(np.arange(pieces, dtype=np.uint64), filled)
            keys.append(_mixed(_mixed(empty + np.uint64((4 * band + 2) << 32))))
    return np.concatenate(keys)


def first_marks(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """32 bits for each key that tell which key is the smallest of the same set.

    Two sets with the same smallest key meet there. Under any other shared key they carry equal
    marks, so the pair need not be reported again. The marks of different smallest keys differ
    anew under each key, so a pair is not passed over everywhere by chance.
    """
    return (_mixed(keys + _mixed(first + _MIX)) >> _HALF).astype(np.uint32).view(np.int32)


class Forest:
    """Union-find over the nodes one task has seen.

    It keeps an edge for every two trees it joins, unless another task reports them.
    """

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.found: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        up = self.parent
        while (p := up.get(x, x)) != x:
            up[x] = x = up.get(p, p)
        return x

    def join(self, a: int, b: int, reported: bool = False) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            if not reported:
                self.found.append((a, b))

    def edges(self) -> pa.RecordBatch:
        """The edges that join the trees."""
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*self.found)] or [pa.array([], pa.int64())] * 2, names=["a", "b"])


def links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """All pairs of sets with a Jaccard similarity of ``percent`` or more, by position.

    The sets are paths of a prefix tree. A walk from the root counts, for all sets at once,
    how many n-grams of the path each of them holds; paths below a shared stretch start from
    its counts. A set drops out of a subtree once even full agreement with what remains
    could not reach the threshold, and a subtree no set is left for is passed over.
    """
    every, index = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_gram = np.argsort(index, kind="stable")
    holders = owner[by_gram]
    first = np.searchsorted(index[by_gram], np.arange(len(every) + 1))
    paths = np.split(index, np.cumsum(sizes)[:-1])
    order = sorted(range(len(sets)), key=lambda i: paths[i].tolist())
    paths, place = [paths[i] for i in order], np.argsort(order)
    holders, sizes = place[holders], sizes[order]
    shared = np.zeros(len(sets), np.int64)
    for i in range(1, len(sets)):
        a, b = paths[i - 1], paths[i]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared[i] = differ[0] if len(differ) else n

    stack = [(0, len(sets), 0, np.zeros(len(sets), np.int64))]
    while stack:
        low, high, depth, agreed = stack.pop()
        end = int(shared[low + 1 : high].min()) if high - low > 1 else len(paths[low])
        stretch = paths[low][depth:end]
        counts = first[stretch + 1] - first[stretch]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first[stretch], counts)
        agreed = agreed + np.bincount(holders[at], minlength=len(sets))
        least, most = sizes[low:high].min(), sizes[low:high].max()
        reach = np.minimum(agreed + most - end, sizes)
        open_sets = (100 + percent) * reach >= percent * (sizes + least)
        open_sets[: low + 1] = False
        if not open_sets.any():
            continue
        if high - low == 1:
            for other in np.flatnonzero(open_sets & ((100 + percent) * agreed >= percent * (sizes + sizes[low]))):
                yield order[low], order[other]
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == end)), high]
        stack += [(a, b, end, agreed) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.Table]]:
    """Rows of equal key from batches sorted by it."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if rest and rest[0][key][0].as_py() != keys[a]:
                yield rest[0][key][0].as_py(), pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
    if rest:
        yield rest[0][key][0].as_py(), pa.Table.from_batches(rest)


_EDGES = "a long, b long"


def sketch(grams: np.ndarray) -> int:
    """A set's size (16 bits) and its counts in twelve parts, modulo 16, in one number."""
    part = ((grams & np.uint64(0xFFFFFFFF)) * np.uint64(12)) >> _HALF
    counts = np.bincount(part.astype(np.int64), minlength=12).astype(np.uint64) & np.uint64(15)
    packed = (counts << np.arange(0, 48, 4, dtype=np.uint64)).sum() | np.uint64(min(len(grams), 0xFFFF) << 48)
    return int(packed.view(np.int64))


def can_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sketched sets can be similar enough.

    Sets differ by at least as many n-grams as their counts do; too many rule a link out.
    """
    a, b = a.view(np.uint64), b.view(np.uint64)
    differ = np.zeros(np.broadcast(a, b).shape, np.int64)
    for shift in range(0, 48, 4):
        gap = ((a >> np.uint64(shift)) - (b >> np.uint64(shift))) & np.uint64(15)
        differ += np.minimum(gap, np.uint64(16) - gap).astype(np.int64)
    sizes = [(x >> np.uint64(48)).astype(np.int64) for x in (a, b)]
    differ = np.maximum(differ, np.abs(sizes[0] - sizes[1]))
    unknown = (sizes[0] == 0xFFFF) | (sizes[1] == 0xFFFF)
    return unknown | ((100 + percent) * differ <= (100 - percent) * (sizes[0] + sizes[1]))


def link_nodes(nodes: np.ndarray, marks: np.ndarray, percent: int, forest: Forest, reported: bool = False) -> None:
    """Join all nodes that can be similar, directly or over others.

    A tree grows from one node. Each of its members is compared with the nodes outside the
    tree only, and a node that joins brings the members of its own tree along. Many near
    copies so take about one comparison each, not one with every other copy.
    """
    trees = np.array([forest.root(x) for x in nodes.tolist()], np.int64)
    outside = np.arange(len(nodes))
    while len(outside):
        inside = trees[outside] == trees[outside[0]]
        members, outside = outside[inside].tolist(), outside[~inside]
        while members and len(outside):
            i = members.pop()
            near = can_link(marks[i : i + 1], marks[outside], percent)
            if near.any():
                for j in outside[near].tolist():
                    forest.join(int(nodes[i]), int(nodes[j]), reported)
                near = np.isin(trees[outside], trees[outside[near]])
                members += outside[near].tolist()
                outside = outside[~near]


def _meet(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the nodes that share a key and can be similar; the rows are sorted by key.

    Nodes that share their smallest key are linked there, so under other keys their links only
    help to find the missing ones. Many near copies so give few edges, however many keys they share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ``told`` joins only what this task reports for smallest keys, ``forest`` all it knows.
        told, forest = Forest(), Forest()
        rest = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int32)]
        for batch in chain(batches, [None]):
            rows = rest if batch is None else [np.concatenate([r, batch[c].to_numpy()]) for r, c in zip(rest, ("key", "node", "sketch", "first"), strict=True)]
            keys, nodes, marks, firsts = rows
            elsewhere = firsts != first_marks(keys.view(np.uint64), keys.view(np.uint64))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            if batch is not None:
                last = starts[-1] if len(starts) else 0
                rest, starts = [r[last:] for r in rows], starts[:-1]
                ends = np.append(starts[1:], last)
            else:
                ends = np.append(starts[1:], len(keys))
            size = (ends - starts)[: len(starts)]
            two = starts[size == 2]
            two = two[~(elsewhere[two] & (firsts[two] == firsts[two + 1]))]
            two = two[can_link(marks[two], marks[two + 1], percent)]
            for a, b, other in zip(nodes[two].tolist(), nodes[two + 1].tolist(), (elsewhere[two] | elsewhere[two + 1]).tolist(), strict=True):
                (forest if other else told).join(a, b)
            for start, count in zip(starts[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                some, at = np.unique(nodes[start : start + count], return_index=True)
                at += start
                first, before = ~elsewhere[at], len(told.found)
                if len({told.root(x) for x in some[first].tolist()}) > 1:
                    link_nodes(some[first], marks[at[first]], percent, told)
                for a, b in told.found[before:]:
                    forest.join(a, b, reported=True)
                if len({forest.root(x) for x in some.tolist()}) == 1:
                    continue
                others = np.flatnonzero(~first)
                others = others[np.argsort(firsts[at[others]], kind="stable")]
                for same in np.split(others, np.flatnonzero(np.diff(firsts[at[others]])) + 1):
                    if len(same) > 1:
                        link_nodes(some[same], marks[at[same]], percent, forest, reported=True)
                if len({forest.root(x) for x in some.tolist()}) > 1:
                    link_nodes(some, marks[at], percent, forest)
        yield told.edges()
        yield forest.edges()

    return run


#: Shingles that a larger share of all documents holds are common.
COMMON_SHARE = 0.0015


def often_held(sets: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that at least ``least`` of the sets hold, never fewer than two, and in how many."""
    grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
    often = counts >= max(2, least)
    return grams[often], counts[often]


def common_shingles(counted: DataFrame, share: float = COMMON_SHARE) -> np.ndarray:
    """Sorted hashes of shingles that many unlike documents hold, such as those of a shared notice.

    ``counted`` has a row per document; ``_often`` and ``_holders`` tell, once for every few thousand
    documents, which shingles at least half of ``share`` of them hold, and how many do. What stays
    below that everywhere is rare overall. The sums so lack less than half of ``share``: every
    shingle of a larger share is found, and none of less than half of it. The join gives the
    same result for any list; a good one keeps documents apart that share a passage and little else.
    """
    told = counted.where("_often is not null").select(F.explode(F.arrays_zip("_often", "_holders")).alias("_told"))
    sums = told.groupBy(F.col("_told._often").alias("gram")).agg(F.sum("_told._holders").alias("holders"))
    common = sums.where(F.col("holders") >= max(6, share / 2 * counted.count())).select("gram")
    return np.sort(common.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


def similar_documents(
    docs: DataFrame,
    n: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are linked by near-equal word n-gram sets.

    Two documents link when their sets of distinct ``n``-word shingles (lower-cased A-Z, split
    at ASCII white space) have a Jaccard similarity of at least ``percent`` in a hundred. A
    text with fewer than ``n`` words is one shingle; a null or wordless text has none and
    links with nothing. Equal sets are joined once and count as one.

    Returns per document its id, ``n_shingles`` and ``component_id``, the smallest id it can
    reach over links. Repeated rows get equal results; other columns are not read.
    """

    def count():
        def step(shard):
            sets = [shingles(t, n) for t in shard[text_col].to_pylist()]
            nodes = [node_of(s) for s in sets]
            # Equal sets count once; the shard's first row tells what its documents have in common.
            often, holders = often_held([*dict(zip(nodes, sets, strict=True)).values()], COMMON_SHARE / 2 * len(sets))
            others = [None] * (len(sets) - 1)
            return [len(s) for s in sets], nodes, [often.view(np.int64), *others], [holders, *others]

        return step

    def start():
        bands, seen = Bands(percent), {None}

        def step(shard):
            nodes, keys, sketches, firsts = [], [], [], []
            for grams in (shingles(t, n) for t in shard[text_col].to_pylist()):
                node = node_of(grams)
                nodes.append(node)
                found = np.zeros(0, np.uint64) if node in seen else meeting_keys(grams, bands, common.value)
                keys.append(found.view(np.int64))
                firsts.append(first_marks(found, np.sort(found)[:1]))
                sketches.append(sketch(grams))
                seen.add(node)
            return nodes, keys, firsts, sketches

        return step

    told = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("_often", "_holders")]
    sizes = [T.StructField("n_shingles", T.LongType()), T.StructField("_node", T.LongType())]
    counted = checkpointed(map_texts(docs, count, [*sizes, *told], [id_col], text_col))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(counted))
    signed = counted.drop("_often", "_holders")
    fields = [
        T.StructField("node", T.LongType()),
        T.StructField("_keys", T.ArrayType(T.LongType())),
        T.StructField("_firsts", T.ArrayType(T.IntegerType())),
        T.StructField("sketch", T.LongType()),
    ]
    met = (
        map_texts(docs, start, fields, [], text_col)
        .select(F.explode(F.arrays_zip("_keys", "_firsts")).alias("_met"), "node", "sketch")
        .select(F.col("_met._keys").alias("key"), "node", "sketch", F.col("_met._firsts").alias("first"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_meet(percent), _EDGES)
    )
    blocks = connected_components(met)
    members = signed.where("_node is not null").groupBy(F.col("_node").alias("node")).agg(F.min(id_col).alias("first"), F.max("n_shingles").alias("size"))
    members = checkpointed(members.join(blocks, "node").withColumnRenamed("component", "block"))
    linked = connected_components(_joined(docs, members, n, percent, id_col, text_col, block_bytes))

    named = members.join(linked, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    component = linked.join(named, "component").select(F.col("node").alias("_node"), "component_id")
    alone = signed.groupBy("_node").agg(F.min(id_col).alias("_first"))
    names = alone.join(component, "_node", "left").select("_node", F.coalesce("component_id", "_first").alias("component_id"))
    return signed.join(names, "_node", "left").select(
        id_col, "n_shingles", F.when(F.col("_node").isNull(), F.col(id_col)).otherwise(F.col("component_id")).alias("component_id")
    )


def _as_grams(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint64)


def _joined(docs, members, n, percent, id_col, text_col, block_bytes) -> DataFrame:
    """The links inside each block; a large block is dealt out as pairs of parts."""
    parts = F.ceil(F.col("bytes") / block_bytes).cast("int")
    sizes = members.groupBy("block").agg((F.sum("size") * 8).alias("bytes")).select("block", parts.alias("parts"))
    dealt = members.join(sizes, "block").select(
        F.col("first").alias("_first"), "node", "block", "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")
    )

    def start():
        return lambda shard: ([shingles(t, n).tobytes() for t in shard[text_col].to_pylist()],)

    texts, _ = split_by_key(docs.select(F.col(id_col).alias("_first"), F.col(text_col)), members.select(F.col("first").alias("_first")), "_first")
    # Merged, as the driver would hold a sent list several times over.
    texts = texts.join(dealt.hint("merge"), "_first")
    sets = map_texts(texts, start, [T.StructField("grams", T.BinaryType())], ["node", "block", "parts", "part"], text_col)
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64("block", F.least(i, "part"), F.greatest(i, "part"))))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _groups(batches, "task"):
            sets = {node_of(g): g for g in map(_as_grams, group["grams"].to_pylist())}
            nodes, grams, forest = [*sets], [*sets.values()], Forest()
            for a, b in links(grams, percent):
                forest.join(nodes[a], nodes[b])
            yield forest.edges()

    return sets.select(pair.alias("task"), "node", "grams").repartition("task").sortWithinPartitions("task").mapInArrow(join, _EDGES)
