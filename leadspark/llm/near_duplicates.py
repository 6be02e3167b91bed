"""Groups of documents whose word shingles have a Jaccard similarity of at
least three quarters.

The join works in the metric space of the Jaccard distance ``d = 1 - |x & y| /
|x | y|`` and is exact.

1. *First pivots and their regions.* A set that holds one shingle ``s`` is a
   pivot. A document lies closer than 1 to it only if it holds ``s``, so the
   pivot's region are the documents with that shingle. Two documents within
   distance 1/4 share at least 3/4 of the shingles of each. With all shingles
   in one order, they therefore meet in a region of their first ``n -
   ceil(3n/4) + 1`` shingles: those are the regions a document is copied to.
   The order puts shingles that few documents hold first (counted over the
   whole corpus), so that common passages make no large regions.
2. *Small regions* compare all their documents.
3. *Large regions* take one document as pivot and compare the others with it,
   which joins most near copies. Where groups stay apart, further documents
   become pivots. They part the region into Voronoi cells by the distance of
   sketches, and documents near a border are copied to the cells beyond it, as
   far as the triangle inequality asks for. Within a cell, the likely pairs of
   different groups are compared, the closest first, until none is left. Near
   copies meet in many regions; the first of these compares them.

A sketch of each set, the parity of its shingles in each of 1,024 places, tells
most pairs apart without their texts: two sets differ in at least as many
shingles as their sketches differ in places.

Equal shingle sets are one node throughout, and groups are the connected
components of the links. A node is named by a 64-bit hash of its set.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import as_bytes, kept, read_corpus, slices
from .filters import KEYS_SCHEMA, once_and_twice, packed
from .graph import components
from .vectors import matrix
from .words import distinct, mixed, shingles

#: Links need PERCENT * union <= 100 * intersection.
PERCENT = 75
#: Regions of up to so many documents compare all pairs.
SMALL = 8
#: A large region gets a further pivot for so many documents, up to a number.
CELL, PIVOTS = 2048, 32
#: Pairs of documents that are tried first for any two groups in a cell, and how
#: many times more each further round tries: most groups are one after the first.
CLOSEST, MORE = 2, 32
#: Regions by which two documents tell whether an earlier one compares them.
EARLIER = 8
#: Counters for the order of shingles, and how many stand in one row.
COUNTERS, COUNTERS_IN_ROW = 1 << 22, 1 << 16
#: Region entries that one task sorts.
ENTRIES_IN_TASK = 1 << 20
#: Region entries that a task gathers before it passes them on.
ENTRIES_AT_ONCE = 1 << 19

#: 64-bit words of a sketch.
SKETCH = 16

_NODES = "row_id long, n_shingles long, node long, sketch array<long>, part int, counts binary"


def _node(shingle_set: np.ndarray) -> int:
    return int(np.add.reduce(mixed(shingle_set)).astype(np.int64)) if len(shingle_set) else 0


def _sketch(shingle_set: np.ndarray) -> np.ndarray:
    """For each place, whether an odd number of shingles falls there."""
    places = np.bincount((shingle_set >> np.uint64(40)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(places.astype(np.uint8)).view(np.int64)


def _may_link(n_a: str, n_b: str, a: str, b: str) -> str:
    """SQL condition on set sizes and sketches that every link meets."""
    differing = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(SKETCH))
    return (f"100 * least({n_a}, {n_b}) >= {PERCENT} * greatest({n_a}, {n_b}) "
            f"and {100 + PERCENT} * ({differing}) <= {100 - PERCENT} * ({n_a} + {n_b})")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, node and sketch of each document, then this task's shingle counts."""
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in slices(batches):
        sizes, nodes, sketches = [], [], []
        for text in as_bytes(batch.column(1)):
            found = shingles(text)
            counts[found & np.uint64(COUNTERS - 1)] += 1
            sizes.append(len(found))
            nodes.append(_node(found))
            sketches.append(_sketch(found))
        nothing = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.list_(pa.int64())), *nothing],
            ["row_id", "n_shingles", "node", "sketch", "part", "counts"])
    for part, some in enumerate(np.split(counts, COUNTERS // COUNTERS_IN_ROW)):
        if some.any():
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.nulls(1, pa.list_(pa.int64())), pa.array([part], pa.int32()),
                 pa.array([zlib.compress(some.tobytes(), 1)], pa.binary())],
                ["row_id", "n_shingles", "node", "sketch", "part", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            some = np.frombuffer(zlib.decompress(blob), np.uint32)
            total[part] = total[part] + some if part in total else some.astype(np.uint64)
    for part, some in total.items():
        # Square roots: random collisions then shift every level by as much.
        level = np.minimum(255, np.rint(2 * np.sqrt(some))).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()], pa.binary())],
                                         ["part", "levels"])


def _rarity(described: DataFrame) -> np.ndarray:
    """A level for each counter: shingles of low levels are in few documents.
    4 MB, whatever the corpus."""
    rows = (described.where("part is not null").select("part", "counts")
            .repartition(COUNTERS // COUNTERS_IN_ROW, "part").mapInArrow(_add_counts, "part int, levels binary").collect())
    levels = np.zeros(COUNTERS, np.uint8)
    for row in rows:
        levels[row.part * COUNTERS_IN_ROW:(row.part + 1) * COUNTERS_IN_ROW] = np.frombuffer(row.levels, np.uint8)
    return levels


def _first_shingles(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Names of the regions that a document is copied to."""
    n = len(found)
    prefix = n - (PERCENT * n + 99) // 100 + 1
    order = (levels[found & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
    return np.partition(order, prefix - 1)[:prefix]


def _runs(regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of equal values in a sorted array."""
    starts = np.flatnonzero(np.concatenate(([True], regions[1:] != regions[:-1])))
    return starts, np.diff(np.append(starts, len(regions)))


_PAIRS = "region long, a long, b long"
_ENTRIES = "part int, regions binary, nodes binary, pivots binary"


def _pairs(region: np.ndarray | None, pivot: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    region = pa.nulls(len(pivot), pa.int64()) if region is None else pa.array(region.view(np.int64))
    return pa.RecordBatch.from_arrays([region, pa.array(pivot), pa.array(other)], ["region", "a", "b"])


def _around_first(regions: np.ndarray, nodes: np.ndarray, starts: np.ndarray,
                  lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Region, first document and other document, for each of the others."""
    pivot = np.repeat(starts, lengths - 1)
    place = np.arange(len(pivot)) - np.repeat(np.cumsum(lengths - 1) - (lengths - 1), lengths - 1)
    return regions[pivot], nodes[pivot], nodes[pivot + 1 + place]


def _sorted(regions: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((nodes, regions))
    regions, nodes = regions[order], nodes[order]
    new = np.concatenate(([True], (regions[1:] != regions[:-1]) | (nodes[1:] != nodes[:-1])))[:len(regions)]
    return regions[new], nodes[new]


def _entry_rows(part: np.ndarray, n_parts: int, *columns: np.ndarray) -> pa.RecordBatch:
    """The columns as blobs, one row for each part."""
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=n_parts))
    cut = [(i, a, b) for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
    blobs = [pa.array([x[order[a:b]].tobytes() for _, a, b in cut], pa.binary()) for x in columns]
    blobs += [pa.nulls(len(cut), pa.binary())] * (3 - len(blobs))
    return pa.RecordBatch.from_arrays([pa.array([i for i, _, _ in cut], pa.int32()), *blobs],
                                      ["part", "regions", "nodes", "pivots"])


def _region_entries(levels: Broadcast, n_parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Region entries of documents, packed by the task that will sort them.

    Of a region with more than SMALL documents here only the first SMALL + 1
    go on, and the others are paired with its first at once (``pivots``). A
    region that a large share of the corpus falls into thus sends a few entries
    from each task, and still counts as large where its entries meet.
    """
    def flushed(regions: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts, lengths = _runs(regions)
        large = lengths > SMALL
        if large.any():
            region, pivot, other = _around_first(regions, nodes, starts[large], lengths[large])
            yield _entry_rows((mixed(other.view(np.uint64)) % np.uint64(n_parts)).astype(np.int64), n_parts,
                              region, other, pivot)
            first = np.arange(len(regions)) - np.repeat(starts, lengths) <= SMALL
            regions, nodes = regions[first], nodes[first]
        yield _entry_rows((regions % np.uint64(n_parts)).astype(np.int64), n_parts, regions, nodes)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions: list[np.ndarray] = []
        nodes: list[np.ndarray] = []
        gathered = 0
        for batch in slices(batches):
            for node, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                found = shingles(text)
                if _node(found) != node:  # another text under the same document id
                    continue
                regions.append(_first_shingles(found, levels.value))
                nodes.append(np.full(len(regions[-1]), node, np.int64))
                gathered += len(regions[-1])
            if gathered >= ENTRIES_AT_ONCE:
                yield from flushed(*_sorted(np.concatenate(regions), np.concatenate(nodes)))
                regions, nodes, gathered = [], [], 0
        if regions:
            yield from flushed(*_sorted(np.concatenate(regions), np.concatenate(nodes)))

    return entries


def _join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of the regions whose entries this task has: all pairs
    of small ones (region null), the first against the others in large ones."""
    regions, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for r, n, pivots in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            r, n = np.frombuffer(r, np.uint64), np.frombuffer(n, np.int64)
            if pivots is None:
                regions.append(r), nodes.append(n)
            else:
                yield _pairs(r, np.frombuffer(pivots, np.int64), n)
    r, n = _sorted(np.concatenate(regions), np.concatenate(nodes))
    starts, lengths = _runs(r)
    found = [np.zeros((0, 2), np.int64)]
    for size in range(2, SMALL + 1):
        members = n[starts[lengths == size][:, None] + np.arange(size)]
        found += [members[:, [i, j]] for i in range(size) for j in range(i + 1, size)]
    pairs = np.unique(np.concatenate(found), axis=0)
    yield _pairs(None, pairs[:, 0], pairs[:, 1])
    yield _pairs(*_around_first(r, n, starts[lengths > SMALL], lengths[lengths > SMALL]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of intersection and union for each pair of texts."""
    last, first_set = None, None
    for batch in slices(batches):
        rows = []
        for a, b, x, y in zip(*(batch.column(i).to_pylist() for i in (0, 1)),
                              *(as_bytes(batch.column(i)) for i in (2, 3))):
            if (a, x) != last:
                last, first_set = (a, x), shingles(x)
            second = shingles(y)
            if _node(first_set) == a and _node(second) == b:
                union = len(distinct(np.concatenate((first_set, second))))
                rows.append((a, b, len(first_set) + len(second) - union, union))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "common", "union"])


def _id_keys(ids: pa.Array) -> np.ndarray:
    return mixed(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield packed(_id_keys(batch.column(0)))


def _measured(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``a``, ``b``, ``common`` and ``union`` for the distinct pairs whose set
    sizes and sketches allow a link. Only texts that a filter takes for wanted
    are shuffled."""
    near = kept(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(nodes.toDF("a", "n_a", "id_a", "sketch_a"), "a").join(nodes.toDF("b", "n_b", "id_b", "sketch_b"), "b")
                .where(_may_link("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b", "id_a", "id_b"))
    ids = near.select("id_a").union(near.select("id_b")).distinct()
    wanted = pairs.sparkSession.sparkContext.broadcast(once_and_twice(ids.mapInArrow(_pack_ids, KEYS_SCHEMA))[0])

    def maybe_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted.value.may_hold(_id_keys(batch.column(0)))))

    some = texts.mapInArrow(maybe_wanted, texts.schema)
    joined = near.join(some.toDF("id_b", "text_b"), "id_b").join(some.toDF("id_a", "text_a"), "id_a")
    return kept(joined.select("a", "b", "text_a", "text_b").mapInArrow(_measure, "a long, b long, common long, union long"))


def _is_link() -> Column:
    return F.expr(f"100 * common >= {PERCENT} * union")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of large regions in the cells of their region's pivots: that of
    the nearest one (``home``), and those that a link could lead to.

    Sketches of linked sets differ in at most a third of the smaller set's size.
    If ``y`` is at home with another pivot than ``x`` and so close to it, then by
    the triangle inequality ``x`` is at most twice that further from ``y``'s pivot
    than from its own.
    """
    for batch in slices(batches, 4096):
        sketches = matrix(batch.column("sketch"), SKETCH).view(np.uint64)
        sizes = batch.column("n_shingles").to_numpy()
        pivots = batch.column("pivots").to_pylist()
        row, cell, home = [], [], []
        for k, own in enumerate(pivots):
            away = np.bitwise_count(np.array(own, np.int64).view(np.uint64).reshape(-1, SKETCH) ^ sketches[k]).sum(axis=1, dtype=np.int64) if own else np.zeros(1, np.int64)
            near = np.flatnonzero(away <= away.min() + 2 * sizes[k] / 3)
            row += [k] * len(near)
            cell += near.tolist()
            home += (near == away.argmin()).tolist()
        copies = batch.select(["region", "node", "component", "n_shingles", "sketch", "earliest"]).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(cell, pa.int32()), pa.array(home, pa.bool_())],
                                         [*copies.schema.names, "cell", "home"])


def _likely_pairs(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of a cell that may be linked and are in different components: the
    ``most`` closest of any two components. ``more`` says that there are others.

    Linked documents are in each other's home cells, so the smaller node's home
    compares them. A pair that is also in an earlier region is left to that one.
    """
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(len(x) for x in rows):
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        region, cell, node, component, size, home = (table.column(x).to_numpy() for x in ("region", "cell", "node", "component", "n_shingles", "home"))
        sketches = matrix(table.column("sketch").chunk(0), SKETCH).view(np.uint64)
        earliest = matrix(table.column("earliest").chunk(0), EARLIER)
        order = np.lexsort((~home, cell, region))
        new = np.flatnonzero(np.concatenate(([True], (np.diff(region[order]) != 0) | (np.diff(cell[order]) != 0))))
        for own in np.split(order, new[1:]):
            n_home, found = int(home[own].sum()), []
            step = max(1, (1 << 18) // len(own))
            for at in range(0, n_home, step):
                a = own[at:min(at + step, n_home)]
                away = np.bitwise_count(sketches[a][:, None] ^ sketches[own][None]).sum(axis=2, dtype=np.int64)
                x, y = size[a][:, None], size[own][None]
                near = ((100 + PERCENT) * away <= (100 - PERCENT) * (x + y)) & (100 * np.minimum(x, y) >= PERCENT * np.maximum(x, y))
                i, j = np.nonzero(near & (component[a][:, None] != component[own][None]) & (node[a][:, None] < node[own][None]))
                met = np.zeros(len(i), bool)
                for k in range(EARLIER):
                    one = earliest[a[i], k]
                    met |= (one < region[own[0]]) & (earliest[own[j]] == one[:, None]).any(axis=1)
                i, j = i[~met], j[~met]
                found.append(np.stack((away[i, j], a[i], own[j])))
            away, a, b = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
            if len(a):
                first, second = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
                order_ = np.lexsort((node[b], node[a], away, second, first))
                first, second, a, b = first[order_], second[order_], a[order_], b[order_]
                runs = np.flatnonzero(np.concatenate(([True], (np.diff(first) != 0) | (np.diff(second) != 0))))
                place = np.arange(len(a)) - np.repeat(runs, np.diff(np.append(runs, len(a))))
                kept_, more = place < most, (place >= most).any()
                yield pa.RecordBatch.from_arrays([pa.array(node[a[kept_]]), pa.array(node[b[kept_]]), pa.array(np.full(kept_.sum(), more))], ["a", "b", "more"])

    return likely


def _join_again(pairs: DataFrame, measured: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of all links, after comparing what the first pivots of the
    large regions have left apart."""
    groups = components(measured.where(_is_link()).select("a", "b"))
    # Hashed names put the regions in an order that has nothing to do with their sizes.
    regions = (pairs.where("region is not null").select(F.xxhash64("region").alias("region"), F.explode(F.array("a", "b")).alias("node"))
               .groupBy("node").agg(F.sort_array(F.collect_set("region")).alias("regions")))
    members = kept(regions.select("node", F.explode("regions").alias("region"), F.expr(
        f"slice(concat(regions, array_repeat({2**63 - 1}L, {EARLIER})), 1, {EARLIER})").alias("earliest")))
    most, more = CLOSEST, not members.isEmpty()
    while more:
        labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        still_open = (labelled.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
                      .where("x < y").select("region", F.least(F.lit(PIVOTS), F.ceil(F.col("n") / CELL)).alias("n_pivots")))
        rows = kept(labelled.join(still_open, "region").join(nodes.select("node", "n_shingles", "sketch"), "node"))
        pivots = (rows.where("n_pivots > 1").groupBy("region", F.expr("pmod(xxhash64(node), n_pivots)")).agg(F.min_by("sketch", "node").alias("sketch"))
                  .groupBy("region").agg(F.flatten(F.collect_list("sketch")).alias("pivots")))
        cells = rows.join(pivots, "region", "left").mapInArrow(
            _cells, "region long, node long, component long, n_shingles long, sketch array<long>, earliest array<long>, cell int, home boolean")
        likely = kept(cells.repartition("region", "cell").mapInArrow(_likely_pairs(most), "a long, b long, more boolean"))
        more = not likely.where("more").isEmpty()
        if likely.isEmpty():
            break
        links = _measured(likely, nodes, texts).where(_is_link()).select("a", "b")
        if not links.isEmpty():
            groups = components(groups.select("node", "component").union(links))
        most *= MORE
    return groups


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to. A text without
    words (or null) has no shingles and is alone. A row without id keeps
    its ``n_shingles`` and gets the component of its text, if another row has
    that text, or null. Rows of one id are judged by their own texts. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("row_id"), F.col(text_column).alias("text"))
    described = kept(texts.mapInArrow(_describe, _NODES))
    rows = described.where("part is null")
    nodes = kept(rows.where("n_shingles > 0 and row_id is not null").groupBy("node")
                 .agg(F.first("n_shingles").alias("n_shingles"), F.min("row_id").alias("first_id"), F.first("sketch").alias("sketch")))
    levels = docs.sparkSession.sparkContext.broadcast(_rarity(described))
    entries = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    n_parts = max(8, math.ceil(entries * (1 - PERCENT / 100) / ENTRIES_IN_TASK) * 2)
    pairs = kept(texts.join(nodes.select("node", F.col("first_id").alias("row_id")), "row_id").select("node", "text")
                 .mapInArrow(_region_entries(levels, n_parts), _ENTRIES)
                 .repartition(n_parts, "part").mapInArrow(_join_regions, _PAIRS))
    found = _join_again(pairs, _measured(pairs, nodes, texts), nodes, texts).join(nodes.select("node", "first_id"), "node")
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = nodes.select("node", "first_id").join(found.join(smallest, "component").select("node", "component_id"), "node", "left")
    return (rows.join(groups, ["node"], "left")
            .select(F.col("row_id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("row_id"))
                    .otherwise(F.coalesce("component_id", "first_id")).alias("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, folder))
