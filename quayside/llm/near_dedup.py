"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document is its set of word shingles.  Its signature holds 54 minima, each
cut to 16 bits, in nine chunks of six.  Two signatures that differ in at most
17 places have, by the pigeonhole principle, a chunk with at most one
difference; every chunk is therefore indexed six times, each time with one
place left out, and all pairs within that distance meet under some key.  At a
similarity of 0.8 a pair fails to meet with a chance below one in ten
thousand.

Documents with equal sets are represented by one of them throughout.
Documents that meet form candidate groups.  Inside a group full shingle sets
are compared, but never all pairs: each document reached is compared with
those not reached yet that share one of its rarest shingles.  So a group of
copies costs a few passes, and pages that only share a template cost no more
than reading them.  Groups with
more shingles than a task should hold are cut into blocks, every pair of
blocks is searched by itself, and the links found are joined again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import mix, shingles, text_slices, tidy
from quayside.operators.graph import connected_components
from quayside.sources.workspace import run_folder

_CHUNKS, _PLACES = 9, 6
#: Shingles of a candidate group that one task holds.
GROUP_SHINGLES = 4_000_000
_random = np.random.default_rng(20210101)
_FACTOR = _random.integers(0, 1 << 63, _CHUNKS * _PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _random.integers(0, 1 << 63, _CHUNKS * _PLACES, np.uint64)
_KEY_FACTOR = _random.integers(0, 1 << 63, (_CHUNKS, _PLACES, _PLACES), np.uint64) * np.uint64(2) + np.uint64(1)
_KEY_FACTOR[:, np.arange(_PLACES), np.arange(_PLACES)] = 0  # the place left out
_KEY_START = _random.integers(0, 1 << 63, (_CHUNKS, _PLACES), np.uint64)


def _minima(members: np.ndarray) -> np.ndarray:
    if len(members) <= 4096:
        return ((members[None, :] ^ _SHIFT[:, None]) * _FACTOR[:, None]).min(1)
    return np.array([((members ^ s) * f).min() for s, f in zip(_SHIFT, _FACTOR, strict=True)])


def _index_keys(minima: np.ndarray) -> np.ndarray:
    """Keys of many signatures: one for each chunk and place left out."""
    places = (mix(minima) & np.uint64(0xFFFF)).reshape(-1, _CHUNKS, 1, _PLACES) + np.uint64(1)
    return mix((places * _KEY_FACTOR).sum(-1, dtype=np.uint64) + _KEY_START).reshape(len(minima), -1)


def _digest(members: np.ndarray) -> bytes:
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest()


def _signatures(size: int) -> Callable:
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text"), 1 << 20):
                sets = list(shingles(data, offsets, size))
                full = [k for k, s in enumerate(sets) if len(s)]
                keys = [None] * len(sets)
                if full:
                    for k, row in zip(full, _index_keys(np.array([_minima(sets[k]) for k in full])), strict=True):
                        keys[k] = row.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row")[at:to],
                        batch.column("doc_id")[at:to],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["row", "doc_id", "n_shingles", "node", "keys"],
                )

    return tidy(signatures)


def _shingle_sets(size: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text"), 1 << 20):
                rows = batch.slice(at, to - at).select(["node", "component", "blocks"])
                members = pa.array([s.tobytes() for s in shingles(data, offsets, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, members], [*rows.schema.names, "members"])

    return tidy(sets)


def _rarest_first(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, int]:
    """All members as numbers by how few sets have them, in that order within each set, and how many there are."""
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    ranks = rank[number]
    first = np.repeat(np.arange(len(sets)) * len(count), sizes)
    ranks += first
    ranks.sort()
    ranks -= first
    return ranks, len(count)


def linked_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the number of the set that its group was reached from.

    Sets are linked when ``100 * intersection >= percent * union``.  Such sets share
    one of their rarest members: a set that must have ``n`` of its members in common
    with another can leave out ``n - 1`` of them, the most frequent ones, and still
    meets it.  So sets that only share a template are never compared.
    """
    sizes = np.array([len(s) for s in sets])
    ranks, span = _rarest_first(sets, sizes)
    begins = np.cumsum(sizes) - sizes
    parts = np.split(ranks, begins[1:])
    telling = sizes - (percent * sizes + 99) // 100 + 1
    chosen = np.arange(len(ranks)) - np.repeat(begins, sizes) < np.repeat(telling, sizes)
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[chosen]
    # For each member, the sets that it tells of; those reached are dropped on the way.
    holders = owners[np.argsort(ranks[chosen], kind="stable")]
    waiting = np.bincount(ranks[chosen], minlength=span)
    place = np.cumsum(waiting) - waiting
    waiting[waiting == 1] = 0
    root, marked = np.full(len(sets), -1), np.zeros(span, bool)

    def candidates(pivot: int) -> np.ndarray:
        members, met = parts[pivot][: telling[pivot]], [np.zeros(0, np.int32)]
        for m in members[waiting[members] > 0].tolist():
            held = holders[place[m] : place[m] + waiting[m]]
            held = held[root[held] < 0]
            waiting[m] = len(held)
            holders[place[m] : place[m] + len(held)] = held
            met.append(held)
        return np.unique(np.concatenate(met))

    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        reached = [seed]
        while reached:
            pivot = reached.pop()
            near = candidates(pivot)
            smaller, larger = np.minimum(sizes[near], sizes[pivot]), np.maximum(sizes[near], sizes[pivot])
            near = near[100 * smaller >= percent * larger]
            if len(near):
                marked[parts[pivot]] = True
                members = np.concatenate([parts[k] for k in near])
                common = np.add.reduceat(marked[members], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                marked[parts[pivot]] = False
                linked = near[100 * common >= percent * (sizes[pivot] + sizes[near] - common)]
                root[linked] = seed
                reached += linked.tolist()
    return root.tolist()


def _links(percent: int) -> Callable:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Searches each run of rows with one ``task`` value."""
        task, nodes, sets, whole = None, [], [], True

        def search() -> Iterator[pa.RecordBatch]:
            if len(nodes) > 1:
                root = linked_sets(sets, percent)
                found = [(nodes[k], nodes[r]) for k, r in enumerate(root)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([a for a, _ in found], pa.binary()), pa.array([b for _, b in found], pa.binary()),
                        pa.array([whole] * len(found)),
                    ],
                    ["src", "dst", "whole"],
                )

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("task", "node", "members", "blocks"))
            for t, node, members, blocks in zip(*columns, strict=True):
                if t != task:
                    yield from search()
                    task, nodes, sets = t, [], []
                if not nodes or nodes[-1] != node:  # sorted, so a repeated document follows itself
                    nodes.append(node)
                    sets.append(np.frombuffer(members, np.uint64))
                    whole = blocks == 1
        yield from search()

    return tidy(links)


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _with_least(df: DataFrame, key: str, value: str, least: str) -> DataFrame:
    """``df`` with the smallest ``value`` of each ``key``, aggregated first so that no key needs one task for its rows."""
    return df.join(df.groupBy(key).agg(F.min(value).alias(least)), key)


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, document``: every row of ``docs`` under a number of its own, as ids may be NULL or repeated."""
    document = F.struct(*[docs[c] for c in docs.columns])
    return _stored(docs.select(F.monotonically_increasing_id().alias("row"), document.alias("document")), "documents")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs(doc_id, text)`` linked by shingle similarity.

    ``doc_id, n_shingles, component_id`` (smallest id reachable), ``kept``
    (whether the row is the one of its group that stays).  Texts without words
    are linked with nothing.  Rows without an id take part but name no group:
    ``component_id`` is NULL only if no member has an id.  One row with the
    smallest id stays, whatever other rows share that id.
    """
    return _grouped(_numbered(docs.select("doc_id", "text")), shingle_words, percent).drop("row")


def _grouped(numbered: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_copies`` of numbered documents, with their row numbers."""
    docs = numbered.select("row", F.col("document.doc_id").cast("long").alias("doc_id"), "document.text")
    marked = _stored(
        docs.mapInArrow(
            _signatures(shingle_words), "row long, doc_id long, n_shingles long, node binary, keys array<long>"
        ),
        "signatures",
    )
    # The smallest id first, rows without an id last.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = _stored(
        marked.where("node is not null")
        .groupBy("node")
        .agg(F.min(place).alias("first_row"), F.max("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")),
        "shingle-sets",
    )
    met = _with_least(nodes.select("node", F.explode("keys").alias("key")), "key", "node", "first")
    # A document meets others under several keys.  Its first partners are tied to
    # the least of them instead of to it, which leaves few different links.
    partners = met.where("first < node").groupBy("node").agg(F.array_sort(F.collect_set("first")).alias("firsts"))
    tied = F.explode(F.concat(F.array("node"), F.slice("firsts", 2, _CHUNKS * _PLACES)))
    candidates = _stored(
        partners.select(tied.alias("src"), F.col("firsts")[0].alias("dst")).distinct(), "candidates"
    )
    groups = connected_components(candidates).join(nodes.select("node", "first_row", "n_shingles"), "node")
    groups = _stored(groups, "candidate-groups")
    blocks = groups.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks")
    )
    wanted = groups.join(blocks, "component").select("node", "component", "blocks", "first_row.row")
    wanted = _stored(wanted, "wanted-documents")
    # Row numbers alone are small enough to be broadcast for longer, which leaves most texts unmoved.
    texts = docs.join(_stored(wanted.select("row"), "wanted-rows"), "row", "left_semi")
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    sets = (
        texts.join(wanted, "row")
        .select("node", "component", "blocks", "text")
        .mapInArrow(_shingle_sets(shingle_words), "node binary, component binary, blocks int, members binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
    )
    found = _stored(
        sets.select("task", "node", "members", "blocks")
        .repartition("task")
        .sortWithinPartitions("task", "node")
        .mapInArrow(_links(percent), "src binary, dst binary, whole boolean"),
        "links",
    )
    labels = found.where("whole").select(F.col("src").alias("node"), F.col("dst").alias("component"))
    if not found.where("not whole").isEmpty():
        labels = labels.unionByName(connected_components(found.where("not whole").select("src", "dst")))
    members = labels.join(nodes.select("node", "first_row"), "node")
    smallest = _with_least(members, "component", "first_row", "group_row").select("node", "group_row")
    named = nodes.select("node", "first_row").join(smallest, "node", "left")
    named = named.select("node", F.coalesce("group_row", "first_row").alias("stays"))
    alone = F.col("node").isNull()
    return (
        marked.drop("keys")
        .join(named, "node", "left")
        .select(
            "row",
            "doc_id",
            "n_shingles",
            F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("component_id"),
            (alone | (F.col("row") == F.col("stays.row"))).alias("kept"),
        )
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with its own columns."""
    numbered = _numbered(docs)
    dropped = _stored(_grouped(numbered, shingle_words, percent).where("not kept").select("row"), "near-copies")
    return numbered.join(dropped, "row", "left_anti").select("document.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by three-word shingles at a similarity of 0.85."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, percent=85)
