"""Jaccard self-join of documents on their word shingles by T-occurrence search.

Two documents link when the sets of their distinct word n-grams overlap by at
least ``percent`` % of the union.  The join loses no link:

1. Equal sets are one node, so exact copies cost nothing further.
2. Sets that link differ in at most ``(100 - percent) / percent`` of the smaller
   one.  Each set is cut by hash range into more segments than that, so linked
   sets agree in at least one whole segment; agreement gathers nodes into clusters.
3. Inside each cluster, in blocks of bounded size, inverted lists are searched
   for the nodes that share enough n-grams (DivideSkip): short lists are merged
   and counted, the long lists are only probed by binary search for nodes that
   can still reach the required overlap.
4. Connected components of the links give the document groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votelens.functions.expressions import hash_unit
from votelens.llm.components import Forest, connected_components, in_blocks, key_runs
from votelens.llm.text_arrays import Words, mix, row_chunks, utf8_column, word_chunks
from votelens.sources.stages import checkpoint_root

BLOCK_ROWS = 2048
SAMPLE_ROWS = 2000  # documents that common shingles are looked for in
_ONE = np.uint64(1)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row; a shorter text is one shingle."""
    hashes = words.hashes()
    count = max(0, len(hashes) - width + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(width):
        runs = mix(runs * np.uint64(31) + hashes[k: k + count] + _ONE)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= width:
            yield np.unique(runs[first: last - width + 1])
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for h in hashes[first:last]:
                whole = mix(whole * np.uint64(31) + h)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def set_node(shingles: np.ndarray) -> int:
    """A signed 64-bit name that equal sets share."""
    total = mix(np.array([shingles.sum(dtype=np.uint64)])) + np.bitwise_xor.reduce(shingles)
    return int(mix(total + np.uint64(len(shingles))).astype(np.int64)[0])


def size_bands(percent: int, longest: int) -> list[int]:
    """Lower bounds of the size bands; sets of one band are cut into equally many segments."""
    bounds = [max(1, -(-percent // (100 - percent)))]
    while bounds[-1] <= longest:
        bounds.append(max(bounds[-1] + bounds[0], bounds[-1] * 7 // 5))
    return bounds


def _cut_set(shingles: np.ndarray, pieces: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each of a set's segments, and which of them are empty."""
    piece = (((shingles >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(pieces, np.uint64)
    np.add.at(sums, piece, mix(shingles))
    keys = mix(sums + mix(np.arange(pieces, dtype=np.uint64) + np.uint64((pieces << 24) + (kind << 60))))
    return keys, np.bincount(piece, minlength=pieces) == 0


def segment_keys(shingles: np.ndarray, percent: int, bands: list[int], common: np.ndarray) -> np.ndarray:
    """Hashes of the set's segments, of which it shares at least one with every set it links with.

    A linked pair differs in at most ``size * (100 - percent) / percent`` n-grams,
    ``size`` being that of the smaller set, and each spoils one segment.  There are more
    segments than that.  N-grams known to be ``common`` form one more segment, so that a
    passage shared by many texts does not bring them together.  That segment and empty
    ones are left out, which is safe while fewer are left out than must agree.  Sets with
    too few others are cut a second time with common n-grams treated like the rest; a
    linked pair then meets either way.  A set that may link with a smaller one of the band
    below is also cut as that band is.
    """
    n = len(shingles)
    band = int(np.searchsorted(bands, n, side="right")) - 1
    if band < 0:
        return np.zeros(0, np.uint64)  # too small to link with anything but an equal set
    at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
    rare = shingles[common[at] != shingles] if len(common) else shingles
    out = []
    for b in (band, band - 1):
        if b < 0 or (b < band and n * percent > 100 * (bands[band] - 1)):
            continue
        most = (bands[b + 1] - 1) * (100 - percent) // percent
        pieces = most + most // 7 + 2
        must_agree = pieces - min(n, bands[b + 1] - 1) * (100 - percent) // percent
        keys, empty = _cut_set(rare, pieces, 1)
        out.append(keys[~empty])
        if empty.sum() >= must_agree:
            keys, empty = _cut_set(shingles, pieces, 2)
            out.append(keys if empty.sum() >= must_agree else keys[~empty])
    return np.concatenate(out)


def common_shingles(texts: DataFrame, rows: int, width: int) -> np.ndarray:
    """Shingles that several documents of a bounded sample share, sorted.

    They only steer which documents are compared; any list gives the same links.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_chunks(batch.column("text")):
                for shingles in shingle_sets(words, width):
                    yield pa.RecordBatch.from_arrays([pa.array(shingles.astype(np.int64))], ["shingle"])

    sample = texts.filter(hash_unit("common", "doc_id") < min(1.0, SAMPLE_ROWS / max(1, rows))).select("text").distinct()
    found = (sample.mapInArrow(run, "shingle long").groupBy("shingle").count().filter(F.col("count") >= 3)
             .select("shingle").toArrow().column("shingle"))
    return np.sort(found.to_numpy().astype(np.uint64))


def _describe(width: int):
    """Per document its node and set size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in word_chunks(batch.column("text")):
                sets = [(set_node(s) if len(s) else None, len(s)) for s in shingle_sets(words, width)]
                nodes, sizes = zip(*sets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())],
                    ["doc_id", "node", "n_shingles"])
    return run


def stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys with their smallest nodes, and the other nodes of each key tied to that one."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    lowest = nodes[first][np.cumsum(first) - 1]
    ties = np.unique(np.column_stack([nodes, lowest])[nodes != lowest], axis=0)
    return keys[first], nodes[first], ties[:, 0], ties[:, 1]


PACKED = ["shard", "keys", "places", "nodes", "a", "b"]


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed gaps; the bytes of equal weight lie together, since the upper ones are mostly 0."""
    gaps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(gaps.T.tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, "zstd"), np.uint8).reshape(8, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _cut(width: int, percent: int, shards: int, common):
    """Segment keys and their nodes, packed by shard.  Nodes that agree within a chunk are tied at
    once and sent as one, so a segment that very many documents share stays small."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(percent, 1000)
        for batch in batches:
            for _, _, words in word_chunks(batch.column("text"), 1 << 23):
                found = {}
                for shingles in shingle_sets(words, width):
                    if len(shingles) >= bands[-1]:
                        bands = size_bands(percent, len(shingles))
                    if len(shingles) >= bands[0] and (node := set_node(shingles)) not in found:
                        found[node] = segment_keys(shingles, percent, bands, common.value)
                if not found:
                    continue
                nodes = np.repeat(np.array(list(found), np.int64), [len(k) for k in found.values()])
                keys, nodes, a, b = stars(np.concatenate(list(found.values())), nodes)
                shard = keys % np.uint64(shards)
                out = []
                for s in np.unique(shard).tolist():
                    names, places = np.unique(nodes[shard == s], return_inverse=True)
                    narrow = np.uint16 if len(names) <= 1 << 16 else np.uint32
                    out.append((s, _planes(keys[shard == s]), places.astype(narrow).tobytes(), names.tobytes(), b"", b""))
                out[0] = (*out[0][:4], a.tobytes(), b.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], PACKED)
    return run


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between the nodes that share a segment."""
    for shard in key_runs(batches, ["shard"]):
        keys, nodes = [], []
        for k, places, names, a, b in zip(*(shard.column(c).to_pylist() for c in PACKED[1:])):
            names = np.frombuffer(names, np.int64)
            nodes.append(names[np.frombuffer(places, np.uint16 if len(names) <= 1 << 16 else np.uint32)])
            keys.append(_from_planes(k, len(nodes[-1])))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (a, b)], ["a", "b"])
        _, _, a, b = stars(np.concatenate(keys), np.concatenate(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, a fraction of the size of their shingle sets."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for first, last in row_chunks(utf8_column(batch.column("text"))[1]):
            raw = texts.slice(first, last - first).to_pylist()
            packed = [pa.compress(text, "zstd", asbytes=True) for text in raw]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(packed, pa.binary()), pa.array(map(len, raw), pa.int64())],
                ["doc_id", "packed", "size"])


def _unpacked_sets(rows: pa.Table, width: int) -> Iterator[np.ndarray]:
    """The shingle set of every packed text, unpacked a bounded number of bytes at a time."""
    sizes, packed = rows.column("size").to_numpy(), rows.column("packed")
    for first, last in row_chunks(np.concatenate([[0], np.cumsum(sizes)]), 1 << 20):
        texts = [pa.decompress(packed[i].as_buffer(), int(sizes[i]), "zstd", asbytes=True) for i in range(first, last)]
        for _, _, words in word_chunks(pa.array(texts, pa.binary()).cast(pa.large_string())):
            yield from shingle_sets(words, width)


BLOCK = ["cluster", "left", "right", "slice", "node"]


def shared_shingles(sets: list[np.ndarray], piece: int = 1 << 20) -> list[np.ndarray]:
    """Of each set the shingles that another one holds too, found in hash ranges of about ``piece`` shingles."""
    ranges = 1 + sum(map(len, sets)) // piece
    edges = np.array([r * ((1 << 64) // ranges) for r in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    kept: list[list[np.ndarray]] = [[] for _ in sets]
    for r in range(ranges):
        tokens = np.concatenate([s[a:b] for s, a, b in zip(sets, cuts[:, r], cuts[:, r + 1])])
        ordered = np.sort(tokens)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            continue
        shared = again[np.minimum(np.searchsorted(again, tokens), len(again) - 1)] == tokens
        ends = np.cumsum(cuts[:, r + 1] - cuts[:, r])
        for parts, part, held in zip(kept, np.split(tokens, ends[:-1]), np.split(shared, ends[:-1])):
            parts.append(part[held])
    return [np.concatenate(parts) if parts else np.zeros(0, np.uint64) for parts in kept]


def t_occurrence_links(sets: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray, percent: int,
                       crossing: bool) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``sets`` (only those between the two sides if ``crossing``).

    ``sets`` hold only n-grams that occur in several of them; ``sizes`` count all their n-grams.
    Sets are searched from the smallest on, each as a query among the larger
    ones.  A partner shares at least ``need`` of the query's n-grams.  The
    ``skip`` longest lists are left aside, the others are merged, and what occurs
    in them at least ``need - skip`` times is looked up in the long ones.
    """
    order = np.argsort(sizes, kind="stable").tolist()
    sizes = sizes[order]
    tokens = np.concatenate([sets[i] for i in order])
    holders = np.repeat(np.arange(len(order), dtype=np.int32), [len(sets[i]) for i in order])
    by_token = np.argsort(tokens, kind="stable")  # each list stays sorted by holder
    tokens, holders = tokens[by_token], holders[by_token]
    del by_token
    side = sides[order]
    forest, links = Forest(len(order)), []
    for q, i in enumerate(order):
        need = -(-percent * int(sizes[q]) // 100)
        if len(sets[i]) < need:
            continue
        begins = np.searchsorted(tokens, sets[i], side="left")
        ends = np.searchsorted(tokens, sets[i], side="right")
        lengths = ends - begins
        by_length = np.argsort(lengths, kind="stable")
        skip = min(need - 1, int(need / (0.01 * np.log2(max(2, lengths.max())) + 1)))
        short, long = by_length[: len(by_length) - skip], by_length[len(by_length) - skip:]
        spans = lengths[short]
        total = int(spans.sum())
        at = np.repeat(begins[short] - (np.cumsum(spans) - spans), spans) + np.arange(total)
        found, counts = np.unique(holders[at], return_counts=True)
        keep = (counts >= need - skip) & (found > q) & (100 * sizes[q] >= percent * sizes[found])
        if crossing:
            keep &= side[found] != side[q]
        found, counts = found[keep], counts[keep]
        root = forest.find(q)
        apart = np.array([forest.find(x) != root for x in found.tolist()], dtype=bool)
        found, counts = found[apart], counts[apart]
        for k, j in enumerate(long.tolist()):
            if not len(found):
                break
            held = holders[begins[j]: ends[j]]
            at = np.minimum(np.searchsorted(held, found), len(held) - 1)
            counts = counts + (held[at] == found)
            able = counts + (len(long) - k - 1) >= need
            found, counts = found[able], counts[able]
        for x, shared in zip(found.tolist(), counts.tolist()):
            if 100 * shared >= percent * (int(sizes[q]) + int(sizes[x]) - shared) and forest.find(x) != forest.find(q):
                forest.join(x, q)
                links.append((i, order[x]))
    return links


def _link(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, ["cluster", "left", "right"]):
            sets, found = [], {}
            for i, (node, shingles) in enumerate(zip(group.column("node").to_pylist(), _unpacked_sets(group, width))):
                # Rows may share an id but not the text.
                if node not in found and len(shingles) and set_node(shingles) == node:
                    found[node] = i
                    sets.append(shingles)
            if len(sets) < 2:
                continue
            nodes, rows = np.array(list(found)), np.array(list(found.values()))
            crossing = group.column("left")[0].as_py() != group.column("right")[0].as_py()
            sizes = np.array([len(s) for s in sets])
            sets = shared_shingles(sets)
            links = t_occurrence_links(sets, sizes, group.column("slice").to_numpy()[rows], percent, crossing)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])
    return run


def jaccard_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  A null, empty or blank text has no shingles and links with
    nothing.  A repeated row is returned as often as it occurs; rows with one
    id but different texts stay apart unless their texts link.  Rows with a null id
    take part and get the smallest id of their group.  Other columns are ignored.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = texts.mapInArrow(_describe(width), "doc_id long, node long, n_shingles long").checkpoint()

    common = spark.sparkContext.broadcast(common_shingles(texts, described.count(), width))
    packed = texts.select("text").mapInArrow(
        _cut(width, percent, shards, common), "shard long, keys binary, places binary, nodes binary, a binary, b binary")
    clusters = connected_components(packed.repartition(shards, "shard").sortWithinPartitions("shard")
                                    .mapInArrow(_agree, "a long, b long"))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())

    one_each = described.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = one_each.join(clusters, "node").select("doc_id", "node", F.col("root").alias("cluster"))
    blocks = in_blocks(wanted, ["cluster"], "node", BLOCK_ROWS).withColumnRenamed("doc_id", "_id")
    packed_texts = texts.filter("text is not null").mapInArrow(_pack, "doc_id long, packed binary, size long")
    links = (packed_texts.join(blocks, F.col("doc_id").eqNullSafe(F.col("_id"))).select("packed", "size", *BLOCK)
             .repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right")
             .mapInArrow(_link(width, percent), "a long, b long"))
    groups = connected_components(links)

    placed = one_each.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(lowest, "root").select("node", "component_id")
    return (described.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
