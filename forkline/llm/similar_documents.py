"""Exact groups of documents whose word shingles overlap, as a metric-space join on Jaccard distance.

Jaccard distance is a metric, so pivots can divide the documents into regions that are joined on their own.

1. The first pivots are single shingles. A document is at distance 1 from all of them but those it holds, and its
   nearest one is the rarest. A neighbour within the distance may have lost some of these shingles, so a document
   is copied to the regions of as many of its rarest shingles as a neighbour can lack. Shingles that no other
   document has come first and cost nothing, which leaves most documents without a region. A neighbour that is no
   smaller can lack fewer, so regions in which no document could be the smaller one of a pair are left out. This
   spares pages that share a template but too little besides.
2. Each region gets one of its documents as centre, and everything in it is compared with the centre. Documents
   already connected need no further comparison. Regions with many documents outside their largest connected part
   get further centres from among these, as long as that connects a good share of them.
3. Regions that are still divided are joined again, those around the same connected part together. Every document
   outside that part is compared with the others, as far as the triangle inequality over the distances of both from
   a common pivot allows a link. Both sides are dealt into blocks, so no task grows with its region.

Documents with equal shingles are one class throughout. Only documents that step 2 leaves unconnected are compared
pair by pair, which takes time with the square of their number in a region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import unused, written
from forkline.operators.graph import components
from forkline.sources.tables import read_table

SHINGLE_WORDS = 5
#: Least share of common shingles between linked documents, in hundredths.
SIMILARITY = 75
#: Documents of each of the two sides that one task of step 3 compares, on average.
BLOCK = 1000
#: Largest share of unconnected documents that a further centre may leave for another one to be tried.
LEFT = 0.8
#: Texts packed together before the first shuffle.
TEXTS = 2000
#: Bytes of a shingle's hash that are shuffled; the bucket it is in adds further bits.
HASH_BYTES = 5


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles, with A-Z in lower case.

    Words end at ASCII white space. A text with fewer words has one shingle, one without words none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    ids = np.frombuffer(b"".join([xxhash.xxh3_64_digest(w) for w in words]), np.uint64)
    width = min(len(ids), SHINGLE_WORDS)
    mixed = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ ids[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _class(own: np.ndarray) -> int:
    """Signed 64-bit name of a set of shingles."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)


def _pack(values: np.ndarray, size: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _unpack(packed: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(packed) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(packed, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.empty(0, np.int64)
    return starts, np.diff(np.r_[starts, len(sorted_values)])


def _by_shingle(docs: DataFrame, bits: int) -> DataFrame:
    """Shingles of all texts in packed rows, one for each block of texts and ``bucket`` of hashes."""
    shift = np.uint64(64 - bits)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                sets = {_class(s): s for s in map(shingles, batch["text"].iloc[at : at + TEXTS]) if len(s)}
                if not sets:
                    continue
                names, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.uint64)
                hashes, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(names)), sizes.astype(np.int64))
                order = np.argsort(hashes >> shift, kind="stable")
                hashes, owner = hashes[order], owner[order]
                rows = []
                for start, n in zip(*_runs(hashes >> shift), strict=True):
                    heads, counts = _runs(owner[start : start + n])
                    own = owner[start : start + n][heads]
                    low = (hashes[start : start + n] << np.uint64(bits)) >> np.uint64(64 - 8 * HASH_BYTES)
                    rows.append((int(hashes[start] >> shift), names[own].tobytes(), _pack(sizes[own], 4), _pack(counts, 4), _pack(low, HASH_BYTES)))
                yield pd.DataFrame(rows, columns=["bucket", "names", "sizes", "counts", "hashes"])

    return docs.select("text").mapInPandas(pack, "bucket int, names binary, sizes binary, counts binary, hashes binary")


def _shared(packed: DataFrame, parts: int) -> DataFrame:
    """Shingles held by at least two classes, packed by ``part`` of the classes, with the number of classes."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        bucket = int(rows["bucket"].iloc[0])
        counts = _unpack(b"".join(rows["counts"]), 4).astype(np.int64)
        names = np.repeat(np.frombuffer(b"".join(rows["names"]), np.int64), counts)
        sizes = np.repeat(_unpack(b"".join(rows["sizes"]), 4).astype(np.uint32), counts)
        hashes = _unpack(b"".join(rows["hashes"]), HASH_BYTES)
        order = np.argsort(hashes, kind="stable")
        starts, n = _runs(hashes[order])
        order = order[np.repeat(n > 1, n)]
        order = order[np.lexsort((names[order], hashes[order]))]
        same = np.r_[False, (hashes[order][1:] == hashes[order][:-1]) & (names[order][1:] == names[order][:-1])][: len(order)]
        order = order[~same]
        starts, n = _runs(hashes[order])
        held = np.repeat(n, n)
        order, held = order[held > 1], held[held > 1]
        part = names[order] % parts
        by_part = np.lexsort((names[order], part))
        order, held, part = order[by_part], held[by_part], part[by_part]
        out = []
        for start, n in zip(*_runs(part), strict=True):
            own = order[start : start + n]
            heads, counts = _runs(names[own])
            out.append((int(part[start]), bucket, names[own][heads].tobytes(), _pack(sizes[own][heads], 4), _pack(counts, 4),
                        _pack(hashes[own], HASH_BYTES), _pack(held[start : start + n], 4)))
        return pd.DataFrame(out, columns=["part", "bucket", "names", "sizes", "counts", "hashes", "held"])

    schema = "part int, bucket int, names binary, sizes binary, counts binary, hashes binary, held binary"
    return packed.groupBy("bucket").applyInPandas(count, schema)


def _candidates(shared: DataFrame, similarity: int) -> DataFrame:
    """Classes that may have a neighbour: ``name``, ``size``, ``shared`` (rarest first), ``regions`` and ``smaller``.

    ``regions`` is the number of shared shingles among those that a neighbour can lack, and one more; ``smaller`` is
    the same for neighbours that are no smaller than the class.
    """

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [_unpack(c, 4).astype(np.int64) for c in rows["counts"]]
        buckets = np.repeat(rows["bucket"].to_numpy(np.uint64), [c.sum() for c in counts])
        counts = np.concatenate(counts)
        names = np.repeat(np.frombuffer(b"".join(rows["names"]), np.int64), counts)
        sizes = np.repeat(_unpack(b"".join(rows["sizes"]), 4).astype(np.int64), counts)
        hashes = _unpack(b"".join(rows["hashes"]), HASH_BYTES) | (buckets << np.uint64(8 * HASH_BYTES))
        order = np.lexsort((hashes, _unpack(b"".join(rows["held"]), 4), names))
        starts, n = _runs(names[order])
        size = sizes[order][starts]
        regions = n - (size * similarity + 99) // 100 + 1
        smaller = n + (-2 * similarity * size) // (100 + similarity) + 1
        out = [(int(names[order[s]]), int(z), hashes[order[s : s + k]].astype(np.int64), int(r), int(m))
               for s, k, z, r, m in zip(starts, n, size, regions, smaller, strict=True) if r > 0]
        return pd.DataFrame(out, columns=["name", "size", "shared", "regions", "smaller"])

    return shared.groupBy("part").applyInPandas(rank, "name long, size long, shared array<long>, regions int, smaller int")


def _regions(classes: DataFrame) -> DataFrame:
    """``region``, ``name`` and ``smaller`` for all regions that can hold a link; regions with the same classes are one.

    ``smaller`` is the size of a class that can be the smaller one of a linked pair there, else null.
    """
    each = classes.select("name", "size", "smaller", F.posexplode(F.slice("shared", F.lit(1), F.col("regions"))).alias("at", "shingle"))
    each = each.select("name", "shingle", F.when(F.col("at") < F.col("smaller"), F.col("size").cast("int")).alias("smaller"))
    found = each.groupBy("shingle").agg(F.count("*").alias("n"), F.sum(F.xxhash64("name").cast("decimal(20,0)")).alias("sum"), F.count("smaller").alias("can"))
    found = found.where("n > 1 and can > 0").select("shingle", F.xxhash64("n", "sum").alias("region"))
    return each.join(found, "shingle").groupBy("region", "name").agg(F.min("smaller").alias("smaller"))


def _compare_with_centres(members: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Links of classes with the centre of one of their regions, as ``a`` and ``b``."""
    sizes = classes.select("name", "size", F.size("shared").alias("held"))
    pairs = members.where("name <> centre").select("name", "centre").distinct().join(sizes, "name")
    pairs = pairs.join(sizes.toDF("centre", "centre_size", "centre_held"), "centre")
    most = F.least("held", "centre_held")
    # Sizes alone rule out many pairs before any sets are shuffled. Written, so that Spark knows how few are left.
    pairs = written(pairs.where(100 * most >= similarity * (F.col("size") + F.col("centre_size") - most)).select("name", "centre"), "similar-pairs")
    one, two = (classes.select(F.col("name").alias(c), F.struct("size", "shared").alias(f"{c}_set")) for c in ("name", "centre"))
    two = two.join(pairs.select("centre").distinct(), "centre", "left_semi")
    compared = pairs.join(one, "name").join(two, "centre").withColumn("both", F.size(F.array_intersect("name_set.shared", "centre_set.shared")))
    union = F.col("name_set.size") + F.col("centre_set.size") - F.col("both")
    return compared.where(100 * F.col("both") >= similarity * union).select(F.col("name").alias("a"), F.col("centre").alias("b"))


def _compare_blocks(rows: DataFrame, similarity: int) -> DataFrame:
    """Links between the classes of each block that ask and all others in it that they are not yet connected with."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["asks", "name"], ascending=[False, True], ignore_index=True)
        names, parts, sizes = (block[c].to_numpy().copy() for c in ("name", "component", "size"))
        held = block["shared"].map(len).to_numpy()
        flat, owner = np.concatenate(block["shared"].to_list()), np.repeat(np.arange(len(block)), held)
        first, asking, links = block["block"].iloc[0]["other"] == 0, int(block["asks"].sum()), []

        def likeness(k: int, others: np.ndarray) -> np.ndarray:
            own = others[owner]
            both = np.bincount(owner[own][np.isin(flat[own], block["shared"][k])], minlength=len(block))
            return both / (sizes + sizes[k] - both)

        far = 1 - likeness(len(block) - 1, np.ones(len(block), bool))
        for k in range(asking):
            most = np.minimum(held, held[k])
            near = (np.abs(far - far[k]) <= 1 - similarity / 100 + 1e-9) & (parts != parts[k])
            near &= 100 * most >= similarity * (sizes + sizes[k] - most)
            near[: k + 1 if first else asking] = False
            linked = near & (likeness(k, near) >= similarity / 100 - 1e-12) if near.any() else near
            for part in np.unique(parts[linked]):
                links.append((names[k], names[linked & (parts == part)][0]))
                parts[parts == part] = parts[k]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.groupBy("largest", "block").applyInPandas(compare, "a long, b long")


def _blocks(left: DataFrame) -> DataFrame:
    """Deal the classes of divided regions so that each outsider meets all others of its region in some ``block``.

    A block has the outsiders of one ``tile``, which ask, and an ``other`` side: a part of the insiders or the
    outsiders of a later tile. The outsiders of one tile meet each other in the block whose ``other`` is 0.
    """
    out = F.col("outsider")
    counts = left.groupBy("largest").agg(*(F.ceil(F.count_if(c) / BLOCK).cast("int").alias(n) for c, n in ((~out, "parts"), (out, "tiles"))))
    dealt = left.join(counts, "largest").withColumn("own", F.pmod(F.xxhash64("name"), F.when(out, F.col("tiles")).otherwise(F.col("parts"))).cast("int"))

    def block(tile, other, asks):
        return F.struct(F.struct(tile.alias("tile"), other.alias("other")).alias("block"), asks.alias("asks"))

    own, parts, tiles = F.col("own"), F.col("parts"), F.sequence(F.lit(0), F.col("tiles") - 1)
    inside = F.transform(tiles, lambda t: block(t, own, F.lit(False)))
    asking = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: block(own, p, F.lit(True)))
    across = F.transform(F.filter(tiles, lambda t: t != own), lambda t: block(F.least(t, own), parts + F.greatest(t, own), own < t))
    dealt = dealt.withColumn("to", F.explode(F.when(out, F.concat(asking, across)).otherwise(inside)))
    return dealt.select("largest", "name", "component", "to.block", "to.asks")


def _divided(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of regions with several connected parts, with the ``largest`` part and whether they are outside it."""
    members = members.join(links.withColumnRenamed("node", "name"), "name", "left")
    members = members.select("region", "name", F.coalesce("component", "name").alias("component"))
    parts = members.groupBy("region", "component").agg(F.count("*").alias("n")).groupBy("region")
    parts = parts.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    left = members.join(parts.where("parts > 1").drop("parts"), "region")
    return written(left.withColumn("outsider", F.col("component") != F.col("largest")), "similar-regions")


def _links(classes: DataFrame, similarity: int) -> DataFrame:
    """Links between classes that connect all classes which exact comparison would connect."""
    regions = written(_regions(classes), "similar-regions")
    # Where all share a template, whatever is linked at all is linked with the smallest.
    order = F.when(F.col("smaller").isNotNull(), F.struct("smaller", F.xxhash64("name")))
    members = regions.join(regions.groupBy("region").agg(F.min_by("name", order).alias("centre")), "region")
    links = components(_compare_with_centres(members, classes, similarity))
    # The centre has been compared with everything in its region.
    members = members.where("name <> centre").select("region", "name")
    left, before = _divided(members, links), None
    while True:
        outside = left.where("outsider").groupBy("region").agg(F.count("*").alias("n"), F.min_by("name", F.xxhash64("name", "region")).alias("centre"))
        outside = outside.where(F.col("n") > BLOCK)
        now = outside.agg(F.sum("n")).first()[0]
        if not now or (before and now > LEFT * before):
            break
        before = now
        found = _compare_with_centres(left.where("outsider").join(outside, "region"), classes, similarity)
        links = components(links.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found))
        left = _divided(left.select("region", "name"), links)
    blocks = written(_blocks(left.select("largest", "name", "component", "outsider").distinct()), "similar-blocks")
    edges = links.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return edges.unionByName(_compare_blocks(blocks.join(classes.select("name", "size", "shared"), "name"), similarity))


def _grouped(docs: DataFrame, similarity: int) -> DataFrame:
    """``doc_id``, ``hash`` of the text, ``n_shingles`` and ``component`` of every row."""

    @F.pandas_udf("struct<n: long, name: long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(len(s), _class(s)) for s in map(shingles, texts)], columns=["n", "name"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = _by_shingle(docs, max(1, (parts - 1).bit_length()))
    classes = written(_candidates(_shared(packed, parts), similarity), "similar-classes")
    joined = components(_links(classes, similarity)).withColumnRenamed("node", "name")
    named = docs.select("doc_id", F.xxhash64("text").alias("hash"), describe("text").alias("s"))
    named = written(named.select("doc_id", "hash", F.col("s.n").alias("n_shingles"), F.col("s.name").alias("name")), "similar-documents")
    return named.join(joined, "name", "left").withColumn("component", F.coalesce("component", "name"))


def similar_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their common shingles are at least ``similarity`` hundredths of all they have, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without words (null, empty, white space)
    are linked with nothing. Repeated rows and other columns do no harm; rows with a null ``doc_id`` take part, and
    a component of only such rows has a null id.
    """
    named = _grouped(docs, similarity)
    firsts = named.groupBy("component").agg(F.min("doc_id").alias("first"))
    named = named.join(firsts, "component")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row of each group, that with the smallest ``doc_id``, with its columns unchanged.

    Rows are told apart by ``doc_id`` and text, so an id may stand for several texts. A row with a null ``doc_id``
    stays only if its group has no other id. Texts without words all stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "hash")
    rows = _grouped(docs, similarity).where("n_shingles > 0").groupBy("component", "doc_id", "hash").agg(F.count("*").alias("n"))
    rows = rows.join(rows.groupBy("component").agg(F.min(key).alias("first")), "component").withColumn("gone", ~key.eqNullSafe(F.col("first")))
    own_id, own_hash = unused(docs, "id"), unused(docs, "hash")
    rows = written(rows.where("gone or n > 1").select(F.col("doc_id").alias(own_id), F.col("hash").alias(own_hash), "gone"), "similar-rows")
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash))
    rows, repeated = rows.select(own_id, own_hash), rows.where("not gone").select(own_id, own_hash)
    kept = docs.join(rows, same, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(read_table(spark, data_dir, "documents"))
