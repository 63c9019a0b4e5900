"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Two texts are linked when their sets of 5-word shingles share at least three quarters
of their union.  Texts with equal sets are one node.  The shingles of each set are put
in one global order, rare ones first; two linked sets then share a shingle among the
first quarter of either, so only those prefixes are joined.  A candidate pair must also
fit by length and by the place of the shared shingle, and a parity signature of the whole
sets bounds what their suffixes can still share.  The join itself applies these filters, so
a crowd of texts that are almost similar is not paired up.  A longer signature, which grows
with the set, then rules out large texts that share a shingle by chance.  What remains is
verified exactly, once a pair.

Only groups matter, not all their pairs.  So each shared shingle first names the text in
which the fewest rarer shingles precede it: an original rather than a copy with changes.
Each text is compared with the one named most often by its shingles; texts that this has
grouped need no comparison with each other.
Shingles whose texts are still in different groups are then joined in full, between
groups.  The links found connect each group; they are not all of its similar pairs, nor
do they tell how many texts one is similar to.

How common a shingle is comes from counts over all texts in a fixed number of hashed
cells.  It decides the order alone, so collisions cost time, never a link.

Defined results: texts of one to four words have their whole word sequence as only
shingle; null, empty and wordless texts have none and are linked with nothing; repeated
rows are linked like other equal texts; null ids get the smallest id of their group;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.components import connect
from treeline.llm.text_arrays import SequenceHasher, byte_numbers, joined_bytes, mix, text_slices
from treeline.plans.sizing import broadcast_if_small, materialize

SHINGLE_WORDS = 5
# Similar from 75 shared in 100.
SHARED, OF = 75, 100
SLICE_BYTES = 1 << 21
CELLS = 1 << 18
# A shingle counted this much above the average cell is spread over SALTS tasks.
HOT_ROWS = 20_000
SALTS = 64
SIGNATURE_BITS = 256
SIGNATURE = [f"parity_{i}" for i in range(SIGNATURE_BITS // 64)]
# Texts compared with one text in one place.
PARTNERS = 2_000
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_NODES = 1_000_000


class ShingleSets:
    """The shingle sets of many texts at once, as sorted 64-bit hashes."""

    def __init__(self) -> None:
        self.hash = SequenceHasher()
        lower = np.arange(256)
        lower[65:91] += 32
        self.byte_numbers = byte_numbers()[lower]
        self.is_gap = np.zeros(256, bool)
        self.is_gap[[32, *range(9, 14)]] = True

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        data, offsets = joined_bytes(texts)
        word = ~self.is_gap[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        before, after = np.append(False, word[:-1]), np.append(word[1:], False)
        starts = np.flatnonzero(word & (~before | first[:-1]))
        ends = np.flatnonzero(word & (~after | first[1:])) + 1
        words = self.hash(self.byte_numbers[data], starts, ends)
        bounds = np.searchsorted(starts, offsets)
        low, high = bounds[:-1], bounds[1:]
        windows = np.arange(max(len(words) - SHINGLE_WORDS + 1, 0))
        shingles = self.hash(words, windows, windows + SHINGLE_WORDS)
        whole = self.hash(words, low, high)
        return [
            np.unique(shingles[a : b - SHINGLE_WORDS + 1]) if b - a >= SHINGLE_WORDS else whole[i : i + (b > a)]
            for i, (a, b) in enumerate(zip(low, high, strict=True))
        ]


def set_id(shingles: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    both = mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)
    return int(mix(mix(np.array(both[:1])) + np.array(both[1:])).view(np.int64)[0])


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _profile(documents: DataFrame) -> DataFrame:
    """A row per document with its set's size and id, and rows with the counts of shingle cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, counts = ShingleSets(), np.zeros(CELLS, np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for part in text_slices(batch, 1, SLICE_BYTES):
                found = sets(_texts(part))
                if total := sum(map(len, found)):
                    cells = (np.concatenate(found) % np.uint64(CELLS)).astype(np.int64)
                    counts += np.bincount(cells, minlength=CELLS)
                parities = [_parities(s) for s in found]
                short = np.array([_folded(p, SIGNATURE_BITS // 8) for p in parities])
                yield pa.record_batch(
                    {
                        "doc_id": part.column(0),
                        "n_shingles": pa.array(map(len, found), pa.int64()),
                        "node": pa.array([set_id(s) if len(s) else None for s in found], pa.int64()),
                        "parities": pa.array([p.tobytes() for p in parities], pa.binary()),
                        **dict(zip(SIGNATURE, map(pa.array, short.view(np.int64).T), strict=True)),
                        "cell": pa.nulls(len(found), pa.int32()),
                    }
                )
        if kind is not None:
            used = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "doc_id": pa.nulls(len(used), kind),
                    "n_shingles": pa.array(counts[used]),
                    "node": pa.nulls(len(used), pa.int64()),
                    "parities": pa.nulls(len(used), pa.binary()),
                    **{name: pa.nulls(len(used), pa.int64()) for name in SIGNATURE},
                    "cell": pa.array(used, pa.int32()),
                }
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    short = ", ".join(f"{name} long" for name in SIGNATURE)
    return documents.mapInArrow(run, f"doc_id {kind}, n_shingles long, node long, parities binary, {short}, cell int")


def _prefixes(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """The first shingles of each set in the global order: shingle, salt, node, set size, place."""
    hot = counts.mean() + HOT_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, seen = ShingleSets(), set()
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
                for shingles in sets(_texts(part)):
                    size, node = len(shingles), set_id(shingles)
                    if not size or node in seen:
                        continue
                    seen.add(node)
                    length = size - -(-SHARED * size // OF) + 1
                    common = counts[(shingles % np.uint64(CELLS)).astype(np.int64)]
                    order = np.lexsort((shingles, common))[:length]
                    salt = np.where(common[order] > hot, node % SALTS + 1, 0)
                    values = shingles[order].view(np.int64), salt, np.full(length, node), np.full(length, size), np.arange(length)
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                names = ("shingle", "salt", "node", "size", "place")
                yield pa.record_batch(dict(zip(names, map(pa.array, map(np.concatenate, columns)), strict=True)))

    return documents.mapInArrow(run, "shingle long, salt long, node long, size long, place long")


def _shared(prefixes: DataFrame) -> DataFrame:
    """The prefix rows whose shingle occurs in more than one set."""
    same = Window.partitionBy("shingle", "salt")
    several = (F.col("salt") > 0) | (F.min("node").over(same) != F.max("node").over(same))
    # With the salt still there, equal rows are in one place already.
    rows = prefixes.withColumn("several", several).filter("several").select("shingle", "salt", "node", "size", "place")
    return rows.distinct().drop("salt")


def _may_link(a: Column, b: Column) -> Column:
    """Length and positional filter for two prefix rows (structs with size and place)."""
    fits = OF * F.least(a["size"], b["size"]) >= SHARED * F.greatest(a["size"], b["size"])
    most = F.least(a["size"] - a["place"], b["size"] - b["place"])
    return fits & ((SHARED + OF) * most >= SHARED * (a["size"] + b["size"]))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each class of shingles, whether the set holds an odd number of them, as packed bits.

    There are at least as many classes as shingles, so that large sets are told apart too.
    """
    classes = max(SIGNATURE_BITS, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(bool))


def _folded(parities: np.ndarray, size: int) -> np.ndarray:
    """The parities of the same set in fewer classes, ``size`` bytes of them."""
    return np.bitwise_xor.reduce(parities.reshape(-1, size))


def _suffixes_may_link(a: Column, b: Column) -> Column:
    """Suffix filter for two sets (structs with size and parities).

    A class with different parity holds a shingle that is not shared.
    """
    words = [F.bit_count(a[name].bitwiseXOR(b[name])) for name in SIGNATURE]
    total = a["size"] + b["size"]
    return (SHARED + OF) * (total - sum(words[1:], words[0])) >= 2 * SHARED * total


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets are linked."""
    total = len(x) + len(y)
    shared = total - len(np.unique(np.concatenate([x, y])))
    return OF * shared >= SHARED * (total - shared)


def _promising(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """The pairs (a, b) that the parities of their whole sets do not rule out, so that few texts travel in vain."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = broadcast_if_small(ends, MAX_BROADCAST_NODES, derived=True)
    sets = profile.join(ends, "node", "left_semi").select("node", "n_shingles", "parities").dropDuplicates(["node"])
    sets = materialize(sets)
    side = lambda end: sets.toDF(end, f"size_{end}", f"parities_{end}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("size_a", "size_b", "parities_a", "parities_b")]
            kept = [_sets_may_link(*row) for row in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _sets_may_link(size_a: int, size_b: int, parities_a: bytes, parities_b: bytes) -> bool:
    """Whether sets of these sizes and parities can be similar: a class of different parity holds an unshared shingle."""
    a, b = np.frombuffer(parities_a, np.uint8), np.frombuffer(parities_b, np.uint8)
    least, total = min(len(a), len(b)), size_a + size_b
    unshared = int(np.bitwise_count(_folded(a, least) ^ _folded(b, least)).sum())
    return (SHARED + OF) * (total - unshared) >= 2 * SHARED * total


def _verify(pairs: DataFrame, documents: DataFrame, profile: DataFrame) -> DataFrame:
    """The pairs (a, b) that are linked, compared by one text of each set.

    Each text of ``a`` travels once, to where that of its ``b`` is; a ``b`` with very many partners is in
    several places.
    """
    pairs = materialize(_promising(pairs, profile))
    places = pairs.groupBy("b").agg(F.floor(F.count(F.lit(1)) / PARTNERS).alias("last_part"))
    partners = pairs.join(places, "b").select(
        F.col("a").alias("node"), "b", F.pmod(F.xxhash64("a"), F.col("last_part") + 1).alias("part"), F.lit(True).alias("partner")
    )
    centres = places.select(
        F.col("b").alias("node"), "b", F.explode(F.sequence(F.lit(0).cast("long"), "last_part")).alias("part"), F.lit(False).alias("partner")
    )
    wanted = partners.unionByName(centres)
    holders = profile.join(wanted.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = broadcast_if_small(holders.join(wanted, "node"), MAX_BROADCAST_IDS, derived=True)
    texts = documents.join(wanted, "doc_id").select("b", "part", "partner", "node", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, centre = ShingleSets(), np.zeros(0, np.uint64)
        for batch in batches:
            for part in text_slices(batch, 4, SLICE_BYTES):
                linked = []
                for shingles, is_partner in zip(sets(_texts(part)), part.column("partner").to_pylist(), strict=True):
                    if not is_partner:
                        centre = shingles
                    linked.append(is_partner and similar(shingles, centre))
                found = part.filter(pa.array(linked, pa.bool_()))
                yield pa.record_batch({"a": found.column("node"), "b": found.column("b")})

    together = texts.repartition("b", "part").sortWithinPartitions("b", "part", "partner")
    return together.mapInArrow(run, "a long, b long")


def _pair(one: str, other: str) -> Column:
    """Two nodes as a struct (a, b), the same for either order."""
    return F.struct(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).alias("pair")


def _between_groups(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose shingle's nodes are in different groups so far, with each node's ``group``."""
    components = broadcast_if_small(connect(links), MAX_BROADCAST_NODES, derived=True)
    grouped = shared.join(components, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    spread = grouped.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    still_open = broadcast_if_small(spread.filter("least <> most").select("shingle"), MAX_BROADCAST_NODES, derived=True)
    return grouped.join(still_open, "shingle", "left_semi")


def link(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The profile of each document, and links (a, b) between sets that connect all similar ones."""
    profile = materialize(_profile(documents))
    cells = profile.filter("cell is not null").groupBy("cell").agg(F.sum("n_shingles").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.int64)
    profile = profile.filter("cell is null").drop("cell")

    shared = materialize(_shared(_prefixes(documents, counts)))
    row = F.struct("node", "size", "place")
    first = F.struct("place", F.xxhash64("node").alias("draw"))
    named = shared.groupBy("shingle").agg(F.min_by(row, first).alias("y"))
    met = shared.select("shingle", row.alias("x")).join(named, "shingle")
    met = met.filter((F.col("x.node") != F.col("y.node")) & _may_link(F.col("x"), F.col("y")))
    met = met.groupBy("x.node", F.col("y.node").alias("other")).agg(F.count(F.lit(1)).alias("n"))
    closest = met.groupBy("node").agg(F.max_by("other", F.struct("n", "other")).alias("other"))
    tried = materialize(closest.select("node", "other", _pair("node", "other")).dropDuplicates(["pair"]))
    links = materialize(_verify(tried.select(F.col("node").alias("a"), F.col("other").alias("b")), documents, profile))

    signatures = profile.filter("node is not null").select("node", *SIGNATURE).dropDuplicates(["node"])
    signatures = broadcast_if_small(signatures, MAX_BROADCAST_NODES, derived=True)
    still = materialize(_between_groups(shared, links).join(signatures, "node"))
    # Both sides are the same rows, so that Spark deals them out once.
    columns = F.struct("node", "size", "place", "group", *SIGNATURE).alias("row")
    sides = still.select("shingle", columns)
    x, y = F.col("x.row"), F.col("y.row")
    rest = sides.alias("x").join(sides.alias("y"), "shingle")
    rest = rest.filter((x["group"] < y["group"]) & _may_link(x, y) & _suffixes_may_link(x, y))
    rest = rest.select(_pair("x.row.node", "y.row.node")).distinct().join(tried.select("pair"), "pair", "left_anti")
    return profile, links.union(materialize(_verify(materialize(rest.select("pair.*")), documents, profile)))


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``documents`` as (doc_id, text), where doc_id is a key that is never null and tells an id's texts apart.

    Rows without an id come last in its order.
    """
    no_id = F.col(id_column).isNull().alias("no_id")
    key = F.struct(no_id, F.col(id_column).alias("id"), F.xxhash64(text_column).alias("copy"))
    return documents.select(key.alias("doc_id"), F.col(text_column).alias("text"))


def keep_one_a_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group, the one with the smallest id, with all its columns.

    Rows are told apart by id and text: of rows equal in both one stays, and an id that
    stands for several texts loses only those that have a likeness elsewhere.  Rows
    without an id or without words all stay.
    """
    groups = materialize(_group_rows(_keyed(documents, id_column, text_column))).filter("not doc_id.no_id and n_shingles > 0")
    dropped = groups.filter("doc_id > component_id").select("doc_id.id", "doc_id.copy").distinct()
    repeated = groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1")
    repeated = materialize(repeated.select("doc_id.id", "doc_id.copy"))

    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("copy"))
    # While few rows go, all texts stay where they are.
    rows = rows.join(broadcast_if_small(dropped, MAX_BROADCAST_IDS, derived=True), ["id", "copy"], "left_anti")
    if not repeated.isEmpty():
        once = rows.join(repeated, ["id", "copy"], "left_semi").dropDuplicates(["id", "copy"])
        rows = rows.join(repeated, ["id", "copy"], "left_anti").unionByName(once)
    return rows.select("row.*")


def group_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the size of its shingle set and the smallest id of its group."""
    rows = _group_rows(_keyed(documents, id_column, text_column))
    return rows.select(F.col("doc_id.id").alias("doc_id"), "n_shingles", F.col("component_id.id").alias("component_id"))


def _group_rows(source: DataFrame) -> DataFrame:
    """For each row of ``source`` (doc_id, text) the size of its shingle set and the smallest key of its group."""
    profile, links = link(source)
    least = profile.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    nodes = least.join(connect(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = materialize(nodes)
    groups = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    members = materialize(nodes.join(groups, "component").select("node", "component_id"))
    return profile.join(members, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
