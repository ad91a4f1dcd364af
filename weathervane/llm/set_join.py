"""Exact near-duplicate join: documents whose word shingles overlap enough.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a percentage, 75 by default. Candidates come from a partition
of the shingle universe. Sets are banded by size; each band hashes shingles into
a fixed number of segments, and the part of a set in one segment has a signature.
Linked sets differ in few shingles, so most segments agree:

* A set emits the signatures of one segment more than its partner can spoil,
  taking the cheapest first: segments made only of shingles that are frequent in
  the corpus come last, larger parts come first. The order is a property of the
  signature alone, so linked sets always share one that both emit.
* The smallest sets, where a single shingle may differ, emit the whole set and
  each set with one shingle deleted.
* A set also emits for the band below when partners may lie there.

Candidates are verified on their full sets. In a group of sets with a common
signature each member is first compared with a leader only. Other pairs are
compared where that has not connected them, in large groups only if they share one
of their rarest shingles, as linked sets do. Texts are fetched only for pairs that
parity maps of both sets, as wide as the sets are large, do not rule out. No link that joins two
components is missed, and a group of copies costs time in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weathervane.llm.components import connected_components
from weathervane.llm.tables import read_table, stored, within_bound
from weathervane.llm.words import U64, mix, slices, split_words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: A shingle counts as frequent when this share of the sets in a slice of the
#: input has it. That orders signatures and never decides about a link.
FREQUENT_SHARE = 0.002
FREQUENT_SLICE_BYTES = 4 << 20
MAP_LONGS = 16
#: Groups of up to so many documents are compared pair by pair, larger ones by their rare shingles.
SMALL_GROUP = 64


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    shingles, begin = split_words(texts).shingles(SHINGLE_WORDS)
    return [np.unique(shingles[a:b]) for a, b in zip(begin, begin[1:])]


def most_differences(total: int, percent: int) -> int:
    """In how many shingles two linked sets with ``total`` shingles together can differ."""
    return total * (100 - percent) // (100 + percent)


class Segments:
    """The partition of the shingle universe for one similarity."""

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent, self.frequent = percent, frequent
        size = 1
        while most_differences(size + size * 100 // percent, percent) <= 1:
            size += 1
        self.first_size = size  # of the lowest band; smaller sets are compared with one deletion

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """What a set emits; linked sets have at least one value in common."""
        size = len(shingles)
        if not size:
            return np.zeros(0, U64)
        largest, smallest = size * 100 // self.percent, -(-size * self.percent // 100)
        out = []
        if smallest < self.first_size:
            values = mix(shingles)
            whole = np.sum(values, keepdims=True)
            out.append(mix(np.append(whole, whole - values) if smallest < size else whole))
        if size >= self.first_size:
            band = (size // self.first_size).bit_length() - 1
            low = self.first_size << band
            out.append(self._emitted(shingles, band, most_differences(size + largest, self.percent) + 1))
            if band and smallest < low:
                out.append(self._emitted(shingles, band - 1, most_differences(size + low - 1, self.percent) + 1))
        return np.concatenate(out)

    def _rare(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles are not frequent; looked up, since sorting all frequent ones for each set takes longer."""
        if not len(self.frequent):
            return np.ones(len(shingles), bool)
        place = np.searchsorted(self.frequent, shingles)
        return self.frequent[np.minimum(place, len(self.frequent) - 1)] != shingles

    def _emitted(self, shingles: np.ndarray, band: int, budget: int) -> np.ndarray:
        end = self.first_size << (band + 1)
        # Enough segments to leave a choice among filled ones; large sets need less slack.
        count = 4 * end if end < 100 else 2 * end // 3 if end < 400 else 3 * end // 7
        segment = (mix(shingles ^ U64(band + 1)) % U64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        filled, first, parts = np.unique(segment[order], return_index=True, return_counts=True)
        value = np.add.reduceat(mix(shingles)[order], first)
        signature = mix(value + mix(filled + (band + 1) * (1 << 40)))
        rare = self._rare(shingles)[order]
        common_only = np.add.reduceat(rare.astype(np.int64), first) == 0
        chosen = np.lexsort((signature, -parts, common_only))[:budget]
        if len(chosen) == budget:
            return signature[chosen]
        empty = np.setdiff1d(np.arange(count), filled)  # agreement on empty segments counts as well
        hashed = np.sort(mix(mix(empty + (band + 1) * (1 << 40))))
        return np.concatenate([signature, hashed[: budget - len(chosen)]])


def set_keys(docs: DataFrame) -> DataFrame:
    """Per document the size of its set and a 128-bit key of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            keys = [np.array([np.sum(mix(s)), np.sum(mix(s ^ U64(1)))], U64).view(np.int64) for s in sets]
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "key_a", "key_b"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, key_a long, key_b long")


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents share, from all documents.

    There are at most four times the average set size over ``FREQUENT_SHARE``, so
    they fit any task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", FREQUENT_SLICE_BYTES):
            sets = {s.tobytes(): s for s in shingle_sets(part.column("text")) if len(s)}
            if sets:
                shingles, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                often = counts >= max(3, FREQUENT_SHARE * len(sets))
                columns = [pa.array(shingles[often].view(np.int64)), pa.array(counts[often])]
                yield pa.record_batch(columns, ["shingle", "sets"])

    found = docs.mapInArrow(run, "shingle long, sets long").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    total = docs.count()
    rows = found.where(F.col("sets") >= FREQUENT_SHARE / 4 * total).select("shingle").toArrow()
    return np.sort(rows.column("shingle").to_numpy().view(U64))


def signature_rows(docs: DataFrame, percent: int, frequent: np.ndarray) -> DataFrame:
    """Rows of (signature, doc_id). Of equal sets in a slice only the first emits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(percent, frequent)
        for part in slices(batches, "text"):
            ids, seen = part.column("doc_id").to_pylist(), set()
            owners, found = [], []
            for doc_id, shingles in zip(ids, shingle_sets(part.column("text"))):
                if (key := shingles.tobytes()) not in seen:
                    seen.add(key)
                    found.append(segments.signatures(shingles))
                    owners.append(np.full(len(found[-1]), doc_id, np.int64))
            columns = [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))]
            yield pa.record_batch(columns, ["signature", "doc_id"])

    return docs.mapInArrow(run, "signature long, doc_id long")


def candidate_groups(signatures: DataFrame) -> DataFrame:
    """Documents that share signatures: (group, doc_id, votes, n).

    Signatures with the same n documents form one group; votes counts them.
    """
    same = Window.partitionBy("signature")
    members = signatures.select(
        "doc_id",
        F.min("doc_id").over(same).alias("first"),
        F.max("doc_id").over(same).alias("last"),
        F.count("*").over(same).alias("n"),
        F.bit_xor(F.xxhash64("doc_id")).over(same).alias("mixed"),
    ).where("first < last")
    group = F.xxhash64("first", "last", "n", "mixed").alias("group")
    return members.groupBy(group, "doc_id", "n").agg(F.count("*").alias("votes"))


def leader_pairs(groups: DataFrame) -> DataFrame:
    """Pairs each document with one leader: (a, b), a < b.

    The leader of a group is its most central document, the one that shares most
    signatures with others: among edited copies that is the text they come from.
    A document in several groups takes the leader it shares most signatures with.
    """
    central = groups.groupBy("doc_id").agg(F.sum(F.col("votes") * F.col("n")).alias("shared"))
    ranked = groups.join(central, "doc_id")
    top = F.max_by("doc_id", F.struct("shared", -F.col("doc_id"))).alias("leader")
    votes = groups.join(ranked.groupBy("group").agg(top), "group").where("leader != doc_id")
    votes = votes.groupBy("doc_id", "leader").agg(F.sum("votes").alias("votes"))
    chosen = votes.groupBy("doc_id").agg(F.max_by("leader", F.struct("votes", -F.col("leader"))).alias("leader"))
    return chosen.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def with_both(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """The pairs (a, b) with the columns of both their documents, named column_a and column_b."""
    known = within_bound(pairs)

    def side(end: str) -> DataFrame:
        found = rows.join(known, F.col("doc_id") == F.col(end))
        return found.select("a", "b", *[F.col(c).alias(f"{c}_{end}") for c in columns])

    return side("a").join(side("b"), ["a", "b"])


def linked_pairs(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(slices([batch], "text_a"), "text_b"):
                both = zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")))
                shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
                linked = [100 * n >= percent * (total - n) and n > 0 for n, total in shared]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return with_both(pairs, docs, "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to.

    A text of fewer than five words has its whole sequence as its one shingle. A
    null or blank text has none and stays alone. Rows that share an id count as
    one document when components are formed; rows without an id stay alone, with
    a null component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(set_keys(docs), "shingle-sets")
    key = ["n_shingles", "key_a", "key_b"]
    full = sets.where("n_shingles > 0 and doc_id is not null")
    first = full.groupBy(*key).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    copies = full.join(first, key).select("a", F.col("doc_id").alias("b")).where("a < b")

    named = docs.where("doc_id is not null")
    groups = stored(candidate_groups(signature_rows(named, percent, frequent_shingles(named))), "candidate-groups")
    maps = stored(parity_maps(groups, named), "parity-maps")
    tried = stored(leader_pairs(groups), "leader-pairs")
    likely = stored(possible_pairs(tried, maps, percent), "likely-pairs")
    links = stored(linked_pairs(likely, named, percent).union(copies), "leader-links")
    joined = connected_components(links)

    split = stored(split_groups(groups, joined), "split-groups")
    small = unconnected_pairs(split.where(F.col("members") <= SMALL_GROUP), maps, percent)
    large = split.where(F.col("members") > SMALL_GROUP).select("doc_id", "component").distinct()
    both = small.union(pairs_by_rare_shingles(stored(large, "large-groups"), named, percent, maps)).distinct()
    open_pairs = stored(both.exceptAll(tried), "open-pairs")
    likely = stored(possible_pairs(open_pairs, maps, percent), "likely-pairs")
    more = stored(linked_pairs(likely, named, percent), "open-links")
    joined = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return sets.join(joined, sets["doc_id"] == joined["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def split_groups(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """The groups whose documents lie in several components: (group, doc_id,
    component, members), members being the size of the group."""
    placed = groups.join(joined, groups["doc_id"] == joined["node"], "left").select(
        "group", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    ends = placed.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    )
    return placed.join(ends.where("low < high").select("group", "members"), "group")


def parity_maps(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """For each document of a group the size of its set and bit maps that tell for
    each of many buckets whether it holds an odd number of shingles.

    ``wide`` has at least two bits for each shingle; map0, map1 and so on are the
    same map folded to a fixed width.
    """
    members = groups.select(F.col("doc_id").alias("member")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets, wide = shingle_sets(part.column("text")), []
            for s in sets:
                bits = max(64 * MAP_LONGS, 1 << (2 * len(s)).bit_length())
                odd = np.bincount((s % U64(bits)).astype(np.int64), minlength=bits) % 2
                wide.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            maps = np.array([np.bitwise_xor.reduce(w.reshape(-1, MAP_LONGS)) for w in wide])
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array(wide, pa.list_(pa.int64())), *map(pa.array, maps.T.copy())]
            yield pa.record_batch(columns, names)

    names = ["doc_id", "size", "wide", *(f"map{i}" for i in range(MAP_LONGS))]
    texts = docs.join(within_bound(members), F.col("doc_id") == F.col("member"), "left_semi")
    return texts.mapInArrow(run, ", ".join(f"{n} {'array<long>' if n == 'wide' else 'long'}" for n in names))


def possible_pairs(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that may link by their sizes and wide maps.

    Shared shingles cancel out between two parity maps, so the sets differ in at
    least as many shingles as their maps differ in bits. A map of twice the
    other's width is folded; pairs of widths further apart stay.
    """
    xor = lambda x, y: x.bitwiseXOR(y)

    def fitted(x: Column, y: Column) -> Column:
        half = F.size(y)
        return F.when(F.size(x) == 2 * half, F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), xor)).otherwise(x)

    a, b = F.col("wide_a"), F.col("wide_b")
    bits = F.aggregate(F.zip_with(fitted(a, b), fitted(b, a), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    few = F.coalesce(bits, F.lit(0)) * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return with_both(pairs, maps, "size", "wide").where(sizes & few).select("a", "b").distinct()


def alike_maps(percent: int) -> Column:
    """Whether two sets may link by their maps of fixed width; the columns of the second start with ``other_``."""
    bits = [F.bit_count(F.col(f"map{i}").bitwiseXOR(F.col(f"other_map{i}"))) for i in range(MAP_LONGS)]
    return sum(bits[1:], bits[0]) * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)


def unconnected_pairs(split: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b), a < b, of a group that lie in different components
    and may still link by their sizes and the maps of fixed width."""
    left = split.drop("members").join(maps.drop("wide").distinct(), "doc_id")
    right = left.select("group", *[F.col(c).alias(f"other_{c}") for c in left.columns if c != "group"])
    sizes = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent
    open_pair = F.col("component") < F.col("other_component")
    pairs = left.join(right, "group").where(open_pair & sizes & alike_maps(percent))
    return pairs.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def pairs_by_rare_shingles(members: DataFrame, docs: DataFrame, percent: int, maps: DataFrame | None = None) -> DataFrame:
    """The distinct pairs (a, b), a < b, of ``members`` (doc_id, component) that lie
    in different components and may link, without comparing all members.

    Order the shingles of each set from rare to frequent. Two linked sets share so
    many that the first common one lies among the first few of both, and among
    fewer still of the smaller set. Texts that share a long template and little
    else hold only shingles of their own there, so they never meet.

    Whatever comes before the first common shingle is not shared. So two sets meet
    only where enough is left after it in both, and pairs that the parity ``maps`` of
    the members rule out are dropped as they meet. Copies of one text with too many
    edits to link thus leave no pairs behind, however many there are.
    """
    maps = stored(parity_maps(members, docs), "member-maps") if maps is None else maps

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"))
            sizes = np.array([len(s) for s in sets], np.int64)
            keys = np.array([np.sum(mix(s)) for s in sets], U64).view(np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            shingles = np.concatenate([np.zeros(0, U64), *sets]).view(np.int64)
            columns = [part.column("doc_id").take(pa.array(owner)), *map(pa.array, (keys[owner], sizes[owner], shingles))]
            yield pa.record_batch(columns, ["doc_id", "set_key", "size", "shingle"])

    texts = docs.join(members.select("doc_id"), "doc_id", "left_semi")
    rows = stored(texts.mapInArrow(run, "doc_id long, set_key long, size long, shingle long"), "member-shingles")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    one_set = Window.partitionBy("doc_id", "set_key")
    # Shingles that no other set has come first and need no row.
    place = F.col("size") - F.count("*").over(one_set) + F.row_number().over(one_set.orderBy("sets", "shingle"))
    size = F.col("size")
    reach = lambda least: size - F.ceil(least) + 1
    ranked = rows.join(shared, "shingle").withColumn("place", place).where(F.col("place") <= reach(size * percent / 100))
    ranked = stored(ranked.select("shingle", "doc_id", "size", "place").join(members, "doc_id"), "rare-shingles")

    def enough_left(size: str, place: str, other_size: str) -> Column:
        """Whether a set whose first shared shingle is at ``place`` can share enough with one of the other size."""
        return (F.col(size) - F.col(place) + 1) * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent

    # Of the pairs to compare, one side at least lies outside the largest component that has the shingle.
    parts = ranked.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    largest = F.max_by("component", F.struct("n", "component")).alias("largest")
    parts = parts.groupBy("shingle").agg(largest, F.count("*").alias("parts"), F.min("least").alias("least"))
    known = ranked.join(parts.where("parts > 1"), "shingle").where(enough_left("size", "place", "least"))
    known = known.withColumn("inside", F.col("component") == F.col("largest")).drop("largest", "parts", "least")
    known = stored(known.join(maps.drop("wide").distinct(), ["doc_id", "size"]), "open-shingles")

    def meet(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        other = larger.select("shingle", *[F.col(c).alias(f"other_{c}") for c in larger.columns if c != "shingle"])
        sizes = (F.col("size") <= F.col("other_size")) & (F.col("size") * 100 >= F.col("other_size") * percent)
        left = enough_left("size", "place", "other_size") & enough_left("other_size", "other_place", "size")
        apart = F.col("component") != F.col("other_component")
        found = smaller.where(enough_left("size", "place", "size")).join(other, "shingle")
        found = found.where(sizes & left & apart & alike_maps(percent))
        return found.select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b"))

    return meet(known.where("not inside"), known).union(meet(known.where("inside"), known.where("not inside"))).distinct()


def one_per_component(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without near duplicates: of each component the smallest id
    stays, with all its columns. Texts without words and rows without an id stay;
    of rows that share an id one stays."""
    found = near_duplicates(docs, percent)
    dropped = stored(found.where("component_id < doc_id").select(F.col("doc_id").alias("dropped")).distinct(), "dropped")
    kept = docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
    ids = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("repeated")).agg(F.count("*").alias("rows"))
    repeated = stored(ids.where("rows > 1").select("repeated"), "repeated-ids")
    same = kept["doc_id"] == repeated["repeated"]  # only these few rows are dealt out by their id
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate component of every row of ``documents``."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
