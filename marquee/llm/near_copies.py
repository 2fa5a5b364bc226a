"""Near copies by MinHash: sketches, banding, and confirmation on full shingle sets.

Sketches follow "fast similarity sketching" (Dahlgaard, Knudsen and Thorup, 2017).
In each round every shingle is thrown into one random coordinate; a coordinate keeps
the smallest value of the first round that reached it. After as many rounds as there
are coordinates, each further round aims at one coordinate, so none stays empty.
Large sets need one or two rounds, where classic MinHash needs one per coordinate.

Documents with the same set are one class and are handled as one. Classes that agree
on a band of coordinates meet in a bucket. To find all links that matter for the
groups without comparing every pair of a bucket:

1. Shingles that only one class has can be in no intersection. They bound how similar
   a class can be to any other one, and classes that can reach no set in a bucket
   leave it.
2. In each bucket, every class is compared with the one that has the fewest such
   shingles, the middle of a family of edited copies. What is left of a bucket is
   usually one group by now.
3. Where several groups remain, what their members have in common with the middle
   bounds what they can have in common with each other. Only members of different
   groups that pass this bound are compared.

Counts and other facts about a bucket are stored before they are joined to its members:
only then can Spark split the join of a very large bucket, which is a merge at every size.

All comparisons count whole sets, so no link is wrong. A link is lost only if two
sets agree on no band; at similarity 0.85 that happens to one pair in two million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import small_batches
from marquee.llm.storage import stored
from marquee.llm.words import Words, mixed, sequence_hashes, split_words, text_index, whole_sequences

BANDS, BAND_ROWS = 20, 4
COORDINATES = BANDS * BAND_ROWS


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and the bounds of each text.

    A text with fewer than ``length`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    counts = np.diff(words.bounds)
    at = whole_sequences(words, length)
    owner = text_index(words)[at] if len(at) else np.empty(0, np.int64)
    hashes = sequence_hashes(words.hashes, length)[at]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        whole = [sequence_hashes(words.hashes[words.bounds[t] : words.bounds[t + 1]], int(counts[t]))[0] for t in short]
        # Word sequences of different lengths are different shingles.
        whole = mixed(np.array(whole, np.uint64) + counts[short].astype(np.uint64))
        place = np.searchsorted(owner, short)
        owner, hashes = np.insert(owner, place, short), np.insert(hashes, place, whole)
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def sketches(hashes: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values per set; rows of empty sets hold no meaning."""
    sets = len(bounds) - 1
    empty = np.uint64((1 << 64) - 1)
    result = np.full(sets * coordinates, empty)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for number in range(2 * coordinates):
        if not len(owner):
            break
        thrown = mixed(hashes + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if number < coordinates:
            aim = ((thrown >> np.uint64(40)) * np.uint64(coordinates) >> np.uint64(24)).astype(np.int64)
        else:
            aim = number - coordinates
        # The round stands in the highest byte, so earlier rounds win.
        values = np.uint64(number << 56) | (mixed(thrown) >> np.uint64(8))
        np.minimum.at(result, owner * coordinates + aim, values)
        unfinished = (result.reshape(sets, coordinates) == empty).any(1)[owner]
        hashes, owner = hashes[unfinished], owner[unfinished]
    return result.reshape(sets, coordinates)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per set and band, from the band's number and its coordinates."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sketch), 1))
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(31) + sketch[:, row::BAND_ROWS])
    return keys.astype(np.int64)


def _sketch_rows(rows: DataFrame, length: int) -> DataFrame:
    """doc_id, mark, n_shingles, set digest and band keys for rows (doc_id, mark, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, bounds = shingle_sets(split_words(batch["text"], fold=True), length)
            keys = band_keys(sketches(hashes, bounds))
            digests = [
                hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "mark": batch["mark"],
                    "n_shingles": np.diff(bounds),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.ListArray.from_arrays(offsets, keys.ravel()),
                }
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, mark long, n_shingles long, digest binary, bands array<long>")


def _set_rows(rows: DataFrame, length: int) -> DataFrame:
    """(digest, shingles) for rows with a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, bounds = shingle_sets(split_words(batch["text"], fold=True), length)
            digests = [
                hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest()
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            sets = pa.ListArray.from_arrays(bounds.astype(np.int32), hashes.astype(np.int64))
            yield pa.RecordBatch.from_pydict({"digest": pa.array(digests, pa.binary()), "shingles": sets})

    return rows.select("text").mapInArrow(run, "digest binary, shingles array<long>")


def _alike(common: Column, left: Column, right: Column, percent: int) -> Column:
    """Whether two sets of these sizes are linked if they have ``common`` shingles in common."""
    return 100 * common >= percent * (left + right - common)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes compared on their full sets: both sizes, the size of the
    intersection, and the shingles of ``a`` that ``b`` misses."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select(
            "a",
            "b",
            F.size("left").alias("n_a"),
            F.size("right").alias("n_b"),
            F.size(F.array_intersect("left", "right")).alias("common"),
            F.array_except("left", "right").alias("missing"),
        )
    )


def _hopeful(members: DataFrame, most: Column, sizes: DataFrame, percent: int) -> DataFrame:
    """Members of buckets that could be linked with a set of some size in their bucket, see ``_alike``.

    ``sizes`` has ``_bucket``, ``other_n`` and whatever else ``most`` refers to.
    """
    reach = _alike(F.least(most, F.col("other_n")), F.col("n"), F.col("other_n"), percent)
    return members.join(sizes, (F.col("bucket") == F.col("_bucket")) & reach, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node it is connected with.

    Each step takes the smallest label among a node's neighbours, then the label of
    that label, which halves the way to go, so even long chains need few steps.
    """
    edges = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().toDF("node", "other"), "links"
    )
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = (
            edges.join(labels.toDF("other", "theirs"), "other").groupBy("node").agg(F.min("theirs").alias("theirs"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "theirs").alias("next"))
        further = labels.toDF("next", "jump")
        moved = stored(
            lower.join(further, "next").select("node", "label", F.least("next", "jump").alias("next")), "labels"
        )
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("next < label").isEmpty():
            return labels


def _contested(members: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one label."""
    labels = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return members.join(stored(labels.where("low < high").select("bucket"), "contested").hint("merge"), "bucket")


def group_near_copies(
    docs: DataFrame, length: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that are linked by similar sets of ``length``-word shingles.

    Two documents are linked if their sets have at least ``percent`` % of their union
    in common; A-Z count as lower case. Returns one row per input row: doc_id,
    ``mark`` (a hash of the text), n_shingles, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (doc_id = component_id). Null and empty texts
    are linked with nothing. Rows with the same id and text get the same answer, and a
    null id is larger than all others.
    """
    text = docs[f"`{text_column}`"]
    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    sketched = stored(_sketch_rows(rows, length), "sketches")
    classes = stored(
        sketched.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("mark").alias("mark"),
            F.first("n_shingles").alias("n"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(stored(shared.select("bucket"), "shared").hint("merge"), "bucket").select("node", "bucket"), "buckets")

    # Full sets of the classes that share a bucket, each read from one of its texts.
    wanted = classes.join(members.select("node").distinct(), "node").select("node", "digest", "mark", "n")
    texts = rows.join(wanted.select("mark").distinct(), "mark", "left_semi").dropDuplicates(["mark"])
    sets = stored(_set_rows(texts, length).join(wanted, "digest").select("node", "n", "shingles"), "sets")

    # "most" is the largest intersection that a class can have with any other.
    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("classes"), F.min("node").alias("node"))
        .where("classes = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    bounded = sets.select("node", "n").join(own, "node", "left")
    bounded = bounded.select("node", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("most"))
    members = stored(members.join(bounded, "node"), "buckets")
    sizes = members.select(F.col("bucket").alias("_bucket"), F.col("n").alias("other_n")).distinct()
    members = stored(_hopeful(members, F.col("most"), sizes, percent), "buckets")

    # Compare every member of a bucket with its middle.
    middle = members.groupBy("bucket").agg(
        F.min(F.struct((F.col("n") - F.col("most")).alias("own"), F.col("node"))).alias("middle")
    )
    middle = stored(middle.select("bucket", F.col("middle.node").alias("a")), "middles").hint("merge")
    members = stored(members.join(middle, "bucket"), "buckets")
    stars = members.select("a", F.col("node").alias("b")).where("a != b").distinct()
    stars = stored(_compared(stars, sets), "stars")
    linked = _alike(F.col("common"), F.col("n_a"), F.col("n_b"), percent)
    links = stars.where(linked).select("a", "b")
    groups = components(links)

    # Where several groups are left: "extra" is what a set shares with any class, but not
    # with the middle. Two sets have no more in common than what neither misses of the
    # middle, plus the smaller extra.
    compared = stars.select("a", F.col("b").alias("node"), "common", "missing")
    members = (
        members.join(groups, "node", "left")
        .join(compared, ["a", "node"], "left")
        .select(
            "bucket",
            "node",
            "n",
            "most",
            F.coalesce("label", "node").alias("label"),
            F.coalesce("common", "n").alias("common"),
            F.coalesce("missing", F.array().cast("array<long>")).alias("missing"),
        )
        .withColumn("extra", F.greatest(F.col("most") - F.col("common"), F.lit(0)))
    )
    members = stored(_contested(members), "contested")
    sizes = members.groupBy(F.col("bucket").alias("_bucket"), F.col("n").alias("other_n")).agg(
        F.max("extra").alias("other_extra")
    )
    most = F.least("most", F.col("common") + F.col("other_extra"))
    members = stored(_contested(_hopeful(members, most, sizes, percent)), "contested")
    others = members.toDF(*[f"other_{name}" for name in members.columns])
    both = F.col("common") - F.size("other_missing") + F.size(F.array_intersect("missing", "other_missing"))
    most = F.least("most", "other_most", both + F.least("extra", "other_extra"))
    rest = members.join(
        others,
        (F.col("bucket") == F.col("other_bucket"))
        & (F.col("node") < F.col("other_node"))
        & (F.col("label") != F.col("other_label"))
        & _alike(most, F.col("n"), F.col("other_n"), percent),
    )
    rest = rest.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    more = stored(_compared(rest, sets).where(linked).select("a", "b"), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    linked = classes.select("digest", "node", "first_id").join(groups, "node", "left")
    linked = linked.withColumn("label", F.coalesce("label", "node"))
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    answer = linked.join(smallest, "label").select("digest", "component_id")
    return (
        sketched.select("doc_id", "mark", "n_shingles", "digest")
        .join(answer, "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "mark", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_copies(
    docs: DataFrame, length: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near copies keeps the one with its smallest id."""
    dropped = group_near_copies(docs, length, percent, id_column, text_column).where("not kept")
    dropped = dropped.select(F.col("doc_id").alias("_dropped_id"), F.col("mark").alias("_dropped_mark")).distinct()
    same = docs[f"`{id_column}`"].eqNullSafe(dropped["_dropped_id"]) & (
        F.xxhash64(docs[f"`{text_column}`"]) == dropped["_dropped_mark"]
    )
    return docs.join(dropped, same, "left_anti")
