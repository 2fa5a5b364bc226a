"""Short fingerprints of texts, comparable without the texts.

One-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once, the
highest bits choose a bin and the smallest hash of every bin stays. Bins that no
shingle reached are filled by optimal densification (Shrivastava, 2017): each looks at
the others in a random order of its own and copies the first that is filled. Only the
lowest bits of every bin are stored (b-bit minwise hashing; Li and Koenig, 2010). Two
different bins still agree on them by chance, which ``likeness`` takes out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.llm.batches import small_batches
from marquee.llm.near_copies import shingle_sets
from marquee.llm.storage import stored
from marquee.llm.words import split_words

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
# Bits stored of every bin. At equal length, many bins of few bits tell more than few bins of many.
STORED_BITS = 2

# For each bin, the order in which it looks at all bins when it is empty.
SEARCH = np.argsort(np.random.default_rng(13).random((BINS, BINS)), axis=1)


def bins(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of BINS values per shingle set; the sets' hashes are sorted. Rows of empty sets are 0."""
    sets = len(bounds) - 1
    sizes = np.diff(bounds)
    place = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64) + np.repeat(np.arange(sets) * BINS, sizes)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    result, filled = np.zeros(sets * BINS, np.uint64), np.zeros(sets * BINS, bool)
    result[place[first]] = hashes[first]
    filled[place[first]] = True
    empty = np.flatnonzero(~filled & np.repeat(sizes > 0, BINS))
    for step in range(BINS):
        if not len(empty):
            break
        own = empty % BINS
        other = empty - own + SEARCH[own, step]
        found = filled[other]
        result[empty[found]] = result[other[found]]
        empty = empty[~found]
    return result.reshape(sets, BINS)


def fingerprints(texts: pa.Array) -> list[bytes]:
    """Packed fingerprint of every text, BINS * STORED_BITS / 8 bytes; none for texts without words."""
    hashes, bounds = shingle_sets(split_words(texts, fold=True), SHINGLE_WORDS)
    low = bins(hashes, bounds)[:, :, None] >> np.arange(STORED_BITS, dtype=np.uint64) & np.uint64(1)
    packed = np.packbits(low.astype(np.uint8).reshape(-1, BINS * STORED_BITS), axis=1)
    return [row.tobytes() if size else b"" for row, size in zip(packed, np.diff(bounds), strict=True)]


def likeness(left: Iterable[bytes], right: Iterable[bytes]) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets behind each pair of fingerprints, 0 to 1.

    Two texts without words are alike (1), one with and one without are not (0).
    """
    pairs = list(zip(left, right, strict=True))
    result = np.array([float(a == b) for a, b in pairs])
    both = np.array([bool(a and b) for a, b in pairs], bool)
    if both.any():
        a, b = (
            np.unpackbits(np.frombuffer(b"".join(pair[side] for pair in pairs if pair[0] and pair[1]), np.uint8))
            for side in (0, 1)
        )
        agree = (a == b).reshape(-1, BINS, STORED_BITS).all(2).mean(1)
        chance = 0.5**STORED_BITS
        result[both] = np.clip((agree - chance) / (1 - chance), 0, 1)
    return result


def fingerprint(docs: DataFrame, text_column: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with a binary column of fingerprints; one of the same name is replaced.

    Null texts count as empty and get an empty fingerprint, as do texts of white space;
    a text with fewer than five words is one shingle. Equal texts have equal
    fingerprints, in repeated rows too. Texts are read whole, however long.
    """
    names = [name for name in docs.columns if name != to]
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in names]).alias("row"), docs[f"`{text_column}`"].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "print": pa.array(fingerprints(batch["text"]), pa.binary())})

    schema = T.StructType([rows.schema["row"], T.StructField("print", T.BinaryType())])
    return rows.mapInArrow(run, schema).select("row.*", F.col("print").alias(to))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of another text, or all of it."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


COMPARED = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.binary(),
    "edited_fingerprint": pa.binary(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
# A run of documents also gives its first and last text, whose neighbours stand in other runs.
EDGES = {"run": pa.int32(), "last": pa.bool_(), "text": pa.string()}


class Document(NamedTuple):
    doc_id: int | None
    text: str
    fingerprint: bytes


def _documents(ids: pa.Array, texts: pa.Array) -> list[Document]:
    return [Document(*row) for row in zip(ids.to_pylist(), texts.to_pylist(), fingerprints(texts), strict=True)]


def _compared(docs: Sequence[Document], following: Sequence[Document]) -> list[dict]:
    """Rows of COMPARED for documents and the ones that follow them."""
    changed = [edited(a.text, b.text) for a, b in zip(docs, following, strict=True)]
    prints, others = [doc.fingerprint for doc in docs], fingerprints(pa.array(changed, pa.string()))
    columns = (
        [doc.doc_id for doc in docs],
        [len(doc.text) for doc in docs],
        [hashlib.sha256(text.encode()).hexdigest() for text in changed],
        prints,
        others,
        likeness(prints, others).tolist(),
        likeness(prints, [doc.fingerprint for doc in following]).tolist(),
    )
    return [dict(zip(COMPARED, row, strict=True)) for row in zip(*columns, strict=True)]


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted documents of one partition, all but the last one."""
    schema, run = pa.schema(COMPARED | EDGES), TaskContext.get().partitionId()
    held: list[Document] = []
    for batch in small_batches(batches, "text"):
        docs = held + _documents(batch["doc_id"], batch["text"])
        rows = _compared(docs[:-1], docs[1:])
        if not held:
            rows.append({"run": run, "last": False, "text": docs[0].text})
        yield pa.RecordBatch.from_pylist(rows, schema)
        held = docs[-1:]
    for doc in held:
        yield pa.RecordBatch.from_pylist([{"run": run, "last": True, "text": doc.text, "doc_id": doc.doc_id}], schema)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows (doc_id, text, following)."""
    for batch in small_batches(batches, "text"):
        docs, following = (_documents(batch["doc_id"], batch[name]) for name in ("text", "following"))
        yield pa.RecordBatch.from_pylist(_compared(docs, following), pa.schema(COMPARED))


def compare_edited(docs: DataFrame) -> DataFrame:
    """How alike the fingerprints of a text, of an edited version and of another text are.

    The edited version ends in the start of the next document instead of its own last
    quarter; documents follow each other by doc_id, and the first one follows the last.
    The two figures show whether fingerprints tell copies from strangers in a corpus.
    Returns one row per input row with the columns of ``COMPARED``.

    ``docs`` has doc_id and text; other columns are ignored. Null texts count as empty,
    a null doc_id comes first, and rows with the same doc_id follow each other by their
    texts. A document that is alone follows itself. Texts are compared whole.
    """
    order = ["doc_id", "text"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    result, edges = (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in from_arrow_schema(pa.schema(columns)))
        for columns in (COMPARED, EDGES)
    )
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions(*order)
    compared = stored(rows.mapInArrow(_compare_runs, f"{result}, {edges}"), "compared")

    # Two texts for each run, so the window only orders as many numbers as there were tasks.
    firsts, lasts = compared.where("not last"), compared.where("last")
    runs = Window.orderBy("run")
    after = firsts.select("run", F.coalesce(F.lead("run").over(runs), F.first("run").over(runs)).alias("next"))
    firsts = firsts.select(F.col("run").alias("next"), F.col("text").alias("following"))
    pairs = lasts.join(after, "run").join(firsts, "next").select("doc_id", "text", "following")
    return compared.where("run is null").select(*COMPARED).union(pairs.mapInArrow(_compare_pairs, result))
