"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Each different fingerprint emits every variant that differs from it in at most half the allowed bits.
Two fingerprints within the allowed distance have a variant in common, and two that share one lie
within it; so one shuffle on variants finds all links, without comparing groups pair by pair.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gainwood.llm.components import components
from gainwood.llm.text import over_slices
from gainwood.session import cut_lineage

SEED = 42
_CHUNK = 1 << 16


def fingerprint_texts(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set where over half of its shingles' hashes have it set.

    Shingles are ``shingle`` neighbouring words, repeats included, of the text with A-Z lower-cased and
    cut at ASCII white space; a shorter text is one shingle, and one without words gives 0.
    """
    hashes, counts = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)] * bool(words)
        own = np.fromiter(map(xxh64_intdigest, grams, repeat(SEED)), np.uint64)
        hashes.append(own)
        counts.append(len(own))
    flat, ends = np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.cumsum(counts)
    votes = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(flat), _CHUNK):
        bits = np.unpackbits(flat[at:at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first, last = np.searchsorted(ends, [at, at + len(bits) - 1], "right")
        owners = np.arange(first, last + 1)
        owners = owners[np.asarray(counts)[owners] > 0]
        starts = np.maximum(ends[owners] - np.asarray(counts)[owners] - at, 0)
        votes[owners] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    chosen = votes * 2 > np.asarray(counts, np.int64).reshape(-1, 1)
    return np.packbits(chosen, axis=1, bitorder="little").view("<u8").ravel() if len(texts) else np.zeros(0, np.uint64)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = fingerprint_texts(batch.column("text").to_pylist(), shingle)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return table.mapInArrow(over_slices("text", work), "doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links that join all different fingerprints within ``max_distance`` bits of each other.

    Fingerprints that share a variant are linked in a chain, each to the next larger: as all of them are
    within the distance of each other, a chain says what all their pairs would.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side of a pair covers half of it")
    masks = [sum(1 << b for b in bits) for k in range(max_distance // 2 + 1) for bits in combinations(range(64), k)]
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    variants = prints.select("fingerprint").distinct().select("fingerprint", F.explode(F.transform(signed, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant"))
    chained = variants.selectExpr("fingerprint AS high", "lag(fingerprint) OVER (PARTITION BY variant ORDER BY fingerprint) AS low")
    return chained.where("low IS NOT NULL").where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id reachable over links) of every row.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Null, empty and blank texts have
    the fingerprint 0 and are linked like any other.  Rows with a null ``doc_id`` keep it and name no
    component; repeated rows come out as often as they came in.  An empty table gives no rows.
    """
    prints = cut_lineage(fingerprints(docs, shingle), "fingerprints")
    roots = components(fingerprint_links(prints, max_distance))
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` without the documents that have a near-duplicate of smaller id; all columns stay.

    Rows that repeat a ``doc_id`` stay or go together, and rows without one stay.
    """
    later = near_duplicates(docs, shingle, max_distance).where("doc_id > component_id").select(F.col("doc_id").alias("__later")).distinct()
    return docs.join(later, docs["doc_id"] == later["__later"], "left_anti")
