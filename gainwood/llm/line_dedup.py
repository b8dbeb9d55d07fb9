"""Removing repeated and nearly repeated lines across a corpus.

Each different line gets a MinHash signature of its character shingles.  Lines that agree in a whole
band of it are compared by their exact Jaccard similarity, and those similar enough are joined into
components, of which one line stays: the first, by document and place.

Lines that share a band are ordered by their next band, which puts the likeliest pairs side by side.  Each
is compared with the one before it, with the first line of the band, and with the first that shares both
bands: at most three comparisons a line and band.  The order is cut into ranges of equal size, so a band
that many lines share is spread over tasks.  Every line takes part in eight bands.

That leaves pairs out where more than two lines share a band.  Such lines are searched exactly: two lines are
alike only if they share one of the rarest shingles of both, and lines already joined are not compared again.
What a template gives to thousands of lines is not rare, so it brings no two of them together.  Where many joined
lines hold a shingle, the others with it are first compared with one of them; most of them join at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gainwood.llm.components import components
from gainwood.llm.text import SPACES, Runs, Texts, mixed, over_slices, slices
from gainwood.session import cut_lineage, remove_written

SHINGLE = 9
BANDS = 8
ROWS = 3
SIMILARITY = 0.8
#: Bytes of text at a time: shingle hashes take many times the room of the text.
SLICE_BYTES = 1 << 20

#: Bits of a shingle's hash where rows are compared; a slice has fewer than 2^21 rows.
_ROW_SHIFT = np.uint64(43)
_EMPTY = np.uint64((1 << 64) - 1)
#: Counters for how common shingles are; shingles that share one only seem more common than they are.
_COUNTER_BITS = 22
_MOST = (1 << 16) - 1
#: Bits of a line's hash that tell whether its text can be wanted.
_WANTED_BITS = 27
#: Lines that share a band are ordered by so many bits of their next band.
_NEAR_BITS = 16
#: Lines with a shingle that more joined lines than these hold are compared with one of them first.
_BUSY = 8


def _lines(column: pa.Array, lower: bool = False) -> tuple[Runs, np.ndarray]:
    """The lines that hold more than white space, and the number of each in its text, from 0."""
    texts = Texts(column, lower)
    lines = texts.lines()
    solid = np.append(0, np.cumsum(~SPACES[texts.data]))
    filled = solid[lines.end] > solid[lines.start]
    counts = lines.counts()
    number = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
    return Runs(texts, lines.start[filled], lines.end[filled], lines.text[filled]), number[filled]


def shingle_hashes(lines: Runs, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all stretches of ``size`` characters of each line, and the line of each; a shorter line is one stretch."""
    data = lines.texts.data
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters begin
    first, last = np.searchsorted(places, lines.start), np.searchsorted(places, lines.end)
    count = np.maximum(last - first - size + 1, 0)
    number = np.arange(len(lines), dtype=np.int32)
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    hashes = lines.texts.hash_between(places, size)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero(count == 0)
    return np.concatenate([hashes, lines.texts.hash(lines.start[short], lines.end[short])]), np.concatenate([np.repeat(number, count), number[short]])


def signatures(lines: Runs, size: int, places: int) -> np.ndarray:
    """MinHash signature of each line by one permutation: the least hash in each of ``places`` ranges.

    A range without any hash takes over the value of the next one that has some.
    """
    hashes, line = shingle_hashes(lines, size)
    out = np.full(len(lines) * places, _EMPTY)
    np.minimum.at(out, line.astype(np.int64) * places + ((hashes >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64), hashes)
    out = out.reshape(-1, places)
    for _ in range(places):
        empty = out == _EMPTY
        if not empty.any():
            break
        out = np.where(empty, np.roll(out, -1, axis=1), out)
    return out


def _bands(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.reshape(len(signature), bands, -1)
    out = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(rows.shape[2]):
        out = mixed(out ^ rows[:, :, k])
    return out


def _line_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``line`` (a hash) and ``bands`` of every line with words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("text")
        lines, number = _lines(column)
        lowered = Runs(Texts(column, lower=True), lines.start, lines.end, lines.text)
        bands = _bands(signatures(lowered, SHINGLE, BANDS * ROWS), BANDS).view(np.int64)
        ends = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(lines.text)), pa.array(number.astype(np.int32)), pa.array(lines.hashes().view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))],
            ["doc_id", "line_no", "line", "bands"])

    return _rows(docs).mapInArrow(over_slices("text", work, SLICE_BYTES), "doc_id long, line_no int, line long, bands array<long>")


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")


def _wanted(named: DataFrame) -> np.ndarray:
    """One bit for all hashes of lines with the same first bits, in 64-bit words: set if ``named`` has such a ``line``."""
    place = F.shiftrightunsigned("line", 64 - _WANTED_BITS)
    bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(line, {64 - _WANTED_BITS}) & 63 AS INT))")
    table = named.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << _WANTED_BITS - 6, np.uint64)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return out


def _line_texts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``line`` and ``line_text`` of all lines that are ``wanted`` and of few others, once per slice of a batch."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, _ = _lines(batch.column("text"))
        hashes = lines.hashes()
        place = hashes >> np.uint64(64 - _WANTED_BITS)
        use = np.flatnonzero(wanted[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))
        keys, first = np.unique(hashes[use], return_index=True)
        first = use[first]
        data = lines.texts.data
        cut = [data[a:b].tobytes().decode() for a, b in zip(lines.start[first], lines.end[first], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(cut, pa.string())], ["line", "line_text"])

    return _rows(docs).mapInArrow(over_slices("text", work, SLICE_BYTES), "line long, line_text string")


def _shingle_sets(column: pa.Array, size: int) -> np.ndarray:
    """The different shingles of each row of a column of lines, ascending: the row in front of the shingle's hash."""
    texts = Texts(column, lower=True)
    hashes, row = shingle_hashes(Runs(texts, texts.bounds[:-1], texts.bounds[1:], np.arange(texts.n)), size)
    # one quick sort brings equal shingles of a row together
    keys = np.sort(row.astype(np.uint64) << _ROW_SHIFT | hashes >> np.uint64(64) - _ROW_SHIFT)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def similarities(left: pa.Array, right: pa.Array, size: int = SHINGLE) -> np.ndarray:
    """Exact Jaccard similarity of the character shingles of two columns of lines, row by row."""
    keys = np.sort(np.concatenate([_shingle_sets(left, size), _shingle_sets(right, size)]))
    both = keys[1:][keys[1:] == keys[:-1]]
    shared, total = (np.bincount((k >> _ROW_SHIFT).astype(np.int64), minlength=len(left)) for k in (both, keys))
    return shared / np.maximum(total - shared, 1)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from rows in order of ``band``, ``near`` and ``line``.

    A band can begin in an earlier partition or go on in a later one: the first line seen of a partition's
    first and last band comes out with a null ``other``.

    ``crowd`` is the band of every line that shares it with two or more others.  Where a partition may hold
    only a part of a band, all lines of the part come out so.
    """
    before = band_first = near_first = last_band = last_near = None
    held = held_band = opening = np.zeros(0, np.int64)
    opened = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        band, near, line = (batch.column(c).to_numpy() for c in ("band", "near", "line"))
        opens = last_band is None
        if opens:
            before, band_first, near_first, last_band, last_near = line[0], line[0], line[0], band[0], near[0]
        new_band = band != np.append(last_band, band[:-1])
        new_near = new_band | (near != np.append(last_near, near[:-1]))
        previous = np.append(before, line[:-1])
        of_band, of_near = (
            np.append(held, line)[np.maximum.accumulate(np.where(new, np.arange(1, len(line) + 1), 0))]
            for held, new in ((band_first, new_band), (near_first, new_near)))
        others = [(previous, ~new_band), (of_band, of_band != previous), (of_near, (of_near != previous) & (of_near != of_band))]
        chosen = [(line[use & (line != other)], other[use & (line != other)]) for other, use in others]
        if opens:
            yield _pairs(line[:1], None, band[:1])
            opening_band = band[0]
        yield _pairs(np.concatenate([a for a, _ in chosen]), np.concatenate([b for _, b in chosen]), None)
        opening, opened = np.append(opening, line[:2])[:2], opened + np.count_nonzero(band == opening_band)
        lines, bands, new = np.append(held, line), np.append(held_band, band), len(held)
        third, fourth = (np.flatnonzero(bands[k:] == bands[:-k]) + k for k in (2, 3))
        third = third[third >= new]
        started = np.setdiff1d(third, fourth, assume_unique=True)
        crowd = np.concatenate([third, started - 1, started - 2])
        yield _pairs(lines[crowd], None, None, bands[crowd])
        held, held_band = lines[-3:], bands[-3:]
        before, band_first, near_first, last_band, last_near = line[-1], of_band[-1], of_near[-1], band[-1], near[-1]
    if last_band is not None:
        yield _pairs(np.array([band_first]), None, np.array([last_band]))
        closing = held[held_band == last_band]
        if opened < 3:
            yield _pairs(opening[:opened], None, None, np.full(opened, opening_band))
        if last_band != opening_band and len(closing) < 3:
            yield _pairs(closing, None, None, np.full(len(closing), last_band))


def _pairs(line: np.ndarray, other: np.ndarray | None, band: np.ndarray | None, crowd: np.ndarray | None = None) -> pa.RecordBatch:
    columns = [pa.nulls(len(line), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (line, other, band, crowd)]
    return pa.RecordBatch.from_arrays(columns, ["line", "other", "band", "crowd"])


def _in_bands(different: DataFrame) -> DataFrame:
    """What ``_neighbours`` finds in one pass over the lines of all bands."""
    near = f"bands[(k + 1) % size(bands)] & {(1 << _NEAR_BITS) - 1}"
    spread = different.select("line", "bands", F.posexplode("bands").alias("k", "band")).selectExpr(f"shiftleft(band, {_NEAR_BITS}) | {near} AS place", "line")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _neighbours(_bands_of_places(batch) for batch in batches)

    order = ["place", "line"]
    found = spread.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(work, "line long, other long, band long, crowd long")
    return cut_lineage(found, "band-pairs")


def _bands_of_places(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``band``, ``near`` and ``line`` of rows that hold the first two in one number."""
    place = batch.column("place").to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(place >> _NEAR_BITS), pa.array(place & (1 << _NEAR_BITS) - 1), batch.column("line")], ["band", "near", "line"])


def candidate_pairs(different: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """``line`` and ``other`` for lines worth comparing; the lines of a band are connected over its pairs.

    ``found`` is what ``_in_bands`` gave for the same lines, if that is at hand.
    """
    found = _in_bands(different) if found is None else found
    # one or two rows a partition: where ranges cut a band, its parts are chained
    chained = found.where("band IS NOT NULL").selectExpr("line", "lag(line) OVER (PARTITION BY band ORDER BY line) AS other").where("line != other")
    return cut_lineage(found.where("other IS NOT NULL").select("line", "other").union(chained).distinct(), "line-pairs")


def _texts_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``line`` and ``line_text`` of every line that ``pairs`` names; other texts are hardly ever shuffled."""
    named = pairs.select("line").union(pairs.select("other")).distinct()
    return _line_texts(docs, _wanted(named)).join(named, "line", "left_semi").dropDuplicates(["line"])


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose ``line`` and ``other`` have at least ``similarity``."""
    columns = pairs.columns
    sides = pairs.join(texts.withColumnRenamed("line_text", "left"), "line").join(texts.select(F.col("line").alias("other"), F.col("line_text").alias("right")), "other")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        alike = similarities(batch.column("left"), batch.column("right")) >= similarity
        return batch.select(columns).filter(pa.array(alike))

    return sides.select(*columns, "left", "right").mapInArrow(over_slices("left", work, SLICE_BYTES), pairs.schema)


def _crowded(found: DataFrame, roots: DataFrame) -> DataFrame:
    """``line`` and ``root`` of the lines that share a band with two or more others, not all of them joined yet."""
    banded = found.where("crowd IS NOT NULL").select("line", F.col("crowd").alias("band"))
    rooted = cut_lineage(banded.join(roots.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line")), "busy-lines")
    open_bands = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n")).where("least != most AND n > 2").select("band")
    out = cut_lineage(rooted.join(open_bands, "band", "left_semi").select("line", "root").distinct(), "crowded-lines")
    remove_written(found.sparkSession, rooted)
    return out


def _shingle_counts(lines: DataFrame) -> np.ndarray:
    """How many of the lines hold a shingle, by the first bits of its hash; never too few, but ``_MOST`` at most."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _COUNTER_BITS, np.int32)
        for batch in batches:
            for part in slices(batch, "line_text", SLICE_BYTES):
                np.add.at(seen, _counter(_shingle_sets(part.column("line_text"), SHINGLE)), 1)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["counter", "n"])

    counted = lines.select("line_text").mapInArrow(work, "counter int, n int").groupBy("counter").agg(F.least(F.sum("n"), F.lit(_MOST)).cast("int").alias("n"))
    table = counted.where("n > 1").toArrow()
    out = np.ones(1 << _COUNTER_BITS, np.uint16)
    out[table.column("counter").to_numpy()] = table.column("n").to_numpy()
    return out


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys << np.uint64(64) - _ROW_SHIFT >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _rare_shingles(lines: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of ``lines`` (``line``, ``root``, ``line_text``) that lines with different roots share.

    With shingles in one order for all lines, rare ones first, the first that two similar lines share must leave
    enough places after it in both for all that they have to share.  So a line comes out with its first few shingles:
    ``line``, ``root``, ``shingle``, the line's ``size`` in shingles and the ``places`` left from this one on.  ``main`` is
    the commonest root of the shingle, and ``one`` a line with that root if there are more than ``_BUSY`` of them.
    """
    counts = _shingle_counts(lines)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = _shingle_sets(batch.column("line_text"), SHINGLE)
        row, common = (keys >> _ROW_SHIFT).astype(np.int64), counts[_counter(keys)]
        order = np.lexsort((keys, common, row))
        size = np.bincount(row, minlength=batch.num_rows)
        places = size[row] - np.arange(len(row)) + (np.cumsum(size) - size)[row]
        use = (places >= similarity * size[row] - 1e-6) & (common[order] > 1)
        row, keys, places = row[use], keys[order][use], places[use]
        shingle = (keys << np.uint64(64) - _ROW_SHIFT).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column("line").take(pa.array(row)), batch.column("root").take(pa.array(row)), pa.array(shingle), pa.array(size[row].astype(np.int32)), pa.array(places.astype(np.int32))],
            ["line", "root", "shingle", "size", "places"])

    keys = lines.select("line", "root", "line_text").mapInArrow(over_slices("line_text", work, SLICE_BYTES), "line long, root long, shingle long, size int, places int").repartition("shingle")
    joined, same = Window.partitionBy("shingle", "root"), Window.partitionBy("shingle")
    counted = keys.withColumns({"n": F.count("*").over(joined), "one": F.min(F.struct(F.xxhash64("line", "shingle"), "line")).over(joined)["line"]})
    placed = counted.withColumns({"least": F.min("root").over(same), "last": F.max("root").over(same), "most": F.max(F.struct("n", "root", "one")).over(same)}).where("least != last")
    return placed.select("line", "root", "shingle", "size", "places", F.col("most.root").alias("main"), F.when(F.col("most.n") > _BUSY, F.col("most.one")).alias("one"))


def _rare_shingle_pairs(placed: DataFrame, similarity: float) -> DataFrame:
    """All pairs of lines with different roots that share one of their rarest shingles and can have ``similarity``.

    The shorter line of a pair is looked up by fewer shingles than the longer one.  ``main`` is the commonest root
    of a shingle; lines with this root are compared with the others only.
    """
    share = similarity / (1 + similarity)  # of the sizes of two lines together, what they must have in common
    placed = placed.select("line", "root", "shingle", "size", "places", "main")
    shorter = placed.where(F.col("places") >= 2 * share * F.col("size") - 1e-6).withColumn("apart", F.expr("root != main")).drop("main")
    longer = placed.select(
        "shingle", F.explode(F.expr("IF(root != main, array(true, false), array(true))")).alias("apart"),
        *(F.col(c).alias(f"other_{c}") for c in ("line", "root", "size", "places")))
    met = shorter.join(longer, ["shingle", "apart"]).where("root != other_root AND (size < other_size OR size = other_size AND line < other_line)")
    met = met.where(F.least("places", "other_places") >= share * (F.col("size") + F.col("other_size")) - 1e-6)
    return met.selectExpr("line", "other_line AS other", "root", "other_root").distinct()


def _joined_roots(lines: DataFrame, similarity: float) -> DataFrame:
    """``root`` and ``top`` of the roots of ``lines`` that lines with a smaller root are similar to, directly or over others."""
    texts = lines.select("line", "line_text")
    placed = written = cut_lineage(_rare_shingles(lines, similarity), "rare-shingles")
    tries = placed.where("root != main AND one IS NOT NULL").selectExpr("line", "one AS other", "root", "main AS other_root").distinct()
    first = components(_alike(tries, texts, similarity).select("root", "other_root"))
    for column in ("root", "main"):
        placed = placed.join(first.toDF(column, "top"), column, "left").withColumn(column, F.coalesce("top", column)).drop("top")
    pairs = cut_lineage(_rare_shingle_pairs(placed, similarity), "rare-pairs")
    out = components(_alike(pairs, texts, similarity).select("root", "other_root").union(first)).toDF("root", "top")
    for table in (written, pairs):
        remove_written(lines.sparkSession, table)
    return out


def groups_of_lines(docs: DataFrame, different: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``line`` and ``root`` of the different lines (``line``, ``bands``) joined to a smaller one."""
    spark = docs.sparkSession
    found = _in_bands(different)
    pairs = candidate_pairs(different, found)
    texts = cut_lineage(_texts_of(docs, pairs), "line-texts")
    roots = components(_alike(pairs, texts, similarity))
    crowded = _crowded(found, roots)
    crowded_texts = cut_lineage(crowded.join(texts, "line"), "crowded-texts")
    for table in (found, pairs, texts):
        remove_written(spark, table)
    joined = _joined_roots(crowded_texts, similarity)
    # roots that were joined to others are lines of their own, too
    members = roots.select(F.col("node").alias("line"), "root").union(joined.select("root", "root"))
    out = cut_lineage(members.join(joined, "root", "left").select("line", F.coalesce("top", "root").alias("root")), "line-groups")
    for table in (crowded, crowded_texts):
        remove_written(spark, table)
    return out


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_lines`` and ``repeated`` (numbers of the lines to remove, from 0) per document with lines.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Lines end at line feeds; blank ones
    are not counted or removed.  Lines are alike if their shingles of nine characters, A-Z lower-cased,
    have a Jaccard similarity of at least ``similarity``, directly or over other lines.  ``doc_id`` names a
    document: rows that repeat it count as one, and rows without it are left out.
    """
    spark = docs.sparkSession
    lines = cut_lineage(_line_table(docs), "lines")
    different = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.first("bands").alias("bands"))
    different = cut_lineage(different, "different-lines")
    roots = groups_of_lines(docs, different, similarity)
    grouped = different.select("line", "at").join(roots.union(roots.select("root", "root").distinct()), "line")
    stays = grouped.groupBy("root").agg(F.min("at").alias("stays"))
    gone = grouped.join(stays, "root").where("at != stays").select("line")
    kept = different.select("line", "at").join(gone, "line", "left_anti").selectExpr("at.doc_id", "CAST(NULL AS INT) AS line_no", "at.line_no AS kept")
    places = lines.select("doc_id", "line_no", F.lit(None).cast("int").alias("kept")).union(kept)
    out = places.groupBy("doc_id").agg(F.collect_set("line_no").alias("all"), F.collect_set("kept").alias("kept")).select(
        "doc_id", F.size("all").cast("long").alias("n_lines"), F.sort_array(F.array_except("all", "kept")).alias("repeated"))
    out = cut_lineage(out, "repeated-lines")
    remove_written(spark, lines)
    remove_written(spark, different)
    return out


def _without_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers; a text with null numbers stays as it is."""
    changed = np.flatnonzero(numbers.is_valid().to_numpy(zero_copy_only=False))
    cut = []
    for i in changed.tolist():
        gone = set(numbers[i].as_py())
        cut.append("\n".join(line for k, line in enumerate(texts[i].as_py().split("\n")) if k not in gone))
    mask = np.zeros(len(texts), bool)
    mask[changed] = True
    return pc.replace_with_mask(texts, pa.array(mask), pa.array(cut, texts.type))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; documents of which no line is left go.

    All columns stay.  Texts without lines and rows without ``doc_id`` stay as they are.
    """
    found = repeated_lines(docs, similarity).where(F.size("repeated") > 0).select(F.col("doc_id").alias("__id"), F.col("n_lines").alias("__lines"), F.col("repeated").alias("__repeated"))
    joined = docs.join(found, docs["doc_id"] == found["__id"], "left").where("__id IS NULL OR size(__repeated) < __lines")
    cut = F.arrow_udf(_without_lines, "string")
    return joined.withColumn("text", cut(F.col("text").cast("string"), "__repeated")).select(*(F.col(f"`{c}`") for c in docs.columns))
