"""The dataset manifest against a plain hash tree over the same rows."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gainwood.llm import manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """Root of a list of digests and the (left, right) siblings of each on the way up."""
    paths, level, owners = [[] for _ in leaves], leaves, [[k] for k in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + fanout, len(level))) for k in range(0, len(level), fanout)]
        for run in runs:
            for k in run:
                step = ("".join(level[run.start:k]), "".join(level[k + 1:run.stop]))
                for leaf in owners[k]:
                    paths[leaf].append(step)
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        level = [sha(*[level[k] for k in run]) for run in runs]
    return level[0], paths


def plain_manifest(rows, fanout):
    """{(source, row_id, digest): (subroot, root, path)} of rows (source, row_id, digest)."""
    first = lambda value: (value is not None, value)
    rows = sorted(rows, key=lambda r: (first((r[0] or "").encode() if r[0] is not None else None), first(r[1]), r[2]))
    trees = [(source, list(group)) for source, group in groupby(rows, key=lambda r: r[0])]
    grown = [plain_tree([r[2] for r in group], fanout) for _, group in trees]
    root, upper = plain_tree([subroot for subroot, _ in grown], fanout)
    return [(*row, subroot, root, path + above) for (_, group), (subroot, paths), above in zip(trees, grown, upper, strict=True) for row, path in zip(group, paths, strict=True)]


@pytest.mark.parametrize(("fanout", "sizes"), [(2, {"a": 9, None: 1, "é": 2, "Z": 4}), (3, {"a": 28, "b": 1}), (16, {"x": 17, "": 16, "y": 300}), (4, {"only": 1})])
def test_manifest_equals_a_plain_tree(spark, fanout, sizes):
    rows = [(source, k * 7 % n, sha(str(source), str(k))) for source, n in sizes.items() for k in range(n)]
    rows += [("a", None, sha("no id")), ("a", None, sha("no id"))] if "a" in sizes else []
    table = spark.createDataFrame(rows, "source string, row_id long, digest string").repartition(3)
    extra = table.withColumns({"place": F.lit(1), "tree": F.lit("clash"), "path_": F.lit(2)}).select("source", "row_id", "digest")
    found = manifest.manifest(extra, fanout).withColumns({"proof": manifest.proof_digest(F.col("path")), "folded": manifest.folded(F.col("digest"), F.col("path"))}).collect()
    order = lambda r: tuple(map(str, r))
    got = sorted([(r.source, r.row_id, r.digest, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found], key=order)
    want = sorted(plain_manifest(rows, fanout), key=order)
    assert got == want
    assert {r.folded for r in found} == {want[0][4]}
    assert {r.digest: r.proof for r in found} == {w[2]: sha(*[text for step in w[5] for text in step]) for w in want}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([("s", k, sha(str(k))) for k in range(40)], "source string, row_id long, digest string")
    wrong = manifest.manifest(rows).where(manifest.folded(F.sha2(F.lit("other"), 256), F.col("path")) == F.col("root"))
    assert wrong.count() == 0


def test_no_rows(spark):
    empty = manifest.manifest(spark.createDataFrame([], "source string, row_id long, digest string"))
    assert empty.collect() == []
    assert empty.columns == ["source", "row_id", "digest", "subroot", "root", "path"]


def test_row_digest_tells_null_empty_and_shifted_fields_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "é"), ("1:a", "b"), ("1", "ab")], "a string, b string")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [sha("-", "2:é"), sha("0:", "2:é"), sha("3:1:a", "1:b"), sha("1:1", "2:ab")]
    assert len(set(got)) == 4
    assert rows.select(manifest.lower_ascii(F.lit("AÉZ-a"))).first()[0] == "aÉz-a"
