"""Merkle manifest compared with a plain tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rowhouse.llm.dataset_manifest import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, place int"


def joined_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return joined_hash(*values)


def plain_tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree and, for each leaf, the hashes before and after it on every level."""
    paths, nodes = [[] for _ in hashes], [(h, [i]) for i, h in enumerate(hashes)]
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for slot, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(h for h, _ in run[:slot]), "".join(h for h, _ in run[slot + 1 :])))
            parents.append((joined_hash(*[h for h, _ in run]), [leaf for _, leaves in run for leaf in leaves]))
        nodes = parents
    return nodes[0][0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = []
    for source in sources:
        leaves = sorted((row[0], plain_leaf(*row[:5])) for row in rows if row[3] == source)
        groups.append((leaves, *plain_tree([leaf for _, leaf in leaves])))
    root, above = plain_tree([subroot for _, subroot, _ in groups])
    return sorted(
        (doc_id, leaf, subroot, root, joined_hash(*[b + a for b, a in path + upper]))
        for (leaves, subroot, paths), upper in zip(groups, above)
        for (doc_id, leaf), path in zip(leaves, paths)
    )


@pytest.fixture(scope="module")
def rows():
    """Sources of 1, 16, 17 and 300 rows and one without a name; nulls, repeated rows and odd texts."""
    sizes = {None: 3, "": 1, "one": 1, "é": 16, "z": 17, "hot": 300}
    made = [
        (i * 7 % 1000, f"Text {i} É", "en" if i % 3 else None, source, i, "x", 1)
        for source, size in sizes.items()
        for i in range(size)
    ]
    return [*made, made[-1], (5, None, None, "z", None, None, None), (6, "", "", "z", 0, None, None), (7, "a" * 300_000, "", "z", 0, "", 0)]


def test_manifest_equals_a_plain_tree(spark, rows):
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(row[:5]) for row in found) == plain_manifest(rows)
    assert all(row.verified and row.folded_root == row.root for row in found)


def test_only_altered_texts_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest(docs, F.when(F.col("n_chars") == 4, F.lit("other")).otherwise(F.col("text"))).collect()
    altered = sorted(row[0] for row in rows if row[4] == 4)
    assert sorted(row.doc_id for row in found if not row.verified) == altered
    assert sorted(tuple(row[:5]) for row in found) == plain_manifest(rows)


def test_single_row_is_its_own_root(spark):
    row = manifest(spark.createDataFrame([(1, "a", None, None, 1, None, None)], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == joined_hash()


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
