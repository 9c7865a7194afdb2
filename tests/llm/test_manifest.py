"""The manifest against a plain tree built level by level, without kept hash states."""

import hashlib

from pyspark.sql import functions as F

from tripflow.llm import merkle

# Made-up documents: one source with more rows than a subtree holds, one with a single row, one NULL.
ROWS = [
    *((i, "large", "en" if i % 3 else None, i, f"line {i}\nend" if i % 2 else f"text {i}") for i in range(800)),
    (9000, "single", "de", None, "Größe 日本語 🙂"),
    (9001, None, None, None, None),
    (9002, "", "en", 0, ""),
    (9003, "", "en", 0, "a very long text " * 20000),
    (None, "pair", "en", 1, "no id"),
    (9004, "pair", "en", 1, "repeated"),
    (9004, "pair", "en", 1, "repeated"),
]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, at long, path string, size int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and per leaf its siblings level by level as (left, right)."""
    paths, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        cuts = range(0, len(leaves), 3)
        for cut in cuts:
            for k, members in enumerate(below[cut : cut + 3]):
                for i in members:
                    paths[i].append(("".join(leaves[cut : cut + k]), "".join(leaves[cut + k + 1 : cut + 3])))
        below = [sum(below[cut : cut + 3], []) for cut in cuts]
        leaves = [digest("".join(leaves[cut : cut + 3])) for cut in cuts]
    return leaves[0], paths


def expected(rows, change):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, s or ""))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sources]
    trees = [tree([leaf(r, r[4]) for r in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, paths), top in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            folded = leaf(row, change(row[4]))
            for left, right in path + top:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in path + top))
            found.append((row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


def test_manifest_matches_a_plain_tree(spark):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in ROWS], SCHEMA)
    got = merkle.manifest(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()
    assert sorted(map(tuple, got), key=str) == expected(ROWS, lambda t: t and t.replace("\n", ""))
    assert {r.doc_id for r in got if not r.verified} == {i for i in range(800) if i % 2}


def test_an_unchanged_table_is_verified(spark):
    docs = spark.createDataFrame([(1, None, None, None, "only", None, None, None)], SCHEMA)
    row = merkle.manifest(docs).first()
    assert row.verified and row.root == row.subroot == row.leaf and row.proof_sha256 == digest("")
    assert merkle.manifest(docs.limit(0)).count() == 0
