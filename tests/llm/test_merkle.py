"""Document trees: equal roots for equal texts only, and edits found in the differing branches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle

# made-up texts
LETTER = "Dear reader.\nThis is the first part. It has two sentences.\n\nThis is the second part.\nIt ends here."
TEXTS = [
    None, "", " ", "\n", "\n\n", "\n\n\n", "a", "a ", " a", "a b", "a  b", "ab", "a\nb", "a\n\nb", "a\n\n\nb", "a. b", "a.b",
    "a b c d e", "a b c d\ne", "é ñ", LETTER, LETTER + " ", LETTER.replace("second", "other"), "x" * 300_000, "w " * 100_000,
]


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(6, "a", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, tree string")
    return merkle.fingerprint_documents(df).cache()


def test_roots_are_equal_for_equal_texts_only(trees):
    found = trees.select("doc_id", "fingerprint").collect()
    assert len(found) == len(TEXTS) + 1
    roots = {r.doc_id: r.fingerprint for r in found}
    assert len(set(roots.values())) == len(TEXTS) - 1  # null is an empty text
    assert roots[0] == roots[1]
    assert len({r.fingerprint for r in found if r.doc_id == 6}) == 1


def test_no_character_is_lost(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS if t], "text string")
    parts = F.flatten(F.transform(F.split("text", merkle.SECTION_END), lambda s: F.split(s, merkle.PARAGRAPH_END)))
    phrases = F.flatten(F.transform(parts, lambda p: F.regexp_extract_all(p, F.lit(merkle.PHRASE), F.lit(0))))
    assert df.where(F.array_join(phrases, "") != F.col("text")).count() == 0


def test_likeness(trees):
    nodes = trees.select("doc_id", merkle.tree_nodes("tree").alias("nodes"))
    letter = nodes.where(f"doc_id = {TEXTS.index(LETTER)}").select(F.col("nodes").alias("letter"))
    near = {r.doc_id: r.near for r in nodes.crossJoin(F.broadcast(letter)).select("doc_id", merkle.likeness("nodes", "letter").alias("near")).collect()}
    own = TEXTS.index(LETTER)
    assert near[own] == 1.0
    assert 0.5 < near[own + 2] < 1.0
    assert all(0.5 < near[k] < 1.0 if k in (own + 1, own + 2) else near[k] < 0.1 for k in near if k != own)


def test_edits_are_found_in_their_branches(spark):
    # made-up edits
    versions = [
        (1, LETTER, LETTER.replace("second", "other")),
        (2, LETTER, LETTER),
        (3, LETTER, "New.\n" + LETTER),
        (4, None, "a"),
    ]
    pairs = spark.createDataFrame(versions, "doc_id long, a string, b string").select(
        "doc_id", merkle.document_tree("a").alias("old"), merkle.document_tree("b").alias("new")
    )
    found = {tuple(r) for r in merkle.changed_paragraphs(pairs, "doc_id").collect()}
    assert found == {(1, "old", 2, 1), (1, "new", 2, 1), (3, "new", 1, 1), (4, "old", 1, 1), (4, "new", 1, 1)}
    assert merkle.changed_paragraphs(pairs.limit(0), "doc_id").count() == 0
