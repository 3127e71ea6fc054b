r"""Document fingerprints: a Merkle tree over the sections and paragraphs of each text.

A text is cut into sections (after blank lines), sections into paragraphs (after
line ends) and paragraphs into phrases: at most four words, and no further than the
end of a sentence. No character is lost, so the pieces joined again are the text.
A phrase's digest is that of its characters; every other node's is that of its
children's digests. Two texts are equal exactly if their roots are, and where they
differ, only the differing branches need to be followed to find the edit.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)(?=[^\n])"
PARAGRAPH_END = r"(?<=\n)(?=[^\n])"
PHRASE = r"\S++\s*+(?:(?<![.!?]\s)\S++\s*+){0,3}+|\s++"


def _digest_of(level: str, children: Column) -> Column:
    """The level's name keeps a node from having the digest of a node elsewhere in the tree."""
    return F.sha2(F.concat(F.lit(level), F.array_join(children, "")), 256)


def document_tree(text: str | Column) -> Column:
    """The tree of a text: ``root`` (64 hexadecimal digits) and ``sections``.

    A section has its ``digest`` and ``paragraphs``, a paragraph its ``digest`` and
    ``phrases`` (digests). A null text is an empty one.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def paragraph(phrases: Column) -> Column:
        return F.struct(_digest_of("paragraph", phrases).alias("digest"), phrases.alias("phrases"))

    def section(paragraphs: Column) -> Column:
        return F.struct(_digest_of("section", paragraphs["digest"]).alias("digest"), paragraphs.alias("paragraphs"))

    def phrases(part: Column) -> Column:
        return F.transform(F.regexp_extract_all(part, F.lit(PHRASE), F.lit(0)), lambda p: F.sha2(p, 256))

    # each level is a transform of its own, so that no digest is computed twice
    sections = F.transform(F.split(text, SECTION_END), lambda s: F.transform(F.split(s, PARAGRAPH_END), phrases))
    sections = F.transform(F.transform(sections, lambda s: F.transform(s, paragraph)), section)
    return F.transform(
        F.array(sections), lambda s: F.struct(_digest_of("text", s["digest"]).alias("root"), s.alias("sections"))
    )[0]


def tree_nodes(tree: str) -> Column:
    """The distinct digests of all nodes of a tree."""
    sections = F.col(tree)["sections"]
    paragraphs = F.flatten(sections["paragraphs"])
    return F.array_distinct(
        F.concat(
            F.array(F.col(tree)["root"]), sections["digest"], paragraphs["digest"], F.flatten(paragraphs["phrases"])
        )
    )


def likeness(a: str, b: str) -> Column:
    """The share of nodes of two trees (see :func:`tree_nodes`) that the other one has too: 1.0 only for equal texts."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def changed_paragraphs(pairs: DataFrame, key: str, old: str = "old", new: str = "new") -> DataFrame:
    """The paragraphs in which two versions of a document differ.

    ``pairs`` has one row for each ``key``, with the trees of both versions. Returns
    ``key``, ``version`` (``old`` or ``new``), and ``section`` and ``paragraph``,
    counted from 1. Documents with equal roots have no rows, and a paragraph that only
    moved is not listed. Sections that both versions share are left out before their
    paragraphs are looked at.
    """
    differing = pairs.where(F.col(old)["root"] != F.col(new)["root"])

    def only(here: DataFrame, there: DataFrame) -> DataFrame:
        return here.join(there.select(key, "digest"), [key, "digest"], "left_anti")

    def sections(tree: str) -> DataFrame:
        rows = differing.select(key, F.posexplode(F.col(tree)["sections"]).alias("section", "node"))
        return rows.select(key, (F.col("section") + 1).alias("section"), "node.*")

    def paragraphs(rows: DataFrame) -> DataFrame:
        rows = rows.select(key, "section", F.posexplode("paragraphs").alias("paragraph", "node"))
        return rows.select(key, "section", (F.col("paragraph") + 1).alias("paragraph"), "node.digest")

    before, after = sections(old), sections(new)
    before, after = paragraphs(only(before, after)), paragraphs(only(after, before))
    named = [
        only(here, there).select(key, F.lit(version).alias("version"), "section", "paragraph")
        for version, here, there in (("old", before, after), ("new", after, before))
    ]
    return named[0].union(named[1])


def fingerprint_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (the root) and ``tree`` of every row of ``df``; rows are never merged."""
    return df.select(key, document_tree(text).alias("tree")).select(key, F.col("tree.root").alias("fingerprint"), "tree")
