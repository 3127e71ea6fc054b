"""Token alignment against plain intersections of token ends."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.pretokens import byte_level_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(*FILES)


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_level_tokens(a)


def plain_groups(tokenizers, text):
    """Groups of ids between the token ends that both whole-text encodings share; None if they lose bytes."""
    a, b, bytes_a = tokenizers
    spaced = (" " + text).encode()
    coded = []
    for ids, token in (
        (a.encode(" " + text, add_special_tokens=False).ids, bytes_a.__getitem__),
        (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
         else b.id_to_piece(i).replace("▁", " ").encode()),
    ):
        if b"".join(map(token, ids)) != spaced:
            return None
        at, ends = 0, {}
        for i, x in enumerate(ids):
            at += len(token(x))
            ends[at] = i + 1
        coded.append((ids, ends))
    (ids_a, ends_a), (ids_b, ends_b) = coded
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append((ids_a[i : ends_a[end]], ids_b[j : ends_b[end]]))
        i, j = ends_a[end], ends_b[end]
    return groups


def as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@settings(max_examples=600, deadline=None)
@given(
    st.text(
        alphabet=st.one_of(
            st.sampled_from(" \n\r\t've12.é\x1c\x85　▁;{}(<s>|=-"), st.characters(exclude_categories=["Cs"])
        )
    )
)
def test_groups_equal_shared_ends_of_whole_texts(aligner, tokenizers, text):
    found = aligner.align([text])[0]
    assert found.groups == as_text((plain_groups(tokenizers, text) or []) if text else [])


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_cuts_are_those_in_both_rows(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    groups = alignment.shared_groups(a, b)
    assert [a[g[1] - 1] for g in groups] == [b[g[3] - 1] for g in groups] == sorted(set(a) & set(b))
    assert [g[0] for g in groups] == [0, *(g[1] for g in groups)][:-1]
    assert [g[2] for g in groups] == [0, *(g[3] for g in groups)][:-1]


def test_a_long_text_without_spaces(aligner):
    found = aligner.align(["ab" * 100_000])[0]
    assert found.n_a > 0 and found.groups.count("|") > 0


@pytest.mark.parametrize("most_pairs", [0, 1_000_000])
def test_counts_of_links(spark, tokenizers, most_pairs):
    # made-up sentences
    texts = ["The thorough thought", "the thorough and the thorough", "A thorough ▁ text", None, "", "Thoughts", "Thoughts"]
    df = spark.createDataFrame([(i % 6, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    aligned = alignment.align_tokenizers(df, *FILES)
    found = alignment.add_link_counts(aligned, alignment.link_counts(aligned), most_pairs).collect()
    links = [
        Counter((x, y) for a, b in ((plain_groups(tokenizers, t) if t else None) or []) for x in a for y in b) for t in texts
    ]
    rows = Counter(pair for own in links for pair in own)
    most = Counter()
    for (a, _), n in rows.items():
        most[a] = max(most[a], n)
    expected = [
        (i % 6, sum(own.values()), sum(n for p, n in own.items() if rows[p] == most[p[0]]), sum(n * rows[p] for p, n in own.items()))
        for i, own in enumerate(links)
    ]
    assert sorted((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in found) == sorted(expected)


def test_alignment_keeps_every_odd_row(spark, odd_dir):
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("groups", F.lit(1))
    for rows in (odd, odd.limit(0)):
        aligned = alignment.align_tokenizers(rows, *FILES)
        assert alignment.add_link_counts(aligned, alignment.link_counts(aligned)).count() == rows.count()
