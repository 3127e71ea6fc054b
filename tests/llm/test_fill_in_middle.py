"""Fill-in-the-middle forms: plain slices of the text, and exact restoration."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import fill_in_middle as fim


@settings(max_examples=500)
@given(st.text(alphabet="ab<>PSM é𝄞"), st.integers(0, 99), st.integers(0, 99), st.booleans())
def test_blocks_move_and_come_back(text, x, y, suffix_first):
    if any(s in text for s in ("<P>", "<S>", "<M>")):
        return
    a, b = sorted((x % (len(text) + 1), y % (len(text) + 1)))
    output = fim.rearrange(text, a, b, suffix_first)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if suffix_first:
        assert output == f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        assert output == f"<P>{prefix}<S>{suffix}<M>{middle}"
    assert fim.restore(output, "spm" if suffix_first else "psm") == text


@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_rotation_exchanges_blocks(data, x, y):
    a, b = sorted((min(x, len(data)), min(y, len(data))))
    buffer = bytearray(data)
    fim.rotate(buffer, a, b, len(buffer))
    assert bytes(buffer) == data[:a] + data[b:] + data[a:b]


def test_forms_of_odd_rows(spark):
    # made-up texts
    texts = [None, "", "a <S> b", "x" * 500_000, "é", *[f"Text number {i}, with some words." for i in range(400)]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash"), (None, "no key", "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fim.fill_in_middle(df).withColumn("back", fim.restored_text()).collect()
    assert sorted((r.doc_id or -1, r.back) for r in found) == sorted((k or -1, t or "") for k, t, _ in rows)
    assert all((r.form == "plain") == (r.prefix_chars is None) == (r.middle_chars is None) for r in found)
    forms = {r.doc_id: r.form for r in found}
    assert forms[0] == forms[1] == forms[2] == "plain"
    for k, text, _ in rows:
        h = [int(hashlib.sha256(f"1:{'' if k is None else k}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
        if text and "<S>" not in text:
            assert forms[k] == ("plain" if h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm")
            row = next(r for r in found if r.doc_id == k)
            cuts = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
            assert row.form == "plain" or [row.prefix_chars, row.prefix_chars + row.middle_chars] == cuts
    assert fim.fill_in_middle(df.limit(0)).count() == 0
    assert fim.fill_in_middle(df, percent=0).where(F.col("form") != "plain").count() == 0
