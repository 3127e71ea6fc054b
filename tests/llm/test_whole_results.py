"""Results on whole texts and tables, against plain versions, and rows that were once lost."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import decontamination, html_text, licenses, preferences, quality, simhash, token_files


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").cache()


def test_perplexity_bands_reject_bad_texts_and_keep_good_ones(spark, data_root, texts):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality.judge_quality(texts).where("not base_failed").join(labels, "doc_id")
    shares = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[0] < 0.2 and shares[1] > 0.98


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_files_equal_the_tokenizer_on_whole_texts(spark, texts, tmp_path, id_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    coded = token_files.encode_texts(texts, path, end_id=2, id_bytes=id_bytes)
    token_files.write_token_files(coded, str(tmp_path / "files"), id_bytes=id_bytes)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    start = 0
    for r, source in zip(found, texts.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(source.text or "", add_special_tokens=False).ids + [2]
        assert (r.key, r.start, r.n_tokens) == (source.doc_id, start, len(ids))
        assert zlib.crc32(r.codes) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_ids_are_stored_in_two_bytes_only_if_all_fit():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_files.id_bytes_for(path, end_id=2) == 2
    assert token_files.id_bytes_for(path, end_id=70_000) == 4


def test_token_files_of_an_empty_table(spark, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(token_files.encode_texts(texts.limit(0), path, end_id=2), str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0


def plain_phrases(text):
    """Places of the three phrases among the words, by comparing every place."""
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    return sorted(
        (i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_phrases_equal_a_plain_search(spark, texts):
    random.seed(6)
    # made-up texts of the phrases' own words
    words = "under the MIT license, apache License version 2 cc BY nc é x".split()
    rows = [(-i - 1, " ".join(random.choices(words, k=60))) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string").union(texts.select("doc_id", "text"))
    found = licenses.scan_licenses(df).join(df, "doc_id").select("text", "notices").collect()
    for r in found:
        assert sorted((n.first, n.label) for n in r.notices if n.phrase) == plain_phrases(r.text or "")


def test_thousands_of_notices_take_seconds():
    begun = time.monotonic()
    words = licenses.license_words("Released undr the MIT Licence here. " * 8000)  # misspelt on purpose
    found = licenses.find_notices(words)
    assert len(found) == 8000 and [n[1] // 6 for n in found] == list(range(8000))
    assert time.monotonic() - begun < 10


def test_texts_that_share_a_key_are_told_apart(spark):
    x, y = "one text with some words in it", "quite another thing that nobody has said"
    df = spark.createDataFrame([(3, x), (5, x), (5, y), (5, y), (None, x), (None, "a third one, without a key")], "doc_id long, text string")
    kept = sorted(map(tuple, simhash.keep_one_of_each(df, 2).collect()), key=str)
    assert kept == sorted([(3, x), (5, y), (None, "a third one, without a key")], key=str)


def test_questions_that_share_an_id_are_all_found(spark):
    # made-up questions
    asked = ["Which of the seven old towers stands behind the small white harbour", "Why does the tired gardener count every single leaf before the winter"]
    benchmark = spark.createDataFrame([(1, q) for q in asked] * 2, "item_id long, text string")
    documents = spark.createDataFrame([(i, f"So: {q}? Yes.") for i, q in enumerate(asked)], "doc_id long, text string")
    found = decontamination.find_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found) == [(0, 1, False), (1, 1, False)]


def test_pages_keep_their_text_without_article_elements(spark, data_root):
    pages = [r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").collect()]

    def text(page):
        return "\n".join(b.text for b in html_text.main_blocks(html_text.page_blocks(page)))

    same = [text(p) == text(re.sub(r"<(/?)(article|main)\b", r"<\1div", p or "")) for p in pages]
    assert sum(same) >= 0.9 * len(same)


def test_a_page_of_many_cells_takes_seconds():
    begun = time.monotonic()
    blocks = html_text.page_blocks("<table>" + "<tr><td>ab</td></tr>" * 100_000 + "</table>")  # made up
    assert len(html_text.main_blocks(blocks)) == 100_000
    assert time.monotonic() - begun < 20


def test_pages_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "<p>Words", "x")], "page_id long, html string, url string")
    found = sorted((r.page_id, r.main_text) for r in html_text.extract_text(df).collect())
    assert found == [(1, ""), (2, ""), (2, ""), (3, "Words")]
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_preferences_of_odd_rows(spark):
    # made-up turns
    hello, bye = {"role": "user", "text": "Hello"}, {"role": "assistant", "text": "Bye"}
    rows = [(1, None, None), (2, [hello, bye], [hello]), (2, [hello, bye], [hello]), (3, [hello], [hello]), (None, [], [bye])]
    turns = "array<struct<role: string, text: string>>"
    df = spark.createDataFrame(rows, f"conv_id long, chosen {turns}, rejected {turns}")
    found = sorted(((r.conv_id or 0, r.n_shared, r.chosen, r.rejected) for r in preferences.format_preferences(df).collect()))
    said = preferences.render([bye])[0]
    assert found == [(0, 0, "", said), (1, 0, "", ""), (2, 1, said, ""), (2, 1, said, ""), (3, 1, "", "")]
    assert preferences.format_preferences(df.limit(0)).count() == 0
