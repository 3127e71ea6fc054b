"""Operators on single texts, against plain versions of the same rules."""

from __future__ import annotations

import base64
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import byte_bpe, html_text, licenses, personal_data, preferences, quality, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def other_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=500, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t'st12.é\x1c\x85"), st.characters(exclude_categories=["Cs"]))))
def test_byte_bpe_agrees_with_another_tokenizer_and_round_trips(vocabulary, other_tokenizer, text):
    ids, sizes = vocabulary.encode([text])
    assert ids.tolist() == other_tokenizer.encode_ordinary(text)
    assert sizes.tolist() == [len(ids)]
    assert vocabulary.decode(ids).tobytes() == text.encode()


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_ranks_round_trip(ranks):
    found = token_files.unpack(*token_files.pack(np.array(ranks, np.uint32)))
    assert found[: len(ranks)].tolist() == ranks


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda d=digits: 14 <= len(d) <= 19 and personal_data.passes_luhn(d),
                "phone": lambda d=digits: 10 <= len(d) <= 15,
            }
            if right[kind]():
                found.append((m.start(), kind, m.end()))
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[1])))


@settings(max_examples=1000)
@given(st.text(alphabet="a1204.@+-() ", max_size=60))
def test_pattern_spans_equal_plain_patterns(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_check_digit():
    assert personal_data.passes_luhn("4111111111111111")  # a public test number
    assert not personal_data.passes_luhn("4111111111111112")


def test_national_phone_numbers_are_learned_from_international_ones(spark):
    # made-up numbers, among order numbers of as many digits
    texts = [f"Reach us at +1 ({200 + i}) 555-{1000 + i} or so, order {10**11 + 7 * i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit_span_model(rows)

    def found(text):
        return [(kind, text[start:end]) for start, kind, end, _ in personal_data.all_spans(text, model)]

    assert found("phone: 826-555-4081") == [("phone", "826-555-4081")]
    assert found("Call me at 826 555 4081 now") == [("phone", "826 555 4081")]
    assert found("from 2021-05-06 10:30 until 2022, ISBN 978-3-16-148410-0, order 100000000042") == []
    # a candidate may be of any length
    spaced = "(826)" + "-" * 200 + "555-4081"
    assert found(f"at {spaced} now") == [("phone", spaced)]


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=500)
@given(st.text(alphabet="ab \n\t#é\x85", max_size=120))
def test_text_statistics_equal_plain_counts(text):
    assert quality.text_statistics(text) == plain_statistics(text)


def test_statistics_with_many_distinct_words():
    words = [f"w{i}" for i in range(9000)]
    assert quality.text_statistics(" ".join(words + words[:5]))[4] == 10


def test_notices_with_errors_are_found():
    def found(text):
        return {(n[0], n[3]) for n in licenses.find_notices(licenses.license_words(text))}

    assert ("mit", 0) in found("Released under the MIT License.")
    assert ("mit", 2) in found("Some words. Released undr the MIT Licence.")  # misspelt on purpose
    assert found("The house stands under the hill.") == set()
    assert found(None) == set()


def test_notices_of_other_licenses_are_told_apart():
    def labels(text):
        return {n[0] for n in licenses.find_notices(licenses.license_words(text))}

    # made-up sentences
    assert labels("It is released under the BSD license.") == {"bsd"}
    assert labels("It is licensed under the GPL license.") == {"gpl"}
    assert labels("It is released under the ISC license.") == set()
    assert labels("It is licensed under CC BY-SA 4.0 here.") == {"cc-by-sa"}
    assert labels("It is licensed under CC BY-ND 4.0 here.") == set()
    assert labels("Licensed under the GNU General Public License, version 3.") == {"gpl-3"}
    assert labels("Licensed under the GNU General Public License, version 4.") == set()
    assert labels("Licensed undr the Apach License, Version 2.0") == {"apache-2"}  # misspelt on purpose
    assert labels("Released under theMIT Licence") == {"mit"}  # misspelt on purpose


@pytest.mark.parametrize(
    "wrapper", ['div class="content-sidebar-wrap"', 'main class="has-sidebar"', 'article class="social"', "article"]
)
def test_marked_wrappers_keep_their_article(wrapper):
    # made-up page
    inner = "<p>The first paragraph is long enough to be the text of a page by itself, as all can see.</p>"
    if wrapper.startswith("div"):
        inner = f"<p>Menu</p><article>{inner}</article>"
    page = f"""<body><{wrapper}>{inner}</{wrapper.split()[0]}><div class="comments"><article>
    <p>The reader writes that this is the best of all the pages on the web, and it is so.</p></article></div></body>"""
    text = "\n".join(b.text for b in html_text.main_blocks(html_text.page_blocks(page)))
    assert text == "The first paragraph is long enough to be the text of a page by itself, as all can see."


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and you accept them by reading on, as is usual.</div>
    <article><h1>On &amp; off</h1><p>The first paragraph is long enough to be text by itself,
    with <a href="/x">a link</a> and <b>bold words.<br></b> Yes.</p><p>Of.</p><aside>See also the other pages.</aside>
    </article><section id="comments"><p>The reader writes that this is the best of all the pages on the web.</p></section>
    <footer>&copy; nobody</footer></body></html>"""  # made up for the test
    text = "\n".join(b.text for b in html_text.main_blocks(html_text.page_blocks(page)))
    assert text == (
        "On & off\nThe first paragraph is long enough to be text by itself, with a link and bold words. Yes.\nOf."
    )
    assert html_text.page_blocks(None) == html_text.page_blocks("") == []


def test_completions_and_masks():
    # made-up turns
    turns = [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": "Hello"}, {"role": "user", "text": None}]
    text, learned = preferences.render(turns)
    assert [text[m["start"] : m["end"]] for m in learned] == ["Hello" + preferences.END]
    assert preferences.shared_turns(turns, turns[:1] + turns[2:]) == 1
    assert preferences.shared_turns(turns, []) == 0
