"""Operators on tables, with null, empty, repeated and clashing values."""

from __future__ import annotations

import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    byte_bpe,
    char_models,
    decontamination,
    language,
    licenses,
    personal_data,
    quality,
    simhash,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet").withColumnRenamed("source", "spans").cache()


@pytest.fixture(scope="module")
def empty_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_pairs(values: dict[int, int], radius: int) -> dict[int, int]:
    group = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(values, 2):
            if ((values[a] ^ values[b]) & (2**64 - 1)).bit_count() <= radius and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_near_duplicate_groups_equal_all_pairs(spark, radius, monkeypatch):
    chance = random.Random(radius)
    values: dict[int, int] = {}
    for i in range(120):
        value = chance.choice(list(values.values()) or [0]) if chance.random() < 0.7 else chance.getrandbits(64)
        for _ in range(chance.randint(0, 3)):
            value ^= 1 << chance.randrange(64)
        values[i] = value
    firsts = {v: k for k, v in reversed(values.items())}
    nodes = spark.createDataFrame([(simhash._signed(v), k) for v, k in firsts.items()], "fingerprint long, node long")
    found = simhash.connected_components(simhash.near_links(nodes, radius))
    component = {r.node: r.component for r in found.collect()}
    expected = groups_by_pairs({k: v for v, k in firsts.items()}, radius)
    assert {k: component.get(k, k) for k in expected} == expected


def test_near_duplicates_of_odd_rows(spark, odd_rows, empty_rows):
    assert simhash.near_duplicates(odd_rows, 2).count() == odd_rows.count()
    assert simhash.near_duplicates(empty_rows, 2).count() == 0
    rows = [(1, "A b c d", None), (2, "a B c d", None), (2, "a B c d", None), (3, None, None), (4, " ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(df, 2).collect()) == [1, 3]


def test_questions_with_other_values_are_found(spark, empty_rows, odd_rows):
    # made-up questions
    asked = "Then Anna buys 3 apples and 5 pears, so Anna pays 8 dollars in total today."
    rows = [
        (1, f"Well. {asked} So it goes."),
        (2, "Well. Then Ben buys 7 apples and 9 pears, so Ben pays 16 euros in total today."),
        (3, "Well. Then Ben buys 7 apples and 9 pears, so Carl pays 16 euros in total today."),
        (4, None),
        (5, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked), (2, None), (3, "a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1, False), (2, 1, True)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(documents, benchmark).collect()) == [3, 4, 5]
    assert decontamination.find_leaks(empty_rows, benchmark).count() == 0
    assert decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_equal_numbers_can_get_different_values(spark):
    # made-up questions
    asked = "Then Anna buys 3 apples and 3 pears at the market and Anna carries them all home in her new basket today."
    rows = [
        (1, asked.replace("Anna", "Ben").replace("3 apples", "4 apples").replace("3 pears", "7 pears")),
        (2, asked.replace("3 pears", "7 pears")),
        (3, asked.replace("and Anna", "and Carl")),
    ]
    documents = spark.createDataFrame([(k, f"Well. {t}") for k, t in rows], "doc_id long, text string")
    found = decontamination.find_leaks(documents, spark.createDataFrame([(1, asked)], "item_id long, text string"))
    assert sorted((r.doc_id, r.changed) for r in found.collect())[:2] == [(1, True), (2, True)]
    assert {r.doc_id for r in found.collect()} == {1, 2, 3}


def test_long_quotes_are_found_and_short_likenesses_are_not(spark):
    # made-up questions
    long = " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopqrstuvwxyzabcd'[i // 10]}" for i in range(200))
    asked = [(1, long), (2, "What is the capital of France?")]
    rows = [
        (1, "So it says: " + " ".join(long.split()[70:130]) + " and more."),
        (2, "Madrid is the capital of Spain and a large city."),
        (3, "They ask: What is the capital of France? Nobody knows."),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_leaks(documents, spark.createDataFrame(asked, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2)}


def test_languages_of_held_out_rows(spark, small_dir, empty_rows):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.fit_language_model(rows.where("doc_id % 4 <> 2"))
    found = language.identify_languages(rows.where("doc_id % 4 = 2"), model).join(rows, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert language.fit_language_model(empty_rows) is None


def test_character_model_probabilities_add_up(spark):
    rows = spark.createDataFrame([("abab abba", "x"), ("aabb", "x"), ("baba", "y")], "text string, lang string")
    for modified in (False, True):
        counts = char_models.count_grams(rows, 3, char_models.any_characters)
        model = char_models.fit_char_models(counts, 3, char_models.any_characters, modified=modified)
        for context in ("ab", "ba", "  "):
            own = [char_models.code_points(context + c, 1, char_models.any_characters) for c in "ab "]
            total = sum(2.718281828459045 ** model._positions(points)[0] for points in own)
            assert (total <= 1.0001).all() and (total > 0.5).all()


def test_models_beyond_memory_give_the_same_results(spark, small_dir, monkeypatch):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).cache()
    new = spark.createDataFrame([(1, "Ω the ж"), (2, None), (3, "")], "doc_id long, text string")  # made up

    def results():
        judged = {r.row_hash: (r.kept, r.perplexity) for r in quality.judge_quality(rows).collect()}
        model = language.fit_language_model(rows)
        texts = rows.select("doc_id", "text").union(new)
        return judged, sorted(map(tuple, language.identify_languages(texts, model).collect()))

    judged, found = results()
    monkeypatch.setattr(char_models, "MOST_SCORES", 2500)
    judged_again, found_again = results()
    assert {k: v[0] for k, v in judged.items()} == {k: v[0] for k, v in judged_again.items()}
    assert [v[1] for v in judged.values()] == pytest.approx([judged_again[k][1] for k in judged], rel=1e-4)
    assert [(r[0], r[1], r[3]) for r in found] == [(r[0], r[1], r[3]) for r in found_again]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in found_again], rel=1e-3)


def test_quality_of_odd_rows(odd_rows, empty_rows):
    assert quality.judge_quality(odd_rows).count() == odd_rows.count()
    assert quality.judge_quality(empty_rows).count() == 0
    assert quality.drop_low_quality(odd_rows).columns == odd_rows.columns


def test_copies_do_not_narrow_the_band_of_a_language(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang = 'fr'").select("doc_id", "text", "lang")
    alone = {r.doc_id for r in quality.judge_quality(rows).where("kept").collect()}
    copied = rows.where(f"doc_id = {min(alone)}").crossJoin(spark.range(5 * rows.count()))
    copies = copied.select((F.col("id") + 1_000_000).alias("doc_id"), "text", "lang")
    kept = {r.doc_id for r in quality.judge_quality(rows.union(copies)).where("kept").collect()}
    assert len(alone & kept) >= 0.9 * len(alone) > 5


def test_a_language_whose_texts_all_have_signs_is_kept(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang in ('en', 'fr')").select("doc_id", "text", "lang")
    good = {r.doc_id for r in quality.judge_quality(rows).where("kept").collect()}
    # made-up price lists: a sign after every third word
    signs = F.when(F.col("lang") == "fr", F.regexp_replace("text", r"((?:\S+ ){3})", "$1\\$ ")).otherwise(F.col("text"))
    found = quality.judge_quality(rows.withColumn("text", signs)).join(rows.select("doc_id", "lang"), "doc_id").collect()
    french = [r.kept for r in found if r.lang == "fr" and r.doc_id in good]
    assert sum(french) >= 0.9 * len(french) > 5
    assert all(r.perplexity < 20 for r in found if r.lang == "fr" and r.doc_id in good and r.kept)


def test_personal_data_is_masked(spark, odd_rows, empty_rows):
    # made-up address
    rows = [(1, "Write to a.b@example.com now", 5), (2, None, None)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind int"))
    assert sorted(map(tuple, masked.collect())) == [(1, "Write to <email> now", 5), (2, None, None)]
    assert personal_data.find_personal_data(odd_rows).count() == odd_rows.count()
    assert personal_data.find_personal_data(empty_rows).count() == 0


def test_token_files_hold_all_documents_in_order(spark, odd_rows, tmp_path, monkeypatch):
    import os

    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = token_files.encode_texts(odd_rows, path, end_id=2)
    token_files.write_token_files(coded, str(tmp_path / "files"))
    stored = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert sorted(zlib.crc32(r.codes) for r in stored) == sorted(zlib.crc32(r.codes) for r in coded.collect())
    keys = [-1 if r.key is None else r.key for r in stored]
    assert keys == sorted(keys)
    assert [r.start for r in stored] == [0, *itertools.accumulate(r.n_tokens for r in stored)][:-1]


def test_stored_ids_decode_to_their_texts(spark, odd_rows, odd_dir):
    coded = corpus_pipeline.encode(spark, odd_rows, odd_dir).select("doc_id", "decoded_sha256").collect()
    texts = odd_rows.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).collect()
    assert sorted(map(str, map(tuple, coded))) == sorted(map(str, map(tuple, texts)))


def test_other_operators_keep_every_row(odd_rows, empty_rows):
    import os

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for rows in (odd_rows, empty_rows):
        assert byte_bpe.encode_bytes(rows, ranks).count() == rows.count()
        assert licenses.scan_licenses(rows).count() == rows.count()
