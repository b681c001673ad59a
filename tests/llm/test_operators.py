"""Each corpus operator against a plain version, and on odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import (attention, bpe, cascade, language_model, leaks, near_copies, personal, secrets, shards,
                           token_counts, urls)
from fleetlens.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, node string, kept string"
RANDOM = random.Random(5)
WORDS = ["the", "River", "runs", "past", "mills,", "and", "old", "stones.", "naïve", "Éa", "日本", "x1"]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def table(spark, texts, first=1):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + k, t, "en", f"src{k % 3}", 1, "a", "b", "c") for k, t in enumerate(texts)], DOCS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


OPERATORS = {
    "encode": lambda d: bpe.encoded_digests(d, vocabulary("byte_bpe_50k.json")),
    "quality": cascade.judge_quality,
    "scores": lambda d: language_model.score_documents(d, vocabulary("byte_bpe_50k.tiktoken")),
    "near copies": near_copies.near_copies,
    "personal": personal.find_personal,
    "secrets": secrets.scan_secrets,
    "redacted": secrets.redact_secrets,
    "shards": lambda d: shards.shuffle_into_shards(d, 4),
    "tokens": lambda d: token_counts.count_tokens(d, vocabulary("word_bpe_49k.json")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_row_each(spark, name):
    odd = [(None, "a b c d", None, None, None, None, None, None), (1, None, "en", "s", 1, "", "", ""),
           (2, "", "en", "s", 1, "", "", ""), (3, " \n\t ", None, "s", 1, "", "", ""),
           (4, "same words here again", "en", "s", 1, "", "", ""), (4, "same words here again", "en", "s", 1, "", "", ""),
           (5, "long " * 50_000 + "x" * 50_000, "en", "s", 1, "", "", "")]
    rows = OPERATORS[name](spark.createDataFrame(odd, DOCS)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in odd)
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).count() == 0


def test_encoder_keeps_which_tokens_fit_and_solves_long_words(monkeypatch):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = bpe.BytePairEncoder(file.read())
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    words = ["".join(RANDOM.choice(("th", "er", "in", "é", "tion", "a")) for _ in range(n)) for n in (1, 5, 30, 60, 3000)]
    found = [encoder.encode(f"{w} {w}, {w}!").tolist() for w in words]
    assert found == [library.encode(f"{w} {w}, {w}!", add_special_tokens=False).ids for w in words]
    encoder.forget()
    monkeypatch.setattr(encoder, "_keep_apart", None)  # would fail if it were asked again
    assert [encoder.encode(f"{w} {w}, {w}!").tolist() for w in words] == found


def test_encoding_equals_the_library(spark):
    texts = [prose(40), "it's  two\n spaces ", " a", "<|endoftext|> b", "aaaaaaaaaaa", "1234.5 ..,,", "\u0085x \x1c"]
    texts += ["".join(RANDOM.choice("ab \n'sté1.") for _ in range(50)) for _ in range(60)]
    expected = [x.ids for x in Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).encode_batch(
        texts, add_special_tokens=False)]
    rows = sorted(bpe.encode_documents(table(spark, texts), vocabulary("byte_bpe_50k.json")).collect())
    assert [r.ids for r in rows] == expected
    assert [r.decoded for r in rows] == texts


def test_token_counts_equal_the_library(spark):
    texts = [prose(300), "<|endoftext|>a b", "It's 12 o'clock!", "İstanbul ſ x", prose(5000)]
    expected = [len(x.ids) for x in Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode_batch(
        texts, add_special_tokens=False)]
    rows = sorted(token_counts.count_tokens(table(spark, texts), vocabulary("word_bpe_49k.json")).collect())
    assert [(r.n_tokens, r.n_bytes, r.over_limit) for r in rows] == [
        (n, len(t.encode()), n > 2048) for n, t in zip(expected, texts)]


def test_quality_statistics_and_verdicts(spark):
    clean = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    texts = [clean, clean.replace(" ", " ### "), "one two three four five six seven eight nine ten " * 6, "short",
             " ".join(w for w in clean.split() for _ in range(3))]
    rows = sorted(cascade.judge_quality(table(spark, texts)).collect())
    assert [r.kept for r in rows] == [True, False, False, False, False]
    assert [r.base_failed for r in rows] == [False, False, True, True, False]
    assert rows[2].n_repeat_words == rows[2].n_words == 60
    assert rows[1].n_symbols == 177


def test_rules_are_ordered_by_rejections_per_second(spark):
    def never(text: str, n: int) -> bool:
        return False

    docs = table(spark, ["# # # #"] * 50 + [None])
    assert cascade.order_rules(docs, [never, cascade.too_many_symbols])[1] is never
    assert cascade.order_rules(docs.limit(0), [never]) == [never]


def test_scores_count_words_and_learn(spark):
    texts = [prose(60) for _ in range(150)]
    rows = language_model.score_documents(table(spark, texts), vocabulary("byte_bpe_50k.tiktoken")).collect()
    cut = {k + 1: t.encode().lower().split() for k, t in enumerate(texts)}
    train = {k for k in cut if zlib.crc32(str(k).encode()) % 7 != 2}
    counts = Counter(w for k in train for w in cut[k])
    total, distinct = sum(counts.values()) + len(train), len(counts) + 1
    for r in rows:
        known = [counts[w] for w in cut[r.doc_id]] + [len(train)]
        assert r.held_out == (r.doc_id not in train) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(known), sum(c > 0 for c in known))
        assert math.isclose(r.base_score, sum(math.log10((c + 1) / (total + distinct + 1)) for c in known))
        assert -3 * r.n_tokens < r.score < 0  # at worst one in a thousand for each word of a dozen


def test_held_out_scores_beat_word_frequencies_where_context_tells(spark):
    """Texts of two made-up languages, whose words are only told apart by what stands before them."""
    words = [["red", "house", "water", "green", "light", "stone", "small", "night"],
             ["rouge", "maison", "eau", "vert", "jour", "pierre", "petit", "nuit"]]
    docs = [" ".join(RANDOM.choice(words[k % 2]) for _ in range(80)) for k in range(900)]
    rows = language_model.score_documents(table(spark, docs), vocabulary("byte_bpe_50k.tiktoken")).where("held_out").collect()
    assert len(rows) > 50 and all(r.score > r.base_score + 10 for r in rows)


def test_attention_climbs_along_its_slope():
    by = attention.classes([b" a", b"b", b" C", b"1"], np.array([5, 3, 2, 1, 1]))
    ids, owner = np.array([0, 1, 0, 1, 2, 4] * 40), np.repeat(np.arange(40), 6)
    model = attention.Model.first(by)
    before = attention.run(ids, owner, by, model)[0].mean()
    squares = np.zeros(len(model.table), np.float32)
    for _ in range(30):
        attention.run(ids, owner, by, model, squares)
    chance, begin = attention.run(ids, owner, by, model)
    assert chance.mean() > before + 0.5 and (begin <= 1e-5).all()
    alone = attention.run(ids[:6], owner[:6], by, model)[0]
    assert np.allclose(chance[-6:], alone, atol=1e-4)  # other texts in the window have no say


def test_scores_use_what_was_seen_once_in_a_large_corpus(spark):
    rare = ["".join(RANDOM.choice("bcdfghjklmnpqrstvwxz") for _ in range(9)) for _ in range(300_200)]
    seen, unseen, *training = sorted(range(1, 200), key=lambda k: zlib.crc32(str(k).encode()) % 7 != 2)
    training = [k for k in training if zlib.crc32(str(k).encode()) % 7 != 2]
    rows = [(k, " ".join(rare[n:300_000:len(training)])) for n, k in enumerate(training)]
    rows += [(seen, " ".join(rare[:200])), (unseen, " ".join(rare[300_000:]))]
    score = {r.doc_id: r.score for r in language_model.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), vocabulary("byte_bpe_50k.tiktoken")).collect()}
    assert score[seen] > 0.6 * score[unseen]


def test_near_copies_follow_chains_and_exact_limit(spark):
    words = [f"w{k}" for k in range(203)]
    changed = words[:100] + ["other"] + words[101:]
    twice = changed[:150] + ["more"] + changed[151:]
    texts = [" ".join(twice), " ".join(words), " ".join(changed).upper(), "few words", "FEW  words", prose(50), None]
    # 8 shingles of 9 are shared: 80 of 100 exactly; 7 of 10 are too few
    texts += [" ".join(f"a{k}" for k in range(11)), " ".join(f"a{k}" for k in range(13)),
              " ".join(f"b{k}" for k in range(10)), " ".join(f"b{k}" for k in range(13))]
    groups = {r.doc_id: r.component_id for r in near_copies.near_copies(table(spark, texts)).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(500, 501)], "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(k, 0) for k in range(1, 201)} | {(501, 500)}


def test_leaks_in_long_documents(spark):
    item = " ".join(f"q{k}" for k in range(24))
    near = item.replace("q12", "other")  # loses 5 of 20 shingles
    texts = [prose(3000) + " " + item.upper() + " " + prose(3000), near, item.replace("q1 ", "other "), None]
    items = spark.createDataFrame([(7, item), (7, item), (8, "too few words"), (9, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.shared) for r in leaks.find_leaks(table(spark, texts), items).collect()} == {
        (1, 7, 20), (3, 7, 18)}
    assert leaks.find_leaks(table(spark, texts), items.limit(0)).count() == 0


def test_secrets_live_and_copied(spark):
    live, copied = "0123456789abcdef01234567", "AKIA" + "Q" * 16
    texts = [f'é token = "{live}" x', f"key {copied}", f"key {copied}", f"key {copied}", "secret=token: abcdefgh"]
    rows = sorted(secrets.scan_secrets(table(spark, texts)).collect())
    assert [[(s.kind, s.start, s.end) for s in r.spans] for r in rows] == [
        [("assign", 2, 35), ("hex", 11, 35)], *[[("access", 4, 24)]] * 3, []]
    assert [len(r.live) for r in rows] == [2, 0, 0, 0, 0]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table(spark, texts)).collect()}
    assert clean[1] == 'é token = "[secret]" x' and clean[2] == texts[1]


def test_a_credential_in_many_repositories_of_one_owner_is_an_example(spark):
    copied, live = "AKIA" + "E" * 16, "AKIA" + "L" * 16
    docs = spark.createDataFrame([(k, f"key {copied}", f"lang{k}", "hot") for k in range(6)] + [(9, live, "en", "hot")],
                                 "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    assert [len(rows[k].live) for k in (0, 9)] == [0, 1]
    assert [tuple(rows[k].shared[0]) for k in (0, 9)] == [(1, 6), (1, 1)]
    assert {r.text for r in secrets.redact_secrets(docs).collect()} == {f"key {copied}", "[secret]"}


def test_personal_data_and_disclosing_words(spark):
    texts = [f"{k} call Zorblax today at zo@mail.example.org or +1 (052) 555-0934 soon {prose(9)}" for k in range(5)]
    texts += ["Nobody but Zorblax knows", "4111 1111 1111 1111 and 4111 1111 1111 1112", "10.0.0.255 10.0.0.256",
              "a@b.cc_d@e.ff"] + [prose(30) for _ in range(40)]
    rows = {r.doc_id: r for r in personal.find_personal(table(spark, texts), disclosure=0.9).collect()}
    found = {k: [(s.kind, texts[k - 1][s.start:s.end]) for s in r.base] for k, r in rows.items()}
    assert found[1] == [("email", "zo@mail.example.org"), ("phone", "+1 (052) 555-0934")]
    assert found[7] == [("card", "4111 1111 1111 1111")]
    assert found[8] == [("ip", "10.0.0.255")]
    assert found[9] == [("email", "a@b.cc"), ("email", "_d@e.ff")]
    assert [s.found for s in rows[6].terms] == ["Zorblax"]


def test_words_far_from_rare_values_disclose_too(spark):
    texts = [f"Quillon {prose(60)} write to someone{k}@mail.example.org" for k in range(9)]
    texts += [f"Once{k} {prose(60)}" for k in range(60)] + ["Only once@mail.example.org Seldom"]
    rows = {r.doc_id: r for r in personal.find_personal(table(spark, texts), disclosure=0.9).collect()}
    assert all("Quillon" in [s.found for s in rows[k].terms] for k in range(1, 10))
    assert not any(rows[k].terms for k in range(10, 71))  # one text alone tells nothing of a word


def test_shards_have_exact_sizes(spark):
    rows = shards.shuffle_into_shards(table(spark, [prose(3) for _ in range(103)]), 10).collect()
    places = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(10)}
    assert sorted(map(len, places.values())) == [10] * 7 + [11] * 3
    assert all(p == list(range(len(p))) for p in places.values())


def test_urls(spark):
    pages = spark.createDataFrame(
        [(1, "https://EXAMPLE.net/en/a"), (2, "http://a.net/x"), (3, "http://net"), (4, "https://m.bad.com/p/?b=2&a=1#t"),
         (5, "http://good.com/p"), (6, None), (7, "no url"), (8, "http://notexample.com/de/")], "page_id long, url string")
    listed = spark.createDataFrame([("http://www.BAD.com/p?a=1&b=2&utm_source=x",), (None,)], "url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, listed).collect()}
    assert {k: (r.rule, r.verdict) for k, r in rows.items()} == {
        1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: (None, "allow"), 4: (None, "block"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    assert (rows[1].host, rows[1].path, rows[7].host) == ("example.net", "/en/a", "")
    assert urls.judge_urls(pages, listed.limit(0)).count() == 8


def test_pipeline_removes_rows_without_ids_and_with_repeated_ids(spark, tmp_path):
    item, same, other = (" ".join(f"{c}{k}" for k in range(24)) for c in "qsu")
    docs = spark.createDataFrame([(None, item), (3, item), (3, other), (9, same), (2, same), (2, same), (None, same)],
                                 "doc_id long, text string").coalesce(1)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert Counter(r.doc_id for r in clean.collect()) == {3: 1, 9: 1, 2: 2, None: 1}
    single = corpus_pipeline.one_of_near_copies(spark, docs, str(tmp_path))
    assert Counter(map(tuple, single.collect())) == {(3, item): 1, (3, other): 1, (2, same): 1}


def test_only_found_secrets_are_replaced(spark):
    # made up for the test; the value stands in the text once more, as an ordinary word
    text = "é The secret: chocolate is best. I like chocolates. token=abcdefab0123456789abcdefab0123 end"
    docs = spark.createDataFrame([(1, text, "en", "s", 5, 6), (None, None, "en", "s", 5, 6)],
                                 "doc_id long, text string, lang string, source string, text_hash int, _Text_hash int")
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    assert {tuple(r) for r in clean.collect()} == {
        (1, "é The secret: [secret] is best. I like chocolates. token=[secret] end", "en", "s", 5, 6),
        (None, None, "en", "s", 5, 6)}


def test_many_matches_are_placed_and_masked(spark):
    words = [RANDOM.choice(["é", "word", "a@b.cc", "10.0.0.1"]) for _ in range(1500)]
    text, expected, at = " ".join(words), [], 0
    for w in words:
        if w in ("a@b.cc", "10.0.0.1"):
            expected.append((at, at + len(w)))
        at += len(w) + 1
    found = personal.find_personal(table(spark, [text])).first().base
    assert [(s.start, s.end) for s in found] == expected
    clean = personal.sanitise(table(spark, [text, None])).collect()
    assert {r.text for r in clean} == {text.replace("a@b.cc", "[email]").replace("10.0.0.1", "[ip]"), None}


def test_sanitised_texts_hide_names(spark):
    texts = [f"Quillon {prose(60)} write to someone{k}@mail.example.org" for k in range(9)] + [prose(60) for _ in range(60)]
    clean = {r.doc_id: r for r in personal.sanitise(table(spark, texts), disclosure=0.9).collect()}
    assert len(clean) == 69 and clean[1].source == "src0"
    for k in range(1, 10):  # "write" stands beside addresses only, and isn't a name
        assert clean[k].text == texts[k - 1].replace("Quillon", "[name]").replace(" write ", "  ").replace(
            f"someone{k - 1}@mail.example.org", "[email]")
    assert all(clean[k].text == texts[k - 1] for k in range(10, 70))


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    clean = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    rows = [(1, clean, "en", "s"), (1, clean, "en", "s"), (None, clean + " more", None, None), (2, None, "en", "s"), (3, "", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.withColumn("_row", docs.doc_id).write.parquet(str(tmp_path / "documents.parquet"))
    assert [(r.doc_id, r.n_tokens > 60) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [(1, True)]
    (tmp_path / "none").mkdir()
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
