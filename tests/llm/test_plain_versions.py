"""Corpus operators against plain Python versions, on random odd texts.

All credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from fleetlens.llm import cascade, leaks, personal, secrets, shards, urls

PIECES = ["a.b+c@mail.example.org", "x@y", "@", "Éa@b-c.d.e", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "٣.1.1.1",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "0000000000000", "+1 (052) 555-0934", "+12", "+44.20.7946.0958",
          "token", "ToKen", "toKen", "ſecret", "SECRET", "api_key", "apikey", "password", ":", "=", "\"", "'",
          "abcdef", "abc", "AKIA" + "Q7" * 8, "AKIA" + "Z" * 15, "0123456789abcdef" * 2, "0123456789abcdef0123456",
          "😀", "日本", "#", "*$%", "<b>", "|", "one two three four five six seven eight nine", "\n", "\n\n", "\t", "\x0b",
          "\x1c", " ", "same line\n", "-", "."]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    random_ = random.Random(8)
    found = ["".join(random_.choice(PIECES) + random_.choice(["", " ", " "]) for _ in range(random_.randrange(90)))
             for _ in range(400)]
    found += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    return dict(enumerate([None, "", " ", *found]))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("plain")
    rows = [(k, t, "en", f"source{k % 5}") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        str(folder / "documents.parquet"))
    return str(folder)


def digest(spans: dict[str, list[tuple[int, int]]]) -> str:
    order = sorted((start, k, end, kind) for k, (kind, found) in enumerate(spans.items()) for start, end in found)
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in order).encode()).hexdigest()


def matches(pattern: str, text: str, keep, flags: int = 0) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text, flags) if keep(m)]


def n_digits(match: re.Match) -> int:
    return len(re.sub("[^0-9]", "", match[0]))


def luhn(match: re.Match) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", match[0])][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_personal_data(spark, root, texts):
    rows = personal.personal_job(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        spans = {
            "email": matches(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, bool),
            "ip": matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text,
                          lambda m: all(int(part) <= 255 for part in m[0].split("."))),
            "card": matches(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 12 <= n_digits(m) <= 19 and luhn(m)),
            "phone": matches(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 9 <= n_digits(m) <= 15)}
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, spans.values())), text
        assert r.base_sha256 == digest(spans), text


def test_secrets(spark, root, texts):
    rows = secrets.secrets_job(spark, root).collect()
    assert len(rows) == len(texts)
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for r in rows:
        text = texts[r.doc_id] or ""
        spans = {"assign": matches(assign, text, lambda m: len(m[2]) >= 6, re.IGNORECASE | re.ASCII),
                 "access": matches("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20),
                 "hex": matches("[0-9a-f]+", text, lambda m: len(m[0]) >= 24)}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, spans.values())), text
        assert r.base_sha256 == digest(spans), text


def test_quality(spark, root, texts):
    rows = cascade.quality_job(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often, repeated = Counter(windows), set()
        for k, window in enumerate(windows):
            if often[window] > 1:
                repeated.update(range(k, k + 8))
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()),
            len(repeated)), text
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_shards(spark, root, texts):
    rows = shards.shards_job(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == list(texts)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(40)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_url_rules(spark):
    random_ = random.Random(4)
    hosts = ["net", "example.net", "EXAMPLE.net", "a.example.net", "notexample.net", "example.com", "x.Example.Com", "org",
             "a.org", "borg", "net.com", ""]
    paths = ["", "/", "/en/", "/en", "/EN/x", "/de/x", "/fr/", "/fr", "?/en/", "#/de/", "/de/?q=://", "/en/#a?b"]
    pages = dict(enumerate([None, "", "example.net/en/", *(
        random_.choice(["http://", "https://", "://"]) + random_.choice(hosts) + random_.choice(paths) for _ in range(300))]))
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    rows = urls.judge_urls(
        spark.createDataFrame([(k, u, "a", "b") for k, u in pages.items()], "page_id long, url string, host string, key string"),
        spark.createDataFrame([], "url string")).collect()
    assert len(rows) == len(pages)
    for r in rows:
        after = (pages[r.page_id] or "").partition("://")[2]
        host = re.match("[^/?#]*", after)[0]
        path = re.match("[^?#]*", after[len(host):])[0]
        fitting = [rule for rule in rules if path.startswith("/" + rule.partition("/")[2]) and
                   f".{host.lower()}".endswith("." + rule.partition("/")[0])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, rule, rules.get(rule, "allow")), pages[r.page_id]


def test_benchmark_leaks(spark):
    random_ = random.Random(6)
    items = {k: [f"{random_.choice('abcdef')}{random_.randrange(9)}" for _ in range(random_.randrange(3, 60))] for k in range(60)}
    docs = {}
    for k in range(300):
        item = list(random_.choice(list(items.values())))
        for _ in range(random_.randrange(4)):
            item[random_.randrange(len(item))] = "other"
        docs[k] = " ".join([*random_.choices("uvwxyz", k=random_.randrange(400)), *item, *random_.choices("uvwxyz", k=9)])

    def shingles(words: list[str]) -> set[tuple[str, ...]]:
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    whole = {k: shingles(text.split()) for k, text in docs.items()}
    expected = {(d, i, len(found & shingles(item))) for i, item in items.items() if shingles(item)
                for d, found in whole.items() if 100 * len(found & shingles(item)) >= 80 * len(shingles(item))}
    rows = [(k, text.upper(), "a", "b") for k, text in docs.items()] + [(None, None, "a", "b")]
    found = leaks.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string, item_id string, shared string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(None, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.shared) for r in found.collect()} == expected
