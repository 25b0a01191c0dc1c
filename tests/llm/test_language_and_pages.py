"""Language identification, page verdicts, vector search and pseudonyms."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermocline.llm import language, pseudonyms, topk, url_filter


@pytest.mark.parametrize("text", ["", "banana bandana", "xyz", "abab abab abab", "nab a ban"])
def test_phrases_are_longest_matches(text):
    samples = (("a", "banana bandana band"), ("b", "abracadabra"))
    m = language.Model(samples)
    got = m.phrases([text])[0][:, 0].tolist()
    for n, (_, sample) in zip(got, samples):
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at:at + size + 1] in sample:
                size += 1
            at, count = at + size, count + 1
        assert n == count


def test_tables_stay_small_for_large_alphabets():
    """Made-up letters: two languages of 20,000 letters each, one of them with thousands of different ones."""
    r = random.Random(4)
    many = "".join(chr(0x4e00 + int(r.paretovariate(0.5)) % 6000) for _ in range(20_000))
    few = "".join(r.choice("abcdefgh ") for _ in range(20_000))
    m = language.Model((("few", few), ("many", many)))
    assert sum(a.nbytes for t in m.tables for a in t) < 16 << 20
    phrases, count = m.phrases([many[500:900], few[500:900], "\U00030123\U00030124"])
    assert phrases[1, 0] < phrases[0, 0] and phrases[0, 1] < phrases[1, 1] and count[2] == 2


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs.filter(held), language.learn(docs.filter(~held)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_texts_without_letters_are_unknown(docs, rows, no_docs):
    found = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        assert (found[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert language.identify(no_docs, language.learn(docs)).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.learn(no_docs)).collect()} == {"und"}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


@pytest.mark.parametrize("url, want", [
    ("https://WWW.Example.com/en/1?q=/x", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
    ("http://a.example.com/en/", ("a.example.com", "/en/", "example.com/en/", "block")),
    ("http://a.example.com/enx", ("a.example.com", "/enx", "com/", "allow")),
    ("http://example.com", ("example.com", "", None, "allow")),
    ("http://b.net/es/#t://y", ("b.net", "/es/", "net/es/", "block")),
    ("http://notnet/es/", ("notnet", "/es/", None, "allow")),
    ("x://casino-win.org/", ("casino-win.org", "/", None, "block")),
    ("x://free-bets.org/", ("free-bets.org", "/", None, "block")),
    ("x://free-free.org/", ("free-free.org", "/", None, "allow")),
    ("x://freedom-essex.org/", ("freedom-essex.org", "/", None, "allow")),
    ("casino", ("", "", None, "block")), ("", ("", "", None, "allow")), (None, ("", "", None, "allow"))])
def test_page_verdicts(spark, url, want):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, verdict string")
    assert tuple(url_filter.judge(pages, RULES).first()) == (1, *want)


@pytest.mark.parametrize("address, want", [
    ("https://ads-track.example.org/", True), ("https://ads.tracker.example.org/", True), ("https://spam-farm.example.org/", True),
    ("https://farm.example.org/", False), ("https://track.example.org/downloads", False)])
def test_advertising_and_spam_addresses(address, want):
    assert url_filter.unwanted(address, url_filter.vocabulary()) == want


def test_vocabulary_from_a_table(spark):
    """Made-up addresses against a list of terms; every verdict equals a plain search for whole terms."""
    r = random.Random(8)
    terms = [("".join(r.choice("abc") for _ in range(r.randrange(1, 4))), r.choice(["strict", "soft", "soft", None])) for _ in range(12)]
    table = spark.createDataFrame([*terms, (None, "strict"), ("", "strict")], "term string, kind string")
    urls = ["".join(r.choice("abcABC.-/") for _ in range(r.randrange(30))) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {x.page_id: x.verdict for x in url_filter.judge(pages, {}, url_filter.vocabulary_of(table), soft_hits=3).collect()}
    strict = {t for t, kind in terms if kind == "strict"}
    for i, url in enumerate(urls):
        words = url.lower().replace("-", ".").replace("/", ".").split(".")
        assert (got[i] == "block") == (bool(strict & set(words)) or len({t for t, _ in terms} & set(words)) >= 3), url
    with pytest.raises(ValueError):
        url_filter.vocabulary_of(table, most=3)


def slow_search(rows, k):
    ok = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = {}
    for q, a in ok:
        if q % 100 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q)[:k]
            out[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return out


@pytest.mark.parametrize("count, kind", [(1500, "random"), (900, "ties"), (5, "random"), (700, "zero"), (1500, "lengths")])
def test_search_is_exact(spark, monkeypatch, count, kind):
    monkeypatch.setattr(topk, "CANDIDATES", 400)
    monkeypatch.setattr(topk, "QUERIES", 5)
    r = random.Random(count)
    value = {"random": lambda: r.uniform(-1, 1), "ties": lambda: r.choice([-0.5, 0.0, 0.5]), "zero": lambda: 0.0,
             "lengths": lambda: r.uniform(-1, 1)}[kind]
    rows = [(i, [value() * (2.0 ** -(i % 9) if kind == "lengths" else 1) for _ in range(8)]) for i in range(count)]
    rows += [(count + 1, None), (count + 2, [None] * 8), (count + 3, [float("nan")] * 8), (100_000, [float("inf")] * 8), (None, [0.5] * 8)]
    v = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, embedding array<float>, score string")
    got = {}
    for x in sorted(topk.search(v, v.filter("vec_id % 100 = 0")).collect()):
        got.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    single = [(i, None if e is None else [None if y is None else np.float32(y) for y in e]) for i, e in rows]
    assert got == {q: b for q, b in slow_search(single, 10).items() if b}
    assert topk.search(v.filter("vec_id < 0"), v.filter("vec_id < 0")).count() == 0


def test_blocks_of_short_vectors_are_skipped(spark):
    groups = topk.blocks_by_length({80: 30, 79: 5, 40: 95, 8: 3, -1: 2}, 40)
    assert groups == [(80, 40, 4), (8, -1, 1)]
    asked = spark.createDataFrame([([2, 0], -5.0), ([2, 0], 4.5), ([2, 0], 2000.0), ([2, 0], 2100.0)], "v array<long>, floor double")
    assert [r[0] for r in asked.select(topk.blocks_in_reach(groups, "v", "floor")).collect()] == [5, 4, 4, 0]


def test_segments_hold_each_posting_once():
    vectors = np.array([[0, 900, -3], [5, 0, 0], [0, 0, 0]], float)
    index = topk.ImpactIndex(np.array([3, 1, 2]), vectors)
    listed = [(d, int(m), v) for lists, _ in index.segments for d, members, values in lists for m, v in zip(members, values)]
    assert listed == [(1, 2, 900.0), (0, 0, 5.0), (2, 2, -3.0)]
    assert index.segments[0][1].tolist() == [5.0, 0.0, 3.0] and index.segments[-1][1].tolist() == [0.0, 0.0, 0.0]


def replaced(spark, texts, key="k"):
    d = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r.text for r in pseudonyms.replace_personal_values(d, key).orderBy("doc_id").collect()]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_values_keep_form_and_links(spark):
    """All values are made up for the test."""
    texts = ["card 4952935900253052.", "4952 9359 0025 3052 again", "mail a.Bc7@mail.example.com, or", "from 97.51.17.173 to 97.51.17.173",
             "+1 (017) 555-7713", "017-555-7713", "born 2001-02-28!", None, "", "nothing here 12"]
    new = replaced(spark, texts)
    assert new[7:] == texts[7:]
    card = re.search(r"\d{16}", new[0]).group()
    assert luhn(card) and card != "4952935900253052" and re.sub(" ", "", new[1][:19]) == card
    assert re.fullmatch(r"mail [a-z]\.[A-Z][a-z]\d@mail\.example\.com, or", new[2]) and new[2] != texts[2]
    a, b = re.fullmatch(r"from ([\d.]+) to ([\d.]+)", new[3]).groups()
    assert a == b != "97.51.17.173" and all(int(x) < 256 for x in a.split("."))
    assert re.sub(r"\D", "", new[4])[1:] == re.sub(r"\D", "", new[5]) != "0175557713"
    assert re.fullmatch(r"born (19|20)\d\d-\d\d-\d\d!", new[6]) and new[6] != texts[6]
    assert replaced(spark, texts[:1], "other")[0] != new[0]


def test_card_numbers_beside_other_numbers(spark):
    """All values are made up for the test."""
    card = "4952935900253052"
    texts = [card, f"{card} 123", "4952 9359 0025 3052 12/27", f"3 {card}", f"12 {card} 7 {card}-99", f"{card} 017-555-7713", f"{card} 97.51.17.173",
             f"{card} 12a", "12 4952 9359 0025 3052", " ".join(["7"] * 9000) + f" {card}"]
    new = replaced(spark, texts)
    other = new[0]
    assert other != card and luhn(other)
    fours = " ".join(other[i:i + 4] for i in range(0, 16, 4))
    assert new[1:5] == [f"{other} 123", f"{fours} 12/27", f"3 {other}", f"12 {other} 7 {other}-99"]
    assert [t.split()[0] for t in new[5:8]] == [other] * 3 and "555-7713" not in new[5] and "97.51.17.173" not in new[6]
    assert new[8] == f"12 {fours}" and new[9].endswith(f" {other}")


def test_european_values(spark):
    """All values are made up for the test."""
    texts = ["2001-02-28", "2001-02-28T10:15:00Z", "28.02.2001.", "28/02/2001", "02/28/2001", "2001/02/28", "on 1.2.2001, 9",
             "+33 6 12 34 56 78", "06 12 34 56 78", "+49 171 1234567", "+34 612 345 678 28.02.2001", "+491711234567",
             "DE89 3704 0044 0532 0130 00 BIC", "GB82WEST12345698765432", "DE88 3704 0044 0532 0130 00", "31.02.2001", "+49 171 1234567 4952935900253052"]
    new = replaced(spark, texts)
    y, m, d = new[0].split("-")
    assert new[0] != texts[0]
    assert new[1:6] == [f"{y}-{m}-{d}T10:15:00Z", f"{d}.{m}.{y}.", f"{d}/{m}/{y}", f"{m}/{d}/{y}", f"{y}/{m}/{d}"]
    assert re.fullmatch(r"on \d+\.\d+\.\d{4}, 9", new[6]) and new[6] != texts[6]
    assert re.fullmatch(r"\+33 \d( \d\d){4}", new[7]) and new[7][4:] == new[8][1:] != texts[8][1:]
    assert re.fullmatch(r"\+49 \d{3} \d{7}", new[9]) and new[9].replace(" ", "") == new[11] != texts[11]
    assert re.fullmatch(rf"\+34 \d{{3}} \d{{3}} \d{{3}} {d}\.{m}\.{y}", new[10]) and "612 345 678" not in new[10]
    for old, value in zip(texts[12:14], (new[12].removesuffix(" BIC"), new[13])):
        plain = value.replace(" ", "")
        assert value[:2] == old[:2] and value not in old and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert new[14:16] == texts[14:16]
    assert new[16].startswith(new[9] + " ") and "4952935900253052" not in new[16]


def test_invalid_values_stay(spark):
    """Made-up numbers that only look like personal ones."""
    texts = ["4952935900253051", "2021-13-40", "999.1.1.1", "1.2.3.4.5", "v1234567890123456789012", "a@b", "x4952935900253052", "1850-01-01"]
    assert replaced(spark, texts) == texts


def test_tables_of_numbers_stay(spark):
    """Made-up tables: years, and numbers of two, three and four digits."""
    r = random.Random(8)
    tables = [" ".join(map(str, range(y, y + 14))) for y in range(1900, 2020, 3)]
    tables += [" ".join(str(r.randrange(10, 10 ** r.choice(sizes))) for _ in range(30)) for sizes in ((2,), (3,), (4,), (2, 3, 4)) for _ in range(60)]
    new = replaced(spark, tables)
    pairs = [p for old, text in zip(tables, new) for p in zip(old.split(), text.split(), strict=True)]
    assert sum(a != b for a, b in pairs) < 0.01 * len(pairs) and new[:40] == tables[:40]


def test_names_in_any_script_are_hidden(spark):
    """Made-up addresses."""
    names = ["\u0438\u0432\u0430\u043d.\u043f\u0435\u0442\u0440\u043e\u0432", "\u5c71\u7530", "J\u00fcrgen", "\u5c71\u7531", "\u5c71\U00020000"]
    new = replaced(spark, [f"to {n}@example.com now" for n in names])
    got = [re.fullmatch(r"to (\S+)@example\.com now", t).group(1) for t in new]
    assert len(set(got)) == len(got) and all(len(a) == len(b) and a != b for a, b in zip(names, got))


def test_very_long_values_do_no_harm(spark):
    """Made-up values of a million parts."""
    texts = ["a@b" + ".c" * 1_000_000, "1." * 1_000_000, "1 " * 1_000_000, "a-" * 1_000_000, "+1" + " 2" * 1_000_000]
    new = replaced(spark, texts)
    assert new[0].endswith("@b" + ".c" * 1_000_000) and new[1:4] == texts[1:4] and len(new[4]) == len(texts[4])


def test_permutations_have_no_collisions(spark):
    d = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("t"), (F.col("id") % 17).alias("a"), F.floor(F.col("id") / 17).alias("b"))
    p = pseudonyms.permuted_pair(F.col("a"), F.col("b"), F.lit(17), F.lit(59), "k", "x")
    got = d.select(pseudonyms.permuted_digits(F.col("t"), "k", "x").alias("d"), p.alias("p"),
                   pseudonyms.permuted_name(F.col("t"), "k", "x").alias("n"), "b").collect()
    assert len({r.d for r in got}) == len({r.n for r in got}) == 1000 and all(len(r.d) == 3 for r in got)
    assert len({tuple(r.p) for r in got}) == 1000 and all(0 <= r.p.a < 17 and 0 <= r.p.b < 59 for r in got)
