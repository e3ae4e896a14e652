"""Operators that relate documents to each other, to benchmark items and to rules."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from gridlens.llm import components, decontaminate, line_templates, ngram_quality, simhash, url_filter


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, *((7, i) for i in range(200, 260)), (3, 3), (None, 4), (5, None), (9, 8), (9, 8)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {8: 8, 9: 8}
    assert found == expected


def groups_by_force(prints: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprint_links_match_brute_force(spark):
    draw = random.Random(6)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for seed in list(prints):
        for _ in range(6):
            seed ^= sum(1 << bit for bit in draw.sample(range(64), draw.randrange(1, 5)))
            prints.add(seed)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    force = groups_by_force(prints, 3)
    for i, a in enumerate(signed):
        for j, b in enumerate(signed[:i]):
            assert (force[i] == force[j]) == (found.get(a, a) == found.get(b, b))


def test_long_lists_find_the_same_groups(monkeypatch):
    draw = np.random.default_rng(7)
    members = np.unique(draw.integers(0, 1 << 14, 400))
    lists = np.zeros(len(members), np.int64)
    usual = simhash.spanning_links(lists, members, 3)
    monkeypatch.setattr(simhash, "NEIGHBOURS", 10)
    assert [side.tolist() for side in simhash.spanning_links(lists, members, 3)] == [side.tolist() for side in usual]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text), (3, text + "\n"), (4, "Quite another text"), (8, None), (9, ""), (None, "no id"), (4, "Quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((row.doc_id or 0) for row in simhash.keep_one_per_group(docs).collect())
    assert kept == [0, 3, 4, 4, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_line_of_two_documents_stays_in_the_first(spark):
    words = ["".join(pair) for pair in itertools.product("abcdefghijklmnopqrs", repeat=2)]
    passage, *own = (" ".join(words[i : i + 80]) for i in range(0, 320, 80))
    short = "a line of eleven words that two of the documents share"
    rows = [(1, f"{own[0]}\n{passage}\n{short}"), (2, f"{passage}\n{own[1]}\n{short}"), (3, own[2]), (3, own[2])]
    found = line_templates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.text) for row in found) == [rows[0], (2, f"{own[1]}\n{short}"), rows[2], rows[3]]


def test_template_lines_are_dropped_but_for_the_first(spark):
    own = ["alpha beta gamma delta epsilon zeta " + " ".join(f"own{i}x{k}y" for k in "abcdefghijkl") for i in range(5)]
    own = [line.replace("alpha", f"start{chr(97 + i)}") for i, line in enumerate(own)]
    notice = "Page served on {} by the archive of the old town library for all its readers and friends"
    rows = [(i, f"{own[i]}\n{notice.format(2000 + i)}", "x") for i in range(5)] + [(None, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = {row.doc_id: row.text for row in line_templates.drop_repeated_lines(docs).collect()}
    assert found == {0: rows[0][1], **{i: own[i] for i in range(1, 5)}, None: None, 7: ""}


def test_lines_of_one_document_count_once(spark):
    own = [" ".join(f"{word}{'xyz'[i]}" for word in "one two three four five six seven eight".split()) for i in range(3)]
    notice = "printed in the year {} by the press of this town for all its many readers"
    several = "\n".join(notice.format(year) for year in (1901, 1902, 1903))
    rows = [(1, f"{own[0]}\n{several}"), (2, f"{own[1]}\n{own[2]}\n{notice.format(1904)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, line_templates.drop_repeated_lines(docs.union(docs)).distinct().collect())) == rows
    assert line_templates.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_of_very_many_documents_are_dropped(spark):
    own = lambda i: " ".join(f"{word}{chr(97 + i)}" for word in "one two three four five six seven eight nine".split())
    rows = [(i, f"{own(i)}\nAll rights reserved.\nNo\n" + ("See below" if i < 19 else "")) for i in range(25)]
    found = {row.doc_id: row.text for row in line_templates.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: text if i == 0 else text.replace("All rights reserved.\n", "") for i, text in rows}


def test_copies_keep_their_lines(spark):
    text = "\n".join(f"line {chr(97 + i)} of a text that was copied as a whole" for i in range(5))
    docs = spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string")
    assert {row.text for row in line_templates.drop_repeated_lines(docs).collect()} == {text}


def leaks_by_force(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        of_item = words(item_text)
        for start in range(max(1, len(of_item) - 9) if of_item else 0):
            window = of_item[start : start + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


def test_leaks_match_brute_force(spark):
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choice(["the", "of", "É", "a1", "Tree", "x-y"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 2, 3, 9, 10, 14]))) for i in range(12)] + [(3, None), (20, "..."), (None, "only here now")]
    docs = [(i, text(draw.randrange(120)) + (items[i % 12][1] or "")) for i in range(60)]
    docs += [(1, None), (None, "it is ONLY here, now"), (2, ""), (2, "")]
    found = decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = [(i, *leaks_by_force(text, items)) for i, text in docs]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.leaks(spark.createDataFrame(docs, "doc_id long, text string"), nothing).where("n_hit > 0").count() == 0


def test_blocks_follow_aliases_unless_allowed(spark):
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("bad.org", "/ok/", "allow"), ("good.net", "/", "allow")],
                                  "host string, path string, verdict string")
    pages = [(1, "http://www.BAD.org/a?x#y", None), (2, "https://mirror.io/a/", '<link rel="canonical" href="http://www.bad.org/a?x">'),
             (3, "http://good.net/a", '<meta http-equiv=refresh content="0; url=https://mirror.io/a">'),
             (4, "http://bad.org/ok/1", ""), (5, None, None), (6, "no scheme", None), (7, "http://other.io/", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'old' as rule")
    found = url_filter.judge_urls(pages, rules, url_filter.alias_links(pages)).collect()
    assert {row.page_id: (row.rule, row.verdict) for row in found} == {
        1: ("bad.org/", "block"), 2: (None, "block"), 3: ("good.net/", "allow"), 4: ("bad.org/ok/", "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_model_of_trusted_text_sums_to_one_and_tells_noise(spark, monkeypatch):
    draw = random.Random(9)
    speech = [f"w{i}" for i in range(12)]
    rows = [(i, " ".join(draw.choices(speech, k=80)), "en") for i in range(120)]
    rows += [(200 + i, " ".join(f"z{draw.random()}" for _ in range(80)), "en") for i in range(10)] + [(300, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    (words, _), unknown = ngram_quality.fit(docs.limit(60))[0][0], ngram_quality.fit(docs.limit(60))[1]
    assert abs(words.agg({"p": "sum"}).first()[0] + unknown - 1) < 1e-9
    monkeypatch.setattr(ngram_quality, "TRUSTED_DOCUMENTS", 60)
    labels = spark.createDataFrame([(i, 1) for i in range(120)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in ngram_quality.judge_documents(docs, labels).collect()}
    assert sum(kept[i] for i in range(120)) >= 118 and not any(kept[200 + i] for i in range(10)) and kept[300]


def test_few_trusted_documents_still_reject_noise(spark):
    draw = random.Random(10)
    rows = [(f"{lang}{i}", " ".join(draw.choices([f"{lang}{w}" for w in range(12)], k=80)), lang)
            for lang, n in (("en", 30), ("de", 4), ("fr", 2), ("it", 1)) for i in range(n)]
    rows += [(f"noise {lang}", " ".join(f"z{draw.random()}" for _ in range(80)), lang) for lang in ("en", "de", "fr", "it", "nl")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    labels = docs.where("doc_id not like 'noise%'").selectExpr("doc_id", "1 as quality")
    found = {row.doc_id: row for row in ngram_quality.judge_documents(docs, labels).collect()}
    assert all((row.threshold is None) == (row.lang == "nl") for row in found.values())
    rejected = {doc for doc, row in found.items() if not row.kept}
    assert {"noise en", "noise de"} <= rejected <= {"noise en", "noise de", "noise fr", "noise it"}
    assert ngram_quality.judge_documents(docs.limit(0), labels).count() == 0
