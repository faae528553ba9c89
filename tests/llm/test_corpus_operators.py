"""Corpus operators against plain versions, on small made-up rows with nulls, ties and repeats."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridsight.llm import (fingerprints, licence_scan, line_dedup, main_text, mixing, packing, quality_model,
                           quality_rules, shingle_join, url_rules)

SCHEMA = "doc_id long, text string, source string, n_chars long, size long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Documents of nonsense words: copies, near copies, a shared passage, and odd rows."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    texts = ["\n".join(line(draw.randint(8, 30)) for _ in range(6)) for _ in range(40)]
    passage = line(60)
    texts += [f"{line(30)}\n{passage}\n{line(30)}" for _ in range(5)]
    near = texts[0].split(" ")
    for k in range(6):
        copy = list(near)
        copy[10 * k + 5] = word()
        texts.append(" ".join(copy))
    texts += [texts[1], texts[1].upper(), "x" * 50_000, "one two", "one two", "", " \n\t ", None, "a b c d e",
              "la la la la la la la la la la la la la la la la la la la la la la"]
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, 0, 1, "clash") for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (5, "same id, other text", "s1", 0, 1, "clash")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def test_components_equal_those_of_all_pairs(docs, rows, nothing):
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    lowest = defaultdict(lambda: 10**9)
    for k, r in enumerate(rows):
        lowest[root[k]] = min(lowest[root[k]], r[0])
    want = sorted((r[0], len(sets[k]), lowest[root[k]]) for k, r in enumerate(rows))
    assert sorted(map(tuple, shingle_join.link_documents(docs).collect())) == want
    assert shingle_join.link_documents(nothing).count() == 0


def test_line_dedup_keeps_the_first_copy_only(docs, rows, nothing):
    out = line_dedup.dedup_lines(docs).collect()
    assert len(out) == len(rows) and out[0].__fields__ == docs.columns
    passage = rows[40][1].split("\n")[1]
    assert [r["doc_id"] for r in out if passage in (r["text"] or "")] == [40]
    text = {r["doc_id"]: r["text"] for r in out if r["doc_id"] != 5}
    assert text[10] == rows[10][1] and text[51] == "" and text[58] is None
    assert [r["text"] for r in out if r["doc_id"] == 3] == [rows[3][1]] * 3
    assert line_dedup.dedup_lines(nothing).count() == 0


def nonsense(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def test_passages_go_though_one_of_their_lines_stands_alone_earlier(spark):
    draw = random.Random(5)
    rows = []
    for k in range(30):
        passage = [nonsense(draw, 18) for _ in range(3)]
        rows += [(3 * k, passage[1])] + [(3 * k + n, "\n".join([nonsense(draw, 20), *passage, nonsense(draw, 20)])) for n in (1, 2)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        lines = text.split("\n")
        assert got[doc_id] == (text if doc_id % 3 < 2 else f"{lines[0]}\n{lines[-1]}")


def test_passages_inside_lines_go(spark):
    draw = random.Random(6)
    passage, other = nonsense(draw, 52), [nonsense(draw, 30) for _ in range(6)]
    rows = [(1, f"{other[0]} {passage} {other[1]}"), (2, f"{other[2]}  {passage} {other[3]}\n"), (3, f"{other[4]}\n{passage} {other[5]}"),
            (4, f"{passage} {passage}\n{other[0]}")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: f"{other[2]} {other[3]}\n", 3: f"{other[4]}\n{other[5]}", 4: other[0]}


def test_passages_are_equal_whatever_white_space_they_have(spark):
    draw = random.Random(7)
    table = [nonsense(draw, 8).replace(" ", "\t") for _ in range(12)]
    prose = [nonsense(draw, 20) for _ in range(4)]
    rows = [(1, "\n".join(["first", *table])), (2, "\n".join(["second", *table])),
            (3, "\n".join(["third", *prose])), (4, "\r\n".join(["fourth", *prose, "end"]))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "second", 3: rows[2][1], 4: "fourth\r\nend"}


def test_words_left_equal_those_of_a_plain_search(docs, rows, spark):
    draw = random.Random(9)
    pool = [nonsense(draw, 100).split() for _ in range(12)]
    mixed = [(100 + k, " ".join(w for _ in range(draw.randint(1, 6)) for w in draw.choice(pool)[draw.randint(0, 70):]), None, 0, 1, "") for k in range(80)]
    given = [r for r in rows if r[:2] != (5, "same id, other text")][:-2] + mixed
    first, want = {}, {}
    for doc_id, text, *_ in sorted(given, key=lambda r: r[0]):
        found = WORD.findall(text or "")
        gone = {p for k in range(len(found) - 49) if first.setdefault(tuple(found[k:k + 50]), (doc_id, k)) != (doc_id, k) for p in range(k, k + 50)}
        want[doc_id] = [w for k, w in enumerate(found) if k not in gone]
    assert sum(map(len, want.values())) < 0.9 * sum(len(WORD.findall(r[1] or "")) for r in given)
    got = line_dedup.dedup_lines(spark.createDataFrame(given, SCHEMA)).collect()
    assert {r["doc_id"]: WORD.findall(r["text"] or "") for r in got} == want


def test_quality_statistics(docs, rows, nothing):
    def plain(text):
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k:k + 8])].append(k)
        covered = {p for at in places.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    got = quality_rules.with_statistics(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted((r[0], *plain(r[1])) for r in rows)
    assert quality_rules.with_statistics(nothing).count() == 0


def test_rules_reject_what_the_labels_call_bad(spark):
    rows = [(k, ("word%% " if k % 4 == 0 else "word ") * 25 + str(k), k) for k in range(400)]  # made-up junk marks
    docs = spark.createDataFrame([(k, " ".join(f"{w}{n}x{k}" for n, w in enumerate(t.split())), n) for k, t, n in rows],
                                 "doc_id long, text string, extra long")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(0, 400)], "doc_id long, quality long")
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs, labels).collect()}
    assert kept == {k for k in range(400) if k % 4}
    assert quality_rules.keep_good(docs, labels.limit(0)).count() == 400


def test_mix_meets_its_targets(docs, rows, nothing):
    got = mixing.schedule(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert len(got) == len(rows)
    taken, target, own = Counter(), {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], own[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(own.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * own[s] for s in own)
    mixed = mixing.mix(docs).collect()
    assert sum(len(WORD.findall(r["text"])) for r in mixed) == sum(taken.values())
    assert mixing.mix(nothing).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer
    path = packing.vocabulary_path()
    tokenizer = Tokenizer.from_file(path)
    want = []
    for r in rows:
        ids = tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1]
        for n, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at:at + 4096], "<u4")
            want.append((r[0], n, at, len(part), zlib.crc32(part.tobytes())))
    got = packing.pack(docs, path).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    ends = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) <= -(-sum(ends.values()) // 4096) + 1
    assert packing.pack(nothing, path).count() == 0


def test_fingerprints_and_edits(docs, rows, nothing):
    got = fingerprints.compare_with_edits(docs, fingerprints.entropy_rarity(docs)).collect()
    order = sorted(rows, key=lambda r: (r[0], r[1] or ""))
    want = []
    for k, r in enumerate(order):
        text, after = r[1] or "", order[(k + 1) % len(order)][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        want.append((r[0], len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(tuple(r)[:3] for r in got) == sorted(want)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["fingerprint"] == by_id[51]["fingerprint"]
    assert np.mean([by_id[k]["near_edited"] for k in range(6, 40)]) > 0.3 > np.mean([by_id[k]["near_next"] for k in range(6, 39)])
    assert fingerprints.compare_with_edits(nothing, np.arange(fingerprints.ENTROPY_CLASSES)).count() == 0


def test_url_rules(spark):
    urls = ["http://a.example.org/es/1?x", "HTTPS://EXAMPLE.ORG/en/12", "http://example.org/en/2", "http://x.com/de/",
            "http://com/fr/a#b", "http://xcom/de/1", "http://notexample.org/es/1", "no url", None, "http://", "http://org"]
    want = ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", None, "org/", None, None, None, None]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert all(r["rule"] == want[r["page_id"]] for r in got)
    assert {r["verdict"] for r in got if r["rule"] in ("com/de/", "example.org/es/")} == {"block"}


def test_main_text_on_other_made_up_pages(spark):
    page = ("<body><div id='cookie-banner'>We use cookies.</div><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>A &amp; b"
            "</h1><p>First  <b>bo</b>ld words of the text, and more of them.<p>Second paragraph, a little longer than the first."
            "</article><div class=comments><p>I do not agree with this at all.</p></div><script>var a='<p>no</p>'</script>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A & b First bold words of the text, and more of them. Second paragraph, a little longer than the first.",
                   2: "", 3: ""}


def test_licence_notices(spark, nothing):
    texts = ["intro\nLicensed under the Apache License, Version 2.0.", "He lost his driver's license on the way home", None, "",
             "Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licence_scan.scan_licences(docs).collect()}
    assert [got[k]["family"] for k in range(5)] == ["Apache-2.0", None, None, None, "MIT"]
    assert got[0]["licences"][0]["paragraph"] == 1
    assert licence_scan.scan_licences(nothing).count() == 0


def test_wrapped_licence_headers(spark):
    # Usual headers in made-up files.
    texts = ["/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public"
             " License as published by\n * the Free Software Foundation.\n */\nint main() {}",
             "# All rights reserved.\n#\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted"
             " provided that the following conditions\n# are met:",
             "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(n["paragraph"], n["family"]) for n in r["licences"]] for r in licence_scan.scan_licences(docs).collect()}
    assert got == {0: [(1, "GPL")], 1: [(2, "BSD")], 2: [(0, "CC-BY-NC")]}


def test_every_similar_paragraph_is_classified(spark):
    texts = ["Available under CC-BY 4.0.", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["family"] for r in licence_scan.scan_licences(docs).collect()} == {0: "CC-BY", 1: "MPL-2.0"}
    draw, needed = random.Random(8), licence_scan.needed_words([])
    for known in (w for wordings in licence_scan.NOTICES.values() for w in wordings):
        words = licence_scan.WORD.findall(known.lower())
        for _ in range(200):
            part = " ".join(w for w in words if draw.random() < 0.9)
            if len(licence_scan.grams(part) & licence_scan.grams(known)) >= 0.6 * len(licence_scan.grams(known)):
                assert any(w in part for w in needed)


def test_quality_scores_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    apart = [r for r in quality_model.document_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert all((zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in apart)
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in apart]) > 0.95
