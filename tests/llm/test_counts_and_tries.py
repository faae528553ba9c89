"""Token counts, source divergence and the conversation trie against plain versions, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from gridsight.llm import common, conversation_trie, source_audit, token_counts

# Bits that the tokenizer treats in different ways when they meet.
BITS = [" ", "  ", "\n", "\t", "'", "'s", "'re", "ll", "a", "Hello", " world", "1", "23", "!", "<|endoftext|>", "<|end", "é", "漢", "😀",
        " ", "_", "\x1c", "͸"]


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(token_counts.vocabulary_path())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_has_the_count_of_its_own_encoding(spark, encode):
    draw = random.Random(3)
    texts = ["".join(draw.choices(BITS, k=draw.randint(0, 9))) for _ in range(400)] + [None, "", "x" * 30_000, "word " * 20_000]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, n_bytes long")
    got = token_counts.with_prefix_tokens(docs.repartition(3), token_counts.vocabulary_path()).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r["doc_id"]] or ""
        ends = range(len(text) + 1) if len(text) < 1000 else [1, 77, 20_001, len(text)]
        assert [r["prefix_tokens"][e] for e in ends] == [encode(text[:e]) for e in ends]
        assert len(r["prefix_tokens"]) == len(text) + 1 and r["n_bytes"] == len(text.encode())
    assert token_counts.with_prefix_tokens(docs.limit(0), token_counts.vocabulary_path()).count() == 0


def test_truncated_texts_are_the_longest_that_fit(spark, encode):
    texts = {1: "One two, three four; five six seven eight.", 2: "short", 3: None, 4: "unbelievably 😀😀😀"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in token_counts.truncated(docs, token_counts.vocabulary_path(), 5).collect():
        text = texts[r["doc_id"]]
        if text is not None:
            longest = max(e for e in range(len(text) + 1) if encode(text[:e]) <= 5)
            assert r["text"] == text[:longest]


def divergence(rows, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        text, lang, source = (x or "" for x in row)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sources[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}
        p, q = {s: shares(counts[lang, s]) for s in names}, shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in names if o != s]
            terms = [(-((p[s][t] - q[t])**2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(out)


def test_source_divergence_equals_a_plain_count(spark):
    draw = random.Random(4)
    words = ["the", "The", "über", "ÜBER", "x1y", "漢字", "don't", "a", "b", "c", "rare"]
    rows = [(" ".join(draw.choices(words[:-1], k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", None]))
            for _ in range(200)]
    rows += [(None, "en", "s1"), ("rare", "en", "s1"), ("12 34", "fr", "s1"), ("no term here thrice", "fr", "s2"), rows[0], ("a " * 50_000, "en", "s9")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, n long").repartition(4)
    assert sorted(map(tuple, source_audit.source_divergence(docs, top_terms=4).collect())) == divergence(rows, 4)
    assert sorted(map(tuple, source_audit.source_divergence(docs, top_terms=4, shard_cells=9).collect())) == divergence(rows, 4)
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def trie(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built, members, children = {}, defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
        for depth in range(len(built[c]) + 1):
            members[built[c][:depth]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(built[c]) == len(node))))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_a_plain_one_however_it_is_cut(spark):
    # Made-up chat turns: few different ones, so that many conversations start alike.
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["Hello.", "Yes", "", None]))
            for c in [*range(0, 60), *range(100, 160), *range(207, 220)] for t in range(draw.choice([0, 1, 2, 3, 9]))]
    rows += [(300 + c, t, "user", f"same {t}") for c in range(80) for t in range(8)] + [(500, t, "user", f"{t}") for t in range(70)]
    rows += [(501, None, "system", "first"), (501, 0, "user", "second"), rows[0], rows[0]]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string").repartition(4)
    built = conversation_trie.with_shared_start(conversation_trie.turn_lists(turns))
    for turns_per_range in (10**6, 150, 10):
        assert sorted(map(tuple, conversation_trie.prefix_trie(built, turns_per_range).collect()), key=str) == trie(rows)
    assert conversation_trie.prefix_trie(built.limit(0)).count() == 0


def test_samples_by_hash_do_not_depend_on_the_shortcut(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "cast(id % 7 as string) as line").repartition(9)
    whole = common.first_by_hash(rows, 200, 0, "line")
    assert len(whole) == 200 and common.first_by_hash(rows, 200, 5000, "line") == whole == common.first_by_hash(rows, 200, 10**9, "line")
    assert common.first_by_hash(rows.limit(0), 200, 0) == []
