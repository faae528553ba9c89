"""Words hashed for many texts at once are those that a plain search finds in each."""

import re

import numpy as np
import pyarrow as pa

from gridsight.llm import word_runs
from gridsight.llm.line_dedup import fingerprints

# Made up for the test, with all kinds of white space, empty texts and longer characters.
TEXTS = ["a b a", "", "b\x0b\x1fc  dä", " ", "ä b\r\na b", "ab", "a b a b\n", "c"]


def test_words_and_runs_are_told_apart_by_their_text_alone():
    for type_ in (pa.string(), pa.large_string()):
        words = word_runs.Words(pa.array(["x y", *TEXTS], type_).slice(1))
        plain = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in TEXTS]
        assert np.diff(words.bounds).tolist() == [len(p) for p in plain]
        flat = [w for p in plain for w in p]
        assert len({*zip(flat, words.hashes.tolist())}) == len({*flat}) == len({*words.hashes.tolist()})
        pairs = words.runs(np.arange(len(flat) - 1), 2).tolist()
        assert len({*zip(flat, flat[1:], pairs)}) == len({*zip(flat, flat[1:])}) == len({*pairs})


def test_a_portion_holds_whole_texts(monkeypatch):
    monkeypatch.setattr(word_runs, "BYTES_AT_ONCE", 6)
    parts = [rows["text"].to_pylist() for rows, _ in word_runs.portions(iter([pa.RecordBatch.from_pydict({"text": TEXTS})]))]
    assert len(parts) > 3 and sum(parts, []) == TEXTS


def test_a_copied_passage_has_the_same_fingerprints_wherever_it_stands():
    passage = " ".join(f"p{k}" for k in range(50))
    words = word_runs.Words(pa.array([passage, "q " * 70 + passage, "short"]))
    text, run, a, z = fingerprints(words, 50, 15)
    there = run[(text == 1) & (a <= 70) & (z >= 70)]
    assert run[text == 0].tolist() == there.tolist() and a[0] == z[0] == 0 and not (text == 2).any()
