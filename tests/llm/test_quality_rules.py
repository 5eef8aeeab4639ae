"""Repetition measures against a plain count over word tuples."""

import random
import re
from collections import Counter

from lakeload.llm import quality_rules as qr


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    inside = {}
    for n in (5, 7, 10):
        runs = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
        inside[n] = {i + j for i in range(len(words) - n + 1) if runs[tuple(words[i:i + n])] > 1
                     for j in range(n)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    chars = sum(map(len, words))
    return {"n_words": len(words), "word_chars": chars,
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(inside[5]),
            "coverage_7": sum(len(words[i]) for i in inside[7]) / max(chars, 1),
            "base_failed": len(words) < 10 or 100 * len(inside[5]) > 20 * len(words)}


def test_measures_match_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "é è ê  #", "a b c d e " * 4, "x\ny\nx\n\n\nx "]
    for _ in range(60):
        words = [rng.choice(["a", "b", "çà", "#d", "e*"]) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in qr.repetition_coverage(docs).collect()}
    for i, text in enumerate(texts):
        want = brute(text)
        assert {k: got[i][k] for k in want} == want, text
        assert not (got[i]["kept"] and want["base_failed"])
    assert qr.repetition_coverage(docs.limit(0)).count() == 0


def test_clean_text_is_kept_and_repetition_is_not(spark):
    rng = random.Random(6)
    clean = " ".join(f"word{rng.randrange(5000)}" for _ in range(300))
    line = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, clean), (2, f"{clean} {line}\n{line}\n" + f"{line}\n" * 14), (3, "## ** " + "a# " * 40)],
                                 "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in qr.repetition_coverage(docs).collect()} == {1: True, 2: False, 3: False}
