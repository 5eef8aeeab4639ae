"""SimHash near-duplicates against a comparison of all pairs."""

import random

import xxhash

from lakeload.llm import simhash_dedup as sd


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    label = {k: k for k in prints}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return {k: root(k) for k in keys}


def test_components_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        words = [rng.choice("abcdefghij") + str(rng.randrange(90)) for _ in range(400)]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(6)):  # near copies, each a few words further away
            words[rng.randrange(400)] = "Changed"
            texts.append("\n".join(words))
    texts += [None, "", " \t", "one", "ONE", "one two", texts[0]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = {r["doc_id"]: r for r in sd.near_duplicates(docs).collect()}
    prints = {i: brute_fingerprint(t) for i, t in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    want = components(prints)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len({want[i] for i in want}) < len(set(texts)) - 5  # near copies do link


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sd.near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert [r["component_id"] for r in sd.near_duplicates(twice).collect()] == [7, 7, 7]


def test_one_centre_holds_thousands_without_pairs(spark):
    # Fingerprints within two bits of each other in one dense group.
    values = sorted({(1 << a) | (1 << b) for a in range(40) for b in range(40)})
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    links = sd.close_links(fps)
    assert links.count() < 70 * len(values)
    from lakeload.operators.graph import connected_components
    assert {r["component"] for r in connected_components(None, links).collect()} == {min(values)}
