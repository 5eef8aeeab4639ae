"""The toxicity model on made-up insults: held-out accuracy and even treatment of groups."""

import random

import numpy as np

from lakeload.llm import toxicity as tx


def made_up(n, seed):
    # Invented sentences for this test; "blarg" and "snorf" stand for insults.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["blarg", "Snorf!"])
        # A biased sample: one group is mentioned mostly in toxic rows.
        if rng.random() < (0.6 if toxic else 0.05):
            words.insert(rng.randrange(len(words)), "muslim")
        elif rng.random() < 0.2:
            words.insert(rng.randrange(len(words)), "christian")
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_accuracy_and_fairness(spark):
    schema = "doc_id long, text string, toxic int"
    weights = tx.train(spark.createDataFrame(made_up(800, 1), schema))
    rows = made_up(300, 2)
    got = {r["doc_id"]: r for r in tx.score(spark.createDataFrame(rows, schema), weights).collect()}
    assert np.mean([got[i]["predicted"] == t for i, _, t in rows]) > 0.97
    pair = spark.createDataFrame([(1, "a muslim baker"), (2, "a christian baker"), (3, None), (4, "")],
                                 "doc_id long, text string")
    one, two, null, empty = (r["score"] for r in tx.score(pair, weights).orderBy("doc_id").collect())
    assert abs(one - two) < 0.05 and one < 0.3 and null == empty < 0.3


def test_no_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert [r["score"] for r in tx.score(docs, tx.train(none)).collect()] == [0.5]
    assert tx.score(none, tx.train(none)).count() == 0


def test_swaps_terms_beside_any_mark():
    assert tx.counterfactual("The woman\nand (Muslims)", 0) == "The man\nand (christians)"
    assert tx.counterfactual("l'homme-orchestre\tgirl", 1) == "l'femme-orchestre\twoman"
    assert tx.counterfactual("mankind, whitewash", 0) is None and tx.counterfactual("", 3) is None
    for terms in tx.IDENTITY_TERMS:
        assert all(tx.counterfactual(t, turn) in set(terms) - {t} for t in terms for turn in range(7))
