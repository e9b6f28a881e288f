"""Toxicity scores on small rows; all texts, insults included, are made up for the tests."""

from __future__ import annotations

import random

from strata.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"  # the last two clash with names used inside


def made_up_rows(seed, size):
    """Texts of random words, a third of them with invented insults, and their labels."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(size):
        words = ["".join(rng.choice("aeioubcdf") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 200))]
        if i % 3 == 0:
            for _ in range(2 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgle", "zorgling", "SNARP", "snarp"]))
        elif i % 3 == 1:
            words.append("zorgle fish")
        texts.append((i, " ".join(words), "x", "y"))
        labels.append((i, int(i % 3 == 0)))
    return texts, labels


def scores(spark, lexicon, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), lexicon).collect()}


def test_folding():
    assert toxicity.folded("An 1D10T, 3 іdіоts & st0p$ 2024!") == " an idiot idiots stop "
    assert toxicity.folded(None) == toxicity.folded("") == toxicity.folded("12 ?!") == "  "


def test_held_out_texts_are_told_apart(spark):
    texts, labels = made_up_rows(1, 600)
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(texts[:400], SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert any(" zorgle".startswith(e.rstrip()) for e in lexicon.weights) and len(lexicon.weights) < 20
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(spark.createDataFrame(texts[400:], SCHEMA), lexicon).collect()}
    wrong = [i for i, label in labels[400:] if got[i] != bool(label)]
    assert len(got) == 200 and len(wrong) <= 10


def test_scores_of_odd_texts(spark):
    lexicon = toxicity.Lexicon(-3.0, {" snarp": 5.0, " zorgle ": 5.0}, ("Zorgle fish",))
    texts = [None, "", "a snarp", "a ѕnаrр", "a 5narps", "zorgles", "zorgle", "one zorgle fish", "snarp " + "word " * 400_000, "snarp " * 100_000]
    got = scores(spark, lexicon, [*texts, texts[2]])
    assert [got[i].matches for i in range(11)] == [0, 0, 1, 1, 1, 0, 1, 0, 1, 100_000, 1]
    assert got[0].score == got[1].score == got[5].score < 0.1 and got[2].score == got[3].score == got[10].score
    assert got[8].score < 0.1 < 0.9 < got[9].score <= 1


def test_empty_tables_and_labels_without_a_value(spark):
    texts = spark.createDataFrame([(1, "snarp", "x", "y"), (1, "snarp", "x", "y"), (None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    for documents, rated in ((texts, labels), (texts, labels.limit(0)), (texts.limit(0), labels)):
        lexicon = toxicity.learn_lexicon(documents, rated)
        assert lexicon.weights == {}
        found = toxicity.score_toxicity(documents, lexicon).collect()
        assert len(found) == documents.count() and all(r.score < 1e-9 for r in found)
