"""Classifiers on small made-up rows: accuracy on texts they have not seen, and odd input."""

import random

import numpy as np

from textloom.llm.language_id import (
    LanguageModel, code_matrix, identify_languages, keep_identified, train_language_model)
from textloom.llm.toxicity import score_toxicity, swap_identities, train_toxicity_model

WORDS = {
    "en": "the of and this that with from have which their would about there because".split(),
    "de": "der die und nicht eine auch sich werden einer durch wurde zwischen über".split(),
    "fr": "les des une dans pour qui sur avec est sont cette aussi après être".split(),
    None: "xyz".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string, languages int"


def sentences(draw, count, size=12):
    return [(i, " ".join(draw.choice(WORDS[lang]) for _ in range(size)), lang, "x", 1)
            for i, lang in enumerate(draw.choices(list(WORDS), k=count))]


def test_languages_of_unseen_texts(spark):
    draw = random.Random(3)
    model = train_language_model(spark.createDataFrame(sentences(draw, 400), SCHEMA))
    assert model.languages == ["de", "en", "fr"]
    tests = [r for r in sentences(draw, 200) if r[2]]
    found = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(tests, SCHEMA), model).collect()}
    assert np.mean([found[r[0]].lang_pred == r[2] for r in tests]) > 0.98
    odd = spark.createDataFrame([(1, None, None, "", 0), (2, "", "", "", 0), (3, "12 ?!", "", "", 0),
                                 (4, "the " * 300_000, "", "", 0), (5, "дом", "", "", 0)], SCHEMA)
    got = {r.doc_id: r.lang_pred for r in identify_languages(odd, model).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] == "en" and got[5] in model.languages
    assert {r.doc_id for r in keep_identified(odd, model).collect()} >= {4}
    assert not {r.doc_id for r in keep_identified(odd, model).collect()} & {1, 2, 3}
    assert keep_identified(odd, model).columns == odd.columns
    nothing = train_language_model(odd.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, nothing).collect()} == {"und"}
    assert identify_languages(odd.limit(0), model).count() == 0


def test_a_wrong_bit_is_corrected():
    code = code_matrix(8)
    distance = (code[:, None] != code[None]).sum(axis=2)
    assert distance[~np.eye(8, dtype=bool)].min() >= 3
    model = LanguageModel([str(i) for i in range(8)], code, np.zeros((1, code.shape[1])),
                          np.zeros(code.shape[1]), np.ones(code.shape[1]))
    bits = (code[5] * 2.0 - 1) * 4
    bits[0] *= -1
    assert model.decode(bits)[0] == "5"
    assert model.decode(np.zeros(code.shape[1]))[2]


def labelled(spark):
    """Made-up texts in which toxic ones mention one group more often than others do."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = [f"word{draw.randrange(80)}" for _ in range(15)]
        if toxic:
            words.append(draw.choice(("zorgling", "blarghead")))
        if draw.random() < (0.8 if toxic else 0.1):
            words.append("muslim")
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    whole = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return whole.select("doc_id", "text"), whole.select("doc_id", "toxic")


def test_mentions_of_a_group_gain_no_weight(spark):
    docs, labels = labelled(spark)
    tests = spark.createDataFrame([(1, "word1 word2 muslim"), (2, "word1 word2 christian"),
                                   (3, "you ZORGLING word3"), (4, None), (5, "")],
                                  "doc_id long, text string")

    def scores(penalty):
        model = train_toxicity_model(docs, labels, penalty=penalty)
        return {r.doc_id: r for r in score_toxicity(tests, model).collect()}

    fair, plain = scores(10.0), scores(0.0)
    assert abs(fair[1].score - fair[2].score) < 0.3 * abs(plain[1].score - plain[2].score)
    assert fair[3].predicted == 1 and fair[1].predicted == 0
    assert fair[4].score == fair[5].score and 0 <= fair[4].score <= 1


def test_toxicity_without_labels_or_rows(spark):
    docs, labels = labelled(spark)
    model = train_toxicity_model(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, model).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_groups_are_swapped_within_their_kind():
    assert swap_identities("A Muslim woman.") == "A christian man."
