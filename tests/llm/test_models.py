"""Quality, language and toxicity: accuracy on texts that the models have not seen."""

import random

import numpy as np
import pytest

from fleetlake.llm import language, quality, toxicity

from .rows import SCHEMA, documents, sentence, with_clashing_columns

ENGLISH = "the house and tree with this from that they have water under green light morning".split()
GERMAN = "das haus und der baum mit diesem von dass sie haben wasser unter grünes licht morgen".split()


def test_languages_and_mixtures(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, w, 40), lang, "s", 0) for i in range(40) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    rows += [(99, None, "en", "s", 0), (98, "?", None, "s", 0)]
    profiles = language.train_profiles(spark.createDataFrame(rows, SCHEMA))
    assert set(profiles) == {"en", "de"}
    mixed = sentence(rng, ENGLISH, 60) + sentence(rng, GERMAN, 40)
    texts = [sentence(rng, ENGLISH, 5), sentence(rng, GERMAN, 5), mixed, None, "", "12 ?!", sentence(rng, GERMAN, 20000)]
    docs = with_clashing_columns(documents(spark, texts))
    found = language.identify_languages(docs, profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "de", "en", "und", "und", "und", "de"]
    assert [sorted(r.lang_shares) for r in found[:4]] == [["en"], ["de"], ["de", "en"], []]
    assert found[2].score == pytest.approx(0.6, abs=0.1) and found[0].score == 1
    kept = language.keep_identified(docs, profiles)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 7]
    assert [r.score for r in kept.collect()] == ["own"] * 4
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_texts_in_unknown_languages_go(spark):
    rng = random.Random(15)
    rows = [(i, sentence(rng, w, 40), lang, "s", 0) for i in range(40) for w, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    profiles = language.train_profiles(spark.createDataFrame(rows, SCHEMA))
    unknown = [
        "все люди рождаются свободными и равными",
        "wszyscy ludzie rodzą się wolni i równi",
        "kaikki ihmiset syntyvät vapaina ja tasavertaisina",
        "人人生而自由在尊严和权利上一律平等",
        "xqzj wvkp qqhd zxnm bvtr plkj",  # made up: random letters
    ]
    known = [sentence(rng, w, n) for w in (ENGLISH, GERMAN) for n in (2, 5, 50)]
    kept = language.keep_identified(documents(spark, unknown + known), profiles)
    assert sorted(r.text for r in kept.collect()) == sorted(known)


def test_clauses_weigh_context():
    weight = lambda *classes: toxicity.clause_weight([(c, 1.0 if c == "insult" else 0.5) for c in classes])
    assert weight("target", "", "insult") > weight("", "insult") > weight("report", "", "insult") > 0
    assert weight("negation", "insult") < weight("insult")
    assert weight("threat") == 0 < weight("threat", "target")
    assert weight("insult", "report", "") < weight("insult") < weight("insult", "target", "")


def test_clauses_are_read_whole():
    model = toxicity.Model(dict.fromkeys(toxicity.INSULTS, 1.0), {})
    total = lambda text: np.expm1(model.features(text, model.automaton())[1])
    assert total("brat " * 400) == 0  # made up: no cut may leave "rat"
    assert total("idiot" + " word" * 500 + " moron") == pytest.approx(2)
    assert total("idiot, said he") < total("idiot") < total("idiot you are")
    long = "You fool. " + "word " * 300 + "kill " + "word " * 300 + "you"
    assert total(long) == pytest.approx(toxicity._THREAT_WEIGHT)


def test_content_features_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(12)
    text = "  go  go\n" + sentence(rng, ["go", "on", "Straße,", "7"], 300) + " \u2003 end"
    whole = quality.content_features(text)
    for block in (1, 2, 7, 100):
        monkeypatch.setattr(quality, "_BLOCK", block)
        assert quality.content_features(text) == pytest.approx(whole)


def test_toxicity_learns_new_insults(spark):
    rng = random.Random(10)
    texts, labels = [], []
    for i in range(200):
        text = sentence(rng, ENGLISH, 40)
        if i % 4 == 0:  # "blorg..." is a made-up insult with changing ends
            text = f"You blorg{rng.choice('aeiou')}x! {text} They are blorg{rng.choice('aeiou')}n."
        texts.append(text)
        labels.append((i + 1, 1, int(i % 4 == 0)))
    docs = documents(spark, texts)
    marks = spark.createDataFrame([*labels, (None, 0, 1), (500, 1, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs.where("doc_id <= 150"), marks)
    found = toxicity.score_toxicity(with_clashing_columns(docs.where("doc_id > 150")), model).collect()
    assert all(r.predicted == labels[r.doc_id - 1][2] for r in found)
    odd = toxicity.score_toxicity(documents(spark, [None, "", "x" * 50_000, "moron " * 5_000]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in odd] == [0, 0, 0, 1] and odd[0].score == odd[1].score
    untaught = toxicity.train(docs, marks.limit(0))
    assert toxicity.score_toxicity(documents(spark, ["you are a stupid idiot"]), untaught).first().predicted == 1


def test_quality_views_teach_each_other(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(300):
        good = i % 3 > 0
        text = sentence(rng, ENGLISH, 50) if good else sentence(rng, ["BUY!!", "$$$", "NOW"], 50)
        rows.append((i, text, "en", "good" if good else "bad", len(text)))
        if i < 120:
            labels.append((i, int(good), 0))
    rows += [(900, None, None, None, None), (901, "", "en", "good", 0)]
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.score_quality(docs, marks).collect()}
    assert len(found) == 302 and all(found[i].keep == (i % 3 > 0) for i in range(300))
    assert all(0 <= r.score <= 1 and not np.isnan(r.score) for r in found.values())
    kept = quality.keep_good(docs, marks)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.keep}
    assert quality.score_quality(docs, marks.where("quality = 1")).where("keep").count() == 302
    assert quality.score_quality(docs.limit(0), marks).count() == 0
