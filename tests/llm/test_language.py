"""Language identification on small texts and on held-out documents."""

from pyspark.sql import functions as F

from paddock.llm import jobs, language
from tests.llm.rows import COLUMNS, odd_rows

SAMPLES = {"en": "the cat and the dog are in the house with the other animals", "de": "der hund und die katze sind in dem haus mit den anderen tieren",
           "es": "el perro y el gato están en la casa con los otros animales"}


def test_learns_from_sentences_and_marks_texts_without_letters(spark):
    profiles = language.learn_profiles(spark.createDataFrame([(t, x) for x, t in SAMPLES.items()] + [(None, "en"), ("abc", None), ("", "zz")], "text string, lang string"))
    assert profiles.languages == ["de", "en", "es"]
    docs = spark.createDataFrame(odd_rows() + [(500, "the house and the cat", None, None), (501, "die katze und der hund", None, None)], COLUMNS)
    got = {(r.doc_id, r.text): r for r in language.identify(docs.withColumn("lang_pred", F.lit(1)), profiles).collect()}
    assert got[500, "the house and the cat"].lang_pred == "en" and got[501, "die katze und der hund"].lang_pred == "de"
    for key in ((40, None), (41, ""), (46, "12 !! ?? 34")):
        assert (got[key].lang_pred, got[key].lang_score) == ("und", 0.0)
    assert all(0 <= r.lang_score <= 1 for r in got.values())


def test_long_texts_are_counted_in_pieces(monkeypatch):
    runs = language._letter_runs("Some words, in a text of some length. " * 20)
    whole = language.ngrams(runs)
    monkeypatch.setattr(language, "_CHUNK", 7)
    assert all((a == b).all() for a, b in zip(whole, language.ngrams(runs), strict=True))


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held = jobs.language_predictions(spark, sf01).filter("held_out").join(truth, "doc_id").filter("lang IS NOT NULL AND lang_pred != 'und'")
    assert held.filter("lang = lang_pred").count() / held.count() > 0.97


def test_nothing_learned_predicts_nothing(spark):
    docs = spark.createDataFrame(odd_rows(), COLUMNS)
    profiles = language.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, profiles).collect()} == {"und"}
