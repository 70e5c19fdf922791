"""Language identification: held-out accuracy and texts without a language."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from grantscope.llm.language import identify, train
from grantscope.sources.tables import read_table


def test_held_out_accuracy(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    held_out = F.col("doc_id") % 4 == 0
    found = identify(docs, train(docs.where(~held_out))).where(held_out).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0


def test_texts_without_letters_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, rows string"
    made_up = [(1, "the cat and the dog", "en", None), (2, "der Hund und die Katze", "de", None),
               (3, None, "en", "x"), (4, "12 + 34 ½ ² Ⅳ ①", None, None), (5, "", None, None), (6, "the dog " * 50_000, None, None)]
    docs = spark.createDataFrame(made_up, schema)
    found = {r.doc_id: r for r in identify(docs, train(docs)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = train(docs.where("false"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.where("false"), nothing).count() == 0


def test_unlabelled_documents_stay_in_the_corpus(spark):
    made_up = [(1, "the cat and the dog", None), (2, "Ελλάδα", None), (3, None, None), (4, "12 + 34", None), (5, "", None)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, lang string")
    assert {r.doc_id for r in identify_language(spark, docs, "").collect()} == {1, 2}


def test_a_rare_language_keeps_its_words(spark):
    # Made-up languages: one document in a hundred is in the second, whose words share all letters.
    chance = random.Random(3)
    spell = lambda letters: "".join(chance.choices(letters, k=6))
    common, rare = [spell("abcdefgh") for _ in range(3000)], [spell("abcdefgh") for _ in range(100)]
    texts = [(i, " ".join(chance.choices(common if i % 100 else rare, k=40)), "big" if i % 100 else "small") for i in range(2000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id < 1500"), max_words=100)
    assert len(set(rare) - model.words.rows.keys()) == 0
    found = {r.doc_id: r.lang_pred for r in identify(docs, model).collect()}
    assert all(found[i] == lang for i, _, lang in texts if lang == "small")


def test_scores_by_hand(spark):
    # Made-up texts.  "ab" is known; "abx" backs off to the longest n-grams seen: " ab".
    docs = spark.createDataFrame([(1, "ab ab cd", "x"), (2, "ab ef", "y")], "doc_id long, text string, lang string")
    model = train(docs)
    log = lambda count, total: math.log((count + 0.5) / total)
    known = [log(2, 3 + 1.5) - log(1, 2 + 1.5)]
    # Three-letter n-grams: " ab" and "ab " twice in x and once in y, " cd" and "cd " in x, " ef" and "ef " in y.
    unseen = [log(2, 6 + 3) - log(1, 4 + 3)]
    for text, (odds,) in (("ab", known), ("abx", unseen)):
        assert model.predict(text)[0] == "x"
        assert math.isclose(model.predict(text)[1], 1 / (1 + math.exp(-odds)), rel_tol=1e-5)
