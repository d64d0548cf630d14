"""Gradients against finite differences, and held-out accuracy on small made-up texts."""

import random

import numpy as np

from sheaf.llm.language import (LanguageModel, pad_words, predict_languages, text_words,
                                train_language_model)

WORDS = {"en": "the and with from this which would their about there",
         "de": "und nicht der auch werden über können schon wieder zwischen",
         "fr": "les dans avec pour être très après même leurs où"}


def test_backpropagation_through_time():
    model = LanguageModel.new(["a", "b", "c"], 5, np.random.Generator(np.random.PCG64(0)))
    codes, lengths = pad_words([b"abc", b"a", b"hello", b""])
    truth = np.array([0, 1, 2, 1])
    inside = np.arange(codes.shape[1]) < lengths[:, None]

    def loss():
        labels = model.label(codes, lengths)[0].astype(np.float64)
        return -(labels[np.arange(4), :, truth] * inside).sum() / lengths.sum()

    for values, gradient in zip(model.parameters(), model.gradients(codes, lengths, truth)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        held = values[place]
        values[place] = held + 0.01
        above = loss()
        values[place] = held - 0.01
        slope = (above - loss()) / 0.02
        values[place] = held
        assert abs(slope - gradient[place]) < 0.002


def test_predicts_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(3, 30))), lang)
            for i in range(300) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 200"), steps=150)
    odd = spark.createDataFrame([(900, None, "en"), (901, " 12 !", None), (902, "über" * 9000, "de")],
                                docs.schema)
    got = predict_languages(docs.where("doc_id >= 200").union(odd), model).collect()
    by_id = {r.doc_id: r for r in got}
    assert by_id[900].lang_pred == by_id[901].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.lang_pred == r.lang for r in got if r.doc_id < 900]) > 0.97
    assert predict_languages(odd, train_language_model(docs.limit(0))).count() == 3


def test_long_words_are_read_in_pieces():
    assert b"".join(text_words("É" * 100)) == ("é" * 100).encode()


def test_learns_a_language_of_mostly_copies(spark):
    texts = [(f"{word} {i}", "en") for i in range(100) for word in WORDS["en"].split()]
    copies = [(word, "de") for word in WORDS["de"].split()] * 500
    docs = spark.createDataFrame(texts + copies, "text string, lang string")
    assert train_language_model(docs, rows_per_language=20, steps=1).languages == ["de", "en"]
