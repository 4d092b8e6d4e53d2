import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tierlake.llm.language_id import (
    LanguageSettings,
    identify_language,
    remove_unidentified,
    train_identifier,
)

COLUMNS = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ri to mu sen ya",
    "bb": "le eau ré que ment oi",
    "cc": "при ве ст но ка ый",
}


def generate_language_text(lang, seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


ROWS = [
    (n, generate_language_text(lang, n), lang) for lang in SYLLABLES for n in range(150)
]


def predict_languages(spark, texts, identifier):
    docs = corpus(spark, enumerate(texts)).orderBy("doc_id")
    return [
        row[0]
        for row in docs.select(identify_language(F.col("text"), identifier)).collect()
    ]


def trigrams(text):
    symbols = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[i : i + 3] for i in range(len(symbols) - 2)]


def reference_cross_entropy(training_texts, text, alphabet_size):
    counts = {
        3: Counter(
            ngram
            for training_text in training_texts
            for ngram in trigrams(training_text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def kneser_ney_probability(ngram):
        if not ngram:
            return 1 / alphabet_size
        order_counts = counts[len(ngram)]
        lower_order_prob = kneser_ney_probability(ngram[1:])
        n_singletons, n_doubletons = (
            list(order_counts.values()).count(n) for n in (1, 2)
        )
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return lower_order_prob
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        ) / sum(context_counts)

    return -np.mean(
        [math.log2(kneser_ney_probability(ngram)) for ngram in trigrams(text)]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        corpus(
            spark,
            [*ROWS, *[(*row, None) for row in edge_case_rows()], (1, None, "zz")],
            COLUMNS,
        )
    )


def test_cross_entropy_matches_reference_kneser_ney(spark):
    training_texts = [generate_language_text("aa", n, 12) for n in range(6)]
    docs = corpus(spark, [(None, text, "aa") for text in training_texts], COLUMNS)
    model = train_identifier(docs, LanguageSettings(order=3, hold_back_one_in=1))
    texts = ["Kari, TOMU!", "1 senya xyz", "é"]
    expected = [
        reference_cross_entropy(training_texts, text, model.alphabet_size)
        for text in texts
    ]
    assert [
        pred.bits for pred in predict_languages(spark, texts, model)
    ] == pytest.approx(expected)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    labelled_texts = [
        (lang, generate_language_text(lang, -n, n))
        for lang in SYLLABLES
        for n in range(3, 200, 4)
    ]
    predictions = predict_languages(
        spark, [text for _, text in labelled_texts], identifier
    )
    assert [pred.lang for pred in predictions] == [lang for lang, _ in labelled_texts]
    assert not any(pred.rejected for pred in predictions) and all(
        0.5 < pred.score <= 1 for pred in predictions
    )
    unknown_predictions = predict_languages(
        spark, [generate_text(1, 30), "Αυτό είναι ελληνικό κείμενο"], identifier
    )
    assert (
        all(pred.rejected and pred.score < 0.1 for pred in unknown_predictions)
        and np.median([pred.score for pred in predictions]) > 0.99
    )


def test_scores_entire_text_spanning_multiple_blocks(spark, identifier):
    (prediction,) = predict_languages(
        spark,
        [
            f"{generate_language_text('aa', 1)} " * 6_500
            + f"{generate_language_text('bb', 1)} " * 20_000
        ],
        identifier,
    )
    assert prediction.lang == "bb" and prediction.n_symbols > 10_000_000


def test_pruned_models_respect_max_grams_and_stay_normalized(spark):
    pruned = train_identifier(
        corpus(spark, ROWS, COLUMNS), LanguageSettings(max_grams=240)
    )
    assert sum(len(model.discounted.hashes) for model in pruned.models) <= 240
    alphabet = sorted(set(" ".join(SYLLABLES.values())))
    ngrams = np.array(
        [[ord(char) for char in f" ka{last_char}"] for last_char in alphabet], np.uint32
    )
    assert [
        model.probabilities(ngrams, len(alphabet)).sum() for model in pruned.models
    ] == pytest.approx([1, 1, 1])


def test_prunes_and_warns_only_when_total_size_exceeds_max_grams(spark, caplog):
    docs = corpus(
        spark, [(1, generate_text(1, 300), "large"), (2, "ab ab ba", "small")], COLUMNS
    )

    def get_model_sizes(**overrides):
        trained = train_identifier(docs, LanguageSettings(**overrides))
        return [len(model.discounted.hashes) for model in trained.models]

    unpruned_sizes = get_model_sizes()
    assert (
        get_model_sizes(max_grams=sum(unpruned_sizes)) == unpruned_sizes
        and "dropped" not in caplog.text
    )
    large_size, small_size = get_model_sizes(max_grams=sum(unpruned_sizes) - 1)
    assert (
        large_size < unpruned_sizes[0]
        and small_size == unpruned_sizes[1]
        and f"dropped {unpruned_sizes[0] - large_size} grams" in caplog.text
    )
    assert LanguageSettings().max_grams is None


def test_texts_without_letters_are_undetermined_and_removed(spark, identifier):
    predictions = predict_languages(
        spark, [text for _, text in edge_case_rows()[:4]], identifier
    )
    assert {(pred.lang, pred.score, pred.rejected) for pred in predictions} == {
        ("und", 0.0, True)
    }
    assert identifier.languages == ("aa", "bb", "cc")
    identified_df = remove_unidentified(
        corpus(
            spark,
            [*[(None, generate_language_text("aa", 1))] * 2, *edge_case_rows()[:5]],
        ),
        identifier,
    )
    assert [row.doc_id for row in identified_df.collect()] == [None, None]
    assert_preserves_other_columns(identified_df)


def test_language_is_undetermined_without_training_data(spark):
    assert (
        predict_languages(
            spark, ["some words"], train_identifier(corpus(spark, [], COLUMNS))
        )[0].lang
        == "und"
    )
