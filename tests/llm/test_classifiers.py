"""Tests for training, scoring and persistence of the quality and language classifiers."""

import numpy as np
import pytest

from martsmith.llm.boosting import Boosting
from martsmith.llm.language import Landmarks, LanguageModel, NgramMatrix
from martsmith.llm.quality import QualityClassifier
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, generate_prose
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"
EXAMPLES_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def rings():
    samples = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.hypot(samples[:, 0], samples[:, 1]) > 1.2).astype(int)
    return Boosting().fit(samples[:3000], labels[:3000]), samples[3000:], labels[3000:]


def test_boosting_learns_nonlinear_boundary(rings):
    forest, samples, labels = rings
    assert np.mean((forest.probability(samples) > 0.5) == labels) > 0.97


def test_vectorized_prediction_matches_per_tree_traversal(rings):
    forest, samples, _ = rings
    for sample, probability in zip(samples[:20], forest.probability(samples[:20])):
        margin = forest.prior
        for feature, threshold, leaf in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if sample[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def generate_quality_sample(seed):
    """Generate synthetic prose, or low-quality text when ``seed`` is a multiple of three."""
    text = generate_prose(seed, 30 + seed % 50)
    low_quality = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text[:6] * 50,
    ]
    return low_quality[seed // 3 % 3] if seed % 3 == 0 else text


def test_quality_filter_generalizes_to_unlabelled_documents():
    docs = make_docs(
        [
            *((n, generate_quality_sample(n)) for n in range(300)),
            (1, generate_quality_sample(1)),
            (None, generate_quality_sample(2)),
        ]
    )
    labels = [
        *((n, int(n % 3 > 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    filtered = QualityClassifier.fit(
        docs, make_df(LABELS_SCHEMA, labels), max_rows=150
    ).keep_good(docs)
    assert filtered.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered.collect()} == {
        None,
        *(n for n in range(300) if n % 3),
    }


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(0, 1), (7, 1)], 0.6, 1), ([(1, 0)], 0, 0.3)],
)
def test_scores_edge_case_texts_with_few_or_no_labels(labels, low, high):
    docs = make_docs(enumerate(EDGE_CASE_TEXTS))
    classifier = QualityClassifier.fit(docs, make_df(LABELS_SCHEMA, labels))
    assert all(
        low <= score <= high for (score,) in docs.select(classifier.score()).collect()
    )


def test_kernel_matches_ngram_overlap_and_primal_weights():
    texts = ["banana band", "bandana", "été", ""]
    ngrams = [
        {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    expected = [[len(a & b) / np.sqrt(len(a) * len(b)) for b in ngrams] for a in ngrams]
    ngram_matrix = NgramMatrix([text.upper().encode() for text in texts], longest=3)
    landmarks = Landmarks(ngram_matrix.rows())
    np.testing.assert_allclose(landmarks.kernel(ngram_matrix.rows()), expected)

    coefficients = np.arange(8.0).reshape(4, 2)
    scores = ngram_matrix @ landmarks.gram_weights(coefficients)
    np.testing.assert_allclose(scores, expected @ coefficients, rtol=1e-5)


def test_detects_common_and_rare_languages_in_unseen_texts():
    # Synthetic languages defined by their alphabets, two of which overlap.
    alphabets = {"aa": "abcdefghij", "bb": "defghijklm", "cc": "абвгдежз"}
    langs = ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 2
    examples = [
        (n, generate_prose(n, 30, alphabets[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    examples += [examples[-1], (None, "abc", "aa")]
    examples += [(1, None, "dd"), (2, "12", "dd"), (3, "z", None)]
    model = LanguageModel.fit(
        make_df(EXAMPLES_SCHEMA, examples), max_rows=150, landmarks=45
    )
    assert model.languages == ["aa", "bb", "cc"]

    expected = {
        generate_prose(1000 + n, 12, alphabets[lang]): lang
        for n in range(9)
        for lang in alphabets
    }
    expected |= {None: "und", "": "und", "12 ×€ \U0001f600": "und"}
    expected["1 " * 50_000 + generate_prose(0, 12, alphabets["cc"])] = "cc"
    predictions = (
        make_docs(enumerate(expected)).select("text", model.predict()).collect()
    )
    assert {text: pred.lang for text, pred in predictions} == expected
    assert all(
        (pred.score > 0) == (pred.lang != "und") and pred.score <= 1
        for _, pred in predictions
    )


def test_language_is_undetermined_without_training_data():
    model = LanguageModel.fit(make_df(EXAMPLES_SCHEMA, []))
    predictions = (
        make_docs(enumerate(EDGE_CASE_TEXTS)).select(model.predict()).collect()
    )
    assert {tuple(pred) for (pred,) in predictions} == {("und", 0.0)}


def test_save_and_load_preserve_predictions(spark, tmp_path):
    docs = make_df(
        EXAMPLES_SCHEMA,
        [(n, generate_quality_sample(n), "abc"[n % 3]) for n in range(30)],
    )
    labels = make_df(LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(30)])
    quality_model = QualityClassifier.fit(docs, labels)
    language_model = LanguageModel.fit(docs)
    quality_model.save(spark, f"{tmp_path}/quality")
    language_model.save(spark, f"{tmp_path}/language")

    score_col = QualityClassifier.load(spark, f"{tmp_path}/quality").score()
    prediction_col = LanguageModel.load(spark, f"{tmp_path}/language").predict()
    expected = docs.select(quality_model.score(), language_model.predict())
    assert docs.select(score_col, prediction_col).collect() == expected.collect()
    with pytest.raises(ValueError, match="does not hold"):
        LanguageModel.load(spark, f"{tmp_path}/quality")
