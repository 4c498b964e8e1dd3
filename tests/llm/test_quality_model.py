import numpy as np

from quotelake.llm.quality_model import FEATURES, boost, fit_quality_model, score_quality, text_features
from tests.llm.samples import ODD, documents


def test_tables_learn_a_rule_with_an_interaction():
    rng = np.random.default_rng(1)
    features = rng.random((4000, len(FEATURES)))
    # Made up: good when the first two features are on the same side, which no single table can say.
    labels = ((features[:, 0] > 0.5) == (features[:, 1] > 0.5)).astype(float)
    model = boost(features[:3000], labels[:3000])
    assert np.mean((model.score(features[3000:]) >= 0.5) == labels[3000:]) > 0.95


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(2)
    words = ["river", "stone", "green", "walks", "and", "the", "over", "light"]
    # Made-up prose and made-up junk that repeats one word.
    text = lambda i: " ".join(rng.choice(words, 30)) + "." if i % 2 else f"{words[i % 8]} " * 30
    docs = documents(spark, [(i, text(i)) for i in range(400)] + [(1000 + i, t) for i, (_, t, *_) in enumerate(ODD)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels, max_rows=150)
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 400))
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 411


def test_without_labels_the_score_is_even(spark):
    docs = documents(spark, [(1, "a b")])
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).collect()[0].score == 0.5
    assert score_quality(documents(spark, []), model).count() == 0
    assert not text_features([b""]).any()
