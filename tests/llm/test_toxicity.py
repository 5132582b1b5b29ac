import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import queries, recurrent
from tarmac.llm.toxicity import ToxicityModel, Training, drop_toxic, score_documents
from tarmac.llm.word_windows import PADDING, WINDOW_WORDS, WordWindows
from tests.helpers import create_df, pairwise_auc, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
FAST_TRAINING_CONFIG = Training(steps_per_pass=40)


def generate_labelled_texts(seed, count):
    """Yield (text, label) pairs. Every fourth has a synthetic insult with a rarely reused suffix."""
    rng = random.Random(seed)
    for i in range(count):
        insult = f"grox{generate_text(rng, 1)}" if i % 4 == 0 else ""
        context = (generate_text(rng, rng.randint(1, 120)) for _ in range(2))
        yield f" {insult} ".join(context), int(bool(insult))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(0, 240))
    docs = documents(spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0])])
    edge_case_labels = [(0, 0), (1, None), (240, 1), (241, 0), (999, 1), (None, 1)]
    return ToxicityModel.fit(
        docs,
        create_df(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA),
        FAST_TRAINING_CONFIG,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(float) for k, v in recurrent.init_weights(rng, 3, 4, 2).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    logit_grad = np.array([1.0, -2.0])
    mask = np.ones((5, 2), bool)
    mask[3:, 1] = False
    weight_grads, input_grad = recurrent.compute_logits_with_backward(
        weights, inputs, mask
    )[1](logit_grad)
    for values, grad in [
        *((weights[k], weight_grads[k]) for k in weights),
        (inputs, input_grad),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        baseline = recurrent.compute_logits(weights, inputs, mask) @ logit_grad
        values += perturbation
        delta = recurrent.compute_logits(weights, inputs, mask) @ logit_grad - baseline
        assert delta == pytest.approx((grad * perturbation).sum(), rel=1e-3)


@pytest.mark.parametrize("n_words", [1, WINDOW_WORDS, WINDOW_WORDS + 1, 1_000])
def test_windows_overlap_and_cover_every_word(n_words):
    batch = WordWindows(pa.array([None, ", ".join(f"W{i}" for i in range(n_words))]))
    windows = [
        set(window) - {PADDING} for window in batch.windows(slice(None)).T.tolist()
    ]
    assert set().union(*windows) == set(range(n_words))
    assert all(left & right for left, right in zip(windows, windows[1:]))


def test_detects_unseen_insult_variants_in_held_out_texts(model):
    texts, labels = zip(*generate_labelled_texts(1, 200))
    assert np.mean((model.score_texts(pa.array(texts)) >= 0.5) == labels) >= 0.98


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(2), 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, clean_text),
        (51, f"{clean_text} Groxa!"),
        *[(None, "groxi ba")] * 2,
    ]
    docs = documents(spark, rows)
    scores = rows_of(score_documents(docs, model))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in range(4)] == [0.0] * 4
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row[0] for row in rows_of(filtered_df)} == {
        *range(len(EDGE_CASE_TEXTS)),
        50,
    }


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    docs = documents(spark, rows)
    labels = create_df(spark, [(1, 0)], LABELS_SCHEMA)
    scores = score_documents(docs, ToxicityModel.fit(docs, labels))
    assert rows_of(scores) == [(doc_id, 0.0) for doc_id, _ in rows]


def test_toxicity_query_fits_on_training_fold_only(spark, data_dir, monkeypatch):
    original_fit = ToxicityModel.fit
    captured_labels = []
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda docs, labels: captured_labels.append(labels)
        or original_fit(docs, labels),
    )
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert all(
        zlib.crc32(str(row[0]).encode()) % 5 for row in rows_of(captured_labels[0])
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores.doc_id
    ]

    held_out = scores[scores.held_out].merge(
        read_sample_table(data_dir, "labels").to_pandas()
    )
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.8
    assert np.mean(held_out.predicted == held_out.toxic) > 0.9
