import random

import numpy as np
import pyarrow as pa
import pytest

from tablewarden.llm.stages import train_toxicity_classifier
from tablewarden.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    train,
)
from tablewarden.llm.words import TokenizedTexts
from tablewarden.sources.folder import InputFolder
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    binary,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset, collect_rows, get_sample_data_dir


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def make_biased_training_set(spark):
    """Build synthetic training data where an identity term appears only with made-up insults."""
    insults = ["grobnak", "snurfle", "zorblat", "quibzor"]
    rows = [
        (
            (
                n,
                f"{generate_text(n, 15)}. The deaf neighbour is a {insults[n % 16 // 4]}.",
                1,
            )
            if n % 4 == 0
            else (n, f"{generate_text(n, 15)}. The neighbour is a gardener.", 0)
        )
        for n in range(1000, 1400)
    ]
    edge_case_labels = [
        (1, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (6, 0),
        (8, 0),
        (1000, 0),
        (77_777, 1),
    ]
    docs_df = documents(spark, [*make_edge_case_rows(), *(row[:2] for row in rows)])
    return docs_df, labels(spark, [*edge_case_labels, *(row[::2] for row in rows)])


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in sorted(
            collect_rows(model.score(documents(spark, enumerate(texts))))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train(*make_biased_training_set(spark))


def test_counterfactuals_swap_whole_terms_within_one_sentence():
    pairs = generate_counterfactuals(
        "Nice day. A Deaf man, deafening! None here", ["deaf", "tall"]
    )
    assert list(pairs) == [(" a deaf man, deafening", " a tall man, deafening")]


def test_counterfactual_penalty_removes_identity_term_bias(spark, model):
    texts = ["My deaf friend sings.", "My blind friend sings.", "You grobnak."]
    baseline_model = train(
        *make_biased_training_set(spark), TrainingConfig(counterfactual_weight=0)
    )
    assert score_texts(spark, baseline_model, *texts)[0] > 0.5
    mention_score, counterfactual_score, insult_score = score_texts(
        spark, model, *texts
    )
    assert (
        mention_score == pytest.approx(counterfactual_score, abs=0.01)
        and mention_score < 0.1
        and insult_score > 0.5
    )


def test_drops_toxic_documents_regardless_of_length(spark, model):
    toxic_rows = [
        (70, f"{generate_text(1, 200_000)} Snurfle!"),
        (None, "zorblat"),
        (None, "zorblat"),
    ]
    filtered_df = model.drop_toxic(
        documents(spark, [*make_edge_case_rows(), *toxic_rows])
    )
    assert to_multiset(filtered_df) == to_multiset(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in make_edge_case_rows()
    )


def test_long_documents_are_dropped_only_if_toxic(spark):
    data_dir = get_sample_data_dir("sf0.1")
    inputs = InputFolder(spark, data_dir)
    model = train_toxicity_classifier(spark, data_dir)
    clean_df = inputs["documents"].join(inputs["labels"].filter("toxic = 0"), "doc_id")
    clean_df = clean_df.join(model.score(clean_df).filter("score < 0.05"), "doc_id")
    clean_rows = sorted(collect_rows(clean_df.select("doc_id", "lang", "text")))
    long_docs = []
    for language in sorted({lang for _, lang, _ in clean_rows}):
        words = " ".join(
            text for _, lang, text in clean_rows if lang == language
        ).split()
        long_docs.append((words * 2)[:100_000])
    assert [len(doc) for doc in long_docs] == [100_000] * 4
    # The inserted insult is synthetic.
    toxic_docs = [
        [*doc[:50_000], "You stupid idiot.", *doc[50_000:]] for doc in long_docs
    ]
    filtered_df = model.drop_toxic(
        documents(spark, enumerate(map(" ".join, long_docs + toxic_docs)))
    )
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in range(4)
    )


def test_document_score_is_max_over_sliding_windows(spark):
    rng, letters = random.Random(3), list("abcde")
    hashes = TokenizedTexts(binary(*letters)).hashes()
    weights = np.array([0.1, 0.2, 0.3, 0.7, 1.1])
    model = ToxicityModel(np.sort(hashes), weights[np.argsort(hashes)], -4.0)
    lengths = [0, 1, 249, 250, 251, 900, 3000] * 3
    texts = [rng.choices([*letters, "z"], [40, 8, 4, 2, 1, 800], k=k) for k in lengths]

    def reference_score(words):
        windows = [words[start : start + 250] for start in range(len(words) + 1)]
        max_score = max(
            weights @ [min(window.count(x), 3) for x in letters] for window in windows
        )
        return 1 / (1 + np.exp(4 - max_score))

    assert score_texts(spark, model, *map(" ".join, texts)) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_empty_texts_get_intercept_only_score(spark, model):
    null_score, empty_score, neutral_score = score_texts(
        spark, model, None, "", "flowers"
    )
    assert 0 < null_score == empty_score == neutral_score < 0.5


def test_model_trained_without_labels_predicts_non_toxic(spark):
    untrained_model = train(
        documents(spark, make_edge_case_rows()[:5]), labels(spark, [])
    )
    assert score_texts(spark, untrained_model, "grobnak")[0] < 0.5
