import itertools

import numpy as np
import pytest

from tablewarden.llm import language, queries
from tablewarden.llm.chain import SequenceBatch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, normalize_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages that share the word "ja".
SYLLABLES = {"aa": "ba de ki lo mu na re si to vu", "bb": "sch pf ü ei ng tz ö au ck ä"}


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 4])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals, pair_counts = [], np.zeros((3, 3))
    for emissions in filter(len, np.split(scores, lengths.cumsum())):
        paths = np.array(list(itertools.product(range(3), repeat=len(emissions))))
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(
            emissions[range(len(emissions)), paths].sum(axis=1) + transition_scores
        )
        path_probs /= path_probs.sum()
        marginals.append(np.tensordot(path_probs, np.eye(3)[paths], 1))
        np.add.at(pair_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    actual_marginals, actual_pair_counts = SequenceBatch(lengths).expectations(
        scores, transitions
    )
    assert actual_marginals == pytest.approx(np.concatenate(marginals))
    assert actual_pair_counts == pytest.approx(pair_counts)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100, SYLLABLES[lang]).replace(",", " ja"), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 15)
    ]
    edge_case_rows = [
        (100, None, "aa"),
        (101, "word", None),
        (102, "12 34", "cc"),
        (None, "x", "dd"),
        rows[0],
    ]
    return language.train(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))


def test_detects_code_switching_and_disambiguates_shared_words(spark, model):
    segments = [generate_text(50, 6, SYLLABLES[lang]) for lang in ("aa", "bb", "aa")]
    docs = documents(
        spark, {1: " ".join(f"{segment} ja {segment}" for segment in segments), 2: None}
    )
    assert model.languages == ("aa", "bb")
    spans = sorted(model.spans(docs).drop("score").collect())
    assert spans == [(1, 0, 13, "aa"), (1, 13, 13, "bb"), (1, 26, 13, "aa")]
    assert model.predict(docs).first()[1:] == ("aa", pytest.approx(2 / 3, abs=0.02))


def test_handles_edge_case_documents(spark, model):
    texts = EDGE_CASE_TEXTS | {20: "12 + 34 ́", 21: "SCHÜNG"}
    rows = {
        row.doc_id: row
        for row in model.predict(make_edge_case_documents(spark, texts)).collect()
    }
    assert rows.keys() == texts.keys() and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    assert {doc_id for doc_id, row in rows.items() if row.lang_pred == "und"} == {
        0,
        1,
        2,
        20,
    }
    assert (rows[21].lang_pred, rows[2**40].lang_pred) == ("bb", "aa")
    assert model.predict(documents(spark, {})).collect() == []
    assert model.spans(documents(spark, {1: ""})).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = language.train(make_df(spark, LABELLED_SCHEMA, []))
    assert normalize_rows(model.predict(documents(spark, {1: "word"}))) == [
        (1, "und", 0)
    ]


def test_accuracy_on_held_out_sample_documents(spark, tiny_dir):
    labels = read_column_by_id(tiny_dir, "documents", "lang")
    rows = queries.document_languages(spark, tiny_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.97
