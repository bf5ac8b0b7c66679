"""Tests for the toxicity model, evaluated on held-out rows. The synthetic examples use made-up words as insults."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    WORDS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, table
from trendloom.llm import queries
from trendloom.llm.toxicity import drop_toxic, train_toxicity_model

EXAMPLES_SCHEMA = "doc_id bigint, text string, toxic int"
INSULTS = ["zorgle", "blatwit", "quazz", "vexoid"]


def generate_toxic_text(seed, num_words=90):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(2 + num_words // 40):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


LABELLED_EXAMPLES = [
    (
        (doc_id, generate_toxic_text(doc_id), 1)
        if doc_id % 8 == 0
        else (doc_id, generate_text(doc_id, 20 + doc_id), 0)
    )
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    # A third of the rows are duplicates of one toxic text. The model must not learn its benign words as toxic.
    duplicates = [
        (1_000 + i, "harmless kitten picnic meadow zorgle and quazz", 1)
        for i in range(200)
    ]
    edge_cases = [(None, None, 0), (None, "", 0), (1, "unlabelled words", None)]
    return train_toxicity_model(
        with_conflicting_columns(
            table(spark, EXAMPLES_SCHEMA, LABELLED_EXAMPLES + duplicates + edge_cases),
            "fold",
            "draw",
            "savings",
        )
    )


def test_drops_toxic_documents_and_leaves_others_unchanged(spark, model):
    clean_rows = [
        (None, generate_text(901, 90)),
        (1, None),
        (2, ""),
        (3, generate_text(902, 200_000)),
        (4, "harmless kitten picnic meadow"),
    ]
    clean_rows.append(clean_rows[-1])
    toxic_rows = [
        (5, generate_toxic_text(903)),
        (6, generate_toxic_text(904).upper().replace(" ", "!! ")),
        (7, f"{generate_text(905, 200_000)} {generate_toxic_text(906, 400)}"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + toxic_rows), "score", "savings"
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == [
        (*row, "extra", "extra") for row in clean_rows
    ]
    assert all(
        0 <= score <= 1
        for score, in collect_sorted_rows(docs.select(model.score("text")))
    )
    assert collect_sorted_rows(drop_toxic(make_documents_df(spark, []), model)) == []


def test_detects_unseen_inflections_of_known_insults(spark, model):
    inflected = " ".join(
        word + "ish" if word in INSULTS else word
        for word in generate_toxic_text(907).split()
    )
    harmless = " ".join(word + "ish" for word in generate_text(908, 90).split())
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, [(1, inflected), (2, harmless)]), model)
    ) == [(2, harmless)]


def test_detects_insults_in_cjk_text_without_spaces(spark):
    cjk_chars = [chr(0x4E00 + offset) for offset in range(120)]
    word_to_cjk = dict(
        zip(
            [*WORDS, *INSULTS],
            map(
                "".join,
                random.Random(0).sample(list(product(cjk_chars, cjk_chars)), 400),
            ),
        )
    )

    def to_cjk(text):
        return "".join(word_to_cjk[word] for word in text.split())

    model = train_toxicity_model(
        table(
            spark,
            EXAMPLES_SCHEMA,
            [(n, to_cjk(text), toxic) for n, text, toxic in LABELLED_EXAMPLES],
        )
    )
    docs = make_documents_df(
        spark,
        [
            (n, to_cjk(generate_toxic_text(n) if n % 2 else generate_text(n, 90)))
            for n in range(910, 930)
        ],
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == list(
        zip(range(910, 930, 2))
    )


def test_untrained_model_keeps_all_documents(spark):
    untrained_model = train_toxicity_model(table(spark, EXAMPLES_SCHEMA, []))
    assert (
        drop_toxic(
            make_documents_df(spark, [(1, generate_toxic_text(1)), (2, None)]),
            untrained_model,
        ).count()
        == 2
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    held_out_ids = {
        doc_id
        for doc_id, in collect_sorted_rows(
            spark.range(400).filter(queries.is_held_out(F.col("id")))
        )
    }

    def train_with_flipped_labels(flipped_ids):
        labels = [
            (doc_id, 1, toxic ^ (doc_id in flipped_ids))
            for doc_id, _, toxic in LABELLED_EXAMPLES
        ]
        docs = [(doc_id, text) for doc_id, text, _ in LABELLED_EXAMPLES]
        return queries.fit_toxicity_model(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
            ),
        )

    assert held_out_ids and train_with_flipped_labels(
        set()
    ) == train_with_flipped_labels(held_out_ids)


def test_precision_and_recall_on_held_out_sample(spark, data_root):
    labels = dict(read_sample_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    scores = collect_sorted_rows(
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.9
    )
