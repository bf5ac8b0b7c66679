"""End-to-end tests for the corpus pipeline. All texts, insults and credentials are synthetic."""

import corpus_pipeline
from tests.llm.support import generate_text, write_corpus
from tests.llm.test_toxicity import LABELLED_EXAMPLES, generate_toxic_text
from tests.support import collect_sorted_rows
from trendloom.llm import bpe, queries
from trendloom.llm.tables import read_table
from trendloom.workspace import materialize


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    original = generate_text(710, 3_000)
    benchmark_item = generate_text(701, 30)
    secret_prefix = generate_text(702, 50)
    cases = {
        1_000: generate_toxic_text(703),
        1_001: original,
        1_002: original,
        1_003: f"{original} again",
        1_004: f"{generate_text(704, 300)} {benchmark_item.upper()}",
        1_005: f"{secret_prefix} password = made-up-0000",
        1_006: None,
        1_007: "",
        1_008: generate_text(705, 100_000),
        # The extra word flips four SimHash bits here, one more than the near-duplicate threshold.
        1_009: generate_text(700, 3_000),
        1_010: f"{generate_text(700, 3_000)} again",
    }
    texts = {doc_id: text for doc_id, text, _ in LABELLED_EXAMPLES} | cases
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in [*texts.items(), (1_001, original)]
        ],
        labels=[(doc_id, None, is_toxic) for doc_id, _, is_toxic in LABELLED_EXAMPLES],
        benchmark=[(0, benchmark_item)],
    )
    toxic_ids = {doc_id for doc_id, _, is_toxic in LABELLED_EXAMPLES if is_toxic} | {
        1_000
    }
    docs = input_df = read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS ids", "2 AS fingerprint", "3 AS start"
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [toxic_ids, {1_002, 1_003, 1_007}, {1_004}, set(), set()],
    ):
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert set(collect_sorted_rows(docs, "doc_id")) == set(zip(texts))

    decoded_df = docs.select(
        "doc_id", bpe.decode("ids", queries.load_byte_vocabulary()).cast("string")
    )
    texts |= {1_005: f"{secret_prefix} password = [REDACTED]", 1_006: ""}
    assert collect_sorted_rows(decoded_df) == sorted(texts.items())


def test_empty_input_returns_no_documents(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
