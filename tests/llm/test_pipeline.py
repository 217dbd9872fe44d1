"""The corpus in this module, including its placeholder insult and benchmark item, is synthetic test data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from candlemill.llm.frames import store
from candlemill.llm.queries import read_corpus
from tests.llm.corpus import (
    collect_dicts,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_minhash import brute_force_duplicate_groups
from tests.support import make_arrow_table, assert_same_rows, collect_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_target_rows_and_preserves_edge_case_rows(spark, tmp_path):
    passage = "\n".join(random_text(seed, 20) for seed in (200, 201, 202))
    benchmark_text = random_text(300, 20)
    texts = {
        doc_id: random_text(doc_id) + " zorked zorked" * (doc_id % 5 == 0)
        for doc_id in range(60)
    }
    texts |= {
        100: passage,
        101: passage,
        102: f"{passage}\n{random_text(1)} again",
        103: f"{random_text(103)}\n{passage}",
    }
    texts |= {
        104: f"{random_text(104)} {benchmark_text}",
        105: None,
        106: "",
        107: random_text(107, 100_000),
        None: random_text(108),
    }
    duplicate_id_rows = [(2, texts[2]), (104, random_text(109))]
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*texts.items(), *duplicate_id_rows]
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(50)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs = with_conflicting_columns(read_corpus(spark, data_dir))
    remaining_ids = [row[0] for row in rows]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(0, 60, 5), [101], [102, 2], [104]]
    ):
        result_df = store(stage(spark, docs, data_dir), name)
        assert result_df.dtypes == docs.dtypes
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert_same_rows(
            result_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
        docs = result_df
    assert preserves_conflicting_columns(collect_dicts(docs))
    assert_same_rows(
        docs.filter("doc_id = 103").select("text", "n_chars"),
        [(random_text(103), len(random_text(103)))],
    )
    assert_same_rows(docs.filter("doc_id = 104").select("text"), [(random_text(109),)])
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in remaining_ids],
    )


@pytest.mark.parametrize("options", [{}, {"shingle_words": 2}])
def test_near_duplicate_removal_matches_brute_force(spark, sample, options):
    docs = read_corpus(spark, sample)
    rows = collect_rows(docs)
    groups = brute_force_duplicate_groups(rows, options.get("shingle_words", 5))
    expected = [row for row, (*_, is_canonical) in zip(rows, groups) if is_canonical]
    assert len(expected) < len({row[1] for row in rows})
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, docs, sample, **options), expected
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
