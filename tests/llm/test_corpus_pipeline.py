"""End-to-end tests for the corpus pipeline. The toxic term and email address are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridshift.sources.storage import materialize
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    random_words,
    collect_rows,
    split_words,
)
from tests.rows import make_df

EMAIL_ADDRESS = "jo.doe@mail.example.com"
CLEAN_DOCS = [(i, random_words(i, 300), "abc"[i % 3]) for i in range(100, 160)]
TOXIC_DOCS = [
    (i, [*random_words(i, 60), "grobble", "grobble"], "a") for i in range(200, 212)
]
DUPLICATE_DOCS = [
    (300, random_words(100, 300), "b"),
    (301, [*random_words(101, 300), "more"], "c"),
]
PII_DOCS = [(400, [*random_words(400, 30), EMAIL_ADDRESS], "a")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + PII_DOCS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (row[0], 1, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[:50] + TOXIC_DOCS[:8]
    ]
    make_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def collect_stage_outputs(spark, docs_df, data_dir):
    outputs, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        outputs[name] = collect_rows(docs_df)
    return outputs


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_produces_expected_output(spark, data_dir):
    outputs = collect_stage_outputs(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert ids(outputs["toxicity"]) == Counter(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS + PII_DOCS
    )
    assert (
        ids(outputs["near_dedup"])
        == ids(outputs["pii"])
        == Counter(r[0] for r in CLEAN_DOCS + PII_DOCS)
    )
    (changed_row,) = (row for row in outputs["pii"] if row not in outputs["near_dedup"])
    assert changed_row["doc_id"] == 400 and EMAIL_ADDRESS not in changed_row["text"]

    word_counts = Counter()
    for row in outputs["mixing"]:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["source"]] += len(split_words(row["text"]))
    unit_share = sum(len(row[1]) for row in CLEAN_DOCS + PII_DOCS) / 8
    assert word_counts == pytest.approx(
        {"a": 5 * unit_share, "b": 2 * unit_share, "c": unit_share}, abs=1
    )

    assert ids(outputs["bpe"]) == ids(outputs["mixing"])
    digests = sorted((row["doc_id"], row["ids_sha256"]) for row in outputs["bpe"])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, data_dir), "doc_id", "ids_sha256")
        == digests
    )
    new_files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in new_dir.rglob("*.parquet")
    ]
    assert new_files and not any(
        EMAIL_ADDRESS in str(pq.read_table(file).to_pylist()) for file in new_files
    )


@pytest.mark.parametrize("name", ["near_dedup", "mixing"])
def test_stage_shuffles_full_rows_only_once(spark, data_dir, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.read.parquet(f"{data_dir}/documents.parquet")
    dict(corpus_pipeline.STAGES)[name](session, docs_df, data_dir).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*(?:row|text)#", capsys.readouterr().out))
        == 1
    )


def test_all_stages_handle_edge_case_rows(spark, data_dir):
    docs_df = make_edge_case_documents(spark).selectExpr(
        "*", "1 AS epoch", "2 AS n_replaced", "3 AS toxic"
    )
    outputs = collect_stage_outputs(spark, docs_df, data_dir)
    assert len(outputs["toxicity"]) == docs_df.count()
    assert {(r["epoch"], r["n_replaced"], r["toxic"]) for r in outputs["mixing"]} == {
        (1, 2, 3)
    }
    assert_extra_columns_preserved(outputs["mixing"])
    assert ids(outputs["bpe"]) == ids(outputs["mixing"])


def test_all_stages_handle_empty_input(spark, data_dir):
    assert not any(
        collect_stage_outputs(spark, documents(spark, []), data_dir).values()
    )
