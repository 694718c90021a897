"""From raw documents to training tokens: detoxify, deduplicate, pseudonymise, mix, tokenize.

Each stage takes (spark, docs, sf_dir), and all but the last preserve the input columns.
Handling of nulls, empty texts and duplicate rows is documented on the operator each stage
calls. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gridshift import build_session
from gridshift.llm import mixing, near_duplicates, pii, queries, toxicity
from gridshift.llm.corpus import read_table
from gridshift.sources.scratch import ScratchSpace
from gridshift.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest doc_id. Null texts never match."""
    return near_duplicates.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values. No rows are dropped."""
    return _restore_columns(
        pii.replace_personal_data(
            _stash_columns(docs), queries.get_surrogate_key(spark)
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard source mix, returning one row per document sample with the sampled text.

    A doc_id appears zero to three times. Documents with null or empty text are never sampled.
    """
    return _restore_columns(
        mixing.CorpusMix(_stash_columns(docs), queries.STANDARD_MIX).documents()
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with checksums of the ids and decoded text. Null text has none."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in the shared folder.

    Only the final result is retained. The intermediates are corpus copies, and two contain PII.
    """
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus-stages") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), f"corpus-{last_name}")


def _stash_columns(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with an operator's output.

    The struct's ``text`` field holds only the length, so the original text is not stored or shuffled.
    """
    original = struct("*").withField("text", length("text"))
    return docs.select("doc_id", "source", "text", original.alias("original"))


def _restore_columns(transformed_df: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text and its length."""
    row = col("original").withField("text", col("text"))
    if "n_chars" in transformed_df.schema["original"].dataType.names:
        is_same_length = length("text").eqNullSafe(col("original.text"))
        n_chars = when(is_same_length, col("original.n_chars")).otherwise(
            length("text")
        )
        row = row.withField("n_chars", n_chars)
    return transformed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
