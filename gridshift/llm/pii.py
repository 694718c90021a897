"""Replace PII and secrets with surrogates, using only built-in Spark functions.

Entities map one-to-one to surrogates across the corpus, and no surrogate collides with a real
entity in the corpus. The exception is given names, which are permuted within their script and
gender; a full name is still synthetic because its surname is.

Only documents that may contain a mention are stored and shuffled. All others pass through.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    zip_with,
)

from gridshift.llm import entities
from gridshift.llm.corpus import binary_search, unpack
from gridshift.llm.surrogates import match_format, generate_surrogate
from gridshift.sources.scratch import ScratchSpace
from gridshift.sources.storage import materialize

_ENTITY_COLUMNS = ["kind", "entity"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize each ``text`` in full, and add ``n_replaced`` and sorted ``replaced_kinds``.

    Surrogates are deterministic for a given corpus and ``key``. Anyone with the key, or a query
    plan built from it, can verify guesses of the original values, so protect it like the corpus
    itself. Intermediate tables containing original values are deleted before this returns.

    All rows are preserved, regardless of their ids or any duplicates. Text without mentions,
    including null or empty text, is unchanged.
    """
    if not key:
        raise ValueError("the key must not be empty")
    text = col("row.text").cast("string")
    rows = docs.select(struct("*").alias("row"))
    may_have_pii = entities.might_have_mention(text)

    with ScratchSpace(docs.sparkSession, "surrogates") as scratch:
        rows_with_id = rows.filter(may_have_pii).withColumn(
            "row_id", monotonically_increasing_id()
        )
        candidate_rows = scratch.store(rows_with_id, "affected")
        mentions = candidate_rows.select(
            "row_id", inline(entities.extract_mentions(text))
        )
        mentions = mentions.withColumn("parsed", entities.parse_mention(col("mention")))
        mentions = scratch.store(
            mentions.select("row_id", "place", "parsed.*"), "mentions"
        )
        surrogates = _assign_surrogates(
            mentions.select(_ENTITY_COLUMNS).distinct(), key, scratch
        )
        edits = scratch.store(
            _build_edits(mentions.join(surrogates, _ENTITY_COLUMNS)), "edits"
        )
        rewritten = candidate_rows.join(edits, "row_id", "left").select(
            col("row").withField("text", _apply_edits(text)).alias("row"),
            coalesce(array_size("places"), lit(0)).cast("long").alias("n_replaced"),
            concat_ws(",", "kinds").alias("replaced_kinds"),
        )
        rewritten = materialize(rewritten, "pseudonymised")

    unchanged = rows.filter(~may_have_pii).select("row", lit(0), lit(""))
    result = struct(text.alias("text"), "n_replaced", "replaced_kinds").alias("result")
    return unpack(rewritten.union(unchanged).select("row", result))


def _assign_surrogates(
    distinct_entities: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Assign an unused surrogate to each entity.

    If several entities generate the same surrogate, the lowest-sorting one gets it and the rest
    are retried.
    """
    pending = scratch.store(distinct_entities, "entities")
    reserved = pending.filter(col("kind") != entities.GIVEN_NAME).toDF(
        *_SURROGATE_COLUMNS
    )
    assigned = pending.withColumn("surrogate", col("entity")).limit(0)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        candidate = generate_surrogate(col("kind"), col("entity"), key, attempt)
        accepted = (
            pending.withColumn("surrogate", candidate)
            .groupBy(_SURROGATE_COLUMNS)
            .agg(F.min("entity").alias("entity"))
            .join(
                reserved.union(assigned.select(_SURROGATE_COLUMNS)),
                _SURROGATE_COLUMNS,
                "left_anti",
            )
        )
        accepted = scratch.store(accepted, "winners")
        assigned = assigned.unionByName(accepted)
        pending = scratch.store(
            pending.join(accepted, _ENTITY_COLUMNS, "left_anti"), "pending"
        )


def _build_edits(mentions: DataFrame) -> DataFrame:
    """Collect sorted mention indices (``places``), replacements (``new``) and ``kinds`` per row."""
    replacement = concat(
        "lead", match_format(col("value"), col("kind"), col("surrogate"))
    )
    edits = sort_array(collect_list(struct("place", replacement.alias("new"))))
    return mentions.groupBy("row_id").agg(
        edits["place"].alias("places"),
        edits["new"].alias("new"),
        sort_array(collect_set("kind")).alias("kinds"),
    )


def _apply_edits(text: Column) -> Column:
    """Apply the row's edits from ``_build_edits`` to the text."""

    def replace_candidate(candidate: Column, index: Column) -> Column:
        return coalesce(get("new", binary_search(col("places"), index)), candidate)

    replaced = transform(entities.extract_candidates(text), replace_candidate)
    segments = zip_with(
        entities.split_on_candidates(text),
        replaced,
        lambda prefix, value: concat_ws("", prefix, value),
    )
    return array_join(segments, "")
