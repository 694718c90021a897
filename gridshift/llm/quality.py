"""Compute text quality metrics once and store them in a ledger for reuse across policies.

The ledger stores each document's metrics and one bit per failed rule. A policy is a pair of
bitmasks, so applying a different policy or running a rule ablation never rereads the text.
Only built-in Spark expressions are used, and computing the metrics requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gridshift.functions.evaluation import let_bind
from gridshift.llm.corpus import WORD_PATTERN, text_or_empty, with_struct_fields, words
from gridshift.sources.storage import new_scratch_path

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule that a document fails when its metrics match the SQL predicate ``fails``.

    Stored ledgers identify a rule by its ``bit`` (0 to 62), so a modified rule needs a new bit.
    """

    bit: int
    name: str
    fails: str


TOO_SHORT = Rule(0, "too_short", "n_words < 10")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 20 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 20 * n_words")
EXCESSIVE_CAPS = Rule(3, "shouting", "100 * n_capitals > 40 * word_chars")
DUPLICATE_LINES = Rule(4, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines")
WORD_LENGTH = Rule(
    5, "word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"
)
DIGITS = Rule(6, "digits", "100 * n_digits > 30 * word_chars")
SHORT_LINES = Rule(7, "short_lines", "n_lines >= 5 AND n_words < 3 * n_lines")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOLS,
    EXCESSIVE_CAPS,
    DUPLICATE_LINES,
    WORD_LENGTH,
    DIGITS,
    SHORT_LINES,
)


def rule_bitmask(rules: Sequence[Rule]) -> int:
    """Return a bitmask with the bit of each given rule set."""
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """A filter that allows no ``required`` failures and up to ``tolerance`` ``advisory`` ones."""

    version: int
    required: tuple[Rule, ...]
    advisory: tuple[Rule, ...] = ()
    tolerance: int = 0

    @property
    def rules(self) -> tuple[Rule, ...]:
        """All required and advisory rules."""
        return (*self.required, *self.advisory)

    def keeps(self, failure_bits: Column | None = None) -> Column:
        """Return whether a ledger row passes. Fails the job if a policy rule was not evaluated."""
        failures = col("failure_bits") if failure_bits is None else failure_bits
        n_warnings = bit_count(failures.bitwiseAND(rule_bitmask(self.advisory)))
        passes = (failures.bitwiseAND(rule_bitmask(self.required)) == 0) & (
            n_warnings <= self.tolerance
        )
        all_evaluated = col("evaluated_bits").bitwiseAND(
            rule_bitmask(self.rules)
        ) == rule_bitmask(self.rules)
        missing_rules_error = raise_error(
            f"the ledger lacks rules of policy {self.version}"
        )
        return when(all_evaluated, passes).otherwise(missing_rules_error)


BASE_POLICY = Policy(1, (TOO_SHORT, REPETITIVE))
STANDARD_POLICY = Policy(
    2,
    required=(TOO_SHORT, REPETITIVE, SYMBOLS, EXCESSIVE_CAPS),
    advisory=(DUPLICATE_LINES, WORD_LENGTH, DIGITS, SHORT_LINES),
    tolerance=1,
)
POLICIES = (BASE_POLICY, STANDARD_POLICY)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over each full text. All are 0 for null or empty text.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words in any five-word window that occurs more than once, including its first occurrence.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(parts: Column) -> Column:
        all_words = parts["words"]
        all_lines = parts["lines"]
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(all_lines) - size(array_distinct(all_lines)),
            "n_repeat_words": _repeat_words(all_words),
            "n_lines": size(all_lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = struct(words(text).alias("words"), lines.alias("lines"))
    return with_struct_fields(docs, let_bind(parts, build_metrics))


def evaluate_rules(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Set ``failure_bits`` and ``evaluated_bits``. Can backfill new rules on a stored ledger."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own from 0 to 62")
    failures = (when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules)
    return metrics.withColumns(
        {
            "failure_bits": reduce(
                lambda a, b: a.bitwiseOR(b), failures, lit(0).cast("long")
            ),
            "evaluated_bits": lit(rule_bitmask(rules)).cast("long"),
        }
    )


def write_ledger(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write and return the ledger: each input row without its text, plus metrics and rule results.

    ``path`` must not exist and defaults to a location in the shared scratch directory. IDs are
    not used, so null IDs and duplicate rows are preserved. Empty input produces an empty ledger.
    """
    ledger = evaluate_rules(compute_text_metrics(docs).drop("text"), rules)
    path = path or new_scratch_path(docs.sparkSession, "quality-ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the policy's ``kept``, ``failed_rules`` (rule names) and ``policy_version`` columns."""
    names = (
        when(getbit("failure_bits", lit(r.bit)) == 1, r.name) for r in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": concat_ws(",", *names),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the failures and the data recovered by dropping the rule.

    ``always_with_bits`` marks the rules that fail whenever this rule does, making it redundant.
    ``ever_with_bits`` marks those that fail with it at least once. The ledger is pre-aggregated
    to one row per bit pattern. An empty ledger produces no rows.
    """
    pattern_counts = ledger.groupBy("failure_bits", "evaluated_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def ablate_rule(policy: Policy, rule: Rule) -> Column:
        other_failures = col("failure_bits").bitwiseAND(~(1 << rule.bit))
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            when(other_failures != col("failure_bits"), other_failures).alias(
                "fails_with"
            ),
            policy.keeps().alias("kept"),
            (policy.keeps(other_failures) & ~policy.keeps()).alias("regained"),
        )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    cases = array(
        *(ablate_rule(policy, rule) for policy in policies for rule in policy.rules)
    )
    return (
        pattern_counts.select("docs", "words", inline(cases))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", col("kept")).alias("kept_docs"),
            sum_if("docs", col("fails_with").isNotNull()).alias("failing_docs"),
            sum_if("docs", col("regained")).alias("regained_docs"),
            sum_if("words", col("regained")).alias("regained_words"),
            bit_and("fails_with").alias("always_with_bits"),
            bit_or("fails_with").alias("ever_with_bits"),
        )
    )


def _repeat_words(all_words: Column) -> Column:
    """Count the words in repeated windows. Candidates are found by hash and verified by text."""
    n_windows = size(all_words) - REPEAT_WINDOW + 1

    def get_window(start: Column) -> Column:
        return F.slice(all_words, start, REPEAT_WINDOW)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(get_window(start)), 32).bitwiseOR(start.cast("long"))

    def resolve_text(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", get_window(start)).alias("text"), start.alias("start")
        )

    def count_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    entries = transform(sequence(lit(1), n_windows), pack_hash_and_start)
    candidates = _filter_to_duplicates(entries, lambda entry: shiftright(entry, 32))
    repeated = _filter_to_duplicates(
        transform(candidates, resolve_text), lambda entry: entry["text"]
    )
    return when(
        n_windows > 1, let_bind(sort_array(repeated["start"]), count_words)
    ).otherwise(0)


def _filter_to_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with a duplicate ``key``, which must be their primary sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let_bind(sort_array(entries), keep_adjacent_duplicates)
