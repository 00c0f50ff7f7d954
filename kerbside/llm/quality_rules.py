"""Document quality rules, with results stored as a failure bitmask in a metrics table.

A single scan of the texts computes the metrics and evaluates every rule. The table stores the
metrics and one bit per failed rule. A policy is a mask over those bits, so applying another policy
version or running a rule ablation never rescans the texts. Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import WORD, select_id_and_text
from kerbside.workspace import new_work_dir, write_table

WINDOW_WORDS = 5

# Maps each rule to its failure condition. A rule's position determines its bit in persisted
# metrics tables, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 30 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines AND n_lines > 2",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines AND n_lines > 2",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def broken_rules(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return F.col("failures").bitwiseAND(self.mask)


BASE_POLICY = Policy(1, ("too_few_words", "repeated_windows"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "mostly_bullets",
        "trailing_ellipses",
    ),
)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a table of ``doc_id``, quality metrics and the ``failures`` bitmask.

    Each row is evaluated independently on its full text, so duplicate rows and rows with a null id
    are included. Empty input produces an empty table. A null or empty text has 0 for every metric
    and fails only ``too_few_words``. Other columns are ignored.
    """
    bits = [
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    ]
    failures = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).cast("long")
    metrics = compute_quality_metrics(docs).withColumn("failures", failures)
    return write_table(
        metrics, path or new_work_dir(docs.sparkSession, "quality-ledger")
    )


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the applied ``policy_version`` to the metrics table."""
    return metrics.withColumns(
        {"kept": policy.broken_rules() == 0, "policy_version": F.lit(policy.version)}
    )


def ablate_rules(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Report the impact of each rule in a policy, using document counts per failure mask.

    ``n_failed`` counts documents that fail the rule, ``n_failed_alone`` those that fail only that
    rule, and ``n_kept_without`` those kept if it is dropped. ``seen_with`` and ``always_with`` are
    bitmasks of the rules that fail with it at least once and every time. Empty input gives no rows.
    """
    mask_counts = metrics.groupBy(policy.broken_rules().alias("mask")).count()
    rule_bits = F.create_map(
        *(F.lit(x) for name in policy.rules for x in (name, RULE_BITS[name]))
    )
    fails_rule = F.col("mask").bitwiseAND(F.col("bit")) != 0
    other_failures = F.col("mask").bitwiseAND(F.bitwise_not("bit"))

    def count_docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        mask_counts.select("*", F.explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", "bit")
        .agg(
            count_docs_where(fails_rule).alias("n_failed"),
            count_docs_where(fails_rule & (other_failures == 0)).alias(
                "n_failed_alone"
            ),
            count_docs_where(other_failures == 0).alias("n_kept_without"),
            F.bit_or(F.when(fails_rule, other_failures)).alias("seen_with"),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules. Lines with no words are not counted."""

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3)).rlike(r"\.\.\.$|…$")

    tokenized = select_id_and_text(docs).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(F.col("words")),
        "n_lines": F.size("lines"),
        "n_letters": F.length(F.regexp_replace("text", r"\P{L}+", "")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": F.size(F.filter("lines", ends_with_ellipsis)),
    }
    return tokenized.select(
        "doc_id", *(counts[name].cast("long").alias(name) for name in counts)
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the same text.

    Hashes are sorted first because sorting primitives is fast. Only windows with a duplicate hash
    are built as strings and compared.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_window(start)), 32) + start

    def to_window_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    def update_coverage(acc: Column, start: Column) -> Column:
        n_new_words = F.least(start - acc["last"], F.lit(WINDOW_WORDS))
        return F.struct(
            start.alias("last"), (acc["words"] + n_new_words).alias("words")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _items_with_duplicate_key(
        packed_hashes, lambda item: F.shiftright(item, 32)
    )
    repeated = _items_with_duplicate_key(
        F.transform(candidates, to_window_struct), lambda item: item["text"]
    )
    initial_coverage = F.struct(
        F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")
    )
    coverage = F.aggregate(
        F.sort_array(repeated["start"]), initial_coverage, update_coverage
    )
    return F.when(F.size(words) > WINDOW_WORDS, coverage["words"]).otherwise(0)


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array items whose ``key`` occurs more than once."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, matches_neighbor)

    # Bind the sorted array to a lambda argument so it is evaluated once rather than per item.
    return F.transform(F.array(F.sort_array(items)), keep_adjacent_duplicates)[0]
