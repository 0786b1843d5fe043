"""Quality rules as a ledger: texts are measured once, and policies and ablations work on the failure bits alone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, select_texts
from farehouse.sources.scratch import materialize

WINDOW_WORDS = 5

# When a text fails each rule. A rule's position is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "stutter": "100 * n_stutters > 30 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A published choice of rules. Add a version instead of changing one, so that old verdicts can be repeated."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(
                f"Unknown rules {sorted(unknown)}; choose from {list(RULES)}."
            )

    def violations(self) -> Column:
        """The failure bits of a ledger row that count under this policy."""
        return F.col("failure_bits").bitwiseAND(
            sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)
        )


BASE_POLICY = Policy(1, ("few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "capitals",
        "stutter",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """A stored table with `doc_id`, the measurements and the `failure_bits` of every row. Nothing is shuffled.

    `word_chars` counts the code points in words. `n_lines` counts lines with a word, and `n_dup_lines` those
    equal to an earlier one. `n_repeat_words` counts the words of all five-word windows that occur more than once,
    and `n_stutters` the words that equal the one before.

    A null, empty or blank text measures 0 throughout and fails `few_words` only.

    Texts of any length are read whole, other columns are ignored, and an empty table gives an empty result.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # A generator's output cannot be inlined into the lambdas below, which would split the text for every word.
    parts = F.inline(
        F.array(F.struct(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), lines))
    ).alias("words", "lines")
    word_chars = _count_characters(F.col("words"))
    measurements = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": _count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "dup_line_chars": _count_characters(F.col("lines"))
        - _count_characters(F.array_distinct("lines")),
        "n_stutters": F.size(
            F.filter("words", lambda word, at: word == F.get("words", at - 1))
        ),
        "n_letters": word_chars
        - _count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
        "n_capitals": _count_matches(r"\p{Lu}"),
    }
    columns = [value.cast("long").alias(name) for name, value in measurements.items()]
    measured = select_texts(docs).select("*", parts).select("doc_id", *columns)
    bits = (
        F.shiftleft(F.expr(fails).cast("long"), bit)
        for bit, fails in enumerate(RULES.values())
    )
    return materialize(
        measured.withColumn("failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)),
        "quality",
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """The ledger with the verdict `kept`, the `failed_rules` behind it and the `policy_version`."""
    failed = F.filter(
        F.lit(list(RULES)), lambda _, bit: F.bit_get(policy.violations(), bit) == 1
    )
    return ledger.withColumns(
        {
            "kept": policy.violations() == 0,
            "failed_rules": failed,
            "policy_version": F.lit(policy.version),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Per rule, the documents that fail it, and what the policy would keep without that rule and with it.

    `co_failures` has the bits of the other rules that fail on any of those documents, and `implied_failures` of
    those that fail on all of them, and so make the rule redundant. The ledger is first reduced to its bit patterns.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        *aliased_exprs(docs="count(*)", words="sum(n_words)")
    )
    rules = F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    flagged = patterns.select(
        "*", policy.violations().alias("violations"), rules
    ).selectExpr(
        "*", "shiftleft(1L, bit) AS flag", "bit_get(failure_bits, bit) = 1 AS fails"
    )
    return flagged.groupBy("bit", "rule").agg(
        *aliased_exprs(
            docs_failing="sum(if(fails, docs, 0))",
            docs_kept_without="sum(if(violations & ~flag = 0, docs, 0))",
            docs_kept_with="sum(if(violations = 0 AND NOT fails, docs, 0))",
            words_at_stake="sum(if(violations & ~flag = 0 AND fails, words, 0))",
            co_failures="bit_or(if(fails, failure_bits & ~flag, 0))",
            implied_failures="coalesce(bit_and(failure_bits & ~flag) FILTER (WHERE fails), 0)",
        )
    )


def _count_characters(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _count_matches(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Sort a text's windows, so that equal ones are neighbours. Their hashes rule out most texts beforehand."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["words"].isin(
                F.get(ordered, at - 1)["words"], F.get(ordered, at + 1)["words"]
            )

        spans = F.transform(
            F.filter(ordered, has_twin)["start"],
            lambda at: F.sequence(at, at + WINDOW_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    n_windows = F.size(words) - WINDOW_WORDS + 1
    starts = F.sequence(F.lit(0), n_windows - 1)
    n_hashes = F.size(
        F.array_distinct(F.transform(starts, lambda at: F.xxhash64(*window(at))))
    )
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    # Passed through an array of one, the sorted windows are computed once and not once per comparison.
    exact = F.transform(F.array(F.sort_array(windows)), covered)[0]
    return F.when(n_windows < 2, 0).when(n_hashes == n_windows, 0).otherwise(exact)
