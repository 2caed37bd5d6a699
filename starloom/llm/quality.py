"""Quality filtering with weak supervision: heuristic rules vote, and their accuracies are learned from the corpus.

Each rule labels a document good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates each
rule's per-class accuracy from the agreement between rules, without labelled data. Documents are scored by posterior
probability, so a single negative vote need not reject one. The corpus is processed with built-in Spark functions only.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import (
    WORD,
    column,
    store,
    deduplicate_documents,
    bind_once,
    split_words,
)
from starloom.operators.sizing import repartition_if_small

GOOD, ABSTAIN, BAD = 1, 0, -1
# Good documents rarely fail a rule, while bad documents fail only the rules that target their specific defect.
_PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.25}
_REPEAT_WINDOW = 8
# Documents are aggregated to one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12


class Rule(NamedTuple):
    """SQL predicates on the quality signals that determine a rule's vote. ``bad`` takes precedence."""

    good: str
    bad: str


RULES = {
    "symbols": Rule("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "punctuation": Rule("n_marks <= 0.1 * word_chars", "n_marks > 0.2 * word_chars"),
    "letterless_words": Rule(
        "n_letterless <= 0.1 * n_words", "n_letterless > 0.3 * n_words"
    ),
    "capitals": Rule("n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    "word_length": Rule(
        "word_chars / n_words BETWEEN 3 AND 7",
        "word_chars / n_words NOT BETWEEN 2.5 AND 10",
    ),
    "sentences": Rule(
        "n_sentences / n_words BETWEEN 0.04 AND 0.25",
        "n_words > 100 * (n_sentences + 1)",
    ),
    "line_ends": Rule("n_closed_lines = n_lines", "n_closed_lines < 0.5 * n_lines"),
    "repeated_lines": Rule(
        "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    "repeated_phrases": Rule(
        "n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.3 * n_words"
    ),
    "variety": Rule(
        "n_distinct_words >= pow(n_words, 0.8)", "n_distinct_words < pow(n_words, 0.65)"
    ),
}
# Documents matching this condition are rejected regardless of their votes.
_HARD_FAIL_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents when it does not abstain."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        prior_share: float = 0.05,
    ) -> Self:
        """Fit the model by expectation-maximisation on the document count of each vote pattern.

        Estimates are smoothed towards the prior accuracies with a pseudo-count of ``prior_share`` times the corpus
        size. This keeps the two classes anchored to good and bad, even if every document is good.
        """
        n_docs = sum(pattern_counts.values())
        pseudo_count = prior_share * max(n_docs, 1)

        def estimate_accuracy(
            rule_idx: int, label: int, class_counts: Mapping[tuple[int, ...], float]
        ) -> float:
            n_correct = sum(
                count
                for votes, count in class_counts.items()
                if votes[rule_idx] == label
            )
            n_votes = sum(
                count
                for votes, count in class_counts.items()
                if votes[rule_idx] != ABSTAIN
            )
            return (n_correct + _PRIOR_ACCURACY[label] * pseudo_count) / (
                n_votes + pseudo_count
            )

        model = cls(
            0.5, [_PRIOR_ACCURACY[GOOD]] * n_rules, [_PRIOR_ACCURACY[BAD]] * n_rules
        )
        for _ in range(200):
            good_counts = {
                votes: count * model.probability(votes)
                for votes, count in pattern_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            }
            previous_model = model
            model = cls(
                (sum(good_counts.values()) + pseudo_count)
                / (n_docs + 2 * pseudo_count),
                [
                    estimate_accuracy(rule_idx, GOOD, good_counts)
                    for rule_idx in range(n_rules)
                ],
                [
                    estimate_accuracy(rule_idx, BAD, bad_counts)
                    for rule_idx in range(n_rules)
                ],
            )
            if math.dist(previous_model._parameters(), model._parameters()) < 1e-7:
                break
        return model

    def evidence(self, rule_idx: int, vote: int) -> float:
        """Return a vote's contribution to the log odds of being good, or 0 if the rule is no better than chance."""
        good_accuracy = self.accuracy_on_good[rule_idx]
        bad_accuracy = self.accuracy_on_bad[rule_idx]
        if vote == ABSTAIN or good_accuracy + bad_accuracy <= 1:
            return 0.0
        return math.log(
            good_accuracy / (1 - bad_accuracy)
            if vote == GOOD
            else (1 - good_accuracy) / bad_accuracy
        )

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        return 1 / (
            1
            + math.exp(
                -self._prior_odds()
                - sum(self.evidence(*vote) for vote in enumerate(votes))
            )
        )

    def posterior(self, votes: Column) -> Column:
        """Compute ``probability`` as a Spark expression over a column of votes."""
        log_odds = lit(self._prior_odds())
        for rule_idx in range(len(self.accuracy_on_good)):
            log_odds += lit(
                [self.evidence(rule_idx, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )[votes[rule_idx] - BAD]
        return 1 / (1 + exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> list[float]:
        return [self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad]


def score_quality(
    docs: DataFrame, min_probability: float = 0.5, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Fit the label model on the votes of all documents and use it to score each document.

    Returns one row per document: ``doc_id``, the ``quality_signals`` counts, ``votes`` in rule order, ``p_good``,
    ``base_failed`` (fewer than 20 words, or over 30% of words in repeated phrases) and ``kept`` (not ``base_failed``
    and ``p_good >= min_probability``). For null or empty text, all counts are 0 and all rules abstain. Rows with a
    null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are ignored, and empty
    input returns no rows.
    """
    return (
        _apply_label_model(
            docs.select("doc_id", "text"), ["doc_id"], min_probability, rules
        )
        .select("row.*", "*")
        .drop("row")
    )


def filter_by_quality(
    docs: DataFrame, min_probability: float = 0.5, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Return the documents that ``score_quality`` keeps, with all columns. No text is shuffled or analysed twice."""
    return (
        _apply_label_model(docs, docs.columns, min_probability, rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_label_model(
    docs: DataFrame,
    passthrough_cols: Sequence[str],
    min_probability: float,
    rules: Mapping[str, Rule],
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules, not {len(rules)}")
    vote_exprs = (
        f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {bad} THEN {BAD} WHEN {good} THEN {GOOD} ELSE {ABSTAIN} END"
        for good, bad in rules.values()
    )
    doc_votes = store(
        repartition_if_small(deduplicate_documents(docs))
        .select(
            struct(*map(column, passthrough_cols)).alias("row"),
            inline(array(quality_signals(col("text")))),
        )
        .withColumn("votes", array(*map(expr, vote_exprs)))
    )
    pattern_counts = sorted(
        (tuple(votes), count)
        for votes, count in doc_votes.groupBy("votes").count().collect()
    )
    model = LabelModel.fit(dict(pattern_counts), len(rules))
    scores = doc_votes.withColumns(
        {
            "p_good": model.posterior(col("votes")),
            "base_failed": expr(_HARD_FAIL_CONDITION),
        }
    )
    return scores.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def quality_signals(text: Column) -> Column:
    """Return a struct of the counts available to rules.

    Words are split on ASCII whitespace, and lines without any words are ignored.
    """
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_letterless": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_marks": count_matches(r"[\p{P}\p{S}]"),
            "n_sentences": count_matches(r"[.?!](?!\S)"),
            "n_lines": size(lines),
            "n_closed_lines": size(
                F.filter(
                    lines, lambda line: right(line, lit(4)).rlike(r"""[.?!"')]\s*$""")
                )
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_signals(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    A hash check rules out most texts, so only the remaining ones need their n-grams sorted.
    """
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start, _REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(size(words) <= _REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(starts), 0)
        .otherwise(
            bind_once(
                bind_once(
                    sort_array(transform(starts, build_ngram)), find_duplicate_starts
                ),
                count_covered_words,
            )
        )
    )
