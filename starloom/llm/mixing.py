"""Resample a corpus to match target domain weights, using soft domain memberships.

A naive Bayes classifier trained on labelled texts gives each passage a posterior over the domains; a document's
membership is their token-weighted mean. Projected gradient descent then fits a sampling rate per document so that
each domain's expected token count meets its target. The corpus is processed only with built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from starloom.llm.corpus import (
    unused_column_name,
    store,
    select_texts,
    deduplicate_documents,
    split_words,
)
from starloom.operators.sizing import repartition_if_small
from starloom.storage.scratch import release

# The classifier is broadcast. It has one weight per hashed feature and domain, so these two limits cap it at 64 MB.
_NUM_FEATURES = 2**17
MAX_DOMAINS = 64
_PASSAGE_WORDS = 64
# Fallback domain used when there are no labelled texts.
UNLABELLED = "unlabelled"
_SCARCITY_THRESHOLD = 0.02
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class MixtureTargets:
    """Target domain weights and token budget for the mixture.

    ``weights`` are relative, and omitted domains get zero weight. By default each domain's weight is its share of the
    corpus raised to the power ``flattening``. Sampling rates are capped at ``max_rate``. ``tokens`` is the total token
    budget: by default the corpus size, or less if a domain would be exhausted. A domain with under 2% of the corpus
    doesn't reduce the budget; its target is capped at what it can supply.
    """

    weights: Mapping[str, float] | None = None
    flattening: float = 0.5
    tokens: float | None = None
    max_rate: float = 4.0

    def per_domain(self, available_tokens: Mapping[str, float]) -> list[float]:
        """Return the target token count for each domain, given the tokens available in the corpus."""
        weights = self.weights or {
            domain: tokens**self.flattening
            for domain, tokens in available_tokens.items()
        }
        if unknown_domains := weights.keys() - available_tokens.keys():
            raise ValueError(f"No text is labelled with {sorted(unknown_domains)}")
        if min(weights.values()) < 0 or self.max_rate <= 0:
            raise ValueError(
                "Weights must not be negative, and max_rate must be positive"
            )
        shares = {
            domain: weights.get(domain, 0) / (sum(weights.values()) or 1)
            for domain in available_tokens
        }
        max_tokens = {
            domain: self.max_rate * tokens
            for domain, tokens in available_tokens.items()
        }
        corpus_tokens = sum(available_tokens.values())
        limits = [
            max_tokens[name] / share
            for name, share in shares.items()
            if share and available_tokens[name] >= _SCARCITY_THRESHOLD * corpus_tokens
        ]
        token_budget = (
            min([corpus_tokens, *limits]) if self.tokens is None else self.tokens
        )
        return [
            min(token_budget * share, max_tokens[domain])
            for domain, share in shares.items()
        ]


def plan_mixture(
    docs: DataFrame,
    labelled_docs: DataFrame,
    targets: MixtureTargets | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's sampling rate, learning the domains from all ``labelled_docs`` (``text``, ``domain``).

    Texts are tokenized on ASCII whitespace. Targets that are infeasible within the rate bounds are met as closely as
    possible. Labelled rows with a null domain are ignored.

    Returns one row per document: ``doc_id``, ``n_tokens``, its ``membership`` by domain, its ``rate``, and ``copies``
    (the rate stochastically rounded using a hash of the id). A null or empty text has no tokens and gets the prior
    as its membership. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and other
    columns are ignored. Empty input returns no rows.
    """
    targets = targets or MixtureTargets()
    domains, memberships = _predict_memberships(
        select_texts(docs), labelled_docs.select("text", col("domain").cast("string"))
    )
    available_tokens = _domain_tokens(
        memberships.withColumn("rate", lit(1.0)), len(domains)
    )
    rates = fit_rates(
        memberships,
        available_tokens,
        targets.per_domain(dict(zip(domains, available_tokens, strict=True))),
        targets.max_rate,
    )
    uniform_draw = pmod(xxhash64("doc_id", lit(seed)), lit(2**40)) / 2**40
    return rates.select(
        *("doc_id", "n_tokens"),
        map_from_arrays(lit(domains), "membership").alias("membership"),
        "rate",
        floor(col("rate") + uniform_draw).alias("copies"),
    )


def resample_documents(
    docs: DataFrame,
    labelled_docs: DataFrame,
    targets: MixtureTargets | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each document as ``plan_mixture`` assigns, preserving all columns."""
    copies_col = unused_column_name(docs, "copies")
    copy_counts = (
        plan_mixture(docs, labelled_docs, targets, seed)
        .filter("copies > 0")
        .selectExpr("doc_id", f"copies AS {copies_col}")
    )
    sampled_docs = deduplicate_documents(docs).join(copy_counts, "doc_id")
    return sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)


def fit_rates(
    memberships: DataFrame,
    available_tokens: Sequence[float],
    target_tokens: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add the ``rate`` in ``[0, max_rate]`` that minimises the sum of ``(expected - target) ** 2 / available``.

    Each step runs one aggregation and collects one value per domain to the driver. A document's gradient is divided
    by its token count, which bounds the curvature by 1, so a step size of 1 is safe. The descent stops once a step
    changes the expected token counts by at most ``tolerance`` times the total target, or after ``max_steps``.
    """
    rates = memberships.withColumn(
        "rate",
        lit(min(sum(target_tokens) / max(sum(available_tokens), 1.0), max_rate)).cast(
            "double"
        ),
    )
    expected, checkpoints = _domain_tokens(rates, len(available_tokens)), ()
    for step in range(1, max_steps + 1):
        residuals = [
            (current - target) / max(tokens, 1.0)
            for current, target, tokens in zip(
                expected, target_tokens, available_tokens, strict=True
            )
        ]
        gradient = reduce(
            add,
            (
                col("membership")[domain] * residual
                for domain, residual in enumerate(residuals)
            ),
        )
        rates = rates.withColumn(
            "rate", least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = store(rates)
            release(*checkpoints)
            checkpoints = (rates,)
        prev_expected, expected = expected, _domain_tokens(rates, len(available_tokens))
        if sum(
            abs(current - prev)
            for current, prev in zip(expected, prev_expected, strict=True)
        ) <= tolerance * sum(target_tokens):
            break
    return rates


def _domain_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    token_sums = (
        F.sum(col("rate") * col("n_tokens") * col("membership")[domain])
        for domain in range(n_domains)
    )
    return [total or 0.0 for total in rates.agg(*token_sums).first()]


def _feature_index(word_col: str) -> Column:
    return when(isnotnull(word_col), pmod(F.hash(word_col), lit(_NUM_FEATURES))).alias(
        "feature"
    )


def _predict_memberships(
    texts: DataFrame, labelled_docs: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the sorted domains, and each document's ``n_tokens`` and ``membership`` array in domain order."""
    domain_rows = (
        labelled_docs.select("domain").dropna().distinct().head(MAX_DOMAINS + 1)
    )
    if len(domain_rows) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains")
    domains = sorted(name for (name,) in domain_rows) or [UNLABELLED]
    domain_cols = [f"domain_{i}" for i in range(len(domains))]

    examples = labelled_docs.dropna().select(
        array_position(lit(domains), col("domain")).alias("place"), "text"
    )
    feature_counts = store(
        repartition_if_small(examples)
        .select("place", explode(split_words("text")).alias("word"))
        .groupBy(_feature_index("word"))
        .agg(
            *(
                count_if(col("place") == i).alias(c)
                for i, c in enumerate(domain_cols, 1)
            )
        )
    )
    totals = {
        c: total or 0
        for c, total in zip(
            domain_cols, feature_counts.groupBy().sum(*domain_cols).first(), strict=True
        )
    }
    # Smooth relative frequencies by the same amount in every domain so that rare words don't favour small domains.
    smoothing = 0.1 / (sum(totals.values()) + 1)
    model = feature_counts.select(
        "feature",
        *(log(col(c) / max(totals[c], 1) + smoothing).alias(c) for c in domain_cols),
    )

    words = texts.select(
        "doc_id", posexplode_outer(split_words("text")).alias("place", "word")
    )
    log_scores = {
        c: coalesce(F.sum(c), lit(0.0)) + log(lit(totals[c] + 1)) for c in domain_cols
    }
    passages = (
        words.select(
            "doc_id",
            expr(f"place div {_PASSAGE_WORDS}").alias("passage"),
            _feature_index("word"),
        )
        .join(broadcast(model), "feature", "left")
        .groupBy("doc_id", "passage")
        .agg(
            count("feature").alias("n_tokens"),
            *(log_score.alias(c) for c, log_score in log_scores.items()),
        )
        .withColumn("best", array_max(array(*domain_cols)))
        .withColumns({c: exp(col(c) - col("best")) for c in domain_cols})
        .withColumns(
            {
                "all": reduce(add, map(col, domain_cols)),
                "weight": greatest("n_tokens", lit(1)),
            }
        )
    )
    mean_posteriors = array(
        *(
            F.sum(col("weight") * col(c) / col("all")) / F.sum("weight")
            for c in domain_cols
        )
    )
    memberships = store(
        passages.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"), mean_posteriors.alias("membership")
        )
    )
    release(feature_counts)
    return domains, memberships
