"""Tests for domain memberships on texts of known composition and for sampling rates fitted to token targets."""

import numpy as np
import pytest

from starloom.frames import create_dataframe
from starloom.llm.mixing import (
    UNLABELLED,
    MixtureTargets,
    fit_rates,
    resample_documents,
    plan_mixture,
)
from tests.llm.corpora import index_by_doc_id, documents, generate_text, make_dirty_docs

LETTERS_BY_DOMAIN = {"north": "ab", "south": "cd", "west": "ef"}


def make_labelled_docs(spark, domains=LETTERS_BY_DOMAIN):
    rows = [
        (generate_text(seed, 400, LETTERS_BY_DOMAIN[domain]), domain)
        for domain in domains
        for seed in range(5)
    ]
    rows += [("no domain", None), *((None, domain) for domain in domains)]
    return create_dataframe(spark, rows, "text string, domain string")


def corpus(spark):
    domains = ["north"] * 300 + ["south"] * 60 + ["west"] * 40
    texts = {
        doc_id: generate_text(doc_id + 10, 64, LETTERS_BY_DOMAIN[domain])
        for doc_id, domain in enumerate(domains)
    }
    texts |= {
        -1: None,
        -2: "",
        -3: generate_text(1, 192, "ab") + " " + generate_text(1, 64, "cd"),
        -4: generate_text(2, 20_000, "ab"),
    }
    return make_dirty_docs(
        documents(spark, texts), "domain", "copies", "rate", "membership"
    )


def test_expected_token_counts_match_targets(spark):
    weights = {"north": 2, "south": 1, "west": 1}
    plan = index_by_doc_id(
        plan_mixture(
            corpus(spark),
            make_labelled_docs(spark),
            MixtureTargets(weights, tokens=20_000),
        )
    )
    assert plan[-3].membership == pytest.approx(
        {"north": 0.75, "south": 0.25, "west": 0}, abs=1e-6
    )
    assert (plan[-1].n_tokens, plan[-2].n_tokens, plan[-4].n_tokens) == (0, 0, 20_000)
    assert plan[-1].membership == pytest.approx(dict.fromkeys(weights, 1 / 3))
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in plan.values()
    )
    for domain, weight in weights.items():
        doc_stats = np.array(
            [
                (row.n_tokens * row.membership[domain], row.rate, row.copies)
                for row in plan.values()
            ]
        )
        assert doc_stats[:, 0] @ doc_stats[:, 1] == pytest.approx(
            5000 * weight, rel=1e-3
        )
        assert domain == "north" or doc_stats[:, 0] @ doc_stats[:, 2] == pytest.approx(
            5000 * weight, rel=0.15
        )


def test_resampling_duplicates_and_drops_whole_rows(spark):
    docs = corpus(spark)
    targets = MixtureTargets({"south": 1, "west": 1}, max_rate=3)
    plan = index_by_doc_id(plan_mixture(docs, make_labelled_docs(spark), targets))
    resampled_df = resample_documents(docs, make_labelled_docs(spark), targets)
    assert resampled_df.columns == docs.columns
    copies = dict(resampled_df.groupBy("doc_id").count().collect())
    assert copies == {doc_id: row.copies for doc_id, row in plan.items() if row.copies}
    assert plan[0].rate == pytest.approx(0, abs=1e-3) and plan[
        399
    ].rate == pytest.approx(3, rel=0.03)


def test_infeasible_targets_yield_least_squares_rates(spark):
    rows = [(100, [0.8, 0.2]), (100, [0.3, 0.7])]
    memberships_df = create_dataframe(
        spark, rows, "n_tokens bigint, membership array<double>"
    )
    rates_df = fit_rates(memberships_df, [110, 90], [100, 0], 4.0, tolerance=1e-6)
    rates = [row.rate for row in rates_df.sort("membership").collect()]
    # The second row would need a negative rate; with it clamped to 0, the first has a closed-form optimum.
    assert rates == pytest.approx(
        [0, (80 * 100 / 110) / (80**2 / 110 + 20**2 / 90)], abs=1e-4
    )


def test_near_empty_domain_does_not_shrink_mixture():
    target_tokens = MixtureTargets(flattening=0, max_rate=1).per_domain(
        {"large": 900.0, "small": 100.0, "absent": 0.5}
    )
    assert target_tokens == pytest.approx([100, 100, 0.5])


def test_fully_sampled_domain_keeps_all_documents(spark):
    targets = MixtureTargets(flattening=0.7, max_rate=1.0)
    plan = index_by_doc_id(
        plan_mixture(corpus(spark), make_labelled_docs(spark), targets)
    )
    smallest_domain_rows = [plan[doc_id] for doc_id in range(360, 400)]
    assert [(row.rate, row.copies) for row in smallest_domain_rows] == [
        (pytest.approx(1), 1)
    ] * 40
    docs = documents(
        spark, {doc_id: generate_text(doc_id, 20, "ab") for doc_id in range(500)}
    )
    assert (
        resample_documents(docs, make_labelled_docs(spark, ["north"]), targets).count()
        == 500
    )


def test_handles_empty_tables_and_rejects_unknown_domains(spark):
    assert plan_mixture(documents(spark, {}), make_labelled_docs(spark)).isEmpty()
    [row] = plan_mixture(
        documents(spark, {1: "a b"}), make_labelled_docs(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, {UNLABELLED: 1.0}, 1.0, 1)
    with pytest.raises(ValueError, match="east"):
        MixtureTargets({"east": 1}).per_domain({"north": 5.0})
