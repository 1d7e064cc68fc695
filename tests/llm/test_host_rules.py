import numpy as np
from pytest import approx

from linkrank.llm import queries
from linkrank.llm.host_rules import PRIOR_STRENGTH_BOUNDS, fit_prior, judge_by_host
from linkrank.session import local_table
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_column,
)

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_sample_corpus_signals_match_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    expected = {
        doc_id: brute_force.signals(text)
        for doc_id, text in read_sample_column(sample_dir).items()
    }
    actual_df = queries.host_quality_rules(spark, str(sample_dir))
    assert collect_by_id(actual_df, *SIGNALS, "kept") == {
        doc_id: (*signals, not signals[-1]) for doc_id, signals in expected.items()
    }


def test_edge_case_signals_match_brute_force(spark):
    half_repeated = " ".join(
        [f"a{n}" for n in range(15)] * 2 + [f"b{n}" for n in range(30)]
    )
    texts = [
        None,
        "",
        " \n \n ",
        "a b",
        "c a b",
        "c",
        "a a a a",
        "x\r\nx\nx\n\x0b\n\x0b",
        "𝄞é\xa0<b>\x1c|\x00",
    ]
    texts += [
        half_repeated,
        half_repeated + " a0 a1 a2",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 300_000),
    ]
    expected = dict(enumerate(map(brute_force.signals, texts)))
    assert (
        collect_by_id(judge_by_host(documents(spark, texts).coalesce(1)), *SIGNALS)
        == expected
    )


def test_drops_entire_low_quality_host_and_shrinks_small_host_toward_prior(
    spark, salted
):
    page_counts = {"spam": (2, 38), "tiny": (1, 2), None: (1, 30)} | {
        f"good{n}": (18, 2) for n in range(8)
    }
    low_quality_text = " ".join(f"{word}###" for word in generate_text("junk").split())
    rows = [
        (text, host)
        for host, (n_good, n_bad) in page_counts.items()
        for text in [generate_text(host)] * n_good + [low_quality_text] * n_bad
    ]
    actual_df = judge_by_host(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    result_columns = ["kept", "host_failure_rate"]
    host_results = collect_by_id(
        actual_df.select("host", *result_columns).distinct(),
        *result_columns,
        key="host",
    )
    assert [host for host, (kept, _) in host_results.items() if not kept] == ["spam"]
    assert (
        0.1 < host_results["good0"][1] < host_results["tiny"][1] < 0.5
        and host_results[None][1] is None
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 200, 5000)

    def simulate_and_fit(failure_rates):
        counts = np.stack(
            [host_sizes, rng.binomial(host_sizes, failure_rates)], axis=1
        ).tolist()
        return fit_prior(local_table(spark, counts, "documents long, failures long"))

    beta_prior = simulate_and_fit(rng.beta(4, 16, len(host_sizes)))
    assert (beta_prior.mean, beta_prior.strength) == approx((0.2, 20), rel=0.15)
    assert simulate_and_fit(0.2).strength > PRIOR_STRENGTH_BOUNDS[1] / 3
