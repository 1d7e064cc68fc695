"""Host-level quality filtering: reject all of a host's pages when most of them fail the quality rules."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import double_literal, aliased_columns
from linkrank.llm.batches import (
    Batches,
    flatten_lists,
    in_repeated_window,
    lengths_to_segment_ids,
    slice_batches,
    split_words,
)
from linkrank.llm.columns import doc_id, extract_host, text_hash, sanitize_text
from linkrank.llm.staging import StagingWorkspace, skew_aware_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# SQL predicates on the signals, true when a document fails. Failing a base rule rejects the document.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
# These rules are too coarse to reject a single document, but count toward its host's failure rate.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
}

MAX_FAILURE_RATE = 0.5
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (5.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its mean and effective sample size in documents."""

    mean: float
    strength: float


def judge_by_host(
    docs: DataFrame,
    host: str = "source",
    max_failure_rate: float = MAX_FAILURE_RATE,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Return the quality signals, failed rules, host failure rate and ``kept`` flag for each input row.

    ``host_failure_rate`` is the fraction of a host's documents that fail any rule, shrunk toward a
    beta prior fitted to all hosts so that a couple of bad pages do not exclude a whole site. A document
    is kept if it passes every base rule and that rate is at most ``max_failure_rate``. ``host`` names
    a column of hostnames or URLs.

    The signals count words, word characters, symbols, non-blank lines, duplicate non-blank lines, and
    words inside repeated three-word windows. Null text is treated as empty and fails as too short.
    Rows without a host get a null rate and can only be rejected by the base rules. Duplicate rows and
    rows with a null ID are counted normally. Extra columns are ignored.
    """
    rules = {**BASE_RULES, **host_rules}
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    texts = docs.select(
        doc_id(), text_hash(), extract_host(host).alias("host"), sanitize_text()
    )
    schema = ", ".join(
        [
            "doc_id long, text_hash long, host string",
            *(f"{name} long" for name in SIGNALS),
        ]
    )
    with StagingWorkspace(docs.sparkSession) as work:
        doc_signals = work.keep(
            texts.mapInArrow(_compute_signals, schema)
        ).frame.withColumns(
            {
                "base_failed": F.expr(" OR ".join(BASE_RULES.values())),
                "failed_rules": failed_rules,
                "site": F.xxhash64("host"),
            }
        )
        aggregates = aliased_columns(
            documents="count(*)",
            failures="count_if(size(failed_rules) > 0)",
            known="count(host) > 0",
        )
        host_stats = work.keep(doc_signals.groupBy("site").agg(*aggregates))
    prior = fit_prior(host_stats.frame.filter("known"))
    rate_sql = f"(failures + {double_literal(prior.mean * prior.strength)}) / (documents + {double_literal(prior.strength)})"
    scored_docs = skew_aware_join(
        doc_signals, host_stats, ["site"], "documents"
    ).select("*", *aliased_columns(host_failure_rate=f"if(known, {rate_sql}, NULL)"))
    kept_flag = aliased_columns(
        kept=f"NOT base_failed AND coalesce(host_failure_rate <= {double_literal(max_failure_rate)}, true)"
    )
    detail_columns = ["failed_rules", "host", "host_failure_rate", "text_hash"]
    return scored_docs.select(
        "doc_id", *SIGNALS, "base_failed", *kept_flag, *detail_columns
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to ``(documents, failures)`` by the method of moments.

    Greater overdispersion in the host failure rates gives a weaker prior.
    """
    moments = aliased_columns(
        mean="avg(failures / documents)",
        variance="var_samp(failures / documents)",
        noise="avg(1 / documents)",
    )
    mean, variance, noise = host_stats.agg(*moments).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if variance is None or mean in (0, 1) or noise == 1:
        return BetaPrior(mean or 0.0, min_strength)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return BetaPrior(
        mean, max(min_strength, 1 / max(correlation, 1 / (1 + max_strength)) - 1)
    )


def _compute_signals(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        n_lines, n_distinct_lines = _count_lines(batch["text"])
        signals = {
            "n_words": words.counts,
            "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
            "n_symbols": words.total(
                pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()
            ),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": np.bincount(
                words.owners, in_repeated_window(words, REPEAT_WINDOW), len(batch)
            ),
            "n_lines": n_lines,
        }
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "text_hash", "host")
        }
        yield pa.record_batch(
            passthrough_columns
            | {name: signals[name].astype(np.int64) for name in SIGNALS}
        )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = lengths_to_segment_ids(np.diff(offsets))[has_word]
    distinct_keys = np.unique(
        doc_indices * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_keys // len(lines), minlength=len(texts)
    )
