"""Main-text extraction from web pages by detecting boilerplate repeated across each host.

The tags and words of a host's pages are concatenated, and a suffix array finds long substrings that
occur in many distinct pages. Blocks covered by those substrings are treated as the site template.

Large hosts are split into shards, but counts are still host-wide. A substring that is frequent on
the host must be frequent in at least one shard, so the job first generates candidates per shard, then
counts all candidates exactly, and finally removes boilerplate. All three passes reuse the same shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.llm.batches import (
    Batches,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
    slice_batches,
    split_words,
    window_hashes,
)
from linkrank.llm.columns import extract_host, sanitize_text
from linkrank.llm.html_blocks import ARTICLE, DISPUTED, PLAIN, read_blocks
from linkrank.llm.staging import (
    StagingWorkspace,
    skew_aware_join,
    get_shuffle_partitions,
)
from linkrank.llm.suffixes import build_suffix_array
from linkrank.parameters import check_count

# Target shard size, in pages or bytes of HTML, whichever limit is reached first.
SHARD_PAGES = 512
SHARD_BYTES = 4 << 20
SHARD_KEYS = ["host", "shard"]

REPORT_SCHEMA = "host long, shards long, needed long, substring long, pages long"
RESULT_SCHEMA = "page_id long, url string, text string, n_chars long, n_blocks long, n_repeated long, n_marked long"


@dataclass(frozen=True)
class RepeatThreshold:
    """Minimum fraction and number of a host's pages that must repeat a block for it to be boilerplate."""

    share: float
    pages: int

    def needed(self, host_pages: int) -> int:
        return max(2, self.pages, math.ceil(self.share * host_pages))


@dataclass(frozen=True)
class TemplateRules:
    """Minimum repeat length and frequency thresholds for each block position.

    Articles contain quotes and get copied, so a block between a page's unique blocks has a higher
    threshold than one before or after them. Blocks marked up as part of the article have the highest.
    """

    min_tokens: int = 8
    around: RepeatThreshold = RepeatThreshold(0.01, 2)
    between: RepeatThreshold = RepeatThreshold(0.4, 2)
    declared: RepeatThreshold = RepeatThreshold(0.8, 5)

    def fewest_pages(self, host_pages: int) -> int:
        return min(
            threshold.needed(host_pages)
            for threshold in (self.around, self.between, self.declared)
        )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules | None = None
) -> DataFrame:
    """Return one row per ``(page_id, url, html)`` input row, with the page's main ``text`` and ``n_chars``.

    The text is the page's blocks joined by spaces in document order, with two kinds removed.
    ``n_repeated`` counts blocks whose words mostly fall in substrings repeated across the host.
    ``n_marked`` counts blocks that repetition cannot detect, such as reader comments and rotating
    ads, which are removed because the markup flags them or places them outside the article.

    A page's least frequent blocks are always treated as content, so duplicate pages and rows keep their
    text. A page without a host is processed on its own. Null or empty HTML yields empty text, malformed
    HTML is parsed on a best-effort basis, null ids pass through, and extra columns are ignored.
    """
    rules = rules or TemplateRules()
    check_count("min_tokens", rules.min_tokens, 2)
    row_hash = F.xxhash64("page_id", "url", "html")
    host_key = F.when(extract_host("url").isNull(), row_hash).otherwise(
        F.xxhash64(extract_host("url"))
    )
    pages = pages.select(
        *aliased_columns(page_id="bigint(page_id)", url="string(url)"),
        sanitize_text("html"),
        host_key.alias("host"),
    )

    num_shards_expr = f"ceil(greatest(count(*) / {SHARD_PAGES}, sum(octet_length(html)) / {SHARD_BYTES}))"
    host_sizes = pages.groupBy("host").agg(
        *aliased_columns(
            host_pages="count(*)", shards=f"least(count(*), {num_shards_expr})"
        )
    )
    with StagingWorkspace(pages.sparkSession) as work:
        large_hosts = work.keep(host_sizes.filter("shards > 1"))
    parsed_pages = pages.mapInArrow(
        _parse_html_batches,
        "page_id long, url string, host long, parts string, zones binary",
    )
    sharded_pages = (
        skew_aware_join(parsed_pages, large_hosts, ["host"], "host_pages", "left")
        .withColumn(
            "shard", F.expr("pmod(xxhash64(page_id, url, parts), coalesce(shards, 1))")
        )
        .repartition(get_shuffle_partitions(pages), *SHARD_KEYS)
        .groupBy(*SHARD_KEYS)
    )
    if not large_hosts.rows:
        return sharded_pages.applyInArrow(
            lambda shard: _extract_shard_text(shard, None, rules), RESULT_SCHEMA
        )

    candidates_by_shard = _find_frequent_substrings(
        sharded_pages.applyInArrow(
            lambda shard: _report_candidates(shard, rules), REPORT_SCHEMA
        )
    )
    counts = sharded_pages.cogroup(candidates_by_shard).applyInArrow(
        lambda shard, candidates: _count_candidates(shard, candidates, rules),
        REPORT_SCHEMA,
    )
    shards_with_totals = sharded_pages.cogroup(_find_frequent_substrings(counts))
    return shards_with_totals.applyInArrow(
        lambda shard, totals: _extract_shard_text(shard, totals, rules), RESULT_SCHEMA
    )


def _find_frequent_substrings(reports: DataFrame) -> GroupedData:
    """Find substrings whose total page count meets the threshold and replicate them to their host's shards.

    Each must occur in a fixed fraction of the host's pages, so their number does not grow with host size.
    """
    totals = reports.groupBy("host", "shards", "needed", "substring").agg(
        *aliased_columns(pages="sum(pages)")
    )
    replicated_totals = totals.filter("pages >= needed").selectExpr(
        "host AS to_host",
        "explode(sequence(0L, shards - 1)) AS to_shard",
        "substring",
        "pages",
    )
    return replicated_totals.groupBy("to_host", "to_shard")


class _SubstringCounts:
    """The distinct substrings of ``length`` tokens in a shard, and the number of pages containing each."""

    def __init__(self, shard: pa.Table, length: int):
        parts, offsets = _split_page_parts(shard)
        self._tokens = split_words(parts)
        self._length = length
        token_to_page = lengths_to_segment_ids(np.diff(offsets))[self._tokens.owners]
        suffix_array, rank = build_suffix_array(self._tokens.ids, length)
        # Suffixes with the same leading tokens are adjacent in the suffix array and have the same rank.
        self._starts = suffix_array[
            token_to_page[suffix_array]
            == np.append(token_to_page, -1).take(suffix_array + length - 1, mode="clip")
        ]
        run_start_mask = is_run_start(rank[self._starts])
        self._kinds = np.cumsum(run_start_mask) - 1
        substring_page_keys = np.sort(self._kinds << 32 | token_to_page[self._starts])
        self.pages = np.bincount(
            substring_page_keys[is_run_start(substring_page_keys)] >> 32
        )
        self._examples = self._starts[run_start_mask]

    def fingerprints(self) -> np.ndarray:
        """Return a hash for each substring that is consistent across shards."""
        return window_hashes(self._tokens.hashes(), self._length)[self._examples].view(
            np.int64
        )

    def spreads(self, pages: np.ndarray) -> np.ndarray:
        """Return, for each page part, the highest page count reached by more than half of its tokens."""
        counts_at_start = np.zeros(len(self._tokens.ids), np.int64)
        counts_at_start[self._starts] = pages[self._kinds]
        token_page_counts = counts_at_start.copy()
        for shift in range(1, self._length):
            np.maximum(
                token_page_counts[shift:],
                counts_at_start[:-shift],
                out=token_page_counts[shift:],
            )
        radix = token_page_counts.max(initial=0) + 1
        sorted_keys = np.append(
            np.sort(self._tokens.owners * radix + token_page_counts), 0
        )
        return (
            sorted_keys[
                lengths_to_offsets(self._tokens.counts)[:-1]
                + (self._tokens.counts - 1) // 2
            ]
            % radix
        )


def _parse_html_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        parts, zones = zip(*map(read_blocks, batch["html"].to_pylist()))
        block_columns = {
            "parts": pa.array(map("\n".join, parts)),
            "zones": pa.array(map(bytes, zones), pa.binary()),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("page_id", "url", "host")} | block_columns
        )


def _split_page_parts(shard: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Split each page's newline-delimited tags and text into one flat array with per-page offsets."""
    return flatten_lists(pc.split_pattern(shard["parts"].combine_chunks(), "\n"))


def _report_candidates(shard: pa.Table, rules: TemplateRules) -> pa.Table:
    """Report substrings whose page count exceeds half of this shard's share of the host threshold.

    Pruned counts sum to less than half the threshold, so a frequent substring's reports must cover the rest.
    """
    num_shards = shard["shards"][0].as_py()
    if num_shards is None:
        return _build_report(shard)
    min_pages = rules.fewest_pages(shard["host_pages"][0].as_py())
    prune_threshold = (min_pages - 1) // (2 * num_shards)
    substring_counts = _SubstringCounts(shard, rules.min_tokens)
    is_frequent = substring_counts.pages > prune_threshold
    return _build_report(
        shard,
        min_pages - num_shards * prune_threshold,
        substring_counts.fingerprints()[is_frequent],
        substring_counts.pages[is_frequent],
    )


def _count_candidates(
    shard: pa.Table, candidates: pa.Table, rules: TemplateRules
) -> pa.Table:
    """Report the exact number of pages in this shard that contain each candidate substring."""
    if not len(shard) or not len(candidates):
        return _build_report(shard)
    substring_counts = _SubstringCounts(shard, rules.min_tokens)
    fingerprints = substring_counts.fingerprints()
    is_candidate = _lookup_page_counts(fingerprints, candidates) > 0
    return _build_report(
        shard,
        rules.fewest_pages(shard["host_pages"][0].as_py()),
        fingerprints[is_candidate],
        substring_counts.pages[is_candidate],
    )


def _build_report(
    shard: pa.Table, needed: int = 0, substrings=(), pages=()
) -> pa.Table:
    host_columns = shard.select(["host", "shards"]).take(np.zeros(len(pages), np.int64))
    counts = {
        "needed": np.full(len(pages), needed),
        "substring": substrings,
        "pages": pages,
    }
    count_columns = {
        name: np.asarray(values, np.int64) for name, values in counts.items()
    }
    return pa.table(
        {
            "host": host_columns["host"],
            "shards": host_columns["shards"],
            **count_columns,
        }
    )


def _lookup_page_counts(fingerprints: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each substring's page count in ``totals``, defaulting to 0."""
    return (
        totals["pages"]
        .take(pc.index_in(fingerprints, totals["substring"]))
        .fill_null(0)
        .to_numpy()
    )


def _extract_shard_text(
    shard: pa.Table, totals: pa.Table | None, rules: TemplateRules
) -> pa.Table:
    """Extract each page's main text, using host-wide ``totals`` unless the shard contains the whole host."""
    host_pages = pc.max(shard["host_pages"]).as_py()
    substring_counts = _SubstringCounts(shard, rules.min_tokens)
    page_counts = (
        _lookup_page_counts(substring_counts.fingerprints(), totals)
        if host_pages
        else substring_counts.pages
    )
    host_pages = host_pages or len(shard)
    frequencies = substring_counts.spreads(
        np.where(page_counts >= rules.fewest_pages(host_pages), page_counts, 0)
    ).tolist()

    parts, offsets = _split_page_parts(shard)
    parts = parts.to_numpy(zero_copy_only=False)
    texts = []
    metrics = []
    for (start, stop), zones in zip(
        pairwise(offsets.tolist()), shard["zones"].to_pylist()
    ):
        content_blocks, n_repeated = _select_content_blocks(
            zones, frequencies[start + 1 : stop : 2], host_pages, rules
        )
        texts.append(" ".join(parts[start + 1 : stop : 2][content_blocks]))
        metrics.append(
            (
                len(texts[-1]),
                len(zones),
                n_repeated,
                len(zones) - n_repeated - len(content_blocks),
            )
        )
    metric_columns = zip(
        ("n_chars", "n_blocks", "n_repeated", "n_marked"),
        np.array(metrics, np.int64).reshape(-1, 4).T,
    )
    id_columns = {"page_id": shard["page_id"], "url": shard["url"]}
    return pa.table(
        {**id_columns, "text": pa.array(texts, pa.string()), **dict(metric_columns)}
    )


def _select_content_blocks(
    zones: bytes, frequencies: list[int], host_pages: int, rules: TemplateRules
) -> tuple[list[int], int]:
    """Return the indices of a page's content blocks and the number of blocks removed as repeated."""
    best_zone = next(
        (zone for zone in (ARTICLE, PLAIN, DISPUTED) if zone in zones), None
    )
    eligible_blocks = [block for block, zone in enumerate(zones) if zone == best_zone]
    min_frequency = min((frequencies[block] for block in eligible_blocks), default=0)
    rarest_blocks = [
        block for block in eligible_blocks if frequencies[block] == min_frequency
    ]
    content_range = range(rarest_blocks[0], rarest_blocks[-1]) if rarest_blocks else ()

    def is_template(block: int) -> bool:
        threshold = (
            rules.declared
            if zones[block] == ARTICLE
            else rules.between if block in content_range else rules.around
        )
        return frequencies[block] >= threshold.needed(host_pages)

    template_blocks = {
        block
        for block, frequency in enumerate(frequencies)
        if frequency > min_frequency and is_template(block)
    }
    return [block for block in eligible_blocks if block not in template_blocks], len(
        template_blocks
    )
