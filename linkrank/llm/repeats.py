"""Exact substring deduplication across a corpus, using run-length indexes.

A corpus is too large for one index, so text is partitioned across many small ones such that identical
windows are always co-located. Windows whose anchor occurs only once are unique and are skipped. The
remaining candidates (``suspects``) are routed to their anchor's bucket (``home``): the block of text
where it first occurs. This groups a passage with all its copies, the repetitive input the index is designed
for, and the index finds each window's first occurrence. Hashes are used only for routing, never for matching.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.llm import stretches as tasks
from linkrank.llm.columns import doc_id, text_or_empty
from linkrank.llm.staging import StagingWorkspace, skew_aware_join, grouped
from linkrank.parameters import check_count
from linkrank.plans.lanes import union_all

DOCUMENT_KEYS = ["owner", "version"]
# Each bucket corresponds to a block of 2 ** BUCKET_BITS bytes in one document.
BUCKET_BITS = 12
# Buckets with more text than this are split using longer anchors.
HOME_BYTES = tasks.INDEX_BYTES


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove duplicate substrings, returning ``(doc_id, n_bytes, n_removed, spans, kept)`` per input row.

    Texts are processed as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_length`` bytes
    that also occurs earlier: in a document with a smaller id, or at a lower offset in the same one. These
    substrings may overlap, never cross documents, and are matched against the original input. ``spans``
    are the maximal removed ranges, zero-based with an exclusive ``stop``. ``kept`` is binary, since a
    removal can split a multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same
    result. Null ids sort last, and different texts with the same id are ordered by hash.
    Extra columns are ignored.
    """
    check_count("min_length", min_length, 24)
    body = text_or_empty().cast("binary")
    texts = docs.select(
        doc_id(),
        *aliased_columns(owner=f"coalesce(bigint(doc_id), {2**63 - 1}L)", start="0"),
        F.hash(body).alias("version"),
        body.alias("body"),
    )
    choices = min_length * 16 // 25
    with StagingWorkspace(docs.sparkSession) as work:
        candidates = work.keep(
            _find_candidate_runs(work, texts, min_length, choices)
        ).frame
        extract_segments = partial(tasks.cut_suspects, min_length=min_length)
        segments = texts.join(candidates, DOCUMENT_KEYS).mapInArrow(
            extract_segments, tasks.SEGMENT_SCHEMA
        )
        shards = grouped(
            _build_bounded_buckets(work, segments, min_length, choices),
            "home",
            *DOCUMENT_KEYS,
            "start",
        )
        ranges = shards.mapInArrow(
            partial(tasks.find_originals, min_length=min_length), tasks.RANGE_SCHEMA
        )
        bounds = aliased_columns(
            originals="concat(collect_list(start), collect_list(stop))"
        )
        first_occurrences = work.keep(ranges.groupBy(*DOCUMENT_KEYS).agg(*bounds)).frame
    annotated = texts.join(
        candidates.join(first_occurrences, DOCUMENT_KEYS, "left"), DOCUMENT_KEYS, "left"
    )
    return annotated.mapInArrow(
        partial(tasks.cut_repeats, min_length=min_length), tasks.RESULT_SCHEMA
    )


def _find_candidate_runs(
    work: StagingWorkspace, texts: DataFrame, min_length: int, choices: int
) -> DataFrame:
    """Return each document's sorted runs of windows whose anchor occurs more than once, with their buckets."""
    anchors = texts.mapInArrow(
        partial(tasks.list_anchors, min_length=min_length, choices=choices),
        tasks.ANCHOR_SCHEMA,
    )
    bucket = (
        f"min(shiftleft(owner, {31 - BUCKET_BITS}) | shiftright(start, {BUCKET_BITS}))"
    )
    repeated = work.save(
        anchors.groupBy("anchor")
        .agg(*aliased_columns(seen="sum(sightings)", home=bucket))
        .filter("seen > 1")
    )
    runs = skew_aware_join(anchors, repeated, ["anchor"], "seen")
    return runs.groupBy(*DOCUMENT_KEYS).agg(
        *aliased_columns(
            suspects="sort_array(collect_set(struct(start, windows, home)))"
        )
    )


def _build_bounded_buckets(
    work: StagingWorkspace, stretches: DataFrame, min_length: int, choices: int
) -> DataFrame:
    """Return segments covering every first occurrence among the candidates, in buckets of bounded size.

    Among identical segments only the earliest can contain a first occurrence, so duplicates are dropped
    before the shuffle. Buckets that are still oversized are split using progressively longer anchors. The
    final anchor is the full window, at which point a bucket holds little more than one window.
    """
    bounded = []
    while True:
        earliest = stretches.groupBy("home", "body").agg(
            *aliased_columns(origin="min(struct(owner, version, start))")
        )
        deduped = work.save(earliest.select("origin.*", "home", "body")).frame
        bucket_sizes = deduped.groupBy("home").agg(
            *aliased_columns(stretches="count(*)", size="sum(length(body))")
        )
        oversized = work.save(bucket_sizes.filter(f"size > {HOME_BYTES}"))
        if not oversized.rows or choices == 1:
            return union_all([*bounded, deduped])
        bounded.append(
            skew_aware_join(deduped, oversized, ["home"], "stretches", "left_anti")
        )
        choices = max(1, choices // 4)
        split = partial(tasks.cut_finer, min_length=min_length, choices=choices)
        stretches = skew_aware_join(
            deduped, oversized, ["home"], "stretches", "left_semi"
        ).mapInArrow(split, tasks.SEGMENT_SCHEMA)
