"""Detect benchmark passages in training text, allowing word substitutions. Uses only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.columns import aliased_columns
from linkrank.llm.columns import row_key, text_or_empty
from linkrank.llm.staging import StagingWorkspace, skew_aware_join, bloom_prefilter

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of benchmark contexts compared per hit. Seeds with more are treated as skewed and
# split by finer masks. This affects only the join strategy, never which windows overlap.
CROWD_CONTEXTS = 64


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks used to find candidates.

    An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches. A mask hashes
    the words at its 1 positions and ignores those at its 0 positions. The masks must be lossless: for
    any placement of the substitutions, at least one mask must fit in the window without hashing any of them.
    """

    masks: Sequence[str] = ("10111111", "11101111", "11110010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and "1" in mask and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                f"masks must be strings of 0 and 1 that fit into the window, got {self.masks}"
            )
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"these masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - self.shortest


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    with_items: bool = True,
) -> DataFrame:
    """Flag and locate overlaps with a benchmark of ``(item_id, text)``, returning one row per input row.

    Words are runs of letters and digits, compared in lowercase. Every position on both sides is
    hashed with each mask, the sides are joined on the hash, and the words around each hit are
    verified, so there are no false negatives. ``spans`` holds the overlapping word ranges, zero-based
    with an exclusive ``stop``. ``item_ids`` lists every item matched by any window.

    Items with the same wording are compared as one set. For a preamble shared by many items and many
    documents, the number of comparisons is therefore O(items + documents). Only the ``item_ids`` lists
    grow as O(items * documents); pass ``with_items=False`` to omit that column.

    Items shorter than the window must match exactly and in full. Items shorter than every mask are too
    short to indicate contamination and are ignored. Null and empty texts never match. Duplicate rows
    and rows with a null ID are processed normally. Items with a null ID count as matches but are not
    listed. Extra columns are ignored.
    """
    seeds = seeds or SpacedSeeds()
    mask_lengths = ", ".join(str(len(mask)) for mask in seeds.masks)
    item_seeds = (
        _hash_positions(benchmark, F.col("item_id").cast("long"), seeds)
        .filter(f"position + array({mask_lengths})[mask] <= n_words")
        .groupBy(
            "seed",
            *aliased_columns(
                expected=_seed_context_sql(seeds),
                width=f"least(n_words, {seeds.window})",
            ),
        )
        .agg(*_item_set_aggregates("key"))
    )
    with StagingWorkspace(docs.sparkSession) as work:
        index = work.save(item_seeds).frame
        candidates = bloom_prefilter(
            _hash_positions(docs, row_key(), seeds), index, "seed"
        )
        hits = work.save(
            candidates.select(
                "key",
                "position",
                "seed",
                *aliased_columns(found=_seed_context_sql(seeds)),
            )
        ).frame
        hit_counts = hits.groupBy("seed").agg(*aliased_columns(hits="count(*)"))
        skew_flags = index.groupBy("seed").agg(
            *aliased_columns(crowded=f"count(*) > {CROWD_CONTEXTS}")
        )
        matched_index = work.save(
            index.join(hit_counts.join(skew_flags, "seed"), "seed"),
            crowds="bool_or(crowded)",
        )

        pairs = skew_aware_join(
            hits,
            replace(
                matched_index,
                frame=matched_index.frame.filter("NOT crowded").drop("item_ids"),
            ),
            ["seed"],
            "hits",
        )
        windows = _verify(
            _explode_windows(pairs, seeds, "found", "expected"), seeds
        ).select(*_window_location_columns(seeds), "item_set")
        members = matched_index.frame.filter("NOT crowded").select(
            "item_set", "item_ids"
        )
        if matched_index.metrics["crowds"]:
            skewed_windows, skewed_members = _match_skewed_seeds(
                work, hits, matched_index.frame.filter("crowded"), seeds
            )
            windows, members = windows.unionByName(skewed_windows), members.unionByName(
                skewed_members
            )
        summary = (
            _add_item_ids(work, _summarize_overlaps(windows), members)
            if with_items
            else _summarize_overlaps(windows)
        )
        overlaps = work.keep(summary.drop("item_sets")).frame

    result_columns = aliased_columns(
        contaminated="spans IS NOT NULL",
        n_overlap_words="coalesce(n_overlap_words, 0L)",
        **({"item_ids": "coalesce(item_ids, array())"} if with_items else {}),
        spans="coalesce(spans, array())",
    )
    joined = docs.select(row_key().alias("key")).join(overlaps, "key", "left")
    return joined.select("key.doc_id", *result_columns, "key.text_hash")


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _item_set_aggregates(id_column: str) -> list[Column]:
    """Build aggregates for a group's sorted ``item_ids`` and their hash, ``item_set``, used as a join key."""
    ids_sql = f"sort_array(collect_set({id_column}))"
    return aliased_columns(item_ids=ids_sql, item_set=f"xxhash64({ids_sql})")


def _hash_positions(texts: DataFrame, key: Column, seeds: SpacedSeeds) -> DataFrame:
    """Return one row per word position and mask, with its seed hash and the text's zero-padded word hashes.

    Spark's generated code passes the word array by reference, and it is sliced before any shuffle.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    padding = F.array_repeat(F.lit(0).cast("long"), seeds.reach)
    padded = F.concat(
        padding, F.transform(words, lambda word: F.xxhash64(word)), padding
    )
    hashes_sql = ", ".join(
        f"xxhash64({mask_index}, {', '.join(f'words[position + {seeds.reach + offset}]' for offset in _get_mask_offsets(mask))})"
        for mask_index, mask in enumerate(seeds.masks)
    )
    positions_sql = f"if(n_words < {seeds.shortest}, array(), sequence(0, n_words - {seeds.shortest}))"
    return (
        texts.select(key.alias("key"), padded.alias("words"))
        .selectExpr("*", f"size(words) - {2 * seeds.reach} AS n_words")
        .selectExpr("*", f"explode({positions_sql}) AS position")
        .selectExpr("*", f"posexplode(array({hashes_sql})) AS (mask, seed)")
    )


def _seed_context_sql(seeds: SpacedSeeds) -> str:
    """Return SQL for the slice of words covering every window that can contain a seed at ``position``."""
    return f"slice(words, position + 1, {seeds.reach + seeds.window})"


def _explode_windows(
    rows: DataFrame, seeds: SpacedSeeds, *context_columns: str
) -> DataFrame:
    """Explode each seed into one row per in-bounds window, slicing ``context_columns`` to that window."""
    bounds_checks = [
        f"{column}[{end}] <> 0"
        for column in context_columns
        for end in ("shift", "shift + width - 1")
    ]
    shifted = rows.selectExpr(
        "*", f"explode(sequence(0, {seeds.reach})) AS shift"
    ).filter(" AND ".join(bounds_checks))
    return shifted.withColumns(
        {
            column: F.expr(f"slice({column}, shift + 1, width)")
            for column in context_columns
        }
    )


def _window_location_columns(seeds: SpacedSeeds) -> list[Column]:
    """Return the document key, start position and width columns for a window around a hit."""
    return aliased_columns(
        key="key", start=f"position + shift - {seeds.reach}", width="width"
    )


def _verify(pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep pairs whose ``found`` and ``expected`` windows are within the substitution limit."""
    mismatch_count_sql = (
        "size(array_remove(zip_with(found, expected, (a, b) -> a <> b), false))"
    )
    return pairs.filter(
        f"{mismatch_count_sql} <= if(width = {seeds.window}, {seeds.substitutions}, 0)"
    )


def _match_skewed_seeds(
    work: StagingWorkspace, hits: DataFrame, contexts: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Find the overlapping windows and their items for seeds with many benchmark ``contexts``.

    Returns ``(key, start, width, item_set)`` and ``(item_set, item_ids)``. Windows that match under a
    fine mask overlap, so one comparison per hash verifies all its items. Each distinct word sequence
    is looked up once, regardless of how many documents contain it.
    """
    item_contexts = contexts.select(
        "expected", "width", F.explode_outer("item_ids").alias("item_id")
    )
    item_hashes = _add_fine_hashes(
        _explode_windows(item_contexts, seeds, "expected"), "expected", seeds
    )
    index = work.save(
        item_hashes.groupBy("fine").agg(
            *_item_set_aggregates("item_id"), *aliased_columns(expected="min(expected)")
        )
    ).frame

    skewed_seeds = work.save(contexts.select("seed", "width", "hits").distinct())
    hit_windows = _explode_windows(
        skew_aware_join(hits, skewed_seeds, ["seed"], "hits"), seeds, "found"
    )
    windows = work.save(
        hit_windows.select(
            *_window_location_columns(seeds),
            "found",
            *aliased_columns(wording="xxhash64(found)"),
        ).distinct()
    ).frame
    ngram_counts = windows.groupBy("wording", "found", "width").agg(
        *aliased_columns(holders="count(*)")
    )

    candidates = work.save(
        bloom_prefilter(_add_fine_hashes(ngram_counts, "found", seeds), index, "fine")
    ).frame
    matched_index = work.save(
        index.join(
            candidates.groupBy("fine").agg(*aliased_columns(hits="count(*)")), "fine"
        )
    )
    verified = _verify(
        skew_aware_join(
            candidates,
            replace(matched_index, frame=matched_index.frame.drop("item_ids")),
            ["fine"],
            "hits",
        ),
        seeds,
    )
    matched_ngrams = work.save(
        verified.select("wording", "holders", "item_set").distinct()
    )
    matched_windows = skew_aware_join(windows, matched_ngrams, ["wording"], "holders")
    return matched_windows.select(
        "key", "start", "width", "item_set"
    ), matched_index.frame.select("item_set", "item_ids")


def _add_fine_hashes(windows: DataFrame, column: str, seeds: SpacedSeeds) -> DataFrame:
    """Emit one row per combination of substituted positions in ``column``, with a ``fine`` hash of the other words."""
    ignored_positions = combinations(map(str, range(seeds.window)), seeds.substitutions)
    arrays_sql = ", ".join(
        f"array({', '.join(positions)})" for positions in ignored_positions
    )
    masks_sql = f"CAST(if(width = {seeds.window}, array({arrays_sql}), array(array())) AS array<array<int>>)"
    masked_words_sql = f"transform({column}, (word, place) -> if(array_contains(ignored, place), 0L, word))"
    return windows.selectExpr("*", f"explode({masks_sql}) AS ignored").selectExpr(
        "*", f"xxhash64({masked_words_sql}) AS fine"
    )


def _summarize_overlaps(windows: DataFrame) -> DataFrame:
    """Merge matched windows into spans, returning one row per contaminated document."""
    positions_sql = "transform(collect_set(struct(start, width)), w -> sequence(w.start, w.start + w.width - 1))"
    aggregates = aliased_columns(
        item_sets="collect_set(item_set)",
        words=f"sort_array(array_distinct(flatten({positions_sql})))",
    )
    coverage = windows.distinct().groupBy("key").agg(*aggregates)
    next_positions_sql = "transform(words, position -> position + 1)"
    starts_sql = f"array_except(words, {next_positions_sql})"
    stops_sql = f"array_except({next_positions_sql}, words)"
    spans_sql = (
        f"zip_with({starts_sql}, {stops_sql}, (start, stop) -> struct(start, stop))"
    )
    return coverage.select(
        "key",
        "item_sets",
        *aliased_columns(n_overlap_words="bigint(size(words))", spans=spans_sql),
    )


def _add_item_ids(
    work: StagingWorkspace, summary: DataFrame, members: DataFrame
) -> DataFrame:
    """Add ``item_ids`` to the summary by looking up each document's ``item_sets`` in ``members``."""
    summary = work.save(summary).frame
    doc_item_sets = summary.select("key", F.explode("item_sets").alias("item_set"))
    doc_counts = doc_item_sets.groupBy("item_set").agg(
        *aliased_columns(holders="count(*)")
    )
    item_sets = work.save(
        members.distinct().join(doc_counts, "item_set"),
        entries="sum(array_size(item_ids))",
    )
    aggregates = aliased_columns(
        item_ids="sort_array(array_distinct(flatten(collect_list(item_ids))))"
    )
    return summary.join(
        skew_aware_join(doc_item_sets, item_sets, ["item_set"], "holders")
        .groupBy("key")
        .agg(*aggregates),
        "key",
    )
