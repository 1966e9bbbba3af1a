"""Benchmark contamination detection using only DataFrame operations.

Texts are lowercased, tokenized into alphanumeric words and shingled. Shingles are weighted by
inverse document frequency across benchmark items. Every document window with the same shingle count
as some item gets a weighted SimHash fingerprint, computed from prefix sums. A multi-index over
blocks of the item fingerprints (Norouzi et al., 2012) returns every item of that size within the
Hamming radius, and candidates are verified by exact weighted Jaccard similarity. For items longer
than a document, the whole document is the window, so a standalone truncated item is also detected.

A window's similarity to any item is bounded by the fraction of its weight that occurs anywhere in
the benchmark. Pruning windows by this bound loses no matches and skips nearly all text. If the
benchmark can be broadcast, text without a run of benchmark shingles is filtered out map-side.

An item with fewer words than a shingle is treated as one shorter shingle. A window of that length
either equals it or shares no shingle with it, so these items use an exact lookup.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowsentry.llm.frames import (
    broadcast_if_small,
    document_key,
    fits_broadcast,
    join_findings,
    coalesce_empty,
    shuffle_partitions,
    repartition_if_small,
)
from flowsentry.sources.scratch import stage, staged

_MAX_LOOKUPS = 4
_STARTS_PER_PART = 1_024
_STARTS_PER_SEGMENT = 512
_PART_KEYS = ["doc", "offset"]
_WINDOW_KEYS = ["stretch", "start", "item"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    Identical texts have identical fingerprints. At similarity 0.8, about 10 of 64 bits differ, and
    more than 17 differ in about 1 of 180 cases. Within ``radius``, at least one of the ``blocks``
    differs in at most ``radius // blocks`` bits. The index contains every such variant of every
    block, so it finds all fingerprints within the radius.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingle_words must be positive and min_similarity in (0, 1]"
            )
        if self.radius < 0 or not 2 <= self.blocks <= 64:
            raise ValueError(
                "radius must not be negative and blocks must lie between 2 and 64"
            )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, similarity, matches`` for each document.

    See ``find_benchmark_matches`` for ``matches``. ``similarity`` is their maximum, or 0 if clean.
    Null and empty texts are clean. Duplicate rows and null or reused ids each get their own row.
    """
    findings = find_benchmark_matches(documents, benchmark, config)
    joined = join_findings(documents, findings, "left", columns=["doc_id"])
    matches = coalesce("finding.matches", array())
    return joined.select(
        "document.doc_id",
        (size(matches) > 0).alias("contaminated"),
        size(matches).cast("long").alias("n_items"),
        coalesce(array_max("finding.matches.similarity"), lit(0.0)).alias("similarity"),
        matches.alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``documents`` that ``contamination_report`` marks as clean, unchanged."""
    return join_findings(
        documents, find_benchmark_matches(documents, benchmark, config), "left_anti"
    )


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each contaminated ``doc`` and its ``matches`` in a benchmark of ``item_id, text``.

    Each match has the ``item_id``, the best window's ``similarity`` and ``first_word`` (zero-based,
    earliest on ties), and the Hamming ``distance`` between the fingerprints. Items shorter than a
    shingle match only their exact word sequence. Items with no words, including null texts, never
    match. Duplicate benchmark rows count once, and items with identical texts or null ids are all
    reported.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        tokenized = benchmark.select("item_id", _words().alias("words"))
        tokenized = tokenized.withColumn("item", xxhash64("words"))
        items = tokenized.select("item", "words").distinct()
        terms = materialize(_item_terms(items, config))
        n_terms, n_items, max_weight, min_item_weight, sizes = terms.agg(
            count("*"),
            count_distinct("item"),
            F.max("weight"),
            F.min("item_total"),
            collect_set("size"),
        ).first()
        sizes, max_weight = sorted(sizes) or [1], max_weight or 1
        min_hits = config.min_similarity * (min_item_weight or 0) / max_weight
        counters = _PackedCounters(max_weight * (_STARTS_PER_SEGMENT + sizes[-1]))
        weights = broadcast_if_small(
            terms.select("shingle", "weight").distinct(), n_terms
        )

        texts = repartition_if_small(
            documents.select(document_key().alias("doc"), "text")
        )
        if fits_broadcast(n_terms):
            parts = materialize(
                _find_candidate_parts(texts, weights, sizes[-1], min_hits, config)
            )
        else:  # A shuffle join would copy a part's text for each of its shingles.
            parts = texts.withColumn("offset", lit(0))
        occurrences = materialize(
            _find_candidate_segments(parts, weights, sizes[-1], min_hits, config)
        )
        segments = materialize(
            occurrences.select("stretch", "whole", "shingles").distinct()
        )
        windows = _fingerprint_windows(
            segments, weights, max_weight, sizes, counters, config
        )
        candidates = _find_candidate_pairs(
            windows, _fingerprint_items(terms, counters), n_items, config
        )
        verified = _verify_candidates(
            candidates, segments, broadcast_if_small(terms, n_terms), config
        )
        matches = _select_best_windows(verified, occurrences)
        short_items = items.filter(size("words").between(1, config.shingle_words - 1))
        if length_counts := dict(short_items.groupBy(size("words")).count().collect()):
            short_items = broadcast_if_small(
                short_items.select("item"), sum(length_counts.values())
            )
            matches = matches.unionByName(
                _find_exact_matches(texts, short_items, sorted(length_counts))
            )
        return stage(
            _collect_matches(matches, tokenized.select("item", "item_id").distinct())
        )


class _PackedCounters:
    """The 64 SimHash counters, bit-packed into longs so one addition updates several at once."""

    def __init__(self, max_sum: int) -> None:
        self.width = 16 if max_sum < 1 << 14 else 32
        self._ones = sum(1 << bit for bit in range(0, 64, self.width))

    def votes(self, shingle: str, weight: str) -> list[Column]:
        """Return packed counters holding ``weight`` for each set bit of the ``shingle`` hash."""
        return [
            expr(
                f"(shiftrightunsigned({shingle}, {shift}) & {self._ones}L) * ({weight})"
            )
            for shift in range(self.width)
        ]

    def fingerprint(self, sums: Column, total: Column) -> Column:
        """Build a fingerprint from the bits whose votes in ``sums`` exceed half of ``total``."""
        # Adding the bias sets the second-highest bit of exactly the counters with a majority.
        bias = ((1 << self.width - 2) - 1 - shiftright(total, 1)) * self._ones

        def append_majority_bits(acc: Column, packed: Column) -> Column:
            majority_bits = shiftright(packed + bias, self.width - 2).bitwiseAND(
                self._ones
            )
            return shiftleft(acc, 1).bitwiseOR(majority_bits)

        # Unrolling this would generate a method too large for the JVM to compile. Making it
        # non-nullable stops Spark from copying it into the filters that it infers from joins.
        zero = lit(0).cast("long")
        return coalesce(aggregate(reverse(sums), zero, append_majority_bits), zero)


def _words() -> Column:
    return regexp_extract_all(
        lower(coalesce_empty("text")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _shingle_at(position: Column, config: MatchConfig) -> Column:
    return xxhash64(*(col("words")[position + i] for i in range(config.shingle_words)))


def _explode_shingles(
    tokenized: DataFrame, keys: list[str], config: MatchConfig
) -> DataFrame:
    positions = sequence(lit(0), size("words") - config.shingle_words)
    positions = when(size("words") >= config.shingle_words, positions)
    exploded = tokenized.select(*keys, "words", explode(positions).alias("place"))
    return exploded.select(
        *keys, "place", _shingle_at(col("place"), config).alias("shingle")
    )


def _item_terms(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct shingles of each ``item`` with their ``count`` and ``weight``.

    ``size`` is the item's total shingle count and ``item_total`` is its total weight.
    """
    terms = (
        _explode_shingles(items, ["item"], config).groupBy("item", "shingle").count()
    )
    idf = floor(log2(lit(items.count()) / count("*")))
    weights = terms.groupBy("shingle").agg((idf + 1).alias("weight"))
    return terms.join(weights, "shingle").selectExpr(
        "*",
        "int(sum(count) OVER (PARTITION BY item)) AS size",
        "sum(count * weight) OVER (PARTITION BY item) AS item_total",
    )


def _min_guaranteed_run(min_hits: float, config: MatchConfig) -> int:
    """Return how many consecutive benchmark shingles a matching window is guaranteed to contain.

    At most ``1 - min_similarity`` of its shingles are not in the benchmark, and each can add a run.
    """
    max_runs = 1 + min_hits * (1 - config.min_similarity) / config.min_similarity
    return max(math.ceil(min_hits / max_runs - 1e-9), 1)


def _find_candidate_parts(
    texts: DataFrame,
    vocabulary: DataFrame,
    max_item_size: int,
    min_hits: float,
    config: MatchConfig,
) -> DataFrame:
    """Return the ``doc``, word ``offset`` and ``text`` of each part that could contain a match.

    Each run of ``vocabulary`` shingles emits its part's text, so long documents are split to limit
    the cost. Every window fits in one part, and only a whole document can be shorter than an item.
    """
    item_words = max_item_size + config.shingle_words - 1
    step = max(_STARTS_PER_PART, 4 * item_words)  # Overlap adds at most 25% more text.
    offsets = sequence(lit(0), greatest(size("words") - item_words, lit(0)), lit(step))
    parts = texts.select("doc", _words().alias("words")).withColumn(
        "offset", explode(offsets)
    )
    parts = parts.withColumn(
        "words", F.slice("words", col("offset") + 1, step + item_words - 1)
    )

    # Filtering on single shingles would keep every text that shares a common phrase with an item.
    run_length = min(_min_guaranteed_run(min_hits, config), _MAX_LOOKUPS)
    max_start = size("words") - (run_length + config.shingle_words - 1)
    runs = parts.withColumn(
        "place", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    for lookahead in range(run_length):
        join_condition = _shingle_at(col("place") + lookahead, config) == col("shingle")
        runs = runs.join(vocabulary, join_condition, "left_semi")
    return runs.select(*_PART_KEYS, concat_ws(" ", "words").alias("text")).distinct()


def _find_candidate_segments(
    parts: DataFrame,
    vocabulary: DataFrame,
    max_item_size: int,
    min_hits: float,
    config: MatchConfig,
) -> DataFrame:
    """Return ``doc``, ``first_word`` and ``shingles`` for regions dense in benchmark shingles.

    Long regions are split into overlapping segments, keyed by the content hash ``stretch``.
    ``whole`` is true if a segment covers its entire document part.
    """
    max_gap = math.floor((1 - config.min_similarity) * max_item_size + 1e-9)
    shingles = _explode_shingles(
        parts.select(*_PART_KEYS, _words().alias("words")), _PART_KEYS, config
    )
    hits = (
        shingles.join(vocabulary, "shingle", "left_semi")
        .select(*_PART_KEYS, "place")
        .distinct()
    )
    window_spec = Window.partitionBy(*_PART_KEYS).orderBy("place")
    gap = col("place") - lag("place").over(window_spec) - 1
    hits = hits.withColumn("opens", when(gap <= max_gap, 0).otherwise(1))
    regions = hits.withColumn("region", F.sum("opens").over(window_spec)).groupBy(
        *_PART_KEYS, "region"
    )
    regions = regions.agg(
        count("*").alias("hits"),
        greatest(F.min("place") - max_gap, lit(0)).alias("first"),
        (F.max("place") + max_gap).alias("last"),
    ).filter(col("hits") >= min_hits - 1e-9)
    starts = explode(sequence("first", "last", lit(_STARTS_PER_SEGMENT)))
    spans = regions.select(*_PART_KEYS, starts.alias("first_word"), "last").groupBy(
        *_PART_KEYS
    )
    spans = spans.agg(collect_list(struct("first_word", "last")).alias("spans"))

    tokenized = parts.join(spans, _PART_KEYS).select(
        *_PART_KEYS, "spans", _words().alias("words")
    )
    max_start = size("words") - config.shingle_words
    end = least(
        "last", col("first_word") + (_STARTS_PER_SEGMENT + max_item_size - 2), max_start
    )
    covers_part = (col("first_word") == 0) & (end == max_start)
    shingles = transform(
        sequence("first_word", end), lambda pos: _shingle_at(pos, config)
    )
    segments = tokenized.select(*_PART_KEYS, "words", inline("spans")).filter(
        col("first_word") <= end
    )
    doc_offset = (col("offset") + col("first_word")).alias("first_word")
    segments = segments.select(
        "doc", doc_offset, covers_part.alias("whole"), shingles.alias("shingles")
    )
    return segments.withColumn("stretch", xxhash64("whole", "shingles"))


def _fingerprint_windows(
    segments: DataFrame,
    weights: DataFrame,
    default_weight: int,
    sizes: list[int],
    counters: _PackedCounters,
    config: MatchConfig,
) -> DataFrame:
    """Compute each window's ``fingerprint`` and ``total`` weight, by ``start`` and ``size``."""
    shingles = segments.selectExpr(
        "stretch", "whole", "posexplode(shingles) AS (place, shingle)"
    )
    weighted = shingles.join(weights, "shingle", "left")
    weight = f"nvl(weight, {default_weight})"
    increments = [
        *counters.votes("shingle", weight),
        expr(weight),
        expr("nvl(weight, 0)"),
    ]
    window_spec = Window.partitionBy("stretch").orderBy("place")
    sums = array(*(F.sum(increment).over(window_spec) for increment in increments))
    prefix_sums = weighted.repartition(
        shuffle_partitions(weighted.sparkSession), "stretch"
    ).select("stretch", "whole", struct("place", sums.alias("sums")).alias("entry"))
    sorted_sums = sort_array(collect_list("entry"))["sums"]
    zeros = array_repeat(lit(0).cast("long"), len(increments))
    padded_sums = array_prepend(sorted_sums, zeros)
    prefix_sums = prefix_sums.groupBy("stretch", "whole").agg(padded_sums.alias("sums"))

    sized = prefix_sums.withColumn("size", explode(lit(sizes))).filter(
        "whole OR size < size(sums)"
    )
    sized = sized.withColumn("length", least("size", size("sums") - 1))
    windows = sized.withColumn(
        "start", expr("explode(sequence(0, size(sums) - 1 - length))")
    )
    endpoints = windows.selectExpr(
        "stretch",
        "start",
        "size",
        "sums[start] AS before",
        "sums[start + length] AS after",
    )
    total, hit_weight = (
        col("after")[n] - col("before")[n] for n in (counters.width, counters.width + 1)
    )
    candidates = endpoints.filter(hit_weight >= config.min_similarity * total - 1e-9)
    candidates = candidates.withColumn("total", total)
    votes = F.slice(
        zip_with("after", "before", lambda end, start: end - start), 1, counters.width
    )
    fingerprint = counters.fingerprint(votes, col("total")).alias("fingerprint")
    return candidates.select("stretch", "start", "size", "total", fingerprint)


def _fingerprint_items(terms: DataFrame, counters: _PackedCounters) -> DataFrame:
    votes = array(*map(F.sum, counters.votes("shingle", "count * weight"))).alias(
        "votes"
    )
    items = terms.groupBy("item", "size").agg(
        votes, expr("sum(count * weight) AS item_total")
    )
    fingerprint = counters.fingerprint(col("votes"), col("item_total"))
    return items.select("item", "size", "item_total", fingerprint.alias("item_print"))


def _find_candidate_pairs(
    windows: DataFrame, items: DataFrame, n_items: int, config: MatchConfig
) -> DataFrame:
    """Return the unique pairs of equally sized windows and items within the Hamming radius."""
    bit_ranges = list(
        pairwise(64 * block // config.blocks for block in range(config.blocks + 1))
    )
    block_radius = config.radius // config.blocks

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(shiftleft(fingerprint, 64 - high), 64 - high + low)
            for low, high in bit_ranges
        ]

    bit_masks = [1 << bit for bit in range(max(high - low for low, high in bit_ranges))]
    flip_masks = [
        sum(bits)
        for n_flips in range(block_radius + 1)
        for bits in combinations(bit_masks, n_flips)
    ]
    index = items.select(
        "*", posexplode(array(split_blocks("item_print"))).alias("block", "bits")
    )
    index = index.withColumn("flip", explode(lit(flip_masks)))
    index = index.withColumn("bits", expr("bits ^ flip")).drop("flip")
    probes = windows.select(
        "*", posexplode(array(split_blocks("fingerprint"))).alias("block", "bits")
    )
    index = broadcast_if_small(index, n_items * config.blocks * len(flip_masks))
    pairs = probes.join(index, ["size", "block", "bits"])
    diff_bits = expr("fingerprint ^ item_print")
    first_matching_block = coalesce(
        *(
            when(bit_count(bits) <= block_radius, n)
            for n, bits in enumerate(split_blocks(diff_bits))
        )
    )
    pairs = pairs.withColumn("distance", bit_count(diff_bits))
    candidates = pairs.filter(col("distance") <= config.radius)
    candidates = candidates.filter(col("block") == first_matching_block)
    return candidates.select(
        *_WINDOW_KEYS, "size", "distance", expr("total + item_total AS both_totals")
    )


def _verify_candidates(
    candidates: DataFrame, segments: DataFrame, terms: DataFrame, config: MatchConfig
) -> DataFrame:
    """Keep the candidates whose weighted multiset Jaccard ``similarity`` meets the threshold."""
    pair_keys = [*_WINDOW_KEYS, "distance", "both_totals"]
    shingles = candidates.join(segments, "stretch").select(
        *pair_keys, expr("explode(slice(shingles, start + 1, size)) AS shingle")
    )
    overlap = shingles.join(terms, ["item", "shingle"]).groupBy(*pair_keys, "shingle")
    overlap = overlap.agg(expr("max(weight) * least(count(*), max(count)) AS shared"))
    similarity = expr("sum(shared) / (both_totals - sum(shared)) AS similarity")
    scored = overlap.groupBy(*pair_keys).agg(similarity)
    return scored.filter(col("similarity") >= config.min_similarity)


def _find_exact_matches(
    texts: DataFrame, items: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find the first ``word`` offset of each ``item`` per ``doc``, for the given word counts."""
    tokenized = texts.select("doc", _words().alias("words"))
    sized = tokenized.withColumn("length", explode(lit(lengths)))
    starts = expr(
        "CASE WHEN size(words) >= length THEN sequence(0, size(words) - length) END"
    )
    windows = sized.withColumn("word", explode(starts)).selectExpr(
        "doc", "word", "xxhash64(slice(words, word + 1, length)) AS item"
    )
    hits = windows.join(items, "item", "left_semi").groupBy("doc", "item")
    first_hits = hits.agg(F.min("word").alias("word"))
    return first_hits.withColumns({"similarity": lit(1.0), "distance": lit(0)})


def _select_best_windows(verified: DataFrame, occurrences: DataFrame) -> DataFrame:
    def select_best(position: Column) -> Column:
        sort_key = struct(
            (-col("similarity")).alias("lack"), position.alias("word"), "distance"
        )
        return F.min(sort_key).alias("best")

    best_fields = ["-best.lack AS similarity", "best.word", "best.distance"]
    per_segment = verified.groupBy("stretch", "item").agg(select_best(col("start")))
    per_segment = per_segment.selectExpr("stretch", "item", *best_fields)
    per_document = occurrences.join(per_segment, "stretch").groupBy("doc", "item")
    per_document = per_document.agg(select_best(expr("first_word + word")))
    return per_document.selectExpr("doc", "item", *best_fields)


def _collect_matches(matches: DataFrame, item_ids: DataFrame) -> DataFrame:
    with_ids = matches.join(item_ids, "item")
    match = struct("item_id", "similarity", col("word").alias("first_word"), "distance")
    return with_ids.groupBy("doc").agg(sort_array(collect_list(match)).alias("matches"))
