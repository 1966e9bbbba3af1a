"""Document quality filters with adaptive thresholds per language and source.

Typical word lengths and symbol ratios vary by language and source, so each signal is sketched per
group, and a document fails if it is an outlier within its group. Thresholds are outlier fences
beyond the quartiles rather than percentile cutoffs, so a clean group loses no documents.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from flowsentry.llm import quantile_sketch
from flowsentry.llm.batches import bounded_batches
from flowsentry.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    prepare_udf_input,
)
from flowsentry.operators.relational import LookupTable
from flowsentry.sources.scratch import stage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5
_TEXT_BYTES_PER_BATCH = 4 << 20
_GROUP_SCHEMA = "struct<lang: string, source: string>"
_QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


@dataclass(frozen=True)
class Signal:
    """A per-word quality ratio, defined as a SQL expression.

    Values within ``tolerance`` of a quartile are never outliers. ``stray`` is an absolute allowance
    per document, in units of the measure, since one symbol or long URL skews a short text's ratio.
    """

    name: str
    expression: str
    tolerance: float
    low_is_bad: bool = False
    stray: int = 0


SIGNALS = (
    Signal(
        "word_length",
        "try_divide(word_chars, n_words)",
        0.35,
        low_is_bad=True,
        stray=70,
    ),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.025, stray=1),
    Signal("repeated_lines", "try_divide(n_dup_lines, n_words)", 0.01, stray=1),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.03, stray=60),
)


def evaluate_quality(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = 6.0,
    min_group_size: int = 50,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return each document's ``compute_measures`` columns, ``outliers`` signals and ``kept`` flag.

    A document is kept if it passes the base rule and every signal is within its group's
    ``adaptive_limits`` (inclusive) or within the signal's ``stray`` allowance of a quartile.
    ``earlier_sketches`` from other documents are merged in. A null language or source is a valid
    group key, and duplicate rows are counted and returned separately.
    """
    measures = stage(compute_measures(documents))
    sketches = sketch_signals(measures, signals)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    limits = adaptive_limits(stage(sketches), signals, fence, min_group_size).groupBy(
        "group"
    )
    limit = struct("signal", "lowest", "highest", "low", "high", "stray")
    limits = limits.agg(collect_list(limit).alias("limits"))
    group_limits = measures.select("group").distinct().join(limits, "group", "left")
    joined = LookupTable(stage(group_limits), "group").attach_to(measures)
    joined = joined.withColumn("values", _signal_values(signals))
    lower = "least(it.lowest, it.low - try_divide(it.stray, n_words))"
    upper = "greatest(it.highest, it.high + try_divide(it.stray, n_words))"
    violations = expr(
        f"filter(limits, it -> values[it.signal] NOT BETWEEN {lower} AND {upper})"
    )
    outliers = coalesce(sort_array(violations["signal"]), array())
    passed = ~col("base_failed") & (size(outliers) == 0)
    return joined.select(
        *measures.columns, outliers.alias("outliers"), passed.alias("kept")
    )


def drop_low_quality(documents: DataFrame, **options: object) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_quality``, unchanged."""
    passed = evaluate_quality(documents, **options).filter("kept")
    groups = passed.groupBy("doc").agg(collect_set("group").alias("groups"))
    group_matches = array_contains("finding.groups", _group_key("document."))
    return (
        join_findings(documents, groups, "inner")
        .filter(group_matches)
        .select("document.*")
    )


def compute_measures(documents: DataFrame) -> DataFrame:
    """Compute each ``doc``'s ``group`` (language and source), ``MEASURES`` and ``base_failed``.

    Words are split on ASCII whitespace; null text has no words. The measures count words, their
    code points, the symbols ``#*$%&|<>``, non-blank lines that duplicate an earlier line, and
    words covered by repeated 5-grams. A text fails the base rule if it has fewer than 10 words or
    more than 20% of its words are in repeated 5-grams.
    """
    texts = prepare_udf_input(documents, _group_key().alias("group"))
    texts = texts.select(document_key().alias("doc"), "group", "text")
    measure_fields = ", ".join(f"{name} long" for name in MEASURES)
    schema = f"{DOCUMENT_KEY}, group {_GROUP_SCHEMA}, {measure_fields}"
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return texts.mapInArrow(_measure_batches, schema).withColumn(
        "base_failed", base_failed
    )


def sketch_signals(
    measures: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``signal`` from documents passing the base rule."""
    values = measures.filter("NOT base_failed").select(
        "group", explode(_signal_values(signals)).alias("signal", "value")
    )
    return quantile_sketch.build_sketch(values, ["group", "signal"], "value")


def adaptive_limits(
    sketches: DataFrame, signals: Sequence[Signal], fence: float, min_group_size: int
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` allowed value per ``group`` and ``signal``.

    Each limit extends beyond a quartile by ``fence`` times that quartile's distance from the median
    or by the signal's tolerance, whichever is larger. This is robust to outliers making up less
    than 25% of the group. Groups smaller than ``min_group_size`` fall back to the merged sketches
    of all sources in their language. Rows also include ``low``, ``high`` (quartiles) and ``stray``.
    """
    sketches = sketches.withColumn("language", struct("group.lang"))
    by_group, by_language = (
        quantile_sketch.estimate_quantiles(
            sketches, [*keys, "language", "signal"], _QUARTILES
        ).select(
            *keys, "language", "signal", struct("n_values", *_QUARTILES).alias(name)
        )
        for name, keys in (("own", ["group"]), ("pooled", []))
    )
    stats = when(col("own.n_values") >= min_group_size, col("own")).otherwise(
        col("pooled")
    )
    q1, median, q3 = (stats[name] for name in _QUARTILES)
    tolerance = coalesce(*(when(col("signal") == s.name, s.tolerance) for s in signals))
    allowance = coalesce(*(when(col("signal") == s.name, s.stray) for s in signals))
    has_floor = col("signal").isin([s.name for s in signals if s.low_is_bad])
    lower = when(has_floor, q1 - greatest(fence * (median - q1), tolerance)).otherwise(
        0.0
    )
    upper = q3 + greatest(fence * (q3 - median), tolerance)
    limits = {
        "lowest": lower,
        "highest": upper,
        "low": q1,
        "high": q3,
        "stray": allowance,
    }
    return by_group.join(by_language, ["language", "signal"]).select(
        "group", "signal", *(column.alias(name) for name, column in limits.items())
    )


def _group_key(prefix: str = "") -> Column:
    return struct(f"{prefix}lang", f"{prefix}source").cast(_GROUP_SCHEMA)


def _signal_values(signals: Sequence[Signal]) -> Column:
    values = array(*(expr(signal.expression) for signal in signals))
    return map_from_arrays(lit([signal.name for signal in signals]), values)


def _measure_batches(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(texts, "text", _TEXT_BYTES_PER_BATCH):
        counts = np.array(
            list(map(_measure_text, batch["text"].cast(pa.large_binary()).to_pylist()))
        )
        keys = {name: batch[name] for name in ("doc", "group")}
        yield pa.record_batch(keys | dict(zip(MEASURES, counts.T)))


def _measure_text(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return _REPEAT_WINDOW + int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())
