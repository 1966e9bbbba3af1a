"""Allow or block URLs by rule, falling back to a trained model when no rule matches."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from flowsentry.llm.batches import bounded_ranges
from flowsentry.llm.frames import coalesce_empty
from flowsentry.llm.gru import sigmoid
from flowsentry.llm.ngrams import hashed_ngrams
from flowsentry.session import ship_package

_NGRAM_LENGTHS = (3, 4, 5)
_BUCKET_BITS = 18
_CHARS_PER_BATCH = 1 << 19
_MAX_EXAMPLE_BYTES = 2_048
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_SCHEMA = "struct<rule: string, verdict: string>"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Parse a rule such as ``block:example.com/ads/``."""
        if not (match := re.fullmatch("(allow|block):([^/]+)(.*)", text)):
            raise ValueError(f"{text!r} is no rule")
        return cls(match[1], match[2].lower(), match[3])


@dataclass(frozen=True)
class UrlModel:
    """A 1 MB logistic regression model over hashed character n-grams of the host and path."""

    weights: np.ndarray
    bias: float

    def block_chance(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Return the probability that each URL should be blocked."""
        probs = np.empty(len(hosts))
        sizes = pc.add(pc.binary_length(hosts), pc.binary_length(paths)).to_numpy()
        for start, end in bounded_ranges(sizes, _CHARS_PER_BATCH):
            row_ids, buckets, values = _hash_url_features(
                hosts[start:end], paths[start:end]
            )
            margins = np.bincount(row_ids, self.weights[buckets] * values, end - start)
            probs[start:end] = sigmoid(margins + self.bias)
        return probs


def extract_host_and_path() -> tuple[Column, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path`` from ``url``; both empty without ``://``."""
    host, path = (
        regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"), path.alias(
        "path"
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 1e-4,
    steps: int = 200,
) -> UrlModel:
    """Fit a model on ``url`` and boolean ``blocked`` columns, using balanced class weights.

    Samples by hash at most ``max_examples`` distinct examples of up to 2 KiB each. Rows with a null
    are ignored. With no examples, every URL scores 0.5 and is allowed at the default threshold.
    """
    valid_df = labelled_df.filter(F.col("blocked").isNotNull())
    valid_df = valid_df.filter(octet_length("url") <= _MAX_EXAMPLE_BYTES)
    examples_df = valid_df.select(
        *extract_host_and_path(), F.col("blocked").cast("int")
    ).distinct()
    sample = (
        examples_df.orderBy(xxhash64(*examples_df.columns))
        .limit(max_examples)
        .toArrow()
    )
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    labels = sample["blocked"].to_numpy()
    if not len(labels):
        return UrlModel(weights, 0.0)
    row_ids, buckets, values = _hash_url_features(
        *(col.combine_chunks() for col in sample.columns[:2])
    )
    active_buckets, col_ids = np.unique(buckets, return_inverse=True)
    sample_weights = 0.5 / np.bincount(labels)[labels]

    # Nesterov accelerated gradient. Examples have a squared norm near 3, so step size 1 is safe.
    current = lookahead = np.zeros(len(active_buckets) + 1)
    for step in range(steps):
        margins = (
            np.bincount(row_ids, lookahead[col_ids] * values, len(labels))
            + lookahead[-1]
        )
        errors = sample_weights * (sigmoid(margins) - labels)
        gradient = (
            np.bincount(col_ids, errors[row_ids] * values) + l2_penalty * lookahead[:-1]
        )
        previous = current
        current = lookahead - np.append(gradient, errors.sum())
        lookahead = current + step / (step + 3) * (current - previous)
    weights[active_buckets] = current[:-1]
    return UrlModel(weights, float(current[-1]))


def classify_urls(
    pages_df: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_chance`` per page.

    The longest matching rule sets the verdict; ties go to the longer host, then to ``block``. If no
    rule matches, the URL is blocked when its probability exceeds ``threshold``. A null url has an
    empty host and path. Each row is classified independently, based only on its full url.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def block_chance(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            yield pa.array(broadcast_model.value.block_chance(hosts, paths))

    urls_df = pages_df.select("page_id", *extract_host_and_path()).withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "block_chance": block_chance("host", "path"),
        }
    )
    model_verdict = when(F.col("block_chance") > threshold, "block").otherwise("allow")
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return urls_df.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_chance"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    dotted_host = concat(lit("."), "host")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _RULE_MATCH_SCHEMA
            ),
        )
        for rule in reversed(sorted_rules)
    ]
    return coalesce(*match_exprs, lit(None).cast(_RULE_MATCH_SCHEMA))


def _hash_url_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, ...]:
    """Return sparse (row, bucket, value) features, with host and path each normalised by length."""
    parts = []
    for seed, strings in enumerate([hosts, paths]):
        row_ids, buckets = hashed_ngrams(strings, _NGRAM_LENGTHS, _BUCKET_BITS, seed)
        parts.append((row_ids, buckets, np.bincount(row_ids)[row_ids] ** -0.5))
    return tuple(map(np.concatenate, zip(*parts)))
