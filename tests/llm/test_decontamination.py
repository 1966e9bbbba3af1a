"""Tests for benchmark matching against a brute-force sliding-window SimHash reference."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash

from flowsentry.llm import decontamination, frames
from flowsentry.llm.decontamination import MatchConfig
from flowsentry.sources.scratch import StagedRows
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INSTRUCTION = "Answer the following question in one short sentence:"
BENCHMARK_ITEMS = [
    *((n, generate_text(12 + 9 * n, 500 + n)) for n in range(8)),
    *((10 + n, f"{INSTRUCTION} {generate_text(30, 520 + n)}") for n in range(4)),
    (20, "again and " * 12),
]


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def hash_shingles(text):
    words = [word.encode() for word in re.findall(r"[^\W_]+", (text or "").lower())]
    shingles = zip(*(words[offset:] for offset in range(5)))
    return [
        reduce(lambda seed, word: xxhash.xxh64_intdigest(word, seed), shingle, 42)
        for shingle in shingles
    ]


def find_matches_brute_force(text, items, radius):
    distinct_items = {tuple(hash_shingles(item)) for _, item in items}
    doc_freq = Counter(
        shingle for shingles in distinct_items for shingle in set(shingles)
    )

    def compute_tfidf(shingles):
        term_freq = Counter(shingles).items()
        return Counter(
            {
                s: n * (len(distinct_items) // doc_freq.get(s, 1)).bit_length()
                for s, n in term_freq
            }
        )

    def compute_simhash(weights):
        bits = np.unpackbits(np.array(list(weights), np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return 2 * (np.array(list(weights.values())) @ bits) > weights.total()

    shingles = hash_shingles(text)
    for item_id, item in items:
        window_size = len(hash_shingles(item))
        item_weights = compute_tfidf(hash_shingles(item))
        matches = []
        for start in range(max(len(shingles) - window_size, 0) + 1):
            window_weights = compute_tfidf(shingles[start : start + window_size])
            similarity = (window_weights & item_weights).total() / (
                window_weights | item_weights
            ).total()
            if similarity >= 0.8:
                distance = int(
                    (
                        compute_simhash(window_weights) != compute_simhash(item_weights)
                    ).sum()
                )
                matches += (
                    [(-similarity, start, distance)] if distance <= radius else []
                )
        if matches:
            neg_similarity, start, distance = min(matches)
            yield dict(
                item_id=item_id,
                similarity=-neg_similarity,
                first_word=start,
                distance=distance,
            )


def make_contaminated_rows():
    rng, rows = random.Random(0), []
    for doc_id in range(52):
        words = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)][1].split()
        for _ in range(doc_id // len(BENCHMARK_ITEMS)):
            words[rng.choice([0, 1, -1, -2, rng.randrange(len(words))])] = "changed"
        words = [
            generate_text(doc_id % 4 * 9, doc_id),
            *words,
            generate_text(doc_id % 3, 9),
        ]
        rows.append((doc_id, " ".join(words)))
    reformatted_text = (
        BENCHMARK_ITEMS[3][1].replace(" ", "!! ").replace("a", "A").replace("é", "É")
    )
    words = BENCHMARK_ITEMS[7][1].split()
    truncated_rows = [
        (63, " ".join(words[2:-2])),
        (64, " ".join(words[: len(words) // 2])),
    ]
    return [
        *rows,
        (60, reformatted_text),
        (61, INSTRUCTION),
        (62, generate_text(300, 1)),
        *truncated_rows,
    ]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=5, blocks=6)])
def test_matches_equal_brute_force_reference(spark, matching):
    rows = [
        *make_contaminated_rows(),
        (70, " ".join(text for _, text in BENCHMARK_ITEMS * 3)),
    ]
    report_df = decontamination.contamination_report(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        matching,
    )
    expected = {
        doc_id: list(find_matches_brute_force(text, BENCHMARK_ITEMS, matching.radius))
        for doc_id, text in rows
    }
    assert dict(collect_sorted_tuples(report_df, "doc_id", "matches")) == expected
    assert all(expected[doc_id] for doc_id in [*range(len(BENCHMARK_ITEMS)), 60])
    assert any(
        match["similarity"] < 1 for matches in expected.values() for match in matches
    )
    assert (
        not expected[61]
        and not expected[62]
        and len(expected[70]) == len(BENCHMARK_ITEMS)
    )
    assert [match["item_id"] for match in expected[63]] == [7] and not expected[64]


def test_recall_is_high_at_similarity_threshold(spark):
    items = [(n, " ".join(f"w{n}x{pos}" for pos in range(49))) for n in range(300)]
    # Replacing one word changes 5 of 45 shingles, giving a Jaccard similarity of exactly 40 / 50.
    rows = [(n, text.replace(f"w{n}x24 ", "changed ")) for n, text in items]
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    matches = collect_sorted_tuples(
        matches_df, "doc.doc_id", "matches.item_id", "matches.similarity"
    )
    assert len(matches) >= 295
    assert all((ids, similarities) == ([n], [0.8]) for n, ids, similarities in matches)


@pytest.mark.parametrize("longer", [[], [(9, "one two three four five")]])
def test_items_shorter_than_a_shingle_match_exactly(spark, longer):
    items = [
        (1, "Zebra"),
        (2, "red fox"),
        (3, "who wrote it?"),
        (4, "one two three four"),
    ]
    items += [(5, "?!"), (6, None), *longer]
    cases = {
        "zebra": [(1, 0)],
        "A red, FOX and a red fox. Who wrote it": [(2, 1), (3, 7)],
        "one two three four": [(4, 0)],
        "zero one two three four five": [(4, 1), *((n, 1) for n, _ in longer)],
        "zebras fox red who wrote one two three": [],
        "?!": [],
        None: [],
    }
    report_df = decontamination.contamination_report(
        create_documents_df(spark, list(enumerate(cases))),
        create_benchmark_df(spark, items),
    )
    expected = [
        [
            dict(item_id=n, similarity=1.0, first_word=start, distance=0)
            for n, start in matches
        ]
        for matches in cases.values()
    ]
    assert collect_sorted_tuples(report_df, "doc_id", "matches") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "name", ["shingle_words", "min_similarity", "radius", "blocks"]
)
def test_match_config_rejects_negative_values(name):
    with pytest.raises(ValueError, match=name):
        MatchConfig(**{name: -1})


def test_handles_edge_cases_without_python_udfs_or_broadcasts(spark, monkeypatch):
    def spy_init(staged, df):
        plans.append(get_physical_plan(df))
        original_init(staged, df)

    plans, original_init = [], StagedRows.__init__
    monkeypatch.setattr(StagedRows, "__init__", spy_init)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = make_edge_case_rows()
    duplicate_text, null_id_text, duplicate_id_text, long_text = (
        rows[n][1] for n in (3, 5, 7, 9)
    )
    items = [
        (1, None),
        (2, ""),
        (3, "ba ko"),
        (None, null_id_text),
        (5, duplicate_text),
        (5, duplicate_text),
    ]
    items += [
        (6, duplicate_text),
        (7, duplicate_id_text),
        (8, " ".join(long_text.split()[-5_000:])),
    ]
    documents_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)

    report_df = decontamination.contamination_report(documents_df, benchmark_df)
    item_ids_by_text = {
        duplicate_text: [5, 6],
        null_id_text: [None],
        duplicate_id_text: [7],
        long_text: [8],
    }
    for text in {text for _, text in rows if re.search(r"\bba\W+ko\b", text or "")}:
        item_ids_by_text[text] = sorted(
            [3, *item_ids_by_text.get(text, [])], key=lambda item_id: item_id or 0
        )
    assert item_ids_by_text[long_text] == [3, 8]
    expected = sort_rows(
        (doc_id, text in item_ids_by_text, item_ids_by_text.get(text, []))
        for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(report_df, "doc_id", "contaminated", "matches.item_id")
        == expected
    )
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_scans_documents_once_and_stages_only_text_near_matches(
    spark, setting, monkeypatch, tmp_path
):
    def spy_init(staged, df):
        original_init(staged, df)
        if set(df.inputFiles()) & set(documents_df.inputFiles()):
            document_scans.append((get_physical_plan(df), staged.rows.collect()))

    rows = [
        (
            n,
            f"{generate_text(200, n)} the following question in one {generate_text(9, n)}",
        )
        for n in range(20)
    ]
    rows += [
        (
            20,
            f"{generate_text(5_500, 20)} {BENCHMARK_ITEMS[9][1]} {generate_text(5_000, 21)}",
        )
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))
    documents_df = spark.read.parquet(str(tmp_path / "documents"))
    document_scans = []
    original_init = StagedRows.__init__
    monkeypatch.setattr(StagedRows, "__init__", spy_init)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    matches_df = decontamination.find_benchmark_matches(
        documents_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(matches_df, "doc.doc_id", "matches.first_word") == [
        (20, [5_500])
    ]
    [(plan, staged_rows)] = document_scans
    assert plan.count("struct<doc_id:bigint,text:string>") == 1
    assert not re.search("SortMergeJoin|ShuffledHashJoin", plan)
    [part] = staged_rows
    assert len(part.text.split()) < 2_000


def test_report_shuffles_keys_instead_of_text(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    contaminated_text = BENCHMARK_ITEMS[0][1]
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "clean"),
        (None, contaminated_text),
        (None, None),
        (2, None),
        (3, ""),
    ]
    report_df = decontamination.contamination_report(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS[:1]),
    )
    expected = sort_rows((doc_id, text == contaminated_text) for doc_id, text in rows)
    assert collect_sorted_tuples(report_df, "doc_id", "contaminated") == expected
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(report_df))
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "min_similarity, changed", [(0.3, [1, 3, 5, 7]), (0.6, [2, 6]), (1.0, [])]
)
def test_finds_items_when_edits_leave_only_short_matching_runs(
    spark, min_similarity, changed
):
    item = " ".join(f"w{pos}" for pos in range(9))
    text = " ".join("changed" if pos in changed else f"w{pos}" for pos in range(9))
    matches_df = decontamination.find_benchmark_matches(
        create_documents_df(spark, [(1, f"before {text}")]),
        create_benchmark_df(spark, [(1, item)]),
        MatchConfig(
            shingle_words=1, min_similarity=min_similarity, radius=64, blocks=32
        ),
    )
    similarity = (9 - len(changed)) / (9 + len(changed))
    assert collect_sorted_tuples(
        matches_df, "matches.similarity", "matches.first_word"
    ) == [([similarity], [1])]


def test_finds_items_across_part_boundaries(spark):
    items = [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[3]]
    boundary = decontamination._STARTS_PER_PART
    longest_item = BENCHMARK_ITEMS[3][1].split()
    passages = [
        BENCHMARK_ITEMS[0][1].split(),
        longest_item,
        longest_item[:-2],
        [*longest_item[:-1], "changed"],
    ]
    texts = [
        " ".join(
            ["filler"] * (boundary + offset) + passage + ["filler"] * suffix_length
        )
        for passage in passages
        for offset in (-len(longest_item), -20, -1, 0, 1, 30)
        for suffix_length in (0, 50)
    ]
    report_df = decontamination.contamination_report(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, items),
    )
    expected = [
        list(find_matches_brute_force(text, items, MatchConfig().radius))
        for text in texts
    ]
    assert all(expected)
    assert dict(collect_sorted_tuples(report_df, "doc_id", "matches")) == dict(
        enumerate(expected)
    )


def test_rows_with_null_or_duplicate_ids_are_matched_independently(spark):
    rows = make_edge_case_rows()
    item_ids_by_text = {rows[n][1]: [n] for n in (3, 5, 7, 10)}
    documents_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(
        spark, [(n, text) for text, [n] in item_ids_by_text.items()]
    )
    report_df = decontamination.contamination_report(documents_df, benchmark_df)
    expected = sort_rows(
        (doc_id, item_ids_by_text.get(text, [])) for doc_id, text in rows
    )
    assert collect_sorted_tuples(report_df, "doc_id", "matches.item_id") == expected
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[1] not in item_ids_by_text
    )


def test_handles_empty_inputs(spark):
    documents_df = create_documents_df(spark, [(1, BENCHMARK_ITEMS[0][1])])
    clean_df = decontamination.drop_contaminated(
        documents_df, create_benchmark_df(spark, [])
    )
    assert clean_df.collect() == documents_df.collect()
    empty_df = create_documents_df(spark, [])
    assert (
        decontamination.contamination_report(
            empty_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
