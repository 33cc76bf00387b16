"""Exact copies, near copies and repeated lines against brute force on small tables."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import PROSE
from tillroll.llm import components, exact_dedup, line_dedup, simhash
from tillroll.llm.words import words


def registered(spark, docs, scratch, **options):
    docs.write.parquet(f"{scratch}/docs", mode="append")
    return exact_dedup.register(exact_dedup.content_stream(spark, f"{scratch}/docs"), f"{scratch}/progress", **options)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_groups_also_when_digests_collide(spark, odd, scratch, digest):
    found = exact_dedup.duplicate_groups(odd, registered(spark, odd, scratch, digest=digest), digest)
    groups = defaultdict(list)
    rows = [(r.doc_id, r.text or "") for r in odd.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = sorted((i, max(groups[t]), len(groups[t]), i == max(groups[t])) for i, t in rows)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == expected


def test_registry_goes_on_where_it_stopped(spark, documents, scratch):
    registered(spark, documents([(1, "a", None, None), (2, "b", None, None)]), scratch)
    registry = registered(spark, documents([(3, "a", None, None)]), scratch)
    assert sorted((r.keep_id, r.group_size) for r in registry.collect()) == [(2, 1), (3, 2)]


def test_stream_reads_one_file_or_a_folder(spark, documents, scratch):
    documents([(1, "a", None, None)]).coalesce(1).write.parquet(f"{scratch}/folder")
    part = next(f for f in spark.read.parquet(f"{scratch}/folder").inputFiles())
    assert exact_dedup.register(exact_dedup.content_stream(spark, part), f"{scratch}/progress").count() == 1


def bits_apart(a, b):
    return bin(a ^ b).count("1")


@pytest.mark.parametrize("crowded", [1_000, 3])
def test_linked_fingerprints_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fp long")
    found = {tuple(sorted(r)) for r in simhash.linked_fingerprints(nodes).collect()}
    values = list(values)
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if bits_apart(values[i], values[j]) <= 3}


def test_the_plan_of_the_fingerprint_index_is_small(spark):
    links = simhash.linked_fingerprints(spark.createDataFrame([(1, 2)], "node long, fp long"))
    assert len(links._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_near_duplicates_of_odd_rows(odd):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert groups == {1: 1, 2: 1, 8: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 9: 9}
    kept = simhash.one_of_each_group(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6, 7, 9]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 7), (7, 3), (2, 2)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**{i: 10 for i in range(11, 61)}, 5: 3, 7: 3}


def brute_force_lines(rows):
    earlier, gone = [], defaultdict(set)
    for doc_id, text in sorted(rows):
        for number, line in enumerate((text or "").split("\n")):
            bag = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if bag:
                if any(100 * len(bag & other) >= line_dedup.SIMILAR * len(bag | other) for other in earlier):
                    gone[doc_id].add(number)
                earlier.append(bag)
    return gone


def test_repeated_lines_equal_brute_force(documents):
    rng = random.Random(4)
    bases = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(5, 40))] for _ in range(12)] + [["w1"], ["w2", "w3"], ["w4", "w5", "w6", "w7"]]
    rows = []
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randrange(0, 5)):
            line = list(rng.choice(bases))
            for _ in range(rng.randrange(0, 6)):
                line[rng.randrange(len(line))] = f"w{rng.randrange(200)}"
            lines.append(" ".join(line))
        rows.append((doc_id, "\n".join(lines), "en", "a"))
    gone = brute_force_lines([row[:2] for row in rows])
    found = {r.doc_id: r for r in line_dedup.edited(documents(rows)).select("row.*", F.col("removed").alias("lines")).collect()}
    assert sum(map(len, gone.values())) > 20
    for doc_id, text, *_ in rows:
        assert set(found[doc_id].lines) == gone[doc_id]
        assert found[doc_id].text == "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[doc_id])


def test_long_lines_in_many_buckets_of_words(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "ENTRIES", 100)
    rng = random.Random(5)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(size)] for size in (30, 60, 64, 66, 80, 150)]
    rows = []
    for doc_id in range(80):
        line = list(rng.choice(bases))
        for _ in range(rng.randrange(0, len(line) // 6)):
            line[rng.randrange(len(line))] = f"v{rng.randrange(500)}"
        rows.append((doc_id, " ".join(line[rng.randrange(0, len(line) // 8):]), "en", "a"))
    gone = brute_force_lines([row[:2] for row in rows])
    found = {r.doc_id: set(r.lines) for r in line_dedup.repeated_lines(documents(rows)).collect()}
    assert 20 < len(gone) < 80 and found == dict(gone)


def test_the_words_of_lines_travel_together(documents):
    rows = [(i, " ".join(f"w{i * 7 + j}" for j in range(40)), "en", "a") for i in range(200)]
    sets = line_dedup.line_sets(documents(rows)).select(
        "*", F.monotonically_increasing_id().alias("at"), F.lit(False).alias("settled"), F.col("prefix").alias("words"))
    batches = sets.select("at", "n", "low", "high", "settled", "words").toArrow().to_batches()
    entries = [line_dedup.packed_entries(line_dedup.entries_of(batch), 4) for batch in batches]
    assert sum(len(line_dedup.unpacked_entries(*part)) for batch in entries for part in zip(
        batch.column("many").to_pylist(), batch.column("entries").to_pylist(), strict=True)) == 200 * 9
    assert sum(batch.nbytes for batch in entries) < 200 * 9 * 25


def test_quick_hashes_tell_words_apart():
    distinct = [b"a" * size for size in range(1, 200)] + [b"a" * size + b"b" for size in range(200)] + [b"b" + b"a" * size for size in range(1, 200)]
    data = np.frombuffer(b" ".join(distinct + distinct[::-1]), np.uint8)
    hashes = words(data, np.array([0, len(data)]), quick=True).hash
    assert len(set(hashes.tolist())) == len(distinct) and (hashes == hashes[::-1]).all()


def test_short_lines_go_when_they_recur(documents):
    rows = [(1, "All rights reserved.\n\nEnd", "en", "a"), (2, "New\nAll rights  reserved.\n\nEnd", "en", "a"), (3, "All rights", "en", "a")]
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(rows)).collect()}
    assert left == {1: rows[0][1], 2: "New\n", 3: "All rights"}


def test_lines_of_odd_rows(odd):
    left = line_dedup.without_repeated_lines(odd)
    assert left.columns == odd.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.count() == odd.count()
    assert texts[1] == PROSE and texts[2] == texts[8] == "" and texts[3] is None and texts[5] == " \t\n "


def test_empty_tables(spark, documents, scratch):
    empty = documents([]).limit(0)
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert exact_dedup.duplicate_groups(empty, registered(spark, empty, scratch)).count() == 0


@pytest.mark.parametrize("few, reads", [(line_dedup.FEW_KEYS, 1), (0, 2)])
def test_texts_are_read_once_if_few_lose_lines(spark, documents, scratch, monkeypatch, few, reads):
    monkeypatch.setattr(line_dedup, "FEW_KEYS", few)
    documents([(1, f"{PROSE}\nown", "en", "a"), (2, f"other\n{PROSE}", "en", "a"), (3, None, None, None)]).write.parquet(f"{scratch}/docs")
    left = line_dedup.without_repeated_lines(spark.read.parquet(f"{scratch}/docs"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: f"{PROSE}\nown", 2: "other", 3: None}
    plan = left._jdf.queryExecution().optimizedPlan()
    assert sum("text#" in line for line in plan.toString().splitlines() if "Relation" in line) == reads
