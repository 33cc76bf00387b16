"""Periodic runs against a version that tries every period at every place."""

import numpy as np
import pytest

from tillroll.llm import periodic


def plain_runs(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // repeats + 1):
        place = 0
        while place < len(words) - period:
            start = place
            while place < len(words) - period and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            run = words[start:start + length]
            smaller = any(run[:-p] == run[p:] for p in range(1, period))
            if place > start and length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            place += 1
    return sorted(found)


@pytest.mark.parametrize("shortest, repeats", [(2, 2), (6, 2), (6, 3), (24, 3)])
def test_equals_trying_every_period(monkeypatch, shortest, repeats):
    monkeypatch.setattr(periodic, "TREE_WORDS", 50)
    rng = np.random.default_rng(shortest + repeats)
    for _ in range(60):
        texts = []
        for letters in (1, 2, 3):
            words = rng.integers(letters, size=rng.integers(1, 70)).tolist()
            start, period = rng.integers(len(words)), rng.integers(1, 9)
            texts.append([word if i < start + period else words[start + (i - start) % period] for i, word in enumerate(words)])
        encoded = [" ".join("äbc"[word] * (word + 1) for word in words).encode() for words in texts]
        offsets = np.cumsum([0, *map(len, encoded)])
        found, owner = periodic.text_runs(np.frombuffer(b"".join(encoded), np.uint8), offsets, shortest, repeats)
        for i, words in enumerate(texts):
            assert [tuple(run) for run in found[owner == i].tolist()] == plain_runs(words, shortest, repeats)


def test_odd_documents(spark, odd, documents):
    found = {row["doc_id"]: row for row in periodic.periodic_runs(odd).collect()}
    assert all(found[i]["runs"] == [] for i in found)
    assert [found[i]["collapsed"] for i in (3, 4, 5, 6)] == ["", "", "", "word"]
    assert found[9]["collapsed"] == "zażółć gęślą jaźń 漢字 😀\xa0\u2028 end"
    assert periodic.periodic_runs(odd).count() == 10 and periodic.periodic_runs(odd.limit(0)).count() == 0

    loop = "intro " + "a b c " * 3_000 + "a end"
    row = periodic.periodic_runs(documents([(1, loop, "en", "a")])).first()
    assert [tuple(run) for run in row["runs"]] == [(1, 9_001, 3)] and row["collapsed"] == "intro a b c end"


def test_runs_need_two_periods(odd):
    with pytest.raises(ValueError):
        periodic.periodic_runs(odd, repeats=1)
