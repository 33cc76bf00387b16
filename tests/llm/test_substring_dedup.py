"""Repeated passages against a version that remembers every window."""

import numpy as np
import pytest

from tillroll.llm import substring_dedup
from tillroll.llm.words import words


def plain(texts: dict[int, str | None], shortest: int) -> dict[int, tuple[int, int, str]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").split()
        gone = set()
        for start in range(len(words) - shortest + 1):
            window = tuple(words[start:start + shortest])
            if window in seen:
                gone |= {*range(start, start + shortest)}
            seen.add(window)
        results[doc_id] = len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)
    return results


@pytest.mark.parametrize("shortest", [6, 20])
def test_equals_remembering_every_window(spark, documents, monkeypatch, shortest):
    monkeypatch.setattr(substring_dedup, "HOT", 3)
    rng = np.random.default_rng(shortest)
    passages = [" ".join(f"w{i}" for i in rng.integers(400, size=size)) for size in (5, 19, 20, 21, 50, 90, 200)]
    texts = {}
    for doc_id in range(250):
        parts = []
        for _ in range(rng.integers(1, 5)):
            words = rng.choice(passages).split() if rng.random() < 0.6 else [f"w{i}" for i in rng.integers(400, size=rng.integers(1, 60))]
            if rng.random() < 0.3:
                words[rng.integers(len(words))] = "changed"
            start = rng.integers(5)
            parts += words[start:] if rng.random() < 0.5 else words
        texts[doc_id] = " ".join(parts)
    texts |= {250: None, 251: "", 252: " \n", 253: "spam " * 300, 254: "spam " * 45, 255: "a b " * 100, 256: "b a " * 60,
              257: texts[3], 258: texts[3], 259: " ".join(f"v{i % 7000}" for i in range(20_000))}
    docs = documents([(doc_id, text, "en", "a") for doc_id, text in texts.items()]).repartition(4)
    found = {row["doc_id"]: (row["n_words"], row["n_removed"], row["text"])
             for row in substring_dedup.without_repeats(docs, shortest).collect()}
    assert found == plain(texts, shortest)


def test_odd_documents(odd):
    found = substring_dedup.without_repeats(odd).collect()
    assert len(found) == 10
    assert {row["doc_id"]: row["n_removed"] for row in found} == {1: 0, 2: 21, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 21, 9: 0}
    assert substring_dedup.without_repeats(odd.limit(0)).count() == 0


def test_short_symbols_are_sought_only_while_there_can_be_new_ones(monkeypatch):
    turns = []
    join = substring_dedup.Symbols.join_pairs
    monkeypatch.setattr(substring_dedup.Symbols, "join_pairs", lambda self, turn: turns.append(turn) or join(self, turn))
    text = " ".join(f"w{i}" for i in range(5_000)).encode()
    name, *_ = substring_dedup._marks(words(np.frombuffer(text, np.uint8), np.array([0, len(text)])), 20)
    assert len(name) > 100 and len(turns) < substring_dedup.ROUNDS / 2
