"""What Python workers hold between tasks."""

import re
from pathlib import Path

import numpy as np

from tillroll.llm.common import releasing


def held_mb() -> float:
    return int(re.search(r"Anonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_a_finished_step_gives_its_memory_back():
    kept = []

    @releasing
    def step(batches):
        parts = [np.ones(8_000) for _ in range(3_000)]  # 190 MB
        kept.append(parts[-1])  # lies behind the others, so malloc cannot shorten its heap by itself
        del parts
        yield from batches

    before = held_mb()
    assert list(step(iter([]))) == []
    assert held_mb() - before < 50
