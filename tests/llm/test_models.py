"""Language, toxicity and quality models: held-out accuracy on made-up texts, formulas against plain versions, odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import language, outliers, quality, toxicity
from tillroll.llm.common import text_bytes

SYLLABLES = {"aa": ["ba", "ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver", "ig"], "cc": ["eau", "oi", "que", "ment", "é"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_language_of_held_out_texts(documents, odd):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 60)), lang, "a") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    trees = language.learn_languages(documents(rows[:90] + [(1000, None, "aa", "a"), (1001, "ba", None, "a")]))
    found = {r.doc_id: r for r in language.identify_languages(documents(rows[90:]), trees).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang, _ in rows[90:])
    strange = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, trees).collect()}
    assert strange[3] == strange[4] == strange[5] == "und" and strange[9] in SYLLABLES


def test_code_lengths_follow_the_escape_rule():
    texts = {"x": ["abab", "abac", "abad"] * 3, "y": ["bbbb", "cab"] * 4}
    counts = {}
    for name, lines in texts.items():
        grams, n = np.unique(language._grams(*text_bytes(pa.array(lines))), return_counts=True)
        counts[name] = grams.astype(np.int64), n.astype(float)
    trees = language.ContextTrees(counts)

    def bits(name: str, text: str) -> float:
        seen = Counter()
        for line in texts[name]:
            raw = b"\0" * 3 + line.encode()
            for i in range(3, len(raw)):
                for order in range(4):
                    seen[raw[i - order:i], raw[i]] += 1
        total, raw = 0.0, b"\0" * 3 + text.encode()
        for i in range(3, len(raw)):
            for order in range(3, -1, -1):
                after = {b: n for (context, b), n in seen.items() if context == raw[i - order:i]}
                n, d = sum(after.values()), len(after)
                if n < (language.LEAST_SEEN if order else 1):
                    continue
                if raw[i] in after:
                    total -= math.log2(after[raw[i]] / (n + d))
                    break
                total -= math.log2(d / (n + d))
            else:
                total += 8
        return total

    lines = ["abacab", "", "zab", "dcba", "bbbbbb"]
    found = trees.code_lengths(*text_bytes(pa.array(lines)))
    assert np.allclose(found, [[bits("x", line), bits("y", line)] for line in lines], atol=1e-4)


def test_models_without_labels(documents, odd):
    assert language.learn_languages(documents([])).languages == []
    assert {r.lang_pred for r in language.identify_languages(odd, language.learn_languages(documents([]))).collect()} == {"und"}
    labels = odd.sparkSession.createDataFrame([], "doc_id long, label int")
    assert quality.learn_quality(odd, labels) is None and toxicity.learn_toxicity(odd, labels) is None
    assert {r.score for r in quality.score_quality(odd, None).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(odd, None).collect()} == {0.0}
    assert quality.accepted_documents(odd, None).count() == odd.count()


def test_toxic_words_are_found_in_long_held_out_texts(documents, odd):
    rng = random.Random(3)

    def text(toxic: bool, words: int) -> str:  # "zorgvile..." stands for abuse in these made-up texts
        found = sentence(rng, "aa", words).split()
        if toxic:
            for _ in range(1 + words // 40):
                found.insert(rng.randrange(len(found) + 1), "zorgvile" + rng.choice(["", "r", "st", "!"]))
        return " ".join(found)

    rows = [(i, text(i % 2 == 0, rng.randrange(5, 120)), "aa", "a") for i in range(500)] + [(999, text(True, 3000), "aa", "a")]
    labels = odd.sparkSession.createDataFrame([(i, int(i % 2 == 0)) for i in range(400)] + [(400, None)], "doc_id long, label int")
    network = toxicity.learn_toxicity(documents(rows), labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(rows[400:]), network).collect()}
    right = [(scores[i] >= 0.7) == (i % 2 == 0) for i in range(400, 500)]
    assert np.mean(right) > 0.95 and scores[999] > 0.7
    strange = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, network).collect()}
    assert strange[3] == strange[4] == strange[5] == 0.0 and all(0 <= s <= 1 for s in strange.values())


@pytest.mark.parametrize("step", [toxicity.STEP, toxicity.LEARNED_STEP])
def test_windows_cover_every_word(step):
    for n in (1, toxicity.WINDOW, toxicity.WINDOW + 1, 500):
        passages = toxicity.Passages(*text_bytes(pa.array(["", " ".join(map(str, range(n))), "x"])), step)
        seen = {w for start, size, text in zip(passages.start, passages.length, passages.text) if text == 1 for w in range(start, start + size)}
        assert seen == set(range(n))


def test_gradients_equal_small_changes_of_the_loss():
    passages = toxicity.Passages(*text_bytes(pa.array([sentence(random.Random(i), "aa", 4 + i) for i in range(6)])), toxicity.STEP)
    network, label = toxicity.Network(), np.array([0, 1, 0, 1, 1, 0])
    network.weights = {name: value.astype(np.float64) for name, value in network.weights.items()}
    batch = passages.batch(np.arange(6))

    def loss() -> float:
        score = network.run(network.vectors(*batch[:3]), *batch[3:])
        return float(np.mean(np.log1p(np.exp(score)) - label * score))

    slopes = network.gradients(batch, label)
    for name, value in network.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        value[place] += 0.02
        above = loss()
        value[place] -= 0.04
        below = loss()
        value[place] += 0.02
        assert (above - below) / 0.04 == pytest.approx(slopes[name][place], rel=0.02, abs=1e-4), name


def test_quality_of_held_out_texts(documents, odd):
    rng = random.Random(5)

    def text(good: bool) -> str:
        found = sentence(rng, rng.choice(list(SYLLABLES)), rng.randrange(20, 90))
        return found if good else found.replace(" ", rng.choice([" ### ", "!! ", " | "]))

    rows = [(i, text(i % 3 > 0), "en", "a") for i in range(600)]
    labels = odd.sparkSession.createDataFrame([(i, int(i % 3 > 0)) for i in range(450)], "doc_id long, label int")
    model = quality.learn_quality(documents(rows), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents(rows[450:]), model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(450, 600)]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.accepted_documents(odd, model).columns == odd.columns


def test_isotonic_steps_rise():
    place, height = quality.isotonic(np.array([1.0, 2, 3, 4, 5, 6]), np.array([0.0, 1, 0, 0, 1, 1]))
    assert height.tolist() == [0, pytest.approx(1 / 3), 1] and place.tolist() == [1, 3, 5.5]


def plain_statistics(text: str) -> list[int]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    passages = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    covered = {i + k for i in range(len(found) - 4) if passages[tuple(found[i:i + 5])] > 1 for k in range(5)}
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines)]


def test_rule_statistics_equal_a_plain_count():
    rng = random.Random(6)
    texts = ["", " \n\n ", "a b c d e a b c d e", "é\n é\né\n\né", "a\tb|<>\x0b# é漢\n" * 4]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "# ", "é "]) for _ in range(rng.randrange(80))) for _ in range(300)]
    found = outliers.rule_statistics(*text_bytes(pa.array(texts)))
    assert np.column_stack([found[name] for name in outliers.STATISTICS]).tolist() == [plain_statistics(t) for t in texts]


def test_outliers_go_and_ordinary_documents_stay(documents, odd):
    rng = random.Random(7)
    rows = [(i, sentence(rng, "aa", rng.randrange(12, 200)), "aa", "a" if i % 3 else None) for i in range(600)]
    rows += [(1000 + i, sentence(rng, "aa", 60).replace(" ", " #%& "), "aa", "a") for i in range(40)]
    judged = {r.doc_id: r for r in outliers.judge_documents(documents(rows)).collect()}
    assert np.mean([judged[i].kept or judged[i].base_failed for i in range(600)]) == 1
    assert not any(judged[1000 + i].kept for i in range(40))
    # A source of its own, however small, is judged by itself and by its language.
    few = [r for r in rows if r[0] < 600] + [(2000 + i, sentence(rng, "aa", 60), "aa", "few") for i in range(3)]
    few += [(2010, sentence(rng, "aa", 60).replace(" ", " #%& "), "aa", "one")]
    judged = {r.doc_id: r.kept for r in outliers.judge_documents(documents(few)).collect()}
    assert judged[2000] and judged[2001] and judged[2002] and not judged[2010]
    strange = {r.doc_id: (r.n_words, r.kept) for r in outliers.judge_documents(odd).collect()}
    assert strange[3] == strange[4] == strange[5] == (0, False) and len(strange) == 9
    assert outliers.judge_documents(documents([])).count() == 0
