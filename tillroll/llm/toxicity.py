"""Score toxicity with a small recurrent network that reads whole texts in overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bounded_sample, crc_part, table, text_bytes, text_slices
from tillroll.llm.words import Words, mixed, words

#: Learned documents of each label, about, and the most characters a learned document has.
SAMPLE, LEARNED_CHARS = 1_500, 20_000
#: Words in a window, and from one window to the next: half a window, so that a passage of 16 words is whole in one.
WINDOW, STEP = 32, 16
#: The same step while learning, where fewer windows a text leave less room for chance among them.
LEARNED_STEP = 24
#: Sizes of the hashed tables of words and of runs of CHARS bytes, of their vectors, and of the state in each direction.
BUCKETS, CHARS, INPUT, STATE = 1 << 14, 4, 8, 8
EPOCHS, RATE, BATCH, DECAY = 8, 0.02, 128, 0.1


def characters(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of CHARS bytes of each word, its borders read as spaces: buckets, and how many each word has."""
    size = found.size + 2
    begin = np.cumsum(size) - size
    text = np.full(size.sum(), 0x20, np.uint64)
    place = np.arange(len(text)) - np.repeat(begin, size)
    body = (place > 0) & (place < np.repeat(size, size) - 1)
    letters = data[np.repeat(found.start, size)[body] + place[body] - 1].astype(np.uint64)
    text[body] = letters + np.uint64(32) * ((letters >= 65) & (letters <= 90)).astype(np.uint64)
    runs = np.maximum(size - CHARS + 1, 1)
    first = np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    value = np.zeros(len(first), np.uint64)
    ends = np.repeat(begin + size, runs)
    for k in range(CHARS):
        value = value * np.uint64(257) + np.where(first + k < ends, text[np.minimum(first + k, len(text) - 1)], np.uint64(0))
    return (mixed(value) % np.uint64(BUCKETS)).astype(np.int64), runs


class Passages:
    """The windows of several texts, with each distinct word's buckets worked out once."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, step: int):
        found = words(data, offsets)
        _, first, self.which = np.unique(found.hash, return_index=True, return_inverse=True)
        self.bucket = (found.hash[first] % np.uint64(BUCKETS)).astype(np.int64)
        distinct = Words(found.start[first], found.size[first], found.text[first], found.hash[first])
        self.chars, self.runs = characters(data, distinct)
        self.start, self.length, self.text = windows(found, len(offsets) - 1, step)
        self.texts = len(offsets) - 1

    def steps(self, chosen: np.ndarray | slice) -> np.ndarray:
        """The distinct word at each step of the chosen windows; short windows repeat their last word."""
        length = self.length[chosen]
        return self.which[self.start[chosen][:, None] + np.minimum(np.arange(WINDOW), length[:, None] - 1)]

    def batch(self, chosen: np.ndarray) -> tuple:
        """The chosen windows with rows of their own for each step, as learning needs them."""
        word = self.steps(chosen).ravel()
        runs = self.runs[word]
        begin = (np.cumsum(self.runs) - self.runs)[word]
        chars = self.chars[np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())]
        return self.bucket[word], chars, runs, np.arange(len(word)).reshape(-1, WINDOW), self.length[chosen]

    def scores(self, network: Network, most: int = 1_024) -> np.ndarray:
        """The network's score of every window."""
        if not len(self.start):
            return np.zeros(0, np.float32)
        inputs = network.vectors(self.bucket, self.chars, self.runs)
        return np.concatenate([network.run(inputs, self.steps(slice(at, at + most)), self.length[at:at + most])
                               for at in range(0, len(self.start), most)])


def windows(found: Words, texts: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word, the number of words and the text of every window; together they cover every word."""
    n = np.bincount(found.text, minlength=texts)
    each = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // step)), 0)
    text = np.repeat(np.arange(texts), each)
    start = (np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)) * step
    return start + (np.cumsum(n) - n)[text], np.minimum(WINDOW, n[text] - start), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent passes over word and character vectors, attention over their states, one score."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.weights = {"word": normal(BUCKETS, INPUT, scale=0.01), "char": normal(BUCKETS, INPUT, scale=0.05),
                        "attend": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3),
                        "bias": np.zeros(1, np.float32)}
        for way in "fb":  # forwards and backwards
            self.weights |= {f"in_{way}": normal(2 * INPUT, 3 * STATE, scale=0.35), f"add_{way}": np.zeros(3 * STATE, np.float32),
                             f"gates_{way}": normal(STATE, 2 * STATE, scale=0.35), f"new_{way}": normal(STATE, STATE, scale=0.35)}

    def vectors(self, bucket: np.ndarray, chars: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Input of each word: its own vector, and the sum of its character runs' vectors over the root of their number."""
        spelled = np.add.reduceat(self.weights["char"][chars], np.cumsum(runs) - runs) / np.sqrt(runs)[:, None].astype(np.float32)
        return np.concatenate([self.weights["word"][bucket], spelled], 1)

    def run(self, inputs: np.ndarray, steps: np.ndarray, length: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The score, before the sigmoid, of each window.

        ``steps`` holds, for each window, the row of ``inputs`` of each of its
        words; past ``length`` the state stands still and gets no attention.
        ``keep`` collects what learning needs to go back.
        """
        w, rows, width = self.weights, len(steps), steps.shape[1]
        states = np.zeros((width, rows, 2 * STATE), np.float32)
        for side, way in enumerate("fb"):
            projected = inputs @ w[f"in_{way}"] + w[f"add_{way}"]
            h = np.zeros((rows, STATE), np.float32)
            for t in range(width) if way == "f" else reversed(range(width)):
                x = projected[steps[:, t]]
                gates = _sigmoid(x[:, :2 * STATE] + h @ w[f"gates_{way}"])
                update, reset = gates[:, :STATE], gates[:, STATE:]
                new = np.tanh(x[:, 2 * STATE:] + (reset * h) @ w[f"new_{way}"])
                live = (t < length)[:, None]
                after = np.where(live, h + update * (new - h), h)
                if keep is not None:
                    keep.append((way, t, h, update, reset, new, live))
                h = after
                states[t, :, side * STATE:(side + 1) * STATE] = h
        heat = np.where(np.arange(width)[:, None] < length, states @ w["attend"], -np.inf)
        heat = np.exp(heat - heat.max(0))
        heat /= heat.sum(0)
        pooled = np.einsum("tn,tnk->nk", heat, states)
        if keep is not None:
            keep.append((states, heat, pooled))
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, batch: tuple, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; ``batch`` is (bucket, chars, runs, steps, length), and no two windows share a row."""
        bucket, chars, runs, steps, length = batch
        w, keep = self.weights, []
        inputs = self.vectors(bucket, chars, runs)
        error = ((_sigmoid(self.run(inputs, steps, length, keep)) - label) / len(label)).astype(np.float32)
        states, heat, pooled = keep.pop()
        grad = {name: np.zeros_like(value) for name, value in w.items()}
        grad["out"], grad["bias"] = pooled.T @ error, error.sum(keepdims=True)
        to_pooled = error[:, None] * w["out"]
        along = np.einsum("tnk,nk->tn", states, to_pooled)
        to_heat = heat * (along - (heat * along).sum(0))
        grad["attend"] = np.einsum("tn,tnk->k", to_heat, states)
        to_states = heat[:, :, None] * to_pooled + to_heat[:, :, None] * w["attend"]
        to_inputs = np.zeros_like(inputs)
        after = {way: np.zeros((len(steps), STATE), np.float32) for way in "fb"}
        to_projected = {way: np.zeros((len(inputs), 3 * STATE), np.float32) for way in "fb"}
        for way, t, h, update, reset, new, live in reversed(keep):
            to_h = after[way] + to_states[t, :, :STATE] if way == "f" else after[way] + to_states[t, :, STATE:]
            moved = to_h * live
            to_new = moved * update * (1 - new * new)
            back = to_new @ w[f"new_{way}"].T
            to_gates = np.concatenate([moved * (new - h) * update * (1 - update), back * h * reset * (1 - reset)], 1)
            grad[f"new_{way}"] += (reset * h).T @ to_new
            grad[f"gates_{way}"] += h.T @ to_gates
            after[way] = to_h - moved * update + back * reset + to_gates @ w[f"gates_{way}"].T
            to_projected[way][steps[:, t]] += np.concatenate([to_gates, to_new], 1)
        for way, back in to_projected.items():
            grad[f"in_{way}"], grad[f"add_{way}"] = inputs.T @ back, back.sum(0)
            to_inputs += back @ w[f"in_{way}"].T
        np.add.at(grad["word"], bucket, to_inputs[:, :INPUT])
        np.add.at(grad["char"], chars, np.repeat(to_inputs[:, INPUT:] / np.sqrt(runs)[:, None], runs, 0))
        return grad


def train(data: np.ndarray, offsets: np.ndarray, label: np.ndarray, seed: int = 3) -> Network:
    """Learn from texts of which only the whole is labelled.

    A text is toxic if any of its windows is.  So in each epoch every text is
    represented by the window that the network finds most toxic so far, and
    clean texts also by one at random.
    """
    network, random = Network(seed), np.random.default_rng(seed)
    passages = Passages(data, offsets, LEARNED_STEP)
    mean = {name: np.zeros_like(value) for name, value in network.weights.items()}
    square = {name: np.zeros_like(value) for name, value in network.weights.items()}
    turn = 0
    for epoch in range(EPOCHS):
        scores = passages.scores(network) if epoch else random.random(len(passages.start))
        highest = _last_of_each(passages.text, scores)
        chance = _last_of_each(passages.text, random.random(len(passages.start)))
        chosen = random.permutation(np.concatenate([highest, chance[label[passages.text[chance]] == 0]]))
        for at in range(0, len(chosen), BATCH):
            part = chosen[at:at + BATCH]
            turn += 1
            rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999 ** turn) / (1 - 0.9 ** turn)
            for name, slope in network.gradients(passages.batch(part), label[passages.text[part]]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope * slope - square[name])
                network.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
                if name in ("word", "char"):  # what is seen once fades, what recurs stays
                    network.weights[name] *= 1 - rate * DECAY
    return network


def _last_of_each(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The place of the largest value in each group; ``group`` is in ascending order."""
    order = np.lexsort((value, group))
    return order[np.flatnonzero(np.diff(group[order], append=-1))]


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Train on about ``sample`` documents of each label (``doc_id``, ``label`` 0 or 1); None without labels.

    Longer texts than LEARNED_CHARS are left out of the sample, which bounds what
    the driver receives.
    """
    chosen = bounded_sample(labels.where("label is not null").select(F.col("doc_id").alias("_id"), F.col("label").cast("int")),
                            "_id", "label", sample)
    known = (docs.select("doc_id", "text").where(F.char_length("text") <= LEARNED_CHARS)
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "label").toArrow()
             .sort_by("doc_id").combine_chunks())
    if not len(known):
        return None
    texts = known.column("text").combine_chunks()
    return train(*text_bytes(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts), known.column("label").to_numpy())


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """The probability that each whole text is toxic, that of its most toxic window: ``doc_id``, ``score``.

    NULL texts and texts without a word score 0, as does every text without a
    network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for start, end in text_slices(batch, "text", 1 << 20):
                part = batch.slice(start, end - start)
                highest = np.full(part.num_rows, -np.inf)
                if network:
                    passages = Passages(*text_bytes(part.column("text")), STEP)
                    np.maximum.at(highest, passages.text, passages.scores(network))
                yield pa.record_batch([part.column("doc_id"), pa.array(_sigmoid(highest))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, docs.select("doc_id").schema.add("score", "double"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; ``held_out`` marks the rest."""
    docs = table(spark, folder, "documents")
    held_out = crc_part("doc_id", 3) == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return (score_toxicity(docs, learn_toxicity(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))
