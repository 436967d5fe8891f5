"""Score documents with a gated recurrent language model.

The model reads a text word by word, predicts the class of the next word, then
the word within its class. Frequent words have their own weights; all others
fall into classes by their first bytes, inside which their corpus counts give
the probability. All weights are learned from every training text: each task
fits them to its own texts by backpropagation through short windows, and after
each round the tasks' weights are averaged. State is carried from window to
window, so a score is the probability of the complete document.
"""

from __future__ import annotations

import copy
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import checkpoint_df, new_run_folder, write_parquet
from starmart.sources.tables import read_parquet

#: Stands for the end of a text; no word holds white space.
END = b"\n"
CLASSES, PER_CLASS, REST_CLASSES = 64, 64, 32
HIDDEN = 24
#: Words whose counts every task holds; rarer ones are looked up by a join.
HELD_WORDS = 100_000
FLUSH_WORDS = 500_000
#: Where each round of training ends, as a share of the texts: short ones first, so that tasks start alike.
ROUNDS = (1 / 16, 1 / 4, 5 / 8, 1.0)
#: Words a task fits at once, and weights averaged in one row.
FIT_WORDS = 1 << 21
PIECE = 1 << 14
#: Bound of the output weights. States lie between -1 and 1 and biases below 0, so no score exceeds 24 times this.
LARGEST = 3.0


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: ``word`` (bytes) and ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "count"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > FLUSH_WORDS:
                    yield flush()
        yield flush()

    return (
        docs.select("text").mapInArrow(run, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray, target: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each row's target and, if asked, the slopes of the scores, which are overwritten.

    Scores are bounded (``LARGEST``), so their exponentials need no common shift.
    """
    rows = np.arange(len(x))
    chosen = x[rows, target]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    if slopes:
        x *= (1 / total)[:, None]
        x[rows, target] -= 1
    return chosen - np.log(total), x if slopes else None


class GatedModel:
    """A gated recurrent unit with a class-factored softmax over word symbols.

    Symbols below ``CLASSES * PER_CLASS`` are frequent words, ordered so that a
    class is a run of ``PER_CLASS``; the others are the classes of rare words.
    """

    def __init__(self, word_mass: np.ndarray, rest_mass: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        own = CLASSES * PER_CLASS
        draw = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        by_class = word_mass.reshape(CLASSES, PER_CLASS)
        mass = np.concatenate((by_class.sum(axis=1), rest_mass))
        self.weights = {
            "input": draw(own + REST_CLASSES, 3 * HIDDEN),
            "state": draw(HIDDEN, 3 * HIDDEN),
            "class": np.zeros((HIDDEN, CLASSES + REST_CLASSES), np.float32),
            "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "word": np.zeros((CLASSES, HIDDEN, PER_CLASS), np.float32),
            "word_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True)).astype(np.float32),
        }

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after reading one symbol in each row, with the gates for training."""
        gates = self.weights["input"][symbols]
        carried = state @ self.weights["state"]
        both = _sigmoid(gates[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
        update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        fresh = 2 * _sigmoid(2 * (gates[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])) - 1
        return fresh + update * (state - fresh), update, reset, fresh, carried[:, 2 * HIDDEN :]

    def log_probability(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None):
        """Natural log probability of each target; fills ``slopes`` and returns those of the states if given."""
        w = self.weights
        own = CLASSES * PER_CLASS
        group = np.where(targets < own, targets // PER_CLASS, targets - own + CLASSES)
        # In the order of their groups, a class's rows lie side by side.
        order = np.argsort(group.astype(np.int16), kind="stable")
        states, group, word = states[order], group[order], targets[order] % PER_CLASS
        found, error = _softmax(states @ w["class"] + w["class_bias"], group, slopes is not None)
        more = None
        if slopes is not None:
            slopes["class"] += states.T @ error
            slopes["class_bias"] += error.sum(axis=0)
            more = error @ w["class"].T
        cuts = np.searchsorted(group, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            at = slice(cuts[c], cuts[c + 1])
            seen = states[at]
            in_class, error = _softmax(seen @ w["word"][c] + w["word_bias"][c], word[at], slopes is not None)
            found[at] += in_class
            if slopes is not None:
                np.matmul(seen.T, error, out=slopes["word"][c])
                np.sum(error, axis=0, out=slopes["word_bias"][c])
                more[at] += error @ w["word"][c].T
        out = np.empty_like(found)
        out[order] = found
        if slopes is None:
            return out, None
        back = np.empty_like(more)
        back[order] = more
        return out, back

    def fit(
        self, symbols: np.ndarray, streams: int = 64, window: int = 16, rate: float = 0.01, moments: tuple | None = None
    ) -> tuple | None:
        """One pass over a symbol sequence, cut into parallel streams, with Adam.

        The last stream is filled up from the beginning. Returns Adam's turn
        and moments, for the next sequence.
        """
        if len(symbols) < 2:
            return moments
        length = -(-(len(symbols) - 1) // streams)
        symbols = np.resize(symbols, length * streams + 1)
        read = symbols[:-1].reshape(streams, length).T
        target = symbols[1:].reshape(streams, length).T
        state = np.zeros((streams, HIDDEN), np.float32)
        turn, mean, square = moments or (0, *({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2)))
        for turn, at in enumerate(range(0, length, window), turn + 1):
            kept, states = [], []
            for row in read[at : at + window]:
                after = self.step(row, state)
                kept.append((row, state, *after[1:]))
                state = after[0]
                states.append(state)
            slopes = {k: np.zeros_like(v) for k, v in self.weights.items() if k != "input"}
            _, back = self.log_probability(np.concatenate(states), target[at : at + window].ravel(), slopes)
            held, of_input = self._backward(kept, back.reshape(len(kept), streams, HIDDEN), slopes)
            pace = rate * math.sqrt(1 - 0.999**turn) / (1 - 0.9**turn)
            for k, slope in [*slopes.items(), ("input", of_input)]:
                # Only the input weights of symbols that were read have slopes and move.
                part = held if k == "input" else slice(None)
                slope /= len(kept) * streams
                first, second = mean[k][part], square[k][part]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                moved = self.weights[k][part] - pace * first / (np.sqrt(second) + 1e-8)
                if k in ("class", "word"):
                    np.clip(moved, -LARGEST, LARGEST, out=moved)
                elif k.endswith("bias"):
                    np.minimum(moved, 0, out=moved)
                mean[k][part], square[k][part], self.weights[k][part] = first, second, moved
        return turn, mean, square

    def _backward(self, kept: list[tuple], back: np.ndarray, slopes: dict) -> tuple[np.ndarray, np.ndarray]:
        """Gradients through the steps of one window, last to first; the symbols read and their slopes."""
        carry = np.zeros_like(back[0])
        matrix = self.weights["state"].T.copy()
        symbols = np.concatenate([k[0] for k in kept])
        of_gates = np.empty((len(kept), len(carry), 3 * HIDDEN), np.float32)
        of_state = np.empty_like(of_gates)
        for t in range(len(kept) - 1, -1, -1):
            _, before, update, reset, fresh, carried = kept[t]
            carry += back[t]
            rest = 1 - update
            kept_on = carry * update
            new = carry * rest * (1 - fresh * fresh)
            gates, pushed = of_gates[t], of_state[t]
            np.multiply(kept_on * rest, before - fresh, out=gates[:, :HIDDEN])
            np.multiply(new * carried, reset * (1 - reset), out=gates[:, HIDDEN : 2 * HIDDEN])
            gates[:, 2 * HIDDEN :] = new
            pushed[:, : 2 * HIDDEN] = gates[:, : 2 * HIDDEN]
            np.multiply(new, reset, out=pushed[:, 2 * HIDDEN :])
            carry = kept_on + pushed @ matrix
        slopes["state"] += np.concatenate([k[1] for k in kept]).T @ of_state.reshape(-1, 3 * HIDDEN)
        order = np.argsort(symbols.astype(np.int16), kind="stable")
        held, first = np.unique(symbols[order], return_index=True)
        return held, np.add.reduceat(of_gates.reshape(-1, 3 * HIDDEN)[order], first, axis=0)

    def score(self, texts: list[np.ndarray], window: int = 16, together: int = 1024) -> np.ndarray:
        """Natural log probability of each whole text, read from an empty state after an end."""
        out = np.zeros(len(texts))
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        for lo in range(0, len(order), together):
            group = order[lo : lo + together]
            size = sizes[group]
            state = np.zeros((len(group), HIDDEN), np.float32)
            last = np.zeros(len(group), np.int64)
            for at in range(0, size[0], window):
                n = np.searchsorted(-size, -at)
                block = np.zeros((n, min(window, size[0] - at)), np.int64)
                for i, text in enumerate(group[:n]):
                    part = texts[text][at : at + window]
                    block[i, : len(part)] = part
                states, targets, owner = [], [], []
                for t, column in enumerate(block.T):
                    m = np.searchsorted(-size[:n], -(at + t))
                    state[:m] = self.step(last[:m], state[:m])[0]
                    last[:m] = column[:m]
                    states.append(state[:m].copy())
                    targets.append(column[:m])
                    owner.append(group[:m])
                found, _ = self.log_probability(np.concatenate(states), np.concatenate(targets))
                out += np.bincount(np.concatenate(owner), found, len(texts))
        return out


def _frequent_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The end and up to ``HELD_WORDS`` words with the highest counts, largest first.

    A histogram of the counts gives the lowest count to take, so no more than
    that many words ever reach the driver.
    """
    level = F.floor(8 * F.log2("count"))
    least, n = 10_000, 1
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        n += r["n"]
        if n > HELD_WORDS:
            break
        least = r["level"]
    rows = counts.where((level >= least) | (F.col("word") == F.lit(END))).collect()
    return sorted(((bytes(r["word"]), r["count"]) for r in rows), key=lambda x: (-x[1], x[0]))


def _rest_class(word: bytes) -> int:
    return CLASSES * PER_CLASS + zlib.crc32(word[:2]) % REST_CLASSES


def _look_up(words: list[bytes], find, symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Positions of the words (-1 where there is none), their symbols, and the words without a position."""
    at_word = np.fromiter(map(find, words, repeat(-1)), np.int64, len(words))
    ids = symbol_of[at_word]
    absent = np.flatnonzero(at_word < 0)
    missing = [words[i] for i in absent]
    ids[absent] = [0 if w == END else _rest_class(w) for w in missing]
    return at_word, ids, missing


def _trainer(model, place, symbol_of: np.ndarray, rate: float):
    """Fit a copy of the model to all texts of a task; its weights come in pieces, with the words read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, moments, words, held, parts = copy.deepcopy(model.value), None, 0, 0, []

        def fit() -> None:
            nonlocal moments, words, held
            # Few words are read in narrow steps, so that there are enough of them.
            streams = int(np.clip(held // 5000, 64, 512))
            moments = own.fit(np.concatenate([[0], *parts]), streams, rate=rate, moments=moments)
            words, held = words + held, 0
            parts.clear()

        for batch in batches:
            for text in batch.column(0):
                parts.append(_look_up(words_of(text.as_py()), place.value.get, symbol_of)[1].astype(np.int16))
                held += len(parts[-1])
                if held >= FIT_WORDS:
                    fit()
        if held:
            fit()
        if words:
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float32)
            pieces = [flat[at : at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(pieces)), pa.int32()), pa.array([words] * len(pieces)), pa.array(pieces, pa.binary())],
                ["piece", "words", "weights"],
            )

    return run


def _average(rows: pa.Table) -> pa.Table:
    """Mean of one piece of the weights over all tasks, by the words each has read."""
    total, words = 0.0, 0
    for n, piece in sorted(zip(rows["words"].to_pylist(), rows["weights"].to_pylist())):
        total, words = total + n * np.frombuffer(piece, np.float32).astype(float), words + n
    mean = (total / words).astype(np.float32).tobytes()
    return pa.table({"piece": rows["piece"][:1], "words": [words], "weights": pa.array([mean], pa.binary())})


def fit_to_all(model: GatedModel, learn: DataFrame, place, symbol_of: np.ndarray) -> int:
    """Fit the model to every text of ``learn``, once each, and return how many words that were.

    Every round takes a share of the texts, drawn by a hash, from all
    partitions. The tasks' weights are stored in the shared checkpoint folder
    and averaged there; only the mean comes back.
    """
    spark = learn.sparkSession
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("round")), 11) / F.lit(float(1 << 53))
    schema, read, low = "piece int, words long, weights binary", 0, 0.0
    for turn, high in enumerate(ROUNDS, 1):
        run = _trainer(spark.sparkContext.broadcast(model), place, symbol_of, 0.01 / turn)
        folder = new_run_folder(spark, "recurrent-weights")
        write_parquet(learn.where((draw >= low) & (draw < high)).select("text").mapInArrow(run, schema), folder)
        rows = read_parquet(spark, folder).groupBy("piece").applyInArrow(_average, schema).collect()
        if rows:
            flat = np.frombuffer(b"".join(r["weights"] for r in sorted(rows, key=lambda r: r["piece"])), np.float32)
            ends = np.cumsum([w.size for w in model.weights.values()])
            model.weights = {
                k: part.reshape(w.shape).copy() for (k, w), part in zip(model.weights.items(), np.split(flat, ends[:-1]))
            }
            read += rows[0]["words"]
        low = high
    return read


def _scorer(model, place, symbol_of: np.ndarray, log_of: np.ndarray, rest_log: np.ndarray):
    """Per text one row with what the task knows, and one row for each word it has no count of.

    ``place`` (broadcast, like ``model``) gives a word's position in ``symbol_of`` and ``log_of``,
    whose last entries stand for all other words.
    """
    own = CLASSES * PER_CLASS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = place.value.get
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                rows = batch.column(0).to_pylist()
                sequences, sums, known, of_row, rare = [], [], [], [], []
                for row, text in zip(rows, batch.column(2)):
                    words = words_of(text.as_py())
                    at_word, ids, missing = _look_up(words, find, symbol_of)
                    values = log_of[at_word]
                    rest = ids >= own
                    sums.append((values.sum(), values[rest].sum() - rest_log[ids[rest] - own].sum()))
                    known.append(len(words) - len(missing))
                    sequences.append(ids)
                    rare += missing
                    of_row += [row] * len(missing)
                score = model.value.score(sequences) / np.log(10) + np.array([s for _, s in sums])
                n, more = len(rows), len(rare)
                # A key with a space is no word, so a text's own row finds no count and lies anywhere.
                keys = [b" %d" % r for r in rows] + rare
                pad = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(more, kind)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows + of_row, pa.int64()), pa.array(keys, pa.binary()),
                        pa.concat_arrays([batch.column(1).cast(pa.int64()), pa.nulls(more, pa.int64())]),
                        pad([len(s) for s in sequences], pa.int64()), pad(known, pa.int64()),
                        pad([b for b, _ in sums], pa.float64()), pad(score, pa.float64()),
                    ],
                    names=["row", "word", "doc_id", "n_tokens", "n_known", "base", "score"],
                )

    return run


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text under the model and under plain word counts.

    Both learn from all rows where ``training`` holds. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` and ``score``, a row for each row of
    ``docs``. A null text counts as empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text", training.alias("training"))
    learn = docs.where("training")
    counts = checkpoint_df(count_words(learn))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    held = _frequent_words(counts)
    ends = dict(held).get(END, 0)
    own = CLASSES * PER_CLASS
    frequent = [(END, ends), *(x for x in held if x[0] != END)][:own]
    mass = np.full(own, 0.1)
    mass[: len(frequent)] += [n for _, n in frequent]
    symbol = {w: i for i, (w, _) in enumerate(frequent)}

    # Rare words by class: all counts less those of the frequent words.
    rest = np.zeros((REST_CLASSES, 2))
    by_class = F.crc32(F.substring("word", 1, 2)) % REST_CLASSES
    for r in counts.where(F.col("word") != F.lit(END)).groupBy(by_class.alias("c")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        rest[r["c"]] = r["n"], r["v"]
    for word, n in frequent[1:]:
        rest[_rest_class(word) - own] -= n, 1
    rest_total = rest[:, 0] + 0.1 * (rest[:, 1] + 1)

    model = GatedModel(mass, rest_total)
    share = spark.sparkContext.broadcast
    place = share({w: i for i, (w, _) in enumerate(held)})
    symbol_of = np.array([symbol[w] if w in symbol else _rest_class(w) for w in place.value] + [0])
    log_of = np.append(np.log10([n + 0.1 for _, n in held]), 0.0)
    fit_to_all(model, learn, place, symbol_of)
    run = _scorer(share(model), place, symbol_of, log_of, np.log10(rest_total))
    parts = docs.select("row", "doc_id", "text").mapInArrow(
        run, "row long, word binary, doc_id long, n_tokens long, n_known long, base double, score double"
    )
    looked_up = F.when(F.col("n_tokens").isNull(), F.log10(F.coalesce("count", F.lit(0)) + 0.1)).otherwise(0.0)
    spread = float(np.log10(total + 0.1 * (distinct + 1)))
    return (
        parts.join(counts, "word", "left")
        .select(
            "row", "doc_id", "n_tokens", F.coalesce("n_known", F.col("count").isNotNull().cast("long")).alias("n_known"),
            (F.coalesce("base", F.lit(0.0)) + looked_up).alias("base"),
            (F.coalesce("score", F.lit(0.0)) + looked_up).alias("score"),
        )
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum("base") - F.max("n_tokens") * F.lit(spread)).alias("base_score"), F.sum("score").alias("score"),
        )
        .drop("row")
    )
