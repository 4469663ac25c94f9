"""Finding passages that repeat themselves back to back, such as loops of generated text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from millrace.llm.frames import map_texts
from millrace.llm.repeats import word_hashes

_ODD, _OTHER = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def _joined(values: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of the runs of words that start at each place, from those of two parts.

    Past the end stand values that equal nothing.
    """
    after = np.append(values[apart:], np.arange(min(apart, len(values)), dtype=np.uint64))
    mixed = values * _ODD + after
    return (mixed ^ (mixed >> np.uint64(32))) * _OTHER


def _seeds(grams: np.ndarray, block: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at multiples of ``block`` and the lags in ``least`` to ``most - 1`` at which their gram returns."""
    n = len(grams)
    order = np.argsort(grams, kind="stable")
    group = np.cumsum(np.append(False, grams[order][1:] != grams[order][:-1]))
    spots = group * (n + 1) + order
    chosen = order % block == 0
    group, place = group[chosen] * (n + 1), order[chosen]
    low = np.searchsorted(spots, group + np.minimum(place + least, n))
    counts = np.searchsorted(spots, group + np.minimum(place + most, n)) - low
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(place, counts)
    return place, order[np.repeat(low, counts) + nth] - place


def _stretches(places: np.ndarray, lags: np.ndarray, grams: dict[int, np.ndarray], block: int):
    """Start, end and lag of the longest stretches of words that equal those ``lag`` later.

    In the table of seeds by lag and place, a seed that starts where the one before it
    ends is covered already; only the outer ends of each chain are extended, by less than a block.
    """
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    covered = (places[1:] == places[:-1] + block) & (lags[1:] == lags[:-1])
    start, lag = places[np.append(True, ~covered)], lags[np.append(True, ~covered)]
    end = places[np.append(~covered, True)] + block
    n = len(grams[1])
    *wider, smallest = sorted(grams.keys() - {1}, reverse=True) or [1]
    for width in [w for w in [*wider, smallest] if w < block] + [1] * (smallest - 1):
        values = grams[width]
        right = end + lag + width <= n
        right[right] = values[end[right]] == values[(end + lag)[right]]
        end = end + width * right
        left = start >= width
        left[left] = values[start[left] - width] == values[(start + lag)[left] - width]
        start = start - width * left
    return start, end, lag


def runs_of(words: np.ndarray, texts: np.ndarray, least_words: int) -> np.ndarray:
    """Start, length and period of every periodic run, by start and period.

    ``words`` holds hashes of the words of several texts, one text after the other, and
    ``texts`` the number of the text that each word stands in.

    A run of period q has at least max(``least_words`` - q, q) words that return q later.
    So it holds a whole block of about half that many, at a multiple of the block's
    length.  Blocks double with the lags, which bounds the pairs of places by a few
    for each word, however often words repeat.
    """
    words = words + texts.astype(np.uint64) * _OTHER
    sizes = np.bincount(texts)[texts] if len(texts) else texts
    at, found = np.arange(len(words)), [np.zeros((0, 3), np.int64)]
    block = ((least_words + 1) // 2 + 1) // 2
    first = words
    for _ in range(1, block):
        first = _joined(first, 1)
    grams, least = {1: words, block: first}, 1
    while True:
        long = sizes >= max(least_words, 2 * least)
        if not long.any():
            break
        if not long.all():
            at, sizes, grams = at[long], sizes[long], {w: g[long] for w, g in grams.items()}
        places, lags = _seeds(grams[block], block, least, 4 * block)
        if len(places):
            start, end, lag = _stretches(places, lags, grams, block)
            length = end + lag - start
            good = length >= np.maximum(least_words, 2 * lag)
            found.append(np.stack([at[start[good]], length[good], lag[good]], axis=1))
        least = 4 * block
        grams[2 * block] = _joined(grams[block], block)
        block *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.append(True, ~again)[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(
    docs: DataFrame, least_words: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find every run of words that repeats with a fixed period, and collapse it to its first turn.

    Words are what ASCII white space separates.  A run is a stretch of at least
    ``least_words`` words and two periods in which each word equals the one a period
    later; it is as long as it can be, and its period is the smallest one.

    Returns, for every row, ``id``, ``n_words``, the arrays ``starts``, ``lengths`` and
    ``periods`` with the runs by start and period, and ``collapsed``, the words
    joined by single spaces without those that a run holds after its first period.
    Null and blank texts have no words and no runs.  Rows are judged on their own, so
    repeated rows give equal results.  No rows move between tasks.

    Words are compared by 64-bit hashes.
    """

    def rows_of(texts):
        split = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
        sizes = np.array([len(w) for w in split], np.int64)
        hashed = np.concatenate([np.zeros(0, np.uint64), *map(word_hashes, split)])
        runs = runs_of(hashed, np.repeat(np.arange(len(split)), sizes), least_words)
        begin = np.cumsum(sizes) - sizes
        bounds = np.searchsorted(runs[:, 0], np.append(begin, len(hashed)))
        drops = np.zeros(len(hashed) + 1, np.int64)
        np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
        np.add.at(drops, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(drops)[:-1] == 0
        columns = [], [], [], [], []
        for i, words in enumerate(split):
            own = runs[bounds[i] : bounds[i + 1]]
            if len(own):
                words = [words[k] for k in np.nonzero(kept[begin[i] : begin[i] + sizes[i]])[0]]
            values = int(sizes[i]), own[:, 0] - begin[i], own[:, 1], own[:, 2]
            for column, value in zip(columns, [*values, b" ".join(words).decode("utf-8", "surrogatepass")]):
                column.append(value)
        return columns

    schema = "n_words bigint, starts array<bigint>, lengths array<bigint>, periods array<bigint>, collapsed string"
    return map_texts(docs, text_col, {"id": id_col}, schema, rows_of)
