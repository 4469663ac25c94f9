"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from millrace.llm.frames import map_texts
from millrace.llm.training import Adam, labelled_excerpts

UNDETERMINED = "und"
#: Bytes that the network reads in a row; longer texts are read in several rows.
SPAN = 64


def byte_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as rows of ``SPAN`` bytes, zero-padded, and the text of each row."""
    counts = np.array([-(-len(t) // SPAN) for t in texts], np.int64)
    padded = b"".join(t.ljust(int(n) * SPAN, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, SPAN), np.repeat(np.arange(len(texts)), counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def gru(table: np.ndarray, inner: np.ndarray, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Run gated recurrent units over byte columns; states of each step.

    ``table`` maps a byte to its input for the update, reset and new-value gates,
    ``inner`` maps the state to the same three.  ``keep`` collects what training needs.
    """
    width = inner.shape[0]
    state = np.zeros((steps.shape[1], width), np.float32)
    states = np.empty((*steps.shape, width), np.float32)
    for t, byte in enumerate(steps):
        given, own = table[byte], state @ inner
        gates = _sigmoid(given[:, : 2 * width] + own[:, : 2 * width])
        update, reset = gates[:, :width], gates[:, width:]
        new = np.tanh(given[:, 2 * width :] + reset * own[:, 2 * width :])
        if keep is not None:
            keep.append((byte, state, update, reset, new, own[:, 2 * width :]))
        state = new + update * (state - new)
        states[t] = state
    return states


def gru_gradients(table, inner, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time; ``wanted`` is the loss's gradient by each state."""
    width = inner.shape[0]
    to_table, to_inner = np.zeros_like(table), np.zeros_like(inner)
    back = np.zeros_like(wanted[0])
    for (byte, state, update, reset, new, own), direct in zip(reversed(kept), wanted[::-1]):
        back = back + direct
        at_new = back * (1 - update) * (1 - new * new)
        at_update = back * (state - new) * update * (1 - update)
        at_reset = at_new * own * reset * (1 - reset)
        at_own = np.concatenate([at_update, at_reset, at_new * reset], axis=1)
        np.add.at(to_table, byte, np.concatenate([at_update, at_reset, at_new], axis=1))
        to_inner += state.T @ at_own
        back = back * update + at_own @ inner.T
    return to_table, to_inner


class Network:
    """Labels every byte of a text by what stands before and after it."""

    def __init__(self, labels: list[str], width: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, size: (draw.normal(size=shape) * size).astype(np.float32)
        self.labels = labels
        self.weights = {"out": normal(2 * width, len(labels), size=0.3), "bias": np.zeros(len(labels), np.float32)}
        for way in ("on", "back"):
            self.weights |= {f"{way}_table": normal(256, 3 * width, size=0.5), f"{way}_inner": normal(width, 3 * width, size=0.3)}

    def positions(self, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities of the labels at each byte, by position, row and label."""
        w, steps = self.weights, np.ascontiguousarray(rows.T)
        kept = {"on": None, "back": None} if keep is None else keep
        on = gru(w["on_table"], w["on_inner"], steps, kept["on"])
        back = gru(w["back_table"], w["back_inner"], steps[::-1], kept["back"])[::-1]
        states = np.concatenate([on, back], axis=2)
        scores = np.exp(np.clip(states @ w["out"] + w["bias"], -30, 30))
        if keep is not None:
            keep["states"] = states
        return scores / scores.sum(axis=2, keepdims=True)

    def fit(self, texts: list[bytes], answers: np.ndarray, rounds: int, at_once: int = 128, seed: int = 0) -> None:
        draw, steps = np.random.default_rng(seed), Adam(self.weights, 0.01)
        rows, text = byte_rows(texts)
        width = len(self.weights["on_inner"])
        for _ in range(rounds):
            some = draw.integers(0, len(rows), at_once)
            keep = {"on": [], "back": []}
            error = self.positions(rows[some], keep)
            error[:, np.arange(at_once), answers[text[some]]] -= 1
            error *= (rows[some].T != 0)[:, :, None] / np.float32(at_once * SPAN)
            wanted = error @ self.weights["out"].T
            gradients = {"out": np.einsum("tbh,tbk->hk", keep["states"], error), "bias": error.sum(axis=(0, 1))}
            for way, part in (("on", wanted[:, :, :width]), ("back", wanted[::-1, :, width:])):
                table, inner = self.weights[f"{way}_table"], self.weights[f"{way}_inner"]
                gradients[f"{way}_table"], gradients[f"{way}_inner"] = gru_gradients(table, inner, keep[way], part)
            steps.update(gradients)

    def pooled(self, texts: list[bytes], at_once: int = 1024) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for an empty text.

        The network reads ``at_once`` rows together, which bounds its memory for texts of any length.
        """
        rows, text = byte_rows(texts)
        total = np.zeros((len(texts), len(self.labels)))
        for at in range(0, len(rows), at_once):
            some = rows[at : at + at_once]
            each = self.positions(some)
            each *= (some.T != 0)[:, :, None]
            np.add.at(total, text[at : at + at_once], each.sum(axis=0))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", most: int = 3000, rounds: int = 250
) -> Network:
    """Learn the languages of labelled texts from at most ``most`` excerpts.

    Rows without a label or text teach nothing.  With no labelled text at all
    the network knows no language and every prediction is undetermined.
    """
    sample = labelled_excerpts(docs, text_col, label_col, most, chars=4 * SPAN)
    labels = sorted({label for _, label in sample})
    network = Network(labels)
    if labels:
        answers = np.array([labels.index(label) for _, label in sample])
        network.fit([t.encode("utf-8", "surrogatepass") for t, _ in sample], answers, rounds)
    return network


def identify(
    docs: DataFrame, network: Network, id_col: str | Column = "doc_id", text_col: str = "text", with_text: bool = False
) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``id``, ``lang_pred`` and ``score``, the mean probability of that
    language over all bytes.  Texts that are null or hold no letter are ``und``
    with score 0.  ``id_col`` may be any expression, such as a struct of several columns.
    With ``with_text``, the texts are returned too, as ``text``.
    """

    def rows_of(texts):
        known = [bool(network.labels) and any(map(str.isalpha, t or "")) for t in texts]
        shares = network.pooled([t.encode("utf-8", "surrogatepass") if k else b"" for t, k in zip(texts, known)])
        names = [network.labels[s.argmax()] if k else UNDETERMINED for s, k in zip(shares, known)]
        return [names, [float(s.max()) if k else 0.0 for s, k in zip(shares, known)]]

    keep = {"id": id_col} | ({"text": text_col} if with_text else {})
    return map_texts(docs, text_col, keep, "lang_pred string, score double", rows_of)
