"""What the classifiers share: bounded samples of labelled texts and the optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int = 4, part: int = 2) -> Column:
    """Whether a row belongs to the part that no model learns from; null ids don't."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % parts == part, F.lit(False))


def labelled_excerpts(
    docs: DataFrame, text_col: str, label_col: str, most: int, chars: int,
    labels: DataFrame | None = None, id_col: str = "doc_id",
) -> list[tuple[str, object]]:
    """At most ``most`` different labelled texts, chosen by hash, each as one excerpt of at most ``chars``.

    Where in its text an excerpt starts is also decided by hash.  Rows without a
    label or with an empty text are left out, and copies with the same label count once.
    ``labels`` may hold the labels, by the documents' ids.  It is joined to the hashes of the
    texts, so that no text is moved to its label; only the chosen excerpts leave their tasks.
    """
    text = F.col(f"`{text_col}`")
    spot = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - chars, F.lit(0)) + 1).cast("int") + 1
    usable, h = docs.where(F.length(text) > 0), F.xxhash64(text, F.lit(1)).alias("h")
    named = [F.col(f"`{id_col}`").alias("id")], [F.col(f"`{label_col}`").alias("label")]
    if labels is None:
        known = usable.select(h, *named[1])
    else:
        known = usable.select(h, *named[0]).join(labels.select(*named[0], *named[1]), "id")
    chosen = known.where("label IS NOT NULL").select("h", "label").distinct().orderBy("h", "label").limit(most)
    excerpts = usable.select(h, F.substring(text, spot, F.lit(chars)).alias("excerpt"))
    rows = (
        excerpts.join(F.broadcast(chosen), "h")
        .groupBy("h", "label").agg(F.min("excerpt").alias("excerpt")).orderBy("h", "label").collect()
    )
    return [(r["excerpt"], r["label"]) for r in rows]


class Adam:
    """Gradient steps with running averages of the gradient and its square."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.step)
            square = self.square[k] / (1 - 0.99**self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
