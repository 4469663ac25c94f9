"""Finding benchmark questions in documents, also with other numbers, names and units."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import map_texts, saved

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres "
    "liter liters second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar "
    "dollars euro euros degree degrees percent".split()
)
_NUMBER = re.compile(r"[$€£]?[0-9][0-9.,:/%-]*[a-z]{0,3}")
_EDGES = re.compile(r"^\W+|\W+$")
NUMBER, NAME, UNIT = 1, 2, 3
#: What stands for a word of each kind in templates; plain words stand for themselves.
_PLACEHOLDERS = np.array([0, *(xxhash.xxh64_intdigest(kind) for kind in ("<number>", "<name>", "<unit>"))], np.uint64)
_KIND = np.uint64(3)
_FILTER_BITS = 22


class _Words(dict):
    """The hash of each word in lower case, with its kind in the last two bits; 0 if none."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        core = word if word.isalpha() else _EDGES.sub("", word)
        if not core.isalpha() and _NUMBER.fullmatch(core):
            kind = NUMBER
        elif core in UNITS:
            kind = UNIT
        elif core[:1].isupper() and core[1:].islower():
            kind = NAME
        else:
            kind = 0
        found = xxhash.xxh64_intdigest(core.lower().encode("utf-8", "surrogatepass")) & ~3 | kind if core else 0
        self[word] = found
        return found


def windows(text: str, canonical: dict, widths: tuple[int, ...]) -> tuple[list[str], np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """The words of a text, which of them became placeholders and, for each width and form, where windows start and their hashes.

    Form 0 has all windows of the plain words, form 1 those with placeholders.  Of these,
    windows in which over half the words are placeholders say too little and are left out.
    """
    words = text.split()
    hashed = np.fromiter(map(canonical.__getitem__, words), np.uint64, len(words))
    if not hashed.all():
        words = [w for w, h in zip(words, hashed) if h]
        hashed = hashed[hashed != 0]
    kinds = (hashed & _KIND).astype(np.int64)
    plain = hashed & ~_KIND
    open_slots = np.concatenate([[0], np.cumsum(kinds != 0)])
    forms = np.stack([plain, np.where(kinds == 0, plain, _PLACEHOLDERS[kinds])])
    found, rolled = [], forms
    for width in range(1, max(widths, default=0) + 1):
        if width > len(hashed):
            break
        if width > 1:
            rolled = rolled[:, :-1] * np.uint64(0x9E3779B97F4A7C15) + forms[:, width - 1 :]
            rolled = rolled ^ (rolled >> np.uint64(31))
        if width in widths:
            at = np.nonzero((open_slots[width:] - open_slots[:-width]) * 2 <= width)[0]
            found += [(width, 0, np.arange(rolled.shape[1]), rolled[0]), (width, 1, at, rolled[1, at])]
    return words, kinds != 0, found


def _hits(docs: DataFrame, id_col: str, text_col: str, widths: tuple[int, ...], wanted: np.ndarray | None) -> DataFrame:
    """Each text's windows, only those that pass the filter if there is one.

    ``slots`` are the words that a window's placeholders stand for, joined by spaces.
    """
    canonical = _Words()

    def rows_of(texts):
        columns = [[], [], [], [], []]
        for text in texts:
            words, open_slot, found = windows(text or "", canonical, widths)
            at, forms, hashes, sizes, slots = [], [], [], [], []
            for width, form, places, values in found:
                if wanted is not None:
                    keep = wanted[(values >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
                    places, values = places[keep], values[keep]
                at += places.tolist()
                forms += [form] * len(places)
                hashes += values.view(np.int64).tolist()
                sizes += [width] * len(places)
                slots += [
                    " ".join(words[k] for k in range(i, i + width) if open_slot[k]).lower() if form else "" for i in places.tolist()
                ]
            for column, value in zip(columns, (at, forms, hashes, sizes, slots)):
                column.append(value)
        return columns

    found = "at array<bigint>, forms array<bigint>, hashes array<bigint>, sizes array<bigint>, slots array<string>"
    return map_texts(docs, text_col, {"id": id_col}, found, rows_of)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_consistency: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find the benchmark items that whole documents contain.

    Numbers, capitalised words and units become typed placeholders, so a
    question with other values has the same windows of ``window`` words (an item
    shorter than that is one window).  Windows of documents and items are
    joined by hash.  Along one alignment each value of the item must stand
    for one value of the document in ``min_consistency`` of the cases, and
    ``min_coverage`` of the item's windows must be found.  Windows of the plain words,
    in any case, are counted apart, so literal copies are found however many placeholders
    an item has, and an item that is mostly placeholders is found by its exact words only.

    Returns ``id``, ``item_id`` and ``coverage`` for each row and item found; clean
    documents give no row.  Null and empty texts are clean, and null or empty
    items are found nowhere.  Repeated rows
    are reported once each.

    A filter of fixed size holds part of each item window's hash and is sent to
    all tasks; only windows that pass it take part in the join.
    """
    lengths = saved(
        _hits(benchmark, item_id_col, item_text_col, tuple(range(1, window + 1)), None), "benchmark-windows"
    ).withColumn("item", F.monotonically_increasing_id())
    index = lengths.select(
        F.col("id").alias("item_id"), "item", F.explode(F.arrays_zip("at", "forms", "hashes", "sizes", "slots")).alias("w")
    ).select("item_id", "item", "w.*").withColumnRenamed("sizes", "width")
    longest = index.groupBy("item").agg(F.max("width").alias("width"))
    index = index.join(longest, ["item", "width"])
    each = index.groupBy("item", "forms").agg(F.count("*").alias("windows"))
    index = saved(index.join(each, ["item", "forms"]), "benchmark-index")
    widths = tuple(sorted(r[0] for r in index.select("width").distinct().collect()))
    wanted = np.zeros(1 << _FILTER_BITS, bool)
    used = index.select(F.shiftrightunsigned("hashes", 64 - _FILTER_BITS).alias("bit")).distinct().toPandas()
    wanted[used["bit"].to_numpy(np.int64)] = True

    found = saved(
        _hits(docs, id_col, text_col, widths, wanted).where(F.size("at") > 0)
        .withColumn("row", F.monotonically_increasing_id()),
        "document-windows",
    )
    met = (
        found.select("row", F.explode(F.arrays_zip("at", "forms", "hashes", "slots")).alias("w"))
        .select("row", F.col("w.at").alias("place"), "w.forms", "w.hashes", F.col("w.slots").alias("values"))
        .join(index, ["hashes", "forms"])
        .withColumn("start", F.col("place") - F.col("at"))
    )
    line = ["row", "item", "forms", "start"]
    values = (
        met.where("forms = 1 AND values <> slots")
        .select(*line, F.explode(F.arrays_zip(F.split("slots", " ").alias("a"), F.split("values", " ").alias("b"))).alias("v"))
        .select(*line, F.col("v.a").alias("a"), F.col("v.b").alias("b")).distinct()
        .groupBy(*line).agg((F.count_distinct("a") / F.count("*")).alias("consistency"))
        .where(F.col("consistency") < min_consistency)
    )
    return (
        met.join(values, line, "left_anti")
        .select("row", "item", "item_id", "forms", "windows", "at").distinct()
        .groupBy("row", "item", "item_id", "forms", "windows").agg((F.count("*") / F.col("windows")).alias("coverage"))
        .groupBy("row", "item", "item_id").agg(F.max("coverage").alias("coverage"))
        .where(F.col("coverage") >= min_coverage)
        .join(found.select("row", "id"), "row").select("id", "item_id", "coverage")
    )
