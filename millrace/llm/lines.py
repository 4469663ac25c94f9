"""Removing near-duplicate lines with MinHash bands and exact comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.frames import map_texts, saved

#: Lines of white space alone are blank, also if they end in a carriage return.
_HAS_TEXT = r"line RLIKE r'\S'"
#: Stands after each line where lines are hashed together.  No valid text holds it.
_GAP = "\ud800" * 16
#: Longs of 64 bits in a line's sketch.
_SKETCH_LONGS = 16
#: Lines of one band that are compared with each other in one go.
_BLOCK = 1000


def code_points(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of all lines with a gap after each, and where each line starts and ends."""
    codes = np.frombuffer("".join([line + _GAP for line in lines]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(line) for line in lines], np.int64)
    ends = np.cumsum(lengths + len(_GAP)) - len(_GAP)
    return codes, ends - lengths, ends


def signatures(lines: list[str], bands: int) -> np.ndarray:
    """A row of MinHash bands for each line, made of the ten characters from each position on.

    A band is two numbers.  Each is the smallest hash after flipping the bits of a constant of its own.
    """
    codes, starts, ends = code_points(lines)
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE3D) + four[4:]
    hashed = eight[:-2] * np.uint32(0x27D4EB2F) + two[8:]
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashed ^= hashed >> np.uint32(shift)
        hashed *= np.uint32(factor)
    edges = np.stack([starts, ends], axis=1).ravel()
    flips = [np.uint32(0x9E3779B9 * i & 0xFFFFFFFF) for i in range(2 * bands)]
    least = [np.minimum.reduceat(hashed ^ flip, edges)[::2] for flip in flips]
    return np.stack(least, axis=1).view(np.int64)


def shingles(lines: list[str]) -> np.ndarray:
    """Sorted distinct shingles of up to 256 lines: the five characters from each position on.

    The upper 8 bits hold the line's place in the list and the others the shingle's hash.
    """
    codes, starts, ends = code_points(lines)
    wide = codes.astype(np.uint64)
    hashed = wide[:-4]
    for i in range(1, 5):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + wide[i : len(wide) - 4 + i]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), ends - starts)
    inside = np.ones(len(codes), bool)
    inside[(ends[:, None] + np.arange(len(_GAP))).ravel()] = False
    found = np.sort((owner << np.uint64(56)) | (hashed[inside[:-4]] >> np.uint64(8)))
    return found[np.append(True, found[1:] != found[:-1])]


def sketches(lines: list[str]) -> list[np.ndarray]:
    """Each line's number of distinct shingles, and bits that tell how far two lines differ at least.

    A shingle flips one bit, so two lines' sketches differ in at most as many bits as
    there are shingles that only one of the lines has.
    """
    found, bits = shingles(lines), 64 * _SKETCH_LONGS
    owner = (found >> np.uint64(56)).astype(np.int64)
    flips = np.bincount(owner * bits + (found % np.uint64(bits)).astype(np.int64), minlength=len(lines) * bits)
    packed = np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(-1, _SKETCH_LONGS)
    return [np.bincount(owner, minlength=len(lines)), *packed.T]


def may_be_similar(a: str, b: str, least: float) -> Column:
    """Whether two sketched lines can have a Jaccard similarity of at least ``least``.

    Similar lines always pass: the similarity limits how many shingles only one of them has.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = F.bit_count(F.col(f"{a}.s0").bitwiseXOR(F.col(f"{b}.s0")))
    for i in range(1, _SKETCH_LONGS):
        apart += F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}")))
    near = F.least(size_a, size_b) >= F.greatest(size_a, size_b) * least - 1e-9
    return near & (apart <= (size_a + size_b) * ((1 - least) / (1 + least)) + 1e-9)


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose lines' shingles have a Jaccard similarity of at least ``least``."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("hash").alias(end), F.col("line").alias(f"line_{end}")), end)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                one, other = (shingles(part.column(f"line_{end}").to_pylist()) for end in ("a", "b"))
                both = np.sort(np.concatenate([one, other]))
                shared = both[1:][both[1:] == both[:-1]]
                n_all, n_shared = (
                    np.bincount((x >> np.uint64(56)).astype(np.int64), minlength=part.num_rows) for x in (both, shared)
                )
                yield part.select(["a", "b"]).filter(pa.array(n_shared >= (n_all - n_shared) * least - 1e-9))

    return pairs.select("a", "b", "line_a", "line_b").mapInArrow(compared, "a bigint, b bigint")


def joined(big: DataFrame, small: DataFrame, key: str, how: str, most_sent: int) -> DataFrame:
    """Join a frame that holds texts, without moving them if the other side is small enough to send."""
    return big.join(F.broadcast(small) if small.count() <= most_sent else small, key, how)


def near_lines(lines: DataFrame, min_similarity: float, bands: int, most_sent: int) -> DataFrame:
    """Links ``a``, ``b`` between the hashes of similar lines, enough to join all that share a band.

    ``lines`` has ``hash`` and ``line`` and may repeat.  In each band a line is first compared with
    the one before it.  Where that leaves a band's lines in several groups, all lines of different groups
    are compared, so no two similar lines that share a band stay apart, however many others share it.
    Only links inside a group that is joined already are left out.

    Two lines at a similarity of 0.8 share each band with a probability of about 0.4 or more, so
    with 12 bands about one such pair in 500 shares none; more similar ones hardly ever.
    """
    lines = lines.withColumn("line", F.make_valid_utf8("line"))
    names = [f"band{i}" for i in range(bands)]
    schema = ", ".join(f"{n} bigint" for n in names)
    signed = map_texts(lines, "line", {"hash": "hash"}, schema, lambda t: signatures(t, bands).T)
    signed = signed.groupBy("hash").agg(*[F.min(n).alias(n) for n in names])
    placed = signed.select("hash", F.explode(F.array(*[F.xxhash64(F.lit(i), n) for i, n in enumerate(names)])).alias("band"))
    in_band = "(hash) OVER (PARTITION BY band ORDER BY xxhash64(hash, band))"
    beside = placed.select("band", "hash", F.expr(f"lag{in_band}").alias("before"), F.expr(f"lead{in_band}").alias("after"))
    shared = saved(beside.where("before IS NOT NULL OR after IS NOT NULL").select("band", "hash", "before"), "shared-bands")

    texts = joined(lines, shared.select("hash").distinct(), "hash", "left_semi", most_sent).dropDuplicates(["hash"])
    longs = [f"s{i}" for i in range(_SKETCH_LONGS)]
    schema = ", ".join(f"{n} bigint" for n in ("size", *longs))
    texts = map_texts(texts, "line", {"hash": "hash", "text": "line"}, schema, sketches)
    texts = saved(texts.withColumnRenamed("text", "line"), "line-texts")
    sketched = texts.select("hash", "size", *longs)

    smaller_first = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    pairs = shared.where("before IS NOT NULL").select(F.col("before").alias("a"), F.col("hash").alias("b"))
    pairs = pairs.select(*smaller_first).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sketched.select(F.col("hash").alias(end), F.struct("size", *longs).alias(f"of_{end}")), end)
    pairs = saved(pairs.where(may_be_similar("of_a", "of_b", min_similarity)).select("a", "b"), "line-pairs")
    links = saved(similar_pairs(pairs, texts, min_similarity), "line-links")

    roots = connected_components(links)
    grouped = shared.join(roots, shared["hash"] == roots["node"], "left")
    grouped = grouped.select("band", "hash", F.coalesce("root", "hash").alias("root"))
    parted = grouped.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    parted = parted.where("n > 2 AND low < high").select("band", F.expr(f"n div {_BLOCK}").alias("last"))
    # Blocks of a band's lines meet in pairs, so a band that very many lines share is no single task.
    members = saved(grouped.join(parted, "band").withColumn("block", F.expr("pmod(xxhash64(hash), last + 1)")), "parted-bands")
    if members.isEmpty():
        return links
    members = members.join(sketched, "hash")
    one = members.withColumn("other", F.explode(F.sequence("block", "last"))).alias("one")
    two = members.withColumn("other", F.explode(F.sequence(F.lit(0), "block"))).alias("two")
    meet = F.expr("one.band = two.band AND one.block = two.other AND one.other = two.block AND one.root <> two.root")
    once = F.expr("one.block < two.block OR one.hash < two.hash")
    more = one.join(two, meet & once & may_be_similar("one", "two", min_similarity))
    more = more.select(F.col("one.hash").alias("a"), F.col("two.hash").alias("b")).select(*smaller_first).distinct()
    return links.union(similar_pairs(saved(more, "line-pairs"), texts, min_similarity))


def dedupe_lines(
    docs: DataFrame,
    text_col: str = "text",
    min_similarity: float = 0.8,
    signature_numbers: int = 12,
    most_sent: int = 1_000_000,
    row_key: Column | None = None,
) -> DataFrame:
    """Keep one line of each group of equal or similar lines in a corpus.

    Lines whose MinHash signatures share one of ``signature_numbers`` bands are compared by the
    exact Jaccard similarity of their character shingles; links of at least ``min_similarity``
    form components, and the first line of a component, by row key and place, stays.

    Returns the input rows with a shorter text, in the same columns.  Every row
    stays, with an empty text if all its lines are elsewhere.  Null texts stay
    null, and blank lines stay where they are.  Of repeated rows the first keeps its lines.

    Tables of up to ``most_sent`` line hashes or documents with dropped lines are sent to all
    executors; beyond that, texts are shuffled to them.

    The input is read several times.  ``row_key`` must be unique for each row and the
    same at each reading, as ``file_row`` is for tables in files.  Without it, the rows
    are first saved with a number each.
    """
    row = "_row_of_line"
    if row_key is None:
        numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    else:
        numbered = docs.withColumn(row, row_key)
    cut = F.split(F.col(f"`{text_col}`"), "\n", -1)
    numbered = numbered.withColumn("_lines", cut)
    lines = numbered.select(row, F.posexplode(cut).alias("place", "line")).where(_HAS_TEXT)
    places = saved(lines.select(F.xxhash64("line").alias("hash"), row, "place"), "line-places")
    texts = numbered.select(F.explode(cut).alias("line")).where(_HAS_TEXT)
    hashed = texts.select(F.xxhash64("line").alias("hash"), "line")
    roots = connected_components(near_lines(hashed, min_similarity, signature_numbers, most_sent))
    grouped = places.join(roots, places["hash"] == roots["node"], "left").select(
        F.coalesce("root", "hash").alias("group"), F.struct(row, "place").alias("spot")
    )
    first = grouped.groupBy("group").agg(F.min("spot").alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = saved(
        grouped.join(first, "group").where("spot <> first")
        .groupBy(f"spot.{row}").agg(F.collect_list("spot.place").alias("_dropped")),
        "dropped-lines",
    )
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped"), lambda i: F.get("_lines", i)
    )
    text = F.when(F.col("_dropped").isNull(), F.col(f"`{text_col}`")).otherwise(F.array_join(kept, "\n"))
    return joined(numbered, dropped, row, "left", most_sent).withColumn(text_col, text).select(*[F.col(f"`{c}`") for c in docs.columns])
