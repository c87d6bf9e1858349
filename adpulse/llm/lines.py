"""Line deduplication: a line goes if an earlier one is equal or one edit away."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from adpulse.llm.storing import stored
from adpulse.llm.workers import ready_workers
from adpulse.session import materialize

NEAR_CHARS = 15  # from this length, a line also counts as repeated if one character differs
NEAR_WORDS = 10  # from this length, if one word differs
BATCH_ROWS = 20_000
BATCH_KEYS = 200_000
STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
STEP_BACK = pow(STEP, -1, 1 << 64)
WHOLE, SHORTENED, REPLACED = 0, 1, 2
HEAD, TAIL = 1, 2  # which half of a line others share
BY_CHARS = 4  # factor of HEAD and TAIL for halves counted in characters
FILTER_BITS = 1 << 26  # 8 MB, sent to every task


def characters(words: Sequence[bytes]) -> list[bytes]:
    """The characters of a line, marked so that they do not equal words."""
    return [b"\0" + c.encode("utf-8", "surrogatepass") for c in b" ".join(words).decode("utf-8", "surrogatepass")]


def half_keys(units: Sequence[bytes], by_chars: bool = False) -> set[int]:
    """Keys of which two lines share at least one if they are one edit apart.

    The edit lies in one half of the units (words or characters) and leaves the other as it
    is.  Lengths may differ by one, so each half is also taken one unit shorter.  The lowest
    bit is set in keys of heads, the next one in those of characters.
    """
    n = len(units)
    heads = {xxhash.xxh3_64_intdigest(b" ".join(units[:k])) & ~3 | 1 for k in {n // 2, (n - 1) // 2}}
    tails = {xxhash.xxh3_64_intdigest(b" ".join(units[n - k:])) & ~3 for k in {n - n // 2, n // 2}}
    return {(k | 2 * by_chars) - (1 << 63) for k in heads | tails}


def line_halves(words: Sequence[bytes]) -> set[int]:
    """Half keys of a line in the units by which it is compared: characters below
    ``NEAR_WORDS`` words, else words.  A line one word below meets longer ones by words too."""
    keys = half_keys(words) if len(words) >= NEAR_WORDS - 1 else set()
    if len(words) < NEAR_WORDS and len(units := characters(words)) >= NEAR_CHARS:
        keys |= half_keys(units, by_chars=True)
    return keys


def deletion_keys(units: Sequence[bytes], shared: int = HEAD | TAIL, free: Sequence[bool] | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashed keys of a line's deletion neighbourhood, and the kind of each.

    One key is for the whole line.  Each variant with a unit (word or character) deleted has
    two: one it shares with the line that lacks the unit (``SHORTENED`` meets ``WHOLE``), and
    one that holds the unit's place and is shared by lines with another unit there
    (``REPLACED``).  Hashes are sums over units that lose a unit in one step, so the work
    follows the line's length.  If others only share the line's head or tail (``shared``),
    units are deleted in the other half.  Only ``free`` units are deleted.
    """
    n = len(units)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(u) for u in units), dtype=np.uint64, count=n)
    powers = np.cumprod(np.full(n, STEP, dtype=np.uint64), dtype=np.uint64)
    sums = np.cumsum(hashes * powers, dtype=np.uint64)
    total = sums[-1]
    shortened = sums - hashes * powers + (total - sums) * np.uint64(STEP_BACK)
    replaced = (shortened ^ (shortened >> np.uint64(32))) * np.uint64(STEP) + powers
    at = np.arange(0 if shared & TAIL else (n - 1) // 2, n if shared & HEAD else (n + 1) // 2)
    at = at[np.broadcast_to(free, n)[at]]
    return (np.concatenate([[total], shortened[at], replaced[at]]).view(np.int64),
            np.repeat(np.array([WHOLE, SHORTENED, REPLACED], dtype=np.int8), [1, len(at), len(at)]))


def line_variants(words: Sequence[bytes], shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Deletion keys of a line, and their kinds, in the units whose halves others share.
    Digits and other numerals stay, since another number is another statement."""
    found = []
    if shared & (HEAD | TAIL):
        found.append(deletion_keys(words, shared, len(words) >= NEAR_WORDS))
    if shared >= BY_CHARS:
        units = characters(words)
        found.append(deletion_keys(units, shared // BY_CHARS, [not u[1:].decode("utf-8", "replace").isnumeric() for u in units]))
    keys, kinds = zip(*found)
    return np.concatenate(keys), np.concatenate(kinds)


def within_one_edit(a: Sequence[str], b: Sequence[str]) -> bool:
    """Whether one unit inserted, deleted or replaced turns ``a`` into ``b``, or none."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    return longer[same + 1:] == shorter[same + (len(a) == len(b)):]


def nearly_equal(a: Sequence[bytes], b: Sequence[bytes]) -> bool:
    """Whether two lines are one edit apart: of a word if either is long enough, else of a character."""
    if max(len(a), len(b)) >= NEAR_WORDS:
        return within_one_edit(a, b)
    return within_one_edit(characters(a), characters(b))


@F.pandas_udf(BooleanType())
def _one_edit(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([nearly_equal(x.encode().split(), y.encode().split()) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    def kept(value: str, numbers: np.ndarray) -> str:
        drop = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in drop)

    return pd.Series([None if v is None else kept(v, g) for v, g in zip(text, gone)], dtype=object)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, 128-bit key and half keys of every line that has a word."""
    names = ["doc_id", "row", "line", "key", "halves"]
    for batch in batches:
        out: list[tuple] = []
        last = batch.num_rows - 1
        for i, (doc, row, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2))):
            for number, line in enumerate((text.as_py() or "").encode("utf-8", "surrogatepass").split(b"\n")):
                words = line.split()
                if words:
                    out.append((doc, row, number, xxhash.xxh3_128_digest(b" ".join(words)),
                                line_halves(words)))
            if out and (len(out) >= BATCH_ROWS or i == last):
                doc_ids, rows, numbers, keys, halves = zip(*out)
                ends = np.cumsum([0, *map(len, halves)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(halves), dtype=np.int64, count=int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(rows, pa.int64()), pa.array(numbers, pa.int32()),
                     pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=names)
                out = []


def _bit(key: np.ndarray, line: np.ndarray | None = None) -> np.ndarray:
    """The bit of a key, or of a line's place (``row`` and ``line``), in a filter."""
    mixed = key.astype(np.uint64)
    if line is not None:
        mixed ^= line.astype(np.uint64) * np.uint64(STEP)
    return (mixed * np.uint64(STEP) >> np.uint64(38)).astype(np.int64)


def _marked(chosen: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with those of the chosen keys or places set."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _bit(*(column.to_numpy() for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(at)], names=["bit"])

    parts = (chosen.mapInArrow(bits, "bit long")
             .groupBy(F.shiftright("bit", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")).collect())
    whole = bytearray(FILTER_BITS // 8)
    for part, own in parts:
        whole[4096 * part:4096 * part + 4096] = own
    return np.frombuffer(bytes(whole), dtype=np.uint8)


def _is_marked(marked: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (marked[bit >> 3] >> (bit & 7) & 1).astype(bool)


def _sharing(rows: DataFrame, key: str, spread: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
             schema: str | None = None) -> DataFrame:
    """``rows``, or what ``spread`` makes of them, without most rows whose ``key`` no other has.

    Nearly all keys occur once.  Only the keys are shuffled to count them; a bitmap of the
    repeated ones then tells which rows are worth a shuffle.  Rows that only share a bit
    with a repeated key stay in as well, so readers still count.
    """
    made = rows.mapInArrow(spread, schema) if schema else rows
    marked = _marked(made.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > 1).select(key))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spread(batches):  # in the same worker, which halves their number
            yield batch.filter(pa.array(_is_marked(marked, _bit(batch.column(key).to_numpy()))))

    return stored(rows.mapInArrow(pick, schema or rows.schema))


def _texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` lines (``row``, ``line``, ``shared``) with ``doc_id`` and their ``content``.

    Texts stay where they are read: tasks hand on the lines whose bit is set in a bitmap of
    the chosen ones, and the join drops those that only share a bit.  With very many chosen
    lines more pass the bitmap; the result is the same.
    """
    marked = _marked(chosen.select("row", "line"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").split("\n") for t in batch.column(2)]
            counts = np.array([len(t) for t in texts], dtype=np.int64)
            at = np.repeat(np.arange(len(texts)), counts)
            line = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            bit = _bit(batch.column(1).to_numpy()[at], line)
            hits = np.flatnonzero(_is_marked(marked, bit))
            content = [texts[i][j] for i, j in zip(at[hits].tolist(), line[hits].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i).take(pa.array(at[hits])) for i in range(2)],
                 pa.array(line[hits].astype(np.int32)), pa.array(content, pa.string())], names=["doc_id", "row", "line", "content"])

    picked = docs.select("doc_id", "row", "text").mapInArrow(pick, "doc_id long, row long, line int, content string")
    return (chosen.join(picked, ["row", "line"]).dropDuplicates(["row", "line"])
            .select("doc_id", "row", "line", "content", "shared"))


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, found, count = 0, [], 0
        for end, (line, shared) in enumerate(zip(batch.column(3), batch.column(4)), 1):
            found.append(line_variants(line.as_py().encode("utf-8", "surrogatepass").split(), shared.as_py()))
            count += len(found[-1][0])
            if count >= BATCH_KEYS or end == batch.num_rows:
                at = pa.array(np.repeat(np.arange(start, end), [len(k) for k, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).take(at) for i in range(3)],
                     pa.array(np.concatenate([k for k, _ in found])), pa.array(np.concatenate([k for _, k in found]))],
                    names=["doc_id", "row", "line", "variant", "kind"])
                start, found, count = end, [], 0


PLACE = ("doc_id", "row", "line")


def _near_copies(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Of the first occurrences of all lines, those one edit from an earlier one."""
    halves = _sharing(firsts.select("row", "line", F.explode("halves").alias("half")), "half")
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("half")
    side = (F.when(F.col("half").bitwiseAND(1) == 1, HEAD).otherwise(TAIL)
            * F.when(F.col("half").bitwiseAND(2) == 2, BY_CHARS).otherwise(1))
    chosen = materialize(halves.join(common, "half", "left_semi").groupBy("row", "line")
                         .agg(F.bit_or(side).alias("shared")))
    lines = materialize(_texts_of(docs, chosen))
    variants = _sharing(lines, "variant", _neighbourhoods, "doc_id long, row long, line int, variant long, kind byte")
    place = F.struct(*PLACE)
    earliest = (variants.groupBy("variant")
                .agg(F.count("*").alias("n"), F.min(F.when(F.col("kind") == WHOLE, place)).alias("whole"),
                     F.min(F.when(F.col("kind") != WHOLE, place)).alias("other"))
                .where(F.col("n") > 1))
    earlier = F.when(F.col("kind") == SHORTENED, F.col("whole")).otherwise(F.col("other"))
    pairs = (variants.join(earliest, "variant").withColumn("earlier", earlier).where(F.col("earlier") < place)
             .select("row", "line", F.col("earlier.row").alias("row_2"), F.col("earlier.line").alias("line_2")).distinct())
    left = lines.select("row", "line", "content")
    right = lines.select(F.col("row").alias("row_2"), F.col("line").alias("line_2"), F.col("content").alias("content_2"))
    return (pairs.join(left, ["row", "line"]).join(right, ["row_2", "line_2"])
            .where(_one_edit("content", "content_2")).select("row", "line").distinct())


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines``, their number.

    Of equal lines the earliest stays, in the order of ``doc_id`` and line number.  A line also
    goes if an earlier one differs by a single edit (an insertion, deletion or replacement):
    of a word if one of the two has ten words or more, else of a character that is no
    numeral, if both have 15 characters or more.  So a misspelt short line goes, and one with
    another word or number stays.  White space between words does not count; lines without
    a word always stay.

    Distinct lines that share half of their words or characters with another are found
    first, and only these spread their deletion neighbourhood: a hashed key for each variant
    with one of them deleted.  Lines that share a key are checked against the earliest
    holder of that key, so no list of pairs within a key is made however many lines
    share it.

    Null texts stay null.  Rows that repeat both ``doc_id`` and text are one document and
    keep the same lines.  Other columns are passed on unchanged, but for an earlier
    ``removed_lines``, which is replaced.
    """
    ready_workers(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    lines = stored(keyed.select("doc_id", "row", "text").mapInArrow(
        _lines, "doc_id long, row long, line int, key binary, halves array<long>"))
    firsts = stored(lines.groupBy("key").agg(F.min(F.struct(*PLACE, "halves")).alias("first"), F.count("*").alias("copies"))
                    .select("key", "first.row", "first.line", "first.halves", "copies"))
    near = materialize(_near_copies(keyed, firsts))
    marks = (firsts.where(F.col("copies") > 1).select("key", "row", "line")
             .join(near.withColumn("near", F.lit(True)), ["row", "line"], "left")
             .select("key", F.col("row").alias("first_row"), F.col("line").alias("first_line"), "near"))
    gone = (lines.select("row", "line", "key").join(marks, "key")
            .where(F.col("near").isNotNull() | (F.col("row") != F.col("first_row")) | (F.col("line") != F.col("first_line")))
            .select("row", "line").union(near)
            .groupBy("row").agg(F.collect_set("line").alias("gone")))
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.xxhash64("doc.doc_id", "doc.text") == gone["row"], "left")
    touched = F.when(F.col("gone").isNotNull(), F.col("doc.text"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        _without(touched, F.coalesce("gone", F.array().cast("array<int>"))))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_lines"],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
