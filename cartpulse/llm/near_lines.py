"""Removal of repeated and lightly edited lines by an edit join.

Two lines are alike when few words must be inserted, deleted or replaced to turn one into the
other: at most ``edits``, or a tenth of the longer line's words if that is more. Lines are
compared when they share a key, and alike lines always do:

* Where ``edits`` is the limit, the shorter line is cut into ``edits`` + 1 segments, of which one
  stays whole inside the longer one, and not far from its place. Every line therefore indexes its
  segments under its length, and probes the word runs of its own that could be a segment of a
  line up to ``edits`` words shorter.
* Where a tenth is the limit, edits leave a run of at least seven words whole, however long the
  lines are. Of each such run, the five-word window with the smallest hash is a key in both lines,
  so the number of keys grows only with the number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartpulse.llm.linking import PACKED, components, links_in_groups, many_at_once, meeting, packed, shared_buckets
from cartpulse.llm.stored import stored
from cartpulse.llm.wordhash import Words, chunks, line_starts, mix, words_of

# Lines of one group compared in a task, and of many small groups together.
BLOCK = 4096
TOGETHER = 16384
# Allowed edits up to which pairs share a width of the edit table, and words of such pairs held at once.
BANDS = (2, 4, 8, 16, 31)
CELLS = 1 << 19
# Keys that a task packs together, and words whose keys meet in one group.
KEYS_AT_ONCE = 1 << 21
WORDS_PER_PART = 1 << 20
# Bits of a line's sketch, which tells most lines apart without their edit distance.
SKETCH = 512
# Kinds of words that are counted to tell long lines apart.
KINDS = 4096
# One word in so many may differ where that is more than the fixed number of edits.
WORDS_PER_EDIT = 10
WINDOW = 5


def segment_keys(lines: Words, edits: int, rows: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each line's own segments, and of the word runs it probes shorter lines with, for the lines ``rows``.

    Columns are segments and probes. With i segments before it and ``edits`` - i after it, a
    segment can have moved by at most i words, and what follows must make up the difference in length.
    """
    first, length = lines.first[:-1][rows], lines.counts[rows]
    pieces = edits + 1

    def key(i: int, shorter: int, shift: int) -> np.ndarray:
        target = length - shorter
        size, longer = target // pieces, target % pieces
        start = i * size + np.maximum(0, i - (pieces - longer)) + shift
        size = size + (i >= pieces - longer)
        start = first + np.clip(start, 0, np.maximum(length - size, 0))
        return mix(lines.runs.of(start, start + size) + (target * pieces + i).astype(np.uint64))

    own = [key(i, 0, 0) for i in range(pieces)]
    probes = [
        key(i, shorter, shift)
        for shorter in range(edits + 1)
        for i in range(pieces)
        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1)
        if shorter or shift
    ]
    return np.stack(own, axis=1), np.stack(probes or own, axis=1)


def window_keys(lines: Words, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys shared by lines that may differ in a tenth of their words: line and key.

    With t edits in 10 t words or more, one of the t + 1 runs between them has at least 9 t / (t + 1)
    words. A window that is smallest among the many windows of a longer run is also smallest among fewer
    around it, so lines of different lengths still choose the same one.
    """
    length = lines.counts
    allowed = np.maximum(length // WORDS_PER_EDIT, edits + 1)
    run = -(-(WORDS_PER_EDIT - 1) * allowed // (allowed + 1))
    # Windows in the runs that begin at a word; none where the line ends before.
    windows = np.where(length >= (WORDS_PER_EDIT - 1) * (edits + 1), run - WINDOW + 1, 0).astype(np.int8)
    windows = np.repeat(windows, length)
    last = np.minimum(run - 1, length)
    windows[np.repeat(lines.first[1:] - last - np.cumsum(last) + last, last) + np.arange(last.sum())] = 0
    hashes = np.full(len(lines.codes) + WORDS_PER_EDIT, np.iinfo(np.uint64).max)
    every = lines.runs.every(WINDOW)
    hashes[: len(every)] = every
    least, smallest = hashes[: len(windows)].copy(), np.arange(len(windows))
    for step in range(1, WORDS_PER_EDIT - WINDOW):
        after = hashes[step : step + len(windows)]
        better = np.flatnonzero((after < least) & (windows > step))
        least[better], smallest[better] = after[better], better + step
    chosen = np.zeros(len(windows), bool)
    chosen[smallest[windows > 0]] = True
    chosen = np.flatnonzero(chosen)
    return np.searchsorted(lines.first, chosen, "right") - 1, mix(hashes[chosen])


def line_keys(lines: Words, edits: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the lines of ``min_words`` words or more: line and key."""
    short = np.flatnonzero((lines.counts >= min_words) & (lines.counts < WORDS_PER_EDIT * (edits + 1)))
    segments = np.concatenate(segment_keys(lines, edits, short), axis=1)
    line, key = window_keys(lines, edits)
    long = lines.counts[line] >= min_words
    return np.concatenate([np.repeat(short, segments.shape[1]), line[long]]), np.concatenate([segments.ravel(), key[long]])


def within(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether two word sequences are at most ``edits`` apart.

    Goes through b and keeps the differences between neighbouring rows of the edit table's
    column as bits of two integers, ``up`` where the next row is one more and ``down`` where it is one less.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    if not len(differ):
        return True
    a, b = a[differ[0] :], b[differ[0] :]
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
    tail = differ[0] if len(differ) else n
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if max(len(a), len(b)) <= edits:
        return True
    # How often words of each kind occur: a replaced word changes two of these numbers by one, an inserted or deleted one a single number.
    one, other = (np.bincount((x % np.uint64(KINDS)).astype(np.int64), minlength=KINDS) for x in (a, b))
    if np.abs(one - other).sum() > 2 * edits - abs(len(a) - len(b)):
        return False
    a, b = a.tolist(), b.tolist()
    rows: dict[int, int] = {}
    for i, word in enumerate(a):
        rows[word] = rows.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    up, down, apart = every, 0, len(a)
    for left, word in enumerate(b, 1 - len(b)):
        same = rows.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | every & ~(level | up), up & level
        apart += (more >> last & 1) - (less >> last & 1)
        if apart + left > edits:
            return False
        more, less = more << 1 | 1, less << 1
        same |= down
        up, down = (less | ~(same | more)) & every, more & same & every
    return apart <= edits


def banded(lines: Words, a: np.ndarray, b: np.ndarray, edits: np.ndarray, band: int) -> np.ndarray:
    """Which pairs of lines a[i], b[i] are at most edits[i] apart; ``band`` is 31 or less, and no edits[i] is above it.

    Only cells of the edit table within ``band`` of the diagonal count. One column of that band, as
    differences between neighbouring rows, is the bits of two 64-bit words (Hyyrö 2003), and
    numpy moves all pairs on by a column at once. The highest bit is the row ``band`` below the
    diagonal, at distance ``low``. Distances never fall along a diagonal, so a pair leaves once the
    diagonal that ends in the table's last cell is beyond its edits.
    """
    one, top, near = np.uint64(1), np.uint64(63), np.zeros(len(a), bool)
    order = np.argsort(lines.counts[b], kind="stable")
    size = np.cumsum(lines.counts[b][order] + 2 * band)
    for pairs in np.split(order, np.flatnonzero(np.diff(size // CELLS)) + 1):
        a_length, length = lines.counts[a[pairs]], lines.counts[b[pairs]]
        columns = int(length.max(initial=0))
        place = np.arange(columns + 2 * band) - band
        rows = lines.codes.take(lines.first[a[pairs]][:, None] + place, mode="clip")
        rows[(place < 0) | (place >= a_length[:, None])] = 0
        words = lines.codes.take(lines.first[b[pairs]][:, None] + np.arange(columns), mode="clip")
        same = np.zeros((len(pairs), 64), bool)
        up = np.full(len(pairs), np.uint64(2**64 - 2 ** (63 - band)))
        down, low, most = np.zeros(len(pairs), np.uint64), np.full(len(pairs), band), edits[pairs]
        # The rows from the lowest one of the band up to that diagonal.
        below = ~np.uint64(0) << (63 - (band + length - a_length)).astype(np.uint64) & np.uint64(2**63 - 1)
        for column in range(columns + 1):
            ended = int(np.searchsorted(length, column, "right"))
            if ended or column % 4 == 0:
                going = low - np.bitwise_count(up & below).astype(np.int64) + np.bitwise_count(down & below) <= most
                near[pairs[:ended]] = going[:ended]
                going[:ended] = False
                if not going.all():
                    pairs, length, below, up, down, low, most = (x[going] for x in (pairs, length, below, up, down, low, most))
                    rows, words, same = rows[going], words[going], same[: len(pairs)]
            if not len(pairs):
                break
            np.equal(rows[:, column : column + 2 * band + 1], words[:, column : column + 1], out=same[:, 63 - 2 * band :])
            equal = np.packbits(same, axis=1, bitorder="little").view("<u8")[:, 0]
            level = (((equal & up) + up) ^ up) | equal | down
            more, less = down | ~(level | up), level & up
            low = low + (level >> top == 0)
            up, down = less | ~(level >> one | more), level >> one & more
    return near


def surely_near(lines: Words, a: np.ndarray, b: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Pairs of lines a[i], b[i] that turn into one another by replacing words and inserting or deleting one run of them, in edits[i] steps at most.

    Words are compared place by place, counted from the start up to some place and from the end after it.
    Most near pairs are found this way, without their edit table; others can be near too.
    """
    near, size = np.zeros(len(a), bool), np.minimum(lines.counts[a], lines.counts[b]) + 1
    for pairs in np.split(np.arange(len(a)), np.flatnonzero(np.diff(np.cumsum(size) // CELLS)) + 1):
        x, y, n = a[pairs], b[pairs], size[pairs]
        first = np.cumsum(n) - n
        place = np.arange(n.sum()) - np.repeat(first, n)

        def differ(x_start: np.ndarray, y_start: np.ndarray) -> np.ndarray:
            x_words, y_words = (lines.codes.take(np.repeat(start, n) + place, mode="clip") for start in (x_start, y_start))
            return (x_words != y_words) & (place < np.repeat(n - 1, n))

        from_start, from_end = differ(lines.first[x], lines.first[y]), differ(lines.first[x + 1] - n + 1, lines.first[y + 1] - n + 1)
        step = from_start.astype(np.int64) - from_end
        before = np.cumsum(step) - step
        apart = np.minimum.reduceat(before, first) - before[first] + np.add.reduceat(from_end, first, dtype=np.int64)
        near[pairs] = apart + np.abs(lines.counts[x] - lines.counts[y]) <= edits[pairs]
    return near


def sketches(lines: Words) -> np.ndarray:
    """``SKETCH`` bits of each line: whether its words with a given hash are odd in number. Rows are 64-bit parts, columns lines."""
    part, bit = (lines.codes % np.uint64(SKETCH // 64)).astype(np.uint8), np.uint64(1) << (lines.codes >> np.uint64(58))
    sketch = np.zeros((SKETCH // 64, len(lines.counts)), np.uint64)
    for i in range(len(sketch)):
        at = np.flatnonzero(part == i)
        sums = np.append(np.uint64(0), np.bitwise_xor.accumulate(bit[at]))[np.searchsorted(at, lines.first)]
        sketch[i] = sums[1:] ^ sums[:-1]
    return sketch


def verified(edits: int) -> Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Test of pairs of a block's lines by their edit distance."""

    def alike(table: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        parts = [words_of(data, starts) for _, _, data, starts in chunks(table["line"].combine_chunks())]
        length = np.concatenate([np.zeros(0, np.int64), *(part.counts for part in parts)])
        lines = Words(np.concatenate([np.zeros(0, np.uint64), *(part.codes for part in parts)]), np.append(0, np.cumsum(length)))

        sketch = sketches(lines)

        def test(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            allowed, near = np.maximum(edits, np.maximum(length[a], length[b]) // WORDS_PER_EDIT), np.zeros(len(a), bool)
            # A replaced word changes two bits of a sketch at most, an inserted or deleted one a single bit.
            longer = np.abs(length[a] - length[b])
            differ = sum(np.bitwise_count(part[a] ^ part[b]).astype(np.int64) for part in sketch)
            possible = (longer <= allowed) & (differ <= 2 * allowed - longer)
            at = np.flatnonzero(possible)
            near[at] = surely_near(lines, a[at], b[at], allowed[at])
            possible &= ~near
            least = 0
            for band in BANDS:
                at = np.flatnonzero(possible & (allowed >= least) & (allowed <= band))
                near[at] = banded(lines, a[at], b[at], allowed[at], band)
                least = band + 1
            for i in np.flatnonzero(possible & (allowed >= least)):
                x, y = (lines.codes[lines.first[row] : lines.first[row + 1]] for row in (a[i], b[i]))
                near[i] = within(x, y, int(allowed[i]))
            return near

        return test

    return alike


def scan_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, n_words) for every line that has a word; ``line`` hashes its words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, end, data, starts in chunks(batch.column(1)):
                cuts, first_line = line_starts(data, starts)
                lines = words_of(data, cuts)
                doc = np.repeat(np.arange(end - row), np.diff(first_line))
                at = np.flatnonzero(lines.counts)
                codes = lines.runs.of(lines.first[at], lines.first[at + 1])
                columns = [ids[row + doc[at]], (at - first_line[doc[at]]).astype(np.int32), codes.view(np.int64), lines.counts[at].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "line_no", "line", "n_words"])

    return docs.mapInArrow(scan, "doc_id bigint, line_no int, line bigint, n_words int")


def long_lines(texts: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """The lines of ``min_words`` words or more, each once per run of texts: bytes, line starts, words, and which lines with their hashes."""
    for _, _, data, starts in chunks(texts):
        cuts, _ = line_starts(data, starts)
        lines = words_of(data, cuts)
        at = np.flatnonzero(lines.counts >= min_words)
        codes, once = np.unique(lines.runs.of(lines.first[at], lines.first[at + 1]), return_index=True)
        yield data, cuts, lines, at[once], codes


def line_texts(docs: DataFrame, min_words: int) -> DataFrame:
    """(node, line): hash and text of lines of ``min_words`` words or more."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, cuts, _, at, codes in long_lines(batch.column(1), min_words):
                texts = [data[a:b].tobytes() for a, b in zip(cuts[at], cuts[at + 1], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())], ["node", "line"])

    return docs.mapInArrow(scan, "node bigint, line string")


def packed_line_keys(docs: DataFrame, min_words: int, edits: int, parts: int) -> DataFrame:
    """Keys of lines of ``min_words`` words or more, packed for ``meeting``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for _, _, lines, at, codes in long_lines(batch.column(1), min_words):
                node, once = np.zeros(len(lines.counts), np.uint64), np.zeros(len(lines.counts), bool)
                node[at], once[at] = codes, True
                line, key = line_keys(lines, edits, min_words)
                line, key = line[once[line]], key[once[line]]
                waiting.append((key, node[line]))
                size += len(key)
                if size >= KEYS_AT_ONCE:
                    yield packed(waiting, parts)
                    waiting, size = [], 0
        if size:
            yield packed(waiting, parts)

    return docs.mapInArrow(scan, PACKED)


def repeated_lines(docs: DataFrame, edits: int = 2, min_words: int = 10) -> DataFrame:
    """One row per document that has a doc_id and a line with words: which of its lines repeat others.

    Returns doc_id, n_lines (lines with a word), n_copied, n_edited and ``repeated`` (their line
    numbers, from 0). Lines are equal when their words are; lines of at least ``min_words``
    words are also alike when at most ``edits`` words apart, or a tenth of the longer line's words
    if that is more, and links are followed. Of each such class, the line that comes first by doc_id and line number stays: ``n_copied`` counts lines
    with the same words as that one, ``n_edited`` the others. Null and empty texts and
    documents without an id have no row. Rows repeated under one doc_id are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = stored(scan_lines(texts), "lines")
    parts = (lines.agg(F.sum("n_words")).first()[0] or 0) // WORDS_PER_PART + 1
    groups = stored(shared_buckets(stored(meeting(packed_line_keys(texts, min_words, edits, parts)), "keys")), "groups")
    alike = stored(components(links_in_groups(groups, line_texts(texts, min_words), many_at_once(verified(edits)), BLOCK, TOGETHER)), "classes")

    classed = lines.join(alike.withColumnRenamed("node", "line"), "line", "left").withColumn("class", F.coalesce("component", "line"))
    firsts = classed.groupBy("class").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line_no", "line")).alias("first")).where("n > 1")
    judged = classed.join(firsts, "class", "left").select("doc_id", "line_no", F.expr("first IS NOT NULL AND (doc_id, line_no) != (first.doc_id, first.line_no)").alias("repeats"), F.expr("line != first.line").alias("edited"))
    return judged.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.expr("repeats AND NOT edited")).alias("n_copied"),
        F.count_if(F.expr("repeats AND edited")).alias("n_edited"),
        F.array_sort(F.collect_set(F.when(F.col("repeats"), F.col("line_no")))).alias("repeated"),
    )


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_words: int = 10) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; a document with nothing left goes.

    Documents that had no words, or have no doc_id, are returned as they are, and so are all other columns.
    """
    found = repeated_lines(docs, edits, min_words).where("n_copied + n_edited > 0").select(F.col("doc_id").alias("_id"), F.col("repeated").alias("_repeated"), F.expr("n_lines > n_copied + n_edited").alias("_left"))
    joined = docs.join(found, docs["doc_id"] == found["_id"], "left").where("_left IS NOT FALSE").select(*(docs[c] for c in docs.columns), "_repeated")
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, repeated in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if repeated:
                    gone = set(repeated)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)
            columns = [pa.array(texts, batch.column(at).type) if i == at else batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, docs.schema)


def repeated_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document repeat another line of the corpus, up to two words or a tenth of them changed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id").join(repeated_lines(docs), "doc_id", "left").fillna(0, ["n_lines", "n_copied", "n_edited"])
