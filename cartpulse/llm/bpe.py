"""BPE encoding and decoding of whole texts with a word-level vocabulary.

No token of such a vocabulary spans white space, nor a letter and the punctuation after it, so a text is
cut there into pieces, and every distinct piece is encoded once for many texts. Frequent pieces of the
corpus and their ids are compiled into a ``lexicon`` that every task maps into memory; a piece
that isn't there is merged from its bytes by the tokenizers library, with the same result.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from cartpulse.llm.lexicon import Lexicon, write_lexicon
from cartpulse.llm.stored import stored
from cartpulse.llm.wordhash import SPACE, chunks

VOCABULARY = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
LONGEST = 64  # bytes of a piece in the lexicon
BYTES_AT_ONCE = 1 << 22  # of texts whose pieces are encoded together
DOCUMENTS_AT_ONCE = 1000
TOGETHER = 64  # pieces merged in one call
BETWEEN = "<|startoftext|>"
LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_CAPITAL, _LETTER, _SIGN = np.zeros((3, 256), bool)
_CAPITAL[65:91] = _LETTER[65:91] = _LETTER[97:123] = True
_SIGN[list(b'!"#$%&()*+,-./:;=?@[\\]^_`{}~')] = True  # special tokens and contractions have none of these


def pieces(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut the texts that begin at ``starts`` into white space, words and the punctuation after them.

    Returns all pieces in order and each text's first one (one more entry at the end). A word's first
    capital becomes small, which the vocabulary does anyway, unless an accent may follow.
    """
    data, space = data.copy(), SPACE[data]
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without the signs × and ÷
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = (space[1:] != space[:-1]) | letter[:-1] & _SIGN[data[1:]]
    cut[starts] = True
    at = np.flatnonzero(cut)
    capital = at[:-1][_CAPITAL[data[at[:-1]]]]
    data[capital[data.take(capital + 1, mode="clip") < 0x80]] += 32
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)), np.searchsorted(at, starts)


class Encoder:
    """Encodes texts by their distinct pieces, which are looked up in the lexicon or merged."""

    def __init__(self, definition: str, lexicon: str | None = None):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.between = self.library.token_to_id(BETWEEN)
        self.ends_word = np.array([(self.library.id_to_token(i) or "").endswith("</w>") for i in range(self.library.get_vocab_size())])
        self.lexicon = Lexicon(lexicon) if lexicon else None

    def ids_of_runs(self, found: pa.Array, between: str) -> np.ndarray:
        """Ids of all pieces in order, many to a call, each followed by ``between``."""
        texts = found.to_pylist()
        runs = [between.join([*texts[i : i + TOGETHER], ""]) for i in range(0, len(texts), TOGETHER)]
        encoded = self.library.encode_batch_fast(runs, add_special_tokens=False)
        return np.concatenate([np.zeros(0, np.int32), *(np.array(x.ids, np.int32) for x in encoded)])

    def merged(self, found: pa.Array) -> pa.Array:
        """The ids that merging the bytes of each piece gives.

        A piece of letters alone ends with its only token that ends a word; others are kept apart by a special token.
        """
        letters = pc.match_substring_regex(found, LETTERS).to_numpy(zero_copy_only=False)
        special = pc.match_substring(found, BETWEEN).to_numpy(zero_copy_only=False)
        kinds = [np.flatnonzero(kind) for kind in (letters, ~letters & ~special, special)]
        words = self.ids_of_runs(found.take(kinds[0]), " ")
        others = self.ids_of_runs(found.take(kinds[1]), f" {BETWEEN} ")
        apart = others == self.between
        alone = [self.library.encode(text, add_special_tokens=False).ids for text in found.take(kinds[2]).to_pylist()]
        ends = [np.flatnonzero(self.ends_word[words]) + 1, np.flatnonzero(apart) - np.arange(len(kinds[1]))]
        lists = [pa.ListArray.from_arrays(np.append(0, end).astype(np.int32), ids) for end, ids in zip(ends, (words, others[~apart]), strict=True)]
        return pa.concat_arrays([*lists, pa.array(alone, pa.list_(pa.int32()))]).take(np.argsort(np.concatenate(kinds)))

    def ids_of(self, found: pa.Array) -> pa.Array:
        """Token ids of distinct pieces."""
        if not self.lexicon:
            return self.merged(found)
        rank = self.lexicon.ranks(found)
        known, unknown = np.flatnonzero(rank >= 0), np.flatnonzero(rank < 0)
        return pa.concat_arrays([self.lexicon.entries.take(rank[known]), self.merged(found.take(unknown))]).take(np.argsort(np.concatenate([known, unknown])))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Token ids of whole texts, as lists for up to ``DOCUMENTS_AT_ONCE`` texts at a time."""
        for _, _, data, starts in chunks(texts, BYTES_AT_ONCE):
            found, first = pieces(data, starts)
            found = found.dictionary_encode()
            ids = self.ids_of(found.dictionary)
            for i in range(0, len(starts) - 1, DOCUMENTS_AT_ONCE):
                bounds = first[i : i + DOCUMENTS_AT_ONCE + 1]
                own = ids.take(found.indices[bounds[0] : bounds[-1]])
                yield pa.ListArray.from_arrays(own.offsets.take(bounds - bounds[0]), own.values)


@lru_cache(maxsize=1)
def task_encoder(definition: str, lexicon: str | None = None) -> Encoder:
    """The encoder, which a Python worker keeps from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    return Encoder(definition, lexicon)


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")


def frequent_words(docs: DataFrame, n: int) -> list[str]:
    """The most frequent pieces of all texts but white space: up to ``n`` that occur twice or more, none without others of its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts in chunks(batch.column(0), BYTES_AT_ONCE):
                word, n = pieces(data, starts)[0].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([word, n], ["word", "n"]).filter(pc.and_(pc.invert(pc.ascii_is_space(word)), pc.less_equal(pc.binary_length(word), LONGEST)))

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    repeated = stored(counts.where("n > 1"), "word-counts")
    as_frequent = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = repeated.groupBy("n").agg(F.count("*").alias("words")).withColumn("as_frequent", as_frequent).where(F.col("as_frequent") <= n).agg(F.min("n")).first()[0]
    return [] if least is None else [r.word for r in repeated.where(F.col("n") >= least).select("word").collect()]


def compiled_lexicon(words: list[str], definition: str) -> bytes:
    """A lexicon file of ``words`` and their ids."""
    with tempfile.TemporaryDirectory() as folder:
        path = Path(folder, "lexicon")
        write_lexicon(dict(zip(words, task_encoder(definition).merged(pa.array(words, pa.string())).to_pylist(), strict=True)), path)
        return path.read_bytes()


def publish_lexicon(docs: DataFrame, definition: Broadcast[str], n: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words, hand the file to all executors and return its name there.

    A task compiles them, since the tokenizers library and the automaton would take 100 MB of the driver's memory, and more with every call.
    """
    context = docs.sparkSession.sparkContext
    name = f"lexicon-{uuid4().hex}"
    path = Path(tempfile.mkdtemp(), name)
    path.write_bytes(context.parallelize([frequent_words(docs, n)], 1).map(lambda words: compiled_lexicon(words, definition.value)).first())
    context.addFile(str(path))
    return name


def encode(docs: DataFrame, definition: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), in the vocabulary of ``definition``.

    Null and empty texts have no ids. Strings of special tokens in a text become those tokens.
    Repeated rows are encoded one by one and other columns ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    lexicon = publish_lexicon(docs, shared, lexicon_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(shared.value, SparkFiles.get(lexicon))
        for batch in batches:
            row = 0
            for ids in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ids)), ids], ["doc_id", "ids"])
                row += len(ids)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, ids array<int>")


@lru_cache(maxsize=1)
def spellings(definition: str) -> pa.Array:
    """Every token as the vocabulary spells it, by id; kept from task to task."""
    library = Tokenizer.from_str(definition)
    return pa.array([library.id_to_token(i) or "" for i in range(library.get_vocab_size())])


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``: the tokens joined by blanks, as the vocabulary spells them."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spellings(shared.value)
        for batch in batches:
            for part in (batch.slice(i, DOCUMENTS_AT_ONCE) for i in range(0, batch.num_rows, DOCUMENTS_AT_ONCE)):
                ids = part.column(1)
                words = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), spelled.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(words, " ")], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    definition = tokenizer_definition()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, definition), definition)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
