"""Tokenized documents as length-delimited binary records, with an offset index beside them.

A data file is a run of records, each framed as

    length   unsigned 64-bit, little-endian: bytes of the sequence
    check    unsigned 32-bit: masked CRC-32C of the eight length bytes
    sequence the token ids, little-endian, 2 bytes each if the vocabulary allows, else 4
    check    unsigned 32-bit: masked CRC-32C of the sequence

which is the framing of TFRecord files. Records stand in ascending ``doc_id``
order, within a file and from file to file. The index is a Parquet table with
one row per document that says where its record lies, so training jobs can
read records in any shuffled order without scanning.

A task writes its file under a name of its own and the index lists it only if
the task succeeds; files of lost or repeated attempts are never read.

Rows with a null text are empty documents; repeated ids keep one record each,
in no particular order among themselves; an empty table gives an empty index.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.corpus import locate, slices
from vitrine.llm.crc32c import crc32c, masked
from vitrine.session import join_path

FRAME = 16  # bytes of a record beside its sequence
#: ASCII marks between a Latin-1 letter and white space; an apostrophe may belong to a word.
MARKS_AFTER_WORD = r"([A-Za-zªµºÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~]+)([ \n]|$)"
INDEX = "doc_id long, file string, offset long, n_bytes long, n_tokens long, before long, width int"


class WordTokenizer(dict):
    """Token ids (little-endian bytes) of words and, through ``encode``, of whole texts.

    For vocabularies in which no token spans white space: each different word of
    a batch is looked up once, and encoded if it isn't known. Marks after a word
    are words of their own. Plain letters go straight to the model, all other
    words through the whole tokenizer. Of at most ``remembered`` words the half met last is forgotten when
    there is no room for more, so common words stay. Words over 64 characters
    aren't kept.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        size = self.whole.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.data = [i.to_bytes(self.dtype.itemsize, "little") for i in range(size)]
        self.remembered = remembered
        self.spelled = self._letters()

    def _letters(self) -> dict[int, str]:
        """How the model spells each Latin-1 letter, if the tokenizer separates letters from marks."""
        split, normal = self.whole.pre_tokenizer, self.whole.normalizer
        spelled = {}
        if split and [piece for piece, _ in split.pre_tokenize_str("ab,.")] == ["ab", ",."]:
            for letter in filter(str.isalpha, map(chr, range(256))):
                pieces = split.pre_tokenize_str(normal.normalize_str(letter) if normal else letter)
                if len(pieces) == 1:
                    spelled[ord(letter)] = pieces[0][0]
        return spelled

    def __missing__(self, word: str) -> bytes:
        if self.spelled and word.isalpha() and max(word) <= "\xff":
            ids = b"".join([self.data[token.id] for token in self.model.tokenize(word.translate(self.spelled))])
        else:
            ids = b"".join([self.data[i] for i in self.whole.encode(word, add_special_tokens=False).ids])
        if len(word) <= 64:
            if len(self) >= self.remembered:
                for last in list(islice(reversed(self), self.remembered // 2)):
                    del self[last]
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as one binary value; a null text is an empty one."""
        texts = texts.fill_null("")
        # the vocabulary is lower case: words that differ only in ASCII case are one
        texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        if self.spelled:
            texts = pc.replace_substring_regex(texts, MARKS_AFTER_WORD, r"\1 \2\3")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        different = words.flatten().dictionary_encode()
        ids = pa.array([self[word] for word in different.dictionary.to_pylist()], pa.large_binary()).take(different.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(words.offsets)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), ids.buffers()[2]])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, with the words it has met so far."""
    return WordTokenizer(path)


def frame(sequences: list[bytes]) -> list[bytes]:
    """Each sequence as a record."""
    lengths = [struct.pack("<Q", len(x)) for x in sequences]
    heads, tails = masked(crc32c(lengths)).astype("<u4"), masked(crc32c(sequences)).astype("<u4")
    return [b"".join((length, head.tobytes(), x, tail.tobytes()))
            for length, head, x, tail in zip(lengths, heads, sequences, tails)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The sequences of whole records; raises if a length or checksum doesn't hold."""
    sequences = [x[12:-4] for x in records]
    if frame(sequences) != records:
        raise ValueError("a record's length or checksum doesn't match its data")
    return sequences


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``text`` of each row, append ``end_id``, write records under ``folder``; returns the index.

    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    data = join_path(folder, "records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset, before = None, 0, 0
        name = f"{uuid.uuid4().hex}.records"
        try:
            for batch in slices(batches, 4000):
                if out is None:
                    system, path = locate(data)
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}")
                tokenizer = word_tokenizer(tokenizer_file)
                end = np.array([end_id], tokenizer.dtype).tobytes()
                sequences = [ids + end for ids in tokenizer.encode(batch.column(1)).to_pylist()]
                out.write(b"".join(frame(sequences)))
                sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
                tokens = sizes // tokenizer.dtype.itemsize
                starts = offset + np.cumsum(sizes + FRAME) - sizes - FRAME
                earlier = before + np.cumsum(tokens) - tokens
                offset, before = offset + int((sizes + FRAME).sum()), before + int(tokens.sum())
                n = len(sequences)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * n), pa.array(starts), pa.array(sizes), pa.array(tokens),
                     pa.array(earlier), pa.array(np.full(n, tokenizer.dtype.itemsize, np.int32))],
                    names=["doc_id", "file", "offset", "n_bytes", "n_tokens", "before", "width"])
        finally:
            if out is not None:
                out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(join_path(folder, "index"))
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its record lies, and ``start``, the number of token ids in all documents before it."""
    index = spark.read.schema(INDEX).parquet(join_path(folder, "index"))
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("before").alias("last"),
                                      F.sum("n_tokens").alias("in_file"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "last").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("in_file").over(earlier), F.lit(0)).alias("in_earlier_files"))
    return (index.join(F.broadcast(files), "file")  # one row per file of records
            .withColumn("start", F.col("in_earlier_files") + F.col("before"))
            .drop("in_earlier_files", "before"))


def read_token_records(index: DataFrame, folder: str, read_ahead: int = 32 << 20) -> DataFrame:
    """The sequences that the rows of an index (all or some, in any order) point to, read and verified.

    Adds ``ids`` (array<int>) and ``ids_crc32``, the CRC-32 of the ids as little-endian
    unsigned 32-bit integers. Rows in file order are read in runs of up to ``read_ahead`` bytes.
    """
    data = join_path(folder, "records")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(data)
        name, source = None, None
        for batch in batches:
            files, offsets, sizes, widths = (batch.column(c).to_pylist() for c in ("file", "offset", "n_bytes", "width"))
            at = 0
            while at < len(files):
                end, size = at + 1, sizes[at] + FRAME
                while (end < len(files) and files[end] == files[at] and offsets[end] == offsets[at] + size
                       and size + sizes[end] + FRAME <= read_ahead):
                    size += sizes[end] + FRAME
                    end += 1
                if files[at] != name:
                    if source is not None:
                        source.close()
                    name, source = files[at], system.open_input_file(f"{path}/{files[at]}")
                run = source.read_at(size, offsets[at])
                cuts = [offsets[i] - offsets[at] for i in range(at, end)] + [size]
                ids = [np.frombuffer(x, f"<u{w}").astype("<u4") for x, w in
                       zip(unframe([run[a:b] for a, b in zip(cuts, cuts[1:])]), widths[at:end])]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.concatenate(ids).view(np.int32)))
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64())],
                    names=[*part.schema.names, "ids", "ids_crc32"])
                at = end
        if source is not None:
            source.close()

    fields = ", ".join(f"`{name}` {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(read, f"{fields}, ids array<int>, ids_crc32 long")
