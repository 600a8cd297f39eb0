"""Token ids as Parquet list columns that readers can select from by column, row group and page."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words a task remembers the ids of.
REMEMBERED_WORDS = 700_000

_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"


def whole_text_encoder(path: str) -> Callable[[str], bytes]:
    """Encodes a text with the tokenizer file at ``path``; ids come as little-endian unsigned 32-bit integers."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class _Remembered(dict):
    """Calls ``make`` for a key it has not seen; starts afresh when full, which bounds its memory."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[key] = value = self.make(key)
        return value


def word_encoder(path: str) -> Callable[[str], bytes]:
    """As ``whole_text_encoder``, for tokenizers that drop white space, so that each word is encoded only once.

    Most words are Latin letters with some punctuation behind. Their letters go straight to the tokenizer's merge
    model; all other words go through the whole tokenizer. Raises ValueError if the tokenizer keeps white space
    or treats such words in another way.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer, whole = Tokenizer.from_file(path), whole_text_encoder(path)
    letters = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    table = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}
    plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
    model = tokenizer.model
    stem = _Remembered(lambda s: np.array([t.id for t in model.tokenize(s.translate(table))], "<u4").tobytes())
    tail = _Remembered(whole)

    def encode_word(word: bytes) -> bytes:
        found = plain.fullmatch(word.decode())
        if not found:
            return whole(word.decode())
        return stem[found[1].lower()] + (tail[found[2]] if found[2] else b"")

    words = _Remembered(encode_word)

    def encode(text: str) -> bytes:
        return b"".join(map(words.__getitem__, text.encode().split()))

    for probe in ("Héllo, wörld!  it's\n\tSTRAßE... (x) \"ab\"", "a b", "don't -- 12,5 <b>"):
        if encode(probe) != whole(probe):
            raise ValueError("this tokenizer does not encode a text word by word; use whole_text_encoder")
    return encode


_encoders: dict = {}


def write_token_files(docs: DataFrame, target: str, tokenizer_path: str, end_id: int,
                      encoder: Callable[[str], Callable[[str], bytes]] = word_encoder,
                      row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode every whole text, append ``end_id``, and write the documents to ``target`` in ascending doc_id order.

    The files hold doc_id, n_tokens, the list column token_ids, and the place of each document: the number of its
    file part and the ids before it there. Ids are dictionary encoded (a few bits each); the other columns, which
    rise or are small, are delta encoded. Small pages with Parquet's page index let a reader fetch the tokens of a
    few documents, or the metadata alone. A null text counts as empty, a null doc_id sorts first, and documents
    repeated under one doc_id are ordered by their text. Other columns are not written.

    ``tokenizer_path`` must be readable by every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer_path, encoder.__name__)
        if key not in _encoders:
            _encoders[key] = encoder(tokenizer_path)
        to_ids, end, start = _encoders[key], np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [to_ids(text or "") + end for text in rows.column(2).to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(sizes)
                values = np.frombuffer(b"".join(ids), "<i4")
                yield pa.record_batch([rows.column(0), rows.column(1), pa.array(start + ends - sizes), pa.array(sizes),
                                       pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(values))],
                                      names=["doc_id", "part", "part_start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.spark_partition_id().alias("part"), "text")
     .mapInArrow(encode, _SCHEMA)
     .write.option("parquet.writer.version", "v2").option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes).option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#token_ids.list.element", "true").parquet(target))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with ``start``, the number of ids of all documents before each; token_ids is read on demand."""
    files = spark.read.schema(_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size")).alias("p")
    earlier = files.sparkSession.createDataFrame(_running_starts(sizes.collect()), "part int, before long")
    return files.join(F.broadcast(earlier), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")


def _running_starts(sizes: list) -> list[tuple[int, int]]:
    # One row per file part, however many documents there are.
    starts, total = [], 0
    for part, size in sorted(sizes):
        starts.append((part, total))
        total += size
    return starts


def token_checksums(index: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, the CRC-32 of a document's ids as little-endian unsigned integers."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, edges = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.record_batch([*batch.columns[:3], pa.array(crc, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
