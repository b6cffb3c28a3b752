"""Token ids of a corpus in wavelet matrices: one compressed file a shard, searchable as it lies."""

from __future__ import annotations

import array
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhist.llm.bpe import WordCoder, in_byte_letters, plain_letters
from reelhist.llm.common import prepare, text_or_empty

SHARD_TOKENS = 1 << 20
_BLOCK = 512


@dataclass
class WaveletMatrix:
    """Bit-planes of a sequence, highest bit first; each plane deals zeros before ones for the next."""

    size: int
    planes: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        values = np.asarray(values, dtype=np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for level in range(bits - 1, -1, -1):
            one = (values & values.dtype.type(1 << level)) != 0
            planes.append(np.packbits(one, bitorder="little"))
            low = values[np.flatnonzero(~one)]
            zeros.append(len(low))
            values = np.concatenate([low, values[np.flatnonzero(one)]])
        return cls(len(values), planes, zeros)

    def __post_init__(self):
        self._before: dict[int, np.ndarray] = {}

    def _ones(self, plane: int, end: int) -> int:
        """Ones before ``end``: block sums, then the bits of one block."""
        if plane not in self._before:
            data = np.bitwise_count(self.planes[plane])
            sums = np.add.reduceat(data, np.arange(0, len(data), _BLOCK // 8), dtype=np.int64) if len(data) else []
            self._before[plane] = np.concatenate([[0], np.cumsum(sums)]).astype(np.int64)
        block = end // _BLOCK
        rest = np.unpackbits(self.planes[plane][block * _BLOCK // 8:end // 8 + 1], bitorder="little")
        return int(self._before[plane][block]) + int(rest[:end - block * _BLOCK].sum())

    def access(self, i: int) -> int:
        value = 0
        for p, zeros in enumerate(self.zeros):
            bit = int(self.planes[p][i // 8]) >> (i % 8) & 1
            value = value << 1 | bit
            i = zeros + self._ones(p, i) if bit else i - self._ones(p, i)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for p, zeros in enumerate(self.zeros):
            a, b = self._ones(p, start), self._ones(p, end)
            one = value >> (len(self.zeros) - 1 - p) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before ``end``."""
        start, end = self._range(value, self.size if end is None else end)
        return end - start

    def select(self, value: int, n: int) -> int:
        """Place of the ``n``-th occurrence of ``value``, from 0; -1 if there are fewer."""
        if n >= self.rank(value):
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > n else (middle, high)
        return low

    def to_array(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        bits = len(self.planes)
        values = np.zeros(self.size, dtype=np.uint16 if bits <= 16 else np.uint32)
        for p in range(bits - 1, -1, -1):
            one = np.unpackbits(self.planes[p], count=self.size, bitorder="little").view(bool)
            up = np.empty_like(values)
            up[np.flatnonzero(~one)] = values[:self.zeros[p]]
            up[np.flatnonzero(one)] = values[self.zeros[p]:] | values.dtype.type(1 << (bits - 1 - p))
            values = up
        return values


SHARD_SCHEMA = ("part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "zeros array<long>, planes array<binary>")


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending document order.

    Each file under ``path`` holds one shard: its documents' ids and lengths, and the
    wavelet matrix of its tokens.  ``part`` and ``start`` give its place: parts follow each
    other in document order, and ``start`` counts the tokens before it in its part.  A shard
    ends with the document that fills it.  Null texts hold the end id alone; null document
    ids come first; rows that repeat a document id stand next to each other.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(definition)

    def encode(batches):
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        bits = max(int(tokenizer.get_vocab_size()) - 1, end_id).bit_length()
        splitter = tokenizer.pre_tokenizer
        plain = splitter is not None and tokenizer.encode("abé", add_special_tokens=False).ids == \
            [t.id for t in tokenizer.model.tokenize(in_byte_letters("abé"))]

        def ids_of(text: str) -> bytes:
            # Plain lower-case words pass the normaliser and the splitter unchanged.
            if plain and plain_letters(text) and text == text.lower():
                return array.array("I", [t.id for t in tokenizer.model.tokenize(in_byte_letters(text))]).tobytes()
            return array.array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

        coder = WordCoder(ids_of)
        end = np.array([end_id], np.uint32).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        ids, data, held = [], [], 0

        def shard():
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(data), np.uint32), bits)
            return pd.DataFrame({"part": [part], "start": [start], "n_tokens": [matrix.size], "doc_ids": [ids],
                                 "lengths": [[len(d) // 4 for d in data]], "zeros": [matrix.zeros],
                                 "planes": [[p.tobytes() for p in matrix.planes]]})

        for pdf in batches:
            for doc_id, text in zip(pdf["doc_id"].astype("Int64"), pdf["text"]):
                ids.append(None if doc_id is pd.NA else int(doc_id))
                data.append(coder(text) + end)
                held += len(data[-1]) // 4
                if held >= shard_tokens:
                    yield shard()
                    start, ids, data, held = start + held, [], [], 0
        if ids:
            yield shard()

    (docs.select("doc_id", text_or_empty().alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(encode, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a written corpus: ``doc_id, start, n_tokens, ids_crc32``, and ``ids`` as little-endian bytes.

    ``start`` counts the ids of all documents before it.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before, bases = 0, []
    for part, n in sorted(map(tuple, shards.groupBy("part").agg(F.sum("n_tokens")).collect())):
        bases.append((part, before))
        before += n

    def decode(batches):
        for pdf in batches:
            for r in pdf.itertuples():
                planes = [np.frombuffer(p, np.uint8) for p in r.planes]
                tokens = WaveletMatrix(r.n_tokens, planes, list(r.zeros)).to_array().astype("<u4")
                ends = np.cumsum(r.lengths)
                ids = [tokens[e - n:e].tobytes() for e, n in zip(ends, r.lengths)]
                yield pd.DataFrame({"part": r.part, "doc_id": pd.array(list(r.doc_ids), dtype="Int64"),
                                    "start": r.start + ends - r.lengths, "n_tokens": r.lengths,
                                    "ids_crc32": [zlib.crc32(d) for d in ids], "ids": ids})

    rows = shards.mapInPandas(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    base = spark.createDataFrame(bases, "part int, base long")
    return rows.join(F.broadcast(base), "part").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids")
