"""Token ids as flat binary files that training jobs can memory-map.

A folder holds one pair of files per written partition and a small ``manifest.json``:

- ``<part>.ids``: the token ids of the part's documents in a row, as unsigned 16-bit or 32-bit
  little-endian integers, without any header;
- ``<part>.docs``: 64-bit little-endian integers, first the documents' ids and then their offsets
  in the ``.ids`` file, counted in tokens, with the end of the last one added.

The manifest lists the parts in order with their documents, tokens and ``base``, the tokens before
the part. Bases are prefix sums over the parts' sizes, which only the manifest needs, so parts are
written independently. Files of failed or repeated tasks are never listed there.

    spark.dataSource.register(TokenFiles)
    tokens.write.format("token_files").mode("append").save(folder)
    spark.read.format("token_files").load(folder)
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from quarry.llm.common import read, slices
from quarry.llm.tokens import SLICE_BYTES, token_ids, tokenizer_path
from quarry.session import job_folder

END_ID = 0
# Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min
# Tokens that a reader hands to Spark at once.
READ_TOKENS = 1 << 20


@dataclass
class Part(WriterCommitMessage):
    """What a task tells about the pair of files it wrote."""

    number: int
    name: str
    documents: int
    tokens: int


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder given as a path or URI (local or mounted, HDFS, S3 and others)."""
    return fs.FileSystem.from_uri(folder.rstrip("/"))


def load(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The integers of a flat file: memory-mapped where the store is mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if store.get_file_info(path).size else np.zeros(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def manifest(folder: str) -> dict:
    store, path = open_folder(folder)
    with store.open_input_file(f"{path}/manifest.json") as file:
        return json.loads(file.read())


class TokenWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, dtype: str, tokenizer: str | None, end_id: int | None):
        self.folder, self.dtype, self.tokenizer, self.end_id = folder, dtype, tokenizer, end_id

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        store, path = open_folder(self.folder)
        number = TaskContext.get().partitionId()
        name = f"part-{number:06d}-{uuid.uuid4().hex}"
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}.ids") as file:
            for batch in slices(iterator, "text" if self.tokenizer else "ids", SLICE_BYTES):
                found = token_ids(batch["text"], self.tokenizer, self.end_id) if self.tokenizer else batch["ids"].fill_null(b"")
                tokens = np.frombuffer(b"".join(found.to_pylist()), "<u4")
                if tokens.size and tokens.max() > np.iinfo(self.dtype).max:
                    raise ValueError(f"token id {tokens.max()} does not fit {self.dtype}")
                file.write(tokens.astype(self.dtype).tobytes())
                ids.append(batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
                sizes.append(pc.binary_length(found).to_numpy(zero_copy_only=False).astype(np.int64) // 4)
        ids, offsets = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
        with store.open_output_stream(f"{path}/{name}.docs") as file:
            file.write(np.concatenate([ids, offsets]).astype("<i8").tobytes())
        return Part(number, name, len(ids), int(offsets[-1]))

    def commit(self, messages: list[Part]) -> None:
        parts, base = [], 0
        for part in sorted((m for m in messages if m.documents), key=lambda m: m.number):
            parts.append(asdict(part) | {"base": base})
            base += part.tokens
        store, path = open_folder(self.folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/manifest.json") as file:
            file.write(json.dumps({"dtype": self.dtype, "tokens": base, "parts": parts}).encode())


@dataclass
class PartToRead(InputPartition):
    name: str
    documents: int
    base: int


class TokenReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder, self.manifest = folder, manifest(folder)

    def partitions(self) -> list[PartToRead]:
        return [PartToRead(p["name"], p["documents"], p["base"]) for p in self.manifest["parts"]] or [PartToRead("", 0, 0)]

    def read(self, partition: PartToRead) -> Iterator[pa.RecordBatch]:
        if not partition.documents:
            return
        store, path = open_folder(self.folder)
        tokens = load(store, f"{path}/{partition.name}.ids", self.manifest["dtype"])
        docs = load(store, f"{path}/{partition.name}.docs", "<i8")
        ids, offsets = docs[: partition.documents], docs[partition.documents :]
        at = 0
        while at < len(ids):
            # As many documents as hold READ_TOKENS, one at least.
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_TOKENS, "right")) - 1)
            own, cuts = tokens[offsets[at] : offsets[end]].astype("<u4"), (offsets[at : end + 1] - offsets[at]) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), end - at, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(own.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at:end], mask=ids[at:end] == NO_ID), pa.array(partition.base + offsets[at:end]),
                 pa.array(np.diff(offsets[at : end + 1])), packed.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
            at = end


class TokenFiles(DataSource):
    """Spark's way to the files: rows have ``doc_id``, ``start`` (tokens before the document), ``n_tokens`` and ``ids``.

    Writing keeps the rows' order and needs ``doc_id`` (long) and ``ids`` (packed as unsigned 32-bit
    integers). With the option ``tokenizer``, a tokenizer file, it takes ``text`` instead and the
    writing tasks tokenize it, adding the option ``end_id`` to each. The option ``dtype`` is ``<u2``
    for vocabularies up to 65,536 ids, else ``<u4``.
    """

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, n_tokens long, ids binary"

    def reader(self, schema: StructType) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> TokenWriter:
        end_id = self.options.get("end_id")
        return TokenWriter(self.options["path"], self.options.get("dtype", "<u4"), self.options.get("tokenizer"), int(end_id) if end_id else None)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = END_ID, dtype: str = "<u2") -> DataFrame:
    """Tokenize the whole ``text`` of every document into token files under the new ``folder``; return them read back.

    Documents are written in ascending order of ``doc_id``, nulls first; documents that share an id
    follow each other in no fixed order. A null text counts as empty and still has its ``end_id``.
    The texts are dealt to the tasks by ranges of ids before they are tokenized, so no list of
    tokens is ever shuffled. An empty table gives files without documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    spark.dataSource.register(TokenFiles)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    options = {"dtype": dtype, "tokenizer": tokenizer} | ({} if end_id is None else {"end_id": end_id})
    ordered.write.format("token_files").options(**options).mode("append").save(folder)
    return spark.read.format("token_files").load(folder)


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens start in the corpus's token files, how many there are, and their checksum."""
    out = job_folder(spark, "llm", f"token-files-{uuid.uuid4().hex}")
    written = write_token_files(read(spark, folder), tokenizer_path("byte_bpe_50k.json"), out)
    return written.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
