"""Token ids of words against whole texts, and token files as an exact round trip. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.token_files import manifest, open_folder, load, write_token_files
from quarry.llm.tokens import WordIds, tokenizer_path

SIGNS = [" ", " ", "\n", "\t", "a", "Be", "é", "'s", "1", ".", "\x1c", " ", "中", "🙂", "<|endoftext|>", "_", "word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_word_equal_ids_of_the_whole_text(name):
    rng = random.Random(5)
    texts = ["", " ", "  ", "a  ", " \n b", "one two\n\nthree   four "]
    texts += ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 30))) for _ in range(2000)]
    words, whole = WordIds(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for _ in range(2):
        found = words.encode(pa.array(texts, pa.string())).to_pylist()
        assert found == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(words.encode(pa.array([], pa.string()))) == 0


def test_files_hold_every_document_in_order(spark, tmp_path):
    rng = random.Random(7)
    texts = {i: " ".join(rng.choice(["tea", "Milk,", "über", "x\ny", ""]) for _ in range(rng.randint(0, 40))) for i in range(-3, 60)}
    texts |= {90: None, 91: "", 92: "long " * 300_000}
    rows = [(i, t, "clash") for i, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, (None, "no id", "clash")], "doc_id long, text string, ids string").repartition(5)
    out, path = str(tmp_path / "tokens"), tokenizer_path("byte_bpe_50k.json")
    found = write_token_files(docs, path, out).orderBy(F.asc_nulls_first("doc_id")).collect()

    whole, start = Tokenizer.from_file(path), 0
    for row, (i, text) in zip(found, [(None, "no id"), *sorted(texts.items())], strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert row.ids == np.array(ids, "<u4").tobytes()
        start += len(ids)

    # Rows that hold ids already are written as they are.
    spark.createDataFrame(found).coalesce(1).orderBy("start").select("doc_id", "ids").write.format("token_files").mode("append").save(f"{out}-again")
    again = spark.read.format("token_files").load(f"{out}-again").orderBy("start").collect()
    assert again == found

    # The files as a training job sees them: one flat run of integers per part.
    about, (store, folder) = manifest(out), open_folder(out)
    parts = [load(store, f"{folder}/{p['name']}.ids", about["dtype"]) for p in about["parts"]]
    assert all(isinstance(p, np.memmap) and p.dtype == np.uint16 for p in parts)
    assert about["tokens"] == start and np.array_equal(np.concatenate(parts), np.concatenate([np.frombuffer(r.ids, "<u4") for r in found]))


def test_empty_table_and_too_small_integers(spark, tmp_path):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    assert write_token_files(nothing, path, str(tmp_path / "none")).count() == 0
    one = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    with pytest.raises(Exception, match="does not fit"):
        write_token_files(one, path, str(tmp_path / "small"), dtype="<u1")
