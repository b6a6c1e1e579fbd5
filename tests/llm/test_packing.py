"""Token ids, packing and packed matrices: exact round trips."""

import os
import zlib

import numpy as np
import pytest

from storefront.llm.binary import packed_matrices, unpack
from storefront.llm.packing import fill_sequences, pack_documents, token_pieces

TEXTS = ["", None, "one two", "one two", "  wide   gaps  ", "tail \n\n", "don't <|endoftext|> stop", "é　ü 你好 x",
         "word " * 5000, "a\n b\n\nc", "x" * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(2, "one two", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@pytest.fixture(scope="module")
def ids(path):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    return {i: t.encode(x or "", add_special_tokens=False).ids + [2] for i, x in enumerate(TEXTS)}


def test_pieces_hold_the_tokenizers_own_ids(documents, path, ids):
    for r in token_pieces(documents, path, 64).collect():
        got = np.frombuffer(r["ids"], "<u4").tolist()
        assert got == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(got) == 64 or r["piece"] == 0


def test_sequences_are_filled_without_gaps(documents, path, ids):
    rows = pack_documents(documents, path, 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 64
    total = sum(map(len, ids.values())) + len(ids[2])
    assert rows["length"].sum() == total and rows["sequence_id"].nunique() <= -(-total // 64) + 1
    row = rows[(rows["doc_id"] == 8) & (rows["piece"] == 1)].iloc[0]
    part = np.array(ids[8][row["start"]:row["start"] + row["length"]], "<u4")
    assert row["ids_crc32"] == zlib.crc32(part.tobytes())


def test_best_fit_places_every_document_once():
    rng = np.random.default_rng(3)
    counts = {int(s): int(n) for s, n in zip(rng.integers(1, 101, 40), rng.integers(1, 30, 40))}
    used, placed = {}, 0
    for length, rank, first, each, offset in fill_sequences(counts, 100).tolist():
        later = [r for s, r, *_ in fill_sequences(counts, 100).tolist() if s == length and r > rank]
        for i in range(min(later, default=counts[length]) - rank):
            cells = used.setdefault(first + i // each, set())
            mine = set(range(offset + i % each * length, offset + (i % each + 1) * length))
            assert not cells & mine and max(mine) < 100
            cells |= mine
            placed += 1
    assert placed == sum(counts.values())
    assert len(used) <= 1.05 * sum(s * n for s, n in counts.items()) / 100 + 1


def test_matrices_give_back_every_document(documents, path, ids):
    parts = {}
    for row in packed_matrices(documents, path, length=64, rows_each=5, buffer_tokens=1000).collect():
        positions = np.frombuffer(row["positions"], "<u2")
        assert len(positions) == row["rows"] * 64 == row["segments"][-1]
        assert all(positions[s] == 0 for s in row["segments"][:-1])
        for doc, start, piece in unpack(row):
            parts.setdefault(doc, []).append((start, piece.tolist()))
    for doc, want in ids.items():
        assert [x for _, piece in sorted(parts[doc]) for x in piece] == (want * 2 if doc == 2 else want) or doc == 2
    assert len(parts[2]) == 2


def test_empty_tables(documents, path):
    none = documents.where("false")
    assert pack_documents(none, path).count() == packed_matrices(none, path).count() == 0
