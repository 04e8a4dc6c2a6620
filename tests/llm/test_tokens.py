import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratinglab.llm import tokens
from ratinglab.llm.byte_bpe import decode, encode
from ratinglab.llm.jobs import BYTE_LEVEL_RANKS, FOLDING_TOKENIZER
from ratinglab.llm import packing
from ratinglab.llm.packing import best_fit, evolve, fitness, longest_first, pack_documents
from ratinglab.llm.token_shards import ShardLayout, permuted, read_shards, resume, write_shards
from ratinglab.llm.tokens import byte_level_encoder, read_file, tokenizer_file

#: Invented texts with white space, marks and letters of every kind.
TEXTS = [None, "", " ", "a  b", "  lead", "trail  ", "x\n y\t z", "IT'S <|endoftext|> Ünï çá  x", "e\u0301 a \u0301",
         "ΣΑΣ ΟΔΟΣ", ".. , ' s 's it's. a.'s b.” x.\u0301", "日本 語 🎉🎉", "a\x1cb \x85 c", "a\x01b\x02 c", "a   b", "a \xa0 b",
         "été. naïve, ßtraße a÷b", "the same words", "the same words", "long words " * 9000, "nospace" * 9000]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int").repartition(3).checkpoint()


def test_slices_of_texts_are_encoded_like_the_texts(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 20_000)
    texts = [f"{t or ''} É Word{i}, word." for i, t in enumerate(TEXTS * 20)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    definition, ranks = read_file(tokenizer_file(FOLDING_TOKENIZER)), read_file(tokenizer_file(BYTE_LEVEL_RANKS))
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    whole = {"folded": [tokenizer.encode(t, add_special_tokens=False).ids for t in texts],
             "bytes": [tokens.byte_level_encoder(ranks).encode_ordinary(t) for t in texts]}
    made = {"folded": [], "bytes": []}
    for part in tokens.slices([batch]):
        given = tokens.texts_of(part.column(0))
        for name, memory, words in (("folded", tokens.folding_memory(definition), tokens.folded_words(given)),
                                    ("bytes", tokens.byte_level_memory(ranks, "<u2"), tokens.spaced_words(given))):
            flat, at = memory.ids(words)
            made[name] += [flat[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
    assert made == whole


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    ranks = read_file(tokenizer_file(BYTE_LEVEL_RANKS))
    encoder = byte_level_encoder(ranks)
    rows = decode(encode(docs, ranks), ranks).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert all(bytes(r.decoded) == (TEXTS[r.doc_id] or "").encode() for r in rows)
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000, 4097])
def test_slots_are_a_permutation(count):
    slots = permuted(np.arange(count), count, key=9)
    assert sorted(slots.tolist()) == list(range(count))
    assert count < 64 or (slots != permuted(np.arange(count), count, key=10)).any()


def test_shards_hold_all_sequences_in_slot_order(spark, docs, scratch):
    ranks = read_file(tokenizer_file(BYTE_LEVEL_RANKS))
    encoder, layout = byte_level_encoder(ranks), ShardLayout(sequence_tokens=64, shard_sequences=100)
    total = write_shards(docs, f"{scratch}/shards", ranks, 7, layout)
    rows = read_shards(spark, f"{scratch}/shards", layout).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] += np.frombuffer(bytes(r.ids), layout.tokens).tolist()
    assert texts == {i: encoder.encode_ordinary(t or "") + [layout.closing_id] for i, t in enumerate(TEXTS)}
    second = next(Path(f"{scratch}/shards").glob("part-00001*"))
    with second.open("rb") as shard:
        read = np.concatenate(list(resume(shard, 137, layout)))
    assert read["slot"].tolist() == list(range(137, min(200, total)))
    assert write_shards(docs.limit(0), f"{scratch}/none", ranks, 7, layout) == 0


def test_packed_pieces_are_the_documents_without_gaps(docs):
    definition = read_file(tokenizer_file(FOLDING_TOKENIZER))
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs, definition, capacity=4096).collect()
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected |= {(i, n, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                     for n, at in enumerate(range(0, len(ids), 4096))}
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(placed))])
        assert [offset for offset, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(r.length for r in rows) // 4096) + 1
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_evolution_improves_on_best_fit():
    lengths = np.random.default_rng(3).integers(20, 100, 120)
    assert len(set(best_fit(lengths, longest_first(lengths, np.arange(120)), {}, 150).values())) == 49
    best = evolve(lengths, [], 150, seed=1, generations=200)[0]
    assert np.bincount(best, lengths).max() <= 150
    assert -fitness(lengths, best, 150)[0] == 48 == -(-lengths.sum() // 150)


def test_packings_of_documents_evolve_to_the_fewest_sequences(spark, sf_dir, monkeypatch):
    pieces = packing.token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_file(tokenizer_file(FOLDING_TOKENIZER)))
    lengths = np.array([r["length"] for r in pieces.select("length").collect()])
    crossed = []
    crossover = packing.crossover
    monkeypatch.setattr(packing, "crossover", lambda *given: crossed.append(1) or crossover(*given))
    islands = [evolve(lengths, [], 4096, seed, generations=1) for seed in (1, 2)]
    assert len(crossed) == 4
    # the best of one island moves to the other and takes part there
    moved = evolve(lengths, islands[0] + islands[1][:1], 4096, seed=3, generations=30)
    assert fitness(lengths, moved[0], 4096) >= max(fitness(lengths, i[0], 4096) for i in islands)
    assert -fitness(lengths, moved[0], 4096)[0] == -(-lengths.sum() // 4096)
