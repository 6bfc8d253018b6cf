"""Mixing, token files and preference examples: targets, exact round trips and spans (all texts are made up)."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from orderlake.llm.preference_chat import preference_examples
from orderlake.llm.source_mixing import apportion, capped_targets, mix_sources, mixed_documents
from orderlake.llm.token_files import (PieceEncoder, decode, decode_all, encode, encode_all, read_token_files,
                                       write_token_files)
from orderlake.sources.storage import new_warehouse
from tests.llm.corpus import frame, odd_texts, prose


def test_apportionment_follows_highest_quotients():
    votes, caps = np.array([53, 24, 23, 0]), np.array([3, 99, 99, 5])
    given = np.zeros(4, int)
    for _ in range(10):  # one seat at a time
        quotient = np.where(given < caps, votes / (2 * given + 1), -1)
        given[quotient.argmax()] += 1
    assert apportion(votes, 10, caps).tolist() == given.tolist()
    assert apportion(votes, 10_000, caps).sum() == caps.sum()


def test_capped_targets_share_out_the_excess():
    assert capped_targets([10, 90, 0], [5, 2, 1], 3).tolist() == [30, 70, 0]


def test_mix_takes_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), ["a", "b", None][min(i % 7, 2)]) for i in range(300)]
    rows += [(i, t, "c") for i, t in odd_texts()]
    docs = frame(spark, rows)
    taken, target = defaultdict(int), {}
    for r in mix_sources(docs, shard_words=2000).collect():
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 16 for s in target)
    mixed = mixed_documents(docs, shard_words=2000)
    assert mixed.columns == docs.columns
    assert abs(sum(len((r.text or "").split()) for r in mixed.collect()) - sum(taken.values())) <= 16
    assert mix_sources(frame(spark, [])).count() == 0


def test_variable_length_code_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 8], "<u4")
    for n in range(len(numbers) + 1):
        control, data = encode(numbers[:n])
        assert len(control) == -(-n // 4)
        assert decode(control, data, n).tolist() == numbers[:n].tolist()


def test_documents_are_coded_together_as_they_are_alone():
    draw = np.random.default_rng(1)
    docs = [draw.integers(0, 1 << draw.integers(1, 33), n).astype("<u4") for n in (5, 0, 1, 4, 9, 300, 0)]
    n = np.array([len(d) for d in docs])
    control, data = encode_all(np.concatenate(docs), n)
    assert list(zip(control, data)) == [encode(d) for d in docs]
    assert decode_all(control, data, n).tolist() == np.concatenate(docs).tolist()
    assert len(decode_all([], [], n[:0])) == 0 and encode_all(docs[1], n[:0]) == ([], [])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_tokenizer_gets_few_texts_at_once():
    import pyarrow as pa

    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer, self.most = tokenizer, 0

        def encode_batch_fast(self, texts, **kind):
            self.most = max(self.most, len(texts))
            return self.tokenizer.encode_batch_fast(texts, **kind)

    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.tokenizer = recorder = Recorder(encoder.tokenizer)
    texts = [f"first{i} x{i}" for i in range(500)]
    assert [i.tolist() for i in encoder(pa.array(texts))] == [recorder.tokenizer.encode(t).ids for t in texts]
    assert recorder.most <= 50


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    # White space in every position that could join or split pieces.
    texts = ["a  b", " a", "a ", "\n  b", "a \n b", "a\n b  ", "  x", "it's 'quoted' <|endoftext|> x", "a\t b \t", "é   z", "  "]
    rows = odd_texts() + [(100 + i, t) for i, t in enumerate(texts)]
    import pyarrow as pa
    for ids, (_, text) in zip(PieceEncoder(file)(pa.array([t for _, t in rows], pa.string())), rows):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
    path = new_warehouse(spark, "test-token-files")
    write_token_files(frame(spark, rows), path, file)
    got = sorted(read_token_files(spark, path, "ids", "array<long>", np.ndarray.tolist).collect(), key=lambda r: r.start)
    expected = sorted((i if i is not None else -1, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.ids) for r in got) == expected
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)


def test_preference_examples_share_the_prompt(spark):
    kind = "pair_id long, turn long, role string, text string, prompt string"
    shared = [(1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Hello", "x"), (1, 2, "user", "Why?", "x")]
    chosen = spark.createDataFrame([*shared, shared[0], (1, 3, "assistant", "Because.", "x"), (2, 0, "user", None, "x"),
                                    (3, 0, "user", "only here", "x"), (None, 0, "user", "no pair", "x")], kind)
    rejected = spark.createDataFrame([*shared, (1, 3, "assistant", "No.", "x"), (1, 4, "user", "Oh", "x"),
                                      (2, 0, "user", None, "x")], kind)
    got = {r.pair_id: r for r in preference_examples(chosen, rejected).collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert one.prompt_turns == 3 and one.prompt.endswith("Why?\n<|end|>\n") and "Because" not in one.prompt
    assert [one.chosen[s.start:s.end] for s in one.chosen_spans] == ["Because.\n<|end|>\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_spans] == ["No.\n<|end|>\n"]
    assert (two.prompt_turns, two.chosen, two.rejected, two.chosen_spans) == (1, "", "", [])
