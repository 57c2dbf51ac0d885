"""Chat examples read back, and sampled segmentations decoded, on texts made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest

from bouncer.llm import chat_examples, sampled_pieces

# Made-up turns, with control strings and backslashes in their texts.
TURNS = [
    (1, 0, "system", "be <s> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "a\\b\n<|end|>"), (1, 3, "user", "q"),
    (1, 4, "assistant", ""), (1, 5, "user", "last\\"), (2, 0, "assistant", None), (3, 0, None, "x"), (None, None, "user", "<<SYS>> \\<s>"),
]


def test_chat_examples_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    examples = chat_examples.chat_examples(turns)
    rows = examples.select("*", chat_examples.read_turns(examples.text).alias("turns")).collect()
    for conv in (1, 2, 3, None):
        want = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        assert [tuple(t) for t in own[-1].turns] == want and own[-1].last
        assert all([tuple(t) for t in r.turns] == want[: len(r.turns)] for r in own)
        replies = [t for r, t in want if r == "assistant"]
        masked = [r.text[r.loss_start : r.loss_end] for r in own]
        assert "".join(masked).replace("\\\\", "\0").replace("\\", "").replace("\0", "\\") == "".join(replies)
    assert chat_examples.example_digests(chat_examples.chat_examples(turns.where("false"))).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_segmentations_are_lossless_and_don_t_depend_on_the_batch(model):
    texts = ["", None, " ", "a", "▁ x▁", "漢字 \U0001f600 \n\t q", "z" * 5000, "the cat " * 50, "  end  "]
    vocabulary = sampled_pieces.load_vocabulary(model)
    keys = np.arange(len(texts)).astype(np.uint64)
    together = sampled_pieces.encode_batch(vocabulary, texts, keys)
    alone = [sampled_pieces.encode_batch(vocabulary, [t], keys[i : i + 1])[0] for i, t in enumerate(texts)]
    assert all(np.array_equal(a, b) for a, b in zip(together, alone, strict=True))
    assert [sampled_pieces.decode(vocabulary, p) for p in together] == [t or "" for t in texts]


def test_words_of_earlier_batches_are_not_worked_out_again(model, monkeypatch):
    vocabulary, built = sampled_pieces.load_vocabulary(model), []

    class Counted(sampled_pieces.Lattices):
        def __init__(self, vocabulary, words):
            built.extend(words)
            super().__init__(vocabulary, words)

    batches = [["the cat sat", "漢 ▁x"], ["the dog sat"], ["a dog sat 漢"], ["the dog sat"], [""], ["z" * 100], ["z" * 100 + " sat new"]]
    keys = np.arange(2).astype(np.uint64)
    alone = [sampled_pieces.encode_batch(vocabulary, texts, keys[: len(texts)]) for texts in batches]
    monkeypatch.setattr(sampled_pieces, "Lattices", Counted)
    known = sampled_pieces.KnownWords(vocabulary)
    together = [sampled_pieces.encode_batch(vocabulary, texts, keys[: len(texts)], known) for texts in batches]
    assert all(np.array_equal(a, b) for x, y in zip(alone, together, strict=True) for a, b in zip(x, y, strict=True))
    assert built.count(" sat") == built.count(" the") == 2
    full = sampled_pieces.KnownWords(vocabulary, room=0)
    assert all(full.find([" the"])[1] == {" the": 0} for _ in range(3)) and not full.places


def test_samples_follow_the_weights_of_all_segmentations(model):
    vocabulary = sampled_pieces.load_vocabulary(model, sharpness=0.3)
    weight = {vocabulary.content[p]: np.exp(vocabulary.log_weight[n]) for n, p in enumerate(vocabulary.piece) if p >= 0}

    def ways(word):
        if not word:
            return {(): 1.0}
        return {(word[:i], *rest): weight[word[:i]] * w for i in range(1, len(word) + 1) if word[:i] in weight for rest, w in ways(word[i:]).items()}

    chances = ways(b" then")
    draws = sampled_pieces.encode_batch(vocabulary, ["then"] * 20_000, np.arange(20_000).astype(np.uint64))
    seen = {}
    for d in draws:
        key = tuple(vocabulary.content[i] for i in d)
        seen[key] = seen.get(key, 0) + 1
    total = sum(chances.values())
    assert all(abs(seen.get(k, 0) / 20_000 - w / total) < 0.02 for k, w in chances.items())


def test_sampled_pieces_of_a_table(spark, model):
    docs = spark.createDataFrame([(1, "one two", 5), (None, None, 6), (3, "", 7)], "doc_id long, text string, lossless int")
    rows = sampled_pieces.sample_pieces(docs, model).collect()
    assert len(rows) == 3 and all(r.lossless is True for r in rows)
    assert sampled_pieces.sample_pieces(docs.where("false"), model).count() == 0


def test_few_texts_are_encoded_at_a_time():
    texts = ["word " * 2000, None, "é" * 100, ""] * 200
    batch = pa.record_batch({"text": pa.array(texts)})
    parts = list(sampled_pieces._chunks(batch))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert max(sum(len(t or "") for t in part.column("text").to_pylist()) for part in parts) < 200_000
