"""Chunked encoding equals the tokenizer on the whole text."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import encoding
from starmart.llm.encoding import encode_texts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_texts():
    """Texts made up for the test: odd white space, marks, special strings, shared passages."""
    rng = random.Random(2)
    out = [
        None, "", " ", "\n\n", "A", "a  b\t\tc ", "It's we'll THEY'D 'S", "x<|endoftext|>y <|startoftext|>", "é ́a",
        "ΑΣ ΣΑΣ. Σ", "no break space\u0085end \x1cunit\x1f sep", "İstanbul ǅ ß", "日本語 текст 👩‍👩‍👧 12345", "q" * 5000,
        "é" * 3000, "\x00nul", "!!!???...---" * 50,
    ]
    passage = " ".join(rng.choice(["The", "quick", "brown!", "fox,", "déjà", "vu"]) for _ in range(900))
    for _ in range(10):
        out.append(" ".join(str(rng.random()) for _ in range(rng.randint(0, 40))) + passage + rng.choice(["", " ", "x"]))
    return out


@pytest.mark.parametrize("cut_bits", [2, 10])
def test_equal_to_whole_texts(spark, tokenizer_file, cut_bits):
    whole = Tokenizer.from_file(tokenizer_file)
    encoder = encoding.ChunkEncoder(whole.to_str())
    for text in made_texts():
        raw = (text or "").encode()
        rng = random.Random(len(raw))
        cuts = sorted({0, len(raw), *(rng.randrange(len(raw) + 1) for _ in range(len(raw) >> cut_bits))})
        ids, decoded = encoder.run([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])])
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert decoded == whole.decode(want, skip_special_tokens=False)


def test_table(spark, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    made = made_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(made)] * 2, "doc_id long, text string, ids int")
    rows = encode_texts(docs, tokenizer_file).collect()
    assert len(rows) == 2 * len(made)
    for r in rows:
        want = whole.encode(made[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == whole.decode(want, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), tokenizer_file).collect() == []


def test_other_tokenizers_are_refused(tokenizer_file):
    other = os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_50k.json")
    with open(other, encoding="utf-8") as file, pytest.raises(ValueError):
        encoding.ChunkEncoder(file.read())


def test_little_is_kept_for_each_word(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = encoding.ChunkEncoder(file.read())
    rng = random.Random(4)
    # Words made up for the test.
    words = [b"%08x" % rng.getrandbits(32) for _ in range(40_000)]
    tracemalloc.start()
    for word in words:
        encoder.run([b" " + word + b" "])
        encoder.chunks.clear()
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept / len(words) < 200
