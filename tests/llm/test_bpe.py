import os
import random

from corpus_rows import empty, frame, odd_texts, prose
from tokenizers import Tokenizer

from starload.llm import bpe
from starload.llm.bpe import decode_ids, encode_texts


def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def random_text(seed: int) -> str:
    rng = random.Random(seed)
    parts = [" ", "  ", "\n", "\n\n ", "\t", "\r\n", " ", "　", " ", "\x0b", "\x85", "'s", "'re", "'", "12", "٣", "½", "é", "é", "ß", "🙂", "中", "a", "Word", "_", "...", "(", ");", "<|endoftext|>", "<|", "x1"]
    return "".join(rng.choices(parts, k=rng.randint(1, 60)))


def unspaced_text(seed: int) -> str:
    """Long runs of characters from scripts without spaces, with a few of other kinds between them."""
    rng = random.Random(seed)
    kinds = [(0x4E00, 0x9FFF), (0x3041, 0x30FF), (0x0E01, 0x0E3A), (0xAC00, 0xD7A3), (0x1F600, 0x1F64F), (0x3001, 0x3011)]
    parts = [chr(rng.randint(*rng.choice(kinds))) for _ in range(rng.randint(60, 400))]
    for _ in range(rng.randint(0, 30)):
        parts[rng.randrange(len(parts))] = rng.choice(["\u3000", "\u3000\u3000", "\u2003", "\xa0\xa0", "\x85", "'s", "!'s", "é", "7", "٣", "a\u0301", "<|endoftext|>"])
    return "".join(parts)


def test_long_runs_are_cut_and_only_short_ones_remembered():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        cut = bpe.long_fragment_cutter(bpe.read_vocabulary(f.read())[0])
    for text in map(unspaced_text, range(50)):
        parts = cut(text)
        assert "".join(parts) == text and max(map(len, parts)) < len(text) / 2
    assert cut("abc" * 100) == ["abc" * 100]


def test_ids_and_texts_equal_those_of_the_tokenizer_library(spark):
    texts = [*odd_texts(), *map(random_text, range(2_000)), *map(unspaced_text, range(500)), prose(4, 300)]
    known = tokenizer()
    want = [e.ids for e in known.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    encoded = encode_texts(frame(spark, texts), decoded_col="decoded")
    got = {r["doc_id"]: r for r in encoded.collect()}
    assert len(got) == len(texts)
    for i, (text, ids) in enumerate(zip(texts, want, strict=True), 1):
        assert got[i]["token_ids"] == ids, repr((text or "")[:200])
        assert got[i]["decoded"] == known.decode(ids, skip_special_tokens=False) == (text or "")


def test_decoding_odd_ids(spark):
    rows = [(1, None), (2, []), (3, [50256, None, 15496, 99_999_999, -4]), (4, [47490, 15496])]
    got = {r[0]: r[2] for r in decode_ids(spark.createDataFrame(rows, "doc_id long, token_ids array<int>")).collect()}
    assert got == {1: "", 2: "", 3: "<|endoftext|>Hello", 4: tokenizer().decode([47490, 15496])}


def test_other_columns_stay(spark):
    docs = frame(spark, ["a b", None])
    encoded = encode_texts(docs, ids_col="copy")
    assert set(encoded.columns) == set(docs.columns) and dict(encoded.dtypes)["copy"] == "array<int>"
    assert sorted(r["node"] for r in encoded.collect()) == [0, 1]
    assert encode_texts(empty(spark)).collect() == []
