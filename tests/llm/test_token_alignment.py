"""Aligned tokens against a walk over the bytes of each whole text."""

import json
import os
import tracemalloc
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from wordbond.llm import token_alignment as T

TEXTS = [
    None, "", " ", "a", "Hello world, it's 1,234 tests.", "a  b   c ", "\n\n x\t y\r\n", "naïve café 日本語 x 𓀀𓀁 ﬁ ½ é", "▁", "a ▁b c",
    "<s> </s><unk><|endoftext|> <0x41>", "x\x00y z  w　 q", "can't won't  'll ' s", "tail \n", "🙂🙂 ok 🙂", "Well, well. Été, fin. x², b.. c., d.\nE, ª. 1, A.", "a▁b. c,", "שלום עולם", "x " * 500, "abc" * 400,
]


def naive(text, a, b, alphabet):
    """Groups of ids by the bytes that each token of the whole text decodes to."""
    if not text:
        return []
    one = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    other = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    whole = (" " + text).encode()
    if b"".join(t for _, t in one) != whole or b"".join(t for _, t in other) != whole:
        return []
    groups, x, y, at, to = [([], [])], 0, 0, 0, 0
    while x < len(one) or y < len(other):
        if at <= to and x < len(one):
            groups[-1][0].append(one[x][0])
            at, x = at + len(one[x][1]), x + 1
        else:
            groups[-1][1].append(other[y][0])
            to, y = to + len(other[y][1]), y + 1
        if at == to:
            groups.append(([], []))
    return groups[:-1]


def test_aligned_tokens(spark, monkeypatch):
    monkeypatch.setattr(T, "DOCUMENTS_AT_ONCE", 4)
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, T.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, T.PIECE_TOKENIZER))
    expected = {i: naive(t, a, b, T._byte_alphabet()) for i, t in enumerate(TEXTS)}
    counts = Counter((one[-1], other[-1]) for groups in expected.values() for one, other in groups)
    highest = defaultdict(int)
    for (_, piece), n in counts.items():
        highest[piece] = max(highest[piece], n)

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, alignment string")
    aligned = T.aligned_tokens(docs.repartition(3))
    rows = aligned.select("*", T.link_strength(T.link_counts(aligned), T.piece_count()).alias("s")).select("*", "s.*").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        groups = expected[r["doc_id"]]
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, other))}" for one, other in groups)
        assert r["alignment"] == text, TEXTS[r["doc_id"]]
        assert (r["n_a"], r["n_b"]) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        linked = [(one[-1], other[-1]) for one, other in groups]
        assert r["count_sum"] == sum(counts[x] for x in linked)
        assert r["n_best"] == sum(counts[x] == highest[x[1]] for x in linked)
    assert T.aligned_tokens(docs.limit(0)).count() == 0
    assert T.link_counts(T.aligned_tokens(docs.where("text = ''"))).count() == 0


@pytest.mark.parametrize("ids_in_order", [True, False])
def test_texts_cut_into_short_parts(tmp_path, monkeypatch, ids_in_order):
    monkeypatch.setattr(T, "PART_LENGTH", 3)
    monkeypatch.setattr(T, "PARTS_AT_ONCE", 2)
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (T.BYTE_TOKENIZER, T.PIECE_TOKENIZER))
    if not ids_in_order:
        with open(byte_file, encoding="utf-8") as lines:
            rules = json.load(lines)
        vocabulary = rules["model"]["vocab"]
        rules["model"]["vocab"] = {entry: len(vocabulary) - 1 - i for entry, i in vocabulary.items()}
        byte_file = str(tmp_path / "renumbered.json")
        with open(byte_file, "w", encoding="utf-8") as out:
            json.dump(rules, out)
    a, b = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    for text, (alignment, n_a, n_b, links) in zip(TEXTS, T.Aligner(byte_file, piece_file).align(TEXTS), strict=True):
        groups = naive(text, a, b, T._byte_alphabet())
        assert alignment == ";".join(f"{','.join(map(str, one))}|{','.join(map(str, other))}" for one, other in groups), text
        assert (n_a, n_b) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        assert links.tolist() == [one[-1] * b.get_piece_size() + other[-1] for one, other in groups]


def test_memory_does_not_grow_with_the_words_seen():
    aligner = T.Aligner(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (T.BYTE_TOKENIZER, T.PIECE_TOKENIZER)))
    aligner.align(["warm up"])
    tracemalloc.start()
    try:
        for i in range(0, 20_000, 1000):
            aligner.align([" ".join(f"word{n}" for n in range(i, i + 1000))])
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()


def test_a_million_blanks_in_a_row():
    byte_file, piece_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (T.BYTE_TOKENIZER, T.PIECE_TOKENIZER))
    text = "x" + " " * 1_200_000 + "y"
    ((_, n_a, n_b, _),) = T.Aligner(byte_file, piece_file).align([text])
    assert n_a == len(Tokenizer.from_file(byte_file).encode(" " + text, add_special_tokens=False).ids)
    assert n_b == len(sentencepiece.SentencePieceProcessor(model_file=piece_file).encode(text))
