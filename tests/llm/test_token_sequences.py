"""Token alignment and packing against the tokenizers' own results and direct versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelcheck.llm import packing, token_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

# made up for the test: odd white space, special tokens' names, characters that tokenizers change
ODD = [None, "", " ", "a", "  a", "a  b", " \n b\t c ", "<|endoftext|>x<s>", "▁x", "İΣΑΣ aΣ", "é ́x", "\x1ca b\x1fc", "\x85x\xa0y　z k", "it's 'Tis I'll  go's", "x" * 5000, "12 345,67 a1b2", "\x00 b", "a", "a"]


def texts(n: int) -> list[str | None]:
    rng = random.Random(n)
    return ODD + ["".join(rng.choices("ab Éß\n  '.,1\U0001f600́\t İΣ<|>é世", k=rng.randint(1, 60))) for _ in range(n)]


def direct_links(all_texts):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    alphabet, found, counts = token_links.byte_alphabet(), [], Counter()
    for text in all_texts:
        groups, ids = [], None
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            found.append(None)
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        before = 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(own, e_own, strict=True) if before < e <= cut] for own, e_own in zip(ids, ends, strict=True)])
            before = cut
        found.append((len(ids[0]), len(ids[1]), groups))
        counts.update({(x, y) for p, q in groups for x in p for y in q})
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for row in found:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        links = [(x, y) for p, q in row[2] for x in p for y in q]
        named = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in row[2])
        yield row[0], row[1], len(row[2]), len(links), sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links), hashlib.sha256(named.encode()).hexdigest()


@pytest.mark.parametrize("held_pairs", [1 << 20, 20, 0])
def test_links_equal_direct_ones(spark, monkeypatch, held_pairs):
    monkeypatch.setattr(token_links, "HELD_PAIRS", held_pairs)
    given = texts(400)
    docs = spark.createDataFrame([(i, t, 7, "kept") for i, t in enumerate(given)], "doc_id long, text string, n_a int, pair string").repartition(3)
    rows = token_links.link_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect()
    assert {r.doc_id: tuple(r)[2:] for r in rows} == dict(enumerate(direct_links(given)))
    assert len(rows) == len(given) and {r.pair for r in rows} == {"kept"}


def test_groups_of_tokens_that_overlap_in_a_chain():
    a, b = token_links.align(np.array([2, 4, 6, 7, 9]), np.array([1, 3, 5, 7, 8, 9]))
    assert a.tolist() == [0, 0, 0, 0, 1] and b.tolist() == [0, 0, 0, 0, 1, 1]


def test_pieces_hold_all_ids_and_fill_sequences(spark):
    given, size = texts(1500), 64
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(given)], "doc_id long, text string, length int").repartition(5)
    rows = packing.pack_documents(docs, f"{FOLDER}/word_bpe_49k.json", end_id=1, size=size).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == r.piece * size and r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(given):
        whole = [x for _, ids in sorted(pieces[i].items()) for x in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(len(ids) == size for k, ids in pieces[i].items() if k < len(pieces[i]) - 1)
    for held in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= size

    spaces: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):  # best fit decreasing, one piece after the other
        fitting = [s for s in spaces if s >= length]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append((min(fitting) if fitting else size) - length)
    assert len(sequences) == len(spaces)


def test_plan_gives_every_piece_one_place():
    rng = random.Random(1)
    for _ in range(50):
        size = rng.randint(1, 40)
        counts = {rng.randint(1, size): rng.randint(1, 90) for _ in range(6)}
        plan = packing.plan_sequences(counts, size)
        used = defaultdict(int)
        for length, n in counts.items():
            runs = sorted(r for r in plan.tolist() if r[0] == length)
            for rank in range(n):
                _, start, first, each, offset = [r for r in runs if r[1] <= rank][-1]
                place = offset + (rank - start) % each * length
                for at in range(place, place + length):
                    used[first + (rank - start) // each, at] += 1
        assert set(used.values()) == {1} and max(at for _, at in used) < size


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_links.link_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").collect() == []
    assert packing.pack_documents(docs, f"{FOLDER}/word_bpe_49k.json", end_id=1).collect() == []
