"""Token alignment against a plain reading with the tokenizers' own libraries."""

import os
from collections import Counter
from hashlib import sha256

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tessera.llm import token_alignment
from tessera.llm.tokenizer_files import printable_bytes

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_TOKENIZER)]

# Made-up texts: special strings, the sentencepiece space itself, bytes without a piece, repeated rows.
TEXTS = [
    None, "", " ", "  two  spaces \n\n", "The quick brown fox", "the quick brown fox", "a <|endoftext|> b <s> </s> <0x41>",
    "holds ▁ itself", "漢字 and Ünïcode 🜚 \x01", "longer words, internationalisation! " * 700,
] + ["The quick brown fox"] * 5


def groups_of(text, first, second):
    """[(ids of the first, ids of the second)] per group; none if a tokenizer cannot spell the text."""
    if not text:
        return []
    byte, whole = printable_bytes(), (" " + text).encode()
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    spell = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, spell(i)) for i in second.encode(text)]
    if any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return []
    groups, held, sizes = [], ([], []), [0, 0]
    sides = iter(a), iter(b)
    while sizes[0] < len(whole) or sizes[1] < len(whole) or held[0]:
        behind = int(sizes[1] < sizes[0] or (sizes[0] == sizes[1] and bool(held[0]) and not held[1]))
        i, token = next(sides[behind])
        held[behind].append(i)
        sizes[behind] += len(token)
        if sizes[0] == sizes[1] and held[0] and held[1]:
            groups.append(held)
            held = ([], [])
    return groups


def test_equals_a_plain_reading(spark, monkeypatch):
    # So few pairs travel to the tasks that others get their counts from the join.
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 20)
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    groups = [groups_of(text, first, second) for text in TEXTS]
    links = [[(a[-1], b[-1]) for a, b in g] for g in groups]
    counts = Counter(pair for pairs in links for pair in pairs)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"pairs": F.lit(1), "digest": F.lit("x")})
    got = {r.doc_id: r for r in token_alignment.align_tokenizers(docs, *FILES).collect()}
    assert len(got) == len(TEXTS) and [bool(g) for g in groups].count(False) == 3
    for i, (group, pairs) in enumerate(zip(groups, links)):
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in group)
        assert tuple(got[i]) == (
            i, sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group), len(pairs),
            sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
            sha256(spelled.encode()).hexdigest() if group else "",
        )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs, *FILES).isEmpty()
