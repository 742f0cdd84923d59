"""Token alignment against both tokenizers over whole texts."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keyfold.llm import pretokens, token_alignment
from tests.llm.rows import SCHEMA, crowded, documents, odd_documents
from tests.llm.test_tokens import TRICKY

MIXED = ["a▁b", "▁", "ﬁ ① \U0001f468‍\U0001f469 naïve", "x\u0000y", " ", "  two", "<s> </s> <0x41> <|endoftext|>", "ภาษา ال"]


def letters_of_bytes() -> dict[str, int]:
    found, extra = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            found[chr(b)] = b
        else:
            found[chr(extra)], extra = b, extra + 1
    return found


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    ours = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    ours.encode_special_tokens = True
    theirs = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    letters, found, counts = letters_of_bytes(), [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in ours.id_to_token(i))) for i in (ours.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = []
        for i in theirs.encode(text) if text else []:
            piece = theirs.id_to_piece(i)
            b.append((i, bytes([int(piece[3:-1], 16)]) if theirs.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            found.append(([], [], "", []))
            continue
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, raw in tokens:
                own.append((i, at, at + len(raw)))
                at += len(raw)
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= cut) for own in spans))
            start = cut
        found.append((a, b, ";".join(groups), links))
        counts.update(set(links))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [
        (len(a), len(b), groups.count("|"), len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for a, b, groups, links in found
    ]


@pytest.mark.parametrize("limit", [200, 4 << 20])
def test_tokens_line_up_as_in_whole_texts(spark, limit):
    docs = odd_documents(spark).unionByName(documents(spark, list(enumerate(TRICKY + MIXED, 100))))
    docs = docs.filter("text IS NULL OR length(text) < 5000")
    rows = docs.collect()
    expected = sorted((str(r.doc_id), *x) for r, x in zip(rows, plain_alignment([r.text for r in rows])))
    found = token_alignment.align_tokens(
        crowded(docs), pretokens.vocabulary(token_alignment.BYTE_VOCABULARY), token_alignment.piece_model(), limit
    )
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(docs, pretokens.vocabulary(token_alignment.BYTE_VOCABULARY), token_alignment.piece_model()).count() == 0


def test_punctuation_before_line_breaks_and_symbols(spark):
    texts = ["First line.\nSecond line!\n\nThird", "so;。 and:é", "what?\x00", "a,\t b...\n"]
    docs = documents(spark, list(enumerate(texts)))
    found = token_alignment.align_tokens(docs, pretokens.vocabulary(token_alignment.BYTE_VOCABULARY), token_alignment.piece_model())
    assert [tuple(r[1:]) for r in found.orderBy("doc_id").collect()] == plain_alignment(texts)
