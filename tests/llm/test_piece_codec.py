import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fieldhouse.llm.piece_codec import MODEL_FILE, PieceCodec, encode_texts
from tests.llm.texts import ODD_TEXTS, documents, random_texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def test_ids_and_text_equal_the_library(spark, library):
    texts = ODD_TEXTS + random_texts(200, 1)
    got = {r["doc_id"]: r for r in encode_texts(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids, repr(text)[:80]
        assert got[i]["decoded"] == library.decode(ids), repr(text)[:80]


def test_broken_bytes_decode_as_in_the_library(library):
    codec = PieceCodec(FILE)
    for some in ([0xE4, 0xBD], [0xFF, 0xC3], [0xF0, 0x9F, 0x99, 0x41], [0xC3, 0xA9]):
        ids = [1, *(codec.byte_ids[b] for b in some), 2]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)
