import hashlib
import os
from array import array

import pytest
import tiktoken

from creatorlake.llm import byte_bpe

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_long_and_short_pieces_merge_as_in_the_library(ranks, library):
    texts = ["abab" * 3_000, "é" * 999, "aaaaaaa", "<|endoftext|>", " \n\n x", "", "onwhithertherin ofrblendish"]
    assert [list(array("I", ids)) for ids in byte_bpe.Encoder(ranks).encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_digests(odd_docs, no_docs, ranks, library):
    got = {r["doc_id"]: tuple(r)[1:] for r in byte_bpe.token_digests(odd_docs, ranks).collect()}
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = array("I", library.encode_ordinary(text or ""))
        sha = lambda raw: hashlib.sha256(raw).hexdigest()
        assert got[doc_id] == (len(ids), sha(ids.tobytes()), sha((text or "").encode()))
    assert byte_bpe.token_digests(no_docs, ranks).count() == 0
    assert {r["exact"] for r in byte_bpe.encoded_documents(odd_docs, ranks).collect()} == {True}


@pytest.mark.parametrize("job", [byte_bpe.encoded_documents, byte_bpe.token_digests], ids=lambda job: job.__name__)
def test_each_text_is_encoded_once(odd_docs, ranks, job):
    plan = job(odd_docs, ranks)._jdf.queryExecution().executedPlan().toString()
    (step,) = (line for line in plan.splitlines() if "ArrowEvalPython" in line)
    assert step.count("coalesce(text") == 1


def test_encoder_and_decoder_alone(odd_docs, ranks):
    encode, decode = byte_bpe.encoder(odd_docs.sparkSession, ranks), byte_bpe.decoder(odd_docs.sparkSession, ranks)
    rows = odd_docs.select("text", encode(odd_docs["text"]).alias("tokens")).select("text", decode("tokens").alias("decoded")).collect()
    assert rows and all(r["decoded"] == (r["text"] or "").encode() for r in rows)


def test_tokenizer_folder_is_a_parameter():
    assert byte_bpe.rank_file("/x") == os.path.join("/x", byte_bpe.RANK_FILE)
