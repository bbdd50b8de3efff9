from __future__ import annotations

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicksieve.llm.chat import ChatFormat
from clicksieve.llm.token_offsets import (
    ByteOffsetEncoder,
    LibraryOffsetEncoder,
    create_offset_encoder,
)
from clicksieve.llm.tokenizer_files import read_tokenizer
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_FRAGMENTS = [*" \n\n\t\xa0\u3000'sé漢👍", "[INST]", "</s>", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)
OFFSET_CLASSES = {
    "byte_bpe_50k.json": ByteOffsetEncoder,
    "word_bpe_49k.json": LibraryOffsetEncoder,
}


@pytest.fixture(scope="module", params=OFFSET_CLASSES)
def both(request):
    chat_format = ChatFormat(read_tokenizer(request.param))
    encoder = create_offset_encoder(chat_format.tokenizer_json)
    assert isinstance(encoder, OFFSET_CLASSES[request.param])
    return encoder, chat_format.tokenizer


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
@example([*EDGE_CASE_TEXTS[1:], generate_text(1, 20_000, "cc")])
def test_ids_and_offsets_match_library_tokenizer(both, texts):
    encoder, tokenizer = both
    tokens = encoder.encode(pa.array(texts, pa.string()))
    for text, (start, stop) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:stop].tolist() == expected.ids
        assert (
            list(zip(tokens.starts[start:stop], tokens.ends[start:stop]))
            == expected.offsets
        )


@pytest.mark.parametrize("option", ["add_prefix_space", "use_regex"])
def test_falls_back_to_library_encoder_for_unsupported_pre_tokenizer_options(option):
    spec = json.loads(read_tokenizer("byte_bpe_50k.json"))
    spec["pre_tokenizer"][option] ^= True
    assert isinstance(create_offset_encoder(json.dumps(spec)), LibraryOffsetEncoder)


def test_falls_back_to_library_encoder_when_special_token_does_not_round_trip():
    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    tokenizer.add_special_tokens(["[RÉPONSE]"])
    assert isinstance(create_offset_encoder(tokenizer.to_str()), LibraryOffsetEncoder)
