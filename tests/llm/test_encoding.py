import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cloakroom.llm.encoding import Encoder, vocabulary_file
from cloakroom.llm.queries import END_ID
from tests.llm.corpus import reference_token_ids

pytestmark = pytest.mark.usefixtures("vocabularies")

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u0301.,!#'<|-",
    *"aZéΣİ7中😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(encoder, texts):
    batches = encoder(pa.array([text.encode() for text in texts], pa.binary()))
    return [
        token_ids.tolist()
        for _, ids, counts in batches
        for token_ids in np.split(ids, np.cumsum(counts))[:-1]
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, vocabulary_file(name), END_ID)

    @settings(
        max_examples=1500,
        deadline=None,
        database=None,
        suppress_health_check=[HealthCheck.too_slow],
    )
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            max_size=5,
        )
    )
    @example(["a\n\n", "b"])
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_token_ids(text, name) for text in texts
        ]

    assert_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(vocabulary_file("byte_bpe_50k.json").read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    text = "one\ntwo, three."
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(spark, path, END_ID), [text]) == [[*expected, END_ID]]
