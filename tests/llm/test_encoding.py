"""Check that chunk-cached encoding matches the ids and spans of whole-text ``Tokenizer.encode``."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from wordloom.llm import encoding
from wordloom.llm.encoding import Encoder, resolve_tokenizer_path
from wordloom.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER

FRAGMENTS = [*" \n\t\r.,!#-'aZs7éж\xa0\x85\x1c\x01 　᠎́Σİ😀", "'ll", "<|endoftext|>"]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.text()
)


@cache
def both(definition: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(definition, with_spans=True), Tokenizer.from_str(definition)


@cache
def definition_of(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text()


def assert_matches_reference_tokenizer(definition: str, texts: list[str]) -> None:
    encoder, tokenizer = both(definition)
    ids, offsets, spans = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert len(offsets) == len(texts) + 1
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert ids[start:end].tolist() == expected.ids
        assert list(map(tuple, spans[start:end].tolist())) == expected.offsets


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_matches_reference_for_arbitrary_text(name, texts):
    assert both(definition_of(name))[0].uses_chunks
    assert_matches_reference_tokenizer(definition_of(name), texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_matches_reference_for_each_character_before_chunk_boundary(name):
    texts = [f"a{character}. {character}  b" for character in map(chr, range(0x3100))]
    assert_matches_reference_tokenizer(definition_of(name), texts)


def test_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 2000)
    for seed in range(4):
        assert_matches_reference_tokenizer(
            definition_of(BYTE_TOKENIZER), [generate_prose(seed, 900)]
        )


def test_add_prefix_space_disables_chunking():
    config = json.loads(definition_of(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not both(json.dumps(config))[0].uses_chunks
    assert_matches_reference_tokenizer(json.dumps(config), EDGE_CASE_TEXTS[1:])
