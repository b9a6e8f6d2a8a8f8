"""Reference tokenization that encodes each full text directly with the tokenizers library."""

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from formcast.llm.tokenizing import resolve_tokenizer_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_token_id: int) -> list[int]:
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
