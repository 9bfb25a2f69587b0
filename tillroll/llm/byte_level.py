"""Token ids of byte-level tokenizer files, read by the faster of two libraries.

tiktoken and tokenizers cut and merge byte-level vocabularies in the same way, if ids follow the order of merges.
For such a file this module hands texts to tiktoken, which takes a fifth of the time; tests compare both.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from tillroll.llm.encoding import byte_characters

#: How byte-level tokenizers cut texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Ids by the bytes that tokens of a byte-level vocabulary stand for."""
    of = {c: b for b, c in byte_characters().items()}
    return {bytes(of[c] for c in name): k for name, k in vocabulary.items()}


def _in_order(parts: dict) -> bool:
    """Whether a tokenizer file cuts texts as PATTERN does and numbers tokens in the order of their merges."""
    cut, model = parts["pre_tokenizer"] or {}, parts["model"]
    plain = parts["normalizer"] is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
    plain = plain and model["type"] == "BPE" and not model.get("ignore_merges") and not any(x.get(k) for x in parts["added_tokens"] for k in ("lstrip", "rstrip", "single_word"))
    if not plain:
        return False
    made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    return made == sorted(made)


def byte_level_encoder(path: str, special: bool) -> Callable[[str], Sequence[int]]:
    """A function that gives a text's token ids; with `special`, special strings in a text are tokens of their own."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    if _in_order(parts):
        from tiktoken import Encoding

        own = {x["content"]: x["id"] for x in parts["added_tokens"]}
        ranks = token_bytes({name: k for name, k in parts["model"]["vocab"].items() if name not in own})
        encoding = Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=own)
        return (lambda text: encoding.encode(text, allowed_special="all")) if special else encoding.encode_ordinary

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
