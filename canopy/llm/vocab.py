"""Vocabularies of byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

#: How byte-level vocabularies split a text into the pieces that are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between two other characters always starts a new token.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

#: White space so long that splitting by the pattern would exhaust the regular-expression engine; these are all characters of Unicode's White_Space.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def vocabulary_path(name: str) -> str:
    """A path as it is; a bare file name lies in the folder that TOKENIZER_DIR names."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache
def byte_symbols() -> str:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(vocabulary_path(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_json_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token ranks and special tokens of a ``tokenizers`` file.

    Only plain byte-level BPE whose merges come in the order of their ids is
    accepted: for those, merging by lowest id is what the file describes.
    """
    with open(vocabulary_path(path), encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec["pre_tokenizer"] or {}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    plain = (
        (spec["normalizer"], splitter.get("type"), splitter.get("add_prefix_space")) == (None, "ByteLevel", False)
        and merged == sorted(merged)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
    return {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in special}, special


def cut_safely(text: str, size: int) -> list[str]:
    """Parts of about ``size`` characters whose encodings, joined, are that of the text."""
    cuts = [0]
    while (found := SAFE_CUT.search(text, cuts[-1] + size)) is not None:
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


@lru_cache(maxsize=4)
def json_encoding(path: str, pattern: str = SPLIT_PATTERN):
    """A ``tokenizers`` byte-level file as an encoder; strings of special tokens count as those tokens."""
    import tiktoken

    ranks, special = read_json_ranks(path)
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def apart_from_long_space(text: str, special: set[str]) -> list[str]:
    """The text in parts, with long white space on its own.

    Like the split pattern, it leaves the last white space to the word behind,
    but not to a special token.
    """
    cuts = [0]
    for run in LONG_SPACE.finditer(text):
        alone = run.end() == len(text) or text.startswith(tuple(special), run.end())
        cuts += [run.start(), run.end() - (not alone)]
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)]) if a < b]


def encode_long_space(path: str, space: str) -> list[int]:
    """The tokens of white space that stands between two others."""
    return json_encoding(path, r"\s+").encode_ordinary(space)


def encode_text(path: str, text: str) -> list[int]:
    """The tokens of a whole text by a ``tokenizers`` byte-level file."""
    encoding, ids = json_encoding(path), []
    parts = apart_from_long_space(text, encoding.special_tokens_set) if len(text) >= 100_000 else [text]
    for part in parts:
        long_space = len(part) >= 99_999 and part.isspace()
        ids += encode_long_space(path, part) if long_space else encoding.encode(part, allowed_special="all")
    return ids
