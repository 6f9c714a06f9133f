"""Encoders for the tokenizer files of three public libraries.

``.json`` files belong to tokenizers, ``.model`` files to sentencepiece and
``.tiktoken`` files to tiktoken. Byte-level BPE is the same algorithm in
tokenizers and tiktoken; the latter is several times faster, so a ``.json`` file
that holds plain byte-level BPE is encoded by it.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import numpy as np

Encode = Callable[[str], np.ndarray]

# Byte-level BPE never puts white space and what stands before it in one token.
CUT = re.compile(r"(?<=\S)(?=\s)")
LONG_TEXT = 1 << 20

# Split pattern of byte-level BPE.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_byte_bpe(spec: dict) -> bool:
    """Whether a .json tokenizer is byte-level BPE without steps of its own."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    steps = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    return (
        model["type"] == "BPE"
        and not any(model.get(k) for k in steps)
        and spec.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
        and all(model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m)) == 256 + i
                for i, m in enumerate(model["merges"]))
    )


def pieces(text: str, longest: int = LONG_TEXT) -> Iterator[str]:
    """The text in parts of at least ``longest`` characters, cut where a token ends anyway."""
    start = 0
    while len(text) - start > longest and (cut := CUT.search(text, start + longest)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def load_encoder(path: str, plain: bool = False) -> Encode:
    """A function from a text to its token ids, as the file's library gives them.

    No begin or end tokens are added. Special strings inside a text are handled
    as each library does by default: tokenizers gives them their own id. If ``plain``,
    they are ordinary text.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(model.encode(text, num_threads=1), dtype=np.uint32)
    import tiktoken

    if path.endswith(".tiktoken"):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        special = {}
    else:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if not plain_byte_bpe(spec):
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            model.encode_special_tokens = plain
            return lambda text: np.asarray(model.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = printable_bytes()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    special_strings = {"disallowed_special": ()} if plain else {"allowed_special": "all"}

    def encode(text: str) -> np.ndarray:
        ids = [encoding.encode_to_numpy(part, **special_strings) for part in pieces(text)]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)

    return encode


def load_token_bytes(path: str) -> list[bytes]:
    """The bytes that each token id of a file stands for."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = model.id_to_piece(list(range(len(model))))
        return [
            bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("\u2581", " ").encode()
            for i, name in enumerate(names)
        ]
    if path.endswith(".tiktoken"):
        with open(path, "rb") as f:
            found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    else:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if not plain_byte_bpe(spec):
            raise ValueError(f"{path} does not hold byte-level tokens")
        byte = printable_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        found = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in special}
        found |= {i: token.encode() for token, i in special.items()}
    return [found.get(i, b"") for i in range(max(found) + 1)]
