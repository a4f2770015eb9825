"""Token ids of texts for tokenizer files of the ``tokenizers`` library.

Byte-level BPE files are run by ``tiktoken`` where both libraries give the
same ids: the vocabulary must be numbered in merge order and the text must
keep to scripts whose letters and digits both libraries know. All else goes
through ``tokenizers`` itself, at about a sixth of the speed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Byte-level splitting into words, numbers, signs and white space, without backtracking.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Outside Latin, Greek, Cyrillic, punctuation, kana, Chinese and Korean.
_OTHER_SCRIPT = re.compile("[^\x00-ɏͰ-ϿЀ-џ‐-‧‰-⁞ぁ-ゖ"
                           "ァ-ヺ一-龥가-힣]")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The file of that name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, others from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids (unsigned 32-bit), without special tokens around it."""
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        return np.array(slow.encode(text, add_special_tokens=False).ids, dtype="<u4")

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = (model.get("type") == "BPE" and not model.get("dropout") and not model.get("ignore_merges")
             and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
             and before.get("use_regex", True) and not spec.get("normalizer")
             and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")))
    vocab = {t: i for t, i in model["vocab"].items() if t not in added}
    merged = (m.split(" ") if isinstance(m, str) else m for m in model.get("merges", []))
    if not plain or any(vocab.get(a + b) != 256 + k for k, (a, b) in enumerate(merged)):
        return encode

    import tiktoken

    letters = _byte_letters()
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, special_tokens=added,
                             mergeable_ranks={bytes(letters[c] for c in t): i for t, i in vocab.items()})

    def encode_fast(text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            if _OTHER_SCRIPT.search(text):
                return encode(text)
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # over half a million white-space characters in a row exceed its stack
            return encode(text)

    return encode_fast
