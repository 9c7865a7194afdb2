"""Tokenizer files as Spark jobs use them: read once by the driver, sent to every task."""

import functools
import hashlib
import json
import os
import re
from dataclasses import dataclass

import numpy as np

#: Splits text as byte-level BPE vocabularies of this kind do; the possessive quantifiers only save time.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: From about a million blanks on, the pattern needs more stack than its engine has.
LONG_RUN = 100_000
BLANKS = re.compile(r"\s++")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition by content, so that executors need no copy of the file."""

    kind: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

        Without a path, ``byte_bpe_50k.json`` of the folder named by ``TOKENIZER_DIR`` is read.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, "rb") as file:
            return cls("sentencepiece" if path.endswith(".model") else "tokenizers", file.read())

    @property
    def version(self) -> str:
        """Digest of the definition: results of another version must not be mixed with these."""
        return hashlib.sha256(self.content).hexdigest()

    def encoder(self):
        """A function from text to its token ids (uint32), without begin, end or added tokens."""
        return _encoder(self)


@functools.lru_cache(maxsize=4)
def _encoder(file: TokenizerFile):
    if file.kind == "sentencepiece":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda text: np.array(model.encode(text), dtype="<u4")
    fast = _ranked_encoder(json.loads(file.content))
    if fast is None:
        return _library_encoder(file)

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_RUN and any(m.end() - m.start() >= LONG_RUN for m in BLANKS.finditer(text)):
            return _library_encoder(file)(text)
        return fast.encode_to_numpy(text, allowed_special="all")

    return encode


@functools.lru_cache(maxsize=4)
def _library_encoder(file: TokenizerFile):
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(file.content.decode())
    model.no_truncation()
    model.no_padding()
    return lambda text: np.array(model.encode(text, add_special_tokens=False).ids, dtype="<u4")


def _ranked_encoder(definition: dict):
    """The same vocabulary in tiktoken, which is several times faster, or None if it would differ.

    That holds for plain byte-level BPE whose ids rise in the order of the merges.
    """
    model, split, added = definition["model"], definition.get("pre_tokenizer") or {}, definition.get("added_tokens", [])
    plain = (
        model.get("type") == "BPE"
        and definition.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in pairs]
    special = {t["content"]: t["id"] for t in added}
    if merged != sorted(set(merged)) or len(merged) + 256 != len(model["vocab"].keys() - special.keys()):
        return None
    import tiktoken

    # Byte-level vocabularies write a byte as the character of that code where it is printable,
    # and as the next character from 256 on where it isn't.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
