"""The public word tokenizer used for training files, applied to whole texts in Spark tasks."""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

from chargeline.llm.pieces import PieceEncoder

WORD_TOKENIZER = "word_bpe_49k.json"

# Letters that never join with a neighbour when text is normalised, and marks that often follow a word.
LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº")
MARKS = ".,;:!?"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{MARKS}]?)")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``).

    The driver reads it and tasks get the text, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    """What the tokenizer's model gets for ``text``: normalised, cut and with bytes written as characters."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> PieceEncoder:
    """Encoder for a tokenizer that drops white space and never joins text across it.

    One per worker process; without special tokens added, padding or truncation.  If the tokenizer
    keeps runs of letters whole, plain words go straight to its model, which is faster.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    model, letters = tokenizer.model, {ord(c): "".join(pre_tokens(tokenizer, c)) for c in LETTERS}
    marks = {m: tokenizer.encode(m, add_special_tokens=False).ids for m in ["", *MARKS]}
    whole = all(pre_tokens(tokenizer, LETTERS + m) == [LETTERS.translate(letters), *pre_tokens(tokenizer, m)] for m in marks)

    def encode(pieces: list[str]):
        for i in range(0, len(pieces), 20_000):
            part = pieces[i : i + 20_000]
            words = [whole and PLAIN_WORD.fullmatch(p) for p in part]
            others = iter(tokenizer.encode_batch_fast([p for p, word in zip(part, words, strict=True) if not word], add_special_tokens=False))
            for word in words:
                yield [t.id for t in model.tokenize(word[1].translate(letters))] + marks[word[2]] if word else next(others).ids

    return PieceEncoder(lambda text: text.replace("\n", " ").split(" "), encode, lambda text, at: text.find(" ", at))
