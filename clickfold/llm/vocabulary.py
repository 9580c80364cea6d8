"""A common interface over public tokenizer file formats."""

import base64
import hashlib
import os
from abc import ABC, abstractmethod
from functools import cached_property
from importlib.metadata import version
from pathlib import PurePosixPath

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from clickfold.sources.files import Files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Vocabularies are broadcast to every executor. The largest public ones are tens of megabytes.
MAX_FILE_BYTES = 64 << 20
# The published pre-tokenization regex, applied before the BPE merges of a byte-level rank file.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Tokens that hold only part of a character decode to this.
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


class Vocabulary(ABC):
    """The contents of a tokenizer file, serialized as raw bytes and parsed lazily in each process."""

    library: str

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple[type, tuple[bytes]]:
        return type(self), (self.content,)

    @property
    def digest(self) -> str:
        """Hash of everything that affects token counts: the file contents and the tokenizer library version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without truncation, padding or special tokens such as BOS and EOS."""

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word, encoded with a leading space."""
        return self.encode([f" {word}" for word in words])

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Boolean mask over token ids, marking the fallback tokens used for out-of-vocabulary characters."""


class SentencePieceVocabulary(Vocabulary):
    """Vocabulary backed by a SentencePiece ``.model`` file."""

    library = "sentencepiece"

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        # SentencePiece already prepends a space to every input.
        return self.encode(words)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                self._model.is_byte(i) or self._model.is_unknown(i)
                for i in range(len(self._model))
            ]
        )


class JsonVocabulary(Vocabulary):
    """Vocabulary backed by a Hugging Face tokenizer ``.json`` file."""

    library = "tokenizers"

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self._model.encode(text, add_special_tokens=False).ids for text in texts
        ]

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                REPLACEMENT_CHARACTER in self._model.decode([i])
                for i in range(self._model.get_vocab_size())
            ]
        )


class TiktokenVocabulary(Vocabulary):
    """Vocabulary backed by a ``.tiktoken`` rank file."""

    library = "tiktoken"

    @cached_property
    def _model(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return list(map(self._model.encode_ordinary, texts))

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                REPLACEMENT_CHARACTER in self._model.decode([i])
                for i in range(self._model.n_vocab)
            ]
        )


VOCABULARY_CLASSES = {
    ".model": SentencePieceVocabulary,
    ".json": JsonVocabulary,
    ".tiktoken": TiktokenVocabulary,
}


def load_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Vocabulary:
    """Load the tokenizer file ``filename`` from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file is read on the driver, so executors do not need access to it.
    """
    vocabulary_cls = VOCABULARY_CLASSES.get(PurePosixPath(filename).suffix)
    if vocabulary_cls is None:
        raise ValueError(
            f"{filename} is not a tokenizer file: expected one of {', '.join(VOCABULARY_CLASSES)}"
        )
    fs = Files(spark)
    path = f"{directory or 'file:' + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{filename}"
    if fs.size(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return vocabulary_cls(fs.read_bytes(path))
