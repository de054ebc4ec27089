"""BPE encoding with the tokenizers library, which is called only for uncached pre-tokens."""

import codecs
import json
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sluice.llm.arrays import Ragged
from sluice.llm.pretokens import PreTokenizer, bytes_to_unicode, tokenizers_splitter

# Each worker's token id cache stops growing once it holds this many bytes of pre-tokens.
CACHE_BYTES = 16 << 20

# Call overhead exceeds the cost of a short word's merges, so encode this many pre-tokens per call,
# separated by a byte that never occurs in UTF-8 text or in a merge.
_ENCODE_BATCH_SIZE = 128
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class Encoder:
    """A byte-level BPE tokenizer for use in Spark tasks.

    ``shared`` holds the broadcast model. Workers retain broadcasts across tasks, so each worker's
    ``PretokenCache`` is stored there too; losing the cache only affects performance.
    """

    shared: Broadcast
    specials: dict[str, int]
    splitter: PreTokenizer

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        worker_state = self.shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = PretokenCache(
                Tokenizer.from_str(worker_state["model"]), self.specials
            )
        pretokens = self.splitter.byte_level(Ragged.of_bytes(texts), [*self.specials])
        token_ids, row_indices = worker_state["memo"].look_up(pretokens.distinct)
        return token_ids.spell(pretokens.look_up(row_indices))


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load a tokenizers JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    model_broadcast = spark.sparkContext.broadcast(
        {"model": json.dumps({"model": config["model"]})}
    )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return Encoder(model_broadcast, special_tokens, tokenizers_splitter())


class PretokenCache:
    """A cache of token ids for the first pre-tokens seen, which tend to be the most frequent."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: dict[str, int]):
        self._tokenizer = tokenizer
        token_ids = Ragged.of_lengths(
            np.array([*special_tokens.values()], np.int32), [1] * len(special_tokens)
        )
        self._known = pa.array([*special_tokens], pa.large_binary()), token_ids

    def look_up(self, pretokens: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Given distinct pre-tokens, return a token id table and each pre-token's row index."""
        cached, token_ids = self._known
        positions = pc.index_in(cached, pretokens)
        row_indices = np.full(len(pretokens), -1)
        row_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        uncached = pretokens.filter(row_indices < 0)
        row_indices[row_indices < 0] = len(cached) + np.arange(len(uncached))

        new_ids = self._ask(Ragged.of_bytes(uncached))
        offsets = np.append(
            token_ids.offsets, new_ids.offsets[1:] + len(token_ids.values)
        )
        token_ids = Ragged(np.append(token_ids.values, new_ids.values), offsets)
        if cached.nbytes < CACHE_BYTES:
            self._known = pa.concat_arrays([cached, uncached]), token_ids
        return token_ids, row_indices

    def _ask(self, pretokens: Ragged) -> Ragged:
        alphabet = "".join(bytes_to_unicode())
        delimited = np.insert(pretokens.values, pretokens.offsets[1:], _SEPARATOR)
        mapped_text = codecs.charmap_decode(delimited, "strict", alphabet)[0]
        starts = (pretokens.offsets + np.arange(len(pretokens) + 1))[
            ::_ENCODE_BATCH_SIZE
        ].tolist()
        chunks = (
            mapped_text[start:end]
            for start, end in pairwise([*starts, len(mapped_text)])
        )
        # A single-item batch skips computing token offsets and runs on the task's own thread.
        encoded = (
            self._tokenizer.encode_batch_fast([chunk])[0].ids for chunk in chunks
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_separator = token_ids == self._tokenizer.token_to_id(alphabet[_SEPARATOR])
        return Ragged.of_lengths(
            token_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    alphabet = bytes_to_unicode()
    expected_pretokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    return (
        not config["normalizer"]
        and expected_pretokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(map(model.get, model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and all(char in model["vocab"] for char in alphabet)
        and alphabet[_SEPARATOR] not in "".join(map("".join, model["merges"]))
    )
