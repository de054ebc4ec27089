"""Tests that task code can be unpickled on an executor without this library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from sluice.llm.byte_bpe import MergeReplay, Vocabulary
from sluice.llm.kneser_ney import BigramModelPair
from sluice.llm.library_encoder import Encoder
from sluice.llm.shingles import PartitionFilter
from sluice.llm.signature_tree import SignatureTree
from sluice.llm.substrings import CountMinSketch
from sluice.llm.token_counts import WordBpe
from sluice.llm.token_shards import ShardReader

STANDALONE_UNPICKLE_SCRIPT = (
    "import pickle, sys; sys.modules['sluice'] = None; pickle.load(sys.stdin.buffer)"
)


def test_executor_classes_are_pickled_by_value():
    tokenizer_classes = MergeReplay, Vocabulary, Encoder, WordBpe, ShardReader
    pickled = cloudpickle.dumps(
        [
            *tokenizer_classes,
            BigramModelPair,
            PartitionFilter,
            SignatureTree,
            CountMinSketch,
        ]
    )
    subprocess.run(
        [sys.executable, "-c", STANDALONE_UNPICKLE_SCRIPT], input=pickled, check=True
    )
