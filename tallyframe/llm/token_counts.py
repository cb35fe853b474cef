"""Token counts of documents and their sections.

Every text is encoded once, as a whole, so its tokens are those a model would
see. The tokens' bytes, joined, are the text, so their places follow from
their lengths; they are matched with the borders of the sections, and a token
that crosses a border goes to one side by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.hashing import batches
from tallyframe.llm.tables import read_table

#: How byte-level BPE vocabularies of 50,000 tokens split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the pattern above could not search back through; it cuts them before their last character.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
RANKS_FILE = "byte_bpe_50k.tiktoken"


def line_starts(text: bytes) -> np.ndarray:
    """Where each line begins; a line ends with its line feed."""
    return np.concatenate([[0], np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1])


def attributed(lengths: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, from the tokens' byte lengths and the sections' first bytes.

    A token counts where its ``"first"``, ``"middle"`` or ``"last"`` byte lies.
    """
    ends = np.cumsum(lengths)
    at = {"first": ends - lengths, "middle": ends - (lengths + 1) // 2, "last": ends - 1}[rule]
    return np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(starts))


def vocabulary(ranks_text: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoding from a vocabulary in the tiktoken format, and the length in bytes of each token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    length[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), length


def encoded(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a text; very long runs of white space are encoded by themselves, with the same tokens."""
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


def token_counts(
    docs: DataFrame, ranks_file: str, sections: Callable[[bytes], np.ndarray] = line_starts, rule: str = "first"
) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``section_tokens``, one row per input row.

    ``ranks_file`` is a byte-level vocabulary in the tiktoken format; it is
    read here and sent to the tasks. ``sections`` returns the first byte of
    each section of a text, beginning with 0. The counts of the sections add
    up to ``n_tokens``. NULL texts count as empty: one section, no tokens.
    """
    with open(ranks_file, "rb") as file:
        ranks_text = docs.sparkSession.sparkContext.broadcast(file.read())

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, length = vocabulary(ranks_text.value)
        for record in batches(records, "text", 4 << 20):
            counts = []
            for text in record["text"].to_pylist():
                tokens = encoded(encoding, text or "")
                counts.append(attributed(length[tokens], sections((text or "").encode()), rule))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(c) for c in counts])]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [record["doc_id"], pa.array([int(c.sum()) for c in counts], pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))],
                names=["doc_id", "n_tokens", "section_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, n_tokens long, section_tokens array<long>")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of every document and of each of its lines; the vocabulary lies in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANKS_FILE))
