"""Token counts of documents, without their token ids.

The tokenizer sees each distinct pre-token once; see ``word_sums`` for how its
number of pieces reaches the documents.  Pre-tokens are runs of anything but
white space, which suits tokenizers that cut texts at white space and drop it.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.batches import documents
from fleetlens.llm.word_sums import document_sums, word_places

#: Tokens that fit into the context of a model.
TOKEN_LIMIT = 2048


@lru_cache(1)
def _tokenizer(spec: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    return [len(x.ids) for x in tokenizer.encode_batch(words, add_special_tokens=False)]


def _utf8_bytes(texts: list[str]) -> np.ndarray:
    return np.array([len(t.encode()) for t in texts], np.int64)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose tokenizer drops white
    space.  Special tokens are not added; their strings in a text count as the
    library takes them.  Returns one row per input row: doc_id, n_bytes (UTF-8),
    n_tokens and over_limit (more than ``limit`` tokens).  A null or empty text
    has no tokens; a null doc_id stays null; repeated rows are counted each; an
    empty table gives no rows.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    tokenizer = _tokenizer(text)
    if _pieces(tokenizer, [" \n", "a b", "a", "b"])[:2] != [0, sum(_pieces(tokenizer, ["a", "b"]))]:
        raise ValueError("the tokenizer doesn't drop white space")
    spec = docs.sparkSession.sparkContext.broadcast(text)  # one tokenizer, a few MB

    def values(bucket: int, words: list[bytes], counts: dict[bytes, int]) -> np.ndarray:
        new = [w for w in words if w not in counts]
        counts.update(zip(new, _pieces(_tokenizer(spec.value), [w.decode() for w in new])))
        return np.array([[counts[w]] for w in words], np.float64)

    places = word_places(docs, False, _utf8_bytes)
    return document_sums(places, ["n_tokens"], ["n_bytes"], values).select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Count the tokens of ``documents`` with the word tokenizer of ``$TOKENIZER_DIR``."""
    return count_tokens(documents(spark, root),
                        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
