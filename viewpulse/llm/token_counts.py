"""Token counts of documents under a unigram vocabulary.

A pre-token is a word with the mark of a word's start before it. Its tokens are the
pieces of its likeliest segmentation. The distinct pre-tokens of a batch form a trie:
sorted, each shares its beginning with the one before, whose best scores up to there
are kept. So the forward scores of a shared beginning are computed once, and a word's
count is read where it ends.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

START = "▁"  # stands before every word
UNKNOWN_PENALTY = 10.0  # below the rarest piece, for each character outside the vocabulary
REMEMBERED = 1_000_000  # words whose count a task keeps


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with their log probabilities.

    The file orders its pieces by frequency but holds no probabilities, so they
    follow Zipf's law: the r-th piece has a probability in proportion to 1 / (r + 2).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    # single characters stand at the end of the file, whatever their frequency
    total = math.log(sum(1 / (r + 2) for r in range(len(pieces))))
    return {piece: -math.log(r + 2) - total for r, piece in enumerate(pieces)}


def count_tokens(words: list[str], pieces: dict[str, float]) -> dict[str, int]:
    """Number of tokens of each of the distinct ``words``.

    A character outside the vocabulary gives one token for each of its UTF-8 bytes.
    """
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
    counts, previous = {}, ""
    best, tokens = [0.0], [0]  # by length of the beginning
    for word in sorted(words):
        text = START + word
        shared = len(os.path.commonprefix([text, previous]))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            top, number = best[end - 1] + unknown, tokens[end - 1] + len(text[end - 1].encode())
            for begin in range(max(0, end - longest), end):
                score = pieces.get(text[begin:end])
                if score is not None and (score := score + best[begin]) > top:
                    top, number = score, tokens[begin] + 1
            best.append(top)
            tokens.append(number)
        counts[word], previous = tokens[-1], text
    return counts


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    ``vocabulary`` is the path of a sentencepiece file, readable by the driver only.
    Words are what Unicode white space separates. A null or empty text has no tokens.
    Rows are counted one by one, so repeated ones stay; other columns are ignored.
    """
    pieces = load_pieces(vocabulary)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            texts = [Counter((text or "").split()) for text in batch.pop("text")]
            new = set().union(*texts) - known.keys()
            if len(known) > REMEMBERED:
                known, new = {}, set().union(*texts)
            known.update(count_tokens(list(new), pieces))
            batch["n_words"] = [text.total() for text in texts]
            batch["n_tokens"] = [sum(known[word] * n for word, n in text.items()) for text in texts]
            yield batch

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(counts, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """``token_counts`` of the whole documents table."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
