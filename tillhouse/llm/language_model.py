"""Score documents by their marginal probability under a unigram subword model.

A document is a sequence of lowercase words, each prefixed with a space, followed by an end token. Its probability is
the sum over all segmentations into pieces of an existing vocabulary. No piece spans two words, so the sum factors into
one small lattice per word, and the forward algorithm runs once per distinct word in the corpus. The vocabulary is
fixed; its scores are the initial weights, which can be re-estimated on training documents.

Scores for the most frequent words are broadcast, up to a fixed limit. The remaining words are looked up with a join,
which avoids skew because the frequent keys are excluded.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_bytes
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.llm.scratch import ScratchDirectory, persist_to_scratch
from tillhouse.llm.tasks import Rows, chunk_by_bytes, map_rows
from tillhouse.llm.tokens import read_tokenizer_file
from tillhouse.operators.skew import lookup_join

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Words never contain a newline, so it is safe to use as the end-of-document token.
END_TOKEN = b"\n"

_PRIOR_PIECES = 10_000
_LATTICE_CHUNK_BYTES = 512 << 10
_WORD_COUNT_BATCH_SIZE = 500_000
_MAX_BROADCAST_WORD_LENGTH = 64
_SUM_COLUMNS = ["n_known", "base_score", "score"]


@dataclass(frozen=True)
class SubwordModel:
    """A vocabulary of distinct ``pieces``, including every single byte, and their ``log_probabilities`` (base e)."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> SubwordModel:
        """Build a model by normalising log ``scores``. Missing single bytes default to the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        values = np.array(list(scores.values()))
        return cls(tuple(scores), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> SubwordModel:
        """Load the pieces of a SentencePiece model that can occur within a word, weighted by their scores.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(path, DEFAULT_VOCABULARY)
        )
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        )
        scores = {
            model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i)
            for i in regular_ids
        }
        scores = {
            piece: score
            for piece, score in scores.items()
            if b" " not in piece[1:] and END_TOKEN not in piece
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked, start=1)
            }
        return cls.from_scores(scores)


def score_documents(
    documents: DataFrame,
    model: SubwordModel,
    held_out: Column | None = None,
    em_steps: int = 2,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Adapt ``model`` to the rows that aren't ``held_out`` for ``em_steps`` EM iterations, then score every row.

    Returns ``doc_id``, ``held_out``, ``score`` (the log10 probability of the text), and baseline statistics over
    tokens (words plus the end token): ``n_tokens`` in the row, ``n_known`` of those seen in training, the total
    ``train_tokens``, and ``base_score``, the row's log10 probability under add-one smoothed token counts.

    Null or blank text is scored as just the end token; long texts and words are not truncated. Duplicate rows and
    rows with null ids are each counted and returned. A null ``held_out`` is treated as false. With no training rows,
    the model is unchanged. Empty input returns no rows; other columns are ignored.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        is_held_out.alias("held_out"),
        text_bytes().alias("text"),
    )

    with ScratchDirectory(documents.sparkSession, "likelihood") as scratch:
        token_counts = scratch.step(_count_tokens(texts))
        train_counts = token_counts.filter(F.col("in_training") > 0).select(
            "token", "in_training"
        )
        n_tokens, n_distinct = train_counts.agg(
            F.coalesce(F.sum("in_training"), F.lit(0)), F.count("*")
        ).first()
        lexicon = _score_tokens(
            token_counts, adapt_model(model, train_counts, em_steps)
        ).withColumns(
            {
                "n_known": (F.col("in_training") > 0).cast("double"),
                "base_score": F.log10(
                    (F.col("in_training") + 1) / F.lit(n_tokens + n_distinct + 1)
                ),
            }
        )
        totals = _sum_by_document(
            texts, scratch.step(lexicon), broadcast_words, scratch
        )
        n_known = F.col("n_known").cast("long")
        train_tokens = F.lit(n_tokens).cast("long").alias("train_tokens")
        return persist_to_scratch(
            totals.select(
                "doc_id",
                "held_out",
                "n_tokens",
                n_known,
                train_tokens,
                "base_score",
                "score",
            ),
            "scores",
        )


def adapt_model(
    model: SubwordModel, token_counts: DataFrame, steps: int
) -> SubwordModel:
    """Re-estimate the weights by expectation-maximisation over token counts, using ``model`` as the prior."""
    trie = PieceTrie(model.pieces)
    prior_counts = _PRIOR_PIECES * np.exp(model.log_probabilities)
    for _ in range(steps):
        piece_counts = prior_counts + _compute_expected_counts(
            token_counts, trie, model.log_probabilities
        )
        model = SubwordModel(model.pieces, np.log(piece_counts / piece_counts.sum()))
    return model


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_TOKEN]


def _build_lattice(trie: PieceTrie, rows: list[tuple]) -> Lattice:
    return Lattice(
        trie, [row[0] if row[0] == END_TOKEN else b" " + row[0] for row in rows]
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``token`` in the training rows (``in_training``) and in all rows (``in_all``)."""

    def count_partition(rows: Rows) -> Rows:
        counters = {False: Counter(), True: Counter()}
        for held_out, text in rows:
            counters[held_out].update(_tokenize(text))
            if len(counters[held_out]) > _WORD_COUNT_BATCH_SIZE:
                yield from ((held_out, *entry) for entry in counters[held_out].items())
                counters[held_out].clear()
        yield from (
            (held_out, *entry)
            for held_out, counter in counters.items()
            for entry in counter.items()
        )

    partial_counts = map_rows(
        texts.select("held_out", "text"),
        count_partition,
        "held_out boolean, token binary, count long",
    )
    train_count = F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("count")))
    return partial_counts.groupBy("token").agg(
        train_count.alias("in_training"), F.sum("count").alias("in_all")
    )


def _compute_expected_counts(
    token_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(rows: Rows) -> Rows:
        piece_counts = np.zeros(len(log_probabilities))
        for chunk in chunk_by_bytes(rows, _LATTICE_CHUNK_BYTES):
            piece_counts += _build_lattice(trie, chunk).expected_counts(
                log_probabilities, np.array([row[1] for row in chunk])
            )
        yield np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]

    partial_counts = map_rows(
        token_counts, run_e_step, "piece array<long>, uses array<double>"
    )
    totals = (
        partial_counts.select(F.inline(F.arrays_zip("piece", "uses")))
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns),
        minlength=len(log_probabilities),
    )


def _score_tokens(token_counts: DataFrame, model: SubwordModel) -> DataFrame:
    trie = PieceTrie(model.pieces)
    log_probabilities = model.log_probabilities

    def score_partition(rows: Rows) -> Rows:
        for chunk in chunk_by_bytes(rows, _LATTICE_CHUNK_BYTES):
            scores = _build_lattice(trie, chunk).log_marginals(
                log_probabilities
            ) / math.log(10)
            yield from ((*row, score) for row, score in zip(chunk, scores.tolist()))

    return map_rows(
        token_counts,
        score_partition,
        "token binary, in_training long, in_all long, score double",
    )


def _sum_by_document(
    texts: DataFrame,
    lexicon: DataFrame,
    broadcast_words: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    short_tokens = lexicon.filter(F.octet_length("token") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_tokens = (
        short_tokens.filter(
            F.col("in_all") > _find_count_threshold(short_tokens, broadcast_words)
        )
        .select("token", *_SUM_COLUMNS)
        .toArrow()
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (
            {
                token: index
                for index, token in enumerate(frequent_tokens["token"].to_pylist())
            },
            np.column_stack(
                [frequent_tokens[name].to_numpy() for name in _SUM_COLUMNS]
            ),
        )
    )

    def sum_broadcast_scores(rows: Rows) -> Rows:
        token_to_index, values = broadcast_lookup.value
        for doc_id, held_out, text in rows:
            tokens = _tokenize(text)
            indices = np.fromiter(
                map(token_to_index.get, tokens, repeat(-1)), np.int64, len(tokens)
            )
            rare_tokens = [
                tokens[position] for position in np.flatnonzero(indices < 0).tolist()
            ]
            yield doc_id, held_out, len(tokens), rare_tokens, *values[
                indices[indices >= 0]
            ].sum(axis=0).tolist()

    totals_schema = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"doc_id long, held_out boolean, n_tokens long, rare array<binary>, {totals_schema}"
    partial_sums = scratch.step(
        map_rows(texts, sum_broadcast_scores, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_scores = lookup_join(
        partial_sums.select("row", F.explode("rare").alias("token")), lexicon, "token"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    total_columns = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(total_columns)


def _find_count_threshold(lexicon: DataFrame, token_budget: int) -> int:
    """Return a count that at most ``token_budget`` tokens exceed, using a histogram with eight bins per doubling."""
    histogram = lexicon.groupBy(F.floor(8 * F.log2("in_all"))).agg(
        F.max("in_all"), F.count("*")
    )
    for _, max_count, n_tokens in sorted(histogram.collect(), reverse=True):
        token_budget -= n_tokens
        if token_budget < 0:
            return max_count
    return 0
