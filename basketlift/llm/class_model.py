"""A class-based bigram language model: P(word | previous) = P(class | previous class) * P(word | class).

The model is that of Brown et al., "Class-based n-gram models of natural language" (1992). Tokens are the words of a
text, with A to Z lower-cased, followed by one end token.

Per-word statistics grow with the corpus, so they stay in DataFrames. Only a lexicon of bounded size is broadcast.
Tasks first treat all words outside the lexicon as unseen, and joins then correct the results for those words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.errors import InputError
from basketlift.functions.frames import require_columns, union_all
from basketlift.llm import exchange
from basketlift.llm.arrays import (
    find_sorted,
    list_offsets,
    parent_indices,
    tally,
    to_lists,
    to_structs,
)
from basketlift.llm.bundles import store_and_release
from basketlift.llm.packed_counts import PACKED_SCHEMA, sum_by_key
from basketlift.llm.words import (
    TokenizedTexts,
    hash_low_cardinality_strings,
    hash_strings,
    sanitize_text,
    iter_text_chunks,
    make_text_udf,
)
from basketlift.operators.ranking import rank_by_score
from basketlift.sources.scratch import materialize_columnar

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
ENDING_LETTERS, N_ENDINGS = 3, 1024
# Minimum number of occurrences for a word's context to predict its class better than its suffix does.
MIN_WORD_COUNT = 30
PSEUDO_COUNT = 0.5
# Pre-aggregating bigrams over several chunks reduces the number of partial counts to merge.
CHUNKS_PER_AGGREGATION = 4

# Two adjacent tokens, each with its hash and a fallback unit or class that a later join may override.
TRANSITION_SCHEMA = "first_hash long, first long, second_hash long, second long"
PARTIAL_SCORES_SCHEMA = f"""
    n_tokens long, n_known long, count_score double, class_score double, rare_words array<long>,
    open_steps array<struct<{TRANSITION_SCHEMA}>>
"""


@dataclass(frozen=True)
class Lexicon:
    """The sorted hashes of the most frequent words, with their counts and clustering units.

    A unit is assigned to a class as a whole. It is the end token (0), all words in one suffix hash bucket (1 to
    `N_ENDINGS`), or a single frequent word. `is_complete` is true if the lexicon contains every frequent word.
    """

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    is_complete: bool

    def read(self, texts: pa.Array) -> EncodedTokens:
        """Tokenize the texts and look up their words in the lexicon."""
        tokens = _tokenize(texts)
        hashes = hash_strings(tokens.vocabulary)
        indices = find_sorted(self.hashes, hashes)
        suffix_hashes = hash_low_cardinality_strings(
            pc.utf8_slice_codeunits(tokens.vocabulary, -ENDING_LETTERS)
        )
        units = 1 + (suffix_hashes % np.uint64(N_ENDINGS)).astype(np.int64)
        counts = np.zeros(len(hashes), np.int64)
        units[-1], is_known = 0, indices >= 0
        units[is_known], counts[is_known] = (
            self.units[indices[is_known]],
            self.counts[indices[is_known]],
        )
        return EncodedTokens(
            tokens,
            hashes.view(np.int64),
            units,
            counts,
            ~is_known & (units > 0) & (not self.is_complete),
        )


@dataclass(frozen=True)
class EncodedTokens:
    """Tokens, with the hash, unit and count of each vocabulary word. The count is 0 for words outside the lexicon.

    `is_doubtful` marks unresolved words, which fall back to their suffix unit here but may have a dedicated unit.
    """

    tokens: TokenizedTexts
    hashes: np.ndarray
    units: np.ndarray
    counts: np.ndarray
    is_doubtful: np.ndarray

    def steps(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map per-word values to (previous, current) arrays per token. Each text starts as if after an end token."""
        token_values = values[self.tokens.codes]
        return np.roll(token_values, 1), token_values

    def is_open(self) -> np.ndarray:
        """Return a mask of the tokens that are unresolved or follow an unresolved token."""
        return np.logical_or(*self.steps(self.is_doubtful))

    def open_steps(self, values: np.ndarray) -> pa.StructArray:
        """Return the unresolved transitions as `TRANSITION_SCHEMA` structs."""
        positions = np.flatnonzero(self.is_open())
        first = self.tokens.codes[positions - 1]
        second = self.tokens.codes[positions]
        return to_structs(
            first_hash=self.hashes[first],
            first=values[first],
            second_hash=self.hashes[second],
            second=values[second],
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Attributes:
        word_counts: The `count` of every training word, keyed by `hash`.
        classes: The class of each unit in the lexicon.
        other_classes: The class (`own`) of each frequent word outside the lexicon, keyed by `hash`; None if there are
            no such words.
        class_scores: `[a, b]` is the log10 of P(b | a) divided by the smoothed number of tokens in class `b`. Adding
            the log10 of a word's smoothed count gives the word's log probability.
    """

    word_counts: DataFrame
    n_tokens: int
    n_words: int
    lexicon: Lexicon
    classes: np.ndarray
    other_classes: DataFrame | None
    class_scores: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 48,
        sweeps: int = 5,
        lexicon_size: int = 1 << 20,
    ) -> ClassModel:
        """Count all words and bigrams in the texts, and cluster the words into `n_classes` classes.

        Words that occur at least `MIN_WORD_COUNT` times are clustered individually. All others are grouped by suffix,
        which also gives unseen words a class. Ties are broken by the lowest class id. Every word keeps its own count,
        smoothed by adding `PSEUDO_COUNT`, and every class reserves the same amount for an unseen word. Transition
        probabilities are smoothed towards the class priors.

        At most `lexicon_size` words are broadcast, at 25 bytes each. The rest are resolved by joins, which is slower
        but produces the same classes and scores.

        Null texts are treated as empty, and duplicate rows are all counted. Empty input produces a uniform model.
        """
        require_columns(docs, ["text"], "the documents")
        if n_classes < 2 or lexicon_size < 0:
            raise InputError(
                "need two classes at least, and a lexicon size that is not negative"
            )
        texts = docs.select(sanitize_text("text").alias("text"))
        word_counts = _count_words(texts)
        is_frequent = (F.col("count") >= MIN_WORD_COUNT) & (F.col("ending") > 0)
        ranked_words = rank_by_score(
            word_counts.filter(is_frequent), "count", key="hash"
        )
        frequent_words = ranked_words.select(
            "hash", "count", (F.col("rank") + N_ENDINGS).alias("own")
        )
        n_units = 1 + N_ENDINGS + frequent_words.count()
        # The number of distinct bigrams starting with a word is bounded by its count and by the number of units.
        n_words, max_bigrams = word_counts.agg(
            F.count("*"), F.sum(F.least("count", F.lit(n_units)))
        ).first()
        sharding = exchange.Sharding.of(
            n_units, min(n_units, 1 + N_ENDINGS + lexicon_size), max_bigrams or 0
        )

        end_token = word_counts.filter("ending = 0").select("hash", "count", "ending")
        in_lexicon = F.col("own") < sharding.n_common
        lexicon = _build_lexicon(
            frequent_words.filter(in_lexicon).union(end_token),
            is_complete=sharding.n_common == n_units,
        )
        overflow_words = frequent_words.filter(~in_lexicon).drop("count")
        bigrams = _count_bigrams(texts, lexicon, overflow_words, sharding)
        (classes, other_classes), transition_counts = exchange.cluster(
            bigrams, sharding, n_classes, sweeps
        )

        suffix_units, suffix_sizes = (
            word_counts.filter(~is_frequent).groupBy("ending").count().toArrow().columns
        )
        words_per_class = np.bincount(classes[1 + N_ENDINGS :], minlength=n_classes)
        np.add.at(
            words_per_class, classes[suffix_units.to_numpy()], suffix_sizes.to_numpy()
        )
        if other_classes is not None:
            other_classes = store_and_release(
                overflow_words.join(other_classes, F.expr("own = word")).selectExpr(
                    "hash", "class AS own"
                )
            )
            np.add.at(
                words_per_class,
                *(
                    column.to_numpy()
                    for column in other_classes.groupBy("own").count().toArrow().columns
                ),
            )
        class_scores = _class_log_probs(transition_counts, words_per_class)
        return cls(
            word_counts.drop("ending"),
            int(transition_counts.sum()),
            n_words,
            lexicon,
            classes,
            other_classes,
            class_scores,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's text. A null or empty text is scored as one end token, and other columns are ignored.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the text's log10 probability),
        `perplexity` (per token) and `unigram_score`, a baseline that uses only the smoothed word counts.
        Texts are never truncated, duplicate rows are preserved, and empty input produces empty output.
        """
        require_columns(docs, ["doc_id", "text"], "the documents")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.classes, self.class_scores)
        )
        partial_scores = make_text_udf(
            lambda texts: _compute_partial_scores(texts, *broadcast_model.value),
            PARTIAL_SCORES_SCHEMA,
        )(F.col("text"))
        join_key = F.unhex(
            F.md5(
                F.concat_ws(
                    " ",
                    F.col("doc_id").cast("string"),
                    F.xxhash64("text").cast("string"),
                )
            )
        )
        scored_docs = materialize_columnar(
            docs.select("doc_id", join_key.alias("key"), partial_scores.alias("parts"))
        )

        def apply_correction(name: str) -> Column:
            return F.col("parts")[name] + F.coalesce(name, F.lit(0))

        n_tokens = F.col("parts.n_tokens")
        score = apply_correction("count_score") + apply_correction("class_score")
        smoothed_total = self.n_tokens + PSEUDO_COUNT * (self.n_words + 1)
        return scored_docs.join(self._corrections(scored_docs), "key", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            apply_correction("n_known").alias("n_known"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
            (
                apply_correction("count_score")
                - n_tokens * float(np.log10(smoothed_total))
            ).alias("unigram_score"),
        )

    def _corrections(self, scored_docs: DataFrame) -> DataFrame:
        """Compute, per document `key`, what words outside the lexicon add to the partial scores."""

        def select_distinct(name: str) -> DataFrame:
            return scored_docs.select("key", f"parts.{name}").distinct()

        known_words = (
            select_distinct("rare_words")
            .select("key", F.explode("rare_words").alias("hash"))
            .join(self.word_counts, "hash")
        )
        score_delta = F.log10(1 + F.col("count") / PSEUDO_COUNT).alias("count_score")
        corrections = [
            known_words.select(
                "key",
                F.lit(1).alias("n_known"),
                score_delta,
                F.lit(0.0).alias("class_score"),
            )
        ]
        if self.other_classes is not None:
            transitions = _resolve_rare_words(
                select_distinct("open_steps").select("key", F.inline("open_steps")),
                self.other_classes,
            )
            flat_index = (
                F.col("first") * len(self.class_scores) + F.col("second")
            ).cast("int")
            corrections.append(
                transitions.select(
                    "key",
                    F.get(F.lit(self.class_scores.ravel()), flat_index).alias(
                        "class_score"
                    ),
                )
            )
        return (
            union_all(corrections)
            .groupBy("key")
            .agg(*(F.sum(name).alias(name) for name in corrections[0].columns[1:]))
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenize the texts and append an end token to each. The end token is the last vocabulary entry."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    return TokenizedTexts(
        vocabulary,
        np.insert(words.codes, list_offsets(words.lengths)[1:], len(vocabulary) - 1),
        words.lengths + 1,
    )


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in iter_text_chunks(batch["text"])
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the `hash`, `count` and suffix unit (`ending`) of every distinct token."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in map(_tokenize, _iter_text_chunks(batches)):
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )

    counts = (
        texts.mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    suffix_unit = 1 + F.pmod(
        F.xxhash64(F.right("word", F.lit(ENDING_LETTERS))), F.lit(N_ENDINGS)
    )
    unit = F.when(F.col("word") == END_TOKEN, 0).otherwise(suffix_unit)
    return store_and_release(
        counts.select(F.xxhash64("word").alias("hash"), "count", unit.alias("ending"))
    )


def _build_lexicon(lexicon_words: DataFrame, is_complete: bool) -> Lexicon:
    hashes, counts, units = (
        column.to_numpy() for column in lexicon_words.toArrow().columns
    )
    order = np.argsort(hashes.view(np.uint64))
    return Lexicon(
        hashes.view(np.uint64)[order], counts[order], units[order], is_complete
    )


def _count_bigrams(
    texts: DataFrame,
    lexicon: Lexicon,
    overflow_words: DataFrame,
    sharding: exchange.Sharding,
) -> DataFrame:
    """Return packed partial counts of all pairs of adjacent units."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def get_resolved_pair_keys(texts: pa.Array) -> np.ndarray:
        encoded = broadcast_lexicon.value.read(texts)
        return sharding.pair_keys(*encoded.steps(encoded.units))[~encoded.is_open()]

    def count_resolved_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_chunks in batched(
            map(get_resolved_pair_keys, _iter_text_chunks(batches)),
            CHUNKS_PER_AGGREGATION,
        ):
            yield sharding.packed(*tally(np.concatenate(key_chunks)))

    def extract_unresolved_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in map(broadcast_lexicon.value.read, _iter_text_chunks(batches)):
            yield pa.RecordBatch.from_struct_array(encoded.open_steps(encoded.units))

    def pack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_units, second_units, counts = (
                column.to_numpy() for column in batch.columns
            )
            yield sharding.packed(
                *sum_by_key(sharding.pair_keys(first_units, second_units), counts)
            )

    resolved_counts = texts.mapInArrow(count_resolved_pairs, PACKED_SCHEMA)
    if lexicon.is_complete:
        return resolved_counts
    transitions = texts.mapInArrow(extract_unresolved_pairs, TRANSITION_SCHEMA)
    joined_counts = _resolve_rare_words(
        transitions.groupBy(*transitions.columns).count(), overflow_words
    ).select("first", "second", "count")
    return resolved_counts.union(joined_counts.mapInArrow(pack_counts, PACKED_SCHEMA))


def _resolve_rare_words(transitions: DataFrame, overflow_words: DataFrame) -> DataFrame:
    """Replace each word's fallback unit or class with its `own` value if its hash is in `overflow_words`."""
    for side in ("first", "second"):
        joined = transitions.join(
            overflow_words.withColumnRenamed("hash", f"{side}_hash"),
            f"{side}_hash",
            "left",
        )
        transitions = joined.withColumn(side, F.coalesce("own", side)).drop(
            "own", f"{side}_hash"
        )
    return transitions


def _class_log_probs(
    transition_counts: np.ndarray, words_per_class: np.ndarray
) -> np.ndarray:
    n_classes = len(transition_counts)
    tokens_per_class = transition_counts.sum(axis=0)
    priors = (tokens_per_class + PSEUDO_COUNT) / (tokens_per_class + PSEUDO_COUNT).sum()
    transition_probs = (transition_counts + n_classes * priors) / (
        transition_counts.sum(axis=1, keepdims=True) + n_classes
    )
    return np.log10(
        transition_probs
        / (tokens_per_class + PSEUDO_COUNT * np.append(1, words_per_class[1:] + 1))
    )


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, classes: np.ndarray, class_scores: np.ndarray
) -> pa.Array:
    """Score each text with the broadcast part of the model, and list the words and transitions left unresolved."""
    encoded = lexicon.read(texts)
    tokens = encoded.tokens
    word_classes = classes[encoded.units].astype(np.int64)
    is_unresolved = encoded.is_open()
    row_indices = parent_indices(tokens.lengths)
    rare_positions = np.flatnonzero((encoded.counts == 0)[tokens.codes])
    n_rare = np.bincount(row_indices[rare_positions], minlength=len(texts))
    return to_structs(
        n_tokens=tokens.lengths,
        n_known=tokens.lengths - n_rare,
        count_score=np.bincount(
            row_indices, np.log10(encoded.counts + PSEUDO_COUNT)[tokens.codes]
        ),
        class_score=np.bincount(
            row_indices, class_scores[encoded.steps(word_classes)] * ~is_unresolved
        ),
        rare_words=to_lists(encoded.hashes[tokens.codes[rare_positions]], n_rare),
        open_steps=to_lists(
            encoded.open_steps(word_classes),
            np.bincount(row_indices[is_unresolved], minlength=len(texts)),
        ),
    )
