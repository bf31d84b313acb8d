"""Score text toxicity with fuzzy lexicon matches, weighted by each word's predictive strength and its context.

The lexicon, weights and calibration are learned from a bounded sample of labelled documents. Scoring processes the
full text, requires no shuffle, and uses no other column.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import apply_to_texts, map_slices, run_bounds, share
from tickloom.llm.documents import sanitized_text
from tickloom.llm.lexicon import STEM_WILDCARD, ContextWeights, Lexicon, Match
from tickloom.llm.words import Texts, TokenizedTexts
from tickloom.sources.workspace import materialize

_SLICE_BYTES = 2**20
_STEM_LENGTHS = range(3, 9)

# Minimum toxic-to-clean frequency ratio for a candidate, and the number of candidates considered per lexicon term.
_MIN_LIFT, _CANDIDATES_PER_TERM = 10, 10
# Hits needed to cover a toxic document, and the minimum number of uncovered documents a term must appear in.
_EXPLAINING_HITS, _MIN_SUPPORT = 3, 2
# Skip a stem if a longer term accounts for at least this fraction of its hits.
_STEM_SHARE = 0.8

# The probability that an unseen word is a variant of its matched term decays by this factor per edit.
_CONFIDENCE_DECAY_PER_EDIT = 0.8
_MAX_KNOWN_WORDS = 200_000
# Prior intercept and slopes for ``_build_features``, and the strength of the regularization towards them.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.0, 2.0])
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model based on P(toxic | word), looked up by word if it is known and by lexicon match otherwise."""

    lexicon: Lexicon
    context: ContextWeights
    word_chances: dict[str, float]
    match_chances: dict[tuple[int, int], float]
    base_rate: float
    coefficients: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``evidence``, the weighted hit count.

        Null or empty text has zero evidence and scores the same as any text without hits. Rows are scored
        independently. Other columns pass through, and empty input returns no rows.
        """
        shared_model = share(docs.sparkSession, self)
        result = apply_to_texts(
            sanitized_text(),
            lambda texts: shared_model.value.judge(texts),
            "score double, evidence double",
            _SLICE_BYTES,
        )
        return docs.withColumns({name: result[name] for name in ("score", "evidence")})

    def judge(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and evidence arrays for a batch of texts."""
        hits = self.context.find(self.lexicon, texts)
        weights = _evidence_weights(
            np.array([self._chance(*pair) for pair in hits.matches]), self.base_rate
        )
        evidence = np.bincount(
            hits.texts, weights[hits.words] * hits.contexts, len(texts)
        ).astype(float)
        return (
            _sigmoid(_build_features(evidence, hits.text_lengths) @ self.coefficients),
            evidence,
        )

    def _chance(self, word: str, match: Match) -> float:
        return self.word_chances.get(
            word, self.match_chances.get(match, _CONFIDENCE_DECAY_PER_EDIT**match.edits)
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = (),
    context: ContextWeights = ContextWeights(),
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of the ``docs`` that have a row in ``labels`` (``doc_id, toxic``).

    The lexicon contains ``seed_terms`` plus at most ``max_terms`` learned words and stems. Null labels and ids are
    ignored, conflicting labels resolve to toxic, and identical texts are deduplicated. If there are no toxic examples,
    only the seed terms are matched.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples))
    n_toxic, n_examples = examples.agg(F.count_if("toxic"), F.count("*")).first()
    candidates = _find_candidate_terms(
        examples, n_toxic, n_examples - n_toxic, max_terms * _CANDIDATES_PER_TERM
    )
    learned_terms = _select_covering_terms(
        candidates, _count_toxic_term_hits(examples, candidates), max_terms
    )
    lexicon = Lexicon(
        list(dict.fromkeys([*map(str.lower, seed_terms), *learned_terms]))
    )
    return _calibrate_model(lexicon, context, *_find_hits(examples, lexicon, context))


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row is in the holdout set: the CRC-32 of its id as a string is a multiple of ``folds``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0,
        F.lit(False),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")))
    )
    sampled_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")
    )
    return deduplicated_docs.groupBy(F.xxhash64("text").alias("example")).agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )


def _count_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the text index, word id and count of each distinct (text, word) pair."""
    tokens = TokenizedTexts(texts)
    vocabulary, word_ids = tokens.vocabulary()
    keys = np.sort(tokens.text_numbers() << 32 | word_ids)
    bounds = run_bounds(keys)
    return (
        pa.array(vocabulary, pa.string()),
        keys[bounds[:-1]] >> 32,
        keys[bounds[:-1]] & 0xFFFFFFFF,
        np.diff(bounds),
    )


def _explode_word_terms() -> Column:
    stems = (
        F.when(
            F.length("word") > n,
            F.concat(F.left("word", F.lit(n)), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    )
    return F.explode(F.array_compact(F.array(F.col("word"), *stems))).alias("term")


def _find_candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> dict[str, float]:
    """Map terms overrepresented in toxic documents to their precision. Terms from short documents rank first."""

    def compute_word_stats(batch: pa.RecordBatch) -> list:
        vocabulary, text_ids, word_ids, _ = _count_words(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        sums = (
            np.bincount(word_ids, weights, len(vocabulary))
            for weights in (toxic, ~toxic, toxic / np.bincount(text_ids)[text_ids])
        )
        return [vocabulary, *(totals.astype(float) for totals in sums)]

    word_stats = map_slices(
        examples,
        compute_word_stats,
        "word string, toxic double, clean double, share double",
        slice_bytes=_SLICE_BYTES,
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean", "share")]
    term_stats = (
        word_stats.groupBy("word")
        .agg(*sums)
        .select("*", _explode_word_terms())
        .groupBy("term")
        .agg(*sums)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = term_stats.where(
        (toxic >= _MIN_SUPPORT)
        & (toxic * n_clean >= _MIN_LIFT * (clean + 0.5) * n_toxic)
    )
    top_candidates = candidates.orderBy(F.desc(F.round("share", 9)), "term").limit(
        limit
    )
    return dict(top_candidates.select("term", toxic / (toxic + clean + 1)).collect())


def _count_toxic_term_hits(
    examples: DataFrame, candidates: dict[str, float]
) -> pd.DataFrame:
    """Count the occurrences of each candidate term in each toxic example, as ``example, term, hits``."""

    def count_example_words(batch: pa.RecordBatch) -> list:
        vocabulary, text_ids, word_ids, counts = _count_words(batch["text"])
        return [batch["example"].take(text_ids), vocabulary.take(word_ids), counts]

    word_counts = map_slices(
        examples.where("toxic"),
        count_example_words,
        "example long, word string, hits long",
    )
    terms = examples.sparkSession.createDataFrame(
        pa.table({"term": pa.array(list(candidates), pa.string())})
    )
    matches = word_counts.select("example", "hits", _explode_word_terms()).join(
        F.broadcast(terms), "term"
    )
    return (
        matches.groupBy("example", "term")
        .agg(F.sum("hits").alias("hits"))
        .toArrow()
        .to_pandas()
    )


def _select_covering_terms(
    precisions: dict[str, float], term_hits: pd.DataFrame, max_terms: int
) -> list[str]:
    """Select terms by greedy set cover over the toxic examples, weighting each term's gain by its squared precision.

    This excludes rare benign words in a toxic document, however many near-duplicates of it are labelled.
    """
    example_ids = term_hits["example"].factorize()[0]
    hits = term_hits["hits"].to_numpy()
    rows_by_term = term_hits.groupby("term").indices
    hits_needed = np.full(len(term_hits), _EXPLAINING_HITS)
    totals = {term: hits[rows].sum() for term, rows in rows_by_term.items()}

    def get_stems(term: str) -> set[str]:
        return {
            term.removesuffix(STEM_WILDCARD)[:length] + STEM_WILDCARD
            for length in _STEM_LENGTHS
        } - {term}

    excluded = {
        stem
        for term in totals
        for stem in get_stems(term)
        if totals[term] >= _STEM_SHARE * totals.get(stem, 0)
    }
    heap = [(-np.inf, term) for term in sorted(totals)]
    selected = {}
    while heap and len(selected) < max_terms:
        neg_gain_bound, term = heapq.heappop(heap)
        rows = rows_by_term[term]
        support = np.count_nonzero(hits_needed[example_ids[rows]] > 0)
        if (
            support < _MIN_SUPPORT
            or term in excluded
            or get_stems(term) & selected.keys()
        ):
            continue
        if (gain := support * precisions[term] ** 2) < -neg_gain_bound:
            heapq.heappush(heap, (-gain, term))
        else:
            selected[term] = gain
            excluded |= get_stems(term)
            hits_needed[example_ids[rows]] -= hits[rows]
    return list(selected)


def _find_hits(
    examples: DataFrame, lexicon: Lexicon, context: ContextWeights
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return two DataFrames: each example's label and length, and one row per example and matched word."""

    def match_batch(texts: pa.Array) -> list:
        hits = context.find(lexicon, texts)
        scores_by_text = [{} for _ in range(len(texts))]
        for text_id, word_id, score in zip(
            hits.texts, hits.words, hits.contexts.tolist()
        ):
            scores_by_text[text_id][hits.matches[word_id]] = (
                scores_by_text[text_id].get(hits.matches[word_id], 0) + score
            )
        return [
            hits.text_lengths,
            [
                [(word, *match, score) for (word, match), score in scores.items()]
                for scores in scores_by_text
            ],
        ]

    output_schema = "length long, hits array<struct<word: string, edits: int, term: int, context: double>>"
    with_hits = examples.withColumn(
        "found", apply_to_texts(F.col("text"), match_batch, output_schema, _SLICE_BYTES)
    )
    table = with_hits.select("example", "toxic", "found.*").toArrow().sort_by("example")
    hit_lists = table["hits"].combine_chunks()
    hits = (
        pa.Table.from_struct_array(hit_lists.flatten())
        .to_pandas()
        .assign(example=hit_lists.value_parent_indices().to_numpy())
    )
    return table.select(["toxic", "length"]).to_pandas(), hits


def _calibrate_model(
    lexicon: Lexicon,
    context: ContextWeights,
    examples: pd.DataFrame,
    hits: pd.DataFrame,
) -> ToxicityModel:
    """Estimate word and match probabilities, then calibrate the score on each example's leave-one-out evidence.

    Each word's probability is shrunk towards the mean over the words that share its match. As a result, a benign word
    spelled like a term gets no weight, and neither do unseen variants of a term that has many benign ones.
    """
    labels = examples["toxic"].to_numpy(float)
    base_rate = labels.sum() / (len(labels) + 1)
    hit_labels = labels[hits["example"]]
    by_word = hits.assign(toxic=hit_labels).groupby("word")
    words = by_word.agg(
        edits=("edits", "first"),
        term=("term", "first"),
        toxic=("toxic", "sum"),
        uses=("toxic", "size"),
    )
    words["rate"] = words["toxic"] / words["uses"]
    by_match = words.groupby(["edits", "term"])["rate"]
    words["rates"], words["peers"] = by_match.transform(
        "sum"
    ) + _CONFIDENCE_DECAY_PER_EDIT ** words["edits"], by_match.transform("size")
    words["match_chance"] = words["rates"] / (words["peers"] + 1)
    words["prior"] = (words["rates"] - words["rate"]) / words["peers"]
    words["chance"] = (words["toxic"] + words["prior"]) / (words["uses"] + 1)

    hit_stats = words.loc[hits["word"]]
    leave_one_out_probs = (
        (hit_stats["toxic"] - hit_labels + hit_stats["prior"]) / hit_stats["uses"]
    ).to_numpy(float)
    evidence = np.bincount(
        hits["example"],
        _evidence_weights(leave_one_out_probs, base_rate) * hits["context"].to_numpy(),
        len(labels),
    )
    coefficients = _fit_logistic_regression(
        _build_features(evidence, examples["length"].to_numpy()), labels
    )

    word_probs = words.nlargest(_MAX_KNOWN_WORDS, "uses")["chance"].to_dict()
    match_probs = words.groupby(["edits", "term"])["match_chance"].first().to_dict()
    return ToxicityModel(
        lexicon, context, word_probs, match_probs, base_rate, coefficients
    )


def _evidence_weights(probs: np.ndarray, base_rate: float) -> np.ndarray:
    """Return weights from 0 (uninformative) to 1 (certain). Squaring keeps many weak signals from adding up."""
    return np.maximum((probs - base_rate) / (1 - base_rate), 0) ** 2


def _build_features(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log evidence, and log evidence per 100 words (smoothed for short texts)."""
    return np.stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(100 * evidence / (lengths + 50)),
        ],
        axis=1,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, n_iterations: int = 50
) -> np.ndarray:
    """Fit the coefficients by Newton's method with a line search and an L2 penalty centred on the prior."""

    def loss(candidate: np.ndarray) -> float:
        penalty = _PRIOR_STRENGTH / 2 * np.sum((candidate - _PRIOR_COEFFICIENTS) ** 2)
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum() + penalty
        )

    coefficients = _PRIOR_COEFFICIENTS
    for _ in range(n_iterations):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - step / 4**exponent for exponent in range(5)), key=loss
        )
    return coefficients
