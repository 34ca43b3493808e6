"""Toxicity scoring based on clauses matched by a finite-state grammar.

The grammar is fixed. Labelled data is used to learn which words and stems are insults, in any
language, and to calibrate a document's clause scores into a probability. Scoring needs no shuffle.
"""

import bisect
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from types import ModuleType

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.frames import bounded_sample
from pathcast.llm.texts import make_row_udf, encode_utf8
from pathcast.llm.toxicity_grammar import WORD_TO_SYMBOL, compile_grammar
from pathcast.session import scratch_scope, materialize_parquet

# Seed lexicon of common English insults, used even if they are absent from the labelled data.
COMMON_INSULTS = (
    """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid worthless""".split()
)
# Intercept, attack density weight and maximum clause score weight.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 4.0)
# Density is the total score per this many words. Also added to the word count for smoothing.
DENSITY_WORDS = 200
NEWTON_STEPS = 30

STEM_LENGTHS = range(3, 9)
# Thresholds for learned terms: the toxic-to-clean rate ratio and the G statistic.
MIN_RATE_RATIO = 20.0
MIN_EVIDENCE = 12.0
USES_PER_TEXT = 3
# A clause can only score above zero if it contains an insult or one of these symbols.
TRIGGER_SYMBOLS = ("violence", "violence_to_you", "death_wish")

WORD = re.compile(r"\w+")
TOKEN_PATTERN = re.compile(r"\w+|,")
CLAUSE_END = re.compile(r"[.!?;\n]")
CONTRACTED_NOT = re.compile(r"n['’]t\b")


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted insult lexicon (words or stems ending in ``*``) and logistic ``coefficients``."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, docs: DataFrame, score: str = "score") -> DataFrame:
        """Add a score from 0 to 1, named by ``score``, and the ``clauses`` matched in ``text``.

        Each clause is returned in lowercase with its own score. Texts with no matches, including
        null and empty texts, get the minimum score. Duplicate rows get identical results. Each text
        is processed in full and requires about fifteen times its size in memory.
        """
        clauses, features = self._evidence()
        logit = sum(
            weight * feature for weight, feature in zip(self.coefficients, features)
        )
        return docs.withColumns({score: 1 / (1 + F.exp(-logit)), "clauses": clauses})

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scored = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return scored.filter(F.col("score") < threshold).select("row.*")

    def calibrated(self, labelled: DataFrame) -> "ToxicityModel":
        """Return a copy with coefficients fitted to a bounded sample of ``text`` and ``toxic``."""
        rows = labelled.select("toxic", *self._evidence()[1]).collect()
        data = np.array(sorted(rows)).reshape(-1, 1 + len(self.coefficients))
        return replace(
            self, coefficients=_fit_logistic_regression(data[:, 1:], data[:, 0])
        )

    def _evidence(self) -> tuple[Column, list[Column]]:
        match_clauses_udf = make_row_udf(
            _ClauseMatcher(self.insults),
            "n_words long, clauses array<struct<clause: string, score: double>>",
        )
        matches = match_clauses_udf(encode_utf8())
        scores = matches["clauses"]["score"]
        total_score = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score)
        density = total_score * DENSITY_WORDS / (matches["n_words"] + DENSITY_WORDS)
        max_score = F.coalesce(F.array_max(scores), F.lit(0.0))
        return matches["clauses"], [F.lit(1.0), F.log1p(density), F.log1p(max_score)]


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 12_000
) -> ToxicityModel:
    """Fit a model on at most ``sample_docs`` rows of ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    Up to a quarter of the sample is toxic. Exact duplicates and most near duplicates are removed
    from it. New insults are selected from all sampled words and stems that are significantly
    associated with the toxic class.

    Null labels and IDs are ignored, and a document with conflicting labels is treated as toxic. If
    several texts share an ID, the label applies to the first in sort order. Returns the default
    ``ToxicityModel`` if either class has no examples.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "int(toxic) AS toxic"
    )
    toxic_labels = bounded_sample(
        valid_labels.filter("toxic = 1"), sample_docs // 4, "doc_id"
    )
    clean_labels = bounded_sample(
        valid_labels.filter("toxic = 0"), sample_docs - sample_docs // 4, "doc_id"
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_labels.union(clean_labels)), "doc_id")
        .withColumn("family", _near_duplicate_key())
    )
    sample = materialize_parquet(
        _deduplicate_labelled(
            "family", _deduplicate_labelled("doc_id", labelled).drop("doc_id")
        )
    )
    class_totals = (
        sample.groupBy("toxic")
        .agg(F.count("*"), F.sum(F.length(encode_utf8()) + 1))
        .collect()
    )
    if len(class_totals) < 2:
        return ToxicityModel()
    (_, n_clean, clean_bytes), (_, n_toxic, toxic_bytes) = sorted(class_totals)
    learned_insults = _learn_insults(
        sample, n_toxic, n_clean, toxic_bytes / clean_bytes
    )
    return ToxicityModel({**ToxicityModel().insults, **learned_insults}).calibrated(
        sample
    )


class _ClauseMatcher:
    """Runs the grammar on clauses containing an insult or violent term; all others score zero."""

    def __init__(self, insults: Mapping[str, float]):
        self._insults = dict(insults)
        self._grammar = compile_grammar()
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (
            *insults,
            *(
                word
                for word in WORD_TO_SYMBOL
                if WORD_TO_SYMBOL[word] in TRIGGER_SYMBOLS
            ),
        ):
            self._triggers.add_word(term.removesuffix("*"))
        self._triggers.make_automaton()

    def __call__(self, data: bytes) -> tuple[int, list[tuple[str, float]]]:
        text = data.decode(errors="replace").lower()
        starts = (
            end_index + 1 - length for end_index, length in self._triggers.iter(text)
        )
        matches = []
        if trigger_starts := [
            start for start in starts if not text[start - 1 : start].isalnum()
        ]:
            boundaries = [
                -1,
                *(delimiter.start() for delimiter in CLAUSE_END.finditer(text)),
                len(text),
            ]
            for clause_index in sorted(
                {bisect.bisect(boundaries, start) for start in trigger_starts}
            ):
                clause = text[
                    boundaries[clause_index - 1] + 1 : boundaries[clause_index]
                ].strip()
                if score := self._score(clause):
                    matches.append((clause, score))
        return len(WORD.findall(text)) if matches else 0, matches

    def _score(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in TOKEN_PATTERN.findall(CONTRACTED_NOT.sub(" not", clause)):
            symbol, word_weight = self._read(word)
            arc_weight, state = self._grammar[state][symbol]
            total += arc_weight * word_weight
        return total

    def _read(self, word: str) -> tuple[str, float]:
        if word in WORD_TO_SYMBOL:
            return WORD_TO_SYMBOL[word], 1.0
        weight = max(
            self._insults.get(term, 0.0) for term in _expand_word_to_terms(word)
        )
        return ("insult", weight) if weight else ("other", 1.0)


def _deduplicate_labelled(key: str, labelled: DataFrame) -> DataFrame:
    """Keep one row per ``key``, preferring toxic rows. Spark limits hot keys before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("toxic"), "text")
    )
    return labelled.withColumn("place", row_number).filter("place = 1").drop("place")


def _near_duplicate_key() -> Column:
    """Return the MinHash of a text's four-word shingles, which near duplicates likely share."""
    shingles = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)(?=(\S++\s++\S++\s++\S++\s++\S++))")
    )
    min_hash = F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle)))
    return F.coalesce(min_hash, F.xxhash64("text"))


def _expand_word_to_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)),
    ]


def _count_terms(data: bytes) -> list[tuple[str, int]]:
    words = WORD.findall(data.decode(errors="replace").lower())
    terms = (
        term
        for word in words
        if word not in WORD_TO_SYMBOL
        for term in _expand_word_to_terms(word)
    )
    return list(Counter(terms).items())


def _learn_insults(
    sample: DataFrame, n_toxic: int, n_clean: int, size_ratio: float
) -> dict[str, float]:
    """Count and significance-test all terms in Spark, then select insults from those that pass."""
    count_terms_udf = make_row_udf(_count_terms, "array<struct<term: string, n: int>>")
    term_counts = sample.select(
        "family", "toxic", count_terms_udf(encode_utf8()).alias("terms")
    )
    term_counts = term_counts.select("family", "toxic", F.inline_outer("terms"))
    candidates = (
        term_counts.groupBy("term")
        .agg(
            F.expr("sum(toxic) AS in_toxic"),
            F.expr("sum(1 - toxic) AS in_clean"),
            F.expr(f"sum(least(n, {USES_PER_TEXT}) * toxic) AS toxic_uses"),
            F.expr(f"sum(least(n, {USES_PER_TEXT}) * (1 - toxic)) AS clean_uses"),
            (
                F.expr("sum(n * toxic) / (sum(n * (1 - toxic)) + 0.5D)") / size_ratio
            ).alias("ratio"),
        )
        .filter((F.col("in_toxic") >= 3) & (F.col("ratio") >= MIN_RATE_RATIO))
        .filter(_is_significant(n_toxic, n_clean))
        .collect()
    )
    # Break ties in favour of the most specific term: whole words first, then the longest stem.
    candidates.sort(key=lambda row: (row.term.endswith("*"), -len(row.term), row.term))
    terms = [row.term for row in candidates]
    term_lookup = sample.sparkSession.createDataFrame(
        list(enumerate(terms)), "number int, term string"
    )
    toxic_matches = term_counts.filter("toxic = 1").join(
        F.broadcast(term_lookup), "term"
    )
    term_ids_by_doc = (
        toxic_matches.groupBy("family").agg(F.collect_list("number")).collect()
    )
    doc_term_pairs = [
        (doc_index, term_id)
        for doc_index, (_, term_ids) in enumerate(sorted(term_ids_by_doc))
        for term_id in term_ids
    ]
    doc_term_pairs = np.array(doc_term_pairs, np.int64).reshape(-1, 2)
    in_clean = np.array([row.in_clean for row in candidates])
    selected = (
        candidates[term_id]
        for term_id in _explain(terms, doc_term_pairs, n_toxic, in_clean, n_clean)
    )
    return {row.term: row.ratio / (row.ratio + MIN_RATE_RATIO / 2) for row in selected}


def _is_significant(n_toxic: int, n_clean: int) -> Column:
    """Test whether a term is significant by either document frequency or term frequency.

    The term frequency statistic is halved because occurrences within a text are correlated.
    """
    doc_freq_statistic = _evidence(
        F.col("in_toxic"), n_toxic, F.col("in_clean"), n_clean, F
    )
    term_freq_statistic = _evidence(
        F.col("toxic_uses"), n_toxic, F.col("clean_uses"), n_clean, F
    )
    return F.greatest(doc_freq_statistic, term_freq_statistic / 2) >= MIN_EVIDENCE


def _explain(
    terms: list[str],
    holds: np.ndarray,
    n_toxic: int,
    in_clean: np.ndarray,
    n_clean: int,
) -> list[int]:
    """Greedily select the terms that best explain the toxic documents and return their indices.

    ``holds`` contains (document index, term index) pairs. A document's weight is halved for each
    selected term it contains, so benign words in a heavily duplicated toxic text lose support once
    its insults are selected.
    """
    doc_indices, term_ids = holds.T
    doc_weights = np.ones(n_toxic)
    is_eligible = np.ones(len(terms), bool)
    selected = []
    while is_eligible.any():
        support = np.bincount(term_ids, doc_weights[doc_indices], len(terms))
        gain = (
            _evidence(support, doc_weights.sum(), in_clean, n_clean, np) * is_eligible
        )
        if gain[best := int(gain.argmax())] < MIN_EVIDENCE / 2:
            break
        selected.append(best)
        doc_weights[doc_indices[term_ids == best]] /= 2
        is_eligible &= [
            not (_term_subsumes(terms[best], t) or _term_subsumes(t, terms[best]))
            for t in terms
        ]
    return selected


def _term_subsumes(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term


def _evidence(in_toxic, n_toxic: float, in_clean, n_clean: int, backend: ModuleType):
    """Return the signed G statistic of a term's class counts, negative if it skews towards clean.

    Pass NumPy as ``backend`` for array counts, or ``pyspark.sql.functions`` for column counts.
    """
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    total = in_toxic + in_clean + 1e-9
    cells = (in_toxic, toxic_fraction), (in_clean, 1 - toxic_fraction)
    g_statistic = 2 * sum(
        count * backend.log(count / (total * expected) + 1e-12)
        for count, expected in cells
    )
    return g_statistic * backend.sign(in_toxic - toxic_fraction * total)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, constraining slopes to be non-negative.

    Uses a unit-variance Gaussian prior centred on ``PRIOR_COEFFICIENTS``.
    """
    prior = np.array(PRIOR_COEFFICIENTS)
    free_indices = np.arange(len(prior))
    while True:
        weights = np.zeros(len(prior))
        x = features[:, free_indices]
        for _ in range(NEWTON_STEPS):
            p = (1 + np.tanh(features @ weights / 2)) / 2
            gradient = x.T @ (p - labels) + (weights - prior)[free_indices]
            weights[free_indices] -= np.linalg.solve(
                x.T * p * (1 - p) @ x + np.eye(len(free_indices)), gradient
            )
        if weights[1:].min() >= 0:
            return tuple(weights.tolist())
        free_indices = free_indices[free_indices != 1 + weights[1:].argmin()]
