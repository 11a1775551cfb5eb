"""Score text toxicity by matching clauses against a weighted grammar of verbal attacks.

The grammar scales each attack by its context. The attack word's base weight comes from a lexicon of words and
stems, which can be extended to the corpus's languages by training on labelled data.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import toxicity_grammar as grammar
from tillroll.llm.frames import apply_text_udf, with_derived_columns
from tillroll.llm.hashing import RaggedArray
from tillroll.llm.interim import interim_tables
from tillroll.llm.training import (
    SparseRows,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)

_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[,.!?;\n\"“”„«»]")
_TOKEN_TO_SYMBOL = {"\n": grammar.LINE_END} | {
    word: symbol
    for symbol, words in grammar.WORDS_BY_SYMBOL.items()
    for word in words.split()
}
_KNOWN_ATTACK_WORDS = frozenset(
    word
    for word, symbol in _TOKEN_TO_SYMBOL.items()
    if symbol in (grammar.INSULT, grammar.VIOLENCE)
)

_STEM_LENGTHS = (4, 5, 6)

# In texts longer than this, untargeted attacks are down-weighted by the square root of the relative length.
_SHORT_TEXT_TOKENS = 60

# L1 penalty: the log loss reduction required per unit of term weight. One mislabelled text cannot overcome it.
_TERM_PENALTY = 1.0

_SCORE_SCHEMA = "struct<score: double, n_clauses: long, worst_clause: string>"


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic toxicity model. The log odds are ``intercept`` plus each attack's weight times its context factor.

    The grammar's built-in attack words use ``known_weight``. Other words sum the ``learned`` weights of the word
    and its stems, which end in ``*``. The defaults work without training.
    """

    intercept: float = -4.0
    known_weight: float = 2.0
    learned: Mapping[str, float] = field(default_factory=dict)

    def weight(self, word: str) -> float:
        learned_weight = sum(
            self.learned.get(term, 0.0) for term in _extract_terms(word)
        )
        return learned_weight + self.known_weight * (word in _KNOWN_ATTACK_WORDS)


DEFAULT_MODEL = ToxicityModel()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 10_000,
    max_terms: int = 1000,
) -> ToxicityModel:
    """Learn a lexicon from the full text of up to ``max_training_docs`` documents with a ``toxic`` label of 0 or 1.

    The grammar treats the ``max_terms`` words and stems most strongly associated with toxic texts as insults.
    L1-regularised logistic regression on the matched clauses then selects those that predict the labels. Returns
    the default model unless both classes are present.
    """
    with interim_tables(docs.sparkSession) as materialise:
        sample = materialise(
            sample_labelled_docs(docs, labels, "toxic", max_training_docs)
        )
        toxic_rate = sample.agg(F.avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return DEFAULT_MODEL
        terms = _select_candidate_terms(sample, toxic_rate, max_terms)
        lasso_params = {
            "elasticNetParam": 1.0,
            "regParam": _TERM_PENALTY / sample.count(),
            "maxIter": 60,
        }
        weights, intercept = fit_logistic(
            sample, _make_term_featurizer(terms), len(terms) + 1, **lasso_params
        )
    # Regardless of the labels, a single targeted attack with a built-in word must outweigh the intercept.
    known_weight = max(float(weights[-1]), -intercept / 2)
    learned_weights = {
        term: float(weight)
        for term, weight in zip(terms, weights[:-1], strict=True)
        if weight > 0
    }
    return ToxicityModel(intercept, known_weight, learned_weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = DEFAULT_MODEL, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity using only its full ``text``, without a shuffle.

    Adds ``score`` (0 to 1), ``predicted`` (1 at or above the threshold, else 0), ``n_clauses`` (the number of
    matched clauses) and ``worst_clause`` (the words of the first highest-weighted clause, or null). Texts with no
    matches, including null or empty texts, get the minimum score. Duplicate rows get identical results. Empty
    input returns no rows.
    """
    transition_table = grammar.build_attack_grammar()

    def score_batch(texts: list[bytes]) -> pa.StructArray:
        logits, clause_counts, worst_clauses = [], [], []
        for tokens, clauses in _read(
            texts, transition_table, lambda word: model.weight(word) > 0
        ):
            weights = [
                sum(
                    model.weight(tokens[position]) * factor
                    for position, factor in clause.attacks
                )
                for clause in clauses
            ]
            worst_clause = clauses[np.argmax(weights)] if clauses else None
            logits.append(model.intercept + sum(weights))
            clause_counts.append(len(clauses))
            worst_clauses.append(
                worst_clause and " ".join(tokens[worst_clause.start : worst_clause.end])
            )
        columns = (
            sigmoid(np.array(logits)),
            pa.array(clause_counts, pa.int64()),
            pa.array(worst_clauses, pa.string()),
        )
        return pa.StructArray.from_arrays(
            columns, ["score", "n_clauses", "worst_clause"]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        prediction_columns = {
            "score": result.score,
            "predicted": (result.score >= threshold).cast("int"),
        }
        return {
            **prediction_columns,
            "n_clauses": result.n_clauses,
            "worst_clause": result.worst_clause,
        }

    return with_derived_columns(
        docs, apply_text_udf(score_batch, _SCORE_SCHEMA), build_output_columns
    )


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'")
    )


def _extract_terms(word: str) -> list[str]:
    """Return the word and its stems as lexicon terms, or an empty list if the grammar already classifies it."""
    if word in _TOKEN_TO_SYMBOL:
        return []
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if len(word) >= length),
    ]


def _read(
    texts: list[bytes],
    transition_table: list[list[grammar.Arc]],
    is_attack: Callable[[str], bool],
) -> Iterator[tuple[list[str], list[grammar.Clause]]]:
    """Yield each text's tokens and matched clauses, down-weighting untargeted clauses by text length.

    Attacks in mitigated (``excused``) clauses are averaged, so they can never add up to an unmitigated attack.
    """
    tokenised = [_tokenize(text) for text in texts]
    attack_words = set(filter(is_attack, set().union(*tokenised)))
    token_to_symbol = dict.fromkeys(attack_words, grammar.INSULT) | _TOKEN_TO_SYMBOL
    for tokens in tokenised:
        symbols = (
            []
            if attack_words.isdisjoint(tokens)
            else [token_to_symbol.get(token, grammar.WORD) for token in tokens]
        )
        length_norm = math.sqrt(max(len(tokens) / _SHORT_TEXT_TOKENS, 1))
        matches = grammar.find_attack_clauses(transition_table, symbols)
        clauses = [
            (clause if clause.aimed else clause.divided_by(length_norm), clause.excused)
            for clause in matches
        ]
        n_mitigated = sum(
            len(clause.attacks) for clause, is_mitigated in clauses if is_mitigated
        )
        yield tokens, [
            clause.divided_by(n_mitigated) if is_mitigated else clause
            for clause, is_mitigated in clauses
        ]


def _select_candidate_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the terms most overrepresented in toxic texts by z-score. Each must occur in at least two toxic texts."""

    def extract_distinct_terms(texts: list[bytes]) -> pa.Array:
        terms_per_text = [
            list(
                {term for word in set(_tokenize(text)) for term in _extract_terms(word)}
            )
            for text in texts
        ]
        return pa.array(terms_per_text, pa.list_(pa.string()))

    expected_count = F.col("texts") * toxic_rate
    z_score = (F.col("toxic") - expected_count) / F.sqrt(
        expected_count * (1 - toxic_rate)
    )
    candidates = (
        sample.select(
            "label",
            F.explode_outer(
                apply_text_udf(extract_distinct_terms, "array<string>")
            ).alias("term"),
        )
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
        .filter(F.col("term").isNotNull() & (F.col("toxic") > 1) & (z_score > 2))
        .orderBy(z_score.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in candidates.collect()]


def _make_term_featurizer(terms: list[str]) -> Callable[[list[bytes]], SparseRows]:
    """Build a featurizer that sums context factors per term, with a final feature for all built-in attack words."""
    transition_table = grammar.build_attack_grammar()
    term_to_index = {term: index for index, term in enumerate(terms)}

    def get_feature_indices(word: str) -> list[int]:
        return (
            [len(terms)]
            if word in _KNOWN_ATTACK_WORDS
            else [
                term_to_index[term]
                for term in _extract_terms(word)
                if term in term_to_index
            ]
        )

    def featurize(texts: list[bytes]) -> SparseRows:
        rows = []
        for tokens, clauses in _read(
            texts, transition_table, lambda word: bool(get_feature_indices(word))
        ):
            factor_sums = Counter()
            for position, factor in (
                attack for clause in clauses for attack in clause.attacks
            ):
                factor_sums.update(
                    dict.fromkeys(get_feature_indices(tokens[position]), factor)
                )
            rows.append(sorted(factor_sums.items()))
        indices, values = (
            np.array([entry for row in rows for entry in row]).reshape(-1, 2).T
        )
        return SparseRows(
            RaggedArray(indices.astype(np.int32), np.array([len(row) for row in rows])),
            values,
        )

    return featurize
