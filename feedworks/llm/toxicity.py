"""Toxicity scoring with a weighted lexicon.

Text is normalised to undo homoglyph and leetspeak obfuscation, and a single Aho-Corasick automaton matches all terms
and exception phrases. The weights of the terms outside any exception phrase are summed and normalised by text length.
:func:`train_lexicon` adapts a lexicon to labelled documents in any language.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_by_name
from feedworks.llm.arrays import to_code_points, map_characters, find_runs
from feedworks.llm.frames import (
    Batches,
    map_batches,
    materialize_to_storage,
    iter_text_chunks,
    make_text_udf,
    sanitize_text,
    with_struct_fields,
)
from feedworks.llm.homoglyphs import normalize_homoglyph

THRESHOLD = 0.3

# Log-odds of a text with no matching terms (the model's intercept).
_BASE_LOG_ODDS = -4.0
# A term has its full weight in a very short text, and half its weight in a text of this many words.
_HALF_WEIGHT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Terms with their log-odds weights, and exception phrases within which term matches are ignored.

    A term or phrase is one or more words. A trailing ``*`` makes the last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Abusive English terms grouped by weight, and harmless phrases that contain them.
_TERMS_BY_WEIGHT = {
    16.0: "asshole*, bastard*, bitch*, dickhead*, fuck*, motherfucker*, piece of shit, kill yourself, go to hell",
    10.0: "cretin*, dumbass*, idiot*, imbecile*, jackass*, loser, losers, moron, morons, moronic, scum, scumbag*",
    8.0: "clown, clowns, disgusting, dumb, jerk, jerks, pathetic, shit, shitty, shut up, stupid, trash, worthless",
    4.0: "crap, filthy, garbage, hate you, liar, liars, sucks, ugly, useless",
}
_ALLOWED_PHRASES = (
    "trash can*, trash bag*, trash bin*, trash collect*, trash folder, take out the trash, garbage can*, garbage bag*, "
    "garbage truck*, garbage collect*, pond scum, soap scum, clown fish, circus clown*, rodeo clown*, idiot proof, "
    "dumb luck, dumb terminal*, knee jerk, jerk chicken, clean and jerk, pathetic fallacy, winners and losers, "
    "not stupid, not an idiot, not a loser, not worthless, no stupid question*"
)
ENGLISH_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in _TERMS_BY_WEIGHT.items()
        for term in terms.split(", ")
    },
    tuple(_ALLOWED_PHRASES.split(", ")),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``toxic_terms``, the distinct contributing terms in alphabetical order.

    When several terms start at the same word, only the highest-weighted one counts; ties go to the longest term, then
    to the first in the lexicon. A symbol between letters is scored both as a letter and as a separator, and the higher
    score is used. In scripts written without spaces, each letter is treated as a word.

    A text with no matches, including a null or empty one, gets the minimum score of 0.018. Each row is scored
    independently on its full text, so ids may be null or duplicated. Empty input gives empty output, and other columns
    are preserved unless they share a name with an output column.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        _LexiconMatcher(lexicon).scores,
        "score double, toxic_terms array<string>",
    )
    return with_struct_fields(docs, score_udf(sanitize_text()))


# Maps each leetspeak digit or symbol to the letter it represents.
_LEETSPEAK_SUBSTITUTIONS = dict(zip("01345789@$!|", "oieastbgasii", strict=True))
_GAP, _SIGN, _DIGIT, _LETTER, _LONE_LETTER, _INVISIBLE = range(6)
_KIND_SHIFT = 24
_SEPARATOR = re.compile(r"""[\s"#%&'()*+,\-./:;?\[\\\]^_`{}~–—、。，]""")
_INNER_SYMBOLS = re.compile(r"[@$!|](?<=\w.)[@$!|]*+(?=\w)")
# Thai and Lao, Myanmar, Khmer, the kana and the Han ideographs, which are written without spaces.
_UNSPACED_SCRIPT_CHAR = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
_LETTER_PAIR = re.compile(f"({_UNSPACED_SCRIPT_CHAR})(?=( {_UNSPACED_SCRIPT_CHAR}))")


def _classify_character(character: str) -> int:
    """Pack a character's kind (high bits) and the lowercase letter it represents in a word (low bits) into an int."""
    if not (
        normalized := normalize_homoglyph(
            normalize_homoglyph(character)[:1].lower()[:1] or character
        )[:1]
    ):
        return _INVISIBLE << _KIND_SHIFT
    if unicodedata.category(normalized)[0] in "LM":
        kind = _LONE_LETTER if re.match(_UNSPACED_SCRIPT_CHAR, normalized) else _LETTER
    else:
        kind = (
            _DIGIT
            if normalized.isdigit()
            else _SIGN if normalized in _LEETSPEAK_SUBSTITUTIONS else _GAP
        )
    return kind << _KIND_SHIFT | ord(
        _LEETSPEAK_SUBSTITUTIONS.get(normalized, normalized)
    )


def _normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalise each text to lowercase words with a single space before, between and after them.

    Digits and symbols are treated as letters in any word that contains a real letter, except for trailing symbols,
    which are treated as punctuation.
    """
    if len(texts) == 1:
        return [
            " "
            + "".join(
                _normalize_batch([chunk])[0][1:]
                for chunk in iter_text_chunks(texts[0], _SEPARATOR)
            )
        ]
    return _normalize_batch(texts)


def _normalize_batch(texts: Sequence[str]) -> list[str]:
    padded = [f" {unicodedata.normalize('NFC', text)} " for text in texts]
    codes = map_characters(to_code_points("".join(padded)), _classify_character)
    is_text_start = np.zeros(len(codes), bool)
    is_text_start[np.cumsum([0, *map(len, padded)])[:-1]] = True
    is_visible = codes < _INVISIBLE << _KIND_SHIFT
    codes = codes[is_visible]
    is_text_start = is_text_start[is_visible]
    kinds = (codes >> _KIND_SHIFT).astype(np.uint8)

    # Only the few runs of digits and symbols need their neighbouring characters checked.
    ambiguous_indices = ((kinds == _SIGN) | (kinds == _DIGIT)).nonzero()[0]
    before, after = _nearest_unselected_indices(ambiguous_indices)
    kinds[ambiguous_indices[(kinds[before] == _GAP) & (kinds[after] == _GAP)]] = _GAP
    symbol_indices = ambiguous_indices[kinds[ambiguous_indices] == _SIGN]
    kinds[
        symbol_indices[kinds[_nearest_unselected_indices(symbol_indices)[1]] == _GAP]
    ] = _GAP

    in_word = kinds != _GAP
    letters = np.where(in_word, codes & ((1 << _KIND_SHIFT) - 1), ord(" "))
    letters[is_text_start] = ord("\n")
    follows_word = np.roll(in_word, 1)
    is_unspaced_script = kinds == _LONE_LETTER
    keep_mask = in_word | follows_word | is_text_start
    letters = letters[keep_mask]
    if is_unspaced_script.any():
        needs_space = (
            in_word
            & follows_word
            & (is_unspaced_script | np.roll(is_unspaced_script, 1))
        )
        letters = np.insert(letters, needs_space[keep_mask].nonzero()[0], ord(" "))
    joined = letters.tobytes().decode("utf-32-le")
    return [f" {words}" for words in joined.split("\n")[1:]]


def _nearest_unselected_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``indices``, return the nearest index on either side that is not in ``indices``."""
    starts, lengths = find_runs(indices - np.arange(len(indices)))
    return np.repeat(indices[starts] - 1, lengths), np.repeat(
        indices[starts] + lengths, lengths
    )


def _normalize_confusables(text: str) -> str:
    # "1" and "|" can represent either i or l, so the automaton treats the two letters as the same.
    return text.replace("l", "i")


class _LexiconMatcher:
    """A lexicon compiled into an Aho-Corasick automaton that matches normalised text."""

    def __init__(self, lexicon: Lexicon):
        self.terms = list(lexicon.weights)
        self.weights = list(lexicon.weights.values())
        term_ids = sorted(
            range(len(self.terms)),
            key=lambda term_id: (self.weights[term_id], -term_id),
        )
        phrases = [*(self.terms[term_id] for term_id in term_ids), *lexicon.exceptions]
        term_ids += [None] * len(lexicon.exceptions)
        self.automaton = ahocorasick.Automaton()
        for term_id, phrase, normalized in zip(
            term_ids, phrases, _normalize_texts(phrases), strict=True
        ):
            pattern = _normalize_confusables(
                normalized.rstrip() if phrase.endswith("*") else normalized
            )
            if pattern.strip():
                self.automaton.add_word(
                    pattern, (term_id, len(pattern), len(pattern.rstrip()))
                )
        self.automaton.make_automaton()

    def hits(self, normalized: str) -> Iterator[int]:
        """Yield the id of the highest-weighted term starting at each word, ignoring matches in exception phrases."""
        matches = (
            self.automaton.iter(_normalize_confusables(normalized))
            if len(self.automaton)
            else ()
        )
        sorted_matches = sorted(
            (
                end - length,
                -np.inf if term_id is None else -self.weights[term_id],
                -span,
                term_id is not None,
                term_id or 0,
            )
            for end, (term_id, length, span) in matches
        )
        exception_end, last_hit_start = -1, None
        for start, _, negated_span, is_term, term_id in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, start - negated_span)
            elif start - negated_span > exception_end and start != last_hit_start:
                last_hit_start = start
                yield term_id

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, raw_texts = [], texts.to_pylist()
        for text, normalized in zip(
            raw_texts, _normalize_texts(raw_texts), strict=True
        ):
            split_variants = (
                _normalize_texts([_INNER_SYMBOLS.sub(" ", text)])
                if _INNER_SYMBOLS.search(text)
                else []
            )
            rows.append(max(map(self._verdict, [normalized, *split_variants])))
        return pa.array(
            rows,
            pa.struct({"score": pa.float64(), "toxic_terms": pa.list_(pa.string())}),
        )

    def folded_with_scores(self, texts: pa.Array) -> pa.Array:
        rows = [
            (normalized, self._score(normalized, self.hits(normalized)))
            for normalized in _normalize_texts(texts.to_pylist())
        ]
        return pa.array(
            rows, pa.struct({"folded": pa.string(), "base_score": pa.float64()})
        )

    def _verdict(self, normalized: str) -> tuple[float, list[str]]:
        term_ids = list(self.hits(normalized))
        return self._score(normalized, term_ids), sorted(
            {self.terms[term_id] for term_id in term_ids}
        )

    def _score(self, normalized: str, term_ids: Iterable[int]) -> float:
        log_odds = _BASE_LOG_ODDS + _length_factor(normalized) * sum(
            self.weights[term_id] for term_id in term_ids
        )
        return 1 / (1 + np.exp(-log_odds))

    def features(self, normalized_texts: pa.Array) -> pa.Array:
        """Return sparse features for each text: the matched term ids and their length-normalised counts."""
        rows = []
        for normalized in normalized_texts.to_pylist():
            factor = _length_factor(normalized)
            rows.append(
                [
                    (term_id, count * factor)
                    for term_id, count in Counter(self.hits(normalized)).items()
                ]
            )
        return pa.array(
            rows, pa.list_(pa.struct({"term": pa.int32(), "value": pa.float64()}))
        )


def _length_factor(normalized: str) -> float:
    return _HALF_WEIGHT_WORDS / (_HALF_WEIGHT_WORDS + normalized.count(" ") - 1)


_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Abusive terms tend to repeat, so texts containing a term at least two or three times are also counted separately.
_MAX_TERM_FREQUENCY = 3
# A candidate must be at least this many times as common in toxic texts, and pass a G-test at about p = 0.0001.
_MIN_LIFT = 8
_MIN_G_STATISTIC = 15
_L2_PENALTY = 0.01
_TRAINING_STEPS = 500


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_LEXICON,
    examples_per_label: int = 10_000,
) -> Lexicon:
    """Extend and reweight ``base`` from labelled documents. ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``examples_per_label`` documents per label are sampled by id hash, and identical texts are deduplicated.
    Words and stems that are overrepresented in the toxic texts missed by ``base`` are added as terms, and all weights
    are fitted by logistic regression. If either label has no examples, ``base`` is returned unchanged.
    """
    examples = materialize_to_storage(
        _sample_training_examples(docs, labels, base, examples_per_label)
    )
    if examples.select("toxic").distinct().count() < 2:
        return base
    clean_or_missed = examples.filter(f"not toxic or base_score < {THRESHOLD}")
    candidates = [
        term
        for term in _select_toxic_terms(clean_or_missed)
        if term not in base.weights
    ]
    # During fitting, a word is attributed to a matching base term, or else to the most significant matching candidate.
    extended_lexicon = replace(
        base,
        weights={
            **base.weights,
            **{term: -rank for rank, term in enumerate(candidates)},
        },
    )
    features_udf = make_text_udf(
        docs.sparkSession,
        _LexiconMatcher(extended_lexicon).features,
        "array<struct<term: int, value: double>>",
    )
    training_table = (
        examples.select("draw", "toxic", features_udf("folded").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    weights = _fit_weights(
        training_table, prior=np.maximum(list(extended_lexicon.weights.values()), 0.0)
    )
    return replace(
        base,
        weights={
            term: weight
            for term, weight in zip(extended_lexicon.weights, weights.tolist())
            if weight
        },
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, base: Lexicon, examples_per_label: int
) -> DataFrame:
    valid_labels = labels.filter("toxic in (0, 1) and doc_id is not null").selectExpr(
        "doc_id", "toxic = 1 as toxic"
    )
    ids_by_label = (valid_labels.filter("toxic"), valid_labels.filter("not toxic"))
    sampled_ids = union_by_name(
        ids.orderBy(F.xxhash64("doc_id")).limit(examples_per_label)
        for ids in ids_by_label
    )
    normalize_udf = make_text_udf(
        docs.sparkSession,
        _LexiconMatcher(base).folded_with_scores,
        "folded string, base_score double",
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    distinct_texts = texts.select("toxic", "text").distinct()
    return with_struct_fields(
        distinct_texts.withColumn("draw", F.xxhash64("toxic", "text")),
        normalize_udf("text"),
    ).drop("text")


def _count_terms(batches: Batches) -> Batches:
    """Count, per batch and label, the ``texts`` in which each term has a frequency of at least ``times``.

    A term is a word, a stem, or a character bigram in a script written without spaces.
    """
    schema = pa.schema(
        {
            "term": pa.string(),
            "times": pa.int32(),
            "toxic": pa.bool_(),
            "texts": pa.int64(),
        }
    )
    for batch in batches:
        doc_freqs = defaultdict(Counter)
        for toxic, normalized in zip(
            batch["toxic"].to_pylist(), batch["folded"].to_pylist(), strict=True
        ):
            term_freqs = Counter(
                bigram[1] + bigram[2] for bigram in _LETTER_PAIR.finditer(normalized)
            )
            for chunk in iter_text_chunks(normalized, _SEPARATOR):
                words = chunk.split()
                term_freqs.update(words)
                term_freqs.update(
                    [
                        f"{word[:length]}*"
                        for length in _STEM_LENGTHS
                        for word in words
                        if len(word) >= length
                    ]
                )
            terms = term_freqs.keys()
            for min_freq in range(1, _MAX_TERM_FREQUENCY + 1):
                doc_freqs[min_freq, toxic].update(terms)
                terms = [term for term in terms if term_freqs[term] > min_freq]
        for (min_freq, toxic), counter in doc_freqs.items():
            constant_columns = ([value] * len(counter) for value in (min_freq, toxic))
            yield pa.record_batch(
                [list(counter), *constant_columns, list(counter.values())],
                schema=schema,
            )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems that are overrepresented in toxic examples, most significant first."""
    num_toxic, num_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(not toxic)"
    ).first()
    if not num_toxic:
        return []
    schema = "term string, times int, toxic boolean, texts bigint"
    grouped_counts = map_batches(
        examples.select("toxic", "folded"), _count_terms, schema
    ).groupBy("term", "times")
    contingency = grouped_counts.agg(
        F.expr("sum(if(toxic, texts, 0)) as a"), F.expr("sum(if(toxic, 0, texts)) as b")
    )
    pooled_rate = f"((a + b) / {num_toxic + num_clean})"
    cells = [("a", num_toxic, pooled_rate), ("b", num_clean, pooled_rate)]
    cells += [
        (f"({num_toxic} - a)", num_toxic, f"(1 - {pooled_rate})"),
        (f"({num_clean} - b)", num_clean, f"(1 - {pooled_rate})"),
    ]
    g_statistic = " + ".join(
        f"if({observed} = 0, 0, 2 * {observed} * ln({observed} / ({total} * {rate})))"
        for observed, total, rate in cells
    )
    high_lift = contingency.filter(
        f"a * {num_clean} >= {_MIN_LIFT} * b * {num_toxic}"
    ).selectExpr("term", f"{g_statistic} as g")
    significant = (
        high_lift.filter(F.col("g") >= _MIN_G_STATISTIC)
        .groupBy("term")
        .agg(F.max("g").alias("g"))
    )
    return [
        row.term
        for row in significant.orderBy(
            F.desc("g"), F.desc(F.length("term")), "term"
        ).collect()
    ]


def _fit_weights(examples: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit non-negative logistic regression weights with projected Adam, L2-regularised towards ``prior``."""
    features = examples["features"].combine_chunks()
    row_indices = features.value_parent_indices().to_numpy()
    term_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    labels = examples["toxic"].to_numpy()
    weights = prior
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        log_odds = _BASE_LOG_ODDS + np.bincount(
            row_indices, weights[term_ids] * values, len(labels)
        )
        errors = 1 / (1 + np.exp(-log_odds)) - labels
        gradient = np.bincount(
            term_ids, errors[row_indices] * values, len(prior)
        ) + _L2_PENALTY * (weights - prior)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights = np.maximum(
            weights
            - 0.2
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9),
            0,
        )
    return weights.round(2)
