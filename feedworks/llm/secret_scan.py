"""A scanner for keys, tokens and passwords, whose false positives a random forest removes.

One broad pattern finds candidates. The forest judges each by its length, its character transitions, how much of it
is dictionary words, the path of its document and the words around it. It is trained on labelled findings and then
compiled into a SQL expression, so a scan runs on built-in functions alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import filter_without_pushdown
from feedworks.llm.frames import materialize_to_storage, sanitize_text

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40

# Words of which identifiers and placeholders are commonly made.
DICTIONARY = tuple("""
    access account action admin api app array auth base buffer build cache change check class client code config
    connect content context control count create data date default delete dummy element enable enter env error event
    example factory false field file filter format function get group handler header here host http image index input
    insert instance item key length level list load local log manager max message method model module name node none
    null number object option output page param pass path place pool port private process project provider public
    query read record replace request response result sample secret server service session set size source start
    state status store string system table test text the time token true type update url user valid value version
    view word write your
    """.split())

# The password in a URL; a quoted or a bare value after "=" or ":"; or a long token that is more than a plain word.
_TOKEN_CHAR = r"[A-Za-z0-9_+/\-]"
_UNQUOTED_VALUE = r"(?:[!#$%*+\-./0-9?-Z^_a-z~\pL]++|&(?!\w++=))"
_AUTH_SCHEME = "(?i:bearer|basic|token) "
_CANDIDATE = (
    r"(://(?![\w-]{16})[^\s:/@]*+:)([^\s/]+)(?=@)"
    rf"""|([=:][=>]?+[ \t]*+(["'])?+)(?!(?:[a-z+]++:)?//|{_AUTH_SCHEME})"""
    rf"""((?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|{_UNQUOTED_VALUE}++(?:[()\[\]{{}}|]++{_UNQUOTED_VALUE}++)*+=*+)"""
    rf"|(?<![\pL0-9_+/\-])(?={_TOKEN_CHAR}{{16}})(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR}))"
    rf"(/*+)({_TOKEN_CHAR}++(?:\.{_TOKEN_CHAR}{{8,}}+)*+(?:==?+(?![\w\"']))?+)(?!\pL)"
)
_DELIMITER = "\0"
_DELIMITED_REPLACEMENT = f"$1$3$6{_DELIMITER}$2$5$7{_DELIMITER}"

# The beginnings of well-known kinds of keys, and words that speak for or against a secret nearby.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|npm_|hf_|eyJ"
_SECRET_WORDS = "secret|token|passw|pwd|key|credential|auth|bearer"
_PASSWORD_WORDS = "pass|password|passwd|passphrase|pwd"
_KEYWORDS = (
    "true|false|null|none|nil|yes|no|on|off|bearer|basic|required|optional|string|str"
)
_NON_SECRET_WORDS = "commit|sha|md5|checksum|digest|hash|etag|uuid|id|version|revision|order|number|public"
_EXAMPLE_WORDS = "example|sample|dummy|fake|placeholder|test|mock|fixture"


@dataclass(frozen=True)
class SecretModel:
    """The trees of a forest as SQL expressions over the features, and the dictionary that it was trained with."""

    trees: Sequence[str]
    dictionary: Sequence[str] = DICTIONARY


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row ``doc_id, path, start, end, value, before, after`` for every string that might be a secret.

    Offsets count code points, and ``end`` is exclusive. ``before`` and ``after`` are the neighbouring characters, up
    to the next candidate but one. A null or empty text has no candidates; the id and the path may be null. Rows that
    are equal in id, path and text give their candidates once. Texts are searched whole, other columns are ignored, and
    an empty table gives no rows.
    """
    marked = F.regexp_replace(
        F.replace(sanitize_text(), F.lit(_DELIMITER), F.lit(" ")),
        _CANDIDATE,
        _DELIMITED_REPLACEMENT,
    )
    pieces = docs.select(
        "doc_id",
        F.col(path).alias("path"),
        F.xxhash64("text").alias("digest"),
        F.split(marked, _DELIMITER).alias("parts"),
    )

    def neighbours(side: str, steps: Sequence[int]) -> str:
        parts = ", ".join(
            f"{side}(get(parts, place + {step}), {CONTEXT_CHARACTERS})"
            for step in steps
        )
        return f"{side}(concat_ws('', {parts}), {CONTEXT_CHARACTERS})"

    candidate = f"""named_struct(
        'place', place, 'value', parts[place], 'advance', length(parts[place - 1]) + length(parts[place]),
        'before', {neighbours("right", (-3, -2, -1))}, 'after', {neighbours("left", (1, 2, 3))}
    )"""
    places = "if(size(parts) > 1, sequence(1, size(parts) - 2, 2), null)"
    found = pieces.selectExpr(
        "doc_id", "path", "digest", f"inline(transform({places}, place -> {candidate}))"
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "digest").orderBy("place")
    )
    placed = (
        found.distinct()
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("value"))
    )
    return placed.select("doc_id", "path", "start", "end", "value", "before", "after")


def fit(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 20,
    depth: int = 12,
    max_findings: int = 100_000,
) -> SecretModel:
    """Train on labelled candidates ``path, value, before, after`` with the verdict ``is_secret``.

    Rows without a value or a verdict are ignored. Of more than ``max_findings`` rows, a hash picks that many. Without
    any, the model knows no false positive and takes every candidate for a secret.
    """
    labelled = findings.select(
        "path",
        "value",
        "before",
        "after",
        F.col("is_secret").cast("double").alias("label"),
    )
    labelled = labelled.dropna(subset=["value", "label"])
    features = _build_features(dictionary)
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    examples = materialize_to_storage(
        sample.withColumns(features).select("label", *features)
    )
    if examples.isEmpty():
        return SecretModel(["1.0D"], dictionary)
    # On labels 0 and 1 a regression tree splits as a classification tree does, and its leaves are probabilities.
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=4, seed=1
    )
    model = forest.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            examples
        )
    )
    lines = (line.strip() for line in model.toDebugString.splitlines())
    return SecretModel(
        [
            _tree_to_sql(lines, list(features))
            for line in lines
            if line.startswith("Tree")
        ],
        dictionary,
    )


def score_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the forest's probability of a secret, and ``is_secret``, true from ``threshold`` on."""
    features = _build_features(model.dictionary)
    packed = candidates.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in features.items()),
    )
    # Outside generated code, which this many branches would make too long to be compiled.
    votes = (
        f"aggregate(array({', '.join(model.trees)}), 0D, (total, vote) -> total + vote)"
    )
    scored = packed.select(
        "row", F.round(F.expr(votes) / len(model.trees), 6).alias("score")
    )
    row = (
        F.col("row")
        .withField("score", F.col("score"))
        .withField("is_secret", F.col("score") >= threshold)
    )
    return scored.select(row.alias("row")).select("row.*")


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The candidates that the forest takes for secrets, with their ``score``; see :func:`find_candidates`."""
    scored = score_candidates(find_candidates(docs, path), model, threshold)
    return filter_without_pushdown(scored, F.col("is_secret")).drop("is_secret")


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))
    path, before, after = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("path", "before", "after")
    )
    words = "|".join(
        map(re.escape, sorted(map(str.lower, dictionary), key=len, reverse=True))
    )

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "characters": length,
        "distinct_characters": F.size(F.array_distinct(F.split(value, ""))),
        "digit_share": share("[0-9]"),
        "capital_share": share("[A-Z]"),
        "sign_share": share("[^A-Za-z0-9]"),
        "digit_transitions": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": share(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repetitions": share(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), words, "")) / length,
        "has_key_prefix": value.rlike(f"^(?:{_KEY_PREFIXES})"),
        "in_example_path": path.rlike(f"(?<![a-z])(?:{_EXAMPLE_WORDS})s?(?![a-z])"),
        "in_settings_path": path.rlike(
            r"conf|settings|deploy|\.(?:env|ini|ya?ml|toml|properties)$"
        ),
        "is_keyword": value.rlike(f"(?i)^(?:{_KEYWORDS})$"),
        "is_reference": value.rlike(
            r"^(?:\$[{(A-Z]|[<{]|%\()|^[A-Za-z_]+(?:\.[A-Za-z_]+)+$"
        ),
        "is_name": after.rlike("^[\"']?[ \t]*[=:]"),
        "is_login_in_url": before.rlike(r"://[^\s/]*$")
        & after.rlike(r"^(?::[^\s/]*)?@"),
        "follows_key_id": before.rlike(r"(?<![\w-])[a-z0-9]{16,}:$"),
        "follows_scheme": before.rlike(f"{_AUTH_SCHEME}$"),
        "named_as_password": before.rlike(rf"(?:{_PASSWORD_WORDS})\W*$"),
        "is_assigned": before.rlike("[=:][ \t]*[\"']?$"),
        "named_as_secret": before.rlike(rf"(?:{_SECRET_WORDS})\w*\W*$"),
        "named_as_harmless": before.rlike(
            rf"(?<![a-z])(?:{_NON_SECRET_WORDS})(?![a-z])\w*\W*$"
        ),
        "near_secret_word": F.concat_ws(" ", before, after).rlike(_SECRET_WORDS),
        "near_example_word": F.concat_ws(" ", before, after).rlike(
            rf"(?<![a-z.@])(?:{_EXAMPLE_WORDS})(?![a-z])"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], features: Sequence[str]) -> str:
    """Read one subtree from a model's description, where a split is ``If``, a subtree, ``Else`` and a subtree."""
    line = next(lines)
    if line.startswith("Predict"):
        return f"{line.split()[1]}D"
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_to_sql(lines, features)
    next(lines)
    return f"if({features[int(feature)]} <= {bound}D, {low}, {_tree_to_sql(lines, features)})"
