"""Synthetic labelled findings to bootstrap the secret scanner until a team has reviewed findings of its own.

Credentials and common false positives are inserted into templates of their typical syntax, with surrounding text and
paths taken from the corpus. All values are synthetic, seeded by a hash of the document id; none is a real credential.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import string_array_literal
from feedworks.llm.frames import materialize_to_storage
from feedworks.llm.secret_scan import CONTEXT_CHARACTERS, DICTIONARY

MAX_HOST_DOCUMENTS = 300

# Possible substitutions for each template slot.
_TEMPLATE_SLOTS = {
    "secret": "token api_key apiKey secret client_secret access_token AUTH_TOKEN SECRET_KEY X-Api-Key password".split(),
    "password": "password PASSWORD db_passwd pwd passphrase userPassword smtp.password DB_PASS".split(),
    "harmless": "commit sha256 md5 checksum digest etag request_id uuid revision public_key order".split(),
    "neutral": "name title host class mode file author language status note port user timeout".split(),
    "setting": "max_tokens key sort_key auth token_type password_length Authorization secret_name keyword".split(),
    "is": ["=", " = ", ": ", '": ', "          = ", ":         "],
    "quote": ["", '"', "'"],
    "header": [
        "Authorization: Bearer",
        "Bearer",
        "Authorization: Basic",
        '"Authorization": "Token',
    ],
    "scheme": ["https", "postgres", "mysql", "redis", "amqp", "mongodb+srv", "ftp"],
    "remark": ["", "# dummy", "(example)"],
}
_PATHS = "src/app.py lib/client.js conf/prod.yaml deploy/.env notes.txt"
_EXAMPLE_PATHS = (
    "tests/test_login.py docs/examples/setup.md fixtures/users.json samples/config.yaml"
)

# Each entry is (template, secret value kinds, non-secret value kinds); "…" marks where the value goes.
_RANDOM_KINDS = "hexadecimal encoded alphanumeric branded signed"
_PLACEHOLDER_KINDS = "placeholder reference keyword"
_TEMPLATES = [
    (
        "<secret><is><quote>…<quote>",
        f"{_RANDOM_KINDS} access_key number password",
        f"{_PLACEHOLDER_KINDS} identifier",
    ),
    ("<secret> …", _RANDOM_KINDS, "identifier compound"),
    (
        "<password><is><quote>…<quote>",
        "password weak short jumbled alphanumeric",
        _PLACEHOLDER_KINDS,
    ),
    ('<password><is>"…"', "jumbled phrase", ""),
    ("<header> …", _RANDOM_KINDS, "placeholder"),
    (
        "<scheme>://<neutral>:…@<neutral>.example",
        "password weak short alphanumeric hexadecimal",
        _PLACEHOLDER_KINDS,
    ),
    ("<scheme>://…:<neutral>@<neutral>.example", "branded hexadecimal", ""),
    ("<scheme>://<neutral>.example:…/<neutral>", "", "count"),
    ("<key_id>:…", "encoded alphanumeric", ""),
    ("…:<key_id>", "access_key branded", "identifier"),
    ("…<is><quote>", "", "identifier compound"),
    ("<harmless><is><quote>…<quote>", "", "hexadecimal encoded uuid number count"),
    ("<harmless> …", "", "hexadecimal uuid number"),
    (
        "<neutral><is><quote>…<quote>",
        "branded access_key",
        "identifier word count keyword phrase weak",
    ),
    ("<setting><is><quote>…<quote>", "", "word count keyword"),
    (
        "…",
        "branded access_key signed",
        "checksum uuid number identifier shouted compound",
    ),
]
_EXAMPLE_TEMPLATE = "<secret><is><quote>…<quote> <remark>"


def generate_labelled_findings(
    docs: DataFrame, path_col: str = "source", max_docs: int = MAX_HOST_DOCUMENTS
) -> DataFrame:
    """Generate one finding per template and value kind for each of up to ``max_docs`` documents.

    Returns the columns ``path, before, value, after, is_secret``. Documents are sampled by a hash of their id.
    Documents with null text are skipped, and empty input produces no findings.
    """
    sampler = _SeededSampler()
    context_chars = CONTEXT_CHARACTERS
    excerpt = F.expr(
        f"substring(text, greatest(length(text) div 2 - {context_chars}, 1), {2 * context_chars}) as prose"
    )
    seed_docs = docs.select(
        F.xxhash64("doc_id").alias("seed"), F.col(path_col).alias("source"), excerpt
    ).dropna(subset="prose")
    finding_specs = [
        f"{template}\t{kind}\t{is_secret}"
        for template, *kinds_by_label in _TEMPLATES
        for is_secret, kinds in zip((True, False), kinds_by_label, strict=True)
        for kind in kinds.split()
    ]
    finding_specs += [
        f"{_EXAMPLE_TEMPLATE}\t{kind}\tFalse"
        for kind in ("hexadecimal", "alphanumeric")
    ]
    # Materialize right after the limit to get a per-task top-k. With more steps on top, one task would sort all rows.
    findings = (
        _with_synthetic_values(
            materialize_to_storage(seed_docs.orderBy("seed").limit(max_docs)), sampler
        )
        .withColumn("kind", F.explode(string_array_literal(finding_specs)))
        .withColumn("kind", F.split("kind", "\t"))
    )

    rendered = F.replace(
        F.col("kind")[0], F.lit("<key_id>"), F.col("values")["access_key"]
    )
    for slot, options in _TEMPLATE_SLOTS.items():
        replacement = F.element_at(
            string_array_literal(options),
            F.expr(sampler.between(1, len(options), "kind")),
        )
        rendered = F.replace(rendered, F.lit(f"<{slot}>"), replacement)
    default_path = sampler.one_of("source", sampler.word(_PATHS, "kind"), by="kind")
    return findings.withColumn("around", F.split(rendered, "…")).selectExpr(
        f"if(kind[0] = '{_EXAMPLE_TEMPLATE}', {sampler.word(_EXAMPLE_PATHS, 'kind')}, {default_path}) as path",
        f"right(left(prose, {context_chars}) || ' ' || around[0], {context_chars}) as before",
        "values[kind[1]] as value",
        f"left(around[1] || ' ' || substring(prose, {context_chars + 1}), {context_chars}) as after",
        "boolean(kind[2]) as is_secret",
    )


def _with_synthetic_values(seed_docs: DataFrame, sampler: _SeededSampler) -> DataFrame:
    """Add a ``values`` column that maps each value kind to a synthetic value."""
    base_exprs = {
        "digits16": "sha2(string(seed), 256)",
        "digits64": "base64(unhex(sha2(string(seed), 384)))",
        "digits62": "translate(base64(unhex(sha2(string(~seed), 384))), '+/', 'Qz')",
        "digits10": "translate(sha2(string(seed), 512), 'abcdef', '')",
        "letters": "lower(regexp_replace(prose, '[^A-Za-z]', ''))",
        "words": f"transform(sequence(1, {sampler.between(3, 5)}), place -> {sampler.word(' '.join(DICTIONARY), 'place')})",
    }
    word = sampler.one_of("letters", "initcap(letters)")
    value_exprs = {
        "hexadecimal": sampler.start_of(
            sampler.one_of("digits16", "digits16", "upper(digits16)"), 12, 64
        ),
        "encoded": sampler.start_of("digits64", 20, 64),
        "alphanumeric": sampler.start_of("digits62", 12, 48),
        "branded": f"{sampler.word('AIza ghp_ sk_live_ glpat- npm_ hf_ xoxb-')} || {sampler.start_of('digits62', 20, 36)}",
        "signed": "concat_ws('.', 'eyJ' || left(digits62, 20), 'eyJ' || right(digits62, 40), reverse(digits62))",
        "access_key": "'AKIA' || upper(left(translate(digits62, '0189', 'jqxz'), 16))",
        "password": f"initcap(words[0]) || {sampler.word('! # % & * _ 7')} || {sampler.start_of('digits62', 4, 10)}",
        "weak": f"{sampler.start_of(word, 3, 9)} || {sampler.start_of('digits10', 0, 4)} || {sampler.start_of('chr(33)', 0, 1)}",
        "short": sampler.start_of(sampler.one_of("digits62", "digits10"), 3, 5),
        "jumbled": f"translate({sampler.start_of('digits62', 6, 16)}, 'ABCDEFGHIJKL', '()!#%&*^~?@$')",
        "phrase": sampler.start_of("trim(prose)", 12, 32),
        "checksum": sampler.start_of("digits16", 32, 64),
        "uuid": "regexp_replace(left(digits16, 32), '(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5')",
        "number": sampler.start_of("digits10", 16, 20),
        "count": sampler.start_of("digits10", 1, 5),
        "identifier": sampler.one_of(
            "replace(initcap(array_join(words, ' ')), ' ')",
            "upper(array_join(words, '_'))",
            f"array_join(words, {sampler.word('_ - / .')})",
        ),
        "shouted": sampler.start_of("upper(letters)", 16, 28),
        "compound": f"overlay({sampler.start_of('letters', 16, 30)} placing '-' from 8)",
        "word": sampler.start_of(word, 1, 12),
        "keyword": sampler.word("true false null None Bearer Basic required string"),
        "placeholder": sampler.one_of(
            f"repeat({sampler.word('x * 0')}, {sampler.between(8, 40)})",
            "'your_' || words[0] || '_key_here'",
            "upper('your_' || words[0] || '_token')",
        ),
        "reference": f"format_string({sampler.word('$%S %%(%s)s <%s> {{%s}} os.environ.%s config.%s get_%s')}, words[0])",
    }
    map_entries = ", ".join(f"'{kind}', {expr}" for kind, expr in value_exprs.items())
    base_df = seed_docs.selectExpr(
        "*", *(f"{expr} as {name}" for name, expr in base_exprs.items())
    )
    return base_df.selectExpr(*seed_docs.columns, f"map({map_entries}) as values")


class _SeededSampler:
    """Build SQL for independent pseudo-random choices, determined by a row's ``seed`` and an optional ``by`` column."""

    def __init__(self):
        self._numbers = itertools.count()

    def between(self, low: int, high: int, by: str = "0") -> str:
        return f"int({low} + pmod(xxhash64(seed, {by}, {next(self._numbers)}), {high - low + 1}))"

    def one_of(self, *options: str, by: str = "0") -> str:
        return f"elt({self.between(1, len(options), by)}, {', '.join(options)})"

    def word(self, words: str, by: str = "0") -> str:
        return f"element_at(split('{words}', ' '), {self.between(1, len(words.split()), by)})"

    def start_of(self, expr: str, min_length: int, max_length: int) -> str:
        return f"left({expr}, {self.between(min_length, max_length)})"
