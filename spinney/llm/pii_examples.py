"""Labelled training data for bootstrapping the PII tagger. All examples are synthetic.

The tagger only uses word shapes and cue words, so random letters and digits train it as well as real data.
Add labelled lines from your own corpus to this dataset to improve coverage.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spinney.llm.batches import to_arrow_output_schema

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: 9 is a digit, A an uppercase letter, _ a word, ^ a capitalized word, ~ a long hex string
# and ` a long alphanumeric string. Braces mark the PII span.
PII_TEMPLATES = {
    "email": (
        "{_@_._}",
        "{_._@_._}",
        "{_.99@_9._._}",
        "{_ [at] _ [dot] _}",
        "{_._(at)_._}",
        "{_ at _ dot _}",
    ),
    "ip": ("{999.99.9.999}", "{99.999.999.99}", "{999.999.99.9}", "{9.99.999.999}"),
    "card": (
        "{9999999999999999}",
        "{9999 9999 9999 9999}",
        "{9999-9999-9999-9999}",
        "{9999 999999 99999}",
    ),
    "phone": (
        "{+9 (999) 999-9999}",
        "{+99 999 9999999}",
        "{(999) 999-9999}",
        "{999-999-9999}",
        "{999.999.9999}",
        "Tel. {9999 999999}",
        "phone: {9999999999}",
        "call {999-9999}",
    ),
    "name": (
        "Mr. {^ ^}",
        "Dr {^ ^}",
        "Mrs. {^}",
        "Herr {^}",
        "Dear {^ ^},",
        "my name is {^ ^}",
        "Name: {^ ^}",
    ),
    "address": ("{99 ^ Street}", "at {999 ^ Road}", "{9999 ^ ^ Avenue}", "{9 ^ Lane}"),
    "birth_date": (
        "born {99.99.9999}",
        "born on {9999-99-99}",
        "DOB: {99/99/9999}",
        "birth: {9 ^ 9999}",
    ),
    "id_number": (
        "{999-99-9999}",
        "SSN {999999999}",
        "passport {A99999999}",
        "IBAN: {AA99999999999999999999}",
    ),
    "secret": (
        'token = "{~}"',
        'KEY = "{`}"',
        "secret={`}",
        "password: {^99_}",
        "token: {~}",
        "key={~}",
    ),
}
# Hard negatives: non-PII text that resembles PII or its cue words.
NON_PII_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "9,999",
    "9.9",
    "9.99",
    "99%",
    "$99.99",
    "version 9.9.9",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "9999-9999",
    "(9999)",
    "9 ^ 9999",
    "99 ^",
    "AA-AA 9.9.",
    "A9",
    "^ ^",
    "^ ^ ^",
    "^: ^",
    "_-_",
    "_/_",
    "_._",
    '"_"',
    '_ = "_"',
    "(_)",
    "[9]",
    "_'_",
    "https://_._._/_",
    "@_",
    "the name of",
    "the road",
    "key _",
    "call _",
    "born _",
    "account _",
    "dear _",
    "token _",
)
# Tokens that are repeated many times in a row to simulate spam.
REPEATED_TOKEN_TEMPLATES = ("A", "^", "_", "at", "AAAA", "9")
TRAILING_PUNCTUATION = ("",) * 12 + (
    ",",
    ",",
    ".",
    ".",
    ":",
    "?",
    "!!",
    " |",
    "###",
    "$$$",
    "%%%",
    "&&&",
    "***",
    "...",
)


def generate_training_examples(
    spark: SparkSession, num_lines: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` with labelled PII ``spans``, in the schema ``train_tagger`` expects."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in PII_TEMPLATES.items()
        for template in kind_templates
    ]
    rows = []
    for line_index in range(num_lines):
        text, spans = _generate_filler_text(rng), []
        if line_index % 3:
            kind, template = rng.choice(templates)
            prefix, pii_value, suffix = (
                _fill_template(part, rng) for part in re.split("[{}]", template)
            )
            text = f"{text} {prefix}".lstrip()
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(pii_value)}
            )
            text += pii_value + (suffix or rng.choice(TRAILING_PUNCTUATION))
        elif line_index % 4 == 0:
            text += (
                f" {_fill_template(rng.choice(REPEATED_TOKEN_TEMPLATES), rng)}"
                * rng.randint(2, 25)
            )
        rows.append({"text": f"{text} {_generate_filler_text(rng)}", "spans": spans})
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_output_schema(LABELLED_SCHEMA))
    )


def _generate_filler_text(rng: random.Random) -> str:
    """Generate a few non-PII words, either plain or mixed with capitalized words and hard negatives."""
    words, noise_weight = [], rng.choice([0, 1, 1])
    for _ in range(rng.randrange(10)):
        weights = {
            "_": 12,
            "at": 1,
            "^": 3 * noise_weight,
            "AAAA": 2 * noise_weight,
            rng.choice(NON_PII_TEMPLATES): 8 * noise_weight,
        }
        template = rng.choices(list(weights), list(weights.values()))[0]
        is_sentence_start = words and words[-1].endswith(".")
        words.append(
            _fill_template("^" if is_sentence_start else template, rng)
            + rng.choice(TRAILING_PUNCTUATION)
        )
    return " ".join(words)


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int = 1, max_length: int = 1) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "9": lambda: random_string(digits),
        "A": lambda: random_string(ascii_uppercase),
        "_": lambda: random_string(ascii_lowercase, 1, 8),
        "^": lambda: random_string(ascii_lowercase, 2, 8).title(),
        "~": lambda: random_string(digits + "abcdef", 24, 48),
        "`": lambda: random_string(
            digits + rng.choice([ascii_letters, ascii_uppercase]), 20, 40
        ),
    }
    return re.sub(
        r"[9_^~`]|A(?![B-Zb-z])", lambda match: generators[match[0]](), template
    )
