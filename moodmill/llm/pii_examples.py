"""Synthetic training data for PII detection: fake values and hard negatives among real words."""

import re
from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, regexp_extract_all, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm.pii_patterns import Span, luhn_sum

_EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string, start:int, end:int>>"
_LINES_PER_TASK = 5000
_WORDS_PER_TEXT = 50
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
_INTRODUCTIONS = ("My name is", "her name is", "Name:", "Dear", "signed by", "Regards,")
_FILLERS = (
    "the",
    "of",
    "and",
    "at",
    "on",
    "is",
    "was",
    "call",
    "see",
    "from",
    "We",
    "It",
)

# Templates for each kind of PII. `_fill_placeholder` expands # to a digit and {name} to a value.
_VALUE_TEMPLATES = {
    "email": (
        "{word}@{word}.{tld}",
        "{word}.{word}@{word}.{tld}",
        "{word}.##@{word}#.{word}.{tld}",
        "{word}_{word}##@{word}.{word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} [at] {word} [dot] {tld}",
        "{word}(at){word}.{tld}",
        "{word}.{word}(at){word}.{tld}",
        "{word} at {word} dot {tld}",
        "{word} dot {word} at {word} dot {tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "2###:{hex}::{hex}:{hex}",
    ),
    "card": ("{card}",),
    "phone": (
        "+# (###) ###-####",
        "+# ### ### ####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "secret": ("{key}",),
    "password": ("{word}", "{word}{word}", "{word}##", "{Word}{Word}", "{Word}####"),
    "name": ("{Word}", "{Word} {Word}"),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
}
# (prefix, suffix) context for kinds of PII that cannot be identified by format alone.
_VALUE_CONTEXTS = {
    "secret": (
        ('token = "', '"'),
        ("api_key=", ""),
        ("secret: ", ""),
        ("Bearer ", ""),
    ),
    "password": (
        ("password: ", ""),
        ("Password: ", ""),
        ("password = '", "'"),
        ("pwd=", ""),
    ),
    "name": (
        *((f"{title}{dot} ", "") for title in _TITLES for dot in ("", ".")),
        *((f"{introduction} ", "") for introduction in 2 * _INTRODUCTIONS),
    ),
}
# Values that resemble PII but should not be flagged.
_HARD_NEGATIVE_TEMPLATES = (
    "{word} is {Word}",
    "{word} is {Word} {Word}",
    "{word} by {Word} {Word}",
    "{word}. {Word} {word} {word}",
    "{word} at {word} {word}",
    "the password {word}",
    "{Word}{Word}",
    "{word}. {Word}{Word}",
    "{Word}####",
    "{number}",
    "{number}, {number} and {number}",
    "{number} {number} {number} {number}",
    "{number} {Word} {Word}",
    "{number}-{number}",
    "({number})",
    "20##-0#-1#",
    "##/##/19##",
    "##.##.20##",
    "##:##",
    "##:##:##",
    "$#,###.##",
    "###,###,###",
    "+#.#%",
    "{Word} #.#",
    "version #.#.##",
    "3##.{byte}.4##.{byte}",
    "ISBN 978-#-###-#####-#",
    "{wrong_card}",
    "{word}##",
    "commit {key}",
    "{key}",
    "@{word}",
    "{number} @ $#.##",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
_STREET_SUFFIXES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
)


def generate_synthetic_examples(
    docs: DataFrame, n_lines: int = 8000, n_words: int = 25_000
) -> DataFrame:
    """Generate (text, spans) rows: short lines of labelled values among words from `docs` (text).

    At most `n_words` words are sampled from anywhere in the texts. Half of the values are hard
    negatives, such as dates, prices and numbers that fail the Luhn check, and have no span.
    """
    words = [
        *_FILLERS,
        *(word for word in _sample_words(docs, n_words) if word not in _TITLES),
    ]
    schema = to_arrow_schema(StructType.fromDDL(_EXAMPLE_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = (
                generate_synthetic_line(Random(seed), words)
                for seed in batch["id"].to_pylist()
            )
            yield pa.record_batch(list(zip(*lines, strict=True)), schema=schema)

    seeds = docs.sparkSession.range(
        n_lines, numPartitions=1 + (n_lines - 1) // _LINES_PER_TASK
    )
    return seeds.mapInArrow(generate_batches, _EXAMPLE_SCHEMA)


def _sample_words(docs: DataFrame, n_words: int) -> list[str]:
    """Sample up to `n_words` words from `docs`.

    Texts are sampled first, so only about one text is tokenized per `_WORDS_PER_TEXT` words needed.
    """
    fraction = n_words / _WORDS_PER_TEXT / max(docs.count(), 1)
    keyed = docs.select("text", xxhash64("text").alias("key"))
    plain_words = regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,30}(?!\S)"), 0)
    sampled = keyed.where(col("key") / 2.0**64 + 0.5 <= fraction)
    words = sampled.select("key", posexplode(plain_words))
    return [
        row.col
        for row in words.orderBy(xxhash64("key", "pos")).limit(n_words).collect()
    ]


def generate_synthetic_line(
    rng: Random, words: Sequence[str]
) -> tuple[str, list[Span]]:
    """Return a line with one or two synthetic values among a few words, and its PII spans."""
    text, spans = "", []
    for _ in range(rng.choice((1, 1, 1, 2))):
        text += "".join(f"{_random_word(rng, words)} " for _ in range(rng.randrange(4)))
        kind = rng.choice(list(_VALUE_TEMPLATES)) if rng.random() < 0.5 else None
        prefix, suffix = rng.choice(_VALUE_CONTEXTS.get(kind, [("", "")]))
        value = _fill_template(
            rng.choice(_VALUE_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES)), rng, words
        )
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix}{_random_punctuation(rng)} "
    trailing_words = (_random_word(rng, words) for _ in range(rng.randrange(3)))
    return (text + " ".join(trailing_words)).rstrip(), spans


def _random_word(rng: Random, words: Sequence[str]) -> str:
    return rng.choice(words) + _random_punctuation(rng)


def _random_punctuation(rng: Random) -> str:
    return rng.choice(".,:") if rng.random() < 0.2 else ""


def _fill_template(template: str, rng: Random, words: Sequence[str]) -> str:
    return re.sub(
        r"#|\{(\w+)\}", lambda match: _fill_placeholder(match[1], rng, words), template
    )


def _fill_placeholder(name: str | None, rng: Random, words: Sequence[str]) -> str:
    match name:
        case "word":
            return rng.choice(words).lower()
        case "Word":
            return rng.choice(words).title()
        case "tld":
            return rng.choice(_TOP_LEVEL_DOMAINS)
        case "street":
            return rng.choice(_STREET_SUFFIXES)
        case "number":
            return str(rng.randrange(10 ** rng.randint(1, 5)))
        case "byte":
            return str(rng.randrange(256))
        case "hex":
            return f"{rng.randrange(1 << 16):x}"
        case "key":
            letters = rng.choice(("abcdef", ascii_letters, ascii_uppercase))
            characters = rng.choices(digits + letters, k=rng.choice((19, 31, 39)))
            return "".join(characters) + rng.choice(digits)
        case "card" | "wrong_card":
            payload = "".join(rng.choices(digits, k=15))
            checksum_error = 0 if name == "card" else rng.randint(1, 9)
            card_number = f"{payload}{(checksum_error - luhn_sum(payload + '0')) % 10}"
            return rng.choice(("", "", " ", "-", ".")).join(
                re.findall("....", card_number)
            )
    return rng.choice(digits)
