"""Generate synthetic training examples for the PII model when no labelled data is available.

Synthetic PII and hard negatives (similar-looking non-PII values) are inserted into corpus passages. Any other
candidate in those passages is also labelled negative, unless a fixed rule matches it.
"""

import random
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farmtally.llm.columns import bounded_sample, sanitize_text
from farmtally.llm.pii_candidates import CUES, iban_remainder, passes_luhn, rule_spans

EXAMPLES = 10_000
SAMPLE_PASSAGES = 2_000

_PASSAGE_CHARACTERS = 160
_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


class _ValueFormat(NamedTuple):
    """Templates for a value and the cue groups that may precede it. A None entry in ``cues`` means no cue."""

    kind: str | None
    cues: tuple[str | None, ...]
    shapes: str


# Templates are pipe-delimited. # is any digit, % a digit from 2 to 9, & a hex digit, ^ an uppercase letter, ~ a word.
_VALUE_FORMATS = (
    _ValueFormat(
        "email",
        ("email", None),
        "~@~.com|~.~##@~.~.org|~é@~.fr|~ [at] ~ [dot] com|~(at)~.net|~{AT}~ dot de",
    ),
    _ValueFormat("ip", ("ip", None), "1##.%#.#.1##|%#.1##.1##.%#|1##[.]%#[.]#[.]%#"),
    _ValueFormat(
        "ip",
        ("ip", None),
        "2001:db8::&&&&|fe80::&&:&&&&:&&&|2&&&:&&&&:&&:&:&&&&:&&&:&&&&:&&",
    ),
    _ValueFormat(
        "card",
        ("card", None),
        "################|%### #### #### ####|%###-####-####-####|3### ###### #####",
    ),
    _ValueFormat(
        "card",
        ("card", None),
        "%###.####.####.####|%###/####/####/####|%###_####_####_####",
    ),
    _ValueFormat(
        "phone",
        ("phone", None),
        "+# (###) ###-####|(%##) ###-####|%##-%##-####|%##.%##.####|1-%##-###-####",
    ),
    _ValueFormat(
        "phone",
        ("phone", None),
        "+## ## #### ####|0# ## ## ## ##|0%# #### ####|0%## #######|0%##/#######",
    ),
    _ValueFormat(
        "phone", ("phone",), "%#########|0##########|%##-####|%## ### ###|%## ### ####"
    ),
    _ValueFormat(
        "iban",
        ("iban", None),
        "DE00##################|NL00^^^^##########|GB00 ^^^^ #### #### #### ##",
    ),
    _ValueFormat(
        "iban",
        ("iban", None),
        "DE00 #### #### #### #### ##|FR00 #### #### #### #### #### ###",
    ),
    _ValueFormat("national_id", ("national_id", None), "###-##-####"),
    _ValueFormat(
        "national_id", ("national_id",), "#########|### ## ####|^########|^^######^"
    ),
    _ValueFormat(
        "birth_date",
        ("birth_date",),
        "19##-0%-1#|1#/0%/19##|2#.0%.19##|%/1#/##|1# March 19##|Oct %, 20##",
    ),
    _ValueFormat(
        "address",
        ("address", None),
        "%# ^~ Street|%## ^~ ^~ Road|% ^~ Ave|%### ^~ Blvd|%# ^~ Lane",
    ),
    _ValueFormat("name", ("name",), "^~|^~ ^~|^~ ^~-^~|^~ ^~ ^~"),
    _ValueFormat(
        None,
        ("other", None),
        "19##-0%-1#|20##-0%-2# 1#:0#|1#/0%/20##|2#.0%.19##|%/1#/##|1# May 20##|Oct %, 19##",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "%######|#########|%#########|0##########|1############|^########|^^######^|%##-####",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "%## ### ###|%#.###.###.###|#.#######|19##-20##|19## 19## 20##|%# %# %# %# %#",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "#.#.####.##|9##.8##.7##.#|978-#-###-#####-#|%####-####|1#:0#:2#|&&:&&:&&:&&:&&:&&",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "%###############|####-####-####-####|####.####.####.####|^^##^^^^########",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&|#########a&&&&&&&&&&&&|&&f##############a&&",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "~ @~|~@#.#.#|~@latest|%# ~ the way|%## ~ ~ drive|Dear Customer|Dear Sir|Dear Team",
    ),
    _ValueFormat(
        None,
        ("other", None),
        "~[#::#]|~[::#]|~[#:##:#]|::1|0.##########|#.#########|%##.#######",
    ),
    _ValueFormat(
        None,
        ("other",),
        "%##-%##-####|%##.%##.####|%## ### ####|0%## #######|Name: ^~|Name: ^~ ^~",
    ),
)
_SYMBOLS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
}
_NAME_PREFIXES = (
    "Mr ",
    "Mrs. ",
    "Ms ",
    "Mx. ",
    "Dr. ",
    "Prof. ",
    "Dear ",
    "Name: ",
    "my name is ",
)
_AFTER_CUE = (
    " ",
    " ",
    ": ",
    ": ",
    ":\n",
    " no. ",
    " number ",
    " number is ",
    " at ",
    " me on ",
    " #",
)
_AFTER_VALUE = (" ", " ", ". ", ", ", "\n", "!! ", "; ")


def generate_synthetic_examples(
    docs: DataFrame,
    count: int = EXAMPLES,
    sample_passages: int = SAMPLE_PASSAGES,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans`` from up to ``sample_passages`` document passages.

    If the documents contain no text, values are generated without a surrounding passage.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(1)),
        )
        + 1
    )
    passages = texts.select(
        F.col("text")
        .substr(start.cast("int"), F.lit(_PASSAGE_CHARACTERS))
        .alias("passage")
    )
    sample = (
        bounded_sample(passages, sample_passages, seed).toArrow()["passage"].to_pylist()
    )
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return docs.sparkSession.range(count).mapInArrow(
        partial(_generate_example_batches, sample or [""], seed), schema
    )


def _generate_example_batches(
    passages: Sequence[str], seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = [
            _generate_example(random.Random(f"{seed}:{row_id}"), passages)
            for row_id in batch["id"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)


def _generate_example(rng: random.Random, passages: Sequence[str]) -> dict:
    value_format = rng.choice(_VALUE_FORMATS)
    words = rng.choice(passages).split(" ")
    insert_index = rng.randint(0, len(words))
    prefix = " ".join(
        [*words[:insert_index], _random_cue_prefix(rng, rng.choice(value_format.cues))]
    )
    value = _set_check_digits(
        value_format.kind,
        "".join(
            _expand_symbol(rng, symbol)
            for symbol in rng.choice(value_format.shapes.split("|"))
        ),
    )
    text = prefix + value + rng.choice(_AFTER_VALUE) + " ".join(words[insert_index:])
    synthetic_spans = (
        [(value_format.kind, len(prefix), len(prefix) + len(value))]
        if value_format.kind
        else []
    )
    return {
        "text": text,
        "spans": synthetic_spans + [span[:3] for span in rule_spans(text)],
    }


def _random_cue_prefix(rng: random.Random, cue_group: str | None) -> str:
    if cue_group == "name":
        return rng.choice(_NAME_PREFIXES)
    return (
        rng.choice(CUES[cue_group].split()) + rng.choice(_AFTER_CUE)
        if cue_group
        else ""
    )


def _expand_symbol(rng: random.Random, symbol: str) -> str:
    if symbol == "~":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    return rng.choice(_SYMBOLS.get(symbol, symbol))


def _set_check_digits(kind: str | None, value: str) -> str:
    """Set valid check digits on card numbers and IBANs. Return other values unchanged."""
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value
