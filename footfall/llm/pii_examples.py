"""Generate synthetic training data for the PII model, for use with unlabelled corpora.

All values are built from random digits and letters. Each text embeds one or two values in filler
words. A value is either PII, which is labelled, or a hard negative, which is not.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.pii_spans import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

LABEL_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
EXAMPLES_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(LABEL_TYPE)})

# Character set for each template placeholder; "~" expands to a random word.
ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}


class PiiFormats(NamedTuple):
    """Templates for one PII kind.

    ``telling`` formats identify the kind on their own. ``ambiguous`` formats count as PII only
    after a context keyword.
    """

    telling: tuple[str, ...]
    ambiguous: tuple[str, ...] = ()


PII_FORMATS = {
    "email": PiiFormats(
        (
            "~ [at] ~ [dot] com",
            "~.~(at)~.org",
            "~ at ~ dot net",
            "~## AT ~ DOT com",
            "~ @ ~.de",
        ),
        ("~.~ at ~.com",),
    ),
    "ip": PiiFormats(("2%%%" + ":%%%%" * 7, "2%%%:%%%::%%%%:%%", "2%%%:%%%%:%::%")),
    "card": PiiFormats(
        ("4###.####.####.####", "5### #### #### ####"), ("4############",)
    ),
    "phone": PiiFormats(
        (
            "(!##) !##-####",
            "!##-!##-####",
            "!##.!##.####",
            "0! ## ## ## ##",
            "0!# #### ####",
        ),
        ("!#########", "!##-####", "0!##/######", "!## ### ###"),
    ),
    "national_id": PiiFormats(("###-##-####",), ("#########", "### ## ####")),
    "iban": PiiFormats(
        ("DE00 #### #### #### #### ##", "GB00^^^^##############", "ES00" + " ####" * 5)
    ),
    "birth_date": PiiFormats(
        (), ("1#.0!.19##", "19##-0!-2#", "!/2#/19##", "0!/1#/200#")
    ),
    "secret": PiiFormats(
        ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32, "*" * 40),
        ("%" * 32, "%" * 40),
    ),
}
NON_PII_FORMATS = (
    *(
        "978-#-###-#####-#",
        "19##-20##",
        "20## 20## 20##",
        "!.###.###.###",
        "! ### ###",
        "#.#.##",
    ),
    *(
        "## ### # #### ## ###",
        "###" + " ###" * 4,
        "##.#######",
        "1" + "#" * 12,
        "!" + "#" * 15,
    ),
    *(
        "1#:2#:3#",
        "%%:%%:%%:%%:%%:%%",
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
        "XK##^^^^########",
    ),
    *(
        "~-~-~-20##",
        "~/~/~#/~",
        "~_~_~_v#",
        "~~~#",
        "~ at ~.com in 20##",
        "#### #### ####",
    ),
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(
        _random_word(rng) if c == "~" else rng.choice(ALPHABETS.get(c, c))
        for c in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        return next(
            v for d in string.digits if passes_luhn(extract_digits(v := value[:-1] + d))
        )
    return value


def _random_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random ``(prefix, value, kind)``, where ``kind`` is None for non-PII values."""
    kind = rng.choice(list(PII_FORMATS))
    unambiguous, ambiguous = PII_FORMATS[kind]
    if rng.random() < 0.5:
        template = rng.choice(unambiguous + ambiguous)
        value = _with_check_digits(kind, _fill_template(template, rng))
        keywords = CONTEXT_KEYWORDS[kind]
        use_keyword = template in ambiguous or rng.random() < 0.4
    else:
        template = rng.choice(
            ambiguous if ambiguous and rng.random() < 0.5 else NON_PII_FORMATS
        )
        value = _fill_template(template, rng)
        keywords = NON_PII_KEYWORDS
        use_keyword = rng.random() < 0.4
        kind = None
    if not use_keyword:
        # Sometimes prepend a number so the model learns to exclude adjacent numbers from the span.
        return _fill_template(rng.choice(("", "", "", "## ", '"')), rng), value, kind
    separator = _fill_template(
        rng.choice((" ", ": ", " is ", ' = "', " ~: ", " ~ ~ ")), rng
    )
    return rng.choice(keywords.split()) + separator, value, kind


def example(seed: int) -> dict:
    """Generate one labelled text deterministically from ``seed``."""
    rng, text, spans = random.Random(seed), "", []
    for _ in range(rng.randint(1, 2)):
        prefix, value, kind = _random_mention(rng)
        text += _fill_template("~ " * rng.randint(4 * bool(text), 8), rng) + prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + _fill_template(
            rng.choice((" ", " ", ". ", ", ", "\n", '" ', " ## ")), rng
        )
    return {
        "text": text + _fill_template(rng.choice(("~", "~ ~", "~~~")), rng).upper(),
        "spans": spans,
    }


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 6000, first_seed: int = 0
) -> DataFrame:
    """Generate ``rows`` synthetic texts with their ground-truth ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(example, batch["id"].to_pylist())), EXAMPLES_SCHEMA
            )

    seeds = spark.range(first_seed, first_seed + rows)
    return seeds.mapInArrow(generate_batches, from_arrow_schema(EXAMPLES_SCHEMA))
